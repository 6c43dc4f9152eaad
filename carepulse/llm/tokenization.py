"""BPE encoding and decoding of whole documents.

Words are encoded once and kept, so running text costs a look-up a word. A
long text without breaks is cut in halves down to short leaves, which are
encoded in parallel. The halves are then joined again: a growing window
around each join is encoded anew until its first and last tokens agree with
both sides. BPE output is valid exactly if each pair of neighbouring tokens
is, so an agreeing window gives the tokens of the whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from carepulse.llm.words import slices, text_rows

# Texts of these characters are normalised by lower-casing alone.
PLAIN = re.compile("[\t-\r\x20-\x7e\xa0-įı-ſ]*")
_LETTER, _DIGIT = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-ſ", "0-9\xb2\xb3\xb9\xbc-\xbe"
WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^\\s{_LETTER}{_DIGIT}]+")


class TreeEncoder:
    """Encodes one long word of a BPE model with word ends by joining encoded halves."""

    def __init__(self, spec: dict, leaf: int = 256):
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.end, self.leaf, self.names = model["end_of_word_suffix"], leaf, {i: t for t, i in model["vocab"].items()}
        self.inner = Tokenizer(BPE(vocab=model["vocab"], merges=merges))
        self.last = Tokenizer(BPE(vocab=model["vocab"], merges=merges, end_of_word_suffix=self.end))

    def encode(self, word: str) -> list[int]:
        """Ids of ``word``, given in the model's own alphabet."""
        leaves = [word[k: k + self.leaf] for k in range(0, len(word), self.leaf)]
        parts = [x.ids for x in self.inner.encode_batch(leaves[:-1], add_special_tokens=False)]
        parts.append(self._tokens(leaves[-1], True))
        while len(parts) > 1:
            parts = [self._join(parts[k], parts[k + 1], k + 2 >= len(parts)) if k + 1 < len(parts) else parts[k]
                     for k in range(0, len(parts), 2)]
        return parts[0]

    def _tokens(self, text: str, ends: bool) -> list[int]:
        return (self.last if ends else self.inner).encode(text, add_special_tokens=False).ids

    def _join(self, left: list[int], right: list[int], ends: bool) -> list[int]:
        k = 2
        while True:
            a, b = left[-k:], right[:k]
            whole = len(b) == len(right)
            text = "".join(self.names[i] for i in a + b)
            window = self._tokens(text.removesuffix(self.end) if ends and whole else text, ends and whole)
            if (window[0] == a[0] or len(a) == len(left)) and (window[-1] == b[-1] or whole):
                return left[: len(left) - len(a)] + window + right[len(b):]
            k *= 2


class TextEncoder:
    """Ids and decoded text of whole texts, the same as the tokenizer library gives."""

    def __init__(self, spec: str, kept_words: int = 100_000, long_word: int = 1024, decode: bool = True):
        self.library, self.spec, self.kept_words, self.long_word = Tokenizer.from_str(spec), spec, kept_words, long_word
        self.decode = decode
        self.library.no_truncation()
        self.library.no_padding()
        self.known: dict[str, tuple[bytes, str | None]] = {}
        self.older: dict[str, tuple[bytes, str | None]] = {}
        self.special = tuple(x.content for x in self.library.get_added_tokens_decoder().values())

    @cached_property
    def tree(self) -> TreeEncoder:
        return TreeEncoder(json.loads(self.spec))

    def learn(self, words: set[str]) -> None:
        """Look up or encode words not kept. Words not used since the store was last full are forgotten."""
        if len(self.known) > self.kept_words:
            self.known, self.older = {}, self.known
        new = words.difference(self.known)
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        new = new.difference(self.older)
        short = [w for w in new if len(w) <= self.long_word]
        # One by one: threads cost more than they save on words, and tasks share the machine already.
        coded = [(w, self.library.encode(w, add_special_tokens=False).ids) for w in short]
        for word in new.difference(short):
            spelled = "".join(part for part, _ in self.library.pre_tokenizer.pre_tokenize_str(word))
            coded.append((word, self.tree.encode(spelled)))
        for word, ids in coded:
            decoded = " ".join(map(self.library.id_to_token, ids)) if self.decode else None
            self.known[word] = (np.array(ids, "<u4").tobytes(), decoded)

    def split(self, text: str) -> list[str] | None:
        """The words of a text; None if only the library itself can tell."""
        if any(s in text for s in self.special):
            return None
        if PLAIN.fullmatch(text):
            return WORD.findall(text.lower())
        return None

    def encode(self, text: str) -> tuple[bytes, str | None]:
        """Ids as little-endian 32-bit numbers, and the decoded text if the encoder decodes."""
        words = self.split(text)
        if words is None:
            ids = self.library.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes(), self.library.decode(ids, skip_special_tokens=False) if self.decode else None
        distinct = set(words)
        if distinct.difference(self.known):
            self.learn(distinct)
        parts = [self.known[w] for w in words]
        return b"".join([p[0] for p in parts]), " ".join([p[1] for p in parts]) if self.decode else None


@lru_cache(maxsize=1)
def encoder_of(spec: str, kept_words: int, decode: bool) -> TextEncoder:
    """One encoder for each worker process, so later tasks find its words."""
    return TextEncoder(spec, kept_words, decode=decode)


def encode_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = True,
    kept_words: int = 100_000,
) -> DataFrame:
    """One row per row of ``docs``: its id, ``ids`` (little-endian 32-bit numbers) and ``decoded``.

    ``decoded`` is null unless ``decode`` is set. ``kept_words`` bounds the store of known words of a worker process, of
    which it may hold two; it changes speed and memory only.

    ``tokenizer_file`` is a tokenizer library file of a BPE model with word
    ends; it is read once, by the caller's process. A null text counts as
    empty and gives no tokens.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Give back what earlier stages left in the worker's pool before the encoder fills its store.
        pa.default_memory_pool().release_unused()
        encoder = encoder_of(spec, kept_words, decode)
        for batch in slices(batches, 2 << 20):
            ids, decoded = zip(*map(encoder.encode, batch.column("text").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return text_rows(docs, id_col, text_col).mapInArrow(
        encode, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_col)
