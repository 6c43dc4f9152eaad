"""Hidden Markov language model over all words of the training texts.

Baum-Welch trains the latent states: each partition sums its expected counts,
and Spark adds them up. The most frequent words take part as symbols of their
own; the others do so by class (length and last letter). With the trained
states, the expected uses of each of the other words are then summed by word,
so every word has its own chance in every state, however many words there are.
The scaled forward recursion gives the exact likelihood of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.llm.words import encode_words, hash_words, slices, split_words, starts_of, text_rows

SHAPES = 24
END_HASH = 0x5EED
SEGMENT = 128
COLUMNS = 2048
CHUNK = 1 << 10


def shape_classes(words: pa.Array) -> np.ndarray:
    """Class of each word by its length in bytes and whether it ends in a letter or digit."""
    size = np.minimum(pc.binary_length(words).to_numpy(zero_copy_only=False), 36).astype(np.int64) - 1
    mark = pc.match_substring_regex(words, r"[!-/:-@\[-`{-~]$").to_numpy(zero_copy_only=False)
    return size // 3 * 2 + mark


@dataclass
class Vocabulary:
    """The most frequent words and the end of a text by hash, in order of hash, with sums over all words.

    The place of a word is its symbol. Words that are not listed have the symbol ``len(self)`` plus their class.
    """

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def __len__(self) -> int:
        return len(self.hashes)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        _, words = split_words(batch.column("text"))
        codes, distinct = encode_words(words)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[hash_words(distinct), np.uint64(END_HASH)].view(np.int64)),
             pa.array(np.r_[np.bincount(codes, minlength=len(distinct)), batch.num_rows].astype(np.int64))], ["word", "n"])


def read_vocabulary(counts: DataFrame, frequent: int) -> Vocabulary:
    """Collect the ``frequent`` most counted words."""
    top = counts.where(F.col("word") != END_HASH).orderBy(F.desc("n"), "word").limit(frequent).collect()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"),
                       F.coalesce(F.sum(F.when(F.col("word") == END_HASH, F.col("n"))), F.lit(0))).first()
    hashes = np.array([END_HASH, *(r["word"] for r in top)], np.int64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], np.array([total[2], *(r["n"] for r in top)], np.int64)[order], int(total[0]), int(total[1]))


def encode(batches: Iterator[pa.RecordBatch], vocab: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Symbols of each text, sums over its frequent words, and the hashes of its other words in text order."""
    end = int(np.searchsorted(vocab.hashes, END_HASH))
    for batch in slices(batches):
        n = batch.num_rows
        rows, words = split_words(batch.column("text"))
        codes, distinct = encode_words(words)
        h = hash_words(distinct).view(np.int64)
        at = np.minimum(np.searchsorted(vocab.hashes, h), len(vocab) - 1)
        hit = vocab.hashes[at] == h
        symbol = np.where(hit, at, len(vocab) + shape_classes(distinct))
        log = np.where(hit, np.log10(vocab.counts[at] + 1.0), 0.0)
        starts = starts_of(rows, n)
        sums = lambda x: np.bincount(rows, x[codes], n).astype(float)
        sequence = np.full(len(rows) + n, end, np.uint16)
        sequence[np.arange(len(rows)) + rows] = symbol[codes]
        cuts = starts + np.arange(n + 1)
        rare = ~hit[codes]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("train"), pa.array(np.diff(cuts)),
             pa.array([sequence[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
             pa.array(sums(hit.astype(float)).astype(np.int64) + int(vocab.counts[end] > 0)),
             pa.array(sums(log) + np.log10(vocab.counts[end] + 1.0)),
             pa.ListArray.from_arrays(pa.array(starts_of(rows[rare], n).astype(np.int32)), pa.array(h[codes[rare]]))],
            ["id", "train", "n_tokens", "symbols", "known", "log_counts", "rare"])


@dataclass
class Model:
    """Start and transition chances of the latent states, and the chance of each symbol (rows) in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def from_counts(cls, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))

    @classmethod
    def random(cls, states: int, symbols: int, seed: int) -> Model:
        """Random chances; states tend to last, since what they tell apart (such as languages) lasts for whole texts."""
        rng = np.random.default_rng(seed)
        return cls.from_counts(rng.random(states) + 0.5, rng.random((states, states)) * 0.2 + np.eye(states),
                               rng.random((symbols, states)) + 0.01)

    def log_likelihoods(self, flat: np.ndarray, sizes: np.ndarray, emit: np.ndarray) -> np.ndarray:
        """log10 P of texts by the scaled forward recursion, all side by side.

        ``flat`` holds the texts end to end, as rows of ``emit``.
        """
        order = np.argsort(-sizes, kind="stable")
        starts = (np.cumsum(sizes) - sizes)[order]
        out, alive = np.zeros(len(sizes)), np.searchsorted(-sizes[order], -np.arange(1, sizes.max() + 1), "right")
        state = np.broadcast_to(self.start, (len(sizes), len(self.start)))
        for t, k in enumerate(alive):
            state = (state[:k] if t == 0 else state[:k] @ self.move) * emit[flat[starts[:k] + t]]
            scale = state.sum(1)
            state = state / scale[:, None]
            out[:k] += np.log10(scale)
        back = np.empty_like(out)
        back[order] = out
        return back

    def posteriors(self, flat: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over equal segments (columns of ``flat``): chances of each token's state, and expected moves.

        ``first`` marks the tokens that open a text. Padding has the symbol -1.
        """
        n, width, states = *flat.shape, len(self.start)
        real = flat >= 0
        emit = np.where(real[..., None], self.emit[flat], 1.0)
        prior = np.linalg.matrix_power(self.move, 64)[0]
        ahead, scale = np.empty((n, width, states)), np.empty((n, width))
        state = np.where(first[0][:, None], self.start, prior)
        for t in range(n):
            if t:
                state = np.where(first[t][:, None], self.start, ahead[t - 1] @ self.move)
            state = state * emit[t]
            scale[t] = state.sum(1)
            ahead[t] = state / scale[t][:, None]
        moves, back = np.zeros((states, states)), np.ones((width, states))
        seen = np.empty_like(ahead)
        for t in range(n - 1, -1, -1):
            seen[t] = ahead[t] * back * real[t][:, None]
            if t:
                ahead_of = emit[t] * back / scale[t][:, None]
                inside = (real[t] & ~first[t])[:, None]
                moves += (ahead[t - 1] * inside).T @ ahead_of * self.move
                back = np.where(first[t][:, None], 1.0, ahead_of @ self.move.T)
        return seen, moves

    def expected_counts(self, flat: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions of the segments."""
        seen, moves = self.posteriors(flat, first)
        real = flat >= 0
        symbols, of_real = flat[real], seen[real]
        emissions = np.stack([np.bincount(symbols, of_real[:, s], len(self.emit)) for s in range(len(self.start))], 1)
        return seen[first].sum(0), moves, emissions


def segments(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All tokens cut into columns of equal length, and where texts begin; at most ``COLUMNS`` columns at once."""
    flat = np.concatenate(texts).astype(np.int64)
    first = np.zeros(len(flat), bool)
    sizes = [len(t) for t in texts]
    first[np.cumsum(sizes) - sizes] = True
    pad = -len(flat) % SEGMENT
    shaped = lambda x, fill: np.r_[x, np.full(pad, fill, x.dtype)].reshape(-1, SEGMENT).T
    flat, first = shaped(flat, -1), shaped(first, False)
    for k in range(0, flat.shape[1], COLUMNS):
        yield flat[:, k: k + COLUMNS], first[:, k: k + COLUMNS]


def symbols_of(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16) for x in batch.column("symbols").to_pylist()]


def in_chunks(values: np.ndarray) -> pa.RecordBatch:
    """The sums of one partition as rows of ``CHUNK`` values each."""
    parts = [values[k: k + CHUNK].astype(np.float32).tobytes() for k in range(0, len(values), CHUNK)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["chunk", "sums"])


def add_up(partial: DataFrame) -> np.ndarray:
    """Total of the partitions' sums; each chunk's parts are added where they meet."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, sums in zip(batch.column("chunk").to_pylist(), batch.column("sums").to_pylist(), strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(sums, np.float32).astype(float)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["chunk", "sums"])

    rows = partial.repartition("chunk").mapInArrow(add, "chunk int, sums binary").collect()
    return np.concatenate([np.zeros(0), *(np.frombuffer(r["sums"]) for r in sorted(rows, key=lambda r: r["chunk"]))])


def train(coded: DataFrame, symbols: int, states: int, rounds: int, seed: int = 7) -> Model:
    """Baum-Welch over all training texts. Long runs of tokens are cut into segments of 128, so states forget what lies before."""
    model = Model.random(states, symbols, seed)
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states + states * states + states * symbols)
            for batch in batches:
                if batch.num_rows:
                    for part in segments(symbols_of(batch)):
                        total += np.concatenate([p.ravel() for p in model.expected_counts(*part)])
            yield in_chunks(total)

        sums = np.full(states + states * states + states * symbols, 1e-2)
        found = add_up(coded.where("train").select("symbols").mapInArrow(expect, "chunk int, sums binary"))
        sums[: len(found)] += found
        start, move, emit = np.split(sums, [states, states + states**2])
        model = Model.from_counts(start, move.reshape(states, states), emit.reshape(symbols, states))
    return model


def word_uses(coded: DataFrame, model: Model, listed: int) -> DataFrame:
    """Count and expected uses by state of each word of the training texts beyond the ``listed`` frequent ones.

    A token's share of each state is rounded to 1/64. Most shares are then 0 or 1, which makes the shuffled rows compress well.
    """
    states = [f"s{k}" for k in range(len(model.start))]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("rare").flatten().to_numpy()
            if not len(words):
                continue
            symbols, seen = [], []
            for flat, first in segments(symbols_of(batch)):
                rare = flat.T >= listed
                symbols.append(flat.T[rare])
                seen.append(model.posteriors(flat, first)[0].transpose(1, 0, 2)[rare])
            seen = np.round(np.concatenate(seen) * 64) / 64
            distinct, at, code = np.unique(words, return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct), pa.array((np.concatenate(symbols)[at] - listed).astype(np.int32)), pa.array(np.bincount(code)),
                 *(pa.array(np.bincount(code, seen[:, k])) for k in range(len(states)))], ["word", "shape", "n", *states])

    return (coded.where("train").select("symbols", "rare")
            .mapInArrow(expect, "word long, shape int, n long, " + ", ".join(f"{s} double" for s in states))
            .groupBy("word").agg(F.min("shape").alias("shape"), F.sum("n").alias("n"),
                                 F.array(*(F.sum(s).cast("float") for s in states)).alias("uses")))


@dataclass
class WordChances:
    """Chance of a word, given its class and the state, from its expected uses in that state.

    One more use is assumed of every word, and of one unseen word a class, and a
    tenth of the word's uses in all states counts for each state. The chances of
    a class add up to 1.
    """

    total: np.ndarray
    SHARED = 0.1

    @classmethod
    def from_uses(cls, uses: DataFrame, states: int) -> WordChances:
        total = np.ones((SHAPES, states))
        for r in uses.groupBy("shape").agg(
                F.count("*").alias("words"), F.array(*(F.sum(F.col("uses")[k]) for k in range(states))).alias("uses")).collect():
            total[r["shape"]] += r["words"] + cls._spread(np.array(r["uses"]))
        return cls(total)

    @classmethod
    def _spread(cls, uses: np.ndarray) -> np.ndarray:
        return uses + cls.SHARED * uses.sum(-1, keepdims=True)

    def __call__(self, shape: np.ndarray, uses: np.ndarray) -> np.ndarray:
        return (self._spread(uses) + 1) / self.total[shape]


def known_uses(found: pa.Array, firsts: np.ndarray, n: int, states: int) -> np.ndarray:
    """Uses by state of ``n`` rare tokens; ``found`` lists those known, by place after the text's first; others have none."""
    uses = np.zeros((n, states))
    items = found.flatten()
    if len(items):
        places = np.repeat(firsts, found.value_lengths().fill_null(0).to_numpy()) + items.field("place").to_numpy()
        uses[places] = items.field("uses").flatten().to_numpy().reshape(-1, states)
    return uses


def score_texts(docs: DataFrame, train_on: Column, id_col: str = "doc_id", text_col: str = "text", frequent: int = 65_000,
                states: int = 6, rounds: int = 5) -> DataFrame:
    """One row per row of ``docs``: token counts, a unigram score and the model's log10 probability.

    ``train_on`` picks the texts to learn from. A text is its words and one
    end token; a null text counts as empty. Each worker holds the ``frequent``
    most counted words (at most 65,000, so that symbols take two bytes); what is
    known of all others is joined by a 64-bit hash of the word.
    """
    if not 0 < frequent <= 65_000:
        raise ValueError("frequent must be between 1 and 65,000")
    rows = text_rows(docs, id_col, text_col, F.coalesce(train_on, F.lit(False)).alias("train"))
    counts = stored(rows.where("train").mapInArrow(count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    vocab = read_vocabulary(counts, frequent)
    listed, kind = len(vocab), docs.schema[id_col].dataType.simpleString()
    coded = stored(rows.mapInArrow(
        lambda batches: encode(batches, vocab),
        f"id {kind}, train boolean, n_tokens long, symbols binary, known long, log_counts double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "symbols")
    model = train(coded, listed + SHAPES, states, rounds)
    uses = stored(word_uses(coded, model, listed), "word-uses")
    chances = WordChances.from_uses(uses, states)

    # Frequent words are not in this join, so no key of it is hot.
    others = (coded.select("row", F.posexplode("rare").alias("place", "word")).join(uses, "word").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_log"),
        F.collect_list(F.struct("place", "uses")).alias("found")))
    kept = ("id", "n_tokens", "known", "log_counts", "more_known", "more_log")

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = symbols_of(batch)
            sizes = np.array([len(t) for t in texts])
            flat = np.concatenate(texts).astype(np.int64)
            rare = np.flatnonzero(flat >= listed)
            firsts = np.searchsorted(rare, np.cumsum(sizes) - sizes)
            own = chances(flat[rare] - listed, known_uses(batch.column("found"), firsts, len(rare), states))
            emit = np.concatenate([model.emit[:listed], model.emit[flat[rare]] * own])
            flat[rare] = listed + np.arange(len(rare))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(model.log_likelihoods(flat, sizes, emit))], [*kept, "score"])

    scored = coded.join(others, "row", "left").select(*kept, "symbols", "found").mapInArrow(
        likelihood, f"id {kind}, n_tokens long, known long, log_counts double, more_known long, more_log double, score double")
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocab.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("more_log", F.lit(0.0))
         - F.col("n_tokens") * float(np.log10(vocab.tokens + vocab.distinct + 1))).alias("base_score"), "score")
