"""Toxicity scores from a lexicon, its misspellings and their contexts.

The lexicon comes from rated texts: words that stand out in toxic ones. A
trie of these words, run together with a Levenshtein automaton, also finds
misspellings; forms that are usual in clean texts are words of their own, not
misspellings. Each hit counts as abuse or as quotation by the words around
it, and a logistic regression weighs the counts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.llm.words import slices, text_rows

WORD = re.compile(r"[^\W_]+|[\"“”„«»]")
QUOTES = frozenset('"“”„«»')
REPORTING = frozenset(
    "said says wrote writes called quote quoted quotes word words term terms phrase slur insult".split())
FEATURES = ("abuse", "misspelled", "quoted", "weight", "density", "short_misspelled")
SHORT = 6
_OTHER = "\0"


class LexiconAutomaton:
    """All words within an edit distance of a lexicon's words.

    A state is a set of (trie node, edits so far); states and moves are built
    when first needed, so a word costs one table look-up a letter, and most
    words end in the dead state after a few letters.
    """

    def __init__(self, lexicon: dict[str, float], fuzzy_from: int = 4):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.fuzzy = [False]
        for word in sorted(lexicon):
            node, fuzzy = 0, len(word) >= fuzzy_from
            self.fuzzy[0] |= fuzzy
            for ch in word:
                if ch not in self.children[node]:
                    self.children[node][ch] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.fuzzy.append(False)
                node = self.children[node][ch]
                self.fuzzy[node] |= fuzzy
            self.term[node] = word
        self.fuzzy_from = fuzzy_from
        self.letters = {ch for node in self.children for ch in node}
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.dead = self._number(frozenset())
        self.start = self._number(self._closed({(0, 0)}))

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[state]

    def _closed(self, items: set[tuple[int, int]]) -> frozenset:
        """Add the states reached by leaving out a letter of the lexicon word."""
        more = {(child, 1) for node, edits in items if not edits for child in self.children[node].values()
                if self.fuzzy[child]}
        return frozenset((n, e) for n, e in items | more if not e or (n, 0) not in items)

    def _move(self, state: int, ch: str) -> int:
        out = set()
        for node, edits in self.states[state]:
            if ch in self.children[node]:
                out.add((self.children[node][ch], edits))
            if not edits and self.fuzzy[node]:
                out.add((node, 1))
                out |= {(child, 1) for child in self.children[node].values() if self.fuzzy[child]}
        return self._number(self._closed(out))

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest lexicon word and its distance; ties go to the longest, then to the first in order."""
        state = self.start
        for ch in word:
            ch = ch if ch in self.letters else _OTHER
            after = self.moves[state].get(ch)
            if after is None:
                after = self.moves[state][ch] = self._move(state, ch)
            state = after
            if state == self.dead:
                return None
        found = [(edits, -len(term), term) for node, edits in self.states[state]
                 if (term := self.term[node]) and (not edits or len(term) >= self.fuzzy_from)]
        if not found:
            return None
        edits, _, term = min(found)
        return term, edits


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts: Counter = Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            counts.update((w, toxic) for w in set(WORD.findall(text.lower())) - QUOTES if len(w) > 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in counts], pa.string()), pa.array([t for _, t in counts], pa.int32()),
             pa.array(list(counts.values()), pa.int64())], ["word", "toxic", "n"])


def learn_lexicon(rated: DataFrame, min_odds: float = 2.0, min_share: float = 0.001) -> tuple[dict[str, float], frozenset[str]]:
    """Words of toxic texts with the log of their odds ratio, and the usual words of clean texts.

    ``rated`` has ``text`` and ``toxic`` (0 or 1). A word of either list occurs
    in at least ``min_share`` of the texts of its kind. So a list never holds
    more than the mean number of distinct words in a text, over that share.
    """
    total = {r["toxic"]: r["count"] for r in rated.groupBy("toxic").count().collect()}
    bad, good = total.get(1, 0), total.get(0, 0)
    if not bad:
        return {}, frozenset()
    count = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0))
    words = rated.select("text", "toxic").mapInArrow(_word_counts, "word string, toxic int, n long")
    odds = F.log((F.col("a") + 0.5) / (bad - F.col("a") + 0.5)) - F.log((F.col("b") + 0.5) / (good - F.col("b") + 0.5))
    sure = F.sqrt(1 / (F.col("a") + 0.5) + 1 / (F.col("b") + 0.5))
    marked = ((F.col("a") >= max(3, min_share * bad)) & (F.col("odds") >= min_odds) & (F.col("odds") >= 3 * sure)
              & ~F.col("word").rlike("[0-9]"))
    rows = (words.groupBy("word").agg(count(1).alias("a"), count(0).alias("b")).withColumn("odds", odds)
            .select("word", F.when(marked, F.col("odds")).alias("odds"), "b")
            .where(F.col("odds").isNotNull() | (F.col("b") >= max(3, min_share * good))).collect())
    return {r["word"]: r["odds"] for r in rows if r["odds"]}, frozenset(r["word"] for r in rows if not r["odds"])


def hit_features(text: str, found: dict, known: dict, automaton: LexiconAutomaton, lexicon: dict[str, float],
                 usual: frozenset[str], window: int) -> list[float]:
    """The counts of one text, see ``FEATURES``; ``known`` and ``found`` keep what was looked up before."""
    words = WORD.findall(text.lower())
    distinct = set(words)
    for word in distinct.difference(known):
        hit = known[word] = automaton.match(word) if len(word) > 2 and word not in usual else None
        if hit:
            found[word] = hit
    if not any(word in found for word in distinct):
        return [0.0] * len(FEATURES)
    abuse = misspelled = short = quoted = weight = 0.0
    for i, word in enumerate(words):
        if word not in found:
            continue
        term, edits = found[word]
        before, after = words[max(0, i - window): i], words[i + 1: i + 1 + window]
        quotes = not QUOTES.isdisjoint(before) and not QUOTES.isdisjoint(after)
        if quotes or not REPORTING.isdisjoint(before):
            quoted += 1
            continue
        if edits and len(term) < SHORT:
            # Many ordinary words are one letter away from a short term, so these hits are weighed on their own.
            short += 1
            continue
        abuse += not edits
        misspelled += bool(edits)
        weight += lexicon[term] / (1 + edits)
    return [math.log1p(abuse), math.log1p(misspelled), math.log1p(quoted), math.log1p(weight),
            weight / math.sqrt(len(words)), math.log1p(short)]


def lexicon_features(docs: DataFrame, lexicon: dict[str, float], usual: frozenset[str] = frozenset(), window: int = 6,
                     kept_words: int = 500_000) -> DataFrame:
    """``id`` and ``features`` (see ``FEATURES``) of each row of ``id, text``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, found, known = LexiconAutomaton(lexicon), {}, {}
        for batch in slices(batches):
            out = []
            for text in batch.column("text").to_pylist():
                if len(known) > kept_words:
                    known.clear()
                    found.clear()
                out.append(hit_features(text, found, known, automaton, lexicon, usual, window))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(out, pa.list_(pa.float64()))], ["id", "features"])

    return docs.select("id", "text").mapInArrow(
        score, f"id {docs.schema['id'].dataType.simpleString()}, features array<double>")


def toxicity_scores(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    max_rated: int = 20_000) -> DataFrame:
    """One row per row of ``docs``: its id, ``score`` (0 to 1) and the features.

    ``ratings`` (id, ``toxic`` 0 or 1; other values and null ids are left out)
    names the texts to learn from. The lexicon covers all of them; the
    weights are fitted on at most ``max_rated``, in the order of a hash of
    their ids. A null text counts as empty. Without
    rated texts of both kinds every score is 0. A text rated both ways counts
    as toxic.
    """
    rows = text_rows(docs, id_col, text_col)
    ratings = (ratings.select(ratings[id_col].alias("id"), ratings["toxic"].cast("int").alias("toxic"))
               .where("id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic")))
    ratings = stored(ratings, "toxicity-ratings")
    sample = stored(ratings.orderBy(F.xxhash64("id"), "id").limit(max_rated), "toxicity-sample")
    # Ratings grow with the texts, so the plan is the same at every size: both sides are shuffled, neither is broadcast.
    lexicon, usual = learn_lexicon(rows.join(ratings.hint("merge"), "id"))
    features = stored(lexicon_features(rows, lexicon, usual), "toxicity-features")
    rated = features.join(F.broadcast(sample), "id").select(
        array_to_vector("features").alias("x"), F.col("toxic").cast("double").alias("y"))
    score = F.lit(0.0)
    if rated.select("y").distinct().count() == 2:
        model = LogisticRegression(featuresCol="x", labelCol="y", regParam=1e-4, maxIter=100).fit(rated)
        z = F.lit(float(model.intercept))
        for k, w in enumerate(model.coefficients.toArray()):
            z = z + F.col("features")[k] * float(w)
        score = 1 / (1 + F.exp(-z))
    return features.select(
        F.col("id").alias(id_col), score.alias("score"), *(F.col("features")[k].alias(n) for k, n in enumerate(FEATURES)))
