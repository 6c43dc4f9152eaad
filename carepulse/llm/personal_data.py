"""Find personal data by weak supervision.

Patterns give candidate spans. Four simple labelers vote on each: its own
format, a gazetteer, the words before it and the characters around it.
Expectation-maximisation estimates how reliable each labeler is, and the
resulting soft labels train a span classifier, which decides on the looser
candidates. Spans of the strict formats always stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.storage import stored
from carepulse.llm.words import slices, text_rows

KINDS = ("email", "ip", "card", "phone", "masked_email", "local_phone", "national_id", "iban")
STRICT = 4
LABELERS = ("format", "gazetteer", "context", "edges")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9][\x20().0-9-]*")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
MASKED_EMAIL = re.compile(r"[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]+\x20?[\[(](?:dot|DOT)[\])]\x20?[A-Za-z]{2,}")
LOCAL_PHONE = re.compile(r"(?<![0-9+-])\(?0?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b")

TOP_DOMAINS = frozenset("com org net edu gov info io de fr es it uk us eu ca au in jp cn br nl ch at".split())
FOR_IT = frozenset(
    "email mail e-mail contact call tel phone mobile fax card visa credit ip host address server ssn iban account "
    "telefon teléfono téléphone correo courriel karte konto adresse".split())
AGAINST_IT = frozenset("version isbn issn order invoice figure table page section chapter release build number no".split())


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    own = [int(c) for c in reversed(digits)]
    return (sum(own[::2]) + sum(d * 2 - 9 * (d > 4) for d in own[1::2])) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every strict format, leftmost and non-overlapping within a kind."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            out.append((0, start, m.end()))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    for area in NUMBERS.finditer(text):
        a, b = area.span()
        if b - a < 7:
            continue
        if text.count(".", a, b) >= 3:
            out += [(1, *m.span()) for m in IP.finditer(text, a, b) if all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
        for m in CARD.finditer(text, a, b):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append((2, *m.span()))
        if a and text[a - 1] == "+":
            number = area[0].rstrip(" ().-")
            if len(number) > 2 and 8 <= sum(c.isdigit() for c in number) <= 15:
                out.append((3, a - 1, a + len(number)))
    return sorted(out)


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of formats that may be personal data."""
    out = []
    if "dot" in text or "DOT" in text:
        for m in MASKED_EMAIL.finditer(text):
            start = m.start() - (text[m.start() - 1: m.start()] == " ")
            begin = start
            while begin > 0 and text[begin - 1] in LOCAL_PART:
                begin -= 1
            if begin < start:
                out.append((4, begin, m.end()))
    for area in NUMBERS.finditer(text):
        a, b = area.span()
        if b - a >= 10:
            a -= text[a - 1: a] == "("
            out += [(5, *m.span()) for m in LOCAL_PHONE.finditer(text, a, b)]
            out += [(6, *m.span()) for m in NATIONAL_ID.finditer(text, a, b)]
    out += [(7, *m.span()) for m in IBAN.finditer(text)]
    return out


def votes(text: str, kind: int, start: int, end: int) -> list[int]:
    """Each labeler's vote: 1 personal data, -1 not, 0 no opinion."""
    span = text[start:end]
    digits = "".join(c for c in span if c.isdigit())
    before = set(re.split(r"[\s:;,.()\"']+", text[max(0, start - 40): start].lower()))
    if kind == 7:
        code = span.replace(" ", "")
        moved = "".join(str(int(c, 36)) for c in code[4:] + code[:4])
        form = 1 if int(moved) % 97 == 1 else -1
    elif kind in (0, 4):
        form = 1 if len(span) >= 6 else -1
    elif kind == 6:
        form = -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" else 1
    else:
        form = -1 if len(set(digits)) < 3 else 1
    if kind in (0, 4):
        listed = 1 if re.split(r"[^a-z]+", span.lower())[-1] in TOP_DOMAINS else -1
    elif kind == 1:
        listed = -1 if span.split(".")[0] in ("0", "127", "255") or len(digits) < 6 else 1
    elif kind == 2:
        listed = 1 if digits[0] in "3456" else -1
    else:
        listed = 0
    context = bool(before & FOR_IT) - bool(before & AGAINST_IT)
    near = text[max(0, start - 1): start] + text[end: end + 1]
    edges = -1 if any(c.isalnum() for c in near) else 1
    return [form, listed, context, edges]


def features(text: str, kind: int, start: int, end: int, cast: list[int]) -> list[float]:
    """Inputs of the span classifier: kind, votes, length and make-up of the span."""
    span = text[start:end]
    return [float(kind == k) for k in range(len(KINDS))] + [float(v) for v in cast] + [
        len(span) / 20, sum(c.isdigit() for c in span) / len(span), sum(c.isalpha() for c in span) / len(span)]


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        out = []
        for text in batch.column("text").to_pylist():
            own = []
            for kind, start, end in strict_spans(text) + loose_spans(text):
                cast = votes(text, kind, start, end)
                own.append({"kind": kind, "start": start, "end": end, "votes": cast,
                            "x": features(text, kind, start, end, cast)})
            out.append(own)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, _SPANS)], ["id", "spans"])


_SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                             ("votes", pa.list_(pa.int32())), ("x", pa.list_(pa.float64()))]))
_SPANS_DDL = "array<struct<kind:int,start:int,end:int,votes:array<int>,x:array<double>>>"


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each vote pattern marks personal data, and P(vote | truth) of each labeler.

    ``patterns`` has a row of votes for each of the ``counts``.
    """
    truth = 1 / (1 + np.exp(-patterns.sum(1)))
    for _ in range(rounds):
        share = np.clip((truth @ counts) / counts.sum(), 0.01, 0.99)
        of_vote = np.stack([[
            [(w[patterns[:, k] == v].sum() + 1) / (w.sum() + 3) for v in (-1, 0, 1)] for w in (counts * (1 - truth), counts * truth)]
            for k in range(patterns.shape[1])])
        odds = np.log(share / (1 - share))
        for k in range(patterns.shape[1]):
            odds = odds + np.log(of_vote[k, 1, patterns[:, k] + 1] / of_vote[k, 0, patterns[:, k] + 1])
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth, of_vote


def fit_classifier(found: DataFrame) -> list[float] | None:
    """Intercept and weights of the span classifier, from the ``spans`` of all texts; None without spans.

    The labelers' reliabilities give each pattern of votes a soft label.
    """
    each = found.select(F.explode("spans").alias("s")).select("s.*")
    table = each.groupBy("votes").count().collect()
    if not table:
        return None
    truth, _ = reliabilities(np.array([r["votes"] for r in table]), np.array([r["count"] for r in table], float))
    soft = found.sparkSession.createDataFrame(
        [(r["votes"], float(p)) for r, p in zip(table, truth, strict=True)], "votes array<int>, p double")
    # Equal inputs are counted first, so training works on few weighted rows.
    rated = (each.groupBy("votes", F.transform("x", lambda v: F.round(v, 1)).alias("x")).count()
             .join(F.broadcast(soft), "votes")
             .select(array_to_vector("x").alias("x"), F.explode(F.array(
                 F.struct(F.lit(1.0).alias("y"), (F.col("count") * F.col("p")).alias("w")),
                 F.struct(F.lit(0.0).alias("y"), (F.col("count") * (1 - F.col("p"))).alias("w")))).alias("t"))
             .select("x", "t.*"))
    model = LogisticRegression(featuresCol="x", labelCol="y", weightCol="w", regParam=1e-3).fit(rated)
    return [float(model.intercept), *map(float, model.coefficients.toArray())]


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and all candidate ``spans`` of each text, written once."""
    kind = docs.schema[id_col].dataType.simpleString()
    return stored(text_rows(docs, id_col, text_col).mapInArrow(_candidates, f"id {kind}, spans {_SPANS_DDL}"), "spans")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``base`` and ``added``, arrays of (kind, start, end).

    Kinds are positions in ``KINDS``; offsets count code points. A null text
    counts as empty and has no spans. Added spans never overlap base spans.
    """
    found = candidates(docs, id_col, text_col)
    fit = fit_classifier(found)
    weights = F.array(*map(F.lit, fit[1:])) if fit else None

    def accepted(s: Column) -> Column:
        if fit is None:
            return F.lit(False)
        return F.aggregate(F.zip_with(s["x"], weights, lambda a, b: a * b), F.lit(fit[0]), lambda a, b: a + b) >= 0

    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    base = F.filter("spans", lambda s: s["kind"] < STRICT)
    added = F.filter("spans", lambda s: (s["kind"] >= STRICT) & accepted(s) & ~F.exists(
        base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return found.select(F.col("id").alias(id_col), plain(base).alias("base"), plain(added).alias("added"))


def mask(text: str, fit: list[float] | None) -> str:
    """``text`` with each span of personal data replaced by its kind in angle brackets."""
    spans = strict_spans(text)
    for kind, start, end in loose_spans(text) if fit else ():
        x = features(text, kind, start, end, votes(text, kind, start, end))
        if fit[0] + sum(a * b for a, b in zip(fit[1:], x, strict=True)) >= 0:
            spans.append((kind, start, end))
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{KINDS[kind]}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` masked; other columns and null texts stay as they are."""
    fit = fit_classifier(candidates(docs, id_col, text_col))

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mask(t, fit), na_action="ignore")

    return docs.withColumn(text_col, masked(docs[text_col]))
