"""Find credentials in texts with SQL expressions only.

Three patterns give the base spans. A sliding-window entropy scan adds long
mixed strings that look random, unless an allow-list pattern explains them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.words import text_rows

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
# A class run matched greedily is always taken whole, so the least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
# Identifiers and placeholders that look random but open nothing.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|sample|placeholder|xxxx|abcdef|012345|123456",
    r"^(sha1|sha256|sha384|sha512)-",
    r"^[A-Za-z_=-]+[0-9]{1,4}$",
)


def match_spans(text: Column, pattern: str, kind: str, accept=None) -> Column:
    """Leftmost non-overlapping matches as an array of (start, kind_no, end), in code points.

    The pieces between the matches and the matches themselves give the
    offsets by running sums. ``accept`` tests a match's text.
    """
    zipped = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def step(acc: Column, x: Column) -> Column:
        start = acc["pos"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        ok = x["hit"].isNotNull() if accept is None else x["hit"].isNotNull() & accept(x["hit"])
        return F.struct(end.alias("pos"), F.when(ok, F.concat(acc["out"], span)).otherwise(acc["out"]).alias("out"))

    first = F.struct(F.lit(0).alias("pos"), empty.alias("out"))
    return F.when(text.rlike(pattern), F.aggregate(zipped, first, step, lambda acc: acc["out"])).otherwise(empty)


def window_entropy(token: Column, window: int) -> Column:
    """The largest Shannon entropy (bits) of any ``window`` characters of an ASCII string.

    Character counts change by one letter in and one letter out at each step,
    and with them the sum of c*log2(c).
    """
    letters = F.transform(F.filter(F.split(token, ""), lambda c: c != ""), F.ascii)
    pairs = F.arrays_zip(
        letters.alias("new"), F.concat(F.array_repeat(F.lit(None).cast("int"), window), letters).alias("old"))
    term = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))

    def step(acc: Column, x: Column) -> Column:
        new, old, counts = x["new"], x["old"], acc["counts"]
        same = new.eqNullSafe(old) | new.isNull()
        plus = F.coalesce(F.get(counts, new), F.lit(0))
        minus = F.coalesce(F.get(counts, old), F.lit(0))
        total = F.when(same, acc["sum"]).otherwise(
            acc["sum"] + term(plus + 1) - term(plus) + F.when(old.isNull(), 0.0).otherwise(term(minus - 1) - term(minus)))
        moved = F.when(same, counts).otherwise(F.transform(
            counts, lambda c, i: c + (i == new).cast("int") - F.coalesce(i == old, F.lit(False)).cast("int")))
        seen = acc["seen"] + new.isNotNull().cast("int")
        bits = F.lit(window).cast("double")
        best = F.when((seen >= window) & new.isNotNull(), F.greatest(acc["best"], F.log2(bits) - total / bits))
        return F.struct(moved.alias("counts"), total.alias("sum"), seen.alias("seen"),
                        F.coalesce(best, acc["best"]).alias("best"))

    first = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(0).alias("seen"), F.lit(0.0).alias("best"))
    return F.aggregate(pairs, first, step, lambda acc: acc["best"])


def looks_random(token: Column, window: int, hex_bits: float, other_bits: float) -> Column:
    """True for a string whose best window passes the limit of its character class and that no allowed pattern explains."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | token.rlike(pattern)
    limit = F.when(token.rlike("^[0-9a-fA-F]+$"), hex_bits).otherwise(other_bits)
    return F.when(allowed, False).otherwise(window_entropy(token, window) >= limit)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                 hex_bits: float = 2.9, other_bits: float = 3.6) -> DataFrame:
    """One row per row of ``docs``: its id and ``base`` and ``added``, arrays of (start, kind, end).

    Kinds are positions in ``KINDS``. A null text counts as empty and has no
    spans. Added spans never overlap base spans.
    """
    rows = text_rows(docs, id_col, text_col)
    text = F.col("text")
    assigned = match_spans(
        text, ASSIGN, "assign", lambda hit: F.length(F.regexp_extract(hit, "^" + ASSIGN, 2)) >= 6)
    base = F.sort_array(F.concat(assigned, match_spans(text, ACCESS, "access"), match_spans(text, HEX, "hex")))
    more = match_spans(text, CANDIDATE, "entropy", lambda t: looks_random(t, window, hex_bits, other_bits))
    free = F.filter("more", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return (rows.select("id", base.alias("base"), more.alias("more"))
            .select(F.col("id").alias(id_col), "base", free.alias("added")))


def span_text(spans: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    name = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
