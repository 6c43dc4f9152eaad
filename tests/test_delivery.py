"""A delivery of CSV files loads every readable row unchanged and keeps the others as text."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from carepulse.plans.delivery import load_delivery, split_rows
from carepulse.sources.tables import MissingColumnError

HEADER = "dept_code,total_beds,department_id,dept_name,floor_no\n"
# Made up for the test: quoting, line breaks, spaces and text that is empty, then rows that cannot be read.
GOOD = 'ABC,5,1,"say ""hi"", ok",\n"",,2,"two\nlines",3\n é ,7,3,plain,1\n'
BAD = """X,n/a,4,words for beds,1
X,1.5,5,half a bed,1
X,99999999999,6,too many beds,1
X,1,7,short
X,1,8,long,1,2
X,"",9,empty text,1
"""


def test_rows_load_unchanged_or_are_set_aside(spark, tmp_path):
    (tmp_path / "departments.csv").write_text(HEADER + GOOD + BAD, encoding="utf-8")
    typed, aside = split_rows(spark, str(tmp_path), "departments")
    assert sorted(map(tuple, typed.collect())) == [
        (1, 'say "hi", ok', "ABC", None, 5), (2, "two\nlines", "", 3, None), (3, "plain", " é ", 1, 7)]
    assert sorted(r["department_id"] for r in aside.collect()) == ["4", "5", "6", "7", "8", "9"]
    assert {r["total_beds"] for r in aside.collect()} == {"n/a", "1.5", "99999999999", "1", ""}
    totals = load_delivery(spark, str(tmp_path), ["departments"]).first()
    assert tuple(totals) == ("departments", 3, 6, 13, len('say "hi", ok' + "ABC" + "two\nlines" + "plain" + " é "))


def test_missing_file_and_column_are_named(spark, tmp_path):
    with pytest.raises(AnalysisException, match="doctors"):
        load_delivery(spark, str(tmp_path), ["doctors"])
    (tmp_path / "departments.csv").write_text("department_id,dept_name,dept_code,floor_no\n1,a,b,2\n")
    with pytest.raises(MissingColumnError, match="total_beds"):
        load_delivery(spark, str(tmp_path), ["departments"])
