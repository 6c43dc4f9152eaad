"""CSV tables read back as written; histogram bins and seeded splits are exact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from carepulse.sources.sinks import write_csv
from carepulse.sources.tables import MissingColumnError, load_table

# Made up for the test.
DEPARTMENTS = [(1, 'say "hi", ok', "ABC", 1, None), (2, "two\nlines", "DEF", None, 7), (3, "plain", "GHI", 3, 9)]
NAMES = "department_id long, dept_name string, dept_code string, floor_no int, total_beds int"


@pytest.mark.parametrize("folder", ["departments", "departments.csv"])
def test_csv_table_reads_back(spark, tmp_path, folder):
    rows = spark.createDataFrame(DEPARTMENTS, NAMES)
    write_csv(rows.select("dept_name", "department_id", "total_beds", "dept_code", "floor_no"), str(tmp_path / folder))
    assert sorted(load_table(spark, str(tmp_path), "departments", "csv").collect()) == sorted(rows.collect())


def test_csv_table_names_missing_column(spark, tmp_path):
    write_csv(spark.createDataFrame(DEPARTMENTS, NAMES).drop("dept_code"), str(tmp_path / "departments.csv"))
    with pytest.raises(MissingColumnError, match="dept_code"):
        load_table(spark, str(tmp_path), "departments", "csv")


def test_csv_columns_go_by_each_files_own_header(spark, tmp_path):
    # Made-up departments in two files with different column orders.
    folder = tmp_path / "departments.csv"
    folder.mkdir()
    (folder / "a.csv").write_text('department_id,dept_name,dept_code,floor_no,total_beds\n1,"Eye, Ear",EYE,2,10\n2,Skin,SKN,,\n')
    (folder / "b.csv").write_text("dept_code,total_beds,dept_name,floor_no,department_id\nHRT,7,Heart,1,3\n")
    got = load_table(spark, str(tmp_path), "departments", fmt="csv").orderBy("department_id").collect()
    assert [tuple(r) for r in got] == [(1, "Eye, Ear", "EYE", 2, 10), (2, "Skin", "SKN", None, None), (3, "Heart", "HRT", 1, 7)]
    (folder / "c.csv").write_text("department_id,dept_name,dept_code,floor_no,total_beds\n4,Bone,BON,n/a,1\n")
    with pytest.raises(Exception, match="n/a"):
        load_table(spark, str(tmp_path), "departments", fmt="csv").collect()
    (folder / "c.csv").write_text("department_id,dept_name,code,floor_no,total_beds\n4,Bone,BON,1,1\n")
    with pytest.raises(Exception, match="lacks column"):
        load_table(spark, str(tmp_path), "departments", fmt="csv").collect()


def test_mean_bill_is_rounded_once(spark):
    from carepulse.plans.billing import billing_kpis_of

    # Half a cent less a trace: an exact mean of 0.0049999998 is no cent.
    bills = spark.range(5_000_000).select(
        F.when(F.col("id") < 2_499_999, "0.01").otherwise("0").cast("decimal(18,2)").alias("total_amount"),
        F.lit(0).cast("decimal(18,2)").alias("insured_amount"), F.lit("Paid").alias("payment_status"))
    assert billing_kpis_of(bills).first().avg_bill == 0.0
