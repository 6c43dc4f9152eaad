"""Every report with a reference SQL statement must return the same rows as DuckDB.

Reports are found by convention: a plan module function ``name(spark, data_dir)``
paired with a module constant ``NAME_SQL``. Each runs over the regular tables
and over the small odd copy that carries nulls, repeated rows and dangling keys.
"""

from __future__ import annotations

import importlib
import os

import pytest

from oracle import assert_same_rows

MODULES = [
    "carepulse.plans.visits", "carepulse.plans.billing", "carepulse.plans.claims", "carepulse.plans.patients",
    "carepulse.plans.views", "carepulse.plans.checks", "carepulse.plans.baselines", "carepulse.plans.tables",
    "carepulse.plans.quarantine", "carepulse.plans.features", "carepulse.plans.summary", "carepulse.streaming.claims",
    "carepulse.plans.capacity", "carepulse.plans.claim_flow", "carepulse.plans.dashboard",
    "carepulse.plans.overlaps", "carepulse.plans.departments", "carepulse.streaming.overdue",
]


def _reports():
    found = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if callable(getattr(mod, name, None)):
                    found.append((m, name))
    return sorted(found)


REPORTS = _reports()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_report_matches_sql(spark, data_root, folder, module, name):
    mod = importlib.import_module(module)
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(mod, name)(spark, data_dir), getattr(mod, name.upper() + "_SQL"), data_dir)


def test_every_report_found():
    assert len(REPORTS) >= 40


def test_payment_mode_labels_fold_case_and_spaces(spark):
    from carepulse.plans.billing import payment_mode_label

    # Made-up mode texts, spelled the ways bills arrive.
    texts = [" cash ", "CARD", "upi ", "Insurance", "mixed", "", "   ", None, "cheque"]
    df = spark.createDataFrame([(t,) for t in texts], "payment_mode string")
    got = [r[0] for r in df.select(payment_mode_label()).collect()]
    assert got == ["Cash", "Card", "UPI", "Insurance", "Mixed", "Unknown", "Unknown", "Unknown", "Other"]


def test_registered_views_answer_sql(spark, sf001):
    from carepulse.plans import views

    names = views.register_views(spark, sf001)
    assert {"appointments", "appointment_details", "claim_summary"} <= set(names)
    got = spark.sql("SELECT count(*) FROM appointment_details").first()[0]
    assert got == views.appointment_details(spark, sf001).count()
    busy = spark.sql(
        "SELECT doctor_id, sum(total_appointments) AS n FROM doctor_daily_workload GROUP BY doctor_id"
    ).count()
    assert busy > 0
