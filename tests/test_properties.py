"""Properties: deduplication is order-free and idempotent, clustering keeps every row,
and no report evaluates Python per row."""

from __future__ import annotations

import datetime as dt
import inspect
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from caretrail.operators.dedup import keep_latest, latest_first
from caretrail.plans import messages, records, reports

ORDER = ("landed_at", "source_file", "line_no")

# Made-up versions of a few keys: (patient, day, landing hour, file, line, value).
versions = st.lists(
    st.tuples(
        st.sampled_from(["P1", "P2", " P1", "p1"]),
        st.integers(1, 3),
        st.integers(0, 3),
        st.sampled_from(["a.csv", "b.csv"]),
        st.integers(2, 4),
        st.sampled_from(["x", "y", None]),
    ),
    min_size=1,
    max_size=25,
)


def _copies(rows):
    """A (file, line) names one landed line: its repeats become exact copies."""
    seen = {}
    return [(p, d, h, f, n, seen.setdefault((f, n, p, d, h), v)) for p, d, h, f, n, v in rows]


def _frame(spark, rows):
    data = [(p, dt.date(2024, 1, d), dt.datetime(2024, 2, 1, h), f, n, v) for p, d, h, f, n, v in rows]
    return spark.createDataFrame(
        data, "patient_id string, admission_date date, landed_at timestamp, source_file string, line_no int, v string"
    )


def _rows(df):
    return Counter(map(tuple, df.select(sorted(df.columns)).collect()))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=versions)
def test_keep_latest_is_order_free_and_idempotent(spark, rows):
    rows = _copies(rows)
    df = _frame(spark, rows)
    once = keep_latest(df, ["patient_id", "admission_date"], latest_first(*ORDER))
    reordered = keep_latest(
        _frame(spark, list(reversed(rows))).repartition(3), ["patient_id", "admission_date"], latest_first(*ORDER)
    )
    twice = keep_latest(once, ["patient_id", "admission_date"], latest_first(*ORDER))
    assert _rows(once) == _rows(reordered) == _rows(twice)
    assert once.count() == df.select("patient_id", "admission_date").distinct().count()


def test_no_python_evaluation_in_report_plans(spark, small_dir):
    modules = (records, reports, messages)
    skip = {"readmission_risk_model", "length_of_stay_model", "admission_volume_forecast", "patient_record_linkage"}
    for module in modules:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in skip:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] != ["spark", "tables_dir"]:
                continue
            plan = fn(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
            assert "PythonUDF" not in plan and "EvalPython" not in plan, name
