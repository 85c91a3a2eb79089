"""Reports over stays, messages, beds and dispositions against reference SQL, and the promise of the research extract."""

from __future__ import annotations

import pytest

from caretrail.operators.encounters import hl7_encounters
from caretrail.plans import inputs, wards
from tests.compare import assert_same, duck

CASES = [
    (wards.hl7_encounters, wards.HL7_ENCOUNTERS_SQL),
    (wards.bed_occupancy_rate, wards.BED_OCCUPANCY_RATE_SQL),
    (wards.recovery_rates_by_category, wards.RECOVERY_RATES_BY_CATEGORY_SQL),
    (wards.source_reconciliation, wards.SOURCE_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    result = job(spark, odd_dir)
    columns = ", ".join(result.columns)
    assert assert_same(result, duck(odd_dir), f"SELECT {columns} FROM ({sql})") > 0


def test_extract_releases_less_as_k_grows(spark, odd_dir):
    released = [wards.research_extract(spark, odd_dir, k).count() for k in (1, 2, 5)]
    assert released[0] == inputs.stays(spark, odd_dir).count()
    assert released == sorted(released, reverse=True)


def test_message_texts_are_not_aggregated(spark, odd_dir):
    plan = hl7_encounters(inputs.hl7(spark, odd_dir))._jdf.queryExecution().executedPlan().toString()
    above, _ = plan.split("Window [row_number()")
    assert "text#" not in above and "message#" not in above
