"""HL7 extraction and the combined CSV + HL7 stays against reference SQL."""

from __future__ import annotations

import pytest

from caretrail.plans import messages
from tests.compare import assert_same, duck

CASES = [
    (messages.extract_hl7_admissions, messages.EXTRACT_HL7_ADMISSIONS_SQL, ()),
    (messages.combined_admissions, messages.COMBINED_ADMISSIONS_SQL, ("transformed_timestamp",)),
    (messages.combined_readmission_within_30_days, messages.COMBINED_READMISSION_WITHIN_30_DAYS_SQL, ()),
]


@pytest.mark.parametrize("job,sql,drop", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql, drop):
    assert assert_same(job(spark, odd_dir), duck(odd_dir), sql, drop) > 0
