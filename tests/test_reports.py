"""Reports against their reference SQL on the odd tables (NULLs, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from caretrail.plans import reports
from tests.compare import assert_same, duck

CASES = [
    ("admission_trends_daily", reports.ADMISSION_TRENDS_DAILY_SQL),
    ("admission_trends_weekly", reports.ADMISSION_TRENDS_WEEKLY_SQL),
    ("admission_trends_monthly_filled", reports.ADMISSION_TRENDS_MONTHLY_FILLED_SQL),
    ("outcomes_by_category", reports.OUTCOMES_BY_CATEGORY_SQL),
    ("readmission_rates_rollup", reports.READMISSION_RATES_ROLLUP_SQL),
    ("readmission_within_30_days", reports.READMISSION_WITHIN_30_DAYS_SQL),
    ("readmission_chains", reports.READMISSION_CHAINS_SQL),
    ("overlapping_stays", reports.OVERLAPPING_STAYS_SQL),
    ("daily_census", reports.DAILY_CENSUS_SQL),
    ("bed_days_by_month", reports.BED_DAYS_BY_MONTH_SQL),
    ("rolling_30_day_admissions", reports.ROLLING_30_DAY_ADMISSIONS_SQL),
    ("admission_day_anomalies", reports.ADMISSION_DAY_ANOMALIES_SQL),
    ("top_diagnoses_by_department", reports.TOP_DIAGNOSES_BY_DEPARTMENT_SQL),
    ("frequent_admitters", reports.FREQUENT_ADMITTERS_SQL),
    ("gender_mix_by_department", reports.GENDER_MIX_BY_DEPARTMENT_SQL),
    ("doctor_workload_monthly", reports.DOCTOR_WORKLOAD_MONTHLY_SQL),
    ("los_distribution", reports.LOS_DISTRIBUTION_SQL),
    ("los_percentiles", reports.LOS_PERCENTILES_SQL),
    ("diagnosis_description_conflicts", reports.DIAGNOSIS_DESCRIPTION_CONFLICTS_SQL),
    ("stratified_review_sample", reports.STRATIFIED_REVIEW_SAMPLE_SQL),
    ("age_band_admissions", reports.AGE_BAND_ADMISSIONS_SQL),
    ("quality_report", reports.QUALITY_REPORT_SQL),
    ("late_arrival_report", reports.LATE_ARRIVAL_REPORT_SQL),
    ("correction_history", reports.CORRECTION_HISTORY_SQL),
    ("within_file_conflicts", reports.WITHIN_FILE_CONFLICTS_SQL),
    ("same_day_multi_hospital", reports.SAME_DAY_MULTI_HOSPITAL_SQL),
    ("hospital_feed_freshness", reports.HOSPITAL_FEED_FRESHNESS_SQL),
    ("hl7_feed_profile", reports.HL7_FEED_PROFILE_SQL),
    ("masking_verification", reports.MASKING_VERIFICATION_SQL),
    ("quarantine_rows", reports.QUARANTINE_ROWS_SQL),
    ("transfer_episodes", reports.TRANSFER_EPISODES_SQL),
]


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd_dir, odd_duck, name, sql):
    assert_same(getattr(reports, name)(spark, odd_dir), odd_duck, sql)


def test_linkage_matches_union_find(spark, odd_dir):
    import hashlib

    feed = spark.read.parquet(f"{odd_dir}/admission_feed.parquet").where("patient_id IS NOT NULL").collect()

    def norm(x):
        return None if x is None else x.strip(" ").lower()

    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    owner = {}
    for r in feed:
        node = hashlib.sha256(r.patient_id.encode()).hexdigest()
        parent.setdefault(node, node)
        keys = []
        if norm(r.first_name) is not None and norm(r.last_name) is not None and r.date_of_birth is not None:
            keys.append(("n", norm(r.first_name), norm(r.last_name), r.date_of_birth))
        if norm(r.email) is not None:
            keys.append(("e", norm(r.email)))
        for k in keys:
            if k in owner:
                a, b = find(node), find(owner[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = node
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in reports.patient_record_linkage(spark, odd_dir).collect()}
    assert got == expected
