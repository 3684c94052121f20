"""Audit jobs agree with their reference SQL on the small and the odd tables."""

import pytest

from tests.compare import check_against_sql
from wardline.plans import audits

CASES = [
    ("table_profile", audits.table_profile_job, audits.TABLE_PROFILE_SQL),
    ("null_counts", audits.null_counts_job, audits.NULL_COUNTS_SQL),
    ("placeholder_counts", audits.placeholder_counts_job, audits.PLACEHOLDER_COUNTS_SQL),
    ("duplicate_counts", audits.duplicate_counts_job, audits.DUPLICATE_COUNTS_SQL),
    ("category_consistency", audits.category_consistency_job, audits.CATEGORY_CONSISTENCY_SQL),
    ("id_format_audit", audits.id_format_audit_job, audits.ID_FORMAT_AUDIT_SQL),
    ("distinct_values", audits.distinct_values_job, audits.DISTINCT_VALUES_SQL),
    ("describe_numeric", audits.describe_numeric_job, audits.DESCRIBE_NUMERIC_SQL),
    ("date_parse_audit", audits.date_parse_audit_job, audits.DATE_PARSE_AUDIT_SQL),
    ("provider_audit", audits.provider_audit_job, audits.PROVIDER_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_audit_matches_reference_sql(spark, request, which, name, job, sql):
    source = request.getfixturevalue(which)
    check_against_sql(job(spark, source), sql, source)
