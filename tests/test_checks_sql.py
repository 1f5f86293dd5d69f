"""Data-quality rule jobs against the rules evaluated by DuckDB over the models' own SQL."""

from __future__ import annotations

import pytest

from revmarts.plans import checks
from tests.conftest import assert_same_rows, duck_rows

CASES = [
    ("dq_not_null", checks.DQ_NOT_NULL_SQL),
    ("dq_unique", checks.DQ_UNIQUE_SQL),
    ("dq_accepted_values", checks.DQ_ACCEPTED_VALUES_SQL),
    ("quality_report", checks.QUALITY_REPORT_SQL),
    ("dq_relationships", checks.DQ_RELATIONSHIPS_SQL),
]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_rule_job_matches_sql(spark, data_dir, sample, name, sql):
    folder = f"{data_dir}/{sample}"
    assert_same_rows(getattr(checks, name)(spark, folder), duck_rows(folder, sql))
