"""Dimension builds: the day-by-day replay against reference SQL and the one-pass history."""

import pytest

from starmart.plans import dimension_sql, loads
from starmart.sources.tables import Sources
from tests.conftest import assert_same_rows

CASES = [
    ("customer", loads.build_dim_customer, dimension_sql.DIM_CUSTOMER_SQL),
    ("employee", loads.build_dim_employee, dimension_sql.DIM_EMPLOYEE_SQL),
    ("branch", loads.build_dim_branch, dimension_sql.DIM_BRANCH_SQL),
    ("product", loads.build_dim_product, dimension_sql.DIM_PRODUCT_SQL),
]


@pytest.mark.parametrize("dim,job,sql", CASES, ids=[c[0] for c in CASES])
def test_replay_matches_sql(spark, sf001, dim, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("dim", ["customer", "employee", "branch", "product"])
def test_one_pass_history_matches_sql(spark, sf001, dim):
    sql = {c[0]: c[2] for c in CASES}[dim]
    assert_same_rows(loads.dimension_history(Sources(spark, sf001), dim), sf001, sql)


def test_promotion_keep_matches_sql(spark, sf001):
    assert_same_rows(loads.build_dim_promotion_keep(spark, sf001), sf001,
                     dimension_sql.DIM_PROMOTION_KEEP_SQL)
