"""Hierarchy walks against a plain Python walk, on real and made-up trees."""

import os

import pytest

from starmart.plans import hierarchies as h
from starmart.sources.tables import Sources


def python_walk(parent_of, start):
    seen = [start]
    cur = start
    while True:
        nxt = parent_of[cur]
        if nxt is None:
            return seen, "root"
        if nxt not in parent_of:
            return seen, "missing"
        if nxt in seen:
            return seen, "cycle"
        seen.append(nxt)
        cur = nxt


def test_category_paths_match_python_walk(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    cats = Sources(spark, folder).table("category").collect()
    parent = {r.categoryID: r.parentCategoryID for r in cats}
    name = {r.categoryID: r.categoryName for r in cats}
    got = {r.categoryID: r for r in h.category_paths(spark, folder).collect()}
    assert len(got) == len(cats)
    for cid in parent:
        seen, stop = python_walk(parent, cid)
        r = got[cid]
        assert r.root_id == seen[-1]
        assert r.depth == len(seen)
        assert r.is_complete == (stop == "root")
        names = [name[x] for x in reversed(seen)]
        assert r.path == (" > ".join(n for n in names if n is not None) if None in names
                          else " > ".join(names))


def test_management_chain_with_cycle_and_missing(spark, tmp_path):
    # made-up staff rows for the test: a chain, a two-person cycle and a dangling manager
    rows = [("E1", None), ("E2", "E1"), ("E3", "E2"), ("C1", "C2"), ("C2", "C1"), ("D1", "ZZ")]
    df = spark.createDataFrame(
        [(e, m, "2024-05-12") for e, m in rows], "employeeID string, managerID string, d string")
    df = df.selectExpr("employeeID", "cast(null as string) firstName", "cast(null as string) lastName",
                       "cast(null as string) email", "cast(null as string) phone",
                       "cast(null as string) position", "cast(null as date) hireDate", "managerID",
                       "cast(null as string) branchID", "cast(d as date) snapshotDate")
    df.write.parquet(str(tmp_path / "employee.parquet"))
    out = {r.employeeID: r for r in h.management_chains(spark, str(tmp_path)).collect()}
    assert (out["E3"].top_manager_id, out["E3"].levels, out["E3"].has_cycle) == ("E1", 2, False)
    assert (out["E1"].top_manager_id, out["E1"].levels) == ("E1", 0)
    assert (out["C1"].top_manager_id, out["C1"].levels, out["C1"].has_cycle) == ("C2", 1, True)
    assert (out["D1"].top_manager_id, out["D1"].levels, out["D1"].has_cycle) == ("D1", 0, False)


def test_management_chains_match_python_walk_on_odd_rows(spark):
    from tests.conftest import duckdb_rows

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = duckdb_rows(folder, """SELECT DISTINCT employeeID, managerID FROM employee
        WHERE snapshotDate = (SELECT max(snapshotDate) FROM employee)""")
    manager = dict(rows)
    got = {r.employeeID: r for r in h.management_chains(spark, folder).collect()}
    assert len(got) == len(manager)
    for emp in manager:
        seen, stop = python_walk(manager, emp)
        r = got[emp]
        assert (r.top_manager_id, r.levels, r.has_cycle) == (seen[-1], len(seen) - 1,
                                                              stop == "cycle")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_paths_and_catalogue_match_sql(spark, scale):
    from tests.conftest import assert_same_rows

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(h.category_paths(spark, folder), folder, h.CATEGORY_PATHS_SQL)
    assert_same_rows(h.current_product_catalogue(spark, folder), folder,
                     h.CURRENT_PRODUCT_CATALOGUE_SQL)
