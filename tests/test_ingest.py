"""Raw landing: rows landed equal rows read; slices; refusal of a bad day."""

import datetime as dt

import pytest

from starmart.plans import loads, pipeline
from starmart.sources.tables import Sources
from starmart.sources.warehouse import Warehouse
from tests.conftest import duckdb_rows, norm_rows


def test_master_snapshot_counts(spark, sf001, tmp_path):
    got = {r.table_name: r.row_count
           for r in loads.ingest_master_snapshots(spark, sf001, "2024-05-12",
                                                  root=str(tmp_path)).collect()}
    for t in ("country", "city", "color", "category", "address"):
        assert got[t] == duckdb_rows(sf001, f"SELECT count(*) FROM {t}")[0][0]
    for t in ("branch", "employee", "shopper", "product", "promotion"):
        assert got[t] == duckdb_rows(
            sf001, f"SELECT count(*) FROM {t} WHERE snapshotDate = DATE '2024-05-12'")[0][0]
    empty = {r.table_name: r.row_count
             for r in loads.ingest_master_snapshots(spark, sf001, "2030-01-01",
                                                    root=str(tmp_path)).collect()}
    assert empty["shopper"] == 0 and empty["country"] == got["country"]


def test_bad_days_are_rejected_before_reading(spark, sf001, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for bad in (None, "", "2024-13-01", dt.datetime(2024, 5, 1, 3)):
        with pytest.raises(ValueError):
            pipeline.ingest_master_snapshots(Sources(spark, sf001), wh, bad)


def test_slices(spark, sf001, tmp_path):
    orders = loads.ingest_daily_order_slice(spark, sf001, "2024-05-11", root=str(tmp_path))
    assert norm_rows(orders.collect()) == norm_rows(duckdb_rows(
        sf001, "SELECT * FROM sale_order WHERE orderDate = DATE '2024-05-11'"))
    lines = loads.ingest_daily_line_slice(spark, sf001, "2024-05-11", root=str(tmp_path))
    assert norm_rows(lines.collect()) == norm_rows(duckdb_rows(sf001, """
        SELECT * FROM order_detail WHERE orderID IN
        (SELECT orderID FROM sale_order WHERE orderDate = DATE '2024-05-11')"""))
