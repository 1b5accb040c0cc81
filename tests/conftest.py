import datetime as dt
import decimal
import math
import os

import pytest

from starmart.session import ensure_checkpoint_dir, local_session

TABLES = ["country", "city", "color", "category", "address", "branch", "employee", "shopper",
          "product", "promotion", "sale_order", "order_detail"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=4, app="starmart-tests")
    ensure_checkpoint_dir(s)
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.001")


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10] if type(v) is dt.date else v.isoformat()
    if hasattr(v, "item"):
        return norm_value(v.item())
    return v


def norm_rows(rows):
    out = [tuple(norm_value(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def duckdb_rows(folder: str, sql: str, tables=TABLES):
    import duckdb
    con = duckdb.connect()
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(df, folder: str, sql: str):
    got = norm_rows(df.collect())
    want = norm_rows(duckdb_rows(folder, sql))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
