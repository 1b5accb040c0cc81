"""Jobs on the stored warehouse, checked by their laws and against SQL over the source tables."""

import pytest
from starmart.plans.accounts import link_accounts, linked_customers
from starmart.plans.loads import backfill_range
from starmart.sources.tables import Sources
from tests.conftest import data_dir, duckdb_rows

#: Sales of landing days with values of the day's own snapshots.
SALES_BY_SNAPSHOT = """
WITH line AS (SELECT DISTINCT * FROM order_detail),
c AS (SELECT DISTINCT customerID, snapshotDate FROM shopper),
p AS (SELECT DISTINCT productID, snapshotDate, productLine FROM product),
m AS (SELECT DISTINCT promotionID, snapshotDate, promotionType FROM promotion)
SELECT CAST(strftime(o.orderDate, '%Y%m%d') AS INTEGER), o.orderDate, c.customerID, p.productID,
       m.promotionID, m.promotionType, l.quantity, l.subTotal
FROM sale_order o LEFT JOIN line l ON l.orderID = o.orderID
LEFT JOIN c ON c.customerID = o.customerID AND c.snapshotDate = o.orderDate
LEFT JOIN p ON p.productID = l.productID AND p.snapshotDate = o.orderDate
LEFT JOIN m ON m.promotionID = o.promotionID AND m.snapshotDate = o.orderDate
WHERE o.orderDate IN (SELECT snapshotDate FROM shopper)
"""
ALL_SALES = """
SELECT CAST(strftime(o.orderDate, '%Y%m%d') AS INTEGER), l.quantity, l.subTotal
FROM sale_order o LEFT JOIN (SELECT DISTINCT * FROM order_detail) l ON l.orderID = o.orderID
"""


def test_empty_range_loads_nothing(spark, tmp_path):
    assert backfill_range(Sources(spark, data_dir("odd")), "2024-05-09", "2024-05-08", str(tmp_path)).count() == 0


def test_accounts_link_through_others(spark):
    # Made-up accounts: b shares a's address and c's number; f and g have nothing to share.
    rows = [("c", None, "+1 (22) 3"), ("b", " X@y.z\t", "12-23"), ("a", "x@Y.z", "9"), ("d", " ", "-"),
            ("e", "", None), ("f", None, None), ("g", "q", "77")]
    found = link_accounts(spark.createDataFrame(rows, "customerID string, email string, phone string"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1), ("f", "f", 1), ("g", "g", 1)]


def test_linked_customers_match_a_walk(spark):
    folder = data_dir("odd")
    rows = duckdb_rows(folder, "SELECT DISTINCT customerID, lower(trim(email)), regexp_replace(phone, '[^0-9]', '', 'g') "
                               "FROM shopper WHERE snapshotDate = (SELECT max(snapshotDate) FROM shopper)")
    up = {}

    def top(x):
        while up.setdefault(x, x) != x:
            x = up[x]
        return x

    for customer, email, phone in sorted(rows, key=repr):
        top(("c", customer))
        for other in [("e", email)] * bool(email) + [("p", phone)] * bool(phone):
            a, b = sorted((top(("c", customer)), top(other)))
            up[b] = a
    want = {r[0]: top(("c", r[0]))[1] for r in rows}
    assert {r.customer_id: r.group_id for r in linked_customers(spark, folder).collect()} == want
