"""Reference SQL for the dimensions, for checking the Spark builds in DuckDB or Spark SQL.

Each type-2 query states the replay's result directly: a version per run of
consecutive landing days with equal tracked values ("gaps and islands"),
numbered by start day, inserts before updates, then key.
"""

from __future__ import annotations

CUSTOMER_FLAT_SQL = """
SELECT s.customerID AS customer_id, s.firstName || ' ' || s.lastName AS fullname,
       s.phone, s.email, c.city, co.country, s.snapshotDate
FROM (SELECT DISTINCT * FROM shopper) s
LEFT JOIN city c ON s.cityID = c.cityID
LEFT JOIN country co ON c.countryID = co.countryID
"""

EMPLOYEE_FLAT_SQL = """
SELECT e.employeeID AS employee_id, e.firstName || ' ' || e.lastName AS fullname,
       e.position, e.email, e.phone, b.branchName AS branch_name, e.hireDate AS hire_date,
       e.snapshotDate
FROM (SELECT DISTINCT * FROM employee) e
LEFT JOIN (SELECT DISTINCT branchID, snapshotDate, branchName FROM branch) b
  ON e.branchID = b.branchID AND e.snapshotDate = b.snapshotDate
"""

BRANCH_FLAT_SQL = """
SELECT b.branchID AS branch_id, b.phone, b.email, b.branchName AS branch_name, a.address,
       a.postalCode AS postal_code, a.district, c.city, co.country, b.snapshotDate
FROM (SELECT DISTINCT * FROM branch) b
LEFT JOIN address a ON b.addressID = a.addressID
LEFT JOIN city c ON a.cityID = c.cityID
LEFT JOIN country co ON c.countryID = co.countryID
"""

PRODUCT_FLAT_SQL = """
SELECT p.productID AS product_id, p.productName AS product_name,
       p.originalPrice AS original_price, p.sellingPrice AS selling_price, p.avail,
       p.productSize AS product_size, p.productLine AS product_line,
       cl.colorName AS color_name, ct.categoryName AS category_name,
       pc.categoryName AS parent_category_name, p.snapshotDate
FROM (SELECT DISTINCT * FROM product) p
LEFT JOIN color cl ON p.colorID = cl.colorID
LEFT JOIN category ct ON p.categoryID = ct.categoryID
LEFT JOIN category pc ON ct.parentCategoryID = pc.categoryID
"""


def type2_history_sql(flat_sql: str, source: str, key: str, sk: str,
                      attributes: list[str], tracked: list[str]) -> str:
    """SQL for the type-2 history of ``flat_sql`` over the landing days of ``source``."""
    lags = ", ".join(f"lag({c}) OVER k AS prev_{c}" for c in tracked)
    differs = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in tracked)
    return f"""
WITH days AS (
  SELECT d, row_number() OVER (ORDER BY d) - 1 AS i, count(*) OVER () - 1 AS last_i
  FROM (SELECT DISTINCT snapshotDate AS d FROM {source} WHERE snapshotDate IS NOT NULL)
),
flat AS ({flat_sql}),
r AS (SELECT flat.*, days.i, days.last_i FROM flat JOIN days ON flat.snapshotDate = days.d),
w AS (SELECT *, lag(i) OVER k AS prev_i, {lags} FROM r
      WINDOW k AS (PARTITION BY {key} ORDER BY i)),
s AS (SELECT *, (prev_i IS NULL OR prev_i <> i - 1) AS absent_before,
             (prev_i IS NULL OR prev_i <> i - 1 OR {differs}) AS starts FROM w),
g AS (SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END)
                  OVER (PARTITION BY {key} ORDER BY i) AS vn FROM s),
v AS (SELECT {key} AS v_key, vn AS v_vn, max(i) AS end_i FROM g GROUP BY {key}, vn)
SELECT CAST(row_number() OVER (ORDER BY g.i, CASE WHEN g.absent_before THEN 0 ELSE 1 END,
                                        g.{key}) AS BIGINT) AS {sk},
       g.{key}, {", ".join("g." + a for a in attributes)},
       g.snapshotDate AS effective_date,
       CASE WHEN v.end_i < g.last_i THEN (SELECT d FROM days WHERE days.i = v.end_i + 1)
            ELSE DATE '9999-12-31' END AS expiration_date,
       CAST(CASE WHEN v.end_i < g.last_i THEN 0 ELSE 1 END AS INTEGER) AS current_flag
FROM g JOIN v ON g.{key} = v.v_key AND g.vn = v.v_vn
WHERE g.starts
"""


DIM_CUSTOMER_SQL = type2_history_sql(
    CUSTOMER_FLAT_SQL, "shopper", "customer_id", "customer_sk",
    ["fullname", "phone", "email", "city", "country"],
    ["phone", "email", "city", "country"])

DIM_EMPLOYEE_SQL = type2_history_sql(
    EMPLOYEE_FLAT_SQL, "employee", "employee_id", "employee_sk",
    ["fullname", "position", "email", "phone", "branch_name", "hire_date"],
    ["position", "phone", "email", "branch_name"])

DIM_BRANCH_SQL = type2_history_sql(
    BRANCH_FLAT_SQL, "branch", "branch_id", "branch_sk",
    ["phone", "email", "branch_name", "address", "postal_code", "district", "city", "country"],
    ["phone", "email", "branch_name", "address", "postal_code", "district", "city", "country"])

DIM_PRODUCT_SQL = type2_history_sql(
    PRODUCT_FLAT_SQL, "product", "product_id", "product_sk",
    ["product_name", "original_price", "selling_price", "avail", "product_size", "product_line",
     "color_name", "category_name", "parent_category_name"],
    ["product_name", "original_price", "selling_price", "avail", "product_size", "product_line",
     "color_name", "category_name", "parent_category_name"])

# Type 1 keeping absent promotions: numbered by first appearance, values of the last one.
DIM_PROMOTION_KEEP_SQL = """
WITH p AS (SELECT DISTINCT * FROM promotion WHERE snapshotDate IS NOT NULL),
f AS (SELECT promotionID, min(snapshotDate) AS first_day, max(snapshotDate) AS last_day
      FROM p GROUP BY promotionID)
SELECT CAST(row_number() OVER (ORDER BY f.first_day, f.promotionID) AS BIGINT) AS promotion_sk,
       p.promotionID AS promotion_id, p.promotionName AS promotion_name,
       p.promotionDescription AS promotion_description, p.startDate AS start_date,
       p.endDate AS end_date, p.adsMediaType AS ads_media_type, p.promotionType AS promotion_type
FROM p JOIN f ON p.promotionID = f.promotionID AND p.snapshotDate = f.last_day
"""

PROMOTION_FLAT_SQL = """
SELECT promotionID AS promotion_id, promotionName AS promotion_name,
       promotionDescription AS promotion_description, startDate AS start_date,
       endDate AS end_date, adsMediaType AS ads_media_type, promotionType AS promotion_type,
       snapshotDate
FROM (SELECT DISTINCT * FROM promotion)
"""


def change_counts_sql(dimension: str, flat_sql: str, source: str, key: str,
                      tracked: list[str]) -> str:
    """SQL for per-day inserts, updates, deletes and unchanged keys of one dimension."""
    lags = ", ".join(f"lag({c}) OVER k AS prev_{c}" for c in tracked)
    differs = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in tracked)
    return f"""
SELECT * FROM (
WITH days AS (
  SELECT d, row_number() OVER (ORDER BY d) - 1 AS i
  FROM (SELECT DISTINCT snapshotDate AS d FROM {source} WHERE snapshotDate IS NOT NULL)
),
flat AS ({flat_sql}),
r AS (SELECT flat.*, days.i FROM flat JOIN days ON flat.snapshotDate = days.d),
w AS (SELECT *, lag(i) OVER k AS prev_i, lead(i) OVER k AS next_i, {lags} FROM r
      WINDOW k AS (PARTITION BY {key} ORDER BY i)),
lab AS (SELECT i,
               CASE WHEN prev_i IS NULL OR prev_i <> i - 1 THEN 'insert'
                    WHEN {differs} THEN 'update' ELSE 'same' END AS label,
               (next_i IS NULL OR next_i <> i + 1) AND i < (SELECT max(i) FROM days) AS gone
        FROM w)
SELECT '{dimension}' AS dimension, days.d AS snapshot_date,
       CAST(count(lab.i) FILTER (WHERE lab.label = 'insert') AS BIGINT) AS inserts,
       CAST(count(lab.i) FILTER (WHERE lab.label = 'update') AS BIGINT) AS updates,
       CAST((SELECT count(*) FROM lab g WHERE g.gone AND g.i + 1 = days.i) AS BIGINT) AS deletes,
       CAST(count(lab.i) FILTER (WHERE lab.label = 'same') AS BIGINT) AS nochange
FROM days LEFT JOIN lab ON lab.i = days.i
GROUP BY days.d, days.i)
"""


DAILY_CHANGE_COUNTS_SQL = " UNION ALL ".join([
    change_counts_sql("customer", CUSTOMER_FLAT_SQL, "shopper", "customer_id",
                      ["phone", "email", "city", "country"]),
    change_counts_sql("employee", EMPLOYEE_FLAT_SQL, "employee", "employee_id",
                      ["position", "phone", "email", "branch_name"]),
    change_counts_sql("branch", BRANCH_FLAT_SQL, "branch", "branch_id",
                      ["phone", "email", "branch_name", "address", "postal_code", "district",
                       "city", "country"]),
    change_counts_sql("product", PRODUCT_FLAT_SQL, "product", "product_id",
                      ["product_name", "original_price", "selling_price", "avail",
                       "product_size", "product_line", "color_name", "category_name",
                       "parent_category_name"]),
    change_counts_sql("promotion", PROMOTION_FLAT_SQL, "promotion", "promotion_id",
                      ["promotion_name", "promotion_description", "start_date", "end_date",
                       "ads_media_type", "promotion_type"]),
])
