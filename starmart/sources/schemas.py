"""Declared schemas of the source tables and of the star schema.

Sources are always read with these schemas instead of inferring one, so a
column that looks numeric (postal codes, hex colour codes) stays text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "country": _schema(("countryID", L), ("country", S)),
    "city": _schema(("cityID", L), ("city", S), ("countryID", L)),
    "color": _schema(("colorID", S), ("colorName", S), ("rgbCode", S), ("hexCode", S)),
    "category": _schema(("categoryID", S), ("categoryName", S), ("parentCategoryID", S)),
    "address": _schema(
        ("addressID", L), ("address", S), ("address2", S), ("district", S),
        ("cityID", L), ("postalCode", S),
    ),
    "branch": _schema(
        ("branchID", S), ("branchName", S), ("phone", S), ("email", S),
        ("addressID", L), ("snapshotDate", D),
    ),
    "employee": _schema(
        ("employeeID", S), ("firstName", S), ("lastName", S), ("email", S), ("phone", S),
        ("position", S), ("hireDate", D), ("managerID", S), ("branchID", S), ("snapshotDate", D),
    ),
    "shopper": _schema(
        ("customerID", S), ("firstName", S), ("lastName", S), ("phone", S), ("email", S),
        ("cityID", L), ("snapshotDate", D),
    ),
    "product": _schema(
        ("productID", S), ("productName", S), ("productDescription", S),
        ("originalPrice", T.DecimalType(10, 2)), ("sellingPrice", T.DecimalType(10, 2)),
        ("avail", S), ("productSize", S), ("productLine", S), ("colorID", S),
        ("categoryID", S), ("snapshotDate", D),
    ),
    "promotion": _schema(
        ("promotionID", S), ("promotionName", S), ("promotionDescription", S),
        ("startDate", D), ("endDate", D), ("adsMediaType", S), ("promotionType", S),
        ("snapshotDate", D),
    ),
    "sale_order": _schema(
        ("orderID", S), ("promotionID", S), ("customerID", S), ("employeeID", S),
        ("branchID", S), ("orderDate", D), ("totalAmount", T.DecimalType(25, 2)),
    ),
    "order_detail": _schema(
        ("orderDetailID", L), ("orderID", S), ("productID", S), ("quantity", I),
        ("discount", T.DecimalType(5, 2)), ("unitPrice", T.DecimalType(15, 2)),
        ("subTotal", T.DecimalType(20, 2)),
    ),
}

# Daily full-snapshot tables and their natural key (always the first column).
SNAPSHOT_TABLES: dict[str, str] = {
    "branch": "branchID",
    "employee": "employeeID",
    "shopper": "customerID",
    "product": "productID",
    "promotion": "promotionID",
}

# Lookup tables that are landed whole on every run.
LOOKUP_TABLES: tuple[str, ...] = ("country", "city", "address", "color", "category")

MASTER_TABLES: tuple[str, ...] = LOOKUP_TABLES + tuple(SNAPSHOT_TABLES)

VALIDITY = (("effective_date", D), ("expiration_date", D), ("current_flag", I))

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_customer": _schema(
        ("customer_sk", L), ("customer_id", S), ("fullname", S), ("phone", S), ("email", S),
        ("city", S), ("country", S), *VALIDITY,
    ),
    "dim_employee": _schema(
        ("employee_sk", L), ("employee_id", S), ("fullname", S), ("position", S), ("email", S),
        ("phone", S), ("branch_name", S), ("hire_date", D), *VALIDITY,
    ),
    "dim_branch": _schema(
        ("branch_sk", L), ("branch_id", S), ("phone", S), ("email", S), ("branch_name", S),
        ("address", S), ("postal_code", S), ("district", S), ("city", S), ("country", S),
        *VALIDITY,
    ),
    "dim_product": _schema(
        ("product_sk", L), ("product_id", S), ("product_name", S),
        ("original_price", T.DecimalType(10, 2)), ("selling_price", T.DecimalType(10, 2)),
        ("avail", S), ("product_size", S), ("product_line", S), ("color_name", S),
        ("category_name", S), ("parent_category_name", S), *VALIDITY,
    ),
    "dim_promotion": _schema(
        ("promotion_sk", L), ("promotion_id", S), ("promotion_name", S),
        ("promotion_description", S), ("start_date", D), ("end_date", D),
        ("ads_media_type", S), ("promotion_type", S),
    ),
    "dim_date": _schema(
        ("date_key", I), ("full_date", D), ("day_of_week", I), ("day_num_in_month", I),
        ("day_num_overall", I), ("day_name", S), ("day_abbr", S), ("weekend_flag", S),
        ("week_num_in_year", I), ("week_num_overall", I), ("week_begin_date", D),
        ("week_begin_date_key", I), ("month", I), ("month_num_overall", I), ("month_name", S),
        ("month_abbr", S), ("quarter", I), ("year", I), ("year_month", I), ("fiscal_month", I),
        ("fiscal_quarter", I), ("fiscal_year", I), ("month_end_flag", S), ("day_year_ago", D),
    ),
    "fct_sale": _schema(
        ("date_key", I), ("employee_sk", L), ("customer_sk", L), ("product_sk", L),
        ("branch_sk", L), ("promotion_sk", L), ("quantity", I),
        ("discount", T.DecimalType(10, 2)), ("unit_price", T.DecimalType(15, 2)),
        ("sub_total", T.DecimalType(20, 2)),
    ),
}

FACT_COLUMNS = [f.name for f in STAR_SCHEMAS["fct_sale"].fields]
