"""The five shop dimensions: their specs and how a source snapshot is flattened.

Flattening follows foreign keys with left joins, so a broken link gives
NULLs from there on and never drops the row.  Joins run before the
comparison, so renaming a city versions every customer in it.  The lookup
tables (country, city, address, colour, category) are small and are left to
Spark's size-checked broadcast choice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import full_name
from starmart.operators.merge import DimensionSpec
from starmart.sources.tables import Sources

CUSTOMER = DimensionSpec(
    name="dim_customer", key="customer_id", sk="customer_sk",
    attributes=("fullname", "phone", "email", "city", "country"),
    tracked=("phone", "email", "city", "country"),
)
EMPLOYEE = DimensionSpec(
    name="dim_employee", key="employee_id", sk="employee_sk",
    attributes=("fullname", "position", "email", "phone", "branch_name", "hire_date"),
    tracked=("position", "phone", "email", "branch_name"),
)
BRANCH = DimensionSpec(
    name="dim_branch", key="branch_id", sk="branch_sk",
    attributes=("phone", "email", "branch_name", "address", "postal_code", "district",
                "city", "country"),
    tracked=("phone", "email", "branch_name", "address", "postal_code", "district",
             "city", "country"),
)
PRODUCT = DimensionSpec(
    name="dim_product", key="product_id", sk="product_sk",
    attributes=("product_name", "original_price", "selling_price", "avail", "product_size",
                "product_line", "color_name", "category_name", "parent_category_name"),
    tracked=("product_name", "original_price", "selling_price", "avail", "product_size",
             "product_line", "color_name", "category_name", "parent_category_name"),
)
PROMOTION = DimensionSpec(
    name="dim_promotion", key="promotion_id", sk="promotion_sk",
    attributes=("promotion_name", "promotion_description", "start_date", "end_date",
                "ads_media_type", "promotion_type"),
    tracked=("promotion_name", "promotion_description", "start_date", "end_date",
             "ads_media_type", "promotion_type"),
    scd_type=1,
)

SPECS: dict[str, DimensionSpec] = {
    "customer": CUSTOMER, "employee": EMPLOYEE, "branch": BRANCH,
    "product": PRODUCT, "promotion": PROMOTION,
}

# Source snapshot table behind each dimension.
SOURCE_OF = {
    "customer": "shopper", "employee": "employee", "branch": "branch",
    "product": "product", "promotion": "promotion",
}


def with_city_country(rows: DataFrame, city_id: str, src: Sources) -> DataFrame:
    """``rows`` with the names ``city`` and ``country`` of a city id (NULL from a broken link on).

    Each lookup table is joined by itself: Spark knows its size and needn't shuffle the rows.
    """
    city = src.table("city").select(F.col("cityID").alias("_city_id"), "city", F.col("countryID").alias("_country_id"))
    country = src.table("country").select(F.col("countryID").alias("_cid"), "country")
    return rows.join(city, F.col(city_id) == F.col("_city_id"), "left").join(
        country, F.col("_country_id") == F.col("_cid"), "left").drop("_city_id", "_country_id", "_cid")


def flatten_customer(shopper: DataFrame, src: Sources) -> DataFrame:
    """Shopper rows → customer dimension attributes (keeps ``snapshotDate``)."""
    return with_city_country(shopper, "cityID", src).select(
        F.col("customerID").alias("customer_id"),
        full_name("firstName", "lastName").alias("fullname"),
        "phone", "email", "city", "country", "snapshotDate",
    )


def flatten_employee(employee: DataFrame, src: Sources) -> DataFrame:
    """Employee rows → attributes, with the shop name of the same snapshot day."""
    branch = (
        src.table("branch").select(
            F.col("branchID").alias("_bid"), F.col("snapshotDate").alias("_bday"), "branchName")
        .distinct()
    )
    joined = employee.join(
        branch,
        (employee["branchID"] == branch["_bid"]) & (employee["snapshotDate"] == branch["_bday"]),
        "left",
    )
    return joined.select(
        F.col("employeeID").alias("employee_id"),
        full_name("firstName", "lastName").alias("fullname"),
        "position", "email", "phone",
        F.col("branchName").alias("branch_name"),
        F.col("hireDate").alias("hire_date"),
        "snapshotDate",
    )


def flatten_branch(branch: DataFrame, src: Sources) -> DataFrame:
    """Branch rows → attributes with full address, city and country."""
    address = src.table("address").select(
        F.col("addressID").alias("_aid"), "address", "district",
        F.col("postalCode").alias("postal_code"), F.col("cityID").alias("_acity"))
    joined = with_city_country(branch.join(address, branch["addressID"] == address["_aid"], "left"), "_acity", src)
    return joined.select(
        F.col("branchID").alias("branch_id"), "phone", "email",
        F.col("branchName").alias("branch_name"),
        "address", "postal_code", "district", "city", "country", "snapshotDate",
    )


def category_with_parent(src: Sources) -> DataFrame:
    """categoryID → its name and its direct parent's name (NULL for roots)."""
    cat = src.table("category")
    parent = cat.select(F.col("categoryID").alias("_pid"),
                        F.col("categoryName").alias("parent_category_name"))
    return cat.join(parent, cat["parentCategoryID"] == parent["_pid"], "left").select(
        F.col("categoryID").alias("_cat_id"),
        F.col("categoryName").alias("category_name"), "parent_category_name")


def flatten_product(product: DataFrame, src: Sources) -> DataFrame:
    """Product rows → attributes with colour, category and parent category."""
    color = src.table("color").select(F.col("colorID").alias("_col_id"),
                                      F.col("colorName").alias("color_name"))
    cats = category_with_parent(src)
    joined = (
        product.join(color, product["colorID"] == color["_col_id"], "left")
        .join(cats, product["categoryID"] == cats["_cat_id"], "left")
    )
    return joined.select(
        F.col("productID").alias("product_id"),
        F.col("productName").alias("product_name"),
        F.col("originalPrice").alias("original_price"),
        F.col("sellingPrice").alias("selling_price"),
        "avail",
        F.col("productSize").alias("product_size"),
        F.col("productLine").alias("product_line"),
        "color_name", "category_name", "parent_category_name", "snapshotDate",
    )


def flatten_promotion(promotion: DataFrame, src: Sources) -> DataFrame:
    """Promotion rows → snake-case attributes."""
    return promotion.select(
        F.col("promotionID").alias("promotion_id"),
        F.col("promotionName").alias("promotion_name"),
        F.col("promotionDescription").alias("promotion_description"),
        F.col("startDate").alias("start_date"),
        F.col("endDate").alias("end_date"),
        F.col("adsMediaType").alias("ads_media_type"),
        F.col("promotionType").alias("promotion_type"),
        "snapshotDate",
    )


FLATTEN = {
    "customer": flatten_customer, "employee": flatten_employee, "branch": flatten_branch,
    "product": flatten_product, "promotion": flatten_promotion,
}


def flattened_snapshot(src: Sources, dim: str, day: dt.date | None = None) -> DataFrame:
    """Distinct source rows of one day (or all days), flattened for ``dim``.

    Keeps ``snapshotDate`` so that all days can be processed in one pass.
    """
    rows = src.snapshot(SOURCE_OF[dim], day)
    return FLATTEN[dim](rows, src)
