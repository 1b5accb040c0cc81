"""Catalog registration over a loaded warehouse, and the partitioned fact rebuild."""

import os

import pytest

from starmart.plans import loads
from starmart.sources.tables import Sources


def test_rebuilt_fact_is_partitioned_by_date_key(spark, sf001):
    fact = loads.rebuild_sales_fact(spark, sf001)
    files = fact.inputFiles()
    assert files and all("/date_key=" in f for f in files)
    assert {os.path.basename(os.path.dirname(f)) for f in files} >= {"date_key=20240512"}
