"""starmart: a PySpark warehouse for a chain of clothing shops.

It lands operational extracts in a raw layer, keeps type-1 and type-2
slowly changing dimensions with gap-free surrogate keys, loads a
line-level sales fact partitioned by date, and answers star-schema
reports.  Everything runs as Spark DataFrame jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
