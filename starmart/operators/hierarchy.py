"""Walking parent pointers (category trees, management chains) as iterated joins.

Each round joins the walks still going with the node table to take one step
up, so a round costs one join of the active walks, and the number of rounds
is the longest walk.  A walk stops at a NULL parent, at a parent that names
no node, or before revisiting a node of its own walk (a cycle).  Each
round's state is checkpointed, so the plan does not grow with the depth.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROOT, MISSING, CYCLE = "root", "missing", "cycle"


def walk_to_top(nodes: DataFrame, node_id: str, parent_id: str, label: str | None = None) -> DataFrame:
    """One row per node: where its walk up the parent pointers ends.

    Columns: ``start``, ``top`` (last node reached), ``steps`` (parent steps
    taken), ``stop`` (root, missing or cycle), ``visited`` (ids from start to
    top) and, with ``label``, ``labels`` (labels along the same walk).
    ``nodes`` must have one row per ``node_id``.
    """
    lab = F.col(label) if label else F.lit(None).cast("string")
    table = nodes.select(F.col(node_id).alias("_id"), F.col(parent_id).alias("_parent"),
                         lab.alias("_label"))
    state = table.select(
        F.col("_id").alias("start"), F.col("_id").alias("top"),
        F.col("_parent").alias("next"), F.lit(0).alias("steps"),
        F.array(F.col("_id")).alias("visited"), F.array(F.col("_label")).alias("labels"),
        F.lit(None).cast("string").alias("stop"),
    )
    done = []  # the walks that ended in each round
    while True:
        j = state.join(table, state["next"] == table["_id"], "left")
        stop = (
            F.when(F.col("next").isNull(), F.lit(ROOT))
            .when(F.col("_id").isNull(), F.lit(MISSING))
            .when(F.array_contains("visited", F.col("next")), F.lit(CYCLE))
        )
        j = j.withColumn("stop", stop).checkpoint(eager=True)
        done.append(j.where(F.col("stop").isNotNull()).select("start", "top", "steps", "visited", "labels", "stop"))
        state = j.where(F.col("stop").isNull()).select(
            "start", F.col("next").alias("top"), F.col("_parent").alias("next"),
            (F.col("steps") + 1).alias("steps"),
            F.concat("visited", F.array("next")).alias("visited"),
            F.concat("labels", F.array("_label")).alias("labels"),
            "stop",
        )
        if state.isEmpty():
            break
    return reduce(DataFrame.unionByName, done)
