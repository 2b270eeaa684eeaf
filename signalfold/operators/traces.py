"""Trace trees from flat span rows.

:func:`span_tree` keeps for every span the chain of spans from it upwards and the next parent to go on with. Each round joins
the open chains to the chain of that parent, so chains double in length and the rounds grow with the logarithm of the depth. A
chain ends at a span with no parent id or at a parent that was never exported (an orphan). A chain that holds a span twice runs in
a loop: it is cut before the repeat, and the span reached last becomes the root. The lineage is cut with ``checkpoint()`` after
every round, in the cluster's shared ``spark.checkpoint.dir``. Joins are on the unique span key, so a large trace spreads over
tasks like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_spans(spans: DataFrame) -> DataFrame:
    """One row per (trace_id, span_id): exact duplicate exports counted once."""
    return spans.select("trace_id", "span_id", "parent_span_id", "start_ns").dropDuplicates(["trace_id", "span_id"])


def span_chains(spans: DataFrame) -> DataFrame:
    """Every distinct span with ``chain``, the span ids from it up to its root, and a flag for orphans."""
    nodes = distinct_spans(spans)
    present = nodes.select("trace_id", F.col("span_id").alias("parent_span_id"), F.lit(True).alias("found"))
    names_parent = F.coalesce(F.col("parent_span_id") != "", F.lit(False))
    chains = nodes.join(present, ["trace_id", "parent_span_id"], "left").select(
        "trace_id", "span_id", "parent_span_id", "start_ns",
        (names_parent & F.col("found").isNull()).alias("orphan"),
        F.array("span_id").alias("chain"),
        F.when(names_parent & F.col("found"), F.col("parent_span_id")).alias("next"),
    ).checkpoint()
    while not (still_open := chains.where(F.col("next").isNotNull())).isEmpty():
        onward = chains.select("trace_id", F.col("span_id").alias("next"), F.col("chain").alias("more"), F.col("next").alias("after"))
        longer = still_open.join(onward, ["trace_id", "next"]).withColumn("whole", F.concat("chain", "more"))
        once = F.array_distinct("whole")  # after the first repeat a chain only repeats
        longer = longer.select(
            "trace_id", "span_id", "parent_span_id", "start_ns", "orphan", once.alias("chain"),
            F.when(F.size(once) == F.size("whole"), F.col("after")).alias("next"))
        chains = chains.where(F.col("next").isNull()).unionByName(longer).checkpoint()
    return chains.drop("next")


def span_tree(spans: DataFrame) -> DataFrame:
    """Every distinct span placed in its trace tree: depth, root, path of span ids, offset from the root and an orphan flag."""
    chains = span_chains(spans)
    roots = distinct_spans(spans).select("trace_id", F.col("span_id").alias("root_span_id"), F.col("start_ns").alias("root_ns"))
    return chains.withColumn("root_span_id", F.element_at("chain", -1)).join(roots, ["trace_id", "root_span_id"], "left").select(
        "trace_id", "span_id", "parent_span_id",
        (F.size("chain") - 1).cast("int").alias("depth"),
        "root_span_id",
        F.array_join(F.reverse("chain"), "/").alias("path"),
        ((F.col("start_ns") - F.col("root_ns")) / 1e6).alias("offset_ms"),
        "orphan",
    )
