"""A mergeable relative-error quantile sketch (DDSketch with uniform collapsing, as in UDDSketch).

A positive value ``x`` falls in bucket ``i = ceil(log_γ x)`` with ``γ = (1 + α)/(1 − α)``; zeros are
counted apart; nulls are skipped and negative values are not accepted. The estimate for bucket ``i``
is ``2γ^i/(γ + 1)``, within relative error ``α`` of every value in it. When a sketch holds more than
``max_buckets`` buckets it is collapsed uniformly: level ``k`` maps ``i → ceil(i / 2^k)`` and
``γ → γ^(2^k)``, so ``α`` grows to ``2α/(1 + α²)`` per level. Two sketches merge by lifting both to the
higher level and adding counts, so merging is order-free.

Everything is ordinary DataFrame work:

* bucket counts are a combinable ``groupBy(keys, i).count()``;
* the collapse level of a group is found on the array of its distinct bucket indices (at most a few
  thousand for any double range, however many values the group holds);
* re-bucketing at that level is a join on the group keys plus one more ``groupBy``;
* a quantile is read with a running count over the group's (at most ``max_buckets``) bucket rows.

Stored state: one row per group with ``sketch struct<level, zeros, count, buckets array<struct<i, n>>>``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalfold.operators.frames import join_null_safe

DEFAULT_ALPHA = 0.01
DEFAULT_MAX_BUCKETS = 128
MAX_LEVEL = 62

SKETCH_TYPE = "struct<level:int,zeros:bigint,count:bigint,buckets:array<struct<i:bigint,n:bigint>>>"


def gamma(alpha: float) -> float:
    """Bucket growth factor for relative error ``alpha``."""
    return (1 + alpha) / (1 - alpha)


def bucket_index(value, alpha: float = DEFAULT_ALPHA) -> Column:
    """Level-0 bucket of a positive value; null for zero, negative or null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v > 0, F.ceil(F.log(v) / F.lit(math.log(gamma(alpha)))).cast("long"))


def bucket_counts(df: DataFrame, keys: Sequence[str], value: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Level-0 bucket rows ``(keys, level=0, i, n)``; ``i`` is null on the zero bucket."""
    ok = df.where(F.col(value).isNotNull() & (F.col(value) >= 0))
    return ok.groupBy(*keys, bucket_index(value, alpha).alias("i")).agg(F.count(F.lit(1)).alias("n")).select(
        *keys, F.lit(0).alias("level"), "i", "n"
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    return join_null_safe(left, right, keys, "left")


def collapse(rows: DataFrame, keys: Sequence[str], max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """Bucket rows ``(keys, level, i, n)`` of possibly different levels → rows at one level per group
    with at most ``max_buckets`` non-zero buckets (the lowest such level at or above the highest input level)."""
    keys = list(keys)
    idx = rows.where(F.col("i").isNotNull()).groupBy(*keys).agg(
        F.max("level").alias("_base"),
        F.collect_set(F.struct("i", "level")).alias("_idx"),
    )

    def distinct_at(k: Column) -> Column:
        lifted = F.transform(F.col("_idx"), lambda b: F.ceil(b["i"] / F.pow(F.lit(2.0), k - b["level"])))
        return F.size(F.array_distinct(lifted))

    search = F.aggregate(
        F.sequence(F.col("_base"), F.lit(MAX_LEVEL)),
        F.lit(-1),
        lambda acc, k: F.when(acc >= 0, acc).when(distinct_at(k) <= max_buckets, k).otherwise(F.lit(-1)),
    )
    levels = idx.select(*keys, search.alias("_level"))
    joined = _null_safe_join(rows, levels, keys)
    target = F.coalesce(F.col("_level"), F.col("level"))
    lifted = F.when(F.col("i").isNotNull(), F.ceil(F.col("i") / F.pow(F.lit(2.0), target - F.col("level")))).cast("long")
    return joined.groupBy(*keys, target.alias("level"), lifted.alias("i")).agg(F.sum("n").alias("n"))


def to_state(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapsed bucket rows → one ``sketch`` struct per group."""
    return rows.groupBy(*keys).agg(
        F.struct(
            F.max("level").cast("int").alias("level"),
            F.coalesce(F.sum(F.when(F.col("i").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("zeros"),
            F.sum("n").cast("long").alias("count"),
            F.array_sort(F.collect_list(F.when(F.col("i").isNotNull(), F.struct("i", F.col("n").cast("long").alias("n"))))).alias(
                "buckets"
            ),
        ).alias("sketch")
    )


def from_state(states: DataFrame, keys: Sequence[str], sketch: str = "sketch") -> DataFrame:
    """Stored sketches → bucket rows ``(keys, level, i, n)`` (the zero bucket has ``i`` null)."""
    s = F.col(sketch)
    zeros = states.where(s["zeros"] > 0).select(*keys, s["level"].alias("level"), F.lit(None).cast("long").alias("i"),
                                                 s["zeros"].alias("n"))
    buckets = states.select(*keys, s["level"].alias("level"), F.explode(s["buckets"]).alias("b")).select(
        *keys, "level", F.col("b.i").alias("i"), F.col("b.n").alias("n")
    )
    return buckets.unionByName(zeros)


def sketch_state(df: DataFrame, keys: Sequence[str], value: str, alpha: float = DEFAULT_ALPHA,
                 max_buckets: int = DEFAULT_MAX_BUCKETS) -> DataFrame:
    """One collapsed sketch per group of ``keys`` over ``value``."""
    return to_state(collapse(bucket_counts(df, keys, value, alpha), keys, max_buckets), keys)


def quantiles(rows: DataFrame, keys: Sequence[str], qs: dict[str, float], alpha: float = DEFAULT_ALPHA,
              scale: float = 1.0) -> DataFrame:
    """Quantile estimates per group from collapsed bucket rows (one level per group).

    For ``q`` the estimate is that of the first bucket (zeros first) whose running count exceeds
    ``q·(n − 1)``; ``scale`` divides the result (e.g. 1e6 for nanoseconds → milliseconds).
    """
    keys = list(keys)
    ln_g = math.log(gamma(alpha))
    w = Window.partitionBy(*keys).orderBy(F.col("i").asc_nulls_first())
    ranked = rows.select(
        *keys, "level", "i", "n",
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("n").over(Window.partitionBy(*keys)).alias("_total"),
    )
    # γ_k = γ^(2^k); estimate = 2·γ_k^i/(γ_k + 1), computed in log space.
    ln_gk = F.lit(ln_g) * F.pow(F.lit(2.0), F.col("level"))
    estimate = F.when(F.col("i").isNull(), F.lit(0.0)).otherwise(
        F.lit(2.0) * F.exp(F.col("i") * ln_gk) / (F.exp(ln_gk) + F.lit(1.0))
    ) / F.lit(scale)
    aggs = []
    for name, q in qs.items():
        rank = F.lit(float(q)) * (F.col("_total") - 1)
        aggs.append(F.min_by(F.when(F.col("_cum") > rank, estimate), F.when(F.col("_cum") > rank, F.col("_cum"))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs)
