"""Exact and approximate percentiles per group.

``exact_percentiles`` computes the continuous percentile (linear interpolation between the two
nearest ranks at position ``q·(n−1)`` of the sorted values) without collecting a group's values and
without giving a large group to one task:

1. ``groupBy(keys, value).count()`` — combinable, so repeated values shrink before the shuffle;
2. each distinct value falls in a band of neighbouring values, a function of the value alone, so a
   hot group spans many tasks; each (band, group) chunk gets a running count;
3. a small table of chunk totals per group (one row per band the group spans) turns into
   offsets with a running sum, which lifts the chunk counts to the 0-based ranks ``[lo, hi)`` each
   distinct value occupies in its whole group;
4. one aggregate on the group keys picks the values at ranks ``floor(pos)`` and ``ceil(pos)``.

``approx_percentiles`` is the cheaper cluster-scale form with bounded rank error (Spark's mergeable
``percentile_approx``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalfold.operators.frames import join_null_safe


#: Width of a band: values up to this factor apart share one.
BAND_RATIO = 1.02
_ZERO = 40_000


def value_band(value: Column) -> Column:
    """A whole number that never falls as the value rises; infinities and NaN lie beyond all others."""
    size = F.floor(F.ln(F.abs(value)) / F.lit(math.log(BAND_RATIO))) + _ZERO
    bounded = F.when(F.abs(value) == float("inf"), 2 * _ZERO).otherwise(size)
    return F.when(F.isnan(value), 3 * _ZERO).when(value == 0, 0).when(value < 0, -bounded).otherwise(bounded).cast("int")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    count_col: str | None = None,
    mean_col: str | None = None,
    max_col: str | None = None,
) -> DataFrame:
    """One row per group of ``keys`` with a column per entry of ``quantiles`` (name → q).

    Null values are skipped; a group with only nulls has no row. ``count_col``, ``mean_col`` and
    ``max_col`` add the number, mean and largest of the non-null values, taken from the same
    pre-aggregated counts, so a report needs no second pass over the input.
    """
    keys = list(keys)
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    spread = counts.withColumn("_part", value_band(F.col(value).cast("double")))
    local = Window.partitionBy("_part", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spread = spread.withColumn("_local_hi", F.sum("_n").over(local))
    chunks = spread.groupBy("_part", *keys).agg(F.sum("_n").alias("_chunk"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = chunks.select(
        "_part", *keys,
        (F.sum("_chunk").over(before) - F.col("_chunk")).alias("_offset"),
        F.sum("_chunk").over(Window.partitionBy(*keys)).alias("_total"),
    )
    ranked = join_null_safe(spread, offsets, ["_part", *keys]).select(
        *keys, value, "_n", "_total", (F.col("_offset") + F.col("_local_hi")).alias("_hi")
    ).withColumn("_lo", F.col("_hi") - F.col("_n"))
    extra = [F.sum(F.col(value) * F.col("_n")).alias("_sum"), F.max(value).alias("_max")]
    aggs = []
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("_total") - 1)
        r0 = F.floor(pos)
        r1 = F.ceil(pos)
        ranked = ranked.withColumn(f"_p_{name}", pos)
        aggs += [
            F.max(F.when((F.col("_lo") <= r0) & (r0 < F.col("_hi")), F.col(value))).alias(f"_v0_{name}"),
            F.max(F.when((F.col("_lo") <= r1) & (r1 < F.col("_hi")), F.col(value))).alias(f"_v1_{name}"),
            F.max(f"_p_{name}").alias(f"_pos_{name}"),
        ]
    aggs.append(F.max("_total").alias("_count"))
    out = ranked.groupBy(*keys).agg(*aggs, *extra)
    cols = [F.col(k) for k in keys]
    if count_col:
        cols.append(F.col("_count").alias(count_col))
    if mean_col:
        cols.append((F.col("_sum") / F.col("_count")).alias(mean_col))
    if max_col:
        cols.append(F.col("_max").alias(max_col))
    for name in quantiles:
        v0, v1, pos = F.col(f"_v0_{name}"), F.col(f"_v1_{name}"), F.col(f"_pos_{name}")
        frac = pos - F.floor(pos)
        cols.append((v0 + (v1 - v0) * frac).alias(name))
    return out.select(*cols)


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    accuracy: int = 10000,
    count_col: str | None = None,
) -> DataFrame:
    """Percentiles whose rank error is at most ``1/accuracy`` of the group size.

    Each returned value is one of the group's values; the state is a mergeable summary of bounded
    size, so partial aggregation happens before the shuffle and hot groups stay cheap. ``count_col``
    adds the exact number of rows.
    """
    aggs = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    aggs += [F.percentile_approx(value, float(q), accuracy).alias(name) for name, q in quantiles.items()]
    return df.groupBy(*keys).agg(*aggs)
