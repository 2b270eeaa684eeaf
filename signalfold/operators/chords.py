"""Keyboard press/release events → recorded key hits with the modifiers held at the time.

Per device, events are ordered by time; at equal times presses come before releases, then keys
ascend. A modifier press holds it, its release frees it, and a release of a modifier that is not
held changes nothing, so "held" at any event is simply "the last event of that modifier was a press".

The ordered pass is split by hour so that no device, however busy, lands in one task:

1. each (device, hour, modifier) gets its state at the end of the hour (a combinable ``max_by``);
2. the state entering each hour is the last end state of an earlier hour — an as-of lookup done
   with a window over (device, modifier) whose rows are hours, not events;
3. inside each (device, hour) a running ``last(..., ignorenulls)`` gives the state at every event,
   falling back to the entering state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Modifier keys as the keyboard listener names them.
MODIFIERS = [
    "Key.shift", "Key.shift_l", "Key.shift_r", "Key.alt", "Key.alt_l", "Key.alt_r", "Key.alt_gr",
    "Key.ctrl", "Key.ctrl_l", "Key.ctrl_r", "Key.cmd", "Key.cmd_l", "Key.cmd_r",
]


def key_hits(events: DataFrame, chunk: str = "hour") -> DataFrame:
    """``(device_id, ts, hits)`` for every non-modifier press; exact duplicate events count once."""
    ev = events.select("device_id", "ts", "key", "action").dropDuplicates()
    ev = ev.select(
        "*",
        F.when(F.col("action") == "press", 0).otherwise(1).alias("_rank"),
        F.date_trunc(chunk, "ts").alias("_chunk"),
        F.col("key").isin(*MODIFIERS).alias("_is_mod"),
    )
    order = F.struct("ts", "_rank", "key")
    is_press = F.col("action") == "press"

    # 1. state of each modifier at the end of each (device, chunk)
    mods = ev.where("_is_mod")
    end_state = mods.groupBy("device_id", "_chunk", "key").agg(F.max_by(is_press, order).alias("_held"))

    # 2. state entering each chunk that has non-modifier presses, per modifier (as-of over chunks)
    press_chunks = ev.where(~F.col("_is_mod") & is_press).select("device_id", "_chunk").distinct()
    queries = press_chunks.select(
        "device_id", "_chunk", F.explode(F.array(*[F.lit(m) for m in MODIFIERS])).alias("key"),
        F.lit(None).cast("boolean").alias("_held"), F.lit(0).alias("_kind"),
    )
    states = end_state.select("device_id", "_chunk", "key", "_held", F.lit(1).alias("_kind"))
    w = Window.partitionBy("device_id", "key").orderBy("_chunk", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    entering = queries.unionByName(states).select(
        "device_id", "_chunk", "key", "_kind", F.last("_held", ignorenulls=True).over(w).alias("_in")
    ).where(F.col("_kind") == 0)
    entering = entering.groupBy("device_id", "_chunk").agg(
        F.map_from_entries(F.collect_list(F.struct("key", F.coalesce("_in", F.lit(False))))).alias("_entering")
    )

    # 3. running state inside each (device, chunk)
    within = Window.partitionBy("device_id", "_chunk").orderBy("ts", "_rank", "key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    held_cols = [
        F.last(F.when(F.col("key") == m, is_press), ignorenulls=True).over(within).alias(f"_m{i}")
        for i, m in enumerate(MODIFIERS)
    ]
    stepped = ev.select("device_id", "ts", "key", "action", "_is_mod", "_chunk", *held_cols)
    presses = stepped.where(~F.col("_is_mod") & (F.col("action") == "press")).join(entering, ["device_id", "_chunk"], "left")
    held = F.array(*[
        F.when(F.coalesce(F.col(f"_m{i}"), F.try_element_at(F.col("_entering"), F.lit(m)), F.lit(False)), F.lit(m))
        for i, m in enumerate(MODIFIERS)
    ])
    names = F.array_sort(F.filter(held, lambda x: x.isNotNull()))
    hits = F.array_join(F.concat(names, F.array(F.col("key"))), "+")
    return presses.select("device_id", "ts", hits.alias("hits"))
