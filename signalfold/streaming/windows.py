"""Tables of time windows that a stream keeps current, with bounded state.

Windows of the last days are *open*: their rows are the state, and each micro-batch merges into them. Once the newest window is far
enough ahead, whole days *close*: their rows move to the table, one row per key and window, and leave the state. A closed day is
read again only if a late row belongs to it. So a batch costs as much as its own rows, the open windows and the days of its late rows,
however long the history is, and the table always equals one aggregate over all rows.

Files are written in turns. The state and each day have two versions, and a batch only ever overwrites the version that is not in use. The last
thing it writes is its *commit*: the batch, the newest window, and the version in use of every closed day. A batch that is stopped and
run again starts from the commit before it, finds all that it needs, and writes the same files once more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from signalfold.streaming.sinks import overwrite_partitions, read_partitions

#: How far the newest window must be past a day's end before the day closes.
OPEN_FOR = timedelta(hours=24)
COMMIT_SCHEMA = "batch_id long, turn int, newest timestamp_ntz, has_state boolean, day date, version int, written_by long"
STATE = "open"


@dataclass(frozen=True)
class Commit:
    """What a finished batch left: the newest window, which version of the state and of each closed day counts, and which batch wrote the day last."""

    batch_id: int | None = None
    turn: int = 1
    newest: datetime | None = None
    days: dict[date, int] = field(default_factory=dict)
    has_state: bool = False
    written_by: dict[date, int] = field(default_factory=dict)

    def state(self) -> dict[str, int]:
        """The version of the state, if there is any."""
        return {STATE: self.turn} if self.has_state else {}


@dataclass(frozen=True)
class WindowTable:
    """The windows stored below ``root``.

    ``merge`` turns partial rows into one row per key and ``time_window`` (the rows of ``schema``), and ``unfold`` turns such rows back
    into partial rows, so that more can be merged into them.
    """

    root: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    unfold: Callable[[DataFrame], DataFrame]
    open_for: timedelta = OPEN_FOR

    def commit(self, spark: SparkSession, before: int | None = None) -> Commit:
        """The last commit, or the last one before a batch."""
        schema = spark.createDataFrame([], COMMIT_SCHEMA).schema
        rows = read_partitions(spark, f"{self.root}/commits", schema, StructField("slot", IntegerType())).collect()  # a row for each day, twice
        last = max((r.batch_id for r in rows if before is None or r.batch_id < before), default=None)
        if last is None:
            return Commit()
        rows = [r for r in rows if r.batch_id == last]
        return Commit(last, rows[0].turn, rows[0].newest, {r.day: r.version for r in rows if r.day}, rows[0].has_state, {r.day: r.written_by for r in rows if r.day})

    def _rows(self, spark: SparkSession, parts: dict[date | str, int]) -> DataFrame:
        """The stored rows of some days, or of the state, in the given versions."""
        paths = [f"{self.root}/windows/part={part}/version={version}" for part, version in parts.items()]
        if paths:
            return spark.read.schema(self.schema).parquet(*paths)
        return spark.range(1).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema])

    def write(self, partial: DataFrame, batch_id: int) -> None:
        """Merge the partial rows of a micro-batch; the same batch again changes nothing."""
        spark = partial.sparkSession
        base, partial = self.commit(spark, batch_id), partial.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            state = self._rows(spark, base.state())
            windows = partial.select("time_window").union(state.select("time_window"))
            found = windows.groupBy(F.to_date("time_window").alias("day")).agg(F.max(F.col("time_window").cast("timestamp_ntz")).alias("newest")).collect()
            newest = max((t for t in (base.newest, *(r.newest for r in found)) if t), default=None)
            limit = (newest - self.open_for).date() if newest else date.min
            touched = {r.day for r in found if r.day and r.day < limit}
            stored = self._rows(spark, {day: version for day, version in base.days.items() if day in touched})
            rows = self.merge(partial.unionByName(self.unfold(state.unionByName(stored)), allowMissingColumns=True))
            last = Commit(batch_id, 1 - base.turn, newest, base.days | {day: 1 - base.days.get(day, 1) for day in touched}, bool(found),
                          base.written_by | dict.fromkeys(touched, batch_id))
            day = F.to_date("time_window")
            part, version = F.lit(STATE), F.lit(last.turn)
            if touched:
                versions = F.create_map(*[F.lit(x) for d in touched for x in (d, last.days[d])])
                part, version = F.when(day < F.lit(limit), day.cast("string")).otherwise(part), F.when(day < F.lit(limit), versions[day]).otherwise(version)
            overwrite_partitions(rows.select("*", part.alias("part"), version.alias("version")), f"{self.root}/windows", ["part", "version"])
        finally:
            partial.unpersist()
        days = last.days or {None: None}
        commit = spark.createDataFrame([(batch_id, last.turn, newest, last.has_state, d, v, last.written_by.get(d)) for d, v in days.items()], COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/commits/slot={last.turn}")

    def read(self, spark: SparkSession, start: date | None = None, end: date | None = None) -> DataFrame:
        """All windows, or those of closed days from ``start`` to ``end`` and all open ones: one row per key and window."""
        last = self.commit(spark)
        days = {d: v for d, v in last.days.items() if (start is None or d >= start) and (end is None or d <= end)}
        return self._rows(spark, days | last.state())

    def roll_up(self, spark: SparkSession, root: str, coarser: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``coarser`` windows of this table, kept below ``root``: only the days that changed since the last call are merged and written again.

        ``coarser`` merges windows of one day only. Without new batches nothing is written.
        """
        last, done = self.commit(spark), read_partitions(spark, f"{root}/progress", StructType([StructField("batch_id", LongType())])).first()
        if last.batch_id is None:
            return coarser(self._rows(spark, {}))
        if done is None or last.batch_id > done.batch_id:
            changed = {d: v for d, v in last.days.items() if done is None or last.written_by[d] > done.batch_id}
            rows, day = coarser(self._rows(spark, changed | last.state())), F.to_date("time_window")
            part = F.when(day <= F.lit(max(last.days)), day.cast("string")).otherwise(F.lit(STATE)) if last.days else F.lit(STATE)
            overwrite_partitions(rows.withColumn("part", part), f"{root}/windows", ["part"])
            spark.createDataFrame([(last.batch_id,)], "batch_id long").coalesce(1).write.mode("overwrite").parquet(f"{root}/progress")
        return spark.read.schema(coarser(self._rows(spark, {})).schema).parquet(f"{root}/windows").drop("part")
