"""Flight tracking: landed aircraft states, latest positions, tracks with cells, departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalfold.functions.geo import distance_km, geohash, neighbour_cells, sphere_cell
from signalfold.functions.time import idiv
from signalfold.sources import flights as flight_source
from signalfold.sources.tables import read_table

DEFAULT_AIRPORT = "EQHA"
DEPARTURE_WINDOW_S = 1800
TRACK_POINTS = 500
LEG_SLOT_S = 6 * 3600
STATE_COLUMNS = ["icao24", "ts", "longitude", "latitude", "velocity", "baro_altitude", "geo_altitude"]


def ingest_flight_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight-state responses as typed rows keyed by (icao24, ts)."""
    return flight_source.flight_states(read_table(spark, data_dir, "flight_states"))


def store_flight_states(spark: SparkSession, data_dir: str, table: str, load_seq: int | None = None) -> DataFrame:
    """Upsert the responses into the flight state table at ``table`` keyed by (icao24, ts).

    Rows of a later load (``load_seq``, by default the load time in microseconds) replace earlier
    rows of the same aircraft and second; only the days that receive rows are rewritten.
    """
    import time

    from signalfold.session import run_folder
    from signalfold.sources.io import table_exists, upsert_days

    seq = load_seq if load_seq is not None else int(time.time() * 1_000_000)
    rows = flight_source.state_rows(read_table(spark, data_dir, "flight_states")).withColumn("load_seq", F.lit(seq))
    upsert_days(spark, rows, table, flight_source.latest_state_rows, "ts", run_folder(spark, "flight_states_staging"))
    stored = spark.read.parquet(table) if table_exists(spark, table) else ingest_flight_states(spark, data_dir)  # no states, no table
    return stored.select(*flight_source.FLIGHT_STATE_COLUMNS)


def latest_aircraft_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest state of every aircraft."""
    states = ingest_flight_states(spark, data_dir)
    values = [c for c in STATE_COLUMNS if c not in ("icao24", "ts")]
    latest = states.groupBy("icao24").agg(F.max_by(F.struct("ts", *values), "ts").alias("_v"))
    return latest.select("icao24", *[F.col(f"_v.{c}").alias(c) for c in STATE_COLUMNS if c != "icao24"])


def _busiest_aircraft(states: DataFrame) -> str | None:
    row = states.groupBy("icao24").count().orderBy(F.col("count").desc(), F.col("icao24").asc()).first()
    return None if row is None else row["icao24"]


def aircraft_track(spark: SparkSession, data_dir: str, icao24: str | None = None, start=None, end=None,
                   k: int = TRACK_POINTS, precision: int = 7) -> DataFrame:
    """An aircraft's newest ``k`` positions, each with its geohash.

    Without ``icao24`` the aircraft with the most states is shown.
    """
    states = ingest_flight_states(spark, data_dir)
    icao24 = icao24 or _busiest_aircraft(states)
    track = states.where(F.col("icao24") == F.lit(icao24))
    if start is not None:
        track = track.where(F.col("ts") >= F.lit(start))
    if end is not None:
        track = track.where(F.col("ts") <= F.lit(end))
    return track.orderBy(F.col("ts").desc()).limit(k).select(
        "icao24", "ts", "longitude", "latitude", "baro_altitude", "geo_altitude", "velocity",
        geohash("latitude", "longitude", precision).alias("geohash"),
    )


def tracked_departures(spark: SparkSession, data_dir: str, airport: str = DEFAULT_AIRPORT, now: int | None = None,
                       n: int = 10) -> DataFrame:
    """States of the ``n`` newest flights that left ``airport`` in the 30 minutes before ``now``.

    The chosen aircraft are at most ``n`` ids, a bounded broadcast side of the semi join.
    """
    deps = read_table(spark, data_dir, "departures").where(F.col("est_departure_airport") == airport)
    if now is None:
        now = deps.agg(F.max("first_seen")).first()[0]
    if now is None:
        return ingest_flight_states(spark, data_dir).select(*STATE_COLUMNS).limit(0)
    recent = deps.where(F.col("first_seen").between(now - DEPARTURE_WINDOW_S, now)).dropDuplicates()
    chosen = recent.orderBy(F.col("first_seen").desc(), F.col("icao24").asc()).limit(n).select("icao24").distinct()
    states = ingest_flight_states(spark, data_dir).where(
        F.col("ts").between(F.timestamp_seconds(F.lit(now - DEPARTURE_WINDOW_S)), F.timestamp_seconds(F.lit(now)))
    )
    return states.join(F.broadcast(chosen), "icao24", "left_semi").select(*STATE_COLUMNS)


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported departure with the flown leg: recorded states, distance, top altitude and mean speed.

    A state belongs to each departure of its aircraft whose time span holds it. Both sides meet on the aircraft and a
    six-hour slot, so the states of a busy aircraft are compared with the departures of their own hours only. The step from
    the position before is worked out once for each aircraft and counts where both ends lie in the leg.
    """
    leg = ["icao24", "callsign", "est_departure_airport", "est_arrival_airport", "first_seen", "last_seen"]
    departures = read_table(spark, data_dir, "departures").select(*leg).distinct()
    states = ingest_flight_states(spark, data_dir).select(
        "icao24", F.unix_seconds("ts").alias("at"), "longitude", "latitude", "baro_altitude", "velocity")

    def finite(c: str):
        return F.coalesce(F.abs(c) < float("inf"), F.lit(False))  # NaN sorts above infinity

    def number(c: str):
        return F.when(~F.isnan(c), F.col(c))

    placed = finite("longitude") & finite("latitude")
    before = Window.partitionBy("icao24").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    last = F.last(F.when(placed, F.struct("at", "latitude", "longitude")), ignorenulls=True).over(before)
    steps = states.select("*", placed.alias("placed"), last.alias("last")).select(
        F.col("icao24").alias("aircraft"), idiv("at", LEG_SLOT_S).alias("state_slot"), "at", "placed", "baro_altitude", "velocity",
        F.when(F.col("placed"), F.col("last.at")).alias("last_at"),
        F.when(F.col("placed"), distance_km("last.latitude", "last.longitude", "latitude", "longitude")).alias("step_km"))
    # slots outside the recorded time hold no states: a wrong time in a departure opens no endless range
    span = read_table(spark, data_dir, "flight_states").agg(F.min("response_time"), F.max("response_time")).first()
    low, high = (F.lit(t or 0).cast("long") for t in span)
    first, final = (idiv(t, LEG_SLOT_S) for t in (F.greatest("first_seen", low), F.least("last_seen", high)))
    slots = F.when(first <= final, F.sequence(first, final)).otherwise(F.array(first))
    flown = departures.withColumn("slot", F.explode(slots)).join(
        steps, (F.col("icao24") == F.col("aircraft")) & (F.col("slot") == F.col("state_slot"))
        & F.col("at").between(F.col("first_seen"), F.col("last_seen")), "left")
    return flown.groupBy(*leg).agg(
        F.count("at").alias("states"),
        F.count_if("placed").alias("positions"),
        F.coalesce(F.sum(F.when(F.col("last_at") >= F.col("first_seen"), F.col("step_km"))), F.lit(0.0)).alias("distance_km"),
        F.max(number("baro_altitude")).alias("max_altitude"),
        F.avg(number("velocity")).alias("mean_velocity"))


def close_pairs(states: DataFrame, max_km: float, max_m: float) -> DataFrame:
    """Pairs of aircraft that were within ``max_km`` and ``max_m`` of height at the same moment, one row for each moment.

    ``states`` hold ``icao24, ts, longitude, latitude, baro_altitude``, all known and finite. Aircraft meet in cells of space
    about ``max_km`` wide, so only near ones are compared. Each state looks into its own cell and one half of the cells around
    it; the other half finds it in turn.
    """
    fields = ["icao24", "longitude", "latitude", "baro_altitude"]
    homes = states.select("ts", sphere_cell("latitude", "longitude", max_km).alias("cell"), F.struct(*fields).alias("a"))
    looks = homes.select("ts", F.posexplode(neighbour_cells("cell")).alias("step", "cell"), F.col("a").alias("b"))
    km = distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")
    met = homes.join(looks, ["ts", "cell"]).where(
        ((F.col("step") > 0) | (F.col("a.icao24") < F.col("b.icao24"))) & (F.col("a.icao24") != F.col("b.icao24"))
        & (F.abs(F.col("a.baro_altitude") - F.col("b.baro_altitude")) <= max_m) & (km <= max_km))
    return met.select(
        F.least("a.icao24", "b.icao24").alias("icao24_a"), F.greatest("a.icao24", "b.icao24").alias("icao24_b"), "ts", km.alias("km"))


def aircraft_encounters(spark: SparkSession, data_dir: str, max_km: float = 9.26, max_m: float = 304.8) -> DataFrame:
    """Aircraft that came too close: every pair within 5 nautical miles and 1,000 feet of each other at the same moment, with
    how often, when first and last, and how close."""
    states = ingest_flight_states(spark, data_dir).select("icao24", "ts", "longitude", "latitude", "baro_altitude")
    for c in ("longitude", "latitude", "baro_altitude"):
        states = states.where(F.abs(c) < float("inf"))  # NaN sorts above infinity
    return close_pairs(states, max_km, max_m).groupBy("icao24_a", "icao24_b").agg(
        F.count(F.lit(1)).alias("moments"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.min("km").alias("closest_km"))
