"""Flight-state API responses → one typed row per aircraft and response time.

Each response holds positional arrays, one per aircraft. Arrays shorter than 17 items are skipped.
The table is keyed by (icao24, ts): a repeated response, or the same aircraft twice in one second,
keeps the row that appears last (table order, then array order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_STATE_ITEMS = 17
# Positions inside a state array.
ICAO24, TIME_POSITION, LONGITUDE, LATITUDE, BARO_ALTITUDE, VELOCITY, GEO_ALTITUDE = 0, 3, 5, 6, 7, 9, 13
FLIGHT_STATE_COLUMNS = ["icao24", "ts", "longitude", "latitude", "velocity", "baro_altitude", "geo_altitude", "time_position"]
_NUMBER = "^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\\s*$"


def _item(pos: int):
    return F.try_element_at(F.col("_state"), F.lit(pos + 1))


def _double(pos: int):
    v = _item(pos)
    return F.when(v.rlike(_NUMBER), F.trim(v).try_cast("double"))


def table_order(df: DataFrame) -> Column:
    """Position of each row in table order: (file path, row index) for rows read from files, which
    does not depend on how files are packed into tasks; otherwise the row's generated id."""
    try:
        df.select("_metadata.row_index")
        return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    except Exception:  # frames not read from files have no file metadata
        return F.struct(F.lit("").alias("file"), F.monotonically_increasing_id().alias("row"))


def state_rows(responses: DataFrame) -> DataFrame:
    """Every state array of at least 17 items as a typed row, with its write order."""
    ordered = responses.select("response_time", "states", table_order(responses).alias("_row"))
    exploded = ordered.select("response_time", "_row", F.posexplode("states").alias("_pos", "_state"))
    ok = exploded.where(F.size("_state") >= MIN_STATE_ITEMS)
    return ok.select(
        _item(ICAO24).alias("icao24"),
        F.timestamp_seconds(F.col("response_time")).alias("ts"),
        _double(LONGITUDE).alias("longitude"),
        _double(LATITUDE).alias("latitude"),
        _double(VELOCITY).alias("velocity"),
        _double(BARO_ALTITUDE).alias("baro_altitude"),
        _double(GEO_ALTITUDE).alias("geo_altitude"),
        F.when(_item(TIME_POSITION).rlike("^\\s*[+-]?[0-9]+\\s*$"), F.trim(_item(TIME_POSITION)).try_cast("long")).alias(
            "time_position"
        ),
        "_row", "_pos",
    )


def flight_states(responses: DataFrame) -> DataFrame:
    """Typed flight states keyed by (icao24, ts); the last row in table and array order wins."""
    rows = state_rows(responses)
    values = [c for c in FLIGHT_STATE_COLUMNS if c not in ("icao24", "ts")]
    keyed = rows.groupBy("icao24", "ts").agg(F.max_by(F.struct(*values), F.struct("_row", "_pos")).alias("_v"))
    return keyed.select("icao24", "ts", *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_state_rows(rows: DataFrame) -> DataFrame:
    """Stored flight rows, one per (icao24, ts): the latest load wins, then table and array order."""
    values = [c for c in FLIGHT_STATE_COLUMNS if c not in ("icao24", "ts")] + ["load_seq", "_row", "_pos"]
    keyed = rows.groupBy("icao24", "ts").agg(F.max_by(F.struct(*values), F.struct("load_seq", "_row", "_pos")).alias("_v"))
    return keyed.select("icao24", "ts", *[F.col(f"_v.{c}").alias(c) for c in values])
