"""Loud periods in the sound levels: what caused them, and whether the recorder's clock was right."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosonic.functions.numeric import round_half_away
from aerosonic.functions.timeparse import epoch_seconds
from aerosonic.operators.annotations import overflight_events
from aerosonic.operators.audibility import HOUR_S, free_spans
from aerosonic.operators.sound import hour_median, latest_levels

LOUD_DB = 6.0
JOIN_S = 10
REACH_S = 60
MAX_SHIFT_S = 3900
# Mean levels closer than this count as equal.
_TIE_DB = 1e-6


def _moment(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _timed_events(log: DataFrame) -> DataFrame:
    return overflight_events(log).select("station_id", "event_id", epoch_seconds(F.col("approach_ts")).alias("at"))


def trace_noise_events(levels: DataFrame, log: DataFrame, annotations: DataFrame) -> DataFrame:
    """Every loud period of a station, with the saved overflight behind it if there is one.

    A second is loud from ``LOUD_DB`` above the lower median of its clock hour.  Loud
    seconds at most ``JOIN_S`` apart form one noise event, across hours and midnight.
    Its overflight is the one nearest the loudest second, among those that passed up to
    ``REACH_S`` before or after; ``event_id`` is null for aircraft that left no track and for
    other noise.  ``marked`` tells whether an analyst's audible box meets a loud second.
    """
    hours = latest_levels(levels).withColumn("median", hour_median()).join(free_spans(annotations), ["station_id", "hour_no"], "left")
    loud = hours.select("station_id", "hour_no", "median", "free", F.posexplode("spl").alias("sec", "level"))
    loud = loud.where(round_half_away(F.col("level") - F.col("median"), 3) >= LOUD_DB)
    free = F.exists("free", lambda s: (s["start"] <= F.col("sec")) & (F.col("sec") < s["end"]))
    loud = loud.select(
        "station_id", "hour_no", "level", (F.col("hour_no") * HOUR_S + F.col("sec")).alias("at"), F.coalesce(~free, F.lit(False)).alias("marked")
    )
    # First within each hour, then over the few runs that hours leave.
    order = Window.partitionBy("station_id", "hour_no").orderBy("at")
    loud = loud.withColumn("begins", F.coalesce(F.col("at") - F.lag("at").over(order) > JOIN_S, F.lit(True)).cast("int"))
    runs = loud.withColumn("run", F.sum("begins").over(order)).groupBy("station_id", "hour_no", "run").agg(
        F.min("at").alias("start"),
        F.max("at").alias("end"),
        F.count("*").alias("loud_s"),
        F.max(F.struct("level", (-F.col("at")).alias("before"))).alias("peak"),
        F.max("marked").alias("marked"),
    )
    order = Window.partitionBy("station_id").orderBy("start")
    runs = runs.withColumn("begins", F.coalesce(F.col("start") - F.lag("end").over(order) > JOIN_S, F.lit(True)).cast("int"))
    noise = runs.withColumn("noise", F.sum("begins").over(order)).groupBy("station_id", "noise").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("loud_s").alias("loud_s"),
        F.max("peak").alias("peak"),
        F.max("marked").alias("marked"),
    )
    reach = F.sequence(F.floor((F.col("start") - REACH_S) / HOUR_S), F.floor((F.col("end") + REACH_S) / HOUR_S))
    spans = noise.select("station_id", "noise", "start", "end", "peak", F.explode(reach).alias("hour_no"))
    passed = _timed_events(log).withColumn("hour_no", F.floor(F.col("at") / HOUR_S))
    met = spans.join(passed, ["station_id", "hour_no"]).where("at BETWEEN start - {0} AND end + {0}".format(REACH_S))
    away = F.abs(F.col("at") + F.col("peak.before"))
    nearest = met.groupBy("station_id", "noise").agg(F.min(F.struct(away.alias("away"), "event_id")).alias("nearest"))
    return noise.join(nearest, ["station_id", "noise"], "left").select(
        "station_id",
        _moment(F.col("start")).alias("start_ts"),
        _moment(F.col("end")).alias("end_ts"),
        "loud_s",
        F.col("peak.level").alias("max_spl"),
        _moment(-F.col("peak.before")).alias("max_ts"),
        F.col("nearest.event_id").alias("event_id"),
        "marked",
    )


def check_station_clocks(log: DataFrame, levels: DataFrame, max_shift_s: int = MAX_SHIFT_S) -> DataFrame:
    """How far each recorder's clock is off: the shift at which overflights meet the loudest seconds.

    Every shift of whole seconds up to ``max_shift_s`` either way is scored by the mean
    level, over the station's events, of the second that begins that long after the
    approach.  Shifts at which less than half of the events were measured do not count.
    Equal scores go to the shift nearest 0, then to the negative one.  Stations
    without any counting shift stay, with null scores.
    """
    events = _timed_events(log)
    around = F.sequence(F.floor((F.col("at") - max_shift_s) / HOUR_S), F.floor((F.col("at") + max_shift_s) / HOUR_S))
    heard = events.select("station_id", "at", F.explode(around).alias("hour_no")).join(latest_levels(levels), ["station_id", "hour_no"])
    heard = heard.select("station_id", (F.col("hour_no") * HOUR_S - F.col("at")).alias("from"), F.posexplode("spl").alias("sec", "level"))
    heard = heard.select("station_id", (F.col("from") + F.col("sec")).cast("int").alias("shift_s"), "level")
    scores = heard.where(F.col("level").isNotNull() & F.col("shift_s").between(-max_shift_s, max_shift_s))
    scores = scores.groupBy("station_id", "shift_s").agg(F.count("*").alias("measured"), F.avg("level").alias("score_db"))
    totals = events.groupBy("station_id").agg(F.count("*").alias("events"))
    scores = scores.join(totals, "station_id").where(2 * F.col("measured") >= F.col("events")).drop("events")
    # At most one row per shift and station from here on.
    scores = scores.withColumn("highest", F.max("score_db").over(Window.partitionBy("station_id")))
    ties = F.when(F.col("score_db") > F.col("highest") - _TIE_DB, F.struct(F.abs("shift_s").alias("off"), "shift_s", "measured", "score_db"))
    best = scores.groupBy("station_id").agg(
        F.min(ties).alias("best"), F.max(F.when(F.col("shift_s") == 0, F.col("score_db"))).alias("unshifted_db")
    )
    return totals.join(best, "station_id", "left").select(
        "station_id",
        "events",
        F.col("best.shift_s").alias("shift_s"),
        F.coalesce("best.measured", F.lit(0)).cast("long").alias("measured"),
        F.col("best.score_db").alias("score_db"),
        "unshifted_db",
    )
