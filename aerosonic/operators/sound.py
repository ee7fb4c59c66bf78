"""Sound levels around overflights: how loud events were, how levels fall with distance, and the ambient level.

Levels come as one array of seconds per station hour and stay arrays in every
join; only the medians over a season count single seconds, combined on the map side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosonic.functions.timeparse import epoch_seconds, parse_iso_local_time
from aerosonic.operators.annotations import overflight_events, reconcile_annotations
from aerosonic.operators.audibility import HOUR_S, free_spans, hour_number, whole_hour
from aerosonic.operators.overflights import lower_median
from aerosonic.session import materialize, ship_package

BOX_S = 60
_HOUR = ["station_id", "hour_no"]


def hour_median() -> Column:
    """The lower median of an hour's measured seconds in ``spl``, null where none was."""
    measured = F.array_sort(F.array_compact("spl"))
    return F.try_element_at(measured, F.greatest(F.floor((F.size(measured) + 1) / 2).cast("int"), F.lit(1)))


def latest_levels(levels: DataFrame) -> DataFrame:
    """One row per measured station hour (``station_id``, ``hour_no``, ``spl``), the newest reading of each second.

    Null and NaN items are not measured: an older reading of that second, if any, shows through.
    """
    clean = F.transform("spl", lambda v: F.when(~F.isnan(v), v))
    readings = levels.select("station_id", hour_number().alias("hour_no"), (-F.col("level_id")).alias("age"), clean.alias("spl"))
    hours = readings.groupBy(*_HOUR).agg(F.array_sort(F.collect_list(F.struct("age", "spl"))).alias("readings"))
    merged = F.aggregate(
        "readings", F.array().cast("array<double>"), lambda newer, r: F.zip_with(newer, r["spl"], lambda a, b: F.coalesce(a, b))
    )
    return hours.select(*_HOUR, merged.alias("spl"))


def measure_overflights(log: DataFrame, levels: DataFrame, box_s: int = BOX_S) -> DataFrame:
    """How loud each saved event was in the ``box_s`` seconds around its approach time.

    The box begins half its length before the approach and may cross into another
    hour or day.  Events without a measured second in it are left out (see
    :func:`unmeasured_events`).  ``sel`` sums the energy of the measured seconds;
    ``rise_db`` is the peak above ``hour_db``, the lower median of the clock hour.
    """
    at = epoch_seconds(F.col("approach_ts"))
    begin = at - box_s // 2
    hours = F.sequence(F.floor(begin / HOUR_S), F.floor((begin + box_s - 1) / HOUR_S))
    events = overflight_events(log).where("approach_ts IS NOT NULL")
    pieces = events.select("station_id", "event_id", at.alias("at"), begin.alias("begin"), F.explode(hours).alias("hour_no"))
    first = F.col("hour_no") * HOUR_S
    pieces = pieces.select(
        "station_id", "event_id", "hour_no",
        (F.floor(F.col("at") / HOUR_S) == F.col("hour_no")).alias("own"),
        F.greatest(F.col("begin") - first, F.lit(0)).cast("int").alias("start"),
        F.least(F.col("begin") + box_s - first, F.lit(HOUR_S)).cast("int").alias("end"),
    )
    needed = levels.withColumn("hour_no", hour_number()).join(pieces.select(*_HOUR).distinct(), _HOUR, "left_semi")
    met = pieces.join(latest_levels(needed).withColumn("hour_db", hour_median()), _HOUR)

    def second(level: Column, place: Column) -> Column:
        return F.when(level.isNotNull(), F.struct(level.alias("level"), (-(first + F.col("start") + place)).alias("before")))

    heard = F.array_compact(F.transform(F.slice("spl", F.col("start") + 1, F.col("end") - F.col("start")), second))
    energy = F.aggregate("heard", F.lit(0.0), lambda total, s: total + F.pow(F.lit(10.0), s["level"] / 10))
    met = met.withColumn("heard", heard)
    summed = met.groupBy("station_id", "event_id").agg(
        F.sum(F.size("heard")).alias("measured_s"),
        F.max(F.array_max("heard")).alias("peak"),
        F.sum(energy).alias("energy"),
        F.max(F.when(F.col("own"), F.col("hour_db"))).alias("hour_db"),
    ).where("measured_s > 0")
    return summed.select(
        "station_id",
        "event_id",
        "measured_s",
        F.col("peak.level").alias("max_spl"),
        F.timestamp_add("SECOND", -F.col("peak.before"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("max_ts"),
        (10 * F.log10("energy")).alias("sel"),
        "hour_db",
        (F.col("peak.level") - F.col("hour_db")).alias("rise_db"),
    )


def unmeasured_events(log: DataFrame, measured: DataFrame) -> DataFrame:
    """The saved events whose box has no measured second."""
    return overflight_events(log).join(measured.select("station_id", "event_id"), ["station_id", "event_id"], "left_anti")


def _event_slants(log: DataFrame) -> DataFrame:
    first = F.min(F.struct(parse_iso_local_time(F.col("approach_time")).alias("at"), "slant_m"))
    slants = log.where(F.col("approach_time").isNotNull()).groupBy("station_id", "event_id").agg(first.alias("first"))
    return slants.select("station_id", "event_id", F.col("first.slant_m").alias("slant_m"))


def fit_level_by_distance(log: DataFrame, levels: DataFrame) -> DataFrame:
    """Per station, the least-squares line of peak level over the logarithm of slant distance.

    An event's distance is that of its earliest saved row, the nearest where times
    tie; distances of 0 or less are left out.  Stations need three events at two
    distances.  ``r2`` is null where every event was equally loud.
    """
    events = measure_overflights(log, levels).join(_event_slants(log).where("slant_m > 0"), ["station_id", "event_id"])
    x, y = F.log10("slant_m"), F.col("max_spl")
    fits = events.groupBy("station_id").agg(
        F.count("*").alias("events"),
        F.regr_slope(y, x).alias("slope_db"),
        F.regr_intercept(y, x).alias("intercept_db"),
        F.when(F.min(y) < F.max(y), F.regr_r2(y, x)).alias("r2"),
        (F.min("slant_m") < F.max("slant_m")).alias("spread"),
    )
    return fits.where((F.col("events") >= 3) & F.col("spread")).drop("spread")


def _logistic_fit(x: np.ndarray, events: np.ndarray, heard: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of greatest likelihood, by Newton steps halved while they lose more than rounding."""
    middle, spread = np.average(x, weights=events), np.ptp(x)
    basis = np.stack([np.ones_like(x), (x - middle) / spread])

    def likelihood(beta: np.ndarray) -> float:
        return float(heard @ (beta @ basis) - events @ np.logaddexp(0, beta @ basis))

    beta = np.zeros(2)
    for _ in range(200):
        chance = np.exp(-np.logaddexp(0, -(beta @ basis)))
        step = np.linalg.solve((basis * (events * chance * (1 - chance))) @ basis.T, basis @ (heard - events * chance))
        while likelihood(beta + step) < likelihood(beta) - 1e-9:
            step /= 2
        beta = beta + step
        if np.abs(step).max() <= 1e-12 * (1 + np.abs(beta).max()):
            break
    slope = beta[1] / spread
    return float(beta[0] - slope * middle), float(slope)


def fit_audibility(annotations: DataFrame, log: DataFrame) -> DataFrame:
    """How the chance of hearing an aircraft falls with its distance, per station and for all (``*``).

    Fits p = 1 / (1 + exp(-(intercept + slope_km * km))) to the events that analysts
    annotated; an event counts as audible if any of its annotations does.  Groups
    whose audible and inaudible events lie wholly apart in distance have no finite fit and
    are left out.  ``half_m`` is the distance at which every second aircraft is heard.

    Events are counted per distance before they are fitted.  Saved distances are whole
    metres within reach of a station, so a fit reads some thousand rows at most,
    however many events there are.
    """
    annotated = reconcile_annotations(annotations, log).groupBy("station_id", "event_id").agg(F.max("audible").alias("heard"))
    events = annotated.join(_event_slants(log), ["station_id", "event_id"]).where(F.col("slant_m").isNotNull())
    groups = events.select(F.explode(F.array("station_id", F.lit("*"))).alias("station_id"), "slant_m", F.col("heard").cast("int"))
    counts = groups.groupBy("station_id", "slant_m").agg(F.count("*").alias("events"), F.sum("heard").alias("audible"))

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("slant_m")
        heard, missed = rows.slant_m[rows.audible > 0], rows.slant_m[rows.audible < rows.events]
        if heard.empty or missed.empty or heard.max() <= missed.min() or heard.min() >= missed.max():
            return pd.DataFrame(columns=["station_id", "events", "audible", "intercept", "slope_km"])
        columns = (rows.slant_m / 1000, rows.events, rows.audible)
        line = _logistic_fit(*(c.to_numpy(dtype=float) for c in columns))
        return pd.DataFrame([(key[0], rows.events.sum(), rows.audible.sum(), *line)], columns=["station_id", "events", "audible", "intercept", "slope_km"])

    ship_package(log.sparkSession)
    fits = counts.groupBy("station_id").applyInPandas(fit, "station_id string, events long, audible long, intercept double, slope_km double")
    falls = (F.col("slope_km") < 0) & (F.col("intercept") > 0)
    return fits.withColumn("half_m", F.when(falls, -1000 * F.col("intercept") / F.col("slope_km")))


def natural_ambient(levels: DataFrame, annotations: DataFrame) -> DataFrame:
    """Per station and hour of day, the median level with and without the seconds in which aircraft were audible."""
    hours = latest_levels(levels).join(free_spans(annotations), _HOUR, "left")
    free = F.transform(
        F.coalesce("free", whole_hour()), lambda s: F.slice("spl", s["start"] + 1, s["end"] - s["start"])
    )
    hr = F.pmod(F.col("hour_no"), F.lit(24)).cast("int").alias("hr")
    hours = hours.select("station_id", hr, F.array_compact("spl").alias("measured"), F.array_compact(F.flatten(free)).alias("free"))
    hours = materialize(hours, "ambient-hours")
    keys = ["station_id", "hr"]
    counts = hours.groupBy(*keys).agg(F.sum(F.size("measured")).alias("measured_s"), F.sum(F.size("free")).alias("free_s"))
    out = counts.where("measured_s > 0")
    for seconds, median in (("measured", "all_db"), ("free", "free_db")):
        out = out.join(lower_median(hours.select(*keys, F.explode(seconds).alias("level")), keys, "level", median), keys, "left")
    return out
