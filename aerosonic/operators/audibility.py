"""When aircraft were audible: the analysts' boxes laid over the recorded hours.

Boxes overlap, repeat and run past the hour.  They are cut at the hours, and each
station hour keeps the spans of seconds that no box covers, so whatever follows
works on whole hours and never on single seconds or on a station's whole season.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosonic.operators.annotations import decode_source_ids, manual_rows, recorded_hours

HOUR_S = 3600
_SPANS = "array<struct<start:int,end:int>>"


def hour_number(rec_date: str = "rec_date", hr: str = "hr") -> Column:
    """The hours from 1970-01-01 00:00 to a recording hour, in its own zone-less time."""
    return F.unix_date(rec_date).cast("long") * 24 + F.col(hr)


def whole_hour() -> Column:
    """The free spans of an hour without any mark."""
    return F.array(F.struct(F.lit(0).alias("start"), F.lit(HOUR_S).alias("end"))).cast(_SPANS)


def free_spans(annotations: DataFrame) -> DataFrame:
    """Per station hour with an audible aircraft, the spans of seconds without one.

    Returns ``station_id``, ``hour_no`` (see :func:`hour_number`) and ``free``, ordered
    spans [start, end) of the hour.  Manual boxes that decode to audible mark their
    seconds from ``rec_date``, ``hr`` and ``secs`` on for ``len_s`` seconds, past the hour
    or midnight if long enough.  Boxes of one hour that begin together count as the
    longest, so an hour has at most 3,600 however often they repeat.
    """
    audible = manual_rows(decode_source_ids(annotations)).where(F.col("audible") & (F.col("len_s") > 0))
    begin = hour_number() * HOUR_S + F.col("secs")
    boxes = audible.select("station_id", begin.alias("begin"), (begin + F.col("len_s")).alias("until"))
    hours = F.sequence(F.floor(F.col("begin") / HOUR_S), F.floor((F.col("until") - 1) / HOUR_S))
    cut = boxes.select("*", F.explode(hours).alias("hour_no"))
    first = F.col("hour_no") * HOUR_S
    start = F.greatest(F.col("begin") - first, F.lit(0)).cast("int")
    end = F.least(F.col("until") - first, F.lit(HOUR_S)).cast("int")
    longest = cut.groupBy("station_id", "hour_no", start.alias("start")).agg(F.max(end).alias("end"))
    marks = longest.groupBy("station_id", "hour_no").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("marks"))

    def gap(start: Column, end: Column) -> Column:
        span = F.array(F.struct(start.alias("start"), end.alias("end"))).cast(_SPANS)
        return F.when(start < end, span).otherwise(F.array().cast(_SPANS))

    def advance(state: Column, mark: Column) -> Column:
        free = F.concat(state["free"], gap(state["upto"], mark["start"]))
        return F.struct(F.greatest(state["upto"], mark["end"]).alias("upto"), free.alias("free"))

    none_yet = F.struct(F.lit(0).alias("upto"), F.array().cast(_SPANS).alias("free"))
    free = F.aggregate("marks", none_yet, advance, lambda s: F.concat(s["free"], gap(s["upto"], F.lit(HOUR_S))))
    return marks.select("station_id", "hour_no", free.alias("free"))


def audible_time(annotations: DataFrame, recordings: DataFrame) -> DataFrame:
    """Per station and date: recorded and audible seconds, and the longest recorded run without aircraft.

    Seconds under several boxes count once; an hour without a recording breaks a run.
    """
    hours = recorded_hours(recordings).withColumn("hour_no", hour_number())
    hours = hours.join(free_spans(annotations), ["station_id", "hour_no"], "left")
    hours = hours.withColumn("free", F.coalesce("free", whole_hour()))
    days = hours.groupBy("station_id", "rec_date").agg(F.array_sort(F.collect_list(F.struct("hr", "free"))).alias("hours"))

    def of_day(hour: Column) -> Column:
        first = hour["hr"] * HOUR_S
        return F.transform(hour["free"], lambda s: F.struct((first + s["start"]).alias("start"), (first + s["end"]).alias("end")))

    def advance(state: Column, span: Column) -> Column:
        # A span that begins where the last one ended goes on across the full hour.
        begin = F.when(span["start"] == state["end"], state["begin"]).otherwise(span["start"])
        return F.struct(
            begin.alias("begin"), span["end"].alias("end"), F.greatest(state["longest"], span["end"] - begin).alias("longest")
        )

    start = F.struct(F.lit(0).alias("begin"), F.lit(-1).alias("end"), F.lit(0).alias("longest"))
    spans = days.select("station_id", "rec_date", F.size("hours").alias("n"), F.flatten(F.transform("hours", of_day)).alias("spans"))
    free = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    longest = F.aggregate("spans", start, advance, lambda s: s["longest"])
    recorded = F.col("n") * HOUR_S
    return spans.select(
        "station_id",
        "rec_date",
        recorded.cast("long").alias("recorded_s"),
        (recorded - free).cast("long").alias("audible_s"),
        (100 * (recorded - free) / recorded).alias("audible_pct"),
        longest.cast("long").alias("longest_free_s"),
    )
