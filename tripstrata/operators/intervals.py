"""Peak concurrency and merging of time intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    posexplode,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
)

from tripstrata.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    floor_micros,
    timedelta_to_micros,
)
from tripstrata.functions.shares import argmax_label
from tripstrata.functions.windows import cumulative_window
from tripstrata.operators.lookup import broadcast_if_small, join_null_safe

SWEEP_SLOT_MICROS = 2 * MICROS_PER_MINUTE


def daily_peak_overlap(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the maximum concurrent intervals (``peak``) and when it first occurs (``peak_at``) per key and ``day``.

    Intervals are end-exclusive and must have a positive duration of at most one day. Uses a two-pass sweep line over
    +1/-1 events. The first pass counts events in short time buckets to prune most of each day. The second sweeps each
    remaining bucket independently by timestamp, which avoids shuffling or sorting the full set of events.
    """
    events = _steps(intervals, keys, start_col, end_col)
    candidate_buckets = broadcast_if_small(_find_peak_candidate_buckets(events, keys))
    return (
        join_null_safe(events, candidate_buckets, keys, never_null=["slot"])
        .groupBy(*keys, "slot", "opening_level", "instant")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "level",
            col("opening_level")
            + F.sum("step").over(cumulative_window(["slot", *keys], "instant")),
        )
        .groupBy(*keys, to_date(timestamp_micros("slot")).alias("day"))
        .agg(
            F.max("level").alias("peak"),
            timestamp_micros(argmax_label("instant", "level")).alias("peak_at"),
        )
        .filter(col("peak") > 0)
    )


def _steps(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Explode intervals into +1/-1 events, restarting them at midnight so each day sums independently from zero."""
    start_micros = unix_micros(start_col)
    end_micros = unix_micros(end_col)
    next_midnight = floor_micros(start_micros, MICROS_PER_DAY) + MICROS_PER_DAY
    restart_micros = when(end_micros >= next_midnight, next_midnight)
    return (
        intervals.select(
            *keys,
            posexplode(array(end_micros, start_micros, restart_micros)).alias(
                "kind", "instant"
            )
        )
        .filter(col("instant").isNotNull())
        .withColumn("step", when(col("kind") == 0, -1).otherwise(1))
        .withColumn("slot", floor_micros(col("instant"), SWEEP_SLOT_MICROS))
    )


def _find_peak_candidate_buckets(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return buckets whose upper bound (opening level plus all starts) reaches the day's maximum closing level."""
    day_keys = ["day", *keys]
    return (
        events.groupBy(*keys, "slot")
        .agg(F.sum("step").alias("net"), count_if(col("step") > 0).alias("rises"))
        .withColumn("day", floor_micros(col("slot"), MICROS_PER_DAY))
        .withColumn(
            "closing_level", F.sum("net").over(cumulative_window(day_keys, "slot"))
        )
        .withColumn("opening_level", col("closing_level") - col("net"))
        .withColumn(
            "reached", F.max("closing_level").over(Window.partitionBy(*day_keys))
        )
        .filter(
            (col("rises") > 0) & (col("opening_level") + col("rises") >= col("reached"))
        )
        .select(*keys, "slot", "opening_level")
    )


def aggregate_pickup_bursts(
    trips: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Aggregate pickups into partial sessions: ``first_pickup``, ``last_pickup`` and ``trips`` per key and time bucket.

    Buckets are ``gap`` wide, so none can contain a session boundary. The number of buckets per key is bounded by the
    time range, regardless of trip volume.
    """
    bucket = floor_micros(unix_micros("pickup_datetime"), timedelta_to_micros(gap))
    return (
        trips.groupBy(*keys, bucket.alias("slot"))
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            count("*").alias("trips"),
        )
        .drop("slot")
    )


def merge_spells(sessions: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge partial or previously merged sessions that overlap or are at most ``gap`` apart."""
    pickup_window = Window.partitionBy(*keys).orderBy("first_pickup")
    previous_max_end = F.max("last_pickup").over(
        pickup_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = unix_micros("first_pickup") - unix_micros(
        previous_max_end
    ) > timedelta_to_micros(gap)
    return (
        sessions.withColumn("after_break", is_new_session)
        .withColumn("spell", count_if("after_break").over(pickup_window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trips").alias("trips"),
        )
        .drop("spell")
    )
