"""Calendar parts and durations derived from trip timestamps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, try_subtract, unix_micros

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def calendar_part_exprs(timestamp_column: str) -> dict[str, str]:
    """Return SQL expressions for a timestamp's calendar parts in UTC; ``weekday`` is 1 (Monday) to 7 (Sunday).

    Spark's built-ins apply the session time zone to every value, which doubles the cost of counting trips.
    """
    day = f"date_from_unix_date(int(floor(unix_seconds({timestamp_column}) / 86400)))"
    return {
        "year": f"year({day})",
        "month": f"month({day})",
        "day": day,
        "weekday": f"(weekday({day}) + 1)",
        "hour": f"int(pmod(unix_seconds({timestamp_column}), 86400) div 3600)",
    }


PICKUP_PARTS = calendar_part_exprs("pickup_datetime")


def resolve_dimensions(*names: str) -> list[Column | str]:
    """Resolve names to columns; ``year``, ``month``, ``day``, ``weekday`` and ``hour`` derive from the pickup time."""
    return [
        expr(f"{PICKUP_PARTS[name]} AS {name}") if name in PICKUP_PARTS else name
        for name in names
    ]


def with_pickup_parts(trips: DataFrame, *parts: str) -> DataFrame:
    return trips.select("*", *resolve_dimensions(*parts))


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_micros(micros: Column, bucket_micros: int) -> Column:
    """Round a timestamp down to the start of its fixed-width time bucket, using exact integer arithmetic."""
    return micros - pmod(micros, lit(bucket_micros))


def micros_between(start: str, end: str) -> Column:
    return try_subtract(unix_micros(end), unix_micros(start))


def minutes_between(start: str, end: str) -> Column:
    return micros_between(start, end) / MICROS_PER_MINUTE


def duration_micros() -> Column:
    """Return the time from pickup to drop-off in microseconds."""
    return micros_between("pickup_datetime", "dropoff_datetime")


def duration_minutes() -> Column:
    """Return the time from pickup to drop-off in fractional minutes."""
    return minutes_between("pickup_datetime", "dropoff_datetime")
