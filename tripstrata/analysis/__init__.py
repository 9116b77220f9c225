"""Reports on trip volume, mode share, geography, time patterns and fares.

Most take pre-aggregated trip counts from ``RawData.trip_counts`` or ``operators.counting.count_trips``, so the
trips are scanned once and all joins and window functions run on the aggregates.
"""
