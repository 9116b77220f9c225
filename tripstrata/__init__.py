"""Layered trip-record analytics on Spark.

Monthly files of yellow-taxi and rideshare trips are conformed into silver tables and aggregated into marts. Audits,
reports, network metrics, models and streaming jobs all use the same conformed trips.
"""

__version__ = "0.1.0"
