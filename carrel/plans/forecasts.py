"""Estimates from the booking history: hourly demand for the week after the
latest booking made, and the no-show risk of bookings still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrel.operators import forecasts as ops
from carrel.plans.params import AS_OF
from carrel.plans.policies import resolved_bookings
from carrel.sources.tables import read_table

# The weight of a week of history relative to the week after it.
FORECAST_DECAY = 0.5
# Pseudo-bookings with which a user's or role's no-show rate is shrunk.
RISK_PRIOR_STRENGTH = 20.0


def booking_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bookings expected per resource type in each hour of the next week."""
    bookings = read_table(spark, base_dir, "bookings")
    resources = read_table(spark, base_dir, "resources")
    starts = ops.hourly_starts(bookings, resources)
    origin, weeks = ops.forecast_span(bookings)
    return ops.seasonal_forecast(starts, resources, origin, weeks, FORECAST_DECAY)


def no_show_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """No-show risk of every booking starting after mid-February."""
    return ops.no_show_risk(resolved_bookings(spark, base_dir), AS_OF, RISK_PRIOR_STRENGTH)
