"""Entry points that train and apply each model on the extract in ``extract_dir``.

Models are trained on events before ``cutoff`` and applied to later data, so predictions can be
compared with out-of-sample outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.models import demand, late_delivery, payment_delay, segments
from quayside.plans.extract import Extract


def predict_late_delivery(
    spark: SparkSession, extract_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Predict the probability of late delivery for each new load."""
    return late_delivery.predict_late_delivery(Extract(spark, extract_dir), cutoff)


def predict_payment_delay(
    spark: SparkSession, extract_dir: str, cutoff: date = date(2024, 11, 1)
) -> DataFrame:
    """Predict how many days after its due date each new invoice will be paid."""
    return payment_delay.predict_payment_delay(Extract(spark, extract_dir), cutoff)


def forecast_monthly_demand(
    spark: SparkSession, extract_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Forecast each product's order quantity for the next three months."""
    return demand.forecast_monthly_demand(Extract(spark, extract_dir), cutoff)


def segment_customers(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(Extract(spark, extract_dir))
