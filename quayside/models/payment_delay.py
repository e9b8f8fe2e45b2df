"""Payment delay model: predicts the days between an invoice's due date and its settlement."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from quayside.catalog.model import Tables
from quayside.functions.measures import days_between, coalesce_zero
from quayside.models.features import fit_encoder, clipped_log1p
from quayside.operators.joins import skew_join
from quayside.plans.extract import derive_tables_before
from quayside.runtime import truncate_lineage

NUMERIC_FEATURES = ("log_amount", "term_days")
CATEGORICAL_FEATURES = (
    "customer_segment",
    "customer_region",
    "contract_priority",
    "currency",
)
# Shrinkage prior: a customer's own effect gets half weight at this many invoices, and more above it.
PRIOR_INVOICES = 2.0
# Invoices due this close to the cutoff, or after it, are right-censored: only promptly paid ones
# have settled. They are down-weighted because they would bias the model towards short delays.
UNRIPE_DAYS, UNRIPE_WEIGHT = 21, 0.05


def predict_payment_delay(tables: Tables, cutoff: date) -> DataFrame:
    """Predict the delay of invoices dated on or after ``cutoff``, training on earlier events.

    A linear regression on invoice and customer attributes gives a baseline, which also covers new
    customers. For known customers, their shrunk mean residual is added to the baseline. The actual
    ``delay_days`` is null until an invoice is settled.
    """
    new_invoices = _build_invoice_features(tables).filter(
        col("invoice_date") >= lit(cutoff)
    )
    is_mature = col("due_date") < lit(cutoff - timedelta(days=UNRIPE_DAYS))
    settled_df = truncate_lineage(
        _build_invoice_features(derive_tables_before(tables, cutoff))
        .dropna(subset="delay_days")
        .withColumn("trust", when(is_mature, 1.0).otherwise(UNRIPE_WEIGHT))
    )
    if settled_df.isEmpty():
        return new_invoices.selectExpr(
            "invoice_id", "delay_days", "0D AS predicted_delay_days"
        )

    # Normalise weights per customer so that a high-volume customer does not dominate its segment.
    smoothed_count = (F.sum("trust") + PRIOR_INVOICES).alias("evidence")
    weight = col("trust") / coalesce("evidence", lit(1 + PRIOR_INVOICES))
    customer_counts = settled_df.groupBy("customer_id").agg(smoothed_count)
    weighted_df = skew_join(settled_df, customer_counts, "customer_id").withColumn(
        "weight", weight
    )
    encode = fit_encoder(settled_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    estimator = LinearRegression(
        labelCol="delay_days", weightCol="weight", regParam=0.1, solver="normal"
    )
    baseline = estimator.fit(encode(truncate_lineage(weighted_df)))

    weighted_residual = col("trust") * (col("delay_days") - col("prediction"))
    customer_effects = (
        baseline.transform(encode(settled_df))
        .groupBy("customer_id")
        .agg((F.sum(weighted_residual) / smoothed_count).alias("habit"))
    )
    prediction = F.round(col("prediction") + coalesce_zero("habit"), 4).alias(
        "predicted_delay_days"
    )
    scored_df = skew_join(
        baseline.transform(encode(new_invoices)), customer_effects, "customer_id"
    )
    return scored_df.select("invoice_id", "delay_days", prediction)


def _build_invoice_features(tables: Tables) -> DataFrame:
    priorities = tables["dim_customers"].select("customer_id", "contract_priority")
    is_settled = expr("amount > 0 AND amount_paid >= amount")
    return skew_join(tables["mart_sales_revenue"], priorities, "customer_id").select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "due_date",
        when(is_settled, days_between("due_date", "paid_at")).alias("delay_days"),
        clipped_log1p("amount").alias("log_amount"),
        days_between("invoice_date", "due_date").alias("term_days"),
        *CATEGORICAL_FEATURES,
    )
