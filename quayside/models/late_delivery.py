"""Late-delivery risk model for freight loads, using features available at load creation."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, exp, expr, lit, size

from quayside.catalog.model import Tables
from quayside.functions.measures import hours_between, coalesce_zero
from quayside.models.features import fit_encoder, clipped_log1p
from quayside.operators.joins import skew_join
from quayside.plans import common
from quayside.plans.extract import derive_tables_before
from quayside.runtime import truncate_lineage

_NON_FEATURE_COLUMNS = ("load_id", "route_id", "created_at", "late")
# L2 regularisation strength, expressed as an equivalent number of loads.
PRIOR_LOADS = 10.0
# Prior variance, in log-odds, of the per-route effect that the load features do not explain.
ROUTE_VARIANCE = 0.1


def predict_late_delivery(tables: Tables, cutoff: date) -> DataFrame:
    """Score loads created on or after ``cutoff`` with a model trained on earlier events.

    A logistic regression on load size, distance and schedule gives the log-odds. These are adjusted
    by the route's residuals, with less shrinkage for routes that have more loads.
    Returns ``late_probability`` and the actual outcome ``late``, which is null until known.
    """
    training_df = truncate_lineage(
        _build_load_features(derive_tables_before(tables, cutoff)).dropna(subset="late")
    )
    add_log_odds = _fit_log_odds_model(training_df)

    expected = _sigmoid(col("log_odds"))
    residual_sum = F.sum(col("late").cast("double") - expected)
    precision = F.sum(expected * (1 - expected)) + 1 / ROUTE_VARIANCE
    route_effects = (
        add_log_odds(training_df)
        .groupBy("route_id")
        .agg((residual_sum / precision).alias("correction"))
    )

    new_loads = _build_load_features(tables).filter(col("created_at") >= lit(cutoff))
    probability = F.round(_sigmoid(col("log_odds") + coalesce_zero("correction")), 6)
    scored_df = skew_join(add_log_odds(new_loads), route_effects, "route_id")
    return scored_df.select("load_id", "late", probability.alias("late_probability"))


def _fit_log_odds_model(training_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Fit the model and return a function that adds late-delivery ``log_odds`` to load features."""
    num_loads, num_late = training_df.agg(count("*"), count_if("late")).first()
    encode = fit_encoder(
        training_df,
        [name for name in training_df.columns if name not in _NON_FEATURE_COLUMNS],
    )
    if encode is None or num_late in (0, num_loads):
        # With no usable features or only one class, fall back to the smoothed base rate.
        base_odds = (num_late + 1) / (num_loads - num_late + 1)
        return lambda df: df.withColumn("log_odds", lit(math.log(base_odds)))

    # Newton's method converges in a few passes over the data; gradient descent needs dozens.
    estimator = GeneralizedLinearRegression(
        family="binomial",
        regParam=PRIOR_LOADS / num_loads,
        tol=1e-3,
        linkPredictionCol="log_odds",
    )
    model = estimator.fit(
        encode(training_df).withColumn("label", col("late").cast("double"))
    )
    return lambda df: model.transform(encode(df))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _build_load_features(tables: Tables) -> DataFrame:
    loads = tables["stg_loads"].join(common.get_deliveries(tables), "load_id", "left")
    miles = coalesce("distance_miles", "typical_distance_miles").cast("double")
    return skew_join(loads, tables["dim_routes"], "route_id").select(
        "load_id",
        "route_id",
        "created_at",
        (~col("on_time_flag")).alias("late"),
        miles.alias("miles"),
        clipped_log1p(miles).alias("log_miles"),
        clipped_log1p("weight_lbs").alias("log_weight"),
        clipped_log1p("qty").alias("log_qty"),
        clipped_log1p(size(common.load_order_ids())).alias("log_orders"),
        clipped_log1p(hours_between("scheduled_pickup", "scheduled_delivery")).alias(
            "log_window"
        ),
        clipped_log1p("typical_transit_days").alias("log_typical"),
        *(
            expr(f"int(weekday(scheduled_pickup) = {day}) AS weekday_{day}")
            for day in range(7)
        ),
    )
