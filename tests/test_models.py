"""Tests for model holdout accuracy, data leakage and degenerate inputs."""

from datetime import date

import numpy as np
import pytest

from quayside.models import PREDICTORS, queries
from quayside.models.segments import segment_customers
from quayside.plans.extract import DerivedTables, Extract
from tests.made_up import event, invoice, order, uid
from tests.support import extract_of, rows, values

CUTOFF = date(2024, 11, 1)


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.1")


def test_late_delivery_model_meets_auc_threshold(spark, sample):
    predictions = queries.predict_late_delivery(spark, sample).toPandas()
    assert predictions.late_probability.between(0, 1).all()
    labeled = predictions.dropna()
    is_late = labeled.late.astype(bool)
    ranks = labeled.late_probability.rank()
    roc_auc = (ranks[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()
    assert roc_auc >= 0.75


def test_payment_delay_model_beats_median_baseline(spark, sample):
    predictions = queries.predict_payment_delay(spark, sample).toPandas()
    assert np.isfinite(predictions.predicted_delay_days).all()
    actual_delay = predictions.delay_days
    mae = (actual_delay - predictions.predicted_delay_days).abs().mean()
    assert mae <= 0.6 * (actual_delay - actual_delay.median()).abs().mean()


def test_demand_forecast_beats_last_month_baseline(spark, sample):
    forecast = queries.forecast_monthly_demand(spark, sample).toPandas()
    november_df = Extract(spark, sample)["stg_orders"].where(
        "trunc(order_date, 'MM') = '2024-11-01'"
    )
    baseline = forecast.product_id.map(
        dict(rows(november_df.groupBy("product_id").sum("qty")))
    )
    total_abs_error = (forecast.actual_qty - forecast.predicted_qty).abs().sum()
    assert (forecast.predicted_qty >= 0).all()
    assert (
        total_abs_error <= 0.85 * (forecast.actual_qty - baseline.fillna(0)).abs().sum()
    )


def test_five_segments_explain_most_of_the_variance(spark, sample):
    customers = queries.segment_customers(spark, sample).toPandas()
    features = np.log1p(
        customers[["recency_days", "orders", "spend"]].astype(float).clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(customers.cluster_id).transform("mean")
    assert set(customers.cluster_id) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.3 * (features**2).to_numpy().sum()


@pytest.mark.parametrize(
    ("name", "outcome_type", "prediction"),
    [
        ("late_delivery", "DeliveryEvent", ("load_id", "late_probability")),
        ("payment_delay", "PaymentReceived", ("invoice_id", "predicted_delay_days")),
        (
            "monthly_demand",
            "SalesOrderCreated",
            ("product_id || month_start", "predicted_qty"),
        ),
    ],
)
def test_post_cutoff_outcomes_do_not_leak_into_predictions(
    spark, messy_extract, name, outcome_type, prediction
):
    extract = Extract(spark, messy_extract)
    is_holdout_outcome = f"event_type = '{outcome_type}' AND event_time >= '{CUTOFF}'"
    filtered_events_df = extract["fact_events"].where(f"NOT ({is_holdout_outcome})")
    full_predictions, filtered_predictions = (
        dict(rows(PREDICTORS[name](tables, CUTOFF), *prediction))
        for tables in (extract, DerivedTables(filtered_events_df, extract))
    )
    assert full_predictions and full_predictions == filtered_predictions
    assert np.isfinite(list(full_predictions.values())).all()


def test_models_return_defaults_without_training_data(spark, tmp_path):
    after_cutoff = "2025-01-01"
    events = [
        order(1, after_cutoff, customer_id="C", product_id="D"),
        invoice(1, 1, after_cutoff),
        event("LoadCreated", after_cutoff, load_id=uid(1), created_at=after_cutoff),
    ]
    master_data = {
        "raw_customers": [{"record_no": 1, "customer_id": "C"}],
        "raw_products": [{"record_no": 1, "product_id": "D"}],
    }
    tables = extract_of(spark, tmp_path, events, **master_data)
    assert values(PREDICTORS["late_delivery"](tables, CUTOFF), "late_probability") == [
        0.5
    ]
    assert values(
        PREDICTORS["payment_delay"](tables, CUTOFF), "predicted_delay_days"
    ) == [0]
    assert values(PREDICTORS["monthly_demand"](tables, CUTOFF), "predicted_qty") == [
        0,
        0,
        0,
    ]
    assert values(segment_customers(tables), "cluster_id") == [0]


@pytest.mark.parametrize(("months", "level"), [(1, 6), (2, 8), (5, 8), (10, 8)])
def test_demand_model_is_tuned_on_short_and_long_histories(
    spark, tmp_path, months, level
):
    # Constant demand is best forecast without the shrinkage that an untuned model applies.
    events = [
        order(n, f"2024-{10 - n:02}-15", product_id="D", qty=8) for n in range(months)
    ]
    tables = extract_of(
        spark, tmp_path, events, raw_products=[{"record_no": 1, "product_id": "D"}]
    )
    assert (
        values(PREDICTORS["monthly_demand"](tables, CUTOFF), "predicted_qty")
        == [level] * 3
    )
