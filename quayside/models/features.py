"""Feature engineering helpers that build MLlib feature vectors with no missing values."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, log1p, when

# Z-scores are clipped to this magnitude so that a single outlier cannot dominate a prediction.
MAX_Z_SCORE = 4.0
NUM_HASH_BUCKETS = 256


def clipped_log1p(value: Column | str) -> Column:
    """Return ``ln(1 + x)`` with negative inputs clipped to 0. Nulls are preserved."""
    value = (col(value) if isinstance(value, str) else value).cast("double")
    return log1p(when(value < 0, 0.0).otherwise(value))


def build_z_score_columns(
    sample_df: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    """Map each column to an expression that scales it to mean 0 and variance 1 over ``sample_df``.

    Nulls get a z-score of 0. Constant columns carry no information and are omitted.
    """
    stats = [
        expr(f"struct(avg({c}), stddev_pop({c}), min({c}) < max({c}))") for c in columns
    ]
    return {
        name: coalesce((col(name) - mean) / stddev, lit(0.0))
        for name, (mean, stddev, has_variance) in zip(
            columns, sample_df.agg(*stats).first()
        )
        if has_variance
    }


def fit_encoder(
    training_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
) -> Callable[[DataFrame], DataFrame] | None:
    """Return a function that adds a ``features`` vector to any DataFrame with these columns.

    Categories are hashed, so unseen values need no special handling and the model size does not
    grow with the data. Returns ``None`` if there are no usable features.
    """
    z_scores = {
        f"{name}_score": greatest(least(z_score, lit(MAX_Z_SCORE)), lit(-MAX_Z_SCORE))
        for name, z_score in build_z_score_columns(training_df, numeric_cols).items()
    }
    input_cols, stages = list(z_scores), []
    if categorical_cols:
        names = list(categorical_cols)
        hasher = FeatureHasher(
            inputCols=names, categoricalCols=names, numFeatures=NUM_HASH_BUCKETS
        )
        input_cols.append(hasher.getOutputCol())
        stages.append(hasher)
    if not input_cols:
        return None
    encoder = PipelineModel(
        [*stages, VectorAssembler(inputCols=input_cols, outputCol="features")]
    )
    return lambda df: encoder.transform(df.withColumns(z_scores))
