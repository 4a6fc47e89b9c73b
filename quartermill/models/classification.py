"""Classify series as seasonally adjusted or unadjusted using only their values."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    least,
    lit,
    log1p,
    median,
    signum,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from quartermill.functions.numbers import ZERO_TOLERANCE, finite_or_null
from quartermill.models.seasons import seasonal_deviation
from quartermill.operators import quarters
from quartermill.operators.registry import single_code_agg
from quartermill.sources.tables import ADJUSTED, SEASONAL_CODES, UNADJUSTED
from quartermill.workspace import truncate_lineage

MIN_POINTS = 24
# Labelled series whose id ends in one of these suffixes are held out as the test set.
TEST_SPLIT_SUFFIXES = ("0", "1", "2")
# Clip deviations at this multiple of their median magnitude per series so outliers cannot dominate.
DEVIATION_LIMIT = 4.0
AUTOCORRELATION_LAGS = (1, 2, 4)


def build_seasonality_features(
    grid: DataFrame, min_points: int = MIN_POINTS
) -> DataFrame:
    """Build `features` from deviations from the yearly average, for series with enough observations.

    The features are the share of variance explained by a fixed quarterly pattern, that share
    weighted by sample size (log-scaled), and the autocorrelations at `AUTOCORRELATION_LAGS`.
    """
    deviation = col("value")
    scale = (
        median(F.abs(deviation)).over(Window.partitionBy("series_id")) + ZERO_TOLERANCE
    )
    clipped = signum(deviation) * least(F.abs(deviation) / scale, lit(DEVIATION_LIMIT))
    lag_products = {
        f"echo_{lag}": deviation * quarters.value_at(-lag)
        for lag in AUTOCORRELATION_LAGS
    }

    def normalise(moment: Column) -> Column:
        return zeroifnull(
            finite_or_null(try_divide(moment, avg(deviation * deviation)))
        )

    quarter_means = [
        avg(when(col("quarter") == quarter, deviation)) for quarter in (1, 2, 3, 4)
    ]
    seasonal_share = normalise(sum(mean * mean for mean in quarter_means) / 4)
    features = array(
        seasonal_share,
        log1p(count(deviation) * seasonal_share),
        *(normalise(avg(name)) for name in lag_products),
    )
    return (
        quarters.points(grid)
        .withColumn("value", seasonal_deviation())
        .withColumn("value", clipped)
        .withColumns(lag_products)
        .groupBy("series_id")
        .agg(features.alias("features"), count("*").alias("points"))
        .filter(col("points") >= min_points)
        .drop("points")
    )


def classify_seasonality(grid: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each series' registry `label` (if unambiguous), `split` and `predicted` label.

    A logistic regression is fitted on the 'train' split only. The 'test' split indicates how
    reliable its predictions are for the 'unlabelled' series.
    """
    labels_df = registry.groupBy("series_id").agg(
        single_code_agg("seasonal", SEASONAL_CODES).alias("label")
    )
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(substring("series_id", -1, 1).isin(*TEST_SPLIT_SUFFIXES), "test")
        .otherwise("train")
    )
    features_df = build_seasonality_features(grid).join(labels_df, "series_id", "left")
    series_df = truncate_lineage(features_df.withColumn("split", split))
    log_odds = _fit_unadjusted_log_odds(series_df.filter("split = 'train'"))
    predicted = when(log_odds > 0, UNADJUSTED).otherwise(ADJUSTED)
    return series_df.select("series_id", "label", "split", predicted.alias("predicted"))


def _fit_unadjusted_log_odds(train_df: DataFrame) -> Column:
    """Fit the model and return its log-odds expression over `features`; 0 if `train_df` is empty."""
    if train_df.isEmpty():
        return lit(0.0)
    samples_df = train_df.select(
        array_to_vector(col("features")).alias("features"),
        (col("label") == UNADJUSTED).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(samples_df)
    weights = enumerate(model.coefficients.toArray().tolist())
    return sum(col("features")[i] * weight for i, weight in weights) + model.intercept
