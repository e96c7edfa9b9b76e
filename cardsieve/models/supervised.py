"""Supervised models fitted to investigated cases. They train on earlier days and predict on the most recent ones."""

from collections.abc import Mapping

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.errors import ConvergenceError
from cardsieve.functions.measures import row_sum
from cardsieve.functions.times import from_date_id
from cardsieve.models.features import (
    Feature,
    behaviour_features,
    encode_features,
    profile_features,
    with_behaviour,
)
from cardsieve.operators.labels import filter_confirmed_frauds, with_fraud_labels
from cardsieve.operators.star import with_dimensions
from cardsieve.schemas import FACT_TABLE
from cardsieve.sources.scratch import stage

HELD_OUT_DAYS = 21
# Training normally converges within a few dozen iterations. Reaching this limit raises ConvergenceError.
MAX_ITERATIONS = 2000
FRAUD_PENALTY = 1e-4
TYPE_PENALTY = 2e-2


def split_by_day(
    df: DataFrame, fact: DataFrame, held_out_days: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (train, holdout), holding out the last ``held_out_days`` days of ``fact``. Drops undated rows."""
    last_day = fact.select(F.unix_date(from_date_id(F.max("date_id")))).first()[0]
    is_holdout = F.col("day") > F.lit(last_day) - held_out_days
    return df.filter(~is_holdout), df.filter(is_holdout)


def _count_feature_patterns(
    examples: DataFrame, features: Mapping[str, Feature], target: str
) -> DataFrame:
    return stage(examples.groupBy(*features, target).count(), "patterns")


def _fit_margins(
    patterns: DataFrame, features: Mapping[str, Feature], penalty: float
) -> list[Column]:
    """Fit a logistic regression of ``label`` on the one-hot encoded features.

    Returns each class's log odds as a column expression summing the row's weights, so scoring builds no vectors.
    """
    encoded_columns = [f"{name}_levels" for name in features]
    encoder, _, model = (
        Pipeline(
            stages=[
                OneHotEncoder(
                    inputCols=list(features),
                    outputCols=encoded_columns,
                    handleInvalid="keep",
                ),
                VectorAssembler(inputCols=encoded_columns, outputCol="features"),
                LogisticRegression(
                    weightCol="count", regParam=penalty, maxIter=MAX_ITERATIONS
                ),
            ]
        )
        .fit(patterns)
        .stages
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"The logistic regression did not converge in {MAX_ITERATIONS} steps"
        )

    def build_margin(intercept: float, weights: np.ndarray) -> Column:
        weight_tables = zip(
            features,
            np.split(weights, np.cumsum(encoder.categorySizes)[:-1]),
            strict=True,
        )
        return row_sum(
            F.coalesce(F.get(F.lit(table), name), F.lit(0.0))
            for name, table in weight_tables
        ) + float(intercept)

    margins = list(
        map(
            build_margin,
            model.interceptVector.toArray(),
            model.coefficientMatrix.toArray(),
        )
    )
    # A binary model has coefficients only for the positive class.
    return margins if len(margins) > 1 else [F.lit(0.0), *margins]


def predict_fraud_probabilities(
    star: Mapping[str, DataFrame], labels: DataFrame, held_out_days: int = HELD_OUT_DAYS
) -> DataFrame:
    """Predict ``fraud_probability`` for each transaction in the holdout period, using only earlier days' labels.

    Classes are not reweighted, so the probabilities stay calibrated to the actual fraud rate.
    """
    fact = star[FACT_TABLE]
    features = behaviour_features() | profile_features()
    df = with_behaviour(fact, star["wh_location"], star["wh_channel"])
    df = stage(
        encode_features(
            with_dimensions(df, star, "wh_customer", "wh_merchant"), features, "day"
        ),
        "features",
    )
    train, holdout = split_by_day(df, fact, held_out_days)

    examples = with_fraud_labels(train, labels).withColumn(
        "label", F.col("is_fraud").cast("double")
    )
    patterns = _count_feature_patterns(examples, features, "label")
    classes = [row.label for row in patterns.select("label").distinct().collect()]
    if len(classes) < 2:
        return holdout.select(
            "transaction_id",
            F.lit(max(classes, default=0.0)).alias("fraud_probability"),
        )
    _, log_odds = _fit_margins(patterns, features, FRAUD_PENALTY)
    return holdout.select(
        "transaction_id", (1 / (1 + F.exp(-log_odds))).alias("fraud_probability")
    )


def fraud_types(
    fact: DataFrame,
    locations: DataFrame,
    channels: DataFrame,
    labels: DataFrame,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Return a ``predicted_type`` for each confirmed fraud in the holdout period; null if no training row has a type."""
    features = behaviour_features()
    frauds = stage(
        filter_confirmed_frauds(
            encode_features(with_behaviour(fact, locations, channels), features, "day"),
            labels,
        ),
        "frauds",
    )
    train, holdout = split_by_day(frauds, fact, held_out_days)

    patterns = _count_feature_patterns(
        train.dropna(subset=["fraud_type"]), features, "fraud_type"
    )
    if patterns.isEmpty():
        return holdout.select(
            "transaction_id", F.lit(None).cast("string").alias("predicted_type")
        )
    indexer = StringIndexer(
        inputCol="fraud_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(patterns)
    margins = F.array(
        *_fit_margins(indexer.transform(patterns), features, TYPE_PENALTY)
    )
    predicted_type = F.element_at(
        F.lit(indexer.labels),
        F.array_position("margins", F.array_max("margins")).cast("int"),
    )
    return holdout.withColumn("margins", margins).select(
        "transaction_id", predicted_type.alias("predicted_type")
    )
