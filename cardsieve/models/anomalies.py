"""Unsupervised anomaly detection for card transactions.

Uses the histogram-based outlier score (Goldstein and Dengel, 2012) with one refinement: behaviour is
compared among accounts of similar size, because a burst that is anomalous on a personal card is
routine on a pooled one.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import row_sum
from cardsieve.models.features import (
    UNKNOWN_CODE,
    Feature,
    behaviour_features,
    encode_features,
    with_behaviour,
)
from cardsieve.sources.scratch import stage

PEER_GROUP = "account_size"

# Weight, in rows, of the global prior added to each peer group's histograms. Stabilizes small groups.
PRIOR_ROWS = 50


def fit_surprisal_tables(
    df: DataFrame, features: Mapping[str, Feature]
) -> dict[str, np.ndarray]:
    """Compute, for each feature, the negative log probability of each code within each peer group.

    Rows are counted in one pass, and the result size depends only on feature cardinality. Missing
    values get the group's expected surprisal, so that they are not scored as anomalies.
    """
    names = [name for name in features if name != PEER_GROUP]
    counts = {
        name: np.zeros((features[PEER_GROUP].levels + 1, features[name].levels + 1))
        for name in names
    }
    unpivoted = df.unpivot([PEER_GROUP], names, "feature", "code").filter(
        F.col("code") != UNKNOWN_CODE
    )
    for name, group, code, count in (
        unpivoted.groupBy("feature", PEER_GROUP, "code").count().collect()
    ):
        counts[name][group, code] = count

    surprisals = {}
    for name, histogram in counts.items():
        global_counts = histogram.sum(axis=0) + 1
        smoothed = histogram + PRIOR_ROWS * global_counts / global_counts.sum()
        probabilities = smoothed / smoothed.sum(axis=1, keepdims=True)
        surprisals[name] = -np.log(probabilities)
        surprisals[name][:, UNKNOWN_CODE] = (probabilities * surprisals[name]).sum(
            axis=1
        )
    return surprisals


def anomaly_scores(
    fact: DataFrame, locations: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return each transaction's ``anomaly_score``: its negative log likelihood under the fitted histograms."""
    features = behaviour_features()
    encoded = stage(
        encode_features(with_behaviour(fact, locations, channels), features), "features"
    )
    terms = [
        F.lit(table.ravel())[F.col(PEER_GROUP) * table.shape[1] + F.col(name)]
        for name, table in fit_surprisal_tables(encoded, features).items()
    ]
    return encoded.select("transaction_id", row_sum(terms).alias("anomaly_score"))
