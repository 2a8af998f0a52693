"""Train and apply a binary classifier using a time-based split."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.session import materialize

_log = logging.getLogger(__name__)


def train_and_score(
    examples: DataFrame,
    key: Sequence[str],
    features: Mapping[str, Column],
    label_col: str,
    first_scored_day: date,
    score_col: str,
) -> DataFrame:
    """Train a logistic regression on the examples before ``first_scored_day`` and score those from that day on.

    Returns ``key``, the boolean ``label_col`` and the predicted probability in ``score_col``. Features are
    numeric or boolean, and nulls are imputed as zero. Without training data, every probability is 0.5.
    """
    feature_array = F.array(
        *(F.coalesce(value.cast("double"), F.lit(0.0)) for value in features.values())
    )
    encoded = materialize(
        examples.select(
            *key, label_col, array_to_vector(feature_array).alias("features")
        )
    )
    train_df = encoded.filter(F.col("trade_dt") < first_scored_day)
    test_df = encoded.filter(F.col("trade_dt") >= first_scored_day)
    if train_df.isEmpty():
        return test_df.select(*key, label_col, F.lit(0.5).alias(score_col))
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    model = estimator.fit(
        train_df.select("features", F.col(label_col).cast("double").alias("label"))
    )
    _log.info(
        "weights for %s: %s",
        label_col,
        dict(zip(features, model.coefficients.toArray().round(3).tolist())),
    )
    return model.transform(test_df).select(
        *key, label_col, vector_to_array("probability")[1].alias(score_col)
    )


def clip_to_limit(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]`` so that one bad tick cannot dominate training. Nulls are preserved."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
