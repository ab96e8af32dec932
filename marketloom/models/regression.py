"""Logistic regression over column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, count_if, exp

from marketloom.functions.columns import alias_columns


def fit_probability_model(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column | None:
    """Fit the probability of ``label`` and return it as a column expression, or None unless both classes are present.

    ``df`` is scanned multiple times.
    """
    row_count, positive_count = df.agg(count("*"), count_if(label)).first()
    if positive_count in (0, row_count):
        return None
    training_df = df.select(
        *alias_columns(
            features=array_to_vector(array(*features)), label=label.cast("double")
        )
    )
    # An L2 penalty worth one row per feature keeps small-sample fits near the base rate and weakens as data grows.
    model = LogisticRegression(regParam=len(features) / row_count, tol=1e-5).fit(
        training_df
    )
    logit = model.intercept + sum(
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-logit))
