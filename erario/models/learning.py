"""Feature engineering and training helpers shared by the models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions import ColumnOrName
from erario.functions.logic import holds


def indicator(condition: ColumnOrName) -> Column:
    """Encode a condition as 1.0 or 0.0, treating null as 0.0."""
    return holds(condition).cast("double")


def smoothed_mean(
    total: ColumnOrName, count: ColumnOrName, prior: Column | float, prior_weight: float
) -> Column:
    """Return the mean shrunk towards `prior` by `prior_weight` pseudo-observations, or `prior` if there is no data."""
    return (F.zeroifnull(total) + prior * prior_weight) / (
        F.zeroifnull(count) + prior_weight
    )


def clip(value: Column, limit: Column | float) -> Column:
    """Clip `value` to [-`limit`, `limit`] to bound the influence of outliers."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def log_odds(probability: Column) -> Column:
    """Convert a probability to log-odds (logit), the scale on which logistic regression is linear."""
    return F.log(probability / (1 - probability))


def fit_logistic_regression(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression on a boolean label and return the predicted probability as a column expression.

    If the training data does not contain both classes, return the Laplace-smoothed positive rate as a constant.
    """
    row_count, positive_count = training_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(training_df)
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        assembled_df.select("features", indicator(label_col).alias("label"))
    )
    margin = (
        sum(
            F.col(name) * float(weight)
            for name, weight in zip(feature_cols, model.coefficients)
        )
        + model.intercept
    )
    return 1 / (1 + F.exp(-margin))
