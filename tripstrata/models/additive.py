"""Ridge regression on categorical factors with a numeric or binary label, fitted on the full dataset with MLlib.

A factor is an integer-valued SQL expression. Each distinct value, including null, is a level with its own
coefficient. The score is the intercept plus one coefficient per factor; levels unseen in training contribute zero.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, avg, count, expr, lit, unwrap_udt

from tripstrata.errors import ConvergenceError

MAX_ITERATIONS = 1000
TOLERANCE = 1e-5
ALL_LEVELS = 2**31 - 1

# Keeps a probability strictly between 0 and 1 in double precision.
MAX_LOGIT = 30

# Adds a ``prediction`` column to a DataFrame that has the columns referenced by the factors.
Predictor = Callable[[DataFrame], DataFrame]


def fit_linear(
    rows: DataFrame, factors: Sequence[str], label: Column, penalty: float
) -> Predictor:
    """Fit a ridge regression. ``penalty`` shrinks each coefficient like that many extra rows with zero effect."""
    problem = _RegressionProblem.of(rows, factors, label)
    if not problem.spread:
        return _constant_predictor(problem.mean)
    # Rescale the penalty because MLlib applies regParam to the mean loss with the label scaled to unit variance.
    return problem.fit(
        LinearRegression(
            solver="l-bfgs", regParam=penalty * problem.spread / problem.n_rows
        )
    )


def fit_logistic(
    rows: DataFrame, factors: Sequence[str], label: Column, penalty: float
) -> Predictor:
    """Fit a logistic model of P(label = 1), with a normal prior of variance ``1 / penalty`` on each coefficient."""
    problem = _RegressionProblem.of(rows, factors, label)
    if not problem.spread:
        return _constant_predictor(
            (problem.mean * problem.n_rows + 1) / (problem.n_rows + 2)
        )
    predict_logit = problem.fit(
        LogisticRegression(family="binomial", regParam=penalty / problem.n_rows)
    )
    probability = expr(
        f"1 / (1 + exp(-greatest(least(prediction, {MAX_LOGIT}), -{MAX_LOGIT})))"
    )
    return lambda df: predict_logit(df).withColumn("prediction", probability)


def _constant_predictor(value: float) -> Predictor:
    return lambda rows: rows.withColumn("prediction", lit(value))


def _with_levels(rows: DataFrame, factors: Sequence[str]) -> DataFrame:
    levels_sql = ", ".join(
        f"concat_ws('=', '{idx}', string({factor}))"
        for idx, factor in enumerate(factors)
    )
    return rows.withColumn("levels", expr(f"array({levels_sql})"))


@dataclass(frozen=True)
class _RegressionProblem:
    """Training data with ``levels`` and ``label`` columns, plus the label's mean and standard deviation."""

    rows: DataFrame
    factors: Sequence[str]
    n_rows: int
    mean: float
    spread: float

    @classmethod
    def of(cls, rows: DataFrame, factors: Sequence[str], label: Column) -> Self:
        train_df = _with_levels(rows, factors).select(
            "levels", label.cast("double").alias("label")
        )
        n_rows, mean, stddev = train_df.agg(
            count("*"), avg("label"), F.stddev("label")
        ).first()
        return cls(train_df, factors, n_rows, mean or 0.0, stddev or 0.0)

    def fit(self, estimator: LinearRegression | LogisticRegression) -> Predictor:
        """Fit the model and return a predictor that sums the intercept and the coefficients of each row's levels."""
        vectorizer = CountVectorizer(
            inputCol="levels", outputCol="features", vocabSize=ALL_LEVELS
        ).fit(self.rows)
        estimator.setParams(
            standardization=False, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        )
        model = estimator.fit(vectorizer.transform(self.rows))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise ConvergenceError(
                f"the loss was still falling after {MAX_ITERATIONS} passes"
            )
        coefficients = expr(
            f"array({', '.join(f'{coef!r}D' for coef in model.coefficients.toArray().tolist())})"
        )
        level_indices = unwrap_udt("features")["indices"]
        score = aggregate(
            level_indices,
            lit(model.intercept),
            lambda acc, idx: acc + coefficients[idx],
        )

        def predict(df: DataFrame) -> DataFrame:
            return vectorizer.transform(_with_levels(df, self.factors)).select(
                *df.columns, score.alias("prediction")
            )

        return predict
