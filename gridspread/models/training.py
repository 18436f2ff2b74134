"""Chronological train/holdout splitting and model fitting, shared by the ML models."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspread.functions.numeric import finite_or_null, zero_if_null
from gridspread.functions.times import DAY, hour_of_day, period_number
from gridspread.sources.scratch import materialize

_HOLDOUT_DAY_DIVISOR = 5
_REG_PARAM = 1e-3
_MAX_ITERATIONS = 25


def time_of_day_features(time_col: str) -> dict[str, Column]:
    """Encode the hour as sine/cosine features with 24- and 12-hour periods, so 23:00 is adjacent to midnight."""
    angle = hour_of_day(time_col) * (2 * math.pi / 24)
    return {
        f"{trig_fn.__name__}_{cycles}": trig_fn(angle * cycles)
        for trig_fn in (F.sin, F.cos)
        for cycles in (1, 2)
    }


@dataclass(frozen=True)
class Cases:
    """Train/holdout split by UTC day: the latest 20% of days are held out and the rest are used for training."""

    training: DataFrame
    held_out: DataFrame

    @classmethod
    def split(
        cls,
        df: DataFrame,
        time_col: str,
        passthrough_cols: list[str],
        features: Mapping[str, Column],
    ) -> "Cases":
        """Materialize and split ``passthrough_cols`` plus a ``features`` vector, imputing missing features with 0."""
        feature_df = df.select(
            *passthrough_cols,
            *(expr.cast("double").alias(name) for name, expr in features.items()),
        )
        vector = array_to_vector(
            F.array(*(zero_if_null(finite_or_null(name)) for name in features))
        )
        samples = materialize(feature_df, "cases").select(
            *passthrough_cols, vector.alias("features")
        )

        day = period_number(time_col, DAY)
        distinct_days = samples.agg(
            F.sort_array(F.collect_set(day), asc=False).alias("days")
        )
        first_holdout_day = F.get(
            "days", (F.ceil(F.size("days") / _HOLDOUT_DAY_DIVISOR) - 1).cast("int")
        )
        cutoff_day = distinct_days.select(zero_if_null(first_holdout_day)).first()[0]
        return cls(samples.filter(day < cutoff_day), samples.filter(day >= cutoff_day))

    def predict_value(self, label_col: str) -> DataFrame:
        """Return the holdout set with a ridge regression ``prediction``, which is 0 if the training set is empty."""
        if self.training.isEmpty():
            return self.held_out.withColumn("prediction", F.lit(0.0)).drop("features")
        model = LinearRegression(
            labelCol=label_col, regParam=_REG_PARAM, solver="normal"
        ).fit(self.training)
        return model.transform(self.held_out).drop("features")

    def predict_probability(self, label_col: str) -> DataFrame:
        """Return the holdout set with the logistic regression ``probability`` that ``label_col`` is true.

        Falls back to the Laplace-smoothed base rate unless the training set contains both classes.
        """
        n_samples, n_positive = self.training.agg(
            F.count("*"), F.count_if(label_col)
        ).first()
        if n_positive in (0, n_samples):
            return self.held_out.withColumn(
                "probability", F.lit((n_positive + 1) / (n_samples + 2))
            ).drop("features")
        estimator = LogisticRegression(
            regParam=_REG_PARAM, maxIter=_MAX_ITERATIONS, tol=1e-4
        )
        scored = estimator.fit(
            self.training.withColumn("label", F.col(label_col).cast("double"))
        ).transform(self.held_out)
        probability = vector_to_array("probability")[1].alias("probability")
        return scored.select(*self.held_out.columns, probability).drop("features")
