"""Elastic net regression on encoded rows, using MLlib's normal equation solver."""

import math
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from paylens.functions.moments import weighted_variance
from paylens.models.fitted import FittedModel, fit_encoding
from paylens.models.linear import Linear, Term
from paylens.operators.condensing import condensed
from paylens.operators.features import REPORT_FEATURES, FeatureSpec


@dataclass(frozen=True)
class ElasticNet:
    """A linear model that minimises ``mse / 2 + l1 * sum(|w|) + l2 * sum(w ** 2) / 2``.

    ``penalty`` is ``l1 + l2``, and ``l1_share`` is the fraction of it assigned to ``l1``.
    """

    takes_condensed: ClassVar[bool] = True

    penalty: float = 0.4
    l1_share: float = 0.7

    def fit(self, train: DataFrame, spec: FeatureSpec = REPORT_FEATURES) -> FittedModel:
        """Fit the encoding and the coefficients with a single scan of the training data."""
        with condensed(train, spec) as (condensed_df, weighted_spec):
            encoding = fit_encoding(condensed_df, weighted_spec)
            variance = condensed_df.agg(
                weighted_variance(spec.label, weighted_spec.weight)
            ).first()[0]
            # MLlib divides its L2 term by the label's standard deviation; multiply to cancel that.
            l1 = self.penalty * self.l1_share
            l2 = self.penalty * (1 - self.l1_share) * math.sqrt(variance)
            model = LinearRegression(
                labelCol=spec.label,
                weightCol=weighted_spec.weight,
                regParam=l1 + l2,
                elasticNetParam=l1 / (l1 + l2) if l1 else 0.0,
                standardization=False,
                solver="normal",
                tol=1e-15,
                maxIter=2_000,
            ).fit(
                condensed_df.withColumn(
                    "features", array_to_vector(encoding.features())
                )
            )
        weights = zip(
            encoding.feature_names, model.coefficients.toArray().tolist(), strict=True
        )
        terms = [
            Term(name, weight, *encoding.scales.get(name, ()))
            for name, weight in weights
        ]
        return FittedModel(encoding, Linear(model.intercept, terms), spec)
