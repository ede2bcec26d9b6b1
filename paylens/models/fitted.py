"""The learner interface and the fitted model it returns."""

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame

from paylens.models import scoring
from paylens.models.scoring import Predictor
from paylens.operators.encoding import Encoding
from paylens.operators.features import FeatureSpec


@dataclass(frozen=True)
class FittedModel:
    """A tree ensemble or linear predictor, and the feature encoding fitted with it."""

    encoding: Encoding
    predictor: Predictor
    spec: FeatureSpec

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to unencoded rows."""
        return df.withColumn(
            "prediction", scoring.prediction(self.predictor, self.spec)
        )


class Learner(Protocol):
    """A dataclass of hyperparameters that fits a model and its encoding.

    ``takes_condensed`` is true if rows with identical inputs can be aggregated without changing
    the fitted model.
    """

    takes_condensed: ClassVar[bool]

    def fit(self, train: DataFrame, spec: FeatureSpec) -> FittedModel:
        """Fit a model on exactly the given rows."""


def fit_encoding(train: DataFrame, spec: FeatureSpec) -> Encoding:
    """Fit the feature encoding, raising ``ValueError`` if the training data is empty."""
    encoding = Encoding.fit(train, spec)
    if not encoding.row_count:
        raise ValueError("There are no rows to train on.")
    return encoding
