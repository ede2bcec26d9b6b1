"""Gradient boosting with squared error loss and no feature subsampling.

MLlib scans every feature of every row at each level of each tree. Large tables are therefore
binned at MLlib's thresholds and aggregated first, and the same trees are grown from histograms.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from paylens.domain import SEED
from paylens.models.binned_boosting import MAX_BINNED_DEPTH, BoostingSchedule, boost
from paylens.models.binning import BinnedRows, binned
from paylens.models.fitted import FittedModel
from paylens.models.mllib import MAX_DEPTH, grow_trees
from paylens.operators.condensing import condensed
from paylens.operators.features import REPORT_FEATURES, FeatureSpec

# Below this many distinct inputs, job startup dominates training time and binning does not help.
MIN_BINNED_INPUTS = 200_000


@dataclass(frozen=True)
class BoostedTrees:
    """Hyperparameters for a gradient-boosted ensemble of ``rounds`` trees.

    The first tree fits the labels. Each later tree fits the residuals and is scaled by
    ``learning_rate``, so any prefix of the ensemble equals a model trained for fewer rounds.
    """

    takes_condensed: ClassVar[bool] = True

    rounds: int = 100
    learning_rate: float = 0.1
    max_depth: int = 5

    def __post_init__(self) -> None:
        if self.rounds < 1 or not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"Boosting needs at least one tree, of 1 to {MAX_DEPTH} levels."
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError("The learning rate must be above 0 and at most 1.")

    @property
    def schedule(self) -> BoostingSchedule:
        """The per-tree weights and the maximum tree depth."""
        return BoostingSchedule(
            [1.0, *[self.learning_rate] * (self.rounds - 1)], self.max_depth
        )

    def fit(
        self, train: DataFrame | BinnedRows, spec: FeatureSpec = REPORT_FEATURES
    ) -> FittedModel:
        """Fit on all of the given rows. After the first scan, only distinct inputs are read."""
        if isinstance(train, BinnedRows):
            ((_, ensemble),) = boost(train, [self.schedule])
            return FittedModel(train.encoding, ensemble, spec)
        # MLlib fits each tree to twice the residual, so its step size is half the learning rate.
        estimator = GBTRegressor(
            maxIter=self.rounds,
            stepSize=self.learning_rate / 2,
            maxDepth=self.max_depth,
            seed=SEED,
        )
        with boosting_rows(train, spec, self.max_depth) as (rows, weighted_spec):
            if isinstance(rows, BinnedRows):
                return self.fit(rows, weighted_spec)
            return grow_trees(estimator, rows, weighted_spec, key=spec.columns)


@contextmanager
def boosting_rows(
    train: DataFrame, spec: FeatureSpec, max_depth: int, fits: int = 1
) -> Iterator[tuple[DataFrame | BinnedRows, FeatureSpec]]:
    """Yield the condensed training rows, binned when worthwhile, and their weighted feature spec.

    The more ``fits`` share each scan of the binned rows, the lower the row threshold for binning.
    """
    with condensed(train, spec) as (condensed_df, weighted_spec):
        if (
            max_depth > MAX_BINNED_DEPTH
            or fits * condensed_df.count() < MIN_BINNED_INPUTS
        ):
            yield condensed_df, weighted_spec
        else:
            yield binned(condensed_df, weighted_spec), weighted_spec
