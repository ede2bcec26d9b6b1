"""Random forest regression.

MLlib scans every feature of every row at each level of each tree. For large tables, each bootstrap
sample is therefore binned and aggregated first, and its tree is grown from histograms.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from paylens.domain import SEED
from paylens.models.binned_forest import MAX_BINNED_DEPTH, grow_forests
from paylens.models.fitted import FittedModel
from paylens.models.mllib import MAX_DEPTH, grow_to_depths
from paylens.operators.features import REPORT_FEATURES, FeatureSpec

# In smaller tables few rows have identical bin codes, so aggregation saves little.
MIN_BINNED_ROWS = 200_000


@dataclass(frozen=True)
class RandomForest:
    """A forest that averages trees grown on bootstrap samples, without feature subsampling."""

    takes_condensed: ClassVar[bool] = False

    trees: int = 50
    max_depth: int = 12
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"A forest needs at least one tree, of 1 to {MAX_DEPTH} levels."
            )

    def fit(self, train: DataFrame, spec: FeatureSpec = REPORT_FEATURES) -> FittedModel:
        """Fit on all of the given rows, sampling each row independently for each tree."""
        return self.fit_depths(train, spec, [self.max_depth])[0]

    def fit_depths(
        self, train: DataFrame, spec: FeatureSpec, depths: Sequence[int]
    ) -> list[FittedModel]:
        """Fit the deepest forest once and return a model truncated to each requested depth."""
        if spec.weight:
            raise ValueError(
                "A forest resamples single rows, so it cannot take condensed ones."
            )
        if max(depths) <= MAX_BINNED_DEPTH and train.count() >= MIN_BINNED_ROWS:
            return grow_forests(train, spec, self.trees, depths, self.seed)
        estimator = RandomForestRegressor(
            numTrees=self.trees, maxDepth=max(depths), cacheNodeIds=True, seed=self.seed
        )
        return grow_to_depths(estimator, train, spec, train.columns, depths)
