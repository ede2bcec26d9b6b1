"""A linear model, and its evaluation on one batch of rows inside a task."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from paylens.models.trees import Features, Scenario


class Term(NamedTuple):
    """``weight`` times the scaled feature. A missing number stands at its mean."""

    feature: str
    weight: float
    mean: float = 0.0
    deviation: float = 1.0


@dataclass(frozen=True, eq=False)
class Linear:
    """A prediction is ``intercept`` plus all ``terms``."""

    intercept: float
    terms: Sequence[Term]

    @property
    def features(self) -> list[str]:
        """The features that have a term."""
        return [term.feature for term in self.terms]

    def coefficients(self) -> dict[str, float]:
        """The intercept, and then the weight of each feature."""
        return {
            "intercept": self.intercept,
            **{term.feature: term.weight for term in self.terms},
        }

    def predict(self, features: Features, row_count: int) -> np.ndarray:
        """The prediction of all terms together."""
        prediction = np.full(row_count, self.intercept)
        for feature, weight, mean, deviation in self.terms:
            prediction += weight * np.nan_to_num((features[feature] - mean) / deviation)
        return prediction

    def what_if(
        self, features: Features, row_count: int, scenarios: Sequence[Scenario]
    ) -> np.ndarray:
        """The prediction as it is, and then under each scenario, which overrides some features."""
        changed = [{**features, **scenario} for scenario in [{}, *scenarios]]
        return np.array([self.predict(variant, row_count) for variant in changed])
