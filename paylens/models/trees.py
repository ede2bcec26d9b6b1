"""Sums of trees, and their evaluation on one batch of rows inside a task.

A question asks whether a feature is strictly above a threshold. A row's leaf number has bit i set
if it answers yes on level i. A symmetric tree asks one question per level. Any other tree asks
one per node; these are listed level by level, each level in order of the answers so far.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np

Features = Mapping[str, np.ndarray]
Scenario = Mapping[str, float]

_ALL_BITS_SET = 0xFF
# Further down, a bitmap of the rows for each node costs more than looking up each row's answer.
_BITMAP_LEVELS = 8


class SplitCondition(NamedTuple):
    """Is ``feature`` above ``threshold``?"""

    feature: str
    threshold: float


def _predict_tree(
    splits: np.ndarray, leaves: np.ndarray, answers: np.ndarray, row_count: int
) -> np.ndarray:
    """One tree's value for each row. ``answers`` has a bitmap of the rows for each question."""
    depth = len(leaves).bit_length() - 1
    top = min(depth, _BITMAP_LEVELS) if len(splits) > depth else depth
    by_level = answers[splits[:top]]
    if len(splits) > depth:
        in_node = np.full_like(answers[:1], _ALL_BITS_SET)
        for level in range(top):
            yes = in_node & answers[splits[2**level - 1 : 2 ** (level + 1) - 1]]
            by_level[level] = np.bitwise_or.reduce(yes)
            if level + 1 < top:
                in_node = np.concatenate([in_node ^ yes, yes])
    leaf = np.zeros(row_count, np.min_scalar_type(len(leaves) - 1))
    for answer in np.unpackbits(by_level[::-1], axis=1, count=row_count):
        leaf += leaf
        leaf += answer
    if top < depth:
        rows = np.arange(row_count)
        byte = rows >> 3
        bit = (0x80 >> (rows & 7)).astype(np.uint8)
        for level in range(top, depth):
            starts = splits[2**level - 1 : 2 ** (level + 1) - 1] * np.intp(
                answers.shape[1]
            )
            yes = answers.take(starts.take(leaf) + byte) & bit != 0
            leaf += yes * leaf.dtype.type(2**level)
    return leaves.take(leaf, mode="wrap")


@dataclass(frozen=True, eq=False)
class Ensemble:
    """A prediction is ``intercept`` plus one leaf per tree. ``splits`` index the ``questions``."""

    intercept: float
    questions: Sequence[SplitCondition]
    splits: Sequence[np.ndarray]
    leaves: Sequence[np.ndarray]

    @property
    def features(self) -> list[str]:
        """The features that the questions ask about."""
        return list(dict.fromkeys(question.feature for question in self.questions))

    def first_trees(self, count: int) -> Self:
        """The ensemble cut off after so many trees."""
        return replace(self, splits=self.splits[:count], leaves=self.leaves[:count])

    def predict(self, features: Features, row_count: int) -> np.ndarray:
        """The prediction of all trees together."""
        return sum(
            self._values(features, row_count), np.full(row_count, self.intercept)
        )

    def stages(self, features: Features, row_count: int) -> Iterator[np.ndarray]:
        """The prediction after each tree."""
        prediction = self.intercept
        for values in self._values(features, row_count):
            prediction = prediction + values
            yield prediction

    def what_if(
        self, features: Features, row_count: int, scenarios: Sequence[Scenario]
    ) -> np.ndarray:
        """The prediction as it is, and then under each scenario, which overrides some features.

        A scenario passes again only through the trees that ask about one of its features, and
        scenarios that give a tree the same answers share that pass.
        """
        answers = self._answer(features, row_count)
        forced = self._forced_answers(scenarios)
        changed = np.where(
            forced[..., None] < 0, answers, forced[..., None].astype(np.uint8)
        )
        prediction = np.full(row_count, self.intercept)
        shifts = np.zeros((1 + len(scenarios), row_count))
        for splits, leaves in zip(self.splits, self.leaves):
            values = _predict_tree(splits, leaves, answers, row_count)
            known = {}
            prediction += values
            for no in np.flatnonzero((forced[:, splits] >= 0).any(axis=1)):
                key = forced[no, splits].tobytes()
                if key not in known:
                    known[key] = (
                        _predict_tree(splits, leaves, changed[no], row_count) - values
                    )
                shifts[1 + no] += known[key]
        return prediction + shifts

    def _forced_answers(self, scenarios: Sequence[Scenario]) -> np.ndarray:
        """What each scenario answers to each question for all rows, or -1 where it has no say."""
        forced = np.full((len(scenarios), len(self.questions)), -1, np.int16)
        for of_scenario, scenario in zip(forced, scenarios):
            for no, (feature, threshold) in enumerate(self.questions):
                if feature in scenario:
                    of_scenario[no] = (
                        _ALL_BITS_SET if scenario[feature] > threshold else 0
                    )
        return forced

    def _values(self, features: Features, row_count: int) -> Iterator[np.ndarray]:
        answers = self._answer(features, row_count)
        for splits, leaves in zip(self.splits, self.leaves):
            yield _predict_tree(splits, leaves, answers, row_count)

    def _answer(self, features: Features, row_count: int) -> np.ndarray:
        answers = [
            features[feature] > threshold for feature, threshold in self.questions
        ]
        return np.packbits(
            np.array(answers, bool).reshape(len(answers), row_count), axis=1
        )
