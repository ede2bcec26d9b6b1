"""The four standard regressors, and model evaluation on held-out data."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame

from paylens.execution import run_concurrently
from paylens.models.boosting import BoostedTrees
from paylens.models.elastic_net import ElasticNet
from paylens.models.fitted import Learner
from paylens.models.forest import RandomForest
from paylens.operators.features import REPORT_FEATURES, FeatureSpec
from paylens.operators.metrics import regression_metrics
from paylens.operators.sampling import filter_test_rows, train_rows


class Model(Protocol):
    """Interface for models that score unencoded rows."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""


ELASTIC_NET = ElasticNet(penalty=0.4, l1_share=0.7)
RANDOM_FOREST = RandomForest(trees=50, max_depth=12)
BOOSTED_TREES = BoostedTrees(rounds=100, learning_rate=0.1, max_depth=5)
SLOW_BOOSTED_TREES = BoostedTrees(rounds=100, learning_rate=0.05, max_depth=6)
STANDARD_LEARNERS = {
    "elastic_net": ELASTIC_NET,
    "random_forest": RANDOM_FOREST,
    "boosted_trees": BOOSTED_TREES,
    "slow_boosted_trees": SLOW_BOOSTED_TREES,
}


@dataclass(frozen=True)
class Evaluation:
    """A model and its held-out metrics, computed without the prediction floor."""

    model: Model
    mae: float
    rmse: float
    r2: float | None


def evaluate(
    model: Model, test: DataFrame, spec: FeatureSpec = REPORT_FEATURES
) -> Evaluation:
    """Compute a model's regression metrics on the given rows."""
    metrics = regression_metrics(
        model.transform(test), spec.label, "prediction"
    ).first()
    return Evaluation(model, metrics.mae, metrics.rmse, metrics.r2)


def fit_and_evaluate(
    rows: DataFrame, learner: Learner, spec: FeatureSpec = REPORT_FEATURES
) -> Evaluation:
    """Fit on the training split of ``rows`` and evaluate on the test split."""
    return evaluate(learner.fit(train_rows(rows), spec), filter_test_rows(rows), spec)


def compare(
    rows: DataFrame,
    learners: Mapping[str, Learner] = STANDARD_LEARNERS,
    spec: FeatureSpec = REPORT_FEATURES,
) -> dict[str, Evaluation]:
    """Fit and evaluate several learners concurrently on the same train/test split."""
    jobs = [
        partial(fit_and_evaluate, rows, learner, spec) for learner in learners.values()
    ]
    return dict(zip(learners, run_concurrently(rows.sparkSession, jobs)))
