"""Resumable hyperparameter search with cross-validation."""

import hashlib
import itertools
import random
import statistics
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from paylens.domain import SEED
from paylens.execution import collect_bounded, run_concurrently, create_local_table
from paylens.models import scoring
from paylens.models.binned_boosting import boost
from paylens.models.binning import BinnedRows
from paylens.models.boosting import BoostedTrees, boosting_rows
from paylens.models.comparison import (
    BOOSTED_TREES,
    ELASTIC_NET,
    RANDOM_FOREST,
    SLOW_BOOSTED_TREES,
    Evaluation,
    fit_and_evaluate,
)
from paylens.models.fitted import Learner
from paylens.models.forest import RandomForest
from paylens.models.scoring import Predictor
from paylens.operators.condensing import condensed, condensed_r2
from paylens.operators.features import REPORT_FEATURES, FeatureSpec
from paylens.operators.metrics import find_best_index
from paylens.operators.sampling import train_rows
from paylens.sources.tables import BatchTable

MAX_FOLDS = 100
MAX_CONCURRENT_FITS = 8

_SCORES_SCHEMA = (
    "candidate_no int, fold_no int, run_no int, fold_rows bigint, {}, r2 double"
)
_CANDIDATES_SCHEMA = "candidate_no int, {}, fold_r2 array<double>, mean_r2 double, is_best boolean, test_r2 double"


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter grid for ``base``. If set, ``draws`` combinations are sampled at random."""

    base: Learner
    values: Mapping[str, Sequence[float]]
    draws: int | None = None
    seed: int = SEED

    def candidates(self) -> list[Learner]:
        """Return one learner per selected combination. Selection and order are deterministic."""
        grid = list(itertools.product(*self.values.values()))
        if self.draws is not None:
            grid = random.Random(self.seed).sample(grid, min(self.draws, len(grid)))
        return [replace(self.base, **dict(zip(self.values, values))) for values in grid]

    @property
    def schema(self) -> str:
        """DDL schema with one column per searched hyperparameter."""
        is_int = {
            name: all(isinstance(v, int) for v in vals)
            for name, vals in self.values.items()
        }
        return ", ".join(
            f"{name} {'int' if is_int[name] else 'double'}" for name in self.values
        )


BOOSTED_TREES_SPACE = SearchSpace(
    BOOSTED_TREES,
    {
        "rounds": (50, 100, 150),
        "max_depth": (4, 6, 8),
        "learning_rate": (0.05, 0.1, 0.2),
    },
    draws=8,
)
SLOW_BOOSTED_TREES_SPACE = SearchSpace(
    SLOW_BOOSTED_TREES,
    {
        "rounds": (600, 800, 1000),
        "max_depth": (4, 5, 6),
        "learning_rate": (0.03, 0.05, 0.07),
    },
    draws=10,
)
STANDARD_SPACES = {
    "tuned_boosted_trees": BOOSTED_TREES_SPACE,
    "tuned_slow_boosted_trees": SLOW_BOOSTED_TREES_SPACE,
}
BASELINE_SPACES = {
    "elastic_net": SearchSpace(
        ELASTIC_NET, {"penalty": (0.04, 0.4, 4.0), "l1_share": (0.3, 0.7)}
    ),
    "random_forest": SearchSpace(
        RANDOM_FOREST, {"trees": (25, 50), "max_depth": (8, 12)}
    ),
}


@dataclass(frozen=True)
class Folds:
    """Cross-validation data: training ``rows``, per-fold aggregated ``inputs`` and fold digests."""

    rows: DataFrame
    spec: FeatureSpec
    inputs: DataFrame
    weighted: FeatureSpec
    digests: dict[int, tuple[int, int]]
    binned: Mapping[int, BinnedRows] = field(default_factory=dict)

    @contextmanager
    def ready_for(
        self, learners: Sequence[Learner], fold_ids: Collection[int]
    ) -> Iterator[Self]:
        """Bin each given fold's training set once, for reuse by all boosted fits in the context."""
        depths = [
            learner.max_depth
            for learner in learners
            if isinstance(learner, BoostedTrees)
        ]
        binned = {}
        with ExitStack() as stack:

            def bin_training_set(fold_id: int) -> None:
                train_df = self.inputs.filter(F.col("fold_no") != fold_id)
                binning_context = boosting_rows(
                    train_df, self.weighted, max(depths), len(depths)
                )
                rows, _ = stack.enter_context(binning_context)
                if isinstance(rows, BinnedRows):
                    binned[fold_id] = rows

            if depths:
                run_concurrently(
                    self.rows.sparkSession,
                    [partial(bin_training_set, f) for f in fold_ids],
                )
            yield replace(self, binned=binned)

    def fit_without(self, fold_id: int, learner: Learner) -> Predictor:
        """Fit ``learner`` with ``fold_id`` held out."""
        if isinstance(learner, BoostedTrees) and fold_id in self.binned:
            return learner.fit(self.binned[fold_id], self.weighted).predictor
        use_aggregated = learner.takes_condensed
        df, spec = (
            (self.inputs, self.weighted) if use_aggregated else (self.rows, self.spec)
        )
        return learner.fit(df.filter(F.col("fold_no") != fold_id), spec).predictor


@contextmanager
def folds_of(rows: DataFrame, spec: FeatureSpec = REPORT_FEATURES) -> Iterator[Folds]:
    """Aggregate the training rows once and yield folds that multiple searches can reuse."""
    rows, digest = train_rows(rows), F.bit_xor(F.xxhash64(*rows.columns)).alias(
        "digest"
    )
    with condensed(rows, spec, ["fold_no"], [digest]) as (inputs_df, weighted_spec):
        stats_df = inputs_df.groupBy("fold_no").agg(
            F.sum(weighted_spec.weight), F.bit_xor("digest")
        )
        stats = sorted(collect_bounded(stats_df, MAX_FOLDS, "folds"))
        if len(stats) < 2:
            raise ValueError("Cross-validation needs rows in at least two folds.")
        yield Folds(
            rows,
            spec,
            inputs_df,
            weighted_spec,
            {f: (size, checksum) for f, size, checksum in stats},
        )


class Search:
    """Cross-validate the candidates in a search space.

    Each fit checkpoints its scores to a table in ``folder`` as soon as it completes. The table path
    is a hash of the candidates and folds, so a restart skips completed work and never reuses scores
    from different data. Boosted candidates that differ only in rounds reuse the longest fit, and
    forests that differ only in depth reuse the deepest fit.
    Boosted fits on the same large fold also share scans of the data.
    """

    def __init__(
        self,
        folds: Folds,
        space: SearchSpace,
        folder: str,
        at_once: int = MAX_CONCURRENT_FITS,
    ):
        self.spark = folds.inputs.sparkSession
        self.folds, self.at_once = folds, at_once
        self.fold_nos = list(folds.digests)
        self.candidates = space.candidates()
        self.schema = _SCORES_SCHEMA.format(space.schema)
        search_key = repr((self.candidates, folds.spec, folds.digests)).encode()
        self.ledger = BatchTable(
            self.spark, f"{folder}/{hashlib.sha256(search_key).hexdigest()}"
        )

    def scores(self) -> DataFrame:
        """Return one row per completed (candidate, fold) pair."""
        return self.ledger.read(self.schema)

    def run(self, stop_after: int | None = None) -> int:
        """Compute missing scores, optionally for only the first ``stop_after`` candidates.

        Returns the number of scores added.
        """
        completed = self._finished()
        run_id = 1 + max((score.run_no for score in completed.values()), default=0)
        pending = defaultdict(list)
        for candidate_id, candidate in enumerate(self.candidates[:stop_after]):
            group_key = (
                replace(candidate, rounds=1)
                if isinstance(candidate, BoostedTrees)
                else candidate_id
            )
            if isinstance(candidate, RandomForest):
                group_key = replace(candidate, max_depth=1)
            for fold_id in self.fold_nos:
                if (candidate_id, fold_id) not in completed:
                    pending[group_key, fold_id].append(candidate_id)
        with self.folds.ready_for(
            self.candidates, {fold_id for _, fold_id in pending}
        ) as folds:
            unbatched = [
                (ids, f) for (_, f), ids in pending.items() if f not in folds.binned
            ]
            tasks = [
                partial(self._run_alone, folds, ids, f, run_id) for ids, f in unbatched
            ]
            for fold_id in folds.binned:
                id_groups = [ids for (_, f), ids in pending.items() if f == fold_id]
                for start in range(0, len(id_groups), MAX_CONCURRENT_FITS):
                    batch = id_groups[start : start + MAX_CONCURRENT_FITS]
                    tasks.append(
                        partial(self._run_together, folds, batch, fold_id, run_id)
                    )
            run_concurrently(self.spark, tasks, self.at_once)
        return sum(map(len, pending.values()))

    def fold_scores(self) -> list[list[float | None]]:
        """Return each candidate's R-squared on each fold. The search must be complete."""
        completed = self._finished()
        return [
            [completed[i, f].r2 for f in self.fold_nos]
            for i in range(len(self.candidates))
        ]

    def _finished(self) -> dict[tuple[int, int], Row]:
        max_scores = len(self.candidates) * len(self.fold_nos)
        scores = collect_bounded(self.scores(), max_scores, "scores in one search")
        return {(score.candidate_no, score.fold_no): score for score in scores}

    @staticmethod
    def _fit(
        folds: Folds, learners: Sequence[Learner], fold_id: int
    ) -> list[Predictor]:
        if len(learners) == 1:
            return [folds.fit_without(fold_id, learners[0])]
        if isinstance(learners[0], RandomForest):
            train_df = folds.rows.filter(F.col("fold_no") != fold_id)
            depths = [forest.max_depth for forest in learners]
            return [
                model.predictor
                for model in learners[0].fit_depths(train_df, folds.spec, depths)
            ]
        ensemble = folds.fit_without(
            fold_id, max(learners, key=lambda learner: learner.rounds)
        )
        return [ensemble.first_trees(learner.rounds) for learner in learners]

    def _run_alone(
        self, folds: Folds, candidate_ids: Sequence[int], fold_id: int, run_id: int
    ) -> None:
        learners = [self.candidates[i] for i in candidate_ids]
        self._score(self._fit(folds, learners, fold_id), candidate_ids, fold_id, run_id)

    def _run_together(
        self,
        folds: Folds,
        id_groups: Sequence[Sequence[int]],
        fold_id: int,
        run_id: int,
    ) -> None:
        groups = [
            [self.candidates[i] for i in candidate_ids] for candidate_ids in id_groups
        ]
        schedules = [
            max(group, key=lambda learner: learner.rounds).schedule for group in groups
        ]
        with closing(boost(folds.binned[fold_id], schedules)) as completed_fits:
            for group_idx, ensemble in completed_fits:
                predictors = [
                    ensemble.first_trees(learner.rounds)
                    for learner in groups[group_idx]
                ]
                self._score(predictors, id_groups[group_idx], fold_id, run_id)

    def _score(
        self,
        predictors: Sequence[Predictor],
        candidate_ids: Sequence[int],
        fold_id: int,
        run_id: int,
    ) -> None:
        learners = [self.candidates[i] for i in candidate_ids]
        spec = self.folds.weighted
        predictions = scoring.predictions(predictors, spec)
        validation_df = self.folds.inputs.filter(F.col("fold_no") == fold_id)
        scored_df = validation_df.select(
            "*", F.posexplode(predictions).alias("member", "prediction")
        )
        metrics = collect_bounded(
            condensed_r2(scored_df, spec, ["member"]), len(learners), "scores"
        )
        scores = [
            asdict(learners[learner_idx])
            | {
                "candidate_no": candidate_ids[learner_idx],
                "fold_no": fold_id,
                "run_no": run_id,
            }
            | {"fold_rows": row_count, "r2": r2}
            for learner_idx, row_count, r2 in metrics
        ]
        metrics_df = create_local_table(self.spark, scores, self.schema).coalesce(1)
        self.ledger.write(
            metrics_df, candidate_ids[0] * MAX_FOLDS + self.fold_nos.index(fold_id)
        )


@dataclass(frozen=True)
class TuningResult:
    """Search results, with the best candidate refitted on all training rows and then tested."""

    space: SearchSpace
    fold_scores: list[list[float | None]]
    best_no: int
    best: Evaluation

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate with its hyperparameters and scores."""
        rows = [
            asdict(candidate)
            | {
                "candidate_no": i,
                "fold_r2": scores,
                "mean_r2": _mean(scores),
                "is_best": False,
            }
            for i, (candidate, scores) in enumerate(
                zip(self.space.candidates(), self.fold_scores)
            )
        ]
        rows[self.best_no] |= {"is_best": True, "test_r2": self.best.r2}
        return create_local_table(
            spark, rows, _CANDIDATES_SCHEMA.format(self.space.schema)
        )


def _mean(scores: Sequence[float | None]) -> float | None:
    return None if None in scores else statistics.fmean(scores)


def tune(
    folds: Folds, rows: DataFrame, space: SearchSpace, folder: str
) -> TuningResult:
    """Run or resume a search, then refit and test its best candidate on the split of ``rows``."""
    search = Search(folds, space, folder)
    search.run()
    fold_scores = search.fold_scores()
    best_idx = find_best_index([_mean(scores) for scores in fold_scores])
    evaluation = fit_and_evaluate(rows, search.candidates[best_idx], folds.spec)
    return TuningResult(space, fold_scores, best_idx, evaluation)
