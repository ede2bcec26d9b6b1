"""Training jobs: compare, tune and export a model, or retrain and promote one."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from paylens.execution import run_concurrently, create_local_table, materialize_table
from paylens.jobs.ingest import ingest_csv
from paylens.models import scoring
from paylens.models.boosting import BoostedTrees
from paylens.models.comparison import (
    BOOSTED_TREES,
    STANDARD_LEARNERS,
    Evaluation,
    compare,
    evaluate,
    fit_and_evaluate,
)
from paylens.models.fitted import FittedModel, Learner
from paylens.models.release import Release, create_release
from paylens.models.search import STANDARD_SPACES, Folds, SearchSpace, folds_of, tune
from paylens.operators.categories import RuleSet, class_counts
from paylens.operators.cleaning import (
    FillValues,
    clean,
    fill_missing_values,
    count_missing_by_stage,
)
from paylens.operators.features import (
    REPORT_FEATURES,
    FeatureSpec,
    pack_flags,
    report_features,
)
from paylens.operators.metrics import find_best_index
from paylens.operators.sampling import (
    HoldoutSplit,
    filter_test_rows,
    sample_exact,
    train_rows,
)
from paylens.sources import model_store
from paylens.sources.tables import SnapshotTable, TextLog

_METRICS_SCHEMA = (
    "model string, model_no int, train_rows bigint, test_rows bigint, mae double, rmse double, "
    "r2 double, selected boolean"
)


def _materialize_features(df: DataFrame) -> DataFrame:
    """Materialize features with the flags bit-packed to reduce Parquet's per-column overhead."""
    packed_cols, flag_cols = pack_flags(list(REPORT_FEATURES.flags.values()))
    packed_df = materialize_table(
        df.withColumns(packed_cols).drop(*flag_cols), "features"
    )
    return packed_df.withColumns(flag_cols).select(df.columns)


@dataclass(frozen=True)
class TrainingData:
    """Features of all cleaned reports, with split and fold assignments and preprocessing state."""

    rows: DataFrame
    split: HoldoutSplit
    fills: FillValues
    rules: RuleSet

    @classmethod
    def prepare(cls, reports_df: DataFrame, rules: RuleSet) -> Self:
        """Fit the fill values, materialize the features for reuse, and create the holdout split.

        ``reports_df`` may be an expensive view, so the split is computed from materialized keys.
        """
        fills = FillValues.fit(reports_df)
        df = _materialize_features(
            report_features(clean(reports_df, fills, rules), "row_id")
        )
        split = HoldoutSplit.draw(df, "row_id")
        return cls(split.assign(df), split, fills, rules)

    def metrics_table(
        self, evaluations: Mapping[str, Evaluation], selected: str = ""
    ) -> DataFrame:
        """Return one row per model with the split sizes and the model's test metrics."""
        sizes = {"train_rows": self.split.train_rows, "test_rows": self.split.test_rows}
        rows = [
            vars(result)
            | sizes
            | {"model": name, "model_no": i, "selected": name == selected}
            for i, (name, result) in enumerate(evaluations.items())
        ]
        return create_local_table(self.rows.sparkSession, rows, _METRICS_SCHEMA)

    def export(
        self, name: str, evaluation: Evaluation, model_dir: str, after_id: int = 0
    ) -> int:
        """Save an evaluated model and its preprocessing as the next release and return its id."""
        spark = self.rows.sparkSession
        model_id = max(model_store.next_model_id(spark, model_dir), after_id + 1)
        release, preprocessing = create_release(
            name, evaluation, self.fills, self.rules, model_id
        )
        model_store.save_release(spark, release, preprocessing, model_dir)
        return model_id


def _select_best_model(evaluations: Mapping[str, Evaluation]) -> str:
    return list(evaluations)[
        find_best_index([result.r2 for result in evaluations.values()])
    ]


def write_loss_log(
    model: FittedModel, df: DataFrame, log_dir: str, spec: FeatureSpec = REPORT_FEATURES
) -> DataFrame:
    """Log the loss on ``df`` after each boosting round as tab-separated ``iter`` and ``RMSE``."""
    losses_df = scoring.loss_by_round(df, [model.predictor], spec)
    log_df = losses_df.selectExpr("tree_no AS iter", "rmse AS RMSE")
    return TextLog(df.sparkSession, log_dir).write(log_df, order="iter")


def train_and_export(
    spark: SparkSession,
    csv_dir: str,
    model_dir: str,
    rules: RuleSet,
    learners: Mapping[str, Learner] = STANDARD_LEARNERS,
    spaces: Mapping[str, SearchSpace] = STANDARD_SPACES,
    tuning_rows: int | None = None,
    by_header: bool = True,
) -> DataFrame:
    """Compare learners, tune each search space, and export the tuned model with the best test R2.

    Returns the test metrics of all models. They are written to ``training`` under ``model_dir``,
    along with data reports, each search's candidates and the loss curve of each tuned boosted
    model. Rerunning the job on the same files resumes the searches where they stopped.

    Tuning uses all training rows, or a random sample of ``tuning_rows`` if set. The best models
    are always refitted on the full training set. See ``ingest_csv`` for ``by_header``.
    """
    out_dir = f"{model_dir}/training"
    reports_df = ingest_csv(spark, csv_dir, out_dir, by_header).reports()
    data = TrainingData.prepare(reports_df, rules)

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return SnapshotTable(spark, f"{out_dir}/{name}").write(df)

    def write_data_reports() -> None:
        write_report("missing_values", count_missing_by_stage(reports_df, data.fills))
        write_report(
            "class_counts",
            class_counts(fill_missing_values(reports_df, data.fills), rules),
        )

    def tune_and_report(folds: Folds, name: str) -> Evaluation:
        tuning = tune(folds, data.rows, spaces[name], f"{out_dir}/{name}/scores")
        write_report(f"{name}/candidates", tuning.to_table(spark).coalesce(1))
        if isinstance(spaces[name].base, BoostedTrees):
            write_loss_log(
                tuning.best.model, train_rows(data.rows), f"{out_dir}/{name}/loss"
            )
        return tuning.best

    tuning_df = train_rows(data.rows)
    if tuning_rows is not None:
        tuning_df = sample_exact(tuning_df, "row_id", tuning_rows)
    with folds_of(tuning_df) as folds:
        searches = [partial(tune_and_report, folds, name) for name in spaces]
        comparison = partial(compare, data.rows, learners)
        *results, baselines, _ = run_concurrently(
            spark, [*searches, comparison, write_data_reports]
        )
    tuned = dict(zip(spaces, results))
    selected = _select_best_model(tuned)
    data.export(selected, tuned[selected], model_dir)
    metrics_df = data.metrics_table(baselines | tuned, selected).drop("model_no")
    return write_report("metrics", metrics_df.coalesce(1))


def retrain(
    data: TrainingData, model_dir: str, learner: BoostedTrees = BOOSTED_TREES
) -> Evaluation:
    """Fit, evaluate and export one boosted model without tuning."""
    evaluation = fit_and_evaluate(data.rows, learner)
    data.export("boosted_trees", evaluation, model_dir)
    return evaluation


def retrain_and_promote(
    data: TrainingData,
    deployed: Release,
    model_dir: str,
    learner: BoostedTrees = BOOSTED_TREES,
) -> DataFrame:
    """Export a retrained model only if it outperforms the deployed one on the same test set.

    Returns the test metrics of both models.
    """
    results = run_concurrently(
        data.rows.sparkSession,
        [
            lambda: evaluate(deployed, filter_test_rows(data.rows)),
            lambda: fit_and_evaluate(data.rows, learner),
        ],
    )
    evaluations = dict(zip(["deployed", "retrained"], results))
    selected = _select_best_model(evaluations)
    if selected == "retrained":
        data.export(
            "boosted_trees",
            evaluations[selected],
            model_dir,
            deployed.metadata.model_id,
        )
    return data.metrics_table(evaluations, selected).drop("model_no", "train_rows")
