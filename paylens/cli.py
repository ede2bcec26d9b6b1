"""Run the salary jobs from the command line. Tables are given as paths of Parquet data."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paylens.jobs import predict, serve, train
from paylens.jobs.clean_table import CleanTable
from paylens.jobs.explore import explore
from paylens.jobs.ingest import ingest_csv
from paylens.jobs.submissions import merge_submissions
from paylens.models.search import STANDARD_SPACES
from paylens.operators.categories import RuleSet
from paylens.plans import streams
from paylens.session import cluster_session
from paylens.sources import model_store
from paylens.sources.catalog import SCHEMAS
from paylens.sources.lines import stream_lines
from paylens.streaming.files import CsvIngestStream

_STREAMS = {
    "clean-submissions": streams.stream_clean_submissions,
    "city-means": streams.stream_city_salary_means,
    "skill-counts": streams.stream_skill_token_counts,
    "daily-error": streams.stream_daily_model_error,
    "answers": streams.stream_score_requests,
    "latest-scores": streams.stream_latest_scores,
    "hourly-stats": streams.stream_hourly_serving_stats,
}

_ARGUMENTS = {
    "--csv": {"required": True, "help": "folder of salary CSV files"},
    "--reports": {"required": True, "help": "table of typed, uncleaned salary reports"},
    "--submissions": {"required": True, "help": "table of new and corrected reports"},
    "--profiles": {"required": True, "help": "table of saved forms"},
    "--data": {
        "required": True,
        "help": "folder with the feeds and the other input tables",
    },
    "--model": {"required": True, "help": "model folder"},
    "--model-id": {
        "type": int,
        "help": "the release to use (default: the deployed one)",
    },
    "--out": {"required": True, "help": "output folder"},
    "--rules": {"help": "table of class rules (default: the built-in rules)"},
    "--tuning-rows": {
        "type": int,
        "help": "tune on so many training rows (default: all)",
    },
    "--search": {
        "action": "append",
        "choices": list(STANDARD_SPACES),
        "help": "run only this search; may be repeated (default: both)",
    },
    "name": {"choices": list(_STREAMS), "help": "the stream to run"},
}


def _read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _rules(spark: SparkSession, args: argparse.Namespace) -> RuleSet:
    if args.rules is None:
        return RuleSet.standard()
    return RuleSet.from_table(_read_table(spark, args.rules, "category_rules"))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files into a typed table and quarantine malformed lines."""
    return ingest_csv(spark, args.csv, args.out).quarantine().groupBy("reason").count()


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the clean table."""
    table = CleanTable(spark, args.out)
    table.build(_read_table(spark, args.reports, "salary_raw"), _rules(spark, args))
    return table.row_counts()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert submissions into the reports and refresh the clean table."""
    submissions = _read_table(spark, args.submissions, "salary_submissions")
    merged = merge_submissions(
        _read_table(spark, args.reports, "salary_raw"), submissions, args.out
    )
    changes = CleanTable(spark, args.out).refresh(merged, submissions)
    return changes.groupBy("change_type").count()


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute the tables behind the salary charts."""
    return explore(spark, args.csv, args.out, _rules(spark, args))["city_mean"].orderBy(
        "rank_no"
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare four regressors, tune the boosted ones and export the best model."""
    spaces = {name: STANDARD_SPACES[name] for name in args.search or STANDARD_SPACES}
    options = {"spaces": spaces, "tuning_rows": args.tuning_rows}
    return train.train_and_export(
        spark, args.csv, args.model, _rules(spark, args), **options
    )


def _retrain_and_promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain, and export the new model only if it beats the deployed one."""
    deployed = model_store.load_deployed(spark, args.model)
    data = train.TrainingData.prepare(
        _read_table(spark, args.reports, "salary_raw"), _rules(spark, args)
    )
    return train.retrain_and_promote(data, deployed, args.model)


def _advise(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict each profile's salary, its growth and the best skills to learn next."""
    profiles = _read_table(spark, args.profiles, "profiles")
    advice = serve.advise_profiles(
        profiles, args.model, args.out, model_id=args.model_id
    )
    return advice.drop("curve_lpa")


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean and score new reports using only an exported model."""
    reports = _read_table(spark, args.reports, "salary_raw")
    return predict.predict_new_reports(reports, args.model, args.out, "row_id").drop(
        "skills"
    )


def _ingest_incremental(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load only the CSV files that have arrived since the last run."""
    return (
        CsvIngestStream(spark, args.out)
        .catch_up(stream_lines(spark, args.csv))
        .result()
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Process the submissions or requests that have arrived since the last run."""
    return _STREAMS[args.name](spark, args.data, args.out)


_COMMANDS = {
    "ingest": (_ingest, ["--csv", "--out"]),
    "ingest-new": (_ingest_incremental, ["--csv", "--out"]),
    "clean": (_clean, ["--reports", "--out", "--rules"]),
    "refresh": (_refresh, ["--reports", "--submissions", "--out"]),
    "explore": (_explore, ["--csv", "--out", "--rules"]),
    "train": (_train, ["--csv", "--model", "--rules", "--search", "--tuning-rows"]),
    "promote": (_retrain_and_promote, ["--reports", "--model", "--rules"]),
    "advise": (_advise, ["--profiles", "--model", "--model-id", "--out"]),
    "predict": (_predict, ["--reports", "--model", "--out"]),
    "stream": (_stream, ["name", "--data", "--out"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paylens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its summary."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("paylens").setLevel(logging.INFO)
    try:
        args.job(cluster_session(f"paylens {args.command}"), args).show(truncate=False)
    except FileNotFoundError as exc:
        parser.exit(1, f"paylens: {exc}\n")
