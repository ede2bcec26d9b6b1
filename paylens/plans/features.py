"""Queries that build model features and select rows for training, tuning and testing."""

from pyspark.sql import DataFrame, SparkSession

from paylens.domain import SALARY, SKILLS
from paylens.operators import features
from paylens.operators.cleaning import labelled
from paylens.operators.encoding import Encoding
from paylens.operators.forms import fill_defaults
from paylens.operators.sampling import HoldoutSplit, sample_exact, train_rows
from paylens.operators.tokens import substring_mismatches
from paylens.plans.inputs import (
    clean_features,
    load_raw_reports,
    load_skill_texts,
    load_valid_profiles,
)
from paylens.sources import model_store
from paylens.sources.catalog import read_table
from paylens.sources.folders import new_run_folder
from paylens.sources.tables import SnapshotTable

# Number of training rows sampled to reduce the cost of hyperparameter search.
TUNING_SAMPLE_SIZE = 86_188


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: four profile fields, skill flags from the text, and the salary."""
    return clean_features(spark, data_dir)


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for valid profiles, in the same column order as the training table."""
    metadata = model_store.load_deployed_metadata(spark, data_dir)
    features.check_features(metadata.feature_columns)
    return features.profile_features(
        load_valid_profiles(spark, data_dir, metadata), "profile_id"
    )


def skill_flag_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training-serving skew in each skill flag and the token that causes it most often.

    Training matches skills by substring, whereas serving uses exact matches.
    """
    mismatches = substring_mismatches(
        load_skill_texts(spark, data_dir), "skills", SKILLS
    )
    return mismatches.withColumnRenamed("term", "skill")


def encode_training_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit scaling and one-hot encoding, and return each report's feature vector.

    The encoding is written to a snapshot table at ``out_dir`` for use with ``Encoding.from_table``.
    """
    features_df = clean_features(spark, data_dir)
    encoding = Encoding.fit(features_df)
    output_table = SnapshotTable(spark, out_dir or new_run_folder(spark, "encoding"))
    output_table.write(encoding.to_table(spark))
    return features_df.select("row_id", encoding.features().alias("features"), SALARY)


def encode_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each profile with the encoding fitted on the reports, and count its unseen classes."""
    encoding = Encoding.fit(clean_features(spark, data_dir))
    profiles = fill_defaults(read_table(spark, data_dir, "profiles"))
    return features.profile_features(profiles, "profile_id").select(
        "profile_id",
        encoding.features().alias("features"),
        encoding.unseen_classes().alias("unseen_classes"),
    )


def _assign_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    row_ids = labelled(load_raw_reports(spark, data_dir)).select("row_id")
    return HoldoutSplit.draw(row_ids, "row_id").assign(row_ids)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign 20% of the labelled reports, rounded up, to the test set."""
    return _assign_splits(spark, data_dir).select("row_id", "split")


def validation_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split training rows evenly into three random folds; ``fold_no`` is null for test rows."""
    return _assign_splits(spark, data_dir).select("row_id", "fold_no")


def tuning_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a fixed number of training rows in random order, or all of them if there are fewer."""
    train_df = train_rows(_assign_splits(spark, data_dir)).select("row_id")
    return sample_exact(train_df, "row_id", TUNING_SAMPLE_SIZE, allow_fewer=True)
