"""Tree training with MLlib, and conversion of the fitted model to an ``Ensemble``.

MLlib aggregates split statistics for every feature across all executors, one scan per tree level.
"""

import math
import sys
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.domain import SEED
from paylens.execution import checkpoint_table
from paylens.models.fitted import FittedModel, fit_encoding
from paylens.models.trees import Ensemble, SplitCondition
from paylens.operators.features import FeatureSpec
from paylens.sources.folders import scratch_folder

# More than the 41 values of experience that the form offers.
NUMERIC_BINS = 64
# An ensemble stores each tree as a complete binary tree with 2 ** depth leaves.
MAX_DEPTH = 16

_MIN_ROWS_PER_TASK = 16_000
_MAX_ROWS_PER_TASK = 1_000_000
_RANK_STEPS = 1_000
_MLLIB_MAX_DEPTH = 30


def _repartition_deterministically(df: DataFrame, key: list[str]) -> DataFrame:
    """Partition and sort by key, since MLlib's sampling and thresholds depend on row position.

    Every task shuffles statistics for every node, so partition count and partition size both scale
    with the square root of the row count, up to the per-task row limit.
    """
    row_count = df.count()
    target_partitions = min(
        row_count // _MIN_ROWS_PER_TASK, math.isqrt(row_count) // 50
    )
    num_partitions = max(target_partitions, math.ceil(row_count / _MAX_ROWS_PER_TASK))
    return df.repartition(num_partitions, *key).sortWithinPartitions(*key)


def _build_complete_tree(
    nodes: pa.Table,
    condition_ids: dict[SplitCondition, int],
    features: list[str],
    depth: int,
):
    """Return a tree's splits and leaf values, padding early leaves by copying them to both sides."""
    left, right, feature, threshold, value = (
        nodes[name].to_numpy()
        for name in ("left", "right", "feature", "threshold", "value")
    )
    conditions = map(SplitCondition, (features[i] for i in feature), threshold.tolist())
    split_ids = np.array(
        [
            condition_ids.setdefault(condition, len(condition_ids))
            for condition in conditions
        ]
    )
    level = np.zeros(1, np.intp)
    splits = [np.empty(0, np.intp)]
    while len(splits) <= depth and (left[level] >= 0).any():
        splits.append(split_ids[level])
        level = np.where(left[level] < 0, level, [left[level], right[level]]).ravel()
    return np.concatenate(splits), value[level]


def _read_tree_nodes(
    spark: SparkSession, model: GBTRegressionModel | RandomForestRegressionModel
):
    """Save the MLlib model and read back its nodes, sorted by tree ID and node ID."""
    with scratch_folder(spark) as temp_dir:
        model.save(f"{temp_dir}/trees")
        saved_df = spark.read.parquet(f"{temp_dir}/trees/data").select(
            "treeID", "nodeData.*"
        )
        nodes_df = saved_df.select(
            "treeID",
            "id",
            F.col("leftChild").alias("left"),
            F.col("rightChild").alias("right"),
            F.greatest("split.featureIndex", F.lit(0)).alias("feature"),
            F.zeroifnull(F.get("split.leftCategoriesOrThreshold", 0)).alias(
                "threshold"
            ),
            F.col("prediction").alias("value"),
        )
        return nodes_df.toArrow().sort_by(
            [("treeID", "ascending"), ("id", "ascending")]
        )


def _build_ensemble(
    nodes: pa.Table, weights: Sequence[float], features: list[str], depth: int
) -> Ensemble:
    offsets = np.searchsorted(nodes["treeID"].to_numpy(), np.arange(len(weights) + 1))
    condition_ids: dict[SplitCondition, int] = {}
    trees = [
        _build_complete_tree(nodes[start:end], condition_ids, features, depth)
        for start, end in pairwise(offsets)
    ]
    leaves = [weight * values for weight, (_, values) in zip(weights, trees)]
    return Ensemble(0.0, list(condition_ids), [splits for splits, _ in trees], leaves)


def find_numeric_thresholds(
    condensed_df: DataFrame, spec: FeatureSpec, name: str
) -> list[float]:
    """Return MLlib's sorted candidate GBT split thresholds for a numeric column of condensed rows.

    MLlib only exposes them through a fitted model, so this fits a deep tree to the column's rank,
    which uses every threshold.
    """
    feature_col = F.coalesce(
        F.col(name).cast("double"), F.lit(-sys.float_info.max)
    ).alias(name)
    feature_df = _repartition_deterministically(condensed_df, spec.columns).select(
        feature_col, spec.weight
    )
    distinct_df = condensed_df.select(feature_col).distinct()
    probabilities = np.linspace(0, 1, _RANK_STEPS + 1)
    quantiles = np.unique(
        distinct_df.approxQuantile(name, probabilities.tolist(), 0.1 / _RANK_STEPS)
    )

    @F.arrow_udf("double")
    def rank(values: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(values.to_numpy(), quantiles, np.arange(len(quantiles)))
        )

    vector_col = array_to_vector(F.array(name)).alias("features")
    estimator = GBTRegressor(
        maxIter=1,
        maxDepth=_MLLIB_MAX_DEPTH,
        maxBins=NUMERIC_BINS,
        weightCol=spec.weight,
        seed=SEED,
    )
    model = estimator.fit(
        checkpoint_table(
            feature_df.select(vector_col, rank(name).alias("label"), spec.weight)
        )
    )
    nodes = _read_tree_nodes(condensed_df.sparkSession, model)
    return np.unique(
        nodes["threshold"].to_numpy()[nodes["left"].to_numpy() >= 0]
    ).tolist()


def grow_trees(
    estimator: GBTRegressor | RandomForestRegressor,
    train: DataFrame,
    spec: FeatureSpec,
    key: list[str],
) -> FittedModel:
    """Fit the encoding and the trees. Rows with the same ``key`` must be interchangeable."""
    return grow_to_depths(estimator, train, spec, key, [estimator.getMaxDepth()])[0]


def grow_to_depths(
    estimator: GBTRegressor | RandomForestRegressor,
    train: DataFrame,
    spec: FeatureSpec,
    key: list[str],
    depths: Sequence[int],
) -> list[FittedModel]:
    """Fit once as in :func:`grow_trees` and return a model truncated to each requested depth."""
    encoding = fit_encoding(train, spec)
    extra_cols = [spec.label]
    estimator.setLabelCol(spec.label).setMaxBins(NUMERIC_BINS).setFeatureSubsetStrategy(
        "all"
    )
    if spec.weight:
        estimator.setWeightCol(spec.weight)
        extra_cols.append(spec.weight)
    vector_col = array_to_vector(encoding.unscaled_features()).alias("features")
    # Checkpoint to truncate the lineage, which each of MLlib's many tasks would otherwise carry.
    model = estimator.fit(
        checkpoint_table(
            _repartition_deterministically(train, key).select(vector_col, *extra_cols)
        )
    )
    weights = model.treeWeights
    if isinstance(estimator, RandomForestRegressor):
        weights = [1 / len(weights)] * len(weights)
    nodes = _read_tree_nodes(train.sparkSession, model)
    ensembles = [
        _build_ensemble(nodes, weights, encoding.feature_names, depth)
        for depth in depths
    ]
    return [FittedModel(encoding, ensemble, spec) for ensemble in ensembles]
