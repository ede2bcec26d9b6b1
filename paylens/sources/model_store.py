"""Saving and loading models as Parquet tables.

A registry is a folder with the table ``model_metadata`` and, for each model in it, rows in one of:

- ``model_trees``: oblivious trees with one split per level, so d splits have 2 ** d leaves;
- ``model_node_trees``: trees with one split per node in level order, so n splits have n + 1 leaves;
- ``model_terms``: the terms of a linear model.

A model folder holds a series of registries, one per export, and all of them stay loadable. The
loaders accept either kind of folder. The deployed model is the one with the highest ``model_id``.
"""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.execution import (
    TooManyRowsError,
    collect_bounded,
    run_concurrently,
    create_local_table,
)
from paylens.models.linear import Linear, Term
from paylens.models.release import Metadata, Preprocessing, Release
from paylens.models.trees import Ensemble, SplitCondition
from paylens.operators.categories import RuleSet
from paylens.operators.cleaning import FillValues
from paylens.operators.encoding import Encoding
from paylens.sources import folders
from paylens.sources.catalog import SCHEMAS, table_path
from paylens.sources.tables import VersionedWrites, write_with_success_marker

MAX_MODELS = 10_000
MAX_TREES = 200_000

_SCHEMAS = SCHEMAS | {
    "model_node_trees": SCHEMAS["model_trees"],
    "model_terms": (
        "model_id bigint, "
        "terms array<struct<feature: string, weight: double, mean: double, deviation: double>>"
    ),
    "fill_values": FillValues.SCHEMA,
    "encoding": Encoding.SCHEMA,
}
_TREE_TABLES = ("model_trees", "model_node_trees")


class MissingModelError(FileNotFoundError):
    """Raised when a model or its metadata cannot be found."""


def _get_exports(spark: SparkSession, model_dir: str) -> VersionedWrites:
    return VersionedWrites(spark, model_dir, marker="model_metadata.parquet/_SUCCESS")


def _list_registries(spark: SparkSession, folder: str) -> list[str]:
    return [folder, *_get_exports(spark, folder).finished().values()]


def resolve_registry_folder(spark: SparkSession, folder: str) -> str:
    """Return a model folder's latest committed export, or ``folder`` itself if it is a registry."""
    return _list_registries(spark, folder)[-1]


def _find_table_paths(spark: SparkSession, folder: str, *names: str) -> list[str]:
    registries = _list_registries(spark, folder)
    paths = [table_path(registry, name) for registry in registries for name in names]
    return [path for path in paths if folders.exists(spark, path)]


def _read_model_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if not (paths := _find_table_paths(spark, folder, name)):
        raise MissingModelError(
            f"No {name} in {folder}. Train and export a model first."
        )
    return spark.read.schema(_SCHEMAS[name]).parquet(*paths)


def load_metadata(spark: SparkSession, folder: str) -> list[Metadata]:
    """Load the metadata of every model, oldest first."""
    rows = collect_bounded(
        _read_model_table(spark, folder, "model_metadata"), MAX_MODELS, "models"
    )
    return [Metadata(*row) for row in sorted(rows)]


def load_deployed_metadata(
    spark: SparkSession, folder: str, model_id: int | None = None
) -> Metadata:
    """Load the metadata of the deployed model, or of ``model_id`` if given."""
    models = [m for m in load_metadata(spark, folder) if model_id in (None, m.model_id)]
    if not models:
        model_label = "model" if model_id is None else f"model {model_id}"
        raise MissingModelError(
            f"The model_metadata in {folder} lists no {model_label}."
        )
    return models[-1]


def load_releases(
    spark: SparkSession, folder: str, last: int | None = None
) -> list[Release]:
    """Load all releases, oldest first, optionally limited to the ``last`` most recent."""
    models = load_metadata(spark, folder)
    return _load_releases(spark, folder, models[-last:] if last else models)


def load_deployed(
    spark: SparkSession, folder: str, model_id: int | None = None
) -> Release:
    """Load the deployed model, or ``model_id`` if given."""
    return _load_releases(
        spark, folder, [load_deployed_metadata(spark, folder, model_id)]
    )[0]


def load_for_serving(
    spark: SparkSession, folder: str, model_id: int | None = None
) -> Release:
    """Like :func:`load_deployed`, but reject an empty ensemble, which would predict a constant."""
    release = load_deployed(spark, folder, model_id)
    if isinstance(release.predictor, Ensemble) and not release.round_nos:
        raise MissingModelError(
            f"Model {release.metadata.model_id} in {folder} has no trees."
        )
    return release


def _load_releases(
    spark: SparkSession, folder: str, models: Sequence[Metadata]
) -> list[Release]:
    model_filter = F.col("model_id").isin([model.model_id for model in models])
    tree_paths, terms = _find_table_paths(spark, folder, *_TREE_TABLES), {}
    if _find_table_paths(spark, folder, "model_terms"):
        terms_df = _read_model_table(spark, folder, "model_terms").where(model_filter)
        terms = dict(collect_bounded(terms_df, MAX_MODELS, "models"))
    elif not tree_paths:
        raise MissingModelError(
            f"No model_trees in {folder}. Train and export a model first."
        )

    trees_df = (
        spark.read.schema(SCHEMAS["model_trees"])
        .parquet(*tree_paths)
        .where(model_filter)
    )
    trees = trees_df.limit(MAX_TREES + 1).toArrow().sort_by("round_no")
    if trees.num_rows > MAX_TREES:
        raise TooManyRowsError(
            f"There are more than {MAX_TREES:,} trees to load at once."
        )
    model_ids = trees["model_id"].to_numpy()
    return [
        (
            Release(
                model,
                Linear(
                    model.intercept, [Term(*term) for term in terms[model.model_id]]
                ),
            )
            if model.model_id in terms
            else _build_tree_release(model, trees.filter(model_ids == model.model_id))
        )
        for model in models
    ]


def _build_tree_release(metadata: Metadata, trees: pa.Table) -> Release:
    split_lists = trees["splits"].combine_chunks()
    features, thresholds = (
        field.to_numpy(False).tolist() for field in split_lists.flatten().flatten()
    )
    codes, conditions = pd.factorize(
        pd.Series(map(SplitCondition, features, thresholds), dtype=object)
    )
    offsets = np.cumsum([0, *split_lists.value_lengths().to_pylist()])
    splits = [codes[start:stop] for start, stop in pairwise(offsets)]
    leaves = [tree.values.to_numpy() for tree in trees["leaves"]]
    for tree_splits, leaf_values in zip(splits, leaves):
        depth = len(leaf_values).bit_length() - 1
        if len(leaf_values) != 2 ** depth or len(tree_splits) not in (
            depth,
            len(leaf_values) - 1,
        ):
            raise ValueError(
                f"A tree has {len(tree_splits)} splits, but {len(leaf_values)} leaves."
            )
    ensemble = Ensemble(metadata.intercept, list(conditions), splits, leaves)
    return Release(metadata, ensemble, trees["round_no"].to_pylist())


def load_preprocessing(spark: SparkSession, folder: str) -> Preprocessing:
    """Load the fill values, category rules and encoding exported with the deployed model."""
    read_table = partial(
        _read_model_table, spark, resolve_registry_folder(spark, folder)
    )
    return Preprocessing(
        FillValues.from_table(read_table("fill_values")),
        RuleSet.from_table(read_table("category_rules")),
        Encoding.from_table(read_table("encoding")),
    )


def build_metadata_table(spark: SparkSession, metadata: Metadata) -> DataFrame:
    """Build a single-row ``model_metadata`` DataFrame for a model."""
    return create_local_table(spark, [asdict(metadata)], SCHEMAS["model_metadata"])


def next_model_id(spark: SparkSession, model_dir: str) -> int:
    """Return the model id for the next export to a model folder, starting at 1."""
    has_exports = _get_exports(spark, model_dir).exists()
    return load_deployed_metadata(spark, model_dir).model_id + 1 if has_exports else 1


def _serialize_predictor(release: Release) -> tuple[str, list[dict]]:
    """Return the target table name and the serialized rows for a release's predictor."""
    model_id = release.metadata.model_id
    predictor = release.predictor
    if isinstance(predictor, Linear):
        return "model_terms", [
            {"model_id": model_id, "terms": list(map(tuple, predictor.terms))}
        ]
    conditions = list(map(tuple, predictor.questions))
    trees = [
        {
            "tree_id": model_id * MAX_TREES + round_no,
            "model_id": model_id,
            "round_no": round_no,
            "splits": [conditions[index] for index in splits],
            "leaves": leaves,
        }
        for round_no, splits, leaves in zip(
            release.round_nos, predictor.splits, predictor.leaves
        )
    ]
    is_oblivious = all(
        len(tree["leaves"]) == 2 ** len(tree["splits"]) for tree in trees
    )
    return "model_trees" if is_oblivious else "model_node_trees", trees


def save_release(
    spark: SparkSession, release: Release, preprocessing: Preprocessing, model_dir: str
) -> None:
    """Export a model of any type as the folder's deployed model; earlier exports stay loadable.

    The metadata is written last, so the previous model stays deployed until the export completes.
    """
    folder = _get_exports(spark, model_dir).unused_folder()

    def write_table(name: str, df: DataFrame) -> None:
        write_with_success_marker(df.coalesce(1), table_path(folder, name))

    predictor_table, rows = _serialize_predictor(release)
    tables = {
        predictor_table: create_local_table(spark, rows, _SCHEMAS[predictor_table]),
        "fill_values": preprocessing.fills.to_table(spark),
        "category_rules": preprocessing.rules.to_table(spark),
        "encoding": preprocessing.encoding.to_table(spark),
    }
    run_concurrently(
        spark, [partial(write_table, name, df) for name, df in tables.items()]
    )
    write_table("model_metadata", build_metadata_table(spark, release.metadata))
