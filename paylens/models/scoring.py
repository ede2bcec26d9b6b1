"""Model scoring on DataFrames. Scoring is a row-wise map and requires no shuffle.

Spark computes the features and bit-packs the binary ones, so only a few values per row are sent to
Python. An ensemble written as a Spark expression would exceed the JVM's compilation limits.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.bits import chunk_by_word_size, pack_bits
from paylens.functions.sql import combine_balanced, quote_identifier, number_literal
from paylens.models.linear import Linear
from paylens.models.shapley import shapley_values
from paylens.models.trees import Ensemble, Features, Scenario
from paylens.operators.features import FeatureSpec

Predictor = Ensemble | Linear


@dataclass(frozen=True)
class _FeatureLayout:
    """The column order passed to a task: numeric features, then bit-packed binary features."""

    numbers: list[str]
    words: list[list[str]]

    def unpack(self, columns: Sequence[pa.Array]) -> dict[str, np.ndarray]:
        arrays = [column.to_numpy(zero_copy_only=False) for column in columns]
        features = dict(zip(self.numbers, arrays))
        for word, names in zip(arrays[len(self.numbers) :], self.words):
            features |= {name: word & (1 << bit) != 0 for bit, name in enumerate(names)}
        return features


def _pack_features(
    predictors: Sequence[Predictor], spec: FeatureSpec
) -> tuple[_FeatureLayout, list[Column]]:
    """Return the layout and packed columns for all features the predictors need."""
    used_features = dict.fromkeys(
        name for predictor in predictors for name in predictor.features
    )
    words = chunk_by_word_size(
        [name for name in used_features if name not in spec.numbers]
    )
    columns = [F.col(name).cast("double") for name in spec.numbers]
    for i, names in enumerate(words):
        columns.append(
            pack_bits([spec.condition(name) for name in names]).alias(f"word_{i}")
        )
    return _FeatureLayout(list(spec.numbers), words), columns


def _build_score_array(
    predictors: Sequence[Predictor],
    spec: FeatureSpec,
    score_fn: Callable[[Features, int], np.ndarray],
) -> Column:
    layout, input_cols = _pack_features(predictors, spec)

    @F.arrow_udf("array<double>")
    def score_batch(*columns: pa.Array) -> pa.Array:
        scores = score_fn(layout.unpack(columns), len(columns[0]))
        offsets = np.arange(scores.shape[1] + 1, dtype=np.int32) * len(scores)
        return pa.ListArray.from_arrays(offsets, scores.T.ravel())

    return score_batch(*input_cols)


def _linear_expression(linear: Linear, spec: FeatureSpec) -> Column:
    terms = [number_literal(linear.intercept)]
    for feature, *term_params in linear.terms:
        weight, mean, stddev = map(number_literal, term_params)
        if feature in spec.numbers:
            terms.append(
                f"coalesce(({quote_identifier(feature)} - {mean}) / {stddev} * {weight}, 0)"
            )
        else:
            terms.append(f"if({spec.condition(feature)}, {weight}, 0)")
    return F.expr(combine_balanced("+", terms))


def prediction(predictor: Predictor, spec: FeatureSpec) -> Column:
    """Return the prediction column. Linear models use a native expression instead of a UDF."""
    if isinstance(predictor, Linear):
        return _linear_expression(predictor, spec)
    layout, input_cols = _pack_features([predictor], spec)

    @F.arrow_udf("double")
    def score_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(predictor.predict(layout.unpack(columns), len(columns[0])))

    return score_batch(*input_cols)


def predictions(predictors: Sequence[Predictor], spec: FeatureSpec) -> Column:
    """Return an array column with one prediction per model."""

    def score(features: Features, row_count: int) -> np.ndarray:
        scores = [predictor.predict(features, row_count) for predictor in predictors]
        return np.array(scores).reshape(len(predictors), row_count)

    return _build_score_array(predictors, spec, score)


def what_if(
    predictor: Predictor, spec: FeatureSpec, scenarios: Sequence[Scenario]
) -> Column:
    """Return an array column with the original prediction followed by one per scenario."""
    return _build_score_array(
        [predictor], spec, lambda *batch: predictor.what_if(*batch, scenarios)
    )


def compute_shapley_values(
    ensemble: Ensemble,
    spec: FeatureSpec,
    baseline: Scenario,
    input_indices: Mapping[str, int],
    input_count: int,
) -> Column:
    """Return an array column with each input's Shapley value relative to a baseline row."""
    shapley_args = baseline, input_indices, input_count
    return _build_score_array(
        [ensemble], spec, lambda *batch: shapley_values(ensemble, *batch, *shapley_args)
    )


def loss_by_round(
    df: DataFrame, ensembles: Sequence[Ensemble], spec: FeatureSpec
) -> DataFrame:
    """Compute the ``rmse`` per ``model_no`` up to and including each ``tree_no``, in one scan."""
    layout, input_cols = _pack_features(ensembles, spec)
    index_pairs = [
        (i, tree) for i, e in enumerate(ensembles) for tree in range(len(e.leaves))
    ]
    model_no, tree_no = np.array(index_pairs, np.int32).reshape(-1, 2).T

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        squared_error, row_count = np.zeros((2, len(tree_no)))
        for batch in batches:
            label, weight, variance = (
                column.to_numpy() for column in batch.columns[:3]
            )
            features = layout.unpack(batch.columns[3:])
            stages = (
                stage for e in ensembles for stage in e.stages(features, len(label))
            )
            squared_error += np.array(
                [weight @ (label - stage) ** 2 for stage in stages]
            )
            squared_error += weight @ variance
            row_count += weight.sum()
        yield pa.record_batch(
            {
                "model_no": model_no,
                "tree_no": tree_no,
                "squared": squared_error,
                "row_count": row_count,
            }
        )

    if not spec.weight:
        df = df.withColumns({"weight": F.lit(1), "label_variance": F.lit(0)})
    label_stat_cols = [spec.label, spec.weight or "weight", "label_variance"]
    return (
        df.select(
            *[F.col(name).cast("double") for name in label_stat_cols], *input_cols
        )
        .mapInArrow(
            sum_squared_errors,
            "model_no int, tree_no int, squared double, row_count double",
        )
        .filter("row_count > 0")
        .groupBy("model_no", "tree_no")
        .agg(F.expr("sqrt(sum(squared) / sum(row_count)) AS rmse"))
    )


def greedy_steps(
    df: DataFrame,
    key: str,
    predictor: Predictor,
    spec: FeatureSpec,
    choices: Sequence[str],
    floor: float,
    min_gain: float,
) -> DataFrame:
    """Repeatedly enable the binary feature that most increases each row's floored prediction.

    Returns one row per step, stopping when no feature in ``choices`` gains more than ``min_gain``.
    Ties go to the earlier choice. Rows are independent, so all steps are computed in one scan.
    """
    layout, input_cols = _pack_features([predictor], spec)
    scenarios = [{feature: 1.0} for feature in choices]
    output_cols = [key, "step_no", "choice_no", "gain", "prediction"]

    def run_greedy_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, features = batch.column(0), layout.unpack(batch.columns[1:])
            for step_no in range(1, len(choices) + 1):
                scores = np.maximum(
                    predictor.what_if(features, len(keys), scenarios), floor
                )
                gains = scores[1:] - scores[0]
                active_rows = np.flatnonzero(gains.max(axis=0) > min_gain)
                if not len(active_rows):
                    break
                keys = keys.take(active_rows)
                best_choice = gains.argmax(axis=0)[active_rows].astype(np.int32)
                gain = gains[best_choice, active_rows]
                best_score = scores[1 + best_choice, active_rows]
                step_nos = np.full_like(best_choice, step_no)
                yield pa.record_batch(
                    [keys, step_nos, best_choice, gain, best_score], output_cols
                )
                features = {
                    name: values[active_rows] for name, values in features.items()
                }
                for i, name in enumerate(choices):
                    features[name] = features.get(name, False) | (best_choice == i)

    output_types = [dict(df.dtypes)[key], "int", "int", "double", "double"]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in zip(output_cols, output_types)
    )
    return df.select(key, *input_cols).mapInArrow(run_greedy_search, schema)
