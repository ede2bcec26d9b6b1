"""Feature binning for tree training.

Each input is mapped to a small integer: a numeric bin, a category index or a flag. Several inputs
are packed into one mixed-radix code, so one histogram per code covers the candidate splits on all
of them. Rows with identical codes always reach the same leaf, so they are aggregated.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.sql import (
    combine_balanced,
    quote_identifier,
    number_literal,
    text_literal,
)
from paylens.models.fitted import fit_encoding
from paylens.models.mllib import find_numeric_thresholds
from paylens.models.trees import SplitCondition
from paylens.operators.encoding import Encoding
from paylens.operators.features import FeatureSpec, indicator_name

# Pack inputs into a code up to this cardinality, so that its histogram fits in the CPU cache.
_MAX_CODE_CARDINALITY = 1024


class _BinnedInput(NamedTuple):
    """An input's bin index as SQL, its bin count, and the bins matching each split condition."""

    sql: str
    size: int
    yes: dict[SplitCondition, Sequence[int]]


@dataclass(frozen=True, eq=False)
class SplitLookup:
    """The code column and a bitmap of matching code values for each split condition.

    The last entry is an always-false sentinel that represents an unsplit node.
    """

    code_count: int
    code_nos: np.ndarray
    bitmaps: np.ndarray


@dataclass(frozen=True)
class BinnedRows:
    """Rows of bin codes with ``weight`` and ``label_sum``, plus their candidate splits."""

    rows: DataFrame
    encoding: Encoding
    questions: list[SplitCondition]
    coding: SplitLookup


def _bin_sql(name: str, thresholds: Sequence[float]) -> str:
    """Build SQL that counts the sorted thresholds a value exceeds. Null maps to bin 0.

    The binary search is a loop, so the generated code does not grow with the number of thresholds.
    """
    if not thresholds:
        return "0"
    steps = ", ".join(
        str(2**power) for power in reversed(range(len(thresholds).bit_length()))
    )
    threshold_sql = (
        f"get(array({', '.join(map(number_literal, thresholds))}), _passed + _step - 1)"
    )
    update_sql = (
        f"if({quote_identifier(name)} > {threshold_sql}, _passed + _step, _passed)"
    )
    return f"aggregate(array({steps}), 0, (_passed, _step) -> {update_sql})"


def _bin_inputs(
    encoding: Encoding, thresholds: Mapping[str, Sequence[float]]
) -> list[_BinnedInput]:
    binned_inputs = []
    for name, edges in thresholds.items():
        matching_bins = {
            SplitCondition(name, edge): range(i + 1, len(edges) + 1)
            for i, edge in enumerate(edges)
        }
        binned_inputs.append(
            _BinnedInput(_bin_sql(name, edges), len(edges) + 1, matching_bins)
        )
    for name, categories in encoding.classes.items():
        matching_bins = {
            SplitCondition(indicator_name(name, value), 0.5): [i]
            for i, value in enumerate(categories, 1)
        }
        cases = " ".join(
            f"WHEN {text_literal(v)} THEN {i}" for i, v in enumerate(categories, 1)
        )
        index_sql = (
            f"CASE {quote_identifier(name)} {cases} ELSE 0 END" if categories else "0"
        )
        binned_inputs.append(
            _BinnedInput(index_sql, len(categories) + 1, matching_bins)
        )
    for name, flag in encoding.flags.items():
        binned_inputs.append(
            _BinnedInput(quote_identifier(flag), 2, {SplitCondition(name, 0.5): [1]})
        )
    return binned_inputs


def _group_into_codes(
    binned_inputs: Sequence[_BinnedInput],
) -> list[list[_BinnedInput]]:
    groups: list[list[_BinnedInput]] = []
    for binned_input in binned_inputs:
        if (
            not groups
            or math.prod(x.size for x in [*groups[-1], binned_input])
            > _MAX_CODE_CARDINALITY
        ):
            groups.append([])
        groups[-1].append(binned_input)
    return groups


def build_code_columns(
    encoding: Encoding, thresholds: Mapping[str, Sequence[float]]
) -> tuple[list[Column], list[SplitCondition], SplitLookup]:
    """Return the code columns, the candidate split conditions and their lookup table."""
    groups = _group_into_codes(_bin_inputs(encoding, thresholds))
    code_values = np.arange(max(math.prod(x.size for x in group) for group in groups))
    columns = []
    conditions = []
    code_indices = []
    outcomes = []
    for code_idx, group in enumerate(groups):
        stride, terms = 1, []
        for sql, size, matching_bins in group:
            terms.append(f"({sql}) * {stride}")
            conditions += matching_bins
            code_indices += [code_idx] * len(matching_bins)
            outcomes += [
                np.isin(code_values // stride % size, bins)
                for bins in matching_bins.values()
            ]
            stride *= size
        columns.append(
            F.expr(combine_balanced("+", terms)).cast("short").alias(f"code_{code_idx}")
        )
    bitmaps = np.packbits([*outcomes, np.zeros(len(code_values), bool)], axis=1)
    return (
        columns,
        conditions,
        SplitLookup(len(groups), np.array([*code_indices, 0]), bitmaps),
    )


def binned(inputs: DataFrame, spec: FeatureSpec) -> BinnedRows:
    """Return a view of condensed rows as bin codes, using MLlib's split thresholds."""
    encoding = fit_encoding(inputs, spec)
    thresholds = {
        name: find_numeric_thresholds(inputs, spec, name) for name in spec.numbers
    }
    code_cols, conditions, coding = build_code_columns(encoding, thresholds)
    weight = F.col(spec.weight).cast("double")
    sum_cols = weight.alias("weight"), (weight * F.col(spec.label)).alias("label_sum")
    return BinnedRows(
        inputs.select(*code_cols, *sum_cols), encoding, conditions, coding
    )
