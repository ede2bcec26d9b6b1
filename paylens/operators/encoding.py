"""Feature vector encoding: standardized numeric columns, then one-hot categories, then flags."""

import math
import sys
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.execution import collect_bounded, create_local_table
from paylens.functions.moments import total_weight, weighted_mean, weighted_variance
from paylens.functions.sql import quote_identifier, number_literal, text_literal
from paylens.operators.features import REPORT_FEATURES, FeatureSpec, indicator_name

MAX_CLASSES = 2_000


@dataclass(frozen=True)
class Encoding:
    """Standardization and one-hot encoding parameters fitted on training data.

    ``scales`` holds each numeric column's mean and population standard deviation (1 if constant).
    ``classes`` holds each categorical column's values in code point order. No category is dropped,
    and a category not seen in training is encoded as all zeros.
    """

    SCHEMA = (
        "row_count bigint, scales array<struct<name: string, mean: double, deviation: double>>, "
        "classes array<struct<name: string, seen: array<string>>>, "
        "flags array<struct<name: string, flag: string>>"
    )

    row_count: int
    scales: dict[str, tuple[float, float]]
    classes: dict[str, list[str]]
    flags: dict[str, str]

    @classmethod
    def fit(cls, train_df: DataFrame, spec: FeatureSpec = REPORT_FEATURES) -> Self:
        """Fit in a single scan, using a grouping set per categorical column plus a grand total."""
        aggregates = [
            F.grouping_id().alias("grouped_by"),
            total_weight(spec.weight).alias("rows"),
        ]
        for name in spec.numbers:
            moments = weighted_mean(name, spec.weight), weighted_variance(
                name, spec.weight
            )
            aggregates.append(F.array(*moments).alias(name))
        grouping_sets = [[name] for name in spec.classes]
        summary_df = train_df.groupingSets([*grouping_sets, []], *spec.classes).agg(
            *aggregates
        )
        rows = collect_bounded(summary_df, MAX_CLASSES, "classes to encode")

        total_row = max(rows, key=lambda row: row.grouped_by, default=None)
        scales = {}
        for name in spec.numbers:
            mean, variance = total_row[name] if total_row else (None, 0)
            scales[name] = mean or 0.0, math.sqrt(variance) or 1.0
        return cls(
            row_count=total_row.rows if total_row else 0,
            scales=scales,
            classes={
                name: sorted({row[name] for row in rows} - {None})
                for name in spec.classes
            },
            flags=dict(spec.flags),
        )

    @classmethod
    def from_table(cls, encoding_df: DataFrame) -> Self:
        """Load an encoding from the single-row DataFrame produced by :meth:`to_table`."""
        (row,) = collect_bounded(encoding_df, 1, "encodings")
        scales = {name: (mean, stddev) for name, mean, stddev in row.scales}
        return cls(row.row_count, scales, dict(row.classes), dict(row.flags))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the fitted parameters to a single-row DataFrame."""
        row = {
            "row_count": self.row_count,
            "scales": [(name, *scale) for name, scale in self.scales.items()],
            "classes": list(self.classes.items()),
            "flags": list(self.flags.items()),
        }
        return create_local_table(spark, [row], self.SCHEMA)

    @property
    def feature_names(self) -> list[str]:
        """The feature names in vector order."""
        return list(self._slots())

    def features(self) -> Column:
        """Build the feature vector as an array of doubles, imputing numeric nulls with the mean."""
        return self._array(self._slots())

    def unscaled_features(self) -> Column:
        """Build the vector for trees, which need no scaling. Numeric nulls become the lowest double."""
        min_double = number_literal(-sys.float_info.max)
        numeric_exprs = {
            name: f"coalesce({quote_identifier(name)}, {min_double})"
            for name in self.scales
        }
        return self._array(self._slots() | numeric_exprs)

    def unseen_classes(self) -> Column:
        """Count the categorical values in each row that were not seen in training."""
        unseen_flags = [
            F.when(F.col(c).isin(categories), 0).otherwise(1)
            for c, categories in self.classes.items()
        ]
        return sum(unseen_flags, F.lit(0))

    @staticmethod
    def _array(feature_exprs: dict[str, str]) -> Column:
        return F.expr(
            f"CAST(array({', '.join(feature_exprs.values())}) AS array<double>)"
        )

    def _slots(self) -> dict[str, str]:
        feature_exprs = {}
        for name, scale in self.scales.items():
            mean, stddev = map(number_literal, scale)
            feature_exprs[name] = (
                f"coalesce(({quote_identifier(name)} - {mean}) / {stddev}, 0)"
            )
        for name, categories in self.classes.items():
            for category in categories:
                condition = f"{quote_identifier(name)} = {text_literal(category)}"
                feature_exprs[indicator_name(name, category)] = (
                    f"if({condition}, 1D, 0D)"
                )
        return feature_exprs | {
            name: f"double({quote_identifier(flag)})"
            for name, flag in self.flags.items()
        }
