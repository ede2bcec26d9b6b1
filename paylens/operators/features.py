"""Model features: the four profile fields and one binary flag per skill.

Reports store skills as free text and use substring matching, while profiles store them as an array
and use exact matching. As a result, ``JavaScript`` in a report also sets the ``Java`` flag.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.domain import (
    CATEGORICAL_COLUMNS,
    EXPERIENCE,
    PROFILE_FIELDS,
    SALARY,
    SKILL_FLAGS,
    SKILLS,
)
from paylens.functions.bits import chunk_by_word_size, pack_bits
from paylens.functions.sql import quote_identifier, text_literal

FEATURE_COLUMNS = (*PROFILE_FIELDS, *SKILLS)


def indicator_name(column: str, value: str) -> str:
    """Return the name of the indicator feature for a column value."""
    return f"{column}={value}"


@dataclass(frozen=True)
class FeatureSpec:
    """Mapping from DataFrame columns to model features.

    Numeric columns are used as is, and categorical columns yield one ``column=value`` feature per
    category. ``flags`` maps a feature to its binary column. ``lists`` maps a prefix to an array
    column, which yields one ``prefix=item`` feature per item. ``label`` must be finite in every
    row. For pre-aggregated data, ``weight`` names the column holding each row's frequency weight.
    """

    label: str | None = None
    numbers: tuple[str, ...] = ()
    classes: tuple[str, ...] = ()
    flags: Mapping[str, str] = field(default_factory=dict)
    lists: Mapping[str, str] = field(default_factory=dict)
    weight: str | None = None

    @property
    def columns(self) -> list[str]:
        """The source columns for the features."""
        return [
            *self.numbers,
            *self.classes,
            *self.flags.values(),
            *self.lists.values(),
        ]

    def condition(self, feature: str) -> str:
        """Return the SQL predicate for a binary feature, or ``false`` if it is not in this spec."""
        prefix, separator, value = feature.partition("=")
        if feature in self.flags:
            return f"{quote_identifier(self.flags[feature])} = 1"
        if separator and prefix in self.classes:
            return f"{quote_identifier(prefix)} = {text_literal(value)}"
        if separator and prefix in self.lists:
            return f"array_contains({quote_identifier(self.lists[prefix])}, {text_literal(value)})"
        return "false"


REPORT_FEATURES = FeatureSpec(
    label=SALARY,
    numbers=(EXPERIENCE,),
    classes=CATEGORICAL_COLUMNS,
    flags={indicator_name("skill", skill): flag for skill, flag in SKILL_FLAGS.items()},
)
FORM_FEATURES = FeatureSpec(
    numbers=(EXPERIENCE,), classes=CATEGORICAL_COLUMNS, lists={"skill": "skills"}
)


def substring_flags(
    df: DataFrame, text_col: str, flags: Mapping[str, str]
) -> DataFrame:
    """Replace a text column with one flag per term, set by case-insensitive substring match."""
    quoted_col = quote_identifier(text_col)
    flag_exprs = {
        flag: F.expr(f"if(contains({quoted_col}, {text_literal(term.lower())}), 1, 0)")
        for term, flag in flags.items()
    }
    return (
        df.withColumn(text_col, F.lower(text_col))
        .withColumns(flag_exprs)
        .drop(text_col)
    )


def membership_flags(
    df: DataFrame, array_col: str, flags: Mapping[str, str]
) -> DataFrame:
    """Replace an array column with one flag per term, set if the array contains that exact term."""
    quoted_col = quote_identifier(array_col)
    flag_exprs = {
        flag: F.expr(f"if(array_contains({quoted_col}, {text_literal(term)}), 1, 0)")
        for term, flag in flags.items()
    }
    return df.withColumns(flag_exprs).drop(array_col)


def pack_flags(flags: Sequence[str]) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return expressions to pack flags into bitmasks and to unpack them, keyed by column name."""
    flags_by_mask = {
        f"flags_{i}": names for i, names in enumerate(chunk_by_word_size(list(flags)))
    }
    packed = {
        mask: pack_bits([f"{quote_identifier(f)} = 1" for f in names])
        for mask, names in flags_by_mask.items()
    }
    unpacked = {
        flag: F.expr(f"int(getbit({mask}, {bit}))")
        for mask, names in flags_by_mask.items()
        for bit, flag in enumerate(names)
    }
    return packed, unpacked


def check_features(
    required: Sequence[str], available: Sequence[str] = FEATURE_COLUMNS
) -> None:
    """Raise ``ValueError`` if any required feature is unavailable."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(
            f"The model needs features that cannot be supplied: {', '.join(missing)}."
        )


def align_columns(
    df: DataFrame, feature_columns: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Select ``passthrough_cols``, then the features in model order; raise if one is missing."""
    columns = [SKILL_FLAGS.get(name, name) for name in feature_columns]
    check_features(columns, df.columns)
    return df.select(*passthrough_cols, *columns)


def report_features(clean_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols``, model features and the salary label for cleaned reports."""
    flagged_df = substring_flags(clean_df, "skills", SKILL_FLAGS)
    return flagged_df.select(
        *passthrough_cols, *PROFILE_FIELDS, *SKILL_FLAGS.values(), SALARY
    )


def profile_features(profiles_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and model features for profiles, ordered as for reports."""
    return align_columns(
        membership_flags(profiles_df, "skills", SKILL_FLAGS),
        FEATURE_COLUMNS,
        *passthrough_cols,
    )
