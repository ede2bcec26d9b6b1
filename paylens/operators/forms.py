"""Apply defaults to salary form submissions and validate them before scoring."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.domain import (
    EXPERIENCE,
    FORM_COLUMNS,
    FORM_DEFAULTS,
    FORM_YEARS_STEP,
    MAX_FORM_YEARS,
)
from paylens.functions.sql import quote_identifier, string_array_literal
from paylens.models.release import Metadata


def _collect_matching_names(conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def fill_defaults(
    forms_df: DataFrame, defaults: Mapping[str, Any] = FORM_DEFAULTS
) -> DataFrame:
    """Fill null or NaN fields with their defaults and list those fields in ``defaulted``."""
    dtypes = dict(forms_df.dtypes)
    is_missing = {
        name: (
            F.isnull(name) | F.isnan(name)
            if dtypes[name] == "double"
            else F.isnull(name)
        )
        for name in defaults
    }
    filled_exprs = {
        name: F.when(is_missing[name], F.lit(default)).otherwise(F.col(name))
        for name, default in defaults.items()
    }
    return forms_df.withColumns(
        {**filled_exprs, "defaulted": _collect_matching_names(is_missing)}
    )


def validate_forms(forms_df: DataFrame, metadata: Metadata) -> DataFrame:
    """Fill defaults, then add ``is_valid`` and a ``problems`` array naming the invalid fields.

    Categorical values and skills must exactly match the model's options. Experience must be within
    the form's range and a multiple of its step size.
    """
    rules = {
        name: f"array_contains({string_array_literal(options)}, {quote_identifier(name)})"
        for name, options in metadata.class_options.items()
    }
    rules[EXPERIENCE] = (
        f"{EXPERIENCE} BETWEEN 0 AND {MAX_FORM_YEARS} AND {EXPERIENCE} % {FORM_YEARS_STEP} = 0"
    )
    rules["skills"] = (
        f"size(array_except(skills, {string_array_literal(metadata.all_skills)})) = 0"
    )
    return fill_defaults(forms_df).withColumns(
        {
            "is_valid": F.expr(" AND ".join(rules.values())),
            "problems": _collect_matching_names(
                {c: F.expr(f"NOT ({rules[c]})") for c in FORM_COLUMNS}
            ),
        }
    )


def filter_valid_forms(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed :func:`validate_forms`, ready for scoring."""
    return validated_df.filter("is_valid").drop("defaulted", "is_valid", "problems")


def filter_invalid_forms(validated_df: DataFrame) -> DataFrame:
    """Return rows that failed :func:`validate_forms`, with their ``problems``, for quarantine."""
    return validated_df.filter("NOT is_valid").drop("is_valid")
