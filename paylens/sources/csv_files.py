"""Parsing and schema inference for directories of CSV files with one record per line.

Files are read as text and parsed according to RFC 4180, because Spark's CSV reader silently
repairs malformed quoting and does not report why it rejects a line.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.domain import EXPERIENCE, SALARY
from paylens.execution import collect_bounded, materialize_lookup_table
from paylens.functions.sql import string_array_literal
from paylens.sources.lines import number_lines, read_lines

MAX_COLUMNS = 10_000

# Missing-value markers written by spreadsheets, databases and pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD = r'(?:"[^"]*+"(?:"[^"]*+")*+|[^",]*+)'
_RFC_4180_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"


@dataclass(frozen=True)
class CsvLayout:
    """The declared schema of a CSV format.

    Column names are the lowercased ``header`` names. ``numbers`` maps each numeric column to the
    rejection reason used when its value cannot be parsed. Numeric columns are bigint if listed in
    ``integers`` and double otherwise; all other columns are strings.
    """

    header: Sequence[str]
    numbers: Mapping[str, str] = field(default_factory=dict)
    integers: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The column names in field order."""
        return [name.lower() for name in self.header]


SALARY_CSV = CsvLayout(
    header=(
        "Job_Title",
        "Experience_Years",
        "Education_Level",
        "Location",
        "Skills",
        "Salary_INR",
    ),
    numbers={EXPERIENCE: "bad_experience", SALARY: "bad_salary"},
)


def _parse_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(raw: Column) -> Column:
        unescaped = F.replace(
            F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(raw.startswith('"'), unescaped).otherwise(raw)

    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(line.rlike(_RFC_4180_RECORD), F.transform(raw_fields, unquote))


def _null_if_missing(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_TOKENS), text)


def _as_integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _as_double(text: Column) -> Column:
    number = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def _with_optimization_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so filter pushdown does not re-evaluate it."""
    return F.explode(F.array(expr))


def _extract_headers(numbered_lines: DataFrame) -> DataFrame:
    """Parse the first non-empty line of each file as its ``header``.

    The header is null if the line is malformed or contains empty or duplicate names.
    """
    first_line = F.min_by("line_text", "line_id").alias("line")
    header_lines = (
        numbered_lines.where("line_text != ''").groupBy("file_id").agg(first_line)
    )
    names = _parse_fields(F.col("line"))
    is_valid = F.size(F.array_distinct(F.array_remove(names, ""))) == F.size(names)
    return header_lines.select("file_id", F.when(is_valid, names).alias("header"))


def _split_records(lines: DataFrame) -> DataFrame:
    """Add ``fields`` and ``reason`` to lines with a ``header``; drop headers and empty lines."""
    reason = (
        F.when(F.isnull("header"), "bad_header")
        .when(F.isnull("fields"), "quoting")
        .when(F.size("fields") > F.size("header"), "too_many_fields")
    )
    return (
        lines.where("line_text != ''")
        .withColumn(
            "fields", _with_optimization_barrier(_parse_fields(F.col("line_text")))
        )
        .where("coalesce(fields != header, true)")
        .withColumn("reason", reason)
    )


def _bind_headers(lines: DataFrame, layout: CsvLayout, by_header: bool) -> DataFrame:
    """Add each line's ``header`` and ``places``, the layout columns' 1-based positions in it."""
    declared_header = F.expr(string_array_literal(layout.header))
    if not by_header:
        positions = F.sequence(F.lit(1), F.lit(len(layout.header)))
        return lines.withColumns({"header": declared_header, "places": positions})
    names = F.transform("header", lambda name: F.lower(name))
    has_known_column = F.arrays_overlap(
        names, F.expr(string_array_literal(layout.columns))
    )
    positions = F.array(
        *[F.array_position(names, column).cast("int") for column in layout.columns]
    )
    header = F.when(has_known_column, F.col("header")).otherwise(declared_header)
    headers = _extract_headers(lines).withColumn("header", header)
    return lines.join(
        materialize_lookup_table(headers.withColumn("places", positions)), "file_id"
    )


def _text_fields(layout: CsvLayout) -> list[Column]:
    return [
        _null_if_missing(F.get("fields", F.get("places", i) - 1))
        for i in range(len(layout.header))
    ]


def parse_lines(
    lines: DataFrame, layout: CsvLayout, by_header: bool = False
) -> DataFrame:
    """Parse each line into typed columns, recording its first validation error in ``reason``.

    By default, fields are mapped by position in the layout. With ``by_header``, which requires
    numbered lines, they are matched case-insensitively against each file's header: extra columns
    are ignored and missing ones are null. A file whose first line contains none of the expected
    names falls back to positional mapping.
    """
    typed_cols, cast_errors = [], []
    for i, name in enumerate(layout.columns):
        value = text = F.col(f"text_{i}")
        if name in layout.numbers:
            value = _as_integer(text) if name in layout.integers else _as_double(text)
            cast_errors.append(
                F.when(text.isNotNull() & value.isNull(), layout.numbers[name])
            )
        typed_cols.append(value.alias(name))
    is_valid = F.isnull("reason")
    text_cols = {
        f"text_{i}": F.when(is_valid, text)
        for i, text in enumerate(_text_fields(layout))
    }
    records = _split_records(_bind_headers(lines, layout, by_header)).withColumns(
        text_cols
    )
    return records.select(
        *lines.columns, *typed_cols, F.coalesce("reason", *cast_errors).alias("reason")
    )


def split_by_header(numbered_lines: DataFrame) -> DataFrame:
    """Add the file's ``header``, parsed ``fields`` and any rejection ``reason`` to each line."""
    return _split_records(
        numbered_lines.join(
            materialize_lookup_table(_extract_headers(numbered_lines)), "file_id"
        )
    )


def _explode_cells(records: DataFrame, *id_cols: str) -> DataFrame:
    cells = records.select(
        *id_cols, "fields", F.posexplode("header").alias("place", "column_name")
    )
    text = _null_if_missing(F.get("fields", "place")).alias("text")
    return cells.select(*id_cols, "place", "column_name", text)


def _narrowest_type(gaps_are_nan: bool = True) -> Column:
    """Build an aggregate expression that infers the narrowest type for a group of cells."""
    text = F.col("text")
    int_count = F.count(_as_integer(text))
    required_count = F.count("*" if gaps_are_nan else text)
    return (
        F.when((int_count > 0) & (int_count == required_count), "bigint")
        .when(F.count(_as_double(text)) == F.count(text), "double")
        .otherwise("string")
        .alias("inferred_type")
    )


def infer_types(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Infer the narrowest type of each column in each file from all of its well-formed lines.

    An integer column with missing values is ``double``, since they would be loaded as NaN.
    """
    records = _split_records(_bind_headers(lines, layout, by_header=False)).where(
        "reason IS NULL"
    )
    return (
        _explode_cells(records, "file_id")
        .groupBy("file_id", F.lower("column_name").alias("column_name"))
        .agg(
            _narrowest_type(),
            F.count("text").alias("non_null_count"),
            F.count_if(F.isnull("text")).alias("null_count"),
        )
    )


def typed_cells(records: DataFrame, key: str) -> DataFrame:
    """Unpivot the output of :func:`split_by_header` to one row per record and column.

    Types are inferred as in :func:`infer_types`. Each value is stored in ``long_value``,
    ``double_value`` or ``text_value``, so files can have different schemas.
    """
    cells = _explode_cells(records, "file_id", key)
    join_keys = ["file_id", "column_name"]
    dtype = F.col("inferred_type")
    text = F.col("text")
    return cells.join(
        materialize_lookup_table(cells.groupBy(*join_keys).agg(_narrowest_type())),
        join_keys,
    ).select(
        "file_id",
        key,
        "column_name",
        dtype,
        F.when(dtype == "bigint", _as_integer(text)).alias("long_value"),
        F.when(dtype == "double", _as_double(text)).alias("double_value"),
        F.when(dtype == "string", text).alias("text_value"),
    )


def _infer_layout(numbered_lines: DataFrame) -> CsvLayout:
    cells = _explode_cells(split_by_header(numbered_lines).where("reason IS NULL"))
    schema_df = cells.groupBy(F.lower("column_name").alias("name")).agg(
        F.min("place").alias("place"), _narrowest_type(gaps_are_nan=False)
    )
    rows = collect_bounded(schema_df, MAX_COLUMNS, "columns")
    dtypes = {
        row.name: row.inferred_type
        for row in sorted(rows, key=lambda r: (r.place, r.name))
    }
    if not dtypes:
        raise ValueError("There is no record under a header to take the columns from.")
    reasons = {
        name: f"bad_{name}" for name, dtype in dtypes.items() if dtype != "string"
    }
    return CsvLayout(
        list(dtypes), reasons, [name for name in dtypes if dtypes[name] == "bigint"]
    )


def read_csv(
    spark: SparkSession, path: str, layout: CsvLayout | None = None
) -> DataFrame:
    """Read all files under a directory as one DataFrame, mapping fields by each file's header.

    Without a layout, the schema is inferred as the union of all headers, using the narrowest type
    that fits each column's values across all files. Inference requires an extra scan.
    """
    lines = number_lines(read_lines(spark, path))
    return parse_lines(lines, layout or _infer_layout(lines), by_header=True)
