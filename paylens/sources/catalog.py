"""Catalog of input tables, stored as ``NAME.parquet`` files or directories in a data directory."""

from pyspark.sql import DataFrame, SparkSession

_FIELDS = (
    "job_title string, experience_years double, education_level string, location string"
)
REPORT_SCHEMA = f"{_FIELDS}, skills string, salary_inr double"
FORM_SCHEMA = f"{_FIELDS}, skills array<string>"

SCHEMAS = {
    "salary_raw": f"row_id bigint, {REPORT_SCHEMA}",
    "salary_csv_lines": "line_id bigint, file_id bigint, line_text string",
    "salary_submissions": (
        "submission_id bigint, row_id bigint, submitted_at timestamp, received_at timestamp, "
        f"{REPORT_SCHEMA}"
    ),
    "profiles": f"profile_id bigint, {FORM_SCHEMA}",
    "profile_requests": (
        "request_id bigint, profile_id bigint, requested_at timestamp, received_at timestamp, "
        f"{FORM_SCHEMA}"
    ),
    "category_rules": "rule_id bigint, column_name string, needle string, class_name string",
    "model_metadata": (
        "model_id bigint, model_name string, intercept double, median_exp double, mae double, "
        "r2 double, feature_columns array<string>, all_skills array<string>, "
        "job_titles array<string>, locations array<string>, education_levels array<string>"
    ),
    "model_trees": (
        "tree_id bigint, model_id bigint, round_no int, "
        "splits array<struct<feature: string, threshold: double>>, leaves array<double>"
    ),
}

# Maximum micro-batch size, so that a stream processes a large backlog incrementally.
MAX_BATCH_BYTES = 64 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a stream that processes each file once, as it arrives."""
    # The file stream source requires a plain path to be a directory; a glob can also match a file.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(pattern)
