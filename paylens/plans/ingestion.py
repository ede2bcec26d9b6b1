"""Queries that ingest and inspect the salary CSV files."""

from pyspark.sql import DataFrame, SparkSession

from paylens.execution import spread
from paylens.jobs.ingest import ingest_csv, load_cells
from paylens.plans.inputs import extract_csv_files
from paylens.sources.catalog import read_table
from paylens.sources.csv_files import SALARY_CSV, infer_types, parse_lines
from paylens.sources.folders import new_run_folder


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "salary_csv_lines").select("file_id", "line_text")
    )


def ingest_salary_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV files into a typed table and quarantine malformed lines."""
    csv_dir = extract_csv_files(spark, data_dir)
    out_dir = out_dir or new_run_folder(spark, "ingest")
    return ingest_csv(spark, csv_dir, out_dir, by_header=False).reports().drop("row_id")


def read_csv_by_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV files with schema inference, returning one typed value per record and column."""
    return load_cells(
        spark,
        extract_csv_files(spark, data_dir),
        out_dir or new_run_folder(spark, "cells"),
    )


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed CSV lines with their rejection reasons so data providers can fix them."""
    parsed_df = parse_lines(_read_csv_lines(spark, data_dir), SALARY_CSV)
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_id", "line_text", "reason"
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to help detect non-numeric values in numeric columns."""
    return infer_types(_read_csv_lines(spark, data_dir), SALARY_CSV)
