"""Tests for CSV parsing and ingestion. All data is synthetic; some is intentionally malformed."""

import gzip
import random

import pandas as pd
import pytest

from paylens.jobs.ingest import ingest_csv, load_cells
from paylens.jobs.train import TrainingData
from paylens.operators.categories import RuleSet
from paylens.sources.csv_files import (
    MISSING_TOKENS,
    SALARY_CSV,
    CsvLayout,
    infer_types,
    parse_lines,
    read_csv,
)
from paylens.sources.lines import read_lines, write_lines
from paylens.sources.tables import SnapshotTable
from tests.made_up_tables import HEADER
from tests.support import assert_same_rows, column, collect_as_dict, table

LINES = "file_id bigint, line_text string"


def parse(spark, lines, layout=SALARY_CSV):
    return parse_lines(table(spark, LINES, list(enumerate(lines))), layout)


def test_arbitrary_text_round_trips_through_csv(spark, tmp_path):
    rng = random.Random(3)
    alphabet = ["a", " ", '"', ",", "\\", "\t", "#", "é", "\0", "\r", "🚀", "'"]
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(3_000)
    ]

    def format_field(field):
        skip_quoting = '"' not in field and "," not in field and rng.random() < 0.7
        return field if skip_quoting else '"' + field.replace('"', '""') + '"'

    lines = [
        (i % 3, ",".join(map(format_field, record)), i)
        for i, record in enumerate(records)
    ]
    write_lines(table(spark, f"{LINES}, line_id bigint", lines), str(tmp_path / "csv"))
    parsed = parse_lines(
        read_lines(spark, str(tmp_path / "csv")), CsvLayout(list("ABC"))
    )
    expected = [
        (i % 3, *(f or None for f in record), None) for i, record in enumerate(records)
    ]
    assert_same_rows(parsed.drop("file_path", "split_start", "line_text"), expected)


def test_missing_tokens_parse_as_null_only_on_exact_match(spark):
    lines = [f"x,,{token}" for token in MISSING_TOKENS] + [
        'x,,"NA"',
        "x,, NA ",
        "x,,none",
    ]
    actual = column(parse(spark, lines), "education_level")
    assert actual == [None] * (len(MISSING_TOKENS) + 1) + [" NA ", "none"]


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ('a,x,c,d,e,y,"g', "quoting"),
        ('a"b', "quoting"),
        ('"a"b', "quoting"),
        (' "a"', "quoting"),
        ("a,x,c,d,e,y,", "too_many_fields"),
        ("a,5 yrs,c,d,e,y", "bad_experience"),
        ("a,.,c", "bad_experience"),
        ("a,1,c,d,e,Infinity", "bad_salary"),
        ("a,1,c,d,e,1e400", "bad_salary"),
        ('a,1,c,d,e,"1,000"', "bad_salary"),
        ('a," -1.5E+0 ",c,d,"e,f,g,h",.5', None),
        ("a", None),
    ],
)
def test_reports_first_applicable_rejection_reason(spark, line, reason):
    assert column(parse(spark, [line]), "reason") == [reason]


def test_long_lines_are_not_truncated(spark):
    skills = 'a"b, ' * 100_000
    escaped = skills.replace('"', '""')
    parsed = parse(spark, [f'x,1,,,"{escaped}",5', "," * 100_000, f'"{escaped}'])
    assert column(parsed, "reason") == [None, "too_many_fields", "quoting"]
    assert column(parsed, "skills")[0] == skills


def test_types_are_inferred_from_every_line(spark):
    lines = [
        (1, "1,1,1,1,"),
        (1, " +2 ,NA,9223372036854775808,2 yrs,"),
        (1, 'x,"broken'),
    ]
    types = infer_types(table(spark, LINES, lines), CsvLayout(list("ABCDE")))
    expected = {
        "a": "bigint",
        "b": "double",
        "c": "double",
        "d": "string",
        "e": "double",
    }
    assert collect_as_dict(types, "column_name", "inferred_type") == expected


def test_read_csv_without_layout_matches_pandas(spark, tmp_path):
    path = tmp_path / "pay.csv"
    path.write_text(
        'Name,Years In Job,Pay\n"Rao, ""K""",1.5,10\nNone,N/A,12 LPA\n NA ,2,\n'
    )
    expected = pd.read_csv(path).rename(columns=str.lower).replace({float("nan"): None})
    actual = read_csv(spark, str(tmp_path)).select(*expected.columns)
    assert_same_rows(actual, list(expected.itertuples(index=False)))


def test_ingesting_plain_directory_is_idempotent(spark, tmp_path):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    report = "QA,1,PhD,Pune,Go,100"
    crlf_text = f"{HEADER}\r\n{report}\r\n\r\n{report}\r\nQA,one\r\n"
    (csv_dir / "a.csv").write_bytes(crlf_text.encode("utf-8-sig"))
    (csv_dir / "b.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n{report}".encode()))

    initial_reports = (
        ingest_csv(spark, str(csv_dir), str(tmp_path / "out")).reports().toArrow()
    )
    rerun = ingest_csv(spark, str(csv_dir), str(tmp_path / "out"))
    assert_same_rows(rerun.reports(), initial_reports)
    assert initial_reports["salary_inr"].to_pylist() == [100.0] * 3
    assert len(initial_reports["row_id"].unique()) == 3
    assert len(initial_reports["file_id"].unique()) == 2
    assert collect_as_dict(rerun.quarantine(), "line_text", "reason") == {
        "QA,one": "bad_experience"
    }
    assert column(rerun.quarantine(), "file_path")[0].endswith("/a.csv")


def write_files(csv_dir, **contents):
    csv_dir.mkdir()
    for name, text in contents.items():
        (csv_dir / f"{name}.csv").write_text(text)
    return str(csv_dir)


def test_columns_are_mapped_by_header_name_in_any_order(spark, tmp_path):
    csv_dir = write_files(
        tmp_path / "csv",
        reordered='\n"Location",Education_Level,Notes,salary_inr\nPune,PhD,"a, b",5\n',
        standard=f"{HEADER}\nQA,1,MS,Noida,Go,7\n",
        without_header="PM,2,BA,Delhi,SQL,9\n",
    )
    reports = (
        ingest_csv(spark, csv_dir, str(tmp_path / "out"))
        .reports()
        .drop("row_id", "file_id")
    )
    expected = [
        (None, None, "PhD", "Pune", None, 5.0),
        ("QA", 1.0, "MS", "Noida", "Go", 7.0),
        ("PM", 2.0, "BA", "Delhi", "SQL", 9.0),
    ]
    assert_same_rows(reports, expected)


def test_read_csv_without_layout_preserves_quoted_headers_and_large_integers(
    spark, tmp_path
):
    csv_a = '"Id","City, state","Pay"\n9007199254740993,"Pune, MH",1.5\n'
    csv_b = "Pay,Id\n2,-4\n"
    actual = read_csv(spark, write_files(tmp_path / "csv", a=csv_a, b=csv_b))
    expected = [(9007199254740993, "Pune, MH", 1.5), (-4, None, 2.0)]
    assert_same_rows(actual.select("id", "city, state", "pay"), expected)


def test_files_with_invalid_headers_and_malformed_lines_are_quarantined(
    spark, tmp_path
):
    csv_dir = write_files(tmp_path / "csv", a='x\n1\n"x"\n2,3\n"4\n5\n', b="x,x\n6,7\n")
    cells = load_cells(spark, csv_dir, str(tmp_path / "out"))
    assert collect_as_dict(cells, "record_no", "long_value") == {0: 1, 1: 5}
    quarantine = SnapshotTable(spark, f"{tmp_path}/out/quarantine").read()
    reasons = collect_as_dict(quarantine, "line_text", "reason")
    assert reasons == {"2,3": "too_many_fields", '"4': "quoting"} | dict.fromkeys(
        ["x,x", "6,7"], "bad_header"
    )


def test_row_ids_and_train_test_split_are_independent_of_input_partitioning(
    spark, tmp_path
):
    salaries = [range(1_000 * i, 1_000 * i + 40 * (i % 5 + 1)) for i in range(12)]
    texts = [
        "".join(f"QA,1,,Pune,Go,{salary}\n" for salary in chunk) for chunk in salaries
    ]
    csv_dir = write_files(
        tmp_path / "csv", **{f"f{i:02d}": text for i, text in enumerate(texts)}
    )
    results, partition_counts = [], set()
    for max_partition_bytes in (700, 5_000, 10**8):
        session = spark.newSession()
        session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
        partition_counts.add(read_lines(session, csv_dir).rdd.getNumPartitions())
        reports = ingest_csv(
            session, csv_dir, f"{tmp_path}/{max_partition_bytes}"
        ).reports()
        df = TrainingData.prepare(reports, RuleSet.standard()).rows
        results.append(
            df.select("row_id", "salary_inr", "split").orderBy("row_id").collect()
        )
    assert len(partition_counts) == 3
    assert results[0] == results[1] == results[2]
    assert [r[:2] for r in results[0]] == list(
        enumerate((s for chunk in salaries for s in chunk), 1)
    )
