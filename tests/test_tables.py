from itertools import permutations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paylens.sources.keyed_table import KeyedTable
from paylens.sources.tables import BatchTable, MissingTableError, SnapshotTable, TextLog
from tests.support import assert_same_rows, column, table

SCHEMA = "key bigint, value string, version int"


def inject_failure(df):
    return df.withColumn("id", F.expr("if(id < 1, id, raise_error('lost'))"))


def test_snapshot_overwrite_is_atomic(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        snapshot.read()
    snapshot.write(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        snapshot.write(inject_failure(spark.range(8)))
    assert sorted(column(snapshot.read(), "id")) == [0, 1, 2]
    snapshot.write(snapshot.read().filter("id > 0"))
    assert sorted(column(snapshot.read(), "id")) == [1, 2]


def test_snapshot_write_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "2025-01").mkdir()
    (tmp_path / "2025-01" / "_SUCCESS").touch()
    snapshot = SnapshotTable(spark, str(tmp_path))
    snapshot.write(spark.range(1))
    snapshot.write(spark.range(2))
    assert (tmp_path / "2025-01" / "_SUCCESS").exists()
    assert snapshot.read().count() == 2


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path))
    assert batch_table.read("id bigint").isEmpty()
    batch_table.write(spark.range(0, 2), 0)
    batch_table.write(spark.range(2, 4), 1)
    batch_table.write(spark.range(2, 4), 1)
    with pytest.raises(Exception, match="lost"):
        batch_table.write(inject_failure(spark.range(8)), 2)
    assert sorted(column(batch_table.read("id bigint"), "id")) == [0, 1, 2, 3]


BATCHES = [
    [(1, "new", 2), (3, "only", 1)],
    [(1, "late", 1), (1, "late", 1)],
    [(2, None, 5)],
]


@pytest.mark.parametrize("batches", list(permutations(BATCHES))[::2])
@pytest.mark.parametrize("max_batches", [2, 64])
def test_upserts_are_commutative_idempotent_and_survive_compaction(
    spark, tmp_path, batches, max_batches
):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, "key", ("version",), max_batches
    )
    keyed_table.create(
        table(spark, "key bigint, value string", [(0, "kept"), (1, "old"), (2, "old")])
    )
    for batch in [*batches, batches[0]]:
        keyed_table.upsert(table(spark, SCHEMA, batch))
    assert_same_rows(
        keyed_table.read(),
        [(0, "kept", None), (1, "new", 2), (2, None, 5), (3, "only", 1)],
    )
    matched_df = keyed_table.lookup(table(spark, "key bigint", [0, 1, 1, 9]))
    assert_same_rows(matched_df, [(0, "kept", None), (1, "new", 2)])


@pytest.mark.parametrize("scattered", [False, True])
def test_single_key_lookup_and_compaction_touch_one_base_file(
    spark, tmp_path, capsys, scattered
):
    def get_base_files(df):
        return {path for path in df.inputFiles() if "/base/" in path}

    base_df = spark.range(0, 2_000, numPartitions=2).selectExpr(
        "id key", "'old' value", "1 version"
    )
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, "key", ("version",), rows_per_file=100
    )
    initial_files = get_base_files(
        keyed_table.create(base_df.orderBy(F.hash("key")) if scattered else base_df)
    )
    updates_df = table(spark, SCHEMA, [(777, "new", 2)])
    assert (
        len(initial_files) >= 20
        and len(get_base_files(keyed_table.lookup(updates_df))) == 1
    )

    keyed_table.upsert(updates_df)
    keyed_table.read().explain()
    plan = capsys.readouterr().out
    assert plan.count("Join") == plan.count(f"({len(initial_files)} paths)") == 1

    keyed_table.compact()
    reopened_table = KeyedTable(spark, str(tmp_path), SCHEMA, "key", ("version",))
    assert len(initial_files - get_base_files(reopened_table.read())) == 1
    assert_same_rows(
        reopened_table.read(), base_df.filter("key != 777").union(updates_df)
    )


def test_text_log_writes_single_sorted_file_with_header(spark, tmp_path):
    df = table(spark, "iter int, RMSE double", [(1, 0.1), (0, 0.1 + 0.2)]).repartition(
        2
    )
    assert_same_rows(TextLog(spark, str(tmp_path)).write(df, "iter"), df)
    (log_path,) = Path(tmp_path).glob("*/*.csv")
    assert log_path.read_text() == "iter\tRMSE\n0\t0.30000000000000004\n1\t0.1\n"


def test_large_changeset_uses_shuffled_hash_join(spark, tmp_path, capsys, many_keys):
    keyed_table = KeyedTable(spark, str(tmp_path), SCHEMA, "key", ("version",))
    keyed_table.create(table(spark, SCHEMA, [(1, "kept", 1), (2, "old", 1)]))
    keyed_table.upsert(table(spark, SCHEMA, [(2, "new", 2), (3, "added", 1)]))
    keyed_table.read().explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert_same_rows(
        keyed_table.read(), [(1, "kept", 1), (2, "new", 2), (3, "added", 1)]
    )
