"""Tests for table storage, the lake and the shared checkpoint directory."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from helpers import at, collect_as_map, collect_rows
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_literal_df
from tillhouse.session import (
    CHECKPOINT_DIR,
    checkpoint,
    run_concurrently,
    get_shared_dir,
)
from tillhouse.sources.files import Folder
from tillhouse.sources.lake import Lake
from tillhouse.sources.tables import (
    AppendOnlyTable,
    ChangelogTable,
    LatestRecordTable,
    VersionedTable,
)

SCHEMA = "id string, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda **amounts: create_literal_df(
        spark, SCHEMA, [{"id": k, "amount": v} for k, v in amounts.items()]
    )


@pytest.fixture
def table(lake):
    return ChangelogTable(lake.root / "table", ["id"], SCHEMA)


def collect_amounts_by_id(df):
    return collect_as_map(df, "id", "amount")


def test_changelog_table_inserts_updates_and_deletes(table, rows):
    assert collect_amounts_by_id(table.read()) == {}
    table.insert(0, rows(a=1, b=2))
    table.insert(1, rows(a=9, c=3))
    table.upsert(2, rows(b=5, c=3))
    table.compact(force=True)
    table.merge_sums(3, rows(a=-1, b=1, d=4), "amount")
    assert collect_amounts_by_id(table.read()) == {"b": 6, "c": 3, "d": 4}
    assert collect_amounts_by_id(table.read(1)) == {"a": 1, "b": 2, "c": 3}
    assert sorted(map(tuple, table.changes(2).collect())) == [("b", 2, -1), ("b", 5, 1)]


def test_filtered_read_excludes_superseded_rows(table, rows):
    table.upsert(0, rows(a=1, b=1))
    table.upsert(1, rows(a=2))
    assert collect_amounts_by_id(table.read(where=F.col("amount") == 1)) == {"b": 1}
    assert collect_amounts_by_id(table.read(like=rows(x=2).select("amount"))) == {
        "a": 2
    }


def test_merge_sums_matches_null_keys(spark, table):
    for commit_id in range(2):
        table.merge_sums(
            commit_id,
            create_literal_df(spark, SCHEMA, [{"id": None, "amount": 2}]),
            "amount",
        )
    assert collect_amounts_by_id(table.read()) == {None: 4}


def test_commits_are_idempotent(table, rows):
    for commit_id in (0, 1, 1, 0):
        table.merge_sums(commit_id, rows(a=1), "amount")
    assert collect_amounts_by_id(table.read()) == {"a": 2}


def test_failed_commit_leaves_table_unchanged(table, rows):
    table.upsert(0, rows(a=1))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(1, rows(a=2).withColumn("amount", F.raise_error("stopped")))
    assert collect_amounts_by_id(table.read()) == {"a": 1}
    table.upsert(table.next_commit(), rows(a=3))
    assert collect_amounts_by_id(table.read()) == {"a": 3}


def test_reads_reuse_snapshot_until_new_commits_exceed_its_size(spark, lake, rows):
    def get_input_dirs():
        return {"/".join(Path(file).parts[-3:-1]) for file in table.read().inputFiles()}

    table = LatestRecordTable(lake.root / "table", ["id"], SCHEMA, [F.desc("amount")])
    table.append(0, spark.range(20_000).withColumn("amount", F.xxhash64("id")))
    for commit_id in range(1, 16):
        table.append(commit_id, rows(a=commit_id % 10))
        table.compact()
    assert get_input_dirs() == {
        "snapshots/7",
        *(f"commits/{commit_id}" for commit_id in range(8, 16)),
    }
    assert collect_amounts_by_id(table.read(keys=rows(a=0))) == {"a": 9}
    assert (
        sorted(map(tuple, table.changes(8).collect())) == [("a", 7, -1), ("a", 8, 1)]
        and table.changes(10).isEmpty()
    )


def test_sorted_snapshot_is_range_partitioned_across_files(spread_spark, tmp_path):
    table = ChangelogTable(
        Folder(spread_spark, str(tmp_path)), ["id"], SCHEMA, sorted_by="amount"
    )
    table.upsert(0, spread_spark.range(500).withColumn("amount", F.col("id")))
    table.compact(force=True)
    files = (
        table.read()
        .groupBy(F.input_file_name())
        .agg(F.max("amount") - F.min("amount") + 1, F.count("*"))
        .collect()
    )
    assert len(files) > 1 and all(span == count for _, span, count in files)


def test_versioned_table_reads_latest_committed_version(lake, rows):
    table = VersionedTable(lake.root / "table", SCHEMA)
    assert collect_amounts_by_id(table.read()) == {}
    table.write(rows(a=1))
    table.write(rows(b=2), 4)
    table.write(rows(repeated=3), 4)
    with pytest.raises(Exception, match="stopped"):
        table.write(rows(a=2).withColumn("amount", F.raise_error("stopped")))
    assert (
        collect_amounts_by_id(table.read(3)),
        collect_amounts_by_id(table.read()),
    ) == ({"a": 1}, {"b": 2})


def test_append_only_table_supports_concurrent_and_single_row_appends(
    spark, lake, rows
):
    table = AppendOnlyTable(lake.root / "journal", SCHEMA)
    run_concurrently(
        spark, lambda: table.append(rows(a=1)), lambda: table.append(rows(b=2), "named")
    )
    table.append(rows(b=9), "named")
    table.note({"id": "c", "amount": 3})
    assert collect_amounts_by_id(table.read()) == {"a": 1, "b": 2, "c": 3}


def test_replace_overwrites_catalog_table_and_adds_run_timestamp(spark, lake, rows):
    lake.replace("gold.trial", rows(a=1))
    assert collect_amounts_by_id(
        lake.replace("gold.trial", rows(b=2), at("2025-06-18T03:00"))
    ) == {"b": 2}
    assert collect_rows(spark.table("gold.trial")) == [
        {"id": "b", "amount": 2, "_run_at": at("2025-06-18T03:00")}
    ]


def test_failed_replace_preserves_existing_rows(spark, lake, rows):
    lake.replace("gold.trial", rows(a=1))
    with pytest.raises(Exception, match="stopped"):
        lake.replace(
            "gold.trial",
            rows(b=2).withColumn("amount", F.raise_error("stopped").cast("bigint")),
        )
    assert (
        collect_amounts_by_id(lake.read("gold.trial"))
        == collect_amounts_by_id(spark.table("gold.trial"))
        == {"a": 1}
    )


def test_lake_accepts_relative_path(spark, rows, tmp_path):
    lake = Lake(spark, os.path.relpath(tmp_path / "our lake"))
    assert collect_amounts_by_id(lake.replace("relative.trial", rows(a=1))) == {"a": 1}
    assert (
        list(tmp_path.glob("our lake/relative/trial/*/_SUCCESS"))
        and spark.table("relative.trial").count() == 1
    )


def test_replace_succeeds_when_table_location_is_missing(spark, lake, rows):
    lake.replace("gold.trial", rows(a=1))
    spark.sql(f"ALTER TABLE gold.trial SET LOCATION '{lake.root.path}/nowhere'")
    assert collect_amounts_by_id(lake.replace("gold.trial", rows(b=2))) == {"b": 2}


def test_temporary_data_is_written_to_shared_dir(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR)
    existing_checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(Path(shared_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert Lake(spark).root.path.startswith(shared_dir)


def test_cluster_without_shared_dir_raises():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(cluster_spark)


def test_folder_remove_rejects_non_descendant_paths(spark, tmp_path):
    scratch_dir = Lake(spark).root
    for target in (Folder(spark, str(tmp_path)), scratch_dir / "..", scratch_dir):
        with pytest.raises(ValueError):
            scratch_dir.remove(target)
