"""Test batch tables, the shared workspace and size-aware joins on synthetic data."""

import random
import re
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from ratecast.operators import lookups
from ratecast.operators.running_totals import with_exclusive_running_total
from ratecast.session import session_settings
from ratecast.sources import workspace
from ratecast.sources.batch_tables import AppendTable, KeyedTable
from tests.support import (
    Stopped,
    create_dataframe,
    physical_plan,
    collect_sorted_rows,
    stop,
)

NAME_AMOUNT_SCHEMA = "name string, amount int"


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), NAME_AMOUNT_SCHEMA)
    assert table.read().isEmpty()
    assert table.append(create_dataframe(spark, NAME_AMOUNT_SCHEMA, [("a", 1)]), 1)
    assert not table.append(
        create_dataframe(spark, NAME_AMOUNT_SCHEMA, [("again", 1)]), 1
    )

    uncommitted_writer = create_dataframe(
        spark, NAME_AMOUNT_SCHEMA, [("half-written", 2)]
    ).write
    uncommitted_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{tmp_path}/batch=2")
    assert collect_sorted_rows(table.read()) == [("a", 1, 1)]
    assert table.append(create_dataframe(spark, NAME_AMOUNT_SCHEMA, [("b", 2)]), 2)
    assert collect_sorted_rows(table.read()) == [("a", 1, 1), ("b", 2, 2)]


def test_keyed_table_matches_reference_dict_after_every_upsert(spark, tmp_path):
    rng = random.Random(5)
    table = KeyedTable(
        spark,
        str(tmp_path),
        NAME_AMOUNT_SCHEMA,
        ["name"],
        deleted_when="amount IS NULL",
        snapshot_every=3,
    )
    expected_states = [{"a": 0, None: 0}]
    table.create(
        create_dataframe(spark, NAME_AMOUNT_SCHEMA, expected_states[0].items())
    )
    for batch_id in range(1, 8):
        changes = {
            name: rng.choice([batch_id, batch_id, None])
            for name in rng.sample(["a", "b", "c", None], 2)
        }
        table.upsert(
            create_dataframe(spark, NAME_AMOUNT_SCHEMA, changes.items()), batch_id
        )
        expected_states.append(expected_states[-1] | changes)
    assert table.snapshots.batches() == [0, 3, 6]
    for batch_id, state in enumerate(expected_states):
        assert dict(table.read(batch_id).collect()) == {
            name: amount for name, amount in state.items() if amount is not None
        }
    assert dict(table.read(with_deleted=True).collect()) == expected_states[-1]

    keys_df = create_dataframe(spark, "name string", zip("aabz"))
    assert collect_sorted_rows(table.read_matching(keys_df, up_to=5)) == [
        (name, expected_states[5][name]) for name in "ab"
    ]


def test_read_matching_filters_by_key_before_merging_changes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"])
    table.create(create_dataframe(spark, NAME_AMOUNT_SCHEMA, [("a", 0), ("b", 0)]))
    table.upsert(create_dataframe(spark, NAME_AMOUNT_SCHEMA, [("a", 1)]), 1)
    plan = physical_plan(
        table.read_matching(create_dataframe(spark, "name string", [("a",)]))
    )
    assert re.findall(r"Join type: (\w+)", plan)[:3] == [
        "LeftSemi",
        "LeftSemi",
        "LeftAnti",
    ]


def test_small_batch_reads_and_compacts_only_its_bucket_and_superseded_dirs_can_be_deleted(
    spark, tmp_path
):
    def open_table() -> KeyedTable:
        return KeyedTable(
            spark,
            str(tmp_path),
            NAME_AMOUNT_SCHEMA,
            ["name"],
            snapshot_every=2,
            bucket="ascii(name) % {buckets}",
        )

    def get_scanned_buckets(df) -> set[str]:
        return set(re.findall(r"bucket=(\d+)", " ".join(df.inputFiles())))

    with session_settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        open_table().create(
            create_dataframe(
                spark, NAME_AMOUNT_SCHEMA, [(name, 0) for name in "abcdefgh"]
            )
        )
    table = open_table()
    keys_df = create_dataframe(spark, "name string", [("e",)])
    for batch_id in (1, 2, 3):
        table.upsert(
            create_dataframe(spark, NAME_AMOUNT_SCHEMA, [("e", batch_id)]), batch_id
        )
    assert table.snapshots.parts() == [(0, 0), (0, 1), (0, 2), (0, 3), (2, 1)]
    assert (
        get_scanned_buckets(table.read(near=keys_df))
        == get_scanned_buckets(table.read_matching(keys_df))
        == {"1"}
    )

    assert len(table.superseded()) == 3
    for superseded_dir in table.superseded():
        shutil.rmtree(urlparse(superseded_dir).path)
    assert dict(table.read().collect()) == dict.fromkeys("abcdefgh", 0) | {"e": 3}
    assert not table.upsert(create_dataframe(spark, NAME_AMOUNT_SCHEMA, [("e", 1)]), 3)


def test_keyed_table_rejects_out_of_order_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"])
    table.upsert(create_dataframe(spark, NAME_AMOUNT_SCHEMA, [("a", 1)]), 5)
    with pytest.raises(ValueError, match="too late"):
        table.upsert(create_dataframe(spark, NAME_AMOUNT_SCHEMA, [("a", 2)]), 4)


def test_staged_data_is_written_to_checkpoint_dir_and_cleaned_up_on_failure(spark):
    with pytest.raises(Stopped), workspace.staged(
        create_dataframe(spark, NAME_AMOUNT_SCHEMA, [("a", 1)])
    ) as staged_df:
        assert collect_sorted_rows(staged_df) == [("a", 1)]
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parents[1]
        assert staging_dir.parent == Path(
            urlparse(workspace.get_checkpoint_dir(spark)).path
        )
        stop()
    assert staging_dir.parent.exists() and not staging_dir.exists()


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_large_lookup_avoids_hot_key_skew_and_matches_plain_join(
    spark, monkeypatch, how, hot_key
):
    monkeypatch.setattr(lookups, "HOT_KEYS", 3)
    join_key = expr(f"IF(id % 3 = 0, {hot_key}, nullif(id % 50, 7))")
    df = spark.range(6000, numPartitions=40).withColumn("key", join_key)
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS doubled")
    broadcast_df = lookups.lookup(df, lookup_df, ["key"], how)
    sort_merge_df = lookups.lookup(
        df, lookup_df, ["key"], how, table_bytes=lookups.BROADCAST_LIMIT_BYTES + 1
    )
    assert "SortMergeJoin" in physical_plan(
        sort_merge_df
    ) and "SortMergeJoin" not in physical_plan(broadcast_df)
    assert (
        collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(sort_merge_df)
        == collect_sorted_rows(df.join(lookup_df, "key", how))
    )

    shuffle_conf = {
        "spark.sql.shuffle.partitions": "101",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        salted_df = lookups.salted_join(df, lookup_df, ["key"], how)
        partition_counts_df = (
            salted_df.select("key", spark_partition_id().alias("task"))
            .groupBy("key", "task")
            .count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < 300


def test_exclusive_running_total_matches_window_function(spark):
    df = spark.range(500).selectExpr(
        "id", "nullif(id % 3, 0) AS kind", "nullif(id DIV 40, 0) AS section"
    )
    window_expr = "coalesce(sum(id % 7) OVER (PARTITION BY kind ORDER BY id ROWS UNBOUNDED PRECEDING), 0) - id % 7"
    totals_df = with_exclusive_running_total(
        df, expr("id % 7"), "before", group=["kind"], section="section", order=["id"]
    )
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        df.selectExpr("*", window_expr)
    )
