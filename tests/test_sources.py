from math import nan
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    T0,
    timestamp_at,
    row_multiset,
    configured,
    crash_on_commit,
    create_df,
    collect_rows,
)
from tremorwatch import schemas, session
from tremorwatch.functions.times import DAY
from tremorwatch.operators import archive
from tremorwatch.operators.messages import WARNINGS
from tremorwatch.settings import Period
from tremorwatch.sources.feeds import Playback
from tremorwatch.sources.folders import HadoopDirectory
from tremorwatch.sources.json_archive import JsonArchive
from tremorwatch.sources.serving import ServingTable
from tremorwatch.sources.tables import StateTable, Table

ROWS = [
    (1, "a", 0.5, timestamp_at(0)),
    (2, "b", 0.6, timestamp_at(DAY)),
    (3, "c", None, None),
]


def warnings(spark, rows):
    return create_df(spark, rows, schemas.STORED_WARNINGS)


@pytest.fixture
def table(spark, folder):
    return Table(
        spark, f"{folder}/table", schemas.STORED_WARNINGS, day_of="warning_time"
    )


def test_directory_listing_handles_special_characters(spark, tmp_path):
    root = tmp_path / "a b,{c}%20"
    names = [",", "a,b", "load=1.x", "}"]
    assert HadoopDirectory(spark, str(root)).names() == []
    for name in names:
        (root / name).mkdir(parents=True)
    assert HadoopDirectory(spark, f"file://{root}/").names() == names
    assert HadoopDirectory(spark, str(root)).names("a,b") == []


def test_append_is_idempotent_and_resolves_columns_by_name(spark, table):
    assert collect_rows(table.read()) == []
    reversed_columns_df = warnings(spark, ROWS).select(*reversed(table.schema.names))
    table.append(reversed_columns_df, "first")
    table.append(reversed_columns_df, "first")
    assert sorted(collect_rows(table.read())) == ROWS
    assert spark.read.parquet(table.path).count() == len(ROWS)
    with pytest.raises(ValueError):
        table.append(reversed_columns_df, "../elsewhere")


def test_uncommitted_load_is_invisible_and_can_be_retried(spark, table):
    table.append(warnings(spark, ROWS[:1]), "first")
    with crash_on_commit("table"):
        table.replace(warnings(spark, ROWS[1:]), "second")
    assert collect_rows(table.read()) == ROWS[:1]
    table.replace(warnings(spark, ROWS[1:]), "second")
    assert sorted(collect_rows(table.read())) == ROWS[1:]
    assert collect_rows(table.read(before="second")) == ROWS[:1]


def test_upsert_rewrites_only_affected_day_partitions(spark, table):
    table.append(warnings(spark, ROWS), "first")
    updates = [(2, "b", 0.9, timestamp_at(DAY)), (4, "d", 0.7, None)]
    table.upsert(warnings(spark, updates), ["id"], "second")
    table.append(warnings(spark, [(5, "e", 1.0, timestamp_at(DAY))]), "third")
    assert sorted(collect_rows(table.read(), "id", "warning_acceleration")) == list(
        enumerate([0.5, 0.9, None, 0.7, 1.0], 1)
    )
    assert sorted(collect_rows(table.read_load("second"), "id")) == [(2,), (3,), (4,)]
    table.reset()
    assert collect_rows(table.read()) == []


def test_cleanup_removes_only_superseded_loads_from_same_writer(spark, table):
    table.replace(warnings(spark, ROWS), "earlier-run")
    writer = Table(spark, table.path, table.schema, day_of="warning_time")
    for number, row in enumerate(ROWS):
        writer.replace(warnings(spark, [row]), f"mine-{number}")
        writer.tidy()
    assert writer.load_ids() == ["earlier-run", "mine-1", "mine-2"]
    assert collect_rows(writer.read(before="mine-2")) == ROWS[1:2]


def test_write_relists_loads_only_after_another_writer_commits(
    spark, folder, table, monkeypatch
):
    for number in range(1, 5001):
        Path(folder, "table", f"load={number:09d}.append.n{number}").mkdir(parents=True)
    assert table.has_load("n5000")
    Table(spark, table.path, table.schema, "warning_time").append(
        warnings(spark, ROWS), "other"
    )
    assert table.has_load("other")
    monkeypatch.delattr(HadoopDirectory, "names")
    table.append(warnings(spark, ROWS), "mine")
    assert sorted(collect_rows(table.read_load("mine"))) == ROWS


def test_state_table_writes_only_changes_and_compacts_loads(spark, folder):
    def get_latest_per_device(df):
        return df.groupBy("device_id").agg(F.max("warning_time").alias("warning_time"))

    state = StateTable(
        spark, folder, schemas.SENT_ALERTS, get_latest_per_device, loads_per_fold=3
    )
    for second, device in enumerate("abaaaaaa"):
        state.update(
            create_df(spark, [(device, timestamp_at(second))], state.schema),
            f"n{second}",
        )
    assert (
        collect_rows(state.read_load("n7")) == [("a", timestamp_at(7))]
        and len(state.load_ids()) == 2
    )
    assert dict(collect_rows(state.read())) == {
        "a": timestamp_at(7),
        "b": timestamp_at(1),
    }
    assert dict(collect_rows(state.read(before="n7"))) == {
        "a": timestamp_at(6),
        "b": timestamp_at(1),
    }


def test_serving_table_continues_id_sequence_and_drops_null_devices(spark, folder):
    serving = ServingTable(spark, folder, WARNINGS)
    serving.append(warnings(spark, [(40, "old", 0.5, timestamp_at(9))]), "seed")
    serving.add(
        warnings(spark, [ROWS[1], ROWS[0], (0, None, 0.5, timestamp_at(1))]), "first"
    )
    serving.add(warnings(spark, []), "empty")
    serving.add(warnings(spark, ROWS[2:]), "second")
    assert sorted(collect_rows(serving.read(), "id", "device_id")) == list(
        enumerate(["old", "a", "b", "c"], 40)
    )


def test_archive_read_prunes_partitions_but_keeps_overlapping_records(spark, folder):
    long_axis = [0.5] * (2 * DAY)
    records = [
        ("mx", "inside", [1.0], [1.0], [1.0], T0 + 1, 1),
        ("mx", "reaches back", long_axis, long_axis, long_axis, T0 + 2 * DAY, 1),
        ("mx", "later", [1.0], [1.0], [1.0], T0 + 2 * DAY, 1),
        ("mx", "undated", [1.0], [1.0], [1.0], nan, 1),
        ("cl", "abroad", [1.0], [1.0], [1.0], T0 + 1, 1),
    ]
    source = JsonArchive(spark, folder)
    period = Period(timestamp_at(0), timestamp_at(3))
    source.add(create_df(spark, records, schemas.ARCHIVE_RECORDS))
    records_df = source.read("mx", period)
    assert sorted(collect_rows(records_df, "device_id")) == [
        ("inside",),
        ("reaches back",),
        ("undated",),
    ]
    samples_df = archive.extract_samples(records_df, period)
    assert row_multiset(samples_df, "device_id") == {
        ("inside",): 1,
        ("reaches back",): 2,
    }


def test_replay_feed_publishes_bounded_segments_in_order_and_resumes(spark, folder):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(60 * cores).select((F.col("id") * 7 % 50).alias("id"))
    with configured(spark, {session.PLAYBACK_ROWS_PER_CORE: "10"}):
        assert next(Playback(df, "id", folder).publish()) == 0
    assert list(Playback(df, "id", folder).publish()) == [1, 2, 3, 4, 5]
    published = collect_rows(
        spark.read.parquet(f"{folder}/feed").orderBy("load", "id"), "id"
    )
    assert published == sorted(collect_rows(df))


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_work_folders_are_created_under_shared_folder(spark):
    work_folder = session.new_work_folder(spark, "trial")
    assert Path(work_folder).parent == Path(session.get_shared_folder(spark))
