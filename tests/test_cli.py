"""End-to-end tests that run the CLI commands in the order an operator would."""

import pytest

from tests.helpers import row_multiset, collect_rows
from tremorwatch import cli, plans
from tremorwatch.jobs.backfill import Backfill
from tremorwatch.sources.captures import Captures
from tremorwatch.sources.json_archive import JsonArchive


def test_streaming_pipeline_matches_backfill(spark, data_root, folder, capsys, caplog):
    data_dir = data_root / "sf0.001"
    archive = f"{folder}/archive"
    # Replay sends NaN as null, which still yields a row for that second, so compare only valid records.
    records = Captures(spark, str(data_dir)).archive_records
    JsonArchive(spark, archive).add(
        records.filter("forall(concat(y, z), v -> abs(v) < 1e9)")
    )
    streams = f"{folder}/detector/peak_stream {folder}/detector/warning_stream"
    for command in (
        f"replay --archive {archive} --data {data_dir} --out {folder}/replay --end 2020-01-20",
        f"detect --replayed {folder}/replay --out {folder}/detector --threshold 0.75",
        f"load --feed {streams} --out {folder}/live --once --reset",
        f"notify --feed {streams} --data {data_dir} --out {folder}/live --once --read-limit 5000",
        f"report --tables {folder}/live --out {folder}/report",
        f"backfill --archive {archive} --data {data_dir} --out {folder}/batch"
        " --end 2020-01-20 --threshold 0.75",
    ):
        cli.main(command.split(), spark)

    live, batch = (Backfill(spark, f"{folder}/{name}") for name in ("live", "batch"))
    assert row_multiset(live.peaks.read().drop("id")) == row_multiset(
        batch.peaks.read().drop("id")
    )
    assert row_multiset(live.warnings.read().drop("id")) == row_multiset(
        batch.warnings.read().drop("id")
    )
    assert (
        row_multiset(live.desk.outbox.read())
        == row_multiset(batch.desk.outbox.read())
        != {}
    )
    assert f"peak_accel|{batch.peaks.read().count()}" in capsys.readouterr().out
    assert "checkpoints/detect: batch 0 read " in caplog.text


def test_query_writes_result_to_new_directory(spark, captured, folder):
    cli.main(
        ["query", "table_counts", "--data", captured, "--output", f"{folder}/out"],
        spark,
    )
    assert len(collect_rows(spark.read.parquet(f"{folder}/out"))) == 2


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in plans.get_queries_by_name())


def test_rejects_invalid_options_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main("replay --archive a --data d --out o --end 2019-01-01".split())
    assert "must end after it starts" in capsys.readouterr().err
