"""Test that every built-in query expressible in SQL matches its reference SQL."""

import inspect
import json

import pytest

from tests.comparison import assert_same_table, connect
from tremorwatch import plans, schemas
from tremorwatch.plans import ingest, serving, streams


def get_reference_sql(query):
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


QUERIES_WITH_SQL = {
    name: query
    for name, query in plans.get_queries_by_name().items()
    if get_reference_sql(query)
}
BATCH_QUERY_NAMES = [
    name
    for name, query in QUERIES_WITH_SQL.items()
    if query.__module__ != streams.__name__
]


def assert_matches_sql(spark, folder, query):
    expected = connect(folder).sql(get_reference_sql(query)).to_arrow_table()
    assert expected.num_rows
    assert_same_table(query(spark, folder).toArrow(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_captured_tables(spark, captured, name):
    assert_matches_sql(spark, captured, QUERIES_WITH_SQL[name])


@pytest.mark.parametrize("name", BATCH_QUERY_NAMES)
def test_query_matches_sql_on_edge_case_tables(strained, awkward_folder, name):
    assert_matches_sql(strained, awkward_folder, QUERIES_WITH_SQL[name])


def test_replayed_payloads_match_source_samples(strained, awkward_folder):
    replayed = ingest.replay_archive(strained, awkward_folder).toArrow()
    expected = connect(awkward_folder).sql(ingest.REPLAYED_SAMPLES_SQL).to_arrow_table()
    assert_same_table(replayed.drop_columns("payload"), expected)
    for row in replayed.to_pylist():
        sample_fields = {name: row[name] for name in ("x", "y", "z", "sample_t")}
        id_fields = {"Index": row["sample_index"], "device_id": row["partition_key"]}
        assert json.loads(row["payload"]) == id_fields | sample_fields


def test_published_results_have_all_keys_in_order(strained, awkward_folder):
    published = serving.publish_results(strained, awkward_folder).toArrow()
    expected = (
        connect(awkward_folder).sql(serving.PUBLISHED_VALUES_SQL).to_arrow_table()
    )
    assert_same_table(published.drop_columns("payload"), expected)
    for row in published.to_pylist():
        if row["stream_name"] == "OutputAccelerations-cli":
            keys = schemas.PEAK_PAYLOAD.names
            counts = [row["count_accel"]]
        else:
            keys, counts = schemas.WARNING_PAYLOAD.names, []
        values = [row["device_id"], *counts, row["acceleration"], row["time_text"]]
        assert list(json.loads(row["payload"]).items()) == list(zip(keys, values))
