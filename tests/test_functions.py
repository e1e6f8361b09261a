import random
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, timestamp_at, configured, create_df, collect_rows
from tremorwatch.functions import geo, text, times
from tremorwatch.settings import Period, WarningRule, utc


def evaluate(spark, schema, inputs, expression):
    return [
        value
        for (value,) in collect_rows(
            create_df(spark, inputs, schema).select(expression)
        )
    ]


def test_epoch_seconds_are_truncated_to_milliseconds(spark):
    converted = times.epoch_to_timestamp(F.col("t"))
    assert evaluate(spark, "t double", [(T0 + 0.9996,), (nan,)], converted) == [
        timestamp_at(0.999),
        None,
    ]


def test_floor_time_rounds_down_before_epoch(spark):
    floored = times.floor_time("t", 60)
    assert evaluate(
        spark, "t timestamp", [(utc("1969-12-31 23:59:59.5"),)], floored
    ) == [utc("1969-12-31 23:59:00")]


def test_wire_times_ignore_session_time_zone_and_dst(spark):
    time_strings = [
        "2020-03-08 02:30:00.007",
        "2020-11-01 01:30:00.000",
        "1969-12-31 23:59:59.999",
    ]
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        parsed = times.parse_wire_time(F.col("s"))
        round_trip_df = create_df(spark, zip(time_strings), "s string").select(
            parsed, times.format_wire_time(parsed)
        )
        assert [(t.timestamp(), s) for t, s in collect_rows(round_trip_df)] == [
            (utc(s).timestamp(), s) for s in time_strings
        ]


def test_invalid_or_malformed_wire_times_parse_to_null(spark):
    time_strings = [
        "2020-02-30 00:00:00.000",
        "2020-01-05 24:00:00.000",
        "2020-01-05 23:59:60.000",
        "2020-01-05 04:39:00",
        "2020-01-05T04:39:00.000",
        "2020-01-05 04:39:00.000\n",
        "2020-1-5 04:39:00.000",
    ]
    parsed = evaluate(
        spark, "s string", zip(time_strings), times.parse_wire_time(F.col("s"))
    )
    assert parsed == [None] * len(time_strings)


def test_location_text_formats_missing_coordinates_as_none(spark):
    inputs = [(1, 16.5, -99.0), (1, None, inf), (None, None, None)]
    schema = "entry_id long, latitude double, longitude double"
    assert evaluate(spark, schema, inputs, text.location_text()) == [
        "{'latitude': 16.5, 'longitude': -99.0}",
        "{'latitude': None, 'longitude': None}",
        "{}",
    ]


POINT_PAIR_SCHEMA = "a double, b double, c double, d double"


def point_pair_columns():
    return geo.place(F.col("a"), F.col("b")), geo.place(F.col("c"), F.col("d"))


def test_great_circle_distances(spark):
    inputs = [
        (16.5, -99, 16.5, -99),
        (0, 179.5, 0, -179.5),
        (8, 0, -8, 180),
        (None, 0, 0, 0),
    ]
    same_point, one_degree, antipodes, unknown = evaluate(
        spark, POINT_PAIR_SCHEMA, inputs, geo.great_circle_km(*point_pair_columns())
    )
    assert (same_point, unknown) == (0.0, None)
    assert (one_degree, antipodes) == pytest.approx((111.19493, 20015.087))


def test_neighbor_search_cells_cover_all_points_within_radius(spark):
    rng, inputs = random.Random(1), []
    for _ in range(4000):
        lat = rng.choice([rng.uniform(-90, 90), 90, -89.9, 0])
        lon = rng.choice([rng.uniform(-180, 180), 180, 0])
        inputs.append(
            (
                lat,
                lon,
                max(-90, min(90, lat + rng.gauss(0, 0.2))),
                lon + rng.gauss(0, 0.3),
            )
        )
    origin, target = point_pair_columns()
    is_covered = F.array_contains(
        geo.neighbor_search_cells(origin, 30), geo.search_cell(target, 30)
    )
    nearby_df = create_df(spark, inputs, POINT_PAIR_SCHEMA).filter(
        geo.great_circle_km(origin, target) <= 30
    )
    assert nearby_df.count() > 1000
    assert nearby_df.filter(~is_covered).isEmpty()


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError):
        WarningRule(frame_rows=0)
    with pytest.raises(ValueError):
        Period(timestamp_at(1), timestamp_at(0))
    with pytest.raises(ValueError):
        Period(timestamp_at(0).replace(tzinfo=None), timestamp_at(1))
