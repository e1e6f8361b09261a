"""Tests for waveform analysis using synthetic quakes with known arrival times and epicentres."""

from math import inf, nan

import numpy as np
import pytest

from tests.comparison import connect
from tests.helpers import T0, timestamp_at, create_df, collect_rows
from tremorwatch import schemas
from tremorwatch.operators import events, neighbours, waveforms
from tremorwatch.plans import events as plans
from tremorwatch.plans import shared_sql
from tremorwatch.settings import utc

SAMPLE_RATE = 32
TIMES = np.arange(40 * SAMPLE_RATE) / SAMPLE_RATE


def simulate_motion(seed, *waves, seconds=40):
    """Generate noise plus damped sine waves, each given as (arrival time, per-axis amplitudes)."""
    rng = np.random.default_rng(seed)
    times = np.arange(seconds * SAMPLE_RATE) / SAMPLE_RATE
    samples = rng.normal(0, 0.02, (len(times), 3))
    for arrival, amplitudes in waves:
        elapsed = (times - arrival)[:, None]
        oscillation = np.sin(
            2 * np.pi * (rng.uniform(2, 5, 3) * elapsed + rng.random(3))
        )
        samples += (elapsed >= 0) * np.exp(-elapsed / 4) * oscillation * amplitudes
    return samples


def simulate_quake(seed, p_arrival, s_arrival, seconds=40):
    return simulate_motion(
        seed, (p_arrival, [0.4, 0.1, 0.1]), (s_arrival, [0.6, 3, 3]), seconds=seconds
    )


def add_machine_noise(samples, start_second):
    times = np.arange(len(samples))[:, None] / SAMPLE_RATE
    return samples + (times >= start_second) * np.sin(
        2 * np.pi * 11 * times + [0, 1, 2]
    ) * [0.1, 0.5, 0.5]


def make_archive_records(device_id, samples):
    return [
        (
            "mx",
            device_id,
            *samples[n : n + SAMPLE_RATE].T.tolist(),
            T0 + (n + SAMPLE_RATE - 1) / SAMPLE_RATE,
            SAMPLE_RATE,
        )
        for n in range(0, len(samples), SAMPLE_RATE)
    ]


def create_devices_df(spark, locations):
    valid_from = utc("2019-01-01")
    rows = [
        (n, "mx", device_id, *locations[device_id], valid_from, None)
        for n, device_id in enumerate(locations)
    ]
    return create_df(spark, rows, schemas.DEVICES)


def distance_km(latitude, longitude, other_latitude, other_longitude):
    lat1, lon1, lat2, lon2 = map(
        np.radians, (latitude, longitude, other_latitude, other_longitude)
    )
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


def pick_arrivals_by_device(spark, records):
    """Return each device's P and S arrivals in seconds from T0, flattened in segment order."""
    picks_df = waveforms.pick_phase_arrivals(
        create_df(spark, records, schemas.ARCHIVE_RECORDS)
    )
    arrivals = {}
    for _, device_id, _, _, *times, _, _ in sorted(collect_rows(picks_df)):
        arrivals.setdefault(device_id, []).extend(time and time - T0 for time in times)
    return arrivals


def test_phase_picker_finds_p_and_s_arrivals_in_dirty_data(spark):
    dirty_samples = simulate_quake(1, 12.5, 17.25) + [0.0, 0.8, 0.0]
    dirty_samples[200, 1], dirty_samples[300, 0], dirty_samples[310, 2] = 2000, nan, inf
    spike_samples = simulate_motion(4)
    spike_samples[500:503] = 3
    records = [
        *make_archive_records("clean", simulate_quake(0, 10, 13.5)),
        *make_archive_records("dirty", dirty_samples) * 40,
        *make_archive_records("machine", simulate_motion(2, (20, [2, 2, 2]))),
        *make_archive_records("missed start", simulate_quake(3, -4, -0.5)),
        *make_archive_records("knock", spike_samples),
        ("mx", "broken", None, [1.0], [], nan, 0),
    ]
    assert pick_arrivals_by_device(spark, records) == {
        "clean": pytest.approx([10, 13.5], abs=1.5 / SAMPLE_RATE),
        "dirty": pytest.approx([None, None, 12.5, 17.25], abs=1.5 / SAMPLE_RATE),
        "machine": pytest.approx([None, 20], abs=1.5 / SAMPLE_RATE),
        "missed start": [None, None],
        "knock": [None, None],
    }


def test_arrivals_are_detected_anywhere_in_segment(spark):
    records = [
        *make_archive_records("far", simulate_quake(5, 10, 45, seconds=70)),
        *make_archive_records(
            "in a machine's noise",
            add_machine_noise(simulate_quake(6, 45, 49, seconds=90), 5),
        ),
        *make_archive_records(
            "much later",
            add_machine_noise(simulate_quake(7, 766, 771, seconds=1100), 5),
        ),
    ]
    assert pick_arrivals_by_device(spark, records) == {
        "far": pytest.approx([10, 45], abs=1.5 / SAMPLE_RATE),
        "in a machine's noise": pytest.approx([45, 49], abs=3 / SAMPLE_RATE),
        "much later": pytest.approx([766, 771], abs=3 / SAMPLE_RATE),
    }


def test_picks_from_conflicting_uploads_are_independent_of_duplicate_count(spark):
    uploads = simulate_quake(8, 10, 13.5), simulate_quake(9, 10.2, 13.6)
    duplicated_uploads = (
        make_archive_records(str(n), upload) * n
        for n in (1, 15, 16, 100)
        for upload in uploads
    )
    arrivals = pick_arrivals_by_device(spark, sum(duplicated_uploads, []))
    assert (
        arrivals["1"]
        == arrivals["15"]
        == arrivals["16"]
        == arrivals["100"]
        != [None, None]
    )


def test_nearest_earlier_neighbour_matches_brute_force(spark):
    rng, count = np.random.default_rng(10), 700
    spread = np.where(np.arange(count) < 500, 0.01, 0.6)
    latitude, longitude = np.round(
        rng.normal(size=(2, count)) * spread + [[16], [-99]], 3
    )
    starts = sorted(
        {(int(rng.integers(30)), f"d{rng.integers(400):03d}") for _ in range(count)}
    )
    rows = [
        (n, d, timestamp_at(s), (latitude[n], longitude[n]))
        for n, (s, d) in enumerate(starts)
    ]
    schema = "stretch_no long, device_id string, stretch_start timestamp"
    segments_df = create_df(
        spark, rows, f"{schema}, place struct<latitude: double, longitude: double>"
    )
    distances = distance_km(latitude[:, None], longitude[:, None], latitude, longitude)
    nearest_km = {
        n: min(
            (
                distances[n, m]
                for m, (s, d) in enumerate(starts[:n])
                if s >= start - 10 and d != device_id
            ),
            default=inf,
        )
        for n, (start, device_id) in enumerate(starts)
    }
    actual = collect_rows(
        waveforms.find_nearest_earlier_device(segments_df, 30, 10),
        "stretch_no",
        "distance_km",
    )
    assert dict(actual) == pytest.approx(
        {n: km for n, km in nearest_km.items() if km <= 30}, abs=1e-6
    )


def test_time_lag_is_detected_late_in_long_segments(spark):
    quakes = {
        "a": simulate_quake(0, 197, 200, seconds=260),
        "b": simulate_quake(1, 204.25, 207.25, seconds=260),
    }
    readings = [
        (device_id, *sample, T0 + n / SAMPLE_RATE, timestamp_at(0), "s")
        for device_id in quakes
        for n, sample in enumerate(add_machine_noise(3 * quakes[device_id], 0).tolist())
    ]
    devices_df = create_devices_df(spark, {"a": (16.0, -99.0), "b": (16.23, -99.0)})
    lags_df = waveforms.estimate_time_lags(
        create_df(spark, readings, schemas.READINGS), devices_df
    )
    assert collect_rows(lags_df, "lag_seconds") == [(pytest.approx(7.25, abs=0.1),)]


def test_time_lags_have_subsecond_resolution(spark):
    arrivals = {"a": 13.2, "b": 13.65, "c": 15.9, "far": 14.0, "unplaced": 14.0}
    locations = {
        "a": (16.0, -99.0),
        "b": (16.02, -99.0),
        "c": (16.1, -99.0),
        "far": (18.0, -99.0),
    }
    readings = [
        (device_id, *sample, T0 + time, timestamp_at(time), "s")
        for seed, (device_id, arrival) in enumerate(arrivals.items())
        for time, sample in zip(
            TIMES, simulate_quake(seed, arrival - 3, arrival).tolist()
        )
    ]
    readings += readings[400:450]
    readings += [
        ("a", nan, None, 1.0, T0, timestamp_at(0), "s"),
        (None, 0, 0, 0, nan, timestamp_at(0), "s"),
    ]
    lags_df = waveforms.estimate_time_lags(
        create_df(spark, readings, schemas.READINGS),
        create_devices_df(spark, locations),
    )
    assert sorted(collect_rows(lags_df, "device_id", "neighbor_id", "lag_seconds")) == [
        ("b", "a", pytest.approx(0.45, abs=0.1)),
        ("c", "b", pytest.approx(2.25, abs=0.1)),
    ]


def test_captured_picks_and_lags_are_plausible(spark, captured):
    picks_pdf = plans.wave_phase_picks(spark, captured).toArrow().to_pandas()
    assert picks_pdf.p_sample_t.notna().mean() > 0.6
    assert picks_pdf.s_minus_p_seconds.dropna().between(0.2, 15).all()
    lags_pdf = plans.waveform_time_lags(spark, captured).toArrow().to_pandas()
    assert len(lags_pdf) > 10 and lags_pdf.correlation.median() > 0.8
    assert (lags_pdf.lag_seconds.abs() <= lags_pdf.distance_km / 3.5 + 1).mean() > 0.8


def test_spectra_match_direct_dft(spark, awkward_folder):
    expected = []
    valid_records_sql = f"SELECT * FROM archive_records WHERE {shared_sql.IS_VALID_RECORD} AND len(y) >= 2"
    for country, device_id, _, y, z, record_t, rate in (
        connect(awkward_folder).sql(valid_records_sql).fetchall()
    ):
        axes, n = np.array([y, z], dtype=float), len(y)
        if not np.isfinite(axes).all():
            continue
        k = np.arange(1, n // 2 + 1)
        power = (
            abs(axes @ np.exp(-2j * np.pi * np.outer(np.arange(n), k) / n)) ** 2
        ).sum(axis=0)
        frequencies_hz = k * rate / n
        if np.ptp(axes, axis=1).any():
            features = (
                power @ frequencies_hz / power.sum(),
                power[frequencies_hz <= 5].sum() / power.sum(),
            )
        else:
            features = (None, None)
        expected.append((country, device_id, record_t, *features))

    def sort_rows(rows):
        return sorted(rows, key=lambda row: (*row[:3], row[3] or 0))

    actual = sort_rows(collect_rows(plans.record_spectra(spark, awkward_folder)))
    for actual_row, expected_row in zip(actual, sort_rows(expected), strict=True):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], abs=1e-9
        )


def test_constant_record_has_null_spectral_features(spark):
    record = ("mx", "a", [nan] * 7, [0.1] * 7, [2000.0] * 7, T0, SAMPLE_RATE)
    spectra_df = waveforms.compute_spectral_features(
        create_df(spark, [record], schemas.ARCHIVE_RECORDS)
    )
    assert collect_rows(spectra_df) == [("mx", "a", T0, None, None)]


@pytest.mark.parametrize("tables", ["captured", "awkward_folder"])
def test_epicenters_match_exhaustive_grid_search(spark, request, tables):
    folder = request.getfixturevalue(tables)
    picks = connect(folder).sql(
        f"""SELECT epoch(event_start) AS event, epoch(first_time - event_start) AS t, *
            FROM {plans.LOCATED_PICKS_SQL} WHERE is_placed ORDER BY first_time, device_id"""
    )
    picks_by_event = {
        event: group for event, group in picks.df().groupby("event") if len(group) >= 4
    }
    estimates = collect_rows(plans.epicenter_estimates(spark, folder))
    assert len(estimates) == len(picks_by_event) > 0
    lat_offsets, lon_offsets = np.mgrid[-20:21, -20:21].reshape(2, -1, 1) / 20
    for event_start, pick_count, latitude, longitude, misfit in estimates:
        t, lat, lon = (
            picks_by_event[event_start.timestamp()][["t", "latitude", "longitude"]]
            .to_numpy()
            .T
        )
        grid_misfits = (
            t - distance_km(lat[0] + lat_offsets, lon[0] + lon_offsets, lat, lon) / 3.5
        ).std(axis=1)
        assert pick_count == len(t)
        assert abs(latitude - lat[0]) <= 1 and abs(longitude - lon[0]) <= 1
        assert misfit == pytest.approx(grid_misfits.min())
        assert misfit == pytest.approx(
            (t - distance_km(latitude, longitude, lat, lon) / 3.5).std()
        )


def test_recovers_true_epicenter_of_large_event(spark):
    rng = np.random.default_rng(6)
    locations = {
        f"d{n}": tuple(rng.uniform(-0.5, 0.5, 2) + [16, -99]) for n in range(500)
    }
    warnings = [
        (
            n,
            device_id,
            1.0,
            timestamp_at(round(distance_km(16.2, -99.6, *location) / 3.5)),
        )
        for n, (device_id, location) in enumerate(locations.items())
    ]
    warnings_df = create_df(spark, warnings, schemas.STORED_WARNINGS)
    epicenters_df = events.estimate_epicenters(
        warnings_df, create_devices_df(spark, locations)
    )
    assert collect_rows(epicenters_df, "pick_count", "latitude", "longitude") == [
        pytest.approx((500, 16.2, -99.6), abs=0.05)
    ]


def test_dense_network_neighbour_counts_and_clusters_match_brute_force(spark):
    rng, count = np.random.default_rng(7), 900
    spread = np.where(np.arange(count) < 400, 0.03, 1.0)
    latitude, longitude = rng.normal(size=(2, count)) * spread + [[16], [-99]]
    seconds = rng.integers(0, 90, count)
    device_ids = [f"d{n:03d}" for n in range(count)]
    devices_df = create_devices_df(
        spark, dict(zip(device_ids, zip(latitude, longitude)))
    )
    rows = [
        (n, device_id, 1.0, timestamp_at(int(seconds[n])))
        for n, device_id in enumerate(device_ids)
    ]
    warnings_df = create_df(spark, rows, schemas.STORED_WARNINGS)
    distances = distance_km(latitude[:, None], longitude[:, None], latitude, longitude)
    in_time_window = abs(seconds[:, None] - seconds) <= 10

    confirmed_df = neighbours.confirm_by_neighbours(warnings_df, devices_df).orderBy(
        "id"
    )
    expected = ((distances <= 30) & in_time_window).sum(axis=1) - 1
    assert collect_rows(confirmed_df, "neighbor_count") == list(zip(expected))

    labels = seconds * count + np.arange(count)
    while (
        labels
        != (
            next_labels := np.where(
                (distances <= 20) & in_time_window, labels, inf
            ).min(axis=1)
        )
    ).any():
        labels = next_labels
    clusters_df = neighbours.cluster_episodes(
        events.build_episodes(warnings_df), devices_df
    ).orderBy("device_id")
    assert collect_rows(clusters_df, "cluster_device", "cluster_size") == [
        (device_ids[int(label % count)], (labels == label).sum()) for label in labels
    ]
