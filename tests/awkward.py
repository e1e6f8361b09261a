"""Generate small input tables that cover edge cases. All data is synthetic.

The tables include fractional-second timestamps, hour and day boundaries, a stuck clock that skews
rows into one second, a device with a very long registry history, locations at a pole and on the
date line, near-identical IDs, and deliberately malformed payloads.
"""

from __future__ import annotations

import json
import random
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from tests.helpers import T0, arrow_table, timestamp_at
from tremorwatch import schemas
from tremorwatch.operators.first_arrival import SMALL_KEY_ROWS
from tremorwatch.operators.registry import MAX_SHORT_HISTORY_ENTRIES
from tremorwatch.settings import utc

SCHEMAS = {
    "readings": schemas.READINGS,
    "reading_messages": schemas.READING_MESSAGES,
    "archive_records": schemas.ARCHIVE_RECORDS,
    "result_messages": schemas.RESULT_MESSAGES,
    "stored_peaks": schemas.STORED_PEAKS,
    "stored_warnings": schemas.STORED_WARNINGS,
    "devices": schemas.DEVICES,
    "sent_alerts": schemas.SENT_ALERTS,
    "shaking_labels": schemas.SHAKING_LABELS,
    "subscriber_lists": schemas.SUBSCRIBER_LISTS,
}

# The last two IDs sort differently by code point and by UTF-16 code unit.
DEVICE_LOCATIONS = {
    "005": (16.5, -99.1),
    "001": (16.6, -99.0),
    "007": (16.4, -99.0),
    "016": (16.7, -99.2),
    "5": (0.0, 179.95),
    "005 ": (0.05, -179.95),
    "": (89.95, 10.0),
    "ｚ": (89.95, -170.0),
    "😀": (16.55, -99.25),
}
BASE_TIME_OFFSETS = [
    utc(text).timestamp() - T0
    for text in (
        "2020-01-05 04:39:00",
        "2020-01-05 04:43:00",
        "2020-01-05 05:00:00",
        "2020-01-09 00:00:00",
        "2020-02-01 00:00:00",
        "2020-02-05 04:40:00",
    )
]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, -0.0, 2000.0]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '{"device_id": "00',
    "{oops",
    "señal",
    "{}",
]


class _TestDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def rarely(
        self, value: object, alternatives: list, probability: float = 0.02
    ) -> object:
        return (
            self.random.choice(alternatives)
            if self.random.random() < probability
            else value
        )

    def seconds(self, window_seconds: int) -> list[tuple[str, float]]:
        """Return (device, whole-second offset) pairs around each base time, with random gaps."""
        pairs = []
        for base_offset in BASE_TIME_OFFSETS:
            for device in ["005", *self.random.sample(list(DEVICE_LOCATIONS), 6)]:
                start = base_offset - self.random.randrange(window_seconds)
                offsets = [
                    n for n in range(window_seconds) if self.rarely(True, [False], 0.1)
                ]
                pairs += [(device, start + n) for n in offsets]
        return pairs

    def axis(self, second: float) -> float:
        stddev = 1.0 if second % 16 < 7 else 0.05
        return self.rarely(round(self.random.gauss(0, stddev), 3), EDGE_CASE_NUMBERS)

    def time(self, second: float) -> object:
        return self.rarely(
            timestamp_at(self.rarely(second, [second + 0.5, second - 1e-6], 0.1)),
            [None],
        )

    def readings(self) -> list[tuple]:
        rows = []
        for device, second in self.seconds(24):
            for fraction in (0, 0.25, 0.5, 0.9996):
                values = [self.axis(second) for _ in "xyz"]
                sample_t = self.rarely(
                    T0 + second + fraction, [None, nan, -1.0, 4e9, 12.5, T0 * 1000]
                )
                delay = self.rarely(
                    self.random.random(),
                    [-3600, -2 - fraction, 3 - fraction, 1, 75],
                    0.1,
                )
                for resend_delay in self.rarely(
                    [0], [[0, 0], [0, 59.999999, 60, 119, 120]], 0.05
                ):
                    arrival = timestamp_at(second + fraction + delay + resend_delay)
                    device_id = self.rarely(device, [None])
                    rows.append(
                        (device_id, *values, sample_t, arrival, f"shard-{len(device)}")
                    )
        for n in range(SMALL_KEY_ROWS + 500):
            arrival = timestamp_at(
                BASE_TIME_OFFSETS[3] + 100 + round(self.random.uniform(0, 1100), 1)
            )
            frozen_t = T0 + BASE_TIME_OFFSETS[3] + 100
            rows.append(("005", 0.0, 0.25 * (n % 4), 0.0, frozen_t, arrival, "shard-3"))
        for start, length, value in ((200, 31, 0.1), (210, 32, 0.2), (220, 900, 0.1)):
            for n in range(length):
                second = BASE_TIME_OFFSETS[2] + start + n / 32
                rows.append(
                    (
                        "007",
                        (0.0, -0.0)[n % 2],
                        value,
                        0.3,
                        T0 + second,
                        timestamp_at(second),
                        "s",
                    )
                )
        return rows

    def payload(self, fields: dict) -> str | None:
        corrupted_fields = {
            self.rarely(key, [key.swapcase()], 0.005): self.rarely(
                value, [None, "1", [1]], 0.005
            )
            for key, value in fields.items()
        }
        extra = self.rarely({}, [{"note": "}"}, {"inner": dict.fromkeys(fields, 9)}])
        text = json.dumps(
            {**extra, **corrupted_fields},
            indent=self.rarely(None, [1]),
            ensure_ascii=False,
        )
        return self.rarely(
            text, [*MALFORMED_PAYLOADS, text + text, text + " x", f"[{text}]"]
        )

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        """Prepend unique IDs that have gaps, can be negative and are unrelated to other columns."""
        ids = self.random.sample(range(-50, 10 * len(rows)), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    def reading_messages(self) -> list[tuple]:
        rows = []
        for index, (*sample, arrival, shard) in enumerate(self.readings()[:5000]):
            values = dict(zip(schemas.SAMPLES.names, sample))
            fields = {"Index": self.rarely(index, [2**31]), **values}
            rows.append((sample[0] or "", self.payload(fields), arrival, shard))
        return self.numbered(rows)

    def archive_records(self) -> list[tuple]:
        rows = []
        for device, second in self.seconds(20):
            count = self.rarely(8, [0, 1, 2, 7, 400], 0.05)
            axes = [[self.axis(second) for _ in range(count)] for _ in "xyz"]
            record = (
                self.rarely("mx", ["cl", "MX", "", "a/b", "mé +%"], 0.1),
                device,
                *(self.rarely(axis, [None, axis[1:], [0.5] * count]) for axis in axes),
                self.rarely(T0 + second, [None, nan, -1.0, 0.25, 4e9]),
                self.rarely(8.0, [None, 0.0, 0.5, 1.0, 31.25, inf, nan], 0.05),
            )
            rows += [record] * self.rarely(1, [2, 3], 0.05)
        return rows

    def stored_peaks(self) -> list[tuple]:
        rows = []
        for device, second in self.seconds(40):
            level = (
                self.random.uniform(0.5, 2)
                if second % 16 < 9
                else self.random.random() / 4
            )
            peak = self.rarely(round(level, 2), [None, nan, inf, 0.5, 0.0], 0.08)
            rows.append(
                (device, self.rarely(32, [None, 0, 3], 0.1), peak, self.time(second))
            )
        return self.numbered(rows)

    def stored_warnings(self) -> list[tuple]:
        device_seconds = [
            (device, s)
            for device, s in self.seconds(150)
            if self.random.random() < 0.15
        ]
        # Add three hours of warnings from one device, spaced exactly at the episode gap limit,
        # then a series of isolated warnings spaced exactly at the event gap limit.
        device_seconds += [("005", BASE_TIME_OFFSETS[3] + 5 * n) for n in range(2200)]
        device_seconds += [
            ("001", BASE_TIME_OFFSETS[4] + 3500 + 30 * n) for n in range(8)
        ]
        rows = [
            (
                device,
                self.rarely(round(self.random.uniform(0.5, 3), 2), [None, nan]),
                self.time(s),
            )
            for device, s in device_seconds
        ]
        return self.numbered(rows + rows[::20])

    def result_messages(self) -> list[tuple]:
        def build_message(
            stream: str, keys: list[str], values: list, time: object
        ) -> tuple:
            time_str = time and f"{time:%Y-%m-%d %H:%M:%S.%f}"[:-3]
            time_str = self.rarely(
                time_str, ["2020-02-30 00:00:00.000", "2020-01-05 04:39:00", "soon"]
            )
            arrival = timestamp_at(
                self.random.choice(BASE_TIME_OFFSETS) + self.random.randrange(20)
            )
            return stream, self.payload(dict(zip(keys, [*values, time_str]))), arrival

        rows = [
            build_message(
                "OutputAccelerations-cli", schemas.PEAK_PAYLOAD.names, values, time
            )
            for _, *values, time in self.stored_peaks()
        ]
        streams = [
            "OutputWarning-cli",
            "SPARE-WARNINGS",
            "Drill",
            "outputaccelerations-cli",
        ]
        rows += [
            build_message(
                self.random.choice(streams), schemas.WARNING_PAYLOAD.names, values, time
            )
            for _, *values, time in self.stored_warnings()[:900]
        ]
        return self.numbered(rows)

    def devices(self) -> list[tuple]:
        rows = []
        for device, (latitude, longitude) in DEVICE_LOCATIONS.items():
            if device != "016":
                rows.append(
                    ("mx", device, latitude, longitude, utc("2019-01-01"), None)
                )
            for _ in range(3 * MAX_SHORT_HISTORY_ENTRIES if device == "005" else 8):
                start = self.random.choice(BASE_TIME_OFFSETS) + self.random.randrange(
                    -60, 60
                )
                valid_to = self.time(start + self.random.randrange(-2, 20))
                new_latitude = round(latitude - self.random.random() / 5, 3)
                location = (self.rarely(new_latitude, [None, nan, 91], 0.2), longitude)
                rows.append(
                    (
                        self.rarely("mx", ["cl"]),
                        device,
                        *location,
                        self.time(start),
                        valid_to,
                    )
                )
        return [(row_id, *row) for row_id, row in enumerate(rows)]

    def sent_alerts(self) -> list[tuple]:
        times = [utc("2019-12-01"), utc("2019-12-15"), utc("2019-12-14 23:59:59")]
        return [*zip(["001", "007", "5"], times), ("001", times[0]), ("gone", times[0])]

    def shaking_labels(self) -> list[tuple]:
        rows = [
            (
                device,
                timestamp_at(s),
                timestamp_at(s + self.rarely(3, [0, -1, 0.5, 4000, 2e11], 0.2)),
                self.rarely(s % 16 < 6, [None]),
            )
            for device, s in self.seconds(24)[::4]
        ]
        return self.numbered(rows + rows[::10])

    def subscriber_lists(self) -> list[tuple]:
        return [
            (1, "+12025550100, +12025550101,,\t+12025550100\r\n", None),
            (2, "", " , a@example.com,A@example.com ,ñ@example.com,+12025550100"),
        ]


def write_tables(output_dir: Path, seed: int = 0, empty: bool = False) -> None:
    generator = _TestDataGenerator(seed)
    for name, schema in SCHEMAS.items():
        rows = [] if empty else getattr(generator, name)()
        generator.random.shuffle(rows)
        pq.write_table(arrow_table(rows, schema), output_dir / f"{name}.parquet")
