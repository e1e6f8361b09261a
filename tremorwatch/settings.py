"""Job parameters, defaulting to the sensor network's standard values."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp to UTC. Values without a time zone are assumed to be UTC."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)
    )


# Network defaults: the country, the registry as-of date used to select active devices, the
# recording period, the slice duration, the sampling rate and the warning threshold.
HOME_COUNTRY = "mx"
LAUNCH_TIME = utc("2020-01-05 00:00:01")
RECORDING_START = utc("2020-01-05 04:39:00")
RECORDING_END = utc("2020-02-05 04:40:00")
SLICE_SECONDS = 30
SAMPLES_PER_SECOND = 32
SHAKING_THRESHOLD = 0.5


@dataclass(frozen=True)
class WarningRule:
    """Warn while the minimum of a device's last ``frame_rows`` peaks is at least ``threshold``."""

    threshold: float = SHAKING_THRESHOLD
    frame_rows: int = 4

    def __post_init__(self) -> None:
        if self.frame_rows < 1:
            raise ValueError(f"frame_rows must be at least 1, got {self.frame_rows}")


@dataclass(frozen=True)
class StreamNames:
    """Names of the detector's two output streams."""

    peaks: str = "OutputAccelerations-cli"
    warnings: str = "OutputWarning-cli"


@dataclass(frozen=True)
class Period:
    """A half-open time interval, ``[start, end)``."""

    start: datetime = RECORDING_START
    end: datetime = RECORDING_END

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("a period needs times with a zone; see settings.utc")
        if self.end <= self.start:
            raise ValueError(
                f"a period must end after it starts, got {self.start} to {self.end}"
            )

    @property
    def start_t(self) -> float:
        return self.start.timestamp()

    @property
    def end_t(self) -> float:
        return self.end.timestamp()


@dataclass(frozen=True)
class ArchiveSelection:
    """Filters for the subset of the archive that a job processes.

    Selects one country's samples in ``period`` from the devices registered as of
    ``registry_date``, optionally restricted to a single ``device_id``.
    """

    country: str = HOME_COUNTRY
    period: Period = Period()
    registry_date: datetime = LAUNCH_TIME
    device_id: str | None = None


DEFAULT_RULE = WarningRule()
DEFAULT_STREAMS = StreamNames()
DEFAULT_SELECTION = ArchiveSelection()
