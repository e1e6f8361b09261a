"""Parquet tables with atomic, idempotent writes.

Every write is a *load* with a caller-supplied id. A load is written to a hidden staging directory
and committed by renaming it to ``load=<number>.<mode>.<id>``, so readers never see a partial write
and a retry with the same id is a no-op. Data files are immutable: an overwrite only supersedes
older directories. A table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from datetime import date
from threading import RLock
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tremorwatch.functions.times import utc_date
from tremorwatch.schemas import struct_of
from tremorwatch.sources.folders import HadoopDirectory

DAY_COLUMN = "day"

_APPEND = "append"
_REPLACE = "replace"
_REPLACE_DAYS = "days"
_LOAD_ID_PATTERN = r"[\w-]+"
_LOAD_DIR_PATTERN = re.compile(rf"load=(\d+)\.(\w+)\.({_LOAD_ID_PATTERN})")
# Writers record each load number here before committing, so other instances can check for new
# loads without listing the table directory.
_CLAIMS_DIR = "_claims"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def new_load_id() -> str:
    """Generate a unique id for a load that should be written on every run."""
    return uuid.uuid4().hex


class _Load(NamedTuple):
    number: int
    mode: str
    load_id: str

    @property
    def folder(self) -> str:
        return f"load={self.number:09d}.{self.mode}.{self.load_id}"


class Table:
    """A table stored as a directory of Parquet loads.

    Each load is partitioned by the ``divided_by`` columns, which must be non-null strings, and
    then by the UTC ``day`` of the ``day_of`` timestamp column, if given.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_of: str | None = None,
        divided_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._folder = HadoopDirectory(spark, path)
        self._day_of = day_of
        self._divided_by = divided_by
        self._partitions = [*divided_by, DAY_COLUMN] if day_of else list(divided_by)
        self._written_here: list[_Load] = []
        self._listed: dict[str, _Load] | None = None
        self._lock = RLock()

    @property
    def path(self) -> str:
        return self._folder.path

    def load_ids(self) -> list[str]:
        """Return the ids of the committed loads, oldest first."""
        return [load.load_id for load in self._loads()]

    def has_load(self, load_id: str) -> bool:
        return load_id in self._loads_by_id()

    def read(self, before: str | None = None, with_day: bool = False) -> DataFrame:
        """Read the current table, or the snapshot preceding the load with id ``before``.

        ``with_day`` includes the ``day`` column, which can be filtered on to prune partitions.
        """
        loads = self._loads()
        load_ids = [load.load_id for load in loads]
        df = self._scan(
            self._visible(
                loads[: load_ids.index(before)] if before in load_ids else loads
            )
        )
        return df if with_day else df.select(*self.schema.names)

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows written by a single load."""
        load = self._loads_by_id().get(load_id)
        return self._scan([load.folder] if load else []).select(*self.schema.names)

    def stream(self, **options: str) -> DataFrame:
        """Read an append-only table as a stream. Each micro-batch consists of complete loads."""
        self._folder.create()
        reader = self.spark.readStream.schema(self.schema).options(**options)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def append(
        self,
        df: DataFrame,
        load_id: str,
        presorted: bool = False,
        skip_empty: bool = False,
    ) -> None:
        """Append rows, matching columns by name. Rows ``presorted`` by time skip the shuffle.

        With ``skip_empty``, rows are counted during the write and an empty load is not committed.
        """
        self._write(df, _APPEND, load_id, presorted, skip_empty=skip_empty)

    def append_any(self, df: DataFrame, load_id: str) -> None:
        """Append a cached DataFrame if it has rows, so empty batches create no directories."""
        if df.count():
            self.append(df, load_id)

    def replace(self, df: DataFrame, load_id: str, presorted: bool = False) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, _REPLACE, load_id, presorted)

    def replace_days(
        self, df: DataFrame, load_id: str, days: Sequence[date | None] = ()
    ) -> None:
        """Overwrite the day partitions present in ``df``, plus any listed in ``days``."""
        if self._partitions != [DAY_COLUMN]:
            raise ValueError(f"{self.path} is not divided by day alone")
        self._write(df, _REPLACE_DAYS, load_id, presorted=False, days=days)

    def reset(self) -> None:
        """Create the table, or truncate it if it exists."""
        self.replace(self._scan([]), new_load_id())

    def merge(
        self,
        updates_df: DataFrame,
        load_id: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the day partitions present in ``updates_df`` with ``merge_fn(existing rows)``.

        Other partitions are neither read nor written. A table that isn't partitioned only by day
        is fully rewritten. ``updates_df`` is also evaluated here, so it should be cached or
        materialized.
        """
        if self.has_load(load_id):
            return
        if self._partitions == [DAY_COLUMN]:
            days = [
                day
                for (day,) in updates_df.select(utc_date(self._day_of))
                .distinct()
                .collect()
            ]
            is_affected = F.col(DAY_COLUMN).isin(days) | (
                F.col(DAY_COLUMN).isNull() & F.lit(None in days)
            )
            existing_df = self.read(with_day=True).filter(is_affected).drop(DAY_COLUMN)
            self.replace_days(merge_fn(existing_df), load_id, days)
        else:
            self.replace(merge_fn(self.read()), load_id)

    def upsert(self, updates_df: DataFrame, keys: Sequence[str], load_id: str) -> None:
        """Insert ``updates_df``, replacing existing rows that match on ``keys``."""

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df.select(*keys), list(keys), "left_anti"
            ).unionByName(updates_df)

        self.merge(updates_df, load_id, apply_updates)

    def stage(self, df: DataFrame, split_column: str) -> dict[int, str]:
        """Stage one load per value of the integer ``split_column``, in one pass with no shuffle.

        Returns each value's staging directory, which readers can't see until it is passed to
        :meth:`adopt`.
        """
        staging_dir = self._write_hidden(df, presorted=True, parts=[split_column])
        name_parts = (
            name.partition("=")
            for name in HadoopDirectory(self.spark, staging_dir).names()
        )
        return {
            int(value): f"{staging_dir}/{split_column}={value}"
            for key, _, value in name_parts
            if key == split_column
        }

    def adopt(self, source_dir: str, load_id: str, is_own: bool = False) -> None:
        """Append a directory of complete Parquet files by renaming it into the table.

        Set ``is_own`` if the caller just wrote the files, which lets :meth:`tidy` delete them.
        """
        load = self._commit(source_dir, _APPEND, load_id)
        if is_own:
            self._written_here.append(load)

    def tidy(self, consumed: bool = False) -> None:
        """Delete superseded loads that were written by this instance.

        Intended for jobs that rewrite a table every few seconds. Loads needed to retry the latest
        load are retained, as are all loads from other runs. Set ``consumed`` if the table is a
        fully read queue, to delete this instance's earlier loads even if they aren't superseded.
        """
        loads = [] if consumed else self._loads()
        retained_dirs = {
            directory.split("/")[0] for directory in self._visible(loads[:-1])
        }
        for load in [
            load for load in self._written_here[:-1] if load.folder not in retained_dirs
        ]:
            self._folder.remove(load.folder)
            self._written_here.remove(load)
            self._loads_by_id().pop(load.load_id, None)

    def _next_number(self) -> int:
        return next((load.number for load in reversed(self._listed.values())), 0) + 1

    def _loads_by_id(self) -> dict[str, _Load]:
        """Return committed loads, oldest first. The listing is cached until another writer commits."""
        with self._lock:
            if self._listed is None or self._folder.has(
                f"{_CLAIMS_DIR}/{self._next_number()}"
            ):
                matches = filter(
                    None, map(_LOAD_DIR_PATTERN.fullmatch, self._folder.names())
                )
                loads = sorted(
                    _Load(int(match[1]), match[2], match[3]) for match in matches
                )
                self._listed = {load.load_id: load for load in loads}
            return self._listed

    def _loads(self) -> list[_Load]:
        return list(self._loads_by_id().values())

    def _visible(self, loads: Sequence[_Load]) -> list[str]:
        """Return the directories of ``loads`` that no later load in the sequence supersedes."""
        visible_dirs: list[str] = []
        replaced_days: set[str] = set()
        for load in reversed(loads):
            if replaced_days or load.mode == _REPLACE_DAYS:
                days = {
                    name
                    for name in self._folder.names(load.folder)
                    if name.startswith(DAY_COLUMN)
                }
                visible_dirs += [
                    f"{load.folder}/{day}" for day in sorted(days - replaced_days)
                ]
                if load.mode == _REPLACE_DAYS:
                    replaced_days |= days
            else:
                visible_dirs.append(load.folder)
            if load.mode == _REPLACE:
                break
        return visible_dirs

    def _scan(self, directories: Sequence[str]) -> DataFrame:
        schema = struct_of(self.schema, day=DateType()) if self._day_of else self.schema
        if not directories:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_columns).filter(F.lit(False))
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{name}" for name in directories))
        # Spark writes empty strings to the null partition, so convert them back.
        decoded_columns = {
            name: F.url_decode(F.nvl(name, F.lit(""))) for name in self._divided_by
        }
        return df.withColumns(decoded_columns).select(*schema.names)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        load_id: str,
        presorted: bool,
        days: Sequence[date | None] = (),
        skip_empty: bool = False,
    ) -> None:
        if not re.fullmatch(_LOAD_ID_PATTERN, load_id):
            raise ValueError(
                f"a load id may hold only letters, digits, _ and -, got {load_id!r}"
            )
        if self.has_load(load_id):
            return
        if skip_empty:
            write_metrics = Observation()
            df = df.observe(write_metrics, F.count("*").alias("rows"))
        staging_dir = self._write_hidden(df, presorted)
        if skip_empty and not write_metrics.get["rows"]:
            self._folder.remove(staging_dir.rpartition("/")[2])
            return
        for day in days:
            HadoopDirectory(self.spark, staging_dir).create(
                f"{DAY_COLUMN}={day or _HIVE_DEFAULT_PARTITION}"
            )
        self._written_here.append(self._commit(staging_dir, mode, load_id))

    def _write_hidden(
        self, df: DataFrame, presorted: bool, parts: Sequence[str] = ()
    ) -> str:
        schema_columns = (
            F.col(field.name).cast(field.dataType) for field in self.schema
        )
        output_df = df.select(*schema_columns, *parts)
        # Partition directory names must be ASCII to be portable across file systems and locales.
        output_df = output_df.withColumns(
            {name: F.url_encode(name) for name in self._divided_by}
        )
        if self._day_of:
            output_df = output_df.withColumn(DAY_COLUMN, utc_date(self._day_of))
        if self._partitions and not presorted:
            # Write one file per small partition while still splitting large ones across tasks.
            output_df = output_df.hint("rebalance", *self._partitions)
        staging_dir = f"{self.path}/_staged-{uuid.uuid4().hex}"
        output_df.write.partitionBy(*parts, *self._partitions).parquet(staging_dir)
        return staging_dir

    def _commit(self, staging_dir: str, mode: str, load_id: str) -> _Load:
        with self._lock:
            loads = self._loads_by_id()
            load = _Load(self._next_number(), mode, load_id)
            self._folder.create(f"{_CLAIMS_DIR}/{load.number}")
            self._folder.move_in(staging_dir, load.folder)
            loads[load_id] = load
            return load


class StateTable(Table):
    """A merge-on-read table for frequently updated state with a few rows per key.

    ``fold`` reduces all appended rows to the current state. An update appends only the changed
    rows. The table is compacted every ``loads_per_fold`` updates, so a read never scans more loads
    than that.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        fold: Callable[[DataFrame], DataFrame],
        loads_per_fold: int = 24,
    ) -> None:
        super().__init__(spark, path, schema)
        self._fold = fold
        self._loads_per_fold = loads_per_fold

    def read(self, before: str | None = None, with_day: bool = False) -> DataFrame:
        return self._fold(super().read(before, with_day)).select(*self.schema.names)

    def update(self, updates_df: DataFrame, load_id: str) -> None:
        if len(self._visible(self._loads())) < self._loads_per_fold:
            self.append(updates_df, load_id)
        else:
            combined_df = (
                super().read().unionByName(updates_df.select(*self.schema.names))
            )
            self.replace(self._fold(combined_df), load_id)
        self.tidy()
