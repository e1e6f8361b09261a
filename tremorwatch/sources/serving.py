"""The ``peak_accel`` and ``warnings`` serving tables, with auto-incrementing row ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorwatch.operators.messages import ResultKind
from tremorwatch.operators.ordered import add_row_numbers
from tremorwatch.schemas import LONG, struct_of
from tremorwatch.sources.tables import Table


class ServingTable(Table):
    """The peaks or warnings table under ``base_dir``, partitioned by UTC day.

    ``traced`` adds the ``sequence_no`` of each row's source message. The same table can be written
    with and without it; rows written without the column read back with a null.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, kind: ResultKind, traced: bool = False
    ) -> None:
        schema = struct_of(kind.table, sequence_no=LONG) if traced else kind.table
        super().__init__(
            spark, f"{base_dir}/{kind.table_name}", schema, day_of=kind.time
        )
        self.kind = kind
        self._numbered_load: str | None = None

    def last_id(self) -> int:
        """Return the maximum id, or 0 if empty. After :meth:`add`, only that load is scanned."""
        if self.load_ids()[-1:] == [self._numbered_load]:
            max_id = self.read_load(self._numbered_load).agg(F.max("id")).first()[0]
            if max_id is not None:
                return max_id
        return self.read().agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def with_ids(
        self,
        df: DataFrame,
        first_id: int,
        order: Sequence[str] = (),
        row_count: int | None = None,
    ) -> DataFrame:
        """Drop rows with a null ``device_id`` and assign sequential ids to the rest.

        Ids follow ``order``, which defaults to time and then device. ``df`` is evaluated more than
        once, so it should be cached or materialized.
        """
        valid_df = df.filter(F.col("device_id").isNotNull())
        return add_row_numbers(
            valid_df,
            [],
            order or [self.kind.time, "device_id"],
            "id",
            first_id,
            row_count,
        )

    def add(
        self,
        df: DataFrame,
        load_id: str,
        order: Sequence[str] = (),
        row_count: int | None = None,
    ) -> None:
        """Append rows idempotently, continuing the id sequence. ``row_count`` saves a pass."""
        if not self.has_load(load_id):
            numbered_df = self.with_ids(df, self.last_id() + 1, order, row_count)
            self.append(numbered_df, load_id, presorted=True)
            self._numbered_load = load_id

    def add_staged(self, staging_dir: str, load_id: str) -> None:
        """Append a staging directory whose rows already continue the id sequence."""
        self.adopt(staging_dir, load_id)
        self._numbered_load = load_id

    def refill(self, df: DataFrame, load_id: str) -> None:
        """Overwrite the table, restarting ids at 1."""
        self.replace(self.with_ids(df, 1), load_id, presorted=True)
