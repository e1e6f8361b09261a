"""Windowed aggregation that closes windows on broker ingest time and exposes late rows.

Spark's built-in watermark silently drops late rows, and a single lagging shard is enough to
produce them. This module stores open windows in a table so that every row is accounted for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorwatch.functions.times import MICROS
from tremorwatch.operators.sessions import Measures, build_aggregates
from tremorwatch.schemas import LONG, struct_of
from tremorwatch.sources.tables import Table


class WindowAggregator:
    """Aggregates ``measures`` per window, grouping by the remaining columns of ``schema``.

    A window stays open for ``skew_seconds`` past its close time to allow for lagging shards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        measures: Measures,
        skew_seconds: int,
    ) -> None:
        # One extra row stores only the watermark, in the ``clock`` column.
        self._open = Table(spark, path, struct_of(schema, closes=LONG, clock=LONG))
        self._keys = [
            *(name for name in schema.names if name not in measures),
            "closes",
        ]
        self._measures = measures
        self._skew = skew_seconds * MICROS

    def advance(
        self, batch_df: DataFrame, closes_at: Column, load_id: str
    ) -> tuple[DataFrame, Column]:
        """Merge a batch into the state and return the newly closed windows and a late-row predicate.

        Rows with a null ``closes_at`` only advance the watermark. Idempotent for a given ``load_id``.
        """
        state_df = self._open.read(before=load_id)
        close_micros = F.col("closes")
        stored_watermark = F.max("clock")
        batch_watermark = F.unix_micros(F.max("ingest_time")) - self._skew
        timestamps_df = state_df.select("clock").unionByName(
            batch_df.select("ingest_time"), True
        )
        previous_watermark, watermark = (
            F.lit(t).cast("long")
            for t in timestamps_df.agg(stored_watermark, batch_watermark).first()
        )
        watermark = F.greatest(previous_watermark, watermark)
        is_behind_watermark = (
            F.unix_micros(closes_at) <= previous_watermark
        ).eqNullSafe(True)

        on_time_df = batch_df.filter(~is_behind_watermark).withColumn(
            "closes", F.unix_micros(closes_at)
        )
        windows_df = (
            on_time_df.select(*self._keys, *self._measures)
            .unionByName(state_df.drop("clock"))
            .groupBy(*self._keys)
            .agg(*build_aggregates(self._measures))
        )
        watermark_df = batch_df.sparkSession.range(1, numPartitions=1).select(
            watermark.alias("clock")
        )
        self._open.replace(
            windows_df.filter(close_micros > watermark).unionByName(watermark_df, True),
            load_id,
        )
        self._open.tidy()
        return windows_df.filter(close_micros <= watermark), is_behind_watermark
