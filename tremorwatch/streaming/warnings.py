"""Apply the warning rule to a stream of peaks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorwatch.operators import detection
from tremorwatch.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from tremorwatch.session import cached, run_concurrently
from tremorwatch.settings import DEFAULT_RULE, WarningRule
from tremorwatch.sources.tables import StateTable, Table
from tremorwatch.streaming.runs import StreamingJob, for_each_batch

_RECENT_PEAKS_SCHEMA = struct_of(id=LONG, device_id=STRING, peak_acceleration=DOUBLE)
_WARNINGS_SCHEMA = struct_of(
    peak_id=LONG, device_id=STRING, warning_time=TIMESTAMP, warning_acceleration=DOUBLE
)


class RecentPeaksState:
    """Persists each device's latest peaks by ``id`` across micro-batches."""

    def __init__(self, spark: SparkSession, base_dir: str, rule: WarningRule) -> None:
        self._table = StateTable(
            spark, f"{base_dir}/recent_peaks", _RECENT_PEAKS_SCHEMA, self._newest
        )
        self._rule = rule

    def last_id(self, before: str) -> int:
        """Return the maximum peak ID stored before the given load, or 0 if there is none."""
        return (
            self._table.read(before).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        )

    def judge(
        self, peaks_df: DataFrame, load_id: str, order: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``warning_time`` and ``warning_acceleration`` to a batch of timestamped peaks.

        ``warning_acceleration`` is null unless the rolling minimum reaches the threshold. New peaks
        sort after earlier batches, by ``id`` or by the ``order`` columns if they have no ID yet.
        """
        new_peaks_df = peaks_df.withColumn("is_new", F.lit(True))
        combined_df = new_peaks_df.unionByName(
            self._table.read(before=load_id), allowMissingColumns=True
        )
        rolling_df = detection.add_rolling_min(
            combined_df, ["is_new", "id", *order], self._rule.frame_rows
        )
        rolling_min = F.col("rolling_min")
        return rolling_df.filter("is_new").select(
            *peaks_df.columns,
            F.col("acceleration_time").alias("warning_time"),
            F.when(rolling_min >= self._rule.threshold, rolling_min).alias(
                "warning_acceleration"
            ),
        )

    def remember(self, peaks_df: DataFrame, load_id: str) -> None:
        """Save the batch's latest peaks for the next batch. Idempotent for a given ``load_id``."""
        self._table.update(self._newest(peaks_df), load_id)

    def _newest(self, peaks_df: DataFrame) -> DataFrame:
        # Spark applies the top-N limit within each task, so a hot key shuffles only a few rows.
        row_number = F.row_number().over(
            Window.partitionBy("device_id").orderBy(F.desc("id"))
        )
        return (
            peaks_df.withColumn("age", row_number)
            .filter(F.col("age") <= self._rule.frame_rows)
            .drop("age")
        )


class WarningStream(StreamingJob):
    """Evaluates a stream of stored peaks in ID order and appends any warnings to ``warnings``."""

    def __init__(
        self, spark: SparkSession, base_dir: str, rule: WarningRule = DEFAULT_RULE
    ) -> None:
        super().__init__(spark, base_dir)
        self.warnings = Table(spark, f"{base_dir}/warnings", _WARNINGS_SCHEMA)
        self._recent = RecentPeaksState(spark, base_dir, rule)

    def queries(self, feed: DataFrame) -> Iterator[StreamingQuery]:
        yield for_each_batch(
            detection.clean_stored_peaks(feed), self.checkpoint("warn"), self._warn
        )

    def _warn(self, batch_df: DataFrame, load_id: str) -> None:
        def write_warnings() -> None:
            warnings_df = self._recent.judge(batch_df, load_id).dropna(
                subset="warning_acceleration"
            )
            self.warnings.append(
                warnings_df.withColumnRenamed("id", "peak_id"), load_id
            )

        with cached(batch_df):
            run_concurrently(
                self.spark,
                write_warnings,
                lambda: self._recent.remember(batch_df, load_id),
            )
