"""Tail observation logs while recorders are still appending to them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rallylab.schemas import FRAME_KEY, FRAME_SCHEMA
from rallylab.sources import scenes
from rallylab.sources.tables import AppendTable, KeyedTable
from rallylab.streaming.job import StreamingJob
from rallylab.workspace import cached

_SPLIT_KEY = ["file_name", "split_start"]


class _TailedSceneStore(scenes.SceneStore):
    schema = f"{FRAME_SCHEMA}, line_id bigint, origin struct<batch: bigint, file_name: string>"


class GrowingLogIngestor(StreamingJob):
    """Ingests each line of the :func:`~rallylab.sources.growing_files.tail_files` stream exactly once.

    ``store`` holds the current frames and the invalid lines. Duplicate observations resolve to the line first seen in
    the later batch, with ties broken by the later file name and position. File modification times are ignored, so
    appending to an old file does not give its earlier lines precedence again.
    """

    _LINES = "file_name string, line_no bigint, byte_offset bigint, observation struct<match_id: bigint, seq: bigint>"
    _PROGRESS = "file_name string, lines bigint"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.store = _TailedSceneStore(spark, path)
        self._lines = AppendTable(spark, f"{path}/lines", self._LINES)
        self._progress = KeyedTable(
            spark, f"{path}/files", self._PROGRESS, ["file_name"]
        )

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return self._checkpointed(lines_df).foreachBatch(self._update)

    def _splits(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Compute each split's line offset, ``lines_before``. Only the per-split counts are sorted, never the text.

        A file that was missing from one listing is reread from the beginning, so its line count restarts at zero.
        """
        counts_df = lines_df.groupBy(*_SPLIT_KEY).agg(
            F.count("*").alias("size"), F.min("byte_offset").alias("low")
        )
        file_window = Window.partitionBy("file_name").orderBy("split_start")
        resume_offset = F.when(
            F.min("low").over(file_window) > 0, F.col("lines")
        ).otherwise(0)
        return (
            counts_df.join(self._progress.read(before=batch_id), "file_name", "left")
            .fillna({"lines": 0})
            .withColumn(
                "lines_before",
                resume_offset + F.sum("size").over(file_window) - F.col("size"),
            )
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        origin = F.struct(F.lit(batch_id).cast("long").alias("batch"), "file_name")
        with cached(batch_df) as lines_df, cached(
            self._splits(lines_df, batch_id)
        ) as splits_df:
            high_water_mark = F.max(
                F.greatest("lines", F.col("lines_before") + F.col("size"))
            ).alias("lines")
            self._progress.upsert(
                splits_df.groupBy("file_name").agg(high_water_mark), batch_id
            )
            new_lines_df = (
                lines_df.join(splits_df, _SPLIT_KEY)
                .withColumns(
                    {
                        "line_id": F.col("lines_before") + F.col("place") + 1,
                        "origin": origin,
                    }
                )
                .where(F.col("line_id") > F.col("lines"))
            )
            with cached(scenes.parse_lines(new_lines_df, "byte_offset")) as parsed_df:
                self.store.take(parsed_df, batch_id)
                observation = F.when(F.isnull("reason"), F.struct(*FRAME_KEY)).alias(
                    "observation"
                )
                line_index_df = parsed_df.select(
                    "file_name",
                    F.col("line_id").alias("line_no"),
                    "byte_offset",
                    observation,
                )
                self._lines.append(line_index_df, batch_id)

    def read(self) -> DataFrame:
        """Return all ingested lines, marked ``invalid``, ``superseded`` (by a later line in its file) or ``current``."""
        lines_df = self._lines.read()
        is_valid = F.isnotnull("observation")
        latest_df = (
            lines_df.where(is_valid)
            .groupBy("file_name", "observation")
            .agg(F.max("line_no").alias("line_no"))
        )
        line_state = (
            F.when(~is_valid, "invalid")
            .when(F.col("is_last"), "current")
            .otherwise("superseded")
        )
        return lines_df.join(
            latest_df.select("file_name", "line_no", F.lit(True).alias("is_last")),
            ["file_name", "line_no"],
            "left",
        ).select(
            "file_name",
            "line_no",
            "byte_offset",
            "observation.*",
            line_state.alias("line_state"),
        )
