"""Continuous merge of forum dump files as they land.

Each micro-batch is normalized and filtered by community like the batch merge, then
reduced to the first copy of every (city, id) in file order with a partial
aggregation. Ids already kept by an earlier batch are removed with an anti-join
against the merged output of older batches, so the seen-id state is the output table
itself and survives restarts with it. Records with an empty id are never
deduplicated. Each batch overwrites only its own ``batch=N`` partition, so a batch
replayed after a failure neither loses nor repeats records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclens.operators.relational import keep_extreme
from civiclens.plans.posts import MERGED_COLUMNS, RECORD_KEY, community_filter, normalize_records
from civiclens.session import scratch_path
from civiclens.sources.tables import Tables
from civiclens.streaming.sources import read_written, table_stream


class PostMergeStream:
    """Merges a stream of dump records into ``state_dir/merged``."""

    def __init__(self, spark: SparkSession, state_dir: str, communities: DataFrame):
        self.spark = spark
        self.out = os.path.join(state_dir, "merged")
        self.communities = communities

    def _older(self, batch_id: int) -> DataFrame | None:
        out = read_written(self.spark, self.out, self.out)
        return None if out is None else out.where(F.col("batch") < batch_id)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        norm = community_filter(normalize_records(batch), self.communities).where("allowed")
        first = keep_extreme(norm.where(F.col("id") != ""), ["city", "id"], list(RECORD_KEY),
                             latest=False)
        older = self._older(batch_id)
        if older is not None:
            seen = older.where(F.col("id") != "").select("city", "id")
            first = first.join(seen, ["city", "id"], "left_anti")
        merged = first.select(*MERGED_COLUMNS).unionByName(
            norm.where(F.col("id") == "").select(*MERGED_COLUMNS))
        merged.write.mode("overwrite").parquet(os.path.join(self.out, f"batch={batch_id}"))

    def start(self, source: DataFrame, checkpoint_dir: str, available_now: bool = True):
        writer = (source.writeStream.foreachBatch(self.process)
                  .option("checkpointLocation", checkpoint_dir))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def merged_table(self) -> DataFrame:
        older = self._older(1 << 62)
        if older is None:
            return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in MERGED_COLUMNS)) \
                .withColumn("file_pos", F.col("file_pos").cast("bigint")).select(*MERGED_COLUMNS)
        return older.select(*MERGED_COLUMNS)


def run_dumps(spark: SparkSession, folder: str, state_dir: str, communities: DataFrame,
              max_files_per_trigger: int | None = None) -> PostMergeStream:
    """Merge every dump file now in ``folder`` and wait for it."""
    stream = PostMergeStream(spark, os.path.join(state_dir, "state"), communities)
    source = table_stream(spark, folder, "forum_records", "forum_records*.parquet", max_files_per_trigger)
    stream.start(source, os.path.join(state_dir, "checkpoint")).awaitTermination()
    return stream


def stream_merge_post_dumps(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the dump records of ``base_dir`` and return the merged table."""
    state = state_dir or scratch_path(spark, "dump-stream")
    return run_dumps(spark, base_dir, state, Tables(spark, base_dir).forum_communities).merged_table()
