"""Deduplicate messages by ``msg_id``, regardless of delivery order or the number of redeliveries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, shiftright

from stridewind import storage
from stridewind.operators.joins import prepare_lookup
from stridewind.sinks.base import BatchSink
from stridewind.sinks.tables import AppendTable


class SeenIds:
    """A bitmap of a job's processed message IDs, stored at ``path``. Each batch reads only its own ID range."""

    def __init__(self, spark: SparkSession, path: str):
        self._words = AppendTable(
            spark, path, "id_word bigint, id_bits bigint", cluster_by=["id_word"]
        )

    def first_deliveries(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's IDs and return one row per previously unseen ID. Rows sharing an ID must be identical."""
        word_index = shiftright("msg_id", 6)
        bit_mask = expr("shiftleft(1L, int(msg_id & 63))")
        bitmap_df = df.groupBy(word_index.alias("id_word")).agg(
            bit_or(bit_mask).alias("id_bits")
        )
        bitmap_df, metrics = storage.observe_metrics(
            bitmap_df, first=F.min("id_word"), last=F.max("id_word")
        )
        self._words.write(bitmap_df, batch_id)
        if self._words.starts_with(batch_id):
            return df.distinct()
        previous_df = self._words.read_before(batch_id).filter(
            col("id_word").between(metrics.get["first"], metrics.get["last"])
        )
        seen_df = prepare_lookup(
            previous_df.groupBy("id_word").agg(bit_or("id_bits").alias("id_bits"))
        )
        return df.distinct().join(
            seen_df,
            (word_index == col("id_word")) & (bit_mask.bitwiseAND(col("id_bits")) != 0),
            "anti",
        )


@dataclass(frozen=True)
class DeduplicatingSink(BatchSink):
    """Deduplicates rows within and across batches before writing them to ``target``."""

    seen: SeenIds
    target: BatchSink

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.target.write(self.seen.first_deliveries(df, batch_id), batch_id)
