"""Test that Python workers release memory after each task, since they are reused across stages."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest

from stridewind.llm.batches import map_chunks, map_texts

USAGE_SCHEMA = "worker long, peak long"


@pytest.mark.parametrize("as_column", [True, False])
def test_worker_releases_memory_after_task(spark, as_column):
    def get_rss_bytes(pid: int) -> int:
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def allocate_and_measure(chunk: pa.Array | pa.RecordBatch) -> pa.RecordBatch:
        arrays = [pa.repeat(1, 2**17) for _ in range(300)]
        peak_rss = get_rss_bytes(os.getpid())
        arrays.clear()
        return pa.record_batch({"worker": [os.getpid()], "peak": [peak_rss]})

    texts_df = spark.range(0, 1, 1, 1).selectExpr("string(id) AS text")
    usage_col = map_texts(
        lambda: lambda chunk: allocate_and_measure(chunk).to_struct_array(),
        USAGE_SCHEMA,
    ).alias("usage")
    (usage,) = (
        texts_df.select(usage_col).select("usage.*")
        if as_column
        else map_chunks(texts_df, allocate_and_measure, USAGE_SCHEMA)
    ).collect()
    assert get_rss_bytes(usage.worker) < usage.peak - 200 * 2**20
