"""Helpers for running NumPy code over texts inside Spark tasks, in chunks of about one megabyte."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, struct

from stridewind.llm.arrays import sizes_to_offsets

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

CHUNK_BYTES = 2**20
_ALLOCATOR_WARMUP_BYTES = 31 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BUFFERED_KEYS = 4_000_000

# Called once per task to initialise state; returns the function to apply to each chunk of texts.
type Setup[Result] = Callable[[], Callable[[pa.Array], Result]]
# Called once per task with all batches of the partition.
type Work[Batch] = Callable[[Iterable[Batch]], Iterable[Batch]]


def configure_arrow_batch_size() -> None:
    """Limit Arrow batches to a few chunks, unless the session already sets a limit.

    Several copies of a batch are held off-heap, so the default size costs each task hundreds of megabytes.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return slices that split a batch on row boundaries into chunks of about ``CHUNK_BYTES``, to limit memory use."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // CHUNK_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def _warm_up_allocator() -> None:
    """Make the allocator reuse memory between chunks, rather than letting the OS reclaim and zero it.

    glibc malloc retains up to twice the largest allocation freed so far. This array is never written to.
    """
    np.empty(_ALLOCATOR_WARMUP_BYTES, np.uint8)


def _release_memory() -> None:
    """Release the unused memory retained by the Arrow and NumPy allocators to the OS.

    Python workers are reused across tasks, so each would otherwise hold the sum of both allocators' peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows_per_chunk = max(len(batch) * CHUNK_BYTES // (batch.nbytes + 1), 1)
    return (
        batch[start : start + rows_per_chunk]
        for start in range(0, len(batch), rows_per_chunk)
    )


def map_partitions(
    df: DataFrame, function: Work[pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``function`` to each partition's record batches, producing any number of rows.

    The output is split into small batches because Spark buffers them off-heap.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _warm_up_allocator()
        yield from chain.from_iterable(map(_split_batch, function(batches)))
        _release_memory()

    configure_arrow_batch_size()
    return df.mapInArrow(apply, schema)


def _apply_arrow_udf(
    function: Work[pa.Array], result_type: str, column: Column | str
) -> Column:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _warm_up_allocator()
        yield from function(batches)
        _release_memory()

    configure_arrow_batch_size()
    return arrow_udf(apply, result_type)(column)


def map_texts(
    setup: Setup[pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply the function returned by ``setup`` as an Arrow UDF, producing one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = setup()
        for texts in batches:
            yield pa.concat_arrays(
                [function(texts[chunk]) for chunk in chunk_slices(texts)]
            )

    return _apply_arrow_udf(apply, result_type, text)


def map_rows(
    function: Callable[[pa.StructArray], pa.Array], result_type: str, *columns: str
) -> Column:
    """Like :func:`map_texts`, but pass ``function`` a struct of ``text`` and the additional ``columns``."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield pa.concat_arrays(
                [function(rows[chunk]) for chunk in chunk_slices(rows.field("text"))]
            )

    return _apply_arrow_udf(apply, result_type, struct("text", *columns))


def map_chunks(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``function`` to each chunk of rows, sized by the ``text`` column, producing any number of rows."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            function(batch[chunk])
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        )

    return map_partitions(df, apply, schema)


def _sort_and_count(keys: np.ndarray) -> pa.RecordBatch:
    """Count the occurrences of each key. Sorts ``keys`` in place."""
    keys.sort()
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return pa.record_batch(
        {
            "key": keys[is_first],
            "n": np.diff(np.flatnonzero(is_first), append=len(keys)),
        }
    )


def count_keys(docs: DataFrame, setup: Setup[np.ndarray]) -> DataFrame:
    """Count the occurrences (``n``) of each 64-bit ``key`` extracted from the texts.

    Each task pre-aggregates its counts before the shuffle.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extract_keys = setup()
        buffer = np.empty(_MAX_BUFFERED_KEYS, np.int64)
        n_buffered = 0
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        ):
            keys = extract_keys(texts).view(np.int64)
            for part in np.array_split(keys, len(keys) // _MAX_BUFFERED_KEYS + 1):
                if n_buffered + len(part) > _MAX_BUFFERED_KEYS:
                    yield _sort_and_count(buffer[:n_buffered])
                    n_buffered = 0
                buffer[n_buffered : n_buffered + len(part)] = part
                n_buffered += len(part)
        yield _sort_and_count(buffer[:n_buffered])

    return (
        map_partitions(docs.select("text"), apply, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
