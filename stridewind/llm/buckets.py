"""Bucketed n-gram counting and lookup. A corpus has nearly one n-gram per word.

Stored as Spark rows, n-grams take many times the disk space of the source text. Each task therefore packs a bucket's
n-grams into one compressed row (a block), and Spark shuffles the blocks by bucket. Within a task, rows are stored as a
list of 64-bit columns, with the bucket ID first. The bucket count scales with the corpus, so bucket size does not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from stridewind.llm.arrays import (
    GOLDEN_GAMMA,
    Columns,
    delta_decode,
    gaps,
    group_codes,
    concat_chunks,
    narrowed,
    encode_sort_keys,
    run_starts,
    summed,
    summed_by_hash,
)
from stridewind.llm.batches import chunk_slices, map_partitions
from stridewind.operators.joins import union_by_name
from stridewind.storage import (
    materialize_step,
    new_run_path,
    save,
    scratch_space,
    short_lived_shuffles,
)

BLOCK = "bucket int, size int, ordered int, widths binary, data binary"
BUCKET_ROWS = 2_000_000
# Up to this many bytes of text, multiple passes are not worth the overhead.
PASS_BYTES = 2**25
# Number of shares (disjoint subsets of buckets) a large table is split into. Shares are shuffled sequentially.
SHARES = 4

_BLOCK_TYPE = pa.struct(
    {
        "bucket": pa.int32(),
        "size": pa.int32(),
        "ordered": pa.int32(),
        "widths": pa.binary(),
        "data": pa.binary(),
    }
)
_FEWEST_BUCKETS = 256
_LONG_RUN = 32
# Sentinel width: the column is stored uncompressed, after the compressed columns.
_PLAIN = 9
_TOKEN_BYTES = 7
_WAITING_ROWS = 500_000


def bucket_count(rows: int) -> int:
    """Return the number of buckets needed for the given row count."""
    return max(rows // BUCKET_ROWS + 1, _FEWEST_BUCKETS)


def assign_buckets(keys: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Hash keys uniformly to bucket IDs in ``[0, num_buckets)``."""
    hashes = np.multiply(
        keys.astype(np.int64, copy=False).view(np.uint64), GOLDEN_GAMMA
    )
    hashes >>= np.uint64(32)
    bucket_ids = hashes.view(np.int64)
    bucket_ids *= num_buckets
    bucket_ids >>= 32
    return bucket_ids


@dataclass(frozen=True)
class BucketLayout:
    """Bucketing scheme for the n-grams of a corpus of ``tokens`` tokens, keyed on the last two context symbols.

    The last symbol maps to a bucket range sized by its frequency, and the previous symbol selects a bucket within it.
    ``widths`` holds the range sizes for the lowest symbol IDs; its last entry is the default for all other symbols.
    """

    tokens: int
    buckets: int
    widths: np.ndarray
    most_shares: int = SHARES

    @classmethod
    def of(
        cls,
        tokens: int,
        symbols: np.ndarray,
        counts: np.ndarray,
        max_shares: int = SHARES,
    ) -> BucketLayout:
        """Build a layout from the ``counts`` of the most frequent ``symbols``, whose IDs are small integers."""
        num_buckets = bucket_count(tokens)
        extra_buckets = 2 * counts * num_buckets // (tokens + 1)
        widths = np.ones(symbols[extra_buckets > 0].max(initial=0) + 2, np.int64)
        widths[symbols[extra_buckets > 0]] += extra_buckets[extra_buckets > 0]
        return cls(tokens, num_buckets, np.minimum(widths, num_buckets), max_shares)

    @property
    def shares(self) -> int:
        """The number of shares: ``most_shares``, or 1 if the corpus is too small to benefit from splitting."""
        return self.most_shares if self.tokens * _TOKEN_BYTES > PASS_BYTES else 1

    def width(self, symbols: np.ndarray) -> np.ndarray:
        """Return the number of buckets allocated to each symbol."""
        return self.widths.take(
            np.minimum(symbols.view(np.uint64), len(self.widths) - 1).view(np.int64)
        )

    def bucket(
        self, last_symbols: np.ndarray, prev_symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each context's bucket ID, or the first ID in its range if ``prev_symbols`` is omitted."""
        bucket_ids = assign_buckets(last_symbols, self.buckets)
        if prev_symbols is not None:
            bucket_ids += assign_buckets(prev_symbols, self.width(last_symbols))
            bucket_ids[np.flatnonzero(bucket_ids >= self.buckets)] -= self.buckets
        return bucket_ids


def _split_byte_planes(column: np.ndarray) -> list[np.ndarray]:
    """Split a column into byte planes, least significant first, omitting high-order planes that are all zero."""
    width = (
        int(column.view(f"u{column.itemsize}").max(initial=0)).bit_length() + 7
    ) // 8
    if column.itemsize < 8:
        return [(column >> 8 * i).astype(np.uint8) for i in range(width)]
    if width <= 4:
        return _split_byte_planes(column.astype(np.uint32))
    low = column.astype(np.uint32)
    high = column.view(np.uint32)[1::2].copy()
    return [
        *((low >> 8 * i).astype(np.uint8) for i in range(4)),
        *_split_byte_planes(high),
    ]


def _pack_column(
    column: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Encode a column as a byte width and buffers per block. Values are split into byte planes to compress better.

    Columns with long runs are run-length encoded as (value, length) pairs instead; the width is the negated run count.
    """
    is_run_start = np.ones(len(column) + 1, bool)
    np.not_equal(column[1:], column[:-1], out=is_run_start[1:-1])
    is_run_start[offsets] = True
    if np.count_nonzero(is_run_start) * _LONG_RUN > len(column):
        planes = _split_byte_planes(column)
        return (
            (len(planes), [plane[start:end] for plane in planes])
            for start, end in pairwise(offsets.tolist())
        )
    run_offsets = np.flatnonzero(is_run_start)
    runs = np.column_stack([column[run_offsets[:-1]], np.diff(run_offsets)])
    return (
        (start - end, [runs[start:end]])
        for start, end in pairwise(np.searchsorted(run_offsets, offsets).tolist())
    )


def _unpack_column(data: np.ndarray, width: int, size: int) -> np.ndarray:
    """Decode one block of :func:`_pack_column` output. A constant column may decode to one broadcastable value."""
    if width == _PLAIN:
        return data.view(np.int64)
    if width < 0:
        return (
            data[:8].view(np.int64)
            if width == -1
            else np.repeat(*data.view(np.int64).reshape(-1, 2).T)
        )
    if width <= 1:
        return data if width else np.zeros(1, np.uint8)
    low_width = 1 << (width - 1).bit_length() - 1
    column = _unpack_column(data[low_width * size :], width - low_width, size).astype(
        f"u{2 * low_width}"
    )
    column *= 256**low_width
    column |= _unpack_column(data[: low_width * size], low_width, size)
    return column


def _encode_blocks(
    bucket_ids: np.ndarray,
    columns: Iterable[np.ndarray],
    ordered: int = 0,
    plain_columns: Sequence[np.ndarray] = (),
) -> list[dict]:
    """Encode one block per run of ``bucket_ids``. Columns are consumed one at a time; ``plain_columns`` go last."""
    starts = run_starts([bucket_ids])
    codec = pa.Codec("zstd")
    columns = iter(columns)
    offsets = np.append(starts, len(bucket_ids))
    packed = list(
        map(
            lambda column: _pack_column(column, offsets),
            chain(gaps(islice(columns, ordered), starts), columns),
        )
    )

    def build_block(
        start: int, end: int, parts: list[tuple[int, list[np.ndarray]]]
    ) -> dict:
        compressed = codec.compress(
            b"".join(chain.from_iterable(data for _, data in parts)), asbytes=True
        )
        return {
            "bucket": bucket_ids[start],
            "size": end - start,
            "ordered": ordered,
            "widths": np.array(
                [width for width, _ in parts] + [_PLAIN] * len(plain_columns), np.int32
            ).tobytes(),
            "data": b"".join(
                [compressed, *(column[start:end] for column in plain_columns)]
            ),
        }

    return [
        build_block(start, end, parts)
        for (start, end), *parts in zip(pairwise(offsets.tolist()), *packed)
    ]


def _packed_columns(block: dict) -> list[tuple[np.ndarray, int]]:
    """Decompress a block and return each column's encoded bytes and width."""
    size = block["size"]
    widths = np.frombuffer(block["widths"], np.int32).tolist()
    lengths = (
        -16 * width if width < 0 else size * width
        for width in widths
        if width != _PLAIN
    )
    offsets = list(accumulate(lengths, initial=0))
    payload = np.frombuffer(block["data"], np.uint8)
    plain_offset = len(payload) - 8 * size * widths.count(_PLAIN)
    data = np.frombuffer(
        pa.decompress(payload[:plain_offset], offsets[-1], "zstd"), np.uint8
    )
    column_buffers = (data[start:end] for start, end in pairwise(offsets))
    return list(
        zip([*column_buffers, *payload[plain_offset:].reshape(-1, 8 * size)], widths)
    )


def _decode_blocks(blocks: Sequence[dict]) -> Columns:
    """Decode blocks directly into a single preallocated chunk."""
    sizes, bucket_ids = (
        [block[name] for block in blocks] for name in ("size", "bucket")
    )
    columns = [
        np.empty(sum(sizes), np.int64)
        for _ in np.frombuffer(blocks[0]["widths"], np.int32)
    ]
    for block, (start, end) in zip(blocks, pairwise(accumulate(sizes, initial=0))):
        for column, (data, width) in zip(columns, _packed_columns(block), strict=True):
            column[start:end] = _unpack_column(data, width, end - start)
        delta_decode([column[start:end] for column in columns[: block["ordered"]]])
    return [
        (
            np.repeat(bucket_ids, sizes)
            if len(set(bucket_ids)) > 1
            else np.broadcast_to(bucket_ids[0], sum(sizes))
        ),
        *columns,
    ]


def _iter_decoded_chunks(
    blocks: Iterable[dict], rows: int = _WAITING_ROWS
) -> Iterator[Columns]:
    """Decode whole blocks into chunks of about ``rows`` rows, exceeding that by at most one block."""
    pending, num_rows = [], 0
    for block in blocks:
        pending.append(block)
        num_rows += block["size"]
        if num_rows >= rows:
            yield _decode_blocks(pending)
            pending, num_rows = [], 0
    if pending:
        yield _decode_blocks(pending)


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (block for batch in batches for block in batch.to_pylist())


def _drain_chunks(pending: list[Columns]) -> Columns:
    """Concatenate and clear the pending chunks. Inputs are released column by column to limit peak memory."""
    if len(pending) == 1:
        return pending.pop()
    column_parts = list(zip(*pending))
    pending.clear()
    return [np.concatenate(column_parts.pop(0)) for _ in range(len(column_parts))]


def rebatch(chunks: Iterable[Columns]) -> Iterator[Columns]:
    """Rebatch rows into chunks large enough to vectorise but small enough for a task, without retaining them."""
    pending, num_rows = [], 0
    for chunk in chunks:
        pending.append(chunk)
        num_rows += len(chunk[0])
        del chunk
        if num_rows >= _WAITING_ROWS:
            num_rows = 0
            yield _drain_chunks(pending)
    if num_rows:
        yield _drain_chunks(pending)


def totals(
    chunks: Iterable[Columns], aggregate: Callable[[Columns], Columns] = summed
) -> Columns:
    """Aggregate chunks incrementally, using memory proportional to the number of distinct rows."""
    acc = []
    for chunk in rebatch(chunks):
        acc = [aggregate(concat_chunks([*acc, chunk]))]
    return acc[0]


@dataclass(frozen=True)
class OutputFormat:
    """The schema and Arrow batch encoder that a task uses to return rows to Spark."""

    schema: str
    batches: Callable[[Iterable[Columns]], Iterator[pa.RecordBatch]]

    def after(self, combine: Callable[[Columns], Columns]) -> OutputFormat:
        """Return a format that rebatches rows and applies ``combine`` to each chunk before encoding it."""
        return OutputFormat(
            self.schema, lambda chunks: self.batches(map(combine, rebatch(chunks)))
        )


def block_output(
    grouped: int = 0, ordered: int = 0, hashed: bool = False
) -> OutputFormat:
    """Return a format that encodes rows as blocks by bucket. Three hints tune size and speed without losing rows.

    ``grouped`` is the number of low-cardinality columns after the bucket ID to group rows by. ``ordered`` is the number
    of columns the rows are already sorted by. ``hashed`` marks the last column as a hash, which does not compress.
    """

    def encode_batch(rows: Columns) -> pa.RecordBatch:
        order, first_indices, group_sizes = group_codes(
            encode_sort_keys(rows[: grouped + 1])
        )
        plain_columns = (
            [rows.pop().take(order).astype(np.int64, copy=False)] if hashed else []
        )
        keys = (
            np.repeat(column[first_indices], group_sizes)
            for column in rows[: grouped + 1]
        )
        values = (column.take(order) for column in rows[grouped + 1 :])
        blocks = _encode_blocks(next(keys), chain(keys, values), ordered, plain_columns)
        return pa.RecordBatch.from_struct_array(pa.array(blocks, _BLOCK_TYPE))

    return OutputFormat(
        BLOCK,
        lambda chunks: map(
            encode_batch, rebatch(map(lambda rows: list(map(narrowed, rows)), chunks))
        ),
    )


def row_output(**column_types: str) -> OutputFormat:
    """Return a format that emits regular Spark rows with the given column names and types."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return OutputFormat(
        schema,
        lambda chunks: (pa.record_batch(chunk, list(column_types)) for chunk in chunks),
    )


def attach_blocks(rows: Columns, num_texts: int, num_shares: int = 1) -> pa.Array:
    """Build a column of length ``num_texts`` whose first entry holds ``rows`` as blocks, for :func:`detached`.

    Buckets are split into ``num_shares`` shares, with one block per share. Row order is preserved within each block.
    """
    share_ids = (rows[0] % num_shares).astype(np.uint8)
    order = np.argsort(share_ids, kind="stable") if num_shares > 1 else slice(None)
    blocks = _encode_blocks(
        share_ids[order], (narrowed(column)[order] for column in rows)
    )
    return pa.array([blocks, *[None] * (num_texts - 1)], pa.list_(_BLOCK_TYPE))


def detached(
    docs: DataFrame, column: str, share: Column, output: OutputFormat
) -> DataFrame:
    """Extract rows stored in ``column`` by :func:`attach_blocks`, filtered by the ``share`` predicate on ``bucket``."""
    return flat_map_blocks(
        docs.select(inline(column)).filter(share), lambda rows: rows[1:], output
    )


def materialize_blocks(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Like :func:`materialize_step`, for rows that are mostly blocks. Write to a new ``path`` if one is given.

    Parquet compression is off: blocks are already compressed, and codecs would retain off-heap buffers for large pages.
    """
    return save(
        rows, path or new_run_path(rows.sparkSession, "step"), compression="none"
    )


def _map_to_output(
    rows: DataFrame,
    to_chunks: Callable[[Iterable[pa.RecordBatch]], Iterable[Columns]],
    output: OutputFormat,
) -> DataFrame:
    return map_partitions(
        rows, lambda batches: output.batches(to_chunks(batches)), output.schema
    )


def flat_map_texts(
    docs: DataFrame, func: Callable[[pa.StructArray], Columns], output: OutputFormat
) -> DataFrame:
    """Flat-map ``func`` over chunks of documents, which must have a ``text`` column."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[chunk].to_struct_array())
            for batch in batches
            for chunk in chunk_slices(batch["text"])
        )

    return _map_to_output(docs, map_batches, output)


def flat_map_rows(
    rows: DataFrame, func: Callable[[Columns], Columns], output: OutputFormat
) -> DataFrame:
    """Flat-map ``func`` over batches of regular rows, whose columns must be non-null ``long`` or ``double``."""
    return _map_to_output(
        rows,
        lambda batches: (
            func([column.to_numpy() for column in batch.columns]) for batch in batches
        ),
        output,
    )


def flat_map_blocks(
    blocks: DataFrame,
    func: Callable[[Columns], Columns],
    output: OutputFormat,
    one_by_one: bool = False,
) -> DataFrame:
    """Flat-map ``func`` over the rows of several whole blocks at a time. Set ``one_by_one`` for large blocks."""
    chunk_rows = 1 if one_by_one else _WAITING_ROWS
    return _map_to_output(
        blocks,
        lambda batches: map(
            func, _iter_decoded_chunks(_iter_blocks(batches), chunk_rows)
        ),
        output,
    )


def last_column_histogram(blocks: DataFrame) -> DataFrame:
    """Count the ``rows`` per ``value`` of the last column, which must not be an ordered (delta-encoded) column."""

    def count_values(block: dict) -> Columns:
        column = np.broadcast_to(
            _unpack_column(*_packed_columns(block)[-1], block["size"]), block["size"]
        )
        return list(np.unique(column.astype(np.int64), return_counts=True))

    partial_counts = _map_to_output(
        blocks,
        lambda batches: map(count_values, _iter_blocks(batches)),
        row_output(value="long", rows="long"),
    )
    return partial_counts.groupBy("value").agg(F.sum("rows").alias("rows"))


def cogroup_buckets(
    sides: Sequence[DataFrame],
    func: Callable[..., Iterable[Columns]],
    rows: int,
    output: OutputFormat,
) -> DataFrame:
    """Cogroup blocks totalling about ``rows`` rows by bucket, and call ``func`` per bucket with each side's chunks.

    The last side is streamed, so it can be arbitrarily large. Buckets with no blocks on that side are skipped.
    """
    streamed_side = len(sides) - 1
    num_partitions = max(
        rows // BUCKET_ROWS + 1, sides[0].sparkSession.sparkContext.defaultParallelism
    )

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for _, blocks in groupby(_iter_blocks(batches), itemgetter("bucket")):
            buffered_sides = [[] for _ in range(streamed_side)]
            for side, side_blocks in groupby(blocks, itemgetter("side")):
                if side < streamed_side:
                    buffered_sides[side].append(_decode_blocks(list(side_blocks)))
                else:
                    yield from func(*buffered_sides, _iter_decoded_chunks(side_blocks))

    tagged = union_by_name(
        side.withColumn("side", lit(index)) for index, side in enumerate(sides)
    )
    return _map_to_output(
        tagged.repartition(num_partitions, "bucket").sortWithinPartitions(
            "bucket", "side"
        ),
        process_partition,
        output,
    )


def sum_logs_by_row(
    tables: Sequence[DataFrame],
    get_queries: Callable[[Column], DataFrame],
    lookup: Callable[..., Iterable[Columns]],
    layout: BucketLayout,
    num_shares: int = 1,
) -> DataFrame:
    """Run ``lookup`` through :func:`cogroup_buckets` and sum the resulting (``row``, ``logs``) pairs by ``row``.

    Buckets are processed in ``num_shares`` passes. ``get_queries`` returns the blocks matching a ``bucket`` predicate.
    """

    def pre_aggregate(chunks: Iterable[Columns]) -> Iterator[Columns]:
        # A task's buckets mostly produce the same row IDs, so keep accumulating while the partial sums stay small.
        acc = []
        for chunk in rebatch(chunks):
            acc = [summed_by_hash(concat_chunks([*acc, chunk]))]
            del chunk
            if 2 * len(acc[0][0]) > _WAITING_ROWS:
                yield acc.pop()
        yield from acc

    def rebucket_by_row(chunks: Iterable[Columns]) -> Iterator[pa.RecordBatch]:
        return block_output().batches(
            [assign_buckets(row_ids >> 4, layout.buckets), row_ids, logs.view(np.int64)]
            for row_ids, logs in pre_aggregate(chunks)
        )

    def merge_sums(chunks: Iterable[Columns]) -> list[Columns]:
        return [totals([row_ids, logs.view(np.float64)] for _, row_ids, logs in chunks)]

    def process_share(share: Column) -> DataFrame:
        sides = [*(table.filter(share) for table in tables), get_queries(share)]
        estimated_rows = layout.tokens // num_shares // 2
        partial_sums = cogroup_buckets(
            sides, lookup, estimated_rows, OutputFormat(BLOCK, rebucket_by_row)
        )
        return materialize_step(
            cogroup_buckets(
                [partial_sums],
                merge_sums,
                estimated_rows // 2,
                row_output(row="long", logs="double"),
            )
        )

    share_sums = union_by_name(
        process_share(col("bucket") % num_shares == share_id)
        for share_id in range(num_shares)
    )
    return share_sums.groupBy("row").agg(F.sum("logs").alias("logs"))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def apply_in_passes(
    docs: DataFrame,
    transform: Callable[[DataFrame, Column], DataFrame],
    max_passes: int,
) -> DataFrame:
    """Apply a row-wise ``transform`` in sequential passes, each over a hash-partitioned subset of the rows.

    Scratch and shuffle files are deleted after each pass, so only one pass's intermediate data is on disk at a time.
    ``transform`` also receives a row ID column whose values are unique across passes.
    """
    spark, results = docs.sparkSession, []
    num_splits = total_text_bytes(docs) // PASS_BYTES + 1
    num_passes = min(num_splits, max_passes)
    num_partitions = max(
        num_splits // num_passes, spark.sparkContext.defaultParallelism
    )
    assigned_pass = pmod(
        xxhash64(*(docs[name].cast("string") for name in docs.columns)), lit(num_passes)
    )
    for pass_index in range(num_passes):
        path = new_run_path(spark, "step")
        row_id = monotonically_increasing_id() + (pass_index << 56)
        with scratch_space(spark), short_lived_shuffles(spark):
            pass_docs = (
                docs.filter(assigned_pass == pass_index).coalesce(num_partitions)
                if num_passes > 1
                else docs
            )
            results.append(save(transform(pass_docs, row_id), path))
    return union_by_name(results)
