"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, concatenated and split into equal-sized blocks. Slot ``i`` of
the mix is assigned to the source whose part of the unit interval contains the ``i``-th van der Corput point, and a
source's ``k``-th slot holds its ``k``-th block. The full mix therefore matches the target word counts exactly, and
any contiguous range is within a few blocks of the same proportions.

Only built-in functions are used. Running sums and ranks are range-partitioned, so neither a large source
nor a large number of sources ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    min_by,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    split,
    when,
    xxhash64,
    zeroifnull,
)

from stridewind.llm.documents import (
    attach,
    document_key,
    deduplicate_by_key,
    unique_column_name,
)
from stridewind.llm.words import WORD_PATTERN
from stridewind.operators.joins import null_safe_join, prepare_lookup
from stridewind.operators.running import number_rows, running_sums
from stridewind.storage import materialize_step_with_metrics, materialize_step

_MIN_BLOCKS = 4096
_MIN_CELLS = 4096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` is either a mapping by source name, where unlisted sources get 0, or a sequence assigned round-robin
    to the sources in code point order, nulls last. The mix has ``volume`` times the corpus's word count. No source is
    repeated beyond ``max_epochs``; its shortfall is redistributed to the other sources by weight. A block has
    ``block_words`` words, or fewer if the mix would otherwise have too few blocks to interleave.
    """

    weights: Sequence[float] | Mapping[str, float] = (1,)
    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 2048
    seed: int = 0


def _mix_document_key() -> Column:
    return document_key("source", "text")


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | Mapping[str, float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_map = map_from_arrays(
            lit(list(weights)), lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn("weight", zeroifnull(weight_map[col("source")]))
    ranked = number_rows(
        sources.withColumn("unnamed", isnull("source")),
        [],
        ["unnamed", "source"],
        "rank",
    )
    round_robin_weight = lit([float(weight) for weight in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return ranked.select(*sources.columns, round_robin_weight.alias("weight"))


def source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the ``source_size`` and ``target`` of each ``source`` from rows of ``source`` and ``size``.

    Targets are allocated by water-filling: each is the source's weight times a common level, limited to its cap.
    Sources saturate in order of cap-to-weight ratio. Assuming that the first k are saturated gives a level that is
    either correct or too low, so the correct level is the maximum over all k.
    """
    sources = materialize_step(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources, totals = materialize_step_with_metrics(
        _with_weights(sources, config.weights),
        words=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    cap = col("source_size") * config.max_epochs
    weight = col("weight")
    active_sources = sources.filter(weight > 0).withColumn("full_at", cap / weight)
    cumulative = running_sums(
        active_sources, [], ["full_at", "source"], caps=cap, weights=weight
    )
    remaining_words = config.volume * (totals["words"] or 0) - (col("caps") - cap)
    remaining_weight = greatest(
        (totals["weight"] or 0) - (col("weights") - weight), weight
    )
    level = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return sources.select(
        "source",
        "source_size",
        least(cap.cast("double"), weight * level).alias("target"),
    )


def _van_der_corput(slot: Column, bits: int) -> Column:
    """Reverse the slot's bits to get its van der Corput point, in units of ``2 ** -bits``."""
    digits = (
        shiftleft(shiftright(slot, bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    return reduce(lambda acc, digit: acc.bitwiseOR(digit), digits, lit(0).cast("long"))


def schedule_blocks(quotas: DataFrame) -> DataFrame:
    """Assign a ``slot`` to each ``source`` and ``block``, given each source's number of ``blocks``.

    The first ``2 ** bits`` points form a uniform grid, so a source whose interval spans one grid step per block
    gets exactly one slot per block. Slots whose point lies beyond the last interval stay unused.
    """
    active_sources = quotas.filter("blocks > 0").select("source", "blocks")
    intervals = running_sums(active_sources, [], ["source"], upto=col("blocks"))
    intervals, metrics = materialize_step_with_metrics(intervals, total=F.max("upto"))
    total_blocks = metrics["total"] or 0
    bits = max(total_blocks - 1, 0).bit_length()
    cell_size = total_blocks // max(metrics["count"], _MIN_CELLS) + 1
    first = col("upto") - col("blocks")
    last = col("upto") - 1
    # Run the point-in-interval range join as an equi-join on cells that hold about one interval each.
    cells = intervals.withColumn(
        "cell", explode(sequence(floor(first / cell_size), floor(last / cell_size)))
    )
    slots = (
        quotas.sparkSession.range(2**bits)
        .toDF("slot")
        .withColumn("point", _van_der_corput(col("slot"), bits))
    )
    candidates = slots.withColumn("cell", floor(col("point") / cell_size)).join(
        prepare_lookup(cells), "cell"
    )
    matched = candidates.filter(col("point").between(first, last)).select(
        "source", "slot"
    )
    return number_rows(matched, ["source"], ["slot"], "rank").select(
        "source", (col("rank") - 1).alias("block"), "slot"
    )


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split documents into the pieces that make up each source's blocks, up to the source's quota."""
    epochs = sequence(lit(0), ceil(col("quota") / col("source_size")).cast("int") - 1)
    eligible = documents.filter("size > 0 AND quota > 0")
    doc_epochs = eligible.select(
        "key", "source", "size", "quota", explode(epochs).alias("epoch")
    )
    shuffled = doc_epochs.withColumn("lot", xxhash64(lit(seed), "epoch", "key"))
    with_offsets = running_sums(
        shuffled, ["source"], ["epoch", "lot", "key"], upto=col("size")
    )
    start = col("upto") - col("size")
    end = least("upto", "quota")
    block_ids = sequence(floor(start / block_words), floor((end - 1) / block_words))
    pieces = with_offsets.filter(start < end).withColumn("block", explode(block_ids))
    block_start = col("block") * block_words
    piece_start = greatest(start, block_start)
    piece_end = least(end, block_start + block_words)
    return pieces.select(
        "source",
        "block",
        (piece_start - block_start).alias("slot_offset"),
        "key",
        "size",
        "epoch",
        (piece_start - start).alias("first_word"),
        (piece_end - piece_start).alias("n_words"),
    )


@dataclass(frozen=True)
class MixPlan:
    """The input documents of a mix and their placement in it.

    ``documents`` has each ``key`` with its ``size``, ``source``, ``source_size``, ``target`` and number of input
    ``rows``. The key contains the ``doc_id``.

    Each row of ``pieces`` places ``n_words`` words of the document ``key``, starting from ``first_word``, at
    ``slot_offset`` within ``slot``. ``epoch`` identifies which repetition of the document the piece belongs to.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return every document with the number of words ``taken`` from it, including repeats, and its ``first_slot``."""
        doc_usage = self.pieces.groupBy("key").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        words_taken = zeroifnull("taken").alias("taken")
        joined = self.documents.join(doc_usage, "key", "left")
        return joined.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            words_taken,
            "source",
            "first_slot",
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Build a deterministic mix plan from rows of ``doc_id``, ``text`` and ``source``. Sizes are in words.

    A text that is null or has no words has size 0 and is never sampled, and a long text spans multiple blocks. A null
    source is treated like any other source, and ids may be null. Rows are deduplicated on these three columns, and
    other columns are ignored. Empty input gives an empty plan.
    """
    size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    unique_docs = docs.groupBy(
        _mix_document_key().alias("key"), "source", size.alias("size")
    ).agg(count("*").alias("rows"))
    doc_sizes = materialize_step(unique_docs)
    targets = source_targets(doc_sizes, config).withColumn(
        "quota", F.round("target").cast("long")
    )
    targets, metrics = materialize_step_with_metrics(targets, words=F.sum("quota"))
    block_words = min(config.block_words, (metrics["words"] or 0) // _MIN_BLOCKS + 1)
    documents = null_safe_join(doc_sizes, prepare_lookup(targets), ["source"])
    slots = schedule_blocks(
        targets.withColumn("blocks", ceil(col("quota") / block_words))
    )
    return MixPlan(
        documents,
        null_safe_join(
            _split_into_blocks(documents, block_words, config.seed),
            slots,
            ["source", "block"],
        ),
    )


def _first_words(text: Column, num_words: Column) -> Column:
    return array_join(
        F.slice(split(text, r"(?<=\S)(?=\s)"), 1, num_words.cast("int")), ""
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Apply :func:`plan_mix` and return one row per sampled document and epoch.

    Adds or overwrites ``slot``, ``slot_offset``, ``epoch`` and ``taken`` (the number of words used). Sort by ``slot``
    and ``slot_offset`` to read the mix in order. The text that crosses a source's quota is truncated at the quota.
    If a document has duplicate rows, the other columns come from one of them.
    """
    plan = plan_mix(docs, config)
    samples = plan.pieces.groupBy("key", "size", "epoch").agg(
        min_by("slot", "first_word").alias("slot"),
        min_by("slot_offset", "first_word").alias("slot_offset"),
        F.sum("n_words").alias("taken"),
    )
    temp_col = unique_column_name(docs, "use")
    joined = attach(
        deduplicate_by_key(
            docs, _mix_document_key(), plan.documents.filter("rows > 1")
        ),
        _mix_document_key(),
        samples,
        temp_col,
        "inner",
    )
    sample, text = col(temp_col), col("text")
    mix_columns = {
        column: sample[column] for column in ("epoch", "slot", "slot_offset", "taken")
    }
    truncated_text = when(
        sample["taken"] < sample["size"], _first_words(text, sample["taken"])
    ).otherwise(text)
    return joined.withColumns({"text": truncated_text, **mix_columns}).drop(temp_col)
