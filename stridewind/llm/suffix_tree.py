"""Language-model scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Tokens are ASCII-lowercased words plus one end-of-text token. The root is the add-one smoothed distribution over
the full vocabulary, which grows with the corpus and remains a Spark table. Every other state is a context of
one or more tokens. It is kept only if its next-token distribution diverges from that of its parent, the context
without its oldest token. A token is scored in the longest state that is a suffix of its history.

States predict symbols: each common word has its own symbol, and rare words share one, whose probability is
divided according to the root distribution. States and their successors are counted, smoothed and pruned as Spark
tables, so the tree also scales with the corpus. For scoring, its most frequent entries are broadcast, while the
remaining entries and the rare words are joined. Words and contexts are identified by 64-bit hashes.

Symbols are numbered by descending frequency, so a token and its history take only a few bytes in the
compressed blocks that are shuffled for counting and scoring.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    log,
    log10,
    sequence,
    size,
    zeroifnull,
)

from stridewind.llm.arrays import (
    GOLDEN_GAMMA,
    Columns,
    sizes_to_offsets,
    expand_segments,
    concat_chunks,
    to_list_array,
    mix64,
    records,
    run_starts,
    segment_sums,
    summed,
)
from stridewind.llm.batches import map_rows, count_keys
from stridewind.llm.buckets import (
    BLOCK,
    BucketLayout,
    block_output,
    row_output,
    attach_blocks,
    assign_buckets,
    detached,
    flat_map_blocks,
    flat_map_rows,
    flat_map_texts,
    rebatch,
    apply_in_passes,
    sum_logs_by_row,
    materialize_blocks,
    cogroup_buckets,
    totals,
)
from stridewind.llm.split_tables import (
    HEAD_ROWS,
    HashArrays,
    SplitTable,
    build_hash_arrays,
    look_up,
    passes,
    make_lookup,
    build_bloom_filter,
    split_table,
)
from stridewind.llm.words import split_words
from stridewind.operators.joins import union_by_name
from stridewind.operators.running import number_rows
from stridewind.storage import (
    materialize_step_with_metrics,
    materialize_step,
    new_run_path,
    save,
    scratch_space,
    short_lived_shuffles,
)

_START, _END = 1, np.uint64(2)
# Symbol ids for all rare words, for successors that a state does not store, and for the most frequent word.
_RARE, _OTHER, _FIRST_WORD = 3, 4, 5
_ROOT = 0
_SCORING_PASSES = 2
_PARTIAL_SCORE_SCHEMA = f"n_tokens long, log_counts double, log_lift double, rare array<long>, rest array<struct<{BLOCK}>>"
# For scoring, a state is replicated across ``width`` buckets, starting at ``bucket``.
_STATE_COLUMNS = ["context", "suffix", "total", "stored", "bucket", "width"]


@dataclass(frozen=True)
class TreeSettings:
    """Size limits and pruning thresholds for the tree.

    ``min_count`` is the minimum frequency for a context to be stored, for a word to get its own symbol, and for a
    (state, symbol) pair to get its own probability. A state is kept if it raises the training log-likelihood by
    ``penalty`` nats per stored probability. At most ``head_rows`` entries are broadcast; this does not affect scores.
    """

    depth: int = 4
    min_count: int = 5
    penalty: float = 2.0
    head_rows: int = HEAD_ROWS


class _Tokens:
    """The token hashes of a chunk of texts."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts, fold_case=True)
        self.hashes = np.insert(words.hashes, words.bounds[1:], _END).view(np.int64)
        self.bounds = sizes_to_offsets(words.counts + 1)
        self.owners, self.places = expand_segments(words.counts + 1)


def _vocabulary_lookup_keys(chunk: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens(chunk.field("text"))
    return tokens.owners, tokens.hashes


def _tokenize_chunk(
    chunk: pa.StructArray, vocab: HashArrays
) -> tuple[_Tokens, np.ndarray]:
    """Return a chunk's tokens and their symbol ids."""
    tokens = _Tokens(chunk.field("text"))
    return tokens, np.maximum(make_lookup(vocab, chunk)(tokens.hashes), _RARE)


def _history(symbols: np.ndarray, positions: np.ndarray, depth: int) -> Columns:
    """Return the ``depth`` symbols preceding each token, most recent first."""
    return [
        np.where(positions >= lag, np.roll(symbols, lag), _START)
        for lag in range(1, depth + 1)
    ]


def _extend_contexts(contexts: np.ndarray, older: np.ndarray) -> np.ndarray:
    return mix64(contexts.view(np.uint64) * GOLDEN_GAMMA + older.view(np.uint64)).view(
        np.int64
    )


def _contexts(history: Columns) -> Iterator[np.ndarray]:
    """Yield the context hashes of all histories for each context length, starting with the root."""
    return accumulate(
        history, _extend_contexts, initial=np.full(len(history[0]), _ROOT)
    )


def _successor_key() -> Column:
    return col("context").bitwiseXOR(col("symbol")).alias("key")


def _count_successors(
    corpus: DataFrame,
    layout: BucketLayout,
    bloom_filters: list[Broadcast],
    min_count: int,
) -> DataFrame:
    """Count the next level's (``context``, ``symbol``) pairs, keeping those with ``n >= min_count``.

    Each row also has the context's parent (``suffix``), frequency (``total``) and number of retained symbols
    (``stored``). A context with no retained symbols predicts the same as its parent, as do all its extensions.

    An n-gram is never more frequent than its sub-grams, so the ``bloom_filters`` of the successors stored at earlier
    levels prune most infrequent contexts and successors without dropping any frequent ones.
    """
    depth = len(bloom_filters) + 1

    def generate_candidates(tokens: Columns) -> Columns:
        _, symbols, positions = tokens
        history = _history(symbols, positions, depth)
        maybe_stored = np.ones(len(symbols), bool)
        for bloom_filter, contexts in zip(
            bloom_filters, islice(_contexts(history), 1, None)
        ):
            maybe_stored[maybe_stored] = passes(
                bloom_filter.value, (contexts ^ symbols)[maybe_stored]
            )
        is_common = np.all([older != _RARE for older in history], axis=0)
        candidate_idx = np.flatnonzero(
            is_common & ((positions == 0) | np.roll(maybe_stored, 1))
        )
        ngrams = [
            column[candidate_idx]
            for column in (*history, np.where(maybe_stored, symbols, _OTHER))
        ]
        return [*ngrams, np.ones_like(candidate_idx)]

    def count_candidates(tokens: Columns) -> Columns:
        counts = summed(generate_candidates(tokens))
        return [
            assign_buckets(list(_contexts(counts[:depth]))[-1], layout.buckets),
            *counts,
        ]

    def select_frequent(partial_counts: Iterable[Columns]) -> list[Columns]:
        *history, symbols, n = totals(block[1:] for block in partial_counts)
        bounds = np.append(run_starts(history), len(n))
        is_stored = (n >= min_count) & (symbols != _OTHER)
        state_idx, history = expand_segments(np.diff(bounds))[0][is_stored], [
            older[is_stored] for older in history
        ]
        *_, suffixes, contexts = _contexts(history)
        state_totals = (
            segment_sums(n, bounds)[state_idx],
            segment_sums(is_stored, bounds)[state_idx],
        )
        widths = layout.width(history[0]) if depth == 1 else np.ones_like(state_idx)
        return [
            [
                contexts,
                suffixes,
                *state_totals,
                layout.bucket(*history[:2]),
                widths,
                symbols[is_stored],
                n[is_stored],
            ]
        ]

    output = row_output(**dict.fromkeys([*_STATE_COLUMNS, "symbol", "n"], "long"))
    return cogroup_buckets(
        [flat_map_blocks(corpus, count_candidates, block_output())],
        select_frequent,
        layout.tokens // 4,
        output,
    )


def _smooth_witten_bell(counts: DataFrame, parents: DataFrame) -> DataFrame:
    """Apply Witten-Bell smoothing to one level's successors, interpolating with their ``parents``."""
    # A symbol that follows a context also follows its suffix, so the parent stores each of these symbols too.
    parent_probs = parents.selectExpr(
        "context AS suffix", "symbol", "probability AS inherited", "root"
    ).hint("merge")
    prior = col("stored") + 1
    probability = (col("n") + prior * col("inherited")) / (col("total") + prior)
    return counts.join(parent_probs, ["suffix", "symbol"]).withColumn(
        "probability", probability
    )


def _build_states(successors: DataFrame) -> DataFrame:
    """Aggregate successors into states, each with its ``divergence`` from the parent in nats.

    ``backoff`` is the weight applied to the parent's probability of any symbol that the state does not store.
    """
    n = col("n")
    total = col("total")
    prior = col("stored") + 1
    parent_prob = col("inherited")
    other_count = total - F.sum(n)
    other_parent_mass = greatest(1 - F.sum(parent_prob), lit(sys.float_info.epsilon))
    backoff = (other_count / other_parent_mass + prior) / (total + prior)
    divergence = F.sum(n * log(col("probability") / parent_prob)) + other_count * log(
        backoff
    )
    states = successors.groupBy(*_STATE_COLUMNS).agg(
        backoff.alias("backoff"), divergence.alias("divergence")
    )
    return states.withColumnRenamed("total", "n")


def _prune_states(
    levels: list[DataFrame], penalty: float, output_dir: str
) -> DataFrame:
    """Keep states that pass the divergence test or are a suffix of one that does, saving them under ``output_dir``."""
    pruned_levels = []
    for states in reversed(levels):
        should_keep = col("divergence") > penalty * (col("stored") + 1)
        if pruned_levels:
            suffixes = (
                pruned_levels[-1]
                .select(col("suffix").alias("context"), lit(True).alias("extended"))
                .distinct()
            )
            states = states.join(suffixes.hint("merge"), "context", "left")
            should_keep = should_keep | col("extended")
        pruned_levels.append(
            save(
                states.filter(should_keep).drop("extended"),
                f"{output_dir}/states-{len(levels) - len(pruned_levels)}",
            )
        )
    return union_by_name(pruned_levels)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model: the word count table, the distinct and total token counts, and the tree tables.

    ``root`` and ``successors`` hold the ``probability`` of a ``symbol`` given a ``context``. The remaining fields are
    used for scoring. ``alphabet`` maps common words to symbols, and ``symbol_counts`` pairs the first symbol of each
    count with that count. ``tree`` holds the states' backoff weights and the successors' lifts over the root. If it
    has a tail, ``blocks`` holds all its entries, bucketed according to ``layout``.
    """

    word_counts: DataFrame
    distinct_tokens: int
    train_tokens: int
    depth: int
    root: DataFrame
    states: DataFrame
    successors: DataFrame
    alphabet: SplitTable
    symbol_counts: Columns
    tree: SplitTable
    layout: BucketLayout
    blocks: DataFrame | None


def _build_root(common_words: DataFrame, total_mass: int) -> DataFrame:
    common_mass = common_words.select(
        col("value").alias("symbol"), (col("n") + 1).alias("mass")
    )
    rare_mass = common_mass.agg(
        (total_mass - zeroifnull(F.sum("mass"))).alias("mass")
    ).withColumn("symbol", lit(_RARE))
    probability = col("mass") / total_mass
    columns = {
        "context": lit(_ROOT).cast("long"),
        "probability": probability,
        "root": probability,
    }
    return union_by_name([common_mass, rare_mass]).withColumns(columns).drop("mass")


def _collect_columns(df: DataFrame) -> Columns:
    return [column.to_numpy() for column in df.toArrow().columns]


def _build_levels(
    docs: DataFrame,
    vocab: SplitTable,
    root: DataFrame,
    layout: BucketLayout,
    settings: TreeSettings,
) -> list:
    """Return the stored successors per depth. Texts are read once and kept as symbols until all levels are counted."""
    vocab_head = vocab.head
    output_dir = new_run_path(docs.sparkSession, "successors")
    levels = [root]
    bloom_filters = []

    def encode_chunk(chunk: pa.StructArray) -> Columns:
        tokens, symbols = _tokenize_chunk(chunk, vocab_head.value)
        return [
            np.zeros_like(symbols),
            symbols,
            np.minimum(tokens.places, settings.depth),
        ]

    with scratch_space(docs.sparkSession):
        corpus = materialize_blocks(
            flat_map_texts(
                vocab.supply(docs.select("text"), _vocabulary_lookup_keys),
                encode_chunk,
                block_output(),
            )
        )
        for depth in range(1, settings.depth + 1):
            if depth > 1:
                bloom_filters.append(
                    build_bloom_filter(levels[-1].select(_successor_key()))
                )
            with scratch_space(docs.sparkSession):
                counts = materialize_step(
                    _count_successors(corpus, layout, bloom_filters, settings.min_count)
                )
                levels.append(
                    save(
                        _smooth_witten_bell(counts, levels[-1]), f"{output_dir}/{depth}"
                    )
                )
    for bloom_filter in bloom_filters:
        bloom_filter.destroy()
    return levels[1:]


def _materialize_entry_blocks(entries: DataFrame, layout: BucketLayout) -> DataFrame:
    replicated = entries.withColumn(
        "place", explode(sequence("bucket", col("bucket") + col("width") - 1))
    )
    bucketed = replicated.select(col("place") % layout.buckets, "key", "value")
    return materialize_blocks(flat_map_rows(bucketed, list, block_output()))


def fit_suffix_tree(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a model on every ``text`` without truncation. Nulls count as empty texts, and duplicate rows each count."""
    with short_lived_shuffles(docs.sparkSession):
        word_counts, metrics = materialize_step_with_metrics(
            count_keys(docs, lambda: lambda texts: _Tokens(texts).hashes), n=F.sum("n")
        )
        distinct_tokens = metrics["count"]
        train_tokens = metrics["n"] or 0
        common_words = word_counts.filter(col("n") >= settings.min_count).withColumn(
            "rarity", -col("n")
        )
        common_words = number_rows(common_words, [], ["rarity", "key"], "rank")
        common_words = materialize_step(
            common_words.select(
                "key", "n", (col("rank") + _FIRST_WORD - 1).alias("value")
            )
        )
        vocab = split_table(common_words, settings.head_rows)
        root = _build_root(common_words, train_tokens + distinct_tokens + 1)
        symbol_counts = _collect_columns(
            common_words.groupBy("n")
            .agg(F.min("value").alias("first"))
            .select("first", "n")
            .sort("first")
        )
        layout = BucketLayout.of(
            train_tokens,
            *_collect_columns(
                common_words.filter(col("value") < 2**16).select("value", "n")
            ),
        )

        output_dir = new_run_path(docs.sparkSession, "tree")
        with scratch_space(docs.sparkSession):
            successor_levels = _build_levels(docs, vocab, root, layout, settings)
            state_levels = [
                _build_states(level).withColumn("depth", lit(depth))
                for depth, level in enumerate(successor_levels, 1)
            ]
            states = _prune_states(state_levels, settings.penalty, output_dir)
            successors = union_by_name(successor_levels).join(
                states.hint("merge"), "context", "left_semi"
            )
            successors = save(successors, f"{output_dir}/successors")
        lift = (col("probability") / col("root")).alias("value")
        placement_cols = ["n", "bucket", "width"]
        backoffs = states.selectExpr(
            "context AS key", "backoff AS value", *placement_cols
        )
        entries = union_by_name(
            [backoffs, successors.select(_successor_key(), lift, *placement_cols)]
        )
        tree = split_table(entries, settings.head_rows)
        scoring_fields = (
            vocab,
            symbol_counts,
            tree,
            layout,
            None if tree.sieve is None else _materialize_entry_blocks(entries, layout),
        )
    return SuffixTree(
        word_counts,
        distinct_tokens,
        train_tokens,
        settings.depth,
        root,
        states,
        successors,
        *scoring_fields,
    )


def _compute_lifts(
    history: Columns, symbols: np.ndarray, lookup_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return each token's lift over its root probability, or NaN if ``lookup_fn`` returns NaN for a required entry."""
    lift, active_idx, contexts = (
        np.ones(len(symbols)),
        np.arange(len(symbols)),
        np.full(len(symbols), _ROOT),
    )
    for older in history:
        is_common = older[active_idx] != _RARE
        active_idx = active_idx[is_common]
        contexts = _extend_contexts(contexts[is_common], older[active_idx])
        backoffs = lookup_fn(contexts)
        lift[active_idx[np.isnan(backoffs)]] = np.nan
        active_idx, contexts, backoffs = (
            column[backoffs > 0] for column in (active_idx, contexts, backoffs)
        )
        stored_lift = lookup_fn(contexts ^ symbols[active_idx])
        lift[active_idx] = np.where(
            stored_lift == 0, backoffs * lift[active_idx], stored_lift
        )
    return lift


def _make_scorer(model: SuffixTree) -> Callable[[pa.StructArray], pa.Array]:
    """Build a chunk scorer using only the tree's head. It defers ``rare`` words and unresolved tokens (``rest``)."""
    vocab_head, (first_symbols, counts), depth = (
        model.alphabet.head,
        model.symbol_counts,
        model.depth,
    )
    tree_head = model.tree.head
    bloom_filter = model.tree.sieve
    layout = model.layout
    shares = model.layout.shares
    log_counts = np.log10(np.append(0, counts) + 1)

    def look_up_head(keys: np.ndarray) -> np.ndarray:
        values = look_up(tree_head.value, keys)
        return (
            values
            if bloom_filter is None
            else np.where(
                (values == 0) & passes(bloom_filter.value, keys), np.nan, values
            )
        )

    def score_chunk(chunk: pa.StructArray) -> pa.Array:
        tokens, symbols = _tokenize_chunk(chunk, vocab_head.value)
        history = _history(symbols, tokens.places, depth)
        is_rare = symbols == _RARE
        lift = _compute_lifts(history, symbols, look_up_head)
        unresolved_idx = np.flatnonzero(np.isnan(lift))
        unresolved = [
            column[unresolved_idx]
            for column in (
                *history,
                symbols,
                chunk.field("row").to_numpy()[tokens.owners],
            )
        ]
        lift[unresolved_idx] = 1
        return records(
            n_tokens=np.diff(tokens.bounds),
            log_counts=segment_sums(
                log_counts[np.searchsorted(first_symbols, symbols, "right")],
                tokens.bounds,
            ),
            log_lift=segment_sums(np.log10(lift), tokens.bounds),
            rare=to_list_array(
                tokens.hashes[is_rare],
                sizes_to_offsets(segment_sums(is_rare, tokens.bounds)),
            ),
            rest=attach_blocks(
                [layout.bucket(*unresolved[:depth][:2]), *unresolved],
                len(chunk),
                shares,
            ),
        )

    return score_chunk


def _compute_log_lifts(
    stored: list[Columns], questions: Iterable[Columns]
) -> Iterator[Columns]:
    """Yield row ids and log10 lifts for a bucket's tokens (``questions``), using its ``stored`` tree entries."""
    if stored:
        _, keys, values = concat_chunks(stored)
        lookup_fn = partial(look_up, build_hash_arrays(keys, values.view(np.float64)))
        for _, *history, symbols, row_ids in rebatch(questions):
            yield [row_ids, np.log10(_compute_lifts(history, symbols, lookup_fn))]


def score_texts(docs: DataFrame, model: SuffixTree) -> DataFrame:
    """Return one row per input row of ``doc_id`` and ``text``, with the text's log10 probability as ``score``.

    ``base_score`` is the score under the root alone, and ``n_known`` of the ``n_tokens`` were seen in training.
    A null or empty text has only the end-of-text token, and long texts are not truncated. Ids may be null,
    duplicate rows are preserved, empty input gives empty output, and other columns are ignored. A model fitted
    on an empty corpus has only the unknown word, so every score is 0.
    """
    partial_scores = map_rows(
        _make_scorer(model), _PARTIAL_SCORE_SCHEMA, "entries", "row"
    ).alias("parts")

    def score_pass(pass_docs: DataFrame, row_id: Column) -> DataFrame:
        df = model.alphabet.supply(pass_docs, _vocabulary_lookup_keys).withColumn(
            "row", row_id
        )
        df = df.select("doc_id", "row", partial_scores).select(
            "doc_id", "row", "parts.*"
        )
        if model.blocks is not None:
            df = materialize_blocks(df)
            get_unresolved = partial(detached, df, "rest", output=block_output())
            log_lifts = sum_logs_by_row(
                [model.blocks],
                get_unresolved,
                _compute_log_lifts,
                model.layout,
                model.layout.shares,
            )
            df = df.join(log_lifts.hint("merge"), "row", "left")
            df = df.withColumn("log_lift", col("log_lift") + zeroifnull("logs"))
        return df.drop("rest", "logs").withColumn("n_rare", size("rare"))

    scored = apply_in_passes(
        docs.select("doc_id", "text"),
        score_pass,
        1 if model.blocks is None else _SCORING_PASSES,
    )
    known_rare_words = scored.select("row", explode("rare").alias("key")).join(
        model.word_counts, "key"
    )
    rare_stats = known_rare_words.groupBy("row").agg(
        count("*").alias("rare_known"), F.sum(log10(col("n") + 1)).alias("rare_logs")
    )
    n_tokens = col("n_tokens")
    log_mass = math.log10(model.train_tokens + model.distinct_tokens + 1)
    base_score = col("log_counts") + zeroifnull("rare_logs") - n_tokens * log_mass
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (n_tokens - col("n_rare") + zeroifnull("rare_known")).alias("n_known"),
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + col("log_lift")).alias("score"),
    )
