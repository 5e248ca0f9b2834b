"""Interpolated, modified Kneser-Ney word n-gram models (Chen and Goodman, 1998), trained per language on Spark.

Every word of every text is counted. Words that reach a minimum count in their language get their own symbol, and
out-of-vocabulary (OOV) words are mapped to their word shape. No n-grams are pruned, so the vocabulary and the model
grow with the corpus and are kept as Spark tables. Their most frequent rows are broadcast as sorted arrays of
hashes, and the remaining rows are joined.

There are nearly as many n-grams as words, so only their counts are stored, in compressed blocks. Apart from the
unigrams, each bucket holds everything needed to compute the probabilities of its n-grams on demand. Counting and
scoring run in several passes, each of which shuffles one shard of the n-grams.

An n-gram is counted once per distinct passage (a window of a few words) that it occurs in. Otherwise the model
would memorize boilerplate and near-duplicates, and give them too low a perplexity.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    exp,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stridewind.llm.arrays import (
    GOLDEN_GAMMA,
    Columns,
    sizes_to_offsets,
    count_distinct_rows,
    first_occurrence_indices,
    concat_chunks,
    to_list_array,
    mix64,
    argsort_codes,
    records,
    encode_sort_keys,
    segment_sums,
    summed,
    summed_by_hash,
)
from stridewind.llm.batches import map_rows
from stridewind.llm.buckets import (
    BLOCK,
    BucketLayout,
    block_output,
    row_output,
    attach_blocks,
    bucket_count,
    assign_buckets,
    flat_map_blocks,
    flat_map_rows,
    flat_map_texts,
    rebatch,
    apply_in_passes,
    last_column_histogram,
    sum_logs_by_row,
    materialize_blocks,
    cogroup_buckets,
    total_text_bytes,
    totals,
)
from stridewind.llm.split_tables import (
    HEAD_ROWS,
    HashArrays,
    HashIndex,
    SplitTable,
    build_hash_arrays,
    head_threshold,
    look_up,
    most_frequent_filter,
    split_table,
    get_tail_entries,
)
from stridewind.llm.words import TokenizedTexts, split_words
from stridewind.operators.joins import union_by_name
from stridewind.operators.running import number_rows
from stridewind.storage import (
    materialize_step_with_metrics,
    materialize_step,
    new_run_path,
    scratch_space,
    short_lived_shuffles,
)

# A word shape combines the character classes of the word's first and last bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    "!?",
    ",;:",
    "\"'()[]",
)
_OTHER_ASCII = len(_BYTE_CLASSES)
_NOT_ASCII = len(_BYTE_CLASSES) + 1
_NUM_CLASSES = _NOT_ASCII + 1

# Symbol 0 pads the start of a text. An n-gram is a ``language`` and the symbols ``s0``, ``s1``, ..., latest first.
# In columnar form the context comes first and ``s0`` last, so that sorting groups the n-grams by context.
END, _FIRST_SHAPE = 1, 2
FIRST_WORD_ID = _FIRST_SHAPE + _NUM_CLASSES**2
_PASSAGE_WORDS = 5
_SCORING_PASSES = 2
# More shards reduce peak disk usage, but each shard rescans all texts.
_NUM_SHARDS = 3
_TALLY_BYTES = 16
_KEY_VALUE_OUTPUT = row_output(key="long", value="double")


def _word_shapes(words: TokenizedTexts, indices: np.ndarray) -> np.ndarray:
    classes = np.where(np.arange(256) < 128, _OTHER_ASCII, _NOT_ASCII)
    for class_id, chars in enumerate(_BYTE_CLASSES):
        classes[list(chars.encode())] = class_id
    first = words.codes.take(words.starts[indices])
    last = words.codes.take(words.ends[indices] - 1)
    return (_FIRST_SHAPE + classes * _NUM_CLASSES).take(first) + classes.take(last)


def _symbol_column_names(length: int) -> list[str]:
    return [f"s{lag}" for lag in (*range(1, length), 0)]


def _with_language(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "language", xxhash64("lang" if "lang" in docs.columns else lit(None))
    )


def _hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each row, making sure that the last column also affects the high bits."""
    return reduce(
        lambda hashes, column: mix64(hashes).view(np.int64) ^ column, columns
    ) * GOLDEN_GAMMA.view(np.int64)


def _extract_words(
    chunk: pa.StructArray,
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the words of a chunk with their languages and vocabulary keys."""
    words = split_words(chunk.field("text"))
    languages = np.repeat(chunk.field("language").to_numpy(), words.counts)
    return words, languages, languages ^ words.hashes.view(np.int64)


def _vocabulary_lookup_keys(chunk: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    words, _, keys = _extract_words(chunk)
    return words.owners, keys


def _tokenize_chunk(
    chunk: pa.StructArray, vocab_index: HashIndex
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the words of a chunk and each token's language and symbol, with ``END`` appended to every text."""
    words, _, keys = _extract_words(chunk)
    symbols = vocab_index.look_up(keys)
    misses = np.flatnonzero(symbols == 0)
    tail_symbols = look_up(get_tail_entries(chunk), keys[misses])
    symbols[misses] = np.where(
        tail_symbols == 0, _word_shapes(words, misses), tail_symbols
    )
    languages = np.repeat(chunk.field("language").to_numpy(), words.counts + 1)
    return words, languages, np.insert(symbols, words.bounds[1:], END)


def _build_ngrams(languages: np.ndarray, symbols: np.ndarray, order: int) -> Columns:
    """Return the n-gram ending at each token, in columnar form. The input must consist of complete texts."""
    history = [symbols]
    text_starts = np.flatnonzero(np.roll(symbols == END, 1))
    for _ in range(1, order):
        history.append(np.roll(history[-1], 1))
        history[-1][text_starts] = 0
    return [languages, *history[1:], symbols]


def _build_ngrams_at(
    languages: np.ndarray, symbols: np.ndarray, order: int, indices: np.ndarray
) -> Columns:
    """Like :func:`_build_ngrams`, but only for the n-grams ending at the given token indices."""
    context, in_same_text = [], True
    for lag in range(1, order):
        lagged = symbols.take(indices - lag, mode="wrap")
        in_same_text = in_same_text & (lagged != END)
        lagged[np.flatnonzero(~in_same_text)] = 0
        context.append(lagged)
    return [languages.take(indices), *context, symbols.take(indices)]


def _hash_passages(
    words: TokenizedTexts, indices: np.ndarray, ngrams: Columns
) -> np.ndarray:
    """Hash each selected n-gram together with its surrounding passage and its position in that passage."""
    offsets = sizes_to_offsets(words.counts + 1)
    per_ngram = partial(np.repeat, repeats=np.diff(np.searchsorted(indices, offsets)))
    positions = indices - per_ngram(offsets[:-1])
    max_starts = words.counts - _PASSAGE_WORDS
    starts = np.clip(
        positions - (_PASSAGE_WORDS - 2), 0, per_ngram(np.maximum(max_starts, 0))
    )
    word_idx = per_ngram(words.bounds[:-1]) + starts
    padded = np.append(words.hashes, np.zeros(_PASSAGE_WORDS, np.uint64))
    hashes = padded.take(word_idx)
    for step in range(1, _PASSAGE_WORDS):
        hashes *= GOLDEN_GAMMA
        hashes += padded[step:].take(word_idx)
    np.copyto(
        hashes,
        per_ngram(segment_sums(words.hashes, words.bounds)),
        where=per_ngram(max_starts < 0),
    )
    for column in (positions - starts, *ngrams):
        hashes += column.view(np.uint64)
        hashes *= GOLDEN_GAMMA
    return hashes.view(np.int64)


def _with_uniform_prior(ngrams: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``lower``, the uniform probability over all symbols that the language can predict."""
    with_vocab_size = ngrams.join(words.groupBy("language").count(), "language", "left")
    return with_vocab_size.withColumn(
        "lower", 1 / (FIRST_WORD_ID - 1 + zeroifnull("count"))
    ).drop("count")


def _assign_ngram_buckets(layout: BucketLayout, ngrams: Columns) -> np.ndarray:
    """Return the bucket of each n-gram.

    Trigrams and longer n-grams map to a single bucket. A bigram gets the first bucket in its context's range, and
    a unigram the first bucket in its own range.
    """
    return layout.bucket(ngrams[1], ngrams[2] if len(ngrams) > 3 else None)


def _assign_dedup_buckets(
    layout: BucketLayout, ngrams: Columns, buckets: np.ndarray, passages: np.ndarray
) -> np.ndarray:
    """Assign one shard's n-grams to buckets so that duplicate passages are co-located.

    Most are partitioned by context, so they compress well and can be counted immediately. A context made up only of
    frequent symbols is a hot key with an unbounded number of passages, so those are spread over all buckets.
    """
    context = ngrams[1 : 3 if len(ngrams) > 3 else 2]
    is_hot_key = reduce(
        np.logical_and,
        ((layout.width(symbols) > 1) | (symbols <= END) for symbols in context),
    )
    context_buckets = buckets // layout.shares * layout.shares + assign_buckets(
        ngrams[-1], layout.shares
    )
    return np.where(
        is_hot_key, assign_buckets(passages, layout.buckets), context_buckets
    )


def _encode_ngrams(
    stored: Columns, queries: Columns
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return sort keys for the stored and queried n-grams, and the divisor that turns them into context keys."""
    contexts = map(np.concatenate, zip(stored[:-1], queries))
    symbols = encode_sort_keys([np.concatenate([stored[-1], queries[-1]])])
    return (
        *np.split(encode_sort_keys(chain(contexts, [symbols])), [len(stored[0])]),
        int(symbols.max()) + 1,
    )


def _match_contexts(
    positions: np.ndarray, contexts: np.ndarray, query_contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each insertion position to a stored n-gram with the queried context. Return the indices and a match mask."""
    # If an n-gram's context was seen, one of the two stored n-grams that it falls between has that context.
    indices = np.clip(
        positions - (contexts.take(positions, mode="clip") != query_contexts),
        0,
        len(contexts) - 1,
    )
    return indices, contexts.take(indices) == query_contexts


def _interpolate_order(
    stored: list[Columns],
    discount: list[float],
    ngrams: Columns,
    lower_probs: np.ndarray,
) -> np.ndarray:
    """Compute n-gram probabilities by interpolating a bucket's discounted counts with the next lower order."""
    if not stored:
        return lower_probs
    _, *stored_ngrams, counts = concat_chunks(stored)
    keys, query_keys, radix = _encode_ngrams(stored_ngrams, ngrams)
    if np.any(keys[1:] < keys[:-1]):
        sort_idx = np.argsort(keys, kind="stable")
        keys, counts = keys[sort_idx], counts[sort_idx]
    query_idx = argsort_codes(query_keys, exact=False)
    contexts = keys // radix
    query_keys = query_keys.take(query_idx)
    lower_probs = lower_probs.take(query_idx)
    idx, context_seen = _match_contexts(
        np.searchsorted(keys, query_keys), contexts, query_keys // radix
    )
    row_discounts, counts = np.array([0.0, *discount]).take(
        counts, mode="clip"
    ), counts.astype(np.float64)
    context_ids = sizes_to_offsets(contexts[1:] != contexts[:-1])
    matched_ids = context_ids.take(idx)
    total, backoff_mass = (
        np.bincount(context_ids, weights).take(matched_ids)
        for weights in (counts, row_discounts)
    )
    discounted = (counts.take(idx) - row_discounts.take(idx)) * (
        keys.take(idx) == query_keys
    )
    probs = np.empty_like(lower_probs)
    probs[query_idx] = np.where(
        context_seen, (discounted + backoff_mass * lower_probs) / total, lower_probs
    )
    return probs


def _interpolate_all_orders(
    counts: Sequence[list[Columns]],
    discounts_by_order: list[list[float]],
    ngrams: Columns,
    probs: np.ndarray,
) -> np.ndarray:
    """Apply :func:`_interpolate_order` to each higher order, starting from the unigram probabilities ``probs``."""
    for length, (stored, discount) in enumerate(zip(counts, discounts_by_order), 2):
        probs = _interpolate_order(
            stored, discount, [*ngrams[:length], ngrams[-1]], probs
        )
    return probs


@dataclass(frozen=True)
class _NgramTables:
    """Each unigram's ``probability``, each language's ``backoff``, and each higher order's count blocks and discounts.

    ``common`` holds the broadcast probabilities of the most frequent unigrams.
    """

    words: DataFrame
    unigrams: DataFrame
    languages: DataFrame
    common: Broadcast[HashArrays]
    counts: list[DataFrame]
    discounts: list[list[float]]
    layout: BucketLayout

    @property
    def order(self) -> int:
        return len(self.counts) + 1

    def questions(self, ngrams: DataFrame) -> DataFrame:
        """Build bucketed query blocks that hold each n-gram with its ``row`` id and unigram probability."""
        layout = self.layout
        unigram_prob = coalesce("probability", col("backoff") * col("lower"), "lower")
        ngrams = _with_uniform_prior(ngrams, self.words).join(
            self.languages, "language", "left"
        )
        ngrams = ngrams.join(self.unigrams.drop("n"), ["language", "s0"], "left")
        ngrams = ngrams.select(
            "language",
            *_symbol_column_names(self.order),
            "row",
            unigram_prob.alias("lower"),
        )
        blocks = flat_map_rows(
            ngrams,
            lambda rows: [_assign_ngram_buckets(layout, rows[:-2]), *rows],
            block_output(grouped=1),
        )
        return materialize_blocks(blocks)

    def logs(
        self, get_queries: Callable[[Column], DataFrame], num_shards: int = 1
    ) -> DataFrame:
        """Sum the log probabilities of each ``row`` into ``logs``.

        A query may pass 0 as its unigram probability if the unigram is in ``common``.
        """
        unigram_index = HashIndex(self.common)
        discounts_by_order = self.discounts

        def score_bucket(*groups: Iterable[Columns]) -> Iterator[Columns]:
            for _, language, *context, symbol, row, query_probs in rebatch(groups[-1]):
                query_probs = query_probs.view(np.float64)
                probs = np.where(
                    query_probs > 0,
                    query_probs,
                    unigram_index.look_up(_hash_rows([language, symbol])),
                )
                yield [
                    row,
                    np.log(
                        _interpolate_all_orders(
                            groups,
                            discounts_by_order,
                            [language, *context, symbol],
                            probs,
                        )
                    ),
                ]

        return sum_logs_by_row(
            self.counts, get_queries, score_bucket, self.layout, num_shards
        )

    def frequent(self, threshold: int) -> DataFrame:
        """Return the hash and probability of each highest-order n-gram with a count above ``threshold``.

        Only n-grams whose unigram is in ``common`` are included.
        """
        unigram_index = HashIndex(self.common)
        discounts_by_order = self.discounts
        layout = self.layout

        def score_frequent_ngrams(*groups: Iterable[Columns]) -> Iterator[Columns]:
            top_order = concat_chunks(list(groups[-1]))
            indices = np.flatnonzero(top_order[-1] > threshold)
            ngrams = _drop_bigram_replicas(
                layout, [column[indices] for column in top_order]
            )[:-1]
            probs = unigram_index.look_up(_hash_rows([ngrams[0], ngrams[-1]]))
            *ngrams, probs = (column[probs > 0] for column in (*ngrams, probs))
            yield [
                _hash_rows(ngrams),
                _interpolate_all_orders(
                    [*groups[:-1], [top_order]], discounts_by_order, ngrams, probs
                ),
            ]

        return cogroup_buckets(
            self.counts, score_frequent_ngrams, layout.tokens // 4, _KEY_VALUE_OUTPUT
        )

    def with_probabilities(self, ngrams: DataFrame) -> DataFrame:
        rows = materialize_step(ngrams.withColumn("row", monotonically_increasing_id()))
        queries = rows.select(
            "row",
            *(
                col(name).cast("long")
                for name in ["language", *_symbol_column_names(self.order)]
            ),
        )
        scored = rows.join(
            self.logs(self.questions(queries).where).hint("merge"), "row"
        )
        return scored.select(*ngrams.columns, exp("logs").alias("probability"))


@dataclass(frozen=True)
class KneserNey:
    """A fitted model: the vocabulary ``words``, with their symbol ids in ``value``, and the n-gram ``tables``.

    ``head`` holds the broadcast probabilities of the most frequent highest-order n-grams.
    """

    words: DataFrame
    vocabulary: SplitTable
    tables: _NgramTables
    head: Broadcast[HashArrays]

    def with_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Add the ``probability`` of each n-gram's last symbol given its context, including for unseen n-grams."""
        return self.tables.with_probabilities(ngrams)

    def measure(
        self,
        docs: DataFrame,
        extra_counts_fn: Callable[
            [pa.Array, TokenizedTexts], dict[str, np.ndarray]
        ] = lambda texts, words: {},
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Replace each ``text`` with its per-token ``perplexity``, counting the end of the text as a token.

        ``extra_counts_fn`` computes the columns named in ``extra_columns`` in the same pass over the texts.
        """
        tables = self.tables
        vocab_index, head_index, unigram_index = map(
            HashIndex, (self.vocabulary.head, self.head, tables.common)
        )
        layout = tables.layout
        order = tables.order
        num_shards = tables.layout.shares

        def score_from_broadcast(chunk: pa.StructArray) -> pa.Array:
            words, *tokens = _tokenize_chunk(chunk, vocab_index)
            ngrams = _build_ngrams(*tokens, order)
            doc_idx = np.repeat(np.arange(len(chunk)), words.counts + 1)
            head_probs = head_index.look_up(_hash_rows(ngrams))
            misses = np.flatnonzero(head_probs == 0)
            rare_idx = misses[
                unigram_index.look_up(_hash_rows([column[misses] for column in tokens]))
                == 0
            ]
            # N-grams overlap, so the pending ones are stored as tokens. Each token is tagged with the 1-based shard
            # in which its n-gram is looked up, or 0 to skip it.
            shard_tags = (np.arange(layout.buckets) % num_shards + 1)[
                _assign_ngram_buckets(layout, ngrams)
            ] * (head_probs == 0)
            shard_tags[rare_idx] = 0
            rare_ngrams = records(
                **{
                    name: column[rare_idx]
                    for name, column in zip(_symbol_column_names(order), ngrams[1:])
                }
            )
            return records(
                **extra_counts_fn(chunk.field("text"), words),
                n_tokens=words.counts + 1,
                head_logs=segment_sums(
                    np.log(head_probs + (head_probs == 0)),
                    sizes_to_offsets(words.counts + 1),
                ),
                rest=attach_blocks(
                    [shard_tags, *tokens, chunk.field("row").to_numpy()[doc_idx]],
                    len(chunk),
                ),
                rare=to_list_array(
                    rare_ngrams,
                    sizes_to_offsets(
                        np.bincount(doc_idx[rare_idx], minlength=len(chunk))
                    ),
                ),
            )

        def build_shard_queries(pending: Columns) -> Columns:
            shard, shard_tags, *tokens, row_ids = pending
            indices = np.flatnonzero(shard_tags == shard[0] + 1)
            ngrams = _build_ngrams_at(*tokens, order, indices)
            return [
                _assign_ngram_buckets(layout, ngrams),
                *ngrams,
                row_ids[indices],
                np.zeros_like(indices),
            ]

        def get_pending_queries(rows: DataFrame, predicate: Column) -> DataFrame:
            pending = rows.select(inline("rest")).withColumn(
                "bucket", explode(lit(list(range(num_shards))))
            )
            return flat_map_blocks(
                pending.filter(predicate),
                build_shard_queries,
                block_output(grouped=1),
                one_by_one=True,
            )

        ngram_schema = ", ".join(f"{name} long" for name in _symbol_column_names(order))
        fields = [f"{name} long" for name in [*extra_columns, "n_tokens"]]
        fields += [
            "head_logs double",
            f"rest array<struct<{BLOCK}>>",
            f"rare array<struct<{ngram_schema}>>",
        ]
        partial_scores = map_rows(
            score_from_broadcast, ", ".join(fields), "language", "entries", "row"
        ).alias("parts")
        passthrough = [name for name in docs.columns if name != "text"]
        perplexity = exp(
            -(col("head_logs") + zeroifnull("logs")) / col("n_tokens")
        ).alias("perplexity")

        def score_docs(batch_df: DataFrame, row_id: Column) -> DataFrame:
            rows = self.vocabulary.supply(
                _with_language(batch_df), _vocabulary_lookup_keys
            )
            rows = rows.withColumn("row", row_id).select(
                *passthrough, "language", "row", partial_scores
            )
            rows = materialize_blocks(
                rows.select(*passthrough, "language", "row", "parts.*")
            )
            rare_queries = tables.questions(
                rows.select("row", "language", inline("rare"))
            )
            log_probs = tables.logs(
                lambda pred: get_pending_queries(rows, pred).union(
                    rare_queries.filter(pred)
                ),
                num_shards,
            )
            return rows.join(log_probs.hint("merge"), "row", "left").select(
                *passthrough, *extra_columns, perplexity
            )

        return apply_in_passes(docs, score_docs, _SCORING_PASSES)


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4.

    Falls back to half the count if there are too few n-grams for a valid estimate.
    """
    count_of_counts = (n1, n2, n3, n4)
    if all(count_of_counts):
        ratio = n1 / (n1 + 2 * n2)
        estimates = [
            k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
            for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return [0.5, 1.0, 1.5]


def _count_symbols(texts: DataFrame, word_count: int) -> DataFrame:
    """Count the occurrences (``n``) of each in-vocabulary ``word`` and of each OOV word shape (``value``)."""
    # Map-side aggregation leaves about one shuffled row for every few words.
    estimated_rows = total_text_bytes(texts) // _TALLY_BYTES
    num_buckets = bucket_count(estimated_rows)

    def count_chunk_words(chunk: pa.StructArray) -> Columns:
        words, languages, keys = _extract_words(chunk)
        keys, indices, counts = summed_by_hash(
            [keys, np.arange(len(keys)), np.ones_like(keys)]
        )
        return [keys, languages[indices], _word_shapes(words, indices), counts]

    def combine_and_bucket(words: Columns) -> Columns:
        keys, languages, *other_columns = summed_by_hash(words)
        return [assign_buckets(keys, num_buckets), languages, *other_columns, keys]

    def merge_counts(batches: Iterable[Columns]) -> Iterator[Columns]:
        words = ([keys, *other_columns] for _, *other_columns, keys in batches)
        keys, languages, shapes, counts = totals(words, summed_by_hash)
        in_vocab = counts >= word_count
        yield summed(
            [languages * in_vocab, keys * in_vocab, shapes * ~in_vocab, counts]
        )

    blocks = flat_map_texts(
        texts,
        count_chunk_words,
        block_output(grouped=1, hashed=True).after(combine_and_bucket),
    )
    merged = cogroup_buckets(
        [blocks],
        merge_counts,
        estimated_rows,
        row_output(language="long", key="long", shape="long", n="long"),
    )
    in_vocab = col("shape") == 0
    group_keys = when(in_vocab, struct("language", "key")).alias("word"), when(
        ~in_vocab, col("shape")
    ).alias("value")
    return merged.groupBy(*group_keys).agg(F.sum("n").alias("n"))


def _build_vocabulary(
    texts: DataFrame, word_count: int
) -> tuple[DataFrame, BucketLayout]:
    """Return the vocabulary, with ids assigned by descending frequency, and a bucket layout for the symbol counts."""
    symbols = _count_symbols(texts, word_count)
    symbols, metrics = materialize_step_with_metrics(
        symbols, tokens=zeroifnull(F.sum("n"))
    )
    words = symbols.filter("word IS NOT NULL").selectExpr("word.*", "n", "-n AS rarity")
    words = number_rows(words, [], ["rarity", "key"], "rank")
    words = materialize_step(
        words.select(
            "language", "key", "n", (col("rank") + FIRST_WORD_ID - 1).alias("value")
        )
    )
    top_symbols = (
        union_by_name([symbols.filter("word IS NULL"), words])
        .filter(col("value") < 2**16)
        .select("value", "n")
    )
    return words, BucketLayout.of(
        metrics["tokens"],
        *(column.to_numpy() for column in top_symbols.toArrow().columns),
        _NUM_SHARDS,
    )


def _count_ngrams(layout: BucketLayout, ngrams: Columns) -> Columns:
    """Count each distinct n-gram and return the columns ``[bucket, *ngram, count]``."""
    *ngrams, counts = count_distinct_rows(ngrams)
    return [_assign_ngram_buckets(layout, ngrams), *ngrams, counts]


def _merge_and_write_counts(
    blocks: DataFrame,
    layout: BucketLayout,
    length: int,
    num_rows: int,
    path: str | None = None,
) -> DataFrame:
    """Merge blocks of partial counts and write the result.

    Each bigram is replicated to every bucket that may hold n-grams ending in it.
    """

    def merge_counts(batches: Iterable[Columns]) -> Iterator[Columns]:
        *ngrams, counts = totals(
            (batch[1:] for batch in batches), partial(summed, merging=True)
        )
        bucket = _assign_ngram_buckets(layout, ngrams)
        widths = layout.width(ngrams[1])
        yield [bucket, *ngrams, counts]
        for replica in range(1, widths.max() if length == 2 else 1):
            yield [
                column[widths > replica]
                for column in ((bucket + replica) % layout.buckets, *ngrams, counts)
            ]

    return materialize_blocks(
        cogroup_buckets(
            [blocks], merge_counts, num_rows, block_output(ordered=length + 1)
        ),
        path,
    )


def _count_shard(
    texts: DataFrame,
    vocab_index: HashIndex,
    layout: BucketLayout,
    order: int,
    shard: int,
) -> DataFrame:
    """Count the distinct passages that each n-gram occurs in, for one shard of the buckets."""
    estimated_rows = layout.tokens // layout.shares
    in_shard = np.arange(layout.buckets) % layout.shares == shard

    def extract_occurrences(chunk: pa.StructArray) -> Columns:
        words, *tokens = _tokenize_chunk(chunk, vocab_index)
        ngrams = _build_ngrams(*tokens, order)
        buckets = _assign_ngram_buckets(layout, ngrams)
        indices = np.flatnonzero(in_shard.take(buckets))
        ngrams = [column[indices] for column in ngrams]
        passages = _hash_passages(words, indices, ngrams)
        buckets, unique_idx = _assign_dedup_buckets(
            layout, ngrams, buckets[indices], passages
        ), first_occurrence_indices(passages)
        return [column[unique_idx] for column in (buckets, *ngrams, passages)]

    def deduplicate_and_count(batches: Iterable[Columns]) -> list[Columns]:
        # Release each column as it is copied, so that no row is held in memory twice.
        deduped = []
        for batch in rebatch(batch[1:] for batch in batches):
            batch = [
                np.concatenate([deduped.pop(0), batch.pop(0)])
                for _ in range(len(deduped))
            ] or batch
            unique_idx = first_occurrence_indices(batch[-1])
            deduped = [batch.pop(0)[unique_idx] for _ in range(len(batch))]
        del deduped[-1]
        return [_count_ngrams(layout, deduped)]

    occurrences = flat_map_texts(
        texts, extract_occurrences, block_output(grouped=2, hashed=True)
    )
    path = new_run_path(texts.sparkSession, "step")
    with scratch_space(texts.sparkSession):
        # Materialize separately, so that the passages' shuffle files are removed before the counts are merged.
        partial_counts = materialize_blocks(
            cogroup_buckets(
                [occurrences], deduplicate_and_count, estimated_rows, block_output()
            )
        )
        return _merge_and_write_counts(
            partial_counts, layout, order, estimated_rows, path
        )


def _drop_bigram_replicas(layout: BucketLayout, rows: Columns) -> Columns:
    """Return the stored n-grams and their counts, without bigram replicas or the bucket column."""
    buckets, *ngrams, _ = rows
    is_primary = (
        buckets == _assign_ngram_buckets(layout, ngrams)
        if len(ngrams) == 3
        else slice(None)
    )
    return [column[is_primary] for column in rows[1:]]


def _continuation_counts(
    blocks: DataFrame, layout: BucketLayout, length: int
) -> DataFrame:
    """Count the distinct symbols that precede each n-gram of ``length``, given the blocks of the next higher order."""

    def count_suffixes(rows: Columns) -> Columns:
        ngrams = _drop_bigram_replicas(layout, rows)[:-1]
        return _count_ngrams(layout, [*ngrams[:length], ngrams[-1]])

    return _merge_and_write_counts(
        flat_map_blocks(blocks, count_suffixes, block_output()),
        layout,
        length,
        layout.tokens // 4,
    )


def _histogram(blocks: DataFrame, layout: BucketLayout, length: int) -> dict[int, int]:
    """Return the number of n-grams with each count.

    Only bigrams are replicated, so only they need their symbols read to filter out the replicas.
    """
    if length != 2:
        return dict(last_column_histogram(blocks).collect())

    def compute_histogram(rows: Columns) -> Columns:
        return list(
            np.unique(_drop_bigram_replicas(layout, rows)[-1], return_counts=True)
        )

    return dict(
        flat_map_blocks(blocks, compute_histogram, row_output(n="long", grams="long"))
        .groupBy("n")
        .sum("grams")
        .collect()
    )


def _ngrams_above_count(
    blocks: DataFrame, layout: BucketLayout, length: int, threshold: int = 0
) -> DataFrame:
    """Unpack the n-grams whose count ``n`` exceeds ``threshold`` into regular rows."""

    def filter_by_count(rows: Columns) -> Columns:
        rows = _drop_bigram_replicas(layout, rows)
        return [column[rows[-1] > threshold] for column in rows]

    return flat_map_blocks(
        blocks,
        filter_by_count,
        row_output(
            **dict.fromkeys(["language", *_symbol_column_names(length), "n"], "long")
        ),
    )


def _estimate_unigrams(
    counts: DataFrame, words: DataFrame, discount: list[float]
) -> tuple[DataFrame, DataFrame]:
    """Estimate the ``probability`` of each unigram and the ``backoff`` weight of each language."""
    row_discount = element_at(lit(discount), least("n", lit(3)).cast("int"))
    total = F.sum("n")
    languages = counts.groupBy("language").agg(
        total.alias("total"), (F.sum(row_discount) / total).alias("backoff")
    )
    languages = materialize_step(languages)
    probability = (col("n") - row_discount) / col("total") + col("backoff") * col(
        "lower"
    )
    unigrams = _with_uniform_prior(counts, words).join(languages, "language")
    return materialize_step(
        unigrams.select(*counts.columns, probability.alias("probability"))
    ), languages.drop("total")


def _broadcast_probabilities(probs_df: DataFrame) -> Broadcast[HashArrays]:
    """Broadcast probabilities keyed by n-gram hash. Executors compute the hashes, so only two columns are collected."""
    arrays = build_hash_arrays(
        *(column.to_numpy() for column in probs_df.toArrow().columns)
    )
    return probs_df.sparkSession.sparkContext.broadcast(arrays)


def fit_kneser_ney(
    docs: DataFrame, order: int = 3, word_count: int = 50, head_rows: int = HEAD_ROWS
) -> KneserNey:
    """Fit a model on ``text``, per ``lang`` if that column exists.

    A null text is treated as empty, and a null ``lang`` as a separate language. A word enters a language's
    vocabulary if it occurs there at least ``word_count`` times. A language with no training rows gets a uniform
    distribution. At most ``head_rows`` words, unigrams and n-grams each are broadcast, which does not affect results.
    """
    if order < 1:
        raise ValueError("an n-gram needs at least one symbol")
    spark, texts = docs.sparkSession, _with_language(docs).select("language", "text")
    with short_lived_shuffles(spark):
        words, layout = _build_vocabulary(texts, word_count)
        vocabulary = split_table(words, head_rows)
        texts, vocab_index = vocabulary.supply(
            texts, _vocabulary_lookup_keys
        ), HashIndex(vocabulary.head)
        counts = [
            union_by_name(
                _count_shard(texts, vocab_index, layout, order, shard)
                for shard in range(layout.shares)
            )
        ]
        for length in range(order - 1, 0, -1):
            counts.insert(0, _continuation_counts(counts[0], layout, length))
        histograms = [
            _histogram(blocks, layout, length)
            for length, blocks in enumerate(counts, 1)
        ]
        discounts_by_order = [
            discounts(*(histogram.get(k, 0) for k in (1, 2, 3, 4)))
            for histogram in histograms
        ]

        unigrams, languages = _estimate_unigrams(
            _ngrams_above_count(counts[0], layout, 1), words, discounts_by_order[0]
        )
        common = unigrams.filter(most_frequent_filter(unigrams, head_rows)[0]).select(
            "language", "s0", "probability"
        )
        common = _broadcast_probabilities(
            flat_map_rows(
                common,
                lambda rows: [_hash_rows(rows[:-1]), rows[-1]],
                _KEY_VALUE_OUTPUT,
            )
        )
        tables = _NgramTables(
            words,
            unigrams,
            languages,
            common,
            counts[1:],
            discounts_by_order[1:],
            layout,
        )
        head = (
            _broadcast_probabilities(
                tables.frequent(head_threshold(histograms[-1], head_rows))
            )
            if order > 1
            else common
        )
    return KneserNey(words, vocabulary, tables, head)
