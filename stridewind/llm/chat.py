"""Chat formatting by prefix-target expansion: one training example for every assistant turn.

An example contains all turns up to and including that reply, and the loss mask covers only the reply's text.
Turns are formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. Every control token begins with ``<|``, so roles and
texts are escaped by inserting a backslash between those two characters, in addition to any already there.
This prevents turn injection, is reversible, and leaves all other text unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ROLE_BREAK = "<|newline|>"
ASSISTANT = "assistant"

_STRIPE_TURNS = 32


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _written(turn: Column) -> Column:
    return concat(lit(TURN_START), turn["role"], lit("\n"), turn["text"], lit(TURN_END))


def parse_turns(example: Column) -> Column:
    """Parse a formatted example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(formatted_turn: Column) -> Column:
        role = substring_index(formatted_turn, "\n", 1)
        text = substr(formatted_turn, length(role) + 2)
        role = replace(
            substr(role, lit(len(TURN_START) + 1)), lit(ROLE_BREAK), lit("\n")
        )
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(example, re.escape(TURN_END)), ""), parse_turn)


def _build_transcripts(turns: DataFrame) -> DataFrame:
    """Collect each conversation's escaped ``turns`` in order. The array holds no more data than its last example."""
    role, text = (
        coalesce(column, lit("")).alias(column) for column in ("role", "text")
    )
    sorted_turns = sort_array(collect_list(struct(isnull("turn"), "turn", role, text)))

    def escape_turn(turn: Column) -> Column:
        escaped_role = replace(escape(turn["role"]), lit("\n"), lit(ROLE_BREAK))
        return struct(escaped_role.alias("role"), escape(turn["text"]).alias("text"))

    return turns.groupBy("conv_id").agg(
        transform(sorted_turns, escape_turn).alias("turns")
    )


def _split_into_stripes(transcripts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split transcripts into stripes, returning separate DataFrames for short and long conversations.

    A stripe is a row covering the examples that end in a range of turns after ``skipped``. Output size is quadratic in
    conversation length, so long conversations are repartitioned to avoid skew. Short ones are not shuffled again.
    """
    with_counts = transcripts.withColumn("total", size("turns"))
    stripe_offsets = explode(sequence(lit(0), col("total") - 1, lit(_STRIPE_TURNS)))
    long_stripes = with_counts.filter(col("total") > _STRIPE_TURNS).withColumn(
        "skipped", stripe_offsets
    )
    long_stripes = long_stripes.withColumn(
        "turns", F.slice("turns", 1, col("skipped") + _STRIPE_TURNS)
    )
    num_partitions = transcripts.sparkSession.sparkContext.defaultParallelism
    short_stripes = with_counts.filter(col("total") <= _STRIPE_TURNS).withColumn(
        "skipped", lit(0)
    )
    return short_stripes, long_stripes.repartition(num_partitions, "conv_id", "skipped")


def _build_examples(stripes: DataFrame) -> DataFrame:
    prefix_lengths = explode(sequence(col("skipped") + 1, size("turns")))
    prefixes = stripes.withColumn("n_turns", prefix_lengths)
    target = element_at("turns", col("n_turns"))
    is_trainable = target["role"] == ASSISTANT
    is_last = col("n_turns") == col("total")
    examples = prefixes.filter(is_trainable | is_last).select(
        "conv_id",
        "n_turns",
        array_join(transform(F.slice("turns", 1, col("n_turns")), _written), "").alias(
            "text"
        ),
        when(is_trainable, length(target["text"])).otherwise(0).alias("reply_chars"),
        is_trainable.alias("trainable"),
        is_last.alias("is_last"),
    )
    loss_end = length("text") - len(TURN_END)
    return examples.withColumns(
        {"loss_start": loss_end - col("reply_chars"), "loss_end": loss_end}
    ).drop("reply_chars")


def expand_conversations(turns: DataFrame) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has ``conv_id``, ``n_turns``, ``text`` and a loss mask spanning ``[loss_start, loss_end)``
    in code points. A conversation that does not end in an assistant turn gets an extra example, which is not
    ``trainable`` and has an empty mask, so the example marked ``is_last`` always contains every turn.

    Null roles and texts are treated as empty strings, and long texts are not truncated. Rows are sorted by turn
    (nulls last), then role, then text. Duplicate rows become repeated turns, and rows with a null ``conv_id`` form
    a single conversation. Empty input produces empty output, and other columns are ignored.
    """
    short_examples, long_examples = map(
        _build_examples, _split_into_stripes(_build_transcripts(turns))
    )
    return short_examples.union(long_examples)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse formatted examples and compute per-conversation digests of the turns and the text under the loss mask."""
    loss_text = unescape(
        substr("text", col("loss_start") + 1, col("loss_end") - col("loss_start"))
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed = examples.withColumn(
        "turns", when(col("is_last"), parse_turns(col("text")))
    ).select(
        "conv_id",
        array_size("turns").cast("long").alias("turns_read"),
        sha2(array_join(lines, ""), 256).alias("digest"),
        struct("n_turns", loss_text.alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    replies = array_join(sort_array(collect_list("reply"))["text"], "")
    return parsed.groupBy("conv_id").agg(
        F.max("turns_read").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.sum(length("reply.text")).alias("loss_chars"),
        sha2(replies, 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Run :func:`audit_examples` on :func:`expand_conversations` output, reshuffling only long conversations' replies."""
    short_examples, long_examples = map(
        _build_examples, _split_into_stripes(_build_transcripts(turns))
    )
    return audit_examples(short_examples).union(audit_examples(long_examples))
