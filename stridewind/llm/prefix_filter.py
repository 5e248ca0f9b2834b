"""Exact set similarity search across components, using prefix, positional and bitmap filters.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008). With shingles
sorted by ascending frequency, the overlap of two sets is bounded by the shorter suffix starting at their first
shared shingle. Boilerplate passages sort last, so they generate no candidate pairs on their own.

Variants of the same template pass those filters even if no two are similar. A bitmap filter (Sandes, Teodoro
and Melo, "Bitmap Filter", 2020) prunes them inside the join, so their pairs are never materialized.
None of the filters produces false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from stridewind.operators.joins import prepare_lookup
from stridewind.storage import materialize_step

SETS_PER_TILE = 1024
_BITMAP_COLUMNS = [f"bits_{word}" for word in range(32)]


def meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    """Check whether sets with the given sizes and overlap have a Jaccard similarity of at least ``percent``."""
    return 100 * overlap.cast("long") >= percent * (
        size.cast("long") + other_size - overlap
    )


def _explode_shingles(sets: DataFrame) -> DataFrame:
    sets_with_size = sets.select(
        "row",
        "doc_id",
        "component",
        F.size("shingles").cast("long").alias("size"),
        "shingles",
    )
    return materialize_step(
        sets_with_size.withColumn("shingle", explode("shingles")).drop("shingles")
    )


def _prefixes(shingles: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix: the shingles that could be the first it shares with a similar set."""
    shared_counts = prepare_lookup(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("row").orderBy(desc("count"), "shingle")
    ranked = shingles.join(shared_counts, "shingle").withColumn(
        "remaining", row_number().over(frequency_window).cast("long")
    )
    return materialize_step(
        ranked.filter(100 * col("remaining") >= percent * col("size")).drop("count")
    )


def _filter_candidate_prefixes(prefixes: DataFrame, percent: int) -> DataFrame:
    """Keep prefix rows that could match across components. ``outsider`` flags rows outside the shingle's largest component."""
    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("members"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("components"),
        F.max(struct("members", "component"))["component"].alias("largest"),
        F.min("size").alias("smallest"),
    )
    candidates = prefixes.join(
        prepare_lookup(shingle_stats.filter("components > 1")), "shingle"
    ).filter(
        meets_jaccard_threshold(col("remaining"), col("size"), col("smallest"), percent)
    )
    return candidates.select(
        *prefixes.columns, (col("component") != col("largest")).alias("outsider")
    )


def _build_bitmaps(shingles: DataFrame) -> DataFrame:
    """Build a bitmap per set. Each shingle flips one bit, so Hamming distance is at most the symmetric difference size."""
    bit_positions = shingles.select(
        "row",
        pmod(xxhash64("shingle"), lit(64 * len(_BITMAP_COLUMNS)))
        .cast("int")
        .alias("bit"),
    )
    masks = (
        expr(f"if(bit >> 6 = {word}, shiftleft(1L, bit & 63), 0L)")
        for word in range(len(_BITMAP_COLUMNS))
    )
    return bit_positions.groupBy("row").agg(
        *(bit_xor(mask).alias(name) for mask, name in zip(masks, _BITMAP_COLUMNS))
    )


def _join_in_tiles(
    candidates: DataFrame, bitmaps: DataFrame, sets_per_tile: int
) -> DataFrame:
    """Join each ``outsider`` row to every set with the same shingle, prefixing right-side columns with ``other_``.

    To limit skew, each shingle's left side is hashed into ``band`` buckets and its right side into ``lane`` buckets.
    Each (shingle, band, lane) join key has about ``sets_per_tile`` sets per side, however frequent the shingle is.
    """
    bucket_counts = candidates.groupBy("shingle").agg(
        ceil(count_if("outsider") / sets_per_tile).alias("bands"),
        ceil(count("*") / sets_per_tile).alias("lanes"),
    )
    join_input = materialize_step(
        candidates.join(
            prepare_lookup(bucket_counts.filter("bands > 0")), "shingle"
        ).join(bitmaps, "row")
    )
    # There are no nulls, but marking columns non-nullable keeps the join's generated code small enough for the JVM to compile.
    join_input = join_input.fillna(0)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = df.withColumn(salt_col, pmod(xxhash64("row"), col(f"{salt_col}s")))
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
        )

    column_mapping = {
        name: f"other_{name}" for name in join_input.columns if name != "shingle"
    }
    right = salt_and_replicate(join_input, "lane", "band").withColumnsRenamed(
        column_mapping
    )
    return salt_and_replicate(join_input.filter("outsider"), "band", "lane").join(
        right.hint("merge"), ["shingle", "band", "lane"]
    )


def pairs_across_components(
    sets: DataFrame, percent: int, sets_per_tile: int = SETS_PER_TILE
) -> DataFrame:
    """Return candidate pairs (``low``, ``high``) that cover all similar sets in different components.

    ``sets`` has a unique ``row``, plus ``doc_id``, ``component`` and ``shingles``. For each shingle, members of its
    largest component are not paired with each other, so a large near-duplicate cluster generates no internal pairs.
    """
    shingles = _explode_shingles(sets)
    joined = _join_in_tiles(
        _filter_candidate_prefixes(_prefixes(shingles, percent), percent),
        _build_bitmaps(shingles),
        sets_per_tile,
    )
    size = col("size")
    other_size = col("other_size")
    id_cols = ("doc_id", "other_doc_id")
    hamming_distance = expr(
        " + ".join(f"bit_count({name} ^ other_{name})" for name in _BITMAP_COLUMNS)
    )
    candidate_pairs = (
        joined.filter(
            "component <> other_component AND (row < other_row OR NOT other_outsider)"
        )
        .filter(
            meets_jaccard_threshold(
                least("remaining", "other_remaining"), size, other_size, percent
            )
        )
        .filter(
            (100 + percent) * hamming_distance <= (100 - percent) * (size + other_size)
        )
    )
    return candidate_pairs.select(
        least(*id_cols).alias("low"), greatest(*id_cols).alias("high")
    )
