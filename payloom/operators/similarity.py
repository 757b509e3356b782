"""An exact self-join of texts on edit distance that does not compare all pairs of a block.

Cut a text into one more segment than there may be edits, and any text near it holds one of those
segments unchanged, close to the same place (Li et al., "Pass-Join", 2011). So only texts that share a
segment are compared. Where many do, say a common first name, what is left of them without that segment
must again be near, and the crowded bucket is split by the same rule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.columns import case_by_key
from payloom.operators.joins import lookup, union_all
from payloom.session import shuffle_partitions
from payloom.sources.scratch import materialize, materialize_with_count

# A bucket with more texts than this is split further.
MAX_BUCKET_TEXTS = 100

# After this many splits the texts of a bucket are nearly alike, and are compared however many they are.
_MAX_SPLITS = 5


def find_similar_texts(
    rows: DataFrame,
    blocks: Sequence[str],
    column: str,
    max_edits: int,
    crowded: int = MAX_BUCKET_TEXTS,
) -> DataFrame:
    """Each pair of different texts in the same block that are at most `max_edits` edits apart, once.

    Returns the block columns, `text_a`, `text_b` and `distance`. Edits count code points.
    """
    entries = materialize(
        _split_buckets(
            _initial_entries(rows, blocks, column, max_edits), blocks, max_edits
        )
    )
    settled = []
    for _ in range(1, _MAX_SPLITS):
        sizes = entries.filter("is_anchor").groupBy("bucket").count()
        too_full, count = materialize_with_count(
            sizes.filter(F.col("count") > crowded).select("bucket")
        )
        if count == 0:
            break
        settled.append(lookup(entries, too_full, ["bucket"], "left_anti"))
        unsettled = lookup(entries, too_full, ["bucket"], "left_semi").distinct()
        entries = materialize(_split_buckets(unsettled, blocks, max_edits))
    return _compare_candidates(union_all([*settled, entries]), blocks, max_edits)


def _initial_entries(
    rows: DataFrame, blocks: Sequence[str], column: str, max_edits: int
) -> DataFrame:
    """Each distinct text once for every number of characters by which a partner may be `shorter`.

    An anchor is an entry that stands for the text itself; the others stand for what a partner might be.
    """
    length = F.length("text")
    shorter = F.col("shorter")
    return (
        rows.select(*blocks, F.col(column).alias("text"))
        .dropna()
        .distinct()
        .withColumn(
            "shorter",
            F.explode(F.sequence(F.lit(0), F.least(F.lit(max_edits), length))),
        )
        .withColumns({"rest": F.col("text"), "is_anchor": shorter == 0})
        .withColumn("bucket", F.xxhash64(*blocks, length - shorter))
    )


def _segment_placements(shorter: int, max_edits: int) -> Column:
    """Each segment of a shorter partner with every shift at which it may lie in the longer text.

    Some unchanged segment has no more edits before it than segments, and likewise after it. That bounds
    how far it can have shifted.
    """
    placements = [
        F.struct(F.lit(segment).alias("segment"), F.lit(shift).alias("shift"))
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shorter - shift) <= max_edits - segment
    ]
    return F.array(*placements)


def _split_buckets(
    entries: DataFrame, blocks: Sequence[str], max_edits: int
) -> DataFrame:
    """Move each entry to one bucket per placement, and take that segment out of its `rest`."""
    segments = max_edits + 1
    segment, shift, start, stop = map(F.col, ("segment", "shift", "start", "stop"))
    partner_length = F.length("rest") - F.col("shorter")
    placements = case_by_key(
        "shorter",
        {
            shorter: _segment_placements(shorter, max_edits)
            for shorter in range(segments)
        },
    )
    return (
        entries.select("*", F.inline(placements))
        .withColumns(
            {
                "start": (partner_length * segment / segments).cast("int") + shift,
                "stop": (partner_length * (segment + 1) / segments).cast("int") + shift,
            }
        )
        .filter("start >= 0 AND stop <= length(rest)")
        .select(
            *blocks,
            "text",
            "shorter",
            F.concat(F.left("rest", start), F.substr("rest", stop + 1)).alias("rest"),
            (F.col("is_anchor") & (shift == 0)).alias("is_anchor"),
            F.xxhash64(
                "bucket", segment, F.substr("rest", start + 1, stop - start)
            ).alias("bucket"),
        )
    )


def _compare_candidates(
    entries: DataFrame, blocks: Sequence[str], max_edits: int
) -> DataFrame:
    """Measure each pair that meets in a bucket, once however many buckets it shares."""
    anchors = entries.filter("is_anchor").select(
        "bucket", *blocks, F.col("text").alias("text_a")
    )
    visitors = entries.select(
        "bucket", *blocks, "shorter", F.col("text").alias("text_b")
    )
    pair = [*blocks, "text_a", "text_b"]
    return (
        lookup(visitors, anchors, ["bucket", *blocks], "inner")
        .filter("shorter > 0 OR text_a < text_b")
        .repartition(shuffle_partitions(entries.sparkSession), *pair)
        .groupBy(*pair)
        # Stated on an aggregate, so that the test below is not moved ahead of the grouping.
        .agg(F.levenshtein(F.first("text_a"), "text_b", max_edits).alias("distance"))
        .filter("distance >= 0")
    )
