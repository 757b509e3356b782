"""Mix sources to target weights using systematic sampling.

All documents in a source have the same expected number of copies. The sampler takes the cumulative sum of
these expectations per source, adds one random offset, and emits a document once for each integer in its
interval of the sum. Each copy count is therefore the expectation rounded down or up, and is unbiased.
Documents are ordered by size, so a source deviates from its target by less than its largest document's size.

The steps are `compute_document_sizes`, `compute_source_targets`, `plan_mix` and `apply_mix`. Each returns
empty output for empty input and ignores columns it does not reference.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.operators.joins import lookup
from payloom.operators.ordered import running_total_by_range
from payloom.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sum expected copies as decimals with scale 12 so that adjacent intervals share exactly the same boundary.
_RATE_TYPE = "decimal(18, 12)"


def compute_document_sizes(documents_df: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `source`, `size` (word count) and `fingerprint` per row. Null text has size 0."""
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return materialize(
        documents_df.select(
            "doc_id", "source", word_count.alias("size"), _fingerprint()
        )
    )


def assign_cyclic_weights(
    sizes_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sort_key = F.struct(F.col("source").isNull().alias("is_null"), "source")
    cycle_index = ((F.col("running") - 1) % len(weight_cycle)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weight_cycle]), cycle_index)
    return _with_row_number(sizes_df.select("source").distinct(), [], sort_key).select(
        "source", weight.alias("weight")
    )


def compute_source_targets(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    *,
    budget: float = 1.0,
    max_epochs: float = 3.0
) -> DataFrame:
    """Return the `source_size` and `target` word counts for each `source`.

    Allocates `budget` times the total word count in proportion to `weight`. Each target is capped at
    `max_epochs` times the source size, and the excess is redistributed to any sources below their cap. Null is
    a regular source. Sources without a positive weight get 0, and multiple weights for a source are summed.
    """
    combined_df = sizes_df.select("source", "size").unionByName(
        weights_df.select("source", "weight").filter("weight > 0"),
        allowMissingColumns=True,
    )
    aggregates = F.sum("size").alias("source_size"), F.sum("weight").cast(
        "double"
    ).alias("weight")
    sources_df = materialize(
        combined_df.groupBy("source").agg(*aggregates).filter("source_size IS NOT NULL")
    )
    weight = F.coalesce("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)

    # Water-filling: raise the level (words per unit of weight) until no additional source reaches its cap.
    level, prev_capped_count = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        words_per_weight = F.try_divide(
            remaining_budget, F.sum(F.when(~is_capped, weight))
        )
        next_level, capped_count = sources_df.agg(
            words_per_weight, F.count_if(is_capped)
        ).first()
        if next_level is None or capped_count == prev_capped_count:
            return sources_df.select(
                "source", "source_size", F.least(weight * level, cap).alias("target")
            )
        level = max(level, next_level)
        prev_capped_count = capped_count


def plan_mix(sizes_df: DataFrame, targets_df: DataFrame, *, seed: int = 0) -> DataFrame:
    """Add the source's `source_size` and `target`, and the number of `copies` to emit, to each row.

    The plan is deterministic given the rows and the seed, which also breaks ties on document size. Rows with
    the same ID, source and text are sampled as one unit and each get its copy count; null IDs are treated like
    any other ID. Documents with no words contribute nothing to a target and are never sampled.
    """
    units_df = sizes_df.groupBy(*sizes_df.columns).agg(F.count("*").alias("rows"))
    word_count = F.col("size") * F.col("rows")
    tiebreaker = F.xxhash64("fingerprint", F.lit(seed))
    ranked_df = _with_row_number(
        units_df,
        ["source"],
        F.struct(word_count.alias("words"), tiebreaker.alias("draw"), "doc_id"),
    )

    sampling_rate = F.try_divide("target", "source_size").cast(_RATE_TYPE)
    offset = (
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(10**12)) / 10**12
    ).cast(_RATE_TYPE)
    interval_end = F.col("running").cast("decimal(16, 0)") * sampling_rate + offset
    copies = F.when(
        F.col("size") > 0, F.floor(interval_end) - F.floor(interval_end - sampling_rate)
    ).otherwise(0)
    plan_df = lookup(
        ranked_df, targets_df, ["source"], null_safe=True, keyed_like=sizes_df
    )
    plan_df = plan_df.withColumn("copies", copies.cast("long")).withColumn(
        "row", _explode_sequence("rows")
    )
    return plan_df.select(*sizes_df.columns, "source_size", "target", "copies")


def apply_mix(documents_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Emit each document row the planned number of times, with all columns unchanged."""
    join_keys = ["doc_id", "fingerprint"]
    copy_counts_df = materialize(
        plan_df.filter("copies > 0").select(*join_keys, "copies").distinct()
    )
    keyed_df = documents_df.select("doc_id", _fingerprint(), F.struct("*").alias("row"))
    sampled_df = lookup(keyed_df, copy_counts_df, join_keys, "inner", null_safe=True)
    return sampled_df.select("row", _explode_sequence("copies")).select("row.*")


def _with_row_number(
    df: DataFrame, group_cols: Sequence[str], sort_key: Column
) -> DataFrame:
    """Add `running`, the 1-based row number within each group. Large groups are split across tasks."""
    return running_total_by_range(
        df.withColumns({"order": sort_key, "one": F.lit(1)}), group_cols, "order", "one"
    )


def _fingerprint() -> Column:
    return F.xxhash64(
        "doc_id", F.isnull("source"), "source", F.isnull("text"), "text"
    ).alias("fingerprint")


def _explode_sequence(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(1).cast("long"), F.col(count_col)))
