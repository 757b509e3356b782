"""Corpus token counts and context-length truncation statistics, derived from one exact length histogram.

A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths, so the histogram is comparatively small. Once
it is materialized, every statistic below can be computed without rescanning the text.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.llm.bpe import BytePairCodec, encode_documents
from payloom.operators.ordered import amount_slices, running_total
from payloom.sources.scratch import materialize


def length_histogram(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Count documents (`n_docs`) by encoded length (`n_tokens`).

    Every row is counted in full, including duplicates and rows with a null ID. Null text has length 0. Other
    columns are ignored, and empty input produces an empty histogram.
    """
    lengths = encode_documents(documents, codec, outputs=())
    return materialize(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums and truncation statistics to the histogram, treating each length as a context limit.

    `docs_at_least` and `tokens_at_least` are totals over documents of at least that length. `truncated_tokens`
    is the number of tokens remaining after truncating every document to that length, and `quantile` is the
    fraction of documents that fit without truncation. `total_docs` and `total_tokens` are the same in all rows.
    """
    length = F.col("n_tokens")
    n_docs = F.col("n_docs")
    sums = histogram.select(
        length,
        n_docs,
        (-length).alias("longest_first"),
        (length * n_docs).alias("tokens"),
    )
    for value_col, unit in (("n_docs", "docs"), ("tokens", "tokens")):
        sums = running_total(
            sums, [], "longest_first", amount_slices("longest_first"), value_col
        )
        sums = sums.withColumnsRenamed(
            {"running": f"{unit}_at_least", "group_total": f"total_{unit}"}
        )
    shorter_doc_tokens = F.col("total_tokens") - F.col("tokens_at_least")
    return sums.select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        (shorter_doc_tokens + length * F.col("docs_at_least")).alias(
            "truncated_tokens"
        ),
        (_docs_at_most() / F.col("total_docs")).alias("quantile"),
        "total_docs",
        "total_tokens",
    )


def truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `kept_tokens`, `lost_tokens` and `truncated_docs` for each `context_limit`."""

    def build_totals_expr(limit: int) -> Column:
        n_docs, n_tokens = (
            F.coalesce(F.max(F.when(F.col("n_tokens") > limit, F.col(name))), F.lit(0))
            for name in ("docs_at_least", "tokens_at_least")
        )
        lost_tokens = n_tokens - limit * n_docs
        return F.struct(
            F.lit(limit).cast("long").alias("context_limit"),
            (F.coalesce(F.max("total_tokens"), F.lit(0)) - lost_tokens).alias(
                "kept_tokens"
            ),
            lost_tokens.alias("lost_tokens"),
            n_docs.alias("truncated_docs"),
        )

    return profile.agg(
        F.array(*map(build_totals_expr, limits)).alias("answers")
    ).select(F.inline("answers"))


def length_quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest length (`n_tokens`) that covers each given fraction (`share`) of the documents.

    The length is null if there are no documents.
    """

    def build_quantile_expr(probability: float) -> Column:
        meets_quantile = _docs_at_most() >= F.col("total_docs") * Decimal(
            str(probability)
        )
        length = F.min(F.when(meets_quantile, F.col("n_tokens")))
        return F.struct(
            F.lit(float(probability)).alias("share"), length.alias("n_tokens")
        )

    return profile.agg(
        F.array(*map(build_quantile_expr, probabilities)).alias("answers")
    ).select(F.inline("answers"))


def _docs_at_most() -> Column:
    return F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
