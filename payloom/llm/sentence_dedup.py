"""Corpus-wide deduplication of runs of consecutive sentences.

Each run is hashed to 128 bits. One aggregation finds the lowest document ID per hash, and each document is
then joined with the hashes that first occur in it; all its other runs are duplicates. No later step is keyed
by hash, so a passage shared by most documents does not create a hot key.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_offsets,
    run_bounds,
    build_span_lists,
)
from payloom.llm.batches import Columns, compute_columns
from payloom.llm.tables import valid_text

# A sentence ends at a newline, a full-width terminator, or a terminator followed by optional closing quotes
# or brackets and then whitespace.
_SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])|["')\]”’»]*\s)\s*""")


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for deduplicating a run of consecutive sentences.

    A run qualifies if it has at least `sentences` sentences and `min_chars` characters, or at least
    `long_chars` characters in any number of sentences. `min_chars` excludes short runs, such as a few
    one-word sentences, that repeat by chance.
    """

    sentences: int = 3
    min_chars: int = 50
    long_chars: int = 150


@dataclass(frozen=True)
class _SentenceBatch:
    """Sentence offsets and hashed sentence runs for a batch of texts."""

    texts: list[str | None]
    # Start and stop offsets of the sentences in each text, including trailing whitespace.
    starts: RaggedArray
    stops: np.ndarray
    # Per run: first sentence index, exclusive end index, row index, and the two halves of its hash.
    firsts: np.ndarray
    afters: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray
    new_in_text: np.ndarray


def remove_repeated_sentences(
    documents: DataFrame, rule: SpanRule = SpanRule(), *, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove sentence runs that also occur in a document with a lower ID or earlier in the same text.

    Returns one row per input row: `doc_id`, the `carry` columns, `n_sentences`, `n_removed`, `spans` (the
    removed ranges, as character offsets `start` and `stop`) and the remaining `text`. Runs are compared on
    the original input and must match exactly, ignoring whitespace between sentences.

    Null text stays null, and long text is not truncated. Rows with the same ID are not deduplicated against
    each other, and a row with a null ID is deduplicated only against itself. Invalid UTF-8 is replaced with
    U+FFFD. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(
        "doc_id", valid_text(), F.struct("doc_id", *carry).alias("row")
    )
    hashed = compute_columns(
        texts.select("doc_id", "text").filter("doc_id IS NOT NULL"),
        partial(_hash_sentence_runs, rule=rule),
        "high array<long>, low array<long>",
    )
    first_seen_hashes = (
        hashed.select("doc_id", F.inline(F.arrays_zip("high", "low")))
        .groupBy("high", "low")
        .agg(F.min("doc_id").alias("doc_id"))
        # A document's hashes are spread across partitions, so map-side aggregation would not help.
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("low").alias("first_for"))
        .withColumnRenamed("doc_id", "owner")
    )
    # Salt null IDs to avoid join skew. This is safe because those rows ignore the join result.
    salted_id = (-1 - F.spark_partition_id()).cast(texts.schema["doc_id"].dataType)
    keyed = texts.withColumn("owner", F.coalesce("doc_id", salted_id))
    deduped = compute_columns(
        keyed.join(first_seen_hashes.hint("merge"), "owner", "left"),
        partial(_remove_duplicate_runs, rule=rule),
        "n_sentences long, n_removed long, spans array<struct<start: long, stop: long>>, text string",
        keep=["row"],
    )
    return deduped.select("row.*", *deduped.columns[1:])


def _hash_sentence_runs(batch: pa.RecordBatch, rule: SpanRule) -> Columns:
    parsed = _split_sentences(batch, rule)
    row_indices = parsed.owners[parsed.new_in_text]
    hashes = parsed.hashes[parsed.new_in_text]
    high, low = (
        RaggedArray.of_owners(half.copy(), row_indices, len(batch)).to_lists()
        for half in hashes.T
    )
    return {"high": high, "low": low}


def _remove_duplicate_runs(batch: pa.RecordBatch, rule: SpanRule) -> Columns:
    parsed = _split_sentences(batch, rule)
    first_seen_hashes = RaggedArray.of_lists(batch["first_for"])
    first_seen_keys = _scope_hashes_by_text(
        first_seen_hashes.values, first_seen_hashes.owners()
    )
    is_first = np.isin(
        _scope_hashes_by_text(parsed.hashes[:, 1], parsed.owners), first_seen_keys
    )
    is_first |= batch["doc_id"].is_null().to_numpy(zero_copy_only=False)[parsed.owners]
    is_duplicate = ~(is_first & parsed.new_in_text)

    count_at = partial(np.bincount, minlength=len(parsed.stops) + 1)
    is_removed = (
        np.cumsum(
            count_at(parsed.firsts[is_duplicate])
            - count_at(parsed.afters[is_duplicate])
        )[:-1]
        > 0
    )
    row_indices = parsed.starts.owners()
    bounds = run_bounds(is_removed, row_indices)
    is_removed_span = is_removed[bounds[:-1]]
    first = bounds[:-1][is_removed_span]
    last = bounds[1:][is_removed_span] - 1
    spans = build_span_lists(
        parsed.starts.values[first], parsed.stops[last], row_indices[first], len(batch)
    )
    return {
        "n_sentences": parsed.starts.lengths,
        "n_removed": np.bincount(row_indices[is_removed], minlength=len(batch)),
        "spans": spans,
        "text": list(map(_remove_spans, parsed.texts, spans.to_pylist())),
    }


def _remove_spans(text: str | None, spans: list[dict]) -> str | None:
    if not spans:
        return text
    bounds = [
        0,
        *(offset for span in spans for offset in (span["start"], span["stop"])),
        len(text),
    ]
    return "".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
    )


def _split_sentences(batch: pa.RecordBatch, rule: SpanRule) -> _SentenceBatch:
    texts = batch["text"].to_pylist()
    sentences, starts, stops, counts = [], [], [], []
    for text in texts:
        bounds = _sentence_boundaries(text or "")
        sentences += [text[start:stop].rstrip() for start, stop in pairwise(bounds)]
        starts += bounds[:-1]
        stops += bounds[1:]
        counts.append(len(bounds) - 1)
    starts = RaggedArray.of_lengths(np.array(starts, np.int64), np.array(counts))
    lengths = np.fromiter(map(len, sentences), np.int64, len(sentences))
    run_starts, run_stops = _shortest_runs(RaggedArray(lengths, starts.bounds), rule)

    joined_text = "\n".join(sentences)
    offsets = lengths_to_offsets(lengths + 1)
    run_slices = map(
        slice, offsets[run_starts].tolist(), (offsets[run_stops] - 1).tolist()
    )
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(joined_text[run_slice].encode())
            for run_slice in run_slices
        ]
    )
    hashes = np.frombuffer(digests, np.int64).reshape(-1, 2)
    row_indices = starts.owners()[run_starts]
    is_first = np.zeros(len(run_starts), bool)
    is_first[
        np.unique(_scope_hashes_by_text(hashes[:, 1], row_indices), return_index=True)[
            1
        ]
    ] = True
    return _SentenceBatch(
        texts,
        starts,
        np.array(stops, np.int64),
        run_starts,
        run_stops,
        row_indices,
        hashes,
        is_first,
    )


def _sentence_boundaries(text: str) -> list[int]:
    start = len(text) - len(text.lstrip())
    bounds = [start, *(match.end() for match in _SENTENCE_END.finditer(text, start))]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def _shortest_runs(
    lengths: RaggedArray, rule: SpanRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shortest qualifying run starting at each sentence and the shortest ending there, in text order.

    Together, these cover every sentence of any longer qualifying run.
    """
    offsets = lengths_to_offsets(lengths.values)
    row_indices = lengths.owners()
    indices = np.arange(len(row_indices))
    search_offsets = partial(np.searchsorted, offsets)
    stops = np.maximum(
        indices + rule.sentences, search_offsets(offsets[:-1] + rule.min_chars)
    )
    stops = np.minimum(stops, search_offsets(offsets[:-1] + rule.long_chars))
    starts = np.minimum(
        indices + 1 - rule.sentences,
        search_offsets(offsets[1:] - rule.min_chars, "right") - 1,
    )
    starts = np.maximum(
        starts, search_offsets(offsets[1:] - rule.long_chars, "right") - 1
    )
    forward_runs = (indices << 32 | stops)[stops <= lengths.bounds[row_indices + 1]]
    backward_runs = (starts << 32 | (indices + 1))[
        starts >= lengths.bounds[row_indices]
    ]
    runs = np.sort(np.concatenate([forward_runs, backward_runs]))
    return np.divmod(runs[run_bounds(runs)[:-1]], 1 << 32)


def _scope_hashes_by_text(hashes: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so they match only within the same text."""
    return hashes.astype(np.uint64) + row_indices.astype(np.uint64) * GOLDEN_GAMMA
