"""Exact substring deduplication across documents using sharded suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so equal substrings are first shuffled to the
same shard:

1. Each window of `min_bytes` has an anchor (minimizer): its fixed-length substring with the lowest hash.
   Equal windows have the same anchor, so a window whose anchor is unique in the corpus cannot be a duplicate.
2. The other windows get a partition key (`home`) that depends only on which texts contain their anchor. A
   duplicated passage therefore stays in one piece and is co-located with all its copies. Identical pieces
   within a block are shuffled only once.
3. Each shard builds a suffix array of its pieces. Adjacent suffixes with a common prefix of `min_bytes` start
   with the same window, which is removed from every document except the first.
4. A passage that appears in many different contexts skews its shard. Oversized shards are reprocessed with
   the whole window as the anchor, which separates the passage from its context.

Hashes only select the candidates to compare. Every removal is based on an exact byte match.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    run_bounds,
    splitmix64,
    build_span_lists,
    sliding_byte_windows,
)
from payloom.llm.batches import (
    Columns,
    compute_columns,
    group_round_robin,
    choose_group_count,
    hash_to_group,
    apply_per_group,
)
from payloom.llm.suffix_array import lcp_array, suffix_array
from payloom.llm.tally import SINGLETON, TotalsLookup, with_corpus_totals
from payloom.operators.joins import lookup, union_all
from payloom.sources.scratch import Workspace, materialize

# Anchors of this length rarely repeat by chance, yet each is shared by about 14 windows of 50 bytes.
_ANCHOR_BYTES, _WINDOWS_PER_ANCHOR = 24, 14

# Long texts are split into overlapping fragments and hashed in chunks that fit in the CPU cache.
_FRAGMENT_BYTES, _STRETCH_BYTES = 1 << 16, 1 << 14

# A shard is oversized when it exceeds this multiple of the mean shard size.
_OVERSIZE_FACTOR = 2

_NO_DOCUMENT = np.iinfo(np.int64).max

# `version` is a hash of the text. It distinguishes different texts with the same ID.
_TEXT_KEY = ["doc_id", "version"]
_SPANS_SCHEMA = "doc_id long, version long, start long, stop long"
_PIECES_SCHEMA = f"{_SPANS_SCHEMA}, home long, content binary"


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    *,
    whole_characters: bool = False,
    carry: Sequence[str] = (),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a lower ID.

    Returns one row per input row: `doc_id`, the `carry` columns, `n_bytes`, `n_removed`, `spans` (the
    maximal removed ranges, as byte offsets `start` and `stop`) and `kept` (the remaining bytes). Substrings
    are compared on the original input and never cross document boundaries. With `whole_characters`, partially
    removed characters are dropped entirely so that `kept` is valid UTF-8. Each task processes about
    `block_bytes` of text at a time.

    Null text is treated as empty, and long text is not truncated. Duplicates within one document are kept.
    Rows with the same ID are not deduplicated against each other, and rows with a null ID are excluded from
    matching. Other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    row = F.struct("doc_id", *carry).alias("row")
    texts = documents.select(
        "doc_id", F.xxhash64("text").alias("version"), content.alias("content"), row
    )
    with Workspace(documents.sparkSession) as work:
        duplicates = union_all(
            _find_repeated_spans(
                work, _split_into_fragments(texts, min_bytes), min_bytes, block_bytes
            )
        )
        spans_by_text = duplicates.groupBy(*_TEXT_KEY).agg(
            F.collect_list(F.struct("start", "stop")).alias("spans")
        )
        spans = materialize(
            spans_by_text.select(*_TEXT_KEY, "spans.start", "spans.stop")
        )
    deduped = compute_columns(
        texts.join(spans.hint("merge"), _TEXT_KEY, "left"),
        partial(_remove_spans, whole_characters=whole_characters),
        "n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary",
        keep=["row"],
        sized_by="content",
    )
    return deduped.select("row.*", *deduped.columns[1:])


def _split_into_fragments(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping fragments so that each window falls in exactly one fragment."""
    last_window_start = F.length("content").cast("long") - window
    start = F.explode(
        F.sequence(F.lit(0), last_window_start, F.lit(_FRAGMENT_BYTES))
    ).alias("start")
    fragment = F.substring(
        "content", (F.col("start") + 1).cast("int"), F.lit(_FRAGMENT_BYTES + window - 1)
    )
    eligible_texts = texts.filter(
        F.col("doc_id").isNotNull() & (last_window_start >= 0)
    )
    return eligible_texts.select(*_TEXT_KEY, "content", start).withColumn(
        "content", fragment
    )


def _find_repeated_spans(
    work: Workspace, fragments: DataFrame, window: int, block_bytes: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of spans to remove. The spans may overlap."""
    spark = fragments.sparkSession
    total_bytes = F.coalesce(F.sum(F.length("content")), F.lit(0))
    # A suffix array needs far more memory per byte than hashing does.
    shard_bytes = block_bytes // 8
    input_bytes = fragments.agg(total_bytes).first()[0]
    anchor = min(window, _ANCHOR_BYTES)
    can_reshard = True
    while True:
        n_blocks = choose_group_count(
            spark,
            input_bytes * (_WINDOWS_PER_ANCHOR if anchor == window else 1),
            block_bytes,
        )
        routed, candidate_bytes = work.store_measured(
            _route(fragments, n_blocks, window, anchor), total_bytes
        )
        yield routed.filter("content IS NULL").drop("home", "content")

        n_shards = choose_group_count(spark, candidate_bytes, shard_bytes)
        pieces = routed.filter("content IS NOT NULL").withColumn(
            "shard", hash_to_group(n_shards, "home")
        )
        oversized_bytes = 0
        if n_shards > _OVERSIZE_FACTOR and can_reshard:
            sizes = pieces.groupBy("shard").agg(total_bytes.alias("bytes"))
            oversized = sizes.filter(
                F.col("bytes")
                > max(_OVERSIZE_FACTOR * candidate_bytes / n_shards, shard_bytes / 16)
            )
            oversized, oversized_bytes = work.store_measured(oversized, F.sum("bytes"))
        if oversized_bytes:
            fragments = lookup(pieces, oversized, ["shard"], "left_semi").select(
                *fragments.columns
            )
            pieces = lookup(pieces, oversized, ["shard"], "left_anti")
        yield apply_per_group(
            group_round_robin(pieces, "shard", n_shards),
            partial(_match_shard, window=window),
            _SPANS_SCHEMA,
        )
        if not oversized_bytes:
            return
        input_bytes, anchor, can_reshard = (
            oversized_bytes,
            window,
            anchor < window or oversized_bytes < input_bytes / 2,
        )


def _route(fragments: DataFrame, blocks: int, window: int, anchor: int) -> DataFrame:
    """Return the candidate duplicate pieces, each with its partition key (`home`).

    `content` is null if the piece's block contains the same bytes from a document with a lower ID.
    """

    def extract_anchors(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        row_indices, _, _, anchors = _anchor_runs(
            RaggedArray.of_bytes(block["content"]), window, anchor
        )
        ids, starts = (
            block[name].to_numpy().astype(np.uint64) for name in ("doc_id", "start")
        )
        return anchors, splitmix64(ids * GOLDEN_GAMMA + starts)[row_indices]

    def build_pieces(block: pa.Table, lookup_totals: TotalsLookup) -> Columns:
        texts = RaggedArray.of_bytes(block["content"])
        row_indices, starts, stops, anchors = _anchor_runs(texts, window, anchor)
        partition_keys = lookup_totals(anchors)
        bounds = run_bounds(row_indices, partition_keys)
        is_candidate = partition_keys[bounds[:-1]] != SINGLETON
        first = bounds[:-1][is_candidate]
        last = bounds[1:][is_candidate] - 1
        row_indices, starts, stops, data = (
            row_indices[first],
            starts[first],
            stops[last],
            texts.values.tobytes(),
        )
        contents = [data[span] for span in map(slice, starts.tolist(), stops.tolist())]
        ids = block["doc_id"].to_numpy()[row_indices]
        distinct, codes, min_ids = _deduplicate_contents(
            pa.array(contents, pa.binary()), ids
        )
        is_duplicate = ids > min_ids[codes]

        # Overlapping duplicates are removed together, so merge them into one row.
        merge_with_prev = np.zeros(len(starts), bool)
        merge_with_prev[1:] = (
            is_duplicate[1:] & is_duplicate[:-1] & (starts[1:] < stops[:-1])
        )
        bounds = run_bounds(np.cumsum(~merge_with_prev))
        rows = bounds[:-1]
        offsets = texts.bounds[row_indices[bounds[:-1]]]
        return {
            **_to_text_spans(
                block,
                row_indices[rows],
                starts[rows] - offsets,
                stops[bounds[1:] - 1] - offsets,
            ),
            "home": partition_keys[first[rows]],
            "content": distinct.take(pa.array(codes[rows], mask=is_duplicate[rows])),
        }

    with_block_ids = fragments.withColumn(
        "block", hash_to_group(blocks, *_TEXT_KEY, "start")
    )
    return with_corpus_totals(
        with_block_ids, blocks, extract_anchors, build_pieces, _PIECES_SCHEMA
    )


def _anchor_runs(
    texts: RaggedArray, window: int, anchor: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, byte range and anchor hash of each run of windows that share an anchor."""
    words = sliding_byte_windows(texts.values, "<u8", beyond=window)
    in_bounds = _window_fits(texts, window)
    starts, anchors = [], []
    for offset in range(0, len(in_bounds), _STRETCH_BYTES):
        chunk_mask = in_bounds[offset : offset + _STRETCH_BYTES]
        min_hashes = _window_min_hashes(
            words[offset : offset + len(chunk_mask) + window - 8], window, anchor
        )
        min_hashes = (min_hashes | 1) * chunk_mask
        run_starts = run_bounds(min_hashes)[:-1]
        starts.append(run_starts + offset)
        anchors.append(min_hashes[run_starts])
    starts = np.concatenate([*starts, [len(in_bounds)]])
    anchors = np.concatenate(anchors)
    bounds = run_bounds(anchors)
    starts = starts[bounds]
    anchors = anchors[bounds[:-1]]
    valid_runs = np.flatnonzero(anchors)
    row_indices = np.searchsorted(texts.bounds, starts[valid_runs], "right") - 1
    return (
        row_indices,
        starts[valid_runs],
        starts[valid_runs + 1] + window - 1,
        splitmix64(anchors[valid_runs]),
    )


def _window_min_hashes(words: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return the minimum hash over the `anchor`-byte substrings of each window."""
    words = words.copy() * GOLDEN_GAMMA
    words ^= words >> 32
    n_hashes = len(words) - (anchor - 8)
    hashes = np.zeros(n_hashes, np.uint64)
    for offset in [*range(0, anchor - 8, 8), anchor - 8]:
        hashes += words[offset : offset + n_hashes]
        hashes *= GOLDEN_GAMMA
    width, target_width = 1, window - anchor + 1
    while step := min(width, target_width - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes


def _window_fits(texts: RaggedArray, window: int) -> np.ndarray:
    """Return a mask of the offsets whose window ends within its row. Rows must be at least `window` bytes."""
    in_bounds = np.ones(len(texts.values), bool)
    for offset_from_end in range(1, window):
        in_bounds[texts.bounds[1:] - offset_from_end] = False
    return in_bounds


def _deduplicate_contents(
    contents: pa.Array, ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct contents, each input's dictionary code, and the lowest document ID per content."""
    encoded = contents.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), _NO_DOCUMENT)
    np.minimum.at(min_ids, codes, ids)
    return encoded.dictionary, codes, min_ids


def _match_shard(pieces: pa.Table, window: int) -> Columns:
    """Return the spans of a shard's pieces that also occur in a document with a lower ID."""
    ids = pieces["doc_id"].to_numpy()
    distinct, codes, min_ids = _deduplicate_contents(
        pieces["content"].combine_chunks(), ids
    )
    texts = RaggedArray.of_bytes(distinct)
    in_bounds = _window_fits(texts, window)
    window_doc_ids = np.where(
        in_bounds, np.repeat(min_ids, texts.lengths), _NO_DOCUMENT
    )

    suffixes = suffix_array(texts.values, window)
    is_group_start = lcp_array(texts.values, suffixes, window) < window
    group_min_ids = np.minimum.reduceat(
        window_doc_ids[suffixes], np.flatnonzero(is_group_start)
    )
    window_doc_ids[suffixes] = group_min_ids[np.cumsum(is_group_start) - 1]
    window_doc_ids[~in_bounds] = _NO_DOCUMENT

    # Map each distinct content's window runs back to its pieces, and flag runs first seen under a lower ID.
    bounds = run_bounds(window_doc_ids)
    runs = RaggedArray(
        np.arange(len(bounds) - 1), np.searchsorted(bounds[:-1], texts.bounds)
    ).take(codes)
    is_duplicate = window_doc_ids[bounds[runs.values]] < ids[runs.owners()]
    row_indices = runs.owners()[is_duplicate]
    dup_runs = runs.values[is_duplicate]
    offsets = texts.bounds[codes[row_indices]]
    return _to_text_spans(
        pieces,
        row_indices,
        bounds[dup_runs] - offsets,
        bounds[dup_runs + 1] + window - 1 - offsets,
    )


def _to_text_spans(
    rows: pa.Table, row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Columns:
    """Convert row-relative spans to offsets in the original texts."""
    offsets = rows["start"].to_numpy()[row_indices]
    key_columns = {name: rows[name].to_numpy()[row_indices] for name in _TEXT_KEY}
    return {**key_columns, "start": offsets + starts, "stop": offsets + stops}


def _remove_spans(batch: pa.RecordBatch, whole_characters: bool) -> Columns:
    texts = RaggedArray.of_bytes(batch["content"])
    starts = RaggedArray.of_lists(batch["start"])
    stops = RaggedArray.of_lists(batch["stop"])
    offsets = texts.bounds[starts.owners()]
    coverage_deltas = np.zeros(len(texts.values) + 1, np.int32)
    np.add.at(coverage_deltas, starts.values + offsets, 1)
    np.add.at(coverage_deltas, stops.values + offsets, -1)
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    if whole_characters:
        continuations = np.flatnonzero(texts.values[1:] >> 6 == 0b10) + 1
        for _ in range(3):
            split_positions = continuations[
                is_removed[continuations] != is_removed[continuations - 1]
            ]
            is_removed[split_positions] = is_removed[split_positions - 1] = True

    bounds = np.union1d(run_bounds(is_removed), texts.bounds)
    is_removed_span = is_removed[bounds[:-1]]
    starts = bounds[:-1][is_removed_span]
    stops = bounds[1:][is_removed_span]
    row_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    offsets = texts.bounds[row_indices]
    n_removed = np.bincount(row_indices, stops - starts, len(texts)).astype(np.int64)
    return {
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "spans": build_span_lists(
            starts - offsets, stops - offsets, row_indices, len(texts)
        ),
        "kept": RaggedArray.of_lengths(
            texts.values[~is_removed], texts.lengths - n_removed
        ).to_binary(),
    }
