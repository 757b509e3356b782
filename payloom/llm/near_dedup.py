"""Near-duplicate clustering using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets. Index the remaining documents by each (coordinate, value)
   of their signature, and compute the length of each posting list.
2. Apply prefix filtering: two signatures that collide in m of n coordinates share a list among the n - m + 1
   shortest posting lists of each. Only those lists (the prefix) are merged. The long lists produced by common
   phrases are skipped, and are checked through a signature sketch stored with each posting instead.
3. Keep a pair with m collisions only in the first list it shares, and verify it on the full shingle sets.
4. To handle skew, first compare only the most representative document of a long list with the others, which
   links large clusters of near duplicates in linear time. Then compare the documents that remain unconnected
   in tiles of bounded size, skipping pairs in the same connected component.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.llm.arrays import (
    GOLDEN_GAMMA,
    UnionFind,
    RaggedArray,
    lengths_to_offsets,
    run_bounds,
    splitmix64,
)
from payloom.llm.batches import (
    Columns,
    compute_columns,
    choose_group_count,
    hash_to_group,
    apply_per_group_batch,
    iter_chunks,
)
from payloom.llm.shingles import shingle_sets, minhash_signatures
from payloom.llm.tally import SINGLETON, TotalsLookup, with_corpus_totals
from payloom.operators.components import connected_components
from payloom.operators.joins import join_requests, lookup
from payloom.sources.scratch import Workspace, materialize

_BLOCK_COORDINATES = 1 << 20

# Within a tile, _LEFT documents are compared with _RIGHT documents, and _EITHER documents with each other.
_EITHER, _LEFT, _RIGHT = 0, -1, 1

# When sizing tiles, this many shingles count as one additional document.
_SHINGLES_PER_DOC_SLOT = 2000


@dataclass(frozen=True)
class NearDuplicateRule:
    """Near-duplicate criterion: Jaccard similarity of at least `similarity` on `shingle_words`-word shingles.

    `miss_chance` bounds the false negative rate: the probability that a pair exactly at the threshold has too
    few collisions among its signature `coordinates`. The rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or self.coordinates > 256
            or self.min_collisions < 1
        ):
            raise ValueError(
                "The similarity must be one that the coordinates, at most 256, can detect"
            )

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision threshold that keeps the false negative rate within `miss_chance`."""
        n, p, cdf = self.coordinates, self.similarity, 0.0
        for count in range(n):
            cdf += math.comb(n, count) * p**count * (1 - p) ** (n - count)
            if cdf > self.miss_chance:
                return count
        return n

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    def reached(self, overlap: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return whether `overlap / total` meets the similarity threshold, using exact arithmetic."""
        return overlap * self.ratio.denominator >= total * self.ratio.numerator


def group_near_duplicates(
    documents_df: DataFrame,
    rule: NearDuplicateRule = NearDuplicateRule(),
    *,
    tile_docs: int = 256,
) -> DataFrame:
    """Find near-duplicate document pairs and group them into connected components.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the component's minimum ID) and
    `kept` (whether the row has that ID). Each task compares at most about `tile_docs` by `tile_docs` documents.

    Texts are not truncated. A text that is null or has no words has no shingles and matches nothing. Rows with
    the same ID belong to the same component. Rows with a null ID match nothing and are kept. Other columns are
    ignored, and empty input produces empty output.
    """
    texts = documents_df.select(F.col("doc_id").cast("long"), "text")
    schema = "n_shingles long, digest binary, signature binary"
    with Workspace(documents_df.sparkSession) as work:
        signatures_df = compute_columns(
            texts, partial(_compute_signatures, rule=rule), schema
        )
        signatures_df, count = work.store_measured(signatures_df, F.count("*"))
        valid_df = signatures_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
        prefixes_df = _choose_prefixes(valid_df, count, rule, tile_docs)
        prefixes_df, has_long_lists = work.store_measured(
            prefixes_df, F.bool_or(F.size("long_lists") > 0)
        )
        originals_df = prefixes_df.filter("copies > 1").select(
            "digest", F.col("doc_id").alias("original")
        )
        edges_df = lookup(
            valid_df.select("doc_id", "digest"), originals_df, ["digest"], "inner"
        ).drop("digest")

        def merge_components(edges_df: DataFrame, tiles: DataFrame) -> DataFrame:
            verified_edges_df = _confirmed_links(work, tiles, texts, rule)
            return connected_components(edges_df.union(verified_edges_df)).toDF(
                "doc_id", "root"
            )

        prefixes_df = prefixes_df.withColumn("component", F.col("doc_id"))
        tiles = _short_list_tiles(prefixes_df)
        if has_long_lists:
            edges_df = merge_components(
                edges_df, _star_tiles(work, prefixes_df, tile_docs)
            )
            labeled_df = prefixes_df.join(edges_df, "doc_id", "left").withColumn(
                "component", F.coalesce("root", "doc_id")
            )
            prefixes_df = work.store(labeled_df)
            tiles = _short_list_tiles(prefixes_df).union(
                _grid_tiles(work, prefixes_df, tile_docs)
            )
        return materialize(
            signatures_df.join(
                merge_components(edges_df, tiles), "doc_id", "left"
            ).select(
                "doc_id",
                "n_shingles",
                F.coalesce("root", "doc_id").alias("component_id"),
                F.col("root").isNull().alias("kept"),
            )
        )


def _compute_signatures(batch: pa.RecordBatch, rule: NearDuplicateRule) -> Columns:
    doc_shingles = shingle_sets(batch["text"], rule.shingle_words)
    return {
        "n_shingles": [len(shingles) for shingles in doc_shingles],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
        "signature": _rows_as_binary(
            minhash_signatures(doc_shingles, rule.coordinates)
        ),
    }


def _choose_prefixes(
    signatures_df: DataFrame, count: int, rule: NearDuplicateRule, tile_docs: int
) -> DataFrame:
    """Return one row per distinct shingle set, with its prefix's non-singleton `short_lists` and `long_lists`.

    `sketch` stores four bits per coordinate value. Each `prefix` entry stores a list's coordinate in the low
    byte and more value bits in the other three. A list's `earlier` field counts the preceding prefix entries.
    """

    def compute_list_keys(block: pa.Table) -> np.ndarray:
        signatures = (
            RaggedArray.of_bytes(block["signature"])
            .values.view(np.uint64)
            .reshape(len(block), -1)
        )
        return splitmix64(
            signatures + np.arange(rule.coordinates, dtype=np.uint64) * GOLDEN_GAMMA
        )

    def emit_key_counts(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return compute_list_keys(block).ravel(), np.ones(
            len(block) * rule.coordinates, np.uint8
        )

    def build_prefixes(block: pa.Table, lookup_totals: TotalsLookup) -> Columns:
        keys = compute_list_keys(block)
        lengths = lookup_totals(keys.ravel()).reshape(keys.shape)
        shortest_indices = np.argsort(lengths, axis=1, kind="stable")[
            :, : rule.coordinates - rule.min_collisions + 1
        ]
        prefix_mask = np.zeros(keys.shape, bool)
        np.put_along_axis(prefix_mask, shortest_indices, True, axis=1)
        prefix_mask &= lengths != SINGLETON
        entries = (keys.astype(np.uint32) >> 8 << 8) | np.arange(
            rule.coordinates, dtype=np.uint32
        )
        high_nibbles, low_nibbles = np.hsplit(
            np.pad(keys.astype(np.uint8) >> 4, [(0, 0), (0, rule.coordinates % 2)]), 2
        )
        earlier = np.cumsum(prefix_mask, axis=1, dtype=np.int32) - 1
        return {
            **{
                name: block[name]
                for name in ("doc_id", "digest", "copies", "n_shingles")
            },
            "sketch": _rows_as_binary(high_nibbles << 4 | low_nibbles),
            "prefix": _select_as_ragged(entries, prefix_mask).to_binary(),
            "short_lists": _select_prefix_lists(
                keys, earlier, prefix_mask & (lengths <= tile_docs)
            ),
            "long_lists": _select_prefix_lists(
                keys, earlier, prefix_mask & (lengths > tile_docs)
            ),
        }

    num_blocks = choose_group_count(
        signatures_df.sparkSession, count * rule.coordinates, _BLOCK_COORDINATES
    )
    deduplicated_df = signatures_df.groupBy("digest", "n_shingles", "signature").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    lists_type = "array<struct<list: long, earlier: int>>"
    schema = (
        "doc_id long, digest binary, copies long, n_shingles long, "
        f"sketch binary, prefix binary, short_lists {lists_type}, long_lists {lists_type}"
    )
    blocked_df = deduplicated_df.withColumn(
        "block", hash_to_group(num_blocks, "digest")
    )
    return with_corpus_totals(
        blocked_df, num_blocks, emit_key_counts, build_prefixes, schema
    )


def _build_postings(prefixes_df: DataFrame, lists_col: str) -> DataFrame:
    """Explode to one row per shingle set and `list`, truncating `prefix` to the entries before that list."""
    postings = prefixes_df.select("*", F.inline(lists_col))
    return postings.withColumn("prefix", F.substring("prefix", 1, 4 * F.col("earlier")))


def _assign_tile(postings: DataFrame, side: Column, *place: Column | str) -> DataFrame:
    tile = F.xxhash64("list", *place).alias("tile")
    side = side.cast("byte").alias("side")
    return postings.select(
        tile, side, "list", "doc_id", "component", "n_shingles", "sketch", "prefix"
    )


def _short_list_tiles(prefixes_df: DataFrame) -> DataFrame:
    return _assign_tile(_build_postings(prefixes_df, "short_lists"), F.lit(_EITHER))


def _posting_list_weight() -> Column:
    return F.sum(F.col("n_shingles") + _SHINGLES_PER_DOC_SLOT)


def _split_count(weight: Column, tile_docs: int) -> Column:
    return F.ceil(weight / (tile_docs * _SHINGLES_PER_DOC_SLOT))


def _star_tiles(work: Workspace, prefixes_df: DataFrame, tile_docs: int) -> DataFrame:
    """Split each long posting list and pair its representative document (`head`) with every split.

    The representative has the most long lists in its prefix, and therefore the least unique content.
    """
    postings = _build_postings(
        prefixes_df.withColumn("oddity", -F.size("long_lists")), "long_lists"
    )
    head_id = F.min(F.struct("oddity", "doc_id"))["doc_id"]
    list_stats_df = postings.groupBy("list").agg(
        head_id, _split_count(_posting_list_weight(), tile_docs)
    )
    joined_df = lookup(
        postings,
        work.store(list_stats_df.toDF("list", "head", "parts")),
        ["list"],
        "inner",
    )
    is_head = F.col("doc_id") == F.col("head")
    split_id = F.pmod(F.xxhash64("doc_id"), "parts")
    target_splits = F.when(is_head, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(
        F.array(split_id)
    )
    side = F.when(is_head, _LEFT).otherwise(_RIGHT)
    return _assign_tile(
        joined_df.withColumn("part", F.explode(target_splits)), side, "part"
    )


def _grid_tiles(work: Workspace, prefixes_df: DataFrame, tile_docs: int) -> DataFrame:
    """Split each long list, largest component last, and pair all splits except within that component."""
    postings = _build_postings(prefixes_df, "long_lists")
    weight = F.col("weight")
    num_outer = F.col("outer_parts")
    num_inner = F.col("inner_parts")
    list_stats_df = (
        postings.groupBy("list", "component")
        .agg(_posting_list_weight().alias("weight"))
        .groupBy("list")
        .agg(
            F.max_by("component", weight).alias("largest"),
            _split_count(F.sum(weight) - F.max(weight), tile_docs).alias("outer_parts"),
            _split_count(F.max(weight), tile_docs).alias("inner_parts"),
        )
        .filter(num_outer > 0)
    )
    in_largest = F.col("component") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    split_id = F.when(in_largest, num_outer + F.pmod(doc_hash, num_inner)).otherwise(
        F.pmod(doc_hash, num_outer)
    )
    partner_splits = F.sequence(
        F.lit(0), F.when(in_largest, num_outer).otherwise(num_outer + num_inner) - 1
    )
    replicated_df = lookup(
        postings, work.store(list_stats_df), ["list"], "inner"
    ).withColumn("other", F.explode(partner_splits))
    return _assign_tile(
        replicated_df,
        F.signum(split_id - F.col("other")),
        F.least(split_id, "other"),
        F.greatest(split_id, "other"),
    )


def _confirmed_links(
    work: Workspace, tiles: DataFrame, texts: DataFrame, rule: NearDuplicateRule
) -> DataFrame:
    """Return verified edges spanning each tile's clusters. A text is sent once per tile where it is a candidate."""
    schema = "tile long, doc_id long, component long, partners array<long>"
    candidates = work.store(
        apply_per_group_batch(
            tiles, "tile", partial(_count_collisions, rule=rule), schema
        )
    )
    candidate_texts_df = join_requests(texts, candidates, "doc_id")
    verify = partial(_verify_candidates, rule=rule)
    return work.store(
        apply_per_group_batch(
            candidate_texts_df, "tile", verify, "one long, other long"
        )
    )


def _count_collisions(postings: pa.Table, rule: NearDuplicateRule) -> Columns:
    """Return each posting in a pair that meets the collision threshold, with its partners later in the tile.

    Sketches collide wherever signatures do, so they can add false positives but never false negatives.
    """
    tiles, sides, components, sizes, doc_ids = (
        postings[name].to_numpy()
        for name in ("tile", "side", "component", "n_shingles", "doc_id")
    )
    packed = RaggedArray.of_bytes(postings["sketch"]).values.reshape(len(postings), -1)
    sketches = np.hstack([packed >> 4, packed & 15])[:, : rule.coordinates]
    earlier_lists = _encode_earlier_lists(postings, sketches)
    bounds = run_bounds(tiles)
    remaining_in_tile = (
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(tiles)) - 1
    )

    rows = np.arange(len(tiles))
    pairs = [np.empty(0, np.int64)]
    for offset in range(1, remaining_in_tile.max() + 1):
        rows = rows[remaining_in_tile[rows] >= offset]
        left = rows[
            (sides[rows] == -sides[rows + offset])
            & (components[rows] != components[rows + offset])
        ]
        pair_sizes = sizes[left], sizes[left + offset]
        left = left[rule.reached(np.minimum(*pair_sizes), np.maximum(*pair_sizes))]
        left = left[
            np.count_nonzero(sketches[left] == sketches[left + offset], axis=1)
            >= rule.min_collisions
        ]
        shares_earlier_list = (earlier_lists[left] == earlier_lists[left + offset]) & (
            earlier_lists[left] != 0
        )
        left = left[~shares_earlier_list.any(axis=1)]
        pairs.append(left << 32 | (left + offset))
    left_rows, right_rows = np.divmod(np.sort(np.concatenate(pairs)), 1 << 32)
    rows = np.union1d(left_rows, right_rows)
    partners = RaggedArray.of_owners(
        doc_ids[right_rows], np.searchsorted(rows, left_rows), len(rows)
    ).to_lists()
    return {
        "tile": tiles[rows],
        "doc_id": doc_ids[rows],
        "component": components[rows],
        "partners": partners,
    }


def _encode_earlier_lists(postings: pa.Table, sketches: np.ndarray) -> np.ndarray:
    """Return 28-bit fingerprints of each posting's earlier prefix lists by coordinate, with zeros elsewhere."""
    packed = RaggedArray.of_bytes(postings["prefix"])
    prefixes = RaggedArray(packed.values.view(np.uint32), packed.bounds // 4)
    rows = prefixes.owners()
    coordinates = prefixes.values & 0xFF
    fingerprints = np.zeros(sketches.shape, np.uint32)
    fingerprints[rows, coordinates] = (prefixes.values >> 8 << 8) | sketches[
        rows, coordinates
    ]
    return fingerprints


def _verify_candidates(candidates: pa.Table, rule: NearDuplicateRule) -> Columns:
    """Verify candidate pairs on their full shingle sets, skipping pairs that are already connected."""
    doc_ids = candidates["doc_id"].to_numpy()
    partners = list(RaggedArray.of_lists(candidates["partners"]))
    components, nodes = np.unique(
        candidates["component"].to_numpy(), return_inverse=True
    )
    union_find = UnionFind(len(components))
    chunks = iter_chunks(candidates, "text")
    shingles_iter = (
        shingles
        for chunk in chunks
        for shingles in shingle_sets(chunk["text"], rule.shingle_words)
    )
    for start, stop in pairwise(run_bounds(candidates["tile"].to_numpy())):
        row_shingles = {row: next(shingles_iter) for row in range(start, stop)}
        for row in (
            row for row in row_shingles if len(partners[row]) and len(row_shingles[row])
        ):
            is_disconnected = (
                union_find.roots[nodes[start:stop]] != union_find.roots[nodes[row]]
            )
            partner_rows = start + np.flatnonzero(
                is_disconnected & np.isin(doc_ids[start:stop], partners[row])
            )
            if len(partner_rows):
                matches = partner_rows[
                    _meets_jaccard_threshold(
                        row_shingles[row], [row_shingles[i] for i in partner_rows], rule
                    )
                ]
                union_find.join(np.full(len(matches), nodes[row]), nodes[matches])
    merged_nodes = np.flatnonzero(union_find.roots != np.arange(len(components)))
    return {
        "one": components[merged_nodes],
        "other": components[union_find.roots[merged_nodes]],
    }


def _meets_jaccard_threshold(
    shingles: np.ndarray, candidate_sets: list[np.ndarray], rule: NearDuplicateRule
) -> np.ndarray:
    candidate_sets = RaggedArray.of_lengths(
        np.concatenate(candidate_sets), [len(candidate) for candidate in candidate_sets]
    )
    is_shared = (
        shingles.take(np.searchsorted(shingles, candidate_sets.values), mode="clip")
        == candidate_sets.values
    )
    overlap = np.bincount(
        candidate_sets.owners()[is_shared], minlength=len(candidate_sets)
    )
    return rule.reached(overlap, len(shingles) + candidate_sets.lengths - overlap)


def _select_as_ragged(matrix: np.ndarray, mask: np.ndarray) -> RaggedArray:
    return RaggedArray.of_lengths(matrix[mask], mask.sum(axis=1))


def _select_prefix_lists(
    keys: np.ndarray, earlier: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    entries = pa.StructArray.from_arrays(
        [keys.view(np.int64)[mask], earlier[mask]], ["list", "earlier"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(mask.sum(axis=1)).astype(np.int32), entries
    )


def _rows_as_binary(matrix: np.ndarray) -> pa.BinaryArray:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()
