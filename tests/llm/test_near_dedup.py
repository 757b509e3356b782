"""Test near-duplicate grouping against exact pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from payloom.llm import near_dedup
from payloom.llm.near_dedup import NearDuplicateRule, group_near_duplicates
from payloom.llm.queries import NEAR_DUPLICATES_SQL, near_copies
from payloom.llm.shingles import shingle_sets, minhash_signatures
from payloom.session import settings
from tests.comparison import assert_rows
from tests.llm.corpora import (
    assert_matches_sql,
    reference_components,
    edge_case_documents,
    random_text,
    random_words,
)


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def reference_duplicate_groups(rows, width):
    docs = [(doc_id, reference_shingles(text, width)) for doc_id, text in rows]
    docs_with_id = [
        (doc_id, shingles) for doc_id, shingles in docs if doc_id is not None
    ]
    pairs = combinations(docs_with_id, 2)
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    components = reference_components(dict(docs_with_id), edges)
    return [
        (
            doc_id,
            len(shingles),
            components.get(doc_id),
            components.get(doc_id) == doc_id,
        )
        for doc_id, shingles in docs
    ]


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for word in random_words(rng, num_edits):
        edited[rng.randrange(len(edited))] = word
    return edited


def test_shingles_normalize_only_ascii_case_and_whitespace():
    texts = [
        "A b\ta\x0bB",
        "É é É",
        "a b c",
        "a\0 a",
        "x" * 40 + "1 " + "x" * 40 + "2 y",
        "one",
        "",
        None,
    ]
    for width in (1, 2, 5):
        result = shingle_sets(pa.array(texts), width)
        assert [len(shingles) for shingles in result] == [
            len(reference_shingles(text, width)) for text in texts
        ]


def test_collisions_are_binomial_as_the_match_threshold_assumes():
    rng = np.random.default_rng(0)
    rule = NearDuplicateRule()
    hash_sets = [
        rng.integers(2**64, size=size, dtype=np.uint64)
        for size in [10, 100, 3000] * 500
    ]
    left = minhash_signatures(
        [hashes[len(hashes) // 10 :] for hashes in hash_sets], rule.coordinates
    )
    right = minhash_signatures(
        [hashes[: -len(hashes) // 10] for hashes in hash_sets], rule.coordinates
    )
    collisions = (left == right).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.5)
    assert collisions.var() == pytest.approx(128 * 0.8 * 0.2, rel=0.15)
    assert collisions.min() >= rule.min_collisions > 64


def test_rejects_similarity_threshold_too_low_for_minhash():
    with pytest.raises(ValueError, match="similarity"):
        NearDuplicateRule(similarity=0.05)


def test_threshold_is_inclusive_and_grouping_is_transitive(documents):
    rows = [(5, "a b c d e"), (3, "A B C D E F"), (9, "a b c d e f g"), (1, "a b c d")]
    assert_rows(
        group_near_duplicates(documents(rows), NearDuplicateRule(shingle_words=2)),
        [(5, 4, 3, False), (3, 5, 3, True), (9, 6, 3, False), (1, 3, 1, True)],
    )


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize(("width", "tile_docs"), [(2, 256), (2, 6), (5, 20)])
def test_large_groups_templates_long_texts_and_edge_cases(
    spark, documents, width, tile_docs
):
    rng = random.Random(tile_docs)
    frequent_text = random_words(rng, 90)
    template = random_words(rng, 40)
    long_text = random_words(rng, 30_000)
    texts = [
        apply_random_edits(rng, frequent_text, rng.randrange(7)) for _ in range(120)
    ]
    texts += [template + random_words(rng, rng.randrange(3, 14)) for _ in range(80)]
    bases = [random_words(rng, 50) for _ in range(30)]
    texts += [
        apply_random_edits(rng, base, num_edits)
        for base in bases
        for num_edits in (0, 1, 3)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        long_text[:15_000] + random_words(rng, 15_000),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(map(" ".join, texts)), *edge_case_documents(random_text(rng, 3))]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        result = group_near_duplicates(
            documents(rows), NearDuplicateRule(shingle_words=width), tile_docs=tile_docs
        )
    assert_rows(result, reference_duplicate_groups(rows, width))


def test_large_group_takes_linear_work_even_if_first_candidate_is_not_a_duplicate(
    documents, monkeypatch
):
    rng = random.Random(0)
    tile_row_counts = []
    real_confirmed_links = near_dedup._confirmed_links
    original = random_words(rng, 200)
    texts = [
        apply_random_edits(rng, original, 16),
        *(apply_random_edits(rng, original, 1) for _ in range(600)),
    ]

    def confirmed_links_spy(work, tiles, *args):
        tile_row_counts.append(tiles.count())
        return real_confirmed_links(work, tiles, *args)

    monkeypatch.setattr(near_dedup, "_confirmed_links", confirmed_links_spy)
    df = documents(list(enumerate(map(" ".join, texts))))
    result = group_near_duplicates(df, NearDuplicateRule(shingle_words=2), tile_docs=20)
    assert_rows(result.groupBy("component_id").count(), [(0, 1), (1, 600)])
    assert max(tile_row_counts) < 60 * len(texts)


def test_empty_table(documents):
    assert group_near_duplicates(documents([])).collect() == []


def test_query_on_sample_data(spark, small_tables):
    assert_matches_sql(
        near_copies(spark, small_tables), NEAR_DUPLICATES_SQL, small_tables
    )


def test_supports_odd_signature_length(documents):
    words = [f"word{i}" for i in range(200)]
    rows = [
        (doc_id, " ".join(words[:length]))
        for doc_id, length in enumerate((200, 197, 100))
    ]
    groups = group_near_duplicates(documents(rows), NearDuplicateRule(coordinates=127))
    assert_rows(groups.select("doc_id", "component_id"), [(0, 0), (1, 0), (2, 2)])
