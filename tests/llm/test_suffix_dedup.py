"""Test suffix arrays against a naive sort, and substring deduplication against an index of all byte windows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from payloom.llm import suffix_dedup
from payloom.llm.queries import repeated_bytes
from payloom.llm.suffix_array import lcp_array, suffix_array
from payloom.llm.suffix_dedup import remove_repeated_bytes
from tests.comparison import assert_rows
from tests.llm.corpora import edge_case_documents, random_text, sample_rows


def reference_suffix_dedup(rows, window=50):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_id_by_window = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for start in range(len(data) - window + 1):
            first_id_by_window.setdefault(data[start : start + window], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1) if doc_id is not None else ():
            if first_id_by_window[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"\x01" * window
        deduplicated = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), [
            m.span() for m in re.finditer(b"\x01+", removal_mask)
        ], deduplicated


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=60).map(bytes),
    st.sampled_from([1, 3, 9, 64]),
)
def test_suffix_array_is_sorted_and_lcp_array_is_exact(data, depth):
    text = np.frombuffer(data, np.uint8)
    suffixes = suffix_array(text, depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffixes) == list(range(len(data)))
    assert padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *prefixes], prefixes, strict=False)
    ]
    assert lcp_array(text, suffixes, depth).tolist() == expected_lcp


def test_minimum_duplicate_length_is_50_bytes(documents):
    passage = "".join(map(chr, range(65, 115)))
    rows = [
        (1, passage * 2),
        (2, f"<{passage}>"),
        (3, f"({passage[:49]}"),
        (4, f"{passage[49:]}>"),
    ]
    assert_rows(
        remove_repeated_bytes(documents(rows)).select("doc_id", "n_removed", "spans"),
        [(1, 0, []), (2, 50, [(1, 51)]), (3, 0, []), (4, 0, [])],
    )


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(50, 8 << 20), (50, 40_000), (9, 1 << 20)]
)
def test_overlapping_passages_long_texts_and_edge_cases(documents, window, block_bytes):
    rng = random.Random(window)
    source = random_text(rng, 20_000)

    def random_excerpt():
        start = rng.randrange(3000)
        return source[start : start + rng.randrange(200)] + random_text(
            rng, rng.randrange(4)
        )

    rows = [
        (rng.randrange(500), random_excerpt() + random_excerpt() + random_excerpt())
        for _ in range(150)
    ]
    rows += [
        (250, source),
        (251, source[7:]),
        (600, "a" * 70_000),
        (601, "a" * 60 + "\0" * 60),
    ]
    rows += [(602, "\0" * 55), *edge_case_documents(random_text(rng, 30))]
    result = remove_repeated_bytes(documents(rows), window, block_bytes=block_bytes)
    assert_rows(result, reference_suffix_dedup(rows, window))


def test_passage_in_every_document_is_repartitioned_without_data_loss(
    documents, monkeypatch
):
    rng = random.Random(1)
    anchor_lengths = []
    real_route = suffix_dedup._route
    monkeypatch.setattr(
        suffix_dedup,
        "_route",
        lambda *args: anchor_lengths.append(args[-1]) or real_route(*args),
    )
    passage = random_text(rng, 9)
    rows = [
        (doc_id, f"{random_text(rng, 5)}{passage}{random_text(rng, 5)}")
        for doc_id in range(1500)
    ]
    assert_rows(
        remove_repeated_bytes(documents(rows), block_bytes=60_000),
        reference_suffix_dedup(rows),
    )
    assert anchor_lengths[:2] == [24, 50]


def test_periodic_texts_do_not_emit_one_row_per_byte(documents, monkeypatch):
    rng = random.Random(2)
    row_counts = []
    real_route = suffix_dedup._route

    def route_spy(*args):
        row_counts.append(real_route(*args).count())
        return real_route(*args)

    monkeypatch.setattr(suffix_dedup, "_route", route_spy)
    rows = [
        (doc_id, random_text(rng, 3) + "so on " * rng.randrange(100, 300))
        for doc_id in range(300)
    ]
    assert_rows(
        remove_repeated_bytes(documents(rows), block_bytes=400_000),
        reference_suffix_dedup(rows),
    )
    assert len(row_counts) > 1
    assert max(row_counts) < sum(len(text) for _, text in rows) / 10


def test_whole_characters_option_preserves_valid_utf8(documents):
    rows = [(1, f"é{'x' * 49}é"), (2, f"<©{'x' * 49}è>")]
    result = remove_repeated_bytes(
        documents(rows), whole_characters=True, carry=["size"]
    )
    assert_rows(result.filter("doc_id = 2").select("kept", "size"), [(b"<>", "extra")])


def test_empty_table(documents):
    assert remove_repeated_bytes(documents([])).collect() == []


def test_query_on_sample_data(spark, small_tables):
    expected = reference_suffix_dedup(
        sample_rows(small_tables, "documents", "doc_id", "text")
    )
    assert_rows(
        repeated_bytes(spark, small_tables),
        [
            (*counts, len(spans), hashlib.sha256(deduplicated).hexdigest())
            for *counts, spans, deduplicated in expected
        ],
    )
