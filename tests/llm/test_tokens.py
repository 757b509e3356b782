"""Test encoding, decoding and token counts against the Hugging Face tokenizers library."""

import hashlib
import os
import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from payloom.llm.bpe import (
    BytePairCodec,
    decode_documents,
    default_tokenizer_file,
    encode_documents,
)
from payloom.llm.queries import token_lengths, token_round_trip
from payloom.llm.token_counts import (
    length_histogram,
    length_profile,
    length_quantiles,
    truncated_totals,
)
from tests.comparison import assert_rows, physical_plan
from tests.llm.corpora import edge_case_documents, random_text, sample_rows

TRICKY_PIECES = [
    *"'stmdaS1.<  \n\t\r\0\x1c\x85\xa0 　é²",
    "re",
    "ll",
    "ve",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TRICKY_PIECES)).map("".join) | st.text(), min_size=1
    )
)
def test_encoding_matches_reference_tokenizer_and_round_trips(codec, library, texts):
    tokens = codec.encode(pa.array(texts))
    assert [ids.tolist() for ids in tokens] == [
        reference_token_ids(library, text) for text in texts
    ]
    assert codec.decode(tokens) == texts


def test_long_words_long_texts_and_edge_cases(documents, codec, library):
    rng = random.Random(0)
    texts = [
        random_text(rng, 250_000),
        "a" * 100_001,
        "".join(rng.choices("etaoin", k=20_000)),
        " " * 999 + "x",
    ]
    texts += [
        "".join(rng.choices(TRICKY_PIECES, k=50_000)),
        "it'",
        "s <|endof",
        "text|>",
    ]
    texts.append("".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(50_000)))
    rows = [*enumerate(texts), *edge_case_documents("It's here.")]
    encoded = encode_documents(documents(rows), codec)
    assert "Exchange" not in physical_plan(encoded)
    expected = [(doc_id, reference_token_ids(library, text)) for doc_id, text in rows]
    assert_rows(encoded, [(doc_id, len(ids), ids) for doc_id, ids in expected])
    assert_rows(
        decode_documents(encoded, codec),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_decoding_invalid_sequences_matches_reference_tokenizer(table, codec, library):
    rows = list(
        enumerate(np.random.default_rng(0).integers(256, size=(200, 6)).tolist())
    )
    encoded = table(
        "doc_id long, token_ids array<int>",
        [*rows, (-1, None), (-2, [64, None, -1, 10**6, 65])],
    )
    expected = [
        (doc_id, library.decode(ids, skip_special_tokens=False)) for doc_id, ids in rows
    ]
    assert_rows(decode_documents(encoded, codec), [*expected, (-1, ""), (-2, "ab")])


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_computes_truncated_totals_and_quantiles_from_histogram(
    documents, codec, library
):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, rng.randrange(40))) for doc_id in range(190)
    ] + edge_case_documents("one two")
    rows.append((999, random_text(rng, 20_000)))
    lengths = np.array([len(reference_token_ids(library, text)) for _, text in rows])
    profile = length_profile(length_histogram(documents(rows), codec))
    limits = [0, 1, 7, 64, int(lengths.max()), 10**9]
    probabilities = [0.005, 0.25, 0.5, 0.99, 1.0]
    overflows = {limit: np.maximum(lengths - limit, 0) for limit in limits}
    assert_rows(
        truncated_totals(profile, limits),
        [
            (
                limit,
                int(sum(lengths - overflow)),
                int(sum(overflow)),
                int(sum(overflow > 0)),
            )
            for limit, overflow in overflows.items()
        ],
    )
    quantiles = np.quantile(lengths, probabilities, method="inverted_cdf").tolist()
    assert_rows(
        length_quantiles(profile, probabilities),
        zip(probabilities, quantiles, strict=True),
    )


def test_empty_table(documents, codec):
    assert encode_documents(documents([]), codec).collect() == []
    profile = length_profile(length_histogram(documents([]), codec))
    assert profile.collect() == []
    assert_rows(truncated_totals(profile, [8]), [(8, 0, 0, 0)])
    assert_rows(length_quantiles(profile, [0.5]), [(0.5, None)])


def test_queries_on_sample_data(spark, small_tables, library):
    def compute_length_and_digests(ids):
        packed = struct.pack(f"<{len(ids)}I", *ids)
        text = library.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = sample_rows(small_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, *compute_length_and_digests(reference_token_ids(library, text)))
        for doc_id, text in rows
    ]
    assert_rows(token_round_trip(spark, small_tables), expected)

    lengths = [row[1] for row in expected]

    def build_profile_row(limit, count):
        tail_lengths = [n for n in lengths if n >= limit]
        truncated_total = sum(min(n, limit) for n in lengths)
        cdf = sum(n <= limit for n in lengths) / len(lengths)
        return (
            limit,
            count,
            len(tail_lengths),
            sum(tail_lengths),
            truncated_total,
            cdf,
            len(lengths),
            sum(lengths),
        )

    assert_rows(
        token_lengths(spark, small_tables),
        [build_profile_row(*entry) for entry in Counter(lengths).items()],
    )
