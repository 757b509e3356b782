"""Spark and Parquet do not validate that strings are UTF-8, so invalid UTF-8 must not fail a job."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from payloom.llm.bpe import encode_documents
from payloom.llm.language import fit_language_model, identify_languages
from payloom.llm.licenses import built_in_licenses, scan_licenses
from payloom.llm.near_dedup import group_near_duplicates
from payloom.llm.sentence_dedup import remove_repeated_sentences
from payloom.llm.suffix_dedup import remove_repeated_bytes
from tests.comparison import assert_rows

# Synthetic text with two encoding errors: a Latin-1 byte and a truncated multi-byte character at the end.
INVALID_UTF8 = b"The caf\xe9 was shut. Nobody minded it. We went home.\nReleased under the MIT License.\n\xf0\x9f"
MENDED = INVALID_UTF8.decode(errors="replace")
FRENCH = "Le café était fermé, alors nous sommes rentrés."


@pytest.fixture(scope="module")
def corpus(table):
    rows = [
        (1, INVALID_UTF8, "en", "a", 0),
        (2, INVALID_UTF8, None, "a", 0),
        (3, FRENCH.encode(), "fr", "a", 0),
    ]
    binary_df = table(
        "doc_id long, text binary, lang string, source string, n_chars long", rows
    )
    return binary_df.withColumn("text", F.col("text").cast("string"))


def test_language_identification_handles_invalid_utf8(corpus):
    result = identify_languages(corpus, fit_language_model(corpus))
    assert_rows(result.select("doc_id", "lang_pred"), [(1, "en"), (2, "en"), (3, "fr")])


def test_license_scan_handles_invalid_utf8(spark, corpus):
    result = scan_licenses(corpus, built_in_licenses(spark))
    assert_rows(
        result.select("doc_id", "licenses"), [(1, ["MIT"]), (2, ["MIT"]), (3, [])]
    )


def test_sentence_dedup_handles_invalid_utf8(corpus):
    deduplicated = remove_repeated_sentences(corpus).select("doc_id", "text")
    assert_rows(deduplicated, [(1, MENDED), (2, ""), (3, FRENCH)])


def test_byte_level_operators_accept_invalid_utf8(corpus, codec):
    assert_rows(
        group_near_duplicates(corpus).select("doc_id", "component_id"),
        [(1, 1), (2, 1), (3, 3)],
    )
    deduplicated = remove_repeated_bytes(corpus).select("doc_id", "kept")
    assert_rows(deduplicated, [(1, INVALID_UTF8), (2, b""), (3, FRENCH.encode())])
    decoded = encode_documents(corpus, codec, ["decoded"]).select("doc_id", "decoded")
    assert_rows(decoded, [(1, MENDED), (2, MENDED), (3, FRENCH)])


@pytest.mark.parametrize(
    "label", ["lang", "string(NULL)"], ids=["labelled", "unlabelled"]
)
def test_first_pipeline_stage_outputs_valid_utf8(spark, corpus, label):
    filtered = corpus_pipeline.keep_known_languages(
        spark, corpus.withColumn("lang", F.expr(label)), "unused"
    )
    assert_rows(
        filtered.select("doc_id", "text"), [(1, MENDED), (2, MENDED), (3, FRENCH)]
    )
    assert filtered.filter("NOT is_valid_utf8(text)").isEmpty()
