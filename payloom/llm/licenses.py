"""License detection by matching digests of canonicalized text.

Canonicalization drops copyright lines, folds case, collapses punctuation and whitespace to single spaces,
and normalizes equivalent spellings. The digest of the full text is then joined against the digests of known
licenses. Notices are usually embedded in longer documents, so each complete paragraph and line is looked up
as well. Matching is exact: a text that differs by one word is treated as a different license.
"""

import hashlib
import re
import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.batches import Columns, compute_columns
from payloom.llm.license_digests import FULL_TEXT_DIGESTS, NO_APPENDIX_DIGESTS
from payloom.llm.license_texts import iter_license_texts
from payloom.llm.tables import valid_text
from payloom.operators.joins import lookup
from payloom.sources.scratch import materialize
from payloom.sources.tables import small_table

# Maps spelling variants in license texts to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "licencee": "licensee",
    "licencees": "licensees",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "programme": "program",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
}

_SPELLING_REPLACEMENTS = [
    (f" {old} ".encode(), f" {new} ".encode())
    for old, new in EQUIVALENT_SPELLINGS.items()
]
_ASCII_PUNCTUATION_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalnum() or chr(b) == "&" else 32 for b in range(256)
)
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f](?<!\w)")

# Must not match wrapped lines of a license body that start with "copyright notice" or "(c) You".
_COPYRIGHT_LINE = re.compile(r"\W*?(?:copyright:?\s*(?:\(c\)|[©\d<\[{])|©|\(c\)\s*\d)")
_RIGHTS_RESERVED = b"all rights reserved"

# The non-endorsement clause has a placeholder for the copyright holder, so accept any name there.
_HOLDER_NAME = re.compile(rb" neither the name of (?:\S+ ){1,8}?nor the names of ")

_DIGEST_SCHEMA = "whole binary, parts array<binary>"


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return `license` and `digest` for common licenses, standard headers and one-line notices."""
    texts_df = small_table(spark, iter_license_texts(), "license string, text string")
    digest_rows = [*FULL_TEXT_DIGESTS.items(), *NO_APPENDIX_DIGESTS.items()]
    precomputed_df = small_table(spark, digest_rows, "license string, hex string")
    return digest_licenses(texts_df).union(
        precomputed_df.select("license", F.unhex("hex"))
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Return `license` and `digest` for a directory of `<license>.txt` files, such as the SPDX list."""
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    files_df = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    texts_df = files_df.select(
        F.regexp_replace(file_name, r"\.txt$", ""), "value"
    ).toDF("license", "text")
    return digest_licenses(texts_df)


def digest_licenses(texts_df: DataFrame) -> DataFrame:
    """Hash (`license`, `text`) rows into (`license`, `digest`), dropping texts that are null or have no words."""
    digests_df = compute_columns(
        texts_df.select("license", valid_text()),
        _compute_digests,
        _DIGEST_SCHEMA,
        keep=["license"],
    )
    return digests_df.filter("size(parts) > 0").select(
        "license", F.col("whole").alias("digest")
    )


def scan_licenses(documents_df: DataFrame, known_licenses_df: DataFrame) -> DataFrame:
    """Match documents against `known_licenses_df` (`license`, `digest`) and return one row per `doc_id`.

    `license` is the full-text match, or null. `licenses` is a sorted array of all licenses that match the full
    text, a paragraph or a line. If several licenses share a canonical text, the name that sorts first is used.

    Null or empty texts match nothing, and long texts are not truncated. Rows with the same ID, including null,
    are aggregated together. Invalid UTF-8 bytes are treated as punctuation. Other columns are ignored, and
    empty input produces empty output.
    """
    catalog_df = materialize(
        known_licenses_df.groupBy("digest").agg(F.min("license").alias("license"))
    )
    digests_df = compute_columns(
        documents_df.select("doc_id", valid_text()), _compute_digests, _DIGEST_SCHEMA
    )
    segments_df = digests_df.select(
        "doc_id", "whole", F.explode_outer("parts").alias("digest")
    )
    return (
        lookup(segments_df, catalog_df, ["digest"])
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("digest") == F.col("whole"), F.col("license"))).alias(
                "license"
            ),
            F.array_sort(F.collect_set("license")).alias("licenses"),
        )
    )


def canonicalize_text(text: str) -> tuple[bytes, set[bytes]]:
    """Return the canonical text and its non-empty canonical segments (full text, paragraphs and lines)."""
    paragraphs: list[list[bytes]] = [[]]
    for line in unicodedata.normalize("NFKC", text).casefold().splitlines():
        if _COPYRIGHT_LINE.match(line):
            paragraphs[-1] += (
                [_RIGHTS_RESERVED] if _RIGHTS_RESERVED in _normalize_line(line) else []
            )
        elif words := _normalize_line(line):
            paragraphs[-1].append(words)
        else:
            paragraphs.append([])
    lines = [line for paragraph in paragraphs for line in paragraph]
    full_text = _join_lines(lines)
    segments = {full_text, *map(_join_lines, paragraphs), *lines} - {b""}
    if (normalized_text := _normalize_spelling(full_text)) != full_text:
        return normalized_text, set(map(_normalize_spelling, segments))
    return full_text, segments


def _normalize_line(line: str) -> bytes:
    cleaned_line = line if line.isascii() else _NON_ASCII_PUNCTUATION.sub(" ", line)
    return b" ".join(
        cleaned_line.encode().translate(_ASCII_PUNCTUATION_TO_SPACES).split()
    )


def _join_lines(lines: list[bytes]) -> bytes:
    """Join lines, dropping "All rights reserved" as part of the copyright line unless it is the only content."""
    return b" ".join([line for line in lines if line != _RIGHTS_RESERVED] or lines[:1])


def _normalize_spelling(words: bytes) -> bytes:
    words = _HOLDER_NAME.sub(
        b" neither the name of the copyright holder nor the names of ", b" %b " % words
    )
    for old, new in _SPELLING_REPLACEMENTS:
        while old in words:
            words = words.replace(old, new)
    return words[1:-1]


def _compute_digests(batch: pa.RecordBatch) -> Columns:
    canonical_forms = [
        canonicalize_text(text or "") for text in batch["text"].to_pylist()
    ]
    return {
        "whole": [
            hashlib.sha256(full_text).digest() for full_text, _ in canonical_forms
        ],
        "parts": [
            [hashlib.sha256(segment).digest() for segment in segments]
            for _, segments in canonical_forms
        ],
    }
