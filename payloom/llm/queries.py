"""Corpus operators with production settings, each taking a SparkSession and a data directory.

The SQL constants are DuckDB reference queries used to validate the results that can be expressed in SQL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.bpe import BytePairCodec, encode_documents
from payloom.llm.embedding_dedup import group_similar_vectors
from payloom.llm.language import fit_language_model, identify_languages
from payloom.llm.licenses import built_in_licenses, scan_licenses
from payloom.llm.mixing import (
    compute_document_sizes,
    plan_mix,
    assign_cyclic_weights,
    compute_source_targets,
)
from payloom.llm.near_dedup import NearDuplicateRule, group_near_duplicates
from payloom.llm.sentence_dedup import remove_repeated_sentences
from payloom.llm.suffix_dedup import remove_repeated_bytes
from payloom.llm.tables import read_documents, read_embeddings
from payloom.llm.token_counts import length_histogram, length_profile
from payloom.llm.top_k import top_inner_products

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

SIMILAR_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a, usable b
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95),
reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reach.vec_id, links.other FROM reach JOIN links ON links.vec_id = reach.other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reach GROUP BY vec_id
"""

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q, usable c WHERE q.vec_id % 50 = 0 AND q.vec_id != c.vec_id)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle FROM placed
    WHERE next_word IS NOT NULL OR n_words = 1),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS (
    SELECT common.doc_id, other FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95 and keep one per cluster."""
    return group_similar_vectors(read_embeddings(spark, data_dir), threshold=0.95).drop(
        "audit_recall"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license texts and license notices in each document."""
    return scan_licenses(read_documents(spark, data_dir), built_in_licenses(spark))


def weighted_mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights, preserving the word count and capping sources at three epochs."""
    document_sizes = compute_document_sizes(documents)
    weights = assign_cyclic_weights(document_sizes, SOURCE_WEIGHTS)
    return plan_mix(
        document_sizes,
        compute_source_targets(document_sizes, weights, budget=1.0, max_epochs=3.0),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    plan = weighted_mix_plan(read_documents(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count documents and tokens by encoded length, and the tokens retained when truncating to each length."""
    codec = BytePairCodec.from_file(tokenizer_file)
    return length_profile(length_histogram(read_documents(spark, data_dir), codec))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every fiftieth embedding by quantized inner product."""
    embeddings = read_embeddings(spark, data_dir)
    return top_inner_products(
        embeddings.filter("vec_id % 50 = 0"), embeddings, k=5, scale=256
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence runs from the documents, keeping the first occurrence."""
    return remove_repeated_sentences(read_documents(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 50-byte substrings and return per-document counts and a hash of the remaining bytes."""
    deduped = remove_repeated_bytes(read_documents(spark, data_dir), min_bytes=50)
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with a word-bigram Jaccard similarity of at least 0.8 and keep one per cluster."""
    return group_near_duplicates(
        read_documents(spark, data_dir),
        NearDuplicateRule(shingle_words=2, similarity=0.8),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model, carry=["held_out"])


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token IDs and the decoded text."""
    codec = BytePairCodec.from_file(tokenizer_file)
    encoded = encode_documents(
        read_documents(spark, data_dir), codec, outputs=["packed_ids", "decoded"]
    )
    digests = F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)
