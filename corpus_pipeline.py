"""From raw documents to training tokens: languages, near copies, repeated passages, the mix, and encoding.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except
the last return the document schema and drop any extra columns. Every stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm.bpe import BytePairCodec, encode_documents
from payloom.llm.language import fit_language_model, has_letter, identify_languages
from payloom.llm.mixing import apply_mix
from payloom.llm.near_dedup import NearDuplicateRule, group_near_duplicates
from payloom.llm.queries import weighted_mix_plan
from payloom.llm.suffix_dedup import remove_repeated_bytes
from payloom.llm.tables import read_documents, valid_text
from payloom.operators.joins import lookup
from payloom.session import start_session
from payloom.sources.scratch import materialize
from payloom.sources.warehouse import Warehouse

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Minimum confidence required to classify a text as one of the model's languages.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or match no known language, and fill in missing labels.

    If no document is labeled, there is no training data and only texts without letters are dropped. Invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    model = fit_language_model(docs)
    if not model.families:
        return (
            docs.filter(has_letter()).withColumn("text", valid_text()).select(*COLUMNS)
        )
    accepted = identify_languages(docs, model, carry=COLUMNS[1:]).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return accepted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row per group with the lowest ID. Rows with a null ID are all kept."""
    groups = group_near_duplicates(
        docs, NearDuplicateRule(shingle_words=5, similarity=0.8)
    )
    id_counts = groups.filter("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(id_counts.filter("NOT kept OR count > 1").drop("count"))
    docs = docs.select(*COLUMNS)
    unique_docs = lookup(docs, duplicate_ids, ["doc_id"], "left_anti")
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    duplicates_by_id = lookup(
        docs, duplicate_ids.filter("kept"), ["doc_id"], "left_semi"
    ).groupBy("doc_id")
    return unique_docs.union(
        duplicates_by_id.agg(F.max(F.struct(*COLUMNS)).alias("row")).select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and drop documents emptied as a result."""
    deduped = remove_repeated_bytes(
        docs, min_bytes=50, whole_characters=True, carry=["lang", "source"]
    )
    text = F.col("kept").cast("string")
    remaining = deduped.filter("n_removed = 0 OR n_removed < n_bytes")
    return remaining.withColumns(
        {"text": text, "n_chars": F.length(text).cast("long")}
    ).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Upsampled documents appear as duplicate rows."""
    docs = docs.select(*COLUMNS)
    return apply_mix(docs, weighted_mix_plan(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `token_ids` and `n_tokens`. `round_trips` flags whether decoding restores the text."""
    output_cols = ["token_ids", "decoded"]
    passthrough_cols = ["lang", "source", "text"]
    encoded = encode_documents(
        docs, BytePairCodec.from_file(), output_cols, carry=passthrough_cols
    )
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.withColumn("round_trips", round_trips).drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, each reading the persisted output of the previous one.

    Outputs are written to `output_dir` as Parquet tables named after the stages. Without `output_dir`, they are
    kept only for the lifetime of the application.
    """
    warehouse = Warehouse(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = warehouse.replace(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(start_session("corpus-pipeline"), arguments.tables, arguments.output)
