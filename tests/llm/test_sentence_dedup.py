"""Test sentence span deduplication against a brute-force search over spans of every length."""

import random
from collections import Counter

from pyspark.sql import functions as F

from payloom.llm.queries import repeated_sentences
from payloom.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from payloom.session import settings
from tests.comparison import assert_rows
from tests.llm.corpora import edge_case_documents, random_text, sample_rows

PASSAGE = 'The tide came in at noon. "Nobody minded!" The boats rose with it.'


def reference_sentence_dedup(texts, rule):
    seen = set()
    for doc_id, sentences in enumerate(texts):
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentence.strip() for sentence in sentences[start:end])
                num_chars = sum(map(len, span))
                if (
                    len(span) >= rule.sentences and num_chars >= rule.min_chars
                ) or num_chars >= rule.long_chars:
                    removed_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        deduplicated = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        yield doc_id, len(sentences), len(removed_indices), deduplicated


def test_removes_every_sentence_in_duplicate_span(documents):
    rng, rule = random.Random(0), SpanRule()
    sentences = [
        random_text(rng, rng.choice([1, 1, 2, 5, 30])) + rng.choice([".", "?)", "。"])
        for _ in range(14)
    ]
    texts = [
        [
            rng.choice(sentences) + rng.choice([" ", "\n", "  \n"])
            for _ in range(rng.randrange(15))
        ]
        for _ in range(200)
    ]
    result = remove_repeated_sentences(
        documents(list(enumerate(map("".join, texts)))), rule
    )
    assert_rows(result.drop("spans"), reference_sentence_dedup(texts, rule))


def test_keeps_first_occurrence_and_short_duplicates(documents):
    rows = [
        (2, f"Yes. No. So. {PASSAGE}\nThe end"),
        (1, f"{PASSAGE} Yes. No. So."),
        (3, PASSAGE[:42]),
    ]
    assert_rows(
        remove_repeated_sentences(documents(rows)),
        [
            (2, 7, 3, [(13, 80)], "Yes. No. So. The end"),
            (1, 6, 0, [], rows[1][1]),
            (3, 2, 0, [], rows[2][1]),
        ],
    )


def test_edge_cases_and_duplicate_at_end_of_long_text(documents):
    long_text = random_text(random.Random(0), 200_000) + ". "
    rows = [*edge_case_documents(PASSAGE), (10**13, long_text + PASSAGE)]
    expected = [*rows[:7], (10**12 + 1, ""), rows[8], (10**13, long_text)]
    assert_rows(
        remove_repeated_sentences(documents(rows)).select("doc_id", "text"), expected
    )


def test_null_ids_do_not_cause_partition_skew(spark):
    doc_id_col = F.when(F.col("id") % 3 > 0, F.col("id") - 100).alias("doc_id")
    df = spark.range(3000, numPartitions=16).select(
        doc_id_col, F.lit(PASSAGE).alias("text")
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"},
    ):
        result = (
            remove_repeated_sentences(df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert Counter(row.doc_id for row in result if row.text) == {None: 1000, -99: 1}
    assert max(Counter(row.task for row in result).values()) < 3000 / 4


def test_tables_without_sentences(documents):
    assert remove_repeated_sentences(documents([])).collect() == []
    assert_rows(
        remove_repeated_sentences(documents([(1, None)])), [(1, 0, 0, [], None)]
    )


def test_query_empties_later_duplicates_in_sample_data(spark, small_tables):
    rows = sorted(sample_rows(small_tables, "documents", "doc_id", "text"))
    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows)}
    duplicate_ids = {
        doc_id
        for doc_id, text in rows
        if first_id_by_text[text] < doc_id and len(text) > 300
    }
    deduplicated = dict(
        repeated_sentences(spark, small_tables).select("doc_id", "text").collect()
    )
    assert len(deduplicated) == len(rows)
    assert {deduplicated[doc_id].strip() for doc_id in duplicate_ids} == {""}
