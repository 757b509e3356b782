"""Test language identification accuracy on held-out texts, using synthetic languages."""

import random
import zlib

import pytest

from payloom.llm.language import fit_language_model, identify_languages
from payloom.llm.queries import document_languages
from tests.comparison import assert_rows
from tests.llm.corpora import sample_rows

# Languages in the same family differ by only one syllable.
SYLLABLES = {
    "da": "sk er hv en og ud øj".split(),
    "nb": "sk er hv en og ud øy".split(),
    "sv": "sk er hv en og ud ög".split(),
    "es": "la os qu ar de mi ción".split(),
    "pt": "la os qu ar de mi ção".split(),
    "xx": "山 川 日 月".split(),
}


def random_text_in_language(rng, lang, num_words=40):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(table):
    return lambda rows: table("doc_id long, text string, lang string", rows)


@pytest.fixture(scope="module")
def model(labelled):
    rng = random.Random(0)
    rows = [
        (None, random_text_in_language(rng, lang), lang)
        for lang in SYLLABLES
        for _ in range(60)
    ]
    unusable_rows = [
        (1, None, "zz"),
        (2, "123 ?", "zz"),
        (3, random_text_in_language(rng, "es"), None),
    ]
    return fit_language_model(
        labelled(rows + rows[:1] * 200 + unusable_rows), max_examples=300
    )


def test_fits_one_classifier_per_family_and_related_language_pair(model):
    assert model.families == [("da", "nb", "sv"), ("es", "pt"), ("xx",)]
    assert len(model.machines) == 3 + 3 + 1


def test_distinguishes_related_languages_regardless_of_input_label(labelled, model):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 30
    rows = [
        (doc_id, random_text_in_language(rng, lang).upper(), "sv")
        for doc_id, lang in enumerate(languages)
    ]
    result = identify_languages(labelled(rows), model)
    assert_rows(result.select("doc_id", "lang_pred"), enumerate(languages))
    assert all(0.5 < row.score <= 1 for row in result.collect())


def test_edge_cases_and_dominant_language_of_long_text(documents, model):
    rng = random.Random(2)
    long_text = random_text_in_language(rng, "da", 5000) + random_text_in_language(
        rng, "pt", 200_000
    )
    spanish = random_text_in_language(rng, "es")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 € …"),
        (4, long_text),
        (None, spanish),
        (None, spanish),
        (5, "ω"),
    ]
    result = identify_languages(documents(rows), model)
    assert_rows(
        result.filter("doc_id IS DISTINCT FROM 5").selectExpr(
            "doc_id", "lang_pred", "score = 0"
        ),
        [
            (1, "und", True),
            (2, "und", True),
            (3, "und", True),
            (4, "pt", False),
            *[(None, "es", False)] * 2,
        ],
    )
    unseen_language_row = result.filter("doc_id = 5").first()
    assert (
        unseen_language_row.lang_pred in SYLLABLES and unseen_language_row.score < 0.5
    )


def test_unseen_language_scores_low_when_model_has_no_related_languages(
    labelled, documents
):
    rng = random.Random(3)
    model = fit_language_model(
        labelled(
            [
                (None, random_text_in_language(rng, lang), lang)
                for lang in ("da", "es") * 30
            ]
        )
    )
    rows = [
        (1, random_text_in_language(rng, "da")),
        (2, random_text_in_language(rng, "es")),
        (3, "Это написано на другом языке."),
    ]
    result = identify_languages(documents(rows), model)
    assert_rows(
        result.filter("score >= 0.5").select("doc_id", "lang_pred"),
        [(1, "da"), (2, "es")],
    )


@pytest.mark.parametrize(
    ("lang", "answer"), [(None, ("und", 0.0)), ("fi", ("fi", 1.0))]
)
def test_model_with_zero_or_one_language(labelled, lang, answer):
    df = labelled([(1, "kissa", lang)])
    assert_rows(identify_languages(df, fit_language_model(df)), [(1, *answer)])


def test_empty_table(labelled):
    assert (
        identify_languages(labelled([]), fit_language_model(labelled([]))).collect()
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, medium_tables):
    labels = dict(sample_rows(medium_tables, "documents", "doc_id", "lang"))
    result = document_languages(spark, medium_tables).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)
