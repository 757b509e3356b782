"""Two-stage language identification: predict the language family, then the language within it.

Features are hashed byte 2- to 4-grams, weighted by the square root of their relative frequency. One-vs-rest
linear support vector machines (SVMs) select the family. One-vs-one SVMs then vote on the language, which lets
each classifier focus on the few features that distinguish two closely related languages.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.functions.columns import null_to_false
from payloom.llm.arrays import ArrowColumn, RaggedArray, run_bounds
from payloom.llm.batches import (
    Columns,
    compute_columns,
    group_round_robin,
    apply_per_group,
    iter_chunks,
)
from payloom.llm.tables import valid_text
from payloom.operators.joins import lookup
from payloom.sources.tables import small_table

UNDETERMINED = "und"

# ISO 639-1 codes of easily confused languages. Any other label forms its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
}

# The feature hash and its row index within a chunk are packed into 32 bits.
_FEATURE_BITS = 18

# Sampling cutoffs use a log-scale histogram of text hashes, with about 2,000 buckets at any corpus size.
_STEPS_PER_DOUBLING = 32

# SVM penalty parameter C, convergence tolerance on the largest update, and maximum number of epochs.
_COST, _TOLERANCE, _MOST_PASSES = 4.0, 0.05, 50

# Confidence calibration: a text on the SVM margin is assumed to be correctly classified with odds of e^4 to 1.
_LOG_ODDS_PER_MARGIN = 4.0

# The languages in the positive and negative classes of a binary classifier.
BinaryTask = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, and SVM weights (1 MiB per classifier at any corpus size)."""

    families: list[tuple[str, ...]]
    machines: dict[BinaryTask, np.ndarray]

    def predict(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Predict the language of each text in a chunk, scored as family times within-family confidence.

        For single-language families the family confidence is squared, so out-of-distribution text scores
        about 0.25 regardless of which family is nearest.
        """
        features, values = _extract_features(texts)
        family_ids = np.zeros(len(features), int)
        scores = np.ones(len(features))
        if tasks := _build_one_vs_rest_tasks(self.families):
            margins = np.array(
                [self._margins(task, features, values) for task in tasks]
            )
            second_best, best = np.sort(margins, axis=0)[-2:]
            family_ids = margins.argmax(axis=0)
            scores = _margins_to_confidence((best - second_best) / 2)
        languages = np.empty(len(features), object)
        for family_id, family in enumerate(self.families):
            rows = np.flatnonzero(family_ids == family_id)
            lang_idx, margins = self._vote(
                family, features.take(rows), values.take(rows)
            )
            languages[rows] = np.array(family, object)[lang_idx]
            scores[rows] *= (
                _margins_to_confidence(margins) if len(family) > 1 else scores[rows]
            )
        return languages, scores

    def _vote(
        self, family: Sequence[str], features: RaggedArray, values: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the language index with the most one-vs-one votes and its minimum margin (the tie-breaker)."""
        margins = np.full((len(family), len(family), len(features)), np.inf)
        for i, j in combinations(range(len(family)), 2):
            margins[i, j] = self._margins(
                ((family[i],), (family[j],)), features, values
            )
            margins[j, i] = -margins[i, j]
        min_margins = margins.min(axis=1)
        lang_idx = (
            (margins > 0).sum(axis=1) + _margins_to_confidence(min_margins) / 2
        ).argmax(axis=0)
        return lang_idx, min_margins[lang_idx, np.arange(len(features))]

    def _margins(
        self, task: BinaryTask, features: RaggedArray, values: RaggedArray
    ) -> np.ndarray:
        terms = np.append(
            self.machines[task][features.values] * values.values, np.float32(0)
        )
        return np.add.reduceat(terms, features.bounds[:-1], dtype=np.float64) * (
            features.lengths > 0
        )


def has_letter() -> Column:
    return null_to_false(F.col("text").rlike(r"\p{L}"))


def fit_language_model(
    documents: DataFrame,
    *,
    max_examples: int = 4000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Fit a model on a sample of `text` and `lang`, training each classifier in a separate Spark task.

    The sample has at most `max_examples` distinct, untruncated texts, split evenly across languages (but at
    least one each). Sampling is by text hash, so it is deterministic. Rows with a null language or no letters
    are ignored; if no rows remain, the model has no languages.
    """
    spark = documents.sparkSession
    labelled_df = documents.filter(F.col("lang").isNotNull() & has_letter())
    bucket = F.floor(
        F.log2(F.shiftrightunsigned("draw", 1) + 1.0) * _STEPS_PER_DOUBLING
    )
    labelled_df = labelled_df.select(
        "lang", "text", F.xxhash64("text").alias("draw")
    ).withColumn("step", bucket)
    cutoffs = _compute_sampling_cutoffs(labelled_df, max_examples)

    observed_families = _group_by_family(sorted(cutoffs), families)
    pairwise_tasks = [
        ((a,), (b,)) for family in observed_families for a, b in combinations(family, 2)
    ]
    tasks = [*_build_one_vs_rest_tasks(observed_families), *pairwise_tasks]
    if not tasks:
        return LanguageModel(observed_families, {})
    task_labels = [
        (lang, task_id, label)
        for task_id, task in enumerate(tasks)
        for label, languages in zip((1, -1), task, strict=True)
        for lang in languages
    ]
    task_labels = small_table(spark, task_labels, "lang string, machine int, sign int")
    cutoffs = small_table(spark, cutoffs.items(), "lang string, cutoff long")
    sample_df = lookup(
        labelled_df,
        cutoffs,
        ["lang"],
        "left_semi",
        condition=F.col("step") <= F.col("cutoff"),
    )
    train_df = lookup(
        sample_df.distinct().withColumn("text", valid_text()),
        task_labels,
        ["lang"],
        "inner",
    )
    weights_df = apply_per_group(
        group_round_robin(train_df, "machine", len(tasks)),
        _train_linear_svm,
        "machine int, weights binary",
    )
    weights = {
        tasks[task_id]: np.frombuffer(data, np.float32)
        for task_id, data in weights_df.collect()
    }
    return LanguageModel(observed_families, weights)


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, carry: Sequence[str] = ()
) -> DataFrame:
    """Classify each row, returning `doc_id`, the `carry` columns, `lang_pred` and a `score` from 0 to 1.

    Predictions use only the text, without truncation. If the text is null or has no letters, or the model has
    no languages, the result is `und` with score 0. Exact ties are broken alphabetically. Invalid UTF-8 is
    replaced with U+FFFD, including when `text` is in `carry`. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        languages, scores = model.predict(batch["text"])
        can_predict = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(
            model.families
        )
        return {
            "lang_pred": np.where(can_predict, languages, UNDETERMINED),
            "score": scores * can_predict,
        }

    keep_cols = ["doc_id", *carry]
    sanitized_df = documents.withColumn("text", valid_text())
    texts_df = sanitized_df.select(
        *dict.fromkeys([*keep_cols, "text"]), has_letter().alias("has_letter")
    )
    return compute_columns(
        texts_df, predict_batch, "lang_pred string, score double", keep=keep_cols
    )


def _compute_sampling_cutoffs(
    labelled_df: DataFrame, max_examples: int
) -> dict[str, int]:
    """Return, per language, the last hash bucket whose cumulative distinct text count fits the quota."""
    histograms = defaultdict(dict)
    distinct_df = labelled_df.drop("text").distinct()
    for lang, bucket, count in sorted(
        distinct_df.groupBy("lang", "step").count().collect()
    ):
        histograms[lang][bucket] = count

    def find_cutoff(counts: dict[int, int]) -> int:
        n_buckets = np.searchsorted(
            np.cumsum(list(counts.values())), max_examples // len(histograms), "right"
        )
        return list(counts)[max(n_buckets - 1, 0)]

    return {lang: find_cutoff(counts) for lang, counts in histograms.items()}


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[tuple[str, ...]]:
    lang_to_family = {
        lang: name for name, members in families.items() for lang in members
    }
    grouped = defaultdict(list)
    for lang in languages:
        grouped[lang_to_family.get(lang, (lang,))].append(lang)
    return [tuple(members) for members in grouped.values()]


def _build_one_vs_rest_tasks(families: Sequence[tuple[str, ...]]) -> list[BinaryTask]:
    negatives = {
        family: tuple(lang for other in families if other != family for lang in other)
        for family in families
    }
    return [(family, rest) for family, rest in negatives.items() if rest]


def _margins_to_confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins * _LOG_ODDS_PER_MARGIN / 2)) / 2


def _extract_features(texts: ArrowColumn) -> tuple[RaggedArray, RaggedArray]:
    """Return the indices and values of each text's sparse, L2-normalized feature vector."""
    texts = RaggedArray.of_bytes(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
    )
    is_letter = (texts.values >= 0x80) | (texts.values - np.uint8(ord("a")) < 26)
    # Collapse each run of non-letters into a single space.
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[texts.bounds[:-1][texts.lengths > 0]] = True
    normalized_bytes = np.where(is_letter, texts.values, np.uint8(ord(" ")))[keep_mask]
    row_bits = texts.owners()[keep_mask].astype(np.uint32) << _FEATURE_BITS

    ngrams = normalized_bytes.astype(np.uint32)
    keys = []
    for shift in (1, 2, 3):
        ngrams = ngrams[:-1] << 8 | normalized_bytes[shift:]
        hashes = (ngrams * 0x9E3779B1) >> (32 - _FEATURE_BITS)
        keys.append((row_bits[shift:] | hashes)[row_bits[shift:] == row_bits[:-shift]])
    keys = np.sort(np.concatenate(keys))
    runs = run_bounds(keys)
    keys = keys[runs[:-1]]
    offsets = np.searchsorted(
        keys, np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    )
    totals = np.repeat(np.diff(runs[offsets]).astype(np.float32), np.diff(offsets))
    features = (keys & ((1 << _FEATURE_BITS) - 1)).view(np.int32)
    return RaggedArray(features, offsets), RaggedArray(
        np.sqrt(np.diff(runs).astype(np.float32) / totals), offsets
    )


def _train_linear_svm(examples: pa.Table) -> Columns:
    """Train a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
    vectors = [
        row
        for chunk in iter_chunks(examples, "text")
        for row in zip(*_extract_features(chunk["text"]))
    ]
    labels = examples["sign"].to_pylist()
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    ridge = 1 / (2 * _COST)
    rng = np.random.default_rng(0)
    for _ in range(_MOST_PASSES):
        max_step = 0.0
        for row in rng.permutation(len(labels)):
            features, values = vectors[row]
            gradient = (
                labels[row] * float(weights[features] @ values) - 1 + ridge * duals[row]
            )
            if step := max(-duals[row], -gradient / (1 + ridge)):
                duals[row] += step
                weights[features] += step * labels[row] * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return {"machine": [examples["machine"][0].as_py()], "weights": [weights.tobytes()]}
