"""Test source targets against hand-computed values, and samples against systematic sampling guarantees."""

import math
import random
from collections import Counter, defaultdict

import pytest

from payloom.llm.mixing import (
    apply_mix,
    compute_document_sizes,
    plan_mix,
    assign_cyclic_weights,
    compute_source_targets,
)
from payloom.llm.queries import source_mix, weighted_mix_plan
from payloom.session import settings
from tests.comparison import assert_rows
from tests.llm.corpora import edge_case_documents, sample_rows


@pytest.fixture(scope="module")
def sourced(table):
    return lambda rows: table("doc_id long, text string, source string", rows)


def assert_systematic_sampling(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for rows in by_source.values():
        target = rows[0].target
        expected_copies = rows[0].target / sum(row.size for row in rows)
        assert {row.copies for row in rows if row.size} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert abs(sum(row.copies * row.size for row in rows) - target) < max(
            row.size for row in rows
        )


def test_weights_are_assigned_in_code_point_order_with_nulls_last(sourced):
    names = ["", "B", "a", "src10", "src2", "￮", "\U0001d508", None]
    doc_sizes = compute_document_sizes(
        sourced([(1, "word", name) for name in reversed(names * 2)])
    )
    assert_rows(
        assign_cyclic_weights(doc_sizes, [5, 2, 1]),
        zip(names, [5.0, 2.0, 1.0] * 3, strict=False),
    )


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (0.01, [5.0, 3.0, 2.0]),
        (1.0, [30.0, 450.0, 520.0]),
        (9.0, [30.0, 450.0, 2490.0]),
    ],
    ids=["none full", "one fills the next", "all full"],
)
def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    sourced, frames, budget, expected
):
    sizes = {"tiny": 10, "small": 150, None: 830, "unweighted": 10, "wordless": 0}
    doc_sizes = compute_document_sizes(
        sourced([(1, "w " * size, source) for source, size in sizes.items()])
    )
    weights = [("tiny", 5), ("small", 3), (None, 2), ("wordless", 4), ("absent", 7)]
    assert_rows(
        compute_source_targets(
            doc_sizes, frames.of("source string, weight int", weights), budget=budget
        ),
        zip(sizes, sizes.values(), [*expected, 0.0, 0.0], strict=True),
    )


def test_sources_meet_targets_regardless_of_partitioning(spark, sourced):
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["a", "b", "c", "d", "e", "f", None]
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1.2)), rng.choice(sources))
        for doc_id in range(3000)
    ]
    plan = weighted_mix_plan(sourced(rows)).collect()
    assert_systematic_sampling(plan)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_rows(weighted_mix_plan(sourced(rows[::-1])), plan)


def test_random_offset_makes_copy_counts_unbiased(sourced, frames):
    sources = [str(i) for i in range(2000)]
    doc_sizes = compute_document_sizes(
        sourced([(1, "word", source) for source in sources])
    )
    targets = frames.of(
        "source string, source_size long, target double", [(s, 1, 1.3) for s in sources]
    )
    plans = (plan_mix(doc_sizes, targets, seed=seed) for seed in (1, 2))
    seed1_copies, seed2_copies = (
        dict(plan.select("source", "copies").collect()) for plan in plans
    )
    assert seed1_copies != seed2_copies
    assert sum(seed1_copies.values()) / len(sources) == pytest.approx(1.3, abs=0.04)


def test_edge_case_rows_are_emitted_as_planned_with_all_columns(sourced):
    rows = [(*row, "a") for row in edge_case_documents("one word two")] + [
        (1, "w\x0b" * 300_000, None)
    ]
    plan = weighted_mix_plan(sourced(rows))
    assert sorted(row.size for row in plan.collect()) == [0] * 4 + [2] * 5 + [300_000]
    mixed = apply_mix(sourced(rows), plan)
    assert mixed.columns == sourced(rows).columns
    row_counts = Counter((row.doc_id, row.copies) for row in mixed.collect())
    assert row_counts == {
        (None, "extra"): 3,
        (10**12, "extra"): 6,
        (10**12 + 1, "extra"): 6,
        (1, "extra"): 1,
    }


def test_empty_table(sourced):
    assert apply_mix(sourced([]), weighted_mix_plan(sourced([]))).collect() == []


def test_query_on_sample_data(spark, medium_tables):
    rows = sample_rows(medium_tables, "documents", "doc_id", "text")
    plan = source_mix(spark, medium_tables).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(text.encode().split()) for doc_id, text in rows
    }
    assert sum({row.source: row.target for row in plan}.values()) == pytest.approx(
        sum(r.size for r in plan)
    )
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in plan)
    assert_systematic_sampling(plan)
