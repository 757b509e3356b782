"""Synthetic test corpora and helpers for computing brute-force reference results."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.comparison import assert_rows

_SYLLABLES = "ka lo mi ne su ta ri vo é ßa 山 \U0001d508".split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def edge_case_documents(text: str) -> list[tuple]:
    """Build edge cases from `text`: null and blank texts, null IDs, a duplicate row and an ID with two texts."""
    return [
        (-9, None),
        (-8, ""),
        (-7, " \t\n"),
        (None, text),
        (None, None),
        (10**12, text),
        (10**12, text),
        (10**12 + 1, text),
        (10**12 + 1, text[::-1]),
    ]


def sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected = connection.sql(statement)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())
