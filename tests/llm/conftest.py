from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payloom.llm.bpe import BytePairCodec

# Output and internal column names used by the operators.
CLASHING_NAMES = """
    block component content copies digest draw fingerprint has_letter kept license n_bytes n_removed n_tokens
    node order rank root row running score shard size spans start target tile vector version weight whole
""".split()


@pytest.fixture(scope="session")
def table(frames) -> Callable[[str, Sequence], DataFrame]:
    """Return a factory for DataFrames coalesced to two partitions, with extra columns to test name collisions."""
    extra_columns = dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    return (
        lambda schema, rows: frames.of(schema, rows)
        .withColumns(extra_columns)
        .coalesce(2)
    )


@pytest.fixture(scope="session")
def documents(table) -> Callable[[Sequence], DataFrame]:
    return lambda rows: table("doc_id long, text string", rows)


@pytest.fixture(scope="session")
def embeddings(table) -> Callable[[Sequence], DataFrame]:
    return lambda rows: table("vec_id long, embedding array<double>", rows)


@pytest.fixture(scope="session")
def codec() -> BytePairCodec:
    return BytePairCodec.from_file()
