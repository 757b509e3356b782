"""Apply NumPy functions to DataFrames in size-bounded chunks or evenly distributed groups."""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from payloom.functions.columns import ColumnOrName
from payloom.llm.arrays import run_bounds
from payloom.session import shuffle_partitions

# Result columns keyed by name, as NumPy arrays, Arrow arrays or lists.
Columns = dict[str, Sequence]

ArrowRows = pa.RecordBatch | pa.Table

# Processing a chunk of text uses tens of times its size in memory.
CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size, so that chunks of empty strings are also bounded.
_ROW_BYTES = 256

# Groups may be up to this many times smaller than the size limit to increase parallelism.
_MAX_SPLIT_FACTOR = 64


def compute_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    sized_by: str = "text",
    portion_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of rows and return each row's `keep` columns and computed `schema` columns.

    A chunk ends at the row where the cumulative size of the `sized_by` column reaches `portion_bytes`.
    """
    computed_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(computed_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, sized_by, portion_bytes):
                results = pa.RecordBatch.from_pydict(func(chunk), arrow_schema).columns
                yield pa.record_batch(
                    [*map(chunk.column, keep), *results], [*keep, *arrow_schema.names]
                )

    passthrough_fields = [StructField(name, df.schema[name].dataType) for name in keep]
    return df.mapInArrow(
        process_partition, StructType([*passthrough_fields, *computed_schema])
    )


def iter_chunks(
    batch: ArrowRows, sized_by: str, chunk_size: int = CHUNK_BYTES
) -> Iterator[ArrowRows]:
    """Yield consecutive slices with about `chunk_size` bytes or list elements in the `sized_by` column."""
    column = batch[sized_by]
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    sizes = length_func(column).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    for start, stop in pairwise(run_bounds((np.cumsum(sizes) - sizes) // chunk_size)):
        yield batch.slice(start, stop - start)


def choose_group_count(spark: SparkSession, total_size: int, max_size: int) -> int:
    """Choose a group count that splits `total_size` bytes or rows into groups of at most `max_size`.

    Each shuffle partition gets the same number of groups, unless that would make the groups too small.
    """
    num_partitions = shuffle_partitions(spark)
    groups_per_partition = math.ceil(total_size / max_size / num_partitions)
    return max(
        1,
        min(
            groups_per_partition * num_partitions,
            math.ceil(total_size * _MAX_SPLIT_FACTOR / max_size),
        ),
    )


def hash_to_group(num_groups: int, *columns: ColumnOrName) -> Column:
    """Hash the column values to a deterministic group ID in `[0, num_groups)`."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_groups)).cast("int")


def group_round_robin(df: DataFrame, column: str, num_groups: int) -> GroupedData:
    """Group by an ID in `[0, num_groups)`, distributing groups round-robin to avoid hash partition skew."""
    return df.repartitionById(
        min(num_groups, shuffle_partitions(df.sparkSession)), column
    ).groupBy(column)


def apply_per_group(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group. The caller is responsible for limiting group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return groups.applyInArrow(
        lambda table: pa.table(func(table), schema=arrow_schema), schema
    )


def apply_per_cogroup(
    left: GroupedData,
    right: GroupedData,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each pair of groups that share a key. Either side may be empty."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    cogrouped = left.cogroup(right)
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.table(func(lhs, rhs), schema=arrow_schema), schema
    )


def apply_per_group_batch(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to batches of complete groups: `apply_per_group` for high-cardinality integer keys."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in _iter_complete_groups(batches, key):
            yield pa.RecordBatch.from_pydict(func(groups), arrow_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        elif buffer and buffer[-1][key][-1] != batch[key][0]:
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield pa.Table.from_batches(buffer)
