"""General helpers for building columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def null_to_false(condition: Column) -> Column:
    """Return the condition with nulls replaced by false."""
    return F.coalesce(condition, F.lit(False))


def any_of(conditions: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.or_, map(as_column, conditions))


def all_of(conditions: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.and_, map(as_column, conditions))


def case_by_key(selector: ColumnOrName, cases: Mapping[object, object]) -> Column:
    """Return the column or literal in `cases` whose key equals `selector`, or null if none matches."""
    selector = as_column(selector)
    return F.coalesce(*(F.when(selector == key, value) for key, value in cases.items()))


def names_of_true_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    nullable_names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    # Unlike array_compact, array_except keeps the projection in whole-stage codegen.
    return F.array_except(nullable_names, F.array(F.lit(None).cast("string")))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide two integers or decimals exactly, truncating the quotient towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def checksum(column_names: Iterable[str]) -> Column:
    """Compute an aggregate checksum that ignores row order and includes duplicate rows."""
    hash_inputs = (part for name in column_names for part in (F.isnull(name), name))
    return F.sum(F.xxhash64(*hash_inputs).cast("decimal(28,0)"))
