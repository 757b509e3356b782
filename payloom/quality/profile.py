"""Exact column profiling with one scan per table and a single aggregation across all tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from payloom.functions.money import nan_to_null
from payloom.operators.joins import union_all
from payloom.schemas import DATASETS, LOADED_AT
from payloom.sources.tables import read_table, small_table

_COUNTS = ["row_count", "null_count", "distinct_count"]
_TEXT_MEASURES = ["max_length", "top_value", "top_count"]


def _as_text_and_number(field: StructField) -> tuple[Column, Column]:
    """Cast a column to a (string, double) pair so that columns of all types can share one aggregation."""
    value, null = F.col(field.name), F.lit(None)
    text = null if isinstance(field.dataType, FloatType | DoubleType) else value
    number = value if isinstance(field.dataType, NumericType) else null
    return text.cast("string"), number.cast("double")


def _unpivot_cells(df: DataFrame, first_column_no: int) -> DataFrame:
    """Unpivot a table to one row per cell: column_no, word and number."""
    fields = enumerate(df.schema, first_column_no)
    exprs = [
        expr
        for column_no, field in fields
        for expr in (F.lit(column_no), *_as_text_and_number(field))
    ]
    return df.select(
        F.stack(F.lit(len(df.columns)), *exprs).alias("column_no", "word", "number")
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null and distinct counts, numeric range, and string max length and mode.

    Columns of empty tables are included.
    """
    metadata, cell_dfs = [], []
    for table, df in tables.items():
        cell_dfs.append(_unpivot_cells(df, first_column_no=len(metadata)))
        for field in df.schema:
            metadata.append(
                (
                    len(metadata),
                    table,
                    field.name,
                    isinstance(field.dataType, StringType),
                )
            )
    columns_df = small_table(
        cell_dfs[0].sparkSession,
        metadata,
        "column_no int, table_name string, column_name string, is_text boolean",
    )

    frequency = F.col("count")
    is_null = F.isnull("word") & F.isnull("number")
    most_frequent = F.min(
        F.when(F.isnotnull("word"), F.struct((-frequency).alias("rarity"), "word"))
    )
    stats_df = (
        union_all(cell_dfs)
        .groupBy("column_no", "word", "number")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(is_null, frequency)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(nan_to_null("number")).alias("min_number"),
            F.max(nan_to_null("number")).alias("max_number"),
            F.max(F.length("word")).alias("max_length"),
            most_frequent["word"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )
    return (
        columns_df.join(stats_df, "column_no", "left")
        .fillna(0, _COUNTS)
        .withColumns(
            {name: F.when(F.col("is_text"), F.col(name)) for name in _TEXT_MEASURES}
        )
        .drop("column_no", "is_text")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column of the full load, before any cleaning."""
    return profile_tables(
        {
            dataset.table: read_table(spark, data_dir, dataset.table).drop(LOADED_AT)
            for dataset in DATASETS
        }
    )
