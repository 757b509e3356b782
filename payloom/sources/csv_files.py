"""Read and write CSV datasets: UTF-8, comma-delimited, with a header and double quotes escaped by doubling.

A dataset is `<folder>/<name>.csv`, either a single file or a directory of part files with the same header.
Lines may end in LF or CRLF, and blank lines are skipped. Files of any size use the same parser and are
split across tasks even when quoted fields contain line breaks. Spark's built-in CSV reader is avoided
because it treats a stray quote as the start of a field and silently consumes the records that follow.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.casts import strict_cast
from payloom.functions.columns import null_to_false, integer_divide
from payloom.functions.csv_text import line_fields, null_if_missing
from payloom.operators.ordered import running_total
from payloom.schemas import Dataset
from payloom.sources.scratch import Workspace, observe_row_count, materialize

# A record must fit in a task's memory. Larger records are assumed to result from an unclosed quote.
MAX_RECORD_BYTES = 256 * 1024 * 1024


class UnreadableFileError(ValueError):
    """Raised when a file is not valid CSV for its dataset."""


class _Layout(NamedTuple):
    header: str | None
    names: list[str]
    has_open_quotes: bool
    # A file with an odd number of quotes.
    unclosed_file: str | None
    # A file that does not start with the header, or that repeats it.
    odd_file: str | None


def dataset_path(folder: str, dataset: Dataset) -> str:
    return f"{folder}/{dataset.name}.csv"


def write_dataset(rows: DataFrame, folder: str, dataset: Dataset) -> int:
    """Write the dataset's columns as CSV, overwriting any previous export, and return the row count."""
    observed_df, observation = observe_row_count(rows.select(*dataset.columns))
    observed_df.write.mode("overwrite").options(
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(dataset_path(folder, dataset))
    return observation.get["rows"]


def read_dataset(
    spark: SparkSession, folder: str, dataset: Dataset, *, markers_are_null: bool = True
) -> DataFrame:
    """Read a CSV dataset, resolving columns by header name and casting them to their declared types.

    Empty fields and missing trailing fields become null, as do markers such as NA if `markers_are_null` is
    set. A missing column, malformed quoting, an extra field or a type mismatch fails the job with an error
    that names the file.
    """
    path = dataset_path(folder, dataset)
    records = _read_lines(spark, path)
    layout = _inspect_layout(records)
    if layout.unclosed_file:
        raise _unclosed_quote_error(layout.unclosed_file)
    if layout.has_open_quotes:
        records = _merge_multiline_records(records)
        layout = _inspect_layout(records, in_order=False)
    if missing_cols := [name for name in dataset.columns if name not in layout.names]:
        raise UnreadableFileError(f"{path} has no column {', '.join(missing_cols)}")
    if layout.odd_file:
        raise UnreadableFileError(
            f"{layout.odd_file} must have this header, once: {layout.header}"
        )

    to_null = (
        null_if_missing
        if markers_are_null
        else lambda field: F.nullif(field, F.lit(""))
    )
    raw_cols = {
        name: to_null(F.get("fields", layout.names.index(name)))
        for name in dataset.columns
    }
    cast_types = {
        name: data_type
        for name, data_type in dataset.columns.items()
        if data_type != "string"
    }
    typed_cols = {
        name: strict_cast(name, data_type, origin="file")
        for name, data_type in cast_types.items()
    }
    # Using a generator validates each record exactly once, regardless of which columns are used downstream.
    fields = F.explode(F.array(_checked_fields(len(layout.names)))).alias("fields")
    data = _drop_blank_lines(records).filter(F.col("record") != layout.header)
    return (
        data.select("file", fields)
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .select(*dataset.columns)
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line` without its LF. Sorting by `block` and `number` gives the order within a `file`."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").alias("line"),
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop whitespace-only lines and add a `record` column with any trailing CR removed."""
    line = F.col("line")
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return lines.filter(F.ltrim(line, F.lit(" \t\r")) != "").withColumn(
        "record", record
    )


def _quote_parity() -> Column:
    return (F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))) % 2


def _inspect_layout(lines: DataFrame, in_order: bool = True) -> _Layout:
    """Read the header from one file, then check the headers and quoting of all files in a single pass."""
    records = _drop_blank_lines(lines)
    header_candidates = (
        records.filter("block = 0") if in_order else records.orderBy("block", "number")
    )
    header, names = header_candidates.select(
        "record", line_fields("record")
    ).first() or (None, None)
    is_header = F.col("record") == header
    starts_with_header = F.min_by(
        is_header, F.when(F.col("block") == 0, F.col("number"))
    )
    ((max_unbalanced_lines, unclosed_file, invalid_header_file),) = (
        records.groupBy("file")
        .agg(
            null_to_false(starts_with_header & (F.count_if(is_header) == 1)).alias(
                "well_headed"
            ),
            F.sum(_quote_parity()).alias("odd"),
        )
        .agg(
            F.max("odd"),
            F.min(F.when(F.col("odd") % 2 == 1, F.col("file"))),
            F.min(F.when(~F.col("well_headed"), F.col("file"))),
        )
        .collect()
    )
    return _Layout(
        header,
        names or [],
        bool(max_unbalanced_lines),
        unclosed_file,
        invalid_header_file,
    )


def _unclosed_quote_error(file: str) -> UnreadableFileError:
    return UnreadableFileError(f"Broken quoting in {file}: a quote is not closed")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge multiline records, using running quote parity to detect lines that end inside a quoted field."""
    order_cols = ["block", "number"]
    with Workspace(lines.sparkSession) as workspace:
        parity_df = workspace.store(lines.withColumn("odd", _quote_parity()))
        cumulative_df = workspace.store(
            running_total(parity_df, ["file"], "number", F.col("block"), "odd")
        )
        is_multiline = (F.col("odd") == 1) | (F.col("running") % 2 == 1)
        parts = cumulative_df.filter(is_multiline).groupBy(
            "file", integer_divide(F.col("running") - 1, 2)
        )
        record_sizes = parts.agg(F.sum(F.octet_length("line")).alias("bytes"))
        oversized_records = record_sizes.filter(F.col("bytes") > MAX_RECORD_BYTES)
        if malformed_file := oversized_records.agg(F.min("file")).first()[0]:
            raise _unclosed_quote_error(malformed_file)
        merged = parts.agg(
            F.sort_array(F.collect_list(F.struct(*order_cols, "line"))).alias("parts")
        ).select(
            "file",
            *(F.col("parts")[0][name] for name in order_cols),
            F.array_join("parts.line", "\n"),
        )
        return materialize(
            cumulative_df.filter(~is_multiline)
            .select("file", *order_cols, "line")
            .union(merged)
        )


def _checked_fields(max_fields: int) -> Column:
    def raise_parse_error(reason: str) -> Column:
        snippet = F.make_valid_utf8(F.left("record", F.lit(200)))
        return F.raise_error(F.format_string(f"{reason} in %s: %s", "file", snippet))

    def validate_fields(fields: Column) -> Column:
        return (
            F.when(fields.isNull(), raise_parse_error("Broken quoting"))
            .when(F.size(fields) > max_fields, raise_parse_error("Too many fields"))
            .when(~F.is_valid_utf8("record"), raise_parse_error("Invalid UTF-8"))
            .otherwise(fields)
        )

    # Bind the fields through a higher-order function so that each record is split only once.
    return F.transform(F.array(line_fields("record")), validate_fields)[0]
