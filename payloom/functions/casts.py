"""Strict casts that raise on invalid values instead of returning null, regardless of the session's ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.functions.columns import ColumnOrName, as_column

# Boolean strings accepted in source files, matched case-insensitively.
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def raise_on_failed_cast(
    converted: Column, source: ColumnOrName, label: str, origin: str | None = None
) -> Column:
    """Return `converted`, raising an error with the invalid value if it is null for a non-null `source`.

    `origin` names a column that identifies where the value came from, for the error message.
    """
    origin_parts = [F.lit(" in "), origin] if origin else []
    error_message = F.concat(
        F.lit(f"Cannot read {label}"), *origin_parts, F.lit(": "), source
    )
    return F.coalesce(
        converted, F.when(F.isnotnull(source), F.raise_error(error_message))
    )


def try_boolean(source: ColumnOrName) -> Column:
    """Parse a boolean string, returning null if it is not recognized."""
    lowercased = F.lower(source)
    return F.when(lowercased.isin(*TRUE_STRINGS), True).when(
        lowercased.isin(*FALSE_STRINGS), False
    )


def try_whole_number(source: ColumnOrName) -> Column:
    """Parse an integer, or return null. Accepts the trailing '.0' that pandas writes for columns with nulls."""
    return F.regexp_replace(source, r"\.0+\z", "").try_cast("bigint")


def try_cast_matching(source: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast a string to `data_type`, returning null unless it fully matches `pattern` and the cast succeeds."""
    source = as_column(source)
    return F.when(source.rlike(rf"\A(?:{pattern})\z"), source.try_cast(data_type))


def try_iso_date(source: ColumnOrName) -> Column:
    """Parse a valid YYYY-MM-DD date, or return null. Spark's cast would also accept '2024' or '2024-5'."""
    return try_cast_matching(source, _DATE_PATTERN, "date")


def try_iso_time(source: ColumnOrName) -> Column:
    """Parse a valid YYYY-MM-DD[T ]HH:MM:SS timestamp with up to six fractional digits, or return null."""
    return try_cast_matching(
        source, f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}", "timestamp_ntz"
    )


_CUSTOM_PARSERS = {
    "boolean": lambda source: try_boolean(F.trim(source)),
    "bigint": try_whole_number,
    "date": try_iso_date,
    "timestamp_ntz": try_iso_time,
}


def strict_cast(name: str, data_type: str, origin: str | None = None) -> Column:
    """Cast the named column to `data_type`, failing the job on invalid values or partial dates."""
    source = F.col(name)
    converted = (
        _CUSTOM_PARSERS[data_type](source)
        if data_type in _CUSTOM_PARSERS
        else source.try_cast(data_type)
    )
    return raise_on_failed_cast(converted, source, f"{name} as {data_type}", origin)
