"""Exact money arithmetic. Amounts are decimals in USD, and half cents round away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.functions.casts import raise_on_failed_cast, try_cast_matching
from payloom.functions.columns import ColumnOrName, as_column, integer_divide

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"
CENT = Decimal("0.01")

_MAX_AMOUNT = 9_999_999_999.99


def nan_to_null(number: ColumnOrName) -> Column:
    return F.nanvl(number, F.lit(None))


def to_amount(name: str) -> Column:
    """Round a floating-point column to cents using its shortest decimal representation: 1.005 becomes 1.01.

    NaN becomes null. Values that overflow `AMOUNT_TYPE` fail the job.
    """
    return raise_on_failed_cast(
        F.col(name).try_cast(AMOUNT_TYPE), nan_to_null(name), f"{name} as an amount"
    )


def overflows_amount(name: str) -> Column:
    """Check whether `to_amount` would overflow. The cast is only tried on values beyond the maximum amount."""
    number = nan_to_null(name)
    return (F.abs(number) > _MAX_AMOUNT) & number.try_cast(AMOUNT_TYPE).isNull()


def try_parse_amount(source: ColumnOrName) -> Column:
    """Parse a string such as -12 or 12.5 as an amount, returning null for exponents, separators or overflow."""
    return try_cast_matching(source, r"-?[0-9]+(\.[0-9]+)?", AMOUNT_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def is_unbalanced() -> Column:
    """Check whether gross pay minus deductions differs from net pay; null if any of them is null."""
    return F.col("gross_pay_usd") - F.col("deductions_usd") != F.col("net_pay_usd")


def sum_amount(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_amount_or_zero(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the non-null amounts in rows matching `where`, returning 0 if there are none."""
    return F.zeroifnull(
        sum_amount(amount if where is None else F.when(where, as_column(amount)))
    )


def prorate(
    amount: ColumnOrName, numerator: ColumnOrName, denominator: ColumnOrName
) -> Column:
    """Round `amount * numerator / denominator` to cents, using integer division to avoid precision loss."""
    amount, numerator, denominator = map(as_column, (amount, numerator, denominator))
    cents = integer_divide(
        F.abs(amount) * 200 * numerator + denominator, 2 * denominator
    )
    return (F.when(amount < 0, -CENT).otherwise(CENT) * cents).cast(TOTAL_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)
