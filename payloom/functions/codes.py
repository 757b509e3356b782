"""Country, currency and status codes, and ID formatting."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from payloom.functions.columns import ColumnOrName, as_column

# Payout currency for each country on the payroll.
PAYOUT_CURRENCIES = {
    "NG": "NGN",
    "US": "USD",
    "GB": "GBP",
    "CA": "CAD",
    "DE": "EUR",
    "FR": "EUR",
    "IN": "INR",
    "BR": "BRL",
    "ZA": "ZAR",
    "AU": "AUD",
}
DEFAULT_CURRENCY = "USD"
COUNTRY_CODES = tuple(PAYOUT_CURRENCIES)

# Valid payment statuses.
PROCESSED = "PROCESSED"
PENDING = "PENDING"
FAILED = "FAILED"
STATUSES = (PROCESSED, PENDING, FAILED)

# Regular pay periods have IDs with this prefix; all others are off-cycle.
REGULAR_PERIOD_PREFIX = "PP"


def has_status(*statuses: str) -> Column:
    """Check whether a staged transaction has one of the given statuses; null if its status is null."""
    return F.col("status").isin(*statuses)


def is_regular_period() -> Column:
    return F.col("period_id").startswith(REGULAR_PERIOD_PREFIX)


def payout_currency(country: ColumnOrName) -> Column:
    """Look up the currency for an uppercase country code, using the default for unknown or null codes."""
    currency_map = F.create_map(
        *map(F.lit, chain.from_iterable(PAYOUT_CURRENCIES.items()))
    )
    return F.coalesce(F.try_element_at(currency_map, country), F.lit(DEFAULT_CURRENCY))


def format_id(prefix: str, number: ColumnOrName, min_digits: int) -> Column:
    """Build an ID from a prefix and a number, zero-padded to `min_digits` and never truncated."""
    number_str = as_column(number).cast("string")
    return F.concat(
        F.lit(prefix),
        F.lpad(number_str, F.greatest(F.lit(min_digits), F.length(number_str)), "0"),
    )
