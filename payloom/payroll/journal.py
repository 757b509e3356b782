"""Post payroll to the general ledger as double-entry lines that balance to the cent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.codes import PENDING, PROCESSED, has_status
from payloom.functions.columns import alias_columns
from payloom.functions.money import TOTAL_TYPE, sum_amount_or_zero
from payloom.incremental.current_rows import LATEST_EMPLOYEE, LATEST_TRANSACTION
from payloom.models.staging import StagedTables
from payloom.operators.joins import lookup
from payloom.schemas import LOADED_AT

_COST_CENTRE = ["country_code", "department"]


def post_journal(
    transaction_records: DataFrame, employee_records: DataFrame
) -> DataFrame:
    """Build one balanced journal entry per period, country and department, with a debit or credit per account.

    Gross pay is debited to wage expense. Deductions are credited to withholdings payable, and net pay to
    the bank account if processed or to wages payable if pending. Any residual from unbalanced or incomplete
    payments goes to the suspense account. Failed payments incur no expense and are not posted.

    Only the latest version of each payment is posted, using the cost centre from the latest employee record.
    """
    payments = LATEST_TRANSACTION.winners(transaction_records).filter(
        has_status(PROCESSED, PENDING)
    )
    cost_centres = LATEST_EMPLOYEE.winners(
        employee_records.select("employee_id", *_COST_CENTRE, LOADED_AT)
    )
    debits = {
        "wage_expense": sum_amount_or_zero("gross_pay_usd"),
        "withholdings_payable": -sum_amount_or_zero("deductions_usd"),
        "bank": -sum_amount_or_zero("net_pay_usd", where=has_status(PROCESSED)),
        "wages_payable": -sum_amount_or_zero("net_pay_usd", where=has_status(PENDING)),
    }
    debits["suspense"] = -sum(debits.values())
    entry_keys = ["period_id", *_COST_CENTRE]
    debit = F.col("debit")
    return (
        lookup(
            payments,
            cost_centres.drop(LOADED_AT),
            ["employee_id"],
            keyed_like=transaction_records,
        )
        .groupBy(*entry_keys)
        .agg(*alias_columns(debits))
        .unpivot(entry_keys, list(debits), "account", "debit")
        .filter(debit != 0)
        .select(
            *entry_keys,
            "account",
            F.greatest(debit, F.lit(0)).cast(TOTAL_TYPE).alias("debit_usd"),
            F.greatest(-debit, F.lit(0)).cast(TOTAL_TYPE).alias("credit_usd"),
        )
    )


def payroll_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger entries for all processed and pending payments as of the latest load."""
    staged = StagedTables(spark, data_dir)
    return post_journal(staged.transaction_records, staged.employee_records)
