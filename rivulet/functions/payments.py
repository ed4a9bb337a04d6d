"""Payment wire format, sort-code validation and the ledger rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.text import WHITESPACE_CLASS

# Wire keys of a payment message, in order, and the business column names they
# are published under.
PAYMENT_KEYS = ("NM", "CDI", "AMT", "DAN", "DSN", "CAN", "CSN", "DT")
BUSINESS_NAMES = {
    "NM": "Name",
    "CDI": "Indicator",
    "AMT": "Amount",
    "DAN": "DebitAccountNumber",
    "DSN": "DebitSortCode",
    "CAN": "CreditAccountNumber",
    "CSN": "CreditSortCode",
    "DT": "DateTime",
}
PAYMENT_COLUMNS = tuple(BUSINESS_NAMES[k] for k in PAYMENT_KEYS)

# A sort code is an integer as Python's int() reads it, restricted to ASCII
# digits: optional padding and sign, digit groups joined by single '_'.
SORT_CODE_PATTERN = "^" + WHITESPACE_CLASS + "*[+-]?[0-9]+(_[0-9]+)*" + WHITESPACE_CLASS + "*$"

# The indicator value that selects the credit side, and the two ledger labels.
CREDIT_INDICATOR = "Credit"
EVEN_LEDGER = "Unisys"
ODD_LEDGER = "Sap"

# Amounts that count towards totals: plain decimals with at most two places.
PLAIN_AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def valid_sort_code(code: Column) -> Column:
    """True for a usable sort code, False for a bad or null one."""
    return F.coalesce(code.rlike(SORT_CODE_PATTERN), F.lit(False))


def mended_sort_code(code: Column) -> Column:
    """A code written as three hyphenated pairs, such as 12-34-56, without its
    hyphens; any other code as it is."""
    return F.when(code.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}\z"), F.translate(code, "-", "")).otherwise(code)


def last_digit_even(code: Column) -> Column:
    """Parity from the last ASCII digit of a valid sort code."""
    return F.regexp_extract(code, "([0-9])[^0-9]*$", 1).isin("0", "2", "4", "6", "8")


def parity_ledger(
    debit_code: Column,
    credit_code: Column,
    indicator: Column,
    even_label: str = EVEN_LEDGER,
    odd_label: str = ODD_LEDGER,
) -> Column:
    """Ledger label of codes already known to be valid."""
    chosen = F.when(indicator == F.lit(CREDIT_INDICATOR), credit_code).otherwise(debit_code)
    return F.when(last_digit_even(chosen), F.lit(even_label)).otherwise(F.lit(odd_label))


def assign_ledger(
    debit_code: Column,
    credit_code: Column,
    indicator: Column,
    even_label: str = EVEN_LEDGER,
    odd_label: str = ODD_LEDGER,
    strict: bool = False,
) -> Column:
    """Ledger from the parity of the sort code the indicator selects.

    Both codes must be valid even though only one is used; an invalid pair
    gives null, or with ``strict=True`` fails the job at that row.  Only the
    exact indicator 'Credit' selects the credit code.
    """
    label = parity_ledger(debit_code, credit_code, indicator, even_label, odd_label)
    ok = valid_sort_code(debit_code) & valid_sort_code(credit_code)
    if strict:
        failure = F.raise_error(
            F.concat(
                F.lit("bad sort code: debit="),
                F.coalesce(debit_code, F.lit("null")),
                F.lit(" credit="),
                F.coalesce(credit_code, F.lit("null")),
            )
        )
        return F.when(ok, label).otherwise(failure.cast("string"))
    return F.when(ok, label)


def plain_amount(amount: Column) -> Column:
    """Amount as decimal(38,2) when written as a plain decimal that fits,
    else null."""
    return F.when(amount.rlike(PLAIN_AMOUNT_PATTERN), amount.try_cast("decimal(38,2)"))
