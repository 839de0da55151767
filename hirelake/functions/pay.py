"""Expressions that normalize an advertised salary range to a single comparable value."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

# Flat personal income tax rate applied to gross salaries.
INCOME_TAX = 0.13


def net_pay(tax_rate: float = INCOME_TAX) -> Column:
    """Compute after-tax pay in the vacancy's currency from the ``sal_*`` columns.

    Uses the upper bound, falling back to the lower bound, then 0. Tax applies unless marked net.
    """
    salary = coalesce("sal_to", "sal_from", lit(0.0))
    return salary * when(~col("sal_gross"), 1.0).otherwise(1.0 - tax_rate)


def to_roubles(amount: Column, rate: Column) -> Column:
    """Convert at ``rate`` units per rouble. A null or zero rate leaves the amount unchanged."""
    return amount / when(rate != 0, rate).otherwise(1.0)


def estimate_net_pay(tax_rate: float = INCOME_TAX) -> Column:
    """Estimate after-tax pay as an integer in the vacancy's currency.

    Unlike ``net_pay``, this treats an upper bound of 0 as missing and taxes every salary. Returns
    null only if the result does not fit in 64 bits.
    """
    upper_bound = col("sal_to")
    salary = when(upper_bound != 0, upper_bound).otherwise(
        coalesce("sal_from", lit(0.0))
    )
    net_salary = salary - salary * tax_rate
    return when(net_salary < 2.0**63, net_salary.try_cast("bigint"))


def positive_income_or_null(income: Column) -> Column:
    """Return the income if positive, otherwise null, so that aggregates skip missing salaries."""
    return when(income > 0, income)


def mean_income(income: Column) -> Column:
    """Aggregate function: return the mean of the positive incomes, or null if there are none.

    Floating-point error can put the mean of identical values just below them, making all of them
    above average, so the result is clamped between the minimum and the maximum.
    """
    positive_income = positive_income_or_null(income)
    return least(
        greatest(avg(positive_income), F.min(positive_income)), F.max(positive_income)
    )


def partial_income_aggregates() -> list[Column]:
    """Return partial aggregates of vacancy incomes, to compute before a join and sum after it."""
    positive_income = positive_income_or_null(col("income"))
    return [
        count("*").alias("vacancies"),
        count(positive_income).alias("paid"),
        F.sum(positive_income).alias("income"),
    ]


def mean_income_from_partials() -> Column:
    """Merge ``partial_income_aggregates`` into the mean positive income; null if there is none."""
    return try_divide(F.sum("income"), F.sum("paid"))
