"""Normalise vacancy salaries to net income in roubles, the measure used by every report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hirelake.functions.pay import INCOME_TAX, mean_income, net_pay, to_roubles
from hirelake.operators.joins import lookup
from hirelake.sources.tables import DataFolder


def with_rate(vacancies: DataFrame, rates: DataFrame) -> DataFrame:
    """Left-join rates to vacancies on currency. Rate columns are null for unmatched rows."""
    rates_by_currency = rates.withColumnRenamed("cur_code", "sal_currency")
    return lookup(vacancies, rates_by_currency, "sal_currency", "left")


def income_at_rate(rate_col: str = "cur_rate", tax: float = INCOME_TAX) -> Column:
    """Return net income in roubles at the rate in ``rate_col``, unrounded and never null."""
    return to_roubles(net_pay(tax), col(rate_col))


def with_income(
    vacancies: DataFrame, rates: DataFrame, tax: float = INCOME_TAX
) -> DataFrame:
    """Add or replace the ``income`` column."""
    vacancies_with_rate = with_rate(vacancies, rates.select("cur_code", "cur_rate"))
    columns = dict.fromkeys([*vacancies.columns, "income"])
    return vacancies_with_rate.withColumn("income", income_at_rate(tax=tax)).select(
        *columns
    )


def priced_vacancies(data: DataFolder, *, for_text_work: bool = False) -> DataFrame:
    """Load vacancies from a data folder and compute ``income`` at its stored rates."""
    read_table = data.spread if for_text_work else data.table
    return with_income(read_table("vacancies"), data.table("exchange_rate"))


def filter_with_salary(vacancies: DataFrame) -> DataFrame:
    """Return vacancies that specify a salary, indicated by a positive ``income``."""
    return vacancies.filter(col("income") > 0)


def average_income(vacancies: DataFrame) -> DataFrame:
    """Return exactly one row with ``avg_income``: the mean positive income, or null if none."""
    return vacancies.agg(mean_income(col("income")).alias("avg_income"))


def is_above_average(vacancies: DataFrame) -> Column:
    """Return whether ``income`` is strictly above the average income of ``vacancies``."""
    return col("income") > average_income(vacancies).scalar()
