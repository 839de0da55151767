"""Pay statistics queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from hirelake.functions.pay import INCOME_TAX, estimate_net_pay
from hirelake.operators.groups import top_per_key
from hirelake.operators.ordering import number_rows_per_group
from hirelake.plans.pay import areas, clipping, competition, distributions
from hirelake.plans.rates.income import priced_vacancies
from hirelake.sources.tables import DataFolder


def take_home_pay(
    spark: SparkSession, data_dir: str, tax: float = INCOME_TAX
) -> DataFrame:
    """Estimate each stated salary net of ``tax``, in whole units of its original currency."""
    vacancies = DataFolder(spark, data_dir).table("vacancies")
    return vacancies.select(
        "vac_id", "sal_currency", estimate_net_pay(tax).alias("take_home")
    )


def pay_order_per_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all of each employer's vacancies by income, highest first."""
    incomes = _select_incomes_by_key(DataFolder(spark, data_dir), "employer_id")
    ranked = number_rows_per_group(incomes, ["employer_id"], [desc("income"), "vac_id"])
    return ranked.select("employer_id", "n", "vac_id", "income")


def limit_per_key(
    spark: SparkSession, data_dir: str, key: str = "area_name", limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` vacancies by income per ``key``; by default, ten per area."""
    incomes = _select_incomes_by_key(DataFolder(spark, data_dir), key)
    top_vacancies = top_per_key(incomes, [key], [desc("income"), "vac_id"], limit)
    return top_vacancies.select(key, "n", "vac_id", "income")


def top_paid_per_employer(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Return the top ``limit`` vacancies by income per employer, so no employer dominates."""
    return limit_per_key(spark, data_dir, "employer_id", limit)


def employer_pay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income range, mean, median and above-average offer count per employer name."""
    data = DataFolder(spark, data_dir)
    return distributions.build_employer_profiles(
        priced_vacancies(data), data.table("employers")
    )


def title_pay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact income percentiles, from the 10th to the 90th, for each title."""
    return distributions.compute_title_percentiles(
        priced_vacancies(DataFolder(spark, data_dir))
    )


def income_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vacancy count and cumulative share per 10,000-rouble bin, including empty bins."""
    return distributions.build_histogram(priced_vacancies(DataFolder(spark, data_dir)))


def approx_income_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six income quantiles per area with sketches, avoiding the cost of a full sort."""
    return distributions.compute_area_quantiles(
        priced_vacancies(DataFolder(spark, data_dir))
    )


def approx_income_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the income percentile rank (0 to 1, within 0.005) of each vacancy with a salary."""
    vacancies = priced_vacancies(DataFolder(spark, data_dir))
    return distributions.with_approx_percentile_rank(
        vacancies.select("vac_id", "income")
    )


def area_currency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up vacancies by area and currency at three grouping levels, identified by ``level``."""
    return areas.currency_rollup(priced_vacancies(DataFolder(spark, data_dir)))


def above_area_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vacancies that pay above their area's average, ranked within each area."""
    return areas.rank_above_area_average(priced_vacancies(DataFolder(spark, data_dir)))


def area_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's pay index, adjusted so that a high-paying job mix does not inflate it."""
    return areas.pay_index(priced_vacancies(DataFolder(spark, data_dir)))


def clipped_average_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's mean income after removing outliers by iterative three-sigma clipping."""
    return clipping.compute_clipped_averages(
        priced_vacancies(DataFolder(spark, data_dir))
    )


def competing_offer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vacancy, count local competing offers with overlapping or higher salary ranges."""
    return competition.count_competing_offers(
        DataFolder(spark, data_dir).table("vacancies")
    )


def _select_incomes_by_key(data: DataFolder, key: str) -> DataFrame:
    return priced_vacancies(data).select(key, "vac_id", "income").dropna(subset=key)
