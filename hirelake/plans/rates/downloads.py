"""Parse downloads of the job board's currency dictionary and upsert them into the rate table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from hirelake.functions.json_values import Field, cast_value
from hirelake.functions.logic import is_true, evaluate_once
from hirelake.operators.groups import last_per_key
from hirelake.schemas import EXCHANGE_RATE
from hirelake.sources.responses import (
    CURRENCIES,
    explode_records,
    extract_fields,
    is_usable,
    classify_responses,
)
from hirelake.sources.warehouse import Transaction

RATE_FIELDS = (Field("cur_code", "code"), Field("cur_rate", "rate", "double"))
ENTRY_ORDER = ("fetched_at", "response_id", "item_pos")


def get_valid_entries(downloads: DataFrame) -> DataFrame:
    """Return entries that have a currency code and a positive, null or missing rate."""
    entries = _validate_entries(downloads).filter(col("reason").isNull())
    return entries.select("cur_code", "cur_rate", *ENTRY_ORDER)


def get_rejected_entries(downloads: DataFrame) -> DataFrame:
    """Return unparseable downloads and invalid entries with their rejection reason and content."""
    content = when(is_usable(), col("record").cast("string")).otherwise(col("body"))
    rejected = _validate_entries(downloads).filter(col("reason").isNotNull())
    return rejected.select(
        "response_id", "item_pos", "reason", content.alias("content")
    )


def get_latest_rates(downloads: DataFrame) -> DataFrame:
    """Return the latest valid entry for each currency code, even if its rate is null."""
    return last_per_key(get_valid_entries(downloads), ["cur_code"], ENTRY_ORDER)


def merge_rates(stored_rates: DataFrame, downloads: DataFrame) -> DataFrame:
    """Upsert downloaded rates into the stored rates, retaining codes absent from the downloads.

    ``origin`` is kept, updated or added, and ``response_id`` identifies the source download.
    """
    existing_rates = stored_rates.select("cur_code", struct("cur_rate").alias("stored"))
    is_downloaded = col("response_id").isNotNull()
    origin = (
        when(~is_downloaded, "kept")
        .when(col("stored").isNull(), "added")
        .otherwise("updated")
    )
    return existing_rates.join(get_latest_rates(downloads), "cur_code", "full").select(
        "cur_code",
        when(is_downloaded, col("cur_rate"))
        .otherwise(col("stored.cur_rate"))
        .alias("cur_rate"),
        origin.alias("origin"),
        "response_id",
    )


def store_rates(txn: Transaction, rates: DataFrame, downloads: DataFrame) -> DataFrame:
    """Overwrite the rate table and quarantine the rejected records from ``downloads``."""
    txn.write(
        replace={
            "exchange_rate": rates.select(*EXCHANGE_RATE.names),
            "quarantined_rates": get_rejected_entries(downloads),
        }
    )
    return txn.read("exchange_rate")


def _validate_entries(downloads: DataFrame) -> DataFrame:
    """Return one row per entry or unparseable download, with its rejection ``reason``, if any."""
    pages = classify_responses(downloads, CURRENCIES, challenges=False)
    entries = extract_fields(
        explode_records(pages, keep_empty=True), RATE_FIELDS, CURRENCIES
    )
    rate_type = col("cur_rate_kind")
    rate = when(rate_type != "string", cast_value(rate_type, col("cur_rate"), "double"))
    reason = (
        when(~is_usable(), col("status"))
        .when(~col("cur_code_kind").eqNullSafe("string"), "missing_code")
        .when((rate_type != "null") & ~is_true(rate > 0), "bad_rate")
    )
    is_entry_or_error = col("item_pos").isNotNull() | ~is_usable()
    return (
        entries.filter(is_entry_or_error)
        .withColumn("reason", evaluate_once(reason))
        .withColumn("cur_rate", rate)
    )
