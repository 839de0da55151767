"""Load landed employer and vacancy responses into a warehouse.

Each load appends to its table and continues its surrogate key sequence. It also writes a load
report and ``quarantined_<table>``, which holds every unusable response and rejected record.

Vacancy records are wide, so the load minimises shuffling them. Response bodies are parsed without
a shuffle and the records are materialised once. Page and URL deduplication, employer lookup, key
assignment and income calculation all run on a narrow projection. A single join attaches the
results to the full records, and a single write stores both the target and quarantine tables.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    nullif,
    regexp_extract,
    when,
)

from hirelake.functions.json_values import Field
from hirelake.functions.logic import is_true, true_condition_names
from hirelake.functions.text import mentions_any
from hirelake.operators.joins import Lookup, is_small
from hirelake.operators.ordering import number_rows
from hirelake.plans.loading import rules
from hirelake.plans.loading.fields import EMPLOYER_FIELDS, VACANCY_FIELDS
from hirelake.plans.rates.income import income_at_rate
from hirelake.schemas import EMPLOYERS
from hirelake.session import run_concurrently
from hirelake.sources.responses import (
    PAGE_KEY,
    ParsedPages,
    deduplicate_pages,
    explode_records,
    extract_fields,
    is_usable,
    record_to_json,
    classify_responses,
)
from hirelake.sources.scratch import materialize
from hirelake.sources.warehouse import Snapshot, Transaction

BOARD_HOST = "jobs.example"
RECORD_ORDER = ("request_id", "page", "item_pos")
SUPERSEDED = "superseded"
NO_OWNER = "no_owner"

_LOAD_ORDER = ("employer_id", *RECORD_ORDER)
_EMPLOYER_IDS = ("employer_id", "employer_outid")


def matches_board_host(host: str = BOARD_HOST) -> Column:
    """Return whether the employer URL contains ``host`` as a literal substring. Never null."""
    return is_true(col("empl_url").contains(host))


def validate_employers(records: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each parsed employer record; empty for valid records."""
    null_id_reason = true_condition_names(
        {"null_employer_outid": col("employer_outid").isNull()}
    )
    return records.withColumn("reason", rules.cast_rule(otherwise=null_id_reason))


def listing_owners(employers: DataFrame, host: str = BOARD_HOST) -> DataFrame:
    """Map each ``employer_outid`` to the lowest ``employer_id`` whose URL contains ``host``."""
    grouped = employers.filter(matches_board_host(host)).groupBy("employer_outid")
    return grouped.agg(F.min("employer_id").alias("employer_id"))


class Selection(NamedTuple):
    """Parsed employer responses, with the selected and invalid records in ``checked``."""

    parsed: ParsedPages
    checked: DataFrame

    @classmethod
    def of(
        cls, responses: DataFrame, names: Sequence[str] | None = None
    ) -> "Selection":
        """Parse and validate employer responses.

        If ``names`` is given, valid records are filtered by case-insensitive substring match.
        """
        parsed = ParsedPages.of(responses, EMPLOYER_FIELDS)
        validated = validate_employers(parsed.records)
        if names is not None:
            validated = validated.filter(
                ~rules.is_valid() | mentions_any(["empl_name"], names)
            )
        return cls(parsed, validated)

    def load(self, txn: Transaction, *, strict: bool = False) -> None:
        """Append the employers. If ``strict``, invalid records raise ``RejectedRecordsError``."""
        next_key = rules.get_next_key(txn, "employers", "employer_id")
        result = rules.assign_surrogate_keys(
            self.checked, RECORD_ORDER, "employer_id", next_key
        )
        if strict:
            _raise_if_rejected(result.rejected)
        txn.write(
            append={"employers": result.accepted.select(*EMPLOYERS.names)},
            replace={
                "quarantined_employers": self.parsed.quarantine(
                    result.rejected, EMPLOYER_FIELDS
                ),
                "employer_load_report": _load_report(self.parsed.pages, result),
            },
        )


class Listings(NamedTuple):
    """Parsed vacancy responses (``ParsedPages.rows``) and the field mapping used to parse them."""

    rows: DataFrame
    fields: Sequence[Field]

    @classmethod
    def of(
        cls, responses: DataFrame, fields: Sequence[Field] = VACANCY_FIELDS
    ) -> "Listings":
        """Parse vacancy responses, applying defaults to columns omitted from ``fields``."""
        parsed = ParsedPages.of(responses, fields, first_by=None)
        return cls(rules.with_defaults(parsed.rows).drop("employer_id"), fields)

    def judge(self, snapshot: Snapshot, host: str = BOARD_HOST) -> DataFrame:
        """Validate each row and return its position, ``employer_id``, ``income`` and ``reason``.

        If a whole response is rejected, its rows inherit its ``response_reason``: the response
        status, ``superseded`` (an earlier response covers the same page), or ``no_owner``.
        """
        pages = ParsedPages(self.rows).pages
        first_responses = pages.groupBy(*PAGE_KEY).agg(
            F.min("response_id").alias("counted")
        )
        employers = snapshot.read("employers")
        rates = snapshot.read("exchange_rate")
        fx_rates = rates.withColumnRenamed("cur_code", "sal_currency")
        # Use the stored source columns as an upper bound on the page and employer lookup sizes.
        page_lookup, employer_lookup, rate_lookup, validated = run_concurrently(
            snapshot.spark,
            lambda: Lookup(
                self.rows, self.rows.select(*PAGE_KEY, "response_id"), PAGE_KEY
            ),
            lambda: Lookup(
                self.rows, employers.select(*_EMPLOYER_IDS), "employer_outid"
            ),
            lambda: Lookup(self.rows, fx_rates, "sal_currency"),
            lambda: rules.validate_vacancies(self.rows, rates),
        )
        joined = page_lookup.join(
            rate_lookup.join(validated, fx_rates, "left"), first_responses, "left"
        )
        joined = employer_lookup.join(joined, listing_owners(employers, host), "left")
        response_reason = (
            when(~is_usable(), col("status"))
            .when(col("response_id") != col("counted"), SUPERSEDED)
            .when(col("employer_id").isNull(), NO_OWNER)
        )
        projected = joined.select(
            "response_id",
            *_LOAD_ORDER,
            "vac_url",
            income_at_rate().alias("income"),
            response_reason.alias("response_reason"),
            coalesce(response_reason, when(_is_record(), col("reason"))).alias(
                "reason"
            ),
        )
        outcomes = rules.validate_unique_urls(
            materialize(projected, "judged"), _LOAD_ORDER, snapshot
        )
        return outcomes.drop("vac_url")

    def load(
        self, txn: Transaction, host: str = BOARD_HOST, *, strict: bool = False
    ) -> None:
        """Append the stored employers' valid vacancies with their income, deduplicated by URL.

        A ``strict`` load raises ``RejectedRecordsError`` instead of quarantining a record.
        """
        matched = self.judge(txn, host).filter(col("employer_id").isNotNull())
        usable = matched.filter(col("response_reason").isNull())
        result = rules.ValidationResult(
            *map(usable.filter, (rules.is_valid(), ~rules.is_valid()))
        )
        if strict:
            _raise_if_rejected(result.rejected)
        report = _load_report(
            usable.filter(_is_first_in_response()), result, "employer_id"
        )
        run_concurrently(
            txn.spark,
            lambda: self._store(txn, matched.filter(col("reason") != SUPERSEDED)),
            lambda: txn.replace("vacancy_load_report", report),
        )

    def _store(self, txn: Transaction, outcomes: DataFrame) -> None:
        next_key = rules.get_next_key(txn, "vacancies", "vac_id")
        keyed = number_rows(
            outcomes, [~rules.is_valid(), *_LOAD_ORDER], "vac_id", next_key
        )
        pos = coalesce("item_pos", lit(-1)).alias("place")
        projected = keyed.select(
            "response_id", pos, "vac_id", "employer_id", "income", "reason"
        )
        joined = self.rows.select("*", pos).join(
            projected.hint("merge"), ["response_id", "place"]
        )
        content = when(~_is_record(), col("raw")).when(
            ~rules.is_valid(), record_to_json(self.fields)
        )
        txn.drop("quarantined_vacancies")
        txn.append_each(
            joined.withColumns({"content": content, **rules.trim_excess_spaces()}),
            when(rules.is_valid(), "vacancies").otherwise("quarantined_vacancies"),
            {
                "vacancies": rules.get_stored_columns(txn),
                "quarantined_vacancies": (
                    "response_id",
                    "item_pos",
                    "reason",
                    "content",
                ),
            },
        )


def load_vacancies(
    txn: Transaction,
    responses: DataFrame,
    host: str = BOARD_HOST,
    *,
    fields: Sequence[Field] = VACANCY_FIELDS,
    strict: bool = False,
) -> None:
    """Parse and load the stored employers' vacancy responses using the ``fields`` mapping."""
    filtered_responses = prefilter_responses(txn.read("employers"), responses, host)
    Listings.of(filtered_responses, fields).load(txn, host, strict=strict)


def prefilter_responses(
    employers: DataFrame, responses: DataFrame, host: str = BOARD_HOST
) -> DataFrame:
    """Drop other employers' responses before parsing, using a broadcast semi join.

    Filtering is skipped if the employers are too large to broadcast, or if any request spans
    multiple employers, since page deduplication could then keep another employer's response.
    """
    outid = col("employer_outid")
    employer_keys = employers.filter(matches_board_host(host)).select(outid)
    requests = responses.groupBy("request_id").agg(
        (F.min(outid) < F.max(outid)).alias("mixed")
    )
    preconditions = (lambda: is_small(employer_keys), requests.filter("mixed").isEmpty)
    if not all(run_concurrently(responses.sparkSession, *preconditions)):
        return responses
    return responses.join(broadcast(employer_keys), "employer_outid", "left_semi")


def currencies_with_default(responses: DataFrame) -> DataFrame:
    """Return each record's currency after page deduplication, defaulting it if the key is absent.

    An explicit null or non-string currency yields null and is not flagged as ``defaulted``.
    """
    fields = [field for field in VACANCY_FIELDS if field.column == "sal_currency"]
    records = extract_fields(
        explode_records(classify_responses(responses), keep_empty=True), fields
    )
    deduplicated = deduplicate_pages(records).filter(col("item_pos").isNotNull())
    json_type = col("sal_currency_kind")
    currency = when(json_type == "string", col("sal_currency"))
    filled = when(json_type.isNull(), rules.COLUMN_DEFAULTS["sal_currency"]).otherwise(
        currency
    )
    return deduplicated.select(
        *RECORD_ORDER,
        filled.alias("sal_currency"),
        json_type.isNull().alias("defaulted"),
    )


def count_outcomes(validated: DataFrame) -> DataFrame:
    """Count responses and records by outcome: ``loaded`` or their first rejection reason."""

    def select_outcomes(df: DataFrame, unit: str, reason_column: str) -> DataFrame:
        first_reason = regexp_extract(nullif(reason_column, lit("")), r"\w+", 0)
        outcome = coalesce(first_reason, lit("loaded")).alias("outcome")
        return df.select(lit(unit).alias("unit"), outcome, "response_id")

    return (
        select_outcomes(
            validated.filter(_is_first_in_response()), "response", "response_reason"
        )
        .union(select_outcomes(validated.filter(_is_record()), "record", "reason"))
        .groupBy("unit", "outcome")
        .agg(count("*").alias("total"), F.min("response_id").alias("first_response_id"))
    )


def _is_record() -> Column:
    return col("item_pos").isNotNull()


def _is_first_in_response() -> Column:
    return coalesce("item_pos", lit(0)) == 0


def _raise_if_rejected(rejected: DataFrame) -> None:
    for record in rejected.select("response_id", "item_pos", "reason").take(1):
        raise rules.RejectedRecordsError(
            f"{rejected.count()} records were rejected, such as record {record.item_pos} "
            f"of response {record.response_id}: {record.reason}"
        )


def _load_report(
    pages: DataFrame, result: rules.ValidationResult, *keys: str
) -> DataFrame:
    def tag_rows(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, lit(name).alias("counter"))

    counters = ("pages_loaded", "records_loaded", "records_rejected")
    loaded_pages, accepted, rejected = map(tag_rows, (pages, *result), counters)
    counts = [count_if(col("counter") == name).alias(name) for name in counters]
    return loaded_pages.union(accepted).union(rejected).groupBy(*keys).agg(*counts)
