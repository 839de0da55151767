"""Load jobs over a data folder. Output goes to ``folder``, by default a new scratch folder."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.operators.joins import lookup
from hirelake.operators.ordering import number_rows
from hirelake.plans.loading import ingest, rebuild, rules, staging
from hirelake.plans.loading.fields import EMPLOYER_FIELDS, VACANCY_FIELDS
from hirelake.plans.reports import rankings
from hirelake.sources import paging, response_files, responses
from hirelake.sources.scratch import new_scratch_path
from hirelake.sources.tables import DataFolder
from hirelake.sources.warehouse import Warehouse

LISTING_PATHS = {
    "id": "raw_id",
    "name": "raw_name",
    "employer|name": "empl_name",
    "salary|currency": "sal_currency",
    "address|metro|station_name": "station_name",
}


def startup_run(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    names: Sequence[str] = rebuild.DEFAULT_EMPLOYERS,
    keywords: str = rankings.DEFAULT_KEYWORDS,
) -> DataFrame:
    """Bootstrap a new warehouse from the landed responses and write its reports.

    Returns one row per loaded vacancy, with its income rank and flags for whether it appears in
    the above-average and keyword reports.
    """
    landed = rebuild.Responses.read(DataFolder(spark, data_dir).shared_out)
    return rebuild.bootstrap_warehouse(
        Warehouse(spark, folder), landed, names, keywords
    ).overview


def full_reload(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    names: str = rebuild.DEFAULT_RELOAD_EMPLOYERS,
) -> DataFrame:
    """Rebuild the warehouse for the given employers and return their vacancy counts.

    The previous load is fully replaced, but stays readable until the new one commits.
    """
    landed = rebuild.Responses.read(DataFolder(spark, data_dir).shared_out)
    snapshot = rebuild.reload(Warehouse(spark, folder), landed, names)
    return rankings.build_report(snapshot, "company_counts")


def employer_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load employer search responses into a new employers table, with keys starting at 1.

    Employers are not deduplicated; use ``employer_merge`` to upsert.
    """
    with Warehouse(spark, folder).transaction() as txn:
        txn.drop("employers", "vacancies")
        ingest.Selection.of(DataFolder(spark, data_dir).table("employer_pages")).load(
            txn
        )
    return txn.read("employers")


def vacancy_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the stored employers' vacancies into a new table, with income and keys starting at 1.

    Invalid records and duplicate URLs are quarantined, or fail the load if ``strict`` is set.
    """
    return _run_full_load(DataFolder(spark, data_dir), folder, strict=strict)


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the vacancy load and count responses and records as loaded or by rejection reason.

    Each is counted once, so the totals for a ``unit`` sum to its input count.
    """
    data = DataFolder(spark, data_dir)
    txn = Warehouse(spark).draft()
    data.attach_to(txn, "employers", "exchange_rate")
    return ingest.count_outcomes(
        ingest.Listings.of(data.shared_out("vacancy_pages")).judge(txn)
    )


def table_append(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append the employer responses to the employers table, continuing its key sequence."""
    data = DataFolder(spark, data_dir)
    with data.as_warehouse(folder).transaction() as txn:
        ingest.Selection.of(data.table("employer_pages")).load(txn)
    return txn.read("employers")


def paginated_fetch(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay the vacancy crawl from recorded responses and return each page's outcome.

    A page is ``ok``, ``missing_section``, or ``exhausted`` if every attempt was blocked or failed.
    """
    return _fetch_recorded_responses(
        DataFolder(spark, data_dir), "vacancy_pages", folder
    )


def paginated_source(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Replay every employer search from recorded responses and return each page's outcome."""
    return _fetch_recorded_responses(
        DataFolder(spark, data_dir), "employer_pages", folder
    )


def vacancy_load_restart(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    stop_at: datetime = datetime(2024, 3, 28, tzinfo=UTC),
) -> DataFrame:
    """Simulate a crash while staging pages fetched from ``stop_at`` onward, then resume the load.

    Every record is staged exactly once, and ``load_run`` identifies the run that staged it.
    """
    pages = DataFolder(spark, data_dir).spread("vacancy_pages")
    warehouse = Warehouse(spark, folder)
    with warehouse.transaction() as txn:
        staging.stage_pending_pages(txn, pages, fetched_before=stop_at)
    # Simulate a crash by leaving this transaction uncommitted.
    staging.stage_pending_pages(warehouse.draft(), pages)
    with warehouse.transaction() as txn:
        staging.stage_pending_pages(txn, pages)
    return staging.read_staged_records(txn).drop("record")


def json_page_scan(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the employer responses as JSON files, then read them back as one row per record.

    Files with no usable page are listed in the sibling ``skipped`` directory.
    """
    folder = folder or new_scratch_path(spark, "response-files")
    json_dir = f"{folder}/responses"
    response_files.write_response_files(
        DataFolder(spark, data_dir).table("employer_pages"), json_dir
    )
    response_files.find_skipped_files(spark, json_dir).write.parquet(
        f"{folder}/skipped"
    )
    mapping = {"id": "raw_id", "name": "raw_name", "alternate_url": "raw_url"}
    pages = response_files.read_response_files(spark, json_dir)
    return responses.flatten_records(pages, mapping, scalars_only=True)


def json_path_extract(
    spark: SparkSession, data_dir: str, mapping: Mapping[str, str] = LISTING_PATHS
) -> DataFrame:
    """Extract arbitrary fields from vacancy records, including those not in the warehouse schema.

    ``mapping`` maps pipe-delimited JSON paths of up to three keys to column names.
    """
    pages = DataFolder(spark, data_dir).spread("vacancy_pages")
    return responses.flatten_records(pages, mapping, carry=["employer_outid"])


def path_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten stored fields of every vacancy record as strings, without casting."""
    pages = DataFolder(spark, data_dir).spread("vacancy_pages")
    return responses.flatten_records(
        pages, {field.path: field.column for field in VACANCY_FIELDS}
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every employer record with its request ID, page and source job board."""
    return responses.flatten_records(
        DataFolder(spark, data_dir).spread("employer_pages"),
        {field.path: field.column for field in EMPLOYER_FIELDS},
        carry=responses.PAGE_KEY,
        constants={"board": ingest.BOARD_HOST},
    )


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast vacancy records to the warehouse column types, dropping records with cast failures."""
    typed = responses.cast_fields(
        _vacancy_records(DataFolder(spark, data_dir)), VACANCY_FIELDS
    )
    columns = [field.column for field in VACANCY_FIELDS]
    return typed.filter(col("cast_failures") == "").select(
        "response_id", "item_pos", *columns
    )


def default_currency_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's currency, defaulting to roubles if the key is absent.

    Regular loads do not apply this default to absent keys.
    """
    return ingest.currencies_with_default(
        DataFolder(spark, data_dir).spread("vacancy_pages")
    )


def column_defaults(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    omitted: Sequence[str] = ("sal_currency", "address"),
) -> DataFrame:
    """Load vacancies with the ``omitted`` columns unmapped, so they take their default values."""
    fields = [field for field in VACANCY_FIELDS if field.column not in omitted]
    return _run_full_load(DataFolder(spark, data_dir), folder, fields=fields)


def dependent_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vacancy response to its stored employer."""
    data = DataFolder(spark, data_dir)
    employer_keys = ingest.listing_owners(data.table("employers"))
    matched = lookup(data.table("vacancy_pages"), employer_keys, "employer_outid")
    return matched.select(
        "response_id", "request_id", "page", "employer_outid", "employer_id"
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless keys to feed rows in arrival order, continuing the existing key sequence."""
    data = DataFolder(spark, data_dir)
    feed_rows = data.table("vacancy_feed").select("feed_id", "landed_at").distinct()
    next_key = rules.get_next_key(data.as_warehouse().snapshot(), "vacancies", "vac_id")
    return number_rows(feed_rows, ["landed_at", "feed_id"], "vac_id", next_key)


def _run_full_load(data: DataFolder, folder: str | None, **options) -> DataFrame:
    with Warehouse(data.spark, folder).transaction() as txn:
        data.attach_to(txn, "employers", "exchange_rate")
        txn.drop("vacancies")
        ingest.load_vacancies(txn, data.shared_out("vacancy_pages"), **options)
    return txn.read("vacancies")


def _fetch_recorded_responses(
    data: DataFolder, table: str, folder: str | None
) -> DataFrame:
    requests = data.table(table).select("request_id").distinct()
    source = paging.replay(data.spread(table))
    return paging.Fetcher(Warehouse(data.spark, folder), source).fetch(table, requests)


def _vacancy_records(data: DataFolder) -> DataFrame:
    return responses.explode_records(
        responses.classify_responses(data.spread("vacancy_pages"))
    )
