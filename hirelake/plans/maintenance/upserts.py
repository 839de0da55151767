"""Idempotent appends and upserts into warehouse tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from hirelake.operators.groups import last_per_key
from hirelake.operators.joins import lookup
from hirelake.operators.ordering import number_rows
from hirelake.plans.feed import OBSERVATION_ORDER, each_sighting_once, is_archived
from hirelake.plans.loading import rules
from hirelake.plans.loading.fields import EMPLOYER_FIELDS
from hirelake.plans.loading.ingest import validate_employers
from hirelake.schemas import EMPLOYERS
from hirelake.sources.responses import FETCH_TIME_ORDER, ParsedPages
from hirelake.sources.scratch import materialize
from hirelake.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)


def append_vacancies(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Append the batch's valid rows in ``feed_id`` order, and return them with their new keys.

    Existing files are not rewritten. ``appended_rows`` tracks every appended ``feed_id``, so
    a retry also skips rows that have no URL to deduplicate on.
    """
    with warehouse.transaction() as txn:
        batch = rules.with_defaults(batch)
        if "appended_rows" in txn:
            appended_ids = txn.read("appended_rows").select("feed_id")
            batch = lookup(batch, appended_ids, "feed_id", "left_anti")
        validated = rules.validate_vacancies(
            batch, txn.read("exchange_rate"), txn.read("employers")
        )
        validated = materialize(
            each_sighting_once(rules.validate_unique_urls(validated, ["feed_id"], txn))
        )
        next_key = rules.get_next_key(txn, "vacancies", "vac_id")
        accepted = number_rows(
            validated.filter(rules.is_valid()), ["feed_id"], "vac_id", next_key
        )
        txn.write(
            append={
                "vacancies": rules.conform_to_stored_schema(accepted, txn),
                "appended_rows": accepted.select("feed_id", "vac_id"),
            },
            replace={"quarantined_feed": validated.filter(~rules.is_valid())},
        )
    return accepted.drop("reason")


def merge_vacancies(warehouse: Warehouse, feed: DataFrame) -> Snapshot:
    """Upsert the latest valid feed record for each URL, or delete the vacancy if it is archived.

    The ``vacancy_changes`` table lists each affected ``vac_id`` with its ``action``. The snapshot
    note of the same name holds the count per action.
    """
    with warehouse.transaction() as txn:
        target = txn.read("vacancies")
        validated = rules.validate_vacancies(
            feed, txn.read("exchange_rate"), txn.read("employers")
        )
        valid = validated.filter(rules.is_valid() & col("vac_url").isNotNull())
        latest = materialize(
            last_per_key(valid, ["vac_url"], OBSERVATION_ORDER), "deciding"
        )

        matched = lookup(target.select("vac_id", "vac_url"), latest, "vac_url")
        action = when(is_archived(), "deleted").otherwise("updated")
        matched = materialize(matched.withColumn("action", action), "matched")
        matched_urls = matched.select("vac_url").distinct()
        inserts = latest.filter(~is_archived()).join(
            matched_urls, "vac_url", "left_anti"
        )
        inserts = number_rows(
            inserts,
            ["feed_id"],
            "vac_id",
            rules.get_next_key(txn, "vacancies", "vac_id"),
        )
        changes = matched.unionByName(inserts.withColumn("action", lit("inserted")))

        unchanged = lookup(target, matched.select("vac_id"), "vac_id", "left_anti")
        upserts = rules.conform_to_stored_schema(
            changes.filter(col("action") != "deleted"), txn
        )
        txn.write(
            replace={
                "vacancies": unchanged.unionByName(upserts),
                "vacancy_changes": changes.select("vac_id", "action"),
                "quarantined_feed": each_sighting_once(
                    validated.filter(~rules.is_valid())
                ),
            }
        )
        counts = dict(txn.read("vacancy_changes").groupBy("action").count().collect())
        txn.notes["vacancy_changes"] = {
            "inserted": 0,
            "updated": 0,
            "deleted": 0,
            **counts,
        }
    log.info("merged the feed: %s", txn.notes["vacancy_changes"])
    return txn


def merge_employers(warehouse: Warehouse, responses: DataFrame) -> Snapshot:
    """Upsert each employer's latest valid record, preserving the keys that vacancies reference.

    ``employer_changes`` lists each inserted or updated ``employer_id`` with its ``action``.
    """
    order = (*FETCH_TIME_ORDER, "item_pos")
    attributes = struct("empl_name", "empl_url")
    with warehouse.transaction() as txn:
        target = txn.read("employers")
        parsed = ParsedPages.of(responses, EMPLOYER_FIELDS, first_by=None)
        validated = validate_employers(parsed.records)
        valid = validated.filter(rules.is_valid()).select(*EMPLOYERS.names[1:], *order)
        latest = materialize(last_per_key(valid, ["employer_outid"], order), "deciding")

        incoming = latest.select("employer_outid", attributes.alias("fetched"))
        existing = (
            lookup(target, incoming, "employer_outid", "left")
            .withColumn("action", when(col("fetched") != attributes, "updated"))
            .withColumn("current", coalesce("fetched", attributes))
            .select("employer_id", "employer_outid", "current.*", "action")
        )
        existing_ids = target.select("employer_outid").distinct()
        unmatched = latest.join(existing_ids, "employer_outid", "left_anti")
        next_key = rules.get_next_key(txn, "employers", "employer_id")
        inserts = number_rows(unmatched, order, "employer_id", next_key).select(
            *EMPLOYERS.names
        )
        merged = existing.unionByName(inserts.withColumn("action", lit("inserted")))
        rejected = validated.filter(~rules.is_valid())
        txn.write(
            replace={
                "employers": merged.drop("action"),
                "employer_changes": merged.select("employer_id", "action").dropna(),
                "quarantined_employers": parsed.quarantine(rejected, EMPLOYER_FIELDS),
            }
        )
    return txn


def with_merge_action(merged: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add each row's merge ``action`` to a merged table: inserted, updated or kept."""
    return lookup(merged, changes, key, "left").fillna({"action": "kept"})
