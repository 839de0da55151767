"""Common views of the crawl feed, which has one row per vacancy observation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hirelake.functions.logic import is_true
from hirelake.operators.groups import first_per_key, last_per_key

OBSERVATION_ORDER = ("fetched_at", "feed_id")


def is_archived() -> Column:
    """Return whether the vacancy was archived when observed. Null is treated as open."""
    return is_true("archived")


def each_sighting_once(
    feed: DataFrame, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate redelivered rows by ``feed_id``.

    If the feed is already partitioned, pass those columns as ``partitioned_by``. Duplicates are
    then co-located, which avoids a shuffle.
    """
    return feed.dropDuplicates([*partitioned_by, "feed_id"])


def observations_with_id(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``vac_outid``, the ordering columns and ``columns`` from rows with a vacancy ID."""
    with_id = feed.filter(col("vac_outid").isNotNull())
    return with_id.select("vac_outid", *OBSERVATION_ORDER, *columns)


def first_observations(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the earliest observation of each vacancy."""
    return first_per_key(
        observations_with_id(feed, *columns), ["vac_outid"], OBSERVATION_ORDER
    )


def latest_observations(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the latest observation of each vacancy."""
    return last_per_key(
        observations_with_id(feed, *columns), ["vac_outid"], OBSERVATION_ORDER
    )
