"""Track the current employer of each vacancy in Spark's state store."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hirelake.plans.feed import observations_with_id, is_archived
from hirelake.shipping import ship_package
from hirelake.streaming.state import prededuplicate_by_key

# Up to 2**_BUCKET_BITS vacancies with adjacent IDs share one state entry to reduce Python calls.
_BUCKET_BITS = 10
# Field order defines the sort order used to select each vacancy's latest observation.
_STATE_RECORD_DTYPE = np.dtype(
    [(name, "<i8") for name in ("vac_outid", "instant", "feed_id", "employer_id")]
    + [("held", "?")]
)


def stream_vacancy_count_deltas(feed: DataFrame) -> DataFrame:
    """Return a stream of ``vacancy_count`` deltas by ``employer_id``.

    A vacancy counts toward the employer in its latest observation, unless it was archived by then.
    """
    ship_package()
    observations = observations_with_id(
        feed,
        unix_micros("fetched_at").alias("instant"),
        coalesce("employer_id", lit(0)).alias("employer_id"),
        (col("employer_id").isNotNull() & ~is_archived()).alias("held"),
    ).select(*_STATE_RECORD_DTYPE.names)
    latest = prededuplicate_by_key(observations, ["vac_outid"], ["instant", "feed_id"])
    buckets = latest.withColumn("shelf", shiftright("vac_outid", _BUCKET_BITS)).groupBy(
        "shelf"
    )
    return buckets.applyInPandasWithState(
        _update_bucket_state,
        "employer_id bigint, vacancy_count bigint",
        "latest binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _update_bucket_state(
    shelf: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = updated = np.frombuffer(
        state.get[0] if state.exists else b"", _STATE_RECORD_DTYPE
    )
    for batch in batches:
        incoming = np.rec.fromarrays(
            [batch[name] for name in _STATE_RECORD_DTYPE.names],
            dtype=_STATE_RECORD_DTYPE,
        )
        updated = np.sort(np.concatenate([updated, incoming]))
        updated = updated[
            np.append(updated["vac_outid"][1:] != updated["vac_outid"][:-1], True)
        ]
    state.update((updated.tobytes(),))

    old_ids, new_ids = (
        records["employer_id"][records["held"]] for records in (previous, updated)
    )
    employer_ids, inverse = np.unique(
        np.concatenate([old_ids, new_ids]), return_inverse=True
    )
    deltas = np.bincount(
        inverse, np.repeat([-1, 1], [len(old_ids), len(new_ids)])
    ).astype(np.int64)
    yield pd.DataFrame({"employer_id": employer_ids, "vacancy_count": deltas})[
        deltas != 0
    ]
