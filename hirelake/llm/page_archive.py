"""Store web pages in WARC archives, deduplicated by payload."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    conv,
    count,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_replace,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from hirelake.llm.documents import text_or_empty
from hirelake.llm.warc import read_warc, write_warc
from hirelake.operators.joins import Lookup, lookup
from hirelake.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_PAGE_ID = "Page-ID"
_REFERS_TO_PAGE_ID = "Refers-To-Page-ID"


def archive_pages(
    pages: DataFrame, output_dir: str, revisit_from_bytes: int = 0
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits of it. Null ids sort lowest, and rows that tie
    for the largest id are all responses. Null HTML is treated as empty, and a null id or URL omits
    its header. Only digests are aggregated; the pages themselves are shuffled only if there are too
    many duplicate digests to broadcast.
    """
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    dedup_candidates = rows.filter(length("payload") >= revisit_from_bytes)
    digests = materialize(dedup_candidates.drop("payload"), "digests")
    grouped = digests.groupBy("sha1").agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("copies")
    )
    originals = materialize(grouped.filter("copies > 1"), "originals")
    rows = Lookup(digests, originals, "sha1").join(rows, originals, "left")

    original = col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(col("page_id"))
    extra_headers = {
        _PAGE_ID: col("page_id").cast("string"),
        _REFERS_TO_PAGE_ID: when(is_revisit, original["page_id"].cast("string")),
        "WARC-Refers-To-Target-URI": when(is_revisit, original["url"]),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
    }
    headers = map_from_arrays(lit(list(extra_headers)), array(*extra_headers.values()))
    records = rows.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(col("page_id"), col("url")).alias("record_id"),
        when(is_revisit, _record_id(original["page_id"], original["url"])).alias(
            "refers_to"
        ),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), _base32("sha1")).alias("payload_digest"),
        headers.alias("headers"),
        concat(lit(_HTTP_HEAD), length("payload")).cast("binary").alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, output_dir)


def archive_inventory(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type, refers_to and url per page record.

    Length and base32 SHA-1 are computed from the stored bytes. A revisit takes both from the
    referenced response, along with its page id; all three are null if that response is missing.
    """
    page_cols = [col(_PAGE_ID).try_cast("bigint").alias("page_id"), "target_uri"]

    def read_records(record_type: str, *columns: str) -> DataFrame:
        required = ["record_type", "target_uri", _PAGE_ID, *columns]
        records = read_warc(
            spark, archive_dir, required, where=col("record_type") == record_type
        )
        return records.select("record_type", *page_cols, *columns)

    stats = {
        "payload_bytes": length("payload").cast("bigint"),
        "sha1": F.sha1("payload"),
    }
    responses = (
        read_records("response", "record_id", "payload")
        .withColumns(stats)
        .drop("payload")
    )
    responses = materialize(responses, "responses")
    revisits = read_records("revisit", "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    revisits = materialize(revisits, "revisits")
    targets = responses.join(
        revisits.select("record_id").distinct(), "record_id", "left_semi"
    )
    targets = targets.select("record_id", col("page_id").alias("refers_to"), *stats)
    resolved = lookup(
        revisits, materialize(targets.distinct(), "responses"), "record_id", "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        _base32("sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
        col("target_uri").alias("url"),
    )


def _base32(sha1: str) -> Column:
    """Convert a 40-digit hex column to RFC 4648 base32, 40 bits at a time."""
    groups = [
        lpad(conv(substring(sha1, pos, 10), 16, 32), 8, "0") for pos in (1, 11, 21, 31)
    ]
    conv_alphabet = string.digits + string.ascii_uppercase[:22]
    return translate(concat(*groups), conv_alphabet, string.ascii_uppercase + "234567")


def _record_id(page_id: Column, url: Column) -> Column:
    """Build a name-based UUID so a revisit can reference a record written by another task."""
    digest = md5(to_json(array(page_id.cast("string"), url, col("sha1"))))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
