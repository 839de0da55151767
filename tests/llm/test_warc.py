"""Tests for WARC reading and writing. All pages and corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import datasource
from pyspark.sql.functions import col, length

from hirelake.llm.documents import CORPUS_TABLES
from hirelake.llm.page_archive import archive_inventory, archive_pages
from hirelake.llm.warc import WarcReader, read_warc, write_warc
from hirelake.llm.warc_records import CorruptArchiveError, encode_record, read_records
from hirelake.sources.tables import literal_table
from tests.compare import explain_plan, rows_of
from tests.llm.corpus import with_clashing_columns

RANDOM_BYTES = random.Random(0).randbytes(3_000_000)
BLOCKS = [b"", b"\r\n\r\nWARC/1.1\r\n\r\n", RANDOM_BYTES, b"a" * 90_000, b"z"]


def encode_warc_records(gzip_level, blocks=BLOCKS):
    return [
        encode_record({"WARC-Type": f"t{n}"}, block, gzip_level)
        for n, block in enumerate(blocks)
    ]


LAYOUTS = {
    "plain": lambda: b"".join(encode_warc_records(None)),
    "members with lengths": lambda: b"".join(encode_warc_records(1)),
    "members without": lambda: b"".join(
        gzip.compress(record, 1) for record in encode_warc_records(None)
    ),
    "one member": lambda: gzip.compress(b"".join(encode_warc_records(None)), 1),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_reads_selected_blocks_from_every_layout(layout):
    content = LAYOUTS[layout]()
    for selected in ({0, 1, 2, 3, 4}, {4}, {1, 3}, set()):
        records = enumerate(read_records(io.BytesIO(content)))
        actual = [
            (h["warc-type"], read() if n in selected else None)
            for n, (h, read) in records
        ]
        assert actual == [
            (f"t{n}", b if n in selected else None) for n, b in enumerate(BLOCKS)
        ]
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(content[: len(content) // 2])))


def test_members_are_valid_gzip_and_skipped_blocks_are_not_decompressed():
    members = encode_warc_records(1)
    assert gzip.decompress(b"".join(members)) == b"".join(encode_warc_records(None))
    members[2] = members[2][:10_000] + bytes(len(members[2]) - 10_000)
    assert len(list(read_records(io.BytesIO(b"".join(members))))) == len(BLOCKS)
    with pytest.raises(CorruptArchiveError):
        [read() for _, read in read_records(io.BytesIO(b"".join(members)))]


def test_supports_folded_and_long_headers_and_prevents_header_injection():
    folded = b"WARC/1.0\r\nwarc-TYPE:a\r\n b\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    injected = encode_record(
        {"X": "1\r\nWARC-Type: forged", "Y": "y" * 50_000}, b"", None
    )
    first, second = (
        headers for headers, _ in read_records(io.BytesIO(folded + injected))
    )
    assert (
        first["warc-type"] == "a b"
        and "warc-type" not in second
        and len(second["y"]) == 50_000
    )


def test_packs_files_into_partitions_by_size_and_ignores_temp_files(tmp_path):
    sizes = {"a.warc": 90, "b.warc.gz": 50, "c.warc": 40, ".d.warc": 9, "e.txt": 9}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        {"path": str(tmp_path), "maxPartitionBytes": "100"}, ["record_type"]
    )
    partition_files = [
        [path.rpartition("/")[2] for path in part.paths] for part in reader.partitions()
    ]
    assert partition_files == [["a.warc"], ["b.warc.gz", "c.warc"]]
    payload_filter = datasource.IsNotNull(("payload",))
    assert reader.pushFilters([datasource.IsNull(("date",)), payload_filter]) == [
        payload_filter
    ]


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    uris = [None, "http://a.example/1", "https://b.example/2", "http://b.example/3"]
    record_types = ("resource", "metadata")
    rows = [
        (record_type, uri, b"x" * n)
        for record_type in record_types
        for n, uri in enumerate(uris)
    ]
    records = literal_table(
        spark, rows, "record_type string, target_uri string, payload binary"
    )
    write_warc(records.coalesce(1), str(tmp_path), compression="none", maxFileBytes=500)
    assert len(list(tmp_path.glob("*.warc"))) > 2

    uri = col("target_uri")
    record_type = col("record_type")
    for condition in (
        (record_type == "metadata")
        & ~uri.startswith("https")
        & uri.contains("example"),
        ~uri.eqNullSafe(uris[1])
        & record_type.isin("resource", "revisit")
        & (length("payload") < 3),
    ):
        scan = read_warc(spark, str(tmp_path), records.columns, where=condition)
        assert rows_of(scan) == rows_of(records.filter(condition))
        assert (
            "record_type"
            in explain_plan(scan).partition("PushedFilters")[2].splitlines()[0]
        )

    union_df = scan.filter(uri.isNull()).union(scan.filter(uri.isNotNull()))
    assert rows_of(union_df) == rows_of(records.filter(condition))


def test_filter_on_custom_header_column_skips_unmatched_payloads(spark, tmp_path):
    language_header = "WARC-Identified-Content-Language"
    matched = encode_record({language_header.upper(): "deu"}, b"kept", 1)
    unmatched = encode_record({language_header: "eng"}, RANDOM_BYTES, 1)
    # Corrupt the payload so that any attempt to decompress it fails.
    unmatched = unmatched[:10_000] + bytes(len(unmatched) - 10_000)
    (tmp_path / "a.warc.gz").write_bytes(
        unmatched + matched + encode_record({}, b"unmarked", 1)
    )

    def read_matching_rows(condition):
        return rows_of(
            read_warc(
                spark, str(tmp_path), [language_header, "payload"], where=condition
            )
        )

    assert read_matching_rows(col(language_header) == "deu") == [("deu", b"kept")]
    assert read_matching_rows(col(language_header).isNull()) == [(None, b"unmarked")]
    with pytest.raises(KeyError):
        read_warc(spark, str(tmp_path), ["paylod"])


def test_edge_case_pages_round_trip_with_deduplicated_payloads(at_scale, tmp_path):
    long_html = "<p>é🚀</p>\r\n\r\n" * 100_000
    pages = [
        (1, long_html),
        (7, long_html),
        (None, long_html),
        (2, None),
        (3, ""),
        (4, "ab"),
        (5, "ab"),
    ]
    pages += [(6, "twice"), (6, "twice"), *[(n, "hot") for n in range(10, 60)]]
    rows = [
        (n, f"http://site.example/{n}" if n != 7 else None, html) for n, html in pages
    ]
    pages_df = with_clashing_columns(
        literal_table(at_scale, rows, CORPUS_TABLES["pages"])
    )
    archive_dir = str(tmp_path / "two words")
    archive_pages(pages_df, archive_dir, revisit_from_bytes=3)

    def build_expected_row(page_id, url, html):
        payload = (html or "").encode()
        original_id = {long_html: 7, "hot": 59}.get(html, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        return (page_id, len(payload), digest, *type_and_ref, url)

    actual = rows_of(archive_inventory(at_scale, archive_dir))
    assert sorted(actual, key=str) == sorted(
        (build_expected_row(*row) for row in rows), key=str
    )
