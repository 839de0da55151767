import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from hirelake.llm.token_store import TokenStore, ids_checksum
from hirelake.llm.vocabulary import vocabulary_path
from tests.compare import explain_plan, rows_of
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

EOS_TOKEN_ID = 2


def encode_rows(name, rows):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    return [
        (n, [*tokenizer.encode(t or "", add_special_tokens=False).ids, EOS_TOKEN_ID])
        for n, t in rows
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    fragments = [*"   \n\r\t\xa0\u2003\x85aé.,1好", "the", "'s", "<|endoftext|>"]
    random_rows = [
        (n, "".join(rng.choices(fragments, k=40)) + random_text(n, 40))
        for n in range(200, 2200)
    ]
    return rng.sample(
        [*edge_case_rows(), *random_rows], len(edge_case_rows()) + len(random_rows)
    )


@pytest.fixture(scope="module")
def store(at_scale, rows, tmp_path_factory):
    return TokenStore(at_scale, str(tmp_path_factory.mktemp("token store"))).write(
        with_clashing_columns(make_documents(at_scale, rows)),
        vocabulary_path("byte_bpe_50k.json"),
        EOS_TOKEN_ID,
        row_group_bytes=60_000,
        page_bytes=4_000,
    )


def test_stored_tokens_match_reference_tokenizer_in_doc_id_order(store, rows):
    stored = (
        store.read()
        .withColumn("crc", ids_checksum("token_ids"))
        .orderBy("start")
        .collect()
    )
    expected = encode_rows("byte_bpe_50k.json", rows)
    assert sorted(((r.doc_id, r.token_ids) for r in stored), key=str) == sorted(
        expected, key=str
    )
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids[:2] == [None, None] and doc_ids[2:] == sorted(doc_ids[2:])
    assert [row.start for row in stored] == [
        0,
        *accumulate(row.n_tokens for row in stored[:-1]),
    ]
    for row in stored:
        assert row.crc == zlib.crc32(struct.pack(f"<{row.n_tokens}I", *row.token_ids))


def test_files_have_several_row_groups_page_indexes_and_compact_encodings(store):
    footers = [
        pq.read_metadata(path) for path in Path(store.tokens_folder).glob("*.parquet")
    ]
    assert len(footers) > 1 and all(footer.num_row_groups > 1 for footer in footers)
    doc_id, *_, token_ids = map(footers[-1].row_group(1).column, range(5))
    assert (
        "DELTA_BINARY_PACKED" in doc_id.encodings
        and "RLE_DICTIONARY" in token_ids.encodings
    )
    assert doc_id.has_column_index and token_ids.has_offset_index


def test_metadata_read_uses_column_pruning_and_filter_pushdown(store):
    plan = explain_plan(store.read().filter("doc_id = 300").select("start", "n_tokens"))
    assert (
        "EqualTo(doc_id,300)" in plan
        and "token_ids" not in plan
        and "Exchange" not in plan
    )


def test_read_span_matches_token_stream_slice(store):
    stream = [
        token
        for row in store.read().orderBy("start").collect()
        for token in row.token_ids
    ]
    size = len(stream)
    for start, stop in [
        (0, 1),
        (size // 3, size - 500),
        (size - 3, size + 9),
        (50, 50),
    ]:
        span_rows = store.read_span(start, stop).orderBy("start").collect()
        assert [token for row in span_rows for token in row.token_ids] == stream[
            start:stop
        ]


def test_normalizing_tokenizer_encodes_unsplit_texts(spark, tmp_path):
    rows = [(1, "Two  WORDS here"), (2, None)]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        make_documents(spark, rows), vocabulary_path("word_bpe_49k.json"), EOS_TOKEN_ID
    )
    assert rows_of(store.read().select("doc_id", "token_ids")) == encode_rows(
        "word_bpe_49k.json", rows
    )
