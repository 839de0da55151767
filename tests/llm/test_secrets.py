"""Tests for secret detection. All credentials in this file are fake."""

import hashlib
import random
import re
import string

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, exists

from hirelake.llm import queries
from hirelake.llm.documents import read_corpus_table
from hirelake.llm.markov import RandomnessModel, build_labelled_samples
from hirelake.llm.secrets import find_secret_spans, format_spans
from hirelake.sources.tables import literal_table
from tests.compare import explain_plan, rows_of, evaluate_expression
from tests.llm.corpus import make_documents, edge_case_rows, with_clashing_columns

HEX = "0123456789abcdef" * 2
TEXT_FRAGMENTS = [
    *" \n\"':=-🚀é",
    "  ",
    "token",
    "PassWord",
    "api_key",
    "APIKEY",
    "ſecret",
    "to\u212aen",
    "AKIA",
    "ABCDEF12",
    "abc1234",
    HEX,
    HEX[:31],
    "token = ",
    "secret:'",
]
SAMPLES_SCHEMA = "sample string, is_random boolean"


def get_baseline_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = {
        "assign": [
            m for m in re.finditer(assign_pattern, text, re.I | re.A) if len(m[2]) >= 8
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
    }
    spans = [
        (kind, *match.span())
        for kind in matches_by_kind
        for match in matches_by_kind[kind]
    ]
    spans.sort(key=lambda span: span[1])
    return [len(matches) for matches in matches_by_kind.values()], ",".join(
        "%s:%d:%d" % span for span in spans
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return RandomnessModel.fit(
        build_labelled_samples(read_corpus_table(spark, sample_dir, "documents"))
    )


def test_base_spans_match_regex_baseline(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(400)]
    texts += ["token=token=ab=12345678", f"🚀 {HEX} " * 3000]
    texts += pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[:50]
    rows = [*edge_case_rows(), *enumerate(texts, 1000)]
    documents = with_clashing_columns(make_documents(spark, rows))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    scan = queries.secret_scan(spark, str(tmp_path))

    def drop_model_spans(spans):
        return ",".join(
            span for span in spans.split(",") if not span.startswith("random")
        )

    expected = []
    for doc_id, text in rows:
        counts, spans = get_baseline_spans(text or "")
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    actual = [(*row[:5], drop_model_spans(row[5])) for row in rows_of(scan)]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert not re.search("Python|Arrow|Pandas|Exchange", explain_plan(scan))


def test_assignment_span_includes_keyword_but_min_length_applies_to_value(
    spark, tmp_path
):
    spans_by_text = {
        "🚀 API_KEY = 'abcd1234'": "assign:2:21",
        "password = abcd123": "",
        f'token="{HEX}"': "assign:0:39,hex:7:39",
    }
    make_documents(spark, list(enumerate(spans_by_text))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    scan = queries.secret_scan(spark, str(tmp_path))
    assert rows_of(scan.select("doc_id", "base_sha256")) == [
        (doc_id, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(spans_by_text.values())
    ]


def test_model_flags_unseen_keys_but_not_ordinary_identifiers(spark, model):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=24))
        for alphabet in alphabets
        for _ in range(100)
    ]
    identifiers = [
        name
        for name in [
            *dir(pytest.Config),
            *dir(pq.ParquetWriter),
            *dir(pytest),
            *dir(__builtins__),
        ]
        if len(name) >= 16
    ]
    identifiers += [
        "internationalization",
        "getUserAccountById",
        "/usr/local/share/doc",
        "0" * 40 + "x",
    ]
    has_model_span = exists(
        find_secret_spans("t", model), lambda span: span["kind"] == "random"
    )
    flagged = evaluate_expression(
        spark,
        "t string",
        [(f"use {t} here",) for t in [*keys, *identifiers]],
        has_model_span,
    )
    assert sum(flagged[: len(keys)]) >= 0.95 * len(keys)
    assert sum(flagged[len(keys) :]) <= 0.05 * len(identifiers)


def test_model_adds_only_spans_not_covered_by_rules(spark, model):
    key = "q7ZxK2vB9mWj4TgY8pLc3RfN"
    spans_by_text = {
        f"é {key}.": "random:2:26",
        f"token: {key}": "assign:0:31",
        None: "",
    }
    spans_by_text[f"{HEX}Z{key}"] = "hex:0:32,random:0:57"
    spans_by_text[f'Secret="{HEX}"'] = "assign:0:40,hex:8:40"
    spans = format_spans(find_secret_spans("t", model))
    assert evaluate_expression(
        spark, "t string", [(text,) for text in spans_by_text], spans
    ) == list(spans_by_text.values())


def test_model_fits_labels_and_is_neutral_with_single_class(spark):
    samples = [
        ("abababab", True),
        ("aaaaaaaa", False),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    fitted_model = RandomnessModel.fit(literal_table(spark, samples, SAMPLES_SCHEMA))
    scores = evaluate_expression(
        spark, "t string", [("abab",), ("aaaa",), ("",)], fitted_model.score(col("t"))
    )
    assert scores[0] > 0 > scores[1] and scores[2] == 0
    assert not any(
        RandomnessModel.fit(
            literal_table(spark, samples[:1], SAMPLES_SCHEMA)
        ).log_ratios
    )
