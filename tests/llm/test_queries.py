"""End-to-end tests for the built-in queries and the corpus pipeline."""

import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hirelake.llm import queries, recipe
from hirelake.llm.documents import read_corpus_table
from hirelake.llm.vocabulary import vocabulary_path
from hirelake.session import run_concurrently
from hirelake.sources.scratch import materialize
from hirelake.sqltext import load_sql
from tests.compare import assert_same_table, rows_of, run_sql
from tests.llm.corpus import make_documents, edge_case_rows, with_clashing_columns
from tests.test_lost_executors import losing_shuffle_output


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "warc_round_trip", "benchmark_contamination"]
)
def test_queries_match_reference_sql(spark, larger_dir, name):
    result = getattr(queries, name)(spark, larger_dir).toArrow()
    assert_same_table(result, run_sql(load_sql(name), larger_dir))


def test_empty_tables_give_empty_results(spark, empty_corpus_dir):
    query_fns = [
        f
        for f in vars(queries).values()
        if getattr(f, "__module__", "") == queries.__name__
    ]
    jobs = [
        lambda f=f: f(spark, empty_corpus_dir).collect()
        for f in [*query_fns, corpus_pipeline.run]
    ]
    assert run_concurrently(spark, *jobs) == [[]] * 11


def test_filters_keep_all_rows_without_labels_or_benchmark(
    spark, odd_documents, empty_corpus_dir
):
    for stage in (corpus_pipeline.filter_by_quality, corpus_pipeline.decontaminate):
        assert rows_of(stage(spark, odd_documents, empty_corpus_dir)) == rows_of(
            odd_documents
        )


@pytest.fixture(scope="module")
def planted(spark, sample_dir):
    """Return sample documents with injected edge cases and test rows, plus each stage's output."""
    sample_df = read_corpus_table(spark, sample_dir, "documents")
    high_quality_df = sample_df.join(
        read_corpus_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    )
    first, second = [
        row.text for row in high_quality_df.orderBy("n_chars", ascending=False).take(2)
    ]
    benchmark_text = read_corpus_table(spark, sample_dir, "benchmark").first().text
    reversed_text = " ".join(second.split()[::-1])
    cases = [
        (900, first),
        (901, f"{first} one more"),
        (902, f"{reversed_text} {benchmark_text}"),
    ]
    cases += [(903, " ".join(first.split()[::-1]))] * 2 + [(904, "BUY!! NOW!! " * 200)]
    edge_cases = [(n if n is None else n + 1000, text) for n, text in edge_case_rows()]
    input_df = with_clashing_columns(
        sample_df.union(make_documents(spark, [*cases, *edge_cases]).coalesce(1))
    )
    results = {"given": input_df}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, [*results.values()][-1], sample_dir))
    return results


def test_each_stage_drops_expected_cases_without_modifying_rows(planted):
    *tables, _ = planted.values()
    stage_rows = [rows_of(table) for table in tables]
    assert all(table.columns == tables[0].columns for table in tables)
    assert all(
        set(after) <= set(before) for before, after in zip(stage_rows, stage_rows[1:])
    )
    case_ids = [
        [row[0] for row in rows if row[0] in range(900, 905)]
        for rows in stage_rows[1:4]
    ]
    assert case_ids == [[900, 901, 902, 903, 903], [902, 903], [903]]
    assert set(Counter(stage_rows[4]).values()) == {1, 2, 3}


def test_final_stage_stores_tokens_for_every_mixed_row(planted):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(recipe.TOKENIZER)))

    def summarize_tokens(row):
        ids = [
            *tokenizer.encode(row.text or "", add_special_tokens=False).ids,
            recipe.END_ID,
        ]
        return row.doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))

    stored = rows_of(planted["token_ids"].drop("start"))
    assert Counter(stored) == Counter(
        map(summarize_tokens, planted["mixing"].collect())
    )


def test_output_is_unchanged_after_repeated_shuffle_loss(
    spark, planted, sample_dir, tmp_path
):
    planted["given"].repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(f"{sample_dir}/{name}")
    with losing_shuffle_output(spark, times=40, every_seconds=1.5):
        result = corpus_pipeline.run(spark, str(tmp_path))
    assert rows_of(result) == rows_of(planted["token_ids"])
