import random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hirelake.llm import queries
from hirelake.llm.token_counts import merge_symbols, token_count
from hirelake.llm.vocabulary import vocabulary_path
from tests.compare import explain_plan, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, edge_case_rows


def make_reference_token_counter(name):
    path = str(vocabulary_path(name))
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    ranks = {("b", "c"): 0, ("a", "b"): 1, ("a", "a"): 2, ("a", "bc"): 3}
    symbols = list("aaabc")
    assert merge_symbols(symbols, ranks.get) == 3
    assert symbols == ["aa", "", "abc", "", ""]
    assert merge_symbols([], ranks.get) == 0


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_match_reference_tokenizer(spark, sample_dir, name):
    rng = random.Random(0)
    fragments = [*"  \n\r\t\xa0▁aeé.,1好🚀", "the", "'s", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
    ]
    texts += pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[:40]
    documents = make_documents(spark, list(enumerate(texts))).coalesce(2)
    counts_df = documents.select(
        "doc_id", token_count(spark, "text", vocabulary_path(name))
    )
    assert rows_of(counts_df) == list(
        enumerate(map(make_reference_token_counter(name), texts))
    )


def test_counts_bytes_and_tokens_for_edge_cases_without_shuffle(
    spark, odd_documents, tmp_path
):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    count_tokens = make_reference_token_counter("piece_bpe_32k.model")
    counts_df = queries.token_counts(spark, tmp_path)
    expected = [
        (n, len((t or "").encode()), count_tokens(t), count_tokens(t) > 4096)
        for n, t in edge_case_rows()
    ]
    assert sorted(rows_of(counts_df), key=str) == sorted(expected, key=str)
    assert "Exchange" not in explain_plan(counts_df)
