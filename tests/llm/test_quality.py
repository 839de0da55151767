import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hirelake.llm import queries
from hirelake.llm.attention import GatedAttention
from hirelake.llm.documents import read_corpus_table
from hirelake.llm.passages import PASSAGE_WORDS, extract_passage_features
from hirelake.llm.quality import (
    fit_quality_model,
    filter_by_quality_score,
    passage_attention,
    quality_score,
)
from hirelake.sources.tables import literal_table
from tests.compare import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
# Synthetic spam, exactly one passage long.
SPAM = " ".join(["BUY$$$", "NOW!!!"] * (PASSAGE_WORDS // 2))


def make_article(seed, num_passages, spam_at=None):
    return " ".join(
        SPAM if i == spam_at else random_text((seed, i), PASSAGE_WORDS)
        for i in range(num_passages)
    )


@pytest.fixture(scope="module")
def lessons():
    texts = [
        (n, make_article(n, 2 + n % 9, spam_at=None if n % 2 else n % 4 // 2))
        for n in range(120)
    ]
    return texts, [(n, n % 2) for n in range(120)]


@pytest.fixture(scope="module")
def model(spark, lessons):
    texts, labels = lessons
    return fit_quality_model(
        make_documents(spark, texts), literal_table(spark, labels, LABELS_SCHEMA)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(6, 4), (5, 3), (5, 3), (4, 1), (5, 1)]
    model = GatedAttention(*[rng.normal(size=shape) for shape in shapes])
    instances = rng.normal(size=(8, 5))
    sizes = np.array([1, 3, 4])
    labels = np.array([1, 0, 1])

    def compute_loss():
        probabilities = model.predict(instances, sizes)[0]
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for weights, grads in zip(model, model.gradient(instances, sizes, labels)):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grads[index], abs=1e-4
            )
            weights[index] -= 1e-7


def test_passage_features_are_independent_of_batching():
    batched, sizes = extract_passage_features(pa.array(EDGE_CASE_TEXTS))
    unbatched = [
        extract_passage_features(pa.array([text], pa.string()))[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert np.array_equal(batched, np.vstack(unbatched))
    assert sizes[0] == 1 and sizes[-1] == 40_000 / PASSAGE_WORDS


def test_attention_detects_single_spam_passage_at_end_of_long_text(spark, model):
    test_df = make_documents(
        spark, [(0, make_article("a", 40)), (1, make_article("a", 40, spam_at=39))]
    )
    clean_row, spam_row = test_df.select(
        quality_score(model), passage_attention(model)
    ).collect()
    assert clean_row[0] > 0.9 and spam_row[0] < 0.3
    assert np.argmax(spam_row[1]) == 39 and sum(spam_row[1]) == pytest.approx(1)


def test_training_ignores_row_order_duplicates_nulls_and_conflicting_labels(
    spark, lessons, model
):
    texts, labels = lessons
    texts = [*reversed(texts), *texts[:5], (None, SPAM), (500, SPAM), (501, SPAM)]
    labels = [
        *labels,
        *labels[:9],
        (None, 1),
        (500, None),
        (501, 0),
        (501, 1),
        (999, 1),
    ]
    refitted_model = fit_quality_model(
        with_clashing_columns(make_documents(spark, texts)).repartition(3),
        with_clashing_columns(literal_table(spark, labels, LABELS_SCHEMA)),
    )
    assert all(map(np.array_equal, refitted_model, model))


def test_training_sample_respects_document_and_passage_limits(
    spark, lessons, monkeypatch
):
    monkeypatch.setattr(GatedAttention, "fit", lambda passages, sizes, labels: sizes)
    tables = make_documents(spark, lessons[0]), literal_table(
        spark, lessons[1], LABELS_SCHEMA
    )
    assert len(fit_quality_model(*tables, max_documents=7)) == 7
    assert 40 < sum(fit_quality_model(*tables, max_passages=50)) <= 50


def test_edge_case_rows_are_scored_and_pass_through_unchanged(odd_documents, model):
    scores = [row[0] for row in odd_documents.select(quality_score(model)).collect()]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert rows_of(filter_by_quality_score(odd_documents, model, 0)) == rows_of(
        odd_documents
    )


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, larger_dir, tmp_path
):
    scored = queries.quality_scores(spark, larger_dir).toPandas()
    labels = read_corpus_table(spark, larger_dir, "labels")
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.7)).all()
    holdout = scored[scored.held_out].merge(labels.toPandas())
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.9

    is_holdout = col("doc_id").isin(holdout.doc_id.tolist())
    flipped_labels = labels.withColumn(
        "quality", F.abs(is_holdout.cast("int") - col("quality"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    assert queries.quality_scores(spark, str(tmp_path)).toPandas().equals(scored)


def test_scores_default_to_one_half_without_labels(spark, odd_documents):
    model = fit_quality_model(odd_documents, literal_table(spark, [], LABELS_SCHEMA))
    assert rows_of(odd_documents.select(quality_score(model)).distinct()) == [(0.5,)]
    assert not model.is_fitted
