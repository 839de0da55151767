"""A quality classifier that learns passage weights from document-level labels.

Executors split each text into passages and extract their features. The gated-attention model is
fitted on a bounded sample of labelled documents, then scores all passages of all documents in a
single scan.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    xxhash64,
)

from hirelake.llm.arrays import (
    to_binary_array,
    to_list_array,
    apply_in_chunks,
    chunk_slices,
)
from hirelake.llm.attention import GatedAttention
from hirelake.llm.documents import text_or_empty
from hirelake.llm.passages import NUM_FEATURES, extract_passage_features
from hirelake.shipping import ship_package
from hirelake.sources.scratch import materialize

QUALITY_THRESHOLD = 0.7

_CHUNK_BYTES = 2**18
_FEATURE_DTYPE = np.dtype((np.float16, NUM_FEATURES))


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Return whether a document is in the 25% evaluation holdout. False for a null id."""
    return coalesce(crc32(concat(doc_id).cast("binary")) % 4 == 2, lit(False))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_documents: int = 10_000,
    max_passages: int = 150_000,
) -> GatedAttention:
    """Fit a text classifier on the 0/1 column ``label_col`` of ``labels``, joined on ``doc_id``.

    Whole labelled documents are sampled in ascending hash order, up to ``max_documents`` documents
    and ``max_passages`` passages of about 300 bytes each. The sample, and therefore the model, is
    independent of row order and partitioning. Null ids, null labels and ids with conflicting labels
    are ignored, and duplicate rows count once. If there are no valid labels, the model scores every
    text 0.5.
    """
    ship_package()
    valid = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    consistent = (
        valid.groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .filter("label in (0, 1)")
    )
    matched = consistent.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    examples = texts.join(broadcast(sampled_labels), "doc_id").select(
        xxhash64("doc_id", "text").alias("lot"), "label", "text"
    )
    featurized = examples.mapInArrow(
        _to_feature_bags, "lot bigint, label double, size bigint, bag binary"
    )
    bags = materialize(featurized.distinct(), "bags")

    sample_keys, passage_budget = [], max_passages
    for key, size in bags.select("lot", "size").orderBy("lot").take(max_documents):
        if size <= passage_budget:
            sample_keys.append(key)
            passage_budget -= size
    keys_df = documents.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(sample_keys, pa.int64())})
    )
    sample = bags.join(broadcast(keys_df), "lot").toArrow().sort_by("lot")
    features = np.frombuffer(b"".join(sample["bag"].to_pylist()), _FEATURE_DTYPE)
    return GatedAttention.fit(
        features, sample["size"].to_numpy(), sample["label"].to_numpy()
    )


def quality_score(model: GatedAttention, text: Column | str = "text") -> Column:
    """Return the predicted probability that a whole text has label 1. Never null.

    A null or empty text is scored as one passage without words. Scores are rounded to nine
    decimals because later digits can depend on which texts share a batch.
    """

    def predict_proba(texts: pa.Array) -> np.ndarray:
        return model.predict(*extract_passage_features(texts))[0].round(9)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(apply_in_chunks(predict_proba, texts, _CHUNK_BYTES))

    ship_package()
    return score(text)


def passage_attention(model: GatedAttention, text: Column | str = "text") -> Column:
    """Return the attention weight of each passage of a text, in order. The weights sum to 1."""

    @arrow_udf("array<double>")
    def attention(texts: pa.Array) -> pa.Array:
        weight_chunks = [pa.array([], pa.list_(pa.float64()))]
        for rows in chunk_slices(texts, _CHUNK_BYTES):
            features, sizes = extract_passage_features(texts[rows])
            weight_chunks.append(
                to_list_array(model.predict(features, sizes)[1], sizes)
            )
        return pa.concat_arrays(weight_chunks)

    ship_package()
    return attention(text)


def filter_by_quality_score(
    documents: DataFrame, model: GatedAttention, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, unchanged."""
    return documents.filter(quality_score(model) >= min_score)


def _to_feature_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_slices(batch["text"], _CHUNK_BYTES):
            features, sizes = extract_passage_features(batch["text"][rows])
            bags = to_binary_array(
                features.astype(_FEATURE_DTYPE.base).ravel(), sizes * NUM_FEATURES
            )
            labelled = batch[rows].drop_columns("text")
            yield labelled.append_column("size", pa.array(sizes)).append_column(
                "bag", bags
            )
