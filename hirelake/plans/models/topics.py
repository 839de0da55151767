"""Topic modelling of vacancy requirements with latent Dirichlet allocation (LDA)."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    unwrap_udt,
    xxhash64,
)

from hirelake.functions.logic import constant_array
from hirelake.operators.joins import is_small, lookup
from hirelake.plans.models.titles import (
    parse_titles,
    select_discriminative_words,
    with_title_and_words,
    word_uses,
)
from hirelake.sources.scratch import materialize

_TEXTS_PER_POOL = 10
_PASSES = 15
# Hash buckets per vocabulary word, and a cap on the number of features to keep the model small.
_SLOTS_PER_WORD, _WIDEST_MODEL = 16, 2**17
_TERMS_PER_TOPIC = 8
_TASKS_PER_CORE = 4


def with_topics(vacancies: DataFrame, topics: int = 14, seed: int = 0) -> DataFrame:
    """Return each vacancy's dominant ``topic``, its top terms and a ``topic_mix`` that sums to 1.

    The vocabulary is the full set of discriminative words; other words are excluded so that
    boilerplate does not dominate the topics. A single excerpt is too short to train on, so the
    model is fitted on all excerpts pooled by title (Mehrotra et al., SIGIR 2013) and then applied
    to each excerpt. A text with no vocabulary words gets a uniform distribution and a null topic.
    """
    texts = with_title_and_words(vacancies, parse_titles(vacancies))
    texts = materialize(texts.select("vac_id", "base_title", "words"), "words")
    vocabulary = select_discriminative_words(word_uses(texts))
    matched_texts, unmatched_texts = filter_to_vocabulary(
        texts, vocabulary.select("word")
    )

    uniform_topics = unmatched_texts.select(
        "vac_id",
        lit(None).cast("int").alias("topic"),
        lit(None).cast("array<string>").alias("topic_terms"),
        array_repeat(lit(1 / topics), topics).alias("topic_mix"),
    )
    num_features = min(_SLOTS_PER_WORD * vocabulary.count(), _WIDEST_MODEL)
    if not num_features:
        return uniform_topics
    hashing_tf = HashingTF(
        numFeatures=num_features, inputCol="words", outputCol="features"
    )
    lda = LDA(
        k=topics,
        seed=seed,
        maxIter=_PASSES,
        subsamplingRate=1.0,
        learningOffset=1.0,
        optimizeDocConcentration=False,
    )
    model = lda.fit(hashing_tf.transform(pool_texts_by_title(matched_texts)))

    # The input is small but compute-heavy, so file-based partitioning would give few, uneven tasks.
    num_partitions = (
        _TASKS_PER_CORE * vacancies.sparkSession.sparkContext.defaultParallelism
    )
    predictions = model.transform(
        hashing_tf.transform(matched_texts.repartition(num_partitions, "vac_id"))
    )
    topic_mix = col("topic_mix")
    top_topic = (array_position(topic_mix, array_max(topic_mix)) - 1).cast("int")
    terms = constant_array(
        _get_top_terms(model, hashing_tf, vocabulary), "array<string>"
    )
    return (
        predictions.select(
            "vac_id", vector_to_array("topicDistribution").alias("topic_mix")
        )
        .select(
            "vac_id",
            top_topic.alias("topic"),
            get(terms, top_topic).alias("topic_terms"),
            topic_mix,
        )
        .union(uniform_topics)
    )


def filter_to_vocabulary(
    texts: DataFrame, vocabulary: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop out-of-vocabulary ``words`` and return the texts with and without vocabulary matches.

    ``texts`` should be materialized. Texts with the same ``vac_id`` and title are merged. If ids
    are unique and the vocabulary can be broadcast, each array is filtered in place to avoid
    sorting and shuffling all the words.
    """
    ambiguous_ids = (
        texts.groupBy("vac_id").count().filter("count > 1 or vac_id is null")
    )
    if is_small(vocabulary) and ambiguous_ids.isEmpty():
        filtered = materialize(
            texts.withColumn("words", _known("words", vocabulary)), "words"
        )
        return filtered.filter(size("words") > 0), filtered.filter(size("words") == 0)
    tokens = texts.select("vac_id", "base_title", explode("words").alias("word"))
    matched_texts = lookup(tokens, vocabulary, "word").groupBy("vac_id", "base_title")
    matched_texts = materialize(
        matched_texts.agg(collect_list("word").alias("words")), "words"
    )
    return matched_texts, texts.join(matched_texts, "vac_id", "left_anti")


def pool_texts_by_title(texts: DataFrame) -> DataFrame:
    """Merge the ``words`` of texts with the same title into pools, bucketed by ``vac_id`` hash.

    The partition count depends only on the number of pools, because training draws its random
    numbers per task.
    """
    pool_count = ceil(count("*") / _TEXTS_PER_POOL).alias("pools")
    pools_per_title = materialize(texts.groupBy("base_title").agg(pool_count), "pools")
    pool_id = xxhash64("base_title", pmod(xxhash64("vac_id"), "pools")).alias("pool")
    num_partitions = (
        math.isqrt(pools_per_title.agg(F.sum("pools")).first()[0] or 0) // 8 + 1
    )
    pooled = (
        lookup(texts, pools_per_title, "base_title")
        .select(pool_id, "words")
        .repartition(num_partitions, "pool")
    )
    words = sort_array(flatten(collect_list("words"))).alias("words")
    return pooled.groupBy("pool").agg(words).sortWithinPartitions("pool")


def _known(words: Column | str, vocabulary: DataFrame) -> Column:
    """Filter an array of words to those in ``vocabulary``, which must fit in a broadcast."""
    broadcast_vocab = vocabulary.sparkSession.sparkContext.broadcast(
        vocabulary.toArrow()["word"]
    )

    @arrow_udf("array<string>")
    def filter_known_words(word_lists: pa.Array) -> pa.Array:
        tokens = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy()
        indices = np.flatnonzero(
            pc.is_in(tokens, broadcast_vocab.value).to_numpy(zero_copy_only=False)
        )
        filtered_offsets = pa.array(
            np.searchsorted(indices, offsets - offsets[0]), pa.int32()
        )
        return pa.ListArray.from_arrays(filtered_offsets, tokens.take(indices))

    return filter_known_words(words)


def _get_top_terms(
    model: LDAModel, hashing_tf: HashingTF, vocabulary: DataFrame
) -> list[list[str]]:
    """Return the most frequent word in each of the highest-weighted hash buckets, per topic."""
    top_buckets = [
        topic.termIndices
        for topic in sorted(model.describeTopics(_TERMS_PER_TOPIC).collect())
    ]
    hashed = hashing_tf.transform(vocabulary.withColumn("words", array("word")))
    bucketed = hashed.withColumn("slot", unwrap_udt("features").indices[0])
    candidates = bucketed.filter(
        col("slot").isin([bucket for buckets in top_buckets for bucket in buckets])
    )
    labels = dict(
        candidates.groupBy("slot").agg(F.max(struct("uses", "word")).word).collect()
    )
    return [
        [labels[bucket] for bucket in buckets if bucket in labels]
        for buckets in top_buckets
    ]
