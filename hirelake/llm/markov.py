"""Distinguish random strings from ordinary identifiers with two character-level Markov models.

Each model gives the probability of a character given the previous one. Counting and scoring both
use native Spark expressions. The fitted table has one value per ASCII bigram.
"""

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    ceil,
    col,
    concat,
    concat_ws,
    crc32,
    explode,
    get,
    greatest,
    initcap,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    xxhash64,
)

from hirelake.functions.logic import constant_array
from hirelake.llm.documents import text_or_empty
from hirelake.llm.expressions import let
from hirelake.sources.scratch import materialize

_ALPHABET_SIZE = 128
_SMOOTHING = 0.5
# Caps the contribution of a single bigram, however rare it was in the training samples.
_MAX_LOG_RATIO = 4.0
_WORDS_PER_SAMPLE, _SAMPLES_PER_TEXT = 4, 4
_SAMPLE_TASKS = 8


@dataclass(frozen=True)
class RandomnessModel:
    """Per-bigram log ratios: ln P(second | first, random) - ln P(second | first, ordinary)."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit on all rows of ``sample`` (a string) and ``is_random``, ignoring rows with nulls.

        If either class has no samples, the model is neutral and scores every string 0.
        """
        bigrams = samples.dropna(subset=["sample", "is_random"]).select(
            "is_random", explode(_character_bigrams(col("sample"))).alias("pair")
        )
        counts, context_counts = Counter(), Counter()
        for is_random, bigram, count in (
            bigrams.groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random, bigram] = count
            context_counts[is_random, bigram // _ALPHABET_SIZE] += count
        if len({is_random for is_random, _ in counts}) < 2:
            return cls((0.0,) * _ALPHABET_SIZE**2)

        def log_prob(is_random: bool, bigram: int) -> float:
            total = (
                context_counts[is_random, bigram // _ALPHABET_SIZE]
                + _SMOOTHING * _ALPHABET_SIZE
            )
            return math.log((counts[is_random, bigram] + _SMOOTHING) / total)

        ratios = (
            log_prob(True, bigram) - log_prob(False, bigram)
            for bigram in range(_ALPHABET_SIZE**2)
        )
        limit = _MAX_LOG_RATIO
        return cls(tuple(round(max(-limit, min(limit, ratio)), 3) for ratio in ratios))

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a string. Positive means more likely random."""
        bigrams = _character_bigrams(token)
        return let(
            constant_array(self.log_ratios, "double"),
            lambda table: aggregate(
                bigrams, lit(0.0), lambda acc, bigram: acc + table[bigram]
            ),
        )


def build_labelled_samples(
    documents: DataFrame, max_documents: int = 1_000
) -> DataFrame:
    """Generate training samples for ``RandomnessModel.fit`` from a corpus without labelled secrets.

    Ordinary samples are corpus phrases formatted like identifiers and URLs. Random samples are
    digests of those phrases in common key encodings. Phrases are taken at evenly spaced positions
    from at most ``max_documents`` texts, chosen by lowest hash. Spark's configuration descriptions
    are included to add programming vocabulary that the corpus may lack.
    """
    spark = documents.sparkSession
    texts = documents.select(xxhash64(text_or_empty()).alias("lot"), "text")
    hashes = materialize(
        texts.select("lot").distinct().orderBy("lot").limit(max_documents), "lots"
    )
    sampled = texts.join(broadcast(hashes), "lot").select("text").distinct()
    sampled = sampled.union(
        spark.sql("SET -v").select(explode(split("meaning", r"\. ")))
    )

    def sample_phrases(words: Column) -> Column:
        step = greatest(ceil(size(words) / _SAMPLES_PER_TEXT), lit(_WORDS_PER_SAMPLE))
        starts = sequence(lit(1), greatest(size(words), lit(1)), step.cast("int"))
        return transform(starts, lambda start: F.slice(words, start, _WORDS_PER_SAMPLE))

    all_words = regexp_extract_all(lower(text_or_empty()), lit(r"\b[a-z]{1,30}\b"), 0)
    phrases = sampled.select(explode(let(all_words, sample_phrases)).alias("words"))
    phrases = (
        phrases.select(array_join("words", " ").alias("phrase"))
        .filter("phrase != ''")
        .distinct()
    )
    # Repartition despite the small input, because each phrase expands into hundreds of bigrams.
    phrases = phrases.repartition(_SAMPLE_TASKS).withColumn("hex", sha2("phrase", 256))

    def join_words(words: Column | str, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    number = (crc32("hex") % 10_000).cast("string")
    ordinary = [
        *[join_words("phrase", separator) for separator in ("", "_", "-", "/")],
        join_words(initcap("phrase"), ""),
        join_words(initcap("phrase"), "-"),
        join_words(upper("phrase"), "_"),
        join_words(upper("phrase"), ""),
        concat(join_words("phrase", "_"), number),
        concat_ws("-", number, join_words("phrase", "-"), crc32("phrase")),
    ]
    base64 = substring(F.base64(unhex("hex")), 1, 40)
    base62 = translate(base64, "+/", "")
    random = [base64, translate(base64, "+/", "-_"), lower(base62), upper(base62)]
    random += [substring("hex", 1, 20), upper(substring("hex", 21, 20))]
    labelled = [
        struct(sample.alias("sample"), lit(samples is random).alias("is_random"))
        for samples in (ordinary, random)
        for sample in samples
    ]
    return phrases.select(inline(array(*labelled)))


def _character_bigrams(token: Column) -> Column:
    """Encode each character bigram as an integer. All non-ASCII characters share one code."""
    codes = transform(split(token, ""), lambda char: least(F.ascii(char), lit(127)))

    def encode_bigrams(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, size(codes))
        return transform(
            next_codes, lambda code, i: get(codes, i) * _ALPHABET_SIZE + code
        )

    return let(codes, encode_bigrams)
