"""Full-text description search, BM25 relevance scoring and word frequencies."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    log1p,
    lower,
    regexp_count,
    struct,
    when,
)

from hirelake.functions.markup import plain_text
from hirelake.functions.text import WORD_CHARACTER, mentions_any, words
from hirelake.operators.groups import last_per_key
from hirelake.operators.joins import lookup
from hirelake.operators.ordering import number_rows
from hirelake.sources.scratch import materialize

DEVELOPER_KEYWORDS = ("программист", "разработчик", "python")

# Standard BM25 parameters: term frequency saturation (k1) and document length normalisation (b).
BM25_K1 = 1.2
BM25_B = 0.75


def rank_description_matches(
    vacancies: DataFrame,
    details: DataFrame,
    keywords: Sequence[str] = DEVELOPER_KEYWORDS,
) -> DataFrame:
    """Find vacancies whose latest full description contains any keyword, ranked by ``income``.

    ``in_excerpt`` indicates whether the title or requirements also match. Matching runs before
    the shuffle, so match flags are shuffled instead of the full text.
    """
    sort_keys = ("fetched_at", "detail_id")
    is_match = mentions_any([plain_text("description_html")], keywords).alias("hit")
    latest_details = last_per_key(
        details.select("vac_outid", *sort_keys, is_match), ["vac_outid"], sort_keys
    )
    matched_ids = materialize(
        latest_details.filter("hit").select("vac_outid"), "described"
    )
    in_excerpt = mentions_any(["vac_name", "vac_requirements"], keywords).alias(
        "in_excerpt"
    )
    matches = lookup(vacancies, matched_ids, "vac_outid").select(
        "vac_id", "vac_name", "income", in_excerpt
    )
    return number_rows(matches, [desc("income"), "vac_id"])


def compute_bm25_scores(
    vacancies: DataFrame, query_terms: Sequence[str] = DEVELOPER_KEYWORDS
) -> DataFrame:
    """Compute BM25 scores for vacancies with a whole-word match in the title or requirements.

    Each document is reduced once to its length and term frequencies. These provide both the
    corpus statistics and the scores, avoiding an inverted index and a shuffle of tokens.
    """
    query_terms = sorted({word.lower() for word in query_terms})
    text = lower(concat_ws(" ", "vac_name", "vac_requirements"))
    term_freqs = {
        f"uses_{index}": _term_frequency(word, col("text"))
        for index, word in enumerate(query_terms)
    }
    doc_stats = vacancies.select("vac_id", text.alias("text")).withColumns(
        {"length": regexp_count("text", lit(f"{WORD_CHARACTER}+")), **term_freqs}
    )
    doc_stats = materialize(doc_stats.drop("text"), "word-counts")
    corpus_stats_expr = struct(
        count("*").alias("texts"),
        avg("length").alias("mean_length"),
        *[count_if(col(tf_col) > 0).alias(tf_col) for tf_col in term_freqs],
    )
    corpus_stats = col("overall")

    def score_term(tf_col: str) -> Column:
        idf = log1p(
            (corpus_stats.texts - corpus_stats[tf_col] + 0.5)
            / (corpus_stats[tf_col] + 0.5)
        )
        length_norm = 1 - BM25_B + BM25_B * col("length") / corpus_stats.mean_length
        return idf * (BM25_K1 + 1) * col(tf_col) / (col(tf_col) + BM25_K1 * length_norm)

    matched_term_count = sum(
        ((col(tf_col) > 0).cast("int") for tf_col in term_freqs), lit(0)
    )
    return (
        doc_stats.filter(matched_term_count > 0)
        .withColumn("overall", doc_stats.agg(corpus_stats_expr).scalar())
        .select(
            "vac_id",
            matched_term_count.alias("matched_words"),
            sum(map(score_term, term_freqs), lit(0.0)).alias("score"),
        )
    )


def find_frequent_words(vacancies: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return words found in at least ``min_share`` of non-null requirements, with vacancy counts.

    Partial aggregation reduces each task's output to its vocabulary, so a sketch would save
    nothing and ``vacancy_estimate`` is an exact count.
    """
    doc_count = vacancies.agg(count("vac_requirements")).scalar()
    doc_words = vacancies.select(
        explode(array_distinct(words("vac_requirements"))).alias("word")
    )
    doc_freqs = doc_words.groupBy("word").agg(count("*").alias("vacancy_estimate"))
    return doc_freqs.filter(col("vacancy_estimate") / doc_count >= min_share)


def _term_frequency(word: str, text: Column) -> Column:
    whole_word_pattern = f"(?<!{WORD_CHARACTER}){re.escape(word)}(?!{WORD_CHARACTER})"
    return when(
        text.contains(word), regexp_count(text, lit(whole_word_pattern))
    ).otherwise(0)
