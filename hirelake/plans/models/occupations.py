"""Clustering of job titles into occupations based on vacancy requirements.

String matching cannot link "sales manager" to its Russian translation, but their requirements can.
Each base title therefore gets a profile (a frequency vector of its discriminative words) and is
linked to a parent: the most similar title with a higher total word count. Each connected component
is an occupation, named after its root. A title has at most one parent, so an ambiguous title cannot
merge two occupations.

Similar titles are found by prefix filtering (Bayardo, Ma and Srikant, WWW 2007). With words sorted
rarest first, a shared word yields a candidate pair only if the profiles from that word onward can
still reach the similarity threshold. The result equals an all-pairs comparison, but a common word
pairs only the titles in which it carries substantial weight.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    length,
    lit,
    sequence,
    size,
    split,
    sqrt,
    struct,
    xxhash64,
)

from hirelake.operators.components import connected_components
from hirelake.operators.joins import lookup
from hirelake.operators.tiles import pairs_per_key
from hirelake.plans.models.titles import (
    parse_titles,
    select_discriminative_words,
    with_title_and_words,
    word_uses,
)
from hirelake.sources.scratch import materialize

# Prevents floating-point error in the upper bound from pruning pairs right at the threshold.
_SIMILARITY_TOLERANCE = 1e-9
# A profile with fewer discriminative word occurrences than this may go unmatched by chance.
_SPARSE_PROFILE_THRESHOLD = 20


def with_occupation(vacancies: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Return each vacancy's ``grade``, ``base_title`` and ``occupation``.

    A title is linked to a parent if the cosine similarity of their profiles is at least
    ``min_similarity``. An unmatched rare title falls back to the longest frequent title it
    contains, if any.
    """
    titles = parse_titles(vacancies)
    word_counts = word_uses(with_title_and_words(vacancies, titles))
    profiles = materialize(
        lookup(
            word_counts, select_discriminative_words(word_counts), "word", "left_semi"
        ),
        "profiles",
    )
    summaries = materialize(_summarize_profiles(profiles), "summaries")
    base_titles = (
        titles.select("base_title").distinct().join(summaries, "base_title", "left")
    )
    base_titles = materialize(base_titles.fillna(0), "names")

    matches = materialize(
        _match_by_profile(profiles, summaries, min_similarity), "followed"
    )
    unmatched = base_titles.join(matches, "base_title", "left_anti")
    edges = matches.union(_match_by_contained_title(unmatched, base_titles))
    components = connected_components(
        edges.select(xxhash64("base_title"), xxhash64("followed"))
    )

    node = xxhash64("base_title")
    grouped = base_titles.join(components, node == components.node, "left")
    grouped = materialize(
        grouped.withColumn("component", coalesce("component", node)), "groups"
    )
    roots = grouped.groupBy("component").agg(
        F.min(_title_frequency_order()).base_title.alias("occupation")
    )
    occupations = materialize(lookup(grouped, roots, "component"), "occupations")
    title_mapping = lookup(
        titles, occupations.select("base_title", "occupation"), "base_title"
    )
    enriched = lookup(vacancies, materialize(title_mapping, "occupations"), "vac_name")
    return enriched.select("vac_id", "vac_name", "grade", "base_title", "occupation")


def _title_frequency_order() -> Column:
    """Return a sort key that orders titles by descending ``uses``."""
    return struct((-col("uses")).alias("rarity"), "base_title", "length")


def _summarize_profiles(profiles: DataFrame) -> DataFrame:
    """Compute each title profile's total word count (``uses``) and L2 norm (``length``)."""
    return profiles.groupBy("base_title").agg(
        F.sum("uses").alias("uses"), sqrt(F.sum(F.pow("uses", 2))).alias("length")
    )


def _candidates(
    profiles: DataFrame, summaries: DataFrame, min_similarity: float
) -> DataFrame:
    """Return candidate (title, parent) pairs with the product of their norms as ``lengths``.

    A word's ``reach`` is the norm of the profile restricted to that word and all more common ones,
    divided by the full norm. The cosine similarity of two profiles is at most the product of their
    ``reach`` values at the rarest shared word.
    """
    threshold = min_similarity - _SIMILARITY_TOLERANCE
    doc_freq = profiles.groupBy("word").agg(count("*").alias("titles"))
    sort_keys = summaries.select(
        "base_title", _title_frequency_order().alias("standing")
    )
    words = lookup(profiles, doc_freq, "word").join(sort_keys, "base_title")
    doc_freq_window = Window.partitionBy("base_title").orderBy(desc("titles"), "word")
    norm_ratio = sqrt(F.sum(F.pow("uses", 2)).over(doc_freq_window)) / col(
        "standing.length"
    )
    postings = words.withColumn("reach", norm_ratio).filter(col("reach") >= threshold)
    postings = postings.select("word", struct("standing.*", "reach").alias("title"))

    pairs = pairs_per_key(materialize(postings, "entries"), "word", "title")
    candidates = pairs.filter(
        col("lesser.reach") * col("greater.reach") >= threshold
    ).select(
        "greater.base_title",
        col("lesser.base_title").alias("followed"),
        (col("greater.length") * col("lesser.length")).alias("lengths"),
    )
    return candidates.distinct()


def _match_by_profile(
    profiles: DataFrame, summaries: DataFrame, min_similarity: float
) -> DataFrame:
    """Select each title's parent (``followed``) by exact cosine similarity of the full profiles."""
    pairs = materialize(_candidates(profiles, summaries, min_similarity), "pairs")
    parents = profiles.select("base_title", "word", "uses").toDF(
        "followed", "word", "their_uses"
    )
    shared_words = lookup(
        lookup(profiles, pairs, "base_title"), parents, ["followed", "word"]
    )
    dot_product = F.sum(col("uses").cast("double") * col("their_uses"))
    return (
        shared_words.groupBy("base_title", "followed")
        .agg((dot_product / F.max("lengths")).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .groupBy("base_title")
        .agg(F.max(struct("similarity", "followed")).followed.alias("followed"))
    )


def _match_by_contained_title(
    unmatched: DataFrame, base_titles: DataFrame
) -> DataFrame:
    """Match each title with a sparse profile to the longest frequent title among its n-grams."""
    is_sparse = col("uses") < _SPARSE_PROFILE_THRESHOLD
    words = col("words")
    frequent_titles = base_titles.filter(~is_sparse).select(
        col("base_title").alias("followed")
    )
    max_words = frequent_titles.agg(F.max(size(split("followed", " ")))).first()[0] or 1
    sizes = sequence(lit(1), least(size(words) - col("start") + 1, lit(max_words)))
    ngrams = (
        unmatched.filter(is_sparse)
        .withColumn("words", split("base_title", " "))
        .withColumn("start", explode(sequence(lit(1), size(words))))
        .withColumn("size", explode(sizes))
        .select(
            "base_title",
            array_join(F.slice(words, "start", "size"), " ").alias("followed"),
        )
    )
    longest_match = F.max(
        struct(length("followed").alias("length"), "followed")
    ).followed
    matches = lookup(ngrams, frequent_titles, "followed")
    return matches.groupBy("base_title").agg(longest_match.alias("followed"))
