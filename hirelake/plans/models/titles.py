"""Job title normalization and discriminative word selection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    sqrt,
    translate,
    trim,
    when,
)

from hirelake.functions.text import words
from hirelake.operators.joins import Lookup, lookup
from hirelake.sources.scratch import materialize

# Seniority keyword patterns, matched against the normalized title.
GRADE_PATTERNS = {
    "trainee": "стажер|ученик|практикант|intern|trainee",
    "junior": "младш(?:ий|ая)|junior|jr",
    "middle": "middle",
    "senior": "старш(?:ий|ая)|senior|sr",
    "lead": "ведущ(?:ий|ая)|lead",
    "chief": "главн(?:ый|ая)|chief|principal",
}
# Title phrases that describe working conditions rather than the role.
WORK_CONDITIONS_PATTERN = (
    r"без опыта(?: работы)?|(?:частичная|полная) занятость|в \p{L}+ (?:смену|филиал|офис)"
    r"|вахта|вахтой|удаленно|срочно|remote|(?:part|full) time"
)


def grade(title: Column | str) -> Column:
    """Return the seniority level stated in a title, or null if there is none."""
    normalized = _normalize_title(title)
    return coalesce(
        *[
            when(normalized.rlike(_whole_word_pattern(pattern)), name)
            for name, pattern in GRADE_PATTERNS.items()
        ]
    )


def base_title(title: Column | str) -> Column:
    """Strip grade, working conditions, qualifiers and punctuation from a title.

    Falls back to the full normalized title if nothing remains.
    """
    normalized = _normalize_title(title)
    main_part = _normalize_separators(
        regexp_replace(normalized, r"(?s)\([^()]*\)|\d+/\d+|(?:,|\s/).*", " ")
    )
    stripped = _normalize_separators(
        regexp_replace(
            main_part,
            _whole_word_pattern(
                "|".join([*GRADE_PATTERNS.values(), WORK_CONDITIONS_PATTERN])
            ),
            " ",
        )
    )
    return coalesce(nullif(stripped, lit("")), _normalize_separators(normalized))


def parse_titles(vacancies: DataFrame) -> DataFrame:
    """Materialize each distinct ``vac_name`` with its ``grade`` and ``base_title``."""
    titles = vacancies.select("vac_name").distinct()
    parsed_columns = {"grade": grade("vac_name"), "base_title": base_title("vac_name")}
    return materialize(titles.withColumns(parsed_columns), "titles")


def with_title_and_words(vacancies: DataFrame, titles: DataFrame) -> DataFrame:
    """Add each vacancy's parsed title and the distinct ``words`` of its requirements."""
    enriched = lookup(vacancies, titles, "vac_name")
    return enriched.withColumn("words", array_distinct(words("vac_requirements")))


def word_uses(tokenized: DataFrame) -> DataFrame:
    """Count the vacancies per ``base_title`` whose requirements contain each word, as ``uses``."""
    exploded = tokenized.select("base_title", explode("words").alias("word"))
    counts = exploded.groupBy("base_title", "word").agg(count("*").alias("uses"))
    return materialize(counts, "word-uses")


def select_discriminative_words(word_counts: DataFrame) -> DataFrame:
    """Return each discriminative ``word`` with its ``uses``, or all words if none qualify.

    Boilerplate words are distributed independently of the title. A word is discriminative if at
    least a quarter of its occurrences fall under titles where its count far exceeds the expected
    count. This acts as a language-independent stop word filter.
    """
    word_totals = word_counts.groupBy("word").agg(F.sum("uses").alias("word_uses"))
    title_totals = word_counts.groupBy("base_title").agg(
        F.sum("uses").alias("title_uses")
    )
    contingency = word_counts
    for totals, key in ((word_totals, "word"), (title_totals, "base_title")):
        contingency = Lookup(word_counts, totals, key).join(contingency, totals)
    expected = (
        col("word_uses") / word_counts.agg(F.sum("uses")).scalar() * col("title_uses")
    )
    is_overrepresented = col("uses") >= 2 * expected + 2 * sqrt(expected) + 2
    scored = (
        contingency.withColumn(
            "standing_out", when(is_overrepresented, col("uses")).otherwise(0)
        )
        .groupBy("word")
        .agg(
            (F.sum("standing_out") >= F.sum("uses") / 4).alias("telling"),
            F.sum("uses").alias("uses"),
        )
    )
    scored = materialize(scored, "vocabulary")
    discriminative = scored.filter("telling")
    return (scored if discriminative.isEmpty() else discriminative).drop("telling")


def _normalize_title(title: Column | str) -> Column:
    """Lowercase a title, replace non-breaking spaces, and strip inconsistently used diacritics."""
    composed = replace(lower(title), lit("и\N{COMBINING BREVE}"), lit("й"))
    unaccented = translate(
        composed, "\N{NO-BREAK SPACE}ёàâäçèéêëîïôöùûü", " еaaaceeeeiioouuu"
    )
    return regexp_replace(unaccented, r"\p{M}", "")


def _normalize_separators(text: Column) -> Column:
    return trim(regexp_replace(text, r"[^\p{L}\p{Nd}+#]+", " "))


def _whole_word_pattern(alternatives: str) -> str:
    return rf"(?<!\p{{L}})(?:{alternatives})(?!\p{{L}})"
