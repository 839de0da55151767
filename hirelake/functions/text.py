"""Text normalization and predicates for user-supplied search strings.

Search strings are always passed as literals and never interpolated into SQL, so quotes and
backslashes in them are safe.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    exists,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    trim,
    when,
)

from hirelake.functions.logic import all_of, any_of, is_true

# Search syntax: "a+b" lists alternative terms, and "a*b" is one term requiring both subterms.
TERM_SEPARATOR = "+"
SUBTERM_SEPARATOR = "*"

WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a title or name, and collapse repeated spaces."""
    name = trim(name)
    return lower(
        when(name.contains("  "), regexp_replace(name, " +", " ")).otherwise(name)
    )


def words(text: Column | str) -> Column:
    """Tokenize into lowercase words of letters and decimal digits. Null yields an empty array."""
    return regexp_extract_all(
        coalesce(lower(text), lit("")), lit(f"{WORD_CHARACTER}+"), 0
    )


def split_terms(query: Column | str, separator: str = TERM_SEPARATOR) -> Column:
    """Split a column of search strings, preserving empty terms and surrounding spaces."""
    return split(query, re.escape(separator), -1)


def literal_parts(keyword: str) -> list[str]:
    """Split a keyword on the ``LIKE`` wildcards ``%`` (any sequence) and ``_`` (one character)."""
    return re.split("[%_]", keyword)


def keyword_pattern(keyword: str) -> str:
    """Build a regex, valid in both Java and Python, that matches texts containing the keyword.

    An atomic group binds each ``%``-separated segment to its first occurrence. This is equivalent
    to ``LIKE`` but avoids catastrophic backtracking with many ``%`` wildcards on a long text.
    """
    segments = (
        ".".join(map(re.escape, part.split("_"))) for part in keyword.split("%")
    )
    return r"(?s)\A" + "".join(f"(?>.*?{segment})" for segment in segments)


def matches_keywords(texts: Sequence[Column | str], query: str) -> Column:
    """Check whether any ``+``-separated keyword occurs in any of the texts, ignoring case."""
    terms = sorted(set(query.lower().split(TERM_SEPARATOR)))
    return _any_lowercased_matches(
        texts, lambda text: any_of(_contains_keyword(text, t) for t in terms)
    )


def mentions_any(texts: Sequence[Column | str], terms: Iterable[str]) -> Column:
    """Check whether any term is a literal substring of any of the texts, ignoring case."""
    lower_terms = sorted({term.lower() for term in terms})
    return _any_lowercased_matches(
        texts, lambda text: any_of(text.contains(t) for t in lower_terms)
    )


def contains_all_terms(text: Column, terms: Iterable[str]) -> Column:
    """Check that the text contains all subterms of every term. Case-sensitive; true for null."""
    return text.isNull() | all_of(_contains_term(text, term) for term in terms)


def contains_any_term(text: Column, terms: Iterable[str]) -> Column:
    """Check that the text contains all subterms of any term. Case-sensitive; false for null."""
    return is_true(any_of(_contains_term(text, term) for term in terms))


def _contains_keyword(text: Column, keyword: str) -> Column:
    is_literal = literal_parts(keyword) == [keyword]
    return (
        text.contains(keyword) if is_literal else text.rlike(keyword_pattern(keyword))
    )


def _contains_term(text: Column, term: str) -> Column:
    return all_of(text.contains(subterm) for subterm in term.split(SUBTERM_SEPARATOR))


def _any_lowercased_matches(texts, predicate) -> Column:
    """Apply the predicate via ``exists`` so that each text is lowercased once for all terms."""
    return is_true(exists(array(*[lower(text) for text in texts]), predicate))
