"""Match many search terms against many texts without a cross join."""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from hirelake.functions.text import keyword_pattern, literal_parts
from hirelake.sources.scratch import materialize

# Target size, in bytes, of the search terms handled in one pass over the texts.
PASS_BYTES = 4 * 2**20


def with_matches(
    df: DataFrame,
    texts: Sequence[Column],
    terms: DataFrame,
    *,
    keep: Sequence[str],
    wildcards: bool = False,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns and ``matches``, the distinct labels of terms found in any text.

    ``terms`` has a bigint ``label`` and a ``term``. Matching is case-sensitive, an empty term
    matches every non-null text, and ``wildcards`` treats ``%`` and ``_`` as in SQL LIKE.

    Each task builds an Aho-Corasick automaton, which scans a text once regardless of the number
    of terms. If the terms' total size exceeds ``pass_bytes``, they are split over several passes.
    """
    terms = terms.select("label", "term")
    total_bytes = terms.agg(F.sum(octet_length("term") + 8)).first()[0] or 0
    num_passes = total_bytes // pass_bytes + 1
    df = df.select(*keep, array(*texts).alias("_texts"))
    for index in range(num_passes):
        pass_terms = terms.filter(
            pmod(xxhash64("label", "term"), lit(num_passes)) == index
        )
        matches = _scan(col("_texts"), len(texts), pass_terms.collect(), wildcards)
        if index:
            df = df if df.isStreaming else materialize(df, "matches")
            matches = array_union("matches", matches)
        df = df.withColumn("matches", matches)
    return df.drop("_texts")


def _scan(texts: Column, width: int, terms: list[Row], wildcards: bool) -> Column:
    """Return the labels of matching terms, prefiltering wildcard terms by their longest literal."""
    literal_labels = defaultdict(list)
    wildcard_patterns = defaultdict(list)
    for label, term in terms:
        literal = max(literal_parts(term), key=len) if wildcards else term
        if literal == term:
            literal_labels[literal].append(label)
        else:
            wildcard_patterns[literal].append(
                (re.compile(keyword_pattern(term)), label)
            )
    term_index = {
        literal: (literal_labels[literal], wildcard_patterns[literal])
        for literal in {"", *literal_labels, *wildcard_patterns}
    }

    @arrow_udf("array<bigint>")
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for literal in term_index:
            automaton.add_word(literal, literal)
        automaton.make_automaton()

        def find_labels(text: str) -> Iterator[int]:
            matched_literals = (
                {literal for _, literal in automaton.iter(text)} if automaton else ()
            )
            for literal in ("", *matched_literals):
                labels, patterns = term_index[literal]
                yield from labels
                for pattern, label in patterns:
                    if pattern.match(text):
                        yield label

        for batch in batches:
            rows = (
                batch.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, width)
                .tolist()
            )
            matches = [
                {x for text in row if text is not None for x in find_labels(text)}
                for row in rows
            ]
            yield pa.array(matches, pa.list_(pa.int64()))

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return match_terms.asNondeterministic()(texts)
