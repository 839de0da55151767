"""Detect credentials in text using regex rules and a token randomness model.

The scan is a single column expression that runs in the JVM on each full text, without a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from hirelake.llm.documents import text_or_empty
from hirelake.llm.expressions import let, exclusive_scan
from hirelake.llm.markov import RandomnessModel

MODEL_KIND = "random"


@dataclass(frozen=True)
class Rule:
    """A regex whose leftmost, non-overlapping matches are accepted if ``group`` is long enough."""

    kind: str
    pattern: str
    least_length: int = 1
    group: int = 0

    def accepts(self, match: Column) -> Column:
        captured = (
            regexp_extract(match, self.pattern, self.group) if self.group else match
        )
        return length(captured) >= self.least_length


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        least_length=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)


def find_secret_spans(
    text: Column | str,
    model: RandomnessModel,
    *,
    rules: Sequence[Rule] = BASE_RULES,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
) -> Column:
    """Return an array of (kind, start, end) spans, in 0-based code points with an exclusive end.

    A rule's span covers the full accepted match, so an assignment starts at its keyword. The model
    adds a span of kind ``random`` for each token of at least ``min_length`` key characters that
    scores ``min_log_ratio`` or more, unless a rule's span already covers it. Spans are sorted by
    start, then by rule order. A null or empty text has no spans.
    """
    text = text_or_empty(text)
    token_pattern = f"[A-Za-z0-9+/_-]{{{min_length},}}"
    detectors = [(rule.pattern, rule.accepts) for rule in rules]
    detectors.append((token_pattern, lambda match: model.score(match) >= min_log_ratio))
    kinds = lit([*(rule.kind for rule in rules), MODEL_KIND])
    candidates = concat(
        *[
            _match_spans(text, *detector, order)
            for order, detector in enumerate(detectors)
        ]
    )

    def drop_covered_model_spans(spans: Column) -> Column:
        def span_or_null(span: Column, prev_max_end: Column) -> Column:
            labelled = struct(
                get(kinds, span["order"]).alias("kind"), *_span_bounds(span)
            )
            return when(
                (span["order"] < len(rules)) | (span["end"] > prev_max_end), labelled
            )

        prev_max_ends = exclusive_scan(spans["end"], lambda acc, x: greatest(acc, x))
        return array_compact(zip_with(spans, prev_max_ends, span_or_null))

    return let(sort_array(candidates), drop_covered_model_spans)


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], *_span_bounds(span))
    )
    return array_join(entries, ",")


def _span_bounds(span: Column) -> list[Column]:
    return [span["start"].alias("start"), span["end"].alias("end")]


def _match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column], order: int
) -> Column:
    """Compute the spans of accepted matches from a prefix sum of all match and gap lengths."""

    def evaluate_match(match: Column) -> Column:
        return struct(length(match).alias("length"), predicate(match).alias("accepted"))

    def to_spans(matches: Column) -> Column:
        gaps = split(text, pattern)
        lengths = zip_with(
            gaps,
            matches,
            lambda gap, match: length(gap) + coalesce(match["length"], lit(0)),
        )
        ends = F.slice(
            exclusive_scan(lengths, lambda acc, x: acc + x), 2, size(matches)
        )

        def build_span(match: Column, end: Column) -> Column:
            start = (end - match["length"]).alias("start")
            fields = struct(start, lit(order).alias("order"), end.alias("end"))
            return when(match["accepted"], fields)

        spans = array_compact(zip_with(matches, ends, build_span))
        return when(array_contains(matches["accepted"], True), spans).otherwise(array())

    return let(
        transform(regexp_extract_all(text, lit(pattern), 0), evaluate_match), to_spans
    )
