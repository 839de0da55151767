import re
import time
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, length

from hirelake.functions import dates, markup, pay, text
from hirelake.functions.logic import any_of
from tests.compare import evaluate_expression

SALARY_SCHEMA = "sal_from double, sal_to double, sal_gross boolean, rate double"


def check(spark, schema, expression, cases):
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    assert (
        dict(zip(cases, evaluate_expression(spark, schema, inputs, expression)))
        == cases
    )


def test_income_is_upper_bound_net_of_tax_in_roubles(spark):
    cases = {
        (100_000.0, 200_000.0, True, 1.0): 174_000.0,
        (80_000.0, None, False, 1.0): 80_000.0,
        (None, 3000.0, False, 0.0125): 240_000.0,
        (500_000.0, None, None, 5.0): 87_000.0,
        (50_000.0, 0.0, False, 1.0): 0.0,
        (None, None, None, None): 0.0,
        (100.0, None, False, 0.0): 100.0,
    }
    check(spark, SALARY_SCHEMA, pay.to_roubles(pay.net_pay(), col("rate")), cases)


def test_estimate_net_pay_truncates_and_ignores_zero_bound(spark):
    cases = {
        (50_000.0, 0.0): 43_500,
        (None, 999.0): 869,
        (101.0, None): 87,
        (None, -101.0): -87,
        (None, None): 0,
        (None, 1e19): 8_700_000_000_000_000_000,
        (None, 2e19): None,
        (-2e19, None): None,
    }
    check(spark, "sal_from double, sal_to double", pay.estimate_net_pay(), cases)


def test_mean_income_is_exact_for_identical_positive_values(spark):
    incomes = [(0.1,)] * 10 + [(0.0,), (-5.0,)]
    assert evaluate_expression(
        spark, "income double", incomes, pay.mean_income(col("income"))
    ) == [0.1]


def test_normalize_name_trims_and_collapses_only_ascii_spaces(spark):
    cases = {
        "  Data   ENGINEER ": "data engineer",
        "A\xa0\xa0B\t": "a\xa0\xa0b\t",
        " ": "",
        None: None,
    }
    check(spark, "name string", text.normalize_name("name"), cases)


def test_words_extracts_alphanumeric_tokens(spark):
    cases = {"<b>C++</b>, 1С_Учёт ½": ["b", "c", "b", "1с", "учёт"], "": [], None: []}
    check(spark, "text string", text.words("text"), cases)


@pytest.mark.parametrize(
    ("terms", "every", "some"),
    [
        (["a*b"], [True, False, True], [True, False, False]),
        (["a*b", "z"], [False, False, True], [True, False, False]),
        (["A", "*"], [False, True, True], [True, True, False]),
        ([], [True, True, True], [False, False, False]),
    ],
)
def test_contains_all_and_any_terms(spark, terms, every, some):
    texts = [("b a",), ("A",), (None,)]
    assert (
        evaluate_expression(
            spark, "t string", texts, text.contains_all_terms(col("t"), terms)
        )
        == every
    )
    assert (
        evaluate_expression(
            spark, "t string", texts, text.contains_any_term(col("t"), terms)
        )
        == some
    )


@given(
    texts=st.lists(st.text("aЯя\n\\'.(🚀%", max_size=5), min_size=30, max_size=30),
    keywords=st.lists(st.text("aЯ\n\\'.(%_", max_size=3), min_size=15, max_size=15),
)
def test_keyword_matching_agrees_with_reference_regex(spark, texts, keywords):
    def matches_regex(keyword, value):
        pattern = "".join(
            {"%": ".*", "_": "."}.get(c, re.escape(c)) for c in keyword.lower()
        )
        return re.search(pattern, value.lower(), re.DOTALL) is not None

    matches = array(*[text.matches_keywords(["t"], keyword) for keyword in keywords])
    actual = evaluate_expression(
        spark, "t string", [(value,) for value in texts], matches
    )
    assert actual == [
        [matches_regex(keyword, value) for keyword in keywords] for value in texts
    ]


def test_many_wildcards_on_a_long_text_do_not_backtrack(spark):
    long_texts = [("a" * 100_000,), ("a" * 100_000 + "b",)]
    matches = text.matches_keywords(["t"], "a%" * 20 + "b")
    assert evaluate_expression(spark, "t string", long_texts, matches) == [False, True]


def test_any_of_handles_many_conditions(spark):
    condition = any_of(col("x") == number for number in range(1500))
    assert evaluate_expression(spark, "x int", [(1499,), (1500,)], condition) == [
        True,
        False,
    ]


def test_plain_text_strips_markup_and_decodes_entities(spark):
    # The malformed markup is synthetic test data.
    cases = {
        "<p>a</p><p>b &amp; c</p>": "ab & c",
        "&amp;lt; &lt;b&gt;x &nbsp;&#8212;&#x20BD;&AMP;&checkmark;": "&lt; <b>x \xa0—₽&✓",
        "R&D & 1 < 2 <3 </ 4 &nosuch;": "R&D & 1 < 2 <3 </ 4 &nosuch;",
        """<a title="x > y" alt = '>'>link</A>""": "link",
        "<a title=it's>one</a> it's <b>two": "one it's two",
        "<!DOCTYPE html><?xml version='1'?>a<!-- <b>\n> -->b": "ab",
        "<SCRIPT type='x'>if (a < b) f('</p><!--')</Script >a<style>b>i{}</style>-->": "a-->",
        "<scripture>kept</scripture><!-- <script> -->too": "kepttoo",
        "a<script>never closed": "a",
        " a\n<br/>\tb <unclosed": " a\n\tb <unclosed",
        "<p></p>": "",
        "a<!-->b<!--->c<!---->d": "abcd",
        "?id=1&region=2&copy=3&notit; &copy;": "?id=1&region=2&copy=3&notit; ©",
        f"&#{'9' * 5000};&#x{'f' * 5000};&#{'0' * 5000}65;": "\ufffd\ufffdA",
        "&#0;&#xD800;": "\ufffd\ufffd",
        None: None,
    }
    check(spark, "html string", markup.plain_text("html"), cases)


def test_plain_text_does_not_truncate_long_input(spark):
    texts = [
        ("<td>x</td>" * 50_000 + "end",),
        ("<a" * 100_000,),
        ("<a " + "b=c " * 50_000 + ">x",),
    ]
    lengths = evaluate_expression(
        spark, "html string", texts, length(markup.plain_text("html"))
    )
    assert lengths == [50_003, 200_000, 1]


@pytest.mark.parametrize(
    "piece", ['<a b=">"', "<a b='", "<!a", "</script ", "&#1", "&a"]
)
def test_plain_text_runs_in_linear_time_on_unclosed_markup(spark, piece):
    def measure_seconds(repeats):
        html = "<script>" * ("script" in piece) + piece * repeats
        start_time = time.perf_counter()
        evaluate_expression(
            spark, "html string", [(html,)], length(markup.plain_text("html"))
        )
        return time.perf_counter() - start_time

    # A quadratic scan would take minutes at this input size.
    assert measure_seconds(1) + 10 > measure_seconds(100_000)


def test_dates_are_utc_in_any_session_time_zone(at_scale):
    timestamps = [
        (datetime(2024, 3, 31, 23, 59, tzinfo=UTC),),
        (datetime(1969, 12, 31, 23, tzinfo=UTC),),
    ]
    date_and_week_start = array(dates.utc_date("t"), dates.utc_week_start("t"))
    assert evaluate_expression(
        at_scale, "t timestamp", timestamps, date_and_week_start
    ) == [
        [date(2024, 3, 31), date(2024, 3, 25)],
        [date(1969, 12, 31), date(1969, 12, 29)],
    ]
