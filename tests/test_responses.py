"""Test API response parsing. All response bodies, including the malformed ones, are synthetic."""

import pytest

from hirelake.functions.json_values import Field
from hirelake.sources import response_files, responses
from hirelake.sources.tables import literal_table
from tests.compare import explain_plan, rows_of


def landed(spark, bodies):
    return literal_table(
        spark, list(enumerate(bodies)), "response_id bigint, body string"
    )


def test_classify_responses(spark):
    cases = {
        '{"items":[{"id":"1"},null],"pages":3}': ("ok", 2, 3),
        ' {\n"items": [], "pages": 0}\n': ("ok", 0, 0),
        '{"items":[1],"pages":"2"}': ("ok", 1, None),
        '{"items":[1],"pages":2.0}': ("ok", 1, None),
        '{"items":[],"items":[1,2]}': ("ok", 2, None),
        '{"items":["капч"],"note":{"капч":1}}': ("ok", 1, None),
        '{"\\u043a\\u0430\\u043f\\u0447":null,"items":[]}': ("challenge", None, None),
        '{"Items":[]}': ("missing_section", None, None),
        '{"items":"[]","pages":1}': ("missing_section", None, None),
        '[{"items":[]}]': ("malformed", None, None),
        '{"items":[]}]': ("malformed", None, None),
        '{"items":[]},1': ("malformed", None, None),
        '{"items":[]}{}': ("malformed", None, None),
        '{"items":[],}': ("malformed", None, None),
        '{"items":[NaN]}': ("malformed", None, None),
        "{'items':[]}": ("malformed", None, None),
        "null": ("malformed", None, None),
        "": ("malformed", None, None),
        None: ("malformed", None, None),
    }
    triaged = (
        responses.classify_responses(landed(spark, cases)).drop("records").collect()
    )
    assert {
        r.body: (r.status, r.record_count, r.pages_announced) for r in triaged
    } == cases


def test_status_filter_parses_json_once(awkward):
    usable = responses.classify_responses(awkward.table("vacancy_pages")).filter(
        responses.is_usable()
    )
    plan = explain_plan(usable.select("record_count"))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("target", "casting", "failing"),
    [
        (
            "bigint",
            {"-7": -7, '"007"': 7, '"9223372036854775807"': 2**63 - 1, "null": None},
            {
                '"-7"': "string",
                '"7\\n"': "string",
                '""': "string",
                "1.0": "number",
                str(2**63): "number",
            },
        ),
        (
            "double",
            {"5": 5.0, "0.1": 0.1, "1e3": 1000.0, '"-12.50"': -12.5},
            {
                '"1 000"': "string",
                '"NaN"': "string",
                '"1d"': "string",
                "1e999": "number",
                "true": "boolean",
            },
        ),
        (
            "boolean",
            {"true": True, "false": False},
            {'"true"': "string", "1": "number"},
        ),
        (
            "string",
            {
                '"a\\"1\\u044f"': 'a"1я',
                '"[1]"': "[1]",
                "12": "12",
                "1.50": "1.50",
                "-1E3": "-1E3",
                "true": "true",
            },
            {"{}": "object", "[1]": "array"},
        ),
    ],
)
def test_cast_fields_converts_values_and_reports_failures(
    spark, target, casting, failing
):
    items = ",".join(f'{{"v":{value}}}' for value in [*casting, *failing])
    records = responses.explode_records(
        responses.classify_responses(landed(spark, [f'{{"items":[{items},{{}}]}}']))
    )
    typed = responses.cast_fields(records, [Field("value", "v", target)])
    assert [tuple(row) for row in typed.select("value", "cast_failures").collect()] == [
        *[(value, "") for value in casting.values()],
        *[(None, f"value:{json_type}") for json_type in failing.values()],
        (None, ""),
    ]


def test_flatten_records_resolves_nested_paths(spark):
    record = '{"a":{"b":{"c|d":1,"c":{"z":"я","d":[1, 2]}}},"l":[7],"x.y":2,"q\\"":3,"n":null}'
    expected_by_path = {
        "a|b|c|d": "1",
        "a|b|c": '{"d":[1,2],"z":"я"}',
        "l|0": None,
        "A": None,
        "n|deeper": None,
        "x.y": "2",
        'q"': "3",
    }
    flattened = responses.flatten_records(
        landed(spark, [f'{{"rows":[{record}]}}']),
        {path: f"column_{index}" for index, path in enumerate(expected_by_path)},
        section="rows",
        constants={"batch": 7},
    )
    assert rows_of(flattened) == [(0, 0, *expected_by_path.values(), 7)]


def test_response_files_round_trip(spark, tmp_path):
    bodies = ['{\r\n "items": ["я🚀"]\n}\n', "", "<html>", None]
    landing_dir = str(tmp_path / "landed files")
    assert response_files.write_response_files(landed(spark, bodies), landing_dir) == 3
    assert (tmp_path / "landed files/0/0.json").read_bytes() == bodies[0].encode()
    loaded = response_files.read_response_files(spark, landing_dir)
    assert rows_of(loaded) == [(0, bodies[0]), (2, "<html>")]
    skipped = response_files.find_skipped_files(spark, landing_dir)
    assert rows_of(skipped) == [(1, "malformed"), (2, "malformed")]
    with pytest.raises(FileExistsError):
        response_files.write_response_files(landed(spark, bodies), landing_dir)
