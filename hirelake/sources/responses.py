"""Parse raw API responses into typed records, entirely in the JVM.

A response is a row with a ``response_id`` and the raw ``body``. Responses to paginated
requests also have a ``request_id`` and a ``page``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    to_json,
    try_variant_get,
    when,
)

from hirelake.functions import json_values
from hirelake.functions.json_values import (
    Field,
    cast_value,
    keys_to_variant_path,
    json_type_of,
    to_variant_path,
)
from hirelake.functions.logic import any_of, evaluate_once
from hirelake.sources.scratch import materialize

# JSON keys used by the job board API: the record arrays, the request's page count,
# and the top-level key of the captcha page returned to rate-limited clients.
ITEMS = "items"
CURRENCIES = "currency"
PAGE_COUNT_KEY = "pages"
CHALLENGE_KEY = "капч"

OK = "ok"
MALFORMED = "malformed"
CHALLENGE = "challenge"
MISSING_SECTION = "missing_section"

PAGE_KEY = ("request_id", "page")
ARRIVAL_ORDER = ("response_id",)
FETCH_TIME_ORDER = ("fetched_at", "response_id")


def classify_responses(
    responses: DataFrame, section: str = ITEMS, *, challenges: bool = True
) -> DataFrame:
    """Parse each body once and set ``status`` to the first matching case:

    - ``malformed``: the body is not exactly one JSON object;
    - ``challenge``: it is a captcha page, unless ``challenges`` is False;
    - ``missing_section``: its ``section`` is not an array;
    - ``ok``: the only status that populates ``records``, ``record_count`` and ``pages_announced``.
    """
    # JSON allows duplicate keys (the last value is used), but Spark rejects them by default.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    schema = (
        f"`{CHALLENGE_KEY}` variant, {PAGE_COUNT_KEY} variant, "
        f"`{section.replace('`', '``')}` array<variant>"
    )
    body, envelope = col("body"), col("_envelope")
    status = (
        when(envelope.isNull(), MALFORMED)
        .when(envelope[CHALLENGE_KEY].isNotNull() & lit(challenges), CHALLENGE)
        .when(envelope[section].isNull(), MISSING_SECTION)
        .otherwise(OK)
    )
    page_count = envelope[PAGE_COUNT_KEY]
    payload_exprs = {
        "records": envelope[section],
        "record_count": size(envelope[section]).cast("bigint"),
        "pages_announced": when(
            json_type_of(page_count) == "integer", page_count.try_cast("bigint")
        ),
    }
    return (
        responses.withColumn("_parsed", json_values.parse_json_strict(body))
        .withColumn(
            "_envelope",
            evaluate_once(
                json_values.parsed_json_to_struct(col("_parsed"), body, schema)
            ),
        )
        .withColumn("status", status)
        .withColumns(
            {name: when(is_usable(), value) for name, value in payload_exprs.items()}
        )
        .drop("_parsed", "_envelope")
    )


def is_usable() -> Column:
    """Return whether a classified response contains an array of records."""
    return col("status") == OK


def deduplicate_pages(df: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Keep the rows of each page's first usable response by ``order``, plus all unusable responses.

    Spark also applies the rank limit before the shuffle, so a heavily duplicated page
    shuffles at most one response per input task.
    """
    unusable_id = when(~is_usable(), col("response_id"))
    rank = F.rank().over(Window.partitionBy(*PAGE_KEY, unusable_id).orderBy(*order))
    return df.withColumn("_place", rank).filter(col("_place") == 1).drop("_place")


def explode_records(pages: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode classified responses into one row per ``record``, with a zero-based ``item_pos``.

    With ``keep_empty``, a response without records produces one row with a null ``item_pos``.
    """
    explode = posexplode_outer if keep_empty else posexplode
    return pages.select("*", explode("records").alias("item_pos", "record")).drop(
        "records"
    )


def extract_fields(
    records: DataFrame, fields: Sequence[Field], section: str = ITEMS
) -> DataFrame:
    """Add each field's text as ``<column>`` and its JSON type as ``<column>_kind``.

    Strings are decoded, numbers and booleans keep their source text, and objects and arrays
    are serialized as compact JSON.
    """
    type_exprs, raw_record, text_exprs = _build_extraction_exprs(tuple(fields), section)
    return (
        records.withColumns(type_exprs)
        .withColumn("_spelt", raw_record)
        .withColumns(text_exprs)
        .drop("_spelt")
    )


@cache
def _build_extraction_exprs(
    fields: tuple[Field, ...], section: str
) -> tuple[dict, Column, dict]:
    """Build the JSON type, raw record and text expressions for ``fields``.

    Cached because this takes thousands of JVM calls and streams need it for every micro-batch.
    """
    record = col("record")
    type_exprs = {}
    text_exprs = {}
    needs_raw_text = []
    for field in fields:
        path = f"${to_variant_path(field.path)}"
        type_col = f"{field.column}_kind"
        source = record
        if field.type == "string":
            needs_raw_text.append(col(type_col) == "number")
            source = when(needs_raw_text[-1], col("_spelt")).otherwise(record)
        type_exprs[type_col] = json_type_of(try_variant_get(record, path, "variant"))
        text_exprs[field.column] = try_variant_get(source, path, "string")
    record_path = concat(
        lit(f"${keys_to_variant_path(section)}["),
        col("item_pos").cast("string"),
        lit("]"),
    )
    raw_record = when(
        any_of(needs_raw_text), json_values.extract_raw_value(col("body"), record_path)
    )
    return type_exprs, raw_record, text_exprs


def cast_fields(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add each field as a typed column, null where the cast fails.

    ``cast_failures`` lists the failures as comma-separated ``column:json_type`` entries. It is
    empty if every cast succeeds; missing and null values do not count as failures.
    """
    cast_exprs, failure_exprs = _build_cast_exprs(tuple(fields))
    return (
        extract_fields(records, fields)
        .withColumns(cast_exprs)
        .withColumn("cast_failures", evaluate_once(concat_ws(",", *failure_exprs)))
        .drop(*[f"{field.column}_kind" for field in fields])
    )


@cache
def _build_cast_exprs(
    fields: tuple[Field, ...],
) -> tuple[dict[str, Column], list[Column]]:
    cast_exprs, failure_exprs = {}, []
    for field in fields:
        source_type = col(f"{field.column}_kind")
        value = col(field.column)
        cast_exprs[field.column] = cast_value(source_type, value, field.type)
        json_type = when(source_type == "integer", "number").otherwise(source_type)
        cast_failed = value.isNull() & (source_type != "null")
        failure_exprs.append(
            when(cast_failed, concat(lit(f"{field.column}:"), json_type))
        )
    return cast_exprs, failure_exprs


def flatten_records(
    responses: DataFrame,
    mapping: Mapping[str, str],
    *,
    section: str = ITEMS,
    carry: Sequence[str] = (),
    constants: Mapping[str, object] | None = None,
    scalars_only: bool = False,
) -> DataFrame:
    """Flatten usable responses into one row per record, with a string column per mapped path.

    ``mapping`` maps paths such as ``salary|from`` to column names. Each record also gets
    its response's ``carry`` columns and the ``constants``. Objects and arrays are returned as JSON
    strings, or as null with ``scalars_only``. No records are rejected.
    """
    fields = [Field(column, path) for path, column in mapping.items()]
    literal_cols = [lit(value).alias(name) for name, value in (constants or {}).items()]
    records = extract_fields(
        explode_records(classify_responses(responses, section)), fields, section
    )
    if scalars_only:
        records = records.withColumns(
            {
                c: cast_value(col(f"{c}_kind"), col(c), "string")
                for c in mapping.values()
            }
        )
    return records.select(
        "response_id", "item_pos", *carry, *mapping.values(), *literal_cols
    )


@dataclass(frozen=True)
class ParsedPages:
    """Responses parsed once and materialized, for loads that write multiple outputs.

    ``rows`` has one row per record. A response without records has one row with a null
    ``item_pos``.
    """

    rows: DataFrame

    @classmethod
    def of(
        cls,
        responses: DataFrame,
        fields: Sequence[Field],
        first_by: Sequence[str] | None = ARRIVAL_ORDER,
        omit: Sequence[str] = (),
    ) -> "ParsedPages":
        """Parse responses, keeping each page's first usable one by ``first_by``, or all if None.

        The columns in ``omit`` are type-checked, but are neither shuffled nor stored.
        """
        df = cast_fields(
            explode_records(classify_responses(responses), keep_empty=True), fields
        )
        raw = when(~is_usable(), col("body")).when(
            col("cast_failures") != "", col("record").cast("string")
        )
        df = df.withColumn("raw", raw).drop("body", "record", *omit)
        return cls(
            materialize(deduplicate_pages(df, first_by) if first_by else df, "pages")
        )

    @property
    def records(self) -> DataFrame:
        """Records from the retained responses. Those that fail a cast keep their ``raw`` JSON."""
        page_cols = ("status", "record_count", "pages_announced")
        return self.rows.filter(col("item_pos").isNotNull()).drop(*page_cols)

    @property
    def pages(self) -> DataFrame:
        """One row per retained usable response, including empty ones."""
        return self.rows.filter(is_usable() & (coalesce("item_pos", lit(0)) == 0))

    def quarantine(self, rejected: DataFrame, fields: Sequence[Field]) -> DataFrame:
        """Return unusable responses and ``rejected`` records, each with its reason and content."""
        unusable = self.rows.filter(~is_usable()).select(
            "response_id",
            "item_pos",
            col("status").alias("reason"),
            col("raw").alias("content"),
        )
        content = record_to_json(fields).alias("content")
        return unusable.unionByName(
            rejected.select("response_id", "item_pos", "reason", content)
        )


def record_to_json(fields: Sequence[Field]) -> Column:
    """Serialize a record for quarantine: its raw JSON if a cast failed, else its typed fields."""
    return coalesce("raw", to_json(struct(*[field.column for field in fields])))
