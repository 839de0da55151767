"""Explicit schemas for the input and warehouse tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LISTING_FIELDS = {
    "vac_outid": LongType(),
    "vac_name": StringType(),
    "employer_id": LongType(),
    "vac_url": StringType(),
}
_SALARY_FIELDS = {
    "sal_from": DoubleType(),
    "sal_to": DoubleType(),
    "sal_currency": StringType(),
    "sal_gross": BooleanType(),
}
_DETAIL_FIELDS = {
    "area_name": StringType(),
    "address": StringType(),
    "vac_requirements": StringType(),
}

SALARY_COLUMNS = tuple(_SALARY_FIELDS)

EXCHANGE_RATE = _build_schema(cur_code=StringType(), cur_rate=DoubleType())
EMPLOYERS = _build_schema(
    employer_id=LongType(),
    employer_outid=LongType(),
    empl_name=StringType(),
    empl_url=StringType(),
)
VACANCIES = _build_schema(
    vac_id=LongType(), **_LISTING_FIELDS, **_SALARY_FIELDS, **_DETAIL_FIELDS
)
PRICED_VACANCIES = _build_schema(
    vac_id=LongType(),
    **_LISTING_FIELDS,
    **_SALARY_FIELDS,
    income=DoubleType(),
    **_DETAIL_FIELDS,
)

EMPLOYER_PAGES = _build_schema(
    response_id=LongType(),
    request_id=LongType(),
    page=IntegerType(),
    fetched_at=TimestampType(),
    body=StringType(),
)
VACANCY_PAGES = _build_schema(
    response_id=LongType(),
    request_id=LongType(),
    employer_outid=LongType(),
    page=IntegerType(),
    fetched_at=TimestampType(),
    body=StringType(),
)
RATE_PAGES = _build_schema(
    response_id=LongType(), fetched_at=TimestampType(), body=StringType()
)

VACANCY_FEED = _build_schema(
    feed_id=LongType(),
    fetched_at=TimestampType(),
    landed_at=TimestampType(),
    **_LISTING_FIELDS,
    **_SALARY_FIELDS,
    **_DETAIL_FIELDS,
    archived=BooleanType(),
)
VACANCY_DETAILS = _build_schema(
    detail_id=LongType(),
    vac_outid=LongType(),
    fetched_at=TimestampType(),
    description_html=StringType(),
    key_skills=ArrayType(StringType()),
    role_label=StringType(),
)
SAVED_SEARCHES = _build_schema(
    search_id=LongType(), kind=StringType(), query_text=StringType()
)

INPUT_TABLES = {
    "employers": EMPLOYERS,
    "vacancies": VACANCIES,
    "exchange_rate": EXCHANGE_RATE,
    "employer_pages": EMPLOYER_PAGES,
    "vacancy_pages": VACANCY_PAGES,
    "rate_pages": RATE_PAGES,
    "vacancy_feed": VACANCY_FEED,
    "vacancy_details": VACANCY_DETAILS,
    "saved_searches": SAVED_SEARCHES,
}
WAREHOUSE_TABLES = {
    "employers": EMPLOYERS,
    "vacancies": PRICED_VACANCIES,
    "exchange_rate": EXCHANGE_RATE,
}
