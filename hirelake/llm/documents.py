"""Corpus table schemas and column helpers shared across operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, sha2, struct, substring, unhex

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``CORPUS_TABLES`` from ``data_dir``, including any extra columns."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(text, lit(""))


def text_digest() -> Column:
    """Return 128 bits of the text's SHA-256, to identify texts even with null or duplicate ids."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def nest_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add ``extra_cols`` without name collisions."""
    aliased_cols = [column.alias(name) for name, column in extra_cols.items()]
    return df.select(struct("*").alias("row"), *aliased_cols)
