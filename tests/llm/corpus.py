"""Small synthetic corpora for the tests."""

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hirelake.llm.documents import CORPUS_TABLES
from hirelake.sources.tables import literal_table

# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = (
    "row",
    "digest",
    "size",
    "lot",
    "label",
    "score",
    "count",
    "copies",
    "target",
    "threshold",
    "class_id",
    "contenders",
    "item_id",
    "shard",
    "start",
    "part",
    "vector",
    "payload",
    "col",
)


def random_text(seed: object, num_words: int) -> str:
    """Generate random lowercase words; different seeds share no word sequences."""
    rng = random.Random(str(seed))
    letters = string.ascii_lowercase
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "one",
    "  two  spaces   three ",
    "it's  <|endoftext|> <s> </s><unk> isn't\r\n\r\n x",
    "no\xa0 break\u2003 wide\u3000 ▁ mark▁▁ \x85 nul\x00 end",
    "Éclair ÉCLAIR naïve Привет, мир! 你好，世界 🚀🧑\u200d🚀 e\u0301 ﷽ 𝔘",
    "x" * 30_000,
    " " * 70 + "indented",
    random_text("long", 40_000),
]


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return literal_table(spark, full_rows, CORPUS_TABLES["documents"])


def edge_case_rows() -> list[tuple]:
    """Return rows with every edge-case text, null IDs, an exact duplicate and an ID with two texts."""
    duplicate_row = (100, random_text("repeated", 30))
    id_edge_cases = [
        (None, random_text("unnamed", 30)),
        (None, None),
        (101, "first text"),
        (101, "second text"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), duplicate_row, duplicate_row, *id_edge_cases]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CLASHING_COLUMNS if name not in df.columns}
    )
