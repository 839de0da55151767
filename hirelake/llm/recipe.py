"""Production settings shared by the standalone queries and the corpus pipeline."""

from pyspark.sql import DataFrame

from hirelake.llm.attention import GatedAttention
from hirelake.llm.mixing import Mix, cyclic_weights
from hirelake.llm.quality import fit_quality_model, is_held_out
from hirelake.llm.token_store import TokenStore
from hirelake.llm.vocabulary import vocabulary_path
from hirelake.sources.scratch import new_scratch_path

SOURCE_WEIGHT_CYCLE = (1, 2, 3)
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def train_quality_model(documents: DataFrame, labels: DataFrame) -> GatedAttention:
    """Fit the quality classifier, excluding labels in the 25% holdout."""
    return fit_quality_model(documents, labels.filter(~is_held_out()))


def build_source_mix(documents: DataFrame) -> Mix:
    """Build a corpus-sized mix with source weights cycling through 1, 2 and 3."""
    return Mix.of(documents, cyclic_weights(documents, SOURCE_WEIGHT_CYCLE))


def store_token_ids(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write a token store, by default in the shared scratch directory, and return its inventory.

    Returns doc_id, start, n_tokens and ids_crc32, all read back from the files.
    """
    spark = documents.sparkSession
    store = TokenStore(spark, output_dir or new_scratch_path(spark, "token-ids"))
    return store.write(
        documents, vocabulary_path(TOKENIZER, tokenizer_dir), END_ID
    ).inventory()
