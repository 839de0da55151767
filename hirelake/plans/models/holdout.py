"""Train/test splitting and feature hashing shared by the models."""

import json
import logging

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, lit, transform, when

from hirelake.sources.filesystem import Location

TRAIN = "train"
TEST = "test"

log = logging.getLogger(__name__)


def assign_split(has_label: Column, unlabelled_split: str) -> Column:
    """Hold out one labelled vacancy in five, by ``vac_outid`` so that duplicates share a split."""
    is_test = col("vac_outid") % 5 == 0
    return when(~has_label, unlabelled_split).when(is_test, TEST).otherwise(TRAIN)


def in_split(name: str) -> Column:
    return col("split") == name


def report(metrics: DataFrame, folder: str) -> None:
    """Log a one-row evaluation, and keep it beside the model as ``evaluation.json``."""
    metrics_json = json.dumps(metrics.first().asDict())
    log.info("model in %s: %s", folder, metrics_json)
    Location(metrics.sparkSession, f"{folder}/evaluation.json").write_text(metrics_json)


def prefix_tokens(prefix: str, tokens: Column) -> Column:
    """Prefix tokens with their source field, so a word is a separate feature in each field."""
    prefixed = transform(tokens, lambda token: concat_ws(":", lit(prefix), token))
    return coalesce(prefixed, array(lit(prefix)))


def with_features(df: DataFrame, tokens: Column, num_features: int) -> DataFrame:
    """Add a binary ``features`` vector of hashed tokens. Hashing keeps the model size fixed."""
    hashing_tf = HashingTF(
        inputCol="_tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("_tokens", tokens)).drop("_tokens")
