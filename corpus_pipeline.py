"""From raw documents to token ids for training: filter, deduplicate, decontaminate, mix, encode.

Every stage takes the session, the output of the previous stage, and the data folder.
All stages but the last return unmodified rows of ``documents``.

    spark-submit corpus_pipeline.py DATA_FOLDER TOKEN_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm import recipe
from hirelake.llm.decontamination import drop_contaminated, find_contamination
from hirelake.llm.documents import read_corpus_table
from hirelake.llm.near_duplicates import NearDuplicates
from hirelake.llm.quality import filter_by_quality_score
from hirelake.session import build_session
from hirelake.sources.scratch import materialize, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Keep all if there are no usable labels."""
    model = recipe.train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality_score(docs, model) if model.is_fitted else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return NearDuplicates.of(docs).keep_one()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    matches = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return drop_contaminated(docs, matches)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) each source to its target share of the word count."""
    return recipe.build_source_mix(docs).apply(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token ids for every row, including repeats, and return positions and checksums."""
    return recipe.store_token_ids(docs, folder)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return materialize(last_stage(spark, docs, sf_dir, token_folder), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("token_folder", help="a new folder for the token store")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        token_index = run(spark, args.data_folder, args.token_folder)
        token_index.selectExpr(
            "count(*) AS documents", "sum(n_tokens) AS tokens"
        ).show()


if __name__ == "__main__":
    main()
