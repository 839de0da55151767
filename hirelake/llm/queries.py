"""Queries that run each corpus operator on a full table with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, size

from hirelake.functions.logic import evaluate_once
from hirelake.llm import recipe
from hirelake.llm.chat import format_chats
from hirelake.llm.decontamination import contamination_report, find_contamination
from hirelake.llm.documents import read_corpus_table, text_or_empty
from hirelake.llm.markov import RandomnessModel, build_labelled_samples
from hirelake.llm.near_duplicates import NearDuplicates
from hirelake.llm.page_archive import archive_inventory, archive_pages
from hirelake.llm.quality import QUALITY_THRESHOLD, is_held_out, quality_score
from hirelake.llm.secrets import BASE_RULES, MODEL_KIND, find_secret_spans, format_spans
from hirelake.llm.token_counts import token_count
from hirelake.llm.top_k import quantize, top_k_by_inner_product
from hirelake.llm.vocabulary import vocabulary_path
from hirelake.sources.scratch import new_scratch_path


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = recipe.train_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and words sampled into the mix."""
    allocations = recipe.build_source_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).ledger()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for ids divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", scale).alias("vector"))
    return top_k_by_inner_product(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = "piece_bpe_32k.model",
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    num_tokens = token_count(spark, "text", vocabulary_path(vocabulary, tokenizer_dir))
    counts = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        num_tokens.alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id among its exact and near duplicates."""
    return NearDuplicates.of(read_corpus_table(spark, data_dir, "documents")).classes()


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages, with revisit records for duplicate payloads, and return the inventory."""
    folder = folder or new_scratch_path(spark, "warc")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), folder)
    return archive_inventory(spark, folder)


def token_id_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store all documents as token ids and return each one's offset, length and checksum."""
    return recipe.store_token_ids(
        read_corpus_table(spark, data_dir, "documents"), folder
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and the extent of the overlap."""
    documents = read_corpus_table(spark, data_dir, "documents")
    matches = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_report(documents, matches)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its rule matches, and all spans."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = RandomnessModel.fit(build_labelled_samples(documents))
    findings = documents.select(
        "doc_id", evaluate_once(find_secret_spans("text", model)).alias("found")
    )

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("found", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    rule_spans = F.filter("found", lambda span: span["kind"] != MODEL_KIND)
    return findings.select(
        "doc_id",
        *[count_spans(rule.kind) for rule in BASE_RULES],
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
        count_spans(MODEL_KIND),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and format it as a single training text."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))
