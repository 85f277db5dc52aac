"""Jobs that run the corpus operators on a directory of corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from feedmart.llm import bpe, warc
from feedmart.llm.decontamination import SearchConfig, find_contamination
from feedmart.llm.near_duplicates import find_near_duplicates
from feedmart.llm.pii import PiiModel
from feedmart.llm.pii_candidates import BASE_KINDS, KINDS
from feedmart.llm.pii_examples import generate_synthetic_examples
from feedmart.llm.quality_classifier import QualityClassifier
from feedmart.llm.quality_rules import COUNTS, QualityRules, rule_statistics
from feedmart.llm.sharding import ShardingConfig
from feedmart.llm.shingles import SimilarityConfig
from feedmart.llm.tables import read_table, read_vocabulary
from feedmart.workspace import materialize, new_folder


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Train a quality classifier with a 20% holdout and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = QualityClassifier.fit(docs, labels.filter(~held_out)).score(docs)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= min_score).cast("int").alias("predicted"),
        size("attention").alias("n_passages"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC with deduplicated payloads and return the page inventory."""
    output_dir = new_folder(spark, "archives")
    warc.archive_pages(
        read_table(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0
    )
    return warc.page_inventory(spark, output_dir)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through BPE; return token counts and digests of ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, read_vocabulary()).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    statistics = materialize(rule_statistics(read_table(spark, data_dir, "documents")))
    scored = QualityRules.fit(statistics, read_table(spark, data_dir, "labels")).judge(
        statistics
    )
    return scored.select("doc_id", *COUNTS[:5], "base_failed", "kept", "anomaly_score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 85% on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=85))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the ``BASE_KINDS`` spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def serialize_spans(kinds: tuple[str, ...]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    model = PiiModel.fit(generate_synthetic_examples(spark))
    return model.find(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(serialize_spans(BASE_KINDS), 256).alias("base_sha256"),
        serialize_spans(KINDS).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated words and matched benchmark items by 10-gram overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, SearchConfig(window_words=10)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards of at most 64 MiB of text and return the shard assignments."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_folder(spark, "shards")
    ShardingConfig().write(docs, output_dir)
    schema = docs.select("doc_id", "text").schema.add("shard", "string")
    n_bytes = zeroifnull(octet_length("text")).cast("bigint").alias("n_bytes")
    return (
        spark.read.schema(schema).parquet(output_dir).select("doc_id", "shard", n_bytes)
    )
