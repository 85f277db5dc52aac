"""Five-stage pipeline that converts raw documents into a tokenized training corpus.

Each stage takes the Spark session, the previous stage's output and the corpus data directory, and
returns a DataFrame. Run with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from feedmart.llm import bpe
from feedmart.llm.decontamination import remove_contamination
from feedmart.llm.near_duplicates import drop_near_duplicates
from feedmart.llm.pii import PiiModel
from feedmart.llm.pii_examples import generate_synthetic_examples
from feedmart.llm.quality_rules import QualityRules, rule_statistics
from feedmart.llm.shingles import SimilarityConfig
from feedmart.llm.tables import read_table, read_vocabulary
from feedmart.session import build_session
from feedmart.workspace import (
    clean_scratch_except,
    materialize,
    releases_scratch,
    scratch_scope,
)


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop the documents that fail the base rules or that the isolation forest rejects."""
    with scratch_scope():
        statistics = materialize(rule_statistics(docs))
        rules = QualityRules.fit(statistics, read_table(spark, data_dir, "labels"))
    return rules.keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping the first of each group."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that also appear in the benchmark."""
    return _update_char_counts(
        remove_contamination(docs, read_table(spark, data_dir, "benchmark"))
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders that indicate the entity type."""
    return _update_char_counts(
        PiiModel.fit(generate_synthetic_examples(spark)).redact(docs)
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each document's text with its ``token_ids`` and token count."""
    return bpe.encode(docs, read_vocabulary())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("byte_bpe", tokenize),
]


@releases_scratch
def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        clean_scratch_except(docs)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    """Run the pipeline on the data directory given on the command line."""
    parser = ArgumentParser(
        description="Turn documents into the token ids of a training corpus."
    )
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
