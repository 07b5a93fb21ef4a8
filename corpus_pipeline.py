"""Five-stage sequential pipeline that converts raw documents to token ids for training."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from landsieve.llm.bpe import ByteBpe, read_ranks
from landsieve.llm.decontamination import BenchmarkIndex
from landsieve.llm.inputs import read, resolve_tokenizer_path
from landsieve.llm.language import LanguageModel
from landsieve.llm.secret_scan import redact_secrets
from landsieve.llm.simhash import SimHash
from landsieve.runtime import materialize, repartition_small_scan, start_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus's labelled languages."""
    docs = repartition_small_scan(docs)
    return LanguageModel.fit(docs).accepted(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest id in each group."""
    return SimHash(shingle_words=3, radius=3).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return BenchmarkIndex.of(read(spark, sf_dir, "benchmark")).clean(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and adjust ``n_chars`` by the change in text length."""
    text_length = coalesce(length("text"), lit(0))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE ``ids``, token count, and whether the ids decode back to its text (``lossless``)."""
    tokenizer = ByteBpe(
        spark, read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    return tokenizer.round_trip(docs).selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "lossless"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "folder", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids as Parquet")
    arguments = parser.parse_args()
    run(start_session(), arguments.folder).write.parquet(arguments.output)
