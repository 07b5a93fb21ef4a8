"""Predefined queries that run the text operators on full tables. Each takes ``(spark, data_dir)``.

Tokenizer files are loaded from ``$TOKENIZER_DIR``. Large outputs, such as token id lists, are reported
as hashes. Files are written to an intermediate directory that is deleted on exit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from landsieve.llm.bpe import ByteBpe, read_ranks
from landsieve.llm.decontamination import BenchmarkIndex
from landsieve.llm.inputs import read, resolve_tokenizer_path
from landsieve.llm.language import LanguageModel
from landsieve.llm.search import top_k
from landsieve.llm.secret_scan import BASE_RULES, find_secrets
from landsieve.llm.sharding import write_shards
from landsieve.llm.simhash import SimHash
from landsieve.llm.token_counts import count_tokens
from landsieve.llm.token_files import read_token_files, write_token_files
from landsieve.llm.tokenizing import make_token_encoder
from landsieve.runtime import new_intermediate_path, repartition_small_scan

END_OF_DOCUMENT = 1
CONTEXT_TOKENS = 512
N_SHARDS = 64
QUANTIZATION_SCALE = 64
QUERY_EVERY = 20
N_NEIGHBOURS = 20
N_FOLDS, HELD_OUT_FOLD = 4, 2


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate connected component."""
    groups_df = SimHash().groups(_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to Huffman-coded token files and read back each document's offset, length and checksum."""
    token_ids = make_token_encoder(spark, resolve_tokenizer_path("word_bpe_49k.json"))(
        "text"
    )
    terminated_ids = concat(token_ids, lit(END_OF_DOCUMENT.to_bytes(4, "little")))
    output_dir = new_intermediate_path(spark)
    write_token_files(
        _documents(spark, data_dir).select("doc_id", terminated_ids.alias("ids")),
        output_dir,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding, ranked by inner product after quantization."""
    quantize_sql = f"transform(embedding, x -> if(abs(x) < float('inf'), floor({QUANTIZATION_SCALE} * double(x)), NULL))"
    vectors_df = read(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantize_sql} AS vector"
    )
    return top_k(
        vectors_df.filter(f"vec_id % {QUERY_EVERY} = 0"), vectors_df, N_NEIGHBOURS
    )


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 20 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= 20
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a hash of the base-rule spans, and the spans of all rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shards and read back each document's shard and size in bytes."""
    sharded_df = write_shards(
        read(spark, data_dir, "documents"),
        new_intermediate_path(spark),
        range(N_SHARDS),
    )
    return sharded_df.selectExpr(
        "doc_id", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three folds. The fourth is flagged ``held_out``."""
    docs = _documents(spark, data_dir)
    is_held_out = expr(f"crc32(string(doc_id)) % {N_FOLDS} = {HELD_OUT_FOLD}")
    predictions_df = LanguageModel.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning hashes of the token ids and decoded bytes."""
    codec = ByteBpe(spark, read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken")))
    return codec.round_trip(_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 512-token context window."""
    counts_df = count_tokens(
        _documents(spark, data_dir), resolve_tokenizer_path("byte_bpe_50k.json")
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return BenchmarkIndex.of(read(spark, data_dir, "benchmark")).report(
        _documents(spark, data_dir)
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read(spark, data_dir, "documents"))
