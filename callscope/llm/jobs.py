"""The operators of this package applied to whole tables of a folder.

Each job takes the session and the folder that holds ``documents``, ``pages``,
``labels``, ``conversations`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from callscope.llm.embedding_duplicates import embedding_duplicates
from callscope.llm.mixing import mix_sources
from callscope.llm.near_duplicates import near_duplicates
from callscope.llm.packing import pack_pieces, token_pieces
from callscope.llm.quality_classifier import score_documents, train_quality_model
from callscope.llm.quality_rules import quality_verdicts
from callscope.llm.secrets import BASE_RULES, secret_spans, span_digest
from callscope.llm.staging import saved
from callscope.llm.tokenizing import decoded, encode_texts, read_ranks
from callscope.llm.url_filters import judge_urls
from callscope.llm.vector_codes import encode_vectors, train_codebooks, usable
from callscope.operators.lookups import lookup
from callscope.sources.tables import table_path

# Host, path and verdict of the URL rules.
URL_RULES = """
SELECT * FROM VALUES
  ('net', '/', 'block'),
  ('example.net', '/en/', 'allow'),
  ('example.com', '/de/', 'block'),
  ('org', '/fr/', 'allow')
AS rules(host, path, verdict)
"""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` below ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def rank_file() -> str:
    """The tokenizer's ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the base kinds, and the spans of all kinds."""
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}") for rule in BASE_RULES
    ]
    return secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(span_digest(base), 256).alias("base_sha256"), span_digest(F.col("secrets")).alias("spans")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by two co-trained classifiers."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return score_documents(docs, model).select("doc_id", "text_score", "page_score", "quality_score", "kept")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with at least 80% of their four-word shingles in common."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of ids and bytes."""
    ranks = read_ranks(rank_file())
    encoded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page judged by the URL rules."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document judged by quality rules that follow its language and source."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return embedding_duplicates(read_table(spark, tables_dir, "embeddings"))


@F.arrow_udf(LongType())
def ids_checksum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """CRC-32 of each list of token ids, written as little-endian 32-bit numbers."""
    for batch in batches:
        ends = batch.offsets.to_numpy()
        ids = memoryview(batch.values.to_numpy().astype("<i4", copy=False))
        yield pa.array([zlib.crc32(ids[start:end]) for start, end in zip(ends, ends[1:])], pa.int64())


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048: where each piece lies, and a checksum of its ids."""
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    pieces = token_pieces(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    checked = pieces.withColumn("ids_crc32", ids_checksum("token_ids")).drop("token_ids")
    return pack_pieces(checked).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as eight indexes into codebooks of 16 entries, with its error and that of all with its label."""
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label").where(usable(F.col("embedding")))
    codebooks = train_codebooks(rows)
    numbers = ",".join(str(x) for book in codebooks for x in book.ravel())
    coded = saved(encode_vectors(rows, codebooks).select("vec_id", "label", "code", "error"), "codes")
    by_label = saved(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("rows")), "label-errors")
    return lookup(coded, by_label, "label", "rows").select(
        "vec_id",
        F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
