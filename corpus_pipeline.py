"""Prepare a training corpus: filter, deduplicate, redact, mix and encode the documents of a folder.

Each stage takes ``(spark, docs, sf_dir)`` and returns the next documents;
``run`` stores what a stage returns and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.llm.jobs import rank_file, read_table
from callscope.llm.mixing import mixed_documents
from callscope.llm.near_duplicates import without_near_duplicates
from callscope.llm.quality_classifier import good_documents, train_quality_model
from callscope.llm.secrets import redact_secrets
from callscope.llm.staging import saved
from callscope.llm.tokenizing import encode_texts, read_ranks


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained classifiers accept."""
    return good_documents(docs, train_quality_model(docs, read_table(spark, sf_dir, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return without_near_duplicates(docs)


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by their kind."""
    return redact_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return encode_texts(docs, read_ranks(rank_file()))


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each),
    ("secret redaction", redacted),
    ("source mixing", mixed),
    ("tokenizing", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
