"""Operators that keep their input's columns, given columns named like their own and repeated rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.llm.mixing import mixed_documents
from callscope.llm.near_duplicates import without_near_duplicates
from callscope.llm.quality_classifier import PAGE_BUCKETS, WORD_BUCKETS, QualityModel, good_documents
from callscope.llm.secrets import redact_secrets, secret_spans
from callscope.llm.url_filters import judge_urls

EXTRA = """kinds secrets trigram component kept text_score number member size taken count
_id _hash _text _words _body _list _page _kinds _copies _copy _mixed_id _dropped _lang _source _url _judged _rule _verdict""".split()


@pytest.fixture(scope="module")
def docs(spark):
    # The key is made up for the test.
    text = "some plain words about rivers and hills " * 4
    rows = [(1, text, "en", "a"), (2, "password = hunter2hunter2", None, None), (3, None, "en", "a"), (4, "", "de", "b")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return table.select("*", *[F.concat(F.lit(f"{c} of "), "doc_id").alias(c) for c in EXTRA])


def _unchanged(out, names=EXTRA):
    rows = out.collect()
    assert all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in names)
    return sorted(r.doc_id for r in rows)


def test_columns_named_like_the_operators_own_stay(spark, docs):
    accepts_all = QualityModel(np.zeros(9 + WORD_BUCKETS + 1), np.zeros(PAGE_BUCKETS + 3), np.array([1.0, 1.0, 2.0]))
    assert _unchanged(good_documents(docs, accepts_all)) == [1, 2]
    assert _unchanged(without_near_duplicates(docs)) == [1, 2, 3, 4]
    assert _unchanged(redact_secrets(docs)) == [1, 2, 3, 4]
    assert redact_secrets(docs).where("doc_id = 2").first()["text"] == "[assign]"
    assert _unchanged(secret_spans(docs), [c for c in EXTRA if c != "secrets"]) == [1, 2, 3, 4]
    assert set(_unchanged(mixed_documents(docs))) >= {3, 4}
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    pages = docs.withColumn("url", F.lit("http://a.net/"))
    assert _unchanged(judge_urls(pages, rules)) == [1, 2, 3, 4]


def test_column_arguments_may_start_with_an_underscore(docs):
    renamed = docs.drop("_text").withColumnRenamed("text", "_text")
    assert redact_secrets(renamed, text="_text").where("doc_id = 2").first()["_text"] == "[assign]"


def test_mix_takes_repeated_rows_and_rows_without_id_in_proportion(spark):
    rows = [(i, f"word {i} of the text", "a") for i in range(40)] + [(7, "word 7 of the text", "a")] * 20
    rows += [(None, "a text without an id", "a")] * 20
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixed_documents(docs)
    assert 100 <= mixed.count() <= 140  # 80 rows, of which the mix takes one and a half times the words
    assert mixed.where("doc_id IS NULL").count() >= 20
