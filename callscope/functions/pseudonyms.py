"""Lasting pseudonyms for telephone numbers: a keyed hash, with the key in a file of its own."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.sources.fs import move_new_path, path_exists

# Block size of SHA-256 and the two pads of HMAC (RFC 2104).
_BLOCK, _INNER, _OUTER = 64, 0x36, 0x5C


def pseudonym_key(spark: SparkSession, key_path: str) -> DataFrame:
    """The secret key at ``key_path``, one row; drawn at random on first use.

    A new key is moved into place when it is complete.  If another run has put
    one there meanwhile, the move fails and the job can be run again.
    """
    if not path_exists(spark, key_path):
        key = secrets.token_bytes(32).ljust(_BLOCK, b"\0")
        pads = tuple(bytearray(b ^ pad for b in key) for pad in (_INNER, _OUTER))
        own = f"{key_path}.{uuid.uuid4().hex}"
        spark.createDataFrame([pads], "inner BINARY, outer BINARY").coalesce(1).write.parquet(own)
        move_new_path(spark, own, key_path)
    return spark.read.schema("inner BINARY, outer BINARY").parquet(key_path)


def pseudonym(number: Column | str, key: DataFrame) -> Column:
    """HMAC-SHA256 of ``number`` in hexadecimal; NULL for NULL.

    Equal texts get equal pseudonyms and different texts different ones.
    Without the key nobody can try out numbers.  The key enters as a scalar
    subquery, so it shows in no query plan.
    """
    text = (F.col(number) if isinstance(number, str) else number).cast("binary")
    inner, outer = key.select("inner").scalar(), key.select("outer").scalar()
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)
