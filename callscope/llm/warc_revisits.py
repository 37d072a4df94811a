"""Resolve "not modified" revisit records of web archives to the response they stand for.

A crawler that revisits a page and gets status 304 stores a short revisit
record.  The page as it was then is the latest earlier full response for the
same URL, if its validators agree, with the headers that the 304 brought anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.staging import ascii_lower

# Headers that describe the stored body or one connection; a 304 doesn't change them.
FIXED_HEADERS = (
    "connection content-encoding content-length content-range content-type keep-alive "
    "proxy-authenticate proxy-authorization te trailer transfer-encoding upgrade"
).split()


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, user, default port, fragment and order of parameters; host in lower case."""
    rest = F.regexp_replace(url, r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(ascii_lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^.*@|:(80|443)?$|\.(?=:|$)", "")
    path = F.regexp_extract(rest, r"(?s)^[^/?]*([^?]*)", 1)
    query = F.regexp_extract(rest, r"(?s)^[^?]*\?(.*)$", 1)
    ordered = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), ordered)))


def _lower_keys(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ only in case the last stays; NULL gives none."""
    names = F.transform(F.map_keys(headers), ascii_lower)
    values = F.map_values(headers)
    last = F.filter(F.sequence(F.lit(1), F.size(names)), lambda i: ~F.array_contains(F.slice(names, i + 1, F.size(names)), F.element_at(names, i)))
    pairs = F.transform(last, lambda i: F.struct(F.element_at(names, i), F.element_at(values, i)))
    return F.when(F.size(headers) > 0, F.map_from_entries(pairs)).otherwise(F.create_map().cast("map<string,string>"))


def merged_headers(stored: Column, new: Column) -> Column:
    """Headers of the stored response, replaced by those of the 304 except ``FIXED_HEADERS``."""
    allowed = F.map_filter(new, lambda name, _: ~name.isin(FIXED_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(allowed, name)), allowed)


def latest_responses(captures: DataFrame, slice_seconds: int = 3600) -> DataFrame:
    """For every revisit the latest earlier full response of its page: ``revisit, response``.

    ``captures`` has ``record_id, page, captured_at, full``.  Times are cut into
    slices: the latest response of each slice is found by aggregation and
    carried over to later slices, and only a slice is sorted as a whole.  So a
    page with a large share of all records is spread over many tasks.
    """
    moment = F.struct("captured_at", "record_id")
    cut = captures.withColumn("_slice", F.floor(F.unix_seconds("captured_at") / slice_seconds))
    slices = cut.groupBy("page", "_slice").agg(F.max(F.when(F.col("full"), moment)).alias("_last"))
    before = Window.partitionBy("page").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "_slice", F.max("_last").over(before).alias("_carried"))
    # Responses of the same second as the revisit don't count as earlier.
    earlier = (
        Window.partitionBy("page", "_slice").orderBy(F.unix_micros("captured_at")).rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        cut.join(carried, ["page", "_slice"])
        .withColumn("_found", F.coalesce(F.max(F.when(F.col("full"), moment)).over(earlier), "_carried"))
        .where("NOT full")
        .select(F.col("record_id").alias("revisit"), F.col("_found.record_id").alias("response"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The page behind every revisit record.

    ``records`` has ``record_id`` (unique), ``record_type`` (``response`` or
    ``revisit``), ``url, captured_at, status, headers`` (map) and ``payload``.
    Returns one row for each revisit: ``record_id, url, captured_at, outcome,
    response_id, headers, payload``.  ``outcome`` is

    * ``resolved``: the latest earlier response with status 200 has the
      revisit's ``etag`` (weak marks ignored) or, if either lacks one, its
      ``last-modified``; headers are merged and the payload is the response's;
    * ``changed``: the validators contradict each other, or there are none;
    * ``missing``: no earlier full response, or no URL or time.

    Unless resolved, ``headers`` are the revisit's and ``payload`` is NULL.
    Other columns are ignored; an empty table gives an empty result.
    """
    full = (F.col("record_type") == "response") & (F.col("status") == 200)
    revisit = F.col("record_type") == "revisit"
    captures = records.where(full | revisit).where("url IS NOT NULL AND captured_at IS NOT NULL").select(
        "record_id", canonical_url(F.col("url")).alias("page"), "captured_at", (~revisit).alias("full")
    )
    found = latest_responses(captures)
    responses = records.where(full).select(
        F.col("record_id").alias("_response"), _lower_keys(F.col("headers")).alias("_stored"), F.col("payload").alias("_payload")
    )
    joined = (
        records.where(revisit)
        .select("record_id", "url", "captured_at", _lower_keys(F.col("headers")).alias("_new"))
        .join(found, F.col("record_id") == F.col("revisit"), "left")
        .join(responses, F.col("response") == F.col("_response"), "left")
    )
    tag = lambda headers: F.regexp_replace(F.col(headers)["etag"], r"^W/", "")
    dated = lambda headers: F.col(headers)["last-modified"]
    agrees = F.coalesce(tag("_new") == tag("_stored"), dated("_new") == dated("_stored"), F.lit(False))
    outcome = F.when(F.col("_response").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        "captured_at",
        "outcome",
        F.when(resolved, F.col("response")).alias("response_id"),
        F.when(resolved, merged_headers(F.col("_stored"), F.col("_new"))).otherwise(F.col("_new")).alias("headers"),
        F.when(resolved, F.col("_payload")).alias("payload"),
    )
