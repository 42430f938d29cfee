"""Resolve not-modified captures of a web archive to the response they repeat.

A revisit (status 304) holds no body.  It stands for the latest earlier full
response (status 200) of the same canonical URL, provided that their validators
agree; its own headers then update those of the stored response, except for the
ones that describe a body or a connection.

The search is an as-of join in two steps, so that a URL with very many captures
is not sorted in one task: the newest response of each URL and hour is carried
forward over the hours, and within an hour each revisit looks back in a window.

Bodies move only for responses that a revisit repeats.  A filter of fixed size,
filled from record ids alone, tells which others can stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowkit.llm.line_dedup import in_filter, repeat_filter
from flowkit.operators.layout import durable_checkpoint

SLICE_SECONDS = 3600

# Headers of a 304 reply that do not replace those of the stored response.
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade"]

# Query parameters that tell where a visitor came from, not what is shown.
TRACKING = "utm_[a-z]+|gclid|fbclid|ref"


def canonical_url(url: Column) -> Column:
    """URL without scheme, ``www.``, default port, fragment, tracking parameters and closing slash; host in lower case."""
    plain = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    rest = F.regexp_replace(F.regexp_extract(plain, r"(?s)^[^/?]*(.*)$", 1), rf"(?<=[?&])({TRACKING})=[^&]*(&|$)", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(rest, r"[?&]$", ""), r"/$", ""))


def header(headers: Column, name: str) -> Column:
    """A header's value by case-insensitive name; null if absent."""
    same = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name)
    return F.get(same, F.lit(0))["value"]


def merged_headers(stored: Column, update: Column) -> Column:
    """The stored headers with those of a 304 reply that may replace them."""
    new = F.map_filter(F.coalesce(update, F.create_map().cast("map<string,string>")),
                       lambda k, _: ~F.lower(k).isin(KEPT_HEADERS))
    names = F.transform(F.map_keys(new), lambda k: F.lower(k))
    old = F.map_filter(F.coalesce(stored, F.create_map().cast("map<string,string>")),
                       lambda k, _: ~F.array_contains(names, F.lower(k)))
    return F.map_concat(old, new)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Give every revisit the response it stands for.

    ``captures`` has ``record_id, url, captured_at, status, headers, body``; record
    ids are unique.  Returns one row per revisit: ``record_id, url, captured_at,
    refers_to, outcome, headers, body``.  The outcome is

    - ``resolved``: a validator that both sides have (``ETag``, else ``Last-Modified``) agrees;
    - ``unchecked``: they have no validator in common; the response is used;
    - ``changed``: the validators differ; headers are the revisit's own, the body is null;
    - ``missing``: there is no earlier response, or url or time is null; likewise.

    Of responses at one moment the one with the largest id counts; a response at
    the revisit's own moment is not earlier.
    """
    tag = F.regexp_replace(header(F.col("headers"), "etag"), "^W/", "")
    slim = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("page"), F.unix_micros("captured_at").alias("at"),
        (F.col("status") == 200).alias("full"), tag.alias("tag"), header(F.col("headers"), "last-modified").alias("modified"))
    slim = slim.where("page IS NOT NULL AND at IS NOT NULL").withColumn("slice", F.floor(F.col("at") / (SLICE_SECONDS * 1_000_000)))
    response = F.when(F.col("full"), F.struct("at", "record_id", "tag", "modified"))
    past = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (slim.groupBy("page", "slice").agg(F.max(response).alias("newest"))
               .select("page", "slice", F.max("newest").over(past).alias("carried")))
    earlier = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    asked = (slim.withColumn("near", F.max(response).over(earlier)).where("NOT full").join(carried, ["page", "slice"])
             .withColumn("source", F.coalesce("near", "carried")))
    agrees = F.coalesce(F.col("tag") == F.regexp_replace(F.col("source.tag"), "^W/", ""),
                        F.col("modified") == F.col("source.modified"))
    outcome = (F.when(F.col("source").isNull(), "missing").when(agrees.isNull(), "unchecked")
               .when(agrees, "resolved").otherwise("changed"))
    links = durable_checkpoint(asked.select("record_id", F.col("source.record_id").alias("refers_to"), outcome.alias("outcome")))
    used = F.col("outcome").isin("resolved", "unchecked")
    # Each response's id comes once by itself; those that come again are repeated by a revisit.
    ids = captures.where("status = 200").select("record_id").unionAll(links.where(used).select("refers_to"))
    repeated = repeat_filter(ids.select(F.array(F.xxhash64("record_id")).alias("hashes")))
    stored = (captures.where("status = 200").where(in_filter(captures.sparkSession, repeated)(F.xxhash64("record_id")))
              .select(F.col("record_id").alias("refers_to"), F.col("headers").alias("stored"), F.col("body").alias("content")))
    found = (captures.where("status = 304").select("record_id", "url", "captured_at", "headers")
             .join(links, "record_id", "left").join(stored, "refers_to", "left"))
    return found.select("record_id", "url", "captured_at", "refers_to", F.coalesce("outcome", F.lit("missing")).alias("outcome"),
                        F.when(used, merged_headers(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
                        F.when(used, F.col("content")).alias("body"))
