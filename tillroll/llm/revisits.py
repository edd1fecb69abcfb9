"""Resolve "not modified" revisit records to the content they refer to.

On a 304 Not Modified response, a crawler stores only the new headers. The content comes from the
latest earlier full response for the same URL, provided the validators match. Headers are then
updated as an HTTP cache would update them (RFC 9111, sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.support.grouping import (
    salted_left_join,
    input_partition_id,
    get_shuffle_partitions,
    with_group_summary,
)
from tillroll.llm.support.staging import stage
from tillroll.llm.urls import canonicalise_url

RESOLVED = "resolved"
MISMATCH = "validator_mismatch"
NO_RESPONSE = "no_earlier_response"
NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that describe the stored bytes or are connection-specific. A 304 does not update them.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "transfer-encoding",
    "upgrade",
)

# Responses with more revisits than this use a salted join to avoid skew.
HOT_PAYLOAD_THRESHOLD = 64

# On equal timestamps a revisit sorts before a response, so only strictly earlier responses match.
_TIMELINE_SORT_KEYS = ["resource", "fetched_at", "is_response", "capture"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in `records`, the output of `warc.parse_records`.

    A full response has status 200 and is not truncated. The latest strictly earlier one with the
    same canonical URL is reported as `response_id` and `response_at`, with ties broken by the
    greatest record id. `outcome` is

    - `no_earlier_response` if there is none, which includes any revisit without a URL or date;
    - `validator_mismatch` if both have an ETag and these differ (ignoring the weak prefix), or,
      when either lacks an ETag, if both have a Last-Modified and these differ; `validator` names
      the header compared, if any;
    - `resolved` otherwise. Only then are `headers` (merged) and `payload` populated.

    Other record types, responses without a URL or date, and extra columns are ignored. Duplicate
    responses count once, duplicate revisits each produce a row, and record ids may be null or
    non-unique. Payloads are excluded from the as-of join and joined back afterwards.
    """
    is_response = F.expr(
        "warc_type = 'response' AND status = 200 AND NOT (truncated <=> true)"
    )
    is_revisit = (F.col("warc_type") == "revisit") & F.coalesce(
        F.col("profile").endswith(NOT_MODIFIED_PROFILE), F.col("status") == 304
    )
    content_hash = F.xxhash64("url", "fetched_at", "headers", "payload")
    capture = F.struct("record_id", content_hash.alias("content")).alias("capture")
    metadata = stage(
        records.select(
            capture,
            "url",
            canonicalise_url(F.col("url")).alias("resource"),
            "fetched_at",
            F.when(is_response, True).when(is_revisit, False).alias("is_response"),
            "headers",
        )
    )
    has_url_and_date = "resource IS NOT NULL AND fetched_at IS NOT NULL"
    events = metadata.filter(f"NOT is_response OR is_response AND {has_url_and_date}")
    payloads = records.select(_payload_key(capture).alias("source"), "payload")
    return _join_payloads(_classify_revisits(_with_latest_response(events)), payloads)


def _payload_key(capture: Column) -> Column:
    return F.concat_ws(" ", capture["record_id"], capture["content"])


def _join_payloads(revisits: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join payloads to revisits. Only hot payloads are shuffled more than once, for a salted join."""
    revisits = stage(revisits.withColumn("spread", F.monotonically_increasing_id()))
    payloads = payloads.dropDuplicates(["source"])
    hot_key_aggs = [(F.count("*") > HOT_PAYLOAD_THRESHOLD).alias("popular")]
    resolved = stage(
        with_group_summary(revisits, ["source"], hot_key_aggs, spread_by=["spread"])
    )
    regular_rows = resolved.filter("NOT popular").hint("merge").join(payloads, "source")
    hot_rows = salted_left_join(
        resolved.filter("popular"), payloads, ["source"], spread_by=["spread"]
    )
    unresolved = revisits.filter("source IS NULL")
    combined = unresolved.unionByName(
        regular_rows.unionByName(hot_rows), allowMissingColumns=True
    )
    return combined.drop("source", "popular", "spread")


def _with_latest_response(events: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier `response` for its URL.

    Events are range-partitioned by URL and time, so a URL with many captures spans many tasks.
    The last response from earlier partitions is carried forward into each partition.
    """
    response = F.when(
        F.col("is_response"), F.struct("fetched_at", "capture", "headers")
    )
    partitioned = (
        events.select("*", input_partition_id())
        .repartitionByRange(*_TIMELINE_SORT_KEYS, "origin")
        .drop("origin")
    )
    # Materialize to pin the range boundaries, which Spark chooses by sampling.
    partitioned = stage(partitioned.withColumn("part", F.spark_partition_id()))

    keyed_response = F.when(
        F.col("is_response"), F.struct("resource", response.alias("inherited"))
    )
    # This global window processes only one row per range partition.
    preceding_partitions = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = (
        partitioned.groupBy("part")
        .agg(F.max(keyed_response).alias("closing"))
        .select("part", F.max("closing").over(preceding_partitions).alias("closing"))
    )
    # Repartition by id to get one range per task. Hash partitioning would give some tasks several.
    partition_args = get_shuffle_partitions(events.sparkSession), F.col("part")
    carryover = carryover.repartitionById(*partition_args).hint("shuffle_hash")
    joined = partitioned.repartitionById(*partition_args).join(
        carryover, "part", "left"
    )

    running_window = Window.partitionBy("part", "resource").orderBy(
        *_TIMELINE_SORT_KEYS[1:]
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried_response = F.when(
        F.col("closing.resource") == F.col("resource"), F.col("closing.inherited")
    )
    latest_response = F.coalesce(
        F.last(response, ignorenulls=True).over(running_window), carried_response
    )
    return joined.withColumn("response", latest_response).filter("NOT is_response")


def _classify_revisits(revisits: DataFrame) -> DataFrame:
    stored_headers = F.col("response.headers")
    revisit_headers = F.col("headers")
    etags = [
        F.regexp_replace(_get_first_header(headers, "etag"), "^W/", "")
        for headers in (stored_headers, revisit_headers)
    ]
    compared = revisits.withColumns(
        {
            "same_tag": etags[0] == etags[1],
            "same_date": _get_first_header(stored_headers, "last-modified")
            == _get_first_header(revisit_headers, "last-modified"),
        }
    )
    outcome = (
        F.when(F.col("response").isNull(), NO_RESPONSE)
        .when(F.coalesce("same_tag", "same_date", F.lit(True)), RESOLVED)
        .otherwise(MISMATCH)
    )
    validator = F.when(F.col("same_tag").isNotNull(), "etag").when(
        F.col("same_date").isNotNull(), "last-modified"
    )
    is_resolved = F.col("outcome") == RESOLVED
    return compared.withColumn("outcome", outcome).select(
        "capture.record_id",
        "url",
        "fetched_at",
        "outcome",
        validator.alias("validator"),
        F.col("response.capture.record_id").alias("response_id"),
        F.col("response.fetched_at").alias("response_at"),
        F.when(is_resolved, _merge_headers(stored_headers, revisit_headers)).alias(
            "headers"
        ),
        F.when(is_resolved, _payload_key(F.col("response.capture"))).alias("source"),
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Return the stored headers that are not replaced, followed by the revisit's unprotected headers."""
    # Headers listed in the Connection header are also connection-specific.
    connection_options = F.lower(
        F.array_join(_get_header_values(revisit_headers, "connection"), ",")
    )
    protected_names = F.concat(
        F.lit(list(PROTECTED_HEADERS)), F.split(connection_options, r"\s*,\s*")
    )
    updated_names = F.array(F.array_except(revisit_headers["name"], protected_names))
    merged = F.transform(
        updated_names,
        lambda names: F.concat(
            F.filter(
                stored_headers, lambda field: ~F.array_contains(names, field["name"])
            ),
            F.filter(
                revisit_headers, lambda field: F.array_contains(names, field["name"])
            ),
        ),
    )
    return F.coalesce(merged[0], stored_headers)


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda field: field["name"] == name)["value"]


def _get_first_header(headers: Column, name: str) -> Column:
    return F.get(_get_header_values(headers, name), 0)
