"""Resolve a crawl's "304 Not Modified" records to their original responses.

An as-of join finds the latest earlier full response for the same canonical URL. Cache validators
must confirm that it is the version the server referred to (RFC 9111, section 4.3.4). Its headers
are then updated with the revisit headers that are allowed to replace stored ones (section 3.2).

The join never shuffles payloads. It is range-partitioned by (URL, time) to handle skew, so a URL
with a third of all records is spread over a third of the tasks.
"""

import hashlib
from base64 import b16encode, b32encode

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    lower,
    nullif,
    rtrim,
    split,
    struct,
    transform,
    trim,
    when,
)

from corate.functions.structure import evaluate_once
from corate.llm.urls import canonical_url
from corate.llm.warc import header
from corate.operators.ordering import partition_by_range
from corate.operators.skew import lookup_join
from corate.storage import materialize

RESOLVED = "resolved"
NO_RESPONSE = "no earlier response"
MISMATCH = "validator mismatch"
UNVERIFIABLE = "unverifiable"

# Headers that a 304 must not replace: hop-by-hop headers, followed by those that describe the
# stored payload.
PROTECTED_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

# Digests of an empty payload in the encodings crawlers use, lowercased and unpadded.
_EMPTY_DIGESTS = [
    f"{algorithm}:{encode(digest).decode().lower().rstrip('=')}"
    for algorithm in ("md5", "sha1", "sha256", "sha512")
    for digest in [hashlib.new(algorithm, usedforsecurity=False).digest()]
    for encode in (b16encode, b32encode)
]

_IS_FULL_RESPONSE = "warc_type <=> 'response' AND status <=> 200 AND truncated IS NULL"
_IS_NOT_MODIFIED = (
    "warc_type IN ('revisit', 'response') AND status = 304 "
    "OR warc_type = 'revisit' AND endswith(profile, '/server-not-modified')"
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified record in a DataFrame with ``warc.RECORD_SCHEMA``.

    The columns are record_id, url, warc_date, outcome, response_id, response_date, payload_digest
    and headers. A full response has status 200 and is not truncated. It must be strictly earlier
    than the revisit, and timestamp ties go to the highest record id. Records without a URL or date
    never match. The digest and merged headers are null unless ``outcome`` is ``RESOLVED``.
    Null headers are treated as empty, and duplicate records each produce a row. Payloads and extra
    columns are never read. Empty input produces no rows.

    If the records have ``payload_at`` instead of a payload, each resolved row gets its response's
    ``payload_at``, for use with ``warc.fetch_payloads``.
    """
    location_cols = (
        {"payload_at"} & set(records.columns)
        if "payload" not in records.columns
        else set()
    )
    captures = records.where(f"{_IS_FULL_RESPONSE} OR {_IS_NOT_MODIFIED}").select(
        canonical_url(col("target_uri")).alias("url"),
        "warc_date",
        expr(_IS_FULL_RESPONSE).alias("is_full"),
        "record_id",
        _page_digest().alias("payload_digest"),
        expr(
            "filter(coalesce(headers, array()), field -> field.name IS NOT NULL) AS headers"
        ),
        *[
            when(expr(_IS_FULL_RESPONSE), col(name)).alias(name)
            for name in location_cols
        ],
    )
    revisits = _with_latest_response(materialize(captures))
    revisits = revisits.select("*", evaluate_once(_cache_validators())).withColumn(
        "outcome", _validation_outcome()
    )
    is_resolved = col("outcome") == RESOLVED
    merged_headers = _merge_headers(col("response.headers"), col("headers"))
    return revisits.select(
        "record_id",
        "url",
        "warc_date",
        "outcome",
        col("response.record_id").alias("response_id"),
        col("response.warc_date").alias("response_date"),
        when(is_resolved, col("response.payload_digest")).alias("payload_digest"),
        when(is_resolved, merged_headers).alias("headers"),
        *[
            when(is_resolved, col("response")[name]).alias(name)
            for name in location_cols
        ],
    )


def with_payloads(revisits: DataFrame, records: DataFrame) -> DataFrame:
    """Join the resolved rows from ``resolve_revisits`` to their response's ``payload``."""
    resolved = materialize(revisits.where(col("outcome") == RESOLVED))
    payloads = (
        records.where(_IS_FULL_RESPONSE)
        .selectExpr("record_id AS response_id", "payload")
        .join(resolved.select("response_id").distinct(), "response_id", "left_semi")
        .dropDuplicates(["response_id"])
    )
    joined = lookup_join(resolved, materialize(payloads), ["response_id"], "left")
    return joined.select(*resolved.columns, "payload")


def _page_digest() -> Column:
    """Return the payload digest if it describes the page, otherwise null.

    A 304 stored as a response has the digest of its own empty body, as do some revisits.
    """
    is_empty_digest = rtrim(lower("payload_digest"), lit("=")).isin(_EMPTY_DIGESTS)
    is_page_digest = (
        expr(_IS_FULL_RESPONSE) | (col("warc_type") == "revisit") & ~is_empty_digest
    )
    return when(is_page_digest, col("payload_digest"))


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier ``response`` for the same URL, if any."""
    sort_cols = ["url", "warc_date", "is_full", "record_id"]
    full_response = when(
        expr("is_full AND warc_date IS NOT NULL"), struct(*captures.columns)
    )
    partitioned = partition_by_range(captures, sort_cols).withColumn(
        "own", full_response
    )
    preceding_ranges = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_responses = (
        partitioned.groupBy("_range")
        .agg(F.max("own").alias("last"))
        .select("_range", F.max("last").over(preceding_ranges).alias("carried"))
    )
    url_window = Window.partitionBy("url", "_range").orderBy(*sort_cols[1:])
    latest_in_range = F.max("own").over(
        url_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn("latest", latest_in_range)
        .where("NOT is_full")
        .join(broadcast(prior_responses), "_range")
        .withColumn(
            "response", expr("coalesce(latest, IF(carried.url = url, carried, NULL))")
        )
    )


def _cache_validators() -> dict[str, Column]:
    """Return the ETag and Last-Modified values of the revisit and the stored response."""
    return {
        f"{source}_{validator}": trim(header(col(headers_col), header_name))
        for validator, header_name in (("tag", "etag"), ("time", "last-modified"))
        for source, headers_col in (("own", "headers"), ("stored", "response.headers"))
    }


def _validation_outcome() -> Column:
    """Validate by ETag if both sides have one, falling back to Last-Modified, then payload digest.

    A weak ETag matches its weak or strong form, but a strong ETag requires an exact match. Differing
    digests are always a mismatch. With no validator in common, a revisit is resolved only if it has
    neither an ETag nor a Last-Modified value.
    """
    etag, stored_etag, mtime, stored_mtime = (
        nullif(name, lit("")) for name in _cache_validators()
    )
    digest_matches = col("payload_digest") == col("response.payload_digest")
    etag_matches = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    validator_matches = coalesce(etag_matches, mtime == stored_mtime, digest_matches)
    return (
        when(isnull("response"), NO_RESPONSE)
        .when(~validator_matches | ~digest_matches, MISMATCH)
        .when(validator_matches | coalesce(etag, mtime).isNull(), RESOLVED)
        .otherwise(UNVERIFIABLE)
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the unreplaced stored headers followed by the allowed new ones, preserving order."""
    connection = F.filter(
        new_headers, lambda field: lower(field["name"]) == "connection"
    )["value"]
    hop_by_hop_names = split(lower(array_join(connection, ",")), r"[\s,]+")
    protected_names = concat(lit(list(PROTECTED_HEADERS)), hop_by_hop_names)

    def apply_updates(updates: Column) -> Column:
        updated_names = transform(updates, lambda field: lower(field["name"]))
        return concat(_headers_except(stored_headers, updated_names), updates)

    return transform(
        array(_headers_except(new_headers, protected_names)), apply_updates
    )[0]


def _headers_except(headers: Column, excluded_names: Column) -> Column:
    def drop_headers(names: Column) -> Column:
        return F.filter(
            headers, lambda field: ~array_contains(names, lower(field["name"]))
        )

    # Bind the names to a lambda argument so they are evaluated once rather than once per header.
    return transform(array(excluded_names), drop_headers)[0]
