"""Resolve "not modified" revisit records to the content they refer to.

When a server responds to a crawler with 304, the archive stores only the response headers. The content comes from the
latest earlier full response for the same URL, provided the validators match, and its headers are updated following
HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.warc import format_date, format_record
from candlemill.workspace import materialise

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 must not update: hop-by-hop headers and those that describe the stored payload.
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
    "content-range",
)
URL_PARTS_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://)([^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
TRACKING_PARAMETER_PATTERN = r"^(utm_\w+|gclid|fbclid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of an absolute URL, or null for any other input.

    Lowercases the scheme and host, normalises percent-encoding and dot segments (RFC 3986), and sorts query
    parameters. Removes the default port, tracking parameters and the fragment.
    """
    scheme, user, host, path, query = (
        F.regexp_extract(F.btrim(url, F.lit("<> ")), URL_PARTS_PATTERN, n)
        for n in range(1, 6)
    )
    origin = F.concat(F.lower(scheme), user, F.lower(host))
    segments = F.split(
        F.regexp_replace(_normalise_percent_encoding(path), r"(/\.\.?)$", "$1/"), "/"
    )
    parameters = F.filter(
        F.split(_normalise_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, "/[^/]*$", "")
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    resolved_path = F.greatest(
        F.aggregate(F.slice(segments, 2, F.size(segments)), F.lit(""), resolve_segment),
        F.lit("/"),
    )
    base_url = F.concat(
        F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2"),
        resolved_path,
    )
    return F.when(
        host != "",
        F.concat_ws(
            "?",
            base_url,
            F.nullif(F.array_join(F.array_sort(parameters), "&"), F.lit("")),
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row for each not-modified revisit in the output of ``warc.parse_records``.

    Each row has the revisit's ``record_id``, ``target_uri``, ``canonical_url`` and ``warc_date``, and an ``outcome``:

    - ``resolved``: ``payload`` and the merged ``http_headers`` are populated. ``validator`` is ``etag`` or
      ``last-modified``, or null if the revisit has neither, which the format allows.
    - ``validator_mismatch``: the latest earlier response is a different version. Older responses are not tried.
    - ``no_earlier_response``: the URL has no complete 200 response strictly before the revisit.
    - ``unusable``: the revisit lacks a valid URL or date.

    ``response_id`` and ``response_date`` identify the matched response, with timestamp ties broken by the greatest
    id. Duplicate revisits are preserved, duplicate responses count once, and other records and columns are
    ignored.
    """
    is_revisit = (F.col("warc_type") == "revisit") & F.col("profile").endswith(
        NOT_MODIFIED_PROFILE
    )
    is_response = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & F.col("fault").isNull()
    )
    captures = materialise(
        records.filter(is_revisit | is_response).select(
            F.monotonically_increasing_id().alias("row"),
            is_response.alias("is_response"),
            "record_id",
            "target_uri",
            canonical_url(F.col("target_uri")).alias("canonical_url"),
            "warc_date",
            F.coalesce("http_headers", F.array()).alias("headers"),
            "payload",
        )
    )
    responses = captures.filter("is_response").select(
        F.col("row").alias("response_row"),
        F.col("record_id").alias("response_id"),
        F.col("warc_date").alias("response_date"),
        F.col("headers").alias("stored_headers"),
        "payload",
    )
    revisits = (
        captures.filter(~F.col("is_response"))
        .drop("payload")
        .join(_asof_join_responses(captures), "row")
    )
    validator, is_match = _check_cache_validators(
        F.col("stored_headers"), F.col("headers")
    )
    outcome = (
        F.when(
            F.col("canonical_url").isNull() | F.col("warc_date").isNull(), "unusable"
        )
        .when(F.col("response_date").isNull(), "no_earlier_response")
        .when(is_match, "resolved")
        .otherwise("validator_mismatch")
    )
    is_resolved = F.col("outcome") == "resolved"
    return (
        revisits.join(responses, "response_row", "left")
        .withColumn("outcome", outcome)
        .select(
            *(
                "record_id",
                "target_uri",
                "canonical_url",
                "warc_date",
                "outcome",
                "response_id",
                "response_date",
            ),
            F.when(is_resolved, validator).alias("validator"),
            F.when(
                is_resolved, _merge_headers(F.col("stored_headers"), F.col("headers"))
            ).alias("http_headers"),
            F.when(is_resolved, F.col("payload")).alias("payload"),
        )
    )


def to_response_records(revisits: DataFrame) -> DataFrame:
    """Build a full response ``record`` for each resolved revisit, for tools that don't follow references."""
    fields = {
        "WARC-Type": F.lit("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Target-URI": F.col("target_uri"),
        "WARC-Date": format_date(F.col("warc_date")),
    }
    record = format_record(
        fields, "HTTP/1.1 200 OK", F.col("http_headers"), F.col("payload")
    )
    return revisits.filter(F.col("outcome") == "resolved").select(
        record.alias("record")
    )


def _asof_join_responses(captures: DataFrame) -> DataFrame:
    """As-of join revisits to responses, returning each revisit's ``row`` and its ``response_row``.

    The history is range-partitioned evenly, splitting a hot URL across partitions if needed. Each revisit uses the
    latest earlier response in its own partition, falling back to the last response of the preceding partitions.
    """
    sort_cols = ["canonical_url", "warc_date", "is_response", "record_id", "row"]
    is_usable = ~F.col("is_response") | (
        F.col("canonical_url").isNotNull() & F.col("warc_date").isNotNull()
    )
    sorted_df = captures.filter(is_usable).select(*sort_cols).orderBy(*sort_cols)
    history = materialise(sorted_df.withColumn("slice", F.spark_partition_id()))
    response = F.when(F.col("is_response"), F.struct(*sort_cols))
    # There is one row per range partition, so both the unpartitioned window and the broadcast are bounded.
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = history.groupBy("slice").agg(F.max(response).alias("last"))
    carryover = carryover.select(
        "slice", F.max("last").over(preceding_window).alias("carried")
    )
    url_window = Window.partitionBy("slice", "canonical_url").orderBy(*sort_cols[1:])
    response_row = F.coalesce(
        F.last(response["row"], ignorenulls=True).over(url_window),
        F.when(
            F.col("carried.canonical_url") == F.col("canonical_url"),
            F.col("carried.row"),
        ),
        # Fall back to the revisit's own row id, which matches no response and avoids the skew of a null join key.
        "row",
    )
    matched = history.join(F.broadcast(carryover), "slice").withColumn(
        "response_row", response_row
    )
    return matched.filter(~F.col("is_response")).select("row", "response_row")


def _check_cache_validators(
    stored_headers: Column, revisit_headers: Column
) -> tuple[Column, Column]:
    """Return the applicable validator and whether it matches. A strong revisit ETag only matches a strong ETag."""
    old_etag = _get_header(stored_headers, "etag")
    new_etag = _get_header(revisit_headers, "etag")
    old_date = _get_header(stored_headers, "last-modified")
    new_date = _get_header(revisit_headers, "last-modified")
    has_both_etags = old_etag.isNotNull() & new_etag.isNotNull()
    is_match = (
        F.when(has_both_etags, new_etag.isin(old_etag, F.concat(F.lit("W/"), old_etag)))
        .when(new_date.isNotNull(), new_date == old_date)
        .otherwise(new_etag.isNull())
    )
    return (
        F.when(has_both_etags, "etag").when(new_date.isNotNull(), "last-modified"),
        is_match,
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    """Merge the revisit's updatable headers into the stored headers, replacing all lines with the same name."""
    hop_by_hop_names = F.split(
        F.lower(F.coalesce(_get_header(revisit_headers, "connection"), F.lit(""))),
        r"\s*,\s*",
    )
    names = F.transform(revisit_headers, lambda header: F.lower(header["name"]))
    updatable_names = F.array_except(
        names, F.concat(F.lit(list(PROTECTED_HEADERS)), hop_by_hop_names)
    )

    def merge(updated_names: Column) -> Column:
        def is_updated(header: Column) -> Column:
            return F.array_contains(updated_names, F.lower(header["name"]))

        return F.concat(
            F.filter(stored_headers, lambda header: ~is_updated(header)),
            F.filter(revisit_headers, is_updated),
        )

    # Pass the names as a lambda argument so they are evaluated once rather than for every header.
    return F.transform(F.array(updatable_names), merge)[0]


def _get_header(headers: Column, name: str) -> Column:
    values = F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]
    return F.nullif(F.array_join(F.array_distinct(values), ", "), F.lit(""))


def _normalise_percent_encoding(component: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase all other escapes."""

    def normalise(token: Column) -> Column:
        escape = F.upper(F.substring(token, 1, 3))
        rest = F.substr(token, F.lit(4))
        is_unreserved = escape.rlike("^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)")
        normalised = F.when(
            is_unreserved, F.unhex(F.substring(token, 2, 2)).cast("string")
        ).otherwise(escape)
        return F.when(
            escape.rlike("^%[0-9A-F]{2}"), F.concat(normalised, rest)
        ).otherwise(token)

    return F.array_join(F.transform(F.split(component, "(?=%)"), normalise), "")
