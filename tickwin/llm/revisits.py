"""Resolves "not modified" revisit records to their original content.

A crawler stores no payload for an HTTP 304. An as-of join matches each revisit to the latest prior
full response for the same canonical URL. Unless their validators conflict, the revisit inherits
that response's payload and headers, updated with its own headers (RFC 9111, 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    unix_micros,
    when,
    zip_with,
)

from tickwin.operators.skew import join_lookup
from tickwin.workspace import materialize, releasing_copies

# Headers that a 304 must not update because they describe the stored payload or are hop-by-hop.
_PROTECTED_HEADERS = (
    "content-encoding content-length content-md5 content-range content-type transfer-encoding "
    "connection keep-alive proxy-authenticate proxy-authentication-info proxy-connection te "
    "trailer upgrade"
).split()

# Matches tracking and empty query parameters.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|gclid|fbclid|msclkid)(=|$)|^$"

# Captures origin, path and query. Older archives may wrap the URL in angle brackets.
_URL_PATTERN = r"^[\s<]*([A-Za-z][A-Za-z0-9+.-]*:(?://)?[^/?#>\s]*)([^?#>]*)\??([^#>]*)"

_MICROS_PER_MINUTE = 60_000_000


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is not an absolute URL.

    Lowercases the scheme and host, removes the default port, dot segments, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    origin, path, query = (
        regexp_extract(trim(url), _URL_PATTERN, group) for group in (1, 2, 3)
    )
    normalized_origin = regexp_replace(
        lower(origin), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    parameters = sort_array(
        F.filter(split(query, "&"), lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN))
    )
    normalized_path = when(path.contains("/."), _remove_dot_segments(path)).otherwise(
        path
    )
    base_url = concat(
        normalized_origin, coalesce(nullif(normalized_path, lit("")), lit("/"))
    )
    canonical = concat_ws("?", base_url, nullif(array_join(parameters, "&"), lit("")))
    return when(origin != "", canonical)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """A row for each revisit with the server-not-modified profile among records of ``warc``.

    Returns its ``archive``, ``record_id``, ``url``, ``canonical_url`` and ``captured_at``, then
    ``outcome``, ``response_id``, ``response_at``, ``headers`` and ``payload``. The outcome is

    - ``resolved``: the strongest validator that both have agrees. Those are the payload digest,
      the entity tag (compared weakly) and the last modification, in that order;
    - ``unverified``: they have no validator in common, and the server's word is taken;
    - ``mismatch``: that validator differs, so there is no payload and the headers are its own;
    - ``no_response``: nothing is strictly earlier, or the revisit has no usable URL or date.

    A full response has status 200 and is neither truncated nor damaged. Of those at one instant the
    greatest ``record_id`` counts. Repeated revisits each get a row. Other columns are ignored.
    """
    is_revisit = col("is_revisit")
    captures = materialize(_select_captures(records), "captures")
    prior_responses = _latest_earlier(captures)
    responses = captures.filter(~is_revisit).selectExpr(
        "capture AS response",
        "record_id AS response_id",
        "captured_at AS response_at",
        "validators AS stored_validators",
        "headers AS stored_headers",
        "payload",
    )
    revisits = captures.filter(is_revisit).drop("payload")
    revisits_with_prior = join_lookup(
        revisits, prior_responses, ["canonical_url", "captured_at"], "left"
    )

    validator_matches = zip_with(
        "validators", "stored_validators", lambda revisit, stored: revisit == stored
    )
    is_match = get(array_compact(validator_matches), 0)
    outcome = (
        when(col("response").isNull(), "no_response")
        .when(is_match.isNull(), "unverified")
        .when(is_match, "resolved")
        .otherwise("mismatch")
    )
    is_usable = col("outcome").isin("resolved", "unverified")
    merged_headers = _merge_headers(col("stored_headers"), col("headers"))
    return (
        join_lookup(revisits_with_prior, responses, ["response"], "left")
        .withColumn("outcome", outcome)
        .select(
            *("archive", "record_id", "url", "canonical_url", "captured_at"),
            *("outcome", "response_id", "response_at"),
            when(is_usable, merged_headers).otherwise(col("headers")).alias("headers"),
            when(is_usable, col("payload")).alias("payload"),
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*$", "")
        child = concat(acc, lit("/"), segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    segments = split(substr(regexp_replace(path, r"(/\.\.?)$", "$1/"), lit(2)), "/")
    return aggregate(segments, lit(""), apply_segment)


def _header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: header["name"] == name)["value"]


def _select_captures(records: DataFrame) -> DataFrame:
    """Select revisits and full responses, assigning each a unique ``capture`` id."""
    record_type = lower("record_type")
    is_revisit = (record_type == "revisit") & col("profile").contains(
        "/revisit/server-not-modified"
    )
    is_full = (
        (record_type == "response")
        & (col("status") == 200)
        & ~col("truncated").eqNullSafe(True)
    )
    headers = coalesce("headers", array())
    etag, last_modified = (
        get(_header_values(headers, name), 0) for name in ("etag", "last-modified")
    )
    normalized_etag = regexp_replace(etag, "^W/", "")
    validators = array(lower("payload_digest"), normalized_etag, last_modified)
    return records.filter(col("error").isNull() & (is_revisit | is_full)).select(
        *("archive", "record_id", "url", "captured_at", "payload"),
        canonical_url(col("url")).alias("canonical_url"),
        (record_type == "revisit").alias("is_revisit"),
        headers.alias("headers"),
        validators.alias("validators"),
        monotonically_increasing_id().alias("capture"),
    )


@releasing_copies
def _latest_earlier(captures: DataFrame) -> DataFrame:
    """Find the latest strictly earlier ``response`` for each revisit URL and timestamp.

    Captures can be heavily skewed by URL, so they are aggregated to one row per URL and timestamp
    and sorted within one-minute buckets. The per-URL window then sorts only one row per minute.
    """
    timestamp_keys = ["canonical_url", "captured_at"]
    minute_keys = ["canonical_url", "minute"]
    candidate = when(~col("is_revisit"), struct("captured_at", "record_id", "capture"))
    per_timestamp = (
        captures.dropna(subset=timestamp_keys)
        .groupBy(*timestamp_keys)
        .agg(F.max(candidate).alias("latest"), bool_or("is_revisit").alias("is_asked"))
        .withColumn("minute", floor(unix_micros("captured_at") / _MICROS_PER_MINUTE))
    )
    per_timestamp = materialize(per_timestamp, "instants")

    def get_prior_capture(partition_cols: list[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("latest").over(window)["capture"]

    latest_before_minute = (
        per_timestamp.groupBy(*minute_keys)
        .agg(F.max("latest").alias("latest"))
        .select(
            *minute_keys,
            get_prior_capture(["canonical_url"], "minute").alias("carried"),
        )
    )
    return (
        per_timestamp.withColumn(
            "recent", get_prior_capture(minute_keys, "captured_at")
        )
        .filter("is_asked")
        .join(latest_before_minute, minute_keys)
        .select(*timestamp_keys, coalesce("recent", "carried").alias("response"))
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    hop_by_hop = split(
        lower(array_join(_header_values(revisit_headers, "connection"), ",")),
        r"\s*,\s*",
    )
    updatable_names = array_except(
        revisit_headers["name"], concat(lit(_PROTECTED_HEADERS), hop_by_hop)
    )

    def merge(names: Column) -> Column:
        return concat(
            F.filter(
                stored_headers, lambda header: ~array_contains(names, header["name"])
            ),
            F.filter(
                revisit_headers, lambda header: array_contains(names, header["name"])
            ),
        )

    # Bind the names to a lambda variable to avoid re-evaluating them for every header.
    return transform(array(updatable_names), merge)[0]
