"""Resolve a web archive's "not modified" revisits to their original full responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    transform,
    unhex,
    when,
)

from tillwise.frames import with_column_evaluated_once
from tillwise.joins import broadcast_if_small, salted_join
from tillwise.llm.columns import let
from tillwise.llm.timeline import as_of_join
from tillwise.llm.urls import canonicalize_url
from tillwise.llm.warc import get_header_value
from tillwise.workspace import materialize

# Header fields that a 304 must not overwrite (RFC 9111, sections 3.1 and 3.2): those that describe
# the stored payload, and hop-by-hop fields.
PROTECTED_FIELDS = (
    "content-length",
    "content-encoding",
    "content-range",
    "content-md5",
    "content-digest",
    "transfer-encoding",
    "connection",
    "keep-alive",
    "te",
    "trailer",
    "upgrade",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, the output of ``warc.read_warc``.

    A revisit is a revisit record with the server-not-modified profile, or a 304 response. Its
    original is the latest earlier complete 200 response with the same canonical URL, with ties
    broken by the greatest record id. Each row has the revisit's ``record_id``, ``url`` and
    ``captured_at``, the ``original_id`` and ``original_at``, and an ``outcome``:

    - "resolved": the validators match. ``http_head`` is the original's, updated with the revisit's
      allowed headers, and ``payload`` is the original's. Both are null for other outcomes.
    - "validator_mismatch": the archive lacks the version that the server confirmed.
    - "no_original": no original exists, or the revisit's URL or date is missing or invalid.

    Duplicate revisits produce duplicate rows; duplicate originals are deduplicated. Corrupt records
    and extra columns are ignored. Only headers are sorted; ``records`` is rescanned for payloads.
    """
    headers = materialize(_select_record_headers(records), "heads")
    revisits = headers.where("is_revisit").drop("is_revisit", "locator")
    originals = headers.where("NOT is_revisit").drop("is_revisit", "url")
    joined = as_of_join(
        revisits, originals, ["address"], "captured_at", "original", strict=True
    )

    outcome = when(isnull("original"), "no_original").when(
        _validators_match(), "resolved"
    )
    is_resolved = col("outcome") == "resolved"
    merged_headers = _merge_headers(col("original.http_head"), col("http_head"))
    results = joined.withColumn(
        "outcome", outcome.otherwise("validator_mismatch")
    ).select(
        "record_id",
        "url",
        "captured_at",
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.captured_at").alias("original_at"),
        when(is_resolved, merged_headers).alias("http_head"),
        when(is_resolved, col("original.locator")).alias("locator"),
    )
    results = materialize(results, "revisits")
    key_counts = materialize(results.groupBy("locator").count(), "wanted")
    payloads = records.select(
        _record_key(), coalesce("payload", lit(b"")).alias("payload")
    )
    payloads = payloads.join(broadcast_if_small(key_counts), "locator", "semi")
    if not originals.groupBy("locator").count().where("count > 1").isEmpty():
        payloads = payloads.groupBy("locator").agg(F.max("payload").alias("payload"))
    return salted_join(
        results, payloads, ["locator"], "record_id", "left", key_counts
    ).drop("locator")


def _record_key() -> Column:
    """Build a surrogate key that identifies a record even if its id is reused or missing."""
    composite_key = concat_ws("\n", "file", "position", "warc_head")
    return unhex(md5(composite_key)).alias("locator")


def _select_record_headers(records: DataFrame) -> DataFrame:
    """Select the revisits and complete responses, without their payloads."""
    record_type = lower(get_header_value("warc_head", "WARC-Type"))
    status = regexp_extract("http_head", r"^HTTP/\S+ +([0-9]{3})", 1)
    not_modified = get_header_value("warc_head", "WARC-Profile").endswith(
        "/server-not-modified"
    )
    is_complete = get_header_value("warc_head", "WARC-Truncated").isNull()
    is_complete &= get_header_value("warc_head", "WARC-Segment-Number").isNull()
    by_status = when(status == "304", True).when((status == "200") & is_complete, False)
    by_profile = when((record_type == "revisit") & not_modified, True)
    is_revisit = when(record_type == "response", by_status).otherwise(by_profile)
    # Ignore the digest of a 304 response, which only covers its own empty body.
    is_304 = (record_type == "response") & col("is_revisit")
    url = btrim(get_header_value("warc_head", "WARC-Target-URI"), lit("<>"))
    valid_records = records.where("error IS NULL").select(
        "file", "position", "warc_head", "http_head"
    )
    return (
        with_column_evaluated_once(valid_records, "is_revisit", is_revisit)
        .where("is_revisit IS NOT NULL")
        .select(
            get_header_value("warc_head", "WARC-Record-ID").alias("record_id"),
            _record_key(),
            "is_revisit",
            url.alias("url"),
            let(url, canonicalize_url).alias("address"),
            get_header_value("warc_head", "WARC-Date")
            .try_cast("timestamp")
            .alias("captured_at"),
            when(~is_304, get_header_value("warc_head", "WARC-Payload-Digest")).alias(
                "digest"
            ),
            regexp_replace("http_head", r"\r?\n[ \t]+", " ").alias("http_head"),
        )
    )


def _validators_match() -> Column:
    """Check whether the revisit's validators match the original's (RFC 9111, section 4.3.4).

    The revisit's ETag takes precedence: a strong tag must match exactly, and a weak tag may differ
    by its "W/" prefix. Otherwise Last-Modified is compared. A revisit with neither is trusted, as
    it answered the crawler's own conditional request. Digests must also match if they use the same
    algorithm.
    """

    def get_header_pair(name: str) -> tuple[Column, Column]:
        return get_header_value("http_head", name), get_header_value(
            "original.http_head", name
        )

    def get_algorithm(digest_col: str) -> Column:
        return substring_index(digest_col, ":", 1)

    (etag, stored_etag), (modified, stored_modified) = get_header_pair(
        "ETag"
    ), get_header_pair("Last-Modified")
    same_version = (
        when(etag.isNotNull(), etag.isin(stored_etag, concat(lit("W/"), stored_etag)))
        .when(modified.isNotNull(), modified == stored_modified)
        .otherwise(True)
    )
    same_algorithm = get_algorithm("digest") == get_algorithm("original.digest")
    return same_version & when(
        same_algorithm, expr("digest = original.digest")
    ).otherwise(True)


def _merge_headers(stored: Column, update: Column) -> Column:
    """Merge the allowed headers of ``update`` into ``stored``, replacing all same-named headers."""

    def get_name(line: Column) -> Column:
        return lower(substring_index(line, ":", 1))

    def drop_headers(lines: Column, names: Column) -> Column:
        return let(
            names,
            lambda excluded: F.filter(
                lines, lambda x: ~array_contains(excluded, get_name(x))
            ),
        )

    def upsert_headers(lines: Column) -> Column:
        return concat(
            drop_headers(split(stored, r"\r?\n"), transform(lines, get_name)), lines
        )

    update = coalesce(update, lit(""))
    connection_options = split(
        lower(coalesce(get_header_value(update, "Connection"), lit(""))), r"[\s,]+"
    )
    update_lines = regexp_extract_all(update, lit(r"\n([^\s:]++:[^\r\n]*+)"), 1)
    allowed_lines = drop_headers(
        update_lines, concat(lit(list(PROTECTED_FIELDS)), connection_options)
    )
    return array_join(let(allowed_lines, upsert_headers), "\r\n")
