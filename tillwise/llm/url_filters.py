"""Point-in-time URL filtering: apply versioned blocklists and allowlists as of each fetch time.

A filter list is a table of timestamped entries:

- ``list_name``: identifies the list. Each list has an independent history.
- ``kind`` and ``value``: a "domain" including its subdomains, an exact "host", a "prefix" of
  complete path segments, or an exact "url".
- ``action``: "block", "allow", or "remove" to delete the entry from that list.
- ``effective_at``, and optionally ``expires_at``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    struct,
    transform,
    unix_micros,
    when,
)

from tillwise.frames import require_columns, with_column_evaluated_once
from tillwise.joins import lookup_join
from tillwise.llm.columns import let
from tillwise.llm.timeline import as_of_join, with_previous_non_null
from tillwise.llm.urls import parse_url_parts
from tillwise.workspace import materialize

# Both in ascending order of precedence.
KINDS = ("domain", "host", "prefix", "url")
ACTIONS = ("remove", "allow", "block")
_ENTRY_KEY_COLUMNS = ["kind", "target", "list_name"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each entry's ``action`` with its validity interval ``[valid_from, valid_to)``.

    An entry is keyed by ``kind``, canonical ``target`` and ``list_name``, and is valid until it
    expires or is superseded. A null ``valid_to`` is open-ended. Timestamp ties are broken by action
    (block, then allow, then remove) and then by latest expiry. Rows without a timestamp, a host, or
    a known kind and action are dropped. Extra columns are ignored, and a null list name becomes "".
    """
    require_columns(
        entries, ["list_name", "kind", "value", "action", "effective_at"], "the list"
    )
    expiry = col("expires_at") if "expires_at" in entries.columns else lit(None)
    normalized = entries.where(col("action").isin(*ACTIONS)).select(
        "kind",
        let(parse_url_parts(col("value")), _entry_lookup_target).alias("target"),
        coalesce(col("list_name").cast("string"), lit("")).alias("list_name"),
        "action",
        col("effective_at").try_cast("timestamp").alias("valid_from"),
        expiry.try_cast("timestamp").alias("expiry"),
    )
    priority = struct(
        _precedence_rank("action", ACTIONS), isnull("expiry"), "expiry", "action"
    )
    changes = (
        normalized.dropna(subset=["target", "valid_from"])
        .groupBy(*_ENTRY_KEY_COLUMNS, "valid_from")
        .agg(F.max(priority).alias("change"))
        .withColumn("backwards", -unix_micros("valid_from"))
    )
    changes = with_previous_non_null(
        changes, _ENTRY_KEY_COLUMNS, ["backwards"], "valid_from", "replaced_at"
    )
    return changes.selectExpr(
        *_ENTRY_KEY_COLUMNS,
        "change.action",
        "valid_from",
        "least(change.expiry, replaced_at) AS valid_to",
    ).where("action != 'remove' AND (valid_to IS NULL OR valid_to > valid_from)")


def apply_url_filters(
    captures: DataFrame,
    entries: DataFrame,
    key: str = "page_id",
    url: str = "url",
    time: str = "fetched_at",
) -> DataFrame:
    """Return ``blocked`` and the matched entry for each distinct ``key``, ``url`` and ``time``.

    The most specific entry valid at that time applies, ranked by kind and then by target length.
    Ties prefer block over allow, then the greatest list name. The entry has the columns of
    :func:`build_validity_intervals`, all null if nothing matches. A capture without a time or a
    host never matches and is not blocked. Null keys are preserved, and extra columns are ignored.
    """
    intervals = materialize(build_validity_intervals(entries), "intervals")
    entry_keys = materialize(intervals.select(_ENTRY_KEY_COLUMNS).distinct(), "listed")
    max_separators = (
        entry_keys.agg(F.max(regexp_count("target", lit("[./]")))).first()[0] or 0
    )
    fetches = captures.select(
        struct(col(key).alias("key"), col(url).cast("string").alias("url")).alias(
            "capture"
        ),
        col(time).try_cast("timestamp").alias("at"),
    )
    lookups = with_column_evaluated_once(
        fetches, "parts", parse_url_parts(col("capture.url"))
    ).dropna()
    lookups = lookups.select(
        "capture", "at", inline(_build_lookup_keys(col("parts"), max_separators + 1))
    )
    lookups = materialize(
        lookup_join(lookups, entry_keys, ["kind", "target"], "capture"), "lookups"
    )

    interval_starts = intervals.withColumn("at", col("valid_from"))
    matches = as_of_join(lookups, interval_starts, _ENTRY_KEY_COLUMNS, "at", "entry")
    matches = matches.where(
        "entry IS NOT NULL AND (entry.valid_to IS NULL OR at < entry.valid_to)"
    )
    precedence = (
        _precedence_rank("kind", KINDS),
        length("target"),
        _precedence_rank("entry.action", ACTIONS),
    )
    entry = struct(
        *_ENTRY_KEY_COLUMNS, "entry.action", "entry.valid_from", "entry.valid_to"
    ).alias("entry")
    matches = matches.select(
        "capture", "at", struct(*precedence, entry).alias("ranked")
    )
    return (
        fetches.unionByName(matches, allowMissingColumns=True)
        .groupBy("capture", "at")
        .agg(F.max("ranked")["entry"].alias("entry"))
        .select(
            col("capture.key").alias(key),
            col("capture.url").alias(url),
            col("at").alias(time),
            col("entry.action").eqNullSafe("block").alias("blocked"),
            "entry.*",
        )
    )


def _precedence_rank(column: str, order: tuple[str, ...]) -> Column:
    return array_position(lit(list(order)), col(column))


def _entry_lookup_target(parts: Column) -> Column:
    """Return an entry's ``target`` join key, based on the row's ``kind``."""
    kind = col("kind")
    authority = concat(parts.host, parts.port)
    return (
        when(kind.isin("domain", "host"), parts.host)
        .when(kind == "prefix", concat(authority, rtrim(parts.path, lit("/"))))
        .when(kind == "url", concat(authority, parts.path, parts.query))
    )


def _build_lookup_keys(parts: Column, max_depth: int) -> Column:
    """Return the ``(kind, target)`` keys matching a URL, up to ``max_depth`` labels or segments."""

    def build_key(kind: str, target: Column) -> Column:
        return struct(lit(kind).alias("kind"), target.alias("target"))

    def build_partial_keys(
        kind: str, text: Column, separator: str, direction: int
    ) -> Column:
        def build_partial_key(count: Column) -> Column:
            return build_key(
                kind, call_function("substring_index", text, lit(separator), count)
            )

        depth = least(regexp_count(text, lit(f"[{separator}]")) + 1, lit(max_depth))
        return transform(sequence(lit(direction), direction * depth), build_partial_key)

    location = concat(parts.host, parts.port, parts.path)
    exact_keys = array(
        build_key("host", parts.host), build_key("url", concat(location, parts.query))
    )
    return concat(
        exact_keys,
        build_partial_keys("domain", parts.host, ".", -1),
        build_partial_keys("prefix", location, "/", 1),
    )
