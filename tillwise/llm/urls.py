"""URL parsing and canonicalization as Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    substr,
    when,
)

from tillwise.llm.columns import let

# Captures scheme, host, port, path and query. Filter list entries may omit the scheme.
_URL_PATTERN = (
    r"^\s*+(?:(?:([A-Za-z][A-Za-z0-9+.-]*+):)?//(?:[^/?#@]*+@)*+)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/?#:@]++)(?::([0-9]*+))?(?=[/?#]|\s*+$)([^?#]*+)\??([^#]*+)"
)
# Matches tracking and empty query parameters.
_TRACKING_PARAM_PATTERN = (
    r"^(?:utm_[a-z]+|gclid|fbclid|msclkid|mc_cid|mc_eid)(?:=|$)|^$"
)


def parse_url_parts(url: Column) -> Column:
    """Return a URL's canonical ``host``, ``port``, ``path`` and ``query``; null if it has no host.

    Following web archive conventions, this drops the scheme, credentials, a leading "www.", the
    default port, tracking parameters and the fragment, resolves dot segments, and sorts parameters.
    Unless empty, ``port`` and ``query`` include their leading ":" and "?".
    """
    scheme, host, port, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 6)
    )
    host = regexp_replace(lower(host), r"^www\.(?=[^.]+\.[^.])|\.$", "")
    default_port = when(lower(scheme) == "https", "443").otherwise("80")
    params = F.filter(
        split(rtrim(query), "&"), lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = array_join(sort_array(params), "&")
    parts = struct(
        host.alias("host"),
        when(port.isin("", default_port), "")
        .otherwise(concat(lit(":"), port))
        .alias("port"),
        let(rtrim(path), _remove_dot_segments).alias("path"),
        regexp_replace(query, r"(?s)^(?=.)", "?").alias("query"),
    )
    return when(host != "", parts)


def canonicalize_url(url: Column) -> Column:
    """Concatenate the fields of :func:`parse_url_parts` into a canonical URL string."""
    return let(
        parse_url_parts(url),
        lambda parts: concat(parts.host, parts.port, parts.path, parts.query),
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*+$", "")
        child = concat(acc, lit("/"), segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    terminated_path = regexp_replace(path, r"/\.\.?$", "$0/")
    resolved = aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )
    return when(path == "", "/").when(path.contains("/."), resolved).otherwise(path)
