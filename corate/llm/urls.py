"""URL normalization: map equivalent URLs to one canonical form (RFC 3986, section 6.2)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
)

# Captures scheme, host, port, path and query, but not credentials, a trailing dot or the fragment.
_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*?)\.?(?::0*([0-9]*))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"
)

# Tracking parameters identify the traffic source, not the resource.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"

# Hex codes of the unreserved characters (letters, digits, "-._~"), which need no percent-encoding.
_UNRESERVED_PATTERN = r"(?i)^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonical_url(url: Column) -> Column:
    """Lowercase the scheme and host, normalize percent-encoding and the path, and sort the query.

    Credentials, default ports, tracking parameters and the fragment are dropped. Text that is not
    an absolute URL is only trimmed of whitespace and angle brackets. Nulls are preserved.
    """
    url = btrim(url, lit(" \t\r\n<>"))
    # Only a bracketed host can contain the "#" delimiter, so the host goes last. Passing the parts
    # as a lambda argument evaluates the split only once.
    parts = split(regexp_replace(url, _URL_PATTERN, "$1#$3#$4#$5#$2"), "#", 5)
    return when(
        url.rlike(_URL_PATTERN), transform(array(parts), _assemble_url)[0]
    ).otherwise(url)


def _assemble_url(parts: Column) -> Column:
    scheme, port, path, query, host = (parts[i] for i in range(5))
    is_default_port = concat_ws(":", lower(scheme), port).rlike(
        ":$|^http:80$|^https:443$"
    )
    query_params = F.filter(
        split(_normalize_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    sorted_query = regexp_replace(
        array_join(sort_array(query_params), "&"), "(?s)^(?=.)", "?"
    )
    return concat(
        lower(concat(scheme, lit("://"), host)),
        when(is_default_port, "").otherwise(concat(lit(":"), port)),
        _remove_dot_segments(_normalize_percent_encoding(path)),
        when(query == "", "").otherwise(sorted_query),
    )


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(chunk: Column, index: Column) -> Column:
        hex_code = substring(chunk, 1, 2)
        rest = substr(chunk, lit(3))
        return (
            when(index == 0, chunk)
            .when(
                chunk.rlike(_UNRESERVED_PATTERN),
                concat(unhex(hex_code).cast("string"), rest),
            )
            .when(
                chunk.rlike("^[0-9A-Fa-f]{2}"), concat(lit("%"), upper(hex_code), rest)
            )
            .otherwise(concat(lit("%"), chunk))
        )

    normalized = array_join(transform(split(text, "%"), normalize_escape), "")
    return when(text.contains("%"), normalized).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/.", acc)
            .when(segment == "/..", regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(concat(acc, segment))
        )

    terminated = regexp_replace(path, r"(^|/\.\.?)$", "$1/")
    resolved = aggregate(
        regexp_extract_all(terminated, lit("/[^/]*"), 0), lit(""), apply_segment
    )
    return when((path == "") | path.contains("/."), resolved).otherwise(path)
