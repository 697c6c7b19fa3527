"""Column expressions that extract URL components from arbitrary text. A null URL has null components."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional scheme and userinfo, host (group 1), port, path (group 2), query (group 3). The fragment is ignored.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)(?:\?([^#]*))?"


def host(url: Column) -> Column:
    """Return the lowercase host without port or trailing dot, or an empty string if there is none."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\.$", "")


def path_segments(url: Column) -> Column:
    """Return the non-empty path segments."""
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def query(url: Column) -> Column:
    """Return the query string without the leading question mark, or null if there is none."""
    return F.nullif(F.regexp_extract(url, _URL_PATTERN, 3), F.lit(""))


def path(url: Column) -> Column:
    """Return the normalized path and query string, which together identify a page on its host."""
    return F.concat_ws("?", F.array_join(path_segments(url), "/"), query(url))
