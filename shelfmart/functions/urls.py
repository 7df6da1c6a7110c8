"""Product slugs and link resolution."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"

# Capture groups: origin, path, and query plus fragment.
_URL_PARTS_PATTERN = f"(?s)^({_SCHEME}//[^/?#]*)?([^?#]*)(.*)"


def _last_segment(url: Column | str) -> Column:
    path = F.substring_index(F.substring_index(url, "?", 1), "#", 1)
    return F.substring_index(path, "/", -1)


def has_slug(url: Column | str = "url") -> Column:
    """Check whether the URL has a slug. Cheaper as a filter than extracting the slug."""
    return ~_last_segment(url).isin("", ".html")


def url_slug(url: Column | str = "url") -> Column:
    """Return the last path segment without `.html`, or null if it is empty.

    The slug identifies a book regardless of the query string.
    """
    # A segment can't contain a slash, so use one as an end sentinel. Twice as fast as a regex.
    stem = F.substring_index(F.concat(_last_segment(url), F.lit("/")), ".html/", 1)
    return F.nullif(F.rtrim(stem, F.lit("/")), F.lit(""))


def join_url(base_url: Column, link: Column) -> Column:
    """Resolve a link against a base URL (RFC 3986) without removing dot segments."""
    origin = F.regexp_extract(base_url, _URL_PARTS_PATTERN, 1)
    base_dir = F.regexp_replace(
        F.regexp_extract(base_url, _URL_PARTS_PATTERN, 2), r"/[^/]*\z", ""
    )
    prefix = (
        F.when(link.rlike(f"^{_SCHEME}"), "")
        .when(link.startswith("//"), F.regexp_extract(base_url, f"^{_SCHEME}", 0))
        .when(link.startswith("/"), origin)
        .when(link.startswith("?"), F.regexp_extract(base_url, "^[^?#]*", 0))
        .when(link.startswith("#"), F.substring_index(base_url, "#", 1))
        .otherwise(F.concat(origin, base_dir, F.lit("/")))
    )
    return F.concat(prefix, link)


def without_dot_segments(url: Column) -> Column:
    """Resolve the `.` and `..` path segments of an absolute URL."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(F.concat_ws("/", acc, segment))
        )

    origin, path, suffix = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("/([^/]*)")
    )
    normalized_url = F.concat(
        origin, F.aggregate(segments, F.lit(""), apply_segment), suffix
    )
    return F.when(url.contains("/.") & (origin != ""), normalized_url).otherwise(url)
