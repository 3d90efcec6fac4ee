"""Column expressions for parsing URLs and extracting alias links from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from strandloom.llm.documents import ascii_lower

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)(=|$)"

# Captures link and meta tags; the first two alternatives skip comments and scripts.
_HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link\b.*\srel\s*=\s*["']?canonical\b"""
_META_REFRESH_PATTERN = r"""(?is)^meta\b.*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_URL_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if the URL has no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def normalise_url(url: Column) -> Column:
    """Normalise a URL so that equivalent forms compare equal. Return null if it has no host.

    Drops the scheme, ``www.``, default port, trailing slash, tracking parameters and fragment, and
    sorts the remaining query parameters.
    """
    host = F.regexp_replace(extract_host(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(extract_path(url), "/$", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda x: (x != "") & ~x.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.array_join(F.sort_array(parameters), "&")
    return F.when(
        _extract_url_part(url, 1) != "", F.concat(host, path, F.lit("?"), query)
    )


def extract_alias_links(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        canonical = F.when(
            tag.rlike(_CANONICAL_LINK_PATTERN), F.regexp_extract(tag, _HREF_PATTERN, 1)
        )
        link = canonical.when(
            tag.rlike(_META_REFRESH_PATTERN),
            F.regexp_extract(tag, _REFRESH_URL_PATTERN, 1),
        )
        return F.replace(link, F.lit("&amp;"), F.lit("&"))

    tags = F.regexp_extract_all(html, F.lit(_HEAD_TAG_PATTERN), 1)
    return F.filter(F.transform(tags, extract_target), lambda link: link != "")


def resolve_url(link: Column, base: Column) -> Column:
    """Resolve ``link`` against ``base`` to get an absolute URL."""
    scheme = F.substring_index(base, "://", 1)
    path, suffix = (F.regexp_extract(link, r"^([^?#]*)(.*)", group) for group in (1, 2))
    base_dir = F.regexp_extract(extract_path(base), r"(?s)^(.*)/", 1)
    merged_path = F.when(path.startswith("/"), path).otherwise(
        F.concat(base_dir, F.lit("/"), path)
    )
    full_path = F.when(path == "", extract_path(base)).otherwise(
        _remove_dot_segments(merged_path)
    )
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(link.startswith("#"), base)
        .otherwise(
            F.concat(scheme, F.lit("://"), extract_host(base), full_path, suffix)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    return F.aggregate(F.split(F.substr(path, F.lit(2)), "/"), F.lit(""), apply_segment)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)
