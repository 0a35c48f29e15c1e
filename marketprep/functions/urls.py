"""Link handling for feed and listing-page articles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decode_keep(col: Column) -> Column:
    return F.coalesce(F.try_url_decode(col), col)


def resolve_redirect(url: Column, redirector_host: str, param: str = "url") -> Column:
    """Unwrap a search redirector link.

    When the link's host contains ``redirector_host`` and its query carries a
    non-empty ``param``, the first value of it is percent-decoded twice: the
    first pass turns ``+`` into a space, the second keeps ``+``. A pass that
    fails keeps the value it was given. Other links are returned unchanged.
    """
    raw = F.nullif(F.regexp_extract(url, rf"^[^?#]*\?(?:[^#]*?&)?{param}=([^&#]*)", 1), F.lit(""))
    once = _decode_keep(raw)
    twice = F.coalesce(F.try_url_decode(F.replace(once, F.lit("+"), F.lit("%2B"))), once)
    wrapped = F.coalesce(url_host(url).contains(redirector_host), F.lit(False)) & raw.isNotNull()
    return F.when(wrapped, twice).otherwise(url)


def absolute_url(href: Column, base: Column) -> Column:
    """An href not starting with ``http`` is joined to ``base`` with exactly one slash."""
    joined = F.concat(F.regexp_replace(base, r"/+$", ""), F.lit("/"), F.regexp_replace(href, r"^/+", ""))
    return F.when(href.startswith("http"), href).otherwise(joined)


def site_root_url(href: Column, base: Column) -> Column:
    """Like ``absolute_url``, but an href with exactly one leading slash starts at the root of the site of ``base``."""
    origin = F.regexp_extract(base, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", 0)
    return F.when(href.rlike(r"^/(?!/)"), F.concat(origin, href)).otherwise(absolute_url(href, base))


# Links in pages often hold characters that a strict URI parser rejects, so host and path are cut out by position.
_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"
_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"


def url_host(url: Column) -> Column:
    return F.regexp_extract(url, _HOST, 1)


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, _PATH, 1)


def last_path_segment(path: Column) -> Column:
    """The last segment of a URL path, trailing slashes dropped."""
    return F.substring_index(F.regexp_replace(path, r"/+$", ""), "/", -1)
