"""Text normalisation, fingerprints and keyword matching for news rows."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.isspace`` sees it: the Unicode spaces
# (no-break space included) and the four ASCII separators 0x1C to 0x1F.
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"
_EDGE_WHITESPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Keywords that make an article relevant; matched as substrings.
INFRASTRUCTURE_KEYWORDS = (
    "ai", "artificial intelligence", "machine learning", "deep learning", "nvidia", "amd", "intel",
    "tsmc", "semiconductor", "chip", "gpu", "tpu", "data center", "datacenter", "cloud", "hyperscaler",
    "cooling", "liquid cooling", "immersion", "power", "grid", "electricity", "energy", "utility",
    "utilities", "infrastructure", "server", "rack", "supply chain", "foundry", "fab",
)

# Keywords counted for the keyword-frequency report; matched as whole words.
CHART_KEYWORDS = (
    "ai", "artificial intelligence", "nvidia", "amd", "intel", "tsmc", "semiconductor", "chip", "gpu",
    "data center", "datacenter", "cooling", "power", "grid", "energy", "infrastructure",
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def collapse_ws(col: Column) -> Column:
    """White space runs become one space; trimmed."""
    return strip_ws(F.regexp_replace(col, WHITESPACE_RUN, " "))


def clean_text(col: Column) -> Column:
    """NULL becomes ''; ``<...>`` runs are deleted; white space runs become one space; trimmed."""
    no_tags = F.regexp_replace(F.coalesce(col, F.lit("")), r"<[^>]+>", "")
    return collapse_ws(no_tags)


# Runs of letters, digits and underscores; terms are those of two or more.
WORDS = r"[\p{L}\p{N}_]+"
TERMS = r"[\p{L}\p{N}_]{2,}"
NO_WORD_BEFORE = r"(?<![\p{L}\p{N}_])"
NO_WORD_AFTER = r"(?![\p{L}\p{N}_])"


def article_fingerprint(headline: Column, url: Column) -> Column:
    """Hex MD5 of the lower-cased, trimmed headline, ``|`` and the URL as is."""
    return F.md5(F.concat(F.lower(strip_ws(headline)), F.lit("|"), url))


def headline_len(col: Column) -> Column:
    """Length in Unicode code points; NULL stays NULL."""
    return F.length(col)


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """True when any keyword occurs in ``text`` as a substring."""
    pattern = "|".join(re.escape(k) for k in keywords)
    return text.rlike(pattern)


def whole_word_pattern(keyword: str) -> str:
    """Regex matching ``keyword`` not preceded or followed by a letter, digit or underscore."""
    return NO_WORD_BEFORE + re.escape(keyword) + NO_WORD_AFTER
