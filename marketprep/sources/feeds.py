"""Landed feed and listing-page payloads to article rows.

Every payload is handled by exactly one parser, chosen by its source's kind:
RSS and Atom bodies (kinds ``rss``, ``reddit_rss`` and ``google_news_rss``)
go through one ``from_xml`` call with a schema covering both shapes, and
HTML listing pages (kind ``html``) through regular expressions over the
markup. Work happens per payload row, so parsing scales with the number of
fetches; only the deduplication steps shuffle, and then only article rows.
"""

from __future__ import annotations

import html as _html
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketprep.functions.dates import entry_date, utc_date
from marketprep.functions.text import clean_text
from marketprep.functions.urls import absolute_url, last_path_segment, resolve_redirect, url_host, url_path
from marketprep.sources.tables import bounded_broadcast

FEED_KINDS = ("rss", "reddit_rss", "google_news_rss")
SEARCH_KIND = "google_news_rss"
HTML_KIND = "html"

MIN_HEADLINE = 10
SUMMARY_CHARS = 500

# Search-result links are wrapped by this redirector; the target is in ``url``.
SEARCH_REDIRECTOR = "news.searchhub.example"

# Link rules of the HTML listing source.
LISTING_HOST = "racknews.example"
LISTING_PREFIXES = ("/en/news/", "/en/features/", "/en/analysis/")
LISTING_SKIP_WORDS = ("channel", "channels", "category", "tag", "author", "page")
LISTING_MIN_TEXT = 20
LISTING_MIN_SLUG = 10

ARTICLE_COLUMNS = ("payload_seq", "entry_pos", "source_rank", "date", "headline", "summary", "url",
                   "source", "source_categories", "tags")

_RSS_ITEM = ("struct<title:string, link:string, pubDate:string, published:string, updated:string, "
             "description:string, summary:string, category:array<string>, source:string>")
_ATOM_ENTRY = ("struct<title:string, link:array<struct<_rel:string, _href:string>>, published:string, "
               "updated:string, summary:string, description:string, category:array<struct<_term:string>>>")
FEED_SCHEMA = (f"channel struct<item: array<{_RSS_ITEM}>>, entry array<{_ATOM_ENTRY}>, "
               "_corrupt_record string")

# Root element of a feed document, after an optional declaration, comments or doctype.
# What precedes it is removed piece by piece, as one repeated group would need stack space for each line break.
_FEED_PROLOGUE = r"(?s)<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*+)?>"
_FEED_ROOT = r"^\s*+<(rss|feed)[\s>/]"


def with_registry(payloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach the source's kind, name, listing URL and categories to each payload."""
    reg = registry.select(
        "source_rank", "kind", F.col("name").alias("source_name"), F.col("url").alias("source_url"),
        F.coalesce(F.array_join("categories", ","), F.lit("")).alias("source_categories"),
    )
    return payloads.join(bounded_broadcast(reg), "source_rank")


def _parsed(body: Column) -> Column:
    return F.from_xml(body, FEED_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})


def feed_document_ok(body: Column, parsed: Column) -> Column:
    """Well-formed XML whose root is an RSS document with a channel or an Atom feed."""
    root = F.regexp_extract(F.regexp_replace(body, _FEED_PROLOGUE, ""), _FEED_ROOT, 1)
    return (parsed["_corrupt_record"].isNull()
            & (((root == "rss") & parsed["channel"].isNotNull()) | (root == "feed")))


def _common_entries(parsed: Column) -> Column:
    rss = F.transform(parsed["channel"]["item"], lambda i: F.struct(
        i["title"].alias("title"), i["link"].alias("link"),
        F.coalesce(i["pubDate"], i["published"]).alias("published"), i["updated"].alias("updated"),
        F.coalesce(i["summary"], i["description"]).alias("summary"),
        i["category"].alias("terms"), i["source"].alias("publisher")))
    atom = F.transform(parsed["entry"], lambda e: F.struct(
        e["title"].alias("title"),
        F.try_element_at(F.filter(e["link"], lambda lk: lk["_rel"].isNull() | (lk["_rel"] == "alternate")), F.lit(1))["_href"]
        .alias("link"),
        e["published"].alias("published"), e["updated"].alias("updated"),
        F.coalesce(e["summary"], e["description"]).alias("summary"),
        F.transform(e["category"], lambda c: c["_term"]).alias("terms"),
        F.lit(None).cast("string").alias("publisher")))
    return F.coalesce(rss, atom)


def feed_entries(payloads: DataFrame) -> DataFrame:
    """One row per entry of every well-formed feed payload, before validity filters.

    ``payloads`` carries the registry columns (see ``with_registry``).
    ``entry_pos`` counts entries from 1 in document order.
    """
    parsed = payloads.where(F.col("kind").isin(*FEED_KINDS)).withColumn("__doc", _parsed(F.col("body")))
    docs = parsed.where(feed_document_ok(F.col("body"), F.col("__doc")))
    exploded = docs.select(
        "payload_seq", "source_rank", "kind", "source_name", "source_categories", "fetched_at",
        F.posexplode(_common_entries(F.col("__doc"))).alias("__pos", "e"),
    )
    kind = F.col("kind")
    link = F.coalesce(F.col("e.link"), F.lit(""))
    url = F.when(kind == SEARCH_KIND, resolve_redirect(link, SEARCH_REDIRECTOR)).otherwise(link)
    publisher = clean_text(F.col("e.publisher"))
    source = F.when((kind == SEARCH_KIND) & (F.length(publisher) > 0), publisher).otherwise(F.col("source_name"))
    tags = F.when(kind == "rss", F.coalesce(F.array_join(F.col("e.terms"), ","), F.lit(""))).otherwise(F.lit(""))
    return exploded.select(
        "payload_seq",
        (F.col("__pos") + 1).cast("int").alias("entry_pos"),
        "source_rank",
        entry_date(F.col("e.published"), F.col("e.updated"), F.col("fetched_at")).alias("date"),
        clean_text(F.col("e.title")).alias("headline"),
        F.substring(clean_text(F.col("e.summary")), 1, SUMMARY_CHARS).alias("summary"),
        url.alias("url"),
        source.alias("source"),
        "source_categories",
        tags.alias("tags"),
        "kind",
    )


def valid_articles(df: DataFrame, min_len: int = MIN_HEADLINE) -> DataFrame:
    """Keep rows with a headline of ``min_len``+ characters and a non-empty URL."""
    return df.where((F.length("headline") >= min_len) & (F.length("url") > 0))


def first_per_search_url(df: DataFrame) -> DataFrame:
    """Within each search source keep the first row of each exact URL by (payload_seq, entry_pos).

    Rows of other kinds carry their own position in the grouping key, so they
    pass through one aggregation untouched; partial aggregation collapses
    repeated URLs before the shuffle.
    """
    search = F.col("kind") == SEARCH_KIND
    k_seq = F.when(~search, F.col("payload_seq")).alias("__k_seq")
    k_pos = F.when(~search, F.col("entry_pos")).alias("__k_pos")
    others = [c for c in df.columns if c not in ("payload_seq", "entry_pos")]
    firsts = df.groupBy("source_rank", "url", k_seq, k_pos).agg(
        F.min(F.struct("payload_seq", "entry_pos", *[F.col(c).alias(f"__v_{c}") for c in others])).alias("__r"))
    return firsts.select(
        F.col("__r.payload_seq").alias("payload_seq"), F.col("__r.entry_pos").alias("entry_pos"),
        *[F.col(f"__r.__v_{c}").alias(c) for c in others],
    ).select(*df.columns)


# --------------------------------------------------------------------------
# HTML listing pages
# --------------------------------------------------------------------------

_NOT_MARKUP = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
_ANCHOR = r"(?is)<a(?=\s)[^>]*?\shref\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+)[^>]*>.*?</a\s*>"
_HREF = r"(?is)^<a(?=\s)[^>]*?\shref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"
_INNER = r"(?is)^<a\b[^>]*>(.*)</a\s*>$"


@F.pandas_udf(T.ArrayType(T.StringType()))
def _unescape_all(texts: pd.Series) -> pd.Series:
    """Decode HTML character references in each element (all HTML5 named entities)."""
    return texts.map(lambda arr: None if arr is None else [None if t is None else _html.unescape(t) for t in arr])


def listing_links(payloads: DataFrame, host: str = LISTING_HOST, prefixes=LISTING_PREFIXES,
                  skip_words=LISTING_SKIP_WORDS, min_text: int = LISTING_MIN_TEXT,
                  min_slug: int = LISTING_MIN_SLUG,
                  resolve: Callable[[Column, Column], Column] = absolute_url) -> DataFrame:
    """One article per accepted anchor of each HTML listing payload.

    Anchors inside comments, scripts and styles are ignored. The headline is
    the anchor text with tags removed, entities decoded and white space
    collapsed. ``resolve`` makes an address of an href and the source's
    listing URL, by default by joining relative hrefs to it. A link
    is accepted when its text is long enough, its host contains ``host``, its
    path starts with one of ``prefixes`` and its last path segment is long
    enough and free of ``skip_words``. Within a payload only the first anchor
    of each URL is kept; this is done on the payload's own anchor array, so
    it needs no shuffle.
    """
    pages = payloads.where(F.col("kind") == HTML_KIND).where(F.col("body").isNotNull())
    markup = F.regexp_replace(F.col("body"), _NOT_MARKUP, "")
    anchors = F.regexp_extract_all(markup, F.lit(_ANCHOR), 0)
    pages = pages.select(
        "payload_seq", "source_rank", "kind", "source_name", "source_url", "source_categories", "fetched_at",
        anchors.alias("__a"))
    texts = F.transform("__a", lambda a: F.regexp_replace(F.regexp_extract(a, _INNER, 1), r"<[^>]*>", ""))
    pages = pages.withColumn("__t", _unescape_all(texts))

    def href(a: Column) -> Column:
        return F.concat(F.regexp_extract(a, _HREF, 1), F.regexp_extract(a, _HREF, 2), F.regexp_extract(a, _HREF, 3))

    pages = pages.withColumn("__h", _unescape_all(F.transform("__a", href)))
    items = F.transform(F.arrays_zip(F.col("__h"), F.col("__t")), lambda z, i: F.struct(
        (i + 1).cast("int").alias("entry_pos"),
        clean_text(z["__t"]).alias("headline"),
        resolve(F.trim(z["__h"]), F.col("source_url")).alias("url")))
    pages = pages.withColumn("__i", items)

    def accepted(it: Column) -> Column:
        path = url_path(it["url"])
        slug = F.lower(last_path_segment(path))
        ok = (F.length(it["headline"]) >= min_text) & F.coalesce(url_host(it["url"]).contains(host), F.lit(False))
        starts = F.lit(False)
        for p in prefixes:
            starts = starts | F.coalesce(path.startswith(p), F.lit(False))
        clean_slug = F.length(slug) >= min_slug
        for w in skip_words:
            clean_slug = clean_slug & ~slug.contains(w)
        return ok & starts & F.coalesce(clean_slug, F.lit(False))

    pages = pages.withColumn("__ok", F.filter("__i", accepted))
    firsts = F.filter("__ok", lambda it, i: F.array_position(F.transform("__ok", lambda y: y["url"]), it["url"]) == i + 1)
    out = pages.select(
        "payload_seq", "source_rank", "kind", "source_name", "source_categories", "fetched_at",
        F.explode(firsts).alias("it"))
    return out.select(
        "payload_seq",
        F.col("it.entry_pos").alias("entry_pos"),
        "source_rank",
        utc_date(F.col("fetched_at")).alias("date"),
        F.col("it.headline").alias("headline"),
        F.lit("").alias("summary"),
        F.col("it.url").alias("url"),
        F.col("source_name").alias("source"),
        "source_categories",
        F.lit("").alias("tags"),
        "kind",
    )


def unparsed_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that cannot yield articles, with the reason: missing, empty or malformed.

    HTML bodies are never malformed; a feed that parses but holds no valid
    entries is not listed.
    """
    body = F.col("body")
    is_empty = F.length(F.regexp_replace(body, r"(?U)\s+", "")) == 0
    malformed = (F.col("kind") != HTML_KIND) & ~feed_document_ok(body, _parsed(body))
    problem = (F.when(body.isNull(), F.lit("missing"))
               .when(is_empty, F.lit("empty"))
               .when(malformed, F.lit("malformed")))
    return (payloads.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("payload_seq", "source_rank", "kind", "problem"))
