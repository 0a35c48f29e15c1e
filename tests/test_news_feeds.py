"""Feed, search and listing-page parsing checked against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from marketprep.plans import news
from marketprep.sources import feeds
from tests import feed_oracle


def _landed(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    payloads = con.execute(f"SELECT payload_seq, source_rank, url, fetched_at::TIMESTAMP AS fetched_at, body "
                           f"FROM '{root}/payloads.parquet'").fetchdf().to_dict("records")
    registry = con.execute(f"SELECT * FROM '{root}/registry.parquet'").fetchdf().to_dict("records")
    for r in registry:
        r["categories"] = list(r["categories"]) if r["categories"] is not None else None
    for p in payloads:
        p["fetched_at"] = p["fetched_at"].to_pydatetime()
        if p["body"] != p["body"]:
            p["body"] = None
    return payloads, registry


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collected_articles_match_plain_python(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    payloads, registry = _landed(root)
    expected = feed_oracle.collect(feed_oracle.articles(payloads, registry))
    got = {r["fingerprint"]: r for r in news.collected(spark, root).collect()}
    assert set(got) == set(expected)
    for fp, e in expected.items():
        g = got[fp]
        assert (g["payload_seq"], g["entry_pos"], g["source_rank"], g["date"], g["headline"], g["summary"],
                g["url"], g["source"], g["source_categories"], g["tags"]) == e


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unparsed_payloads_match_expat(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    payloads, registry = _landed(root)
    kinds = {r["source_rank"]: r["kind"] for r in registry}
    expected = set()
    for p in payloads:
        b = p["body"]
        if b is None:
            expected.add((p["payload_seq"], "missing"))
        elif not b.strip():
            expected.add((p["payload_seq"], "empty"))
        elif kinds[p["source_rank"]] != "html" and feed_oracle.parse_feed(b) is None:
            expected.add((p["payload_seq"], "malformed"))
    got = {(r["payload_seq"], r["problem"]) for r in news.unparsed_payloads(spark, root).collect()}
    assert got == expected


def _payloads(spark, rows):
    reg = spark.createDataFrame(
        [(1, "Feed", "rss", "https://feed.example/rss", ["a", "b"]),
         (2, "Forum", "reddit_rss", "https://forum.example/.rss", None),
         (3, "Search", "google_news_rss", "https://news.searchhub.example/rss", []),
         (4, "Listing", "html", "https://www.racknews.example/en/news/", ["dc"])],
        "source_rank int, name string, kind string, url string, categories array<string>")
    p = spark.createDataFrame(rows, "payload_seq long, source_rank int, url string, fetched_at timestamp, body string")
    return feeds.with_registry(p, reg)


T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def test_rss_and_atom_rules(spark):
    # Feed bodies made up for the test.
    rss = ("<?xml version='1.0'?><rss version='2.0'><channel><item><title>&lt;b&gt;Chip  output rises&lt;/b&gt;</title>"
           "<link>https://a.example/1</link><pubDate>Thu, 28 May 2026 23:30:00 -0400</pubDate>"
           "<description><![CDATA[<p>one</p><p>two</p>]]></description><category>x</category><category>y</category></item>"
           "<item><title>short</title><link>https://a.example/2</link></item>"
           "<item><title>No link at all here</title></item></channel></rss>")
    atom = ("<feed xmlns='http://www.w3.org/2005/Atom'><entry><title>Forum thread title</title>"
            "<link rel='replies' href='https://f.example/r'/><link href='https://f.example/t'/>"
            "<updated>2026-04-05T23:54:50Z</updated><summary type='html'>&lt;p&gt;s&lt;/p&gt;</summary>"
            "<category term='z'/></entry></feed>")
    df = _payloads(spark, [(1, 1, "u", T0, rss), (2, 2, "u", T0, atom), (3, 1, "u", T0, "<rss><channel><item>")])
    rows = sorted(tuple(r) for r in feeds.valid_articles(feeds.feed_entries(df)).select(*feeds.ARTICLE_COLUMNS).collect())
    assert rows == [
        (1, 1, 1, dt.date(2026, 5, 29), "Chip output rises", "onetwo", "https://a.example/1", "Feed", "a,b", "x,y"),
        (2, 1, 2, dt.date(2026, 4, 5), "Forum thread title", "s", "https://f.example/t", "Forum", "", ""),
    ]


def test_search_links_are_unwrapped_and_deduplicated(spark):
    # Search results made up for the test.
    def item(title, link, src=""):
        return f"<item><title>{title}</title><link>{link}</link><source url='x'>{src}</source></item>"
    wrapped = "https://news.searchhub.example/a?url=https%3A%2F%2Fexample.com%2Fa%2520b&amp;oc=5"
    body1 = "<rss><channel>" + item("First headline here", wrapped, "Pub") + "</channel></rss>"
    body2 = "<rss><channel>" + item("Another headline", wrapped) + item("Plain link headline", "https://o.example/x") + "</channel></rss>"
    df = _payloads(spark, [(5, 3, "u", T0, body2), (4, 3, "u", T0, body1)])
    out = feeds.first_per_search_url(feeds.valid_articles(feeds.feed_entries(df))).select(*feeds.ARTICLE_COLUMNS)
    rows = sorted((r["payload_seq"], r["entry_pos"], r["url"], r["source"]) for r in out.collect())
    assert rows == [(4, 1, "https://example.com/a b", "Pub"), (5, 2, "https://o.example/x", "Search")]


def test_listing_rules(spark):
    # A listing page made up for the test.
    page = ("<html><script>var s='<a href=\"/en/news/script-link-xxxxx\">Script decoy link text here</a>';</script>"
            "<!-- <a href='/en/news/commented-link-xxxx'>Commented decoy link text here</a> -->"
            "<a href='/en/news/major-outage-report'>A headline long enough to pass</a>"
            "<a href=\"/analysis/long-enough-slug\">Another headline long enough</a>"
            "<a href='https://www.racknews.example/en/features/a-feature-story'>Feature &amp; story &#8212; long</a>"
            "<a href='https://www.racknews.example/en/features/a-feature-story'>Repeated feature link text</a>"
            "<a href='/en/news/short'>A headline long enough to pass</a></html>")
    df = _payloads(spark, [(9, 4, "u", T0, page)])
    rows = [tuple(r) for r in feeds.listing_links(df).select("entry_pos", "headline", "url").collect()]
    # Relative hrefs join the listing URL itself, so "/analysis/..." lands under /en/news/ and passes;
    # "major-outage-report" holds the skip word "tag"; "short" is too short a slug.
    assert rows == [
        (2, "Another headline long enough", "https://www.racknews.example/en/news/analysis/long-enough-slug"),
        (3, "Feature & story — long", "https://www.racknews.example/en/features/a-feature-story"),
    ]


def test_fingerprint_keeps_first_arrival(spark):
    from marketprep.operators.news import first_per_fingerprint
    rows = [(2, 1, 1, "Same Headline", "https://x/a"), (1, 5, 1, "same headline", "https://x/a"),
            (1, 6, 1, "Same Headline", "https://x/b")]
    df = spark.createDataFrame(rows, "source_rank int, payload_seq long, entry_pos int, headline string, url string")
    got = sorted((r["source_rank"], r["payload_seq"], r["url"]) for r in first_per_fingerprint(df).collect())
    assert got == [(1, 5, "https://x/a"), (1, 6, "https://x/b")]
