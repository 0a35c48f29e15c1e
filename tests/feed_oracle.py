"""A plain-Python statement of the article rules, used to check the Spark feed jobs.

It parses each payload with the standard library (expat for feeds,
``html.parser`` for listing pages) and applies the collection rules row by
row. It is only practical for small tables.
"""

from __future__ import annotations

import datetime as dt
import email.utils
import hashlib
import html
import re
import urllib.parse
import xml.etree.ElementTree as ET
from html.parser import HTMLParser

WS = re.compile(r"[\s\x1c-\x1f]+")


def clean(s):
    if s is None:
        return ""
    s = re.sub(r"<[^>]+>", "", s)
    return WS.sub(" ", s).strip()


def _local(tag):
    return tag.split("}")[-1]


def _child(el, name):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def _children(el, name):
    return [c for c in el if _local(c.tag) == name]


def _text(el):
    if el is None:
        return None
    return "".join(el.itertext())


def _ts(raw):
    if raw is None:
        return None
    raw = raw.strip()
    try:
        return email.utils.parsedate_to_datetime(raw).astimezone(dt.timezone.utc)
    except (TypeError, ValueError, IndexError):
        pass
    try:
        v = dt.datetime.fromisoformat(raw.replace("Z", "+00:00"))
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.astimezone(dt.timezone.utc)
    except ValueError:
        return None


def parse_feed(body):
    """Entries of a feed document, or None when it is not a well-formed RSS/Atom document."""
    if body is None or not body.strip():
        return None
    try:
        root = ET.fromstring(body.encode("utf-8"))
    except ET.ParseError:
        return None
    tag = _local(root.tag)
    out = []
    if tag == "rss":
        ch = _child(root, "channel")
        if ch is None:
            return None
        for it in _children(ch, "item"):
            out.append(dict(
                title=_text(_child(it, "title")), link=_text(_child(it, "link")),
                published=_text(_child(it, "pubDate")) or _text(_child(it, "published")),
                updated=_text(_child(it, "updated")),
                summary=_text(_child(it, "summary")) if _child(it, "summary") is not None else _text(_child(it, "description")),
                terms=[_text(c) or "" for c in _children(it, "category")],
                publisher=_text(_child(it, "source"))))
    elif tag == "feed":
        for e in _children(root, "entry"):
            link = None
            for lk in _children(e, "link"):
                if lk.get("rel") in (None, "alternate"):
                    link = lk.get("href")
                    break
            out.append(dict(
                title=_text(_child(e, "title")), link=link, published=_text(_child(e, "published")),
                updated=_text(_child(e, "updated")),
                summary=_text(_child(e, "summary")) if _child(e, "summary") is not None else _text(_child(e, "description")),
                terms=[c.get("term") or "" for c in _children(e, "category")], publisher=None))
    else:
        return None
    return out


def resolve(link, host):
    p = urllib.parse.urlsplit(link)
    if host not in (p.hostname or ""):
        return link
    m = re.search(r"(?:^|&)url=([^&]*)", p.query)
    if not m or not m.group(1):
        return link
    once = urllib.parse.unquote_plus(m.group(1))
    return urllib.parse.unquote(once)


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.items, self._href, self._buf, self._skip = [], None, None, 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self._skip += 1
        if tag == "a" and self._skip == 0:
            href = dict(attrs).get("href")
            if href is not None:
                self._href, self._buf = href, []

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self._skip = max(0, self._skip - 1)
        if tag == "a" and self._href is not None:
            self.items.append((self._href, "".join(self._buf)))
            self._href = self._buf = None

    def handle_data(self, data):
        if self._buf is not None and self._skip == 0:
            self._buf.append(data)


def listing(body, base, host="racknews.example", prefixes=("/en/news/", "/en/features/", "/en/analysis/"),
            skip=("channel", "channels", "category", "tag", "author", "page"), min_text=20, min_slug=10):
    p = _Anchors()
    p.feed(body or "")
    out, seen = [], set()
    for pos, (href, text) in enumerate(p.items, start=1):
        text = clean(text)
        if not href.startswith("http"):
            href = base.rstrip("/") + "/" + href.lstrip("/")
        u = urllib.parse.urlsplit(href)
        path = u.path
        slug = path.rstrip("/").split("/")[-1].lower()
        if len(text) < min_text or host not in (u.hostname or "") or not any(path.startswith(x) for x in prefixes):
            continue
        if len(slug) < min_slug or any(w in slug for w in skip):
            continue
        if href in seen:
            continue
        seen.add(href)
        out.append((pos, text, href))
    return out


def articles(payloads, registry):
    """All article rows, before fingerprint deduplication."""
    reg = {r["source_rank"]: r for r in registry}
    rows, search_seen = [], set()
    for p in sorted(payloads, key=lambda r: r["payload_seq"]):
        r = reg.get(p["source_rank"])
        if r is None:
            continue
        cats = ",".join(r["categories"] or [])
        fetched = p["fetched_at"].replace(tzinfo=dt.timezone.utc) if p["fetched_at"].tzinfo is None else p["fetched_at"]
        if r["kind"] == "html":
            for pos, text, href in listing(p["body"], r["url"]):
                rows.append((p["payload_seq"], pos, p["source_rank"], fetched.date(), text, "", href, r["name"], cats, ""))
            continue
        entries = parse_feed(p["body"]) or []
        for pos, e in enumerate(entries, start=1):
            title = clean(e["title"])
            link = e["link"] or ""
            if r["kind"] == "google_news_rss":
                link = resolve(link, "news.searchhub.example")
            ts = _ts(e["published"]) or _ts(e["updated"]) or fetched
            summary = clean(e["summary"])[:500]
            src = r["name"]
            pub = clean(e["publisher"])
            if r["kind"] == "google_news_rss" and pub:
                src = pub
            tags = ",".join(e["terms"]) if r["kind"] == "rss" else ""
            if len(title) < 10 or not link:
                continue
            if r["kind"] == "google_news_rss":
                if (p["source_rank"], link) in search_seen:
                    continue
                search_seen.add((p["source_rank"], link))
            rows.append((p["payload_seq"], pos, p["source_rank"], ts.date(), title, summary, link, src, cats, tags))
    return rows


def fingerprint(headline, url):
    return hashlib.md5(f"{headline.lower().strip()}|{url}".encode()).hexdigest()


def collect(rows):
    best = {}
    for r in sorted(rows, key=lambda x: (x[2], x[0], x[1])):
        fp = fingerprint(r[4], r[6])
        best.setdefault(fp, r)
    return best
