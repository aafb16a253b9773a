"""Anchor extraction and resolution on the generic, malformed ``pages`` table against a brute force.

The brute force parses with Python's ``html.parser`` (which skips comments
and script/style content and decodes attribute values) and resolves with a
direct transcription of RFC 3986 section 5.2.
"""

from __future__ import annotations

import os
import re
from html.parser import HTMLParser

from pyspark.sql import functions as F

from quire.operators.links import resolve_links
from quire.sources.schemas import CAPTURES

PARTS = re.compile(r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#.*)?\Z", re.S)


def remove_dots(path: str) -> str:
    out: list[str] = []
    while path:
        if path.startswith("../"):
            path = path[3:]
        elif path.startswith("./"):
            path = path[2:]
        elif path.startswith("/./"):
            path = path[2:]
        elif path == "/.":
            path = "/"
        elif path.startswith("/../"):
            path = path[3:]
            if out:
                out.pop()
        elif path == "/..":
            path = "/"
            if out:
                out.pop()
        elif path in (".", ".."):
            path = ""
        else:
            m = re.match(r"^/?[^/]*", path)
            out.append(m.group(0))
            path = path[m.end():]
    return "".join(out)


def resolve(href: str, base: str) -> str:
    r, b = PARTS.match(href), PARTS.match(base)
    if r.group(1):
        return href
    scheme = b.group(1)
    if r.group(2):
        auth, path, query = r.group(2), remove_dots(r.group(4)), r.group(5) or ""
    else:
        auth = b.group(2) or ""
        if r.group(4) == "":
            path, query = b.group(4), r.group(5) if r.group(5) else (b.group(5) or "")
        else:
            if r.group(4).startswith("/"):
                path = remove_dots(r.group(4))
            else:
                merged = ("/" + r.group(4)) if (b.group(2) and b.group(4) == "") else b.group(4)[: b.group(4).rfind("/") + 1] + r.group(4)
                path = remove_dots(merged)
            query = r.group(5) or ""
    return f"{scheme}:{auth}{path}{query}{r.group(7) or ''}"


class Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str] = []
        self.base: str | None = None

    def handle_starttag(self, tag, attrs):
        d = dict(attrs)
        if tag == "a" and "href" in d and d["href"] is not None:
            self.hrefs.append(d["href"].strip())
        if tag == "base" and self.base is None and d.get("href"):
            self.base = d["href"].strip()

    handle_startendtag = handle_starttag


def test_anchors_and_resolution_match_brute_force(spark, medium):
    pages = spark.read.parquet(os.path.join(medium, "pages.parquet"))
    captures = pages.select(
        F.col("page_id").alias("seq"), "url", F.col("url").alias("final_url"), F.lit(200).alias("status"),
        F.encode("html", "UTF-8").alias("body"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("string").alias("node"), F.lit(None).cast("string").alias("error_kind"),
        F.lit(None).cast("string").alias("error_message"), F.lit("list").alias("kind"), F.lit(True).alias("dont_filter"),
    ).select(*CAPTURES.fieldNames())
    got: dict[int, list] = {}
    for r in resolve_links(captures).collect():
        got.setdefault(r.seq, []).append((r.pos, r.href, r.url))
    checked = 0
    for row in pages.collect():
        parser = Anchors()
        parser.feed(row.html)
        parser.close()
        base = resolve(parser.base, row.url) if parser.base else row.url
        links = [(i, h, resolve(h, base)) for i, h in enumerate(parser.hrefs)]
        assert sorted(got.get(row.page_id, [])) == links, row.page_id
        checked += 1
    assert checked > 0
