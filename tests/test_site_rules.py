"""Extraction and crawling by rules, on two small made-up sites."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from reelrank.operators.site_crawl import crawl_by_rules, extract_by_rules

A, B = "https://a.test", "https://b.test"
PAGES = "page_id BIGINT, url STRING, fetched TIMESTAMP, status INT, html STRING"
RULES = ("rule_id BIGINT, host STRING, path STRING, element STRING, class STRING, inside STRING, attribute STRING, "
         "field STRING, follow BOOLEAN")

FILM = """<!DOCTYPE html><HTML><!-- <div class=sheet><a class=twin href=/film/none>old</a></div> -->
<a class=twin href=/>outside</a><DIV class="wide sheet"><div class='fact top'>Genres: <div class=fact>Action &amp;
 Crime</div> </div><div class=fact> </div><IMG class=still alt="it's > all"><a class="small twin" href = /film/2#cast>two</a>
<a class=twin>no link</a><A CLASS=twin HREF="../film/3?x=1&amp;y=2">three</A><a class=Twin href=/film/4>case</a></DIV>"""


def stored(spark, rows):
    return spark.createDataFrame([(i, url, dt.datetime(2020, 1, 1), status, html)
                                  for i, (url, status, html) in enumerate(rows)], PAGES)


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame([
        (1, "a.test", "/film/", "DIV", "fact", "sheet", None, "fact", False),
        (2, "a.test", "/film/", "a", "twin", "sheet", "href", "related", True),
        (3, "a.test", "/film/", "img", None, " ", "alt", "caption", False),
        (4, "a.test", "/year/", "a", "", None, "href", "film", True),
        (5, "b.test", "/", "li", None, None, None, "entry", False)], RULES)


def test_values_by_rules_alone(spark, rules):
    pages = stored(spark, [(f"{A}/film/1", 200, FILM), (f"{B}/x", 200, "<ul><li>one<li>two<ul><li>in</ul></ul><li> "),
                           (f"{A}/film/9", 404, FILM), (f"{A}/other", 200, FILM), (f"{A}/film/1", 200, "")])
    got = sorted(tuple(r) for r in extract_by_rules(pages, rules).collect())
    assert got == [
        (0, 1, 1, "fact", "Genres: Action & Crime"), (0, 1, 2, "fact", "Action & Crime"),
        (0, 2, 1, "related", "/film/2#cast"), (0, 2, 2, "related", "../film/3?x=1&y=2"),
        (0, 3, 1, "caption", "it's > all"),
        (1, 5, 1, "entry", "one"), (1, 5, 2, "entry", "twoin"), (1, 5, 3, "entry", "in")]


def link(*urls):
    return "".join(f"<a href={u}>x</a>" for u in urls)


def test_crawl_goes_on_where_it_stopped(spark, rules):
    film = lambda *urls: "<p class=sheet>" + link(*urls).replace("<a", "<a class=twin")
    first = [(f"{A}/year/?s=1", 200, link("/film/1", "/film/2", "https://else.test/", "mailto:x", "http://[")),
             (f"{A}/film/1", 200, film("/film/3", "/film/1")), (f"{A}/film/3", 503, film("/film/7")),
             (f"{A}/film/8", 200, film("/film/9")), (f"{A}/film/1", 200, film("/film/4#end"))]
    got = crawl_by_rules(stored(spark, first), rules)
    want = {(f"{A}/year/?s=1", 0, True), (f"{A}/film/1", 1, True), (f"{A}/film/2", 1, False),
            (f"{A}/film/3", 2, False), (f"{A}/film/4", 2, False)}
    assert {tuple(r) for r in got.collect()} == want
    # The missing pages arrive; one gives a shorter way to a page further down.
    more = stored(spark, first + [(f"{A}/film/3", 200, film("/film/5")), (f"{A}/film/5", 200, film("/film/6")),
                                  (f"{A}/film/2", 200, film("/film/6", "/film/8"))])
    again = {tuple(r) for r in crawl_by_rules(more, rules, reached=got).collect()}
    assert again == {tuple(r) for r in crawl_by_rules(more, rules).collect()}
    assert (f"{A}/film/6", 2, False) in again and (f"{A}/film/9", 3, False) in again
