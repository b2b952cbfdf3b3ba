"""Extraction and crawling of any site by rules given as a table.

A rule names pages (host, start of the path), the elements to read there
(tag, class, a class around them), what to take (an attribute or the text) and
whether that is a link to follow.  A new site needs new rules only.
"""

from __future__ import annotations

from urllib.parse import urldefrag, urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelrank.functions.html import url_path
from reelrank.operators.elements import select_by_rules, url_host
from reelrank.operators.joins import bounded_broadcast
from reelrank.plans.common import materialize

START_PATH = "/year/"


def extract_by_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per value found: page_id, rule_id, pos (within page and rule), field, value.

    Blank values don't count.  Pages stored twice give rows for each page_id.
    """
    found = (select_by_rules(pages, rules)
             .select("page_id", F.filter("found", lambda e: e["value"] != "").alias("found")))
    by_rule = found.select("page_id", "found", F.explode(F.array_distinct("found.rule_id")).alias("rule_id"))
    values = by_rule.select("page_id", "rule_id", F.posexplode(F.filter("found", lambda e: e["rule_id"] == F.col("rule_id"))).alias("p", "e"))
    return (values.join(bounded_broadcast(rules.select("rule_id", "field")), "rule_id")
            .select("page_id", "rule_id", (F.col("p") + 1).cast("int").alias("pos"), "field", F.col("e.value").alias("value")))


@F.pandas_udf(StringType())
def follow(page: pd.Series, link: pd.Series) -> pd.Series:
    """The address that a link on a page leads to, without its fragment; null if it is no address."""
    def resolve(base: str, target: str) -> str | None:
        try:
            return urldefrag(urljoin(base, target)).url
        except ValueError:
            return None

    return pd.Series([resolve(*pair) for pair in zip(page, link)], dtype="object")


def page_links(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, link): the distinct links that the rules follow, to hosts that some rule names."""
    leading = rules.where(F.col("follow") & (F.trim(F.coalesce("attribute", F.lit(""))) != ""))
    links = (select_by_rules(pages, leading).select("url", F.explode(F.array_distinct("found.value")).alias("link"))
             .where("link != ''").select("url", follow("url", "link").alias("link")))
    return (links.withColumn("host", url_host("link"))
            .join(bounded_broadcast(rules.select(F.lower("host").alias("host")).distinct()), "host", "left_semi")
            .select("url", "link").distinct())


def crawl_by_rules(pages: DataFrame, rules: DataFrame, start_path: str = START_PATH,
                   reached: DataFrame | None = None) -> DataFrame:
    """Every address that can be reached: url, depth (links from a start), and whether it is stored.

    Starts are fetched pages whose path is ``start_path``.  Each level follows
    the links of the addresses that the one before found or found nearer.
    ``reached``, the result of an earlier run, is continued: only addresses
    whose page has been stored since are looked at again, and the result is
    that of a new run over all pages.
    """
    links = materialize(page_links(pages, rules))
    stored = materialize(pages.where(F.col("status") == 200).select("url").distinct())
    starts = stored.where(url_path("url") == start_path).select("url", F.lit(0).alias("depth"))
    if reached is None:
        known = level = materialize(starts)
    else:
        seen = reached.select("url", "depth")
        new = starts.join(seen.where("depth = 0"), "url", "left_anti")
        level = reached.where("NOT stored").select("url", "depth").join(stored, "url", "left_semi").unionByName(new)
        level = materialize(level.groupBy("url").agg(F.min("depth").alias("depth")))
        known = seen.unionByName(level)
    while not level.isEmpty():
        found = (level.join(links, "url").groupBy(F.col("link").alias("url")).agg((F.min("depth") + 1).alias("depth")))
        before = known.groupBy("url").agg(F.min("depth").alias("before"))
        level = materialize(found.join(before, "url", "left").where("before IS NULL OR depth < before").select("url", "depth"))
        known = known.unionByName(level)
    return (known.groupBy("url").agg(F.min("depth").alias("depth"))
            .join(stored.withColumn("stored", F.lit(True)), "url", "left")
            .select("url", "depth", F.coalesce("stored", F.lit(False)).alias("stored")))
