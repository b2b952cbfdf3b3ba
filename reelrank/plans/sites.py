"""Jobs that read and crawl sites by a table of rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank.operators import site_crawl as sc
from reelrank.plans.common import materialize, spread, store
from reelrank.sinks.tables import publish_replace, read_published
from reelrank.sources import tables as t


def extract_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values that the rules name on every stored page."""
    return sc.extract_by_rules(spread(t.site_pages(spark, data_dir)), t.site_rules(spark, data_dir))


def crawl_by_rules(spark: SparkSession, data_dir: str, start_path: str = sc.START_PATH, resume: bool = False) -> DataFrame:
    """Follow links from the start pages as far as pages are stored.

    Replaces three tables: ``site_crawl`` with all addresses reached,
    ``site_frontier`` with those still to fetch, and ``site_fields`` with the
    values on the pages reached.  With ``resume``, the run goes on from the
    stored crawl, at the frontier pages that have been stored since.
    """
    pages, rules = materialize(t.site_pages(spark, data_dir)), t.site_rules(spark, data_dir)
    before = read_published(spark, "site_crawl") if resume else None
    reached = materialize(sc.crawl_by_rules(spread(pages), rules, start_path, before))
    publish_replace(sc.extract_by_rules(spread(pages.join(reached, "url", "left_semi")), rules), "site_fields", store(spark))
    publish_replace(reached.where("NOT stored").select("url", "depth"), "site_frontier", store(spark))
    return publish_replace(reached, "site_crawl", store(spark))
