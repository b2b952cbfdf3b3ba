"""reelrank: the data back end of a movie recommender, written as Spark jobs.

The package turns rating history, a live event topic, a movie catalog and
crawled web pages into ranked, keyed tables: popular items, user taste
profiles, best-rated items per facet, recent activity, TF-IDF item
similarity and ALS recommendations.  Every operator is a plain function
from DataFrames to a DataFrame, so Catalyst plans the whole job.

Layout:
  sources/    typed readers for tables, CSV exports, list files, streams
  functions/  reusable Column expressions (lists, numbers, text, HTML, URLs)
  operators/  the relational work: ranking, profiles, similarity, ALS, crawl
  sinks/      file exports and published keyed tables (snapshots, upserts)
  streaming/  Structured Streaming jobs over the event topic
  plans/      end-to-end jobs that read a folder of tables and run one task
"""

__version__ = "0.1.0"
