"""Run one job from the command line and store its result as Parquet.

    spark-submit reelrank/cli.py popular_items /data/recommender /out/popular_items
    python -m reelrank.cli --list

The first argument names the job, the second the folder of input tables and
the optional third where to write the result (it must not exist yet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelrank.plans import catalog, crawl, events, models, ranking
from reelrank.session import build_session

# Job name -> job over (session, folder of tables).
JOBS = {
    "popular_items": ranking.popular_items,
    "user_facet_profiles": ranking.user_facet_profiles,
    "user_genre_profile": ranking.user_genre_profile,
    "user_director_profile": ranking.user_director_profile,
    "user_writer_profile": ranking.user_writer_profile,
    "user_actor_profile": ranking.user_actor_profile,
    "top_items_by_genre": ranking.top_items_by_genre,
    "top_items_by_director": ranking.top_items_by_director,
    "top_items_by_writer": ranking.top_items_by_writer,
    "top_items_by_actor": ranking.top_items_by_actor,
    "facet_index": ranking.facet_index,
    "recent_actions": ranking.recent_actions,
    "ratings_to_events": ranking.ratings_to_events,
    "last_like": events.last_like,
    "recent_watches": events.recent_watches,
    "archive_day": events.archive_day,
    "ingest_events": events.ingest_events,
    "stream_last_like": events.stream_last_like,
    "stream_recent_watches": events.stream_recent_watches,
    "live_user_state": events.live_user_state,
    "backfill_event_days": events.backfill_event_days,
    "similar_items": models.similar_items,
    "because_you_liked": models.because_you_liked,
    "training_history": models.training_history,
    "als_recommendations": models.als_recommendations,
    "holdout_report": models.holdout_report,
    "learning_curve": models.learning_curve,
    "training_mse": models.training_mse,
    "load_catalog_file": catalog.load_catalog_file,  # takes the CSV file in place of the folder
    "trending_chart": catalog.trending_chart,
    "trending_refresh": catalog.trending_refresh,
    "extend_catalog": catalog.extend_catalog,
    "write_item_feed": catalog.write_item_feed_job,
    "crawl_frontier": crawl.crawl_frontier,
    "crawl_catalog_items": crawl.crawl_catalog_items,
    "crawl_trending_items": crawl.crawl_trending_items,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one reelrank job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--day", help="UTC day (YYYY-MM-DD) of a day job")
    parser.add_argument("--event-store", help="ingested events; a day job then reads only its day's files")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a known job and the folder of input tables")
    options = {name: value for name in ("day", "event_store") if (value := getattr(args, name))}
    for name in options.keys() - inspect.signature(JOBS[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {name}")
    spark = build_session(app_name=f"reelrank-{args.job}")
    result = JOBS[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
