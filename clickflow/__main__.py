"""Command line: run one job over a folder of tables.

    python -m clickflow list
    python -m clickflow run hot_categories /data/warehouse --show 20
    python -m clickflow run page_transition_rates /data/warehouse --out /data/reports/rates

``--out`` writes the result as Parquet (overwriting that folder); without it the first
rows are printed.  ``--master`` picks the Spark master when no cluster session is given
(``spark-submit`` sets one).
"""

from __future__ import annotations

import argparse
import sys

from clickflow.plans import ads, categories, funnel, regional, shop, streams, text, warehouse

JOBS = {
    "hot_categories": categories.hot_categories,
    "hot_categories_independent": categories.hot_categories_independent,
    "hot_categories_complete": categories.hot_categories_complete,
    "category_action_counts": categories.category_action_counts,
    "classify_actions": categories.classify_actions,
    "explode_category_ids": categories.explode_category_ids,
    "category_session_click_counts": categories.category_session_click_counts,
    "category_top_sessions": categories.category_top_sessions,
    "top_category_filter_audit": categories.top_category_filter_audit,
    "session_page_hops": funnel.session_page_hops,
    "session_page_paths": funnel.session_page_paths,
    "page_visit_counts": funnel.page_visit_counts,
    "page_transition_rates": funnel.page_transition_rates,
    "page_funnel_conversion": funnel.page_funnel_conversion,
    "enrich_clicks": regional.enrich_clicks,
    "area_product_city_counts": regional.area_product_city_counts,
    "area_product_click_ranks": regional.area_product_click_ranks,
    "area_top_products": regional.area_top_products,
    "area_product_city_share_remark": regional.area_product_city_share_remark,
    "area_top_products_remark": regional.area_top_products_remark,
    "area_top_products_count_remark": regional.area_top_products_count_remark,
    "daily_traffic_report": shop.daily_traffic_report,
    "user_retention": shop.user_retention,
    "search_term_report": shop.search_term_report,
    "product_purchase_funnel": shop.product_purchase_funnel,
    "products_ordered_together": shop.products_ordered_together,
    "product_recommendations": shop.product_recommendations,
    "word_count": text.word_count,
    "normalize_visit_actions": text.normalize_visit_actions,
    "ingest_visit_log": text.ingest_visit_log,
    "visit_log_rejects": text.visit_log_rejects,
    "read_json_users": text.read_json_users,
    "udf_prefix_name": text.udf_prefix_name,
    "udf_constant_age": text.udf_constant_age,
    "udaf_integer_average": text.udaf_integer_average,
    "typed_integer_average": text.typed_integer_average,
    "sql_over_views": text.sql_over_views,
    "parse_ad_clicks": ads.parse_ad_clicks,
    "ad_click_rejects": ads.ad_click_rejects,
    "epoch_to_day": ads.epoch_to_day,
    "publish_ad_clicks": ads.publish_ad_clicks,
    "user_ad_daily_counts": ads.user_ad_daily_counts,
    "upsert_add_counts": ads.upsert_add_counts,
    "ad_blacklist_batch": ads.blacklist_bans,
    "stream_replay_source": streams.stream_replay_source,
    "stream_map": streams.stream_map,
    "stream_running_word_count": streams.stream_running_word_count,
    "stream_batch_word_count": streams.stream_batch_word_count,
    "stream_window_word_count": streams.stream_window_word_count,
    "stream_window_sum": streams.stream_window_sum,
    "stream_window_ad_counts": streams.stream_window_ad_counts,
    "stream_area_city_ad_counts": streams.stream_area_city_ad_counts,
    "area_daily_ad_top3": streams.area_daily_ad_top3,
    "stream_area_city_ad_deltas": streams.stream_area_city_ad_deltas,
    "stream_ad_blacklist": streams.stream_ad_blacklist,
    "stream_user_ad_counts": streams.stream_user_ad_counts,
    "stream_filtered_ad_clicks": streams.stream_filtered_ad_clicks,
    "scan_catalog_table": warehouse.scan_catalog_table,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clickflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding the tables (<name>.parquet)")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default=None,
                     help="Spark master, for example local[8]; by default the one spark-submit sets")
    args = parser.parse_args(argv)
    if args.command == "list":
        width = max(len(name) for name in JOBS)
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip()
            summary = doc.splitlines()[0] if doc else ""
            print(f"{name:<{width}}  {summary}")
        return 0
    from clickflow.session import build_session
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
