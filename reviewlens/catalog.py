"""Every job of the library by name, for the command line.

Each entry is a function of ``(spark, tables_dir)`` returning the job's
result; ``tables_dir`` holds ``comment_docs.parquet``, ``comment_feed.parquet``,
``feed_collection.parquet``, ``title_labels.parquet`` and ``brand_aliases.parquet``.
"""

from __future__ import annotations

from reviewlens.plans import approx, collection, feed, labels, products
from reviewlens.streaming import event_time, feed_rankings, merge

JOBS = {
    "collection_scan": collection.collection_scan,
    "collection_export_jsonl": collection.collection_export_jsonl,
    "brand_classify": collection.brand_classify,
    "brand_classify_custom_dictionary": collection.brand_classify_custom_dictionary,
    "title_brand_lookup": collection.title_brand_lookup,
    "multi_brand_titles": collection.multi_brand_titles,
    "unclassified_titles": collection.unclassified_titles,
    "daily_product_ranking": collection.daily_product_ranking,
    "daily_brand_ranking": collection.daily_brand_ranking,
    "daily_brand_ranking_custom_dictionary": collection.daily_brand_ranking_custom_dictionary,
    "daily_product_top3": collection.daily_product_top3,
    "daily_brand_top9": collection.daily_brand_top9,
    "daily_comment_id_counts": collection.daily_comment_id_counts,
    "daily_comment_id_preview": collection.daily_comment_id_preview,
    "ranking_rows_text": collection.ranking_rows_text,
    "daily_brand_snapshot": collection.daily_brand_snapshot,
    "daily_timestamps_newest_first": collection.daily_timestamps_newest_first,
    "daily_brand_share": collection.daily_brand_share,
    "daily_brand_rank_changes": collection.daily_brand_rank_changes,
    "daily_brand_distinct_comments": collection.daily_brand_distinct_comments,
    "daily_brand_score": collection.daily_brand_score,
    "daily_new_titles": collection.daily_new_titles,
    "normalized_product_ranking": collection.normalized_product_ranking,
    "title_variants": collection.title_variants,
    "duplicate_comment_ids": collection.duplicate_comment_ids,
    "collection_brand_totals": collection.collection_brand_totals,
    "collection_product_top": collection.collection_product_top,
    "top_products_per_brand": collection.top_products_per_brand,
    "dictionary_accuracy": labels.dictionary_accuracy,
    "label_conflicts": labels.label_conflicts,
    "brand_classifier_learned": labels.brand_classifier_learned,
    "approx_distinct_comment_ids_daily": approx.approx_distinct_comment_ids_daily,
    "approx_distinct_titles_per_brand": approx.approx_distinct_titles_per_brand,
    "approx_heavy_titles": approx.approx_heavy_titles,
    "approx_batch_size_quantiles": approx.approx_batch_size_quantiles,
    "feed_decode": feed.feed_decode,
    "feed_bad_lines": feed.feed_bad_lines,
    "feed_validation_report": feed.feed_validation_report,
    "feed_decode_full": feed.feed_decode_full,
    "feed_resent_lines": feed.feed_resent_lines,
    "conflicting_comment_ids": feed.conflicting_comment_ids,
    "out_of_order_comments": feed.out_of_order_comments,
    "stream_comment_ids_across_batches": feed.stream_comment_ids_across_batches,
    "stream_late_lines_per_second": feed.stream_late_lines_per_second,
    "stream_brand_ranking": feed_rankings.stream_brand_ranking,
    "stream_fanout_sinks": feed_rankings.stream_fanout_sinks,
    "stream_brand_top9": feed_rankings.stream_brand_top9,
    "stream_brand_snapshot": feed_rankings.stream_brand_snapshot,
    "stream_brand_ranking_per_minute": feed_rankings.stream_brand_ranking_per_minute,
    "stream_brand_ranking_custom_dictionary": feed_rankings.stream_brand_ranking_custom_dictionary,
    "stream_brand_ranking_sliding": feed_rankings.stream_brand_ranking_sliding,
    "stream_brand_running_totals": feed_rankings.stream_brand_running_totals,
    "stream_brand_leader_changes": feed_rankings.stream_brand_leader_changes,
    "stream_product_ranking": feed_rankings.stream_product_ranking,
    "stream_product_top3": feed_rankings.stream_product_top3,
    "stream_product_ranking_minute_top3": feed_rankings.stream_product_ranking_minute_top3,
    "stream_comment_id_counts": feed_rankings.stream_comment_id_counts,
    "stream_comment_id_preview": feed_rankings.stream_comment_id_preview,
    "stream_timestamps_newest_first": feed_rankings.stream_timestamps_newest_first,
    "stream_batch_sizes": feed_rankings.stream_batch_sizes,
    "stream_first_seen_titles": feed_rankings.stream_first_seen_titles,
    "collection_sorted_replay": collection.collection_sorted_replay,
    "daily_trending_products": products.daily_trending_products,
    "product_catalogue": products.product_catalogue,
    "alias_suggestions": labels.alias_suggestions,
    "feed_collection_reconciliation": feed.feed_collection_reconciliation,
    "live_brand_messages": feed_rankings.live_brand_messages,
    "collection_merge_feed": merge.collection_merge_feed,
    "stream_brand_counts_event_time": event_time.stream_brand_counts_event_time,
}
