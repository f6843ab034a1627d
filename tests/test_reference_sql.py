"""Every query with reference SQL returns exactly the rows that SQL states (DuckDB, sf0.01)."""

import pytest

from candlelake.plans import candles, lake, rankings, trades
from candlelake.plans import sql as reference_sql
from candlelake.streaming import candles as candle_streams
from candlelake.streaming import landing

from .support import assert_same_rows, reference_rows, spark_rows

QUERIES = {
    "forward_returns": candles.forward_returns,
    "forward_returns_custom_horizon": candles.forward_returns_custom_horizon,
    "forward_context": candles.forward_context,
    "kline_clean": candles.kline_clean,
    "kline_scan": candles.kline_scan,
    "union_partitions": candles.union_partitions,
    "lenient_numeric": candles.lenient_numeric,
    "drop_null_time": candles.drop_null_time,
    "dedupe_keep_first": candles.dedupe_keep_first,
    "minute_alignment_check": candles.minute_alignment_check,
    "kline_day_check": candles.kline_day_check,
    "kline_quality_report": candles.kline_quality_report,
    "duplicate_candle_report": candles.duplicate_candle_report,
    "kline_gap_report": candles.kline_gap_report,
    "utc_calendar_fields": candles.utc_calendar_fields,
    "offset_lookup": candles.offset_lookup,
    "safe_return": candles.safe_return,
    "required_columns": candles.required_columns,
    "object_key_parse": lake.object_key_parse,
    "partition_inventory": lake.partition_inventory,
    "lake_junk_keys": lake.lake_junk_keys,
    "partition_keys": lake.partition_keys,
    "date_range_filter": lake.date_range_filter,
    "pending_partitions": lake.pending_partitions,
    "stale_targets": lake.stale_targets,
    "orphan_targets": lake.orphan_targets,
    "missing_trade_days": lake.missing_trade_days,
    "empty_candle_days": lake.empty_candle_days,
    "kline_coverage": lake.kline_coverage,
    "page_triage": rankings.page_triage,
    "extract_embedded_json": rankings.extract_embedded_json,
    "decode_listing": rankings.decode_listing,
    "flatten_listing": rankings.flatten_listing,
    "listing_entry_rejects": rankings.listing_entry_rejects,
    "ranking_job": rankings.ranking_job,
    "latest_rankings": rankings.latest_rankings,
    "rankings_upsert": rankings.rankings_upsert,
    "asset_filter": rankings.asset_filter,
    "rank_summary": rankings.rank_summary,
    "top_n_share": rankings.top_n_share,
    "rank_summary_all": rankings.rank_summary_all,
    "rankings_preview": rankings.rankings_preview,
    "snapshot_calendar": rankings.snapshot_calendar,
    "snapshot_counts": rankings.snapshot_counts,
    "page_fetch_report": rankings.page_fetch_report,
    "snapshot_gaps": rankings.snapshot_gaps,
    "asset_rank_history": rankings.asset_rank_history,
    "request_normalize": trades.request_normalize,
    "backfill_plan": trades.backfill_plan,
    "kline_stream_clean": candle_streams.kline_stream_clean,
    "kline_stream_quality": candle_streams.kline_stream_quality,
    "kline_stream_labels": candle_streams.kline_stream_labels,
    "page_stream_rankings": landing.page_stream_rankings,
}


ODD_CASES = [
    "kline_clean",
    "forward_returns",
    "duplicate_candle_report",
    "kline_quality_report",
    "partition_inventory",
    "lake_junk_keys",
    "page_triage",
    "listing_entry_rejects",
    "request_normalize",
    "forward_context",
    "kline_gap_report",
    "flatten_listing",
    "snapshot_counts",
    "backfill_plan",
    "kline_coverage",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_matches_reference_on_odd_tables(spark, name):
    """Tables with nulls, repeated rows and repeated keys."""
    from .support import data_dir

    odd = data_dir("odd")
    expected = reference_rows(odd, reference_sql.load(name))
    assert_same_rows(spark_rows(QUERIES[name](spark, odd)), expected)
