"""Physical plans: filters reach the scan, shuffles stay few, Python runs only where it must."""

from candlelake.plans import candles, rankings, trades


def physical(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_filters_reach_parquet(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = physical(candles.kline_scan(spark, sf001, symbols=["QZXUSDT"], start="2015-01-01", end="2015-01-31"))
    assert "PushedFilters: [" in plan
    assert "EqualTo(symbol,QZXUSDT)" in plan and "GreaterThanOrEqual(date,2015-01-01)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = physical(candles.forward_returns(spark, sf001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("volume" not in line and "trade_count" not in line for line in read)


def test_labels_shuffle_twice_and_stay_in_the_jvm(spark, sf001):
    plan = physical(candles.forward_returns(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan and "ArrowEval" not in plan


def test_every_window_has_a_partition_key(spark, sf001):
    for df in (candles.kline_clean(spark, sf001), candles.union_partitions(spark, sf001), candles.kline_gap_report(spark, sf001)):
        for line in physical(df).splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line and "windowspecdefinition(specifiedwindowframe" not in line


def test_python_only_opens_archives(spark, sf001):
    assert "MapInArrow" in physical(trades.trade_archive_validation(spark, sf001))
    for df in (rankings.ranking_rows(spark, sf001), candles.kline_clean(spark, sf001)):
        plan = physical(df)
        assert "MapInArrow" not in plan and "BatchEvalPython" not in plan
