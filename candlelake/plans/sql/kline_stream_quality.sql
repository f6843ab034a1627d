{{kline_quality_report}}
