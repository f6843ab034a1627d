{{kline_clean}}
