"""Object-store keys of the lake's datasets, built and parsed as columns.

Layouts (prefixes carry no leading or trailing slash):

    raw/klines/symbol=S/interval=I/date=D/NAME              candles
    targets/future_returns/symbol=S/interval=I/date=D/NAME  forward-return labels
    raw/aggTrades/symbol=S/date=D/NAME                      trades
    landing/aggTrades/S/S-aggTrades-D.zip                   landed trade archives
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_PREFIX = "raw"
TARGETS_PREFIX = "targets"
TARGET_DATASET = "future_returns"
LANDING_PREFIX = "landing"

KLINES = "klines"
TARGETS = "targets"
TRADES = "aggTrades"


def _day(date: Column) -> Column:
    return F.date_format(date, "yyyy-MM-dd")


def candle_key(symbol: Column, interval: Column, date: Column, raw_prefix: str = RAW_PREFIX) -> Column:
    return F.format_string(f"{raw_prefix}/klines/symbol=%s/interval=%s/date=%s", symbol, interval, _day(date))


def target_key(
    symbol: Column,
    interval: Column,
    date: Column,
    targets_prefix: str = TARGETS_PREFIX,
    dataset: str = TARGET_DATASET,
) -> Column:
    return F.format_string(
        f"{targets_prefix}/{dataset}/symbol=%s/interval=%s/date=%s", symbol, interval, _day(date)
    )


def trade_key(symbol: Column, date: Column, raw_prefix: str = RAW_PREFIX) -> Column:
    return F.format_string(f"{raw_prefix}/aggTrades/symbol=%s/date=%s", symbol, _day(date))


def archive_path(symbol: Column, date: Column, landing_prefix: str = LANDING_PREFIX) -> Column:
    return F.format_string(f"{landing_prefix}/aggTrades/%s/%s-aggTrades-%s.zip", symbol, symbol, _day(date))


# Key patterns of the three dataset layouts; groups are symbol, [interval,]
# day text and file name.
CANDLE_KEY_PATTERN = r"^raw/klines/symbol=([^/]+)/interval=([^/]+)/date=([^/]*)/([^/]+)$"
TARGET_KEY_PATTERN = r"^targets/future_returns/symbol=([^/]+)/interval=([^/]+)/date=([^/]*)/([^/]+)$"
TRADE_KEY_PATTERN = r"^raw/aggTrades/symbol=([^/]+)/date=([^/]*)/([^/]+)$"
