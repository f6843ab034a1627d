"""Ranking pages on made-up pages, plus statistics, approximations and CSV round trips."""

import datetime as dt
import json
import math
import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from candlelake.operators import rankings as rk
from candlelake.plans import rankings

PAGE = "page_id bigint, edition string, snapshot_date string, url string, fetched_at timestamp, status_code int, html string"


def page_html(script_attrs, body):
    """A made-up ranking page for the test."""
    return f"<html><body><div>x</div><script {script_attrs}>{body}</script></body></html>"


def next_data(state):
    return json.dumps({"props": {"initialState": state}})


ENTRIES = [
    {"cmcRank": 1, "name": "Alpha", "symbol": "AAA", "circulatingSupply": 10, "quote": {"USD": {"price": 2.5, "marketCap": 25}}},
    {"cmcRank": 2, "symbol": "BBB", "quote": {"EUR": {}}},
    7,
    {"symbol": "CCC", "quote": {"USD": {}}},
    {"cmcRank": 5, "symbol": "DDD", "quote": {"USD": None}},
    "n/a",
    None,
    {"cmcRank": "9", "name": " Padded ", "symbol": "EEE", "quote": {"USD": {"price": "x"}}},
]
LISTING = json.dumps({"cryptocurrency": {"listingHistorical": {"data": ENTRIES}}})


def pages_df(spark, rows):
    ts = dt.datetime(2024, 1, 1)
    data = [(i, "ed", "20240101", "u", ts + dt.timedelta(minutes=i), code, html) for i, (code, html) in enumerate(rows)]
    return spark.createDataFrame(data, PAGE)


def test_triage_reasons(spark):
    rows = [
        (404, page_html('id="__NEXT_DATA__"', next_data(LISTING))),
        (200, page_html('data-id="__NEXT_DATA__"', next_data(LISTING))),
        (200, page_html('id="__NEXT_DATA__"', "{bad")),
        (200, page_html('id="__NEXT_DATA__"', next_data(""))),
        (200, page_html('id="__NEXT_DATA__"', next_data("{bad"))),
        (200, page_html('id="__NEXT_DATA__"', next_data("{}"))),
        (200, page_html('type="application/json" ID=__NEXT_DATA__', next_data(LISTING))),
        (200, page_html("id='__NEXT_DATA__'", json.dumps({"props": {"initialState": json.loads(LISTING)}}))),
        (200, None),
        (200, page_html('id="__NEXT_DATA__"', json.dumps({"props": {"initialState": {}}}))),
    ]
    got = [r["status"] for r in rk.triage(pages_df(spark, rows)).orderBy("page_id").collect()]
    assert got == [
        "http_error", "no_script", "bad_json", "empty_state", "bad_state", "no_listing", "ok", "ok", "no_script",
        "empty_state",
    ]


def test_flatten_and_rejects_split_every_entry(spark):
    t = rk.triage(pages_df(spark, [(200, page_html('id="__NEXT_DATA__"', next_data(LISTING)))]))
    entries = rk.listing_entries(t)
    kept = {r["pos"]: r for r in rk.flatten(entries).collect()}
    rejected = {r["pos"]: r["reason"] for r in rk.rejects(entries).collect()}
    assert set(kept) | set(rejected) == set(range(len(ENTRIES))) and not set(kept) & set(rejected)
    assert rejected == {1: "no_usd", 2: "not_object", 4: "usd_null", 5: "not_object", 6: "not_object"}
    assert kept[0]["rank"] == 1 and kept[0]["price"] == 2.5 and kept[0]["volume24h"] is None
    assert kept[3]["rank"] is None and kept[3]["symbol"] == "CCC"
    assert kept[7]["rank"] is None and kept[7]["price"] is None and kept[7]["name"] == " Padded "


def test_rank_statistics_example(spark):
    rows = spark.createDataFrame([("QZX", r) for r in (5, 10, 15, 25, None)], "symbol string, rank bigint")
    s = rk.rank_statistics(rows).first()
    assert (s["observations"], s["best"], s["worst"], s["median"]) == (5, 5, 25, 12.5)
    assert s["top10_pct"] == pytest.approx(40.0) and s["top20_pct"] == pytest.approx(60.0)


def test_calendar_default_span(spark):
    cal = rk.calendar(spark, "2020-02-01", "2026-02-01", 7).orderBy("seq").collect()
    assert len(cal) == 314 and cal[0]["snapshot_date"] == "20200201" and cal[-1]["snapshot_date"] == "20260131"
    assert rk.calendar(spark, "2020-02-02", "2020-02-01").count() == 0


def test_approx_quantiles_within_stated_error(spark, sf001):
    rows = rankings.ranking_rows(spark, sf001).where("symbol is not null and rank is not null").collect()
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r["symbol"], []).append(r["rank"])
    for r in rankings.approx_rank_quantiles(spark, sf001).collect():
        ranks = by_symbol[r["symbol"]]
        n = len(ranks)
        assert r["observations"] == n
        for q, v in ((0.5, r["approx_median"]), (0.9, r["approx_p90"])):
            assert v in ranks
            assert sum(x < v for x in ranks) <= (q + 0.01) * n
            assert sum(x <= v for x in ranks) >= (q - 0.01) * n


def test_approx_distinct_within_stated_error(spark, sf001):
    exact = {
        (r["edition"], r["snapshot_date"]): r["n"]
        for r in rankings.latest_rankings(spark, sf001)
        .groupBy("edition", "snapshot_date")
        .agg(F.count_distinct("symbol").alias("n"))
        .collect()
    }
    got = {(r["edition"], r["snapshot_date"]): r["approx_tickers"] for r in rankings.approx_distinct_assets(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else round(0.05 * n))


def test_csv_export_round_trip(spark, sf001):
    back = rankings.csv_export(spark, sf001)
    rows = rankings.ranking_rows(spark, sf001)
    assert back.count() == rows.count()
    text_cols = ["snapshot_date", "name", "symbol"]
    assert back.select(*text_cols).exceptAll(rows.select(*text_cols)).isEmpty()
    parsed = back.select(F.col("rank").cast("bigint").alias("rank"), F.col("price").cast("double").alias("price"))
    assert parsed.exceptAll(rows.select("rank", "price")).isEmpty()


def test_upsert_is_idempotent_and_order_free(spark, sf001, tmp_path):
    from candlelake.session import fresh_location

    pages = rankings.pages(spark, sf001)
    one = fresh_location(spark, "upsert-a")
    rankings.merge_pages(spark, one, pages)
    two = fresh_location(spark, "upsert-b")
    late_first = pages.where("page_id % 2 = 1")
    rankings.merge_pages(spark, two, late_first)
    rankings.merge_pages(spark, two, pages.where("page_id % 2 = 0"))
    assert rankings.merge_pages(spark, two, pages) == 0
    a = rankings.read_rankings_table(spark, one).select(*rankings.ROW_COLUMNS)
    b = rankings.read_rankings_table(spark, two).select(*rankings.ROW_COLUMNS)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_upsert_later_page_without_entries_empties_its_snapshot(spark):
    from candlelake.session import fresh_location

    table = fresh_location(spark, "upsert-empty")
    full = pages_df(spark, [(200, page_html('id="__NEXT_DATA__"', next_data(LISTING)))])
    rankings.merge_pages(spark, table, full)
    assert rankings.read_rankings_table(spark, table).count() == 3
    empty_listing = json.dumps({"cryptocurrency": {"listingHistorical": {"data": [7, None]}}})
    later = pages_df(spark, [(200, page_html('id="__NEXT_DATA__"', next_data(LISTING))), (200, page_html('id="__NEXT_DATA__"', next_data(empty_listing)))])
    later = later.where("page_id = 1")
    assert rankings.merge_pages(spark, table, later) == 1
    assert rankings.read_rankings_table(spark, table).count() == 0
    assert rankings.merge_pages(spark, table, full) == 0


def test_pages_are_read_strictly(spark):
    attrs = 'id="__NEXT_DATA__"'
    twice = LISTING.replace('"name": "Alpha"', '"name": "Old", "name": "Alpha"')
    rows = [
        (200, page_html(attrs, next_data(LISTING) + " xx")),
        (200, page_html(attrs, next_data(LISTING) + "] xx")),
        (200, page_html(attrs, next_data(LISTING) + ", 1")),
        (200, page_html(attrs, next_data(LISTING + " xx"))),
        (200, page_html(attrs, "\n" + next_data(twice) + "\n")),
    ]
    triaged = rk.triage(pages_df(spark, rows))
    got = [r["status"] for r in triaged.orderBy("page_id").collect()]
    assert got == ["bad_json", "bad_json", "bad_json", "bad_state", "ok"]
    names = rk.flatten(rk.listing_entries(triaged)).where("pos = 0").select("name").collect()
    assert [r["name"] for r in names] == ["Alpha"]


def test_whole_ranks_count_however_they_are_written(spark):
    ranks = ["12", "12.0", "1.2e1", "12.5", '"12"', "null", "true", "1e30"]
    entries = ",".join(f'{{"cmcRank": {rank}, "quote": {{"USD": {{}}}}}}' for rank in ranks)
    listing = f'{{"cryptocurrency": {{"listingHistorical": {{"data": [{entries}]}}}}}}'
    triaged = rk.triage(pages_df(spark, [(200, page_html('id="__NEXT_DATA__"', next_data(listing)))]))
    rows = rk.flatten(rk.listing_entries(triaged)).orderBy("pos").collect()
    assert [r["rank"] for r in rows] == [12, 12, 12, None, None, None, None, None]


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    texts = ["", None, " ", 'a "b", c\nd']
    rows = spark.createDataFrame([(str(i), text) for i, text in enumerate(texts)], "snapshot_date string, name string")
    rows = rows.select(*[c if c in rows.columns else F.lit(None).cast("double").alias(c) for c in rk.RANKING_COLUMNS])
    assert rankings.write_csv(rows, str(tmp_path / "out"))
    back = rankings.read_csv_text(spark, str(tmp_path / "out")).orderBy("snapshot_date").collect()
    assert [r["name"] for r in back] == texts and back[0]["price"] is None


def test_csv_keeps_a_name_that_is_one_nul_character(spark, tmp_path):
    schema = ", ".join(f"{name} string" for name in rk.RANKING_COLUMNS)
    rows = [(str(k), "1", name, *[None] * 7) for k, name in enumerate(["\x00", None, "", " ", "a\x00b"])]
    assert rankings.write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    back = rankings.read_csv_text(spark, str(tmp_path / "out")).orderBy("snapshot_date").collect()
    assert [r["name"] for r in back] == ["\x00", None, "", " ", "a\x00b"]


def test_rows_are_numbered_across_partitions(spark):
    draw = random.Random(4)
    rows = [(f"202401{draw.randint(10, 29)}", "e", k % 7, k, draw.randint(0, 3)) for k in range(3000)]
    frame = spark.createDataFrame(rows, "snapshot_date string, edition string, fetched_at long, page_id long, pos int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = rankings.in_snapshot_order(frame)
        assert found.rdd.getNumPartitions() > 1
        assert [tuple(r)[:5] for r in sorted(found.collect(), key=lambda r: r["seq"])] == sorted(rows)
        assert sorted(r["seq"] for r in found.collect()) == list(range(3000))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert rankings.in_snapshot_order(frame.limit(0)).count() == 0


def plain_turnover(rows, sizes=(10, 20)):
    """(edition, top_n, date, symbol, previous date, change, rank, previous rank) by comparing snapshots as sets."""
    snapshots = defaultdict(dict)
    for edition, date, symbol, rank in rows:
        ranks = snapshots[edition].setdefault(date, {})
        if symbol is not None and rank is not None:
            ranks[symbol] = min(rank, ranks.get(symbol, rank))
    out = []
    for edition, dates in snapshots.items():
        for before, after in pairwise(sorted(dates)):
            for n in sizes:
                was = {s for s, r in dates[before].items() if r <= n}
                now = {s for s, r in dates[after].items() if r <= n}
                for change, symbols in (("entered", now - was), ("left", was - now)):
                    for s in symbols:
                        out.append((edition, n, after, s, before, change, dates[after].get(s), dates[before].get(s)))
    return sorted(out)


def test_turnover_compares_neighbouring_snapshots(spark, sf001):
    latest = rankings.latest_rankings(spark, sf001).select("edition", "snapshot_date", "symbol", "rank").collect()
    expected = plain_turnover([tuple(r) for r in latest])
    assert expected and sorted(map(tuple, rankings.top_n_turnover(spark, sf001).collect())) == expected


def test_turnover_of_odd_snapshots(spark):
    draw = random.Random(9)
    rows = [
        (draw.choice("ab"), f"2024010{draw.randint(1, 6)}", draw.choice(["X", "x", "Y", "Z", None]), draw.choice([1, 2, 3, 4, None]))
        for _ in range(60)
    ]
    rows += [("a", "20240109", None, None), ("c", "20240101", "X", 1)]
    frame = spark.createDataFrame(rows, "edition string, snapshot_date string, symbol string, rank long")
    found = rk.turnover(frame, (1, 3))
    assert sorted(map(tuple, found.collect())) == plain_turnover(rows, (1, 3))


def plain_index(rows, sizes):
    """{(edition, top_n, date): (held, growth, log_level)} of (edition, date, pos, symbol, rank, price, market_cap) rows."""
    snapshots = defaultdict(lambda: defaultdict(dict))
    for edition, date, pos, symbol, *quote in sorted(rows, key=lambda r: (r[4] is None, r[4] or 0, r[2])):
        quotes = snapshots[edition][date]
        if symbol is not None:
            quotes.setdefault(symbol, quote)

    def usable(value):
        return value is not None and 0 < value < math.inf

    out = {}
    for edition, dates in snapshots.items():
        for n in sizes:
            level, before = 0.0, {}
            for date in sorted(dates):
                now = dates[date]
                held = [
                    (cap, now[s][1] / price)
                    for s, (rank, price, cap) in before.items()
                    if rank is not None and rank <= n and usable(price) and usable(cap) and s in now and usable(now[s][1])
                ]
                growth = sum(c * g for c, g in held) / sum(c for c, _ in held) if held else None
                level += math.log(growth) if held else 0
                out[edition, n, date] = (len(held), growth, level)
                before = now
    return out


def assert_index(found, expected):
    result = {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}
    assert set(result) == set(expected)
    for key, (held, growth, level) in expected.items():
        assert result[key][0] == held and result[key][2] == pytest.approx(level, abs=1e-9)
        assert result[key][1] == (None if growth is None else pytest.approx(growth, rel=1e-9))


QUOTES = ("edition", "snapshot_date", "pos", "symbol", "rank", "price", "market_cap")


def test_index_of_the_fetched_rankings(spark, sf001):
    latest = [tuple(r) for r in rankings.latest_rankings(spark, sf001).select(*QUOTES).collect()]
    assert_index(rankings.top_n_index(spark, sf001), plain_index(latest, (10, 20)))


def test_index_of_odd_snapshots(spark):
    draw = random.Random(4)
    prices = [1.0, 2.5, 4.0, 0.0, -1.0, None, math.inf, math.nan]
    rows = [
        (draw.choice("ab"), f"2024010{draw.randint(1, 6)}", k, draw.choice(["X", "x", "Y", "Z", None]),
         draw.choice([1, 2, 2, 3, None]), draw.choice(prices), draw.choice(prices))
        for k in range(90)
    ]
    rows.append(("a", "20240109", 0, None, None, None, None))
    schema = "edition string, snapshot_date string, pos int, symbol string, rank long, price double, market_cap double"
    assert_index(rk.basket_index(spark.createDataFrame(rows, schema), (1, 3)), plain_index(rows, (1, 3)))
