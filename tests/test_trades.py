"""Trade archives: brute-force checks against Python's zipfile on the landed table, and made-up archives."""

import datetime as dt
import io
import zipfile

import pyarrow.parquet as pq
import pytest

from candlelake.operators import trades as trade_ops
from candlelake.plans import restarts, trades
from candlelake.session import fresh_location
from candlelake.sources.archives import unpack_archives


def python_lines(sf_dir):
    """Every (path, line_no, line) of single-CSV archives, decoded with zipfile directly."""
    table = pq.read_table(f"{sf_dir}/trade_archives.parquet", columns=["path", "content"]).to_pylist()
    out, members = [], {}
    for row in table:
        zf = zipfile.ZipFile(io.BytesIO(row["content"]))
        csvs = [n for n in zf.namelist() if n.endswith(".csv") and not n.endswith("/")]
        members[row["path"]] = len(csvs)
        if len(csvs) != 1:
            continue
        text = zf.read(csvs[0])
        for number, raw in enumerate(text.split(b"\n"), start=1):
            raw = raw[:-1] if raw.endswith(b"\r") else raw
            if raw:
                out.append((row["path"], number, raw.decode("utf-8", errors="replace")))
    return out, members


def test_zip_scan_equals_python_unzip(spark, sf001):
    expected, members = python_lines(sf001)
    got = [(r["path"], r["line_no"], r["line"]) for r in trades.zip_csv_scan(spark, sf001).collect()]
    assert sorted(got) == sorted(expected)
    validation = {r["path"]: r["csv_members"] for r in trades.trade_archive_validation(spark, sf001).collect()}
    assert validation == members


def python_parse(line):
    f = line.split(",")
    num = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
    import re

    ok = (
        len(f) == 8
        and (f[1] == "" or re.match(num, f[1]) is not None)
        and (f[2] == "" or re.match(num, f[2]) is not None)
        and re.match(r"^[+-]?[0-9]+$", f[5]) is not None
        and -(2**63) <= int(f[5]) < 2**63
        and f[6].lower() in ("true", "false")
    )
    return ok


def test_strict_parse_equals_python(spark, sf001):
    lines, _ = python_lines(sf001)
    expected = {(p, n): python_parse(line) for p, n, line in lines}
    got = {(r["path"], r["line_no"]): r["parse_ok"] for r in trades.trade_csv_parse(spark, sf001).collect()}
    assert got == expected


def test_normalized_trades_come_only_from_passing_archives(spark, sf001):
    validation = {r["path"]: r["status"] for r in trades.trade_archive_validation(spark, sf001).collect()}
    rows = trades.normalize_trades(spark, sf001).collect()
    assert {r["path"] for r in rows} == {p for p, s in validation.items() if s == "ok"}
    lines, _ = python_lines(sf001)
    per_path = {}
    for p, _, _ in lines:
        per_path[p] = per_path.get(p, 0) + 1
    for p in {r["path"] for r in rows}:
        assert sum(1 for r in rows if r["path"] == p) == per_path[p]


def test_sink_round_trip_never_duplicates(spark, sf001):
    written = trades.partitioned_parquet_sink(spark, sf001)
    source = trades.normalize_trades(spark, sf001).select(*trades.TRADE_COLUMNS)
    assert written.exceptAll(source).isEmpty() and source.exceptAll(written).isEmpty()


def made_up_archive(members):
    """A ZIP built for the test from {name: text}."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


GOOD = "2,0.61,25.5,12,12,1704153599999,False,True\n1,0.60,100,10,11,1704067200000,True,True\n"


def validate_one(spark, members, day="2024-01-01"):
    df = spark.createDataFrame(
        [("landing/aggTrades/AAA/AAA-aggTrades-%s.zip" % day, "AAA", day, made_up_archive(members))],
        "path string, symbol string, day string, content binary",
    )
    u = unpack_archives(df)
    return trade_ops.validate(u).first(), u


def test_good_archive_loads_with_types(spark):
    verdict, u = validate_one(spark, {"AAA-aggTrades-2024-01-01.csv": GOOD, "notes.txt": "x"})
    assert verdict["status"] == "ok"
    rows = trade_ops.normalized_trades(u, trade_ops.validate(u)).orderBy("line_no").collect()
    assert [(r["transact_time"], r["price"], r["quantity"], r["is_buyer_maker"]) for r in rows] == [
        (1704153599999, 0.61, 25.5, False),
        (1704067200000, 0.6, 100.0, True),
    ]


@pytest.mark.parametrize(
    "members, reason",
    [
        ({"a.txt": GOOD}, "csv_members"),
        ({"a.csv": GOOD, "b.csv": GOOD}, "csv_members"),
        ({"a.csv": "agg,price,q,f,l,t,m,b\n" + GOOD}, "bad_value"),
        ({"a.csv": GOOD.replace("0.61", "abc")}, "bad_value"),
        ({"a.csv": GOOD.replace("False,True", "maybe,True")}, "bad_value"),
        ({"a.csv": GOOD.replace(",False,True", ",False")}, "bad_value"),
        ({"a.csv": GOOD.replace("1704153599999", "1704153600000")}, "wrong_day"),
        ({"a.csv": GOOD.replace("1704067200000", "1704067200000000")}, "wrong_day"),
    ],
)
def test_bad_archives_are_quarantined_with_reason(spark, members, reason):
    verdict, _ = validate_one(spark, members)
    assert verdict["status"] == "failed" and verdict["reason"] == reason


def test_repeated_lines_and_empty_price_pass(spark):
    text = GOOD + GOOD.splitlines()[0] + "\n" + "3,,1,1,1,1704067200001,true,True\r\n"
    verdict, u = validate_one(spark, {"a.csv": text})
    assert verdict["status"] == "ok" and verdict["lines"] == 4
    rows = trade_ops.normalized_trades(u, trade_ops.validate(u)).collect()
    assert len(rows) == 4 and any(r["price"] is None for r in rows)


def test_day_check_lists_every_day_seen(spark):
    df = spark.createDataFrame(
        [("p", "AAA", "2024-01-01", made_up_archive({"a.csv": GOOD.replace("1704153599999", "1704153600000")}))],
        "path string, symbol string, day string, content binary",
    )
    checks = trade_ops.day_checks(unpack_archives(df)).first()
    assert checks["dates_seen"] == ["2024-01-01", "2024-01-02"] and checks["off_day_rows"] == 1


def test_backfill_statuses_and_rerun(spark, sf001, tmp_path):
    from candlelake.session import fresh_location

    target = fresh_location(spark, "backfill-test")
    first = {(r["symbol"], r["day_text"]): r for r in trades.backfill_job(spark, sf001, target).collect()}
    assert all(r["exists_after_run"] == (r["status"] in ("uploaded", "skipped_exists")) or r["already_exists"]
               for r in first.values())
    plan = {(r["symbol"], r["day_text"]): r for r in trades.backfill_plan(spark, sf001).collect()}
    assert set(first) == set(plan)
    for k, r in first.items():
        if r["status"] == "uploaded":
            assert r["rows"] > 0
        else:
            assert r["rows"] is None


def test_backfill_plan_statuses_and_force(spark):
    from candlelake.session import fresh_location

    days = ["2024-01-01", "2024-01-02", "2024-01-03"]
    text = {d: GOOD.replace("1704153599999", str(1704067200000 + i * 86_400_000 + 5)).replace(
        "1704067200000", str(1704067200000 + i * 86_400_000)) for i, d in enumerate(days)}
    landed = spark.createDataFrame(
        [(f"landing/aggTrades/AAA/AAA-aggTrades-{d}.zip", "AAA", d, made_up_archive({f"AAA-aggTrades-{d}.csv": text[d]}))
         for d in days],
        "path string, symbol string, day string, content binary",
    )
    listing = spark.createDataFrame(
        [("raw/aggTrades/symbol=AAA/date=2024-01-02/data.parquet", 10, dt.datetime(2024, 1, 5), "e")],
        "key string, size_bytes bigint, last_modified timestamp, etag string",
    )

    def run(force):
        requests = spark.createDataFrame(
            [(i, " aaa", d, dt.datetime(2024, 1, 4), force) for i, d in enumerate(days)],
            "request_id bigint, symbol string, day string, requested_at timestamp, force_overwrite boolean",
        )
        m = trades.run_backfill(spark, requests, landed, listing, fresh_location(spark, "t2"))
        return [(r["already_exists"], r["status"], r["exists_after_run"]) for r in m.orderBy("day_text").collect()]

    assert run(False) == [(False, "uploaded", True), (True, "skipped_exists", True), (False, "uploaded", True)]
    assert [s for _, s, _ in run(True)] == ["uploaded", "uploaded", "uploaded"]


def test_gap_backfill_rerun_only_retries_failures(spark, sf001):
    from candlelake.session import fresh_location

    target = fresh_location(spark, "gaps")
    first = trades.trade_gap_backfill(spark, sf001, target).collect()
    assert any(r["status"] == "uploaded" for r in first)
    again = trades.trade_gap_backfill(spark, sf001, target).collect()
    assert {(r["symbol"], r["date"]) for r in again} == {(r["symbol"], r["date"]) for r in first if r["status"] != "uploaded"}


def stored_trades(spark, root):
    columns = list(trades.TRADE_COLUMNS)
    return sorted(map(tuple, trades.read_partitioned(spark, root, trades.TRADE_SCHEMA).select(columns).collect()), key=str)


def test_named_days_load_once_unless_forced(spark, sf001):
    target = fresh_location(spark, "named-days")
    runs = {1: {}, 2: {}, 3: {}}
    for r in trades.backfill_days(spark, sf001, target).collect():
        runs[r["run"]][r["symbol"], r["day"]] = r
    assert runs[1] and set(runs[1]) == set(runs[2]) == set(runs[3])
    for day, first in runs[1].items():
        second, forced = runs[2][day], runs[3][day]
        assert second["status"] == ("skipped_exists" if first["exists_after_run"] else first["status"])
        assert second["already_exists"] == first["exists_after_run"]
        assert forced["status"] in ("uploaded", "failed")
        if first["status"] == "uploaded":
            assert (forced["status"], forced["rows"]) == ("uploaded", first["rows"])
    assert len(stored_trades(spark, target)) == sum(r["rows"] or 0 for r in runs[3].values())


def test_a_day_without_trades_is_remembered_and_replaced(spark):
    def landed(text):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as out:
            out.writestr("A-aggTrades-2024-01-01.csv", text)
        rows = [("a", "A", "2024-01-01", buffer.getvalue())]
        return spark.createDataFrame(rows, "path string, symbol string, day string, content binary")

    listing = spark.createDataFrame([], "key string, size_bytes bigint, last_modified timestamp, etag string")
    target = fresh_location(spark, "named-days")

    def run(text, day="2024-01-01", force=False):
        return trades.run_backfill_days(spark, [("A", day)], landed(text), listing, target, force).first()

    line = "1,2.0,3.0,1,1,1704067200000,True,True\n"
    assert run("")["rows"] == 0
    assert run(line)["status"] == "skipped_exists"
    assert run(line * 2, force=True)["rows"] == 2 and len(stored_trades(spark, target)) == 2
    assert run("", force=True)["rows"] == 0 and stored_trades(spark, target) == []
    assert run(line, day=" 2024-01-01")["status"] == "invalid_day"
    assert run(line, day="2024-01-02")["status"] == "missing_archive"


def test_restarted_backfill_equals_one_run(spark, sf001):
    once, twice = fresh_location(spark, "backfill"), fresh_location(spark, "backfill")
    full = {tuple(r)[:2]: r for r in trades.backfill_job(spark, sf001, once).collect()}
    second = {tuple(r)[:2]: r for r in restarts.backfill_resume(spark, sf001, twice).collect()}
    assert set(full) == set(second) and stored_trades(spark, once) == stored_trades(spark, twice)
    for day, r in full.items():
        assert second[day]["exists_after_run"] == r["exists_after_run"]
        assert second[day]["status"] == r["status"] or second[day]["status"] == "skipped_exists"


def test_backfilled_days_exist_afterwards(spark, sf001):
    report = {tuple(r)[:2]: r["exists_after_run"] for r in trades.backfill_job(spark, sf001).collect()}
    assert {tuple(r)[:2]: r["exists_after_run"] for r in trades.backfill_verify(spark, sf001).collect()} == report
    assert set(report.values()) == {True, False}
