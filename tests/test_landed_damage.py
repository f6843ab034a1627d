import io
import os
import zipfile

import pyarrow as pa
import pytest

from candlelake.operators import trades
from candlelake.plans.trades import written_days
from candlelake.session import fresh_location
from candlelake.sources import archives
from candlelake.sources.archives import unpack_archives
from candlelake.streaming import candles


def archive(damaged, packing=zipfile.ZIP_STORED):
    """A small made-up archive; a damaged one has a flipped byte in its data."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", packing) as out:
        out.writestr("X-aggTrades-2024-01-01.csv", "1,2,3,4,5,6,True,True\n")
    content = bytearray(buffer.getvalue())
    if damaged:
        content[content.index(b"1,2,3")] ^= 1
    return bytes(content)


def test_a_damaged_archive_does_not_stop_the_others(spark):
    rows = [("a", "X", "2024-01-01", archive(True)), ("b", "X", "2024-01-01", archive(False))]
    frame = spark.createDataFrame(rows, "path string, symbol string, day string, content binary")
    found = unpack_archives(frame).collect()
    assert len([row for row in found if row.path == "a"]) == 1
    assert len([row for row in found if row.path == "b"]) == 2


@pytest.mark.parametrize("packing", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA])
def test_damage_in_any_packing_fails_only_its_archive(spark, packing):
    good = archive(False, packing)
    start = good.index(b".csv") + 4
    rows = [("good", "X", "1970-01-01", good), ("none", "X", "1970-01-01", None), ("text", "X", "1970-01-01", b"PK")]
    # Deliberately corrupted copies: one with each byte of the packed data changed.
    for place in range(start, good.index(b"PK\x01\x02")):
        rows.append((str(place), "X", "1970-01-01", good[:place] + bytes([good[place] ^ 0xFF]) + good[place + 1 :]))
    frame = spark.createDataFrame(rows, "path string, symbol string, day string, content binary")
    for verify_first in (True, False):
        verdicts = {r["path"]: r["status"] for r in trades.validate(unpack_archives(frame, verify_first)).collect()}
        assert len(verdicts) == len(rows) and verdicts["good"] == "ok"
        assert verdicts["none"] == verdicts["text"] == "failed"
        assert list(verdicts.values()).count("failed") > len(rows) / 2
    # Some changes do no harm, such as one to a buffer size; the others leave no line behind.
    lines = trades.archive_lines(unpack_archives(frame)).collect()
    assert {r["line"] for r in lines} == {"1,2,3,4,5,6,True,True"}
    assert {r["path"] for r in lines} == {p for p, status in verdicts.items() if status == "ok"}


def test_streams_read_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    for name in ("klines", "klines_text"):
        table = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        table.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    streamed = candles.kline_stream_quality(spark, str(tmp_path))
    assert streamed.count() == candles.kline_stream_quality(spark, sf001).count() > 0


def test_a_worker_receives_few_archives_at_a_time(spark, monkeypatch):
    def sizes(verify_first):
        def measure(batches):
            for batch in batches:
                row = {name: [None] for name in archives._ARROW_SCHEMA.names} | {"line_no": [batch.nbytes]}
                yield pa.RecordBatch.from_pydict(row, schema=archives._ARROW_SCHEMA)

        return measure

    monkeypatch.setattr(archives, "_unpacker", sizes)
    landed = spark.range(30).selectExpr("'same' path", "'AAA' symbol", "'2024-01-01' day", "repeat('x', 1000000)::binary content")
    found = [row["line_no"] for row in archives.unpack_archives(landed).collect()]
    assert sum(found) >= 30_000_000 and max(found) < 8_000_000


def test_a_worker_hands_on_few_lines_at_a_time():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as out:
        out.writestr("X-aggTrades-2024-01-01.csv", "1,2,3,4,5,6,True,True\n" * 100_000)
    landed = {"path": ["a"], "symbol": ["X"], "day": ["2024-01-01"], "content": [buffer.getvalue()]}
    handed_on = list(archives._unpacker(False)(iter([pa.RecordBatch.from_pydict(landed)])))
    assert sum(batch.num_rows for batch in handed_on) == 100_001
    assert max(batch.num_rows for batch in handed_on) <= 10_000


def test_looking_at_a_new_target_starts_no_python_workers(spark, capsys):
    days = written_days(spark, fresh_location(spark, "never-written"))
    assert days.schema.names == ["symbol", "day_text"] and days.isEmpty()
    days.explain()
    plan = capsys.readouterr().out
    # A table made from a Python list is read back by Python workers, as a scan of an RDD.
    assert "Physical Plan" in plan and "ExistingRDD" not in plan
