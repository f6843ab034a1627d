"""Property checks: labels equal a brute-force evaluation of the rule on random series."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlelake.operators import cleaning, labels

from .test_candles import LANDED

START = 1704153600000 - 90 * 60_000  # 22:30 UTC, so series cross midnight
CLOSES = st.one_of(st.none(), st.just(0.0), st.floats(min_value=-50, max_value=500, allow_nan=False))


def brute_force(rows, horizon):
    """Rule applied directly: first copy per time wins, exact time lookup, safe return."""
    kept = {}
    for symbol, minute, close in rows:
        kept.setdefault((symbol, minute), close)
    out = {}
    for (symbol, minute), c in kept.items():
        values = []
        for h in range(1, horizon + 1):
            f = kept.get((symbol, minute + h), None)
            if c is None or c == 0 or f is None:
                values.append(0.0)
                continue
            r = (f - c) / c
            values.append(float(np.float32(r)) if np.isfinite(r) else 0.0)
        out[(symbol, minute)] = values
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.sampled_from(["AAA", "BBB"]), st.integers(min_value=0, max_value=200), CLOSES),
        min_size=1,
        max_size=60,
    ),
    st.sampled_from([1, 7, 120]),
)
def test_labels_match_brute_force(spark, rows, horizon):
    landed = []
    for i, (symbol, minute, close) in enumerate(rows):
        t = START + minute * 60_000
        day = dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc).date()
        landed.append(("typed", symbol, "1m", day, 1, i, t, False, close))
    df = spark.createDataFrame(landed, LANDED)
    got = {
        (r["symbol"], (r["open_time"] - START) // 60_000): [float(v) for v in r["returns"]]
        for r in labels.forward_returns(cleaning.clean_candles(df), horizon).collect()
    }
    assert got == brute_force(rows, horizon)
