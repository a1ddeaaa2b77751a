"""The trend score on hand-built bucket series."""

import datetime as dt

import pytest

from jobpulse.operators import trend

T0 = dt.datetime(2025, 3, 10, 12, 0, 0)

# (history counts oldest first, current, k, cur, probability, sd, up, pct)
CASES = [
    ([5] * 19, 5, 0, 0, 0.509804, 0.069324, 1, 50),
    ([0] * 19, 3, 0, 1, 0.490196, 0.069324, 0, 49),
    ([10] + [2] * 18, 2, 1, 0, 0.950658, 0.052529, 1, 95),
    ([10] + [2] * 18, 3, 1, 1, 0.888158, 0.076440, 1, 88),
    ([10] * 9 + [2] * 10, 2, 9, 0, 0.555921, 0.120507, 1, 55),
    ([10] * 9 + [2] * 10, 10, 9, 1, 0.493421, 0.121257, 0, 49),
    ([10] * 18 + [2], 2, 18, 0, 0.111842, 0.076440, 0, 11),
    ([10] * 18 + [2], 10, 18, 1, 0.049342, 0.052529, 0, 4),
]


def _series(spark, history, current):
    rows = [(T0 + dt.timedelta(seconds=5 * i), n) for i, n in enumerate(history) if n > 0]
    rows.append((T0 + dt.timedelta(seconds=5 * 19), current))
    # Spread the rows over more than one partition and shuffle their order.
    return spark.createDataFrame(list(reversed(rows)), "bucket_start timestamp, n bigint") \
        .repartition(3)


@pytest.mark.parametrize("history,current,k,cur,p,sd,up,pct", CASES)
def test_score(spark, history, current, k, cur, p, sd, up, pct):
    counts = _series(spark, history, current)
    last = T0 + dt.timedelta(seconds=95)
    base = {r.bucket_start: r for r in trend.trend_baseline(counts).collect()}[last]
    assert (base.k, base.cur) == (k, cur)
    post = {r.bucket_start: r for r in trend.trend(counts).collect()}[last]
    assert round(post.probability, 6) == p
    assert round(post.sd, 6) == sd
    assert post.up == up
    states = spark.createDataFrame([("TX",), ("CA",)], "state string")
    board = trend.state_trend_board(trend.trend(counts), states).collect()
    assert {r.pct for r in board} == {pct}
    assert all(abs(r.red + r.green - 255.0) < 1e-9 and r.blue == 0.0 for r in board)


def test_trailing_and_deltas_invert(spark):
    rows = [(T0 + dt.timedelta(seconds=5 * i), (i * 7) % 5 + 1) for i in range(0, 60, 3)]
    counts = spark.createDataFrame(rows, "bucket_start timestamp, n bigint")
    trailing = {(r.bucket_start, r.horizon): r.n for r in trend.trailing_counts(counts).collect()}
    deltas = {(r.bucket_start, r.lag): r.n for r in trend.horizon_deltas(counts).collect()}
    by_time = dict(rows)
    for (b, h), n in trailing.items():
        assert n == sum(by_time.get(b - dt.timedelta(seconds=5 * j), 0) for j in range(h + 1))
        assert n == sum(deltas[(b, j)] for j in range(h + 1))
    assert len({b for b, _ in trailing}) == len(rows)


def test_message_format(spark):
    counts = _series(spark, [5] * 19, 5)
    msgs = {r.bucket_start: r.message for r in trend.trend_messages(trend.trend(counts)).collect()}
    assert msgs[T0 + dt.timedelta(seconds=95)] == "probability: 0.509803921569current count:5"
