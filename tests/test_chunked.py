"""Chunked per-key computations equal a plain per-key computation, across chunk borders and ties."""

import datetime as dt
import random
import re
from collections import defaultdict

from streamweave.operators.chunked import gap_sessions, running_totals, trailing_window
from streamweave.operators.ordered import offset_gaps

HOUR = dt.timedelta(hours=1)


def _rows(seed=3):
    rng = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    rows = []
    # One busy key spanning many days (a hot group), a few small keys, and ties in time.
    for i in range(400):
        rows.append(("hot", f"h{i:04d}", base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 30)), rng.randrange(-50, 100)))
    for k in range(5):
        t = base + dt.timedelta(days=k)
        for i in range(6):
            rows.append((f"k{k}", f"k{k}-{i}", t + dt.timedelta(minutes=20 * i * (1 + i % 2)), i + 1))
    rows.append(("k0", "k0-tie", rows[-30][2], 5))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "key string, id string, ts timestamp, v long")


def test_running_totals_match_plain_scan(spark):
    rows = _rows()
    got = {r.id: (r.seq, r.running) for r in running_totals(_frame(spark, rows), "key", ["ts", "id"], "v").collect()}
    by_key = defaultdict(list)
    for key, i, ts, v in rows:
        by_key[key].append((ts, i, v))
    for key, items in by_key.items():
        total = 0
        for n, (ts, i, v) in enumerate(sorted(items), start=1):
            total += v
            assert got[i] == (n, total)


def test_trailing_window_matches_brute_force(spark):
    rows = _rows()
    width = dt.timedelta(days=7)
    got = {r.id: (r.window_count, r.window_amount) for r in trailing_window(
        _frame(spark, rows), "key", "ts", "v", int(width.total_seconds() * 1e6)).collect()}
    for key, i, ts, v in rows:
        inside = [w for k, _, t, w in rows if k == key and ts - width < t <= ts]
        assert got[i] == (len(inside), sum(inside))


def test_a_trailing_window_reads_no_row_once_per_window(spark, capsys):
    """Totals that run on from the start are linear; a frame that slides adds up its rows anew for each row."""
    trailing_window(_frame(spark, _rows()), "key", "ts", "v", 7 * 86_400_000_000).explain()
    frames = re.findall(r"specifiedwindowframe\(\w+, ([^,]+),", capsys.readouterr().out)
    assert frames and set(frames) == {"unboundedpreceding$()"}


def test_gap_sessions_match_brute_force(spark):
    rows = _rows()
    gap = dt.timedelta(minutes=30)
    got = {(r.key, r.session_start): (r.session_end, r.tx_count, r.amount_total)
           for r in gap_sessions(_frame(spark, rows), "key", "ts", "v", int(gap.total_seconds() * 1e6)).collect()}
    expected = {}
    by_key = defaultdict(list)
    for key, _, ts, v in rows:
        by_key[key].append((ts, v))
    for key, items in by_key.items():
        items.sort()
        start, last, n, total = None, None, 0, 0
        for ts, v in items:
            if last is None or ts - last > gap:
                if start is not None:
                    expected[(key, start)] = (last, n, total)
                start, n, total = ts, 0, 0
            last, n, total = ts, n + 1, total + v
        expected[(key, start)] = (last, n, total)
    assert got == expected


def test_offset_gaps_across_blocks(spark):
    offsets = [0, 1, 2, 5, 9, 10, 30, 31, 64, 100]
    df = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long")
    got = sorted((r.gap_start, r.gap_end, r.missing) for r in offset_gaps(df, ["topic", "partition"], block_size=8).collect())
    present = set(offsets)
    expected, o = [], min(offsets)
    while o < max(offsets):
        if o not in present:
            end = o
            while end + 1 not in present:
                end += 1
            expected.append((o, end, end - o + 1))
            o = end
        o += 1
    assert got == expected
