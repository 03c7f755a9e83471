"""Play sessions and loss streaks against a plain Python walk over the same small rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from matchlens.operators import sequences

GAP = 45


def _rows(seed: int = 7):
    rnd = random.Random(seed)
    rows, mid = [], 0
    for me in (1, 2, 3):
        t = dt.datetime(2024, 1, 1)
        for _ in range(120):
            # Gaps from minutes to days, so sessions cross week boundaries.
            t += dt.timedelta(minutes=rnd.choice([5, 20, 44, 45, 46, 90, 600, 3000, 10080]))
            mid += 1
            won = rnd.choice([True, False, False, None])
            dur = rnd.choice([None, 600, 1800, 2700])
            rows.append((me, mid, t, dur, won, 1))
    rows.append((1, 10_000, None, 100, True, 1))  # no start time: left out
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(
        rows, "me_account_id bigint, match_id bigint, start_time timestamp, duration int, won boolean, hero_id int")


def _walk(rows):
    by_me = defaultdict(list)
    for me, mid, t, dur, won, _ in rows:
        if t is not None:
            by_me[me].append((t, mid, dur or 0, won))
    return {me: sorted(v) for me, v in by_me.items()}


def test_sessions_match_a_plain_walk(spark):
    rows = _rows()
    want = Counter()
    for me, seq in _walk(rows).items():
        latest_end, length = None, 0
        lengths = []
        for t, _, dur, _ in seq:
            if latest_end is None or t >= latest_end + dt.timedelta(minutes=GAP):
                if length:
                    lengths.append(length)
                length = 0
            length += 1
            end = t + dt.timedelta(seconds=dur)
            latest_end = end if latest_end is None else max(latest_end, end)
        lengths.append(length)
        for n in lengths:
            want[(me, n)] += 1
    got = sequences.session_lengths(sequences.sessionize(_frame(spark, rows), GAP, inclusive_gap=True))
    assert {(r.me_account_id, r.length): r.sessions for r in got.collect()} == dict(want)


def test_loss_streaks_match_a_plain_walk(spark):
    rows = _rows(11)
    want = {}
    for me, seq in _walk(rows).items():
        run = 0
        for t, mid, _, won in seq:
            want[mid] = run
            run = run + 1 if won is False else 0
    got = sequences.loss_streaks(_frame(spark, rows)).select("match_id", "streak").collect()
    assert {r.match_id: r.streak for r in got} == want


def test_digest_tilt_matches_a_plain_walk(spark):
    rows = _rows(5)
    idle = 30
    want = {}
    for me, seq in _walk(rows).items():
        sessions, cur, latest_end = [], [], None
        for t, mid, dur, won in seq:
            if latest_end is not None and t > latest_end + dt.timedelta(minutes=idle):
                sessions.append(cur)
                cur = []
            cur.append((t, dur, won))
            end = t + dt.timedelta(seconds=dur)
            latest_end = end if latest_end is None else max(latest_end, end)
        sessions.append(cur)
        for ses in sessions:
            start = ses[0][0]
            end = max(t + dt.timedelta(seconds=d) for t, d, _ in ses)
            lost3 = len(ses) >= 3 and all(w is False for _, _, w in ses[-3:])
            want[(me, start)] = (len(ses), lost3 or (end - start) > dt.timedelta(hours=6))
    got = sequences.session_digest(sequences.sessionize(_frame(spark, rows), idle, inclusive_gap=False), idle,
                                   F.lit("2100-01-01").cast("timestamp"))
    assert {(r.me_account_id, r.session_start): (r.games, r.tilt) for r in got.collect()} == want
