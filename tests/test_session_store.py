"""Sessions kept up to date against all sessions made at once, on made-up matches."""

from __future__ import annotations

import datetime as dt
import os
import random

from matchlens.streaming.digests import END_OF_TIME, SessionStore, digests_of

T0 = dt.datetime(2024, 4, 1)
SEAT = ("me_account_id long, match_id long, player_slot int, start_time timestamp, duration int, won boolean, hero_id int, "
        "is_radiant boolean")


def test_late_matches_change_the_sessions_they_touch_only(spark, scratch_dir):
    draw = random.Random(8)
    seats = [(draw.choice([1, 1, 2]), m, 0, T0 + dt.timedelta(minutes=draw.randrange(40_000)), draw.choice([None, 1200, 3000]),
              draw.choice([True, False, None]), draw.randrange(4), True) for m in range(500)]
    store = SessionStore(spark, os.path.join(scratch_dir, "store"), 30)
    rows = lambda df: sorted(map(tuple, df.collect()))
    for upto, part in ((400, seats[:400]), (400, seats[300:400]), (440, seats[400:440]), (500, seats[440:])):
        store.add(spark.createDataFrame(part, SEAT))
        assert rows(store.sessions()) == rows(digests_of(spark.createDataFrame(seats[:upto], SEAT), 30, END_OF_TIME))
    changes = spark.read.parquet(os.path.join(scratch_dir, "store", "changes"))
    sizes = {r["_change"]: r["count"] for r in changes.groupBy("_change").count().collect()}
    assert sorted(sizes) == [1, 2, 3] and sizes[2] < 100 < sizes[1]  # the repeated seats changed nothing
