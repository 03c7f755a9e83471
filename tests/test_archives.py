"""Archive of documents, monthly item timings and team fights, on documents made up for the tests."""

from __future__ import annotations

import bisect
import datetime as dt
import json
import math
import os
import random

import pytest

from matchlens import schemas
from matchlens.operators import normalize, reports
from matchlens.plans import archive_queries
from matchlens.sources import details as det
from matchlens.sources.tables import table_path

T0 = dt.datetime(2024, 6, 1)


def land(spark, base, *rows):
    """Append landed documents: hour of arrival, match and content."""
    landed = [(T0 + dt.timedelta(hours=hour), m, True, text if text is None or isinstance(text, str) else json.dumps(text))
              for hour, m, text in rows]
    spark.createDataFrame(landed, schemas.DETAIL_DOCS).write.mode("append").parquet(table_path(base, "detail_docs"))


def when(year, month, day=3):
    return int(dt.datetime(year, month, day, tzinfo=dt.timezone.utc).timestamp())


def test_archive_keeps_the_latest_document_for_good(spark, scratch_dir):
    base, archive = os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "archive")

    def run(source):
        found = archive_queries.detail_archive_job(spark, source, archive)
        return {r["match_id"]: (r["month"], json.loads(r["payload"])["duration"]) for r in found.collect()}

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(archive) for f in names if f.startswith("part-")}

    doc = lambda m, month, duration, **more: {"match_id": m, "version": 1, "start_time": month and when(2024, month), "duration": duration} | more
    land(spark, base, (1, 1, doc(1, 1, 10)), (2, 2, doc(2, 2, 20)), (3, 3, doc(3, None, 30)), (4, 2, None),
         (5, 2, doc(2, 2, 99, version=None)), (6, 1, "{broken"))
    assert run(base) == {1: ("2024-01", 10), 2: ("2024-02", 20), 3: (None, 30)}
    before = files()
    assert run(base) == {1: ("2024-01", 10), 2: ("2024-02", 20), 3: (None, 30)} and files() == before
    # The source has dropped match 1; match 2 moves to March; an older document of match 3 changes nothing.
    later = os.path.join(scratch_dir, "later")
    land(spark, later, (9, 2, doc(2, 3, 21)), (2, 3, doc(3, 5, 31)))
    assert run(later) == {1: ("2024-01", 10), 2: ("2024-03", 21), 3: (None, 30)}
    assert before < files() and all("month=2024-03" in f for f in files() - before)


def test_archive_alone_gives_the_same_child_rows(spark, sf0001):
    landed = spark.read.schema(schemas.DETAIL_DOCS).parquet(table_path(sf0001, "detail_docs"))
    archive = archive_queries.detail_archive_job(spark, sf0001).selectExpr("fetched_at", "match_id", "true AS parse_accepted", "payload")
    items = lambda docs: normalize.detail_items(det.doc_players(det.latest_parsed(det.landed_documents(docs))))
    a, b = items(archive), items(landed)
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trends_of_any_span_come_from_monthly_summaries(spark, scratch_dir):
    base, store = os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "store")
    constants = json.dumps({"blink": {"id": 1}, "boots": {"id": 2}})
    spark.createDataFrame([(T0, "items", constants)], schemas.GAME_CONSTANTS).write.parquet(table_path(base, "game_constants"))
    draw, bought = random.Random(2), []

    def matches(first, n, month):
        for m in range(first, first + n):
            mode, players = draw.choice([22, 23]), []
            for slot in range(3):
                times = {key: int(draw.gammavariate(4, 200)) for key in ("blink", "item_boots") if draw.random() < 0.8}
                bought.extend((1 if key == "blink" else 2, "turbo" if mode == 23 else "other", month, t) for key, t in times.items())
                log = [{"time": t + late, "key": key} for key, t in times.items() for late in (50, 0)]
                players.append({"player_slot": slot, "purchase_log": log})
            yield 1, m, {"match_id": m, "version": 1, "start_time": when(*month), "game_mode": mode, "players": players}

    def check(found, span):
        got = {(r["item_id"], r["mode"], r["month"]): r for r in found.collect()}
        assert set(got) == {(i, mode, f"{y}-{m:02}") for i, mode, (y, m), _ in bought}
        for (item, mode, month), row in got.items():
            end = int(month[:4]) * 12 + int(month[5:])
            times = sorted(t for i, o, (y, m), t in bought if (i, o) == (item, mode) and end - span < y * 12 + m <= end)
            assert row["n"] == len(times)
            for q, value in ((0.5, row["p50"]), (0.9, row["p90"])):
                low, high, rank = bisect.bisect_left(times, value) + 1, bisect.bisect(times, value), math.ceil(q * len(times))
                assert high >= low and low - 0.02 * len(times) - 1 <= rank <= high + 0.02 * len(times) + 1

    land(spark, base, *matches(0, 400, (2023, 11)), *matches(400, 3, (2023, 12)), *matches(500, 700, (2024, 2)))
    check(archive_queries.item_timing_trends(spark, base, store=store), 3)
    check(archive_queries.stored_timing_trends(spark, store, 1), 1)
    check(archive_queries.stored_timing_trends(spark, store, 12), 12)
    land(spark, base, *matches(2000, 5, (2024, 2)))
    check(archive_queries.item_timing_trends(spark, base, span=2, store=store), 2)
    versions = spark.read.parquet(os.path.join(store, "summaries")).select("month", "version").distinct().collect()
    assert {r["month"] for r in versions if r["version"] == 2} == {"2024-02"}


@pytest.fixture()
def fights(spark):
    heroes = spark.createDataFrame([(1, "axe"), (2, "bane"), (3, None)], "hero_id int, name string")

    def run(document):
        row = (T0, 1, True, json.dumps({"match_id": 1, "version": 1} | document))
        latest = det.latest_parsed(det.landed_documents(spark.createDataFrame([row], schemas.DETAIL_DOCS)))
        return {r["player_slot"]: tuple(r)[2:] for r in reports.fight_participation(latest, heroes).collect()}

    return run


def test_fights_count_kills_and_deaths_once(fights):
    kill = lambda time, key: {"time": time, "key": key}
    players = [{"player_slot": 0, "hero_id": 1, "kills_log": [kill(15, "bane"), kill(15, "bane"), kill(99, "bane"), kill(None, "bane")]},
               {"player_slot": 1, "hero_id": 2}, {"player_slot": 2, "hero_id": 3, "kills_log": [kill(30, None), kill(30, "axe")]},
               {"player_slot": 128, "hero_id": 2, "kills_log": [kill(40, "axe")]}, {"player_slot": 129, "hero_id": None}]
    spans = [(10, 20), (15, 30), (10, 20), (40, 40), (None, 50), (60, None)]
    found = fights({"players": players, "teamfights": [{"start": a, "end": b} for a, b in spans]})
    assert found == {0: (3, 3, 2, 1, 1.0), 1: (3, 0, 0, 0, 0.0), 2: (3, 1, 2, 0, 1 / 3), 128: (3, 3, 1, 2, 1.0), 129: (3, 0, 0, 0, 0.0)}
    assert fights({"players": players[:1]}) == {0: (0, 0, 0, 0, None)}
