"""Runnable per-match reports over a folder of stored tables and landed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import normalize, reports
from matchlens.operators import selection as sel
from matchlens.session import use_utc, written
from matchlens.sources import constants as const
from matchlens.sources import details as det
from matchlens.sources.tables import Tables

DEFAULT_CHAT_PATTERN = "gg"

# What inventories, skills and purchases need of a document's players.
_BUILD_FIELDS = ("player_slot", "hero_id", "account_id", "ability_upgrades", "ability_upgrades_arr", "purchase_log",
                 "item_neutral", *(f"item_{i}" for i in range(6)), *(f"backpack_{i}" for i in range(3)))
_EVENT_FIELDS = ("picks_bans", "objectives", "chat", "teamfights")


class _Docs:
    """The newest parsed document of each match and the views built on it, for one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        use_utc(spark)
        self.t = Tables(spark, base_dir)
        self.latest = det.latest_parsed(det.landed_documents(self.t.detail_docs))
        self.players = det.doc_players(self.latest)

    def write_builds(self, events: tuple[str, ...] = ()) -> _Docs:
        """Parse the documents once, and let all that follows read the few fields kept of them."""
        players = F.transform("doc.players", lambda p: F.struct(*[p[f].alias(f) for f in _BUILD_FIELDS]))
        self.latest = written(self.latest.select("match_id", F.struct(
            players.alias("players"), *[F.col(f"doc.{e}").alias(e) for e in events]).alias("doc")), "builds")
        self.players = det.doc_players(self.latest)
        return self

    @property
    def heroes(self) -> DataFrame:
        return const.hero_catalog(self.t.game_constants)

    @property
    def items(self) -> DataFrame:
        return const.item_catalog(self.t.game_constants)

    def item_rows(self) -> DataFrame:
        return normalize.detail_items(self.players)

    def timed_item_rows(self) -> DataFrame:
        return reports.purchase_times(self.item_rows(), reports.first_purchases(self.players, self.items))


def inventory_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each seat's final inventory as 6 active, 3 backpack and 1 neutral slot."""
    d = _Docs(spark, base_dir).write_builds()
    return reports.inventory_layout(d.players, d.item_rows(), d.items)


def purchase_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final-inventory rows with the first purchase time of each item."""
    return _Docs(spark, base_dir).write_builds().timed_item_rows()


def player_builds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seat: skill order and timed purchases; per match whether any build data exists."""
    d = _Docs(spark, base_dir).write_builds()
    return reports.player_builds(normalize.detail_abilities(d.players), d.timed_item_rows())


def draft_by_side(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match and side: ordered picks and bans."""
    return reports.draft_by_side(normalize.detail_draft(_Docs(spark, base_dir).latest))


def objective_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled objective events placed on their match's timeline."""
    d = _Docs(spark, base_dir)
    return reports.objective_timeline(normalize.detail_objectives(d.latest), d.t.game_matches)


def lane_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three labelled lane results per tagged match."""
    return reports.lane_outcomes(Tables(spark, base_dir).game_matches)


LANE_OUTCOMES_SQL = """
WITH m AS (
  SELECT * FROM game_matches
  WHERE coalesce(top_lane_outcome, '') <> '' OR coalesce(mid_lane_outcome, '') <> ''
     OR coalesce(bot_lane_outcome, '') <> ''
), l AS (
  SELECT match_id, 'Top' AS lane, top_lane_outcome AS outcome FROM m
  UNION ALL SELECT match_id, 'Mid', mid_lane_outcome FROM m
  UNION ALL SELECT match_id, 'Bot', bot_lane_outcome FROM m
)
SELECT match_id, lane, outcome,
  CASE WHEN outcome IS NULL OR outcome = '' THEN '—'
       WHEN contains(lower(outcome), 'radiant') THEN
         CASE WHEN contains(lower(outcome), 'stomp') THEN 'Radiant stomp' ELSE 'Radiant won' END
       WHEN contains(lower(outcome), 'dire') THEN
         CASE WHEN contains(lower(outcome), 'stomp') THEN 'Dire stomp' ELSE 'Dire won' END
       WHEN lower(outcome) IN ('tie', 'none') THEN 'Draw'
       ELSE replace(lower(outcome), '_', ' ') END AS label
FROM l
"""


def chat_transcript(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each chat message as a transcript line with speaker and side."""
    d = _Docs(spark, base_dir)
    return reports.chat_transcript(normalize.detail_chat(d.latest), d.t.match_players, d.heroes)


def chat_search(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_CHAT_PATTERN) -> DataFrame:
    """Chat lines containing ``pattern`` in each tracked account's matches."""
    d = _Docs(spark, base_dir)
    return reports.chat_search(normalize.detail_chat(d.latest), d.t.match_players, d.t.players, pattern)


def kill_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kills by killer and victim hero over all parsed matches."""
    d = _Docs(spark, base_dir)
    return reports.kill_matrix(d.players, d.heroes)


def scoreboard_report(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None) -> DataFrame:
    """Display-ready rows for every seat (anonymous ones included) of each selected match."""
    d = _Docs(spark, base_dir)
    picked = sel.select_matches(d.t.match_players, d.t.game_matches, flt).select("match_id").distinct()
    seats = d.t.match_players.join(picked, "match_id", "left_semi")
    return reports.scoreboard_report(seats, d.t.game_matches, d.heroes, reports.kills_by_seat(d.players, d.heroes))


def match_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested document per stored match with its seats and event logs.

    Six child tables read the newest documents, so those are parsed once.
    """
    d = _Docs(spark, base_dir).write_builds(_EVENT_FIELDS)
    latest = d.latest
    return reports.match_documents(
        d.t.game_matches, d.t.match_players, d.timed_item_rows(), normalize.detail_abilities(d.players),
        normalize.detail_draft(latest), normalize.detail_objectives(latest), normalize.detail_chat(latest),
        normalize.detail_teamfights(latest))


def fight_participation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seat: team fights it took part in, and its kills and deaths there."""
    d = _Docs(spark, base_dir)
    return reports.fight_participation(d.latest, d.heroes)
