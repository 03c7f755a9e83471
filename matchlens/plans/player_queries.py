"""Runnable player-centred queries over a folder of stored tables.

Each function takes a session and the folder that holds the tables
(``<name>.parquet``), applies its parameters and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over tables of
the same names, for checking the Spark plans against another engine.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import selection as sel
from matchlens.operators import stats
from matchlens.session import use_utc
from matchlens.sources.tables import Tables


def _selection(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None, **kw) -> DataFrame:
    use_utc(spark)
    t = Tables(spark, base_dir)
    return sel.select_matches(t.match_players, t.game_matches, flt, **kw)


def busiest_tracked_account(spark: SparkSession, base_dir: str) -> int | None:
    """The tracked account holding the most stored seats (smallest id on ties).

    Used as the pivot of account searches when none is given: it is the
    account the data set is kept for.
    """
    t = Tables(spark, base_dir)
    seats = t.match_players.join(stats.tracked_accounts(t.players), "account_id", "left_semi")
    row = (seats.groupBy("account_id").count()
           .orderBy(F.col("count").desc(), F.col("account_id").asc()).limit(1).collect())
    return int(row[0]["account_id"]) if row else None


# ------------------------------------------------------------------ selection

def match_selection(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None) -> DataFrame:
    """Every named account's selected seats with match data (41 columns)."""
    return _selection(spark, base_dir, flt)


MATCH_SELECTION_SQL = """
SELECT mp.account_id AS me_account_id, m.match_id, m.start_time, m.duration, m.game_mode, m.lobby_type,
       m.patch, m.radiant_win, m.avg_rank_tier, m.parse_status, m.region, m.analysis_outcome,
       m.top_lane_outcome, m.mid_lane_outcome, m.bot_lane_outcome,
       mp.player_slot, mp.account_id, mp.hero_id, mp.is_radiant, mp.kills, mp.deaths, mp.assists,
       mp.gpm, mp.xpm, mp.last_hits, mp.denies, mp.hero_damage, mp.tower_damage, mp.hero_healing,
       mp.net_worth, mp.level, mp.lane, mp.lane_role, mp.position, mp.facet_id, mp.party_id,
       mp.party_size, mp.leaver_status, mp.imp, mp.rank_tier,
       (mp.is_radiant = m.radiant_win) AS won
FROM match_players mp JOIN game_matches m ON m.match_id = mp.match_id
WHERE mp.account_id IS NOT NULL AND mp.account_id <> 0
"""


def co_presence_matches(spark: SparkSession, base_dir: str, with_accounts: Sequence[int] = (),
                        against_accounts: Sequence[int] = (),
                        flt: sel.MatchFilter | None = None) -> DataFrame:
    """Each player's matches with ALL of ``with_accounts`` on their side and ALL of ``against_accounts`` against."""
    f = (flt or sel.MatchFilter()).with_(with_accounts=tuple(with_accounts),
                                         against_accounts=tuple(against_accounts))
    return sel.presence_matches(_selection(spark, base_dir, f))


CO_PRESENCE_MATCHES_SQL = """
SELECT mp.account_id AS me_account_id, m.match_id, mp.is_radiant, (mp.is_radiant = m.radiant_win) AS won
FROM match_players mp JOIN game_matches m ON m.match_id = mp.match_id
WHERE mp.account_id IS NOT NULL AND mp.account_id <> 0
"""


def hero_presence_matches(spark: SparkSession, base_dir: str, with_hero_ids: Sequence[int] = (),
                          against_hero_ids: Sequence[int] = (),
                          flt: sel.MatchFilter | None = None) -> DataFrame:
    """Each player's matches with ANY of ``with_hero_ids`` as an ally and ANY of ``against_hero_ids`` as an enemy."""
    f = (flt or sel.MatchFilter()).with_(with_hero_ids=tuple(with_hero_ids),
                                         against_hero_ids=tuple(against_hero_ids))
    return sel.presence_matches(_selection(spark, base_dir, f))


HERO_PRESENCE_MATCHES_SQL = CO_PRESENCE_MATCHES_SQL


def match_page(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None,
               order_by: str = "start_time", order_dir: str = "desc", limit: int = 100,
               offset: int = 0) -> DataFrame:
    """One sorted page of each player's selection, with its place ``pos``."""
    return sel.match_page(_selection(spark, base_dir, flt), order_by, order_dir, limit, offset)


MATCH_PAGE_SQL = f"""
SELECT * FROM (
  SELECT s.*, row_number() OVER (PARTITION BY me_account_id
                                 ORDER BY start_time DESC NULLS LAST, match_id ASC) AS pos
  FROM ({MATCH_SELECTION_SQL}) s
) WHERE pos <= 100
"""


# ------------------------------------------------------------------ statistics

def match_summary(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None) -> DataFrame:
    """Per player: matches, wins, losses, win rate, averages, first and last match."""
    f = flt or sel.MatchFilter()
    pinned = int(f.accounts[0]) if f.accounts is not None and len(set(f.accounts)) == 1 else None
    return stats.match_summary(_selection(spark, base_dir, f), pinned)


MATCH_SUMMARY_SQL = f"""
SELECT me_account_id, count(*) AS matches,
       CAST(sum(CASE WHEN won THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       count(*) - CAST(sum(CASE WHEN won THEN 1 ELSE 0 END) AS BIGINT) AS losses,
       sum(CASE WHEN won THEN 1 ELSE 0 END) / count(*) AS winrate,
       avg(kills::DOUBLE) AS avg_kills, avg(deaths::DOUBLE) AS avg_deaths, avg(assists::DOUBLE) AS avg_assists,
       avg(gpm::DOUBLE) AS avg_gpm, avg(xpm::DOUBLE) AS avg_xpm, avg(imp::DOUBLE) AS avg_imp,
       min(start_time) AS first_match, max(start_time) AS last_match
FROM ({MATCH_SELECTION_SQL}) s
GROUP BY me_account_id
"""


def hero_stats(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None,
               limit: int | None = 50) -> DataFrame:
    """Per player and own hero: games, wins, win rate and averages; each player's top ``limit`` heroes."""
    return stats.hero_stats(_selection(spark, base_dir, flt), limit)


HERO_STATS_SQL = f"""
SELECT * FROM (
  SELECT me_account_id, hero_id,
         CAST(row_number() OVER (PARTITION BY me_account_id ORDER BY count(*) DESC, hero_id ASC NULLS LAST) AS INTEGER) AS rank,
         count(*) AS games, CAST(sum(CASE WHEN won THEN 1 ELSE 0 END) AS BIGINT) AS wins,
         sum(CASE WHEN won THEN 1 ELSE 0 END) / count(*) AS winrate,
         avg(kills::DOUBLE) AS avg_kills, avg(deaths::DOUBLE) AS avg_deaths, avg(assists::DOUBLE) AS avg_assists,
         avg(gpm::DOUBLE) AS avg_gpm, avg(xpm::DOUBLE) AS avg_xpm, avg(imp::DOUBLE) AS avg_imp
  FROM ({MATCH_SELECTION_SQL}) s
  GROUP BY me_account_id, hero_id
) WHERE rank <= 50
"""


def top_heroes(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None, k: int = 6) -> DataFrame:
    """Each player's ``k`` most played heroes with a banded win rate."""
    return stats.top_heroes(_selection(spark, base_dir, flt), k)


TOP_HEROES_SQL = f"""
SELECT me_account_id, hero_id, rank, games, wins, winrate,
       CASE WHEN winrate >= 0.52 THEN 'high' WHEN winrate < 0.48 THEN 'low' ELSE 'mid' END AS band
FROM ({HERO_STATS_SQL}) h WHERE rank <= 6
"""


def teammate_stats(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None,
                   min_games: int = 3, limit: int = 30) -> DataFrame:
    """Per player, the named accounts most often on their team, with record, tracked flag and band."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    s = sel.select_matches(t.match_players, t.game_matches, flt, keep_roster=True)
    return stats.teammate_stats(s, t.players, min_games, limit)


TEAMMATE_STATS_SQL = f"""
WITH s AS ({MATCH_SELECTION_SQL}),
pairs AS (
  SELECT s.me_account_id, o.account_id, s.won
  FROM s JOIN match_players o
    ON o.match_id = s.match_id AND o.is_radiant = s.is_radiant
   AND o.account_id IS NOT NULL AND o.account_id <> 0 AND o.account_id <> s.me_account_id
),
g AS (
  SELECT me_account_id, account_id, count(*) AS games,
         CAST(sum(CASE WHEN won THEN 1 ELSE 0 END) AS BIGINT) AS wins
  FROM pairs GROUP BY ALL HAVING count(*) >= 3
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY me_account_id ORDER BY games DESC, account_id) AS INTEGER) AS rank
  FROM g
)
SELECT r.me_account_id, r.account_id, r.rank, r.games, r.wins, r.wins / r.games AS winrate,
       coalesce((SELECT bool_or(coalesce(p.is_tracked, false)) FROM players p WHERE p.account_id = r.account_id), false) AS tracked,
       CASE WHEN r.wins / r.games > 0.52 THEN 'high' WHEN r.wins / r.games < 0.48 THEN 'low' ELSE 'mid' END AS band
FROM r WHERE rank <= 30
"""


def daily_activity(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None,
                   as_of=stats.DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    """Per player and UTC day: games and wins over the ``days`` before ``as_of`` (and after)."""
    return stats.daily_activity(_selection(spark, base_dir, flt), as_of, days)


DAILY_ACTIVITY_SQL = f"""
SELECT me_account_id, CAST(timezone('UTC', start_time) AS DATE) AS day, count(*) AS games,
       CAST(sum(CASE WHEN won THEN 1 ELSE 0 END) AS BIGINT) AS wins
FROM ({MATCH_SELECTION_SQL}) s
WHERE start_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 180 DAY
GROUP BY ALL
"""


def activity_calendar(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None,
                      as_of=stats.DEFAULT_AS_OF) -> DataFrame:
    """Per player, the zero-filled 20-week activity grid."""
    return stats.activity_calendar(_selection(spark, base_dir, flt), as_of)


def activity_intensity(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None,
                       as_of=stats.DEFAULT_AS_OF) -> DataFrame:
    """Per player, games per day over the activity grid and its label."""
    return stats.activity_intensity(stats.activity_calendar(_selection(spark, base_dir, flt), as_of))


def team_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match and side: total kills and whether it won."""
    t = Tables(spark, base_dir)
    return stats.team_scores(t.match_players, t.game_matches)


TEAM_SCORES_SQL = """
SELECT mp.match_id, coalesce(mp.is_radiant, false) AS is_radiant,
       CAST(sum(coalesce(mp.kills, 0)) AS BIGINT) AS kills,
       (coalesce(mp.is_radiant, false) = any_value(m.radiant_win)) AS won
FROM match_players mp JOIN game_matches m ON m.match_id = mp.match_id
GROUP BY mp.match_id, coalesce(mp.is_radiant, false)
"""


def winrate_by_time(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None) -> DataFrame:
    """Per player: record by UTC hour of day and by weekday."""
    return stats.winrate_by_time(_selection(spark, base_dir, flt))


WINRATE_BY_TIME_SQL = f"""
WITH s AS (SELECT * FROM ({MATCH_SELECTION_SQL}) x WHERE start_time IS NOT NULL),
d AS (
  SELECT me_account_id, 'hour' AS dimension, CAST(hour(timezone('UTC', start_time)) AS INTEGER) AS value, won FROM s
  UNION ALL
  SELECT me_account_id, 'weekday', CAST(isodow(timezone('UTC', start_time)) AS INTEGER), won FROM s
)
SELECT me_account_id, dimension, value, count(*) AS games,
       CAST(sum(CASE WHEN won THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       sum(CASE WHEN won THEN 1 ELSE 0 END) / count(*) AS winrate
FROM d GROUP BY ALL
"""


def saved_view_summaries(spark: SparkSession, base_dir: str,
                         views: Mapping[str, sel.MatchFilter] | None = None) -> DataFrame:
    """The match summary of each named saved filter, per player, in one job."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    return stats.evaluate_views(t.match_players, t.game_matches, views)


SAVED_VIEW_SUMMARIES_SQL = f"""
WITH s AS ({MATCH_SELECTION_SQL}),
v AS (
  SELECT 'all' AS view, * FROM s
  UNION ALL SELECT 'turbo', * FROM s WHERE game_mode = 23
  UNION ALL SELECT 'ranked', * FROM s WHERE lobby_type = 7
  UNION ALL SELECT 'parsed', * FROM s WHERE parse_status = 'parsed'
)
SELECT view, me_account_id, count(*) AS matches,
       CAST(sum(CASE WHEN won THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       count(*) - CAST(sum(CASE WHEN won THEN 1 ELSE 0 END) AS BIGINT) AS losses,
       sum(CASE WHEN won THEN 1 ELSE 0 END) / count(*) AS winrate,
       avg(kills::DOUBLE) AS avg_kills, avg(deaths::DOUBLE) AS avg_deaths, avg(assists::DOUBLE) AS avg_assists,
       avg(gpm::DOUBLE) AS avg_gpm, avg(xpm::DOUBLE) AS avg_xpm, avg(imp::DOUBLE) AS avg_imp,
       min(start_time) AS first_match, max(start_time) AS last_match
FROM v GROUP BY view, me_account_id
"""


def dataset_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: stored matches, parsed matches, tracked players."""
    t = Tables(spark, base_dir)
    return stats.dataset_counts(t.game_matches, t.players)


DATASET_COUNTS_SQL = """
SELECT (SELECT count(*) FROM game_matches) AS matches,
       (SELECT count(*) FROM game_matches WHERE parse_status = 'parsed') AS parsed,
       (SELECT count(*) FROM players WHERE is_tracked) AS tracked_players
"""


def shared_matches(spark: SparkSession, base_dir: str, accounts: Sequence[int] | None = None) -> DataFrame:
    """Every seat of the matches each pivot account played; pivots default to the tracked accounts."""
    t = Tables(spark, base_dir)
    if accounts is None:
        pivots = stats.tracked_accounts(t.players)
    else:
        pivots = spark.createDataFrame([(int(a),) for a in accounts], "account_id bigint")
    return stats.shared_matches(t.match_players, pivots)


SHARED_MATCHES_SQL = """
WITH pm AS (
  SELECT DISTINCT mp.account_id AS pivot_account_id, mp.match_id
  FROM match_players mp
  WHERE mp.account_id IN (SELECT account_id FROM players WHERE is_tracked)
)
SELECT pm.pivot_account_id, s.match_id, s.player_slot, s.account_id, s.hero_id, s.is_radiant
FROM pm JOIN match_players s ON s.match_id = pm.match_id
"""


def account_frequency(spark: SparkSession, base_dir: str, min_matches: int = 1,
                      tracked: int | None = None) -> DataFrame:
    """Named accounts by stored seats, optionally only in matches shared with account ``tracked``."""
    t = Tables(spark, base_dir)
    return stats.account_frequency(t.match_players, t.players, min_matches, tracked)


ACCOUNT_FREQUENCY_SQL = """
SELECT mp.account_id, count(*) AS match_count,
       coalesce((SELECT bool_or(coalesce(p.is_tracked, false)) FROM players p WHERE p.account_id = mp.account_id), false) AS tracked
FROM match_players mp
WHERE mp.account_id IS NOT NULL AND mp.account_id <> 0
GROUP BY mp.account_id
"""


def account_search(spark: SparkSession, base_dir: str, pivot: int | None = None, query: str = "",
                   tracked_only: bool = False) -> DataFrame:
    """Accounts met with ``pivot`` whose id contains ``query`` (pivot defaults to the busiest tracked account)."""
    if pivot is None:
        pivot = busiest_tracked_account(spark, base_dir)
    t = Tables(spark, base_dir)
    if pivot is None:
        return stats.account_frequency(t.match_players, t.players).limit(0)
    return stats.account_search(t.match_players, t.players, pivot, query, tracked_only)
