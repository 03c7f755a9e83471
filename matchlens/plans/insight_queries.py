"""Runnable insight queries, archives and models over a folder of stored tables and landed documents."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import draft_records as drafts
from matchlens.operators import insights, models, normalize, reports, sequences
from matchlens.operators import selection as sel
from matchlens.session import new_run_dir, use_utc, written
from matchlens.sources import constants as const
from matchlens.sources import details as det
from matchlens.sources.tables import Tables, table_path


def _tables(spark: SparkSession, base_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, base_dir)


def _selection(t: Tables, flt: sel.MatchFilter | None, roster: bool = False) -> DataFrame:
    return sel.select_matches(t.match_players, t.game_matches, flt, keep_roster=roster)


def _doc_players(t: Tables) -> DataFrame:
    return det.doc_players(det.latest_parsed(det.landed_documents(t.detail_docs)))


def _first_purchases(t: Tables) -> DataFrame:
    return reports.first_purchases(_doc_players(t), const.item_catalog(t.game_constants))


# ---------------------------------------------------------------- filters

def build_filter_matches(spark: SparkSession, base_dir: str, item_ids: Sequence[int] = (),
                         ability_at_level: Sequence[tuple[int, int]] = (),
                         flt: sel.MatchFilter | None = None) -> DataFrame:
    """Each player's matches whose final build held ``item_ids`` and learned each (ability, level)."""
    t = _tables(spark, base_dir)
    players = _doc_players(t)
    return insights.build_filter(_selection(t, flt), normalize.detail_items(players),
                                 normalize.detail_abilities(players), item_ids, ability_at_level)


def performance_filter_matches(spark: SparkSession, base_dir: str, imp_gt: float = 0.0, no_leaver: bool = True,
                               flt: sel.MatchFilter | None = None) -> DataFrame:
    """Each player's matches with impact above ``imp_gt`` and, by default, no leaver."""
    t = _tables(spark, base_dir)
    return insights.performance_filter(_selection(t, flt), t.match_players, imp_gt, no_leaver)


# ---------------------------------------------------------------- records

def hero_splits(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None) -> DataFrame:
    """Per player: record by own, allied and enemy heroes."""
    return insights.hero_splits(_selection(_tables(spark, base_dir), flt, roster=True))


def party_stacks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every set of named accounts that queued together, with its record."""
    t = _tables(spark, base_dir)
    return insights.party_stacks(t.match_players, t.game_matches)


def similar_drafts(spark: SparkSession, base_dir: str, ally_heroes: Sequence[int] = (),
                   enemy_heroes: Sequence[int] = (), k: int = 20,
                   flt: sel.MatchFilter | None = None) -> DataFrame:
    """Each player's ``k`` past matches most similar to a draft."""
    return insights.similar_drafts(_selection(_tables(spark, base_dir), flt, roster=True),
                                   ally_heroes, enemy_heroes, k)


def draft_records(spark: SparkSession, base_dir: str, min_similarity: float = 0.25,
                  flt: sel.MatchFilter | None = None) -> DataFrame:
    """For every match of every player, the record in their earlier matches with a similar draft."""
    t = _tables(spark, base_dir)
    return drafts.draft_records(_selection(t, flt), t.match_players, min_similarity)


def adjusted_winrates(spark: SparkSession, base_dir: str, prior: float = 10.0,
                      flt: sel.MatchFilter | None = None) -> DataFrame:
    """Allies and opponents ranked by wins above expectation."""
    return insights.adjusted_winrates(_selection(_tables(spark, base_dir), flt, roster=True), prior)


def hero_synergy(spark: SparkSession, base_dir: str, prior: float = 10.0,
                 flt: sel.MatchFilter | None = None) -> DataFrame:
    """Per player, own and allied hero: smoothed rate and z-score against all players."""
    t = _tables(spark, base_dir)
    everyone = sel.with_roster(t.match_players.select(*sel.ROSTER_FIELDS, "match_id").join(
        t.game_matches.select("match_id", "radiant_win"), "match_id", "inner")).withColumn(
        "won", F.col("is_radiant") == F.col("radiant_win"))
    return insights.hero_synergy(_selection(t, flt, roster=True), everyone, prior)


def tagged_account_effect(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None) -> DataFrame:
    """Per tagging player: record with and without a muted or reported teammate."""
    t = _tables(spark, base_dir)
    return insights.tagged_account_effect(_selection(t, flt, roster=True), t.account_tags)


def lane_shift_by_patch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hero and patch: lane result shares and change from the previous patch."""
    t = _tables(spark, base_dir)
    return insights.lane_shift_by_patch(t.match_players, t.game_matches)


# --------------------------------------------------------------- sequences

def play_sessions(spark: SparkSession, base_dir: str, gap_minutes: float = 45,
                  flt: sel.MatchFilter | None = None) -> DataFrame:
    """Per player: win rate by play-session length (a gap of ``gap_minutes`` or more ends a session)."""
    s = _selection(_tables(spark, base_dir), flt)
    return sequences.session_lengths(sequences.sessionize(s, gap_minutes, inclusive_gap=True))


def winrate_after_losses(spark: SparkSession, base_dir: str, max_n: int = 5,
                         flt: sel.MatchFilter | None = None) -> DataFrame:
    """Per player and n: record in matches that follow at least n straight losses."""
    s = sequences.loss_streaks(_selection(_tables(spark, base_dir), flt))
    rows = s.where(F.col("streak") >= 1).select(
        "me_account_id", "won", F.explode(F.sequence(F.lit(1), F.least(F.col("streak"), F.lit(int(max_n))))).alias("n"))
    g = rows.groupBy("me_account_id", "n").agg(F.count(F.lit(1)).alias("games"),
                                               F.sum(F.when(F.col("won"), 1).otherwise(0)).cast("bigint").alias("wins"))
    return g.select("me_account_id", F.col("n").cast("int").alias("n"), "games", "wins",
                    (F.col("wins") / F.col("games")).cast("double").alias("winrate"))


# --------------------------------------------------------------- purchases

def item_timing_benchmarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, hero and item: exact p50/p90 first purchase time and each match's gap."""
    return insights.item_timing_benchmarks(_first_purchases(_tables(spark, base_dir)))


def approx_item_timings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hero and item: approximate p50/p90 first purchase time over all players."""
    return insights.approx_item_timings(_first_purchases(_tables(spark, base_dir)))


def item_curves_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turbo against other modes: cumulative buyer share per item and minute."""
    t = _tables(spark, base_dir)
    return insights.item_curves_by_mode(_first_purchases(t), t.game_matches)


def build_orders_by_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turbo against other modes: frequency of each three-item opening."""
    t = _tables(spark, base_dir)
    return insights.build_orders_by_mode(_first_purchases(t), t.game_matches)


def advantage_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match and minute: Radiant's net-worth and experience lead."""
    return insights.advantage_series(_doc_players(_tables(spark, base_dir)))


# ---------------------------------------------------------------- accounts

def linked_accounts(spark: SparkSession, base_dir: str, min_games: int = 3, max_rank_gap: int = 10) -> DataFrame:
    """Clusters of accounts that often queue together at similar rank."""
    return insights.linked_accounts(_tables(spark, base_dir).match_players, min_games, max_rank_gap)


def approx_distinct_opponents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: approximate number of distinct named opponents."""
    return insights.approx_distinct_opponents(_tables(spark, base_dir).match_players)


# ----------------------------------------------------------------- archive

def monthly_archive(spark: SparkSession, base_dir: str, months: Sequence[str] | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Write the match history partitioned by UTC month; returns the whole archive as stored.

    Without ``months`` the archive is replaced.  With ``months`` ('yyyy-MM', or
    None for matches without a start) only those are, also where one has no
    rows any more.
    """
    t = _tables(spark, base_dir)
    path = table_path(out_dir or new_run_dir(spark, "monthly_archive"), "match_archive")
    rows = t.game_matches.withColumn("month", F.date_format("start_time", "yyyy-MM"))
    if months is None:
        # Rebalancing gives a month as many files as its size needs.
        rows.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)
    for month in months or ():
        folder = f"{path}/month={'__HIVE_DEFAULT_PARTITION__' if month is None else month}"
        rows.where(F.col("month").eqNullSafe(F.lit(month))).drop("month").write.mode("overwrite").parquet(folder)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# ------------------------------------------------------------------ models

def impact_scores(spark: SparkSession, base_dir: str, l2: float = 0.0005) -> DataFrame:
    """Logistic win model on team shares of gold, experience and damage; each seat's contribution."""
    t = _tables(spark, base_dir)
    return models.impact_scores(models.impact_features(t.match_players, t.game_matches), l2)


def win_probability_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Radiant's win chance in every minute of every parsed match, from the leads up to it."""
    t = _tables(spark, base_dir)
    latest = det.latest_parsed(det.landed_documents(t.detail_docs))
    leads = F.transform("doc.players", lambda p: F.struct(p["player_slot"].alias("player_slot"), p["gold_t"].alias("gold_t"),
                                                          p["xp_t"].alias("xp_t")))
    docs = written(latest.select("match_id", F.struct("doc.radiant_win", leads.alias("players")).alias("doc")), "leads")
    return models.win_probability_curves(insights.advantage_series(det.doc_players(docs)),
                                         docs.select("match_id", "doc.radiant_win"))


def draft_regret(spark: SparkSession, base_dir: str, flt: sel.MatchFilter | None = None) -> DataFrame:
    """For each lost match of a player, the pick of their side that lowered the win chance most."""
    t = _tables(spark, base_dir)
    latest = det.latest_parsed(det.landed_documents(t.detail_docs))
    prefixes = models.draft_prefixes(normalize.detail_draft(latest), t.game_matches)
    return models.draft_regret(prefixes, _selection(t, flt))



# ----------------------------------------------------- SQL statements of results

PARTY_STACKS_SQL = """
WITH p AS (
  SELECT mp.match_id, mp.is_radiant, mp.party_id,
         list_sort(list_distinct(list(mp.account_id) FILTER (WHERE mp.account_id IS NOT NULL AND mp.account_id <> 0))) AS stack,
         any_value(m.radiant_win) AS radiant_win
  FROM match_players mp JOIN game_matches m ON m.match_id = mp.match_id
  WHERE mp.party_id IS NOT NULL
  GROUP BY mp.match_id, mp.is_radiant, mp.party_id
)
SELECT stack, CAST(len(stack) AS INTEGER) AS size, count(*) AS games,
       CAST(sum(CASE WHEN is_radiant = radiant_win THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       sum(CASE WHEN is_radiant = radiant_win THEN 1 ELSE 0 END) / count(*) AS winrate
FROM p WHERE len(stack) >= 2 GROUP BY stack
"""

HERO_SPLITS_SQL = """
WITH s AS (
  SELECT mp.account_id AS me_account_id, mp.match_id, mp.player_slot, mp.hero_id, mp.is_radiant,
         (mp.is_radiant = m.radiant_win) AS won
  FROM match_players mp JOIN game_matches m ON m.match_id = mp.match_id
  WHERE mp.account_id IS NOT NULL AND mp.account_id <> 0
), r AS (
  SELECT me_account_id, 'own' AS relation, hero_id, won FROM s
  UNION ALL
  SELECT s.me_account_id, CASE WHEN o.is_radiant = s.is_radiant THEN 'ally' ELSE 'enemy' END, o.hero_id, s.won
  FROM s JOIN match_players o ON o.match_id = s.match_id AND o.player_slot <> s.player_slot
  WHERE o.is_radiant IS NOT NULL AND s.is_radiant IS NOT NULL
)
SELECT me_account_id, relation, hero_id, count(*) AS games,
       CAST(sum(CASE WHEN won THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       sum(CASE WHEN won THEN 1 ELSE 0 END) / count(*) AS winrate
FROM r WHERE hero_id IS NOT NULL GROUP BY ALL
"""

# Exact distinct named opponents per named account; the sketch must stay within 5% of it.
DISTINCT_OPPONENTS_SQL = """
SELECT a.account_id, count(DISTINCT o.account_id) AS opponents
FROM match_players a
LEFT JOIN match_players o
  ON o.match_id = a.match_id AND o.is_radiant = NOT a.is_radiant
 AND o.account_id IS NOT NULL AND o.account_id <> 0
WHERE a.account_id IS NOT NULL AND a.account_id <> 0
GROUP BY a.account_id
"""
