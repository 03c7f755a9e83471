"""Checks of the stored tables against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.columns import is_named


def store_audit(game_matches: DataFrame, match_players: DataFrame, heroes: DataFrame) -> DataFrame:
    """One row ``rule, match_id, player_slot`` for each stored row that breaks a rule.

    Seats: ``orphan_seat`` (its match is not stored), ``wrong_side`` (side
    unknown or not that of the slot), ``repeated_account`` (a named account with
    another seat in the match) and ``unknown_hero``.  Matches, without a slot:
    ``partial_roster`` (parsed, but fewer than ten seats stored).
    """
    seats = match_players.select("match_id", "player_slot", "account_id", "hero_id", "is_radiant")
    known = game_matches.select("match_id", F.lit(True).alias("_stored")).distinct()
    names = heroes.select("hero_id", F.lit(True).alias("_named")).distinct()
    per_match = seats.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("_seats"), F.collect_list(F.when(is_named("account_id"), F.col("account_id"))).alias("_accounts"))
    repeated = F.size(F.filter("_accounts", lambda a: a == F.col("account_id"))) > 1
    judged = (seats.join(per_match.select("match_id", "_accounts"), "match_id", "left")
              .join(known, "match_id", "left").join(names, "hero_id", "left"))
    rules = F.array_compact(F.array(
        F.when(F.col("_stored").isNull(), "orphan_seat"),
        F.when(~F.col("is_radiant").eqNullSafe(F.col("player_slot") < 128), "wrong_side"),
        F.when(is_named("account_id") & repeated, "repeated_account"),
        F.when(F.col("_named").isNull(), "unknown_hero")))
    broken = judged.select(F.explode(rules).alias("rule"), "match_id", "player_slot")
    partial = (game_matches.where(F.col("parse_status") == "parsed").select("match_id")
               .join(per_match.select("match_id", "_seats"), "match_id", "left")
               .where(F.coalesce("_seats", F.lit(0)) < 10)
               .select(F.lit("partial_roster").alias("rule"), "match_id", F.lit(None).cast("int").alias("player_slot")))
    return broken.unionByName(partial)


STORE_AUDIT_SQL = """
WITH heroes AS (
  SELECT CAST(json_extract(value, '$.id') AS INTEGER) AS hero_id
  FROM json_each((SELECT payload FROM game_constants WHERE kind = 'heroes' ORDER BY fetched_at DESC LIMIT 1))
)
SELECT 'orphan_seat' AS rule, match_id, player_slot FROM match_players
WHERE match_id NOT IN (SELECT match_id FROM game_matches)
UNION ALL
SELECT 'wrong_side', match_id, player_slot FROM match_players
WHERE is_radiant IS NULL OR is_radiant <> (player_slot < 128)
UNION ALL
SELECT 'repeated_account', a.match_id, a.player_slot FROM match_players a
WHERE a.account_id <> 0 AND EXISTS (
  SELECT 1 FROM match_players b WHERE b.match_id = a.match_id AND b.account_id = a.account_id AND b.player_slot <> a.player_slot)
UNION ALL
SELECT 'unknown_hero', match_id, player_slot FROM match_players
WHERE hero_id IS NULL OR hero_id NOT IN (SELECT hero_id FROM heroes WHERE hero_id IS NOT NULL)
UNION ALL
SELECT 'partial_roster', match_id, NULL FROM game_matches m
WHERE parse_status = 'parsed' AND (SELECT count(*) FROM match_players p WHERE p.match_id = m.match_id) < 10
"""
