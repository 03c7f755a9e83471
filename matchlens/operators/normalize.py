"""Projections of landed payloads onto the stored tables.

Nested arrays become rows with ``explode`` / ``inline`` / ``posexplode``; no
Python code touches a document.  The child tables come from the latest parsed
document of each match only, so a newer document replaces the whole set of a
match's rows, and an empty array in it leaves none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.columns import nullif_zero

# Inventory fields of a player and the slot index each one fills:
# six active slots, three backpack slots and the neutral item slot.
INVENTORY_FIELDS = [
    ("item_0", 0), ("item_1", 1), ("item_2", 2), ("item_3", 3), ("item_4", 4), ("item_5", 5),
    ("backpack_0", 6), ("backpack_1", 7), ("backpack_2", 8), ("item_neutral", 9),
]


def variant_int(v: Column) -> Column:
    """A JSON integer as int; true as 1 and false as 0; anything else (text, fractions, NULL) NULL."""
    t = F.schema_of_variant(v)
    return (F.when(t == "BIGINT", F.try_variant_get(v, "$", "int"))
            .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("int")))


def _variant_is_zero_or_null(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (v.isNull() | (t == "VOID")
            | ((t == "BIGINT") & (F.try_variant_get(v, "$", "bigint") == 0)))


def facet_id(p: Column) -> Column:
    """``hero_variant`` unless NULL or 0, else ``facet``; as an integer, NULL when not integer or integer text."""
    chosen = F.when(_variant_is_zero_or_null(p["hero_variant"]), p["facet"]).otherwise(p["hero_variant"])
    t = F.schema_of_variant(chosen)
    text = F.trim(F.try_variant_get(chosen, "$", "string"))
    return (F.when(t == "BIGINT", F.try_variant_get(chosen, "$", "int"))
            .when((t == "STRING") & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int")))


# ------------------------------------------------------------- match header

def detail_header(latest_or_parsed: DataFrame) -> DataFrame:
    """Match columns carried by a parsed document, under the stored names."""
    d = F.col("doc")
    return latest_or_parsed.select(
        "match_id", "fetched_at",
        F.timestamp_seconds(d["start_time"]).alias("start_time"), d["duration"].alias("duration"),
        d["game_mode"].alias("game_mode"), d["lobby_type"].alias("lobby_type"), d["patch"].alias("patch"),
        F.coalesce(nullif_zero(d["region"]), d["cluster"]).alias("region"),
        d["radiant_win"].alias("radiant_win"), d["average_rank"].alias("avg_rank_tier"),
        d["replay_url"].alias("replay_url"))


# --------------------------------------------------------------------- seats

def detail_seats(players: DataFrame) -> DataFrame:
    """Stored seat columns of each player of a document (``match_id`` and struct ``p``)."""
    p = F.col("p")
    return players.select(
        "match_id", p["player_slot"].alias("player_slot"), p["account_id"].alias("account_id"),
        p["hero_id"].alias("hero_id"), (p["player_slot"] < 128).alias("is_radiant"),
        p["kills"].alias("kills"), p["deaths"].alias("deaths"), p["assists"].alias("assists"),
        p["gold_per_min"].alias("gpm"), p["xp_per_min"].alias("xpm"), p["last_hits"].alias("last_hits"),
        p["denies"].alias("denies"), p["hero_damage"].alias("hero_damage"),
        p["tower_damage"].alias("tower_damage"), p["hero_healing"].alias("hero_healing"),
        F.coalesce(nullif_zero(p["net_worth"]), p["total_gold"]).alias("net_worth"),
        p["level"].alias("level"), p["lane"].alias("lane"), p["lane_role"].alias("lane_role"),
        p["lane_role"].alias("position"), facet_id(p).alias("facet_id"),
        p["party_id"].alias("party_id"), p["party_size"].alias("party_size"),
        p["leaver_status"].alias("leaver_status"), F.lit(None).cast("float").alias("imp"),
        p["rank_tier"].alias("rank_tier"))


# ------------------------------------------------------------ child tables

def detail_items(players: DataFrame) -> DataFrame:
    """Final inventory: one row per occupied slot (0-5 active, 6-8 backpack, 9 neutral)."""
    p = F.col("p")
    slots = F.array(*[F.struct(F.lit(idx).alias("slot_idx"), p[name].alias("item_id"))
                      for name, idx in INVENTORY_FIELDS])
    rows = players.select("match_id", p["player_slot"].alias("player_slot"), F.inline(slots))
    return rows.where(F.col("item_id").isNotNull() & (F.col("item_id") != 0)).select(
        "match_id", "player_slot", "slot_idx", "item_id", F.lit(None).cast("int").alias("ts_purchased"))


def detail_abilities(players: DataFrame) -> DataFrame:
    """Skill upgrades by level: timed upgrades when present, else the plain id list numbered from 1."""
    p = F.col("p")
    timed = F.transform(p["ability_upgrades"], lambda u: F.struct(
        u["ability"].alias("ability_id"), u["level"].alias("level"), u["time"].alias("time")))
    plain = F.transform(p["ability_upgrades_arr"], lambda a, i: F.struct(
        a.alias("ability_id"), (i + 1).alias("level"), F.lit(None).cast("int").alias("time")))
    chosen = F.when(F.size(p["ability_upgrades"]) > 0, timed).otherwise(plain)
    return players.select("match_id", p["player_slot"].alias("player_slot"), F.inline(chosen))


def detail_draft(latest: DataFrame) -> DataFrame:
    """Picks and bans in order; ``is_radiant`` = team 0."""
    pb = F.transform(F.col("doc.picks_bans"), lambda x: F.struct(
        x["order"].alias("order_idx"), x["is_pick"].alias("is_pick"), (x["team"] == 0).alias("is_radiant"),
        x["hero_id"].alias("hero_id"), x["player_slot"].alias("player_slot")))
    return latest.select("match_id", F.inline(pb))


def detail_objectives(latest: DataFrame) -> DataFrame:
    """Objective events; a value that is not a JSON integer (or boolean) becomes NULL and the row stays."""
    ob = F.transform(F.col("doc.objectives"), lambda x: F.struct(
        x["time"].alias("time"), x["type"].alias("type"), variant_int(x["value"]).alias("value"),
        x["slot"].alias("slot")))
    return latest.select("match_id", F.inline(ob))


def detail_chat(latest: DataFrame) -> DataFrame:
    """Chat messages; the message text is the ``key`` field, byte for byte."""
    ch = F.transform(F.col("doc.chat"), lambda x: F.struct(
        x["time"].alias("time"), x["slot"].alias("slot"), x["type"].alias("type"), x["key"].alias("text")))
    return latest.select("match_id", F.inline(ch))


def detail_teamfights(latest: DataFrame) -> DataFrame:
    """Team-fight intervals in game-clock seconds."""
    tf = F.transform(F.col("doc.teamfights"), lambda x: F.struct(
        x["start"].alias("start_ts"), x["end"].alias("end_ts"), x["deaths"].alias("deaths")))
    return latest.select("match_id", F.inline(tf))
