"""Per-match report tables: inventories, builds, drafts, timelines, lanes, chat and kills.

Each report is a job over every match rather than a lookup of one: child rows
are grouped per match (or per seat) with sorted ``collect_list`` before any
join, so a join never multiplies child rows.  Match-keyed work stays
partitioned by ``match_id``; the constants dimensions are bounded and
broadcast.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions import labels
from matchlens.functions.columns import game_clock, ratio, strip_prefix, won
from matchlens.sources import constants as const


# ------------------------------------------------------------- purchases

def first_purchases(players: DataFrame, items: DataFrame) -> DataFrame:
    """Per player of a document and item: the earliest purchase time resolving to that item.

    A purchase-log key resolves to the catalog item whose name equals it, both
    without one leading ``item_``; unmatched keys resolve to nothing.
    ``players`` holds ``match_id`` and the player struct ``p``.
    """
    entries = players.select(
        "match_id", F.col("p.player_slot").alias("player_slot"), F.col("p.hero_id").alias("hero_id"),
        F.col("p.account_id").alias("account_id"), F.inline(F.col("p.purchase_log")))
    names = items.select("item_id", strip_prefix("name", "item_").alias("_name"))
    resolved = entries.join(F.broadcast(names), strip_prefix("key", "item_") == F.col("_name"), "inner")
    return resolved.groupBy("match_id", "player_slot", "item_id").agg(
        F.min("time").alias("first_time"), F.first("hero_id").alias("hero_id"),
        F.first("account_id").alias("account_id"))


def purchase_times(item_rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """Final-inventory rows with ``ts_purchased`` = the first purchase of that item by that player."""
    f = firsts.select("match_id", "player_slot", "item_id", F.col("first_time").alias("_t"))
    return (item_rows.drop("ts_purchased").join(f, ["match_id", "player_slot", "item_id"], "left")
            .select("match_id", "player_slot", "slot_idx", "item_id", F.col("_t").alias("ts_purchased")))


# ------------------------------------------------------------- inventories

def inventory_layout(players: DataFrame, item_rows: DataFrame, items: DataFrame) -> DataFrame:
    """Per seat: six active, three backpack and one neutral slot; empty or unknown items are gaps."""
    known = item_rows.join(F.broadcast(items.select("item_id")), "item_id", "left_semi")
    per_seat = known.groupBy("match_id", "player_slot").agg(
        F.map_from_entries(F.collect_list(F.struct("slot_idx", "item_id"))).alias("_slots"))
    seats = players.select("match_id", F.col("p.player_slot").alias("player_slot"))
    j = seats.join(per_seat, ["match_id", "player_slot"], "left")
    at = lambda i: F.try_element_at(F.col("_slots"), F.lit(i))
    return j.select(
        "match_id", "player_slot",
        F.array(*[at(i) for i in range(6)]).alias("active"),
        F.array(*[at(i) for i in range(6, 9)]).alias("backpack"),
        at(9).alias("neutral"))


def player_builds(ability_rows: DataFrame, timed_items: DataFrame) -> DataFrame:
    """Per seat with any build data: skills by level, timed purchases by time; per match whether any exist."""
    skills = ability_rows.groupBy("match_id", "player_slot").agg(
        F.sort_array(F.collect_list(F.struct("level", "ability_id"))).alias("_s"))
    timed = timed_items.groupBy("match_id", "player_slot").agg(
        F.sort_array(F.collect_list(F.when(
            F.col("ts_purchased").isNotNull() & (F.col("slot_idx") < 9),
            F.struct("ts_purchased", "slot_idx", "item_id")))).alias("_t"))
    j = skills.join(timed, ["match_id", "player_slot"], "full_outer")
    seat = j.select(
        "match_id", "player_slot",
        F.coalesce(F.transform("_s", lambda x: x["ability_id"]), F.array().cast("array<int>")).alias("skills"),
        F.coalesce(F.transform("_t", lambda x: x["item_id"]), F.array().cast("array<int>")).alias("timed_items"))
    per_match = seat.groupBy("match_id").agg(
        F.bool_or(F.size("skills") > 0).alias("match_has_upgrades"),
        F.bool_or(F.size("timed_items") > 0).alias("match_has_timed_items"))
    return seat.join(per_match, "match_id", "inner")


def draft_by_side(draft_rows: DataFrame) -> DataFrame:
    """Per match and side, picks and bans ordered by draft order (NULL heroes stay)."""
    ok = draft_rows.where(F.col("is_radiant").isNotNull() & F.col("is_pick").isNotNull())
    picks = F.sort_array(F.collect_list(F.when(F.col("is_pick"), F.struct("order_idx", "hero_id"))))
    bans = F.sort_array(F.collect_list(F.when(~F.col("is_pick"), F.struct("order_idx", "hero_id"))))
    g = ok.groupBy("match_id", "is_radiant").agg(picks.alias("_p"), bans.alias("_b"))
    return g.select("match_id", "is_radiant",
                    F.transform("_p", lambda x: x["hero_id"]).alias("picks"),
                    F.transform("_b", lambda x: x["hero_id"]).alias("bans"))


# ------------------------------------------------------------- timelines

def objective_timeline(objectives: DataFrame, game_matches: DataFrame,
                       names: Mapping[str, str] = labels.OBJECTIVE_LABELS) -> DataFrame:
    """Objective events with a label, their place on the match timeline (0-1) and a game clock."""
    m = game_matches.select("match_id", "duration")
    j = objectives.join(m, "match_id", "inner")
    known = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    other = F.lower(F.regexp_replace(F.col("type"), r"^CHAT_MESSAGE_", ""))
    label = F.coalesce(F.try_element_at(known, F.col("type")), other)
    span = F.greatest(F.coalesce(F.col("duration"), F.lit(1)), F.lit(1)).cast("double")
    progress = F.when(F.col("time").isNotNull(),
                      F.least(F.greatest(F.col("time") / span, F.lit(0.0)), F.lit(1.0)))
    return j.select("match_id", "time", "type", "value", "slot", label.alias("label"),
                    progress.alias("progress"), game_clock("time").alias("clock"))


def lane_label(v: F.Column) -> F.Column:
    low = F.lower(v)
    side = lambda s: F.when(low.contains("stomp"), F.lit(f"{s} stomp")).otherwise(F.lit(f"{s} won"))
    return (F.when(v.isNull() | (v == ""), F.lit(labels.DASH))
            .when(low.contains("radiant"), side("Radiant"))
            .when(low.contains("dire"), side("Dire"))
            .when(low.isin("tie", "none"), F.lit("Draw"))
            .otherwise(F.regexp_replace(low, "_", " ")))


def lane_outcomes(game_matches: DataFrame) -> DataFrame:
    """Three labelled lane results (Top, Mid, Bot) per match with any lane tag."""
    lanes = [("Top", "top_lane_outcome"), ("Mid", "mid_lane_outcome"), ("Bot", "bot_lane_outcome")]
    tagged = F.lit(False)
    for _, c in lanes:
        tagged = tagged | F.coalesce(F.col(c) != "", F.lit(False))
    rows = F.array(*[F.struct(F.lit(name).alias("lane"), F.col(c).alias("outcome")) for name, c in lanes])
    out = game_matches.where(tagged).select("match_id", F.inline(rows))
    return out.select("match_id", "lane", "outcome", lane_label(F.col("outcome")).alias("label"))


# ------------------------------------------------------------------ chat

def chat_transcript(chat_rows: DataFrame, match_players: DataFrame, heroes: DataFrame) -> DataFrame:
    """Each message with a clock, its speaker's hero name (else ``Slot <n>``) and side."""
    seats = match_players.select("match_id", F.col("player_slot").alias("slot"), "hero_id",
                                 F.col("is_radiant").alias("_side"), F.lit(True).alias("_seat"))
    named = const.name_heroes(seats, heroes, slug_col=None)
    j = chat_rows.join(named, ["match_id", "slot"], "left")
    speaker = F.when(F.col("_seat"), F.col("hero_name")).otherwise(
        F.concat(F.lit("Slot "), F.coalesce(F.col("slot").cast("string"), F.lit("NULL"))))
    return j.select("match_id", "time", game_clock("time").alias("clock"), "slot", "type", "text",
                    speaker.alias("speaker"), F.col("_side").alias("is_radiant"))


def chat_search(chat_rows: DataFrame, match_players: DataFrame, players: DataFrame, pattern: str) -> DataFrame:
    """Chat lines containing ``pattern`` (ignoring case) in matches of each tracked account."""
    if not pattern:
        raise ValueError("pattern must be a non-empty text")
    hits = chat_rows.where((F.col("type") == "chat")
                           & F.lower(F.col("text")).contains(F.lower(F.lit(pattern))))
    tracked = players.where(F.col("is_tracked")).select("account_id").distinct()
    members = (match_players.join(tracked, "account_id", "left_semi")
               .select("account_id", "match_id").distinct())
    return members.join(hits, "match_id", "inner").select("account_id", "match_id", "time", "slot", "text")


# ------------------------------------------------------------------ kills

def kill_matrix(players: DataFrame, heroes: DataFrame) -> DataFrame:
    """Kills by killer hero and victim hero from the kill logs (unmatched victims NULL)."""
    kills = players.select(F.col("p.hero_id").alias("killer_hero_id"),
                           F.explode(F.col("p.kills_log")).alias("k"))
    names = heroes.select(F.col("hero_id").alias("victim_hero_id"), F.col("name").alias("_vname"))
    j = kills.join(F.broadcast(names), F.col("k.key") == F.col("_vname"), "left")
    return j.groupBy("killer_hero_id", "victim_hero_id").agg(F.count(F.lit(1)).alias("kills"))


# ------------------------------------------------------------- scoreboard

def scoreboard_report(seats: DataFrame, game_matches: DataFrame, heroes: DataFrame,
                      kills_by_seat: DataFrame | None = None) -> DataFrame:
    """One display-ready row per seat of the selected matches.

    ``seats`` are all stored seats of the selected matches (anonymous ones
    included); ``kills_by_seat`` optionally adds each player's kills by
    victim hero.
    """
    m = game_matches.select("match_id", "start_time", "duration", "game_mode", "lobby_type", "radiant_win",
                            "avg_rank_tier", "analysis_outcome")
    j = const.name_heroes(seats.join(m, "match_id", "inner"), heroes, slug_col=None)
    w = won()
    out = j.select(
        "match_id", "player_slot", "account_id", "hero_id", "hero_name",
        F.when(F.col("is_radiant"), "Radiant").when(~F.col("is_radiant"), "Dire").alias("side"),
        F.when(w, "W").when(~w, "L").alias("result"),
        labels.lookup(F.col("lane_role"), labels.POSITION_NAMES).alias("role"),
        labels.lookup(F.col("lane"), labels.LANE_NAMES).alias("lane_name"),
        F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit(labels.DASH))
                          for c in ("kills", "deaths", "assists")]).alias("kda"),
        (F.coalesce(F.col("leaver_status"), F.lit(0)) > 0).alias("left_early"),
        labels.party_label(F.col("party_size")).alias("party"),
        labels.rank_label(F.col("rank_tier")).alias("rank"),
        labels.rank_label(F.col("avg_rank_tier")).alias("match_rank"),
        labels.lookup(F.col("game_mode"), labels.GAME_MODE_NAMES).alias("mode"),
        labels.lookup(F.col("lobby_type"), labels.LOBBY_TYPE_NAMES).alias("lobby"),
        F.coalesce(labels.lookup(F.col("analysis_outcome"), labels.OUTCOME_NAMES),
                   F.initcap(F.regexp_replace(F.col("analysis_outcome"), "_", " "))).alias("outcome_label"),
        labels.duration_clock(F.col("duration")).alias("clock"),
        F.date_format("start_time", "MMM d, yyyy HH:mm").alias("played_at"),
        labels.short_number(F.col("net_worth")).alias("net_worth_label"),
        labels.short_number(F.col("hero_damage")).alias("hero_damage_label"),
        "imp", labels.impact_band(F.col("imp")).alias("impact_band"))
    if kills_by_seat is not None:
        out = out.join(kills_by_seat, ["match_id", "player_slot"], "left")
    return out


def kills_by_seat(players: DataFrame, heroes: DataFrame) -> DataFrame:
    """Per player of a document: map from victim hero id to kills (unmatched victims under -1)."""
    kills = players.select("match_id", F.col("p.player_slot").alias("player_slot"),
                           F.explode(F.col("p.kills_log")).alias("k"))
    names = heroes.select(F.col("hero_id").alias("_victim"), F.col("name").alias("_vname"))
    j = kills.join(F.broadcast(names), F.col("k.key") == F.col("_vname"), "left")
    g = j.groupBy("match_id", "player_slot", F.coalesce(F.col("_victim"), F.lit(-1)).alias("victim")).count()
    return g.groupBy("match_id", "player_slot").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("victim", "count")))).alias("kills_by_victim"))


# -------------------------------------------------------- match documents

def match_documents(game_matches: DataFrame, match_players: DataFrame, item_rows: DataFrame,
                    ability_rows: DataFrame, draft_rows: DataFrame, objective_rows: DataFrame,
                    chat_rows: DataFrame, fight_rows: DataFrame) -> DataFrame:
    """One nested document per stored match: header, seats with items and upgrades, and the event logs.

    Every child table is grouped and sorted per match (or seat) first; the
    one-row-per-key results are then joined, so no join multiplies rows.
    Missing children are empty lists.
    """
    def per(df, keys, order_cols, fields, name):
        return df.groupBy(*keys).agg(
            F.sort_array(F.collect_list(F.struct(*order_cols, *fields))).alias(name))

    items = per(item_rows, ["match_id", "player_slot"], ["slot_idx"], ["item_id", "ts_purchased"], "items")
    ups = per(ability_rows, ["match_id", "player_slot"], ["level"], ["ability_id", "time"], "upgrades")
    empty = lambda t: F.array().cast(t)
    seats = (match_players.join(items, ["match_id", "player_slot"], "left")
             .join(ups, ["match_id", "player_slot"], "left")
             .withColumn("items", F.coalesce("items", empty("array<struct<slot_idx:int,item_id:int,ts_purchased:int>>")))
             .withColumn("upgrades", F.coalesce("upgrades", empty("array<struct<level:int,ability_id:int,time:int>>"))))
    seat_cols = [c for c in seats.columns if c != "match_id"]
    players = seats.groupBy("match_id").agg(
        F.sort_array(F.collect_list(F.struct(*seat_cols))).alias("players"))
    draft = per(draft_rows, ["match_id"], ["order_idx"], ["is_pick", "is_radiant", "hero_id", "player_slot"], "draft")
    objectives = per(objective_rows, ["match_id"], ["time"], ["type", "value", "slot"], "objectives")
    chat = per(chat_rows, ["match_id"], ["time"], ["slot", "type", "text"], "chat")
    fights = per(fight_rows, ["match_id"], ["start_ts"], ["end_ts", "deaths"], "teamfights")
    doc = game_matches
    for part in (players, draft, objectives, chat, fights):
        doc = doc.join(part, "match_id", "left")
    for name, part in (("players", players), ("draft", draft), ("objectives", objectives), ("chat", chat),
                       ("teamfights", fights)):
        doc = doc.withColumn(name, F.coalesce(F.col(name), F.array().cast(part.schema[name].dataType)))
    return doc


def fight_participation(latest: DataFrame, heroes: DataFrame) -> DataFrame:
    """Per player: the match's team fights, those the player killed or died in, and the kills and deaths there.

    A kill's victims are the players of the other side on the hero it names.  All
    of it lies in one document, so nothing is shuffled.
    """
    d = F.col("doc")
    fights = F.array_distinct(F.filter(
        F.transform(d["teamfights"], lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"))),
        lambda f: f["start"].isNotNull() & f["end"].isNotNull()))
    kills = F.flatten(F.transform(d["players"], lambda p: F.transform(
        F.coalesce(p["kills_log"], F.array().cast("array<struct<time:int,key:string>>")),
        lambda k: F.struct(p["player_slot"], k["time"], k["key"]))))
    players = latest.select("match_id", F.coalesce(fights, F.array().cast("array<struct<start:int,end:int>>")).alias("_fights"),
                            kills.alias("_kills"), F.explode(d["players"]).alias("p"))
    names = heroes.select("hero_id", F.col("name").alias("_hero"))
    rows = players.join(F.broadcast(names), F.col("p.hero_id") == F.col("hero_id"), "left")
    slot, radiant = F.col("p.player_slot"), F.col("p.player_slot") < 128
    rows = rows.select(
        "match_id", slot.alias("player_slot"), "_fights",
        F.filter("_kills", lambda k: k["player_slot"] == slot).alias("_killed"),
        F.filter("_kills", lambda k: ((k["player_slot"] < 128) != radiant) & (k["key"] == F.col("_hero"))).alias("_died"))

    def during(f: Column, k: Column) -> Column:
        return k["time"].between(f["start"], f["end"])

    def fought(events: str) -> Column:
        return F.size(F.filter(events, lambda k: F.exists("_fights", lambda f: during(f, k)))).cast("long")

    attended = F.size(F.filter("_fights", lambda f: F.exists(F.concat("_killed", "_died"), lambda k: during(f, k)))).cast("long")
    fights = F.size("_fights").cast("long")
    return rows.select("match_id", "player_slot", fights.alias("fights"), attended.alias("attended"),
                       fought("_killed").alias("fight_kills"), fought("_died").alias("fight_deaths"),
                       ratio(attended, fights).alias("participation"))
