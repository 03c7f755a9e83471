"""Player insights beyond the basic statistics.

Every pairing here stays inside one match (at most ten seats) or one party
(at most five seats), so pair counts grow linearly with the data.  Per-player
rankings either rank small grouped results or use a per-group top-k filter,
which Spark evaluates partially before the shuffle.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.columns import is_named, ratio, win_count
from matchlens.functions.graph import connected_components
from matchlens.session import written

_RELATION_ROWS = "array<struct<relation:string,h:int>>"


# ------------------------------------------------------------ extra filters

def build_filter(selection: DataFrame, item_rows: DataFrame, ability_rows: DataFrame,
                 item_ids: Sequence[int] = (), ability_at_level: Sequence[tuple[int, int]] = ()) -> DataFrame:
    """Seats whose final items include every id in ``item_ids`` and who learned each (ability, level)."""
    keep = selection
    items = sorted({int(i) for i in item_ids})
    if items:
        have = (item_rows.where(F.col("item_id").isin(items))
                .groupBy("match_id", "player_slot").agg(F.count_distinct("item_id").alias("_n"))
                .where(F.col("_n") == len(items)))
        keep = keep.join(have.select("match_id", "player_slot"), ["match_id", "player_slot"], "left_semi")
    pairs = sorted({(int(a), int(lv)) for a, lv in ability_at_level})
    if pairs:
        hit = F.lit(False)
        for a, lv in pairs:
            hit = hit | ((F.col("ability_id") == a) & (F.col("level") == lv))
        have = (ability_rows.where(hit).groupBy("match_id", "player_slot")
                .agg(F.count_distinct("ability_id", "level").alias("_n"))
                .where(F.col("_n") == len(pairs)))
        keep = keep.join(have.select("match_id", "player_slot"), ["match_id", "player_slot"], "left_semi")
    return keep.select("me_account_id", "match_id", "hero_id", "won")


def performance_filter(selection: DataFrame, match_players: DataFrame, imp_gt: float = 0.0,
                       no_leaver: bool = True) -> DataFrame:
    """Seats with impact above ``imp_gt``; with ``no_leaver``, only matches in which every seat stayed."""
    keep = selection.where(F.col("imp") > F.lit(float(imp_gt)))
    if no_leaver:
        clean = (match_players.groupBy("match_id")
                 .agg(F.bool_and(F.coalesce(F.col("leaver_status") == 0, F.lit(False))).alias("_ok"))
                 .where(F.col("_ok")))
        keep = keep.join(clean.select("match_id"), "match_id", "left_semi")
    return keep.select("me_account_id", "match_id", "imp", "won")


# ------------------------------------------------------------ hero records

def hero_splits(selection_with_roster: DataFrame) -> DataFrame:
    """Per player: record by own hero, by allied heroes and by enemy heroes (NULL heroes left out)."""
    own = F.array(F.struct(F.lit("own").alias("relation"), F.col("hero_id").alias("h")))
    others = F.transform(
        F.filter("roster", lambda r: (r["player_slot"] != F.col("player_slot")) & r["is_radiant"].isNotNull()),
        lambda r: F.struct(F.when(r["is_radiant"] == F.col("is_radiant"), F.lit("ally"))
                           .otherwise(F.lit("enemy")).alias("relation"), r["hero_id"].alias("h")))
    others = F.when(F.col("is_radiant").isNotNull(), others).otherwise(F.array().cast(_RELATION_ROWS))
    rows = selection_with_roster.select("me_account_id", "won", F.inline(F.concat(own, others)))
    g = (rows.where(F.col("h").isNotNull())
         .groupBy("me_account_id", "relation", F.col("h").alias("hero_id"))
         .agg(F.count(F.lit(1)).alias("games"), win_count("won").alias("wins")))
    return g.select("me_account_id", "relation", "hero_id", "games", "wins",
                    ratio("wins", "games").alias("winrate"))


def party_stacks(match_players: DataFrame, game_matches: DataFrame) -> DataFrame:
    """Every set of two or more named accounts that queued together, with its record."""
    seats = match_players.where(F.col("party_id").isNotNull()).join(
        game_matches.select("match_id", "radiant_win"), "match_id", "inner")
    parties = seats.groupBy("match_id", "is_radiant", "party_id").agg(
        F.sort_array(F.collect_set(F.when(is_named("account_id"), F.col("account_id")))).alias("stack"),
        F.first("radiant_win").alias("radiant_win"))
    g = parties.where(F.size("stack") >= 2).groupBy("stack").agg(
        F.count(F.lit(1)).alias("games"),
        win_count(F.col("is_radiant") == F.col("radiant_win")).alias("wins"))
    return g.select("stack", F.size("stack").alias("size"), "games", "wins",
                    ratio("wins", "games").alias("winrate"))


def _side_heroes(same_side: bool):
    def pick(s):
        return (s["is_radiant"] == F.col("is_radiant")) if same_side else (s["is_radiant"] == ~F.col("is_radiant"))
    heroes = F.transform(F.filter("roster", pick), lambda s: s["hero_id"])
    return F.array_distinct(F.filter(heroes, lambda h: h.isNotNull()))


def similar_drafts(selection_with_roster: DataFrame, ally_heroes: Sequence[int] = (),
                   enemy_heroes: Sequence[int] = (), k: int = 20) -> DataFrame:
    """Each player's ``k`` matches whose side-tagged heroes are most like a draft (Jaccard similarity)."""
    b_ally = sorted({int(h) for h in ally_heroes})
    b_enemy = sorted({int(h) for h in enemy_heroes})
    ally_b = F.array(*[F.lit(h) for h in b_ally]).cast("array<int>")
    enemy_b = F.array(*[F.lit(h) for h in b_enemy]).cast("array<int>")
    s = selection_with_roster.select("me_account_id", "match_id", "start_time", "won",
                                     _side_heroes(True).alias("_a"), _side_heroes(False).alias("_e"))
    inter = F.size(F.array_intersect("_a", ally_b)) + F.size(F.array_intersect("_e", enemy_b))
    union = F.size("_a") + F.size("_e") + F.lit(len(b_ally) + len(b_enemy)) - inter
    s = s.withColumn("similarity", F.when(union == 0, F.lit(0.0)).otherwise(inter.cast("double") / union))
    w = Window.partitionBy("me_account_id").orderBy(
        F.col("similarity").desc(), F.col("start_time").desc_nulls_last(), F.col("match_id").asc())
    ranked = s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(k))
    return ranked.select("me_account_id", "match_id", "rank", "similarity", "won")


def _named_others(selection_with_roster: DataFrame) -> DataFrame:
    """One row per selected seat and named other account in the match, with ``relation`` ally or enemy."""
    mates = F.filter("roster", lambda r: is_named(r["account_id"]) & (r["account_id"] != F.col("me_account_id")))
    rows = selection_with_roster.select("*", F.explode(mates).alias("_o"))
    return rows.withColumn(
        "relation", F.when(F.coalesce(F.col("_o.is_radiant") == F.col("is_radiant"), F.lit(False)), "ally")
        .otherwise("enemy")).withColumn("other_account_id", F.col("_o.account_id")).drop("_o")


def adjusted_winrates(selection_with_roster: DataFrame, prior: float = 10.0) -> DataFrame:
    """Allies and opponents by wins above the player's own stratum rate, shrunk by ``prior``.

    The stratum of a seat is the player, hero, match rank, party size and
    game mode (NULLs form their own values); its expected result is the
    player's win share in that stratum.
    """
    s = selection_with_roster.where(F.col("won").isNotNull())
    stratum = ["me_account_id", "hero_id", "avg_rank_tier", "party_size", "game_mode"]
    rates = s.groupBy(*stratum).agg(F.avg(F.col("won").cast("double")).alias("expected"))
    rates = rates.select(*[F.col(c).alias(f"_r_{c}") for c in stratum], "expected")
    cond = F.lit(True)
    for c in stratum:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    j = s.join(rates, cond, "inner")
    pairs = _named_others(j)
    g = pairs.groupBy("me_account_id", "relation", F.col("other_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).alias("games"), win_count("won").alias("wins"),
        F.sum("expected").alias("expected_wins"))
    score = (F.col("wins") - F.col("expected_wins")) / (F.col("games") + F.lit(float(prior)))
    return g.select("me_account_id", "relation", "account_id", "games", "wins", "expected_wins",
                    score.alias("score"))


def hero_synergy(selection_with_roster: DataFrame, all_seats_with_roster: DataFrame,
                 prior: float = 10.0) -> DataFrame:
    """Per player, own hero and allied hero: smoothed win rate and a z-score against all players' rate."""
    def pairs(df: DataFrame, keys: list[str]) -> DataFrame:
        allies = F.filter("roster", lambda r: (r["is_radiant"] == F.col("is_radiant"))
                          & (r["player_slot"] != F.col("player_slot")) & r["hero_id"].isNotNull())
        return (df.where(F.col("won").isNotNull() & F.col("hero_id").isNotNull())
                .select(*keys, "hero_id", "won", F.explode(allies).alias("_a"))
                .select(*keys, "hero_id", F.col("_a.hero_id").alias("ally_hero_id"), "won"))

    overall = pairs(all_seats_with_roster, []).groupBy("hero_id", "ally_hero_id").agg(
        F.avg(F.col("won").cast("double")).alias("global"))
    mine = pairs(selection_with_roster, ["me_account_id"]).groupBy("me_account_id", "hero_id", "ally_hero_id").agg(
        F.count(F.lit(1)).alias("games"), win_count("won").alias("wins"))
    j = mine.join(overall, ["hero_id", "ally_hero_id"], "left")
    g = F.col("global")
    smoothed = (F.col("wins") + F.lit(float(prior)) * g) / (F.col("games") + F.lit(float(prior)))
    z = F.when((g > 0) & (g < 1), (F.col("wins") / F.col("games") - g)
               / F.sqrt(g * (F.lit(1.0) - g) / F.col("games")))
    return j.select("me_account_id", "hero_id", "ally_hero_id", "games", "wins", "global",
                    smoothed.alias("smoothed"), z.alias("z"))


def tagged_account_effect(selection_with_roster: DataFrame, account_tags: DataFrame,
                          tags: Sequence[str] = ("muted", "reported")) -> DataFrame:
    """Per tagging player: record with and without a tagged teammate, and a two-proportion z-test."""
    wanted = [t.strip().lower() for t in tags]
    marks = (account_tags.where(F.lower(F.trim(F.col("tag"))).isin(wanted))
             .select(F.col("account_id").alias("me_account_id"), F.col("target_account_id").alias("_target"))
             .distinct().withColumn("_tagged", F.lit(True)))
    s = selection_with_roster.where(F.col("won").isNotNull()).join(
        marks.select("me_account_id").distinct(), "me_account_id", "left_semi")
    mates = F.filter("roster", lambda r: (r["is_radiant"] == F.col("is_radiant"))
                     & (r["player_slot"] != F.col("player_slot")) & r["account_id"].isNotNull())
    pairs = s.select("me_account_id", "match_id", "player_slot", "won",
                     F.explode_outer(F.transform(mates, lambda r: r["account_id"])).alias("_target"))
    flagged = pairs.join(marks, ["me_account_id", "_target"], "left")
    per_seat = flagged.groupBy("me_account_id", "match_id", "player_slot").agg(
        F.first("won").alias("won"), F.bool_or(F.coalesce(F.col("_tagged"), F.lit(False))).alias("_with"))
    g = per_seat.groupBy("me_account_id").agg(
        F.sum(F.col("_with").cast("int")).cast("bigint").alias("n1"),
        F.sum((F.col("_with") & F.col("won")).cast("int")).cast("bigint").alias("w1"),
        F.sum((~F.col("_with")).cast("int")).cast("bigint").alias("n2"),
        F.sum((~F.col("_with") & F.col("won")).cast("int")).cast("bigint").alias("w2"))
    p1, p2 = ratio("w1", "n1"), ratio("w2", "n2")
    p = ratio(F.col("w1") + F.col("w2"), F.col("n1") + F.col("n2"))
    se = F.sqrt(p * (F.lit(1.0) - p) * (F.try_divide(F.lit(1.0), F.col("n1").cast("double"))
                                        + F.try_divide(F.lit(1.0), F.col("n2").cast("double"))))
    z = F.try_divide(p1 - p2, se)
    return g.select("me_account_id", "n1", "w1", "n2", "w2", p1.alias("p1"), p2.alias("p2"), z.alias("z"))


# ------------------------------------------------------------------ lanes

def lane_shift_by_patch(match_players: DataFrame, game_matches: DataFrame) -> DataFrame:
    """Per hero and patch: shares of lanes won, drawn and lost, and the change from the previous patch."""
    m = game_matches.where(F.col("patch").isNotNull()).select(
        "match_id", "patch", "top_lane_outcome", "mid_lane_outcome", "bot_lane_outcome")
    j = match_players.select("match_id", "hero_id", "is_radiant", "lane").join(m, "match_id", "inner")
    rad = F.col("is_radiant")
    tag = (F.when(F.col("lane") == 2, F.col("mid_lane_outcome"))
           .when(F.col("lane") == 1, F.when(rad, F.col("bot_lane_outcome")).when(~rad, F.col("top_lane_outcome")))
           .when(F.col("lane") == 3, F.when(rad, F.col("top_lane_outcome")).when(~rad, F.col("bot_lane_outcome"))))
    low = F.lower(tag)
    own = F.when(rad, F.lit("radiant")).when(~rad, F.lit("dire"))
    other = F.when(rad, F.lit("dire")).when(~rad, F.lit("radiant"))
    outcome = (F.when(low.contains(own), "won").when(low.contains(other), "lost")
               .when(low.isin("tie", "none"), "draw"))
    rows = j.withColumn("_o", outcome).where(F.col("_o").isNotNull())
    g = rows.groupBy("hero_id", "patch").agg(
        F.count(F.lit(1)).alias("games"),
        *[F.sum((F.col("_o") == k).cast("int")).alias(f"_{k}") for k in ("won", "draw", "lost")])
    shares = g.select("hero_id", "patch", "games",
                      *[(F.col(f"_{k}") / F.col("games")).cast("double").alias(f"{k}_share")
                        for k in ("won", "draw", "lost")])
    w = Window.partitionBy("hero_id").orderBy("patch")
    return shares.withColumn("delta_won", F.col("won_share") - F.lag("won_share").over(w))


# ------------------------------------------------------------ purchases

def item_timing_benchmarks(firsts: DataFrame) -> DataFrame:
    """Per named account, hero and item: exact p50 and p90 first purchase time, and each match's gap."""
    named = firsts.where(is_named("account_id"))
    keys = ["account_id", "hero_id", "item_id"]
    q = named.groupBy(*keys).agg(F.percentile(F.col("first_time"), [0.5, 0.9]).alias("_q"))
    q = q.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_q")[0].alias("p50"),
                 F.col("_q")[1].alias("p90"))
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    j = named.join(q, cond, "inner")
    return j.select(*keys, "match_id", "first_time", "p50", "p90",
                    (F.col("first_time") - F.col("p50")).alias("gap50"),
                    (F.col("first_time") - F.col("p90")).alias("gap90"))


def approx_item_timings(firsts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hero and item: exact count and approximate p50 and p90 first purchase time (mergeable sketch)."""
    g = firsts.groupBy("hero_id", "item_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("first_time", [0.5, 0.9], accuracy).alias("_q"))
    return g.select("hero_id", "item_id", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"))


def _mode_group(firsts: DataFrame, game_matches: DataFrame) -> DataFrame:
    modes = game_matches.select("match_id", "game_mode")
    return firsts.join(modes, "match_id", "left").withColumn(
        "group", F.when(F.coalesce(F.col("game_mode") == 23, F.lit(False)), "turbo").otherwise("other"))


def item_curves_by_mode(firsts: DataFrame, game_matches: DataFrame, minutes: int = 60) -> DataFrame:
    """Turbo against other modes: share of each item's buyers who had bought it by each minute."""
    g = _mode_group(firsts, game_matches)
    minute = F.greatest(F.ceil(F.col("first_time") / 60), F.lit(0)).cast("int")
    per_min = g.groupBy("group", "item_id", minute.alias("minute")).agg(F.count(F.lit(1)).alias("_n"))
    buyers = per_min.groupBy("group", "item_id").agg(F.sum("_n").cast("bigint").alias("buyers"))
    grid = buyers.select("group", "item_id", "buyers", F.explode(F.sequence(F.lit(0), F.lit(minutes))).alias("minute"))
    j = grid.join(per_min.where(F.col("minute") <= minutes), ["group", "item_id", "minute"], "left")
    w = Window.partitionBy("group", "item_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum(F.coalesce(F.col("_n"), F.lit(0))).over(w)
    return j.select("group", "item_id", "minute", "buyers", (cum / F.col("buyers")).cast("double").alias("share"))


def build_orders_by_mode(firsts: DataFrame, game_matches: DataFrame) -> DataFrame:
    """Turbo against other modes: how often each opening of three items is bought."""
    g = _mode_group(firsts, game_matches)
    seats = g.groupBy("group", "match_id", "player_slot").agg(
        F.sort_array(F.collect_list(F.struct("first_time", "item_id"))).alias("_b"))
    openings = seats.where(F.size("_b") >= 3).select(
        "group", F.transform(F.slice("_b", 1, 3), lambda x: x["item_id"]).alias("opening"))
    c = openings.groupBy("group", "opening").agg(F.count(F.lit(1)).alias("seats"))
    totals = c.groupBy("group").agg(F.sum("seats").alias("_total"))  # two rows
    return c.join(F.broadcast(totals), "group").select(
        "group", "opening", "seats", (F.col("seats") / F.col("_total")).cast("double").alias("share"))


def advantage_series(players: DataFrame) -> DataFrame:
    """Per match and minute: Radiant's net-worth and experience lead from the per-minute series."""
    p = F.col("p")
    zipped = F.arrays_zip(F.coalesce(p["gold_t"], F.array().cast("array<bigint>")).alias("g"),
                          F.coalesce(p["xp_t"], F.array().cast("array<bigint>")).alias("x"))
    rows = players.select("match_id", F.when(p["player_slot"] < 128, 1).otherwise(-1).alias("_sign"),
                          F.posexplode(zipped).alias("minute", "v"))
    g = rows.groupBy("match_id", "minute").agg(
        F.coalesce(F.sum(F.col("_sign") * F.col("v.g")), F.lit(0)).cast("bigint").alias("gold_lead"),
        F.coalesce(F.sum(F.col("_sign") * F.col("v.x")), F.lit(0)).cast("bigint").alias("xp_lead"))
    return g.select("match_id", F.col("minute").cast("int").alias("minute"), "gold_lead", "xp_lead")


# ------------------------------------------------------------ accounts

def account_links(match_players: DataFrame, min_games: int = 3, max_rank_gap: int = 10) -> DataFrame:
    """Pairs of accounts (a < b) that shared a party at similar rank in at least ``min_games`` matches."""
    seats = match_players.where(F.col("party_id").isNotNull() & is_named("account_id")).select(
        "match_id", "is_radiant", "party_id", "account_id", "rank_tier")
    members = seats.groupBy("match_id", "is_radiant", "party_id").agg(
        F.collect_list(F.struct("account_id", "rank_tier")).alias("_m"))
    pairs = members.select("match_id", F.explode(F.filter(
        F.flatten(F.transform("_m", lambda a: F.transform("_m", lambda b: F.struct(
            a["account_id"].alias("a"), b["account_id"].alias("b"),
            F.abs(a["rank_tier"] - b["rank_tier"]).alias("gap"))))),
        lambda x: (x["a"] < x["b"]) & (x["gap"] <= int(max_rank_gap)))).alias("_p"))
    return (pairs.groupBy(F.col("_p.a").alias("a"), F.col("_p.b").alias("b"))
            .agg(F.count_distinct("match_id").alias("games"))
            .where(F.col("games") >= int(min_games)).select("a", "b"))


def linked_accounts(match_players: DataFrame, min_games: int = 3, max_rank_gap: int = 10) -> DataFrame:
    """Clusters of accounts that often queue together: connected components of the links."""
    links = written(account_links(match_players, min_games, max_rank_gap), "linked_accounts")
    accounts = links.select(F.col("a").alias("account_id")).unionByName(links.select(F.col("b").alias("account_id"))).distinct()
    labels = accounts.join(connected_components(links), F.col("account_id") == F.col("node"), "left").select(
        "account_id", F.coalesce("component", "account_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster_id").select("account_id", "cluster_id", "size")


def approx_distinct_opponents(match_players: DataFrame, precision: int = 14) -> DataFrame:
    """Per named account with a seat: an approximate count of distinct named accounts met on the other side.

    Sketches merge map-side, so a heavy account is never gathered in one
    place.  Small sets are counted almost exactly and in little memory; large
    ones within about 1%.  An account that met nobody gets exactly 0.
    """
    from matchlens.operators.selection import with_roster

    seats = with_roster(match_players.select("match_id", "player_slot", "account_id", "hero_id", "is_radiant"))
    others = F.transform(F.filter("roster", lambda r: (r["is_radiant"] == ~F.col("is_radiant"))
                                  & is_named(r["account_id"])), lambda r: r["account_id"])
    rows = seats.where(is_named("account_id")).select("account_id", F.explode_outer(others).alias("_o"))
    return rows.groupBy("account_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_o", precision)).alias("opponents"))
