"""Player-centred match selection.

A selection starts from every seat of a named account ("me") joined to its
match, and narrows it with up to 22 predicates: on my seat, on the match, and
on who else sat in the match.  It runs for one pinned account, a list of
accounts, or every named account at once; ``me_account_id`` then carries the
account through every later grouping.

Co-presence conditions ("all of these accounts on my team") and hero presence
conditions ("any of these heroes against me") look at the other seats of the
same match.  Only seats with a listed account or hero are read for them; they
are gathered per match and side and joined to my seats, so no pair of seats is
ever made.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.columns import is_named, won

MATCH_COLUMNS = [
    "match_id", "start_time", "duration", "game_mode", "lobby_type", "patch", "radiant_win",
    "avg_rank_tier", "parse_status", "region", "analysis_outcome", "top_lane_outcome",
    "mid_lane_outcome", "bot_lane_outcome",
]
SEAT_COLUMNS = [
    "player_slot", "account_id", "hero_id", "is_radiant", "kills", "deaths", "assists", "gpm",
    "xpm", "last_hits", "denies", "hero_damage", "tower_damage", "hero_healing", "net_worth",
    "level", "lane", "lane_role", "position", "facet_id", "party_id", "party_size",
    "leaver_status", "imp", "rank_tier",
]
SELECTION_COLUMNS = ["me_account_id", *MATCH_COLUMNS, *SEAT_COLUMNS, "won"]

ORDER_KEYS = ("start_time", "duration", "kills", "deaths", "assists", "gpm", "xpm", "net_worth", "imp")


def _ids(values: Iterable | None) -> tuple:
    return tuple(values) if values else ()


@dataclass(frozen=True)
class MatchFilter:
    """The predicates of a selection.  An empty list, ``None`` or ``False`` adds none.

    ``accounts`` pins "me"; without it every named account is selected.  Bounds are
    inclusive and a bound of 0 is a real bound.  A NULL column value fails
    every predicate on that column.
    """

    accounts: Sequence[int] | None = None
    # my seat
    hero_ids: Sequence[int] = ()
    party_sizes: Sequence[int] = ()
    positions: Sequence[int] = ()  # tested against lane_role
    facet_ids: Sequence[int] = ()
    leaver_only: bool = False
    # the match
    game_modes: Sequence[int] = ()
    lobby_types: Sequence[int] = ()
    patches: Sequence[int] = ()
    analysis_outcomes: Sequence[str] = ()
    date_from: dt.datetime | str | None = None
    date_to: dt.datetime | str | None = None
    duration_min_s: int | None = None
    duration_max_s: int | None = None
    rank_tier_min: int | None = None  # on the match's avg_rank_tier
    rank_tier_max: int | None = None
    parsed_only: bool = False
    result: str | None = None  # 'win' or 'loss'
    # the other seats of the match
    with_accounts: Sequence[int] = ()
    against_accounts: Sequence[int] = ()
    with_hero_ids: Sequence[int] = ()
    against_hero_ids: Sequence[int] = ()

    def __post_init__(self):
        if self.result not in (None, "win", "loss"):
            raise ValueError(f"result must be 'win' or 'loss', not {self.result!r}")

    def with_(self, **changes) -> "MatchFilter":
        return replace(self, **changes)

    @property
    def needs_roster(self) -> bool:
        return bool(self.with_accounts or self.against_accounts or self.with_hero_ids or self.against_hero_ids)


def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def seat_predicate(f: MatchFilter) -> Column:
    """Predicates on my own seat (pushed down to the seat scan)."""
    p = F.lit(True)
    if f.accounts:
        p = p & F.col("account_id").isin(list(f.accounts))
    else:
        p = p & is_named("account_id")
    if f.hero_ids:
        p = p & F.col("hero_id").isin(list(f.hero_ids))
    if f.party_sizes:
        p = p & F.col("party_size").isin(list(f.party_sizes))
    if f.positions:
        p = p & F.col("lane_role").isin(list(f.positions))
    if f.facet_ids:
        p = p & F.col("facet_id").isin(list(f.facet_ids))
    if f.leaver_only:
        p = p & (F.col("leaver_status") > 0)
    return p


def match_predicate(f: MatchFilter) -> Column:
    """Predicates on the match row (pushed down to the match scan)."""
    p = F.lit(True)
    if f.game_modes:
        p = p & F.col("game_mode").isin(list(f.game_modes))
    if f.lobby_types:
        p = p & F.col("lobby_type").isin(list(f.lobby_types))
    if f.patches:
        p = p & F.col("patch").isin(list(f.patches))
    if f.analysis_outcomes:
        p = p & F.col("analysis_outcome").isin(list(f.analysis_outcomes))
    if f.date_from is not None:
        p = p & (F.col("start_time") >= _ts(f.date_from))
    if f.date_to is not None:
        p = p & (F.col("start_time") <= _ts(f.date_to))
    if f.duration_min_s is not None:
        p = p & (F.col("duration") >= F.lit(int(f.duration_min_s)))
    if f.duration_max_s is not None:
        p = p & (F.col("duration") <= F.lit(int(f.duration_max_s)))
    if f.rank_tier_min is not None:
        p = p & (F.col("avg_rank_tier") >= F.lit(int(f.rank_tier_min)))
    if f.rank_tier_max is not None:
        p = p & (F.col("avg_rank_tier") <= F.lit(int(f.rank_tier_max)))
    if f.parsed_only:
        p = p & (F.col("parse_status") == "parsed")
    return p


def _id_array(ids: Sequence[int], kind: str) -> Column:
    return F.array(*[F.lit(int(i)).cast(kind) for i in ids])


def roster_predicate(f: MatchFilter, roster: str = "roster") -> Column:
    """Conditions on the other seats of my match, evaluated on the match roster array.

    Account lists need ALL ids present (distinct ids on the side, me excluded,
    must number exactly the list length, so a repeated id or my own id in
    ``with_accounts`` keeps nothing).  Hero lists need ANY hero present; on my
    side my own seat never counts, anonymous seats do.
    """
    p = F.lit(True)
    r = F.col(roster)
    me = F.col("account_id")
    mine = F.col("is_radiant")
    slot = F.col("player_slot")
    if f.with_accounts:
        ids = _id_array(f.with_accounts, "bigint")
        present = F.array_distinct(F.transform(
            F.filter(r, lambda s: (s["is_radiant"] == mine) & (s["account_id"] != me)
                     & F.array_contains(ids, s["account_id"])),
            lambda s: s["account_id"]))
        p = p & (F.size(present) == F.lit(len(f.with_accounts)))
    if f.against_accounts:
        ids = _id_array(f.against_accounts, "bigint")
        present = F.array_distinct(F.transform(
            F.filter(r, lambda s: (s["is_radiant"] == ~mine) & (s["account_id"] != me)
                     & F.array_contains(ids, s["account_id"])),
            lambda s: s["account_id"]))
        p = p & (F.size(present) == F.lit(len(f.against_accounts)))
    if f.with_hero_ids:
        heroes = _id_array(f.with_hero_ids, "int")
        p = p & F.exists(r, lambda s: (s["is_radiant"] == mine) & (s["player_slot"] != slot)
                         & F.array_contains(heroes, s["hero_id"]))
    if f.against_hero_ids:
        heroes = _id_array(f.against_hero_ids, "int")
        p = p & F.exists(r, lambda s: (s["is_radiant"] == ~mine) & F.array_contains(heroes, s["hero_id"]))
    return F.coalesce(p, F.lit(False))


def _with_presence(mine: DataFrame, match_players: DataFrame, ids: Sequence[int], column: str, same_side: bool) -> DataFrame:
    """Keep my seats whose match has the listed accounts (all of them) or heroes (any) on one side.

    Only seats with a listed id are read.  Accounts must number exactly the
    list's length without me, so a repeated id or my own keeps nothing.  My own
    seat never counts for a hero; anonymous seats do.
    """
    found = F.collect_set("account_id" if column == "account_id" else "player_slot")
    side = F.col("is_radiant") if same_side else ~F.col("is_radiant")
    listed = match_players.where(F.col(column).isin([int(i) for i in ids])).groupBy(
        F.col("match_id").alias("_match"), side.alias("_side")).agg(found.alias("_found"))
    if column == "account_id":
        present = F.size(F.array_remove("_found", F.col("account_id"))) == len(ids)
    else:
        present = F.size(F.array_remove("_found", F.col("player_slot"))) > 0
    joined = mine.join(listed, (F.col("match_id") == F.col("_match")) & (F.col("is_radiant") == F.col("_side")))
    return joined.where(present).drop("_match", "_side", "_found")


ROSTER_FIELDS = ("player_slot", "account_id", "hero_id", "is_radiant")


def with_roster(seats: DataFrame, name: str = "roster", fields: Sequence[str] = ROSTER_FIELDS) -> DataFrame:
    """Add the array of all seats of the same match (at most ten) to every seat."""
    w = Window.partitionBy("match_id")
    return seats.withColumn(name, F.collect_list(F.struct(*[F.col(c) for c in fields])).over(w))


def select_matches(match_players: DataFrame, game_matches: DataFrame, f: MatchFilter | None = None,
                   extra_seat_columns: Sequence[str] = (), keep_roster: bool = False,
                   roster_fields: Sequence[str] = ROSTER_FIELDS) -> DataFrame:
    """The selected seats with their match: ``me_account_id``, 14 match columns, 25 seat columns, ``won``.

    Orphan seats (no match row) drop out.  Predicates on my seat, on the match
    and on the listed accounts and heroes reach the Parquet scans.
    ``keep_roster`` also returns the ``roster`` array of all seats of the match
    (``roster_fields`` of each).
    """
    f = f or MatchFilter()
    matches = game_matches.where(match_predicate(f)).select(*MATCH_COLUMNS)
    seat_cols = list(dict.fromkeys([*SEAT_COLUMNS, *extra_seat_columns]))
    picked = match_players.select("match_id", *seat_cols).where(seat_predicate(f))
    for ids, column, same_side in ((f.with_accounts, "account_id", True), (f.against_accounts, "account_id", False),
                                   (f.with_hero_ids, "hero_id", True), (f.against_hero_ids, "hero_id", False)):
        if ids:
            picked = _with_presence(picked, match_players, ids, column, same_side)
    picked = picked.join(matches, "match_id")
    if keep_roster:
        others = match_players
        if f != MatchFilter():  # read the seats of the selected matches only
            others = others.join(picked.select("match_id"), "match_id", "left_semi")
        rosters = others.groupBy("match_id").agg(
            F.collect_list(F.struct(*[F.col(c) for c in roster_fields])).alias("roster"))
        picked = picked.join(rosters, "match_id")
    out = picked.withColumn("won", won()).withColumn("me_account_id", F.col("account_id"))
    if f.result == "win":
        out = out.where(F.col("won"))
    elif f.result == "loss":
        out = out.where(~F.col("won"))
    extra = [c for c in extra_seat_columns if c not in SEAT_COLUMNS] + (["roster"] if keep_roster else [])
    return out.select(*SELECTION_COLUMNS, *extra)


def presence_matches(selection: DataFrame) -> DataFrame:
    """The compact form of a selection used by the co-presence and hero-presence queries."""
    return selection.select("me_account_id", "match_id", "is_radiant", "won")


def match_page(selection: DataFrame, order_by: str = "start_time", order_dir: str = "desc",
               limit: int = 100, offset: int = 0) -> DataFrame:
    """One sorted page of each player's selection, with its 1-based place ``pos``.

    NULLs sort last in both directions and ``match_id`` breaks ties, so pages
    are repeatable.  The ``pos <= offset + limit`` filter lets Spark keep only
    that many rows per account before the final sort (a per-group top-k).
    """
    if order_by not in ORDER_KEYS:
        raise ValueError(f"order_by must be one of {ORDER_KEYS}")
    if order_dir not in ("asc", "desc"):
        raise ValueError("order_dir must be 'asc' or 'desc'")
    if not 1 <= int(limit) <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    if int(offset) < 0:
        raise ValueError("offset must be at least 0")
    key = F.col(order_by)
    key = key.desc_nulls_last() if order_dir == "desc" else key.asc_nulls_last()
    w = Window.partitionBy("me_account_id").orderBy(key, F.col("match_id").asc())
    ranked = selection.withColumn("pos", F.row_number().over(w).cast("bigint"))
    return ranked.where((F.col("pos") > offset) & (F.col("pos") <= offset + limit))
