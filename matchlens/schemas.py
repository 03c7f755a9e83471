"""Schemas of the stored tables and of the landed JSON payloads.

Every read declares its schema; nothing is inferred.  Absent JSON fields read
as NULL and unknown ones are ignored.  Fields whose JSON type varies (an
objective's value, a player's facet) are read as ``variant`` so that a later
step can tell an integer from a string or a fraction.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
TS = T.TimestampType()
F32 = T.FloatType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- stored state

GAME_MATCHES = _struct(
    ("match_id", L), ("start_time", TS), ("duration", I), ("game_mode", I),
    ("lobby_type", I), ("patch", I), ("region", I), ("radiant_win", B),
    ("avg_rank_tier", I), ("parse_status", S), ("source", S), ("replay_url", S),
    ("analysis_outcome", S), ("top_lane_outcome", S), ("mid_lane_outcome", S),
    ("bot_lane_outcome", S), ("stratz_fetched_at", TS),
)

MATCH_PLAYERS = _struct(
    ("match_id", L), ("player_slot", I), ("account_id", L), ("hero_id", I),
    ("is_radiant", B), ("kills", I), ("deaths", I), ("assists", I), ("gpm", I),
    ("xpm", I), ("last_hits", I), ("denies", I), ("hero_damage", I),
    ("tower_damage", I), ("hero_healing", I), ("net_worth", I), ("level", I),
    ("lane", I), ("lane_role", I), ("position", I), ("facet_id", I),
    ("party_id", L), ("party_size", I), ("leaver_status", I), ("imp", F32),
    ("rank_tier", I),
)

PLAYERS = _struct(
    ("account_id", L), ("persona", S), ("rank_tier", I), ("last_updated", TS),
    ("is_tracked", B),
)

INGEST_CURSORS = _struct(
    ("account_id", L), ("source", S), ("last_seen_match_id", L), ("last_run_at", TS),
)

ACCOUNT_TAGS = _struct(
    ("account_id", L), ("target_account_id", L), ("tag", S), ("tagged_at", TS), ("note", S),
)

MATCH_PLAYER_ITEMS = _struct(
    ("match_id", L), ("player_slot", I), ("slot_idx", I), ("item_id", I), ("ts_purchased", I),
)
MATCH_PLAYER_ABILITIES = _struct(
    ("match_id", L), ("player_slot", I), ("ability_id", I), ("level", I), ("time", I),
)
MATCH_DRAFT = _struct(
    ("match_id", L), ("order_idx", I), ("is_pick", B), ("is_radiant", B), ("hero_id", I),
    ("player_slot", I),
)
MATCH_OBJECTIVES = _struct(("match_id", L), ("time", I), ("type", S), ("value", I), ("slot", I))
MATCH_CHAT = _struct(("match_id", L), ("time", I), ("slot", I), ("type", S), ("text", S))
MATCH_TEAMFIGHTS = _struct(("match_id", L), ("start_ts", I), ("end_ts", I), ("deaths", I))

HEROES = T.StructType([
    T.StructField("hero_id", I, False), T.StructField("name", S), T.StructField("localized_name", S),
    T.StructField("primary_attr", S), T.StructField("roles", T.ArrayType(S)),
    T.StructField("facets", T.ArrayType(S)),
])
ITEMS = _struct(("item_id", I), ("name", S), ("cost", I))
ABILITIES = _struct(("ability_id", I), ("name", S), ("is_ultimate", B))

# ------------------------------------------------------------ landed envelopes

SUMMARY_PAGES = _struct(
    ("fetched_at", TS), ("account_id", L), ("run_id", S), ("page_no", I), ("payload", S),
)
DETAIL_DOCS = _struct(("fetched_at", TS), ("match_id", L), ("parse_accepted", B), ("payload", S))
OUTCOME_TAGS = _struct(("fetched_at", TS), ("requested", T.ArrayType(L)), ("payload", S))
GAME_CONSTANTS = _struct(("fetched_at", TS), ("kind", S), ("payload", S))

SECONDARY_STATS = _struct(
    ("match_id", L), ("player_slot", I), ("account_id", L), ("hero_id", I), ("kills", I), ("deaths", I), ("assists", I),
    ("imp", T.FloatType()), ("facet_id", I), ("start_time", TS), ("duration", I), ("game_mode", I), ("lobby_type", I),
    ("radiant_win", B))

# Sums and counts behind each average of a player's totals.
_SUMS = [("games", L), ("wins", L)] + [
    field for c in ("kills", "deaths", "assists", "gpm", "xpm", "imp") for field in ((f"sum_{c}", T.DecimalType(38, 6)), (f"n_{c}", L))]
PLAYER_TOTALS = _struct(("me_account_id", L), *_SUMS, ("first_match", TS), ("last_match", TS))
PLAYER_HERO_TOTALS = _struct(("me_account_id", L), ("hero_id", I), *_SUMS)
PLAYER_DAY_TOTALS = _struct(("me_account_id", L), ("day", T.DateType()), *_SUMS)

STORED_TABLES = {
    "game_matches": GAME_MATCHES,
    "match_players": MATCH_PLAYERS,
    "players": PLAYERS,
    "ingest_cursors": INGEST_CURSORS,
    "account_tags": ACCOUNT_TAGS,
    "summary_pages": SUMMARY_PAGES,
    "detail_docs": DETAIL_DOCS,
    "outcome_tags": OUTCOME_TAGS,
    "game_constants": GAME_CONSTANTS,
    "secondary_stats": SECONDARY_STATS,
    "match_player_items": MATCH_PLAYER_ITEMS,
    "match_player_abilities": MATCH_PLAYER_ABILITIES,
    "match_draft": MATCH_DRAFT,
    "match_objectives": MATCH_OBJECTIVES,
    "match_chat": MATCH_CHAT,
    "match_teamfights": MATCH_TEAMFIGHTS,
    "heroes": HEROES,
    "items": ITEMS,
    "abilities": ABILITIES,
    "player_totals": PLAYER_TOTALS,
    "player_hero_totals": PLAYER_HERO_TOTALS,
    "player_day_totals": PLAYER_DAY_TOTALS,
}

# ------------------------------------------------------------- landed payloads

# One element of a match-list page.
SUMMARY = _struct(
    ("match_id", L), ("player_slot", I), ("start_time", L), ("duration", I),
    ("game_mode", I), ("lobby_type", I), ("radiant_win", B), ("version", I),
    ("hero_id", I), ("kills", I), ("deaths", I), ("assists", I), ("average_rank", I),
    ("leaver_status", I), ("party_size", I), ("cluster", I), ("gold_per_min", I),
    ("xp_per_min", I), ("last_hits", I), ("denies", I), ("hero_damage", I),
    ("tower_damage", I), ("hero_healing", I), ("level", I), ("lane", I), ("lane_role", I),
)

_TIMED_KEY = T.ArrayType(_struct(("time", I), ("key", S)))

DETAIL_PLAYER = _struct(
    ("player_slot", I), ("account_id", L), ("hero_id", I), ("kills", I), ("deaths", I),
    ("assists", I), ("gold_per_min", I), ("xp_per_min", I), ("last_hits", I), ("denies", I),
    ("hero_damage", I), ("tower_damage", I), ("hero_healing", I), ("level", I), ("lane", I),
    ("lane_role", I), ("leaver_status", I), ("party_size", I), ("party_id", L),
    ("rank_tier", I), ("net_worth", I), ("total_gold", I),
    ("hero_variant", T.VariantType()), ("facet", T.VariantType()),
    ("item_0", I), ("item_1", I), ("item_2", I), ("item_3", I), ("item_4", I), ("item_5", I),
    ("backpack_0", I), ("backpack_1", I), ("backpack_2", I), ("item_neutral", I),
    ("ability_upgrades", T.ArrayType(_struct(("ability", I), ("level", I), ("time", I)))),
    ("ability_upgrades_arr", T.ArrayType(I)),
    ("purchase_log", _TIMED_KEY), ("kills_log", _TIMED_KEY),
    ("gold_t", T.ArrayType(L)), ("xp_t", T.ArrayType(L)),
    ("lh_t", T.ArrayType(I)), ("dn_t", T.ArrayType(I)),
)

DETAIL = _struct(
    ("match_id", L), ("start_time", L), ("duration", I), ("game_mode", I),
    ("lobby_type", I), ("radiant_win", B), ("average_rank", I), ("cluster", I),
    ("region", I), ("version", I), ("patch", I), ("replay_url", S),
    ("players", T.ArrayType(DETAIL_PLAYER)),
    ("picks_bans", T.ArrayType(_struct(
        ("order", I), ("is_pick", B), ("team", I), ("hero_id", I), ("player_slot", I)))),
    ("objectives", T.ArrayType(_struct(
        ("time", I), ("type", S), ("value", T.VariantType()), ("slot", I)))),
    ("chat", T.ArrayType(_struct(("time", I), ("slot", I), ("type", S), ("key", S)))),
    ("teamfights", T.ArrayType(_struct(("start", I), ("end", I), ("deaths", I)))),
)

OUTCOME_ANSWER = _struct(
    ("id", L), ("analysisOutcome", S), ("topLaneOutcome", S), ("midLaneOutcome", S),
    ("bottomLaneOutcome", S),
)
