"""Display labels and formatted values for report columns.

The label tables are parameters of the expressions that use them; the
defaults below are the names the game uses for its codes.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Game mode code -> name.
GAME_MODE_NAMES = {0: "Unknown", 1: "All Pick", 2: "Captains Mode", 3: "Random Draft", 4: "Single Draft",
                   5: "All Random", 22: "All Draft", 23: "Turbo"}
# Lobby type code -> name.
LOBBY_TYPE_NAMES = {0: "Unranked", 1: "Practice", 2: "Tournament", 3: "Tutorial", 4: "Co-op with Bots",
                    5: "Ranked Team", 6: "Ranked Solo", 7: "Ranked", 8: "1v1 Mid", 9: "Battle Cup"}
# How a match went -> label.
OUTCOME_NAMES = {"none": "Normal", "close_game": "Close", "comeback": "Comeback", "stomped": "Stomp"}
# Role (lane_role / position) code -> name.
POSITION_NAMES = {1: "Carry", 2: "Mid", 3: "Offlane", 4: "Soft Support", 5: "Hard Support"}
# Lane code -> name.
LANE_NAMES = {1: "Safe", 2: "Mid", 3: "Off", 4: "Roam", 5: "Jungle"}
# Rank medal (rank_tier div 10) -> name.
RANK_MEDAL_NAMES = {1: "Herald", 2: "Guardian", 3: "Crusader", 4: "Archon", 5: "Legend", 6: "Ancient",
                    7: "Divine", 8: "Immortal"}
# Objective event type -> label; other types lose a leading CHAT_MESSAGE_ and are lower-cased.
OBJECTIVE_LABELS = {
    "CHAT_MESSAGE_TOWER_KILL": "Tower", "CHAT_MESSAGE_TOWER_DENY": "Tower denied",
    "CHAT_MESSAGE_BARRACKS_KILL": "Barracks", "CHAT_MESSAGE_FIRSTBLOOD": "First blood",
    "CHAT_MESSAGE_ROSHAN_KILL": "Roshan", "CHAT_MESSAGE_AEGIS": "Aegis",
    "CHAT_MESSAGE_AEGIS_STOLEN": "Aegis stolen", "building_kill": "Building",
}

DASH = "—"


def lookup(code: Column, names: Mapping) -> Column:
    """The name of ``code`` in ``names``; NULL for an unknown or NULL code."""
    if not names:
        return F.lit(None).cast("string")
    m = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return F.when(code.isNull(), F.lit(None)).otherwise(F.try_element_at(m, code))


def rank_label(tier: Column, medals: Mapping = RANK_MEDAL_NAMES) -> Column:
    """``Legend 3`` from 53; a medal without stars is just its name; NULL reads as a dash."""
    medal = lookup((tier / 10).cast("int"), medals)
    stars = tier % 10
    name = F.coalesce(medal, F.lit(DASH))
    return (F.when(tier.isNull(), F.lit(DASH))
            .when(stars != 0, F.concat(name, F.lit(" "), stars.cast("string")))
            .otherwise(name))


def impact_band(imp: Column) -> Column:
    """Impact bands starting at -30, -10, 10 and 30."""
    return (F.when(imp.isNull(), F.lit(None)).when(imp >= 30, "great").when(imp >= 10, "good")
            .when(imp >= -10, "average").when(imp >= -30, "poor").otherwise("bad"))


def party_label(size: Column) -> Column:
    """``Solo`` for a missing or single-player party, else ``P<n>``."""
    return F.when(size.isNull() | (size <= 1), "Solo").otherwise(F.concat(F.lit("P"), size.cast("string")))


def duration_clock(seconds: Column) -> Column:
    """Match length as ``m:ss``."""
    return F.when(seconds.isNull(), F.lit(None)).otherwise(
        F.concat((seconds / 60).cast("bigint").cast("string"), F.lit(":"),
                 F.lpad((seconds % 60).cast("string"), 2, "0")))


def _one_decimal(x: Column) -> Column:
    return (F.floor(x * 10 + 0.5) / 10).cast("decimal(20,1)").cast("string")


def short_number(n: Column) -> Column:
    """``19.8k`` / ``1.2M`` style, halves rounded up; smaller values as whole numbers."""
    a = F.abs(n.cast("double"))
    one_dec = _one_decimal
    return (F.when(n.isNull(), F.lit(None))
            .when(a >= 1_000_000, F.concat(one_dec(n / 1_000_000), F.lit("M")))
            .when(a >= 1_000, F.concat(one_dec(n / 1_000), F.lit("k")))
            .otherwise(F.floor(n.cast("double") + 0.5).cast("bigint").cast("string")))
