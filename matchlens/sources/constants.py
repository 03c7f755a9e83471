"""Hero, item and ability dimensions from landed constants documents.

Each kind of constants document is a JSON object keyed by id or name.  The
latest document of a kind wins and replaces the previous dimension.  The
dimensions are fixed-size game data (a few hundred heroes and items, a few
thousand abilities) and do not grow with match history.  Each is built from
a single landed document, so its size is bounded by one row's payload; that
bound is why the operators may broadcast them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions.columns import strip_prefix

_HERO_VALUE = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType()),
    T.StructField("localized_name", T.StringType()), T.StructField("primary_attr", T.StringType()),
    T.StructField("roles", T.ArrayType(T.StringType())),
    # Each facet object stays compact JSON text with its keys in their original order.
    T.StructField("facets", T.ArrayType(T.StringType())),
])
_ITEM_VALUE = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("cost", T.IntegerType())])
_ABILITY_FLAGS = T.StructType([T.StructField("is_ultimate", T.BooleanType())])


def latest_payload(game_constants: DataFrame, kind: str) -> DataFrame:
    """The payload of the latest document of ``kind`` (one row, column ``payload``)."""
    return (game_constants.where(F.col("kind") == kind)
            .groupBy("kind").agg(F.max_by("payload", "fetched_at").alias("payload"))
            .select("payload"))


def hero_catalog(game_constants: DataFrame) -> DataFrame:
    """One row per hero: id, names, primary attribute, roles and facets ([] when absent)."""
    doc = latest_payload(game_constants, "heroes").select(
        F.explode(F.from_json("payload", T.MapType(T.StringType(), _HERO_VALUE))).alias("key", "h"))
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return doc.where(F.col("h.id").isNotNull()).select(
        F.col("h.id").alias("hero_id"), F.col("h.name").alias("name"),
        F.col("h.localized_name").alias("localized_name"), F.col("h.primary_attr").alias("primary_attr"),
        F.coalesce(F.col("h.roles"), empty).alias("roles"),
        F.coalesce(F.col("h.facets"), empty).alias("facets"))


def item_catalog(game_constants: DataFrame) -> DataFrame:
    """One row per item with an id: the map key is the item's name."""
    doc = latest_payload(game_constants, "items").select(
        F.explode(F.from_json("payload", T.MapType(T.StringType(), _ITEM_VALUE))).alias("name", "v"))
    return doc.where(F.col("v.id").isNotNull()).select(
        F.col("v.id").alias("item_id"), "name", F.col("v.cost").alias("cost"))


def ability_catalog(game_constants: DataFrame) -> DataFrame:
    """One row per ability id from the id map, with the ultimate flag looked up by name.

    A key may hold several comma-separated ids; blanks are trimmed and empty
    pieces skipped.  An id that recurs keeps its first occurrence in document
    order (keys in order, then pieces left to right).
    """
    ids = latest_payload(game_constants, "ability_ids").select(
        F.posexplode(F.from_json("payload", T.MapType(T.StringType(), T.StringType()))).alias("kpos", "key", "name"))
    pieces = ids.select("kpos", "name", F.posexplode(F.split("key", ",")).alias("ppos", "piece"))
    typed = pieces.select("kpos", "ppos", "name",
                          F.expr("try_cast(trim(piece) AS INT)").alias("ability_id"),
                          F.trim("piece").alias("piece"))
    firsts = (typed.where((F.col("piece") != "") & F.col("ability_id").isNotNull())
              .groupBy("ability_id")
              .agg(F.min_by("name", F.struct("kpos", "ppos")).alias("name")))
    flags = latest_payload(game_constants, "abilities").select(
        F.explode(F.from_json("payload", T.MapType(T.StringType(), _ABILITY_FLAGS))).alias("name", "f")
    ).select("name", F.col("f.is_ultimate").alias("flag"))
    return firsts.join(F.broadcast(flags), "name", "left").select(
        "ability_id", "name", F.coalesce(F.col("flag"), F.lit(False)).alias("is_ultimate"))


def hero_names(heroes: DataFrame) -> DataFrame:
    """``hero_id`` with its display name and slug (the internal name without ``npc_dota_hero_``)."""
    return heroes.select("hero_id", F.col("localized_name").alias("_localized"),
                         strip_prefix("name", "npc_dota_hero_").alias("_slug"))


def display_name(hero_id_col: str = "hero_id") -> F.Column:
    """Display name after a join with ``hero_names``: the localized name, else ``Hero <id>``."""
    return F.when(F.col(hero_id_col).isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("_localized"), F.concat(F.lit("Hero "), F.col(hero_id_col).cast("string"))))


def name_heroes(df: DataFrame, heroes: DataFrame, hero_id_col: str = "hero_id",
                name_col: str = "hero_name", slug_col: str | None = "hero_slug") -> DataFrame:
    """Add a hero's display name (and slug) to ``df``; unknown heroes read ``Hero <id>``.

    The hero dimension is fixed game data, so it is broadcast.
    """
    names = hero_names(heroes).withColumnRenamed("hero_id", "_hid")
    joined = df.join(F.broadcast(names), F.col(hero_id_col) == F.col("_hid"), "left")
    out = joined.withColumn(name_col, display_name(hero_id_col))
    if slug_col:
        out = out.withColumn(slug_col, F.col("_slug"))
    return out.drop("_hid", "_localized", "_slug")


def hero_search(heroes: DataFrame, query: str = "") -> DataFrame:
    """Heroes whose display name contains ``query``, ignoring case."""
    out = heroes.select("hero_id", "localized_name")
    if query:
        out = out.where(F.lower(F.col("localized_name")).contains(F.lower(F.lit(query))))
    return out
