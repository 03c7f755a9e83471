"""Runnable queries and jobs over landed match documents and game constants.

Documents are de-duplicated, parsed and judged once per run
(``landed_documents``); the merges and the six child tables all read that one
parsed view.  Queries that produce a next stored table write it to a fresh
folder under the session's shared root and return the written table.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators import merge, normalize
from matchlens.session import new_run_dir, use_utc, written
from matchlens.sources import constants as const
from matchlens.sources import details as det
from matchlens.sources.tables import Tables, align, table_path, write_table, write_version


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return det.landed_documents(Tables(spark, base_dir).detail_docs)


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return det.latest_parsed(_docs(spark, base_dir))


# -------------------------------------------------------------- quarantine

def detail_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct landed document with its verdict and the reason for a rejection."""
    return det.quarantine_report(_docs(spark, base_dir))


# ------------------------------------------------------------------ merges

def detail_match_merge(spark: SparkSession, base_dir: str, as_of=merge.DEFAULT_AS_OF,
                       out_dir: str | None = None) -> DataFrame:
    """The next match table after applying landed documents; written and returned."""
    t = Tables(spark, base_dir)
    # The merge reads the parsed documents twice (status and header values); parse them once.
    docs = _docs(spark, base_dir).persist(StorageLevel.MEMORY_AND_DISK)
    classified = merge.classify_documents(docs, t.game_matches, as_of)
    nxt = merge.merge_match_details(t.game_matches, classified)
    out = out_dir or new_run_dir(spark, "detail_match_merge")
    merged = write_table(nxt, table_path(out, "game_matches"))
    docs.unpersist()
    return merged


def detail_seat_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The next seat table after upserting every seat of parsed documents; written and returned."""
    t = Tables(spark, base_dir)
    nxt = merge.upsert_seats(t.match_players, _docs(spark, base_dir))
    out = out_dir or new_run_dir(spark, "detail_seat_upsert")
    return write_table(nxt, table_path(out, "match_players"))


# ------------------------------------------------------------ child tables

CHILD_TABLES = {
    "match_player_items": lambda latest: normalize.detail_items(det.doc_players(latest)),
    "match_player_abilities": lambda latest: normalize.detail_abilities(det.doc_players(latest)),
    "match_draft": normalize.detail_draft,
    "match_objectives": normalize.detail_objectives,
    "match_chat": normalize.detail_chat,
    "match_teamfights": normalize.detail_teamfights,
}


def _replace_rows(spark: SparkSession, base_dir: str, name: str, out_dir: str | None) -> DataFrame:
    """Write the next version of one child table: rows of each newly parsed match replace its old ones."""
    latest = _latest(spark, base_dir)
    rows = align(CHILD_TABLES[name](latest), schemas.STORED_TABLES[name])
    stored = Tables(spark, base_dir).find(name)
    nxt = rows if stored is None else merge.replace_children(stored, rows, latest.select("match_id"))
    return write_table(nxt, table_path(out_dir or new_run_dir(spark, name), name))


def detail_items(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final inventory rows of the newest parsed document of each match; written and returned."""
    return _replace_rows(spark, base_dir, "match_player_items", out_dir)


def detail_abilities(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Skill upgrade rows of the newest parsed document of each match; written and returned."""
    return _replace_rows(spark, base_dir, "match_player_abilities", out_dir)


def detail_draft(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pick and ban rows of the newest parsed document of each match; written and returned."""
    return _replace_rows(spark, base_dir, "match_draft", out_dir)


def detail_objectives(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Objective rows of the newest parsed document of each match; written and returned."""
    return _replace_rows(spark, base_dir, "match_objectives", out_dir)


def detail_chat(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chat rows of the newest parsed document of each match; written and returned."""
    return _replace_rows(spark, base_dir, "match_chat", out_dir)


def detail_teamfights(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Team-fight rows of the newest parsed document of each match; written and returned."""
    return _replace_rows(spark, base_dir, "match_teamfights", out_dir)


# ------------------------------------------------------------------ backlog

def enrich_backlog(spark: SparkSession, base_dir: str, as_of=merge.DEFAULT_AS_OF, limit: int | None = None,
                   recent_only: bool = False, include_parsed: bool = False) -> DataFrame:
    """Stored matches still needing a detail fetch, newest first."""
    use_utc(spark)
    return merge.enrich_backlog(Tables(spark, base_dir).game_matches, as_of, limit, recent_only, include_parsed)


ENRICH_BACKLOG_SQL = """
SELECT match_id, start_time,
       row_number() OVER (ORDER BY start_time DESC NULLS LAST, match_id ASC) AS pos
FROM game_matches
WHERE parse_status IS NULL OR parse_status NOT IN ('parsed', 'unparseable')
"""


def enrich_report(spark: SparkSession, base_dir: str, as_of=merge.DEFAULT_AS_OF) -> DataFrame:
    """Counts of the outcomes a detail load of the landed documents has."""
    t = Tables(spark, base_dir)
    docs = written(_docs(spark, base_dir).select(
        "match_id", "fetched_at", "_digest", "parse_accepted", F.when(F.col("payload").isNotNull(), "").alias("payload"),
        "parsed", "accepted", F.struct("doc.start_time").alias("doc")), "documents")
    return merge.load_report(merge.classify_documents(docs, t.game_matches, as_of), docs)


def enrich_job(spark: SparkSession, base_dir: str, as_of=merge.DEFAULT_AS_OF,
               out_dir: str | None = None, current: Mapping[str, str] | None = None, buckets: int = 0) -> DataFrame:
    """Load landed documents: quarantine, next matches and seats, replaced child tables; return the report.

    The parsed, judged documents are written once and every output reads
    that copy, so the payloads are parsed a single time and lineage is cut.
    A document loads wholly or not at all, and rerunning over the same input
    yields the same tables.  With ``buckets``, matches and seats are written in
    that many buckets; read from such a version, they are merged without a shuffle.
    """
    use_utc(spark)
    t = Tables(spark, base_dir, current)
    out = out_dir or new_run_dir(spark, "enrich_job")
    docs = write_table(det.judged_documents(t.detail_docs), os.path.join(out, "_parsed_documents.parquet"))
    write_table(docs.where(~F.col("accepted")).select("match_id", "fetched_at", "payload", "reason"),
                table_path(out, "detail_quarantine"))
    classified = merge.classify_documents(docs, t.game_matches, as_of)
    write_version(merge.merge_match_details(t.game_matches, classified), "game_matches", table_path(out, "game_matches", buckets))
    write_version(merge.upsert_seats(t.match_players, docs), "match_players", table_path(out, "match_players", buckets))
    latest = docs.where("newest")
    replaced = latest.select("match_id")
    for name, build in CHILD_TABLES.items():
        nxt = merge.replace_children(t.find(name), align(build(latest), schemas.STORED_TABLES[name]), replaced)
        write_table(nxt, table_path(out, name))
    report = merge.load_report(classified, docs)
    return write_table(report, table_path(out, "enrich_report"))


def parsed_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The matches whose documents a finished ``enrich_job`` applied from ``out_dir``."""
    return spark.read.parquet(os.path.join(out_dir, "_parsed_documents.parquet")).where("parsed").select("match_id").distinct()


# --------------------------------------------------------------- constants

def hero_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The hero dimension from the latest hero constants; written and returned."""
    rows = const.hero_catalog(Tables(spark, base_dir).game_constants)
    return write_table(rows, table_path(out_dir or new_run_dir(spark, "heroes"), "heroes"))


def item_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The item dimension from the latest item constants; written and returned."""
    rows = const.item_catalog(Tables(spark, base_dir).game_constants)
    return write_table(rows, table_path(out_dir or new_run_dir(spark, "items"), "items"))


def ability_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ability dimension from the latest id map and ability flags; written and returned."""
    rows = const.ability_catalog(Tables(spark, base_dir).game_constants)
    return write_table(rows, table_path(out_dir or new_run_dir(spark, "abilities"), "abilities"))


def hero_search(spark: SparkSession, base_dir: str, query: str = "") -> DataFrame:
    """Heroes whose display name contains ``query``, ignoring case."""
    return const.hero_search(const.hero_catalog(Tables(spark, base_dir).game_constants), query)


def named_seats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored seats with hero names; heroes missing from the constants read ``Hero <id>``."""
    t = Tables(spark, base_dir)
    seats = t.match_players.select("match_id", "player_slot", "account_id", "hero_id")
    return const.name_heroes(seats, const.hero_catalog(t.game_constants))


def constants_load_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the hero, item and ability tables from landed constants; return their sizes."""
    t = Tables(spark, base_dir)
    out = out_dir or new_run_dir(spark, "constants_load_job")
    tables = {
        "heroes": write_table(const.hero_catalog(t.game_constants), table_path(out, "heroes")),
        "items": write_table(const.item_catalog(t.game_constants), table_path(out, "items")),
        "abilities": write_table(const.ability_catalog(t.game_constants), table_path(out, "abilities")),
    }
    z = F.lit(0).cast("bigint")
    parts = [df.select(*[(F.lit(1).cast("bigint") if k == name else z).alias(k) for k in tables])
             for name, df in tables.items()]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.agg(*[F.coalesce(F.sum(k), z).alias(k) for k in tables])
