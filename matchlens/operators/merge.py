"""Merges of landed data into the stored tables, as pure functions ``(current, incoming) -> next``.

Plain Parquet has no MERGE, so each merge is a join on the table key.  Four
rules are kept apart:

- stored rows win (summary loads): ``left_anti`` then union;
- a non-NULL new value wins (match headers from documents): per-column
  ``max_by`` of the latest non-NULL value, then ``coalesce`` with the old one;
- the new row wins, even with NULL (seats from documents, outcome tags);
- a match's child rows are replaced as a set.

Presence of a new row is tested with an explicit flag, never with a nullable
column.  Repeating a merge with the same input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators import normalize
from matchlens.functions.ranking import global_position
from matchlens.sources.tables import align

DEFAULT_AS_OF = "2025-01-01 00:00:00"
RECENT_DAYS = 14

HEADER_COLUMNS = ["start_time", "duration", "game_mode", "lobby_type", "patch", "region", "radiant_win",
                  "avg_rank_tier", "replay_url"]


def _as_of(as_of) -> Column:
    return F.lit(as_of if as_of is not None else DEFAULT_AS_OF).cast("timestamp")


# ------------------------------------------------------------ match documents

def classify_documents(docs: DataFrame, game_matches: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accepted landed rows with the outcome each one has when applied in arrival order.

    ``outcome`` is ``unavailable`` (no document), ``parsed``, ``requested``
    (a parse was accepted and the match started within 14 days of ``as_of``)
    or ``unparseable``.  The start time tested is the stored one as it stands
    when the row applies (earlier parsed documents may have filled it), else
    the document's own.
    """
    accepted = docs.where(F.col("accepted"))
    d = F.col("doc")
    rows = accepted.select(
        "match_id", "fetched_at", "_digest", "parse_accepted", "payload", "parsed", "doc",
        F.timestamp_seconds(d["start_time"]).alias("doc_start"))
    stored = game_matches.select("match_id", F.col("start_time").alias("stored_start"))
    rows = rows.join(stored, "match_id", "left")
    w = (Window.partitionBy("match_id").orderBy("fetched_at", "_digest")
         .rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.last(F.when(F.col("parsed"), F.col("doc_start")), ignorenulls=True).over(w)
    start = F.coalesce(earlier, F.col("stored_start"), F.col("doc_start"))
    recent = start > (_as_of(as_of) - F.make_dt_interval(F.lit(RECENT_DAYS)))
    outcome = (F.when(F.col("payload").isNull(), "unavailable")
               .when(F.col("parsed"), "parsed")
               .when(F.coalesce(F.col("parse_accepted"), F.lit(False)) & F.coalesce(recent, F.lit(False)),
                     "requested")
               .otherwise("unparseable"))
    return rows.withColumn("outcome", outcome)


STATUS_OF_OUTCOME = {"unavailable": "unavailable", "parsed": "parsed", "requested": "pending",
                     "unparseable": "unparseable"}


def merge_match_details(game_matches: DataFrame, classified: DataFrame) -> DataFrame:
    """Next match table after applying accepted documents in arrival order.

    Header columns take the latest non-NULL value from parsed documents and
    keep their own otherwise; the status is that of the last applied row.
    A match not yet stored is inserted only when some document parsed.
    """
    parsed_hdr = normalize.detail_header(classified.where(F.col("parsed")))
    order = F.struct("fetched_at", "_digest")
    status = F.create_map(*[x for k, v in STATUS_OF_OUTCOME.items() for x in (F.lit(k), F.lit(v))])
    per_match_status = classified.groupBy("match_id").agg(
        F.max_by(F.col("outcome"), order).alias("last_outcome"))
    latest_values = parsed_hdr.groupBy("match_id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("fetched_at"))).alias(f"new_{c}")
          for c in HEADER_COLUMNS],
        F.lit(True).alias("has_parsed"))
    incoming = per_match_status.join(latest_values, "match_id", "left").withColumn(
        "new_status", F.element_at(status, F.col("last_outcome"))).withColumn("_incoming", F.lit(True))
    current = game_matches.withColumn("_stored", F.lit(True))
    j = current.join(incoming, "match_id", "full_outer")
    stored = F.coalesce(F.col("_stored"), F.lit(False))
    arrived = F.coalesce(F.col("_incoming"), F.lit(False))
    keep = stored | F.coalesce(F.col("has_parsed"), F.lit(False))
    cols = []
    for f in schemas.GAME_MATCHES.fields:
        c = f.name
        if c == "match_id":
            expr = F.col("match_id")
        elif c in HEADER_COLUMNS:
            expr = F.coalesce(F.col(f"new_{c}"), F.col(c))
        elif c == "parse_status":
            expr = F.when(arrived, F.col("new_status")).otherwise(F.col(c))
        elif c == "source":
            expr = F.when(stored, F.col(c)).otherwise(F.lit("opendota"))
        else:
            expr = F.col(c)
        cols.append(expr.cast(f.dataType).alias(c))
    return j.where(keep).select(*cols)


def upsert_seats(match_players: DataFrame, docs: DataFrame) -> DataFrame:
    """Next seat table: each seat found in a parsed document takes the values of the latest such document.

    All columns are overwritten, even with NULL, except ``imp``, which keeps
    the stored value (NULL for a new seat).  Seats not in any document stay.
    """
    players = docs.where(F.col("parsed")).select(
        "match_id", "fetched_at", "_digest", F.explode(F.col("doc.players")).alias("p"))
    w = Window.partitionBy("match_id", F.col("p.player_slot")).orderBy(
        F.col("fetched_at").desc(), F.col("_digest").desc())
    newest = players.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    incoming = normalize.detail_seats(newest).drop("imp").withColumn("_incoming", F.lit(True))
    new_cols = [c for c in incoming.columns if c not in ("match_id", "player_slot", "_incoming")]
    inc = incoming.select("match_id", "player_slot", "_incoming", *[F.col(c).alias(f"new_{c}") for c in new_cols])
    j = match_players.join(inc, ["match_id", "player_slot"], "full_outer")
    arrived = F.coalesce(F.col("_incoming"), F.lit(False))
    cols = []
    for f in schemas.MATCH_PLAYERS.fields:
        c = f.name
        if c in ("match_id", "player_slot", "imp"):
            expr = F.col(c)
        else:
            expr = F.when(arrived, F.col(f"new_{c}")).otherwise(F.col(c))
        cols.append(expr.cast(f.dataType).alias(c))
    return j.select(*cols)


def replace_children(current: DataFrame | None, incoming: DataFrame, replaced_matches: DataFrame) -> DataFrame:
    """Replace the child rows of every match in ``replaced_matches`` (a ``match_id`` column) as a set.

    A match whose newest document has an empty list loses its old rows.
    """
    if current is None:
        return incoming
    kept = current.join(replaced_matches.select("match_id"), "match_id", "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def load_report(classified: DataFrame, docs: DataFrame) -> DataFrame:
    """One row counting the outcomes of a detail load: parsed, requested, unparseable, unavailable, errors."""
    counts = classified.select(
        *[F.when(F.col("outcome") == k, 1).otherwise(0).alias(k) for k in
          ("parsed", "requested", "unparseable", "unavailable")], F.lit(0).alias("errors"))
    errors = docs.where(~F.col("accepted")).select(
        *[F.lit(0).alias(k) for k in ("parsed", "requested", "unparseable", "unavailable")],
        F.lit(1).alias("errors"))
    u = counts.unionByName(errors)
    return u.agg(*[F.coalesce(F.sum(k), F.lit(0)).cast("bigint").alias(k)
                   for k in ("parsed", "requested", "unparseable", "unavailable", "errors")])


def enrich_backlog(game_matches: DataFrame, as_of=DEFAULT_AS_OF, limit: int | None = None,
                   recent_only: bool = False, include_parsed: bool = False) -> DataFrame:
    """Stored matches still needing a detail fetch, newest first, with their place ``pos``.

    A limit of 0 means no limit.
    """
    df = game_matches
    if not include_parsed:
        df = df.where(F.col("parse_status").isNull() | ~F.col("parse_status").isin("parsed", "unparseable"))
    if recent_only:
        df = df.where(F.col("start_time") >= _as_of(as_of) - F.make_dt_interval(F.lit(RECENT_DAYS)))
    return _ranked_backlog(df, limit)


def _ranked_backlog(df: DataFrame, limit: int | None) -> DataFrame:
    order = [F.col("start_time").desc_nulls_last(), F.col("match_id").asc()]
    rows = df.select("match_id", "start_time")
    if limit:
        # A bounded top-k: Spark keeps only ``limit`` rows per task before the final sort.
        top = rows.orderBy(*order).limit(int(limit)).coalesce(1)
        w = Window.partitionBy(F.lit(0)).orderBy(*order)
        return top.withColumn("pos", F.row_number().over(w).cast("bigint"))
    return global_position(rows, order)


def outcome_backlog(game_matches: DataFrame, limit: int | None = None, refetch: bool = False) -> DataFrame:
    """Stored matches whose outcome tags were never requested (all if ``refetch``), newest first."""
    df = game_matches if refetch else game_matches.where(F.col("stratz_fetched_at").isNull())
    return _ranked_backlog(df, limit)



# -------------------------------------------------------------- match lists

def _first_by_arrival(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the summary first by (fetched_at, page_no, pos); later copies lose."""
    order = F.struct("fetched_at", "page_no", "pos", "run_id")
    others = [c for c in summaries.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    return (summaries.groupBy(*keys).agg(F.min_by(row, order).alias("_first"))
            .select(*keys, "_first.*"))


def insert_new(current: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows win: add only incoming rows whose key is absent from ``current``."""
    fresh = incoming.join(current.select(*keys), keys, "left_anti")
    return current.unionByName(fresh.select(*current.columns))


def summary_matches(summaries: DataFrame) -> DataFrame:
    """Match rows built from the first summary of each match."""
    first = _first_by_arrival(summaries.where(F.col("match_id").isNotNull()), ["match_id"])
    parsed = F.col("version").isNotNull() & (F.col("version") != 0)
    rows = first.select(
        "match_id", "start_time", "duration", "game_mode", "lobby_type", "radiant_win",
        F.col("average_rank").alias("avg_rank_tier"), F.col("cluster").alias("region"),
        F.when(parsed, "parsed").otherwise("unparsed").alias("parse_status"),
        F.lit("opendota").alias("source"))
    return align(rows, schemas.GAME_MATCHES)


def summary_seats(summaries: DataFrame) -> DataFrame:
    """The requesting account's seat from the first summary of each (match, slot)."""
    ok = summaries.where(F.col("match_id").isNotNull() & F.col("player_slot").isNotNull())
    first = _first_by_arrival(ok, ["match_id", "player_slot"])
    rows = first.select(
        "match_id", "player_slot", "account_id", "hero_id",
        (F.col("player_slot") < 128).alias("is_radiant"), "kills", "deaths", "assists",
        F.col("gold_per_min").alias("gpm"), F.col("xp_per_min").alias("xpm"), "last_hits", "denies",
        "hero_damage", "tower_damage", "hero_healing", "level", "lane", "lane_role", "leaver_status",
        "party_size", F.col("average_rank").alias("rank_tier"))
    return align(rows, schemas.MATCH_PLAYERS)


def load_summary_matches(game_matches: DataFrame, summaries: DataFrame) -> DataFrame:
    """Next match table: stored rows unchanged plus the matches it lacks."""
    return insert_new(align(game_matches, schemas.GAME_MATCHES), summary_matches(summaries), ["match_id"])


def load_summary_seats(match_players: DataFrame, summaries: DataFrame) -> DataFrame:
    """Next seat table: stored rows unchanged plus the requesting accounts' seats it lacks."""
    return insert_new(align(match_players, schemas.MATCH_PLAYERS), summary_seats(summaries),
                      ["match_id", "player_slot"])


def new_match_summaries(summaries: DataFrame, match_players: DataFrame) -> DataFrame:
    """Distinct (account, match) of summaries whose match is not stored for that account."""
    ok = summaries.where(F.col("match_id").isNotNull())
    firsts = ok.groupBy("account_id", "match_id").agg(
        F.min_by("start_time", F.struct("fetched_at", "page_no", "pos", "run_id")).alias("start_time"))
    known = match_players.where(F.col("account_id").isNotNull()).select("account_id", "match_id")
    return firsts.join(known, ["account_id", "match_id"], "left_anti")


def refresh_report(new: DataFrame, match_players: DataFrame, players: DataFrame) -> DataFrame:
    """Per tracked account: new matches, newest stored match and the overall total of new matches."""
    tracked = players.where(F.col("is_tracked")).select("account_id").distinct()
    counts = new.groupBy("account_id").agg(F.count(F.lit(1)).alias("new_matches"))
    existing = (match_players.join(tracked, "account_id", "left_semi")
                .groupBy("account_id").agg(F.max("match_id").alias("max_existing")))
    rows = (tracked.join(counts, "account_id", "left").join(existing, "account_id", "left")
            .withColumn("new_matches", F.coalesce(F.col("new_matches"), F.lit(0)).cast("bigint")))
    total = new.join(tracked, "account_id", "left_semi").agg(F.count(F.lit(1)).alias("total_new"))
    return rows.crossJoin(F.broadcast(total)).select("account_id", "new_matches", "max_existing", "total_new")


def advance_cursors(cursors: DataFrame, summaries: DataFrame, as_of=DEFAULT_AS_OF,
                    source: str = "opendota") -> DataFrame:
    """Next cursors: each loaded account's lowest match id so far, stamped with ``as_of``."""
    lows = (summaries.where(F.col("match_id").isNotNull()).groupBy("account_id")
            .agg(F.min("match_id").alias("_low")).withColumn("source", F.lit(source)))
    j = align(cursors, schemas.INGEST_CURSORS).join(lows, ["account_id", "source"], "full_outer")
    moved = F.col("_low").isNotNull()
    return j.select(
        "account_id", "source",
        F.when(moved, F.least("last_seen_match_id", "_low")).otherwise(F.col("last_seen_match_id"))
        .alias("last_seen_match_id"),
        F.when(moved, _as_of(as_of)).otherwise(F.col("last_run_at")).alias("last_run_at"))


def mark_tracked(players: DataFrame, summary_pages: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Next players: every account with a landed page is tracked and stamped; others unchanged."""
    loaded = summary_pages.select("account_id").distinct().withColumn("_loaded", F.lit(True))
    j = align(players, schemas.PLAYERS).join(loaded, "account_id", "full_outer")
    hit = F.coalesce(F.col("_loaded"), F.lit(False))
    return j.select(
        "account_id", "persona", "rank_tier",
        F.when(hit, _as_of(as_of)).otherwise(F.col("last_updated")).alias("last_updated"),
        F.when(hit, F.lit(True)).otherwise(F.col("is_tracked")).alias("is_tracked"))


# ------------------------------------------------------------- outcome tags

def merge_outcomes(game_matches: DataFrame, answered: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Next match table after applying outcome answers in arrival order.

    A stored match answered in some row takes the tags of its latest answer,
    even NULL ones; every stored match requested or answered is stamped with
    ``as_of``.  Unknown matches are not inserted.
    """
    from matchlens.sources.outcomes import TAGS, tag_rows

    tags = tag_rows(answered)
    latest = tags.groupBy("match_id").agg(
        F.max_by(F.struct(*TAGS.keys()), "fetched_at").alias("_t")).withColumn("_answered", F.lit(True))
    asked = answered.select(F.explode("requested").alias("match_id")).where(F.col("match_id").isNotNull())
    touched = asked.unionByName(tags.select("match_id")).distinct().withColumn("_touched", F.lit(True))
    j = (align(game_matches, schemas.GAME_MATCHES)
         .join(latest, "match_id", "left").join(touched, "match_id", "left"))
    answered_flag = F.coalesce(F.col("_answered"), F.lit(False))
    cols = []
    for f in schemas.GAME_MATCHES.fields:
        c = f.name
        if c in TAGS:
            expr = F.when(answered_flag, F.col(f"_t.{c}")).otherwise(F.col(c))
        elif c == "stratz_fetched_at":
            expr = F.when(F.coalesce(F.col("_touched"), F.lit(False)), _as_of(as_of)).otherwise(F.col(c))
        else:
            expr = F.col(c)
        cols.append(expr.cast(f.dataType).alias(c))
    return j.select(*cols)


# ------------------------------------------------------------ second source

_SECOND_SEAT = ("account_id", "hero_id", "kills", "deaths", "assists", "imp", "facet_id")
_SECOND_MATCH = ("start_time", "duration", "game_mode", "lobby_type", "radiant_win")


def merge_second_seats(match_players: DataFrame, secondary_stats: DataFrame) -> DataFrame:
    """Next seats: values and whole seats the first source lacks come from the second; stored values stay.

    The anonymous account 0 is a stored value.  A new seat's side follows from its slot.
    """
    second = secondary_stats.where(F.col("match_id").isNotNull() & F.col("player_slot").isNotNull()).groupBy(
        "match_id", "player_slot").agg(*[F.min(c).alias(f"_{c}") for c in _SECOND_SEAT])
    joined = match_players.withColumn("_known", F.lit(True)).join(second, ["match_id", "player_slot"], "full_outer")
    filled = {c: F.coalesce(F.col(c), F.col(f"_{c}")) for c in _SECOND_SEAT}
    filled["is_radiant"] = F.when(F.col("_known"), F.col("is_radiant")).otherwise(F.col("player_slot") < 128)
    return joined.select(*[filled.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in match_players.schema])


def merge_second_matches(game_matches: DataFrame, secondary_stats: DataFrame, source: str = "stratz") -> DataFrame:
    """Next matches: missing values and matches come from the second source, from the lowest seat that has a value."""
    second = secondary_stats.where(F.col("match_id").isNotNull()).groupBy("match_id").agg(
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("player_slot"))).alias(f"_{c}") for c in _SECOND_MATCH])
    joined = game_matches.withColumn("_known", F.lit(True)).join(second, "match_id", "full_outer")
    filled = {c: F.coalesce(F.col(c), F.col(f"_{c}")) for c in _SECOND_MATCH}
    for column, value in (("source", source), ("parse_status", "unparsed")):
        filled[column] = F.when(F.col("_known"), F.col(column)).otherwise(F.lit(value))
    return joined.select(*[filled.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in game_matches.schema])
