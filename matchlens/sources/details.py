"""Landed match documents: de-duplication, parsing and quarantine.

A landed row holds one fetched match document (or NULL when the match was not
found).  The same row may land twice, and a match may be fetched several
times with different content.  All per-document work is keyed by
``match_id``: the rows are shuffled once by ``match_id`` to drop exact copies,
and every later step (latest document per match, merges into the match and
seat tables) reuses that partitioning instead of shuffling the large payloads
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.functions.columns import is_json_value


def distinct_landed(detail_docs: DataFrame) -> DataFrame:
    """Landed rows with exact copies removed (rows identical in all columns count once).

    Copies are found within each match's rows, ordered by arrival, by
    comparing each row with the previous one; the payload is compared through
    its MD5 digest and its NULL flag.
    """
    rows = detail_docs.select(
        "fetched_at", "match_id", "parse_accepted", "payload",
        F.md5(F.coalesce(F.col("payload"), F.lit(""))).alias("_digest"),
        F.col("payload").isNull().alias("_no_payload"))
    order = ["fetched_at", "parse_accepted", "_digest", "_no_payload"]
    w = Window.partitionBy("match_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    same = F.lit(True)
    for c in order:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    flagged = rows.withColumn("_keep", first | ~F.coalesce(same, F.lit(False)))
    return flagged.where(F.col("_keep")).drop("_keep", "_no_payload")


def parse_documents(landed: DataFrame) -> DataFrame:
    """Add the parsed document ``doc`` and the quarantine verdict ``reason`` / ``accepted``.

    Reasons, first that applies: ``unreadable`` (not a JSON object),
    ``id_mismatch`` (the document's match id differs from the envelope's),
    ``null_key`` (a player without slot or a pick without order) and
    ``duplicate_key`` (two players in one slot, or two picks with one order).
    A NULL payload (match not found) is accepted.
    """
    # A mistyped value does not make a document unreadable; it reads as NULL.
    whole = is_json_value("payload", "{")
    # A filter on the verdict must not move below this step, or each of its terms parses the payload again;
    # Spark moves no filter past a row number.
    return with_verdict(landed.select("*", F.from_json("payload", schemas.DETAIL).alias("doc"), whole.alias("_whole"),
                                      F.monotonically_increasing_id().alias("_row")))


def with_verdict(parsed: DataFrame) -> DataFrame:
    d = F.col("doc")
    players, picks = d["players"], d["picks_bans"]
    null_key = (F.coalesce(F.exists(players, lambda p: p["player_slot"].isNull()), F.lit(False))
                | F.coalesce(F.exists(picks, lambda p: p["order"].isNull()), F.lit(False)))
    dup_key = (F.coalesce(F.size(F.array_distinct(F.transform(players, lambda p: p["player_slot"])))
                          < F.size(players), F.lit(False))
               | F.coalesce(F.size(F.array_distinct(F.transform(picks, lambda p: p["order"])))
                            < F.size(picks), F.lit(False)))
    reason = (F.when(F.col("payload").isNull(), F.lit(None))
              .when(~F.col("_whole"), "unreadable")
              .when(~d["match_id"].eqNullSafe(F.col("match_id")), "id_mismatch")
              .when(null_key, "null_key")
              .when(dup_key, "duplicate_key"))
    return (parsed.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull() & (F.col("_row") >= 0))
            .withColumn("parsed", F.col("accepted") & F.col("payload").isNotNull()
                        & d["version"].isNotNull()).drop("_whole", "_row"))


def landed_documents(detail_docs: DataFrame) -> DataFrame:
    """Distinct landed rows, parsed, with their verdict."""
    return parse_documents(distinct_landed(detail_docs))


def judged_documents(detail_docs: DataFrame) -> DataFrame:
    """Landed documents for loads that write them once and read them for many tables.

    ``newest`` marks the document that ``latest_parsed`` picks, so no reader has
    to order the documents again.  Rejected payloads are kept; of the others only
    whether there was one.
    """
    rows = landed_documents(detail_docs).withColumn("_row", F.monotonically_increasing_id())
    arrival = F.when(F.col("parsed"), F.struct("fetched_at", "_digest", "_row"))
    newest = arrival == F.max(arrival).over(Window.partitionBy("match_id"))
    return rows.select(
        "*", F.coalesce(newest, F.lit(False)).alias("newest")).withColumn(
        "payload", F.when(F.col("accepted") & F.col("payload").isNotNull(), "").otherwise(F.col("payload"))).drop("_row")


def quarantine_report(docs: DataFrame) -> DataFrame:
    """One row per distinct landed row: match, arrival, verdict and reason."""
    return docs.select("match_id", "fetched_at", "accepted", "reason")


def latest_parsed(docs: DataFrame) -> DataFrame:
    """The newest parsed document of each match (by arrival); older ones are superseded."""
    w = Window.partitionBy("match_id").orderBy(F.col("fetched_at").desc(), F.col("_digest").desc())
    return (docs.where(F.col("parsed"))
            .withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def doc_players(latest: DataFrame) -> DataFrame:
    """One row per player of the latest parsed documents: ``match_id`` and the player struct ``p``."""
    return latest.select("match_id", F.explode(F.col("doc.players")).alias("p"))

