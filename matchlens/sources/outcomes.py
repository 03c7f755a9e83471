"""Landed outcome-tag answers.

An answer document maps an alias to NULL or to one match's tags; the request
that produced it lists the match ids asked for (at most a few dozen), so every
step here works inside one landed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens import schemas

_ANSWERS = T.MapType(T.StringType(), schemas.OUTCOME_ANSWER)
TAGS = {"analysis_outcome": "analysisOutcome", "top_lane_outcome": "topLaneOutcome",
        "mid_lane_outcome": "midLaneOutcome", "bot_lane_outcome": "bottomLaneOutcome"}


def distinct_answers(outcome_tags: DataFrame) -> DataFrame:
    """Landed rows with exact copies removed, and the list of answers parsed from each."""
    rows = outcome_tags.dropDuplicates(["fetched_at", "requested", "payload"])
    answers = F.filter(F.map_values(F.from_json("payload", _ANSWERS)),
                       lambda a: a.isNotNull() & a["id"].isNotNull())
    return rows.withColumn("answers", F.coalesce(answers, F.array().cast(T.ArrayType(schemas.OUTCOME_ANSWER))))


def tag_rows(answered: DataFrame) -> DataFrame:
    """One row per answer: arrival time, match and the four tags lower-cased."""
    a = answered.select("fetched_at", F.explode("answers").alias("a"))
    return a.select("fetched_at", F.col("a.id").alias("match_id"),
                    *[F.lower(F.col(f"a.{src}")).alias(dst) for dst, src in TAGS.items()])


def tag_report(answered: DataFrame) -> DataFrame:
    """One row: requested ids, those answered in their own row, and the rest."""
    ids = F.transform("answers", lambda a: a["id"])
    per_row = answered.select(
        F.coalesce(F.size("requested"), F.lit(0)).alias("req"),
        F.coalesce(F.size(F.filter("requested", lambda x: F.array_contains(ids, x))), F.lit(0)).alias("hit"))
    agg = per_row.agg(F.coalesce(F.sum("req"), F.lit(0)).cast("bigint").alias("requested"),
                      F.coalesce(F.sum("hit"), F.lit(0)).cast("bigint").alias("tagged"))
    return agg.select("requested", "tagged", (F.col("requested") - F.col("tagged")).alias("missing"))
