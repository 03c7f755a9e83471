"""Item timings from monthly summaries that combine.

A summary keeps a quantile sketch of the first purchase times of one item, mode
and month.  Sketches merge, so any span of months is answered from the summaries
without reading a document again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.reports import first_purchases
from matchlens.session import written

MONTHLY_KEYS = ["item_id", "mode", "month"]
SUMMARIES = "item_id int, mode string, month string, n long, times binary"
# Size of a sketch.  Ranks are off by about 0.4 % of the purchases at most.
_SKETCH = 1000


def monthly_purchases(latest: DataFrame, items: DataFrame) -> DataFrame:
    """First purchase times of every player and item, with the ``month`` and ``mode`` of the match.

    ``latest`` holds the newest parsed document of each match; those without a
    start time are left out.
    """
    month = F.date_format(F.timestamp_seconds("doc.start_time"), "yyyy-MM")
    mode = F.when(F.col("doc.game_mode") == 23, "turbo").otherwise("other")
    logs = F.transform("doc.players", lambda p: F.struct(*[p[c].alias(c) for c in ("player_slot", "hero_id", "account_id", "purchase_log")]))
    players = written(latest.where("doc.start_time IS NOT NULL").select(
        "match_id", month.alias("month"), mode.alias("mode"), F.explode(logs).alias("p")), "purchase_logs")
    matches = players.select("match_id", "month", "mode").distinct()
    return first_purchases(players, items).join(matches, "match_id").select(
        "match_id", "player_slot", *MONTHLY_KEYS, "first_time")


def summarise_months(purchases: DataFrame) -> DataFrame:
    """One summary per item, mode and month: number of first times and a sketch of them."""
    return purchases.groupBy(*MONTHLY_KEYS).agg(
        F.count("first_time").alias("n"), F.kll_sketch_agg_bigint(F.col("first_time").cast("long"), _SKETCH).alias("times"))


def timing_trends(summaries: DataFrame, span: int = 3) -> DataFrame:
    """Per item, mode and month with purchases: number, median and 90th percentile over the last ``span`` months."""
    if span < 1:
        raise ValueError("span must be at least 1")
    months = F.explode(F.sequence(F.lit(0), F.lit(span - 1)))
    spread = summaries.select("item_id", "mode", "month", "n", "times", months.alias("_later")).withColumn(
        "month", F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), F.col("_later")), "yyyy-MM"))
    merged = spread.groupBy(*MONTHLY_KEYS).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("times", _SKETCH).alias("_times"),
        F.min("_later").alias("_latest"))  # 0 where the month itself has purchases
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("_times", F.lit(q)).cast("int")
    return merged.where("_latest = 0").select(*MONTHLY_KEYS, "n", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))
