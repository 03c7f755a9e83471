"""Checkpointed load of landed match documents.

Documents of a match take effect in arrival order, so a late-arriving older
document must change only what it would have changed in that order.  Each
trigger therefore rebuilds the matches it touches, with their seats and child
rows, from the starting tables plus all their landed documents.  Matches live
in a fixed number of buckets, and only the touched buckets are read and
written; the result equals the batch load over everything taken so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators import merge
from matchlens.plans.detail_queries import CHILD_TABLES
from matchlens.session import new_run_dir, use_utc, written
from matchlens.sources import details as det
from matchlens.sources.tables import Tables, align, table_path
from matchlens.streaming.common import BucketStore, append_batch, read_log, run_available

LOG = "detail_docs"


def rebuild(spark: SparkSession, base_dir: str, out_dir: str, buckets: list[int], as_of=merge.DEFAULT_AS_OF) -> None:
    """Write the next matches, seats, quarantine and child tables of some buckets from their landed documents."""
    t = Tables(spark, base_dir)
    touched = BucketStore.bucket().isin(buckets)
    matches, seats = t.game_matches.where(touched), t.match_players.where(touched)
    docs = written(det.judged_documents(read_log(spark, out_dir, LOG, schemas.DETAIL_DOCS).where(touched)), "documents")
    latest = docs.where("newest")
    tables = {
        "detail_quarantine": docs.where(~F.col("accepted")).select("match_id", "fetched_at", "payload", "reason"),
        "match_players": merge.upsert_seats(seats, docs),
        "game_matches": merge.merge_match_details(matches, merge.classify_documents(docs, matches, as_of)),
    }
    for name, build in CHILD_TABLES.items():
        tables[name] = align(build(latest), schemas.STORED_TABLES[name])
    BucketStore(spark, out_dir).replace(tables, buckets)


def incremental_detail_load(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            checkpoint: str | None = None, as_of=merge.DEFAULT_AS_OF,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Take every newly landed document, update the next tables and return the next match table."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "incremental_detail_load")
    ckpt = checkpoint or os.path.join(out, "_checkpoint")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, out, LOG)
        store = BucketStore(batch.sparkSession, out)
        # The first trigger also takes over the matches without documents.
        buckets = list(range(store.BUCKETS)) if store.is_new() else [
            r[0] for r in batch.select(store.bucket()).distinct().collect()]
        rebuild(batch.sparkSession, base_dir, out, buckets, as_of)

    run_available(spark, table_path(base_dir, LOG), schemas.DETAIL_DOCS, ckpt, on_batch, max_files_per_trigger)
    loaded = BucketStore(spark, out).read("game_matches")
    return Tables(spark, base_dir).game_matches if loaded is None else loaded
