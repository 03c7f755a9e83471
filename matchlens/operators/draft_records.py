"""Records in earlier matches with a similar draft.

A draft is a set of heroes tagged with their side, ten at most.  A player's drafts
are put in order of time and compared in tiles: the heroes that two drafts share
are a product of two matrices of zeros and ones.  Players with many matches have
their drafts cut into parts, and each pair of parts is compared by itself, so
that tasks share the work.  A draft is copied once per part of its player, of which
there are never more than ``_PARTS``: what is shuffled grows with the number of
matches, and no task holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.columns import ratio
from matchlens.session import shuffle_partitions

_SEATS = 10
# Parts of a player's drafts, and the drafts that a part holds before there are more parts.
_PARTS = 16
_PART_DRAFTS = 4096
# Drafts compared with as many others at a time.
_TILE = 1024

_GROUP = ["me_account_id", "_later", "_sooner"]


def full_rosters(match_players: DataFrame) -> DataFrame:
    """Matches with ten seats: ``match_id`` and the heroes of both sides, those of Dire as negative numbers."""
    tagged = F.when(F.col("is_radiant"), F.col("hero_id") + 1).when(~F.col("is_radiant"), -F.col("hero_id") - 1)
    return match_players.groupBy("match_id").agg(F.count(F.lit(1)).alias("_seats"), F.collect_set(tagged).alias("_heroes")).where(
        F.col("_seats") == _SEATS).drop("_seats")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that cut no group in two."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = [batch.column(c).to_numpy() for c in _GROUP]
        begins = int(max(np.flatnonzero(np.append(True, k[1:] != k[:-1]))[-1] for k in keys))
        if begins or held and any(held[-1].column(c)[-1] != batch.column(c)[0] for c in _GROUP):
            yield pa.Table.from_batches([*held, batch.slice(0, begins)])
            held = []
        held.append(batch.slice(begins))
    if held:
        yield pa.Table.from_batches(held)


def _compared(table: pa.Table, min_similarity: float) -> pa.Table:
    """Neighbours, wins among them and highest similarity of each draft that asks, within its group."""
    column = lambda c: table.column(c).to_numpy()
    keys, time, won, asks, met = [column(c) for c in _GROUP], column("_time"), column("_won"), column("_asks"), column("_met")
    new = np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))
    group = np.cumsum(new) - 1
    begins = np.flatnonzero(new)[group]
    drafts = table.column("_draft").combine_chunks()
    size = drafts.value_lengths().to_numpy()
    ends = np.cumsum(size)
    heroes, token = np.unique(drafts.flatten().to_numpy(), return_inverse=True)

    def marks(rows: np.ndarray) -> np.ndarray:
        """One row per draft with a one for each of its heroes."""
        n = size[rows]
        found = np.zeros((len(rows), len(heroes)), np.float32)
        found[np.repeat(np.arange(len(rows)), n), token[np.repeat(ends[rows] - np.cumsum(n), n) + np.arange(n.sum())]] = 1
        return found

    neighbours, wins, best = np.zeros(len(time), np.int64), np.zeros(len(time), np.int64), np.full(len(time), -1.0)
    for start in range(0, len(time), _TILE):
        mine = start + np.flatnonzero(asks[start:start + _TILE])
        if not len(mine):
            continue
        others = begins[mine[0]] + np.flatnonzero(met[begins[mine[0]]:mine[-1]])
        my_marks = marks(mine)
        for i in range(0, len(others), _TILE):
            theirs = others[i:i + _TILE]
            shared = my_marks @ marks(theirs).T
            # Fewer shared heroes are too few for any two of these drafts.
            least = min_similarity * (size[mine].min() + size[theirs].min()) / (1 + min_similarity) - 0.01
            a, b = np.nonzero(shared >= least)
            common, a, b = shared[a, b].astype(np.float64), mine[a], theirs[b]
            similarity = common / np.maximum(size[a] + size[b] - common, 1)
            alike = (similarity >= min_similarity) & (time[b] < time[a]) & (group[a] == group[b])
            a, b = a[alike], b[alike]
            neighbours += np.bincount(a, minlength=len(time))
            wins += np.bincount(a[won[b]], minlength=len(time))
            np.maximum.at(best, a, similarity[alike])
    return table.select(["me_account_id", "match_id", "player_slot", "_met"]).append_column(
        "neighbours", pa.array(neighbours)).append_column("wins", pa.array(wins)).append_column(
        "best_similarity", pa.array(best, mask=best < 0)).filter(pa.array(asks))


def paired_parts(seats: DataFrame) -> DataFrame:
    """Seats once per pair of parts they are compared in (``_later``, ``_sooner``), 16 times at most."""
    player = Window.partitionBy("me_account_id")
    seats = (seats
             .withColumn("_place", F.row_number().over(player.orderBy("_time", "match_id", "player_slot")) - 1)
             .withColumn("_n", F.count(F.lit(1)).over(player))
             .withColumn("_parts", F.least(F.lit(_PARTS), F.ceil(F.col("_n") / _PART_DRAFTS)).cast("int"))
             .withColumn("_part", F.floor(F.col("_place") * F.col("_parts") / F.col("_n")).cast("int")))
    # A part asks every part up to itself, and is met by every part from itself on.
    return seats.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).select(
        "me_account_id", F.greatest("_part", "_other").alias("_later"), F.least("_part", "_other").alias("_sooner"),
        "match_id", "player_slot", "_time", "_won", "_draft",
        (F.col("_part") >= F.col("_other")).alias("_asks"), (F.col("_part") <= F.col("_other")).alias("_met"))


def draft_records(selection: DataFrame, match_players: DataFrame, min_similarity: float = 0.25) -> DataFrame:
    """Per selected seat: its player's earlier selected seats with a similar draft, and the record in them.

    Drafts are seen from the seat's own side; their similarity is the share of
    side-tagged heroes they have in common.
    """
    own = F.when(F.col("is_radiant"), F.col("_heroes")).otherwise(F.transform("_heroes", lambda h: -h))
    seats = (selection.where(F.col("is_radiant").isNotNull() & F.col("start_time").isNotNull())
             .join(full_rosters(match_players), "match_id")
             .select("me_account_id", "match_id", "player_slot", F.unix_micros("start_time").alias("_time"),
                     F.coalesce("won", F.lit(False)).alias("_won"), own.alias("_draft")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            yield from _compared(table, min_similarity).to_batches()

    found = (paired_parts(seats).repartition(shuffle_partitions(selection.sparkSession), *_GROUP).sortWithinPartitions(*_GROUP, "_time")
             .mapInArrow(compare, "me_account_id long, match_id long, player_slot int, _met boolean, neighbours long, wins long, "
                                  "best_similarity double")
             .groupBy("me_account_id", "match_id", "player_slot")
             .agg(F.sum("neighbours").alias("neighbours"), F.sum("wins").alias("wins"), F.max("best_similarity").alias("best_similarity"),
                  F.count_if("_met").cast("int").alias("_rows")))
    # A seat that is selected twice stays twice; it meets its own part once each time.
    return found.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows")))).select(
        "me_account_id", "match_id", "player_slot", "neighbours", "wins", ratio("wins", "neighbours").alias("winrate"),
        "best_similarity")
