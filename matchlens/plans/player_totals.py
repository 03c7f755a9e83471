"""Totals of players that are stored and kept up to date by the load of match documents."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from matchlens import schemas
from matchlens.operators import merge, totals
from matchlens.operators.selection import select_matches
from matchlens.plans import detail_queries
from matchlens.plans.sync import publish, published_tables
from matchlens.session import new_run_dir, shuffle_partitions, use_utc, written
from matchlens.sources.tables import Tables, align, buckets_of, table_path, write_table

# Entry of a store that names the versions of seats and matches its totals are made from.
_COVERED = "player_totals_cover"


def _covered(tables: Mapping[str, str]) -> str:
    return f"{tables.get('match_players')} {tables.get('game_matches')}"


def full_totals(selection: DataFrame) -> dict[str, DataFrame]:
    """All totals counted from the seats."""
    found = {name: totals.add_up([totals.contributions(selection)], keys) for name, keys in totals.TOTALS.items()}
    found["player_totals"] = found["player_totals"].join(totals.first_and_last(selection), "me_account_id")
    return found


def player_totals_job(spark: SparkSession, base_dir: str, as_of=merge.DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Load landed match documents, update the totals of the players in them, and return every player's summary.

    The store keeps matches, seats and totals between runs; a new one starts
    from the stored tables of ``base_dir``.  Per player, ``changed`` says whether
    the load moved the summary.  Totals are counted anew only where another job
    has replaced the seats or matches they were made from.
    """
    use_utc(spark)
    store = store or new_run_dir(spark, "store")
    start = published_tables(spark, store)
    run, tables = new_run_dir(spark, "player_totals_job"), dict(start)
    old = Tables(spark, base_dir, start)
    if start.get(_COVERED) == _covered(start):
        before = {name: getattr(old, name) for name in totals.TOTALS}
    else:
        counted = full_totals(select_matches(old.match_players, old.game_matches))
        before = {name: write_table(align(df, schemas.STORED_TABLES[name]), table_path(f"{run}/before", name))
                  for name, df in counted.items()}

    buckets = buckets_of(start.get("game_matches", "")) or shuffle_partitions(spark)
    detail_queries.enrich_job(spark, base_dir, as_of, f"{run}/enrich", start, buckets)
    tables |= {name: table_path(f"{run}/enrich", name, buckets) for name in ("game_matches", "match_players")}
    tables |= {name: table_path(f"{run}/enrich", name) for name in ("detail_quarantine", *detail_queries.CHILD_TABLES)}
    new = Tables(spark, base_dir, tables)

    # Only matches with a parsed document can have changed.
    touched = written(detail_queries.parsed_matches(spark, f"{run}/enrich"), "touched_matches")

    def gave(t: Tables, sign: int) -> DataFrame:
        selection = select_matches(t.match_players.join(touched, "match_id", "left_semi"), t.game_matches)
        return written(totals.contributions(selection, sign), "contributions")

    removed, added = gave(old, -1), gave(new, 1)
    for name, keys in totals.TOTALS.items():
        now = totals.add_up([before[name], removed, added], keys)
        if name == "player_totals":
            everyone = select_matches(new.match_players, new.game_matches)
            now = now.join(totals.moved_ends(before[name], removed, added, everyone), "me_account_id")
        tables[name] = table_path(f"{run}/after", name)
        write_table(align(now, schemas.STORED_TABLES[name]), tables[name])
    tables[_COVERED] = _covered(tables)
    publish(spark, store, tables)
    return totals.compared(before["player_totals"], Tables(spark, base_dir, tables).player_totals)
