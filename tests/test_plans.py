"""Physical plans stay on the JVM and never pair rows without a join key."""

from __future__ import annotations

import pytest

from matchlens.plans import detail_queries as dq
from matchlens.plans import insight_queries as iq
from matchlens.plans import player_queries as pq
from matchlens.plans import report_queries as rq

QUERIES = [
    pq.match_selection, pq.co_presence_matches, pq.match_page, pq.match_summary, pq.hero_stats,
    pq.teammate_stats, pq.daily_activity, pq.activity_calendar, pq.team_scores, pq.winrate_by_time,
    pq.saved_view_summaries, pq.dataset_counts, pq.shared_matches, pq.account_frequency,
    dq.detail_quarantine, dq.detail_items, dq.detail_abilities, dq.detail_objectives, dq.enrich_backlog,
    dq.enrich_report, dq.named_seats, dq.ability_catalog,
    rq.inventory_layout, rq.player_builds, rq.objective_timeline, rq.chat_transcript, rq.kill_matrix,
    rq.scoreboard_report, rq.match_documents,
    iq.hero_splits, iq.party_stacks, iq.similar_drafts, iq.adjusted_winrates, iq.hero_synergy,
    iq.tagged_account_effect, iq.play_sessions, iq.winrate_after_losses, iq.item_timing_benchmarks,
    iq.item_curves_by_mode, iq.advantage_series, iq.approx_distinct_opponents,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("run", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_plan_has_no_python_or_cartesian_step(spark, sf0001, run):
    plan = run(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for step in FORBIDDEN:
        assert step not in plan, f"{run.__name__} plans a {step}"


TOP_K = [pq.match_page, pq.hero_stats, pq.top_heroes, iq.similar_drafts]


@pytest.mark.parametrize("run", TOP_K, ids=[f.__name__ for f in TOP_K])
def test_per_player_top_k_is_cut_before_the_shuffle(spark, sf0001, run):
    plan = run(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2
