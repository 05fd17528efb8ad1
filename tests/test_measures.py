"""Measure packs under any grouping and slicer, against the same figures computed row by row."""

from __future__ import annotations

import pytest

from fieldstack.operators import reports
from fieldstack.plans import reporting
from fieldstack.plans.layer import ReportingLayer


@pytest.fixture(scope="module")
def facts(spark):
    rows = [("p1", "lagos", "Lagos", "w1", 10, 4, "behind"), ("p1", "kano", "Kano", "w1", 5, 5, "met"),
            ("p1", "kano", "Kano", "w2", 8, 0, "not_started"), ("p2", "lagos", "Lagos", "w1", None, 3, "no_quota"),
            ("p2", None, None, "w1", 6, 2, "behind")]
    return spark.createDataFrame([(*r[:6], r[5], 0, 0, max((r[4] or 0) - r[5], 0), r[6], r[4] is not None) for r in rows],
                                 "project_name string, state_key string, state_name string, wave_name string,"
                                 "quota_target int, achieved_submissions int, approved_submissions int,"
                                 "rejected_submissions int, pending_or_unknown_submissions int,"
                                 "remaining_to_quota int, quota_status string, has_quota boolean")


@pytest.mark.parametrize("by", [(), ("state_name",), ("project_name", "wave_name")])
@pytest.mark.parametrize("where", [None, "wave_name = 'w1'", "quota_target > 1000"])
def test_quota_measures_for_any_grouping(facts, by, where):
    chosen = reports.sliced(facts, where)
    want = {}
    for r in chosen.collect():
        total = want.setdefault(tuple(r[c] for c in by), [0, 0, 0])
        total[0] += r.quota_target or 0
        total[1] += r.achieved_submissions
        total[2] += bool(r.has_quota and r.achieved_submissions < r.quota_target)
    if not by:
        want.setdefault((), [0, 0, 0])
    got = {tuple(r[c] for c in by): [r.total_quota, r.achieved, r.states_behind]
           for r in reports.quota_measures(chosen, by).collect()}
    assert got == want


def test_slicers_choose_by_related_tables(spark, facts):
    projects = spark.createDataFrame([("p1",), ("p1",)], "project_name string")
    states = spark.createDataFrame([("lagos",)], "state_key string")
    people = spark.createDataFrame([("p9", "e")], "project_name string, enumerator_id string")
    assert reports.sliced(facts, projects=projects).count() == 3
    assert reports.sliced(facts, projects=projects, states=states).count() == 1
    assert reports.sliced(facts, enumerators=people).count() == 5  # quotas know no enumerators


def test_only_selected_states_are_ranked(facts):
    ranks = {r.state_name: r.gap_rank for r in reports.quota_gap_rank(facts, ()).collect()}
    assert ranks == {"Kano": 1, "Lagos": 2, None: 3}
    left = reports.quota_gap_rank(reports.sliced(facts, "state_name != 'Kano'"), ())
    assert [(r.state_name, r.gap_rank) for r in left.collect()] == [("Lagos", 1)]


def test_jobs_take_groupings_and_slicers(spark, sf0001):
    layer = ReportingLayer(spark, sf0001)
    names = [r.project_name for r in layer.dim_project.collect()]
    one = f"project_name = '{names[0]}'"
    daily = reporting.daily_measures(spark, sf0001, by=["submission_date"], projects=one)
    assert daily.agg({"daily_submissions": "sum"}).first()[0] == \
        layer.fact_project_daily.where(one).agg({"total_submissions": "sum"}).first()[0]
    assert reporting.project_measures(spark, sf0001, by=["data_status"]).count() >= 1
    people = reporting.enumerator_measures(spark, sf0001, by=["quality_band"], enumerators="submission_count > 0")
    assert people.agg({"enumerator_count": "sum"}).first()[0] > 0


def test_project_cards_cover_quota_detail_and_states(spark, sf0001):
    cards = {r.card for r in reporting.project_detail_cards(spark, sf0001).select("card").distinct().collect()}
    assert len(cards) == 9 and {"quota_detail", "state_performance"} <= cards
