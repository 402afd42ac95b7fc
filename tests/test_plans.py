"""Physical plans: no cartesian products or Python evaluation, and day filters reach the scan."""

import contextlib
import io

import pytest

from songhouse.operators.joins import join_spread
from songhouse.plans import approx_reports, log_reports, play_reports

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

QUERIES = {
    **{n: getattr(play_reports, n) for n in play_reports.REPORT_SQL},
    **{n: getattr(log_reports, n) for n in ["split_log_lines", "count_event_types", "late_log_lines",
                                             "machine_log_activity", "parse_play_payloads"]},
    "approx_song_users_30d": approx_reports.approx_song_users_30d,
    "approx_song_duration_quantiles": approx_reports.approx_song_duration_quantiles,
    "approx_top_songs_30d": approx_reports.approx_top_songs_30d,
    "heat_quantiles": approx_reports.heat_quantiles,
}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_has_no_cross_product_or_python(spark, small_dir, name):
    text = plan_text(QUERIES[name](spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plan contains {op}"


@pytest.mark.parametrize("name", ["daily_song_counts", "song_counts_30d", "song_peaks", "unplayed_songs"])
def test_day_window_is_pushed_into_the_scan(spark, small_dir, name):
    text = plan_text(QUERIES[name](spark, small_dir))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("data_dt" in line for line in pushed), text


def test_copies_of_a_small_table_are_never_broadcast(spark):
    large = spark.range(100).selectExpr("id % 3 AS k", "id")
    small = spark.range(3).selectExpr("id AS k", "id * 2 AS v")
    joined = join_spread(large, small, "k", "left")
    assert "BroadcastExchange" not in plan_text(joined)
    assert joined.where("v = k * 2").count() == 100
