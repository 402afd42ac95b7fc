"""Log line reports and the ingest job agree with reference SQL; odd lines behave as specified."""

import pytest

from oracle import assert_same_rows
from songhouse.plans import log_reports

PLAY = "MINIK_CLIENT_SONG_PLAY_OPERATE_REQ"


def srt(rows):
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("name", sorted(log_reports.LOG_REPORT_SQL))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_log_report_matches_sql(spark, small_dir, odd_dir, name, which):
    tables_dir = small_dir if which == "small" else odd_dir
    assert_same_rows(getattr(log_reports, name)(spark, tables_dir), tables_dir, log_reports.LOG_REPORT_SQL[name])


def test_tsv_round_trip_of_awkward_text(spark, scratch):
    from songhouse.sources import text_export

    # Made-up awkward values for the test.
    vals = [None, "", " lead", "trail ", "a\tb", "line\nbreak", "cr\rx", 'quo"te', "back\\slash", "\\N", "\\t", "é中"]
    df = spark.createDataFrame([(v, str(i)) for i, v in enumerate(vals)], "a string, b string")
    text_export.write_tsv_partition(df, ["a", "b"], f"{scratch}/tsv", "20260101")
    back = text_export.read_tsv_partition(spark, ["a", "b"], f"{scratch}/tsv", "20260101").collect()
    assert srt((r.b, r.a) for r in back) == srt((str(i), v) for i, v in enumerate(vals))
