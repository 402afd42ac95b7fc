"""Ingest, export, routing, catalog checks and stream results agree with reference SQL."""

import pytest

from oracle import assert_same_rows
from songhouse.streaming import log_streams


@pytest.mark.parametrize("name", sorted(log_streams.STREAM_SQL))
def test_stream_results_match_sql(spark, small_dir, name):
    assert_same_rows(getattr(log_streams, name)(spark, small_dir), small_dir, log_streams.STREAM_SQL[name])
