"""Physical plans: no feed-sized single-partition exchange, no Python, pruned scans."""

from __future__ import annotations

import re

import pytest

from starmart.jobs import feeds, star

UNWANTED = ("SinglePartition", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [star.media_fact, star.media_member_bridge, star.media_member_dim,
                                 star.media_details_dim, star.series_details_dim])
def test_star_plans_stay_parallel_and_in_the_jvm(spark, small, job):
    plan = _plan(job(spark, small))
    assert not [u for u in UNWANTED if u in plan]


def test_fact_reads_only_the_rating_columns_it_needs(spark, small):
    # The rating lookup reads the rating rows (inner join) and the distinct
    # rated ids (anti join); no scan carries other columns or file metadata.
    plan = _plan(star.media_fact(spark, small))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "title_ratings" in line]
    assert 2 <= len(scans) <= 3
    for line in scans:
        columns = set(re.findall(r"(\w+)#\d+", line.split("]")[0]))
        assert columns <= {"tconst", "averageRating", "numVotes"}


def test_titles_meet_their_episodes_in_a_join_that_can_be_split(spark, small):
    """Adaptive execution splits a hot key on both sides of an inner join only."""
    for job in (star.lookup_dimension_keys, star.default_unknown_key):
        plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        outer = [line for line in plan.split("\n") if "LeftOuter" in line]
        assert outer and all("Year" in line for line in outer)


def test_filter_and_columns_reach_the_scan(spark, small):
    df = feeds.known_start_years(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(startYear)" in plan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", read_schema)) == {"tconst", "startYear"}
