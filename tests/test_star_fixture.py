"""The star built from a small hand-made set of feeds, compared table by table.

All titles, people and ratings below are made up for the test. They cover tied
titles, an uncredited title, one person in two roles, missing years, a credit
without a person, repeated titles and ratings, unknown people and orphans.
"""

from __future__ import annotations

import pytest

from starmart.operators.counters import COUNTER_NAMES
from starmart.plans.star import STAR_TABLES, build_star
from starmart.sources.feeds import FEED_SCHEMAS, Feeds, conform

BASICS = [
    ("tt01", "movie", "Alpha", "Alpha", 0, 1999, None, 90.75, "Drama"),
    ("tt02", "tvSeries", "Beta", 'Beta, "the" show', 0, 2001, 2004, 45.0, "Comedy"),
    ("tt03", "tvEpisode", "Pilot", "Pilot", 0, 2001, None, 30.0, "Comedy"),
    ("tt04", "tvEpisode", "Pilot", "Pilot", 0, None, None, None, None),
    ("tt05", "movie", "Gamma", "Gamma", 1, 2010, None, 120.0, "Action"),
    ("tt05", "movie", "Gamma", "Gamma", 1, 2010, None, 120.0, "Crime"),
]
PRINCIPALS = [
    ("tt01", 1, "nm01", "director", None),
    ("tt01", 2, "nm01", "writer", "screenplay"),
    ("tt02", 1, "nm02", "actor", None),
    ("tt03", 1, "nm99", "actor", None),
    ("tt03", 2, None, "self", None),
    ("tt05", 1, "nm02", "actor", None),
    ("tt99", 1, "nm01", "actor", None),
]
NAMES = [
    ("nm01", "One", 1950, 2020, "director"),
    ("nm02", "Two", 1980, None, "actor"),
    ("nm03", "Three", None, None, None),
]
RATINGS = [("tt01", 7.5, 100), ("tt02", 8.0, 50), ("tt02", 8.5, 60), ("tt99", 5.0, 1)]
EPISODES = [("tt03", "tt02", 1, 1), ("tt04", "tt02", None, None), ("tt98", "tt02", 2, 1)]

EXPECTED = {
    "media_details_dim": [
        (2, "tt01", "Alpha", "Alpha", "movie", "Drama"),
        (3, "tt02", "Beta", 'Beta, "the" show', "tvSeries", "Comedy"),
        (4, "tt05", "Gamma", "Gamma", "movie", "Action"),
        (5, "tt05", "Gamma", "Gamma", "movie", "Crime"),
        (6, "tt03", "Pilot", "Pilot", "tvEpisode", "Comedy"),
        (7, "tt04", "Pilot", "Pilot", "tvEpisode", None),
    ],
    "starting_date_dim": [(2, 1999), (3, 2001), (4, 2010)],
    "ending_date_dim": [(2, 2004)],
    "series_details_dim": [(2, "tt03", "tt02", 1, 1), (3, "tt04", "tt02", None, None), (4, "tt98", "tt02", 2, 1)],
    "media_member_dim": [
        (2, None, None, None, None, None, None, None),
        (3, "nm01", "One", None, "director", 1950, 2020, "director"),
        (4, "nm01", "One", "screenplay", "writer", 1950, 2020, "director"),
        (5, "nm02", "Two", None, "actor", 1980, None, "actor"),
        (6, "nm99", None, None, "actor", None, None, None),
        (7, None, None, None, "self", None, None, None),
        (8, "nm02", "Two", None, "actor", 1980, None, "actor"),
        (9, "nm02", "Two", None, "actor", 1980, None, "actor"),
    ],
    "media_member_bridge": [
        (2, 3), (2, 3), (2, 4), (2, 4), (3, 5), (4, 6), (5, 8), (5, 8), (5, 9), (5, 9),
    ],
    "media_fact": [
        (1, 2, 1, 2, 2, 0, 90, 1.5125, 5445, 7.5, 100),
        (1, 3, 2, 3, 3, 0, 45, 0.75, 2700, 8.0, 50),
        (1, 3, 2, 3, 3, 0, 45, 0.75, 2700, 8.5, 60),
        (1, 4, 1, 4, 5, 1, 120, 2.0, 7200, None, None),
        (1, 4, 1, 5, 5, 1, 120, 2.0, 7200, None, None),
        (2, 3, 1, 6, 4, 0, 30, 0.5, 1800, None, None),
        (2, 3, 1, 6, None, 0, 30, 0.5, 1800, None, None),
        (3, 1, 1, 7, None, 0, None, None, None, None, None),
    ],
}

COLUMNS = {
    "media_details_dim": ["media_details_sk", "media_id", "primary_title", "original_title", "media_type", "genre"],
    "starting_date_dim": ["starting_date_sk", "starting_year"],
    "ending_date_dim": ["ending_date_sk", "ending_year"],
    "series_details_dim": ["series_details_sk", "series_episode_id", "series_parent_id", "season_number",
                           "episode_number"],
    "media_member_dim": ["media_member_key", "member_id", "primary_name", "job_title", "job_category",
                         "birth_year", "death_year", "primary_profession"],
    "media_member_bridge": ["media_member_group_key", "media_member_key"],
    "media_fact": ["series_details_sk", "starting_date_sk", "ending_date_sk", "media_details_sk",
                   "media_member_group_key", "is_adult_picture", "runtime_minutes", "runtime_hours",
                   "runtime_seconds", "average_rating", "num_votes"],
}


def fixture_feeds(spark) -> Feeds:
    data = {
        "title_basics": BASICS,
        "title_principals": PRINCIPALS,
        "name_basics": NAMES,
        "title_ratings": RATINGS,
        "title_episodes": EPISODES,
    }
    return Feeds(**{n: conform(spark.createDataFrame(rows, FEED_SCHEMAS[n]), n) for n, rows in data.items()})


@pytest.fixture(scope="module")
def built(spark):
    return build_star(fixture_feeds(spark), {n: 1 for n in COUNTER_NAMES})


@pytest.mark.parametrize("table", STAR_TABLES)
def test_table_matches_fixture(built, table):
    df = built.get(table)
    assert df.columns == COLUMNS[table]
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    assert got == sorted(EXPECTED[table], key=repr)


def test_counters_after(built):
    last = {t: built.get(t).agg({k: "max"}).collect()[0][0] for t, k in [
        ("media_details_dim", "media_details_sk"), ("starting_date_dim", "starting_date_sk"),
        ("ending_date_dim", "ending_date_sk"), ("series_details_dim", "series_details_sk"),
        ("media_member_dim", "media_member_key"), ("media_member_bridge", "media_member_group_key"),
    ]}
    assert last == {
        "media_details_dim": 7, "starting_date_dim": 4, "ending_date_dim": 2,
        "series_details_dim": 4, "media_member_dim": 9, "media_member_bridge": 5,
    }


def test_dedup_bridge_gives_each_pair_once(spark):
    s = build_star(fixture_feeds(spark), {n: 1 for n in COUNTER_NAMES}, dedup_bridge=True)
    got = sorted(tuple(r) for r in s.media_member_bridge.collect())
    assert got == [(2, 3), (2, 4), (3, 5), (4, 6), (5, 8), (5, 9)]
