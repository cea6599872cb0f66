"""Links between people, their history, and seasons, from made-up rows and by hand-written search."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from starmart.jobs import people, reports
from starmart.operators.history import validity_periods
from starmart.operators.reach import steps_from


def distances(links: list[tuple], start: str) -> dict[str, int | None]:
    groups, members = defaultdict(set), defaultdict(set)
    for member, group in links:
        if member is not None and group is not None:
            groups[member].add(group)
            members[group].add(member)
    found, layer, steps = {start: 0} if start in groups else {}, [start], 0
    while layer:
        steps += 1
        layer = {m for person in layer for g in groups.get(person, ()) for m in members[g]} - set(found)
        found |= dict.fromkeys(layer, steps)
    return {m: found.get(m) for m in groups}


def test_chains_islands_and_unknown_start(spark):
    links = [("a", "t1"), ("b", "t1"), ("b", "t1"), ("b", "t2"), ("c", "t2"), ("d", "t3"), ("c", "t4"), ("a", "t4"), (None, "t3"), ("e", None)]
    links += [(f"p{k}", f"q{k + j}") for k in range(7) for j in (0, 1)] + [("a", "q0")]
    rows = spark.createDataFrame(links, "member string, grp string")
    for start in ("a", "d", "nobody"):
        got = dict(map(tuple, steps_from(rows, start).collect()))
        assert got == distances(links, start)
    assert distances(links, "a")["p6"] == 7


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_degrees_match_a_plain_search(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    titles = {r[0] for r in spark.read.parquet(f"{folder}/title_basics.parquet").select("tconst").distinct().collect()}
    credits = spark.read.parquet(f"{folder}/title_principals.parquet").select("nconst", "tconst").collect()
    want = distances([tuple(r) for r in credits if r["tconst"] in titles], people.START_PERSON)
    got = [tuple(r) for r in people.degrees_of_separation(spark, folder).collect()]
    assert len(got) == len(want) and dict(got) == want


def test_a_return_to_old_values_opens_a_period(spark):
    day = [dt.datetime(2024, 1, k) for k in range(1, 8)]
    rows = [("x", day[0], "A", None), ("x", day[1], "A", None), ("x", day[2], "B", 1), ("x", day[3], "A", None),
            ("x", day[3], None, 5), ("x", day[4], "A", None), ("y", day[5], None, None), ("y", day[6], None, None)]
    out = validity_periods(spark.createDataFrame(rows, "id string, t timestamp, name string, year int"), "id", "t", ["name", "year"])
    assert sorted(map(tuple, out.collect())) == [
        ("x", 1, "A", None, day[0], day[2]), ("x", 2, "B", 1, day[2], day[3]), ("x", 3, "A", None, day[3], None),
        ("y", 1, None, None, day[5], None),
    ]


def test_seasons_look_back_over_gaps(spark, tmp_path):
    folder = str(tmp_path)
    episodes = [("e1", "s", 1, 1), ("e1", "s", 1, 2), ("e2", "s", 1, 2), ("e3", "s", 3, 1), ("e4", "s", 5, 1), ("e5", "s", None, 1),
                (None, "s", 7, 1), ("e6", None, 1, 1)]
    ratings = [("e1", 8.0, 10), ("e1", 4.0, 9), ("e1", 7.0, 10), ("e1", 9.0, None), ("e2", 6.0, 5), ("e4", 5.0, 1), ("e5", 1.0, 2)]
    spark.createDataFrame(episodes, "tconst string, parentTconst string, seasonNumber int, episodeNumber int").write.parquet(f"{folder}/title_episodes.parquet")
    spark.createDataFrame(ratings, "tconst string, averageRating double, numVotes long").write.parquet(f"{folder}/title_ratings.parquet")
    spark.createDataFrame([("s", "Zeta"), ("s", "Eta"), ("s", None)], "tconst string, primaryTitle string").write.parquet(f"{folder}/title_basics.parquet")
    got = {r["season_number"]: tuple(r)[2:] for r in reports.series_season_report(spark, folder).collect()}
    assert got == {
        None: ("Eta", 1, 1, 2, 1.0, None), 1: ("Eta", 2, 2, 15, 7.0, None), 3: ("Eta", 1, 0, 0, None, 7.0),
        5: ("Eta", 1, 1, 1, 5.0, 7.0), 7: ("Eta", 0, 0, 0, None, 5.0),
    }
