"""Estimates that are updated month by month, against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from starmart.jobs import history


def test_people_per_genre_come_near_the_exact_count(spark, small):
    uploads = {r["path"]: r["last_modified"].date().replace(day=1) for r in spark.read.parquet(f"{small}/file_manifest.parquet").collect()}
    titles = {(uploads[r["file_path"]], r["genre"], r["tconst"]) for r in spark.read.parquet(f"{small}/title_basics.parquet").collect()
              if r["file_path"] in uploads and r["tconst"]}
    credits = defaultdict(set)
    for r in spark.read.parquet(f"{small}/title_principals.parquet").collect():
        if r["file_path"] in uploads and r["nconst"]:
            credits[r["tconst"]].add((uploads[r["file_path"]], r["nconst"]))
    people = defaultdict(set)
    for month, genre, title in titles:
        people[month, genre] |= {who for since, who in credits[title] if since <= month}
    rows = history.people_per_genre_sketch(spark, small).collect()
    assert {(r["month"], r["genre"]) for r in rows} == set(people) and len(rows) == len(people)
    for r in rows:
        exact = len(people[r["month"], r["genre"]])
        so_far = len(set().union(*(who for (m, g), who in people.items() if g == r["genre"] and m <= r["month"])))
        assert abs(r["people"] - exact) <= 0.05 * exact and abs(r["people_so_far"] - so_far) <= 0.05 * so_far
