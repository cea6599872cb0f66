"""Member rows when one person holds most credits."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import star
from starmart.sources.feeds import FEED_SCHEMAS


@pytest.fixture
def shuffled(spark):
    """Joins by shuffle into all partitions, as for large tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_credits_of_a_busy_person_do_not_meet_in_one_task(spark, shuffled, monkeypatch):
    monkeypatch.setattr(star, "CREDITS_PER_SHARE", 10, raising=False)
    titles = [(f"tt{k}", "movie", f"T{k}", None, 0, 2000, None, 90.0, None) for k in range(200)]
    credits = [(f"tt{k}", 1, "nm1" if k < 100 else None, "actor", None) for k in range(150)]
    people = [("nm1", "A", 1950, None, None), ("nm1", "B", 1950, None, None)]
    tables = [
        spark.createDataFrame(rows + rows[:1], FEED_SCHEMAS[feed])
        for rows, feed in ((titles, "title_basics"), (credits, "title_principals"), (people, "name_basics"))
    ]
    rows = star.member_rows(*tables).withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == len({tuple(r)[:-1] for r in rows}) == 2 * 100 + 50 + 50
    assert sorted({r.nb_primaryname for r in rows if r.tp_nconst}) == ["A", "B"]
    assert len({r.task for r in rows if r.tp_nconst}) > 1
    assert len({r.task for r in rows if not r.tp_nconst}) > 1


def test_member_rows_hold_no_texts_of_their_titles(spark):
    titles = [("tt1", "movie", "Long name", None, 0, 2000, None, 90.0, genre) for genre in ("Drama", "Crime", "Crime")]
    tables = [
        spark.createDataFrame(rows, FEED_SCHEMAS[feed])
        for rows, feed in ((titles, "title_basics"), ([("tt1", 1, "nm1", "actor", None)], "title_principals"),
                           ([("nm1", "A", 1950, None, None)], "name_basics"))
    ]
    rows = star.member_rows(*tables)
    assert {c for c in rows.columns if c.startswith("tb_")} == {"tb_tconst", "tb_row"}
    assert rows.count() == rows.distinct().count() == 2
