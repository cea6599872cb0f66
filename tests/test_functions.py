"""Scalar rules: runtime text, key rewrites, file ages and dated folders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions.paths import (
    age_minutes,
    claimed_key,
    folder_hour,
    is_pending,
    is_readable,
    is_readable_pending,
    split_uri,
)
from starmart.functions.runtime import decimal_text, runtime_seconds, truncate_to_int
from starmart.operators.counters import apply_updates, counter_state, counters_frame, read_counters, updates_frame
from starmart.sources.feeds import conform


def test_runtime_text(spark):
    rows = [("90",), ("90.7",), ("\\N",), (" 45 ",), ("",), ("n/a",), ("99999999999",), ("-3.5",), (None,), ("9.",)]
    df = spark.createDataFrame(rows, "s string").select(decimal_text("s").alias("m"))
    m = df.select(truncate_to_int("m").alias("i"), truncate_to_int(runtime_seconds("m")).alias("sec"))
    got = [tuple(r) for r in m.collect()]
    assert got == [
        (90, 5400), (90, 5442), (None, None), (45, 2700), (None, None), (None, None),
        (None, None), (-3, -210), (None, None), (None, None),
    ]


def test_fraction_truncates_after_derivation(spark):
    df = spark.createDataFrame([(90.75,)], "m double")
    row = df.select(truncate_to_int("m"), truncate_to_int(runtime_seconds("m"))).collect()[0]
    assert tuple(row) == (90, 5445)


def test_conform_resolves_names_case_insensitively(spark):
    raw = spark.createDataFrame([("tt1", "90", 2000)], "TCONST string, runtimeminutes string, startyear int")
    out = conform(raw, "title_basics").collect()[0]
    assert out["tconst"] == "tt1" and out["runtimeMinutes"] == 90.0 and out["startYear"] == 2000
    assert out["genre"] is None


def test_claim_rewrites(spark):
    keys = ["tobeprocessed/a/f", "tobeprocessed_old/f", "tobeprocessed/", "processing/f", "Tobeprocessed/x"]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = [tuple(r) for r in df.select(is_pending("key"), claimed_key("key")).collect()]
    assert got[:3] == [(True, "processing/a/f"), (True, "processing/f"), (True, "processing/")]
    assert got[3][0] is False and got[4][0] is False


def test_readable_keys(spark):
    keys = {
        "processing/2024/01/01/00/part-1.parquet": True,
        "processing/2024/01/01/part-1.parquet": False,
        "processing/2024/01/01/00/retry/part-1.parquet": False,
        "processing/2024/01/01/00/_SUCCESS": False,
        "processing/2024/01/01/00/.part-1.parquet.crc": False,
        "Processing/2024/01/01/00/part-1.parquet": False,
        "processing/2024/01/01/00/part-1.PARQUET": False,
        "processing/2024//01/00/part-1.parquet": False,
    }
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r["key"]: r["ok"] for r in df.select("key", is_readable("key").alias("ok")).collect()}
    assert got == keys
    pending = spark.createDataFrame([("tobeprocessed_old/2024/01/01/00/p.parquet",)], "key string")
    assert pending.select(is_readable_pending("key")).collect()[0][0] is True


def test_split_uri(spark):
    df = spark.createDataFrame([("s3a://b/tobeprocessed/a/f",), ("s3a://b/tobeprocessed/",)], "path string")
    bucket, key, new_key = split_uri("path")
    got = [tuple(r) for r in df.select(bucket, key, new_key).collect()]
    assert got == [("b", "tobeprocessed/a/f", "processing/a/f"), ("b", "tobeprocessed/", "processing/")]


def test_age_minutes(spark):
    start = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    ages = [59, 60, 86_460, -30, -90, 59.9]
    rows = [(start - dt.timedelta(seconds=s),) for s in ages]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r[0] for r in df.select(age_minutes("t", start)).collect()]
    assert got == [0, 1, 1441, 0, -1, 0]


def test_folder_hour(spark):
    df = spark.createDataFrame(
        [("processing/2024/03/05/07/x.parquet",), ("tobeprocessed/2024/03/05/",), ("a/2024/13/05/07/x",)], "key string"
    )
    got = [r[0] for r in df.select(folder_hour("key")).collect()]
    assert got[0] == dt.datetime(2024, 3, 5, 7, 0) and got[1] is None and got[2] is None
    assert df.select(F.count(folder_hour("key"))).collect()[0][0] == 1


def test_counter_updates_set_values_and_null_keeps(spark):
    table = counters_frame(spark, {"media_details_starting_sk": 10, "starting_date_sk": 4, "media_type_starting_sk": 9})
    state = counter_state(table)
    after = {r["stat_name"]: (r["before"], r["after"]) for r in apply_updates(
        state, updates_frame(spark, {"media_details_starting_sk": 25, "starting_date_sk": None})
    ).collect()}
    assert after["media_details_starting_sk"] == (10, 25)
    assert after["starting_date_sk"] == (4, 4)
    assert after["ending_date_sk"] == (1, 1)
    assert "media_type_starting_sk" not in after
    assert read_counters(table)["media_details_starting_sk"] == 10
    assert read_counters(None)["ending_date_sk"] == 1


def test_text_rules_do_not_pass_over_a_final_newline(spark):
    rows = spark.createDataFrame([("90\n",), ("90",)], "text string")
    assert [r[0] for r in rows.select(decimal_text("text")).collect()] == [None, 90.0]
