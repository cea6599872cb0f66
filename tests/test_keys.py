"""Gap-free keys equal a global window's numbering for any input partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.keys import assign_group_keys, assign_keys, high_water_mark, range_number
from starmart.session import new_work_dir
from starmart.sources.feeds import with_row_identity

ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["a", "b", "B", " b", "é", "z"])),
        st.one_of(st.none(), st.integers(-3, 3)),
    ),
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(1, 7), offset=st.integers(0, 1000))
def test_keys_match_global_row_number(spark, rows, parts, offset):
    df = spark.createDataFrame(rows, "s string, n int").repartition(parts)
    keyed = assign_keys(df, ["s", "n"], "k", offset)
    got = sorted((r["k"], r["s"], r["n"]) for r in keyed.collect())
    window = Window.orderBy(F.col("s").asc_nulls_first(), F.col("n").asc_nulls_first())
    want = sorted(
        (r["k"], r["s"], r["n"])
        for r in df.withColumn("k", F.row_number().over(window) + offset).collect()
    )
    assert got == want
    assert [k for k, _, _ in got] == list(range(offset + 1, offset + len(rows) + 1))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, offset=st.integers(0, 50))
def test_group_keys_are_dense(spark, rows, offset):
    df = spark.createDataFrame(rows, "s string, n int")
    keyed = assign_group_keys(df, ["s"], "g", offset).collect()
    assert len(keyed) == len(rows)
    groups = sorted({r["s"] for r in keyed}, key=lambda v: (v is not None, v or ""))
    expected = {g: offset + i + 1 for i, g in enumerate(groups)}
    assert all(r["g"] == expected[r["s"]] for r in keyed)


def test_hot_value_numbers_gap_free(spark):
    # One value holding most rows still numbers gap-free.
    df = spark.range(0, 5000).select(F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("v"))
    keyed = assign_keys(df, ["v"], "k", 10)
    stats = keyed.agg(F.min("k"), F.max("k"), F.count_distinct("k")).collect()[0]
    assert tuple(stats) == (11, 5010, 5000)


def test_high_water_mark_empty_is_null(spark):
    empty = spark.createDataFrame([], "k bigint")
    assert high_water_mark(empty, "k").collect()[0][0] is None


def test_plan_has_no_single_partition_exchange(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("v"))
    keyed = assign_keys(df, ["v"], "k", 0)
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_identical_rows_with_identity_spread_over_ranges(spark):
    # Eighty per cent of the rows are the same value; their source positions tell them apart.
    path = f"{new_work_dir(spark, 'test-hot')}/t"
    spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("v")
    ).repartition(4).write.parquet(path)
    df = with_row_identity(spark.read.parquet(path))
    # Small data would otherwise be coalesced into one range.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranged = range_number(df, ["v"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hot_ranges = ranged.where("v = 'hot'").select("_sm_range").distinct().count()
    assert hot_ranges > 1
    keyed = assign_keys(df, ["v"], "k", 0)
    assert keyed.columns == ["k", "v"]
    assert keyed.agg(F.count_distinct("k"), F.max("k")).collect()[0] == (20000, 20000)
