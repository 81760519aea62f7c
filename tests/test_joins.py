"""Size checks behind every broadcast hint."""

from pyspark.sql import types as T

from dealgrid.functions import joins


def test_row_width_leaves_out_the_characters_of_texts():
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("name", T.StringType())])
    assert joins.row_bytes(schema) == 16 + 8 + 8


def test_broadcast_only_below_the_byte_bound(spark):
    small = spark.range(1000).selectExpr("id AS k", "CAST(id AS STRING) AS name")
    assert joins.held_bytes(small) == 1000 * 32 + 2890
    assert joins.is_bounded(small)
    assert not joins.is_bounded(small, 30_000)
    assert not joins.is_bounded(small, 0)
    plan = joins.maybe_broadcast(small, max_bytes=0).join(spark.range(5).withColumnRenamed("id", "k"), "k")
    # Without a proven bound there is no hint; Spark's own size estimate still decides.
    assert "broadcast" not in plan._jdf.queryExecution().logical().toString().lower()


def test_a_rewritten_dimension_is_measured_again(spark, tmp_path):
    path = str(tmp_path / "dim")
    spark.range(10).write.parquet(path)
    assert joins.held_bytes(spark.read.parquet(path)) == 10 * 24
    spark.range(1000).write.mode("overwrite").parquet(path)
    assert joins.held_bytes(spark.read.parquet(path)) == 1000 * 24


def test_shuffled_left_lookup_keeps_rows_without_a_key(spark):
    fact = spark.createDataFrame([(1, 1), (2, None), (3, 9), (4, None)], "id int, k int")
    dim = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "dk int, v string")
    got = joins.lookup(fact, dim, ["k"], ["dk"], "left", max_bytes=0).select("id", "v").collect()
    assert sorted(map(tuple, got), key=repr) == [(1, "a"), (1, "b"), (2, None), (3, None), (4, None)]
