"""Dense numbering equals row_number at any partition count."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from recordflow.operators.numbering import dense_index, index_within


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_index_matches_row_number(spark, parts):
    df = spark.range(0, 500).select((F.col("id") * 7 % 1009).alias("k"),
                                    (F.col("id") % 3).alias("g"))
    got = dense_index(df, ["k"], "i", group="g", partitions=parts)
    want = df.select("k", "g", (F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1)
                     .alias("i"))
    assert sorted(got.select("k", "g", "i").collect()) == sorted(want.collect())


def test_index_within_hot_group(spark):
    # One group holds most rows; positions still run 0..n-1 within it.
    rows = [("hot" if i % 10 else f"k{i}", i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, t long")
    got = index_within(df, ["g"], ["t"], "i", partitions=6)
    want = df.select("g", "t", (F.row_number().over(Window.partitionBy("g").orderBy("t")) - 1)
                     .alias("i"))
    assert sorted(got.select("g", "t", "i").collect()) == sorted(want.collect())
