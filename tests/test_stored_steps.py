"""Costly steps on stored rows run on all cores."""

from __future__ import annotations

from pyspark.sql import functions as F

from roastline.operators.common import spread


def test_a_feed_of_one_row_group_is_dealt_over_several_tasks(spark, tmp_path):
    path = str(tmp_path / "feed")
    spark.range(400_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1).write.parquet(path)
    feed = spread(spark.read.parquet(path))
    feed.write.parquet(str(tmp_path / "dealt"))
    assert len(list((tmp_path / "dealt").glob("part-*"))) > 1
    assert feed.agg(F.count("*"), F.sum("id")).first()[:] == (400_000, 400_000 * 399_999 // 2)
