import json
import os

from pyspark.sql import functions as F

from ridelake.operators.sql import sql_over
from ridelake.plans.layout import with_range_bucket


def test_sql_over_frames(spark):
    df = spark.range(10)
    spark.range(3).createOrReplaceTempView("t")
    out = sql_over(spark, "SELECT count(*) AS n FROM t WHERE id % 2 = 0 AND CAST(id AS STRING) RLIKE '^[0-9]{1}$'", t=df)
    assert out.first().n == 5 and spark.table("t").count() == 3
    spark.catalog.dropTempView("t")


def test_objects_may_repeat_a_field(spark):
    from ridelake.sources.messages import is_json_object
    texts = {'{"a": 1, "a": 2}': True, '{"a": {"b": 1, "b": 1}} ': True, "{'a': 1}": False, '{"a": NaN}': False, '{"a": 1} x': False,
             '{"a": {"b": \'x\'}}': False, "[{}]": False, "{}": True, '{"a": 1}, {"a": 1}': False, '{"a": ': False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object("t").alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts


def test_range_bucket(spark):
    df = with_range_bucket(spark.range(0, 25), "id", 10)
    assert sorted({r.id_bucket for r in df.collect()}) == [0, 10, 20]
