"""Stored tables: a new version becomes visible only once published."""

from tickwise.plans import warehouse


def test_readers_see_the_newest_published_version(spark):
    out = warehouse.new_root(spark, "test-versions")
    assert warehouse.read_table(spark, out, "t") is None
    first = spark.createDataFrame([(1,)], "v int")  # made-up rows
    warehouse.replace_table(first, out, "t")
    assert [r.v for r in warehouse.read_table(spark, out, "t").collect()] == [1]
    # a version written but not yet published is invisible to readers
    spark.createDataFrame([(2,)], "v int").write.parquet(f"{out}/t/v-unpublished")
    assert [r.v for r in warehouse.read_table(spark, out, "t").collect()] == [1]
    warehouse.replace_table(spark.createDataFrame([(3,)], "v int"), out, "t")
    assert [r.v for r in warehouse.read_table(spark, out, "t").collect()] == [3]


def test_append_only_table_keeps_every_append(spark):
    out = warehouse.new_root(spark, "test-append")
    for v in (1, 2):
        warehouse.append_table(spark.createDataFrame([(v,)], "v int"), out, "log")
    assert sorted(r.v for r in warehouse.read_table(spark, out, "log").collect()) == [1, 2]
