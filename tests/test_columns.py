from churnlab.functions import columns


def test_partitions_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(columns, "ROWS_PER_TASK", 1_000)
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 40_000, numPartitions=cores)
    assert columns.spread(rows).rdd.getNumPartitions() == 40
    assert columns.spread(rows).count() == 40_000
    few = spark.range(0, 100, numPartitions=1)
    assert columns.spread(few).rdd.getNumPartitions() == cores
