"""Dense ids and hash-based selection: exact, gap-free and partition-independent."""

from pyspark.sql import functions as F

from peloton.operators import sequence as S


def test_dense_ids_are_one_to_n_in_order(spark):
    rows = [(s, r) for s in (2012, 2014) for r in range(0, 700000, 997)]
    rows += [(2014, 3 * 997)]  # an exact copy of one row
    df = spark.createDataFrame(rows, "season int, source_row long")
    out = S.dense_ids(df, [F.col("season"), F.col("source_row")], S.sheet_bucket())
    got = sorted((r.id, r.season, r.source_row) for r in out.collect())
    assert [g[0] for g in got] == list(range(1, len(rows) + 1))
    keys = [(g[1], g[2]) for g in got]
    assert keys == sorted(keys)


def test_a_long_sheet_is_numbered_by_many_tasks(spark):
    sheet = spark.range(300_000).select(F.lit(2020).alias("season"), F.col("id").alias("source_row"))
    largest = sheet.groupBy(S.sheet_bucket().alias("bucket")).count().agg(F.max("count")).first()[0]
    assert largest <= 20_000


def test_dense_ids_ignore_partitioning(spark):
    df = spark.createDataFrame([(2012 + i % 3, i * 7919 % 100003) for i in range(5000)],
                               "season int, source_row long")
    order = [F.col("season"), F.col("source_row")]
    a = S.dense_ids(df.repartition(1), order, S.sheet_bucket()).collect()
    b = S.dense_ids(df.repartition(13), order, S.sheet_bucket()).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_first_k_by_hash_exact_and_repeatable(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(11)], "a long, b long")
    one = S.first_k_by_hash(df.repartition(3), 3, 12)
    two = S.first_k_by_hash(df.repartition(5), 3, 12)
    assert one.where("selected").count() == 3
    assert sorted(one.collect()) == sorted(two.collect())
    assert S.first_k_by_hash(df, 50, 12).where("selected").count() == 11
