import datetime as dt

from pyspark.sql import functions as F

from depthbook.streaming.local import first_per_key_in_partition, newest_per_key_in_partition

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def test_newest_per_key_keeps_each_partitions_winner(spark):
    # made-up rows: one hot key holding most of them, ties on time broken by id
    rows = [(i, "HOT" if i % 4 else f"K{i % 7}", T0 + dt.timedelta(seconds=i // 3)) for i in range(400)]
    df = spark.createDataFrame(rows, "id bigint, symbol string, timestamp timestamp").repartition(5)
    reduced = newest_per_key_in_partition(df.withColumn("_ts_us", F.unix_micros("timestamp")), "symbol", ["_ts_us", "id"])
    per_partition = reduced.groupBy(F.spark_partition_id().alias("p"), "symbol").count().collect()
    assert all(r["count"] == 1 for r in per_partition)
    winners = {r["symbol"]: r["id"] for r in reduced.groupBy("symbol").agg(F.max_by("id", F.struct("_ts_us", "id")).alias("id")).collect()}
    want = {}
    for i, s, t in rows:
        if s not in want or (t, i) > want[s]:
            want[s] = (t, i)
    assert winners == {s: v[1] for s, v in want.items()}


def test_first_per_key_removes_copies_within_partitions(spark):
    rows = [(7, "A")] * 300 + [(i, "B") for i in range(50)]
    df = spark.createDataFrame(rows, "id bigint, symbol string").repartition(4)
    reduced = first_per_key_in_partition(df, "id")
    assert reduced.filter("id = 7").count() <= 4
    assert sorted(r["id"] for r in reduced.distinct().collect()) == sorted({r[0] for r in rows})
