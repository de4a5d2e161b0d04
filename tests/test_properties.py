"""Results do not depend on row order, partitioning or the other sites."""

from pyspark.sql import functions as F

from tests.frames import spark_rows
from wattgrid.operators.counters import bucket_close, close_to_close, consumption_definitions
from wattgrid.operators.quality import poll_gaps
from wattgrid.operators.series import temperature_drift

TOTALS = ["total_energy_1", "total_energy_2"]


def _readings(spark, sf001):
    return spark.read.parquet(f"{sf001}/readings.parquet")


def test_hourly_rises_ignore_order_and_partitions(spark, sf001):
    df = _readings(spark, sf001)
    shuffled = df.repartition(13).orderBy(F.rand(5))

    def run(d):
        return close_to_close(bucket_close(d, TOTALS), TOTALS, ["date", "hour"])

    assert spark_rows(run(df)) == spark_rows(run(shuffled))


def test_one_site_alone_equals_its_part_of_the_fleet(spark, sf001):
    df = _readings(spark, sf001)
    site = df.groupBy("site_id").count().orderBy(F.desc("count")).first().site_id
    alone = consumption_definitions(df.filter(F.col("site_id") == site))
    fleet = consumption_definitions(df).filter(F.col("site_id") == site)
    assert spark_rows(alone) == spark_rows(fleet)


def test_chunk_and_block_sizes_do_not_change_results(spark, sf001):
    df = _readings(spark, sf001)
    distinct_times = df.dropDuplicates(["site_id", "time"])
    base = spark_rows(temperature_drift(distinct_times))
    small = spark_rows(temperature_drift(distinct_times, chunk_seconds=600, block_rows=100))
    assert base == small
    assert spark_rows(poll_gaps(df)) == spark_rows(poll_gaps(df.repartition(3)))


def test_row_deltas_sum_to_the_span(spark, sf001):
    from wattgrid.operators.counters import row_deltas

    df = _readings(spark, sf001)
    sums = row_deltas(df.select("site_id", "time", *TOTALS), TOTALS).groupBy("site_id").agg(
        F.sum("elapsed").alias("s"),
        (F.unix_seconds(F.max("time")) - F.unix_seconds(F.min("time"))).alias("span"))
    assert all(r.s == r.span for r in sums.collect())
