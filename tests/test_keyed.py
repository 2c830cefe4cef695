"""Tables written by micro-batches keep few files."""

from pyspark.sql import functions as F

from shoplens.sources.keyed import BatchTable
from shoplens.streaming.jobs import Job, _foreach, once


def test_a_day_is_not_written_by_every_task(spark, tmp_path):
    rows = spark.range(400).repartition(20).select("id", F.expr("date_add(DATE'2026-05-01', int(id % 3))").alias("day"))
    BatchTable(str(tmp_path / "t"), "day").write(rows, 0)
    assert len(list((tmp_path / "t").rglob("*.parquet"))) == 3


def test_streams_plan_their_state_by_cores_and_their_batches_adaptively(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "in"))
    seen = []

    def write(batch, batch_id):
        conf = batch.sparkSession.conf
        seen.append((conf.get("spark.sql.adaptive.enabled"), batch.count()))

    job, before = Job(str(tmp_path / "job")), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        job.run([("ids", _foreach(once(spark.readStream.schema("id long").parquet(str(tmp_path / "in")), "id"), write))])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert seen[0] == ("true", 10)
    states = [p for p in (tmp_path / "job/_checkpoints/ids/state/0").iterdir() if p.name.isdigit()]
    assert len(states) == 2 * spark.sparkContext.defaultParallelism
