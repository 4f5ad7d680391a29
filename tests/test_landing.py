"""Landed gzip archives keep their lines in order, and storage names are understood."""

import gzip

from hourglass.plans.bronze import land_gzip_archives
from hourglass.plans.lake import arrow_uri
from hourglass.sources.archives import read_bronze_lines


def test_landed_lines_keep_their_order(spark, tmp_path):
    paths = []
    for archive in range(12):
        paths.append(str(tmp_path / f"{archive}.json.gz"))
        with gzip.open(paths[-1], "wb") as file:
            file.write(b"".join(b"line %d of %d\r\n" % (n * 7919 % 5000, archive) for n in range(5000)))
    bronze = str(tmp_path / "bronze")
    for landed in (paths, paths[:1]):
        land_gzip_archives(spark, landed, bronze)
    rows = read_bronze_lines(spark, bronze).collect()
    assert len(rows) == 60_000
    assert all(r.line == f"line {(r.line_no - 1) * 7919 % 5000} of {r.source_file.split('.')[0]}" for r in rows)


def test_landing_moves_no_line_between_tasks(spark, tmp_path):
    with gzip.open(tmp_path / "a.json.gz", "wb") as file:
        file.write(b"x\n")
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("landing", "landing")
    land_gzip_archives(spark, [str(tmp_path / "a.json.gz")], str(tmp_path / "bronze"))
    stages = [s for job in tracker.getJobIdsForGroup("landing") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(stages) == 1  # a shuffle would need two


def test_storage_names():
    assert arrow_uri("dbfs:/mnt/lake/x") == arrow_uri("dbfs:///mnt/lake/x") == "file:///dbfs/mnt/lake/x"
    assert arrow_uri("s3a://bucket/x") == "s3://bucket/x"
    assert arrow_uri("wasbs://box@name.blob.core.windows.net/x") == "abfss://box@name.dfs.core.windows.net/x"
    assert arrow_uri("file:/tmp/x") == arrow_uri("/tmp/x") == "file:///tmp/x"
