"""File-level behaviour: manifests, listings, JSON layouts and odd batches."""

import gzip
import json
import os

from pyspark.sql import functions as F

from hourglass.operators import gold, silver
from hourglass.plans import bronze, storage
from hourglass.schemas import RAW_EVENT
from hourglass.sources.archives import read_gzip_lines
from hourglass.sources.listing import layer_summary, list_files, list_layer_files


def test_manifest_hours_are_not_padded(spark):
    urls = [r.url for r in bronze.manifest(spark, "https://example.test/", "2025-01-01", "2025-01-02", [0, 1, 10]).collect()]
    assert urls == ["https://example.test/2025-01-01-0.json.gz", "https://example.test/2025-01-01-1.json.gz",
                    "https://example.test/2025-01-01-10.json.gz", "https://example.test/2025-01-02-0.json.gz",
                    "https://example.test/2025-01-02-1.json.gz", "https://example.test/2025-01-02-10.json.gz"]


def test_listing_skips_markers_hidden_and_empty_files(spark, tmp_path):
    root = tmp_path / "lake"
    for layer in ("bronze", "silver", "gold"):
        (root / layer).mkdir(parents=True)
    (root / "bronze" / "2025-01-01-0.json").write_text("{}\n" * 4)
    (root / "bronze" / "empty.json").write_text("")
    (root / "bronze" / "x.placeholder").write_text("x")
    (root / "bronze" / "_SUCCESS").write_text("x")
    (root / "silver" / "part-0.parquet").write_bytes(b"1234")
    listing = list_files(spark, str(root)).withColumn(
        "path", F.regexp_replace("path", "^.*?/lake/", "lake/"))
    got = sorted(r.path for r in list_layer_files(listing, "lake/bronze/").collect())
    assert got == ["lake/bronze/2025-01-01-0.json"]
    summary = {r.layer: (r.file_count, r.total_size_mib) for r in layer_summary(spark, listing).collect()}
    assert summary["gold"] == (0, 0.0)
    assert summary["bronze"] == (1, 12 / 1048576)
    assert summary["silver"] == (1, 4 / 1048576)


def test_json_lines_by_default_and_documents_on_request(spark, tmp_path):
    # events made up for the test
    events = [{"id": str(i), "type": "WatchEvent", "created_at": "2025-01-01T00:00:00Z"} for i in range(5)]
    lines = tmp_path / "lines.json"
    lines.write_text("\n".join(json.dumps(e) for e in events) + "\n")
    doc = tmp_path / "doc.json"
    doc.write_text(json.dumps(events, indent=2))
    assert storage.read_json(spark, str(lines), RAW_EVENT).count() == 5
    assert storage.read_json(spark, str(doc), RAW_EVENT, multi_line=True).count() == 5


def test_batch_without_pushes_gives_null_mean(spark, tmp_path):
    path = tmp_path / "watch.json"
    path.write_text(json.dumps({"id": "1", "type": "WatchEvent", "created_at": "2025-01-01T00:00:00Z"}) + "\n")
    raw = storage.read_json(spark, str(path), RAW_EVENT).withColumn("source_file", F.lit("watch.json"))
    assert gold.avg_commits_per_push(silver.clean_events(raw)).collect()[0].avg_commits is None


def test_gzip_lines_keep_empty_lines_and_strip_carriage_returns(spark, tmp_path):
    path = tmp_path / "2025-01-01-0.json.gz"
    with gzip.open(path, "wb") as f:
        f.write(b"a\r\n\nb\n")
    rows = [(r.source_file, r.line_no, r.line) for r in read_gzip_lines(spark, str(path)).orderBy("line_no").collect()]
    assert rows == [("2025-01-01-0.json", 1, "a"), ("2025-01-01-0.json", 2, ""), ("2025-01-01-0.json", 3, "b")]


def test_fetch_rejects_truncated_and_missing_archives(spark, tmp_path):
    # made-up archives: one whole, one deliberately cut in half, one missing
    good = tmp_path / "2025-01-01-0.json.gz"
    with gzip.open(good, "wb") as f:
        f.write(b"x\n" * 1000)
    cut = tmp_path / "2025-01-01-1.json.gz"
    data = gzip.compress(os.urandom(20000))
    cut.write_bytes(data[: len(data) // 2])
    urls = spark.createDataFrame([(f"file://{good}",), (f"file://{cut}",), (f"file://{tmp_path}/none.json.gz",)], "url string")
    staging = str(tmp_path / "staging")
    status = {r.file_name: (r.ok, r.lines) for r in bronze.fetch_archives(spark, urls, staging).collect()}
    assert status == {"2025-01-01-0.json": (True, 1000), "2025-01-01-1.json": (False, 0), "none.json": (False, 0)}
    again = {r.file_name: (r.ok, r.lines) for r in bronze.fetch_archives(spark, urls, staging).collect()}
    assert again == status
    summary = bronze.ingest_summary(bronze.fetch_archives(spark, urls, staging)).first()
    assert (summary.succeeded, summary.failed, summary.total) == (1, 2, 3)
    assert sorted(os.listdir(staging)) == [".2025-01-01-0.json.done", "2025-01-01-0.json.gz"]


def test_line_numbers_survive_split_text_files(spark, tmp_path):
    from hourglass.sources.archives import read_bronze_lines
    folder = tmp_path / "bronze" / "source_file=2025-01-01-0.json"
    folder.mkdir(parents=True)
    lines = [f"line {i} " + "x" * (i % 37) for i in range(3000)]
    (folder / "part-00000.txt").write_text("\n".join(lines[:1700]) + "\n")
    (folder / "part-00001.txt").write_text("\n".join(lines[1700:]) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = read_bronze_lines(spark, str(tmp_path / "bronze")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.line) for r in got) == [(i + 1, t) for i, t in enumerate(lines)]
    assert {r.source_file for r in got} == {"2025-01-01-0.json"}


def test_command_line_runs_a_job_and_writes_parquet(spark, tmp_path):
    from hourglass.__main__ import main
    from tests.conftest import data_dir
    out = str(tmp_path / "events_per_type")
    assert main(["run", "events_per_type", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_fetch_and_land_keeps_bad_archives_out_of_bronze(spark, tmp_path):
    from hourglass.plans.ingest import fetch_and_land
    from hourglass.plans.lake import Lake
    from hourglass.sources.archives import read_bronze_lines
    # made-up archives: two whole, one deliberately cut short
    src = tmp_path / "src"
    src.mkdir()
    for name, n in (("2025-01-01-0.json", 5), ("2025-01-01-1.json", 7)):
        with gzip.open(src / (name + ".gz"), "wb") as f:
            f.write("".join(f'{{"id":"{name}-{i}"}}\n' for i in range(n)).encode())
    whole = gzip.compress(b'{"id":"x"}\n' * 5000)
    (src / "2025-01-01-2.json.gz").write_bytes(whole[: len(whole) // 3])
    urls = spark.createDataFrame([(f"file://{p}",) for p in sorted(src.iterdir())], "url string")
    lake = Lake(str(tmp_path / "lake"))
    for _ in range(2):
        status = {r.file_name: r.ok for r in fetch_and_land(spark, urls, lake).collect()}
        assert status == {"2025-01-01-0.json": True, "2025-01-01-1.json": True, "2025-01-01-2.json": False}
        counts = {r.source_file: r.n for r in read_bronze_lines(spark, lake.bronze)
                  .groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).collect()}
        assert counts == {"2025-01-01-0.json": 5, "2025-01-01-1.json": 7}


def test_inferred_json_keeps_values_of_drifting_types(spark, tmp_path):
    # made-up lines: numbers as text, an object that is text elsewhere, bad lines
    (tmp_path / "a.json").write_text('{"id": 12, "actor": {"id": "7"}}\n{"id": "12", "actor": "none"}\n'
                                     '[{"id": 3}]\n{"id":\n\n{"id": null}\r\n')
    fields = {"event_id": "id", "actor_id": "actor.id", "absent": "payload.push_id"}
    got = storage.read_json_inferred(spark, str(tmp_path / "a.json"), fields).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [
        ("a.json", "12", "7", None), ("a.json", "12", None, None), ("a.json", None, None, None)]))
