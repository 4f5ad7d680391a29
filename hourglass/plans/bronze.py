"""Fetch hourly archives, verify them and land them in bronze.

Downloads run in parallel as a Spark job: the manifest is spread over tasks
and each task fetches its urls with Python's standard library (the one place
this package runs Python per item, once per file).  Every gzip stream is
decompressed to its end before the file is accepted, so a truncated archive
fails as a whole and none of its lines reach bronze.  Accepted files are
written under a temporary name and renamed into place, so a retried task
rewrites the same file instead of adding a second copy.
"""

import datetime as dt
import uuid
import zlib
from urllib.request import urlopen

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.plans.lake import arrow_filesystem


FETCH_STATUS = "url string, file_name string, ok boolean, lines bigint, bytes_fetched bigint, error string, path string"

_CHUNK = 1 << 20


def manifest_for_days(days: DataFrame, base_url, hours=range(24)) -> DataFrame:
    """Archive ``url`` and target ``file_name`` (the name without .gz) for every
    chosen hour of each date in ``days`` (a ``day`` date column); the hour is
    not zero-padded.  ``base_url`` is a string or a column."""
    base = F.lit(base_url.rstrip("/")) if isinstance(base_url, str) else base_url
    grid = days.select("day", F.explode(F.array(*[F.lit(h) for h in hours])).alias("hour"))
    name = F.concat(F.date_format("day", "yyyy-MM-dd"), F.lit("-"), F.col("hour").cast("string"), F.lit(".json"))
    return grid.select(F.concat(base, F.lit("/"), name, F.lit(".gz")).alias("url"), name.alias("file_name"))


def manifest(spark: SparkSession, base_url: str, first_day: str, last_day: str, hours=range(24)) -> DataFrame:
    """Archive urls for chosen days and hours; the hour is not zero-padded."""
    start = dt.date.fromisoformat(first_day)
    days = (dt.date.fromisoformat(last_day) - start).days + 1
    hours = list(hours)
    grid = spark.range(days * len(hours)).select(
        F.date_add(F.lit(start), (F.col("id") / len(hours)).cast("int")).alias("day"),
        F.element_at(F.array(*[F.lit(h) for h in hours]), (F.col("id") % len(hours) + 1).cast("int")).alias("hour"))
    name = F.concat(F.date_format("day", "yyyy-MM-dd"), F.lit("-"), F.col("hour").cast("string"), F.lit(".json.gz"))
    return grid.select(F.concat(F.lit(base_url.rstrip("/") + "/"), name).alias("url"))


def _open(url: str):
    """The bytes at a url: of a web server, a local file or any storage that Arrow reads."""
    if url.startswith(("http://", "https://", "file://")):
        return urlopen(url, timeout=120)
    storage, path = arrow_filesystem(url)
    return storage.open_input_stream(path, compression=None)


def _fetch_one(url: str, staging: str, filesystem, root: str):
    """Download one archive, check its gzip stream to the end, and store it.

    The compressed bytes are kept (bronze landing decompresses them later);
    a ``.done`` marker with the line count lets a retried task skip a file
    that is already in place.
    """
    gz_name = url.rsplit("/", 1)[-1]
    name = gz_name[:-3] if gz_name.endswith(".gz") else gz_name
    final = f"{root}/{name}.gz"
    marker = f"{root}/.{name}.done"
    if filesystem.get_file_info(marker).type == pafs.FileType.File:
        with filesystem.open_input_stream(marker) as m:
            lines, fetched = (int(x) for x in m.read().decode().split())
        return (url, name, True, lines, fetched, None, f"{staging}/{name}.gz")
    temp = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
    fetched = 0
    lines = 0
    last = b"\n"
    try:
        with _open(url) as response, filesystem.open_output_stream(temp) as out:
            inflate = zlib.decompressobj(16 + zlib.MAX_WBITS)
            while True:
                chunk = response.read(_CHUNK)
                if not chunk:
                    break
                fetched += len(chunk)
                out.write(chunk)
                data = inflate.decompress(chunk)
                while inflate.eof and inflate.unused_data:
                    rest = inflate.unused_data
                    inflate = zlib.decompressobj(16 + zlib.MAX_WBITS)
                    data += inflate.decompress(rest)
                if data:
                    lines += data.count(b"\n")
                    last = data[-1:]
            if not inflate.eof:
                raise EOFError("gzip stream ends before its trailer")
        if last != b"\n":
            lines += 1
        filesystem.move(temp, final)
        with filesystem.open_output_stream(marker) as m:
            m.write(f"{lines} {fetched}".encode())
        return (url, name, True, lines, fetched, None, f"{staging}/{name}.gz")
    except Exception as exc:
        try:
            filesystem.delete_file(temp)
        except Exception:
            pass
        return (url, name, False, 0, fetched, f"{type(exc).__name__}: {exc}", None)


def fetch_archives(spark: SparkSession, urls: DataFrame, staging: str, parallelism: int | None = None) -> DataFrame:
    """Fetch every url of ``urls`` into ``staging``; one status row per url.

    ``parallelism`` caps concurrent downloads (default: one task per url up to
    the default parallelism) to limit load on the archive host.  The result is
    lazy and downloads again if recomputed, so callers store it once.
    """
    n = parallelism or spark.sparkContext.defaultParallelism

    def run(batches):
        filesystem, root = arrow_filesystem(staging)
        filesystem.create_dir(root, recursive=True)
        for pdf in batches:
            rows = [_fetch_one(u, staging, filesystem, root) for u in pdf["url"]]
            yield pd.DataFrame(rows, columns=["url", "file_name", "ok", "lines", "bytes_fetched", "error", "path"])

    return urls.select("url").repartition(n, "url").mapInPandas(run, FETCH_STATUS)


def land_bronze(lines: DataFrame, bronze: str) -> None:
    """Store archive lines in bronze as text, one folder per archive.

    Dynamic partition overwrite replaces the folders of the archives being
    landed and leaves every other archive untouched.  Range partitioning on
    (archive, line) spreads a large archive over several tasks; each writes
    its slice in line order, and part-file names follow the slices' order.
    """
    (lines.repartitionByRange("source_file", "line_no").sortWithinPartitions("source_file", "line_no")
          .select("line", "source_file")
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("source_file").text(bronze))


def land_gzip_archives(spark: SparkSession, paths: list[str], bronze: str) -> None:
    """Store gzip archives in bronze as text, one folder per archive, replacing only these.

    Gzip cannot be split, so one task reads each archive from its first line to
    its last and writes it in that order.  No line moves between tasks.
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    (text.select(F.regexp_replace("value", "\r$", "").alias("line"), F.monotonically_increasing_id().alias("place"),
                 F.regexp_replace(F.col("_metadata.file_name"), r"\.gz$", "").alias("source_file"))
         .sortWithinPartitions("source_file", "place").select("line", "source_file")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").text(bronze))


def land_empty_archive(spark: SparkSession, bronze: str, archive: str) -> None:
    """Land an archive that holds no line, in place of an earlier version."""
    spark.createDataFrame([], "line string").write.mode("overwrite").text(f"{bronze}/source_file={archive}")


def bronze_line_counts(spark: SparkSession, bronze: str) -> DataFrame:
    return (spark.read.text(bronze, lineSep="\n").groupBy(F.col("source_file").cast("string").alias("source_file"))
                 .agg(F.count(F.lit(1)).alias("lines")))


def ingest_summary(status: DataFrame) -> DataFrame:
    """Counts of archives fetched successfully, failed and in total."""
    return status.agg(F.count_if("ok").alias("succeeded"), F.count_if(~F.col("ok")).alias("failed"),
                      F.count(F.lit(1)).alias("total"))

