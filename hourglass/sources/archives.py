"""Hourly archives as text lines.

Gzip files cannot be split, so Spark reads each archive in one task; plain
text (as landed in bronze) is split into blocks.  Line positions come from
per-split line counts and the row order inside a split, so numbering stays
right either way without moving the lines.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def number_lines(text: DataFrame, name: F.Column) -> DataFrame:
    """Tag each line of a text scan with its archive and 1-based position.

    ``text`` must come straight from ``spark.read.text``.  Within a read split
    the row id from ``monotonically_increasing_id`` rises by one per line, so
    a line's position is the number of lines in earlier splits of the same
    file plus its offset in its own split.  Only a summary with one row per
    (file, split) is ordered, summed and sent to all tasks; the lines themselves
    are never shuffled or sorted, so an archive holding a large share of all lines costs
    no more than any other.  Files of one archive (bronze part files) are
    taken in name order.
    """
    tagged = text.select(name.alias("source_file"), F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_pos"),
                         F.regexp_replace("value", "\r$", "").alias("line"))
    splits = tagged.groupBy("source_file", "_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("source_file").orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("source_file", "_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return (tagged.join(F.broadcast(offsets), ["source_file", "_file", "_block"])
                  .select("source_file", (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long").alias("line_no"),
                          "line"))


def read_gzip_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Lines of gzip archives: source_file (name without .gz), line_no, line.

    Lines are split on LF only; a trailing CR is removed; empty lines are kept.
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    return number_lines(text, F.regexp_replace(F.col("_metadata.file_name"), r"\.gz$", ""))


def read_bronze_lines(spark: SparkSession, bronze: str, archives: list[str] | None = None, others: bool = False) -> DataFrame:
    """Lines landed in bronze, one folder ``source_file=<archive>`` per archive.

    Only the named ``archives`` are read if given, or with ``others`` all but these.
    """
    text = spark.read.option("lineSep", "\n").option("basePath", bronze).text(bronze)
    if archives is not None:
        named = F.col("source_file").isin(archives)
        text = text.where(~named if others else named)
    return number_lines(text, F.col("source_file").cast("string"))
