"""Writers and readers with storage options: Parquet and JSON lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.jsontext import is_json_object, strip_space
from hourglass.plans.lake import is_inside
from hourglass.schemas import SILVER
from hourglass.sources.listing import list_files

# Times are written as UTC ISO-8601 text with offset, to the microsecond.
JSON_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def write_parquet(df: DataFrame, path: str, options: dict | None = None) -> None:
    """Replace a Parquet dataset; ``options`` go to the writer (such as
    filesystem credentials or compression)."""
    df.write.mode("overwrite").options(**(options or {})).parquet(path)


def read_parquet(spark: SparkSession, path: str, options: dict | None = None, schema=None) -> DataFrame:
    reader = spark.read.options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def parquet_round_trip(spark: SparkSession, df: DataFrame, path: str, options: dict | None = None) -> DataFrame:
    write_parquet(df, path, options)
    return read_parquet(spark, path, options, df.schema)


def export_json(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace ``path`` with the rows as JSON lines (NULL fields omitted).

    Writes in parallel by default; ``single_file=True`` asks for exactly one
    part file, which means one task writes everything.  The output folder may
    not lie inside a folder the rows are read from, so a later read of the
    inputs never picks the export up.
    """
    for f in df.inputFiles():
        folder = f.rsplit("/", 1)[0]
        if is_inside(f, path) or is_inside(path, folder):
            raise ValueError(f"export folder {path} overlaps the input {f}")
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**JSON_TIME_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema=SILVER) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_TIME_OPTIONS).json(path)


def read_json(spark: SparkSession, paths, schema, multi_line: bool = False) -> DataFrame:
    """Read JSON files (a glob, a folder or a list of paths) with a fixed schema.

    JSON lines by default: one record per line, so files split across tasks.
    ``multi_line=True`` reads each file as one document (a top-level array gives
    one row per element); such files cannot be split.  Unparseable lines become
    rows of NULLs (permissive mode), which the time filter of cleaning removes.
    """
    return spark.read.schema(schema).option("multiLine", multi_line).option("mode", "PERMISSIVE").json(paths)


def read_json_inferred(spark: SparkSession, paths, fields: dict[str, str]) -> DataFrame:
    """Read JSON-lines files with a schema inferred from every line.

    One row per line that is one JSON object: ``source_file`` (the file's name)
    and a text column for each entry of ``fields``, which maps a column name to
    a field path such as ``actor.id``.  Values are read as text, so a type that
    drifts between lines loses none.  A field that no line has is NULL.
    """
    schema = spark.read.option("primitivesAsString", True).json(paths, lineSep="\n").schema
    lines = spark.read.text(paths, lineSep="\n").select("value", F.col("_metadata.file_name").alias("source_file"))
    events = lines.where(is_json_object("value")).select("source_file", F.from_json(strip_space("value"), schema).alias("event"))
    return events.select("source_file", *(_text_at(schema, path).alias(name) for name, path in fields.items()))


def _text_at(schema: T.StructType, path: str) -> Column:
    """The field at ``path`` of ``event``, also below a field that mixes objects and other values."""
    at, kind, rest = F.col("event"), schema, path.split(".")
    while rest and isinstance(kind, T.StructType):
        if rest[0] not in kind.fieldNames():
            return F.lit(None).cast("string")
        at, kind, rest = at[rest[0]], kind[rest[0]].dataType, rest[1:]
    text = at if isinstance(kind, T.StringType) else F.to_json(at)
    return F.get_json_object(text, "$." + ".".join(rest)) if rest else text


def table_from_rows(spark: SparkSession, rows: list[tuple], schema) -> DataFrame:
    """A small table from literal rows, such as a storage check's sample."""
    return spark.createDataFrame(rows, schema)


def read_json_documents(spark: SparkSession, paths: list[str], schema, multi_line: bool = True) -> DataFrame:
    """Read files that each hold one JSON document (a top-level array gives one
    row per element), tagging rows with their file name."""
    return read_json(spark, paths, schema, multi_line).withColumn("file_name", F.col("_metadata.file_name"))


def documents_per_file(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Elements read from each whole-document JSON file in ``folder``.

    Files are listed first, so a file holding an empty array still reports 0.
    """
    files = list_files(spark, folder).select(F.substring_index("path", "/", -1).alias("file_name"))
    counts = (read_json_documents(spark, folder, schema).groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("events")))
    return (files.join(counts, "file_name", "left")
                 .select("file_name", F.coalesce("events", F.lit(0)).cast("long").alias("events")))
