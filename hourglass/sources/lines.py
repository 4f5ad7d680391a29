"""Raw archive lines: validation, parsing with a fixed schema, and audits.

A line is an event when, trimmed, it is one JSON object.  Parsing uses the
fixed raw schema in permissive mode with partial results, so an unknown field
is ignored and a value of the wrong JSON type (a quoted number for
``actor.id``, a number for a text) nulls only that field, not the whole event.
"""

import json
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.jsontext import is_blank, is_json_object, strip_space
from hourglass.plans.lake import materialize
from hourglass.schemas import RAW_EVENT

PARSE_OPTIONS = {"mode": "PERMISSIVE"}


def classify_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add ``valid`` (the trimmed line is one JSON object)."""
    return lines.where(~is_blank("line")).withColumn("valid", is_json_object("line"))


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """Per non-blank line: whether it is an event, and its id when that is a JSON string."""
    v = F.try_parse_json(strip_space("line"))
    id_value = F.try_variant_get(v, "$.id", "variant")
    event_id = F.when(F.schema_of_variant(id_value) == "STRING", F.try_variant_get(v, "$.id", "string"))
    return (classify_lines(lines)
            .select("source_file", "line_no", "valid", F.when(F.col("valid"), event_id).alias("event_id")))


def _with_variants(kind: T.DataType) -> T.DataType:
    """The type with every text in it replaced by a variant, which keeps a JSON value's own type."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_variants(f.dataType)) for f in kind])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_variants(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _texts_only(value: Column, kind: T.DataType) -> Column:
    """``value`` as ``kind``: variants that hold JSON strings as text, others NULL."""
    if isinstance(kind, T.StructType):
        fields = [_texts_only(value.getField(f.name), f.dataType).alias(f.name) for f in kind]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: _texts_only(item, kind.elementType))
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string")) if isinstance(kind, T.StringType) else value


def _parsed(line: str, kind: T.StructType = RAW_EVENT) -> Column:
    return F.from_json(strip_space(line), _with_variants(kind), PARSE_OPTIONS)


def _strict(parsed: str, kind: T.StructType = RAW_EVENT) -> Column:
    return _texts_only(F.col(parsed), kind)


def parse_events(lines: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Valid lines parsed into raw nested events with the fixed schema."""
    return (classify_lines(lines).where("valid").withColumn("_json", _parsed("line"))
            .select(_strict("_json").alias("_e"), *keep).select("_e.*", *keep))


def parse_lines_once(lines: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Every non-blank line with ``valid``, the parsed event (valid lines) and
    the text (bad lines only), so one JSON parse feeds both silver and the
    quarantine.  Callers that use it twice should materialise it.  With
    ``fields``, only these top-level fields of the events are parsed."""
    kind = T.StructType([RAW_EVENT[f] for f in fields]) if fields else RAW_EVENT
    return classify_lines(lines).withColumn("_json", _parsed("line", kind)).select(
        "source_file", "line_no", "valid",
        F.when(F.col("valid"), _strict("_json", kind)).alias("event"),
        F.when(~F.col("valid"), F.col("line")).alias("line"))


PARSED_LINE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("event", RAW_EVENT),
    T.StructField("line", T.StringType()),
])


def events_of(parsed: DataFrame) -> DataFrame:
    """Raw nested events (with source_file, line_no) from ``parse_lines_once``."""
    return parsed.where("valid").select("event.*", "source_file", "line_no")


def bad_lines_of(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("valid")).select("source_file", "line_no", "line")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not one JSON object, kept for quarantine."""
    return classify_lines(lines).where(~F.col("valid")).select("source_file", "line_no", "line")


def sample_raw_lines(lines: DataFrame, n: int = 3, width: int = 100) -> DataFrame:
    """A peek at the first archive: its first ``n`` lines by position, blank
    ones dropped, cut to ``width`` characters, with a JSON-object check.

    The first archive is found by a scalar subquery and the cut is a top-n
    per the line position, so only the first archive's head is ever sorted.
    """
    first = lines.select(F.min("source_file")).scalar()
    head = lines.where(F.col("source_file") == first).orderBy("line_no").limit(n)
    return (head.where(~is_blank("line"))
                .select("source_file", "line_no", F.substring("line", 1, width).alias("text"),
                        is_json_object("line").alias("is_valid_json")))


# --- JSON shape audits -------------------------------------------------------------

PATH_TYPES = "field_path string, json_type string, ancestors array<string>, lines long"


def _json_type(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _walk(obj: dict) -> dict:
    """Every (path, type) in a JSON object, with the paths that lead to it.

    Different fields can have one path, such as ``a.b`` beside ``b`` inside ``a``;
    the pair counts once and the first field's ancestors stand for both.
    """
    found = {}
    stack = [(k, v, ()) for k, v in reversed(obj.items())]
    while stack:
        path, value, above = stack.pop()
        found.setdefault((path, _json_type(value)), above)
        if isinstance(value, dict):
            stack.extend((f"{path}.{k}", v, above + (path,)) for k, v in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", v, above + (path,)) for v in value)
    return found


def _count_paths(batches):
    for pdf in batches:
        lines = Counter()
        for line in pdf["line"]:
            try:
                obj = json.loads(line)
            except ValueError:
                continue
            if isinstance(obj, dict):
                lines.update((path, kind, above) for (path, kind), above in _walk(obj).items())
        yield pd.DataFrame([(path, kind, list(above), n) for (path, kind, above), n in lines.items()],
                           columns=["field_path", "json_type", "ancestors", "lines"])


def json_paths(lines: DataFrame) -> DataFrame:
    """The field paths and JSON types of the valid lines, counted per batch of lines.

    Walking an arbitrary JSON tree has no fixed depth, which built-in
    expressions cannot follow, so this step runs Python's JSON parser in
    Arrow batches on the executors.  Python keeps 1 and 1.0 apart (integer vs number).
    """
    return classify_lines(lines).where("valid").select(strip_space("line").alias("line")).mapInPandas(_count_paths, PATH_TYPES)


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Lines carrying each (field path, JSON type); each line counts once per pair."""
    return json_paths(lines).groupBy("field_path", "json_type").agg(F.sum("lines").alias("lines"))


_SCALAR_NAMES = {"integer": "bigint", "number": "double", "boolean": "boolean", "string": "string"}


def infer_schema(lines: DataFrame) -> DataFrame:
    """Every leaf field path with one data type.

    One scalar type gives its name; several, or only null, give string.  A path
    that is an object in some lines and something else in others is one string
    leaf, and what lies below it is left out.  A path that is an array in some
    lines and a scalar in others is a leaf of the scalar's type, and its elements
    have their own path.  The elements of arrays that are always empty are strings.
    """
    seen = materialize(json_paths(lines).groupBy("field_path").agg(
        F.array_except(F.collect_set("json_type"), F.array(F.lit("null"))).alias("kinds"), F.first("ancestors").alias("ancestors")))
    is_object, is_array = F.array_contains("kinds", "object"), F.array_contains("kinds", "array")
    scalars = F.array_except("kinds", F.array(F.lit("array")))
    names = F.create_map(*[F.lit(x) for pair in _SCALAR_NAMES.items() for x in pair])
    mixed = seen.where(is_object & (F.size("kinds") > 1)).select(F.col("field_path").alias("above"))
    below = seen.select("field_path", F.explode("ancestors").alias("above")).join(mixed, "above", "left_semi").select("field_path")
    kept = seen.join(below, "field_path", "left_anti")
    is_leaf = F.when(is_object, F.size("kinds") > 1).otherwise(~is_array | (F.size(scalars) > 0))
    leaves = kept.where(is_leaf).select("field_path", F.when(F.size(scalars) == 1, names[F.get(scalars, F.lit(0))]).otherwise("string").alias("data_type"))
    elements = kept.where(is_array & ~is_object).select(F.concat("field_path", F.lit("[]")).alias("field_path"), F.lit("string").alias("data_type"))
    return leaves.unionByName(elements.join(seen, "field_path", "left_anti"))


# Reference SQL (DuckDB, over archive_lines).
PARSE_RAW_LINES_SQL = """
WITH t AS (SELECT source_file, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s
           FROM archive_lines WHERE regexp_matches(line, '\\S')),
v AS (SELECT *, CASE WHEN json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END AS valid FROM t)
SELECT source_file, line_no, valid,
       CASE WHEN valid THEN (CASE WHEN json_type(s, '$.id') = 'VARCHAR' THEN s ->> '$.id' END) END AS event_id
FROM v
"""

SAMPLE_RAW_LINES_SQL = """
WITH head AS (SELECT * FROM archive_lines WHERE source_file = (SELECT min(source_file) FROM archive_lines)
              ORDER BY line_no LIMIT 3)
SELECT source_file, line_no, substring(line, 1, 100) AS text,
       CASE WHEN json_valid(regexp_replace(line, '^\\s+|\\s+$', '', 'g'))
            THEN json_type(regexp_replace(line, '^\\s+|\\s+$', '', 'g')) = 'OBJECT' ELSE false END AS is_valid_json
FROM head WHERE regexp_matches(line, '\\S')
"""
