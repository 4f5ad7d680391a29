"""JSON shape audits equal a brute-force walk of every valid line."""

import json

import pyarrow.parquet as pq

from hourglass import jobs
from hourglass.sources.lines import infer_schema, schema_drift_report
from tests.conftest import data_dir


def brute_force(folder):
    pairs, kinds, parents = {}, {}, {}
    for line in pq.read_table(f"{folder}/archive_lines.parquet", columns=["line"]).column("line").to_pylist():
        try:
            obj = json.loads(line.strip())
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        seen = set()
        stack = [(k, v, ()) for k, v in obj.items()]
        while stack:
            path, v, anc = stack.pop()
            t = ("null" if v is None else "boolean" if isinstance(v, bool) else "integer" if isinstance(v, int)
                 else "number" if isinstance(v, float) else "string" if isinstance(v, str)
                 else "array" if isinstance(v, list) else "object")
            seen.add((path, t))
            kinds.setdefault(path, set()).add(t)
            parents[path] = anc
            if isinstance(v, dict):
                stack.extend((f"{path}.{k}", x, anc + (path,)) for k, x in v.items())
            elif isinstance(v, list):
                stack.extend((f"{path}[]", x, anc + (path,)) for x in v)
        for p in seen:
            pairs[p] = pairs.get(p, 0) + 1
    return pairs, kinds, parents


def expected_schema(kinds, parents):
    names = {"integer": "bigint", "number": "double", "boolean": "boolean", "string": "string"}
    collapsed = {p for p, k in kinds.items() if "object" in k and len(k - {"null"}) > 1}
    out = {}
    for p, k in kinds.items():
        if any(a in collapsed for a in parents[p]):
            continue
        real = k - {"null"}
        if p in collapsed:
            out[p] = "string"
            continue
        if "array" in real and f"{p}[]" not in kinds:
            out[f"{p}[]"] = "string"
        scalars = real - {"object", "array"}
        if scalars or not real:
            out[p] = names[next(iter(scalars))] if len(scalars) == 1 else "string"
    return out


def test_schema_drift_report(spark):
    pairs, _, _ = brute_force(data_dir())
    got = {(r.field_path, r.json_type): r.lines for r in jobs.schema_drift_report(spark, data_dir()).collect()}
    assert got == pairs


def test_infer_schema(spark):
    _, kinds, parents = brute_force(data_dir())
    got = {r.field_path: r.data_type for r in jobs.infer_schema(spark, data_dir()).collect()}
    assert got == expected_schema(kinds, parents)
    assert got["actor.id"] == "string"  # some lines quote the number


def test_mixed_types_and_dotted_names(spark):
    # made-up lines
    lines = ['{"a.b": 1, "a": {"b": 2}}', '{"x": [1], "y": {"z": 1}, "e": []}', '{"x": 3, "y": 7, "n": null}', '{"x": null}']
    table = spark.createDataFrame([("f", n, line) for n, line in enumerate(lines)], "source_file string, line_no long, line string")
    drift = {(r.field_path, r.json_type): r.lines for r in schema_drift_report(table).collect()}
    assert drift["a.b", "integer"] == 1 and drift["x", "array"] == 1
    assert {r.field_path: r.data_type for r in infer_schema(table).collect()} == {
        "a.b": "bigint", "x": "bigint", "x[]": "bigint", "y": "string", "e[]": "string", "n": "string"}
