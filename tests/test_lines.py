"""Raw line validation and parsing on made-up archive lines of every kind."""

from hourglass.plans.bronze import land_bronze
from hourglass.sources.archives import read_bronze_lines
from hourglass.sources.lines import bad_lines, events_of, parse_events, parse_lines_once, parse_raw_lines, sample_raw_lines

# made up for the test: good, drifted and broken lines of one archive
LINES = [
    (1, '{"id":"1","type":"PushEvent","actor":{"id":10,"login":"Ana"},"created_at":"2025-02-03T00:00:00Z"}'),
    (2, '{"id":"2","type":"WatchEvent","actor":{"id":"11","login":"Bo"},"created_at":"2025-02-03T00:01:00Z"}'),
    (3, '{"id":"3","type":"WatchEvent","extra_field":{"seen_by":"x"},"created_at":"2025-02-03T00:02:00Z"}\r'),
    (4, '{"id":"4","type":"PushEvent","actor":{"id":12,'),
    (5, '<html><body>502 Bad Gateway</body></html>'),
    (6, ''),
    (7, '   '),
    (8, '[{"id":"8","type":"WatchEvent"}]'),
    (9, '{"id":9,"type":"WatchEvent","created_at":"2025-02-03T00:03:00Z"}'),
    (10, '"just a string"'),
]


def lines_df(spark):
    return spark.createDataFrame([("2025-02-03-0.json", n, t) for n, t in LINES],
                                 "source_file string, line_no long, line string")


def test_validity_and_ids(spark):
    got = {r.line_no: (r.valid, r.event_id) for r in parse_raw_lines(lines_df(spark)).collect()}
    assert got == {1: (True, "1"), 2: (True, "2"), 3: (True, "3"), 4: (False, None), 5: (False, None),
                   8: (False, None), 9: (True, None), 10: (False, None)}


def test_wrong_type_nulls_only_that_field(spark):
    events = {r.line_no: r for r in parse_events(lines_df(spark)).collect()}
    assert sorted(events) == [1, 2, 3, 9]
    assert events[2].actor.id is None and events[2].actor.login == "Bo"
    assert events[1].actor.id == 10
    assert events[3].created_at == "2025-02-03T00:02:00Z"
    assert events[9].id is None and events[9].type == "WatchEvent"


def test_bad_lines_are_kept_for_quarantine(spark):
    assert sorted(r.line_no for r in bad_lines(lines_df(spark)).collect()) == [4, 5, 8, 10]


def test_sample_of_first_archive(spark):
    other = spark.createDataFrame([("2025-02-03-1.json", 1, '{"id":"x"}')], "source_file string, line_no long, line string")
    rows = sample_raw_lines(lines_df(spark).unionByName(other)).collect()
    text = dict(LINES)
    assert [(r.line_no, r.is_valid_json, r.text) for r in rows] == [
        (n, True, text[n][:100]) for n in (1, 2, 3)]


def test_lines_that_only_resemble_one_object_are_bad(spark):
    # made up: two objects, trailing text, a brace too many, single quotes; the last line is good
    texts = ['{"a":1} {"b":2}', '{"a":1} junk}', '{"a":1}}', "{'a':1}", '{"a":{"b":[1,2]}}']
    lines = spark.createDataFrame([("2025-02-03-0.json", i, t) for i, t in enumerate(texts)],
                                  "source_file string, line_no long, line string")
    assert sorted(r.line_no for r in bad_lines(lines).collect()) == [0, 1, 2, 3]


def test_texts_of_other_json_types_are_null(spark):
    # made up: a number, a boolean and an object where text belongs
    text = '{"id":"1","type":true,"actor":{"id":5,"login":77},"repo":{"name":{"a":1}},"payload":{"commits":[{"sha":3,"message":"m"}]}}'
    lines = spark.createDataFrame([("2025-02-03-0.json", 1, text)], "source_file string, line_no long, line string")
    event = parse_events(lines).first()
    assert (event.id, event.type, event.actor.id, event.actor.login, event.repo.name) == ("1", None, 5, None, None)
    assert (event.payload.commits[0].sha, event.payload.commits[0].message) == (None, "m")


def test_some_fields_parse_as_they_do_in_whole_events(spark):
    few = {r.line_no: (r.id, r.created_at) for r in events_of(parse_lines_once(lines_df(spark), ["id", "created_at"])).collect()}
    assert few == {r.line_no: (r.id, r.created_at) for r in parse_events(lines_df(spark)).collect()}


def test_numbering_lines_moves_none_of_them(spark, tmp_path, capsys):
    """However large an archive is, only the sizes of its parts are sent around."""
    land_bronze(lines_df(spark), str(tmp_path / "bronze"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if everything were too large to be small by chance
    try:
        numbered = read_bronze_lines(spark, str(tmp_path / "bronze"))
        assert [(r.line_no, r.line) for r in numbered.orderBy("line_no").collect()] == [(n, t.rstrip("\r")) for n, t in LINES]
        numbered.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
