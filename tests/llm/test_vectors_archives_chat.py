"""Vectors against brute force; archives and conversations as round trips, damaged and odd rows included."""

import glob
import hashlib

import numpy as np

from hourglass.llm import recurrent
from hourglass.llm.chat import conversation_digests, format_conversations, parse_turns
from hourglass.llm.embedding_links import vector_links
from hourglass.llm.warc import read_archives, write_archives


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 20))
    vectors = np.concatenate([centres + rng.normal(size=centres.shape) * s for s in (0, 0.02, 0.1, 0.3)] + [np.repeat(centres[:1], 600, 0)])
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] * 20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(10_000 + i, v) for i, v in enumerate(odd)] + [(0, vectors[0].tolist())]
    got = {r.vec_id: r for r in vector_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cosine=0.95).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert sum(got[i].n_links for i in range(len(vectors))) >= 0.99 * linked.sum()
    assert all(got[i].n_links <= linked[i].sum() for i in range(len(vectors)))
    assert all((got[10_000 + i].n_links, got[10_000 + i].component_id) == (0, 10_000 + i) for i in range(len(odd)))


def test_archives_round_trip_and_survive_damage(spark, tmp_path):
    long = "<p>é</p>" * 300
    pages = [(1, "http://a.test/1", long), (2, None, long), (3, "http://a.test/3\nx", "short"), (4, "u", None), (5, "u", "short"), (6, "u", "WARC/1.1\r\n\r\n")]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    got = {r.record_id: r for r in read_archives(spark, path).collect()}
    assert len(got) == 6 and all(r.error is None for r in got.values())
    for page, _, html in pages:
        record, payload = got[f"<urn:page:{page}>"], (html or "").encode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert record.record_type == ("revisit" if page == 1 else "response")
    assert got["<urn:page:1>"].refers_to == "<urn:page:2>"

    # made-up damage: a few bytes in the middle of one record
    offset = got["<urn:page:2>"].offset
    damaged = tmp_path / "damaged"
    damaged.mkdir()
    for k, part in enumerate(glob.glob(f"{path}/part-*")):
        data = bytearray(open(part, "rb").read())
        if part.endswith(got["<urn:page:2>"].archive.rsplit("/", 1)[1]):
            data[offset + 20:offset + 24] = b"\0\0\0\0"
        (damaged / f"{k}.warc.zst").write_bytes(data)
    rows = read_archives(spark, str(damaged)).collect()
    assert [r.offset for r in rows if r.error] == [offset] and sum(r.error is None for r in rows) == 5


def test_conversations_read_back_exactly(spark):
    # made up to look like the template itself
    control = "\\### assistant: </turn> ok\n"
    turns = [(1, 1, "assistant", control), (1, 0, "user", control), (1, 2, None, None), (2, 0, "a: b", "\\"), (2, None, "assistant", ""),
             (3, 0, "assistant", "é\U0001f600"), (3, 0, "assistant", "é\U0001f600"), (None, 0, "user", "lost")]
    parts = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).cache()
    got = {}
    for part in parts.orderBy("conv", "part").collect():
        got.setdefault(part.conv, []).extend(parse_turns(part.formatted))
    assert got == {1: [("user", control), ("assistant", control), ("", "")], 2: [("assistant", ""), ("a: b", "\\")],
                   3: [("assistant", "é\U0001f600")] * 2}
    digest = {r.conv_id: r for r in conversation_digests(parts).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(control.encode()).hexdigest() and digest[3].loss_chars == 4


def test_recurrent_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = recurrent.new_model(np.arange(16, 0, -1), 4, 5)
    for name, value in vars(model).items():
        setattr(model, name, value.astype(np.float64) + rng.normal(0, 0.3, value.shape))
    before, after, start = rng.integers(0, 16, (6, 3)), rng.integers(0, 16, (6, 3)), rng.normal(size=(3, 5))

    def loss():
        state, states = start, []
        for words in before:
            state, _ = recurrent._step(model, words, state * (words != model.start)[:, None])
            states.append(state)
        return -recurrent.log_probabilities(model, np.concatenate(states), after.ravel()).mean()

    grads, _ = recurrent._gradients(model, before, after, start)
    for name, value in vars(model).items():
        for i in rng.integers(0, value.size, 5):
            kept = value.flat[i]
            value.flat[i] = kept + 1e-5
            up = loss()
            value.flat[i] = kept - 1e-5
            down = loss()
            value.flat[i] = kept
            assert abs((up - down) / 2e-5 - grads[name].flat[i]) < 1e-6
