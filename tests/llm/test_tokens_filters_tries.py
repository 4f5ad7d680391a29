"""SentencePiece ids, filter audits and conversation tries against plain Python, on made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from hourglass.llm.filter_audit import audit_filters
from hourglass.llm.pieces import decode_texts, encode_texts
from hourglass.llm.prefix_trie import conversation_trie

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def made_up_texts():
    rng = random.Random(3)
    signs = "ab  ▁</s> the of ing 的确中国 éаниe\n\t0123.,\U0001f600́\x00"
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 80))) for _ in range(400)]
    return texts + [None, "", " ", "\n", "a" * 5000, "的" * 5000, " " * 100_000, "<0x41>", "same", "same", "words of a text " * 20_000]


def test_ids_and_decoded_texts_equal_the_library(spark):
    processor = SentencePieceProcessor(model_file=MODEL)
    texts = made_up_texts()
    # further columns whose names the operator uses itself
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, ids string, id int")
    encoded = encode_texts(docs.repartition(3)).cache()
    want = [processor.encode(t or "", add_eos=True) for t in texts]
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert [got[i] for i in range(len(texts))] == want
    for row in decode_texts(encoded).collect():
        ids = want[row.doc_id]
        assert row.text == processor.decode(ids) and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert decode_texts(encode_texts(docs.where("false"))).count() == 0


def audit_by_hand(docs, labels):
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    parts = {}
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": re.search(r"[#$%&*|]", text),
                 "E": i is not None and first[text] < i}
        parts.setdefault(part or "", []).append(({f for f in fails if fails[f]}, *labels.get(i, (0, 0))))
    found = []
    for part, rows in parts.items():
        steps, by_filter = [], Counter()
        for order in permutations("ABCDE"):
            left = rows
            for k, own in enumerate(order):
                removed, gone = [r for r in left if own in r[0]], [r for r in rows if r[0] & set(order[:k])]
                left = [r for r in left if own not in r[0]]
                by_filter[own] += len(removed)
                steps.append((part, "".join(order), k + 1, len(left), len(removed), sum(own in r[0] for r in gone),
                              sum(r[0] == {own} for r in rows), sum(r[1] == 1 for r in removed), sum(r[2] == 1 for r in removed)))
        found += [(*step, by_filter[step[1][step[2] - 1]]) for step in steps]
    return sorted(found)


def test_filter_audit_matches_every_order_by_hand(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    long_text = " ".join(words[:80])
    texts = [None, "", long_text, long_text, long_text.upper(), long_text + " #", " ".join(words[:9] * 20), "short", "short", " \n "]
    docs = [(i, rng.choice(texts), rng.choice(["a", "b", None, ""])) for i in range(120)] + [(None, "short", "a"), (3, long_text, "a")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)}
    docs_table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, mask int, part string")
    labels_table = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, audit_filters(docs_table, labels_table).collect())) == audit_by_hand(docs, labels)
    assert audit_filters(docs_table.where("false"), labels_table).count() == 0


def trie_by_hand(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        parents = {p[:-1] for p in below if p}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        found.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                      sum(len(p) == len(path) + 1 for p in below), sum(p not in parents for p in below),
                      sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=repr)


@pytest.mark.parametrize("turns_per_shard", [1_000_000, 60, 5])
def test_trie_matches_all_prefixes(spark, turns_per_shard):
    rng = random.Random(7)
    # made-up chat turns
    said = [("user", "hello"), ("assistant", "hi é"), ("user", None), (None, "\U0001f600 x"), ("user", "")]
    rows = [(c, t, *rng.choice(said[:2 + c % 4])) for c in range(70) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "hello") for c in range(100, 140) for t in range(4)]  # copies
    rows += [(200, None, "user", "first"), (200, 1, "user", "b"), (200, 1, "user", "b"), (200, 1, "user", "a")]
    rows += [(201, t, "user", f"turn {t}") for t in range(300)]
    conversations = {c: [] for c in (300, 301)}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows] + [(None, 1, "user", "lost", "x", 1)],
                                  "conv_id long, turn long, role string, text string, code string, place int")
    ids = spark.createDataFrame([(c,) for c in (300, 301, 5)], "conv_id long")
    trie = conversation_trie(turns.repartition(5), ids, turns_per_shard=turns_per_shard)
    assert sorted(map(tuple, trie.collect()), key=repr) == trie_by_hand(conversations)


def test_no_conversations_have_no_trie(spark):
    assert conversation_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
