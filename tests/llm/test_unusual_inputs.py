"""Inputs made up to be unusual: white space by the megabyte, vectors of several lengths, versions of one text."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourglass.llm import lm_score
from hourglass.llm.arrays import shingle_sets, text_buffer, word_hashes
from hourglass.llm.embedding_links import vector_links
from hourglass.llm.packing import pack_documents
from hourglass.llm.secrets import mask_secrets, scan_versions
from hourglass.llm.similarity import COUNT_SLOTS, _tokens, near_duplicate_classes


def test_word_hashes_do_not_depend_on_what_follows():
    space, long_word = " " * 3_000_000, "x" * 2_500_000
    texts = ["alpha beta gamma", f"alpha{space}beta gamma", "alpha", space, f"{space}alpha beta gamma{space}", long_word, f"{long_word} alpha", "alpha", space + "x"]
    hashes, first = word_hashes(*text_buffer(pa.array(texts)))
    words = [hashes[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
    assert words[0] == words[1] == words[4] and words[2] == words[7] == words[0][:1]
    assert words[6] == words[5] + words[2] and words[3] == [] and len(set(words[0])) == 3


def test_equal_words_have_equal_hashes_wherever_they_stand():
    rng = np.random.default_rng(4)
    words = [f"{'w' * rng.integers(1, 90)}{n}" for n in range(500)]
    places = rng.integers(0, len(words), 20_000)
    hashes, _ = word_hashes(*text_buffer(pa.array([" ".join(words[p] for p in places)])))
    alone, _ = word_hashes(*text_buffer(pa.array(words)))
    assert (hashes == alone[places]).all() and len(set(alone.tolist())) == len(words)


def test_frequent_words_are_bounded_and_the_most_frequent(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "FREQUENT_WORDS", 40)
    counts = spark.createDataFrame([(word, 1 + 1000 // (word + 1)) for word in range(500)], "word long, n long")
    found = lm_score._frequent_words(counts)
    assert 20 <= len(found) <= 40 and found["word"].tolist() == list(range(len(found)))
    assert lm_score._frequent_words(counts.withColumn("n", F.lit(3))).empty


def test_long_white_space_is_tokenized(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [" " * 1_000_000, "a" + " " * 100_000 + "b", "a\n" + "\n" * 50_000 + " b" + " " * 20_000 + ". <|endoftext|> c", " " * 20_000 + "x", " " * 10_000 + "y"]
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id", "start").collect()
    for doc, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces if p.doc_id == doc])
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_vectors_of_other_lengths_affect_only_themselves(spark):
    rows = [(i, [1.0, 2.0, float(i % 2)]) for i in range(6)] + [(6, [1.0] * 500), (7, [2.0] * 500), (8, [1.0, 2.0]), (9, [3.0])]
    found = {r.id: r for r in vector_links(spark.createDataFrame(rows, "id long, embedding array<double>").coalesce(1), id_column="id", cosine=0.99).collect()}
    assert [found[i].n_links for i in range(10)] == [2] * 6 + [1, 1, 0, 0]
    assert [found[i].component_id for i in range(10)] == [0, 1, 0, 1, 0, 1, 6, 6, 8, 9]


def test_versions_are_masked_by_their_own_secrets(spark, tmp_path):
    key = "AKIA" + "MADEUPKEY" * 2  # made up
    rows = [(1, f"first {key}"), (1, f"a later version with {key} inside"), (1, "nothing"), (1, f"first {key}"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = mask_secrets(docs, scan_versions(docs, str(tmp_path / "ledger"))).collect()
    assert sorted((r.doc_id, r.text or "") for r in masked) == sorted([
        (1, "first <access>"), (1, "a later version with <access> inside"), (1, "nothing"), (1, "first <access>"), (2, "")])


def test_many_near_copies_form_one_class(spark):
    rng = np.random.default_rng(2)
    words = [f"w{n}" for n in range(400)]
    texts = []
    for copy in range(160):  # each differs from the first in a few places, so some pairs are below the threshold
        changed = list(words)
        for place in rng.choice(400, rng.integers(0, 9), replace=False):
            changed[place] = f"other{copy}"
        texts.append(" ".join(changed))
    texts += [" ".join(rng.choice(words, 300)) for _ in range(40)] + texts[:5]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    label = list(range(len(texts)))
    for _ in range(5):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if label[i] != label[j] and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(label))


def test_texts_of_common_phrases_share_tokens_with_near_copies_only():
    rng = np.random.default_rng(6)
    phrases = [" ".join(f"w{n}" for n in rng.integers(0, 5000, 8)) for _ in range(300)]
    texts = [" ".join(phrases[p] for p in rng.choice(300, 40, replace=False)) for _ in range(60)]
    copies = [text.replace(" w", " other", 1) for text in texts]
    sets = shingle_sets(pa.array(texts + copies), 3)
    assert all(np.isin(s, np.concatenate(sets[:k] + sets[k + 1:60])).mean() > 0.7 for k, s in enumerate(sets[:60]))
    tokens = [set(t.tolist()) for t in _tokens(sets, np.zeros(COUNT_SLOTS, np.uint8), 90)]
    assert all(bool(a & b) == (i == j) for i, a in enumerate(tokens[:60]) for j, b in enumerate(tokens[60:]))


@pytest.mark.parametrize("percent", [50, 80, 90, 99])
def test_similar_sets_of_any_size_share_a_token(percent):
    rng = np.random.default_rng(percent)
    levels = rng.integers(0, 3, COUNT_SLOTS).astype(np.uint8)  # many shingles count as frequent
    pairs = []
    for size in np.exp(rng.uniform(0, 7, 1500)).astype(int) + 1:
        whole = rng.integers(0, 2**64, size, dtype=np.uint64)
        left_out = size * (100 - percent) // 100  # as many as the threshold allows, on one side or on both
        a = rng.integers(0, left_out + 1)
        pairs += [np.sort(whole[a:]), np.sort(whole[:size - (left_out - a)])]
    tokens = [set(t.tolist()) for t in _tokens(pairs, levels, percent)]
    different = [k for k in range(0, len(pairs), 2) if not np.array_equal(pairs[k], pairs[k + 1])]
    assert different and all(tokens[k] & tokens[k + 1] for k in different)
