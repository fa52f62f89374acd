"""Repeated passages, near duplicates and benchmark passages against brute force."""

import random

import numpy as np
import pytest

from offerlens.llm import near_duplicates as near_duplicates_module
from offerlens.llm.components import connected_components
from offerlens.llm.decontamination import benchmark_overlaps, without_benchmark
from offerlens.llm.near_duplicates import near_duplicates, without_near_duplicates
from offerlens.llm.repeated_passages import remove_repeated_passages

TEXTS = "doc_id long, text string, kept string"


def _words(text):
    fold = {c: c + 32 for c in range(65, 91)}
    for space in "\t\n\v\f\r":
        text = text.replace(space, " ")
    return [w for w in text.translate(fold).split(" ") if w]


def _shingles(text, k):
    words = _words(text or "")
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def _cut(texts, length):
    seen = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    for text in texts:
        covered = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i : i + length] = True
        yield int(covered.sum()), bytes(np.frombuffer(text, np.uint8)[~covered])


def test_repeated_passages_equal_brute_force(spark):
    chance = random.Random(5)
    lines = ["".join(chance.choice("abc é") for _ in range(300)) for _ in range(6)]
    texts = [None, "", "xy" * 200, "xy" * 37 + "a", "z" * 500, "z" * 39]
    for _ in range(100):
        parts = []
        for _ in range(chance.randrange(8)):
            a = chance.randrange(200)
            parts.append(chance.choice(lines)[a : a + chance.randrange(10, 100)])
            parts.append("".join(chance.choice("abcd") for _ in range(chance.randrange(20))))
        texts.append("".join(parts))
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts + texts[6:9])], TEXTS)
    got = {r["doc_id"]: (r["n_removed"], bytes(r["kept"])) for r in remove_repeated_passages(rows, 40, 13).collect()}
    expected = _cut([(t or "").encode() for t in texts + texts[6:9]], 40)
    assert got == dict(enumerate(expected))


def test_near_duplicates_equal_brute_force(spark):
    chance = random.Random(3)
    texts = [None, "", " \n", "one two", "ONE\ttwo", "one two three"]
    for _ in range(8):
        base = [f"w{chance.randrange(500)}" for _ in range(60)]
        for _ in range(6):
            copy = list(base)
            for _ in range(chance.randrange(3)):
                copy[chance.randrange(60)] = "new"
            texts.append(" ".join(copy))
    sets = [_shingles(t, 4) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = min(label[i], label[j])
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], TEXTS)
    got = near_duplicates(rows, words=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def test_pairs_deep_in_large_nodes_are_found(spark):
    shared = " ".join(f"common{i}" for i in range(43))  # 40 of the 54 shingles of every document
    texts = []
    for pair in range(1500):
        own = " ".join(f"own{pair}x{i}" for i in range(8))
        texts += [f"{shared} {own} " + " ".join(f"{side}{pair}x{i}" for i in range(6)) for side in "ab"]
    first, second = _shingles(texts[0], 4), _shingles(texts[1], 4)
    assert 100 * len(first & second) == 80 * len(first | second)
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], TEXTS)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(rows, words=4).collect()}
    assert got == {i: i - i % 2 for i in range(3000)}


@pytest.mark.parametrize("most_changes", [3, 12])
def test_a_large_group_of_near_copies_equals_brute_force(spark, monkeypatch, most_changes):
    for name, value in {"NODE": 32, "BLOCK": 50, "PASSING": 100}.items():
        monkeypatch.setattr(near_duplicates_module, name, value)
    chance = random.Random(8)
    base, texts = [f"w{i}" for i in range(200)], []
    for i in range(400):
        copy = list(base)
        for k in range(chance.randrange(most_changes + 1)):
            copy[chance.randrange(200)] = f"new{i}x{k}"
        texts.append(" ".join(copy))
    sets = [_shingles(t, 4) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 80 * len(a | b)]
    label = list(range(len(texts)))
    for _ in range(20):
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], TEXTS)
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(rows, words=4).collect()} == dict(enumerate(label))


def test_pairs_whose_hashes_have_equal_sums_are_both_found(spark):
    # xxhash64(doc_id) % 2^40 adds up to the same number for both pairs
    pairs = [(1716, 2592), (2003, 4374)]
    rows = [(i, " ".join(f"w{pair[0]}x{k}" for k in range(30 + (i == pair[1]))), "") for pair in pairs for i in pair]
    got = near_duplicates(spark.createDataFrame(rows, TEXTS), words=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {1716: 1716, 2592: 1716, 2003: 2003, 4374: 2003}


def test_one_document_of_each_group_stays_whole(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = spark.createDataFrame([(2, text, "b"), (1, text, "a"), (3, None, None)], TEXTS)
    kept = without_near_duplicates(rows)
    assert sorted(kept.collect()) == [(1, text, "a"), (3, None, None)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (5, None)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {80: 80, 90: 80}


PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron".split()


@pytest.mark.parametrize("changed, found", [((), True), ((3, 8), True), ((1, 4, 7, 10, 13), False)])
def test_benchmark_passages_tolerate_substitutions(spark, changed, found):
    said = ["changed" if i in changed else w.upper() + "," for i, w in enumerate(PASSAGE)]
    documents = spark.createDataFrame(
        [(1, "before " * 20 + " ".join(said) + " after", "x"), (2, "before " * 50, "y"), (3, None, None), (4, "", "")], TEXTS)
    benchmark = spark.createDataFrame([(7, " ".join(PASSAGE)), (8, None), (9, "too short")], "item_id long, text string")
    got = benchmark_overlaps(documents, benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in got] == ([(1, 7)] if found else [])
    left = {r["doc_id"] for r in without_benchmark(documents, benchmark).collect()}
    assert left == ({2, 3, 4} if found else {1, 2, 3, 4})


def test_short_benchmark_items_match_word_for_word(spark):
    documents = spark.createDataFrame(
        [(1, "it asks: What is a FARE? here", "x"), (2, "what is the fare", "y"), (3, "fare what is a", "z")], TEXTS)
    benchmark = spark.createDataFrame([(7, "What is a fare?"), (8, "asks"), (9, "?")], "item_id long, text string")
    got = benchmark_overlaps(documents, benchmark).collect()
    assert sorted(tuple(r) for r in got) == [(1, 7, 4, 4, 2, 6), (1, 8, 1, 1, 1, 2)]
    assert {r["doc_id"] for r in without_benchmark(documents, benchmark).collect()} == {2, 3}


def test_empty_tables_stay_empty(spark):
    none = spark.createDataFrame([], TEXTS)
    assert remove_repeated_passages(none).isEmpty()
    assert near_duplicates(none).isEmpty()
    assert benchmark_overlaps(none, spark.createDataFrame([], "item_id long, text string")).isEmpty()
