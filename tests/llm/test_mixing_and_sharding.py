"""Balance, repeatability and limits of shards and mixtures."""

import zlib
from collections import Counter

from offerlens.llm.mixing import draw_counts, mix_sources, mixed_texts, target_sizes
from offerlens.llm.sharding import assign_shards, shard_documents

ROWS = "doc_id long, shard string"


def _shards(rows, n):
    return {r["doc_id"]: (r["shard"], r["slot"]) for r in assign_shards(rows, n).collect()}


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = spark.createDataFrame([(i, "clash") for i in range(1000)], ROWS)
    placed = _shards(rows, 24)
    sizes = Counter(shard for shard, _ in placed.values())
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert set(placed.values()) == {(s, k) for s, n in sizes.items() for k in range(n)}
    assert placed == _shards(rows.repartition(7), 24)


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.createDataFrame([(i, None) for i in range(5000)], ROWS)
    before, after = _shards(rows, 24), _shards(rows, 25)
    moved = sum(before[i][0] != after[i][0] for i in before)
    assert moved < 0.25 * len(before)  # dealing by remainder would move 96 %


def test_repeated_and_null_keys_get_places_of_their_own(spark):
    rows = spark.createDataFrame([(1, "a")] * 50 + [(None, None)] * 5, ROWS)
    placed = assign_shards(rows, 4).select("shard", "slot").collect()
    assert len(set(placed)) == 55
    assert assign_shards(rows.limit(0), 4).isEmpty()


def test_columns_may_have_any_names(spark):
    names = ["doc_id", "cell", "ring", "rank", "first", "_from", "_cell", "row", "a.b"]
    rows = spark.createDataFrame([tuple(range(i, i + 9)) for i in range(40)], names)
    placed = assign_shards(rows, 4)
    assert placed.columns == [*names, "shard", "slot"]
    assert sorted(tuple(r)[:9] for r in placed.collect()) == [tuple(range(i, i + 9)) for i in range(40)]


def test_rows_without_a_key_are_spread_over_the_ring(spark):
    rows = spark.createDataFrame([(None, str(i)) for i in range(3000)], "doc_id long, text string")
    sizes = Counter(r["shard"] for r in assign_shards(rows, 4, cells=8).collect())
    assert set(sizes.values()) == {750}


def test_registered_shards(spark, scratch):
    texts = {1: "é", 2: None, 3: "", 4: "same", 5: "same", **{i: "x" * i for i in range(6, 60)}}
    spark.createDataFrame([(*t, "clash") for t in texts.items()], "doc_id long, text string, slot string").write.parquet(f"{scratch}/documents.parquet")
    result = shard_documents(spark, scratch)
    assert result.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    rows = {r["doc_id"]: r for r in result.collect()}
    encoded = {i: (t or "").encode() for i, t in texts.items()}
    assert {i: (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) for i, r in rows.items()} == {
        i: (len(b) + 8, zlib.crc32(b), "rows", None) for i, b in encoded.items()}
    sizes = Counter(r["shard"] for r in rows.values())
    assert set(sizes) == set(range(24)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in rows.values()} == {(s, k) for s, n in sizes.items() for k in range(n)}


def test_targets_stop_at_the_limit_and_keep_the_sum():
    assert target_sizes([100, 100, 100], [5, 2, 1]) == [187.5, 75, 37.5]
    assert target_sizes([10, 100, 100], [5, 2, 1]) == [30, 120, 60]
    assert target_sizes([], []) == [] and target_sizes([0, 5], [5, 2]) == [0, 5]


def test_drawn_counts_vary_by_shard_but_not_in_sum():
    counts = draw_counts([5000, 300, 0], 8, seed=1)
    assert counts.sum(axis=0).tolist() == [5000, 300, 0]
    assert len(set(counts[:, 0].tolist())) > 1


def test_mixture_meets_its_targets(spark):
    sizes = [(i, f"s{i % 3}" if i % 10 else None, 40 + i % 90) for i in range(900)]
    planned, draws = mix_sources(spark.createDataFrame([*sizes, (900, "s1", 0), (901, "s2", None)],
                                                       "doc_id long, source string, size long"))
    taken = Counter()
    for r in draws.collect():
        assert r["from_word"] < r["to_word"]
        taken[r["doc_id"]] += r["to_word"] - r["from_word"]
    rows = planned.collect()
    assert len(rows) == 902 and all(taken[r["doc_id"]] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(taken[r["doc_id"]] for r in own) - own[0]["target"]) <= 256


def test_mixed_texts_are_passages_of_their_documents(spark):
    rows = [(i, " ".join(f"é{i}.{k}" for k in range(i * 7)) or None, "a" if i % 2 else None, 0) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    texts = {r[0]: r[1] or "" for r in rows}
    mixed = mixed_texts(documents)
    got = mixed.collect()
    assert mixed.columns == documents.columns and got
    assert all(r["text"] and r["text"] in texts[r["doc_id"]] and r["n_chars"] == len(r["text"]) for r in got)
