"""Round trips of archives and chats; exact vector search."""

import random

from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from offerlens.llm.archives import (build_index, find_captures, read_record, read_records, record_bytes,
                                    url_key, url_range, write_archives)
from offerlens.llm.chats import format_trees, format_turns, read_turns, root_paths, unescape
from offerlens.llm.metric_search import (_searched, plant, routed, search_embeddings, Sphere, top_by_inner_product,
                                         whole_components)

#: Pieces of chat templates' control strings, made up for the test.
TEXT = st.lists(st.sampled_from(["</s>", "[INST]", "[/INST]", "<|end|>", "<", "|", "\\", "<\\|", "<<SYS>>", "s>", "a\n", "é"])).map("".join)


@given(st.lists(st.tuples(TEXT, TEXT), min_size=1))
def test_turns_round_trip(turns):
    formatted, _ = format_turns(turns)
    assert read_turns(formatted) == turns


@given(st.lists(TEXT, min_size=1))
def test_learned_spans_hold_the_assistant_texts(texts):
    formatted, spans = format_turns([(r, t) for t in texts for r in ("user", "assistant")])
    assert [unescape(formatted[a:b]) for a, b in spans] == texts


MESSAGES = "tree_id long, message_id long, parent_id long, role string, text string, score double"


def test_paths_are_ranked_by_score(spark):
    messages = spark.createDataFrame(
        [(1, 1, None, "user", "q", None), (1, 2, 1, "assistant", "good", 2.0), (1, 3, 1, "assistant", "poor", 0.5),
         (1, 4, 3, "user", "why", 0.5), (2, 1, 99, None, None, 1.0),
         (3, 1, 2, "user", "circle", 1.0), (3, 2, 1, "user", "circle", 1.0)], MESSAGES)
    got = {(r["tree_id"], r["rank"]): [t for _, t in read_turns(r["formatted"])] for r in format_trees(messages).collect()}
    assert got == {(1, 1): ["q", "good"], (1, 2): ["q", "poor", "why"], (2, 1): [""]}
    assert format_trees(messages, best=1).count() == 2
    assert format_trees(messages.limit(0)).isEmpty()


def test_long_chain_is_listed_in_order(spark):
    chain = spark.createDataFrame([(1, i, i - 1 if i else None, "user", str(i), 0.0) for i in range(70)], MESSAGES)
    got = sorted((r["depth"], r["message_id"]) for r in root_paths(chain).collect())
    assert got == [(i + 1, i) for i in range(70)]


def test_url_keys_reverse_the_host():
    assert url_key("http://www.Example.com:80/a?b=1#c") == "com,example)/a?b=1"
    assert url_key(None) == "" and url_key("not a url") == "not%20a%20url"


def test_record_round_trip():
    assert read_record(record_bytes(5, "http://a.b/é\r\n", b"x\r\n\r\ny", None))[:2] == (5, 6)
    assert read_record(record_bytes(5, None, b"xy", 9))[1:5:2] == (2, "revisit")


def test_archives_are_read_through_the_index(spark, scratch):
    rows = [(i, f"http://h{i % 7}.example.com/{i % 40}", f"<p>{i % 90}</p>") for i in range(300)]
    rows += [(300, None, None), (301, "http://h1.example.com/1", ""), (302, "bad\turl\n", "é" * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = build_index(write_archives(pages, f"{scratch}/warc"), f"{scratch}/index", block_lines=16)
    everything = spark.createDataFrame([("", "~")], "low string, high string")
    got = {r["page_id"]: r for r in read_records(find_captures(index, everything)).collect()}
    payloads = {i: (h or "").encode() for i, _, h in rows}
    for i, payload in payloads.items():
        first = max(k for k, p in payloads.items() if p == payload)
        assert (got[i]["payload_bytes"], got[i]["refers_to"]) == (len(payload), None if first == i else first)
    low, high = url_range(F.lit("http://h1.example.com/1"))
    found = read_records(find_captures(index, spark.range(1).select(low.alias("low"), high.alias("high"))))
    assert {r["page_id"] for r in found.collect()} == {i for i, u, _ in rows if u == "http://h1.example.com/1"}


def test_top_k_equals_brute_force(spark):
    chance = random.Random(2)
    rows = [(i, [chance.gauss(0, 0.3) for _ in range(8)]) for i in range(700)]
    rows += [(700 + i, rows[0][1]) for i in range(50)]
    odd = [(800, None), (900, [None] * 8), (1000, [float("nan")] * 8), (1100, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "id long, v array<double>").select("id", whole_components("v").alias("vector"))
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in rows}
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in top_by_inner_product(table.where("id % 100 = 0"), table, 5).collect()}
    expected = {}
    for q in range(0, 750, 100):
        scores = sorted((-sum(a * b for a, b in zip(v, whole[q])), i) for i, v in whole.items() if i != q)
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert got == expected


def _brute_force(vectors, k=10):
    """Plain ranking of whole components for every id that 100 divides."""
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in vectors}
    ranked = {q: sorted((-sum(a * b for a, b in zip(v, whole[q])), i) for i, v in whole.items() if i != q)[:k]
              for q in whole if q % 100 == 0}
    return {(q, n, i, -s) for q, found in ranked.items() for n, (s, i) in enumerate(found, 1)}


def test_registered_search_equals_brute_force_on_odd_rows(spark, scratch):
    chance = random.Random(3)
    centres = [[chance.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + chance.gauss(0, 0.05) for x in centres[i % 5]]) for i in range(2500)]
    rows += [(2500 + i, rows[0][1]) for i in range(1500)]
    rows += [(4000, [3e6, 0.0, -2.5, 1.0, 0.0, 0.0]), (4001, [1e3, 7.0, 0.3, 0.0, 0.0, 0.0]), (4100, [0.0] * 6)]
    odd = [(4200, None), (4300, [1.0, None]), (4301, [float("nan")]), (4400, [float("-inf")])]
    table = spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>").withColumn("id", F.lit("x"))
    table.write.parquet(f"{scratch}/embeddings.parquet")
    got = search_embeddings(spark, scratch)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(tuple(r) for r in got.collect()) == sorted(_brute_force(rows))


def test_far_cells_are_not_searched(spark):
    """Two tight groups on opposite sides: a query needs only the cells of its own side."""
    chance = random.Random(4)
    rows = [(i, [1000 * (1 if i % 2 else -1) + chance.randrange(9), chance.randrange(9)]) for i in range(6000)]
    longest = float(max(a * a + b * b for _, (a, b) in rows))
    trees, cells = plant(spark.createDataFrame(rows, "id long, vector array<long>"), len(rows), Sphere(longest, 2))
    asked = spark.createDataFrame([(1, [1000, 4], 1_000_000, None)], "id long, vector array<long>, known long, seen long")
    assert 0 < routed(asked, cells.within_reach).count() < trees.count()


def test_no_vectors_give_no_neighbours(spark):
    table = spark.createDataFrame([], "id long, vector array<long>")
    assert top_by_inner_product(table, table).isEmpty()


def test_vector_search_broadcasts_neither_trees_nor_queries(spark, scratch, capsys):
    trees = spark.createDataFrame([(0, b"", b"")], "at long, ids binary, vectors binary")
    asked = spark.createDataFrame([(1, [1], None, None, 0)], "id long, vector array<long>, known long, seen long, at long")
    for name, table in (("trees", trees), ("asked", asked)):
        table.write.parquet(f"{scratch}/{name}")
    trees, asked = (spark.read.parquet(f"{scratch}/{name}") for name in ("trees", "asked"))
    _searched(trees, asked, 1, Sphere(1.0, 1), 10).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
