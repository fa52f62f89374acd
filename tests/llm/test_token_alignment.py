"""Token alignment against a plain walk over each whole text's tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from offerlens.llm import token_alignment
from offerlens.llm.token_alignment import BYTE_BPE, PIECE_BPE, align_documents, align_tokenizers, load_tokenizers
from tests.oracle import data_dir

# Made up for the test: runs of spaces, other white space, accents, emoji, control strings.
TEXTS = [
    "the cat sat", "the  cat\n sat ", " lead", "trail ", " ", "\n", "a\n b\t c", "naïve café 你好 🙂🙂 x",
    "é combining", "no break  wide", "<|endoftext|> </s> <s> [INST]", "a ▁ b", "▁", "x" * 3000,
    "don't we'll 123 4567", "", None, "\x1c odd\x1c ones", "the cat sat", "tab\t", "龘龘 \x00 zero", "a  b   c    d",
]


def _files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/{BYTE_BPE}", f"{folder}/{PIECE_BPE}"


def _expected(rows):
    """The same columns from tokens of whole texts, token by token."""
    models, documents, holding = load_tokenizers(*_files()), [], Counter()
    for doc_id, text in rows:
        a = models.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = models.b.encode(text) if text else []
        sides = [[models.a_bytes[i] for i in a], [models.b_bytes[i] for i in b]]
        if not text or any(b"".join(side) != (" " + text).encode() for side in sides):
            documents.append((doc_id, [], [], [], ""))
            continue
        links, groups, i, k, at_a, at_b, from_a, from_b = [], [], 0, 0, 0, 0, 0, 0
        while i < len(a):
            end_a, end_b = at_a + len(sides[0][i]), at_b + len(sides[1][k])
            links.append((a[i], b[k]))
            if end_a <= end_b:
                i, at_a = i + 1, end_a
            if end_b <= end_a:
                k, at_b = k + 1, end_b
            if end_a == end_b:
                groups.append(",".join(map(str, a[from_a:i])) + "|" + ",".join(map(str, b[from_b:k])))
                from_a, from_b = i, k
        holding.update(set(links))
        documents.append((doc_id, a, b, links, ";".join(groups)))
    highest = defaultdict(int)
    for (a, _), n in holding.items():
        highest[a] = max(highest[a], n)
    return sorted((doc_id, len(a), len(b), groups.count(";") + bool(groups), len(links),
                   sum(holding[x] == highest[x[0]] for x in links), sum(holding[x] for x in links),
                   hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                  for doc_id, a, b, links, groups in documents)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_odd_texts_equal_a_plain_walk(spark):
    rows = list(enumerate(TEXTS))
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, block string")
    assert _rows(align_tokenizers(documents, *_files())) == _expected(rows)


def test_blocks_do_not_change_the_result(spark, monkeypatch):
    rows = [(i, f"{t} {i % 3}") for i, t in enumerate(TEXTS * 3)]
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 500)
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert _rows(align_tokenizers(documents, *_files())) == _expected(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_documents_equal_a_plain_walk(spark, scale):
    stored = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    assert _rows(align_documents(spark, data_dir(scale))) == _expected([tuple(r) for r in stored])


def test_null_and_repeated_ids_and_no_rows(spark):
    documents = spark.createDataFrame([(None, "some text"), (1, "some text"), (1, "some text")], "doc_id long, text string")
    found = align_tokenizers(documents, *_files()).collect()
    assert len(found) == 3 and len({tuple(r)[1:] for r in found}) == 1
    assert align_tokenizers(documents.limit(0), *_files()).collect() == []
