"""Align the tokens of two tokenizers: a byte-level BPE (A) and a sentencepiece BPE (B).

Both read a text with one space before it. The spans that the tokenizers report cut it coarsely:
A's are in characters, B's in bytes, and both give tokens inside a multibyte character no place
of their own. There the bytes that the tokens stand for tell where each one ends.

No token of either tokenizer crosses from a word to a following space, so a word is encoded and
aligned once for a block of documents, however often they hold it.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.steps import stored

#: Characters of text whose words are aligned together; a longer text is a block of its own.
BLOCK_CHARS = 16_000_000
#: Characters of words that are encoded in one call.
RUN_CHARS = 8_000

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"

_WORD = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
#: Rows of a stored block: the pairs of ids it links, its words' links, its documents.
_PAIRS, _WORDS, _DOCUMENTS = range(3)

_BLOCKS = ("block long, kind int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
           "groups_sha256 string, codes array<long>, numbers array<int>, places array<int>")
_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
            "groups_sha256 string")


class Words(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Aligned(NamedTuple):
    """The alignment of numbered words."""

    tokens: np.ndarray  # per word: tokens of A, tokens of B, groups, links
    groups: list[str]
    codes: np.ndarray  # of each link, word after word: id of A * 2^32 + id of B
    failed: np.ndarray  # words whose tokens don't stand for their bytes


class Tokenizers:
    """Two tokenizers and the bytes that each of their ids stands for."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_file(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
        shown = {c: b for b, c in enumerate(_byte_characters())}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(shown[c] for c in token) if all(c in shown for c in token) else token.encode()
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))

    def encode(self, text: str, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of A and where in `raw` each ends, the same of B; null if they don't stand for `raw`.

        `raw` is `text` in UTF-8 and starts with a space, which B adds by itself.
        """
        found = self.a.encode(text, add_special_tokens=False)
        pieces = [(p.id, p.begin, p.end) for p in self.b.encode(text[1:], return_type="proto").pieces]
        a, b = found.ids, [p[0] for p in pieces]
        if b"".join(map(self.a_bytes.__getitem__, a)) != raw or b"".join(map(self.b_bytes.__getitem__, b)) != raw:
            return None
        a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        spans = np.array(found.offsets, dtype=np.int64).reshape(-1, 2)
        if len(raw) > len(text):
            starts = np.flatnonzero((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80)
            spans = np.append(starts, len(raw))[spans]
        a_ends = _token_ends(spans[:, 0], spans[:, 1], self.a_sizes[a])
        spans = np.array(pieces, dtype=np.int64).reshape(-1, 3)[:, 1:] + 1
        spans[:1, 0] = 0
        return a, a_ends, b, _token_ends(spans[:, 0], spans[:, 1], self.b_sizes[b])


def _byte_characters() -> str:
    """The characters by which byte-level vocabularies write the bytes 0 to 255.

    Printable bytes of Latin-1 stand for themselves, the others for the characters from U+0100.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in own else next(others)) for b in range(256))


@lru_cache(maxsize=2)
def load_tokenizers(byte_bpe: str, piece_bpe: str) -> Tokenizers:
    return Tokenizers(byte_bpe, piece_bpe)


def _token_ends(begins: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, from coarse spans and the tokens' sizes in bytes.

    A span is exact unless it is empty or the next one begins inside it: then tokens share a
    character, and their sizes count on from the last exact end.
    """
    shared = ends <= begins
    shared[:-1] |= begins[1:] < ends[:-1]
    last = np.maximum.accumulate(np.where(shared, 0, np.arange(1, len(ends) + 1)))
    totals = np.concatenate(([0], np.cumsum(sizes)))
    return np.concatenate(([0], ends))[last] + totals[1:] - totals[last]


def _split(text: str, words: Words) -> list[int]:
    """Numbers of the text's words, each without the space before it.

    A word begins at a space that follows another character; further spaces belong to it.
    """
    parts = text.split(" ")
    if "" in parts or any(map(str.isspace, {p[-1] for p in parts[:-1]})):
        parts = [part[1:] for part in _WORD.split(" " + text)]
    return list(map(words.__getitem__, parts))


def align_words(words: list[str], models: Tokenizers) -> Aligned:
    """Encode and align each word with a space before it."""
    sizes, groups, codes = np.zeros((len(words), 4), dtype=np.int64), [""] * len(words), []
    failed = np.zeros(len(words), dtype=bool)

    def align(first: int, last: int) -> None:
        run = words[first:last]
        text = " " + " ".join(run)
        raw = text.encode()
        found = models.encode(text, raw)
        if found is None:
            if last - first == 1:
                failed[first] = True
            else:
                for i in range(first, last):
                    align(i, i + 1)
            return
        a, a_ends, b, b_ends = found
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        ends = np.cumsum([len(w.encode()) + 1 for w in run])
        after = np.searchsorted(cuts, ends, side="right")
        if (cuts[after - 1] != ends).any():
            raise ValueError("a token reaches from a word into the next one")
        a_to, b_to = np.searchsorted(a_ends, cuts, side="right"), np.searchsorted(b_ends, cuts, side="right")
        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        i = k = 0
        written = []
        for j, m in zip(a_to.tolist(), b_to.tolist()):
            written.append(",".join(a_text[i:j]) + "|" + ",".join(b_text[k:m]))
            i, k = j, m
        start = 0
        for i, end in enumerate(after.tolist(), start=first):
            groups[i] = ";".join(written[start:end])
            start = end
        a_starts, b_starts = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
        low = np.searchsorted(b_ends, a_starts, side="right")
        linked = np.searchsorted(b_starts, a_ends, side="left") - low
        at = np.arange(linked.sum()) + np.repeat(low - np.cumsum(linked) + linked, linked)
        codes.append((np.repeat(a, linked) << 32) + b[at])
        links = np.append(0, np.cumsum(linked))[a_to[after - 1]]
        sizes[first:last] = np.diff(np.stack([a_to[after - 1], b_to[after - 1], after, links], axis=1), axis=0, prepend=0)

    first, n = 0, 0
    for i, word in enumerate(words):
        n += len(word) + 1
        # what follows a word that ends in white space could change its tokens
        if n > RUN_CHARS or i + 1 == len(words) or not word or word[-1].isspace():
            if not word or word[-1].isspace():
                if i > first:
                    align(first, i)
                if word:
                    align(i, i + 1)
            else:
                align(first, i + 1)
            first, n = i + 1, 0
    return Aligned(sizes, groups, np.concatenate(codes) if codes else np.zeros(0, np.int64), failed)


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0] + [len(p) for p in parts])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts), kind))


def _align_block(block: int, ids: pa.Array, texts: list[str | None], models: Tokenizers) -> Iterator[pa.RecordBatch]:
    """A block's documents, its words' links, and in how many documents each pair is linked."""
    numbers = Words()
    found = [np.array(_split(text, numbers) if text else [], dtype=np.int64) for text in texts]
    tokens, groups, codes, failed = align_words(list(numbers), models)
    pairs, places = np.unique(codes, return_inverse=True)
    first = np.append(0, np.cumsum(tokens[:, 3]))
    holding, owner = np.zeros(len(pairs), dtype=np.int64), np.zeros(len(pairs), dtype=np.int64)
    sums, digests = np.zeros((len(texts), 4), dtype=np.int64), [""] * len(texts)
    for i, own in enumerate(found):
        if not len(own) or failed[own].any():
            found[i] = own[:0]
            continue
        sums[i] = tokens[own].sum(axis=0)
        digests[i] = hashlib.sha256(";".join(map(groups.__getitem__, own.tolist())).encode()).hexdigest()
        counts = tokens[own, 3]
        linked = places[np.arange(counts.sum()) + np.repeat(first[own] - np.cumsum(counts) + counts, counts)]
        order = np.arange(len(linked))
        owner[linked] = order
        holding[linked[owner[linked] == order]] += 1

    def rows(kind: int, n: int, **columns: pa.Array) -> pa.RecordBatch:
        columns = {"block": pa.array(np.full(n, block), pa.int64()), "kind": pa.array(np.full(n, kind), pa.int32())} | columns
        return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in layout], schema=layout)

    longs, ints = pa.list_(pa.int64()), pa.list_(pa.int32())
    sizes = ["n_a", "n_b", "n_groups", "n_links"]
    layout = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in sizes),
                        ("groups_sha256", pa.string()), ("codes", longs), ("numbers", ints), ("places", ints)])
    yield rows(_PAIRS, 1, codes=_lists([pairs], pa.int64()), numbers=_lists([holding], pa.int32()))
    yield rows(_WORDS, 1, numbers=_lists([tokens[:, 3]], pa.int32()), places=_lists([places], pa.int32()))
    yield rows(_DOCUMENTS, len(texts), doc_id=ids, groups_sha256=pa.array(digests, pa.string()), places=_lists(found, pa.int32()),
               **{c: pa.array(sums[:, k]) for k, c in enumerate(sizes)})


def _align_blocks(byte_bpe: str, piece_bpe: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, block = load_tokenizers(byte_bpe, piece_bpe), TaskContext.get().partitionId() << 32
        ids, texts, n = [], [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py()
                size = len(text or "") + 8
                if texts and n + size > BLOCK_CHARS:
                    yield from _align_block(block, pa.array(ids, pa.int64()), texts, models)
                    block, ids, texts, n = block + 1, [], [], 0
                ids.append(doc)
                texts.append(text)
                n += size
        if texts:
            yield from _align_block(block, pa.array(ids, pa.int64()), texts, models)
    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with the sums of their links' counts. A block's pairs come first, then its words."""
    layout = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    current, pairs, words = None, [], np.zeros((1, 2), dtype=np.int64)
    for batch in batches:
        block, kind = batch["block"].to_numpy(), batch["kind"].to_numpy()
        edges = np.flatnonzero((np.diff(block) != 0) | (np.diff(kind) != 0)) + 1
        for at, to in zip([0, *edges.tolist()], [*edges.tolist(), len(block)]):
            if at == to:
                continue
            part = batch.slice(at, to - at)
            if block[at] != current:
                current, pairs = block[at], []
            if kind[at] == _PAIRS:
                pairs.append(np.stack([part["best"].cast(pa.int64()).to_numpy(), part["docs"].to_numpy()], axis=1))
                continue
            values = np.concatenate(pairs or [words[:0]]) if kind[at] == _WORDS else words
            sums = np.concatenate((np.zeros((1, 2), np.int64), np.cumsum(values[part["places"].flatten().to_numpy()], axis=0)))
            if kind[at] == _WORDS:
                words = np.diff(sums[np.append(0, np.cumsum(part["numbers"].flatten().to_numpy()))], axis=0)
                continue
            lengths = part["places"].value_lengths().to_numpy()
            both = np.diff(sums[np.append(0, np.cumsum(lengths))], axis=0)
            made = {"n_best": pa.array(both[:, 0]), "count_sum": pa.array(both[:, 1])}
            yield pa.RecordBatch.from_arrays([made[c] if c in made else part[c] for c in layout], layout)


def align_tokenizers(documents: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """Per row of `documents` (doc_id, text): how the tokens of two tokenizers match.

    n_a, n_b: tokens. n_groups: groups of tokens between places where both tokenizers end one.
    n_links: pairs of tokens that share a byte. A pair of ids counts the documents of the whole
    corpus that link it: count_sum adds these counts over the links, and n_best is the number of
    links whose count is the highest of their id of A. groups_sha256 is the digest of the groups,
    written like `a1,a2|b1;a3|b2,b3`.

    Null and empty texts, and those whose tokens don't stand for their bytes, have zeros and an
    empty digest. Rows are never matched by doc_id, so null and repeated ids are kept as they
    are. Other columns aren't read. `byte_bpe` and `piece_bpe` are files that each executor has.
    """
    blocks = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                    .mapInArrow(_align_blocks(byte_bpe, piece_bpe), _BLOCKS), "token_blocks")
    linked = blocks.where(F.col("kind") == _PAIRS).select(
        "block", F.posexplode(F.arrays_zip("codes", "numbers")).alias("place", "pair")).select(
        "block", "place", F.col("pair.codes").alias("code"), F.col("pair.numbers").alias("holding"))
    counts = linked.groupBy("code").agg(F.sum("holding").alias("docs")).withColumn(
        "best", F.col("docs") == F.max("docs").over(Window.partitionBy(F.shiftright("code", 32))))
    known = linked.join(counts, "code").select("block", F.lit(_PAIRS).alias("kind"), "place", "docs", "best")
    rest = blocks.where(F.col("kind") != _PAIRS).drop("codes")
    return (known.unionByName(rest, allowMissingColumns=True).repartition("block")
            .sortWithinPartitions("block", "kind", "place").mapInArrow(_add_counts, _ALIGNED))


def align_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The token alignment of every document. tokenizers: their folder, by default TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                            f"{folder}/{BYTE_BPE}", f"{folder}/{PIECE_BPE}")
