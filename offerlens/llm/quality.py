"""Score text quality with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.labelled import held_out, training_sample
from offerlens.llm.words import slices, text_buffer

#: Neighbouring bytes that a filter sees.
WIDTH = 6
#: A chunk is two neighbouring blocks, so chunks overlap by half.
BLOCK = 32
FILTERS, PATTERNS = 16, 8
#: Labelled documents that the network learns from at most, and their bytes at most.
TRAINING_ROWS, TRAINING_BYTES = 4000, 16_384
STEPS, BATCH, RATE = 750, 32, 0.01
#: Scores from here on count as good.
THRESHOLD = 0.3


def blocks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts laid out in whole blocks, zeros between them, and each text's first block."""
    counts = -(-(np.diff(bounds) + WIDTH) // BLOCK)
    first = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros(first[-1] * BLOCK + WIDTH, dtype=np.uint8)
    for i, at in enumerate(first[:-1] * BLOCK):
        out[at : at + bounds[i + 1] - bounds[i]] = data[bounds[i] : bounds[i + 1]]
    return out, first


class ByteNetwork:
    """Byte filters, max-pooled in each chunk; chunk patterns, max-pooled over the document.

    filters [WIDTH, 256, FILTERS] hold a weight for each byte value at each place. patterns
    combine a chunk's filter maxima; their maxima over all chunks give one probability.
    """

    def __init__(self, seed: int = 1) -> None:
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.patterns = random.normal(0, 0.4, (FILTERS, PATTERNS)).astype(np.float32)
        self.offsets = np.full(PATTERNS, 0.1, np.float32)
        self.weights = random.normal(0, 0.4, PATTERNS).astype(np.float32)
        self.bias = np.ones(1, np.float32)
        self._pairs: np.ndarray | None = None

    def _responses(self, data: np.ndarray) -> np.ndarray:
        """Each filter at each byte, [blocks, BLOCK, FILTERS], from tables of byte pairs."""
        if self._pairs is None:
            self._pairs = (self.filters[::2, :, None] + self.filters[1::2, None, :]).reshape(-1, 1 << 16, FILTERS)
        n = len(data) - WIDTH
        pairs = data[:-1].astype(np.intp) * 256 + data[1:]
        total = self._pairs[0].take(pairs[:n], axis=0)
        for k in range(1, WIDTH // 2):
            total += self._pairs[k].take(pairs[2 * k : 2 * k + n], axis=0)
        return total.reshape(-1, BLOCK, FILTERS)

    def _maxima(self, data: np.ndarray) -> np.ndarray:
        """Each filter's maximum in each block, in pieces that fit the processor's cache."""
        parts = []
        for at in range(0, len(data) - WIDTH, 512 * BLOCK):
            part = self._responses(data[at : at + 512 * BLOCK + WIDTH])
            while part.shape[1] > 1:
                half = part.shape[1] // 2
                part = np.maximum(part[:, :half], part[:, half:])
            parts.append(part[:, 0])
        return np.concatenate(parts)

    def _chunks(self, maxima: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter maxima of each chunk, and the block each comes from."""
        after = np.minimum(np.arange(1, len(maxima) + 1), np.repeat(first[1:], np.diff(first)) - 1)
        later = maxima[after] > maxima
        return np.where(later, maxima[after], maxima), np.where(later, after[:, None], np.arange(len(maxima))[:, None])

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The probability that each text is good."""
        laid, first = blocks(data, bounds)
        chunks, _ = self._chunks(self._maxima(laid), first)
        found = np.maximum(np.tanh(chunks) @ self.patterns + self.offsets, 0)
        return self._probability(np.maximum.reduceat(found, first[:-1], axis=0))

    def _probability(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(found @ self.weights + self.bias, -30, 30).astype(np.float64)))

    def _gradients(self, data: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss; only the places that won a maximum take part."""
        laid, first = blocks(data, bounds)
        responses = self._responses(laid)
        place = responses.argmax(axis=1)
        maxima = np.take_along_axis(responses, place[:, None], axis=1)[:, 0]
        chunks, source = self._chunks(maxima, first)
        active = np.tanh(chunks)
        found = np.maximum(active @ self.patterns + self.offsets, 0)
        winners = np.stack([a + found[a:b].argmax(axis=0) for a, b in zip(first, first[1:])])
        top = np.take_along_axis(found, winners, axis=0)
        error = ((self._probability(top) - labels) / len(labels)).astype(np.float32)
        d_top = error[:, None] * self.weights * (top > 0)
        d_patterns = np.einsum("dpf,dp->fp", active[winners], d_top)
        d_chunks = d_top[:, :, None] * self.patterns.T * (1 - active[winners] ** 2)
        block = source[winners]
        at = block * BLOCK + place[block, np.arange(FILTERS)]
        d_filters = np.zeros_like(self.filters)
        for k in range(WIDTH):
            np.add.at(d_filters[k], (laid[at + k], np.arange(FILTERS)), d_chunks)
        return [d_filters, d_patterns, d_top.sum(axis=0), error @ top, error.sum(keepdims=True)]

    def fit(self, texts: Sequence[str], labels: Sequence[int], steps: int = STEPS, seed: int = 1) -> None:
        """Adam on shuffled batches, with a falling rate; as many steps for few rows as for many."""
        data, bounds = text_buffer(pa.array(texts, pa.string()))
        labels, random = np.array(labels, np.float32), np.random.default_rng(seed)
        values = [self.filters, self.patterns, self.offsets, self.weights, self.bias]
        means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        order = np.concatenate([random.permutation(len(labels))
                                for _ in range(-(-steps * BATCH // len(labels)))])
        for step in range(1, steps + 1):
            chosen = order[(step - 1) * BATCH : step * BATCH]
            part = np.concatenate([data[bounds[i] : bounds[i + 1]] for i in chosen])
            ends = np.concatenate(([0], np.cumsum(np.diff(bounds)[chosen])))
            rate = RATE * (1 - step / (steps + 1))
            for v, g, m, s in zip(values, self._gradients(part, ends, labels[chosen]), means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
            self._pairs = None


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
                  most_bytes: int = TRAINING_BYTES) -> ByteNetwork:
    """Learn from `labels.quality` (1 good, 0 bad) on a sample of at most `rows` documents."""
    network = ByteNetwork()
    texts, marks = training_sample(documents, labels, "quality", rows, most_bytes)
    if texts:
        network.fit(texts, marks)
    return network


def quality_score(text: str, network: ByteNetwork) -> Column:
    """The network's score of a text column, 0 to 1. All of a text counts; null is empty."""
    network._pairs = None

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        data, bounds = text_buffer(column)
        parts = [network.scores(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                 for a, b in slices(bounds)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.col(text))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out fold."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    network = train_quality(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    scored = documents.select("doc_id", held_out().alias("held_out"),
                              quality_score("text", network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
