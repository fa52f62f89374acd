"""Find toxic documents and sentences by multiple-instance learning."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.labelled import held_out, training_sample
from offerlens.llm.words import (NOT_ALPHANUMERIC, Words, mix, prefix_codes, slices, span_hashes,
                                 split_words, text_buffer)

#: Bytes that end a sentence.
SENTENCE_ENDS = b".!?\n"
#: First bytes of a word that stand for its stem.
STEM_BYTES = 5
#: Labelled documents that the model learns from at most, and their bytes at most.
TRAINING_ROWS, TRAINING_BYTES = 8000, 16_384
#: The model weighs words and stems whose documents are toxic (or not) more often than chance
#: explains, in standard deviations; and at most so many, those furthest from chance.
LEAST_TIE, FEATURES = 4.5, 4096
STEPS, RATE, SHRINK = 150, 0.2, 1e-5
#: Scores from here on count as toxic.
THRESHOLD = 0.5


class Sentences(NamedTuple):
    """Words and stems of several texts (two entries a word), by sentence and document."""

    features: np.ndarray
    sentence: np.ndarray  # of each entry
    document: np.ndarray  # of each sentence
    spans: np.ndarray  # first and end byte of each sentence's words, in the whole buffer


def read_sentences(data: np.ndarray, bounds: np.ndarray) -> Sentences:
    """Sentences that have words, in order."""
    words: Words = split_words(data, bounds, NOT_ALPHANUMERIC)
    folded = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    stems = mix(span_hashes(prefix_codes(folded), words.starts,
                            np.minimum(words.ends, words.starts + STEM_BYTES)) + np.uint64(1))
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))
    ends = np.cumsum(np.isin(data, np.frombuffer(SENTENCE_ENDS, np.uint8)), dtype=np.int64)
    place = ends[words.starts] + document if len(data) else document
    new = np.ones(len(place), dtype=bool)
    new[1:] = place[1:] != place[:-1]
    sentence, at = np.cumsum(new) - 1, np.flatnonzero(new)
    last = np.concatenate((at[1:], [len(place)])) - 1 if len(at) else at
    spans = np.stack((words.starts[at], words.ends[last]), axis=1)
    return Sentences(np.concatenate((words.hashes, stems)), np.concatenate((sentence, sentence)),
                     document[at], spans)


def noisy_or(found: Sentences, single: np.ndarray, texts: int) -> np.ndarray:
    """Toxicity of each text from the scores of its sentences; without words it is 0."""
    return -np.expm1(np.bincount(found.document, np.log1p(-single), minlength=texts))


class SentenceModel:
    """A logistic score for each sentence; a document is toxic if any of its sentences is.

    With sentence probabilities p the document's is 1 - prod(1 - p), so labels of whole
    documents suffice to learn which sentences offend.
    """

    def __init__(self) -> None:
        self.features = np.zeros(0, dtype=np.uint64)
        self.weights = np.zeros(0)
        self.bias = -6.0

    def _known(self, found: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """(sentence, place in `features`) of all entries that the model knows, once each."""
        if not len(self.features):
            return np.zeros(0, int), np.zeros(0, int)
        at = np.minimum(np.searchsorted(self.features, found.features), len(self.features) - 1)
        known = np.flatnonzero(self.features[at] == found.features)
        pairs = np.unique(found.sentence[known] * len(self.features) + at[known])
        return np.divmod(pairs, len(self.features))

    def sentence_scores(self, found: Sentences) -> np.ndarray:
        sentence, at = self._known(found)
        total = np.bincount(sentence, self.weights[at], minlength=len(found.document)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def fit(self, texts: Sequence[str], labels: Sequence[int]) -> None:
        """Adam over all sentences at once."""
        data, bounds = text_buffer(pa.array(texts, pa.string()))
        labels, parts = np.array(labels, dtype=float), []
        for a, b in slices(bounds):
            found = read_sentences(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
            parts.append(found._replace(document=found.document + a))
        self._select(parts, labels)
        known = [self._known(part) for part in parts]
        firsts = np.cumsum([0, *(len(part.document) for part in parts)])
        document = np.concatenate([part.document for part in parts])
        sentence = np.concatenate([s + first for (s, _), first in zip(known, firsts)])
        at = np.concatenate([a for _, a in known])
        values = np.append(self.weights, self.bias)
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, STEPS + 1):
            total = np.bincount(sentence, values[at], minlength=len(document)) + values[-1]
            p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            toxic = -np.expm1(np.bincount(document, np.log1p(-p), minlength=len(labels)))
            pull = np.where(labels == 1, 1 - 1 / np.maximum(toxic, 1e-9), 1.0)
            slope = pull[document] * p / len(labels)
            gradient = np.append(np.bincount(at, slope[sentence], minlength=len(self.weights)), slope.sum())
            gradient[:-1] += SHRINK * values[:-1]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            values -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.bias = values[:-1], float(values[-1])

    def _select(self, parts: list[Sentences], labels: np.ndarray) -> None:
        """Keep the words and stems whose documents differ most from the average in label."""
        pairs = [_distinct(part) for part in parts]
        features = np.concatenate([p[0] for p in pairs])
        marks = labels[np.concatenate([p[1] for p in pairs]).astype(np.int64)]
        names, which, counts = np.unique(features, return_inverse=True, return_counts=True)
        toxic, share = np.bincount(which, marks), labels.mean()
        tie = np.abs(toxic - share * counts) / np.sqrt(np.maximum(counts * share * (1 - share), 1e-9))
        best = np.argsort(-tie, kind="stable")[:FEATURES]
        self.features = np.sort(names[best[tie[best] >= LEAST_TIE]])
        self.weights = np.zeros(len(self.features))


def _distinct(part: Sentences) -> np.ndarray:
    """Distinct (feature, document) pairs."""
    document = part.document[part.sentence].astype(np.uint64)
    order = np.lexsort((document, part.features))
    features, document = part.features[order], document[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (features[1:] != features[:-1]) | (document[1:] != document[:-1])
    return np.stack((features[new], document[new]))


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
                   most_bytes: int = TRAINING_BYTES) -> SentenceModel:
    """Learn from `labels.toxic` (1 toxic, 0 not) on a sample of at most `rows` documents."""
    model = SentenceModel()
    texts, marks = training_sample(documents, labels, "toxic", rows, most_bytes)
    if texts:
        model.fit(texts, marks)
    return model


def judged(text: str, model: SentenceModel, threshold: float = THRESHOLD) -> Column:
    """(score, sentences) of a text column: its toxicity from 0 to 1, and what makes it toxic.

    All of a text counts; null is empty, which has a score of 0. ``sentences`` are those that reach
    the threshold, in order and with their scores. A text that reaches it only through several
    milder sentences has the worst of them; a text below it has none.
    """
    sentences = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))

    @F.arrow_udf("score double, sentences array<struct<sentence:string,score:double>>")
    def judge(column: pa.Array) -> pa.Array:
        data, bounds = text_buffer(column)
        scores, located = np.zeros(len(column)), [[] for _ in range(len(column))]
        for a, b in slices(bounds):
            part = data[bounds[a] : bounds[b]]
            found = read_sentences(part, bounds[a : b + 1] - bounds[a])
            single = model.sentence_scores(found)
            scores[a:b] = whole = noisy_or(found, single, b - a)
            worst = np.zeros(b - a)
            np.maximum.at(worst, found.document, single)
            least = np.minimum(worst, threshold)[found.document]
            for k in np.flatnonzero((single >= least) & (whole[found.document] >= threshold)):
                first, end = found.spans[k]
                located[a + found.document[k]].append({"sentence": part[first:end].tobytes().decode(), "score": float(single[k])})
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(located, sentences)], ["score", "sentences"])

    return judge(F.col(text))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document and its offending sentences, learned from the labelled
    documents outside the held-out fold."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train_toxicity(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return (documents.select("doc_id", held_out().alias("held_out"), judged("text", model).alias("judged"))
            .select("doc_id", "held_out", "judged.score", (F.col("judged.score") >= THRESHOLD).cast("int").alias("predicted"),
                    "judged.sentences"))
