"""Held-out accuracy of the text classifiers, on made-up texts."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from offerlens.llm.labelled import training_sample
from offerlens.llm.quality import quality_score, train_quality
from offerlens.llm.toxicity import judged, score_toxicity, train_toxicity


def toxicity_score(text, model):
    return judged(text, model)["score"]


WORDS = "the river runs past old houses and children play near water while birds sing softly".split()


@pytest.fixture(scope="module")
def corpus(spark):
    """Texts invented for the test: some end in junk symbols, some hold the made-up insult."""
    chance = random.Random(1)
    rows, labels = [], []
    for i in range(400):
        sentences = [" ".join(chance.choices(WORDS, k=9)) + "." for _ in range(6)]
        bad, toxic = i % 4 == 0, i % 5 == 0
        if toxic:
            sentences[chance.randrange(6)] = "you are a grumblefink " + " ".join(chance.choices(WORDS, k=4)) + "."
        if bad:
            sentences.append(" ".join(w + "%%%" for w in chance.choices(WORDS, k=12)))
        rows.append((i, " ".join(sentences), "clash"))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(400, None, None), (401, "", ""), (402, "plain water " * 20_000, "long")]
    return (spark.createDataFrame(rows, "doc_id long, text string, score string"),
            spark.createDataFrame([*labels, (500, 1, None)], "doc_id long, quality int, toxic int"))


@pytest.mark.parametrize("label, train, score", [("quality", train_quality, quality_score),
                                                 ("toxic", train_toxicity, toxicity_score)])
def test_held_out_accuracy(corpus, label, train, score):
    documents, labels = corpus
    scored = documents.withColumn("score", score("text", train(documents, labels))).select("doc_id", "score")
    rows = scored.collect()
    assert len(rows) == 403 and all(0 <= r["score"] <= 1 for r in rows)
    held = scored.join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).collect()
    assert sum((r["score"] >= 0.5) == bool(r[label]) for r in held) >= 0.95 * len(held)


def test_toxic_sentences_are_located(corpus):
    documents, labels = corpus
    found = documents.select("doc_id", judged("text", train_toxicity(documents, labels))["sentences"].alias("found"))
    got = {r["doc_id"]: [s["sentence"] for s in r["found"]] for r in found.collect()}
    assert len(got[5]) == 1 and "grumblefink" in got[5][0]
    assert got[400] == got[401] == got[402] == []


def test_models_of_no_labels_still_score(spark, corpus):
    documents, labels = corpus
    none = labels.limit(0)
    for train, score in ((train_quality, quality_score), (train_toxicity, toxicity_score)):
        rows = documents.select(score("text", train(documents, none)).alias("s")).collect()
        assert all(0 <= r["s"] <= 1 for r in rows)


def test_sample_leaves_out_the_held_out_fold(corpus):
    documents, labels = corpus
    texts, marks = training_sample(documents, labels, "quality", 50, 16_384)
    assert len(texts) == len(marks) == 50
    held = documents.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    assert not {r["text"] for r in held.collect()} & set(texts)


def test_mild_sentences_together_are_traced_to_the_worst(corpus):
    documents, labels = corpus
    model = train_toxicity(documents, labels)
    score = lambda text: documents.limit(1).select(F.lit(text).alias("t")).select(judged("t", model, 0.2).alias("j")).first()["j"]
    clean = score("the river runs. birds sing")
    assert clean["score"] < 0.2 and clean["sentences"] == []
    model.bias = -2.0  # now every sentence is a little suspicious, and only many are too much
    model.weights[:] = 0
    several = score("the river runs. birds sing")
    assert several["score"] >= 0.2 and {s["sentence"] for s in several["sentences"]} <= {"the river runs", "birds sing"}
    assert several["sentences"]


def test_registered_toxicity_result(spark, corpus, scratch):
    documents, labels = corpus
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    result = score_toxicity(spark, scratch)
    assert result.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    rows = {r["doc_id"]: r for r in result.collect()}
    assert len(rows) == 403
    for i, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert row["predicted"] == int(row["score"] >= 0.5) == int(i < 400 and i % 5 == 0)
        assert [("grumblefink" in s["sentence"]) for s in row["sentences"]] == [True] * row["predicted"]


def test_no_documents_give_no_scores(spark, corpus, scratch):
    documents, labels = corpus
    documents.limit(0).write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    assert score_toxicity(spark, scratch).isEmpty()
