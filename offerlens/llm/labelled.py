"""Bounded samples of labelled documents, and the fold that is held out from training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def training_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int,
                    most_bytes: int) -> tuple[list[str], list[int]]:
    """Texts and labels of at most `rows` labelled documents outside the held-out fold.

    The rows are those with the smallest hashes of their ids, so a rerun takes the same ones.
    Texts over `most_bytes` aren't learned from; that bounds the sample's size.
    """
    short = documents.where(F.octet_length("text") <= most_bytes).select("doc_id")
    ids = (labels.where(F.col(label).isNotNull() & ~held_out()).select("doc_id", label)
           .join(short, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    chosen = {r["doc_id"]: int(r[label]) for r in ids.collect()}
    if not chosen:
        return [], []
    keys = documents.sparkSession.createDataFrame([(k,) for k in chosen], documents.select("doc_id").schema)
    texts = sorted(documents.join(F.broadcast(keys), "doc_id", "left_semi").select("doc_id", "text").collect())
    return [r["text"] for r in texts], [chosen[r["doc_id"]] for r in texts]
