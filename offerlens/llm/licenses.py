"""Find license notices in texts by ordered signatures, gated by keywords."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.license_rules import CONFIDENCE, SIGNATURES, Rule, rules

#: Phrases of which every place is reported, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Letters in lower case; all ASCII characters but letters and digits are spaces.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

_PLACE = pa.struct([("label", pa.string()), ("start", pa.int64())])
_FOUND = pa.struct([("label", pa.string()), ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                    ("confidence", pa.float64())])


@lru_cache(maxsize=4)
def _gated_rules(signatures: str) -> dict[bytes, list[Rule]]:
    """The rules of each keyword."""
    gated: dict[bytes, list[Rule]] = {}
    for rule in rules(signatures):
        gated.setdefault(rule.keyword, []).append(rule)
    return gated


def resolve(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Of (start, end, rule) that overlap, those that stay, by start.

    What lies within a longer one goes, or within one as long whose rule comes earlier. Of two
    that overlap in part, the one whose rule comes earlier stays.
    """
    stay: list[tuple[int, int, Rule]] = []
    last = 0
    for start, end, rule in sorted(found, key=lambda f: (f[0], -f[1], f[2].order)):
        if end <= last:
            continue
        last = end
        while stay and start < stay[-1][1] and rule.order < stay[-1][2].order:
            stay.pop()
        if not stay or start >= stay[-1][1]:
            stay.append((start, end, rule))
    return stay


def find_licenses(text: bytes, gated: dict[bytes, list[Rule]], phrases: Sequence[tuple[bytes, str]]
                  ) -> tuple[int, list[tuple[str, int]], list[tuple[int, int, Rule]]]:
    """A text's number of words, the places of phrases, and what the rules detect; in words from 0."""
    words = text.translate(_FOLD).split()
    present = set(words)
    near = [rule for keyword in gated.keys() & present for rule in gated[keyword]]
    near_phrases = [(phrase, label) for phrase, label in phrases if present.issuperset(phrase.split())]
    if not near and not near_phrases:
        return len(words), [], []
    line = b" " + b" ".join(words) + b" "
    spaces = np.flatnonzero(np.frombuffer(line, dtype=np.uint8) == 32)
    places = []
    for phrase, label in near_phrases:
        at = line.find(b" " + phrase + b" ")
        while at >= 0:
            places.append((label, int(np.searchsorted(spaces, at))))
            at = line.find(b" " + phrase + b" ", at + 1)
    found = [(int(np.searchsorted(spaces, m.start())), int(np.searchsorted(spaces, m.end())), rule)
             for rule in near for m in rule.pattern.finditer(line)]
    return len(words), places, resolve(found)


def scan_licenses(documents: DataFrame, signatures: str = SIGNATURES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_words, places, licenses.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. places has
    the label and first word of every place of a phrase. licenses has the label, kind, words
    (start to end, end not included) and confidence of what the signatures detect, after
    overlapping detections are resolved. Null and empty texts have 0 words and empty lists.
    Each row is handled by itself, so null and repeated ids are kept; other columns aren't read.
    """
    wanted = [(phrase.encode(), label) for phrase, label in phrases.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gated = _gated_rules(signatures)
        for batch in batches:
            found = [find_licenses(text.as_py() or b"", gated, wanted) for text in batch["text"].cast(pa.binary())]
            places = [[{"label": label, "start": start} for label, start in f[1]] for f in found]
            licenses = [[{"label": rule.label, "kind": rule.kind, "start": start, "end": end, "confidence": CONFIDENCE[rule.kind]}
                         for start, end, rule in f[2]] for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.int64()), pa.array(places, pa.list_(_PLACE)),
                 pa.array(licenses, pa.list_(_FOUND))], ["doc_id", "n_words", "places", "licenses"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_words long, places array<struct<label:string,start:long>>, "
             "licenses array<struct<label:string,kind:string,start:long,end:long,confidence:double>>")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names, and how sure the surest detection is."""
    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.confidence"), F.lit(0.0)).alias("score"), "licenses")
