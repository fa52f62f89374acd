"""License detection against a word-by-word search, and on notices written for the test."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from offerlens.llm.license_rules import rules
from offerlens.llm.licenses import PHRASES, license_labels, scan_licenses
from tests.oracle import data_dir


def _expected(rows):
    """doc_id, n_words and the places of the phrases, word by word."""
    out = []
    for doc_id, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        out.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted({label for _, label in places}))))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_documents_equal_a_word_search(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    found = license_labels(spark, data_dir(scale)).collect()
    assert sorted(tuple(r)[:6] for r in found) == _expected([tuple(r) for r in rows])
    for row in found:
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")


RULES = rules()

# Notices made up for the test, and the labels they should give.
NOTICES = [
    ("Released under the MIT License.", ["mit"]),
    ("Licensed under the Apache License, Version 2.0 (the \"License\")", ["apache-2"]),
    ("SPDX-License-Identifier: BSD-3-Clause", ["bsd-3-clause"]),
    ("under the terms of the GNU Affero General Public License", ["agpl-3.0"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"]),
    ("See https://creativecommons.org/licenses/by-nc-sa/4.0/", ["cc-by-nc-sa"]),
    ("CC BY-NC 4.0, or the Unlicense", ["cc-by-nc", "unlicense"]),
    ("MIT and Apache are places; a license to kill", []),
    ("", []), (None, []), ("\x00 !?", []), ("ÀMIT license", []),
]


def test_notices(spark):
    rows = [(i, text, "x") for i, (text, _) in enumerate(NOTICES)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses string")).collect()
    assert {r.doc_id: [d.label for d in r.licenses] for r in found} == {i: labels for i, (_, labels) in enumerate(NOTICES)}


def test_no_rows_and_repeated_ids(spark):
    documents = spark.createDataFrame([(None, "cc by nc cc by nc"), (1, None), (1, None)], "doc_id long, text string")
    found = sorted(tuple(r)[1:3] for r in scan_licenses(documents).collect())
    assert [n for n, _ in found] == [0, 0, 6] and [p.start for p in found[2][1]] == [0, 3]
    assert scan_licenses(documents.limit(0)).collect() == []


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_every_match_holds_its_keyword(data):
    for rule in RULES:
        match = data.draw(st.from_regex(rule.pattern.pattern.removesuffix(b"(?= )"), fullmatch=True))
        assert rule.keyword in match.split(), (rule, match)


def test_there_are_hundreds_of_rules():
    assert len(RULES) > 250 and len({r.order for r in RULES}) == len(RULES)
