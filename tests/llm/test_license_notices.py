"""Licence notices in invented texts: all exact places, misspelt ones, and spans in the original text."""

from __future__ import annotations

import random
import re

import pytest

from ledgerlake.llm.license_notices import NOTICES, find_notices, license_digest

BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def plain(text):
    """n_words, n_base, first_word, last_word and base_labels by comparing words."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(k, label) for phrase, label in BASE.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    at = [k for k, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_exact_places_equal_a_word_by_word_search(spark):
    rng = random.Random(2)
    pieces = [*"mit license apache general public license omit licence mit-license MIT\nLicense apachelicense é 7".split(" "), "general public license", "mit license", "Apache...License"]
    rows = [(k, rng.choice([" ", ", ", "\n"]).join(rng.choice(pieces) for _ in range(rng.randint(0, 40)))) for k in range(300)]
    rows += [rows[5], (300, None), (301, ""), (302, " .. "), (303, "word " * 50_000 + "MIT license"), (None, "mit license mit license")]
    got = license_digest(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, notices string"))
    assert sorted((tuple(r)[:6] for r in got.collect()), key=str) == sorted(((k, *plain(t)) for k, t in rows), key=str)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got.collect())


@pytest.mark.parametrize(
    ("text", "label", "span", "edits"),
    [
        ("Über uns: the M.I.T  (MIT)  Licence!", "mit", "MIT)  Licence", 1),
        ("under the Apache-Licence 2.0", "apache", "Apache-Licence", 1),
        ("GNU  Genral Public Licens v3", "gpl", "Genral Public Licens", 2),
        ("Permision is hereby granted, free of chrge, to", "mit", "Permision is hereby granted, free of chrge", 2),
    ],
)
def test_misspelt_notices_are_found_where_they_stand(spark, text, label, span, edits):
    (row,) = find_notices(spark.createDataFrame([(text,)], "text string")).collect()
    assert (label, span, edits) in [(x.label, text[x.start : x.end], x.edits) for x in row.notices]


def test_every_notice_is_found_with_all_its_edits(spark):
    rng, rows = random.Random(5), []
    for notice in NOTICES:
        for _ in range(20):
            letters = list(notice)
            # Letters within words, far enough apart that each replacement is an edit of its own.
            for k in rng.sample([k for k in range(1, len(letters)) if letters[k] != " "], len(notice) // 10):
                letters[k] = "#"
            rows.append((notice, "so " + "".join(letters).replace("#", "ø") + " it is"))
    found = find_notices(spark.createDataFrame(rows, "phrase string, text string"))
    assert [r.text for r in found.collect() if r.phrase not in {x.notice for x in r.notices}] == []


def test_texts_about_other_things_have_no_notice(spark):
    texts = ["they omit license plates", "a public general spoke", "my license expired", "submit licenses", "limit license fees"]
    found = find_notices(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert [r.text for r in found.collect() if r.notices] == []
