"""Language models against plain code lengths, worked out context by context."""

from __future__ import annotations

import collections
import math
import random

import pytest

from ledgerlake.llm import byte_models
from ledgerlake.llm.language import language_model

LEAD = b"   "


def plain_bits(learned: list[bytes], text: bytes) -> float:
    """Bits for ``text`` after ``learned``: every byte by its longest known context, with escapes to shorter ones."""
    after = collections.defaultdict(collections.Counter)
    for known in learned:
        known = LEAD + known
        for at in range(3, len(known)):
            for size in range(4):
                after[known[at - size : at]][known[at]] += 1
    total, text = 0.0, LEAD + text
    for at in range(3, len(text)):
        p = 1.0
        for size in (3, 2, 1, 0):
            if seen := after.get(text[at - size : at]):
                n = sum(seen.values()) + len(seen)
                if text[at] in seen:
                    p *= seen[text[at]] / n
                    break
                p *= len(seen) / n
        else:
            p /= 256
        total -= math.log2(p)
    return total


@pytest.fixture(scope="module")
def samples():
    """Made-up languages: each has its own letters and some that all share."""
    rng = random.Random(8)
    letters = {f"l{k:02}": "aeinrst" + "".join(rng.sample("bcdfghklmopuvwéßøñжя", 5)) for k in range(40)}
    word = lambda lang: "".join(rng.choice(letters[lang]) for _ in range(rng.randint(1, 8)))
    return [(lang, " ".join(word(lang) for _ in range(rng.randint(1, 60)))) for lang in letters for _ in range(4)]


def test_predictions_follow_plain_code_lengths(spark, samples):
    known = collections.defaultdict(list)
    for lang, text in samples[::2]:
        known[lang].append(text.encode())
    texts = [text for _, text in samples[1::8]] + ["x", "日本語", "é" * 500, "", None, "12 34", samples[1][1]]
    model = language_model(spark.createDataFrame(samples[::2], "lang string, text string"))
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    found = {row.k: row.p for row in rows.select("k", model(rows.text).alias("p")).collect()}
    for k, text in enumerate(texts):
        if text and any(c.isalpha() for c in text):
            bits = {lang: plain_bits(learned, text.encode()) for lang, learned in known.items()}
            least = min(bits.values())
            assert bits[found[k].lang_pred] == pytest.approx(least, abs=1e-6)
            assert found[k].score == pytest.approx(1 / sum(2 ** max(least - b, -1000) for b in bits.values()), rel=1e-4)
        else:
            assert tuple(found[k]) == ("und", 0.0)


def test_a_text_costs_the_same_in_slices_of_any_size(spark, samples, monkeypatch):
    learned = spark.createDataFrame(samples, "kind string, text string").selectExpr("kind", "CAST(text AS BINARY) AS text")
    trees = [byte_models.ContextTree(*met) for met in byte_models.gram_counts(learned).values()]
    texts = [text.encode() for _, text in samples[:20]] + [b"", b"a"]
    whole = byte_models.code_lengths(trees, texts)
    monkeypatch.setattr(byte_models, "SLICE", 13)
    assert byte_models.code_lengths(trees, texts) == pytest.approx(whole)
    assert whole[-2].tolist() == [0.0] * len(trees)
