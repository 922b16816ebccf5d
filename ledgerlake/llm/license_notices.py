"""Find short licence notices in texts, also misspelt ones.

A notice with up to k edits still holds one of its k + 1 pieces unchanged. One pass
finds all such pieces; around each of them the notice is looked for with at most k
edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import folded

#: Phrases of licences by the label that they give: lower-case words with one space between them.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "licensed under cc by": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
#: Letters of a notice for each edit that it may have.
LETTERS_PER_EDIT = 10

FOUND = "array<struct<label: string, notice: string, edits: int, word: long, start: long, end: long>>"


@cache
def _search(notices: tuple[str, ...]) -> tuple[ahocorasick.Automaton, dict]:
    """An automaton of all notices' pieces, and each notice's edits and pattern."""
    pieces, patterns = {}, {}
    for notice in notices:
        edits = len(notice) // LETTERS_PER_EDIT
        for k in range(edits + 1):
            low, high = (len(notice) * x // (edits + 1) for x in (k, k + 1))
            pieces.setdefault(notice[low:high], []).append((notice, high))
        # The first letter stands: "omit license" names no licence.
        rest = f"{regex.escape(notice[0])}(?:{regex.escape(notice[1:])}){{e<={edits}}}"
        patterns[notice] = edits, regex.compile(rf"(?<![^ ]){rest}(?![^ ])", regex.BESTMATCH)
    automaton = ahocorasick.Automaton()
    for piece, places in pieces.items():
        automaton.add_word(piece, places)
    automaton.make_automaton()
    return automaton, patterns


def _whole(text: str, start: int, end: int) -> bool:
    return text[start - 1 : start] in ("", " ") and text[end : end + 1] in ("", " ")


def notices_in(text: str, notices: tuple[str, ...]) -> Iterator[tuple[str, int, int, int]]:
    """notice, edits, start and end of every notice in a text of words with one space between them.

    Notices as they should be are all found, overlapping or not. Misspelt ones are left
    out where they overlap another find of the same notice with fewer edits.
    """
    automaton, patterns = _search(notices)
    exact, near = {}, {}
    for last, places in automaton.iter(text):
        for notice, high in places:
            start = last + 1 - high
            end = start + len(notice)
            if start >= 0 and text.startswith(notice, start) and _whole(text, start, end):
                exact.setdefault(notice, {})[start] = end
                continue
            edits, pattern = patterns[notice]
            after = text.find(" ", min(end + edits, len(text)))
            found = pattern.search(text, max(0, start - edits), after if after >= 0 else len(text))
            if found and sum(found.fuzzy_counts):
                near.setdefault(notice, set()).add((sum(found.fuzzy_counts), found.start(), found.end()))
    for notice, starts in exact.items():
        yield from ((notice, 0, start, end) for start, end in starts.items())
    for notice, finds in near.items():
        taken = list(exact.get(notice, {}).items())
        for edits, start, end in sorted(finds):
            if all(end <= low or start >= high for low, high in taken):
                taken.append((start, end))
                yield notice, edits, start, end


def _scan(notices: dict[str, str]):
    phrases = tuple(notices)

    def scan(text: pa.Array) -> pa.Array:
        n_words, rows = [], []
        for clean in folded(text).cast(pa.large_binary()).to_pylist():
            words = clean.split()
            n_words.append(len(words))
            words = b" ".join(words).decode()
            finds = sorted((start, end, edits, notice) for notice, edits, start, end in notices_in(words, phrases))
            spans = [m.span() for m in regex.finditer("[^ ]+", clean.decode())] if finds else []
            rows.append([])
            for start, end, edits, notice in finds:
                first = words.count(" ", 0, start)
                last = first + words.count(" ", start, end)
                rows[-1].append({"label": notices[notice], "notice": notice, "edits": edits, "word": first, "start": spans[first][0], "end": spans[last][1]})
        kind = pa.struct([("label", pa.string()), ("notice", pa.string()), ("edits", pa.int32()), ("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(rows, pa.list_(kind))], ["n_words", "notices"])

    return F.arrow_udf(scan, f"struct<n_words: long, notices: {FOUND}>")


def find_notices(documents: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Look for licence notices in every whole text.

    ``notices`` maps phrases to labels; by default the common open licences. A word is a
    run of a-z, digits and characters beyond ASCII, with A-Z as a-z; what stands between
    words doesn't matter. A phrase may have an edit for each ten of its letters, but not
    in the first one.

    Returns the rows and columns of ``documents`` with n_words and notices, an array in
    order of place: label, notice (the phrase), edits, word (of its start, from 0), start
    and end (characters of the text). Columns of those names are replaced. Null or empty
    text has no words and no notices.
    """
    found = documents.withColumn("_found", _scan(notices or NOTICES)(F.col("text").cast("string")))
    return found.withColumns({"n_words": F.col("_found.n_words"), "notices": F.col("_found.notices")}).drop("_found")


def license_digest(documents: DataFrame, base: tuple[str, ...] = ("mit license", "apache license", "general public license")) -> DataFrame:
    """What each document says about its licence, in short.

    Returns doc_id, n_words, n_base (places where a ``base`` phrase stands as it should be),
    first_word and last_word (the first and last of these; null if there are none),
    base_labels and labels (distinct, in order, with commas between them; empty if there are none)
    and score: how much of the best find is as it should be, 0 without any.
    """
    found = find_notices(documents.select("doc_id", "text"))
    places = F.filter("notices", lambda x: (x["edits"] == 0) & x["notice"].isin(*base))
    labels = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda x: x["label"]))), ",")
    right = F.transform("notices", lambda x: 1 - x["edits"] / F.char_length(x["notice"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(F.transform(places, lambda x: x["word"])).alias("first_word"),
        F.array_max(F.transform(places, lambda x: x["word"])).alias("last_word"),
        labels(places).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(right), F.lit(0.0)).alias("score"),
    )
