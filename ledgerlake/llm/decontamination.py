"""Find passages of a benchmark in documents with an Aho-Corasick automaton."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shared import scratch_path, stored, worker_cache

WINDOW_WORDS = 13
#: Benchmark text per automaton, about. An automaton takes some 500 times as much memory.
PART_BYTES = 1 << 20
#: Windows of an item that stay together; a longer item is dealt out in slices.
SLICE_WINDOWS = 1 << 13
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: A-Z to a-z, digits and non-ASCII bytes as they are, all else to a blank.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
FOUND = "struct<n_words: long, n_hit: long, items: array<bigint>, spans: array<struct<start: long, end: long>>>"
HITS = "digest string, stretches array<struct<start: long, end: long>>, items array<long>"
STRETCH = pa.struct([("start", pa.int64()), ("end", pa.int64())])
FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())), ("spans", pa.list_(STRETCH))])


def _item_slices(benchmark: DataFrame, size: int) -> DataFrame:
    """item_id and words (parted by one blank) of each item, in slices that overlap so that no window is lost."""

    def cut(batches):
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = text.as_py().translate(NORMAL).split()
                for k in range(0, max(1, len(words) - size + 1) if words else 0, SLICE_WINDOWS):
                    rows.append((item, b" ".join(words[k : k + SLICE_WINDOWS + size - 1])))
            columns = zip(*rows, strict=True) if rows else ([], [])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary()), strict=True)], ["item_id", "words"])

    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).where("text IS NOT NULL")
    return rows.mapInArrow(cut, "item_id long, words binary").distinct()


def _automaton(slices: list[tuple[int | None, bytes]], size: int):
    """All windows of the slices; each knows its words and the items that hold it."""
    import ahocorasick

    windows: dict[str, set] = {}
    for item, text in slices:
        words = text.decode("latin-1").split(" ")
        for k in range(max(1, len(words) - size + 1)):
            windows.setdefault(f" {' '.join(words[k : k + size])} ", set()).add(item)
    automaton = ahocorasick.Automaton()
    for window, held_by in windows.items():
        automaton.add_word(window, (len(window), window.count(" ") - 1, held_by))
    automaton.make_automaton()
    return automaton if windows else None


def _matches(automaton, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
    """Stretches of hit words (first, behind the last), in order and apart, and the items found."""
    text = f" {b' '.join(words).decode('latin-1')} "
    stretches, items, at, word = [], set(), 0, 0
    for end, (length, size, held_by) in automaton.iter(text) if automaton and words else ():
        last = word + text.count(" ", at, end)  # words before this blank
        at, word = end, last
        stretches.append((last - size, last))
        items |= held_by
    return _merged(stretches), items


def _merged(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(stretches):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], b))
        else:
            merged.append((a, b))
    return merged


def _finding(normal: bytes, n_words: int, stretches: list[tuple[int, int]], items: set) -> dict:
    places = [m.span() for m in WORD.finditer(normal)] if stretches else []
    spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in stretches]
    return {"n_words": n_words, "n_hit": sum(b - a for a, b in stretches), "items": sorted(items - {None}), "spans": spans}


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Mark words of documents that lie in a run of ``window_words`` words of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, compared with
    A-Z as a-z. An item of fewer words must occur whole; one without words
    never does.

    A benchmark of more than ``part_bytes`` is searched for part by part, each
    in a pass over the documents, so its size is bounded by no one's memory.

    Returns the rows and columns of ``documents`` with a struct column
    ``contamination`` (replaced if there): n_words, n_hit, items (ids found,
    ascending; null ids are left out) and spans (start and end of each hit
    stretch, in UTF-8 bytes of the original text). Null text has no words.
    """
    spark, documents = documents.sparkSession, documents.drop("contamination")
    slices = stored(_item_slices(benchmark, window_words), "benchmark-slices")
    parts = -(-(slices.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // part_bytes)
    text, cache = F.col("text").cast("binary"), worker_cache(spark)

    def search(part: int):
        """A function from a list of words to their matches in one part of the benchmark."""
        chosen = slices.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(max(parts, 1))) == part)
        shared = spark.sparkContext.broadcast([(row.item_id, bytes(row.words)) for row in chosen.collect()])

        def matches(words: list[bytes]):
            if part not in cache.value:  # a worker builds each automaton once and holds one at a time
                cache.value.clear()
                cache.value[part] = _automaton(shared.value, window_words)
            return _matches(cache.value[part], words)

        return matches

    if parts <= 1:
        matches = search(0)

        def scan(texts: pa.Array) -> pa.Array:
            found = []
            for value in texts:
                normal = (value.as_py() or b"").translate(NORMAL)
                words = normal.split()
                found.append(_finding(normal, len(words), *matches(words)))
            return pa.array(found, FOUND_TYPE)

        return documents.withColumn("contamination", F.arrow_udf(scan, FOUND)(text))

    # What is found depends on the text alone, so texts are known by their digest, and copies count once.
    texts = documents.where("text IS NOT NULL").select(F.sha2(text, 256).alias("digest"), text.alias("text"))
    folder = scratch_path(spark, "benchmark-hits")
    for part in range(parts):
        _hits(texts, search(part)).write.parquet(f"{folder}/part={part}")
    lists = [F.flatten(F.collect_list(name)).alias(name) for name in ("stretches", "items")]
    found = spark.read.schema(HITS).parquet(folder).groupBy("digest").agg(*lists)

    def describe(texts: pa.Array, stretches: pa.Array, items: pa.Array) -> pa.Array:
        found = []
        for value, places, ids in zip(texts, stretches.to_pylist(), items.to_pylist(), strict=True):
            normal = (value.as_py() or b"").translate(NORMAL)
            merged = _merged([(place["start"], place["end"]) for place in places or ()])
            found.append(_finding(normal, len(normal.split()), merged, set(ids or ())))
        return pa.array(found, FOUND_TYPE)

    rows = documents.select(F.struct("*").alias("row"), text.alias("text"), F.sha2(text, 256).alias("digest")).join(found, "digest", "left")
    return rows.select("row.*", F.arrow_udf(describe, FOUND)("text", "stretches", "items").alias("contamination"))


def _hits(texts: DataFrame, matches) -> DataFrame:
    """digest, stretches and items of each distinct text in which something is found."""

    def scan(batches):
        for batch in batches:
            found = {}
            for digest, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if digest not in found:
                    found[digest] = matches(value.as_py().translate(NORMAL).split())
            rows = [(digest, stretches, list(items)) for digest, (stretches, items) in found.items() if stretches]
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            kinds = (pa.string(), pa.list_(STRETCH), pa.list_(pa.int64()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["digest", "stretches", "items"])

    return texts.mapInArrow(scan, HITS).dropDuplicates(["digest"])


def is_contaminated(n_words, n_hit):
    """At least a twentieth of the words, and one at all, come from the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_digest(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 and contaminated for every document."""
    found = find_contamination(documents.select("doc_id", "text"), benchmark).select("doc_id", "contamination.*")
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
    )
