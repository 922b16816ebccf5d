"""How differently the sources of each language use its terms: an index built in one pass, in blocks.

Each task indexes documents in memory and passes the index on, sorted by term,
whenever it has grown to its limit. Spark deals these runs into shards by term
and merges them in order. All arithmetic is on integers, so the figures don't
depend on how the work was split.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.shared import stored
from ledgerlake.llm.words import LETTERS, folded, word_lists

#: Documents of a language that must hold a term for it to count.
MIN_DOCUMENTS = 10
#: Postings that a task holds before it passes a run on.
BLOCK = 1_000_000
#: Documents whose words are numbered together.
AT_ONCE = 2_500
TOP_TERMS = 10
#: Shares are in billionths.
UNIT = 3
KEYS = ("lang", "term", "source")


def _merged(postings: pa.Table) -> pa.Table:
    """One posting per language, term and source, in their order."""
    total = postings.group_by(list(KEYS)).aggregate([("n", "sum"), ("docs", "sum")])
    return total.rename_columns([*KEYS, "n", "docs"]).sort_by([(k, "ascending") for k in KEYS])


def _runs(block: int):
    def index(batches):
        held, size = [], 0
        for batch in (b.slice(k, AT_ONCE) for b in batches for k in range(0, b.num_rows, AT_ONCE)):
            known, place, owner = word_lists(folded(batch.column("text"), LETTERS))
            if not len(place):
                continue
            # Terms are numbers until each group of documents has added up its own.
            lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            in_document, n = np.unique(owner * len(known) + place, return_counts=True)
            row, term = np.divmod(in_document, len(known))
            posting, at = np.unique(group[row] * len(known) + term, return_inverse=True)
            group, term = np.divmod(posting, len(known))
            lang_place, source_place = np.divmod(group, len(source.dictionary))
            columns = [lang.dictionary.take(pa.array(lang_place)), known.take(pa.array(term)), source.dictionary.take(pa.array(source_place))]
            counts = (pa.array(np.bincount(at, weights).astype(np.int64)) for weights in (n, None))
            held.append(pa.table([*columns, *counts], [*KEYS, "n", "docs"]))
            size += held[-1].num_rows
            if size >= block:
                held = [_merged(pa.concat_tables(held))]
                size = held[0].num_rows
            if size >= block / 2 and len(held) == 1:
                yield from held.pop().to_batches()
                size = 0
        if held:
            yield from _merged(pa.concat_tables(held)).to_batches()

    return index


def _frequencies(min_documents: int):
    """One row per language and term from postings in order: its sources and their counts."""

    def whole_terms(batches):
        """Tables that end where a term ends."""
        rest = []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            last = pc.and_(pc.equal(table["lang"], table["lang"][-1]), pc.equal(table["term"], table["term"][-1])) if len(table) else None
            start = pc.index(last, True).as_py() if len(table) else 0
            before = rest[-1] if rest else None
            if start or before is not None and len(table) and (before["lang"][-1], before["term"][-1]) != (table["lang"][0], table["term"][0]):
                yield pa.concat_tables([*rest, table[:start]])
                rest = []
            rest.append(table[start:])
        if rest:
            yield pa.concat_tables(rest)

    def merge(batches):
        for table in whole_terms(batches):
            table = _merged(table)
            if not len(table):
                continue
            lang, term = (table[c].combine_chunks() for c in ("lang", "term"))
            new = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.flatnonzero(new) + 1])
            ends = pa.array(np.append(starts, len(table)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, table[c].combine_chunks()) for c in ("source", "n")]
            known = np.add.reduceat(table["docs"].to_numpy(), starts) >= min_documents
            yield pa.record_batch([lang.take(pa.array(starts)), term.take(pa.array(starts)), *lists], ["lang", "term", "sources", "counts"]).filter(pa.array(known))

    return merge


def share(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """One more than the billionths that (count + 2) is of ``total``, rounded down; no step exceeds 64 bits."""
    rest, parts = np.asarray(count, np.int64) + 2, 0
    for _ in range(UNIT):
        more, rest = np.divmod(rest * 1000, np.maximum(total, 1))
        parts = parts * 1000 + more
    return parts + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(languages: dict, top: int):
    """Each task's part of the sums over pairs of sources, and its best terms of each source.

    ``languages`` has for each its sources, their totals and its own.
    """

    def compare(batches):
        sums = {lang: np.zeros((len(sources), len(sources)), np.int64) for lang, (sources, _, _) in languages.items()}
        best = defaultdict(list)
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                sources, totals, all_total = languages[lang]
                place = {s: k for k, s in enumerate(sources)}
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                unseen = divergence(share(0, totals)[:, None], share(0, totals)[None, :])
                step = max(1, 4_000_000 // len(sources))
                for part in (rows.slice(k, step) for k in range(0, rows.num_rows, step)):
                    lists = part.column("sources")
                    found = lists.flatten().dictionary_encode()
                    column = np.array([place[s] for s in found.dictionary.to_pylist()])[found.indices.to_numpy()]
                    counts = np.zeros((part.num_rows, len(sources)), np.int64)
                    counts[np.repeat(np.arange(part.num_rows), pc.list_value_length(lists).to_numpy()), column] = part.column("counts").flatten().to_numpy()
                    shares, overall = share(counts, totals[None, :]), share(counts.sum(1), all_total)
                    terms = part.column("term")
                    for k, source in enumerate(sources):
                        held = np.flatnonzero(counts[:, k])
                        # A term that both sources hold is seen twice here and counts once.
                        once = (counts[held] == 0) | (np.arange(len(sources)) > k)
                        more = ((divergence(shares[held, k, None], shares[held]) - unseen[k]) * once).sum(0)
                        more[k] = 0
                        sums[lang][k] += more
                        sums[lang][:, k] += more
                        p, q = shares[held, k], overall[held]
                        value, held = divergence(p, q)[p > q], held[p > q]
                        if len(value) > top:
                            near = value >= np.partition(value, -top)[-top]
                            value, held = value[near], held[near]
                        best[lang, source] += zip((-value).tolist(), terms.take(pa.array(held)).to_pylist(), strict=True)
                        best[lang, source] = sorted(best[lang, source], key=lambda x: (x[0], x[1].encode()))[:top]
        rows = [(lang, source, "term", term, -value) for (lang, source), terms in best.items() for value, term in terms]
        for lang, (sources, _, _) in languages.items():
            rows += [(lang, a, "pair", b, int(sums[lang][i, j])) for i, a in enumerate(sources) for j, b in enumerate(sources) if sums[lang][i, j]]
        columns = list(zip(*rows, strict=True)) or [()] * 5
        yield pa.record_batch([*(pa.array(c, pa.string()) for c in columns[:4]), pa.array(columns[4], pa.int64())], ["lang", "source", "part", "item", "value"])

    return compare


def source_divergence(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS, block: int = BLOCK) -> DataFrame:
    """Compare the sources of each language by how often they use its terms.

    Terms are runs of letters, with A-Z as a-z; characters beyond ASCII count as
    letters. A language keeps the terms that at least ``min_documents`` of its documents
    hold. A source's share of a term is smoothed by two more occurrences of each.

    Returns lang, source, part, item, value and rank. Part ``pair``: how far the source
    is from each other source of the language, over all terms. Part ``term``: the ``top``
    terms that it uses more than the language as a whole, by how much they set it apart.
    Ranks go by value, then by item. Null text, lang and source are empty; a source
    without terms is compared as well. Repeated rows count as documents of their own.

    What is sent to all tasks is one total per source and language. The result has a
    row per pair of them, so this is its square root.
    """
    docs = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    runs = docs.mapInArrow(_runs(block), "lang string, term string, source string, n long, docs long")
    in_order = runs.repartition("lang", "term").sortWithinPartitions(*KEYS)
    terms = stored(in_order.mapInArrow(_frequencies(min_documents), "lang string, term string, sources array<string>, counts array<long>"), "term-frequencies")

    counts = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x")).groupBy("lang", F.col("x.sources").alias("source")).agg(F.sum("x.counts").alias("n"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(counts, ["lang", "source"], "left").join(sizes, "lang", "left").fillna(0)
    groups = stored(groups.withColumn("total", F.col("n") + 2 * F.col("terms")), "sources")
    by_lang = defaultdict(list)
    for r in groups.orderBy("lang", "source").collect():
        by_lang[r.lang].append(r)
    languages = {
        lang: ([r.source for r in rows], np.array([r.total for r in rows], np.int64), sum(r.n for r in rows) + 2 * rows[0].terms)
        for lang, rows in by_lang.items()
    }
    # As if no source held any term; the tasks add what the terms change.
    unseen = groups.select("lang", "source", "terms", F.expr(f"1 + 2 * {1000**UNIT} div greatest(total, 1)").alias("p"))
    pairs = unseen.join(unseen.select("lang", F.col("source").alias("item"), F.col("p").alias("q")), "lang").where("source <> item")
    base = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.expr("terms * ((p - q) * (p - q) div (p + q))").alias("value"))
    changes = terms.mapInArrow(_compare(languages, top), "lang string, source string, part string, item string, value long")
    values = base.union(changes).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))
