"""Groups of near-duplicate documents by exact Jaccard similarity of word shingles: a grouped prefix join.

Two documents that are similar enough share one of their first few shingles,
whatever fixed order shingles are put in. Rare shingles come first here, so
passages that thousands of documents hold seldom bring two of them together.
Documents with the same first shingles and size are one group until a pair
of groups has passed the filters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.shared import stored
from ledgerlake.operators.graph import connected_components

WORDS = 5
#: Documents link from this many hundredths of shared shingles.
PERCENT = 80
#: Frequent shingles that are told apart in the order, at most. It changes the work, never the result.
FREQUENT = 1 << 20
SLOTS = 1 << 20


def shingles(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Hashes of a text's distinct runs of ``words`` words, ascending; a shorter text is one run."""
    found = (text or b"").lower().split()  # bytes: A-Z alone change, and words end at ASCII blanks
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    runs = np.full(len(found) - size + 1, size, np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k : len(found) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def _frequent_shingles(texts: DataFrame, words: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents hold, ascending, and their places from rare to frequent.

    Every document is counted, but a shingle met once in a batch isn't
    reported from there, which keeps the counts small.
    """

    def count(batches):
        for batch in batches:
            every = [shingles(text.as_py(), words) for text in batch.column(0)]
            keys, n = np.unique(np.concatenate(every) if every else np.zeros(0, np.uint64), return_counts=True)
            yield pa.record_batch([pa.array(keys[n > 1].view(np.int64)), pa.array(n[n > 1])], ["key", "n"])

    rows = texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    top = rows.orderBy(F.desc("n"), "key").limit(most).toArrow()
    keys, n = top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()
    place = np.empty(len(keys), np.int64)
    place[np.lexsort((keys, n))] = np.arange(len(keys))
    order = np.argsort(keys)
    return keys[order], place[order]


def _signatures(texts: DataFrame, frequent, words: int, percent: int) -> DataFrame:
    """Size, set and group of each document, and the first shingles that a partner must share one of.

    Within a batch only one document of a group lists them.
    """

    def sign(batches):
        known, places = frequent.value
        for batch in batches:
            rows, listed = [], set()
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = shingles(text.as_py(), words)
                at = np.searchsorted(known, own) if len(known) else np.zeros(len(own), np.int64)
                often = known[np.minimum(at, len(known) - 1)] == own if len(known) else np.zeros(len(own), bool)
                ordered = np.concatenate([own[~often], own[often][np.argsort(places[at[often]])]])
                first = ordered[: len(own) - -(-percent * len(own) // 100) + 1] if len(own) else own
                group = xxhash.xxh3_64_intdigest(np.append(first, np.uint64(len(own))).tobytes()) - (1 << 63)
                new = doc_id is not None and group not in listed
                rows.append((doc_id, len(own), int((~often).sum()), xxhash.xxh3_128_digest(own.tobytes()), group, first.view(np.int64) if new else []))
                listed |= {group} if new else set()
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()))
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            yield pa.record_batch(arrays, ["doc_id", "n", "rare", "set_id", "grp", "first"])

    return texts.mapInArrow(sign, "doc_id long, n long, rare long, set_id binary, grp long, first array<long>")


def _texts_by_set(texts: DataFrame, words: int) -> DataFrame:
    """Texts with the id of their shingle set, each set once a batch."""

    def name(batches):
        for batch in batches:
            ids = [xxhash.xxh3_128_digest(shingles(text.as_py(), words).tobytes()) for text in batch.column(0)]
            first = pa.array(sorted({set_id: row for row, set_id in reversed(list(enumerate(ids)))}.values()), pa.int64())
            yield pa.record_batch([pa.array(ids, pa.binary()).take(first), batch.column(0).take(first)], ["set_id", "text"])

    return texts.select("text").mapInArrow(name, "set_id binary, text binary")


def _similar(percent: int, words: int):
    @F.arrow_udf("boolean")
    def similar(text_a: pa.Array, text_b: pa.Array) -> pa.Array:
        found, last, b = [], None, None
        for left, right in zip(text_a, text_b, strict=True):
            a, right = shingles(left.as_py(), words), right.as_py()
            if right != last:  # copies of one text come in a row
                last, b = right, shingles(right, words)
            both = len(np.intersect1d(a, b, assume_unique=True))
            found.append((100 + percent) * both >= percent * (len(a) + len(b)))
        return pa.array(found, pa.bool_())

    return similar("text_a", "text_b")


def _texts_of(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Texts of the documents in doc_a and doc_b.

    Most others are sifted out where they are read: their ids hash to slots
    that no wanted id has. The slots are a table of SLOTS short rows at most.
    """
    wanted = pairs.select(F.col("doc_a").alias("doc_id")).union(pairs.select("doc_b")).distinct()
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot")
    sifted = texts.withColumn("slot", slot).join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi")
    return sifted.join(wanted, "doc_id", "left_semi")


def _shared(postings: DataFrame) -> DataFrame:
    """Postings of the keys that several groups hold, each with the most ordinary of these groups."""
    several = (F.min("grp") != F.max("grp")).alias("several")
    leaders = postings.groupBy("key").agg(F.min(F.struct("place", "grp")).alias("lead"), several)
    return postings.join(leaders.where("several").drop("several"), "key")


def _can_be_similar(percent: int) -> Column:
    """If a key is the first that two groups share, what follows it is all they can have in common."""
    common = F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos"))
    return (100 + percent) * common >= percent * (F.col("a.n") + F.col("b.n"))


def similar_documents(documents: DataFrame, percent: int = PERCENT, words: int = WORDS, frequent: int = FREQUENT) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` hundredths or more.

    Words end at ASCII white space and compare with A-Z as a-z. A text of
    fewer than ``words`` words is one shingle, one without words has none and
    links with nothing, like null text. Rows that share a doc_id are one
    document with several texts; a row without one links with nothing.

    Large groups of near copies are first compared with the most ordinary of
    them. Only what that leaves unlinked is compared with all the others, so
    no group is ever written out as all its pairs.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that
    links reach (its own, if none), for each row.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    order = spark.sparkContext.broadcast(_frequent_shingles(texts, words, frequent))
    signed = stored(_signatures(texts, order, words, percent), "signatures")
    known = signed.where("n > 0 AND doc_id IS NOT NULL")

    # One row per distinct set, named by its smallest doc_id; sets of one group differ in a few cases.
    sets = known.groupBy("set_id").agg(F.min("doc_id").alias("doc"), F.first("grp").alias("grp"))
    sets = stored(sets, "sets")
    several_sets = sets.groupBy("grp").count().where("count > 1").select("grp")
    mixed = several_sets.select(F.col("grp").alias("a"), F.col("grp").alias("b"))

    # A rare key has few holders, most of them one: its rows travel once, and are counted and joined where they arrive.
    place = F.shiftleft(F.col("pos").cast("long"), 32).bitwiseOR(F.col("n")).alias("place")
    postings = known.select("grp", "n", "rare", F.posexplode("first").alias("pos", "key"))
    rare, often = (postings.where(which).select("key", "grp", place) for which in ("pos < rare", "pos >= rare"))
    shared = _shared(rare.repartition("key")).union(_shared(often)).distinct()
    size, pos = (lambda c: F.col(c).bitwiseAND(F.lit((1 << 32) - 1))), (lambda c: F.shiftright(c, 32))
    lead = F.struct(pos("lead.place").alias("pos"), size("lead.place").alias("n"), F.col("lead.grp").alias("grp"))
    shared = stored(shared.select("key", "grp", size("place").alias("n"), pos("place").alias("pos"), lead.alias("lead")), "shared-shingles")

    def verified(pairs: DataFrame) -> DataFrame:
        """Pairs of groups (a, b) opened into their sets, with those that are similar."""
        sides = [sets.select(*(F.col(c).alias(f"{c}_{side}") for c in ("grp", "doc", "set_id"))) for side in "ab"]
        pairs = pairs.join(sides[0], F.col("a") == F.col("grp_a")).join(sides[1], F.col("b") == F.col("grp_b"))
        pairs = pairs.where("set_id_a != set_id_b AND (a != b OR doc_a <= doc_b)").drop("grp_a", "grp_b")
        pairs = stored(pairs, "pairs")
        named = _texts_by_set(_texts_of(texts, pairs), words)
        for side in "ab":
            pairs = pairs.join(named.select(F.col("set_id").alias(f"set_id_{side}"), F.col("text").alias(f"text_{side}")), f"set_id_{side}")
        return pairs.where(_similar(percent, words)).select("a", "b", "doc_a", "doc_b")

    a, b = shared.alias("a"), F.col("lead")
    to_lead = shared.select(F.struct("n", "pos").alias("a"), b.alias("b"), "grp").where(F.col("grp") != F.col("b.grp"))
    to_lead = to_lead.where(_can_be_similar(percent)).select(F.col("grp").alias("a"), F.col("b.grp").alias("b")).distinct()
    near_lead = stored(verified(to_lead), "links")
    settled = near_lead.select(F.col("a").alias("grp"), F.col("b").alias("leader")).distinct()
    settled = settled.join(several_sets, "grp", "left_anti")
    settled = settled.join(several_sets.withColumnRenamed("grp", "leader"), "leader", "left_anti")
    settled = shared.withColumn("leader", F.col("lead.grp")).join(settled, ["grp", "leader"], "left_semi").select("key", "grp")
    leading = shared.where("grp = lead.grp").select("key", "grp")
    rest = shared.join(settled.union(leading), ["key", "grp"], "left_anti")
    open_pairs = rest.alias("a").join(a.select("key", "grp", "n", "pos", "lead").alias("b"), "key")
    open_pairs = open_pairs.where((F.col("a.grp") != F.col("b.grp")) & (F.col("b.grp") != F.col("b.lead.grp")) & _can_be_similar(percent))
    ends = F.least("a.grp", "b.grp").alias("a"), F.greatest("a.grp", "b.grp").alias("b")
    links = near_lead.union(verified(open_pairs.select(*ends).distinct().union(mixed)))

    # A doc_id with several texts joins what they link to.
    named = signed.join(sets.select("set_id", "doc"), "set_id", "left")
    several = named.where("n > 0").groupBy("doc_id").agg(F.min("doc").alias("doc_a"), F.max("doc").alias("doc_b")).where("doc_a != doc_b")
    edges = links.select("doc_a", "doc_b").union(several.select("doc_a", "doc_b")).distinct()
    components = connected_components(edges, "doc_a", "doc_b")
    reached = named.join(components, named["doc"] == components["node"], "left")
    component = F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component", "doc")).otherwise(F.col("doc_id"))
    return reached.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
