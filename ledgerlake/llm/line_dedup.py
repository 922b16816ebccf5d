"""Remove lines that earlier documents already hold, batch by batch.

The index is a set of runs: tables of line hashes, bucketed and sorted by
hash. A batch is merged against every run without moving the runs, then adds
one run of the lines it saw first. When a level holds ``fan_in`` runs they are
merged into one run of the next level, so a batch meets few runs however many
came before it.
"""

from __future__ import annotations

import uuid
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.shared import scratch_path, stored

MIN_CODE_POINTS = 10
BLANKS = b" \t\n\x0b\x0c\r"
LINES = "line binary, doc_id long"


def line_key(line: bytes) -> bytes | None:
    """The hash that equal lines share (blanks at both ends and A-Z against a-z don't count); None for short lines."""
    line = line.strip(BLANKS).lower()  # bytes: lower() changes A-Z alone
    if len(line) < 4 * MIN_CODE_POINTS and len(line.decode("utf-8", "replace")) < MIN_CODE_POINTS:
        return None
    return xxhash.xxh3_128_digest(line)


def document_lines(documents: DataFrame) -> DataFrame:
    """One row per document and distinct line worth comparing."""

    def split(batches):
        for batch in batches:
            keys, owners = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = {line_key(line) for line in (text.as_py() or b"").split(b"\n")} - {None}
                keys += found
                owners += [doc_id] * len(found)
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(owners, pa.int64())], ["line", "doc_id"])

    docs = documents.where("doc_id IS NOT NULL")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(split, LINES)


class LineIndex:
    """Lines of all batches so far, in levels of sorted runs."""

    def __init__(self, spark: SparkSession, buckets: int | None = None, fan_in: int = 3):
        self.spark, self.fan_in = spark, fan_in
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        spread = lines.repartition(self.buckets, "line")
        writer = spread.write.bucketBy(self.buckets, "line").sortBy("line")
        writer.option("path", scratch_path(self.spark, "line-run")).saveAsTable(name)
        return name

    def _add(self, run: str, level: int = 0) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._add(self._write(reduce(DataFrame.union, map(self.spark.table, full))), level + 1)
            for old in full:
                self.spark.sql(f"DROP TABLE {old}")

    def add(self, documents: DataFrame) -> DataFrame:
        """Add a batch; returns its (line, doc_id) pairs that an earlier batch or a smaller doc_id of this one holds."""
        lines = stored(document_lines(documents), "lines")
        first = lines.groupBy("line").agg(F.min("doc_id").alias("doc_id"))
        for run in (run for level in self.levels for run in level):
            first = first.join(self.spark.table(run).select("line"), "line", "left_anti")
        run = self._write(first)
        repeated = stored(lines.join(self.spark.table(run), ["line", "doc_id"], "left_anti"), "repeated")
        self._add(run)
        return repeated

    def close(self) -> None:
        """Forget the runs."""
        for level in self.levels:
            for run in level:
                self.spark.sql(f"DROP TABLE {run}")
        self.levels = []


def _without(text: pa.Array, dropped: pa.Array) -> pa.Array:
    """Each text without its dropped lines, and how many lines it had and lost."""
    texts, counts, cuts = [], [], []
    for value, keys in zip(text, dropped, strict=True):
        lines = (value.as_py() or b"").split(b"\n")
        gone = set(keys.as_py() or ())
        kept = [line for line in lines if line_key(line) not in gone] if gone else lines
        texts.append(b"\n".join(kept))
        counts.append(len(lines))
        cuts.append(len(lines) - len(kept))
    columns = [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(cuts, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])


def dedup_lines(documents: DataFrame, batches: int = 4) -> DataFrame:
    """Keep each repeated line only in the document of smallest doc_id that holds it.

    Lines are compared without the blanks at their ends and with A-Z as a-z;
    lines of fewer than 10 code points always stay. Documents go through the
    index in ``batches`` ascending ranges of doc_id.

    Returns the rows and columns given, with ``text`` cut down and n_lines
    (before) and n_dropped added; columns of those names are replaced. Null
    text counts as one empty line and comes back empty. Rows that share a
    doc_id are one document here; a row without one takes no part and keeps
    its lines.
    """
    spark = documents.sparkSession
    steps = [k / batches for k in range(1, batches)]
    edges = documents.agg(F.percentile_approx(F.col("doc_id").cast("long"), F.array(*map(F.lit, steps)))).first()[0] if steps else []
    edges = sorted(set(edges or []))
    index, repeated = LineIndex(spark), []
    for low, high in zip([None, *edges], [*edges, None], strict=True):
        batch = documents if low is None else documents.where(F.col("doc_id") > low)
        repeated.append(index.add(batch if high is None else batch.where(F.col("doc_id") <= high)))
    index.close()
    drops = reduce(DataFrame.union, repeated).groupBy("doc_id").agg(F.collect_list("line").alias("_lines"))
    drops = drops.withColumnRenamed("doc_id", "_owner")
    joined = documents.join(drops, documents["doc_id"] == drops["_owner"], "left")
    without = F.arrow_udf(_without, "struct<text: string, n_lines: long, n_dropped: long>")
    cut = joined.withColumn("_cut", without(documents["text"].cast("binary"), F.col("_lines")))
    added = {name: F.col(f"_cut.{name}") for name in ("text", "n_lines", "n_dropped")}
    return cut.withColumns(added).drop("_cut", "_owner", "_lines")


def line_dedup_digest(documents: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_dropped and kept_sha256 (of the lines that stay) for every document."""
    kept = dedup_lines(documents.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
