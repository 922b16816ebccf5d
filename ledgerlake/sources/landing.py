"""Landing-area sources: file listings, ZIP expansion and upload reconciliation.

The landing area is read with Spark's ``binaryFile`` source (or any frame
of that shape: ``path``, ``modificationTime``, ``length``, ``content``).
Listing reads only the metadata columns, so file bytes are never loaded;
expansion runs on the executors, one archive per row, in parallel across
archives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPANDED_SCHEMA = "archive string, member string, size bigint, content binary, problem string"



def landing_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """The files of a landing folder as ``binaryFile`` rows."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)


def file_manifest(files: DataFrame) -> DataFrame:
    """``(path, name, size, modified)`` per landed file; the bytes are not read."""
    return files.select(
        F.col("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("name"),
        F.col("length").cast("bigint").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
    )


def _expander(batch_bytes: int):
    """The per-batch expansion function, self-contained so it ships to Python
    workers by value (workers need nothing from this package installed)."""

    def expand(batches):
        import io
        import zipfile

        import pandas as pd

        def unsafe(name):
            return name.startswith("/") or ".." in name.split("/")

        def checked(content):
            """The archive and its files, once every safe one has been read to its end without keeping it."""
            archive = zipfile.ZipFile(io.BytesIO(content))
            files = [info for info in archive.infolist() if not info.is_dir()]
            for info in files:
                if not unsafe(info.filename):
                    with archive.open(info) as member:
                        while member.read(1 << 20):
                            pass
            return archive, files

        def members(path, content):
            try:
                archive, files = checked(content)
            except Exception as exc:  # any failure to read the archive quarantines all of it
                yield path, None, None, None, f"unreadable archive: {type(exc).__name__}"
                return
            for info in files:
                if unsafe(info.filename):
                    yield path, info.filename, None, None, "unsafe member name"
                else:
                    yield path, info.filename, info.file_size, archive.read(info), None

        def frame(rows):
            out = pd.DataFrame(rows, columns=["archive", "member", "size", "content", "problem"])
            out["size"] = out["size"].astype("Int64")
            return out

        for batch in batches:
            rows, held = [], 0
            for path, content in zip(batch["path"], batch["content"]):
                for row in members(path, bytes(content) if content is not None else b""):
                    rows.append(row)
                    held += row[2] or 0
                    if held >= batch_bytes:
                        yield frame(rows)
                        rows, held = [], 0
            yield frame(rows)

    return expand


def expand_archives(files: DataFrame, batch_bytes: int = 64 << 20) -> DataFrame:
    """Every member of every ZIP, plus one row per problem.

    Members are ``(archive, member, size, content)`` with ``problem``
    NULL. An unreadable or truncated archive gives a single row with a
    problem and no members; an unsafe member name gives a problem row for
    that member. Folder entries give nothing. A task passes members on as
    soon as it holds ``batch_bytes`` of them, so beside the packed archives
    it keeps no more than that and one member.
    """
    return files.select("path", "content").mapInPandas(_expander(batch_bytes), EXPANDED_SCHEMA)


MEMBER_FILES_SCHEMA = "archive string, member string, size bigint, file string"


def _writer(target: str):
    """The per-batch member writer, self-contained so it ships to Python workers by value.

    A member lands at ``<target>/<archive file name>-<hash>/<member path>``:
    names were checked to be relative without '..' segments, so the path
    stays inside ``target``, and two archives with the same file name in
    different folders are told apart by a short hash of the archive path.
    """

    def write(batches):
        import hashlib
        import posixpath

        import pandas as pd
        from pyarrow import fs

        def place(base, archive, member):
            stem = posixpath.basename(archive.rstrip("/")) or "archive"
            tag = hashlib.sha1(archive.encode("utf-8")).hexdigest()[:8]
            return posixpath.join(base.rstrip("/"), f"{stem}-{tag}", member)

        # Hadoop says s3a:// where pyarrow says s3://.
        filesystem, root = fs.FileSystem.from_uri("s3" + target[3:] if target.startswith("s3a:") else target)
        for batch in batches:
            out = []
            for archive, member, content in zip(batch["archive"], batch["member"], batch["content"]):
                path = place(root, archive, member)
                filesystem.create_dir(posixpath.dirname(path), recursive=True)
                data = bytes(content) if content is not None else b""
                with filesystem.open_output_stream(path) as f:
                    f.write(data)
                out.append((archive, member, len(data), place(target, archive, member)))
            yield pd.DataFrame(out, columns=["archive", "member", "size", "file"])

    return write


def write_member_files(members: DataFrame, target: str) -> DataFrame:
    """Write each member as a file under ``target`` (a URI on shared storage).

    Executors write through ``pyarrow.fs``, which speaks local paths, HDFS
    and object stores; rewriting a member replaces its file, so a rerun or
    a retried task leaves one copy. The files are then ordinary landing
    files for :func:`ledgerlake.sources.files.extract_scan`.
    """
    return members.select("archive", "member", "content").mapInPandas(
        _writer(target), MEMBER_FILES_SCHEMA
    )


def archive_members(expanded: DataFrame) -> DataFrame:
    return expanded.filter(F.col("problem").isNull()).select("archive", "member", "size", "content")


def quarantine(expanded: DataFrame) -> DataFrame:
    return expanded.filter(F.col("problem").isNotNull()).select("archive", "member", "problem")


def manifest_reconcile(listings: DataFrame, source: str = "landing", target: str = "uploaded") -> DataFrame:
    """Mark each path matched, missing, unexpected or different in size.

    Sizes are compared as sets: a path is matched when both listings hold
    exactly the same sizes for it. Everything is aggregation on the path,
    without collecting any path's sizes into a list.
    """
    sides = listings.filter(F.col("listing").isin(source, target)).select(
        "path", "size", (F.col("listing") == source).alias("src")
    ).distinct()
    per_size = sides.groupBy("path", "size").agg(
        F.max("src").alias("in_src"), F.max(~F.col("src")).alias("in_dst")
    )
    per_path = per_size.groupBy("path").agg(
        F.max(F.when(F.col("in_src"), F.col("size"))).alias("landed_size"),
        F.max(F.when(F.col("in_dst"), F.col("size"))).alias("uploaded_size"),
        F.max("in_src").alias("any_src"),
        F.max("in_dst").alias("any_dst"),
        F.count_if(F.col("in_src") != F.col("in_dst")).alias("one_sided"),
    )
    status = (
        F.when(~F.col("any_dst"), F.lit("missing"))
        .when(~F.col("any_src"), F.lit("unexpected"))
        .when(F.col("one_sided") == 0, F.lit("matched"))
        .otherwise(F.lit("different"))
    )
    return per_path.select("path", status.alias("status"), "landed_size", "uploaded_size")


def reconcile_summary(reconciled: DataFrame) -> DataFrame:
    """Paths per status."""
    return reconciled.groupBy("status").agg(F.count(F.lit(1)).alias("files"))


# Reference SQL (DuckDB dialect) over the landing tables, used by the tests.

LANDING_MANIFEST_SQL = """
SELECT path, string_split(path, '/')[-1] AS name, length AS size,
       CAST(modificationTime AS TIMESTAMP) AS modified
FROM landed_archives
"""

LANDING_RECONCILE_SQL = """
WITH sides AS (SELECT DISTINCT path, size, listing = 'landing' AS src FROM file_listings
               WHERE listing IN ('landing', 'uploaded')),
per_size AS (SELECT path, size, bool_or(src) AS in_src, bool_or(NOT src) AS in_dst
             FROM sides GROUP BY path, size)
SELECT path,
       CASE WHEN NOT bool_or(in_dst) THEN 'missing' WHEN NOT bool_or(in_src) THEN 'unexpected'
            WHEN count_if(in_src <> in_dst) = 0 THEN 'matched' ELSE 'different' END AS status,
       max(CASE WHEN in_src THEN size END) AS landed_size,
       max(CASE WHEN in_dst THEN size END) AS uploaded_size
FROM per_size GROUP BY path
"""

LANDING_RECONCILE_SUMMARY_SQL = f"SELECT status, count(*) AS files FROM ({LANDING_RECONCILE_SQL}) GROUP BY status"
