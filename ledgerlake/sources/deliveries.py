"""Delivered extracts: ZIP archives whose members are the bank's CSV and JSON extracts.

An archive is unpacked and read in the task that holds it, record by record, so
a member never lies in memory whole. Fields leave Python as text; Spark casts
them to the columns' types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.sources.files import POSITION

#: Stands in ``table_name`` for archives that could not be read.
UNREADABLE = "unreadable_archives"


@dataclass(frozen=True)
class Extract:
    """A member, the columns of the raw table it loads into, and the column its control total sums."""

    member: str
    columns: str
    control: str | None = None

    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


_LOAN_COLUMNS = """
    Loan_ID string, Customer_Id bigint, Loan_Status string, Current_Loan_Amount bigint, Term string,
    Annual_Income double, Years_in_current_job string, Home_Ownership string, Purpose string, Monthly_Debt double,
    Years_of_Credit_History double, Months_since_last_delinquent bigint, Number_of_Open_Accounts bigint,
    Current_Credit_Balance bigint, Loan_Sanctioned_Date string"""

EXTRACTS = {
    "accounts_raw": Extract(
        "accounts.csv",
        """AccountId bigint, CustomerId bigint, AccountType string, Branch_Id bigint, Account_Created string,
        Last_KYC_Updated timestamp_ntz, Balance double, Account_Status string""",
        "Balance",
    ),
    "branches_raw": Extract(
        "branches.csv", "BranchId bigint, Bank_City string, Branch_Name string, Branch_State string, Opened_On date"
    ),
    "customers_raw": Extract(
        "customers.csv",
        """Customer_Id bigint, Customer_Name string, Customer_Phone string, Email string, DOB date, Address string,
        City string""",
    ),
    "transactions_raw": Extract(
        "transactions.csv",
        """Transaction_Id bigint, AccountId bigint, Transaction_Date timestamp_ntz, Amount double,
        Transaction_Type string, Channel string, Counterparty_AccountId bigint, Description string, Status string,
        Ingested_At timestamp_ntz""",
        "Amount",
    ),
    "loans_raw": Extract("loans_partition_1.csv", _LOAN_COLUMNS, "Current_Loan_Amount"),
    "credits_raw": Extract(
        "credit.json", "Customer_Id bigint, Credit_Score bigint, Score_Date date, Bureau string", "Credit_Score"
    ),
}


def _reader(members: dict[str, tuple[str, list[str]]]):
    """The per-batch archive reader, self-contained so it ships to Python workers by value."""

    def read(batches):
        import csv
        import io
        import itertools
        import json
        import re
        import zipfile

        import pyarrow as pa
        from pyarrow import csv as arrow_csv

        text = pa.string()
        kinds = {table: pa.struct([(c, text) for c in columns]) for table, columns in members.values()}

        def csv_batches(file):
            names = next(csv.reader([file.readline().decode("utf-8-sig")]), [])
            if not names or not file.peek(1):
                return
            # An empty field is NULL, a quoted empty one is empty text.
            convert = arrow_csv.ConvertOptions(
                column_types=dict.fromkeys(names, text),
                null_values=[""],
                strings_can_be_null=True,
                quoted_strings_can_be_null=False,
            )
            yield from arrow_csv.open_csv(
                file,
                arrow_csv.ReadOptions(column_names=names),
                arrow_csv.ParseOptions(newlines_in_values=True),
                convert,
            )

        def json_objects(file):
            """The objects of one array, decoded as their text comes in."""
            between, decode = re.compile(r"[\s,\[\]]*"), json.JSONDecoder().raw_decode
            chunks, held = io.TextIOWrapper(file, "utf-8-sig"), ""
            while chunk := chunks.read(1 << 20):
                held, at = held + chunk, 0
                while True:
                    at = between.match(held, at).end()
                    try:
                        found, at = decode(held, at)
                    except ValueError:  # the rest of it is still to come
                        break
                    yield found
                held = held[at:]
            if held:
                raise ValueError("the array is cut short")

        def json_batches(file):
            for found in itertools.batched(json_objects(file), 10_000):
                names = dict.fromkeys(name for row in found for name in row)
                rows = [{k: v if v is None or isinstance(v, str) else json.dumps(v) for k, v in row.items()} for row in found]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([(name, text) for name in names]))

        def records(archive, info):
            """A member's records in batches; reading to the end also checks its sum."""
            with archive.open(info) as file:
                if info.filename in members:
                    yield from (json_batches if info.filename.endswith(".json") else csv_batches)(file)
                else:
                    while file.read(1 << 20):
                        pass

        def rows(path, table, first, found=None, problem=None):
            """Output rows of one member, or the one row (number 0) that says it was there."""
            n = found.num_rows if found is not None else 1
            columns = [pa.nulls(n, kind) for kind in kinds.values()]
            if found is not None:
                by_name = {name.replace(" ", "_"): found.column(k) for k, name in enumerate(found.schema.names)}
                fields = [by_name.get(field.name, pa.nulls(n, text)) for field in kinds[table]]
                columns[list(kinds).index(table)] = pa.StructArray.from_arrays(fields, fields=list(kinds[table]))
            number = pa.array(range(first, first + n), pa.int64())
            lead = [pa.array([path] * n, text), number, pa.array([problem] * n, text), *columns, pa.array([table] * n, text)]
            return pa.RecordBatch.from_arrays(lead, ["archive", "row", "problem", *kinds, "table_name"])

        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content.as_buffer()))
                    files = [info for info in archive.infolist() if not info.is_dir()]
                    for info in files:
                        for _ in records(archive, info):
                            pass
                except Exception as exc:  # whatever is wrong with it, nothing of it is loaded
                    yield rows(path, "unreadable_archives", 0, problem=f"{type(exc).__name__}: {exc}")
                    continue
                read_so_far = {}
                for info in files:
                    if info.filename not in members:
                        continue
                    table = members[info.filename][0]
                    if table not in read_so_far:
                        yield rows(path, table, 0)
                    for found in records(archive, info):
                        yield rows(path, table, read_so_far.get(table, 0) + 1, found)
                        read_so_far[table] = read_so_far.get(table, 0) + found.num_rows
                    read_so_far.setdefault(table, 0)

    return read


def delivered_records(archives: DataFrame) -> DataFrame:
    """Every record of every delivered extract, as text.

    ``archives`` has path and content. Returns archive, row, problem, one
    struct column per raw table, and table_name, which says which of them is
    filled. Rows count from 1 within an archive's extract; row 0 holds no record
    and says that the extract was delivered, so an empty one shows too. An archive
    with anything unreadable in it gives one row under ``unreadable_archives``
    with the problem, and no records. Members that no raw table takes are ignored.
    """
    members = {e.member: (table, e.schema().fieldNames()) for table, e in EXTRACTS.items()}
    structs = ", ".join(
        f"{table} struct<{', '.join(f'{c}: string' for c in columns)}>" for table, columns in members.values()
    )
    schema = f"archive string, row bigint, problem string, {structs}, table_name string"
    return archives.select("path", F.col("content").cast("binary")).mapInArrow(_reader(members), schema)


def raw_rows(records: DataFrame, table: str) -> DataFrame:
    """The records of one raw table with its columns and types, and their stored position.

    The order is that of the archives' paths, then that of the records. A
    field that does not fit its column's type becomes NULL.
    """
    rows = records.where((F.col("table_name") == table) & (F.col("row") > 0))
    position = F.struct(F.col("archive").alias("file"), "row").alias(POSITION)
    fields = [F.col(f"{table}.{f.name}").try_cast(f.dataType).alias(f.name) for f in EXTRACTS[table].schema()]
    return rows.select(*fields, position)
