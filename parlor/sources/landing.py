"""Landing of downloaded extract files as records, one table per dataset.

Every file is held whole in a binary column, since only its own text tells where its records
end: values in quotes may hold line breaks. The task that reads a file also cuts it into runs
of a fixed number of records, in one pass; the runs are then dealt to all tasks, which split
them into values. As every run but a file's last has equally many records, a record's number
follows from its place, and no window is needed to keep the load order.

Florida and Texas files are Latin-1, permit files UTF-8; all but Florida's have a header, whose
names place the values in any column order. A file in which a quote is never closed has no
trustworthy record and is left out whole; records with more values than their header are
dropped. Both are reported.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor.functions.address import let
from parlor.functions.csv import split_record
from parlor.functions.records import first_record, record_runs, split_records, without_leading_blanks
from parlor.functions.text import missing_to_null
from parlor.profiles import TEXAS_TEXT_COLUMNS
from parlor.sources.florida import ENCODING, FIELD_COUNT

log = logging.getLogger("parlor.landing")

FILES_SCHEMA = "file_no bigint, dataset string, source_file string, content binary"

# Header names of the Texas columns the pipeline uses, mapped to the landed table's.
TEXAS_HEADERS = {
    "LICENSE TYPE": "license_type",
    "LICENSE SUBTYPE": "license_subtype",
    "NAME": "name",
    "BUSINESS NAME": "business_name",
    "BUSINESS ADDRESS-LINE1": "business_address_line1",
    "BUSINESS ADDRESS-LINE2": "business_address_line2",
    "BUSINESS CITY, STATE ZIP": "business_city_state_zip",
    "MAILING ADDRESS LINE1": "mailing_address_line1",
    "MAILING ADDRESS LINE2": "mailing_address_line2",
    "MAILING ADDRESS CITY, STATE ZIP": "mailing_city_state_zip",
}
# Header names of the four permit columns address recovery needs.
PERMIT_HEADERS = {
    "Taxpayer Name": "taxpayer_name",
    "Outlet Address": "outlet_address",
    "Outlet City": "outlet_city",
    "Outlet Zip Code": "outlet_zip_code",
}
HEADERS = {"texas": TEXAS_HEADERS, "permits": PERMIT_HEADERS}
LICENSES = ("florida", "texas")

RUN_RECORDS = 2000


# --- files --------------------------------------------------------------------------------


def read_files(spark: SparkSession, dataset: str, sources: dict[str, str]) -> tuple[DataFrame, list[str]]:
    """The files of one dataset (source name to path) in load order, and the sources that can't be read."""
    parts, skipped = [], []
    for number, (name, path) in enumerate(sources.items(), start=1):
        try:
            found = spark.read.format("binaryFile").load(path)
        except (AnalysisException, OSError) as err:
            log.warning("source %s skipped: %s", name, err)
            skipped.append(name)
            continue
        parts.append(found.select(F.lit(number).cast("bigint").alias("file_no"), F.lit(dataset).alias("dataset"), F.lit(name).alias("source_file"), "content"))
    if not parts:
        return spark.createDataFrame([], FILES_SCHEMA), skipped
    return reduce(DataFrame.unionByName, parts), skipped


# --- records ------------------------------------------------------------------------------


def _is(dataset: str) -> Column:
    return F.col("dataset") == dataset


def _places(header: Column, headers: dict[str, dict[str, str]]) -> Column:
    """Where in a record the wanted values stand, -1 for names that the header lacks."""
    found = F.sequence(F.lit(0), F.lit(FIELD_COUNT - 1))
    for dataset, names in headers.items():
        own = F.array(*[(F.array_position(header, F.lit(name)) - 1).cast("int") for name in names])
        found = F.when(_is(dataset), own).otherwise(found)
    return found


def _runs(files: DataFrame, headers: dict[str, dict[str, str]]) -> DataFrame:
    """Each file as runs of RUN_RECORDS records, with the width of its header and the places of its values.

    A file that can't be read gives one row without a run.
    """
    text = F.when(_is("permits"), F.make_valid_utf8(F.col("content").cast("string"))).otherwise(F.decode("content", ENCODING))

    def cut(body: Column) -> Column:
        header = F.when(_is("florida"), F.array().cast("array<string>")).otherwise(split_record(first_record(body)))

        def rows(runs: Column, names: Column) -> Column:
            width = F.when(_is("florida"), FIELD_COUNT).otherwise(F.size(names))
            one = lambda run, i: F.struct(i.alias("run_no"), run.alias("run"), width.alias("width"), _places(names, headers).alias("places"))
            covered = F.aggregate(runs, F.lit(0), lambda total, run: total + F.length(run))
            return F.when(covered == F.length(body), F.transform(runs, one)).otherwise(F.array(one(F.lit(None).cast("string"), F.lit(0))))

        return let(record_runs(body, RUN_RECORDS), lambda runs: let(header, lambda names: rows(runs, names)))

    found = files.select("file_no", "dataset", "source_file", F.inline(let(let(text, without_leading_blanks), cut)))
    return found.repartition("file_no", "run_no")


def _numbered(runs: DataFrame) -> DataFrame:
    """One row a data record: record_no, counted from 1 in its file, and its text; both null for a file that can't be read."""
    own = ["file_no", "dataset", "source_file", "width", "places"]
    found = runs.select(*own, "run_no", F.posexplode_outer(split_records(F.col("run"))).alias("at", "record"))
    number = F.col("run_no").cast("bigint") * RUN_RECORDS + F.col("at") + F.when(_is("florida"), 1).otherwise(0)
    return found.select(*own, number.alias("record_no"), "record").where("record_no is null or record_no > 0")


def parse_files(files: DataFrame, headers: dict[str, dict[str, str]] = HEADERS) -> DataFrame:
    """Records of all files: file_no, record_no, dataset, source_file, extra_values and values.

    ``values`` are the dataset's wanted ones (Florida: all sixteen), null where missing.
    ``extra_values`` is how many more a record has than its header; such records are not to be
    used. A file that can't be read gives one row without a record_no.
    """

    def parsed(values: Column) -> Column:
        own = F.transform("places", lambda p: missing_to_null(F.get(values, p)))
        return F.struct(F.greatest(F.size(values) - F.col("width"), F.lit(0)).alias("extra_values"), own.alias("values"))

    fields = F.when(F.col("record").isNotNull(), let(split_record(F.col("record")), parsed))
    return _numbered(_runs(files, headers)).select("file_no", "record_no", "dataset", "source_file", F.inline(F.array(fields)))


def fitting(records: DataFrame) -> DataFrame:
    """The records that can be used."""
    return records.where("extra_values = 0")


def file_report(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per file: whether it could be read, its records and how many of them were dropped."""
    counts = records.groupBy("file_no").agg(
        F.coalesce(F.bool_and(F.col("record_no").isNotNull()), F.lit(True)).alias("readable"),
        F.count("record_no").alias("records"),
        F.count_if(F.col("extra_values") > 0).alias("dropped"),
    )
    named = files.select("file_no", "dataset", "source_file").join(counts, "file_no", "left")
    zero = F.lit(0).cast("bigint")
    return named.select(
        "file_no", "dataset", "source_file", F.coalesce("readable", F.lit(True)).alias("readable"), F.coalesce("records", zero).alias("records"), F.coalesce("dropped", zero).alias("dropped")
    )


# --- landed tables ------------------------------------------------------------------------


def load_order() -> Column:
    """One increasing number for file and record."""
    return F.shiftleft("file_no", 32) + F.col("record_no")


def florida_rows(records: DataFrame) -> DataFrame:
    """Florida's raw table: line_no, source_file and f00 to f15."""
    own = fitting(records).where(_is("florida"))
    return own.select(load_order().alias("line_no"), "source_file", *[F.get("values", F.lit(i)).alias(f"f{i:02d}") for i in range(FIELD_COUNT)])


def florida_rejects(records: DataFrame) -> DataFrame:
    """Florida's over-long records: line_no, source_file and field_count."""
    own = records.where(_is("florida") & (F.col("extra_values") > 0))
    return own.select(load_order().alias("line_no"), "source_file", (F.col("extra_values") + FIELD_COUNT).alias("field_count"))


def _named_rows(records: DataFrame, dataset: str, columns: list[str], names: dict[str, str]) -> DataFrame:
    at = {column: i for i, column in enumerate(names.values())}
    value = lambda c: F.get("values", F.lit(at[c])) if c in at else F.lit(None).cast("string")
    return fitting(records).where(_is(dataset)).select(load_order().alias("row_no"), "source_file", *[value(c).alias(c) for c in columns])


def texas_rows(records: DataFrame, names: dict[str, str] = TEXAS_HEADERS) -> DataFrame:
    """The Texas rows in the landed layout; columns that ``names`` lacks are null."""
    return _named_rows(records, "texas", TEXAS_TEXT_COLUMNS, names)


def permit_rows(records: DataFrame) -> DataFrame:
    """row_no and the four permit columns."""
    return _named_rows(records, "permits", list(PERMIT_HEADERS.values()), PERMIT_HEADERS).drop("source_file")


def check_licenses(report: DataFrame) -> None:
    """Stop when no license file could be read; log those that couldn't."""
    rows = report.collect()  # one row a file
    for r in rows:
        if not r["readable"] or r["dropped"]:
            log.warning("file %s (%s): readable %s, %s records dropped", r["file_no"], r["source_file"], r["readable"], r["dropped"])
    if not any(r["readable"] and r["records"] for r in rows if r["dataset"] in LICENSES):
        raise RuntimeError("no license file could be read")


def land_florida(spark: SparkSession, sources: dict[str, str]) -> tuple[DataFrame, list[str]]:
    """(line_no, source_file, line) for every record of the given files, and the skipped sources.

    A line is a record's bytes, which may include line breaks in quotes.
    """
    files, skipped = read_files(spark, "florida", sources)
    if len(skipped) == len(sources):
        raise RuntimeError("no Florida source could be read")
    records = _numbered(_runs(files, {})).where("record is not null")
    return records.select(load_order().alias("line_no"), "source_file", F.encode("record", ENCODING).alias("line")), skipped


def land_texas(spark: SparkSession, sources: dict[str, str]) -> tuple[DataFrame, dict]:
    """Rows of the Texas extracts in load order, and a report of skipped sources and dropped rows per source.

    Columns beyond those of TEXAS_HEADERS are found by their own names, as in ``COUNTY``.
    """
    files, skipped = read_files(spark, "texas", sources)
    if len(skipped) == len(sources):
        raise RuntimeError("no Texas source could be read")
    names = TEXAS_HEADERS | {c.upper().replace("_", " "): c for c in TEXAS_TEXT_COLUMNS if c not in TEXAS_HEADERS.values()}
    records = parse_files(files, {"texas": names})
    dropped = {r["source_file"]: r["dropped"] for r in file_report(files, records).collect()}
    return texas_rows(records, names), {"skipped": skipped, "overlong_rows": dropped}


def land_permits(spark: SparkSession, path: str) -> DataFrame:
    """row_no and the four permit columns, all text."""
    files, skipped = read_files(spark, "permits", {"permits": path})
    if skipped:
        raise RuntimeError("the permit file can't be read")
    return permit_rows(parse_files(files))
