"""Florida licenses over time, from the full extract that every run date brings.

Rows are first reduced to one a license and run date, so no window here is longer than the
number of run dates, whatever the size of the extracts. A source's run dates are those on
which any of its lines came; a missing file therefore ends nothing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlor.functions.address import clean_address, join_lines
from parlor.functions.classify import florida_active
from parlor.sources import florida as fl_source
from parlor.sources.store import Store
from parlor.sources.tables import read_optional, read_table, spread

LICENSE = ["source_file", "license_number"]
STATUSES = ["primary_status", "secondary_status"]
PLACE = ["address_clean", "city", "state", "zip"]
TRACKED = ["license_type", *STATUSES, *PLACE]
HISTORY_SCHEMA = (
    "source_file string, license_number string, valid_from date, valid_to date, license_type string, primary_status string, "
    "secondary_status string, address_clean string, city string, state string, zip string"
)
HISTORY_COLUMNS = [c.split()[0] for c in HISTORY_SCHEMA.split(", ")]


def daily_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "fl_daily_lines"))


def run_dates(lines: DataFrame) -> DataFrame:
    """source_file, run_date, day (its number among the source's run dates, from 1) and next_date."""
    dates = lines.select("source_file", "run_date").distinct()
    own = Window.partitionBy("source_file").orderBy("run_date")  # one row a run date
    return dates.withColumns({"day": F.row_number().over(own), "next_date": F.lead("run_date").over(own)})


def listed(lines: DataFrame) -> DataFrame:
    """One row a license and run date: its last line of that date. Rows without a license number don't count."""
    parsed = fl_source.parse_extract(lines)
    rows = parsed.where(F.col("license_number").isNotNull()).withColumn("address_clean", clean_address(join_lines(F.col("line1"), F.col("line2"))))
    last = F.max(F.struct("line_id", *TRACKED)).alias("last")
    return rows.groupBy(*LICENSE, "run_date").agg(last).select(*LICENSE, "run_date", *[f"last.{c}" for c in TRACKED])


def _numbered(lines: DataFrame) -> DataFrame:
    """``listed`` with the number of each run date and the date after it."""
    return listed(lines).join(run_dates(lines), ["source_file", "run_date"])


# --- history ------------------------------------------------------------------------------


def history(lines: DataFrame) -> DataFrame:
    """One row per license and longest stretch of run dates on which nothing about it changed.

    ``valid_to`` is the source's next run date after the stretch, null if there is none yet.
    """
    by_day = Window.partitionBy(*LICENSE).orderBy("day")
    now = F.struct(*TRACKED)
    goes_on = (F.lag("day").over(by_day) == F.col("day") - 1) & F.lag(now).over(by_day).eqNullSafe(now)
    rows = _numbered(lines).withColumn("new", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    stretches = rows.withColumn("stretch", F.sum("new").over(by_day)).groupBy(*LICENSE, "stretch").agg(
        F.min("run_date").alias("valid_from"), F.max(F.struct("day", "next_date", *TRACKED)).alias("last")
    )
    return stretches.select(*LICENSE, "valid_from", F.col("last.next_date").alias("valid_to"), *[f"last.{c}" for c in TRACKED])


def florida_license_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated history of every Florida license."""
    return history(daily_lines(spark, tables_dir))


class HistoryTable:
    """The stored history, extended by one run date at a time.

    Each run date has two parts: the rows that it ended, which never change again, and all
    rows still open after it. A new date therefore reads and writes only open rows, and one
    that is added again replaces its own parts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = Store(spark, folder)

    def _parts(self, kind: str) -> DataFrame:
        return read_optional(self.store.spark, self.store.path(kind), f"{HISTORY_SCHEMA}, added date")

    def _open(self, before: str | None = None) -> DataFrame:
        """Rows open after the last date added, or after the last one before a given date."""
        rows = self._parts("open")
        dates = rows if before is None else rows.where(F.col("added") < F.lit(before).cast("date"))
        last = dates.agg(F.max("added")).first()[0]
        return rows.where(F.col("added") == F.lit(last).cast("date")).select(*HISTORY_COLUMNS)

    def add(self, lines: DataFrame, run_date: str) -> None:
        """Add the extract of ``run_date``, later than all others or the last one again."""
        day = lines.where(F.col("run_date") == F.lit(run_date).cast("date"))
        came = day.select("source_file").distinct()
        before, today = self._open(run_date), listed(day)
        waiting = before.join(came, "source_file", "left_anti")  # no file, no news
        old = before.join(came, "source_file", "left_semi").select(*LICENSE, F.struct("valid_from", *TRACKED).alias("old"))
        new = today.select(*LICENSE, F.struct(*TRACKED).alias("new"))
        both = old.join(new, LICENSE, "full").withColumn(
            "same", F.coalesce(F.struct(*[F.col(f"old.{c}") for c in TRACKED]).eqNullSafe(F.col("new")) & F.col("old").isNotNull(), F.lit(False))
        )
        date = F.lit(run_date).cast("date")

        def rows(which: str, start: Column, end: Column, keep: Column) -> DataFrame:
            return both.where(keep).select(*LICENSE, start.alias("valid_from"), end.cast("date").alias("valid_to"), *[f"{which}.{c}" for c in TRACKED])

        ended = rows("old", F.col("old.valid_from"), date, F.col("old").isNotNull() & ~F.col("same"))
        kept = rows("old", F.col("old.valid_from"), F.lit(None), F.col("same"))
        begun = rows("new", date, F.lit(None), F.col("new").isNotNull() & ~F.col("same"))
        self.store.replace(ended, f"ended/added={run_date}")
        self.store.replace(kept.unionByName(begun).unionByName(waiting), f"open/added={run_date}")

    def read(self) -> DataFrame:
        return self._parts("ended").select(*HISTORY_COLUMNS).unionByName(self._open())


# --- changes ------------------------------------------------------------------------------


def changes(lines: DataFrame) -> DataFrame:
    """Licenses that became active, lapsed or moved from one run date of their source to the next."""
    by_day = Window.partitionBy(*LICENSE).orderBy("day")
    now = F.struct("day", "active", *PLACE)
    rows = _numbered(lines).withColumn("active", florida_active(*map(F.col, STATUSES)))
    rows = rows.withColumns({"before": F.lag(now).over(by_day), "after": F.lead("day").over(by_day)})
    was_active = F.coalesce((F.col("before.day") == F.col("day") - 1) & F.col("before.active"), F.lit(False))
    moved = ~F.struct(*PLACE).eqNullSafe(F.struct(*[F.col(f"before.{c}") for c in PLACE]))
    unlisted = F.col("next_date").isNotNull() & ~F.col("after").eqNullSafe(F.col("day") + 1)
    none = F.lit(None).cast("string")

    def event(when: Column, date: str, change: str, old: Column, new: Column) -> Column:
        return F.when(when, F.struct(F.col(date).alias("run_date"), F.lit(change).alias("change"), old.alias("old_address"), new.alias("new_address")))

    here, there = F.col("address_clean"), F.col("before.address_clean")
    events = F.array(
        event(F.col("active") & ~was_active & (F.col("day") > 1), "run_date", "new", none, here),
        event(F.col("active") & was_active & moved, "run_date", "moved", there, here),
        event(~F.col("active") & was_active, "run_date", "lapsed", there, none),
        event(F.col("active") & unlisted, "next_date", "lapsed", here, none),
    )
    found = rows.select(*LICENSE, F.inline(F.array_compact(events)))
    return found.select("run_date", *LICENSE, "change", "old_address", "new_address")


def florida_license_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that became active, lapsed or moved between consecutive extracts."""
    return changes(daily_lines(spark, tables_dir))


# --- gate ---------------------------------------------------------------------------------

GATE_SCHEMA = "source_file string, run_date date, baseline_date date, active_licenses bigint, lost_licenses bigint, verdict string"


def _judge(dates: pd.DataFrame, spans: pd.DataFrame, max_daily_loss: float) -> pd.DataFrame:
    """Verdict on each run date of one source, in order; ``dates`` has one row a date, ``day`` null if nothing came."""
    first, last, gone, again, n = (spans[c].to_numpy() for c in ("first", "last", "gone", "again", "licenses"))
    rows, baseline = [], None
    for source, date, day in dates.sort_values("run_date")[["source_file", "run_date", "day"]].itertuples(index=False):
        since = baseline and baseline[0]
        if pd.isna(day):
            rows.append((source, date, since, 0, None, "missing"))
            continue
        active = int(n[(first <= day) & (last >= day) & (gone == last)].sum())
        lost, bad = None, active == 0
        if baseline:
            lost = int(n[(first <= baseline[1]) & (last >= baseline[1]) & (gone < day) & (again > day)].sum())
            bad |= 100 * lost > max_daily_loss * baseline[2] * (date - since).days
        rows.append((source, date, since, active, lost, "rejected" if bad else "accepted"))
        if not bad:
            baseline = (date, day, active)
    return pd.DataFrame(rows, columns=[c.split()[0] for c in GATE_SCHEMA.split(", ")]).astype({"lost_licenses": "Int64"})


def gate(lines: DataFrame, max_daily_loss: float = 3) -> DataFrame:
    """Whether each day's extract of each source may replace the tables.

    Licenses active on one date but not on a later one are counted for any pair of dates from
    the stretches of dates on which each license was active, each paired with the gap after it
    and all later gaps. Licenses with equal pairs count together, so what is left to judge in
    date order depends on the number of dates, not of licenses.
    """
    by_day = Window.partitionBy(*LICENSE).orderBy("day")
    active = _numbered(lines).where(florida_active(*map(F.col, STATUSES))).select(*LICENSE, "day")
    active = active.withColumn("stretch", F.col("day") - F.row_number().over(by_day))
    spans = active.groupBy(*LICENSE, "stretch").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    never = F.lit((1 << 31) - 1)
    again = F.coalesce(F.lead("first").over(Window.partitionBy(*LICENSE).orderBy("first")), never)
    spans = spans.withColumn("again", again).groupBy(*LICENSE).agg(F.array_sort(F.collect_list(F.struct("first", "last", "again"))).alias("spans"))
    gaps = lambda span, i: F.transform(
        F.slice("spans", i + 1, F.size("spans")), lambda later: F.struct(span["first"].alias("first"), span["last"].alias("last"), later["last"].alias("gone"), later["again"].alias("again"))
    )
    pairs = spans.select("source_file", F.inline(F.flatten(F.transform("spans", gaps))))
    spans = pairs.groupBy("source_file", "first", "last", "gone", "again").agg(F.count(F.lit(1)).alias("licenses"))
    own = run_dates(lines)
    every = [r["run_date"] for r in own.select("run_date").distinct().collect()]  # one row a run date

    def judge(days: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        dates = pd.DataFrame({"run_date": every}).merge(days[["run_date", "day"]], "left", "run_date")
        return _judge(dates.assign(source_file=days["source"].iloc[0]), found, max_daily_loss)

    own = own.select(F.col("source_file").alias("source"), "run_date", "day")
    return own.groupBy("source").cogroup(spans.groupBy("source_file")).applyInPandas(judge, GATE_SCHEMA)


def florida_extract_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which daily extracts are whole enough to replace the tables."""
    return gate(daily_lines(spark, tables_dir))


def accepted_lines(lines: DataFrame, run_date: str, max_daily_loss: float = 3) -> DataFrame:
    """The lines to build the tables of ``run_date`` from: of every source, its last accepted extract up to then."""
    so_far = lines.where(F.col("run_date") <= F.lit(run_date).cast("date"))
    accepted = gate(so_far, max_daily_loss).where("verdict = 'accepted'").groupBy("source_file").agg(F.max("run_date").alias("run_date"))
    return so_far.join(F.broadcast(accepted), ["source_file", "run_date"]).select(*lines.columns)  # one row a source
