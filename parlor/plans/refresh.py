"""The daily refresh as restartable jobs: extracts to gold, cache refresh, exports.

Each step reads the outputs of the steps before it from the store rather than
recomputing them, writes its own outputs whole, and records a marker with its audit
report. Starting a stopped run again, with the same folder and run id, resumes it after its
last completed step; once a run has finished, the same id begins a new one. Tables pass
between steps as Parquet, and CSV and JSON files are only written for others to read. Raw and gold tables are replaced on every run; the
coordinate cache is only appended to, and only with keys it does not hold yet, so a
second run on the same inputs appends nothing.

With ``services``, the job also asks for the coordinates that are still missing (``asking``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlor import profiles
from parlor.plans import florida as fl_plan
from parlor.plans import geocode as geo_plan
from parlor.plans import texas as tx_plan
from parlor.plans.asking import Asking, Services
from parlor.session import run_folder
from parlor.sources import florida as fl_source
from parlor.sources import landing
from parlor.sources import texas as tx_source
from parlor.sources.geocache import REPLY_SCHEMA, REQUEST_SCHEMA, append_cache, read_cache, read_replies, read_requests
from parlor.sources.permits import scan_permits
from parlor.sources.store import Store

log = logging.getLogger("parlor.refresh")

UNREADABLE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "FAILED_READ_FILE", "CANNOT_READ", "not a Parquet file")


@dataclass
class Inputs:
    """Where the landed inputs and the shared cache live.

    With ``raw_files``, a table of downloaded files, licenses and permits come from those files
    and the three landed tables aren't read.
    """

    florida_lines: str
    texas_rows: str
    permits: str
    cache_layers: list[str]
    cache_append: str
    requests: str
    replies: str
    raw_files: str | None = None


@dataclass
class RefreshJob:
    spark: SparkSession
    inputs: Inputs
    store_root: str
    run_id: str
    services: Services | None = None
    reports: dict = field(default_factory=dict)

    def __post_init__(self):
        self.store = Store(self.spark, self.store_root)
        self._begin()

    def _begin(self) -> None:
        """Settle on the unfinished attempt of this run id, or a new one."""
        attempt = 0
        while self.store.done(f"{self.run_id}/{attempt}/finished") is not None:
            attempt += 1
        self.attempt = f"{self.run_id}/{attempt}"

    # --- step plumbing --------------------------------------------------------------

    def _step(self, name: str, body) -> dict:
        report = self.store.step(f"{self.attempt}/{name}", body)
        self.reports[name] = report
        log.info("step %s: %s", name, report)
        return report

    # --- steps ----------------------------------------------------------------------

    def landing(self) -> dict:
        """Land the downloaded files, one table per dataset; stop if no license file can be read."""

        def body():
            files = self.spark.read.parquet(self.inputs.raw_files)
            landing.parse_files(files).write.mode("overwrite").partitionBy("dataset").parquet(self.store.path("landed_records"))
            report = landing.file_report(files, self._landed())
            landing.check_licenses(report)
            rows = [r.asDict() for r in report.orderBy("file_no").collect()]  # one row a file
            return {"unreadable_files": [r["file_no"] for r in rows if not r["readable"]], "dropped_records": {str(r["file_no"]): r["dropped"] for r in rows if r["dropped"]}}

        return self._step("landing", body)

    def _landed(self) -> DataFrame:
        return self.store.read("landed_records")

    def florida(self) -> dict:
        def body():
            if self.inputs.raw_files:
                raw, rejected = landing.florida_rows(self._landed()), landing.florida_rejects(self._landed())
            else:
                lines = self.spark.read.parquet(self.inputs.florida_lines)
                raw, rejected = fl_source.positional(lines), fl_source.rejected_lines(lines)
            raw = self.store.replace(raw, "florida_raw")
            if raw.limit(1).count() == 0:
                raise RuntimeError("no Florida source could be read")
            rejected = self.store.replace(rejected, "florida_rejected_lines")
            staged = self.store.replace(fl_plan.license_stages(fl_source.named(raw)), "florida_staged")
            self.store.replace(fl_plan.rollup(staged), "florida_gold")
            audit = fl_plan.stage_counts(staged).first().asDict()
            return {"audit": audit | {"rejected_lines": rejected.count()}}

        return self._step("florida", body)

    def texas(self) -> dict:
        def body():
            from_files = self.inputs.raw_files is not None
            rows = landing.texas_rows(self._landed()) if from_files else self.spark.read.parquet(self.inputs.texas_rows)
            raw = self.store.replace(tx_source.raw_snapshot(rows), "texas_raw")
            scan = tx_source.scan_sources(raw)
            missing = tx_source.missing_sources(scan)
            if len(missing) == len(profiles.TEXAS_SOURCES):
                raise RuntimeError("no Texas source could be read")
            cleaned = self.store.replace(tx_plan.with_addresses(scan), "texas_cleaned")
            problem = None
            try:
                permits = landing.permit_rows(self._landed()) if from_files else self.spark.read.parquet(self.inputs.permits)
                # Written here, so that damaged data shows now and not in a later step.
                lookup = self.store.replace(tx_plan.permit_lookup(scan_permits(permits)), "permit_lookup")
            except Exception as err:
                if not any(sign in str(err) for sign in UNREADABLE):
                    raise
                # An absent or damaged permit file only disables the permit fill.
                problem = str(err).splitlines()[0]
                log.warning("permits unreadable, continuing without permit fill: %s", problem)
                permits, lookup = None, None
            rec = tx_plan.recover_addresses(cleaned, tx_plan.shop_donors(cleaned), lookup)
            rec = self.store.replace(rec, "texas_recovered")
            gold = self.store.replace(tx_plan.rollup(tx_plan.resolve_locality(rec)), "texas_gold")
            permits_for_audit = permits if permits is not None else self.spark.createDataFrame([], "row_no bigint")
            audit = tx_plan.audit(rec, permits_for_audit, gold).first().asDict()
            return {"audit": audit, "missing_sources": missing, "permits_problem": problem}

        return self._step("texas", body)

    def _cache(self) -> DataFrame:
        return read_cache(self.spark, *self.inputs.cache_layers, self.inputs.cache_append)

    def _gold_keys(self) -> DataFrame:
        return geo_plan.gold_for_export(self.store.read("florida_gold"), self.store.read("texas_gold"))

    def _requests(self) -> DataFrame:
        """All stored requests: the given ones and those this job has sent."""
        own = self.store.read("geocode_requests", REQUEST_SCHEMA)
        given = read_requests(self.spark, self.inputs.requests)
        return given.unionByName(own.select(*given.columns))

    def _hits(self) -> DataFrame:
        given = read_replies(self.spark, self.inputs.replies)
        own = self.store.read("geocode_replies", REPLY_SCHEMA)
        return geo_plan.hits_with_keys(self._requests(), given.unionByName(own.select(*given.columns)))

    def geocode(self) -> dict:
        """Append newly answered pending keys to the cache; misses stay pending."""

        def per_state(rows: DataFrame) -> dict:
            return {r["state"]: r["count"] for r in rows.groupBy("state").count().collect()}

        def body():
            gold = self._gold_keys()
            pending = self.store.replace(geo_plan.pending_keys(gold, self._cache()), f"_stage/{self.attempt}/pending")
            name = self.attempt.replace("/", "-")
            if self.services:
                Asking(self.store, self.services, name, self._requests, self.inputs.cache_append, self._step).ask(pending)
            rows = geo_plan.answered_keys(pending, self._hits())
            staged = self.store.replace(rows, f"_stage/{self.attempt}/geo_cache_refresh")
            append_cache(geo_plan.pending_keys(staged, self._cache()).join(staged, profiles.KEY), self.inputs.cache_append, name)
            return {"gold_rows": per_state(gold), "pending_keys": per_state(pending), "new_cache_rows": per_state(staged)}

        return self._step("geocode", body)

    def exports(self) -> dict:
        def body():
            refreshed = self.store.read(f"_stage/{self.attempt}/geo_cache_refresh")
            points = geo_plan.points_after_refresh(self._cache(), refreshed)
            out = {}
            for state, gold_name in (("FL", "florida_gold"), ("TX", "texas_gold")):
                export = geo_plan.state_export(self.store.read(gold_name), points, state)
                export = self.store.replace(export, f"export_{state}_rows")
                path = self.store.export_csv(export, f"export_{state}")
                out[state] = export.count()
                log.info("exported %s rows to %s", out[state], path)
            return {"exported_rows": out}

        return self._step("exports", body)

    def national(self) -> dict:
        def body():
            exports = {}
            for state in ("FL", "TX"):
                try:
                    exports[state] = self.store.read(f"export_{state}_rows")
                except AnalysisException:
                    log.warning("state export %s missing, skipped", state)
                    exports[state] = None
            merged = geo_plan.national(exports["FL"], exports["TX"])
            if merged is None:
                return {"national_rows": 0, "skipped": ["FL", "TX"]}
            merged = self.store.replace(merged, "national_rows")
            self.store.export_csv(merged, "national")
            points = geo_plan.map_table(exports["FL"], exports["TX"])
            points.write.mode("overwrite").json(self.store.path("map_points"))
            return {"national_rows": merged.count(), "skipped": [s for s, e in exports.items() if e is None]}

        return self._step("national", body)

    def compact_cache(self, out_name: str = "geo_cache_compacted") -> DataFrame:
        """Write one point per key (cached points win over new hits) as a whole table.

        The table is replaced, never appended, so compacting twice gives the same rows.
        """
        return self.store.replace(geo_plan.merge_cache(self._cache(), self._hits()), out_name)

    def run(self) -> DataFrame:
        """All steps, resuming a stopped run; a run that has finished is followed by a new one."""
        self._begin()
        if self.inputs.raw_files:
            self.landing()
        self.florida()
        self.texas()
        self.geocode()
        self.exports()
        self.national()
        self.store.mark_done(f"{self.attempt}/finished", {})
        return self.national_table()

    def national_table(self) -> DataFrame:
        return self.store.read("national_rows")


def inputs_from_tables(tables_dir: str, store_root: str, from_files: bool = False) -> Inputs:
    """Inputs read from a folder of landed tables, or of downloaded files; cache appends go to the store."""
    base = tables_dir.rstrip("/")
    return Inputs(
        florida_lines=f"{base}/fl_extract_lines.parquet",
        texas_rows=f"{base}/tx_license_rows.parquet",
        permits=f"{base}/tax_permits.parquet",
        cache_layers=[f"{base}/geo_cache.parquet"],
        cache_append=f"{store_root.rstrip('/')}/geo_cache_appended",
        requests=f"{base}/geocode_requests.parquet",
        replies=f"{base}/geocode_replies.parquet",
        raw_files=f"{base}/raw_files.parquet" if from_files else None,
    )


def daily_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None, run_id: str = "daily") -> DataFrame:
    """Run the whole refresh and return the national table it published.

    A call with the folder and run id of a stopped run resumes it. Without a folder, the
    run gets a fresh one under the checkpoint root.
    """
    root = store_root or run_folder(spark, "daily-refresh")
    return RefreshJob(spark, inputs_from_tables(tables_dir, root), root, run_id).run()
