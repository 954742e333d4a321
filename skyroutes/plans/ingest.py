"""Archive load jobs: from the delivery log of fetched ZIP archives to the market
landing table, with every rejected delivery, member and line recorded.

A load is idempotent: rows are merged into the landing table by market id, the
delivery with the later fetch time (then the larger delivery id) winning, so
running it again over the same deliveries changes nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyroutes.operators.joins import broadcast_if_small
from skyroutes.session import materialize
from skyroutes.schemas import (
    ARCHIVE_NAME_FORMAT,
    LANDING_SCHEMA,
    MARKET_NAMES,
    MARKET_SCHEMA,
    SURVEY_QUARTERS,
    SURVEY_YEARS,
)
from skyroutes.session import new_work_folder
from skyroutes.sources import archives as arc
from skyroutes.sources import landing
from skyroutes.sources.tables import read_archives, read_table

log = logging.getLogger(__name__)


@dataclass
class ArchiveLoad:
    """The frames of one load over ``deliveries``.

    ``periods`` lists the requested (Year, Quarter) pairs; ``None`` accepts
    every period (used to inspect deliveries rather than to load them).
    Without ``with_lines`` the members are checked and listed, but not parsed.
    """

    deliveries: DataFrame
    periods: DataFrame | None
    with_lines: bool = True

    @cached_property
    def pieces(self) -> DataFrame:
        """The unpacked archives, written once: everything below reads them from there."""
        if self.periods is None or not self.with_lines:
            return materialize(arc.unpack(self.deliveries, self.with_lines), "pieces")
        # The grid of periods is small, so the archives stay where they are.
        requested = broadcast_if_small(self.periods.select("Year", "Quarter", F.lit(True).alias("requested")).distinct())
        marked = self.deliveries.join(requested, ["Year", "Quarter"], "left")
        return materialize(arc.unpack(marked, F.col("requested")), "pieces")

    @cached_property
    def status(self) -> DataFrame:
        """One status row per delivery; small, so written once and reused."""
        return materialize(arc.delivery_status(self.deliveries, self.pieces), "status")

    @cached_property
    def usable(self) -> DataFrame:
        ok = self.status.where(F.col("status") == arc.STATUS_OK)
        if self.periods is None:
            return ok
        return ok.join(self.periods, ["Year", "Quarter"], "left_semi")

    @cached_property
    def usable_pieces(self) -> DataFrame:
        return self.pieces.join(broadcast_if_small(self.usable.select("drop_id")), "drop_id", "left_semi")

    @cached_property
    def members(self) -> DataFrame:
        """Members of usable deliveries."""
        return arc.archive_members(self.usable_pieces)

    @cached_property
    def parsed(self) -> DataFrame:
        """Header rows and raw data rows of every loadable member (lazy)."""
        return arc.parse_blocks(self.usable_pieces)

    def rejections(self, parsed: DataFrame) -> DataFrame:
        """Every rejected delivery, member and line with its reason."""
        lit_null = F.lit(None)
        failed = self.status.where(F.col("status") != arc.STATUS_OK).select(
            "drop_id", lit_null.cast("string").alias("member_name"), lit_null.cast("bigint").alias("line_no"),
            F.col("status").alias("reason"),
        )
        parts = [failed]
        if self.periods is not None:
            outside = (
                self.status.where(F.col("status") == arc.STATUS_OK)
                .join(self.periods, ["Year", "Quarter"], "left_anti")
                .select(
                    "drop_id", lit_null.cast("string").alias("member_name"),
                    lit_null.cast("bigint").alias("line_no"), F.lit("out_of_period").alias("reason"),
                )
            )
            parts.append(outside)
        bad_members = self.members.where(~F.col("loadable")).select(
            "drop_id", "member_name", lit_null.cast("bigint").alias("line_no"),
            F.when(~F.col("is_csv"), F.lit("not_csv_name")).otherwise(F.lit("unsafe_path")).alias("reason"),
        )
        no_itinid = arc.member_headers(parsed).where(~F.array_contains("header", "ItinID")).select(
            "drop_id", "member_name", lit_null.cast("bigint").alias("line_no"), F.lit("no_itinid_header").alias("reason")
        )
        lines = arc.typed_lines(parsed)
        bad_lines = lines.where(F.col("bad_value") | F.col("MktID").isNull()).select(
            "drop_id", "member_name", "line_no",
            F.when(F.col("unclosed"), F.lit("unclosed_quote"))
            .when(F.col("bad_value"), F.lit("bad_value"))
            .otherwise(F.lit("no_mktid"))
            .alias("reason"),
        )
        out = parts[0]
        for part in parts[1:] + [bad_members, no_itinid, bad_lines]:
            out = out.unionByName(part)
        return out

    def winners(self, parsed: DataFrame) -> DataFrame:
        """One row per market id: the latest delivery's copy, the last line within a member."""
        good = arc.typed_lines(parsed).where(~F.col("bad_value") & F.col("MktID").isNotNull())
        good = good.join(self.usable.select("drop_id", "fetched_at"), "drop_id")
        row = F.struct(*[F.col(c) for c in MARKET_NAMES], "drop_id", "fetched_at")
        order = F.struct("fetched_at", "drop_id", "member_name", "line_no")
        best = good.groupBy("MktID").agg(F.max_by(row, order).alias("r"))
        return best.select("r.*")


def default_periods(spark: SparkSession) -> DataFrame:
    return arc.requested_periods(spark, SURVEY_YEARS, SURVEY_QUARTERS)


def load_archives(
    spark: SparkSession,
    deliveries: DataFrame,
    landing_path: str,
    rejections_path: str,
    periods: DataFrame | None = None,
) -> DataFrame:
    """Load usable deliveries into the landing table and record rejections.

    Returns the landing table read back (market columns, delivery id, fetch time).
    """
    load = ArchiveLoad(deliveries, periods if periods is not None else default_periods(spark))
    return store_parsed(spark, load, materialize(load.parsed), landing_path, rejections_path)


def store_parsed(spark: SparkSession, load: ArchiveLoad, parsed: DataFrame, landing_path: str, rejections_path: str) -> DataFrame:
    """The second half of :func:`load_archives`, from the written lines of a load."""
    deliveries = load.deliveries
    rejected = materialize(load.rejections(parsed), "rejections")
    # Keyed by delivery: loading a delivery again replaces its rejections instead of repeating them.
    (
        rejected.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("drop_id")
        .parquet(rejections_path)
    )
    accepted = deliveries.select("drop_id").exceptAll(rejected.select("drop_id").distinct())
    if landing.table_exists(spark, rejections_path):
        earlier = spark.read.schema(rejected.schema).parquet(rejections_path).select("drop_id").distinct()
        landing.empty_partitions(spark, materialize(earlier.join(accepted, "drop_id", "left_semi"), "cleared"), rejections_path, rejected.schema)
    winners = load.winners(parsed)
    if landing.table_exists(spark, landing_path):
        # The merge reads the winners several times (keys, moved periods, rows); write them once.
        winners = materialize(winners)
    return landing.upsert_by_key(spark, winners, landing_path, LANDING_SCHEMA)


def _work_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_work_folder(spark, label)
    return f"{root}/market_landing", f"{root}/rejections"


# jobs ------------------------------------------------------------------------------


def archive_fetch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery classified as loadable ('ok') or by its failure."""
    return ArchiveLoad(read_archives(spark, folder), None, with_lines=False).status.drop("http_status")


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members of every readable delivery with size and loadability."""
    return ArchiveLoad(read_archives(spark, folder), None, with_lines=False).members


def parse_market_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed market rows of every loadable CSV member of readable deliveries, before merging."""
    load = ArchiveLoad(read_archives(spark, folder), None)
    lines = arc.typed_lines(load.parsed)
    return lines.where(~F.col("bad_value")).select("drop_id", "member_name", "line_no", *MARKET_NAMES)


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each loadable member's header against the market schema."""
    load = ArchiveLoad(read_archives(spark, folder), None)
    return arc.header_drift(arc.member_headers(load.parsed))


def quarantine_market_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery, member and line the default load rejects, with the reason."""
    load = ArchiveLoad(read_archives(spark, folder), default_periods(spark))
    return load.rejections(load.parsed)


def pending_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Requested periods without a readable HTTP-200 delivery: still to fetch."""
    load = ArchiveLoad(read_archives(spark, folder), None, with_lines=False)
    wanted = default_periods(spark)
    missing = wanted.join(load.usable.select("Year", "Quarter"), ["Year", "Quarter"], "left_anti")
    return missing.select(
        F.col("Year").alias("year"),
        F.col("Quarter").alias("quarter"),
        F.format_string(ARCHIVE_NAME_FORMAT, F.col("Year"), F.col("Quarter")).alias("archive_name"),
    )


def ingest_survey_archives(spark: SparkSession, folder: str, landing_path: str | None = None) -> DataFrame:
    """Load every usable archive of the default periods into a landing table, one row per market id."""
    table, rejections = _work_paths(spark, "ingest")
    if landing_path:
        table, rejections = landing_path, f"{landing_path}_rejections"
    loaded = load_archives(spark, read_archives(spark, folder), table, rejections)
    return loaded.select(*MARKET_NAMES, "drop_id")


def archives_to_route_graphs(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: load the archives, then build and export the default route graphs from the loaded rows."""
    from skyroutes.operators import exports
    from skyroutes.operators.routes import DEFAULT_SCOPE, RouteGraphs
    from skyroutes.plans.exports import export_objects
    from skyroutes.sources.tables import SurveyTables

    root = new_work_folder(spark, "archives-to-graphs")
    loaded = load_archives(spark, read_archives(spark, folder), f"{root}/market_landing", f"{root}/rejections")
    tables = SurveyTables.load(spark, folder).with_market(loaded)
    graphs = RouteGraphs.from_tables(tables, DEFAULT_SCOPE).stored()
    export_objects(spark, exports.edge_list_objects(graphs), f"{root}/graphs", "graphs")
    return graphs.edge_rows()


def append_market_table(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Append the market rows to a landing table (created when absent), no deduplication."""
    path = table_path or f"{new_work_folder(spark, 'append')}/market"
    return landing.append_rows(spark, read_table(spark, folder, "market_data"), path, MARKET_SCHEMA)


def _landing_copy(spark: SparkSession, folder: str, label: str) -> str:
    path = f"{new_work_folder(spark, label)}/market"
    landing.append_rows(spark, read_table(spark, folder, "market_data"), path, MARKET_SCHEMA)
    return path


def replace_period_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Reload periods: each survey period parsed from the archives replaces that period's stored rows."""
    path = _landing_copy(spark, folder, "replace-periods")
    batch = parse_market_csv(spark, folder).where(F.col("Year").between(2010, 2019))
    return landing.replace_periods(spark, materialize(batch), path, MARKET_SCHEMA)


def upsert_market_by_mktid(spark: SparkSession, folder: str) -> DataFrame:
    """Merge freshly loaded archive rows into the market table by market id, in place."""
    path = _landing_copy(spark, folder, "upsert")
    source = ingest_survey_archives(spark, folder).select(*MARKET_NAMES)
    return landing.upsert_by_key(spark, source, path, MARKET_SCHEMA, key="MktID", order=())


def extract_archives(spark: SparkSession, folder: str, root: str | None = None, periods: DataFrame | None = None) -> DataFrame:
    """Extract loadable CSV members of usable deliveries into one folder per year; by default those of the default periods."""
    from skyroutes.sources.extract import extract_members

    target = root or f"{new_work_folder(spark, 'extract')}/data"
    load = ArchiveLoad(read_archives(spark, folder), default_periods(spark) if periods is None else periods, with_lines=False)
    written = extract_members(load.deliveries, load.usable, load.members, target)
    return materialize(written)


def load_extracted_csv(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Extract the usable archives into one folder per year, then read every CSV there by header name.

    The second half is the plain-file path of the load: it finds ``*.csv``
    files under the extraction folder and reads them with Spark's CSV source,
    binding columns by header name (see :mod:`skyroutes.sources.csv_tree`).
    """
    from skyroutes.sources.csv_tree import scan_csv

    target = root or f"{new_work_folder(spark, 'extract')}/data"
    extract_archives(spark, folder, target)
    return scan_csv(spark, target)


def extracted_csv_stream(spark: SparkSession, folder: str, files_per_batch: int = 4) -> DataFrame:
    """Extract the archives in two deliveries and stream the files into a landing table, each file once.

    The stream stops after each delivery and resumes from its checkpoint.
    Files with a changed header are reported beside the table.
    """
    from skyroutes.streaming.csv_files import read_loaded_rows, start_load_by_header

    root = new_work_folder(spark, "csv-stream")
    half = len(SURVEY_YEARS) // 2
    for years in (SURVEY_YEARS[:half], SURVEY_YEARS[half:]):
        extract_archives(spark, folder, f"{root}/data", arc.requested_periods(spark, years))
        start_load_by_header(spark, f"{root}/data", f"{root}/market", f"{root}/checkpoint", files_per_batch).awaitTermination()
    return read_loaded_rows(spark, f"{root}/market")


def archive_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Market records that a period's newer delivery adds, drops or changes against the one before."""
    from skyroutes.operators.revisions import compare_deliveries

    load = ArchiveLoad(read_archives(spark, folder), default_periods(spark))
    return compare_deliveries(load.usable, arc.typed_lines(load.parsed))


def repair_double_loads(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Store the market rows by period, then remove the copies that loading a file twice has left."""
    path = table_path or _landing_copy(spark, folder, "repair")
    removed = landing.drop_copies(spark, path, MARKET_SCHEMA)
    for row in removed.orderBy("Year", "Quarter").collect():
        log.info("%s Q%s: %s copies removed", row["Year"], row["Quarter"], row["n_removed"])
    return landing.read_landing(spark, path, MARKET_SCHEMA)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archives, then account for every line of every delivery: loaded, superseded or rejected."""
    return reconcile_load(spark, read_archives(spark, folder), *_work_paths(spark, "reconcile"))


def reconcile_load(spark: SparkSession, deliveries: DataFrame, landing_path: str, rejections_path: str) -> DataFrame:
    """Load deliveries of the default periods into a new landing table and account for their lines."""
    from skyroutes.operators.reconciliation import account_for_lines, warn_if_unbalanced

    load = ArchiveLoad(deliveries, default_periods(spark))
    parsed = materialize(load.parsed)
    landed = store_parsed(spark, load, parsed, landing_path, rejections_path)
    wanted = load.usable.select("drop_id", F.lit(True).alias("wanted"))
    status = F.when((F.col("status") == arc.STATUS_OK) & F.col("wanted").isNull(), F.lit("out_of_period")).otherwise(F.col("status"))
    statuses = load.status.join(wanted, "drop_id", "left").select("drop_id", status.alias("status"))
    unbound = arc.unbound_lines(load.usable_pieces)
    account = materialize(account_for_lines(statuses, load.members, arc.typed_lines(parsed), unbound, landed), "account")
    warn_if_unbalanced(account)
    return account
