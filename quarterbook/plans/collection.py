"""Jobs that discover the latest quarters on the portals and ingest them into the landing area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha2

from quarterbook.core.concurrency import run_concurrently
from quarterbook.core.storage import materialize
from quarterbook.core.tuning import repartition_small_scan
from quarterbook.operators import discovery
from quarterbook.sinks.catalog import Catalog
from quarterbook.sinks.landing import (
    collect_periods,
    land_files,
    refresh_restated_periods,
)
from quarterbook.sources.archives import unpack_archives
from quarterbook.sources.inputs import read_input

__all__ = [
    "extract_links",
    "latest_periods",
    "resolve_archives",
    "pending_periods",
    "expand_archives",
    "collect_recent_filings",
    "collection_report",
    "recollect_restated_quarters",
]


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links from the fetched directory listings in page order, excluding server navigation links."""
    return discovery.extract_page_links(read_input(spark, data_dir, "listing_pages"))


def latest_periods(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the latest `count` quarters available on each portal."""
    return discovery.find_latest_periods(extract_links(spark, data_dir), count)


def resolve_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the archive URL for each target quarter.

    Quarters without an archive are written to `reports/targets_without_archive`, with no fallback to older quarters.
    """
    links = extract_links(spark, data_dir)
    targets = materialize(
        discovery.with_archive_url(discovery.find_latest_periods(links), links)
    )
    has_archive = col("archive_url").isNotNull()
    Catalog(spark, output_dir)["reports/targets_without_archive"].replace(
        targets.where(~has_archive)
    )
    return targets.where(has_archive).select(*discovery.TARGET_KEYS, "archive_url")


def pending_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target quarters that have no landed files and still need to be fetched."""
    targets = discovery.with_landing_folder(latest_periods(spark, data_dir))
    landed_folders = discovery.get_non_empty_folders(
        read_input(spark, data_dir, "landed_files")
    )
    return discovery.find_pending_targets(targets, landed_folders).select(
        *discovery.TARGET_KEYS, "url", "landing_folder"
    )


def expand_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each downloaded archive into its own folder and report its members or the reason it was unusable.

    Folders are created under `landing/archives` and named after the SHA-256 hash of the archive URL.
    """
    catalog = Catalog(spark, output_dir)
    folder = concat(sha2("url", 256), lit("/"))
    downloads = repartition_small_scan(
        read_input(spark, data_dir, "zip_downloads"), "url"
    ).withColumn("folder", folder)
    members_table = catalog["reports/archive_members"]
    members_table.replace(unpack_archives(downloads, catalog.unpacked_archives))
    return members_table.read().drop("folder")


def collect_recent_filings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the landing area and return the size, checksum and origin of every file in it."""
    catalog = Catalog(spark, output_dir)
    update_landing_area(data_dir, catalog)
    delivered = read_input(spark, data_dir, "landed_files").select(
        "source_file", lit(False).alias("is_new")
    )
    return (
        catalog.landing_area.checksums()
        .join(delivered, "source_file", "left")
        .fillna({"is_new": True})
    )


def collection_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the landing area and report each pending quarter's collection status, with the reason for any failure."""
    catalog = Catalog(spark, output_dir)
    update_landing_area(data_dir, catalog)
    return catalog["reports/collection"].read()


def recollect_restated_quarters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-ingest landed quarters whose archives were restated and report the operators whose expenses changed.

    The next refresh reads the replacement files. Idempotent: a rerun replaces no files and returns the same report.
    """
    catalog = Catalog(spark, output_dir)
    land_files(read_input(spark, data_dir, "landed_files"), catalog.landing_area)
    refresh_restated_periods(*_read_portal_inputs(spark, data_dir), catalog)
    return catalog["reports/restated_expenses"].read()


def update_landing_area(data_dir: str, catalog: Catalog, count: int = 3) -> None:
    """Land the delivered files, then extract any of each portal's latest `count` quarters that are still missing."""
    collect_periods(
        *_read_portal_inputs(catalog.spark, data_dir),
        land_deliveries(data_dir, catalog),
        catalog,
        count
    )


def land_deliveries(data_dir: str, catalog: Catalog) -> DataFrame:
    """Write delivered statement and registry files that have not landed yet, and return the landing area's paths."""
    statements, registry = (
        read_input(catalog.spark, data_dir, name)
        for name in ("landed_files", "registry_files")
    )
    landed_paths, _ = run_concurrently(
        catalog.spark,
        lambda: land_files(statements, catalog.landing_area),
        lambda: land_files(registry, catalog.registry_area, replace_empty=True),
    )
    return landed_paths


def _read_portal_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_input(spark, data_dir, name) for name in ("listing_pages", "zip_downloads")
    ]
