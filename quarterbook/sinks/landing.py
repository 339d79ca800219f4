"""Write missing or restated files and quarters to the landing area."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, left, length, lit, sha2

from quarterbook.core.keyed import keep_first
from quarterbook.core.storage import materialize, materialize_together
from quarterbook.core.tuning import repartition_small_scan
from quarterbook.functions.text import first_matching_condition
from quarterbook.operators import discovery, restatements
from quarterbook.operators.arrivals import is_in_arrival_window
from quarterbook.operators.intake import (
    get_filing_totals,
    filter_period_files,
    aggregate_statements,
)
from quarterbook.sinks.catalog import Catalog
from quarterbook.sources.archives import inspect_archives, unpack_archives
from quarterbook.sources.csv_pieces import read_tree_chunks
from quarterbook.sources.file_tree import FileTree, filter_current_files


def land_files(
    files: DataFrame, tree: FileTree, replace_empty: bool = False
) -> DataFrame:
    """Write files missing from the tree, also replacing empty ones if `replace_empty`, and return all its paths.

    Missing files are found by comparing incoming paths with one listing, so only their payloads reach the writer.
    """
    paths = files.select("source_file")
    if not tree.exists():
        tree.write(repartition_small_scan(files, "source_file"))
        return paths
    entries = materialize(tree.entries())
    is_missing = col("location").isNull()
    is_folder = col("source_file").endswith("/")
    joined = files.select("source_file", "landed_at").join(
        entries, "source_file", "left"
    )
    pending = materialize(
        joined.where(
            is_missing | (expr("size_bytes = 0 AND NOT replaced") & replace_empty)
        )
    )
    payloads = files.where(is_in_arrival_window(pending.where(~is_folder))).select(
        "source_file", "payload"
    )
    files_to_write = payloads.join(pending.where(~is_folder), "source_file").where(
        is_missing | (length("payload") > 0)
    )
    tree.write(
        files_to_write.unionByName(pending.where(is_folder), allowMissingColumns=True)
    )
    return paths.union(entries.select("source_file"))


def collect_periods(
    pages: DataFrame,
    downloads: DataFrame,
    landed_paths: DataFrame,
    catalog: Catalog,
    num_periods: int = 3,
) -> None:
    """Unpack each portal's latest `num_periods` quarters into the landing area, skipping those in `landed_paths`.

    The outcome of each pending quarter is written to `reports/collection`: 'collected', 'no_archive',
    'not_downloaded', 'failed', 'corrupt' or 'empty'. A partially unpacked quarter is retried on the next run.
    """
    pending_targets = materialize(
        discovery.find_pending_targets(
            _discover_targets(pages, num_periods),
            discovery.get_non_empty_folders(landed_paths),
        )
    )
    members = materialize(
        unpack_archives(downloads.join(pending_targets, "url"), catalog.landing_area)
    )
    catalog["reports/collection"].replace(
        _with_outcome(pending_targets, downloads, members).replace(
            "ok", "collected", "outcome"
        )
    )


def refresh_restated_periods(
    pages: DataFrame, downloads: DataFrame, catalog: Catalog
) -> None:
    """Replace the folder of every landed quarter whose archive contents have changed.

    `reports/restated_expenses` stores the diff of each quarter's latest restatement. `reports/recollection` records
    the outcome of every landed quarter: 'replaced', 'unchanged', or why it has no usable archive. The new files
    are staged and the diff is committed before any folder is switched, so an interrupted run loses no data.
    """
    landing_area = catalog.landing_area
    changes_table = catalog["reports/restated_expenses"]
    entries = materialize(landing_area.entries())
    landed_targets = materialize(
        _discover_targets(pages, None).join(
            discovery.get_non_empty_folders(entries), "landing_folder", "left_semi"
        )
    )
    members = materialize(inspect_archives(downloads.join(landed_targets, "url")))
    incoming_files = _members_to_files(members)
    existing_files = restatements.filter_files_in_folders(
        filter_current_files(entries), incoming_files
    )
    restated_folders = materialize(
        restatements.find_changed_folders(
            landing_area.checksums(existing_files), incoming_files
        )
    )

    restated_targets = keep_first(
        landed_targets.join(restated_folders, "folder"),
        ["folder"],
        *discovery.TARGET_KEYS
    )
    archives = downloads.join(restated_targets, "url").withColumn(
        "edition", left(sha2("payload", 256), lit(32))
    )
    new_files, old_files = materialize_together(
        _members_to_files(unpack_archives(archives, landing_area)),
        restatements.filter_files_in_folders(existing_files, restated_folders),
    )
    old_totals, new_totals = (
        get_filing_totals(
            aggregate_statements(
                read_tree_chunks(landing_area, filter_period_files(files))
            )
        )
        for files in (old_files, new_files)
    )
    retained_changes = changes_table.read().join(
        restated_targets, list(discovery.TARGET_KEYS), "left_anti"
    )
    changes_table.replace(
        retained_changes.unionByName(
            restatements.diff_expenses(old_totals, new_totals, restated_targets)
        )
    )
    landing_area.switch_editions(new_files.select("folder", "edition").distinct())

    change_flags = restated_folders.withColumn("differs", lit(True))
    report = _with_outcome(landed_targets, downloads, members).join(
        change_flags, "folder", "left"
    )
    refresh_outcome = first_matching_condition(
        {"replaced": col("differs"), "unchanged": col("outcome") == "ok"}
    )
    catalog["reports/recollection"].replace(
        report.withColumn("outcome", coalesce(refresh_outcome, "outcome"))
    )


def _discover_targets(pages: DataFrame, num_periods: int | None) -> DataFrame:
    """Return the collection targets, with the archive URL as `url` and the landing folder as `folder`."""
    links = discovery.extract_page_links(pages)
    targets = discovery.with_landing_folder(
        discovery.with_archive_url(
            discovery.find_latest_periods(links, num_periods), links
        )
    )
    return targets.withColumns(
        {"url": col("archive_url"), "folder": col("landing_folder")}
    )


def _members_to_files(members: DataFrame) -> DataFrame:
    return members.where(col("outcome") == "ok").withColumn(
        "source_file", concat("folder", "member")
    )


def _with_outcome(
    targets: DataFrame, downloads: DataFrame, members: DataFrame
) -> DataFrame:
    """Add an `outcome` column: 'ok' if the target's archive has a valid member, otherwise the failure reason."""
    archive_outcomes = (
        members.where(col("outcome") != "unsafe").select("url", "outcome").distinct()
    )
    download_flags = downloads.select("url", lit(True).alias("answered"))
    missing_conditions = {
        "no_archive": col("url").isNull(),
        "not_downloaded": col("answered").isNull(),
    }
    return (
        targets.join(download_flags, "url", "left")
        .join(archive_outcomes, "url", "left")
        .withColumn(
            "outcome",
            coalesce(
                "outcome",
                first_matching_condition(missing_conditions, otherwise="empty"),
            ),
        )
    )
