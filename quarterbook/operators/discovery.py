"""Discover the latest quarters in the portals' directory listings.

A portal's root page lists years, a year's page lists quarters as ZIP files or folders, and a quarter's folder
lists its files. A *target* is a quarter selected for download.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    row_number,
    size,
    split,
    transform,
    when,
)

from quarterbook.core.keyed import keep_last
from quarterbook.functions.anchors import anchors
from quarterbook.functions.text import replace_literal
from quarterbook.sources.archives import HTTP_OK

ROOT_SUFFIX = "/balancos/"
TARGET_KEYS = ("root_url", "period")

# Markers for the parent-directory and sorting links that a web server adds to a listing.
PARENT_LINK_TEXT = "Parent"
SORTING_HREF = "?C="


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract listing entries from successfully fetched pages: `page_url`, 1-based `pos`, `href` and `link_text`."""
    entries = F.filter(
        anchors("html"),
        lambda link: ~link["link_text"].contains(PARENT_LINK_TEXT)
        & ~link["href"].contains(SORTING_HREF),
    )
    links = pages.where(col("http_status") == HTTP_OK).select(
        "url", posexplode(entries).alias("index", "link")
    )
    return links.select(
        col("url").alias("page_url"), (col("index") + 1).alias("pos"), "link.*"
    )


def find_latest_periods(
    links: DataFrame, limit: int | None = 3, root_suffix: str = ROOT_SUFFIX
) -> DataFrame:
    """Return each portal's latest `limit` targets (all if None): `root_url`, `period`, `pick_no`, `url` and `is_zip`.

    Any entry on a year's page that contains the year and a 'T' counts as a quarter. Ordering is lexicographic,
    so if a quarter has both a folder and a ZIP file, the folder takes precedence.
    """
    href, year = col("href"), col("year")
    years = (
        links.where(
            col("page_url").endswith(root_suffix) & href.rlike(r"\A/*+[0-9][0-9/]*+\z")
        )
        .select(
            col("page_url").alias("root_url"), replace_literal(href, "/").alias("year")
        )
        .distinct()
        .withColumn("page_url", concat("root_url", year, lit("/")))
    )
    candidates = (
        links.where(col("page_url").rlike(r"/[0-9]+/\z") & href.rlike("[Tt]"))
        .join(years, "page_url")
        .where(href.contains(year))
        .withColumn("period", replace_literal(replace_literal(href, "/"), ".zip"))
    )
    # Filtering on the rank lets Spark apply a window group limit of `limit` rows in each task before the shuffle.
    recency_window = Window.partitionBy("root_url").orderBy(year.desc(), href.desc())
    return (
        keep_last(candidates, TARGET_KEYS, year, href)
        .withColumn("pick_no", row_number().over(recency_window))
        .where(lit(True) if limit is None else col("pick_no") <= limit)
        .select(
            *TARGET_KEYS,
            "pick_no",
            concat("page_url", href).alias("url"),
            href.rlike(r"(?i)\.zip\z").alias("is_zip")
        )
    )


def with_archive_url(targets: DataFrame, links: DataFrame) -> DataFrame:
    """Add `archive_url`: a ZIP target's own URL, or the first '.zip' entry of its folder; null if there is none."""
    first_archives = (
        links.where(col("href").endswith(".zip"))
        .groupBy(col("page_url").alias("url"))
        .agg(min_by("href", "pos").alias("first_archive"))
    )
    archive_url = when(col("is_zip"), col("url")).otherwise(
        concat("url", "first_archive")
    )
    return targets.join(first_archives, "url", "left").select(
        *targets.columns, archive_url.alias("archive_url")
    )


def with_landing_folder(targets: DataFrame) -> DataFrame:
    """Add `landing_folder`, the target's path in the landing area."""
    portal = regexp_replace("root_url", r"\Ahttps://", "")
    return targets.withColumn("landing_folder", concat(portal, "period", lit("/")))


def explode_parent_folders(entries: DataFrame, output_column: str) -> DataFrame:
    """Explode each entry into one row per ancestor folder of its `source_file`, with the folder in `output_column`."""
    segments = split(regexp_replace("source_file", r"/\z", ""), "/")
    parents = F.slice("segments", 1, size("segments") - 1)
    folders = transform(
        parents,
        lambda _, depth: concat_ws("/", F.slice("segments", 1, depth + 1), lit("")),
    )
    return (
        entries.withColumn("segments", segments)
        .withColumn(output_column, explode(folders))
        .drop("segments")
    )


def get_non_empty_folders(listing: DataFrame) -> DataFrame:
    """Return each distinct `landing_folder` that contains a listed entry at any depth."""
    return (
        explode_parent_folders(listing, "landing_folder")
        .select("landing_folder")
        .distinct()
    )


def find_pending_targets(targets: DataFrame, non_empty_folders: DataFrame) -> DataFrame:
    """Return targets whose `landing_folder` is missing or empty. Restated quarters are therefore not fetched again."""
    return targets.join(non_empty_folders, "landing_folder", "left_anti").select(
        targets.columns
    )
