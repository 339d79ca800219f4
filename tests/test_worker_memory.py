"""Python worker memory stays bounded regardless of how many files a task processes. File contents are synthetic."""

import gc
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, length, lit, md5

from quarterbook.core.tasks import flat_map_rows
from quarterbook.sinks.landing import land_files
from quarterbook.sources.archives import unpack_archives
from quarterbook.sources.csv_pieces import read_tree_chunks
from quarterbook.sources.inputs import read_input
from quarterbook.sources.tree_access import TreeAccess
from tests.support.tables import make_download_row, files, write_inputs, make_zip

FILE_COUNT = 300
FILE_BYTES = 100_000
MAX_MEMORY_BYTES = 8 << 20


@pytest.fixture(autouse=True)
def without_a_chosen_batch_size(spark, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "1"})
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


@pytest.fixture
def watched(tmp_path):
    """Return a single-task `flat_map_rows` and a getter for its worker's peak bytes over `FILE_COUNT` rows."""
    peak_bytes_file = tmp_path / "held"

    def profiled_flat_map(df, row_fn, schema):
        arrow_memory_samples = []

        def profile_row(**row):
            if not arrow_memory_samples:
                # Arrow imports pandas when it builds its first array. Warm up to exclude that from the measurement.
                pa.array([0])
                tracemalloc.start()
            arrow_memory_samples.append(pa.total_allocated_bytes())
            yield from row_fn(**row)
            if len(arrow_memory_samples) == FILE_COUNT:
                peak_bytes_file.write_text(
                    str(
                        tracemalloc.get_traced_memory()[1]
                        + max(arrow_memory_samples)
                        + get_retained_payload_bytes()
                    )
                )
                tracemalloc.stop()

        def get_retained_payload_bytes():
            live_lists = (obj for obj in gc.get_objects() if type(obj) is list)
            return sum(
                len(row.get("payload") or b"")
                for items in live_lists
                for row in items
                if type(row) is dict
            )

        return flat_map_rows(df.coalesce(1), profile_row, schema)

    return profiled_flat_map, lambda: int(peak_bytes_file.read_text())


def test_worker_processes_files_in_small_batches(spark, watched):
    profiled_flat_map, get_peak_bytes = watched
    input_df = spark.range(FILE_COUNT).selectExpr(
        f"binary(lpad(string(id), {FILE_BYTES}, 'x')) AS payload"
    )
    result_df = profiled_flat_map(
        input_df, lambda payload: [(payload,)], "payload binary"
    )
    assert (
        result_df.select(md5("payload")).collect()
        == input_df.select(md5("payload")).collect()
    )
    assert get_peak_bytes() < MAX_MEMORY_BYTES


def test_file_larger_than_batch_is_not_split(spark):
    input_df = spark.range(0, 3, 1, 1).selectExpr(
        "binary(repeat('x', id * 3000000)) AS payload"
    )
    result_df = flat_map_rows(input_df, lambda payload: [(payload,)], "payload binary")
    assert [size for (size,) in result_df.select(length("payload")).collect()] == [
        0,
        3_000_000,
        6_000_000,
    ]


def test_landing_and_reading_files_use_bounded_memory(
    spark, catalog, tmp_path, monkeypatch, watched
):
    profiled_flat_map, get_peak_bytes = watched
    contents = {
        f"1T2025/{n}.csv": str(n).rjust(FILE_BYTES, "x").encode()
        for n in range(FILE_COUNT)
    }
    files_df = read_input(
        spark,
        write_inputs(tmp_path / "data", landed_files=files(contents)),
        "landed_files",
    )
    monkeypatch.setattr(
        "quarterbook.sources.file_tree.flat_map_rows", profiled_flat_map
    )
    monkeypatch.setattr(
        "quarterbook.sources.csv_pieces.flat_map_rows", profiled_flat_map
    )

    paths_df = land_files(files_df, catalog.landing_area)
    assert get_peak_bytes() < MAX_MEMORY_BYTES

    listing_df = paths_df.withColumns(
        {"location": col("source_file"), "size_bytes": lit(FILE_BYTES)}
    )
    assert (
        dict(
            read_tree_chunks(catalog.landing_area, listing_df)
            .select("source_file", "payload")
            .collect()
        )
        == contents
    )
    assert get_peak_bytes() < MAX_MEMORY_BYTES


def test_unpacking_restated_archives_uses_bounded_memory(
    spark, catalog, tmp_path, monkeypatch, watched
):
    profiled_flat_map, get_peak_bytes = watched
    archives = [
        make_download_row(f"{n}/", make_zip([("a.csv", str(n).rjust(FILE_BYTES, "x"))]))
        for n in range(FILE_COUNT)
    ]
    downloads_df = read_input(
        spark, write_inputs(tmp_path / "data", zip_downloads=archives), "zip_downloads"
    )
    monkeypatch.setattr("quarterbook.sources.archives.flat_map_rows", profiled_flat_map)

    restated_df = downloads_df.withColumns(
        {"folder": col("url"), "edition": lit("second")}
    )
    members = (
        unpack_archives(restated_df, catalog.landing_area)
        .select("url", "outcome", "size_bytes")
        .collect()
    )
    assert sorted(members) == sorted(
        (archive["url"], "ok", FILE_BYTES) for archive in archives
    )
    assert get_peak_bytes() < MAX_MEMORY_BYTES


def test_folder_cache_stays_bounded_when_landing_many_folders(tmp_path):
    access = TreeAccess(tmp_path.as_uri())
    edition = access.new_edition("1T2025/", "second")
    access.switch_edition("1T2025/", "second")
    paths = ["1T2025/a.csv", "x" * 300 + "/a.csv"]
    locations = [access.place(access.draft([b"early"]), path) for path in paths]

    tracemalloc.start()
    try:
        for n in range(10_000):
            access.place(access.draft([b""]), f"{n:0200}/a.csv")
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()

    assert peak_bytes < 2 << 20
    assert locations[0] == edition + "a.csv"
    assert [access.place(access.draft([b"late"]), path) for path in paths] == locations
    assert [(tmp_path / location).read_bytes() for location in locations] == [
        b"late",
        b"late",
    ]


def test_large_arrow_batch_of_archives_is_not_copied_in_full(
    spark, catalog, tmp_path, monkeypatch, configure, watched
):
    profiled_flat_map, get_peak_bytes = watched
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20)})
    archives = [
        make_download_row(f"{n}/", make_zip([("a.csv", str(n).rjust(FILE_BYTES, "x"))]))
        for n in range(FILE_COUNT)
    ]
    downloads_df = read_input(
        spark, write_inputs(tmp_path / "data", zip_downloads=archives), "zip_downloads"
    )
    monkeypatch.setattr("quarterbook.sources.archives.flat_map_rows", profiled_flat_map)

    restated_df = downloads_df.withColumns(
        {"folder": col("url"), "edition": lit("second")}
    )
    members = (
        unpack_archives(restated_df, catalog.landing_area)
        .select("url", "outcome", "size_bytes")
        .collect()
    )
    assert sorted(members) == sorted(
        (archive["url"], "ok", FILE_BYTES) for archive in archives
    )
    assert get_peak_bytes() < MAX_MEMORY_BYTES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == str(64 << 20)
