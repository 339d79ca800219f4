"""Streaming output is independent of arrival order, batch size and restarts."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from quarterbook.sinks.tables import UpsertTable
from quarterbook.streaming import jobs
from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import (
    append_rows,
    make_change_row,
    make_ledger_rows,
    read_rows,
    registry,
    tax_id,
    write_inputs,
)

# Maps each streaming job to its (source table, sink table).
STREAMS = {
    "stream_landed_files": ("landed_files", "live/file_sums"),
    "stream_serving_table": ("ledger_lines", "live/expenses"),
    "stream_state_totals": ("ledger_lines", "live/state_totals"),
    "stream_landing_monitor": ("ledger_lines", "live/landing_counts"),
    "stream_registry_changes": ("registry_changes", "live/changed_operators"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_handles_out_of_order_rows_and_failures_before_and_after_commit(
    spark, odd_dir, tmp_path, catalog, stop_at_commit, name
):
    source, sink = STREAMS[name]
    rows = read_rows(odd_dir, source)
    Random(4).shuffle(rows)
    append_rows(tmp_path, "registry_rows", read_rows(odd_dir, "registry_rows"))

    def run_stream(*batch_indices):
        for batch_index in batch_indices:
            append_rows(tmp_path, source, rows[batch_index::4])
        return getattr(jobs, name)(
            spark, str(tmp_path), catalog.root, files_per_batch=1
        )

    assert not run_stream(0).isEmpty()
    with stop_at_commit(sink):
        run_stream(1)
    with stop_at_commit(sink, after=True):
        run_stream(2)

    if source == "landed_files":
        expected = brute_force.compute_filing_totals(
            {row["source_file"]: row["payload"] for row in rows}
        )
    else:
        expected = collect_rows(run_sql(name, odd_dir))
    assert_same_rows(run_stream(3), expected)
    assert_same_rows(run_stream(), expected)


def test_late_file_with_higher_precedence_replaces_serving_row(
    spark, tmp_path, catalog
):
    data_dir = write_inputs(
        tmp_path, registry_rows=registry(("1", tax_id(1), "ALFA", None, None))
    )
    arrivals = [
        ("m.csv", "10"),
        ("A.CSV", "99"),
        ("m.csv", "5"),
        ("b.csv", "1"),
        ("m.csv", "70"),
    ]
    serving_rows = []
    for line_no, (name, amount) in enumerate(arrivals):
        append_rows(
            data_dir,
            "ledger_lines",
            make_ledger_rows((f"1T2025/{name}", "1", "41", amount), first_line=line_no),
        )
        (row,) = jobs.stream_serving_table(spark, data_dir, catalog.root).collect()
        serving_rows.append((row.source_file[-5:], row.amount))
    assert serving_rows == [
        ("m.csv", 10),
        ("m.csv", 10),
        ("m.csv", 15),
        ("b.csv", 1),
        ("b.csv", 1),
    ]


@pytest.mark.parametrize("name", ["stream_serving_table", "stream_registry_changes"])
def test_micro_batch_writes_only_changed_keys(spark, tmp_path, catalog, name):
    data_dir = write_inputs(
        tmp_path, registry_rows=registry(*((str(n), tax_id(n)) for n in range(50)))
    )
    table = (
        catalog.live_expenses
        if name == "stream_serving_table"
        else catalog.changed_operators
    )
    for record_ids in (range(50), [57]):
        lines = (("1T2025/a.csv", str(n % 50), "41", "1") for n in record_ids)
        append_rows(
            data_dir, "ledger_lines", make_ledger_rows(*lines, first_line=record_ids[0])
        )
        append_rows(
            data_dir,
            "registry_changes",
            [make_change_row(n, "upsert", str(n % 50)) for n in record_ids],
        )
        assert getattr(jobs, name)(spark, data_dir, catalog.root).count() == 50
        assert table.read_folders(table.live_folders()[0]).count() == len(record_ids)


def test_compaction_skips_large_version_and_prunes_only_current_run_writes(
    spark, tmp_path
):
    def open_table():
        def sum_by_id(df):
            return df.groupBy("id").agg(F.sum("n").alias("n"))

        return UpsertTable(
            spark, str(tmp_path), "id bigint, n bigint", fold=sum_by_id, most_parts=3
        )

    previous_run_table = open_table()
    table = open_table()
    for batch_id, key_count in enumerate([50_000, 1, 1, 1, 1, 1, 1]):
        batch_df = spark.range(0, key_count, 1, 1).withColumn("n", lit(1))
        (previous_run_table if batch_id < 2 else table).upsert(
            batch_df, f"batch-{batch_id}"
        )
    assert collect_rows(table.read().agg(count("*"), F.max("n"))) == [(50_000, 7)]
    assert [folder[-1] for folder in table.live_folders()] == ["6", "5", "0"]
    table.prune()
    assert sorted(path.name[-1] for path in tmp_path.iterdir()) == ["0", "1", "5", "6"]
