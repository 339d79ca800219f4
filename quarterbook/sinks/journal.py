"""Track which ledger files have been loaded into a stored table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quarterbook.sinks.tables import AppendTable, Table

_LABEL_PREFIX = "update-"


@dataclass(frozen=True)
class FileJournal:
    """A write-ahead log of the source files in each numbered update of `table`.

    An update logs its files first, then commits the table with the returned label. A log entry takes effect only
    once that update is committed, so a failure between the two steps neither loses nor duplicates a file.

    `finished_parts` lists the ledger's fully processed Parquet part files. It is only used to avoid rereading them.
    """

    table: Table
    notes: AppendTable
    finished_parts: AppendTable

    def updates(self) -> int:
        """Return the number of updates committed to the table."""
        label = self.table.current_label()
        return int(label.removeprefix(_LABEL_PREFIX)) if label else 0

    def taken(self) -> DataFrame:
        """Return the `source_file` of every file committed to the table."""
        pending_label = self._next_label()
        return self.notes.read_folders(
            *(
                folder
                for label, folder in self.notes.portions().items()
                if label != pending_label
            )
        )

    def note(self, files: DataFrame) -> str:
        """Log the files of the next update and return the label to commit the table with."""
        label = self._next_label()
        self.notes.append(files, label)
        return label

    def unfinished(self, part_files: DataFrame) -> DataFrame:
        """Return the ledger part files that are new or modified."""
        return part_files.join(
            self.finished_parts.read(), part_files.columns, "left_anti"
        )

    def finish(self, part_files: DataFrame) -> None:
        """Mark part files as processed, meaning every source file with rows in them has been loaded."""
        self.finished_parts.append(
            part_files, f"parts-{self.finished_parts.current_number() + 1}"
        )

    def _next_label(self) -> str:
        return f"{_LABEL_PREFIX}{self.updates() + 1}"
