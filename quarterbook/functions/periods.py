"""Statement files and the quarters that their folders name.

Dates inside the files are unreliable, so a period always comes from the folder directly above the file:
'3T2025' gives the labels quarter '3T' and year '2025'. Labels are not checked. A period is *regular*
if its quarter is 1T to 4T and its year has four digits; only regular periods have dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    md5,
    struct,
    substring,
    substring_index,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    upper,
    when,
)

from quarterbook.functions.columns import column_function

QUARTERS = ("1T", "2T", "3T", "4T")

_SECONDS_PER_DAY = 86_400


@column_function
def is_csv(path: Column) -> Column:
    """Whether the path ends in '.csv' or '.CSV'; mixed spellings don't count."""
    return path.endswith(".csv") | path.endswith(".CSV")


@column_function
def parent_folder(path: Column) -> Column:
    """The path segment directly before the file name. The path must have one."""
    return substring_index(substring_index(path, "/", -2), "/", 1)


@column_function
def in_period_folder(path: Column) -> Column:
    """Whether the folder directly above the file has a 'T' in either case."""
    folder = parent_folder(path)
    return path.contains("/") & (folder.contains("T") | folder.contains("t"))


@column_function
def is_period_file(path: Column) -> Column:
    """Whether the path is that of a statement file."""
    return is_csv(path) & in_period_folder(path)


@column_function
def quarter_label(path: Column) -> Column:
    """A period file's folder name up to and including its first 'T', in upper case."""
    return concat(substring_index(_period_name(path), "T", 1), lit("T"))


@column_function
def year_label(path: Column) -> Column:
    """What follows the quarter label, up to any second 'T'. It may be empty."""
    return substring_index(substring_index(_period_name(path), "T", 2), "T", -1)


@column_function
def file_precedence(path: Column) -> Column:
    """Sort key among the files of one period: '.csv' before '.CSV', then by path."""
    return struct(path.endswith(".CSV").alias("upper_case"), path.alias("path"))


@column_function
def period_label(year: Column, quarter: Column) -> Column:
    """The label shown to users, such as '1T/2025'."""
    return concat(quarter, lit("/"), year)


@column_function
def is_regular(year: Column, quarter: Column) -> Column:
    """Whether the labels name a calendar quarter of the years 1000 to 9999. There are 36,000 of those."""
    return quarter.isin(*QUARTERS) & year.rlike(r"\A[1-9][0-9]{3}\z")


@column_function
def quarter_index(year: Column, quarter: Column) -> Column:
    """A number that grows by one with each calendar quarter; null for an irregular period."""
    return when(
        is_regular(year, quarter), year.cast("int") * 4 + F.ascii(quarter) - ord("1")
    )


@column_function
def quarter_start(index: Column) -> Column:
    """The first day of the quarter with this `quarter_index`."""
    return make_date(floor(index / 4).cast("int"), index % 4 * 3 + 1, lit(1))


@column_function
def period_start(year: Column, quarter: Column) -> Column:
    """The first day of a regular period, else null."""
    return quarter_start(quarter_index(year, quarter))


@column_function
def period_partition(year: Column, quarter: Column) -> Column:
    """A folder name for the period that is safe on any file system.

    Irregular periods are hashed to 65,536 names, so no data can make more than about 100,000 folders.
    """
    irregular = concat(
        lit("irregular-"), substring(md5(period_label(year, quarter)), 1, 4)
    )
    return when(is_regular(year, quarter), concat_ws("-", year, quarter)).otherwise(
        irregular
    )


@column_function
def utc_date(instant: Column) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


@column_function
def first_quarter_from(instant: Column) -> Column:
    """The `quarter_index` of the first quarter that begins, at 00:00 UTC, on or after the instant."""
    day = utc_date(timestamp_micros(unix_micros(instant) - 1))
    return F.year(day) * 4 + F.quarter(day)


def _period_name(path: Column) -> Column:
    # Labels that can't be null keep joins on them from pushing null checks down to every ledger line.
    return upper(parent_folder(coalesce(path, lit(""))))
