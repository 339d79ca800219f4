"""Point-in-time filtering of captures against blocklists and allowlists, as of each page's fetch time.

A list is a change log of timestamped entries: `list_name`, `target`, `action` ('block', 'allow' or 'remove'),
`listed_at` and an optional `expires_at`. A target is a host, which also matches its subdomains, and an optional
path, which also matches its subpaths. Scheme, user info, port, query, fragment and the host's case are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    asc_nulls_first,
    asc_nulls_last,
    col,
    concat_ws,
    desc,
    explode,
    flatten,
    least,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from quarterbook.core.keyed import keep_first, skew_aware_join
from quarterbook.core.ordering import SortedGroups
from quarterbook.core.storage import materialize

# In ascending order of precedence, to break ties between a target's entries with the same timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
_HISTORY_KEYS = ["list_name", "target"]
_CAPTURE_KEYS = ["url", "fetched_at"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each block or allow entry with `valid_from` and `valid_to` (exclusive; null if open-ended).

    An entry ends when it expires or is superseded by the next entry for the same list and target, so their intervals
    never overlap. Entries without a host, a timestamp or a known action are ignored, and duplicates count once.
    """
    valid_entries = _with_url_parts(
        entries.select(*_HISTORY_KEYS, "action", "listed_at", "expires_at"), "target"
    ).where(
        col("action").isin(*ACTIONS)
        & col("listed_at").isNotNull()
        & (size("labels") > 0)
    )
    normalized = valid_entries.withColumn(
        "target", _format_target(col("labels"), col("segments"))
    )
    order = [
        "listed_at",
        array_position(lit(list(ACTIONS)), col("action")),
        asc_nulls_last("expires_at"),
    ]
    with_next = (
        SortedGroups.sort(normalized, _HISTORY_KEYS, order)
        .with_next("replaced_at", col("listed_at"))
        .rows
    )
    intervals = with_next.where("action != 'remove'").select(
        *_HISTORY_KEYS,
        "action",
        col("listed_at").alias("valid_from"),
        least("expires_at", "replaced_at").alias("valid_to"),
        size("labels").alias("host_depth"),
        size("segments").alias("path_depth"),
    )
    return intervals.where("valid_to IS NULL OR valid_from < valid_to")


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `blocked` flag, and the `entry` that determines it, to every (`url`, `fetched_at`) row.

    Entries matching the URL at fetch time are ranked by longest host, then longest path, then block over allow,
    then list name. If no entry matches, or the URL or fetch time is missing, `entry` is null and the capture is not
    blocked. Duplicate rows are preserved.
    """
    intervals = materialize(build_validity_intervals(entries))
    fetches = captures.select(_CAPTURE_KEYS).dropna().distinct()
    candidates = _with_url_parts(fetches, "url").select(
        *_CAPTURE_KEYS, explode(_covering_targets(intervals)).alias("target")
    )
    probes = skew_aware_join(
        candidates, intervals.select(_HISTORY_KEYS).distinct(), ["target"], "inner"
    )

    precedence = [
        desc("entry.host_depth"),
        desc("entry.path_depth"),
        desc("entry.action"),
        "entry.list_name",
    ]
    best_matches = keep_first(
        _join_active_entries(probes, intervals), _CAPTURE_KEYS, *precedence
    )
    joined = skew_aware_join(
        captures.select(*_CAPTURE_KEYS, struct("*").alias("row")),
        materialize(best_matches),
        _CAPTURE_KEYS,
    )
    row = col("row").withField("blocked", col("entry.action").eqNullSafe("block"))
    row = row.withField("entry", col("entry").dropFields("host_depth", "path_depth"))
    return joined.select(row.alias("row")).select("row.*")


def _join_active_entries(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join probes to intervals by sorting both into one timeline and forward-filling the latest interval.

    The cost is one sort, regardless of how many captures and entries a target has; a hot key spans many tasks.
    """
    starts = intervals.select(
        *_HISTORY_KEYS, col("valid_from").alias("at"), struct("*").alias("started")
    )
    timeline = starts.unionByName(
        probes.withColumn("at", col("fetched_at")), allowMissingColumns=True
    )
    sorted_timeline = SortedGroups.sort(
        timeline, _HISTORY_KEYS, ["at", asc_nulls_first("url")]
    )
    with_latest = sorted_timeline.with_latest("entry", col("started")).rows
    is_active = "url IS NOT NULL AND entry IS NOT NULL AND (entry.valid_to IS NULL OR `at` < entry.valid_to)"
    return with_latest.where(is_active).select(*_CAPTURE_KEYS, "entry")


def _with_url_parts(df: DataFrame, url_col: str) -> DataFrame:
    """Parse `url_col` and add its host `labels` and path `segments` as array columns."""
    host = lower(regexp_extract(url_col, _URL_PATTERN, 1))
    path = regexp_extract(url_col, _URL_PATTERN, 2)
    parts = {"labels": split(host, r"\."), "segments": split(path, "/")}
    return df.withColumns(
        {name: array_remove(values, "") for name, values in parts.items()}
    )


def _covering_targets(intervals: DataFrame) -> Column:
    """Return every target that would match the URL, up to the maximum host and path depths in `intervals`."""
    max_host_depth, max_path_depth = intervals.agg(
        F.max("host_depth"), F.max("path_depth")
    ).first()
    host_depths = sequence(lit(1), least(size("labels"), lit(max_host_depth or 1)))
    path_depths = sequence(lit(0), least(size("segments"), lit(max_path_depth or 0)))

    def build_host_targets(host_depth: Column) -> Column:
        host = F.slice("labels", -host_depth, host_depth)
        return transform(
            path_depths,
            lambda path_depth: _format_target(host, F.slice("segments", 1, path_depth)),
        )

    return when(size("labels") > 0, flatten(transform(host_depths, build_host_targets)))


def _format_target(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
