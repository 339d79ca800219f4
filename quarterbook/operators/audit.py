"""Reconcile row counts and amounts between the raw ledger and the published tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    lit,
    min_by,
    pmod,
    regexp_replace,
    struct,
    trunc,
    when,
    xxhash64,
)

from quarterbook.core.keyed import skew_aware_join
from quarterbook.core.storage import materialize
from quarterbook.core.tuning import get_parallelism, filter_without_pushdown
from quarterbook.functions.identifiers import VALID, clean_operator_id
from quarterbook.functions.money import amount_in_cents, sum_cents, zero_if_null
from quarterbook.functions.periods import file_precedence, is_period_file, period_start
from quarterbook.operators.consolidation import (
    OPERATOR_PERIOD_KEYS,
    get_accepted_operators,
    serving_rows,
)
from quarterbook.operators.intake import filter_period_files
from quarterbook.operators.ledger import (
    FILING_KEYS,
    PERIOD_KEYS,
    clean_lines,
    is_expense,
    aggregate_by_filing,
    with_period,
)
from quarterbook.operators.registry import clean_ids, with_tax_id_validation
from quarterbook.operators.summary import COMPANY_KEYS

_YEAR_FIRST_PATTERN = r"\A([1-9][0-9]{3})([-/])([0-9]{2})\2([0-9]{2})\z"
_DAY_FIRST_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([1-9][0-9]{3})\z"

# Target lines per task and minimum buckets per task for duplicate detection. These do not affect results.
_LINES_PER_TASK = 500_000
_PARTS_PER_TASK = 5


def compute_run_metrics(filings: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row with the row counts after each pipeline step and the top company in the summary.

    Filings are aggregated in a single pass: by operator and period, then by company, then globally.
    """
    is_accepted = col("legal_name").isNotNull()
    operator_periods = filings.groupBy(*OPERATOR_PERIOD_KEYS).agg(
        count("*").alias("filings"), F.sum("amount").alias("total")
    )
    companies = (
        skew_aware_join(
            operator_periods, get_accepted_operators(registry), ["operator_id"]
        )
        .groupBy(*COMPANY_KEYS)
        .agg(
            F.sum("filings").alias("filings"),
            count("*").alias("periods"),
            F.sum("total").alias("total"),
        )
    )
    with_registry = companies.unionByName(
        registry.agg(count("*").alias("operators")), allowMissingColumns=True
    )
    top_company = F.min(
        when(is_accepted, struct((-col("total")).alias("negated_total"), *COMPANY_KEYS))
    )
    validated_count, serving_count = (
        _sum_or_zero(when(is_accepted, col(name))) for name in ("filings", "periods")
    )
    return with_registry.agg(
        _sum_or_zero(col("operators")).alias("registry_operators"),
        _sum_or_zero(col("filings")).alias("summed_rows"),
        validated_count.alias("validated_rows"),
        serving_count.alias("serving_rows"),
        (validated_count - serving_count).alias("duplicates_removed"),
        top_company["legal_name"].alias("leader_name"),
        (-top_company["negated_total"]).alias("leader_total"),
    )


def find_rejected_filings(filings: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Return the filings rejected by tax-id validation, with the `reason`.

    `hidden_valid` flags easy fixes, where a later registry row for the operator has a valid tax id.
    """
    operators = (
        with_tax_id_validation(clean_ids(registry_rows))
        .groupBy("operator_id")
        .agg(
            min_by("tax_id", "row_no").alias("tax_id"),
            min_by("verdict", "row_no").alias("reason"),
            bool_or(col("verdict") == VALID).alias("hidden_valid"),
        )
    )
    validation_results = skew_aware_join(filings, operators, ["operator_id"]).fillna(
        {"reason": "unregistered", "hidden_valid": False}
    )
    return validation_results.where(col("reason") != VALID)


def find_discarded_filings(filings: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the filings dropped by deduplication per operator and period, joined to the retained serving row."""
    serving = serving_rows(filings, registry).select(
        *OPERATOR_PERIOD_KEYS,
        col("source_file").alias("kept_file"),
        col("amount").alias("kept_amount"),
    )
    discarded = skew_aware_join(filings, serving, OPERATOR_PERIOD_KEYS, "inner").where(
        ~col("source_file").eqNullSafe(col("kept_file"))
    )
    return discarded.withColumn("difference", col("amount") - col("kept_amount"))


def reconcile_periods(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Break down each period's expense total into rejected, discarded and served amounts."""
    lines = clean_lines(ledger).withColumn("cents", when(is_expense(), col("cents")))
    filings = aggregate_by_filing(
        lines,
        line_count=count("*"),
        expense_lines=count("cents"),
        amount=sum_cents("cents"),
    )
    precedence = when(col("expense_lines") > 0, file_precedence("source_file"))
    operator_periods = filings.groupBy(*OPERATOR_PERIOD_KEYS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("line_count", "expense_lines", "amount")
        ),
        min_by("amount", precedence).alias("first_amount"),
    )
    is_accepted = col("tax_id").isNotNull()
    amount = col("amount")
    first_amount = col("first_amount")
    totals = {
        "expense_total": amount,
        "rejected_total": when(~is_accepted, amount),
        "discarded_total": when(is_accepted, amount - first_amount),
        "served_total": when(is_accepted, first_amount),
    }
    periods = (
        skew_aware_join(
            operator_periods, get_accepted_operators(registry), ["operator_id"]
        )
        .groupBy(*PERIOD_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in ("line_count", "expense_lines")),
            *(zero_if_null(F.sum(value)).alias(name) for name, value in totals.items()),
        )
    )
    files = with_period(
        filter_without_pushdown(
            ledger.select("source_file").distinct(), is_period_file("source_file")
        )
    )
    return (
        files.groupBy(*PERIOD_KEYS)
        .agg(count("*").alias("files"))
        .join(periods, list(PERIOD_KEYS))
    )


def profile_files(ledger: DataFrame) -> DataFrame:
    """Count each file's lines with data quality issues that cleaning silently fixes or drops."""
    line_counts = _count_line_occurrences(
        ledger.select(*FILING_KEYS, "account", "amount_raw")
    )
    cents = col("cents")
    quality_checks = {
        "no_operator": clean_operator_id("operator_id") == "",
        "no_account": col("account").isNull(),
        "unreadable_amounts": cents.isNull(),
        "zero_amounts": cents == 0,
        "negative_amounts": cents < 0,
    }
    return (
        line_counts.withColumn("cents", amount_in_cents("amount_raw"))
        .groupBy("source_file")
        .agg(
            F.sum("lines").alias("line_count"),
            *_count_lines_where(quality_checks),
            (F.sum("lines") - count("*")).alias("repeated_lines"),
        )
    )


def compare_dates_with_folders(ledger: DataFrame) -> DataFrame:
    """Count missing, unparseable, in-period and out-of-period dates for each file with a valid period."""
    raw_date = col("date_raw")
    parsed_date = col("day")
    iso_date = coalesce(
        when(
            raw_date.rlike(_YEAR_FIRST_PATTERN),
            regexp_replace(raw_date, _YEAR_FIRST_PATTERN, "$1-$3-$4"),
        ),
        when(
            raw_date.rlike(_DAY_FIRST_PATTERN),
            regexp_replace(raw_date, _DAY_FIRST_PATTERN, "$3-$2-$1"),
        ),
    )
    # Aggregate before parsing, since each file has few distinct dates.
    date_counts = (
        filter_period_files(ledger)
        .groupBy("source_file", raw_date)
        .agg(count("*").alias("lines"))
    )
    date_counts = with_period(date_counts).withColumns(
        {
            "day": iso_date.try_cast("date"),
            "period_start": period_start("year", "quarter"),
        }
    )
    is_in_period = trunc(parsed_date, "quarter") == col("period_start")
    date_checks = {
        "missing_dates": raw_date.isNull(),
        "unreadable_dates": raw_date.isNotNull() & parsed_date.isNull(),
        "inside_dates": is_in_period,
        "outside_dates": ~is_in_period,
    }
    files = date_counts.groupBy("source_file").agg(
        F.min("period_start").alias("period_start"), *_count_lines_where(date_checks)
    )
    return files.where(col("period_start").isNotNull())


def _count_line_occurrences(lines: DataFrame) -> DataFrame:
    """Count occurrences of each distinct row as `lines`, keeping partition size independent of ledger size.

    Most lines are unique, so map-side aggregation would only hold a whole split in memory. Small files stay in one
    partition, keeping later per-file sums cheap. Large files are salted by row hash, so duplicates stay co-located.
    """
    num_partitions = max(
        get_parallelism(lines.sparkSession), lines.count() // _LINES_PER_TASK
    )
    salt_counts = lines.groupBy("source_file").agg(
        ceil(count("*") * _PARTS_PER_TASK / _LINES_PER_TASK).alias("parts")
    )
    salt = when(col("parts").isNull(), 0).otherwise(
        pmod(xxhash64(*lines.columns), "parts")
    )
    salted = skew_aware_join(
        lines, materialize(salt_counts.where("parts > 1")), ["source_file"]
    ).withColumn("part", salt)
    repartitioned = salted.repartition(num_partitions, "source_file", "part")
    return (
        repartitioned.groupBy(*lines.columns, "part")
        .agg(count("*").alias("lines"))
        .drop("part")
    )


def _count_lines_where(conditions: dict[str, Column]) -> list[Column]:
    return [
        _sum_or_zero(when(condition, col("lines"))).alias(name)
        for name, condition in conditions.items()
    ]


def _sum_or_zero(counts: Column) -> Column:
    return coalesce(F.sum(counts), lit(0))
