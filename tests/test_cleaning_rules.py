"""Example-based and property-based tests for the column cleaning rules."""

import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from quarterbook.functions import identifiers, money, patterns, periods
from quarterbook.functions.anchors import anchors
from quarterbook.operators.registry import with_tax_id_validation
from tests.support import brute_force
from tests.support.tables import append_check_digits

batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, column_fn, rows, schema="a string"):
    """Call the function with the input columns as arguments and return its value for each row."""
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [
        value for (value,) in df.coalesce(1).select(column_fn(*df.columns)).collect()
    ]


def assert_cases(spark, column_fn, cases, schema="a string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, schema))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_sql_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_cleans_operator_ids(spark):
    cases = {
        "123456.0": "123456",
        "12-34": "1234",
        "005711": "005711",
        "1.234": "1",
        " 77 ": "77",
        "٣4": "4",
    }
    assert_cases(
        spark,
        identifiers.clean_operator_id,
        cases | dict.fromkeys(["abc", "", ".5", None], ""),
    )


def test_parses_operator_numbers(spark, either_sql_mode):
    cases = {
        "005711": 5711,
        "0" * 40 + "1": 1,
        "2147483647": 2_147_483_647,
        "2147483648": None,
        "": None,
    }
    assert_cases(spark, identifiers.operator_number, cases)


def test_parses_amounts_to_cents(spark, either_sql_mode):
    valid_cases = {
        "1.000,00": 100_000,
        "-1.234,5": -123_450,
        "1234.56": 12_345_600,
        "1e3": 100_000,
        "1,75E+4": 1_750_000,
        ",5": 50,
        "5,": 500,
        "+7": 700,
        "\t 7,10\r\n": 710,
        "0,005": 1,
        "-0,005": -1,
        "0,00499999999999999999999999999999999999999999": 0,
        "5e-3": 1,
        "9999999999999999,99": 999_999_999_999_999_999,
        "0" * 50 + "1": 100,
        "0e99": 0,
        "1e-999999999": 0,
        "1e-99999999999999999999": 0,
    }
    invalid_inputs = [
        None,
        "",
        "-",
        ",",
        "ND",
        "1,2,3",
        "(5,00)",
        "R$ 5,00",
        "inf",
        "NaN",
        "1_000",
        "1 000",
        "1e",
        "5d",
    ]
    invalid_inputs += [
        "10000000000000000",
        "9999999999999999,995",
        "1e2147483647",
        "٣",
        "\x015",
        "5\N{NO-BREAK SPACE}",
    ]
    assert_cases(
        spark, money.amount_in_cents, valid_cases | dict.fromkeys(invalid_inputs)
    )


@batch_settings
@given(
    st.lists(
        st.text("0011559..,,-+e ", max_size=7) | st.text("019.,", max_size=24),
        min_size=100,
        max_size=200,
    )
)
def test_amount_parsing_matches_reference(spark, texts):
    parsed = evaluate(
        spark, lambda raw: money.from_cents(money.amount_in_cents(raw)), texts
    )
    assert parsed == [brute_force.amount(text) for text in texts]


def test_sum_cents_is_exact_beyond_64_bits(spark):
    cents = [999_999_999_999_999_999] * 50 + [
        -123_456_789_012_345_678,
        -1,
        1_000_000,
        None,
    ]
    total_df = spark.createDataFrame([(value,) for value in cents], "cents long").agg(
        money.sum_cents("cents")
    )
    assert total_df.first()[0] == Decimal(sum(filter(None, cents))).scaleb(-2)


def test_divide_to_cents_avoids_double_rounding(spark):
    cases = [
        ("0.01", 2),
        ("-0.01", 2),
        ("0.01", 3),
        ("0.00", 5),
        ("49999.99", 10**7),
        ("9" * 25 + ".99", 7),
    ]
    rows = [(Decimal(total), count) for total, count in cases]
    with localcontext(prec=60):
        expected = [
            (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for total, count in rows
        ]
    assert (
        evaluate(spark, money.divide_to_cents, rows, "total decimal(38,2), count long")
        == expected
    )


def test_validates_tax_ids(spark, either_sql_mode):
    tax_ids_by_status = {
        "valid": [
            "11222333000181",
            "11.444.777/0001-61",
            " 12345678000195x",
            "00000000000191",
            "10000008000101",
        ],
        "check_digit": ["11222333000171", "11222333000182"],
        "same_digits": ["00000000000000", "77.777.777/7777-77"],
        "length": ["191", "N/A", "", "112223330001810"],
        "missing": [None],
    }
    expected = {
        tax_id: status
        for status, tax_ids in tax_ids_by_status.items()
        for tax_id in tax_ids
    }
    validated_df = with_tax_id_validation(
        spark.createDataFrame([(tax_id,) for tax_id in expected], "tax_id string")
    )
    assert dict(validated_df.select("tax_id", "verdict").collect()) == expected


def test_exactly_one_check_digit_pair_is_valid(spark):
    bases = [f"{number * 7_919_170_339 % 10**12:012d}" for number in range(1, 60)]
    tax_ids = [
        f"{base}{check_digits:02d}" for base in bases for check_digits in range(100)
    ]
    statuses = evaluate(spark, identifiers.tax_id_verdict, tax_ids)
    valid_ids = [
        tax_id for tax_id, status in zip(tax_ids, statuses) if status == "valid"
    ]
    assert valid_ids == [append_check_digits(base) for base in bases]


def test_identifies_period_files(spark):
    matching_paths = [
        "1T2025/a.csv",
        "x/3t2024/A.CSV",
        "x/1T2025/extra/a.csv",
        "T/.csv",
    ]
    ignored_paths = [
        "1T2025.csv",
        "/t.csv",
        "1T2025/dados/a.csv",
        "1T2025/a.Csv",
        "1T2025/a.csv/",
        "1T2025//a.csv",
    ]
    assert_cases(
        spark,
        periods.is_period_file,
        dict.fromkeys(matching_paths, True) | dict.fromkeys(ignored_paths, False),
    )


def test_extracts_period_labels(spark):
    cases = {
        "a/1T2025/f.csv": ("1T", "2025"),
        "3t2024/f.csv": ("3T", "2024"),
        "2025/1T/f.csv": ("1T", ""),
        "2025_1T/f.csv": ("2025_1T", ""),
        "extra/f.csv": ("EXT", "RA"),
        "1T2025_retificado/f.csv": ("1T", "2025_RE"),
        " 1T2025 /f.csv": (" 1T", "2025 "),
    }
    assert_cases(
        spark,
        lambda path: struct(periods.quarter_label(path), periods.year_label(path)),
        cases,
    )


def test_parses_period_start_dates(spark, either_sql_mode):
    valid_cases = {
        ("2025", "1T"): date(2025, 1, 1),
        ("2024", "4T"): date(2024, 10, 1),
        ("1000", "2T"): date(1000, 4, 1),
    }
    invalid_inputs = [
        ("2025", "5T"),
        ("", "1T"),
        ("0999", "1T"),
        ("02025", "1T"),
        ("2025\n", "1T"),
        ("RA", "EXT"),
    ]
    assert_cases(
        spark,
        periods.period_start,
        valid_cases | dict.fromkeys(invalid_inputs),
        "year string, quarter string",
    )


def test_quarter_starts_at_midnight_utc(spark):
    cases = {
        datetime(2024, 12, 31, 23, 59, 59, 999_999, UTC): date(2025, 1, 1),
        datetime(2025, 1, 1, tzinfo=UTC): date(2025, 1, 1),
        datetime(2025, 1, 1, 0, 0, 0, 1, UTC): date(2025, 4, 1),
        datetime(1969, 9, 30, 23, tzinfo=UTC): date(1969, 10, 1),
    }
    assert_cases(
        spark,
        lambda timestamp: periods.quarter_start(periods.first_quarter_from(timestamp)),
        cases,
        "a timestamp",
    )


def test_extracts_html_anchors(spark):
    cases = {
        '<a href="a.zip">A</a><A\nHREF = \'b"/\' class=x><b>B</b> </A >': [
            ("a.zip", "A"),
            ('b"/', "B "),
        ],
        "<a rel=nofollow href=c/d.zip title=it's></a>": [("c/d.zip", "")],
        '<a title="href=no > x" data-href="no" hidden href="yes" href="no">1 < 2</a>': [
            ("yes", "1 < 2")
        ],
        '<a href="&amp;lt;&quot;">&apos;&gt;&nbsp;&#65;</a>': [
            ('&lt;"', "'>&nbsp;&#65;")
        ],
        '<abbr href="x">i</abbr><a name="end">end</a><a href="">here</a>': [
            ("", "here")
        ],
        '<a href="closed">x</a><a href="open">y': [("closed", "x")],
        "<a href=x>" * 50_000: [],
        f'<a href="long">{"y" * 500_000}</a>': [("long", "y" * 500_000)],
    }
    assert_cases(spark, anchors, cases)


def evaluate_search(spark, cases, column="legal_name"):
    def search(text, term):
        matcher = patterns.matcher(patterns.search_pattern(term, lit(column)))
        return patterns.matches(patterns.comparable(text, lit(column)), matcher)

    return evaluate(spark, search, cases, "text string, term string")


def test_search_is_case_insensitive_for_ascii_only(spark):
    hits = ["alfa", "a_fa", "%", "", None, "SAÚDE", "saÚde", "l%sa_de"]
    misses = ["saúde", "\\", "alfa_saÚde_", "de%alfa", ".", "[a]"]
    assert evaluate_search(spark, [("ALFA SAÚDE", term) for term in hits + misses]) == [
        True
    ] * len(hits) + [False] * len(misses)


def test_tax_id_search_ignores_formatting_punctuation(spark):
    cases = [
        ("11.444.777/0001-61", "7770001"),
        ("11444777000161", "777/0001-"),
        ("1", "./-"),
        ("1 2", "12"),
    ]
    assert evaluate_search(spark, cases, "tax_id") == [True, True, True, False]


def test_search_with_many_wildcards_does_not_hang(spark):
    assert evaluate_search(
        spark, [("a" * 2000, "a%" * 60 + "b"), ("a" * 2000 + "b", "a%" * 60 + "b")]
    ) == [False, True]


@batch_settings
@given(
    st.lists(
        st.tuples(st.text("aB\\.\n😀%", max_size=8), st.text("Ab%_\\.😀", max_size=4)),
        min_size=100,
    )
)
def test_search_matches_regex_reference(spark, cases):
    def matches_like(text, term):
        regex = "".join(
            {"%": ".*", "_": "."}.get(character, re.escape(character))
            for character in term
        )
        return bool(re.search(regex, text, re.DOTALL | re.IGNORECASE))

    assert evaluate_search(spark, cases) == [matches_like(*case) for case in cases]
