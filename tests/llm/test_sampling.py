from quarterbook.llm.sampling import sample_per_group
from tests.support.compare import assert_same_rows, collect_rows


def test_sample_per_group_handles_skew_and_duplicates(spark, like_a_cluster):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "least(id DIV 5, 3) AS lang", "xxhash64(least(id, 900)) AS draw"
    )
    distinct_rows = sorted(set(collect_rows(df)))
    expected = [
        row
        for lang in range(4)
        for row in [row for row in distinct_rows if row[0] == lang][:20]
    ]
    assert_same_rows(sample_per_group(df, "lang", 20), expected)
