from pyspark.sql.functions import col

from quarterbook.llm.neighbours import (
    circular_lead,
    partition_by_id_range,
    drop_overlap_rows,
)
from tests.llm.corpus import documents
from tests.support.compare import assert_same_rows


def test_circular_lead_breaks_id_ties_by_text(spark):
    rows = [{"doc_id": i // 4, "text": text} for i, text in enumerate("dcbahgfe")]
    result = partition_by_id_range(documents(spark, rows)).withColumn(
        "next_text", circular_lead(col("text"))
    )
    assert_same_rows(
        drop_overlap_rows(result).select("text", "next_text"),
        zip("abcdefgh", "bcdefgha"),
    )
