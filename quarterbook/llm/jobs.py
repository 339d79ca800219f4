"""Jobs that run the operators on a directory of corpus tables, each returning one row per document or page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    transform,
)

from quarterbook.llm.decontamination import find_contamination
from quarterbook.llm.jaccard_join import find_near_duplicate_groups
from quarterbook.llm.language import identify_languages, train_language_model
from quarterbook.llm.main_text import extract_main_text
from quarterbook.llm.mixing import assign_cyclic_weights, plan_mix
from quarterbook.llm.secret_scan import INFERRED, RULES, scan_secrets
from quarterbook.llm.sharding import assign_shards
from quarterbook.llm.tables import fold, read_table
from quarterbook.llm.toxicity import score_toxicity, train_toxicity_model

SOURCE_WEIGHTS = (1, 2, 3)
SHARDS = 8


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold(4) == 2)
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to its original size, with source weights 1, 2, 3, 1, ... and up to three epochs each."""
    docs = read_table(spark, data_dir, "documents")
    mix = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus into eight shards with equal row counts, clustered by source, language and size."""
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        stored_size_bytes().alias("size"),
        crc32(col("text").cast("binary")).alias("crc"),
    )
    return assign_shards(doc_metadata, ["source", "lang", "size"], SHARDS).selectExpr(
        "doc_id",
        "size",
        "coalesce(crc, 0) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
        "curve_index",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using 4-word shingles and a Jaccard similarity of at least 85%."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), width=4, percent=85
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document, with a count per rule and a checksum of the rule-matched spans."""
    rule_findings = F.filter("findings", lambda finding: finding["kind"] != INFERRED)
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(findings, finding -> finding.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in RULES
        ),
        sha2(_format_findings(rule_findings), 256).alias("base_sha256"),
        _format_findings(col("findings")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document fall in 10-grams shared with benchmark items, and which items match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of a fifth of the documents to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _label_is_held_out().alias("held_out"), "score", "predicted"
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manual labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").where(~_label_is_held_out())


def stored_size_bytes() -> Column:
    """Return the size of `text` in a shard: its UTF-8 byte length plus a one-byte terminator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def _label_is_held_out() -> Column:
    return fold(5) == 0


def _format_findings(findings: Column) -> Column:
    spans = transform(
        findings, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(spans, ",")
