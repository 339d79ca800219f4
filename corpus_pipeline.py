"""Build training shards from raw documents: filter toxic text, deduplicate, decontaminate, mix sources and shard.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the corpus tables. All stages handle
nulls in any column, duplicate rows and empty tables, and preserve any extra columns in `docs`.

    spark-submit corpus_pipeline.py DATA OUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.storage import materialize, workspace
from quarterbook.llm.decontamination import drop_contaminated, find_contamination
from quarterbook.llm.jaccard_join import (
    deduplicate_by_group,
    find_near_duplicate_groups,
)
from quarterbook.llm.jobs import (
    SHARDS,
    SOURCE_WEIGHTS,
    stored_size_bytes,
    training_labels,
)
from quarterbook.llm.mixing import assign_cyclic_weights, plan_mix
from quarterbook.llm.sharding import assign_shards, write_shards
from quarterbook.llm.tables import read_table
from quarterbook.llm.toxicity import drop_toxic, train_toxicity_model
from quarterbook.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a weakly supervised classifier trained on `docs` and `labels`. Keep empty texts."""
    return drop_toxic(docs, train_toxicity_model(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group (5-word shingle Jaccard >= 80%). Keep empty texts."""
    return deduplicate_by_group(
        docs, find_near_duplicate_groups(docs, width=5, percent=80)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a `benchmark` item or contain a shorter item. Keep empty texts."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero to three times to match source weights 1, 2, 3, 1, ... Drop empty texts."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).whole_documents(
        docs
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row, including duplicates, clustered by source, language and size."""
    return assign_shards(docs, ["source", "lang", stored_size_bytes()], SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`. Each result is written as Parquet to shared storage and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace(spark) as materialize_temp:
        for _, stage in cleaning_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="a new folder, which gets one subfolder per shard"
    )
    args = parser.parse_args()
    write_shards(run(build_session(), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
