"""From raw documents to shuffled training shards.

Each stage takes a Spark session, the documents output by the previous stage, and the corpus
directory with the `labels` and `benchmark` tables. All but the last preserve the input schema.
Every stage accepts nulls in any column, duplicate rows and extra columns, processes texts of
any length without truncation, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linewright.llm import recipe
from linewright.llm.decontamination import drop_contaminated
from linewright.llm.sharding import shuffle_into_shards, write_shards
from linewright.llm.simhash import drop_near_duplicates
from linewright.session import build_session
from linewright.sources.scratch import (
    create_scratch_folder,
    scratch_scope,
    temporary_pins,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier scores below the threshold.

    Identical texts get the same score, and null is treated as empty. Without labels, all are kept.
    """
    classifier = recipe.quality_classifier(
        docs, recipe.read_table(spark, sf_dir, "labels")
    )
    return docs.where(classifier.score(col("text")) >= recipe.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of near duplicates.

    Duplicate rows are kept at most once, and texts without words form a single cluster.
    """
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source has its target share of the words.

    Null is treated as a separate source. Documents without words add nothing and are dropped.
    """
    return recipe.build_source_mix(docs).documents()


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, duplicates included, a unique random (`shard`, `slot`) and its `bucket`."""
    return shuffle_into_shards(docs, recipe.SHARDS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet and reading it back.

    Shards are written to `output_dir`, which must not exist yet. It defaults to a scratch directory
    that lasts as long as the application. Intermediate outputs are removed when the run ends.
    """
    *preprocessing_stages, (_, sharding_stage) = STAGES
    shards_dir = output_dir or f"{create_scratch_folder(spark)}/shards"
    docs = recipe.read_table(spark, sf_dir, "documents")
    with scratch_scope(spark):
        for _, stage in preprocessing_stages:
            with temporary_pins(spark) as pin_result:
                docs = pin_result(stage(spark, docs, sf_dir))
        return write_shards(sharding_stage(spark, docs, sf_dir), shards_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("--data", required=True, help="corpus folder")
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args()
    run(build_session(), args.data, args.output)
