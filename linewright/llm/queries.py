"""Predefined jobs over a corpus directory. Each takes a Spark session and that directory.

The directory contains the Parquet tables `documents` (doc_id, text, source), `labels` (doc_id,
quality), `benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id,
embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from linewright.llm import recipe
from linewright.llm.decontamination import flag_contamination
from linewright.llm.extraction import extract_main_text
from linewright.llm.recipe import read_table
from linewright.llm.search import quantize, top_inner_products
from linewright.llm.secret_scan import BASE_KINDS, scan_secrets
from linewright.llm.sharding import shuffle_into_shards, write_shards
from linewright.llm.simhash import near_duplicate_groups
from linewright.llm.starter.findings import starter_secret_model
from linewright.llm.starter.pages import starter_labeller
from linewright.llm.starter.urls import generate_labelled_urls
from linewright.llm.tokens import count_tokens
from linewright.llm.urls import UrlModel, classify_urls
from linewright.sources.scratch import create_scratch_folder

# Brute-force reference query for `nearest_vectors`, in DuckDB's SQL dialect.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
           list_inner_product(asking.steps, other.steps)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def shard_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled shards balanced by row count, and return a manifest.

    `law` names the balancing criterion. `grown_shard` is null because changing the shard count
    reassigns all rows. Null text is treated as empty. Without `output_dir`, the files are deleted
    when the application exits.
    """
    docs = read_table(spark, data_dir, "documents")
    output_path = output_dir or f"{create_scratch_folder(spark)}/shards"
    text_bytes = coalesce("text", lit("")).cast("binary")
    return write_shards(shuffle_into_shards(docs, recipe.SHARDS), output_path).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = near_duplicate_groups(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, starter_labeller()).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top-k other vectors by inner product for each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), recipe.VECTOR_SCALE).alias("embedding")
    )
    queries = vectors.where(col("vec_id") % recipe.QUERY_STRIDE == 0)
    return top_inner_products(queries, vectors, recipe.NEIGHBOURS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of base findings, plus the spans of all findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_secrets(docs, starter_secret_model()).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_findings(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window.

    `tokenizer_dir` defaults to the local directory in the TOKENIZER_DIR environment variable.
    """
    base_uri = tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counts = count_tokens(docs, f"{base_uri}/{recipe.TOKENIZER_FILE}")
    return counts.withColumn("over_limit", col("n_tokens") > recipe.CONTEXT_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    allocation = recipe.build_source_mix(docs).allocation()
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    docs = read_table(spark, data_dir, "documents")
    classifier = recipe.quality_classifier(docs, read_table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id",
        recipe.is_held_out(col("doc_id")).alias("held_out"),
        classifier.score(col("text")).alias("score"),
    ).withColumn("predicted", (col("score") >= recipe.MIN_QUALITY).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using the model when no rule matches."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, UrlModel.fit(generate_labelled_urls(spark)), recipe.URL_RULES
    ).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item and its coverage."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged = flag_contamination(docs, read_table(spark, data_dir, "benchmark"))
    num_tiles = coalesce(array_size("tiles"), lit(0))
    return flagged.select(
        "doc_id",
        "contaminated",
        "coverage",
        "matched_items",
        "item_id",
        num_tiles.alias("n_tiles"),
    )


JOBS = (
    main_texts,
    url_verdicts,
    quality_scores,
    secret_findings,
    simhash_groups,
    benchmark_contamination,
    nearest_vectors,
    token_counts,
    source_mix,
    shard_listing,
)
