"""Exact token counts without materializing per-document token ids.

BPE never merges across pre-tokens, so a document's token count is the sum of frequency times
subword count over its distinct pre-tokens. BPE runs once per distinct pre-token in the corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from linewright.llm.pretokens import pre_tokenizer
from linewright.llm.records import ROW, named, unpack_rows
from linewright.llm.workers import (
    apply_batch_udf,
    apply_text_udf,
    prepare_workers,
    iter_text_chunks,
)
from linewright.sources.files import Location
from linewright.sources.scratch import pin

CHUNK_BYTES = 4 << 20

_PARTIAL_COUNT_SCHEMA = (
    "struct<tokens: long, rare: array<struct<pre_token: string, frequency: long>>>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    broadcast_bytes: int = 24 << 20,
) -> DataFrame:
    """Replace the text column with its UTF-8 size (`n_bytes`) and token count (`n_tokens`).

    `tokenizer_path` points to a `tokenizers` JSON file at any location Spark can read.
    Counts match that library's output without BOS/EOS tokens, truncation or padding.

    Pre-token frequencies are joined to subword counts in two steps. The most frequent pre-tokens,
    up to `broadcast_bytes` in size, are broadcast and joined map-side to avoid shuffling hot keys.
    The rest use a shuffle join. The limit affects performance only.

    Null and empty texts count as 0, and long texts are counted in full. Each input row yields one
    output row, regardless of duplicates or other columns. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Location(spark, tokenizer_path).read_text()
    )
    pre_tokenizer(tokenizer_json.value)
    text = named(text_column).cast("string")
    vocabulary = pin(_build_vocabulary(docs.select(text.alias("text")), tokenizer_json))
    is_common = _frequency_bucket() >= _min_bucket_within_limit(
        vocabulary, broadcast_bytes
    )
    common_vocab = spark.sparkContext.broadcast(
        vocabulary.where(is_common)
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )

    def count_common(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(texts, CHUNK_BYTES)
        return pa.concat_arrays(
            [
                _count_common_tokens(c, tokenizer_json.value, common_vocab.value)
                for c in chunks
            ]
        )

    n_bytes = coalesce(octet_length(text), lit(0)).cast("long").alias("n_bytes")
    passthrough_columns = map(named, docs.drop(text_column, "n_bytes").columns)
    # Materialize so that both downstream reads see the same generated row ids.
    partial_counts = pin(
        docs.select(
            struct(*passthrough_columns, n_bytes).alias(ROW),
            apply_batch_udf(count_common, _PARTIAL_COUNT_SCHEMA, text).alias("count"),
        ).select(monotonically_increasing_id().alias("number"), ROW, "count.*")
    )
    rare_counts = (
        partial_counts.select("number", inline("rare"))
        .join(vocabulary.where(~is_common), "pre_token")
        .groupBy("number")
        .agg(F.sum(col("frequency") * col("pieces")).alias("more_tokens"))
    )
    return unpack_rows(
        partial_counts.join(rare_counts, "number", "left"),
        n_tokens=col("tokens") + coalesce("more_tokens", lit(0)),
    )


def _build_vocabulary(texts: DataFrame, tokenizer_json: Broadcast[str]) -> DataFrame:
    """Return each distinct `pre_token` with its `occurrences` and subword count (`pieces`)."""

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], CHUNK_BYTES):
                pre_tokens, _, pre_token_indices = pre_tokenizer(
                    tokenizer_json.value
                ).occurrences(chunk)
                yield pa.record_batch(
                    {
                        "pre_token": pre_tokens.cast(pa.string()),
                        "occurrences": np.bincount(pre_token_indices),
                    }
                )

    def count_subwords(pre_tokens: list[str]) -> list[int]:
        return list(map(pre_tokenizer(tokenizer_json.value).pieces, pre_tokens))

    prepare_workers(texts.sparkSession)
    return (
        texts.mapInArrow(count_pre_tokens, "pre_token string, occurrences long")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", apply_text_udf(count_subwords, "int", col("pre_token")))
    )


def _frequency_bucket() -> Column:
    return floor(4 * log2("occurrences"))


def _min_bucket_within_limit(vocabulary: DataFrame, byte_budget: int) -> int:
    """Return the lowest frequency bucket such that it and all higher ones fit in `byte_budget`."""
    bucket_sizes = vocabulary.groupBy(_frequency_bucket()).agg(
        F.sum(octet_length("pre_token") + 8)
    )
    for bucket, size in sorted(bucket_sizes.collect(), reverse=True):
        byte_budget -= size
        if byte_budget < 0:
            return bucket + 1
    return 0


def _count_common_tokens(
    texts: list[str], tokenizer_json: str, common_vocab: pa.Table
) -> pa.Array:
    """Return each text's token count from common pre-tokens and its rare pre-token frequencies."""
    pre_tokens, text_indices, pre_token_indices = pre_tokenizer(
        tokenizer_json
    ).occurrences(texts)
    pairs, frequencies = np.unique(
        text_indices << 32 | pre_token_indices, return_counts=True
    )
    text_indices = pairs >> 32
    pre_token_indices = pairs & 0xFFFF_FFFF
    pre_tokens = pre_tokens.cast(pa.string())
    # Build the hash table on the chunk's pre-tokens, the smaller side of the join.
    matches = common_vocab.append_column(
        "number", pc.index_in(common_vocab["pre_token"], pre_tokens)
    )
    matches = matches.select(["number", "pieces"]).drop_null()
    subword_count_lookup = np.full(len(pre_tokens), -1)
    subword_count_lookup[matches["number"].to_numpy()] = matches["pieces"].to_numpy()
    subword_counts = subword_count_lookup[pre_token_indices]
    is_rare = subword_counts < 0

    token_counts = np.zeros(len(texts), np.int64)
    np.add.at(token_counts, text_indices, frequencies * np.maximum(subword_counts, 0))
    rare_entries = pa.StructArray.from_arrays(
        [pre_tokens.take(pre_token_indices[is_rare]), frequencies[is_rare]],
        ["pre_token", "frequency"],
    )
    offsets = np.searchsorted(text_indices[is_rare], np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays(
        [token_counts, pa.ListArray.from_arrays(offsets, rare_entries)],
        ["tokens", "rare"],
    )
