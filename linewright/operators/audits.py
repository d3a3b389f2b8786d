"""Audit reports for the cleaning step: rejected rows, repaired values, key conflicts and gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
)

from linewright.distributed import keys
from linewright.distributed.lookup import Lookup
from linewright.distributed.ordered import SortedGroups
from linewright.distributed.rows import (
    ascending,
    filter_without_pushdown,
    first_row_per_group,
    repartition_if_small,
)
from linewright.functions.dates import ISO_DATE, has_layout
from linewright.functions.logic import any_of, explode_named_rows, matching_names
from linewright.functions.text import is_padded, full_match
from linewright.operators import cleaning
from linewright.schema import KEY, LINE_COLUMNS, VALUE_COLUMNS
from linewright.sources.scratch import pin

# Number formats that don't count as repairs, because cleaning only normalises their zeros.
_PLAIN_NUMBER = r"[0-9]+(?:\.[0-9]{0,4}0*)?"
_MINUS_ZERO = r"-[0.]+"


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every raw row that `clean_orders` drops, unchanged, with its rejection `reason`.

    Only invalid rows and rows with duplicate keys are materialised and assigned a row ID. The ID
    distinguishes exact duplicates, so exactly one is retained without ranking them in one task.
    """
    duplicate_keys = Lookup(
        keys.find_duplicate_keys(raw, KEY).withColumn("repeated", lit(True)), [KEY]
    )
    flagged = cleaning.convert_lines(
        duplicate_keys.join(repartition_if_small(raw), "left"), keep_raw=True
    ).select(KEY, "raw.*", "repeated", cleaning.rejection_reason().alias("reason"))
    candidates = pin(
        filter_without_pushdown(flagged, col("repeated") | col("reason").isNotNull())
        .drop("repeated")
        .withColumn("copy", monotonically_increasing_id())
    )
    duplicates = cleaning.convert_lines(
        candidates.where(col("reason").isNull()), keep_raw=True
    )
    retained = first_row_per_group(
        duplicates, [KEY], ascending(*VALUE_COLUMNS, "raw", "copy")
    ).select("copy")
    return candidates.join(retained, "copy", "anti").select(
        *LINE_COLUMNS, coalesce("reason", lit("duplicate")).alias("reason")
    )


def build_repair_log(raw: DataFrame) -> DataFrame:
    """Return each distinct cell that cleaning changes in a valid row, with raw and clean values."""
    valid_rows = cleaning.survivors(repartition_if_small(raw), keep_raw=True)
    repaired = {name: _is_repaired(name) for name in VALUE_COLUMNS}
    cells = {
        name: (f"raw.{name}", col(name).cast("string"), repaired[name])
        for name in VALUE_COLUMNS
    }
    log_columns = ["column_name", "raw_value", "clean_value"]
    return (
        filter_without_pushdown(valid_rows, any_of(repaired.values()))
        .select(KEY, explode_named_rows([*log_columns, "is_repaired"], cells))
        .where("is_repaired")
        .groupBy(KEY, *log_columns)
        .agg(count("*").alias("occurrences"))
    )


def _is_repaired(column_name: str) -> Column:
    raw_value = col(f"raw.{column_name}")
    if column_name in cleaning.UNSIGNED_COLUMNS:
        return ~full_match(raw_value, f"{_PLAIN_NUMBER}|{_MINUS_ZERO}")
    if column_name in cleaning.NUMBER_FORMATS:
        return ~full_match(raw_value, f"-?{_PLAIN_NUMBER}")
    if column_name in cleaning.DATE_FORMATS:
        return is_padded(raw_value) | ~has_layout(raw_value, ISO_DATE)
    return raw_value != col(column_name)


def find_key_conflicts(raw: DataFrame) -> DataFrame:
    """Report each duplicate key's row count and how its rows differ before and after cleaning.

    If a key has multiple clean versions, the clean table depends on which one deduplication keeps.
    """
    duplicate_keys = Lookup(
        keys.find_duplicate_keys(raw.dropna(subset=KEY), KEY), [KEY]
    )
    versions = pin(duplicate_keys.join(raw, "semi").groupBy(*LINE_COLUMNS).count())
    # Comparing against one arbitrary row per key is enough to detect whether a column varies.
    reference_rows = versions.groupBy(KEY).agg(
        first(struct(*VALUE_COLUMNS)).alias("example")
    )
    conflict_flags = {
        name: bool_or(~col(name).eqNullSafe(col(f"example.{name}")))
        for name in VALUE_COLUMNS
    }
    raw_stats = (
        Lookup(reference_rows, [KEY])
        .join(versions)
        .groupBy(KEY)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("raw_versions"),
            matching_names(conflict_flags).alias("differing_columns"),
        )
    )
    cleaned = cleaning.survivors(versions.drop("count")).distinct()
    clean_stats = cleaned.groupBy(KEY).agg(count("*").alias("clean_versions"))
    return raw_stats.join(clean_stats, KEY, "left").fillna(0, "clean_versions")


def find_key_gaps(raw: DataFrame) -> DataFrame:
    """Return key ranges missing from the clean table, with counts of rejected and unseen keys.

    Keys are packed into bitmasks, so only range endpoints and rejected keys are exploded into rows.
    Each gap is identified by the number of clean keys below it, so cost is independent of gap size.
    """
    key = col(KEY)
    rows = cleaning.convert_lines(repartition_if_small(raw).where(key >= 0))
    blocks = rows.groupBy(keys.key_block_id(key).alias("block")).agg(
        bit_or(keys.key_bitmask(key)).alias("seen"),
        bit_or(when(cleaning.is_survivor(), keys.key_bitmask(key)).otherwise(0)).alias(
            "clean"
        ),
    )
    clean_mask = col("clean")
    bit_index = col("place")
    block_totals = (
        SortedGroups.of(blocks, [], ["block"])
        .with_totals(keys=bit_count(clean_mask))
        .rows
    )

    interior_mask = clean_mask.bitwiseAND(shiftleft(clean_mask, 1)).bitwiseAND(
        shiftrightunsigned(clean_mask, 1)
    )
    remaining_in_block = bit_count(
        clean_mask.bitwiseAND(keys.shift_left(lit(-1), bit_index))
    )
    gap_markers = keys.explode_bits(
        block_totals, col("seen").bitwiseXOR(interior_mask), "place"
    ).select(
        (col("block") * keys.BLOCK_SIZE + bit_index).alias(KEY),
        keys.has_bit(clean_mask, bit_index).alias("is_clean"),
        (col("running_keys") - remaining_in_block).alias("clean_below"),
    )

    # A clean key closes the preceding gap and opens the next; a rejected key falls inside a gap.
    is_clean = col("is_clean")
    clean_below = col("clean_below")
    side = col("side")
    gap_ids_by_side = {
        "closes": [clean_below],
        "opens": [when(is_clean, clean_below + 1)],
    }
    gaps = (
        gap_markers.select(
            KEY, "is_clean", explode_named_rows(["side", "gap"], gap_ids_by_side)
        )
        .where(col("gap").isNotNull())
        .groupBy("gap")
        .agg(
            F.max(when(side == "opens", key)).alias("key_before"),
            F.max(when(is_clean & (side == "closes"), key)).alias("key_after"),
            count_if(~is_clean).alias("rejected_ids"),
        )
    )
    gap_size = col("key_after") - col("key_before") - 1
    return gaps.where(gap_size > 0).select(
        (col("key_before") + 1).alias("gap_start"),
        (col("key_after") - 1).alias("gap_end"),
        "rejected_ids",
        (gap_size - col("rejected_ids")).alias("unseen_ids"),
    )
