"""Mix data sources according to target weights, using only built-in Spark functions.

Each document gets a pseudorandom hash key. Within each source, documents are range-partitioned and
sorted by that key, so the running total of their sizes can span multiple tasks. A source contributes
as many full epochs as fit in its token budget, then fills the exact remainder in sort order.
Only keys and sizes are sorted; document text is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from linewright.distributed.lookup import Lookup, null_safe_join
from linewright.distributed.ordered import SortedGroups
from linewright.llm.records import DIGEST, ROW, DistinctRowIndex, named, unpack_rows
from linewright.sources.scratch import pin

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SORT_COLUMNS = ("draw", *DIGEST, "copy")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def round_robin_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign `weights` to sources round-robin and return `(source, weight)` rows.

    Sources are ordered by code point, with nulls last.
    """
    sources = docs.select(named(source_column).alias("source")).distinct()
    ranked = SortedGroups.of(sources, [], [asc_nulls_last("source")]).with_totals(
        rank=lit(1)
    )
    index = ((col("running_rank") - 1) % len(weights)).cast("int")
    return ranked.rows.select(
        "source", get(lit(list(map(float, weights))), index).alias("weight")
    )


class SourceMix:
    """Allocates tokens per document for a weighted mix of `share` times the corpus size.

    `weights` has columns `source` and `weight`. `size` is a document's token count and defaults to
    the word count of `text`. Each source is capped at `max_epochs` epochs, and any shortfall is
    redistributed among the other sources by weight.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and
    duplicate weight entries are summed. Null or negative sizes count as 0, and zero-size documents
    are never sampled. Duplicate rows are separate documents, and ids may be null or non-unique. The
    result depends only on the rows and arguments, not on partitioning. Empty input yields no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        share: float = 1.0,
        max_epochs: float = 4.0,
        size: Column | None = None,
        seed: int = 42,
        id_column: str = "doc_id",
        source_column: str = "source",
    ) -> None:
        if share < 0 or max_epochs < 0:
            raise ValueError("share and max_epochs must not be negative")
        size = word_count(col("text")) if size is None else size
        self._names = {"id": id_column, "source": source_column}
        self._draw = xxhash64(lit(seed), *DIGEST, "copy")
        self._census = DistinctRowIndex(
            docs,
            id=named(id_column),
            source=named(source_column),
            size=greatest(size, lit(0)).cast("long"),
        )
        source_sizes = self._census.table.groupBy("source").agg(
            F.sum(col("size") * col("copies")).alias("source_size")
        )
        self._budgets = Lookup(
            _budgets(source_sizes, weights, share, max_epochs), ["source"]
        )
        keyed_df = self._census.entries().withColumn("draw", self._draw)
        sorted_df = (
            SortedGroups.of(keyed_df, ["source"], _SORT_COLUMNS)
            .with_totals(size=col("size"))
            .rows
        )
        remaining_budget = col("rest") - (col("running_size") - col("size"))
        self._queue = self._budgets.join(sorted_df).withColumn(
            "extra", greatest(lit(0), least("size", remaining_budget))
        )

    def allocation(self) -> DataFrame:
        """Return each document's id, source, `size`, `source_size`, source `target` and `taken`.

        `taken` is the number of tokens allocated across all epochs. Its sum per source equals the
        rounded target exactly, because the document at the cutoff is partially allocated.
        """
        return self._queue.select(
            *(col(column).alias(alias) for column, alias in self._names.items()),
            "size",
            "source_size",
            "target",
            (col("epochs") * col("size") + col("extra")).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each input row emitted once per time it is sampled.

        Text is never truncated. The document at a source's cutoff is included if at least half of
        it fits in the budget.
        """
        last_sampled = (
            self._queue.where((col("extra") > 0) & (2 * col("extra") >= col("size")))
            .groupBy("source")
            .agg(F.max(struct(*_SORT_COLUMNS)).alias("cut"))
        )
        cutoffs = Lookup(
            null_safe_join(self._budgets.table, last_sampled, ["source"], "left"),
            ["source"],
        )
        source = col(ROW).getField(self._names["source"])
        rows = self._census.rows().withColumns({"source": source, "draw": self._draw})
        empty_docs = Lookup(
            self._census.table.where(col("size") == 0).select(*DIGEST), DIGEST
        )
        within_cutoff = when(struct(*_SORT_COLUMNS) <= col("cut"), 1).otherwise(0)
        repeats = array_repeat(lit(True), (col("epochs") + within_cutoff).cast("int"))
        return unpack_rows(
            cutoffs.join(empty_docs.exclude_from(rows)).withColumn(
                "use", explode(repeats)
            )
        )


def _budgets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's token `target`, split into full `epochs` and a remainder (`rest`).

    Uses water-filling: each target is `min(limit, level * weight)`, with `level` chosen so that the
    targets sum to the total budget. Sources saturate in order of `limit / weight`. Assuming that
    only the first k are saturated gives a lower bound on the level that is exact for the correct k,
    so the level is the maximum over all k.
    """
    by_source = weights.where(col("weight") > 0).groupBy("source")
    sources = pin(
        null_safe_join(
            sizes, by_source.agg(F.sum("weight").alias("weight")), ["source"], "left"
        ).select(
            "source",
            "source_size",
            coalesce(col("weight").cast("double"), lit(0.0)).alias("weight"),
            (col("source_size") * float(max_epochs)).alias("limit"),
        )
    )
    total_budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sort_order = [desc(col("limit") / col("weight")), "source"]
    running_totals = (
        SortedGroups.of(sources.where(col("weight") > 0), [], sort_order)
        .with_totals(limit=col("limit"), weight=col("weight"))
        .rows
    )
    remaining_budget = total_budget - (col("all_limit") - col("running_limit"))
    level = (
        running_totals.agg(F.max(remaining_budget / col("running_weight"))).first()[0]
        or 0.0
    )

    target = least("limit", col("weight") * level)
    token_budget = least(F.round(target).cast("long"), floor("limit"))
    epoch_size = greatest("source_size", lit(1))
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        call_function("div", token_budget, epoch_size).alias("epochs"),
        (token_budget % epoch_size).alias("rest"),
    )
