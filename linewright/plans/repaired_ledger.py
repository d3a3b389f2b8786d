"""Apply all data quality repairs to the ledger and publish it with a full change log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from linewright.distributed.concurrent import run_concurrently
from linewright.distributed.lookup import Lookup
from linewright.distributed.rows import union_all
from linewright.functions.logic import explode_named_rows, matching_names
from linewright.operators import identity, repairs
from linewright.operators.constraints import enforce_constraints
from linewright.schema import KEY, LINE_COLUMNS
from linewright.sources.scratch import pin
from linewright.sources.warehouse import Warehouse

REPAIRED = "repaired_ledger"
CHANGED_CELLS = "repaired_cells"
DROPPED_LINES = "dropped_double_entries"

_ENTITY_RESOLVERS = {
    "customer_id": identity.customer_clusters,
    "product_id": identity.product_clusters,
}
_REPLACED_COLUMNS = (*repairs.TYPO_CHECK_COLUMNS, *_ENTITY_RESOLVERS)
_REPAIRED_COLUMNS = [
    name
    for name in LINE_COLUMNS
    if name in (*repairs.IMPUTATION_KEYS, *_REPLACED_COLUMNS)
]


def publish_repaired(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate, impute missing values, correct typos and resolve entities; return the result.

    All repairs are computed independently from the original lines, except that typo corrections
    also apply to imputed values. If the result violates a constraint, `ConstraintError` is raised
    and none of the three tables is published.
    """
    duplicates, imputations, *replacements = run_concurrently(
        warehouse.spark,
        [
            lambda: pin(
                repairs.find_rekeyed_duplicates(lines).select(
                    *LINE_COLUMNS, "original_row_id"
                )
            ),
            lambda: pin(repairs.compute_imputations(lines)),
            partial(_build_typo_mapping, lines),
            *(partial(_build_id_mapping, lines, name) for name in _ENTITY_RESOLVERS),
        ],
    )
    deduplicated = Lookup(duplicates.select(KEY), [KEY], stored=True).join(
        lines, "anti"
    )
    imputed = repairs.apply_imputations(
        deduplicated.withColumn("before", struct(*_REPAIRED_COLUMNS)), imputations
    )
    repaired = pin(_replace_values(imputed, union_all(replacements)))

    change_flags = {
        name: ~col(name).eqNullSafe(col(f"before.{name}")) for name in _REPAIRED_COLUMNS
    }
    cells = explode_named_rows(
        ["column_name", "value_before", "value_after"],
        {name: [f"before.{name}", name] for name in _REPAIRED_COLUMNS},
    )
    is_changed = ~col("value_before").eqNullSafe(col("value_after"))
    tables = {
        REPAIRED: repaired.select(
            *LINE_COLUMNS, matching_names(change_flags).alias("changed_columns")
        ),
        CHANGED_CELLS: repaired.select(KEY, cells).where(is_changed),
        DROPPED_LINES: duplicates,
    }
    with warehouse.release() as release:
        return enforce_constraints(release.write_all(tables)[0])


def _build_typo_mapping(lines: DataFrame) -> DataFrame:
    typos = repairs.find_label_typos(lines)
    return pin(
        typos.select(
            "column_name", "value", col("suggested_value").alias("replacement")
        )
    )


def _build_id_mapping(lines: DataFrame, name: str) -> DataFrame:
    merged_ids = _ENTITY_RESOLVERS[name](lines).where(col(name) != col("cluster_id"))
    id_mapping = merged_ids.select(lit(name), name, "cluster_id")
    return pin(id_mapping.toDF("column_name", "value", "replacement"))


def _replace_values(lines: DataFrame, replacements: DataFrame) -> DataFrame:
    for name in _REPLACED_COLUMNS:
        column_replacements = replacements.where(col("column_name") == name).drop(
            "column_name"
        )
        lookup = Lookup(column_replacements, ["value"], stored=True)
        joined = lookup.join(
            lines if lookup.is_small else pin(lines), "left", on=[name]
        )
        lines = joined.withColumn(name, coalesce("replacement", name)).drop(
            "replacement"
        )
    return lines
