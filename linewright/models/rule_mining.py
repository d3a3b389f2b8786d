"""Mine data quality rules that hold for nearly all rows in the ledger.

Candidates are generated from value counts and summary statistics. Each is then evaluated exactly on
the full ledger, using the same code that would later enforce it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    floor,
    least,
    lit,
    percentile_approx,
    sort_array,
    trim,
    try_divide,
    when,
    xxhash64,
)

from linewright.distributed.concurrent import run_concurrently
from linewright.distributed.rows import repartition_if_small, union_all
from linewright.functions.logic import explode_named_rows
from linewright.functions.text import is_missing_marker, null_if_missing, value_shape
from linewright.operators import cleaning
from linewright.operators.profiling import dependency_distribution, value_counts
from linewright.operators.rules import check_rules
from linewright.schema import VALUE_COLUMNS
from linewright.sources.scratch import pin

_DESCRIPTIVE_COLUMNS = tuple(
    name for name in VALUE_COLUMNS if name not in cleaning.NUMBER_FORMATS
)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for generating and accepting candidate rules.

    At most `max_violation_share` of the ledger's rows may violate a rule. Allowlists include every
    value or shape found in at least one in `listed_one_in` rows, and ranges span `range_quantiles`.
    The first row of a key can't violate a functional dependency, so `min_agreement` is the fraction
    of the remaining rows that must satisfy it.
    """

    max_violation_share: float = 0.03
    listed_one_in: int = 200
    range_quantiles: tuple[float, float] = (0.0005, 0.9995)
    min_agreement: float = 0.75


def suggest_rules(
    ledger: DataFrame, existing_rules: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Suggest rules whose column and kind aren't in `existing_rules`, with their violation counts.

    Rule settings follow the rule table's schema, and the tolerance is about twice the observed
    violation rate. The extra kind `dependency` means that the `depends_on` column functionally
    determines the rule's column.
    """
    raw = cleaning.to_raw_schema(repartition_if_small(ledger))
    evaluated_rules = run_concurrently(
        ledger.sparkSession,
        [
            lambda: _mine_value_rules(ledger, existing_rules, thresholds),
            lambda: _mine_dependency_rules(raw, thresholds),
        ],
    )
    violation_rate = try_divide("violations", "rows_checked")
    return (
        union_all(evaluated_rules)
        .where(violation_rate <= thresholds.max_violation_share)
        .select(
            "column_name",
            "rule_kind",
            "depends_on",
            "allowed_values",
            "min_value",
            "max_value",
            ceil(2000 * violation_rate).cast("int").alias("max_per_thousand"),
            "rows_checked",
            "violations",
        )
    )


def _mine_value_rules(
    ledger: DataFrame, existing_rules: DataFrame, thresholds: Thresholds
) -> DataFrame:
    rule_keys = ["column_name", "rule_kind"]
    candidates = pin(
        union_all(
            [
                _bound_candidates(ledger, thresholds),
                _list_candidates(ledger, thresholds),
            ]
        )
        .join(existing_rules, rule_keys, "anti")
        .withColumns(
            {"rule_id": xxhash64(*rule_keys), "max_per_thousand": lit(None).cast("int")}
        )
    )
    results = check_rules(cleaning.to_raw_schema(ledger), candidates)
    return candidates.join(results, ["rule_id", *rule_keys])


def _bound_candidates(ledger: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Build candidates: `required` for all columns, `range` for numbers, `length` for free text."""

    def quantile_bounds(value: Column) -> tuple[Column, Column]:
        quantiles = percentile_approx(
            value.cast("double"), list(thresholds.range_quantiles)
        )
        return floor(quantiles[0]), ceil(quantiles[1])

    def length_bounds(length: Column) -> tuple[Column, Column]:
        return ceil(F.min(length) / 2), F.max(length).cast("long") * 2

    unbounded = (lit(None).cast("long"),) * 2
    rule_specs = [
        *((name, "required", unbounded) for name in VALUE_COLUMNS),
        *(
            (name, "range", quantile_bounds(col(name)))
            for name in cleaning.NUMBER_FORMATS
        ),
        *(
            (name, "length", length_bounds(F.length(trim(null_if_missing(col(name))))))
            for name in cleaning.TEXT_COLUMNS
        ),
    ]
    rows = {
        index: (lit(name), lit(kind), *bounds)
        for index, (name, kind, bounds) in enumerate(rule_specs)
    }
    column_names = ["number", "column_name", "rule_kind", "min_value", "max_value"]
    return ledger.agg(explode_named_rows(column_names, rows)).drop("number")


def _list_candidates(ledger: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Build `allowed` and `shape` candidates from each column's frequent values and shapes."""
    value = trim("value")
    forms = {"allowed": [value], "shape": [value_shape(value, keep_case=False)]}
    return (
        value_counts(ledger, _DESCRIPTIVE_COLUMNS)
        .where(~is_missing_marker(col("value")))
        .select(
            "column_name", "lines", explode_named_rows(["rule_kind", "form"], forms)
        )
        .groupBy("column_name", "rule_kind", "form")
        .agg(F.sum("lines").alias("lines"))
        .where(
            col("lines") * thresholds.listed_one_in >= ledger.agg(count("*")).scalar()
        )
        .groupBy("column_name", "rule_kind")
        .agg(sort_array(collect_list("form")).alias("allowed_values"))
    )


def _mine_dependency_rules(raw: DataFrame, thresholds: Thresholds) -> DataFrame:
    pairs = _find_dependency_candidates(raw, thresholds)
    if not pairs:
        return raw.sparkSession.createDataFrame([], "depends_on string")
    row_count = F.sum("line_items")
    violations = F.sum("deviating_lines")
    return (
        dependency_distribution(raw, pairs)
        .groupBy(
            col("dependent_column").alias("column_name"),
            lit("dependency").alias("rule_kind"),
            col("key_column").alias("depends_on"),
        )
        .agg(
            row_count.alias("rows_checked"),
            violations.alias("violations"),
            _is_dependency(row_count, count("*"), violations, thresholds).alias(
                "holds"
            ),
        )
        .where("holds")
    )


def _find_dependency_candidates(
    raw: DataFrame, thresholds: Thresholds
) -> list[tuple[str, str]]:
    """Find candidate functional dependencies between descriptive columns in a single scan.

    Dependent values are split into two buckets by the sign bit of their hash. For each key, the
    size of the smaller bucket is a lower bound on the violation count, so any pair that fails on
    this bound can safely be pruned.
    """
    hashed = raw.select(
        *(
            when(~is_missing_marker(col(name)), xxhash64(name)).alias(name)
            for name in _DESCRIPTIVE_COLUMNS
        )
    )
    keys = explode_named_rows(
        ["determinant", "key"], {name: [name] for name in _DESCRIPTIVE_COLUMNS}
    )
    counts = {
        name: (count(name), count_if(col(name) < 0)) for name in _DESCRIPTIVE_COLUMNS
    }
    row_count = col("lines")
    first_bucket_size = col("first_camp")
    min_violations = F.sum(least(first_bucket_size, row_count - first_bucket_size))
    is_candidate = _is_dependency(
        F.sum(row_count), count("*"), min_violations, thresholds
    )
    pairs = (
        hashed.select("*", keys)
        .where(col("key").isNotNull())
        .groupBy("determinant", "key")
        .agg(explode_named_rows(["dependent", "lines", "first_camp"], counts))
        .where((row_count > 0) & (col("determinant") != col("dependent")))
        .groupBy("determinant", "dependent")
        .agg(is_candidate.alias("possible"))
    )
    return sorted(
        (row.determinant, row.dependent) for row in pairs.collect() if row.possible
    )


def _is_dependency(
    row_count: Column, key_count: Column, violations: Column, thresholds: Thresholds
) -> Column:
    return (
        (row_count > key_count)
        & (violations <= thresholds.max_violation_share * row_count)
        & (violations <= (1 - thresholds.min_agreement) * (row_count - key_count))
    )
