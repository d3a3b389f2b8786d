"""Connected components by iterative graph contraction.

Each iteration maps every node to the lowest-ranked node among itself and its neighbours, then
relabels the edges. Random ranks shrink even a long chain by a constant fraction per iteration, so
the iteration count is logarithmic in the size of the largest component, and converged components
drop out. Each ranking is used for two iterations: a hub takes its lowest-ranked neighbour's rank
in the first, and absorbs all its other neighbours in the second.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from linewright.distributed.lookup import Lookup
from linewright.distributed.rows import coalesce_if_small
from linewright.sources.scratch import pin, temporary_pins


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node in `edges`, a table of two id columns.

    A component is labelled with one of its node ids. Intermediate tables are removed at the end.
    """
    with temporary_pins(edges.sparkSession) as pin_result:
        return pin_result(_compute_labels(pin(edges.toDF("a", "b"))))


def _compute_labels(edges: DataFrame) -> DataFrame:
    mappings: list[Lookup] = []
    while not mappings or not edges.isEmpty():
        edges = coalesce_if_small(edges)
        mapping = Lookup(
            _select_best_neighbours(edges, ranking=len(mappings) // 2), ["node"]
        )
        mappings.append(mapping)
        edges = pin(_contract_edges(edges, mapping))

    # The mappings shrink geometrically, so all but the first few joins are broadcast joins.
    labels = mappings[0].table
    for mapping in mappings[1:]:
        previous_labels = labels.withColumnRenamed("component", "reached")
        labels = mapping.join(previous_labels, "left", on=["reached"]).select(
            "node", coalesce("component", "reached").alias("component")
        )
        if not mapping.is_small:
            labels = pin(labels)
    return labels


def _select_best_neighbours(edges: DataFrame, ranking: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    Ranking 0 orders by id, so star graphs centred on their lowest id converge in one iteration.
    """

    def rank_key(node_col: str) -> Column:
        rank = xxhash64(lit(ranking), node_col) if ranking else lit(0)
        return struct(rank.alias("rank"), col(node_col).alias("id"))

    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(rank_key("a"), rank_key("b")).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["id"].alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            mapping.join(edges, on=[endpoint])
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    non_loops = edges.where(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
