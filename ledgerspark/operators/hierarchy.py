"""Traverse parent-child hierarchies of any depth, including those with orphans and cycles.

Both operators use pointer doubling: each iteration joins a node to the ancestor it points at and
copies that ancestor's pointer, so a chain of depth d needs about log2(d) iterations and the
transitive closure is never materialized. Finished nodes leave the active set, and each iteration
is checkpointed.

``nodes`` has the tenant, a ``node`` id that is unique per tenant, and a ``parent`` id. It is read
more than once, so checkpoint it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import or_zero
from ledgerspark.operators.frames import lookup_join, union_all
from ledgerspark.session import checkpoint
from ledgerspark.tables import TENANT


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find each node's topmost existing ancestor.

    ``root`` holds all the columns of that ancestor, and ``depth`` is the distance to it. Both are
    null for a node whose parent chain leads into a cycle.
    """
    parent_lookup = nodes.select(
        TENANT, F.col("node").alias("parent"), F.col("node").alias("jump")
    )
    is_resolved = F.col("jump").isNull()
    state = checkpoint(
        lookup_join(nodes, parent_lookup, [TENANT, "parent"]).select(
            TENANT,
            "node",
            "jump",
            F.when(is_resolved, 0).otherwise(1).cast("bigint").alias("depth"),
            F.when(is_resolved, F.struct(*nodes.columns)).alias("root"),
        )
    )
    resolved = [state.where(is_resolved)]
    pending = state.where(~is_resolved)
    prev_num_pending = None
    num_pending = pending.count()
    # Each iteration makes progress while an acyclic chain remains. Leftover nodes lead into cycles.
    while num_pending not in (0, prev_num_pending):
        ancestors = union_all([*resolved, pending]).selectExpr(
            TENANT, "node AS jump", "struct(jump, depth, root) AS above"
        )
        state = checkpoint(
            lookup_join(pending, ancestors, [TENANT, "jump"]).selectExpr(
                TENANT,
                "node",
                "above.jump",
                "depth + above.depth AS depth",
                "above.root",
            )
        )
        resolved.append(state.where(is_resolved))
        pending = state.where(~is_resolved)
        prev_num_pending = num_pending
        num_pending = pending.count()
    return union_all([*resolved, pending.drop("depth")]).drop("jump")


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum non-null measures over each node and its descendants, counting each node once.

    The nodes of a cycle are all reachable from each other, so they share one total.
    """
    state = _aggregate_descendants(nodes, measures)
    sums = [F.sum(f"own.{measure}").alias(measure) for measure in measures]
    component_keys = [TENANT, "loop"]
    cycle_totals = (
        state.where(F.col("jump").isNotNull()).groupBy(*component_keys).agg(*sums)
    )
    cycle_nodes = lookup_join(
        state.where("reached").select("node", *component_keys),
        cycle_totals,
        component_keys,
    )
    return union_all([state.where(~F.col("reached")), cycle_nodes]).select(
        TENANT, "node", *measures
    )


def _aggregate_descendants(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Roll up measures by pointer doubling until only cycles remain.

    After k iterations a node's measures cover its descendants less than 2**k levels down, ``jump``
    is its ancestor 2**k levels up, and ``lowest`` is the minimum id along that path. At convergence
    only nodes in a cycle are still pointed at (``reached``), and every node that leads into a cycle
    has that cycle's minimum id as ``loop``.
    """
    own_measures = f"struct({', '.join(measures)}) AS own"
    active = nodes.selectExpr(
        TENANT, "node", "parent AS jump", "node AS lowest", own_measures, *measures
    )
    is_finished = F.col("jump").isNull() & ~F.col("reached")
    finished, prev_num_reached = [], None
    while True:
        state = checkpoint(_pointer_doubling_step(active, measures))
        num_reached, num_min_updates = state.agg(
            F.count_if("reached"), F.count_if("lowered")
        ).first()
        if num_reached == 0 or (
            num_reached == prev_num_reached and num_min_updates == 0
        ):
            return union_all([*finished, state])
        finished.append(state.where(is_finished))
        active = state.where(~is_finished)
        prev_num_reached = num_reached


def _pointer_doubling_step(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    types = dict(state.dtypes)
    ancestors = state.selectExpr(
        TENANT, "node AS jump", "struct(jump, lowest) AS above"
    )
    descendant_totals = (
        state.where(F.col("jump").isNotNull())
        .groupBy(TENANT, F.col("jump").alias("node"))
        .agg(
            F.struct(*(F.sum(measure).alias(measure) for measure in measures)).alias(
                "below"
            )
        )
    )
    return (
        lookup_join(state, ancestors, [TENANT, "jump"])
        .join(descendant_totals, [TENANT, "node"], "left")
        .select(
            TENANT,
            "node",
            "own",
            "above.jump",
            F.least("lowest", "above.lowest").alias("lowest"),
            F.expr("above.lowest AS loop"),
            F.expr("above.lowest < lowest AS lowered"),
            F.expr("below IS NOT NULL AS reached"),
            *(
                (F.col(m) + or_zero(f"below.{m}")).cast(types[m]).alias(m)
                for m in measures
            ),
        )
    )
