"""Resolve the roots of reply chains of arbitrary depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillecho.folders import materialize
from tillecho.operators.frames import union_all
from tillecho.operators.joins import fits_broadcast, lookup_join

# Broadcast joins need no shuffle, so each pass can afford more jumps.
_JUMPS_WITH_BROADCAST = 8
_JUMPS_WITH_SHUFFLE = 4


def find_chain_roots(
    nodes: DataFrame, key_col: str, parent_col: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Resolve each node to its root, a node whose parent is null or missing. `key_col` must be unique.

    Replaces `parent_col` with `end`, a struct of the root's key and `carry` columns, and `hops`, the
    distance to the root. Both are null for nodes that are in a cycle or lead into one.

    Uses pointer jumping: each node advances to its target's pointer, so every pass multiplies the
    distance covered and the number of passes is logarithmic in the length of the longest chain. Only
    unresolved nodes advance in the next pass.
    """
    columns = [name for name in nodes.columns if name != parent_col]
    initial_state = nodes.select(
        *columns,
        F.struct(key_col, *carry).alias("end"),
        F.lit(0).cast("bigint").alias("hops"),
        F.col(parent_col).alias("next"),
    )
    is_unresolved = F.col("next").isNotNull()
    state, n_unresolved = _store(initial_state, is_unresolved)
    results = [state.filter(~is_unresolved)]
    while n_unresolved:
        prev_n_unresolved = n_unresolved
        state, n_unresolved = _store(_pointer_jump_pass(state, key_col), is_unresolved)
        results.append(state.filter(~is_unresolved))
        if n_unresolved == prev_n_unresolved:
            # Every pass resolves at least the node closest to a root, so the remaining nodes have no root.
            results.append(
                state.filter(is_unresolved).withColumns(
                    {"end": F.lit(None), "hops": F.lit(None)}
                )
            )
            break
    return union_all(results).drop("next")


def _store(state: DataFrame, is_unresolved: Column) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized = materialize(
        state.observe(observation, F.count_if(is_unresolved).alias("n"))
    )
    return materialized, observation.get["n"]


def _pointer_jump_pass(state: DataFrame, key_col: str) -> DataFrame:
    """Advance the unresolved nodes by several pointer jumps.

    The last jump is applied only if it resolves the node. Nodes that remain unresolved therefore point
    to nodes that are also in the result, so the next pass needs no other input.
    """
    targets = state.selectExpr(
        f"{key_col} AS target", "end AS its_end", "hops AS its_hops", "next AS its_next"
    )
    df = state.filter(F.col("next").isNotNull())
    can_broadcast = fits_broadcast(targets)
    n_jumps = _JUMPS_WITH_BROADCAST if can_broadcast else _JUMPS_WITH_SHUFFLE

    # Resolved nodes join on their own key as a no-op. A null join key would skew them all into one task.
    join_key = F.coalesce("next", key_col)
    has_target = F.col("next").isNotNull() & F.col("its_hops").isNotNull()
    target_has_next = has_target & F.col("its_next").isNotNull()
    jump = _jump_updates(has_target, F.when(target_has_next, F.col("its_next")))
    last_jump = _jump_updates(
        has_target & ~target_has_next, F.when(target_has_next, F.col("next"))
    )
    for updates in [jump] * (n_jumps - 1) + [last_jump]:
        df = df.withColumn("target", join_key)
        # Materialize before a shuffle join: any jump can create hot keys, and detecting them takes another scan.
        joined = lookup_join(
            df if can_broadcast else materialize(df), targets, ["target"]
        )
        df = joined.select(*[updates.get(name, name) for name in state.columns])
    return df


def _jump_updates(should_jump: Column, new_next: Column) -> dict[str, Column]:
    hops = F.col("hops")
    return {
        "end": F.when(should_jump, F.col("its_end"))
        .otherwise(F.col("end"))
        .alias("end"),
        "hops": F.when(should_jump, hops + F.col("its_hops") + 1)
        .otherwise(hops)
        .alias("hops"),
        "next": new_next.alias("next"),
    }
