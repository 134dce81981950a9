"""Distributed greedy packing of an ordered sequence into consecutive packs that each reach a weight limit.

Each pack boundary depends on the previous one, so the problem looks inherently sequential. However, the
only state carried into a block of positions is the remaining weight needed to fill the open pack. Each
block is therefore summarised as a step function: if the remaining weight on entry is at most ``upper``,
the block closes ``packs`` packs and the next one is full at ``target``, with both offsets measured from
the block's start. Summaries of adjacent blocks compose into a summary of the same form. They are merged
up a tree, and the actual entry states are then propagated back down, as in a parallel prefix sum.

For example, with a limit of 5, a block with weights 2, 4, 1 has two steps. With at most 2 remaining, it closes
one pack at the first item and another at the last, and the next is full at 12. With more remaining, it closes
one pack at the second item, and the next is full at 11.

A task holds one block of ``BLOCK`` positions, or ``FAN_IN`` summaries of at most ``limit`` steps each.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.storage.scratch import materialize_with_metrics

BLOCK = 2**20
FAN_IN = 16

_STEPS_SCHEMA = "pack_limit bigint, part bigint, weight bigint, upper bigint, target bigint, packs bigint"
_ENTRY_STATES_SCHEMA = "pack_limit bigint, part bigint, lacking bigint, packs bigint"
_PIECES_SCHEMA = (
    "pack_limit bigint, pack bigint, first bigint, last bigint, weight bigint"
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack_in_order(items: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Pack items ``(position, weight)`` for every ``pack_limit``.

    Positions must be distinct integers and weights must be positive. A pack takes items in ascending position
    until its weight is at least the limit. Returns each ``pack``, numbered from 1, with its ``first`` and
    ``last`` position and its ``weight``.
    """
    items, bounds = materialize_with_metrics(
        items, F.expr("min(position) AS first"), F.expr("max(position) AS last")
    )
    first = bounds["first"] or 0
    last = bounds["last"] or 0
    leaf_blocks = _with_block_id(
        items.select((F.col("position") - first).alias("part"), "weight"), BLOCK
    ).groupBy("block")

    def summarise_leaf(table: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [_Block.of_items(table, limit).summary() for limit in limits]
        )

    def split_leaf(table: pa.Table, entry_states: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [
                _Block.of_items(table, state["pack_limit"]).cut(state)
                for state in entry_states.to_pylist()
            ]
        )

    entry_states = _compute_entry_states(
        leaf_blocks.applyInArrow(summarise_leaf, _STEPS_SCHEMA),
        last_part=(last - first) // BLOCK,
    )
    partial_packs = leaf_blocks.cogroup(entry_states.groupBy("part")).applyInArrow(
        split_leaf, _PIECES_SCHEMA
    )
    return partial_packs.groupBy("pack_limit", "pack").agg(
        (F.min("first") + first).alias("first"),
        (F.max("last") + first).alias("last"),
        F.sum("weight").alias("weight"),
    )


def _compute_entry_states(steps: DataFrame, last_part: int) -> DataFrame:
    """Return each part's entry state: the open pack's remaining weight (``lacking``) and the closed ``packs`` count."""
    blocks = _with_block_id(steps, FAN_IN).groupBy("pack_limit", "block")
    if last_part < FAN_IN:
        return blocks.applyInArrow(
            lambda table: _Block(table).entries(), _ENTRY_STATES_SCHEMA
        )
    parent_states = _compute_entry_states(
        blocks.applyInArrow(lambda table: _Block(table).summary(), _STEPS_SCHEMA),
        last_part // FAN_IN,
    )
    cogrouped = blocks.cogroup(parent_states.groupBy("pack_limit", "part"))
    return cogrouped.applyInArrow(
        lambda table, state: _Block(table).entries(*state.to_pylist()),
        _ENTRY_STATES_SCHEMA,
    )


def _with_block_id(parts: DataFrame, width: int) -> DataFrame:
    return parts.withColumn("block", F.expr(f"part DIV {width}"))


def _to_arrow_table(**columns: np.ndarray | int) -> pa.Table:
    return pa.table(list(np.broadcast_arrays(*columns.values())), names=list(columns))


class _Block:
    """The concatenated parts of one block, with all step offsets relative to the block's start."""

    def __init__(self, steps: pa.Table):
        steps = steps.sort_by([("part", "ascending"), ("upper", "ascending")])
        columns = {name: steps[name].to_numpy() for name in steps.column_names}
        self.limit = columns["pack_limit"][0]
        self.number = columns["block"][0]

        is_part_start = np.diff(columns["part"], prepend=-1) > 0
        self.parts = columns["part"][is_part_start]
        self.weights = columns["weight"][is_part_start]
        self.starts = self.weights.cumsum() - self.weights

        offsets = self.starts[is_part_start.cumsum() - 1]
        self.upper = offsets + columns["upper"]
        self.target = offsets + columns["target"]
        self.packs = columns["packs"]
        # Index of each step's successor; one past the end if the open pack extends beyond the block.
        self.following = np.searchsorted(self.upper, self.target)

    @classmethod
    def of_items(cls, items: pa.Table, limit: int) -> "_Block":
        """Build a block of single-step parts, where each item closes a pack that needs at most its weight."""
        columns = {name: items[name].to_numpy() for name in items.column_names}
        return cls(
            _to_arrow_table(
                **columns,
                pack_limit=limit,
                upper=columns["weight"],
                target=columns["weight"] + limit,
                packs=1,
            )
        )

    def summary(self) -> pa.Table:
        """Return the steps for the whole block, composed by pointer jumping until each one exits the block."""
        target = self.target.copy()
        packs = self.packs.copy()
        next_step = self.following.copy()
        while (active := np.flatnonzero(next_step < len(next_step))).size:
            successors = next_step[active]
            packs[active] += packs[successors]
            target[active], next_step[active] = (
                target[successors],
                next_step[successors],
            )

        # The remaining weight never exceeds the limit, and the last of adjacent steps with equal outcomes covers them all.
        num_reachable = np.searchsorted(self.upper, self.limit) + 1
        differs_from_next = (np.diff(target[:num_reachable]) != 0) | (
            np.diff(packs[:num_reachable]) != 0
        )
        run_ends = np.flatnonzero(np.append(differs_from_next, True))
        block_fields = {
            "pack_limit": self.limit,
            "part": self.number,
            "weight": self.weights.sum(),
        }
        return _to_arrow_table(
            **block_fields,
            upper=self.upper[run_ends],
            target=target[run_ends],
            packs=packs[run_ends],
        )

    def entries(self, entry_state: dict | None = None) -> pa.Table:
        """Return each part's entry state given the block's, which defaults to the start of the sequence."""
        remaining, closed_before = (
            (entry_state["lacking"], entry_state["packs"])
            if entry_state
            else (self.limit, 0)
        )
        path = []
        step = np.searchsorted(self.upper, remaining)
        while step < len(self.following):
            path.append(step)
            step = self.following[step]
        targets = np.append(remaining, self.target[path])
        closed_counts = np.append(closed_before, self.packs[path]).cumsum()
        open_pack = np.searchsorted(targets, self.starts, side="right")
        remaining = targets[open_pack] - self.starts
        return _to_arrow_table(
            pack_limit=self.limit,
            part=self.parts,
            lacking=remaining,
            packs=closed_counts[open_pack],
        )

    def cut(self, entry_state: dict) -> pa.Table:
        """Split a block of items at pack boundaries, returning the portion of each pack within the block."""
        closed_counts, start_indices = np.unique(
            self.entries(entry_state)["packs"].to_numpy(), return_index=True
        )
        first = np.minimum.reduceat(self.parts, start_indices)
        last = np.maximum.reduceat(self.parts, start_indices)
        weight = np.add.reduceat(self.weights, start_indices)
        return _to_arrow_table(
            pack_limit=self.limit,
            pack=closed_counts + 1,
            first=first,
            last=last,
            weight=weight,
        )
