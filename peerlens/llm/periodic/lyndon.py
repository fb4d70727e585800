"""Lyndon array construction using the first phase of Baier's suffix sorting algorithm (Baier, 2016).

A Lyndon word is smaller than all its rotations. The Lyndon array records the longest one starting at each position.

Positions are grouped by context, the longest Lyndon word known so far to start there, initially a single symbol.
Groups are processed in descending order of context. A processed group's context is final, and is appended to that of
the nearest unprocessed position to the left. Those positions move to new groups directly above their old ones, ranked
higher the more copies were appended. The second phase, which would sort the suffixes, is not needed.
"""

from dataclasses import dataclass

import numpy as np

from peerlens.llm.arrays import Ragged, run_offsets


@dataclass(frozen=True)
class LyndonArrays:
    """The `length` of the longest Lyndon word at each position. `is_echo` flags words directly preceded by a copy."""

    length: np.ndarray
    is_echo: np.ndarray


def compute_lyndon_arrays(texts: Ragged) -> LyndonArrays:
    """Compute the concatenated Lyndon arrays for rows of 32-bit integers.

    Every symbol in a row ranks above those in later rows, so no word crosses a row boundary and one pass covers all rows.
    """
    symbols = texts.values - (texts.owners().astype(np.int64) << 32)
    order = np.argsort(symbols, kind="stable")
    context_ends, repeat_positions = _process_groups(
        Ragged(order, run_offsets(symbols[order]))
    )
    is_repeat = np.zeros(len(order), bool)
    is_repeat[repeat_positions] = True
    return LyndonArrays(
        np.fromiter(context_ends, np.int64, len(order)) - np.arange(len(order)),
        is_repeat,
    )


def _process_groups(initial_groups: Ragged) -> tuple[list[int], list[int]]:
    """Return the end offset of each position's final context, and the positions whose context repeats the previous one.

    A group occupies one consecutive rank per member, and its id is the lowest of them. A new group takes the top ranks
    of the old one, so no renumbering is needed. Positions with nothing to their left extend the sentinel position -1.
    """
    n = len(initial_groups.values)
    initial_ids = np.full(n + 1, n)
    initial_sizes = np.zeros(n + 1, np.int64)
    initial_ids[initial_groups.values] = np.repeat(
        initial_groups.starts, initial_groups.lengths
    )
    initial_sizes[initial_groups.starts] = initial_groups.lengths
    group_ids = initial_ids.tolist()
    sizes = initial_sizes.tolist()
    first_member = initial_groups.values.tolist()
    # Only groups created with multiple members get a member list. Members that later move remain as stale entries.
    group_members = {
        group_id: first_member[group_id : group_id + sizes[group_id]]
        for group_id in np.flatnonzero(initial_sizes > 1).tolist()
    }
    positions = list(range(-1, n + 2))
    prev_unprocessed = positions[:-2]
    context_ends = positions[2:]
    repeat_positions = []

    for group_id in reversed(range(n)):
        if not sizes[group_id]:
            continue
        if group_id not in group_members:
            member = first_member[group_id]
            parent = prev_unprocessed[member]
            end = context_ends[parent] = context_ends[member]
            prev_unprocessed[end] = parent
            old_group = group_ids[parent]
            if sizes[old_group] > 1:
                sizes[old_group] -= 1
                new_group = group_ids[parent] = old_group + sizes[old_group]
                sizes[new_group], first_member[new_group] = 1, parent
            continue

        copies_by_parent = {}
        for member in group_members.pop(group_id):
            if group_ids[member] == group_id:
                parent = prev_unprocessed[member]
                end = context_ends[parent] = context_ends[member]
                prev_unprocessed[end] = parent
                if parent in copies_by_parent:
                    copies_by_parent[parent] += 1
                    repeat_positions.append(member)
                else:
                    copies_by_parent[parent] = 1
        parents_to_move = {}
        for parent, copies in copies_by_parent.items():
            if sizes[group_ids[parent]] > 1:
                parents_to_move.setdefault((-copies, group_ids[parent]), []).append(
                    parent
                )
        for (_, old_group), parents in sorted(parents_to_move.items()):
            if sizes[old_group] > len(parents):
                sizes[old_group] -= len(parents)
                new_group = old_group + sizes[old_group]
                sizes[new_group], first_member[new_group] = len(parents), parents[0]
                if len(parents) > 1:
                    group_members[new_group] = parents
                for parent in parents:
                    group_ids[parent] = new_group
    return context_ends, repeat_positions
