"""Linear-time suffix array construction without recursion or renaming (GSACA; Baier, 2016).

The *Lyndon prefix* of a suffix extends up to the next smaller suffix. The first phase sorts the
suffixes into groups with equal Lyndon prefixes. The second sorts each group by the suffixes that
follow those prefixes, which are smaller and therefore already placed.

Both phases are sequential within a text, so the work is vectorised across many short texts: each
NumPy call performs the same step for all of them.
"""

import numpy as np

from tickgate.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    runs,
)


def build_suffix_arrays(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's suffix positions in lexicographic order, concatenated across texts.

    ``symbols`` are 16-bit integers. Every text must end in a 0 sentinel and contain no other 0.
    """
    groups, prefix_ends = _group_by_lyndon_prefix(symbols, offsets)
    return _order_groups(groups, prefix_ends, offsets)


def _group_by_lyndon_prefix(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each suffix's group id (the group's first suffix array slot) and Lyndon prefix end.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order.
    The prefixes of the highest remaining group are complete. Each is appended to the prefix of its
    previous smaller suffix, which moves to a new group just above its old one. Suffixes with more
    appended copies rank higher.
    """
    size = len(symbols)
    keys = offsets_to_row_indices(offsets) << 16 | symbols
    symbol_order = np.sort(keys * size + np.arange(size)) % size
    run_starts, counts = runs(keys[symbol_order])

    groups = np.empty(size, np.int64)
    groups[symbol_order] = run_starts.repeat(counts)
    group_end = np.empty(size, np.int64)
    previous_group = np.empty(size + 1, np.int64)
    group_end[run_starts], previous_group[run_starts + counts] = (
        run_starts + counts,
        run_starts,
    )
    # Member lists are written once, in position order. Moved members are processed before the rest.
    member_buffer = np.resize(symbol_order, 2 * size)
    buffer_end = size
    member_start = np.empty(size, np.int64)
    member_count = np.empty(size, np.int64)
    member_start[run_starts], member_count[run_starts] = run_starts, counts
    # Unprocessed suffixes form a linked list. A suffix's links are final once it is removed.
    previous_smaller = np.arange(-1, size - 1)
    prefix_ends = np.arange(1, size + 1)
    is_pending = np.ones(size, bool)

    cursors = offsets[1:]
    lower_bounds = offsets[:-1] + 1
    while (is_active := cursors > lower_bounds).any():
        cursors = previous_group[cursors[is_active]]
        lower_bounds = lower_bounds[is_active]
        members = member_buffer[
            concat_ranges(member_start[cursors], member_count[cursors])
        ]
        members = members[is_pending[members]]
        is_pending[members] = False

        # Members that are consecutive in the text share their previous smaller suffix.
        parents = previous_smaller[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = parents[1:] != members[:-1]
        bounds = is_boundary.nonzero()[0]
        parents = parents[bounds[:-1]]
        copy_counts = bounds[1:] - bounds[:-1]
        next_suffixes = prefix_ends[members[bounds[1:] - 1]]
        prefix_ends[parents], previous_smaller[next_suffixes] = next_suffixes, parents

        old_groups = groups[parents]
        sort_keys = old_groups * size + copy_counts
        sort_order = sort_keys.argsort(kind="stable")
        parents = parents[sort_order]
        old_groups = old_groups[sort_order]
        run_starts, moved_counts = runs(old_groups)
        old_groups = old_groups[run_starts]
        remainder_ends = group_end[old_groups] - moved_counts
        group_end[old_groups] = remainder_ends
        has_remainder = remainder_ends > old_groups
        previous_group[remainder_ends[has_remainder]] = old_groups[has_remainder]

        run_starts, counts = runs(sort_keys[sort_order])
        new_groups = concat_ranges(remainder_ends, moved_counts)[run_starts]
        groups[parents] = new_groups.repeat(counts)
        group_end[new_groups], previous_group[new_groups + counts] = (
            new_groups + counts,
            new_groups,
        )
        member_start[new_groups], member_count[new_groups] = (
            buffer_end + run_starts,
            counts,
        )
        member_buffer[buffer_end : buffer_end + len(parents)] = parents
        buffer_end += len(parents)
    return groups, prefix_ends


def _order_groups(
    groups: np.ndarray, prefix_ends: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Order each group by induced sorting, scanning the suffixes in ascending order.

    Each scanned suffix assigns slots to the suffixes whose Lyndon prefix ends at its start: the
    preceding suffix and its chain of previous smaller suffixes, as long as they are greater than
    the scanned suffix. No two of them share a group.
    """
    size, sentinels = len(groups), offsets[1:] - 1
    prefix_ends[sentinels] = size
    chains = np.argsort(prefix_ends, kind="stable")
    chain_lengths = np.bincount(prefix_ends)
    chain_starts = lengths_to_offsets(chain_lengths)
    chain_groups = groups[chains]

    suffixes = np.empty(size, np.int64)
    next_free_slot = np.arange(size)
    suffixes[offsets[:-1]] = sentinels
    lengths = np.diff(offsets)
    starts_longest_first = offsets[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.bincount(lengths).cumsum()
    for step, active_count in enumerate(active_counts[1:-1].tolist()):
        scanned = suffixes[starts_longest_first[:active_count] + step]
        chain_indices = concat_ranges(chain_starts[scanned], chain_lengths[scanned])
        induced_groups = chain_groups[chain_indices]
        slots = next_free_slot[induced_groups]
        suffixes[slots], next_free_slot[induced_groups] = (
            chains[chain_indices],
            slots + 1,
        )
    return suffixes
