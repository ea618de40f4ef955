"""Local-search bin packing for the lengths held in memory by a single task.

Best-fit decreasing gives the initial solution. Items are then moved between underfull bins, or
swapped one-for-one or two-for-one. A move or swap is accepted only if it increases the sum of
squared bin loads. This concentrates free space in the emptier bins, until some are empty and can
be dropped.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations_with_replacement
from typing import NamedTuple

Items = tuple[int, ...]


@dataclass(eq=False)
class _Bin:
    items: list[int] = field(default_factory=list)
    fill: int = 0
    version: int = 0

    def trade(self, outgoing: Items, incoming: Items) -> None:
        for item in outgoing:
            self.items.remove(item)
        self.items += incoming
        self.fill += sum(incoming) - sum(outgoing)
        self.withdraw_offers()

    def withdraw_offers(self) -> None:
        self.version += 1

    def lots(self) -> Iterator[Items]:
        """Yield each distinct combination of one or two items in this bin."""
        lengths = sorted(set(self.items))
        yield from zip(lengths)
        for first, second in combinations_with_replacement(lengths, 2):
            if first != second or self.items.count(first) > 1:
                yield first, second


class _Offer(NamedTuple):
    donor: _Bin
    version: int
    lot: Items

    def stands(self) -> bool:
        return self.version == self.donor.version


class _SizeBuckets[Entry]:
    """Stacks of entries keyed by size, with a bitmask tracking the non-empty stacks."""

    def __init__(self):
        self._stacks: dict[int, list[Entry]] = defaultdict(list)
        self._filled = 0

    def push(self, size: int, entry: Entry) -> None:
        self._stacks[size].append(entry)
        self._filled |= 1 << size

    def pop_smallest(self, min_size: int) -> Entry | None:
        mask = self._filled >> min_size
        return self._pop(min_size + (mask & -mask).bit_length() - 1) if mask else None

    def largest(
        self, lower: int, upper: int, is_valid: Callable[[Entry], bool]
    ) -> Entry | None:
        """Peek at the largest valid entry in ``(lower, upper]``, discarding invalid ones found."""
        while (size := (self._filled & (2 << upper) - 1).bit_length() - 1) > lower:
            if is_valid(entry := self._stacks[size][-1]):
                return entry
            self._pop(size)
        return None

    def _pop(self, size: int) -> Entry:
        if len(self._stacks[size]) == 1:
            self._filled ^= 1 << size
        return self._stacks[size].pop()


def best_fit(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Pack by best-fit decreasing: place each length, longest first, in the tightest bin."""
    bins: list[_Bin] = []
    bins_by_free_space = _SizeBuckets[_Bin]()
    for length in sorted(lengths, reverse=True):
        if not 0 < length <= capacity:
            raise ValueError(f"A length of {length} is not between 1 and {capacity}")
        if (best_bin := bins_by_free_space.pop_smallest(length)) is None:
            bins.append(best_bin := _Bin())
        best_bin.trade((), (length,))
        bins_by_free_space.push(capacity - best_bin.fill, best_bin)
    return [bin_.items for bin_ in bins]


def improve_packing(packing: Iterable[list[int]], capacity: int) -> list[list[int]]:
    """Swap items until no swap improves the packing or total free space is less than one bin."""
    bins = [_Bin(list(items), sum(items)) for items in packing]
    underfull_bins = bins
    while True:
        underfull_bins = [bin_ for bin_ in underfull_bins if 0 < bin_.fill < capacity]
        free_space = sum(capacity - bin_.fill for bin_ in underfull_bins)
        if free_space < capacity or not _run_swap_pass(underfull_bins, capacity):
            return [bin_.items for bin_ in bins if bin_.items]


def _run_swap_pass(underfull_bins: list[_Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, by swapping with later bins. Return whether any changed."""
    underfull_bins.sort(key=lambda bin_: -bin_.fill)
    candidates = {1: _SizeBuckets[_Offer](), 2: _SizeBuckets[_Offer]()}

    def add_candidates(donor: _Bin) -> None:
        for items in donor.lots():
            candidates[len(items)].push(sum(items), _Offer(donor, donor.version, items))

    for donor in underfull_bins:
        add_candidates(donor)
    improved = False
    for target in underfull_bins:
        target.withdraw_offers()
        while swap := _find_best_swap(target, candidates, capacity):
            outgoing, candidate = swap
            target.trade(outgoing, candidate.lot)
            candidate.donor.trade(candidate.lot, outgoing)
            add_candidates(candidate.donor)
            improved = True
    return improved


def _find_best_swap(
    target: _Bin, candidates: dict[int, _SizeBuckets[_Offer]], capacity: int
) -> tuple[Items, _Offer] | None:
    """Return the outgoing items and candidate that most increase the squared loads, if any."""
    best_swap, best_gain = None, 0
    slack = capacity - target.fill
    for outgoing in [(), *target.lots()] if slack else []:
        size = sum(outgoing)
        for num_incoming in (1, 2) if len(outgoing) == 1 else (1,):
            if candidate := candidates[num_incoming].largest(
                size, size + slack, _Offer.stands
            ):
                delta = sum(candidate.lot) - size
                gain = delta * (target.fill - candidate.donor.fill + delta)
                if gain > best_gain:
                    best_swap, best_gain = (outgoing, candidate), gain
    return best_swap
