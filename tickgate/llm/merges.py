"""A BPE merge list implemented as a byte-to-token transducer with bounded lookahead.

Unread bytes can change earlier tokens only through a chain of merges. Each merge in the chain
extends one token further left and ranks after the previous one. The longest chain the list allows
is therefore a sufficient lookahead: a token that ends at least that far before the unread input
is final (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tickgate.llm.arrays import lengths_to_offsets, concat_ranges, runs

NO_TOKEN = -1
_LOOKAHEADS_PER_WINDOW = 16

# Token IDs as (left, right, merged).
Merge = tuple[int, int, int]


class MergeList:
    """BPE merge rules in rank order. ``vocab`` maps each token ID to its bytes."""

    def __init__(self, vocab: dict[int, bytes], merges: Sequence[Merge]):
        byte_to_token = {
            data[0]: token for token, data in vocab.items() if len(data) == 1
        }
        if len(byte_to_token) < 256:
            raise ValueError("Every byte needs a token of its own")
        self.lookahead = required_lookahead(vocab, merges)
        self._byte_tokens = np.array(
            [byte_to_token[byte] for byte in range(256)], np.int64
        )
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)

    def transduce(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token starting at each byte of the words in ``data``, or ``NO_TOKEN``.

        Processing is vectorized across words. Each step reads a window of several lookaheads, emits
        the tokens that are final and resumes after them, so words can be of any length.
        """
        output = np.full(len(data), NO_TOKEN, np.int32)
        cursors, ends = offsets[:-1], offsets[1:]
        while (has_input := cursors < ends).any():
            cursors = cursors[has_input]
            ends = ends[has_input]
            window_ends = np.minimum(
                cursors + _LOOKAHEADS_PER_WINDOW * self.lookahead, ends
            )
            self._merge(data, cursors, window_ends - cursors, output)
            truncated_words = np.flatnonzero(window_ends < ends)
            cursors, window_starts = window_ends.copy(), cursors
            for word in truncated_words:
                stable_prefix = output[
                    window_starts[word] : window_ends[word] - self.lookahead + 1
                ]
                cursors[word] = (
                    window_starts[word] + np.flatnonzero(stable_prefix != NO_TOKEN)[-1]
                )
                output[cursors[word] : window_ends[word]] = NO_TOKEN
        return output

    def _merge(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        output: np.ndarray,
    ) -> None:
        """Apply each window's lowest-rank merge until none remain and write tokens to ``output``."""
        positions = concat_ranges(starts, sizes)
        tokens = self._byte_tokens[data[positions]]
        no_merge = np.iinfo(np.uint32).max
        while len(tokens):
            bounds = lengths_to_offsets(sizes)
            ranks = self._pairs.get_indexer(tokens << 32 | np.roll(tokens, -1)).astype(
                np.uint32
            )
            ranks[bounds[1:] - 1] = no_merge
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            target_ranks = min_ranks.repeat(sizes)
            is_active = target_ranks != no_merge
            finished = np.flatnonzero(~is_active)
            output[positions[finished]] = tokens[finished]

            to_merge = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            tokens[to_merge] = self._merged[ranks[to_merge]]
            is_active[to_merge + 1] = False
            sizes = np.add.reduceat(is_active, bounds[:-1])[min_ranks != no_merge]
            remaining = np.flatnonzero(is_active)
            tokens = tokens[remaining]
            positions = positions[remaining]


def required_lookahead(vocab: dict[int, bytes], merges: Sequence[Merge]) -> int:
    """Return the lookahead bytes needed to finalize a token, at least the longest token's length.

    ``distance[t]`` is how far before the unread input the first unstable token can start, if it is
    ``t``. A merge propagates instability from its right token to its left, and from both to its
    result. This bound requires every merge to rank after those that produce its two input tokens.
    """
    distance = {
        token: 0 for token, token_bytes in vocab.items() if len(token_bytes) == 1
    }
    used_tokens: set[int] = set()
    for left, right, merged in merges:
        if left not in distance or right not in distance or merged in used_tokens:
            raise ValueError("The merge list uses a token before it is made")
        used_tokens |= {left, right}
        distance[left] = max(distance[left], distance[right] + len(vocab[left]))
        distance[merged] = max(distance.get(merged, 0), distance[left])
    return max(*distance.values(), *map(len, vocab.values()))


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in "aaaa", starting from the left."""
    if not (pairs[1:] - pairs[:-1] == 1).any():
        return pairs
    starts, lengths = runs(pairs - np.arange(len(pairs)))
    return pairs[(pairs - pairs[starts].repeat(lengths)) % 2 == 0]
