"""Vectorized Lyndon arrays and longest common extensions over batches of strings.

Strings are encoded as positive integers and concatenated, with a ``SEPARATOR`` before each.
"""

import numpy as np

SEPARATOR = 0
_UNIQUE = -1


def lyndon_array(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest Lyndon word starting at each position.

    Implements phase one of Baier's suffix sorting algorithm (Baier, 2016). Suffixes are grouped by
    a context, initially their first symbol, and groups are processed in descending order. When a
    group is processed, its context is the longest Lyndon word of its suffixes. Each chain of them
    is then appended to the preceding context, whose suffix moves to a new group just above its old
    one, with longer chains ranking higher.

    Each string has its own groups, so every iteration processes one group per string.
    """
    is_start = symbols == SEPARATOR
    groups = _SuffixGroups(np.cumsum(is_start) * (symbols.max() + 1) + symbols)
    lengths = np.ones(len(symbols), np.intp)
    previous = np.arange(-1, len(symbols))
    # A string's groups occupy one slot per position, and its separator is the lowest group.
    group_ids = np.append(np.flatnonzero(is_start)[1:], len(symbols))
    while True:
        group_ids = groups.below[group_ids]
        if not len(group_ids := group_ids[~is_start[group_ids]]):
            return lengths
        members = groups.members(group_ids)
        chain_starts, chain_sizes = _runs_from_flags(
            groups.of[previous[members]] != groups.of[members]
        )
        heads = members[chain_starts]
        parents = previous[heads]
        ends = heads + chain_sizes * lengths[heads]
        lengths[parents], previous[ends] = ends - parents, parents
        groups.promote(parents, chain_sizes)


class _SuffixGroups:
    """Ordered suffix groups. Each occupies a range of slots and uses its first slot as its id.

    Attributes:
        of: The group id of the suffix at each position.
        below: The id of the next lower group, indexed by group id.
    """

    def __init__(self, keys: np.ndarray):
        n_slots = len(keys) + 1
        self.of, self.below, self._sizes, self._listed, self._ends = np.empty(
            (5, n_slots), np.intp
        )
        # Members are appended when a group is created and are never removed. Each move consumes a
        # processed suffix, so there are fewer moves than suffixes.
        self._lists = np.empty(2 * n_slots, np.intp)
        self._used = 0
        order = keys.argsort(kind="stable")
        self._open(*_equal_key_runs(keys[order]), order)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in the given groups, in text order within each group."""
        counts = self._listed[group_ids]
        ends = counts.cumsum()
        candidates = self._lists[
            (self._ends[group_ids] - ends).repeat(counts) + np.arange(ends[-1])
        ]
        return candidates[self.of[candidates] == group_ids.repeat(counts)]

    def promote(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Move suffixes to the top slots of their groups, creating a new group for each rank."""
        keys = self.of[positions] * len(self.of) + ranks
        order = keys.argsort(kind="stable")
        positions = positions[order]
        starts, sizes = _equal_key_runs(keys[order])
        source_groups = self.of[positions]
        old_ids = source_groups[starts]
        np.subtract.at(self._sizes, old_ids, sizes)
        free_slots = old_ids + self._sizes[old_ids]
        is_nonempty = free_slots > old_ids
        self.below[free_slots[is_nonempty]] = old_ids[is_nonempty]
        self._open(
            free_slots + starts - source_groups.searchsorted(old_ids), sizes, positions
        )

    def _open(
        self, group_ids: np.ndarray, sizes: np.ndarray, members: np.ndarray
    ) -> None:
        self._sizes[group_ids] = self._listed[group_ids] = sizes
        self._ends[group_ids] = self._used + sizes.cumsum()
        self.below[group_ids + sizes] = group_ids
        self.of[members] = group_ids.repeat(sizes)
        self._lists[self._used : self._used + len(members)] = members
        self._used += len(members)


class LongestCommonExtension:
    """Exact longest common extension (LCE) queries within a string, in logarithmic time.

    Uses prefix doubling: equal blocks of 1, 2, 4, ... symbols in a string get the same rank (Karp,
    Miller and Rosenberg, 1972). Unique blocks, and longer blocks containing them, need no rank, so
    after a few levels only repeated substrings are still sorted. The input must end in a separator.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels: list[np.ndarray] = []
        keys = np.cumsum(symbols == SEPARATOR) * (symbols.max() + 1) + symbols
        positions = np.arange(len(symbols))
        while len(positions):
            order = keys.argsort()
            starts, sizes = _equal_key_runs(keys[order])
            ranks = np.full(len(symbols), _UNIQUE, np.int32)
            width = 2 ** len(self._levels)
            ranks[positions[order]] = np.where(sizes > 1, starts, _UNIQUE).repeat(sizes)
            self._levels.append(ranks)
            positions = np.flatnonzero(
                (ranks[:-width] != _UNIQUE) & (ranks[width:] != _UNIQUE)
            )
            keys = (
                ranks[positions].astype(np.int64) * len(symbols)
                + ranks[positions + width]
            )

    def unrepeated(self, length: int) -> np.ndarray:
        """Return positions known to be outside all repeated blocks of this length in their string."""
        level = min(length.bit_length(), len(self._levels)) - 1
        positions = np.arange(len(self._levels[level]))
        block_ends = np.where(self._levels[level] != _UNIQUE, positions + 2**level, 0)
        return np.flatnonzero(np.maximum.accumulate(block_ends) <= positions)

    def lengths(
        self, left: np.ndarray, right: np.ndarray, backwards: bool = False
    ) -> np.ndarray:
        """Count matching symbols from each pair of distinct positions, or before it if ``backwards``."""

        def blocks_match(level: int, matched: np.ndarray | int) -> np.ndarray:
            ranks = self._levels[level]
            shift = -matched - 2**level if backwards else matched
            left_ranks = ranks.take(left + shift, mode="clip")
            return (left_ranks != _UNIQUE) & (
                left_ranks == ranks.take(right + shift, mode="clip")
            )

        result = np.zeros(len(left), np.intp)
        active = np.flatnonzero(blocks_match(0, 0))
        left, right, matched = left[active], right[active], result[active]
        for level in reversed(range(len(self._levels))):
            matched += blocks_match(level, matched) * 2**level
        result[active] = matched
        return result


def _runs_from_flags(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run, where a true flag starts a new run."""
    bounds = np.concatenate((is_start, [True])).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


def _equal_key_runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _runs_from_flags(
        np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1]))
    )
