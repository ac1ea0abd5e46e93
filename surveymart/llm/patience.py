"""Patience diff: align two sequences of lines, anchoring on lines that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby, product

Match = tuple[int, int]


def align(later: Sequence[int], earlier: Sequence[int]) -> list[Match]:
    """Return index pairs of matching lines, ascending in both sequences. Empty only if they have no line in common."""
    matches: list[Match] = []
    gaps = [((-1, -1), (len(later), len(earlier)))]
    while gaps:
        (i, j), (end_i, end_j) = gaps.pop()
        # Extend matches from the anchors on either side of the gap. Sequence boundaries do not count as anchors.
        while (
            i >= 0
            and i + 1 < end_i
            and j + 1 < end_j
            and later[i + 1] == earlier[j + 1]
        ):
            i, j = i + 1, j + 1
            matches.append((i, j))
        while (
            end_i < len(later)
            and i + 1 < end_i
            and j + 1 < end_j
            and later[end_i - 1] == earlier[end_j - 1]
        ):
            end_i, end_j = end_i - 1, end_j - 1
            matches.append((end_i, end_j))
        if anchors := [
            (i + 1 + a, j + 1 + b)
            for a, b in _find_anchors(later[i + 1 : end_i], earlier[j + 1 : end_j])
        ]:
            matches += anchors
            gaps += zip([(i, j), *anchors], [*anchors, (end_i, end_j)])
    return sorted(matches)


def find_common_blocks(
    later: Sequence[int], sizes: Sequence[int], earlier: Sequence[int], min_size: int
) -> Iterator[tuple[int, int]]:
    """Yield inclusive index ranges of ``later`` covering every common run whose ``sizes`` sum to at least ``min_size``.

    An alignment can split up a run of short lines by matching them to isolated occurrences in ``earlier``, so the
    uncovered lines are looked up as n-grams with their neighbours. Blocks found that way may overlap others.
    """
    earlier_lines = set(earlier)
    common_sizes = {
        idx: sizes[idx] for idx, line in enumerate(later) if line in earlier_lines
    }
    uncovered = set(common_sizes)
    for first, last in _find_aligned_blocks(later, sizes, earlier, min_size):
        uncovered.difference_update(range(first, last + 1))
        yield first, last
    if not uncovered:
        return
    ngrams_by_length: dict[int, set[tuple[int, ...]]] = {}
    for run in _find_shortest_runs(common_sizes, min_size):
        if uncovered.isdisjoint(run):
            continue
        if len(run) not in ngrams_by_length:
            ngrams_by_length[len(run)] = set(
                zip(*(earlier[offset:] for offset in range(len(run))))
            )
        if tuple(later[run.start : run.stop]) in ngrams_by_length[len(run)]:
            uncovered.difference_update(run)
            yield run[0], run[-1]


def _find_shortest_runs(sizes: dict[int, int], min_size: int) -> Iterator[range]:
    """Yield the shortest contiguous run reaching ``min_size``, forwards and backwards from each index in ``sizes``."""
    for start, step in product(sizes, (1, -1)):
        end, size = start, sizes[start]
        while size < min_size and end + step in sizes:
            end += step
            size += sizes[end]
        if size >= min_size:
            yield range(min(start, end), max(start, end) + 1)


def _find_aligned_blocks(
    later: Sequence[int], sizes: Sequence[int], earlier: Sequence[int], min_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the first and last index of each aligned run of ``later`` whose ``sizes`` sum to at least ``min_size``.

    A single alignment cannot capture moved or repeated blocks, so the unmatched ranges are aligned again.
    """
    earlier_lines = set(earlier)
    pending = [(0, len(later))]
    while pending:
        start, end = pending.pop()
        if (
            sum(sizes[idx] for idx in range(start, end) if later[idx] in earlier_lines)
            < min_size
        ):
            continue
        matches = align(later[start:end], earlier)
        gap_start = start
        for _, run in groupby(
            enumerate(matches),
            lambda match: (match[1][0] - match[0], match[1][1] - match[0]),
        ):
            indices = [start + idx for _, (idx, _) in run]
            if sum(sizes[idx] for idx in indices) >= min_size:
                yield indices[0], indices[-1]
            pending.append((gap_start, indices[0]))
            gap_start = indices[-1] + 1
        pending.append((gap_start, end))


def _find_anchors(later: Sequence[int], earlier: Sequence[int]) -> list[Match]:
    """Return the longest common subsequence of lines that are unique in both inputs, as index pairs.

    If there are no such lines, fall back to the first occurrences of the rarest common line.
    """
    if not (later and earlier):
        return []
    earlier_indices = {line: idx for idx, line in enumerate(earlier)}
    common = [
        (idx, earlier_indices[line])
        for idx, line in enumerate(later)
        if line in earlier_indices
    ]
    counts = Counter([*later, *earlier])
    if unique := [match for match in common if counts[later[match[0]]] == 2]:
        return _longest_increasing_subsequence(unique)
    rarest_idx = min(
        (idx for idx, _ in common), key=lambda idx: counts[later[idx]], default=None
    )
    return (
        [] if rarest_idx is None else [(rarest_idx, earlier.index(later[rarest_idx]))]
    )


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence of matches with an increasing second index, using patience sorting.

    Each match goes on the leftmost eligible pile, with a back-pointer to the top of the previous pile.
    """
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = [pile_tops[-1]]
    while previous := predecessors[subsequence[-1]]:
        subsequence.append(previous)
    return subsequence[::-1]
