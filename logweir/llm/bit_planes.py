"""Arithmetic on many 64-bit values at once, for use inside tasks."""

from collections.abc import Iterable

import numpy as np

_ALL_ONES = np.uint64(2**64 - 1)
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_PLANE_PAIRS_BETWEEN_SWEEPS = 2


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over all bits, with the multipliers of SplitMix64."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(31)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The SimHash of each run of `counts` consecutive hashes: the bits that are set in over half of them."""
    fingerprints = np.zeros(len(counts), np.int64)
    filled = counts > 0
    if not filled.any():
        return fingerprints
    starts = (np.cumsum(counts) - counts)[filled]
    # One addition counts eight bits, each in a byte of its own, so a sum may cover at most 255 hashes.
    pieces = np.union1d(starts, np.arange(0, len(hashes), 255))
    votes = np.empty((len(pieces), 8, 8), np.uint8)
    for bit in range(8):
        sums = np.add.reduceat(
            (hashes >> np.uint64(bit)) & _LOWEST_BIT_OF_EACH_BYTE, pieces
        )
        votes[:, :, bit] = sums.view(np.uint8).reshape(-1, 8)
    totals = np.add.reduceat(
        votes.reshape(-1, 64).astype(np.int64), np.searchsorted(pieces, starts)
    )
    majority = np.packbits(2 * totals > counts[filled, None], axis=1, bitorder="little")
    fingerprints[filled] = majority.view(np.int64).ravel()
    return fingerprints


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Store fingerprints vertically: bit j of ``planes[b, k]`` is bit b of fingerprint 64 k + j."""
    padded = np.concatenate([fingerprints, np.zeros(-len(fingerprints) % 64, np.int64)])
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def count_planes(planes: Iterable[np.ndarray]) -> list[np.ndarray]:
    """For each bit, in how many of the planes it is set: the planes of that number, lowest first.

    Carry-save additions turn three planes of one weight into two, in place, so the given planes are overwritten.
    """
    levels: list[list[np.ndarray]] = []

    def add(plane: np.ndarray, level: int) -> None:
        while level < len(levels) and len(levels[level]) == 2:
            carry, (total,) = levels[level].pop(), levels[level]
            carry ^= plane
            plane ^= total
            total ^= carry
            carry |= plane
            carry ^= total
            plane, level = carry, level + 1
        if level == len(levels):
            levels.append([])
        levels[level].append(plane)

    for plane in planes:
        add(plane, 0)
    for level, waiting in enumerate(levels):
        if len(waiting) == 2:
            add(np.zeros_like(waiting[0]), level)
    return [total for (total,) in levels]


def at_least(planes: list[np.ndarray], limits: np.ndarray) -> np.ndarray:
    """The bits whose number, given in 64-bit planes with the lowest first, reaches the limit of their word."""
    limits = np.maximum(limits, 0)
    reached = np.full_like(planes[0], _ALL_ONES)
    for level, plane in enumerate(planes):
        reached = (reached & plane) | (
            (reached | plane) & _ALL_ONES * (limits >> level & 1 == 0)
        )
    return reached & _ALL_ONES * (limits >> len(planes) == 0)


def near_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int, equal_bits: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """All positions i < j < ``ends[i]`` whose fingerprints differ in at most `radius` bits.

    A fingerprint meets 64 others per machine word. Their distances grow in vertical counters, two planes per
    carry-save addition. The counters start so that they overflow just beyond the radius, and a block is abandoned
    once all its lanes have overflowed. The planes in `equal_bits` are known to agree and are skipped.
    """
    probe, block, alive = _blocks_to_compare(ends)
    planes, values = to_bit_planes(fingerprints), fingerprints[probe]
    width = max(radius.bit_length(), 1)
    headroom = 2**width - 1 - radius
    counters = [
        np.full(len(probe), _ALL_ONES if headroom >> level & 1 else 0, np.uint64)
        for level in range(width)
    ]
    bits = [bit for bit in range(64) if not equal_bits >> bit & 1]
    for step, at in enumerate(range(0, len(bits), 2), start=1):
        differences = [
            planes[bit][block] ^ ((values << (63 - bit)) >> 63).view(np.uint64)
            for bit in bits[at : at + 2]
        ]
        first, second = (
            differences if len(differences) == 2 else (differences[0], np.uint64(0))
        )
        odd = first ^ second
        carry = (first & second) | (counters[0] & odd)
        counters[0] ^= odd
        for level in range(1, width):
            counters[level], carry = counters[level] ^ carry, counters[level] & carry
        alive &= ~carry
        if step % _PLANE_PAIRS_BETWEEN_SWEEPS == 0 and 4 * np.count_nonzero(
            alive
        ) < 3 * len(alive):
            live = np.flatnonzero(alive)
            probe, block, alive, values, *counters = (
                part[live] for part in (probe, block, alive, values, *counters)
            )
    item, lane = np.nonzero(
        np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    )
    return probe[item], block[item] * 64 + lane


def _blocks_to_compare(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each position with each block that holds some of its partners, and the lanes in which they lie."""
    probes = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    first_blocks = (probes + 1) // 64
    counts = (ends[probes] - 1) // 64 - first_blocks + 1
    probe = np.repeat(probes, counts)
    block = np.arange(len(probe)) + np.repeat(
        first_blocks - (np.cumsum(counts) - counts), counts
    )
    lanes_before = np.maximum(probe + 1 - block * 64, 0).astype(np.uint64)
    lanes_after = np.maximum(block * 64 + 64 - ends[probe], 0).astype(np.uint64)
    return probe, block, (_ALL_ONES << lanes_before) & (_ALL_ONES >> lanes_after)


def spanning_forest(left: np.ndarray, right: np.ndarray, nodes: int) -> np.ndarray:
    """The indices of as few of the links as keep everything connected that the links connect."""
    root = np.arange(nodes)
    chosen = [np.empty(0, np.int64)]
    open_links = np.arange(len(left))
    while len(
        open_links := open_links[root[left[open_links]] != root[right[open_links]]]
    ):
        low, high = np.sort([root[left[open_links]], root[right[open_links]]], axis=0)
        order = np.lexsort((low, high))
        lowest = order[np.flatnonzero(np.diff(high[order], prepend=-1))]
        root[high[lowest]] = low[lowest]
        chosen.append(open_links[lowest])
        while not np.array_equal(root[root], root):
            root = root[root]
    return np.concatenate(chosen)
