"""Generate prefix-filter signatures such that any two similar sets share at least one.

Based on Wang et al., "Local similarity search for unstructured text". Tokens are ordered from rare
to frequent and assigned to frequency classes. A rare token is a signature by itself. In the frequent
classes, a signature is a combination of k tokens, which few unrelated sets have in common.

The threshold limits how many of a set's tokens can be missing from a similar set. If two sets share
no signature, they share at most k - 1 tokens of a class, so each additional prefix token of that
class is a guaranteed mismatch. The prefix is extended until the mismatches exceed the limit.

Classes are hash-partitioned into cells, and tokens are combined only within a cell. This keeps the
number of signatures proportional to the set size. The number of cells depends on the size band
(from one power of two to the next) of the smaller set in a pair.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations
from math import ceil

_SIGNATURE_MASK = (1 << 63) - 1


def compute_signatures(
    shared_tokens: Sequence[int],
    classes: Sequence[int],
    size: int,
    threshold: Fraction,
    max_class: int,
) -> dict[int, bool]:
    """Map each of a set's signatures to whether it is needed when the set is the smaller of a pair.

    ``shared_tokens`` are the tokens that may occur in other sets, in global order; the rest of the
    set's ``size`` tokens are treated as preceding them. ``classes`` gives each token's k, from 1 to
    ``max_class``.
    """
    min_overlap = ceil(threshold * size)
    max_mismatches = size - min_overlap
    max_mismatches_as_smaller = size - ceil(2 * threshold / (1 + threshold) * size)
    signatures: dict[int, bool] = defaultdict(bool)
    for band in range(min_overlap.bit_length(), size.bit_length() + 1):
        cell_count = _cell_count(1 << band - 1, threshold, max_class)
        cells = defaultdict(list)
        mismatches = size - len(shared_tokens)
        for token, k in zip(shared_tokens, classes):
            if mismatches > max_mismatches:
                break
            needed_as_smaller = (
                band == size.bit_length() and mismatches <= max_mismatches_as_smaller
            )
            if k == 1 or not cell_count:
                signatures[token & _SIGNATURE_MASK] |= needed_as_smaller
                mismatches += 1
                continue
            cell_tokens = cells[k, token % cell_count]
            for combination in combinations(cell_tokens, k - 1):
                signatures[
                    sum(combination, token) & _SIGNATURE_MASK
                ] |= needed_as_smaller
            mismatches += len(cell_tokens) >= k - 1
            cell_tokens.append(token)
    return signatures


def _cell_count(min_size: int, threshold: Fraction, max_class: int) -> int:
    """Return cells per class, capped so every prefix fits. Tiny sets get 0 (no combinations)."""
    overhead_per_cell = max(max_class * (max_class - 1) // 2, 1)
    max_cells = (ceil(threshold * min_size) - 1) // overhead_per_cell
    return min(ceil((1 - threshold) * min_size), max_cells)
