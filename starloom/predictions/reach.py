"""Per-task candidate pruning: compute how many top products to score per customer and category."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate limit on the (customer, category transition) pairs held in memory at a time.
_MAX_TRANSITIONS_PER_BATCH = 100_000


def compute_candidate_depths(
    purchase_counts: pa.Table, model: pa.Table, top_n: int, known_ranks: int
) -> pa.Table:
    """Return affinity (``liking``) and the ``depth`` covering the top N, per customer and category.

    ``purchase_counts`` holds the number of products purchased (``owned``) per customer and category.
    Each ``model`` row is either a transition from ``category_id`` to ``target`` with its weight
    (``chance``), or a target category's ranking with its top ``product_id`` and the purchase
    ``shares`` of its first ``known_ranks`` products.
    """
    rankings = model.filter(pc.is_valid(model["shares"])).sort_by("product_id")
    transitions = model.filter(pc.is_valid(model["chance"])).sort_by("category_id")
    sources = pc.unique(transitions["category_id"])
    targets = rankings["target"].combine_chunks()
    source_idx = _lookup_indices(transitions["category_id"], sources)
    target_idx = _lookup_indices(transitions["target"], targets)
    sort_idx = np.lexsort((target_idx, source_idx))
    target_idx = target_idx[sort_idx]
    weights = transitions["chance"].to_numpy()[sort_idx]
    shares = np.zeros((len(targets), known_ranks + 1))
    for row, top_shares in zip(shares, rankings["shares"].to_pylist()):
        row[: len(top_shares)] = top_shares

    purchase_counts = purchase_counts.sort_by("customer_id")
    customers = pc.unique(purchase_counts["customer_id"])
    customer_idx = _lookup_indices(purchase_counts["customer_id"], customers)
    num_purchased = purchase_counts["owned"].to_numpy()
    purchase_source_idx, purchase_target_idx = (
        _lookup_indices(purchase_counts["category_id"], ids)
        for ids in (sources, targets)
    )
    transition_starts = np.searchsorted(source_idx, purchase_source_idx)
    fanout = (
        np.searchsorted(source_idx, purchase_source_idx, "right") - transition_starts
    )

    customer_starts = _group_start_indices(customer_idx)
    batch_starts = customer_starts[
        _group_start_indices(
            (np.cumsum(fanout) - fanout)[customer_starts] // _MAX_TRANSITIONS_PER_BATCH
        )
    ]
    batch_results = []
    for batch in np.split(np.arange(len(customer_idx)), batch_starts[1:]):
        batch_fanout = fanout[batch]
        key_offset = customer_idx[batch] * len(targets)
        transition_idx = np.repeat(
            transition_starts[batch] - np.cumsum(batch_fanout) + batch_fanout,
            batch_fanout,
        ) + np.arange(batch_fanout.sum())
        # Use fixed-point integers (scaled by 1e9) so the result is independent of summation order.
        contributions = np.rint(
            np.repeat(num_purchased[batch], batch_fanout)
            * weights[transition_idx]
            * 1e9
        ).astype(np.int64)
        pair_keys, sums = _sum_by_key(
            np.repeat(key_offset, batch_fanout) + target_idx[transition_idx],
            contributions,
        )
        pair_keys = pair_keys[sums > 0]
        affinity = sums[sums > 0] / 1e9
        purchased_keys = key_offset + purchase_target_idx[batch]
        pair_purchases = np.zeros(len(pair_keys), np.int64)
        has_affinity = (purchase_target_idx[batch] >= 0) & np.isin(
            purchased_keys, pair_keys
        )
        pair_purchases[np.searchsorted(pair_keys, purchased_keys[has_affinity])] = (
            num_purchased[batch][has_affinity]
        )
        batch_results.append(
            _prune_candidates(
                *np.divmod(pair_keys, len(targets)),
                affinity,
                pair_purchases,
                shares,
                top_n,
            )
        )
    result_customer_idx, result_category_idx, affinity, depth = map(
        np.concatenate, zip(*batch_results)
    )
    return pa.table(
        [
            customers.take(result_customer_idx),
            targets.take(result_category_idx),
            affinity,
            depth,
        ],
        ["customer_id", "category_id", "liking", "depth"],
    )


def _prune_candidates(
    customer_idx: np.ndarray,
    category_idx: np.ndarray,
    affinity: np.ndarray,
    num_purchased: np.ndarray,
    shares: np.ndarray,
    top_n: int,
) -> list[np.ndarray]:
    """Prune candidates that are guaranteed to rank below ``top_n`` unpurchased products.

    Categories are sorted by their top product's score. Each earlier category with no purchases by
    the customer has a top product that outranks the whole current category. The current category
    can therefore fill only the remaining slots, and only the customer's purchases add to its depth.

    Similarly, a category's n-th unpurchased product scores at least as high as the product at rank
    ``num_purchased + n``. The ``top_n`` highest of these lower bounds give a score threshold that
    every recommended product meets.
    """
    sort_idx = np.lexsort((-affinity * shares[category_idx, 0], customer_idx))
    has_no_purchases = num_purchased[sort_idx] == 0
    filled_slots = np.cumsum(has_no_purchases) - has_no_purchases
    remaining_slots = (
        top_n - filled_slots + filled_slots[np.searchsorted(customer_idx, customer_idx)]
    )
    candidate_idx = sort_idx[remaining_slots > 0]
    remaining_slots = remaining_slots[remaining_slots > 0]
    customer_idx, category_idx, affinity, num_purchased = (
        customer_idx[candidate_idx],
        category_idx[candidate_idx],
        affinity[candidate_idx],
        num_purchased[candidate_idx],
    )

    known_ranks = shares.shape[1] - 1
    scores = affinity[:, None] * shares[category_idx]
    lower_bounds = np.take_along_axis(
        scores, np.minimum(num_purchased[:, None] + np.arange(top_n), known_ranks), 1
    )
    lower_bounds = lower_bounds.ravel()[
        np.lexsort((-lower_bounds.ravel(), np.repeat(customer_idx, top_n)))
    ]
    threshold = lower_bounds[
        np.searchsorted(customer_idx, customer_idx) * top_n + top_n - 1
    ]
    num_qualifying = (scores[:, :known_ranks] >= threshold[:, None]).sum(axis=1)
    depth = np.where(
        num_qualifying < known_ranks,
        np.minimum(num_qualifying, remaining_slots + num_purchased),
        remaining_slots + num_purchased,
    )
    return [
        column[depth > 0] for column in (customer_idx, category_idx, affinity, depth)
    ]


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sort_idx = np.argsort(keys, kind="stable")
    group_starts = _group_start_indices(keys[sort_idx])
    return keys[sort_idx[group_starts]], np.add.reduceat(values[sort_idx], group_starts)


def _group_start_indices(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_keys, prepend=-1))


def _lookup_indices(values: pa.ChunkedArray, unique_values: pa.Array) -> np.ndarray:
    """Return the index of each value in ``unique_values``, or -1 if it is not found."""
    return pc.index_in(values, unique_values).fill_null(-1).to_numpy().astype(np.int64)
