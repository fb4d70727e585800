"""Look up per-row feature contributions in trees whose leaves hold precomputed Shapley value tables."""

from collections.abc import Iterator, Sequence

import numpy as np

# Either a leaf's table or a split: (feature, the feature's bit on this path, condition, left, right). The condition
# is a threshold, or a boolean mask of the categories that go left.
Tree = np.ndarray | tuple

# Re-encode decision patterns as dense IDs before they overflow 64 bits.
DECISIONS_PER_PATTERN = 32


def look_up(trees: Sequence[Tree], columns: np.ndarray) -> np.ndarray:
    """Return each row's feature contributions, given `columns` of shape (n_features, n_rows).

    Rows with identical split decisions in a tree get the same contributions, so leaves are read once per pattern.
    """
    n_features, n_rows = columns.shape
    totals = np.zeros((n_rows, n_features))
    for tree in trees:
        decisions, patterns = list(_split_decisions(tree, columns)), np.zeros(
            n_rows, np.int64
        )
        for n_decisions, goes_left in enumerate(decisions, 1):
            patterns = patterns << 1 | goes_left
            if n_decisions % DECISIONS_PER_PATTERN == 0:
                _, patterns = np.unique(patterns, return_inverse=True)
        unique_patterns, patterns = np.unique(patterns, return_inverse=True)
        row_indices, pattern_totals = np.empty(len(unique_patterns), np.intp), np.zeros(
            (len(unique_patterns), n_features)
        )
        row_indices[patterns] = np.arange(n_rows)
        _accumulate_contributions(
            tree,
            (goes_left[row_indices] for goes_left in decisions),
            np.zeros(len(unique_patterns), np.int64),
            pattern_totals,
        )
        totals += pattern_totals.take(patterns, axis=0)
    return totals


def _split_decisions(tree: Tree, columns: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a boolean mask of the rows each split would send left, in depth-first order."""
    if isinstance(tree, tuple):
        feature, _, condition, left, right = tree
        yield (
            condition.take(columns[feature].astype(np.intp))
            if isinstance(condition, np.ndarray)
            else columns[feature] <= condition
        )
        yield from _split_decisions(left, columns)
        yield from _split_decisions(right, columns)


def _accumulate_contributions(
    tree: Tree,
    decisions: Iterator[np.ndarray],
    off_path_mask: np.ndarray,
    totals: np.ndarray,
) -> None:
    if isinstance(tree, np.ndarray):
        totals += tree.take(off_path_mask, axis=0)
        return
    (_, bit, _, left, right), goes_left = tree, next(decisions)
    _accumulate_contributions(left, decisions, off_path_mask | bit * ~goes_left, totals)
    _accumulate_contributions(right, decisions, off_path_mask | bit * goes_left, totals)
