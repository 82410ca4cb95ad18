"""One-to-one matching of two models' clusters that minimises the total distance."""

from __future__ import annotations

import numpy as np

# Total distances within this tolerance are treated as ties.
TIE_TOLERANCE = 1e-10

_UNMATCHED = -1


def find_min_cost_matching(distances: np.ndarray) -> list[int | None]:
    """Return each row's column in a minimum-cost maximum matching, or None for an unmatched row.

    Ties are broken by assigning earlier columns to earlier rows.
    """
    num_rows, num_cols = distances.shape
    size = max(num_rows, num_cols)
    costs = np.pad(distances, [(0, size - num_rows), (0, size - num_cols)])
    free_cols, matching = list(range(size)), []
    for row in range(num_rows):
        submatrix = costs[row + 1 :, free_cols]
        totals = costs[row, free_cols] + [
            _min_assignment_cost(np.delete(submatrix, i, axis=1))
            for i in range(len(free_cols))
        ]
        col = free_cols.pop(int(np.argmax(totals <= totals.min() + TIE_TOLERANCE)))
        matching.append(col if col < num_cols else None)
    return matching


def _min_assignment_cost(costs: np.ndarray) -> float:
    """Return the minimum assignment cost of a square matrix, using the Hungarian algorithm (Kuhn, 1955)."""
    size = len(costs)
    reduced_costs = costs.copy()
    row_for_col = np.full(size, _UNMATCHED)
    for row in range(size):
        # Find the shortest augmenting path to an unmatched column.
        dist = reduced_costs[row].copy()
        predecessor = np.full(size, _UNMATCHED)
        visited = np.zeros(size, dtype=bool)
        while (
            row_for_col[col := int(np.where(visited, np.inf, dist).argmin())]
            != _UNMATCHED
        ):
            visited[col] = True
            candidate_dist = dist[col] + reduced_costs[row_for_col[col]]
            is_shorter = ~visited & (candidate_dist < dist)
            dist[is_shorter], predecessor[is_shorter] = candidate_dist[is_shorter], col

        # Update the reduced costs so that the path has zero cost and all costs stay non-negative.
        slack = dist[col] - dist[visited]
        reduced_costs[row] -= dist[col]
        reduced_costs[row_for_col[visited]] -= slack[:, None]
        reduced_costs[:, visited] += slack

        # Augment the matching along the path, freeing its first column for the new row.
        while predecessor[col] != _UNMATCHED:
            row_for_col[col] = row_for_col[predecessor[col]]
            col = predecessor[col]
        row_for_col[col] = row
    return float(costs[row_for_col, np.arange(size)].sum())
