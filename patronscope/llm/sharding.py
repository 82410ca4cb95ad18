"""Partition an ordered corpus into shards, minimizing the maximum shard size without splitting any group."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from patronscope.llm.ordering import (
    range_partition_and_sort,
    with_exclusive_prefix_sums,
)
from patronscope.operators.groups import aggregate
from patronscope.runtime import (
    broadcast_if_small,
    materialize_with_metrics,
    create_small_df,
)

TEXT_HASH = "unhex(sha2(coalesce(text, ''), 256))"
TEXT_BYTES_AND_SEPARATOR = "coalesce(octet_length(text), 0) + 1L"

# Maximum number of boundary pages cached on the driver during the search.
PAGES_HELD = 32


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group: str = TEXT_HASH,
    size: str = TEXT_BYTES_AND_SEPARATOR,
    order_by: str = "doc_id",
) -> DataFrame:
    """Add each row's ``shard`` and consecutive ``slot`` within it, both zero-based, replacing columns of those names.

    ``group``, ``size`` and ``order_by`` are SQL expressions. Rows are sorted ascending by group, then by ``order_by``,
    and each shard is a contiguous range of whole groups. The default group key is a hash, which also randomizes the
    corpus order. A binary search finds the minimum capacity at which greedy packing needs at most ``num_shards``,
    and the most balanced split points within that capacity are chosen. The rows are shuffled once, and a large group
    is spread across many tasks.

    Null keys form one group; by default, null and empty texts share a group. A null or negative size counts as 0.
    Duplicate rows get consecutive slots. With fewer groups than shards, the trailing shards are empty. Empty input
    yields empty output. A group or row larger than the mean shard size determines the capacity. All other columns
    pass through.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    keyed_df = df.selectExpr(
        f"{group} AS group_key",
        f"{order_by} AS member",
        f"greatest(bigint({size}), 0) AS size",
        "struct(*) AS payload",
    )
    sorted_df = range_partition_and_sort(keyed_df, ["group_key", "member"])
    boundaries = _BoundaryIndex(sorted_df.drop("member", "payload"))
    shard_offsets = _cuts(
        boundaries, num_shards, _find_min_shard_capacity(boundaries, num_shards)
    )
    partition_sizes = sorted(
        aggregate(sorted_df, ["slice"], row_count="count(*)").collect()
    )
    schema = "slice int, first_place bigint, last_place bigint, shard int, slot_offset bigint"
    ranges_df = create_small_df(
        df.sparkSession,
        _iter_partition_shard_overlaps(partition_sizes, shard_offsets),
        schema,
    )
    joined_df = sorted_df.join(broadcast_if_small(ranges_df), "slice").filter(
        "place BETWEEN first_place AND last_place"
    )
    payload = (
        col("payload")
        .withField("shard", col("shard"))
        .withField("slot", expr("place + slot_offset"))
    )
    return joined_df.select(payload.alias("payload")).select("payload.*")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet files partitioned by shard, each sorted by slot. ``folder`` must not already exist."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


class _Boundary(NamedTuple):
    size_before: int
    rows_before: int


class _BoundaryIndex:
    """Paged index of group boundaries, stored in a DataFrame and fetched to the driver on demand.

    Each page spans about sqrt(n) of the n rows, so the page list is no larger than a single page.
    """

    def __init__(self, sorted_df: DataFrame) -> None:
        self.end = _Boundary(
            *sorted_df.selectExpr("coalesce(sum(size), 0)", "count(*)").first()
        )
        prefix_sums_df = with_exclusive_prefix_sums(
            sorted_df, size_before="size", rows_before="1L"
        )
        min_exprs = {name: f"min({name})" for name in _Boundary._fields}
        groups_df = aggregate(
            prefix_sums_df, ["group_key"], **min_exprs, size="sum(size)"
        ).drop("group_key")
        paged_df = groups_df.selectExpr(
            "*", f"rows_before DIV {math.isqrt(self.end.rows_before) + 1} AS page"
        )
        self.table, metrics = materialize_with_metrics(
            paged_df.repartitionByRange("page"),
            columnar=True,
            largest="coalesce(max(size), 0)",
        )
        self.largest_group = metrics["largest"]
        page_index = sorted(aggregate(self.table, ["page"], **min_exprs).collect())
        self.pages = [page for page, *_ in page_index]
        self.firsts = [*[_Boundary(*boundary) for _, *boundary in page_index], self.end]
        self.held: dict[int, np.ndarray] = {}

    def around(self, size: int, stride: int) -> tuple[_Boundary, _Boundary]:
        """Return the last boundary with ``size_before <= size`` and the next, prefetching at ``stride`` intervals."""
        if not 0 <= size < self.end.size_before:
            return (self.firsts[0] if size < 0 else self.end,) * 2
        page_no = self._page_no(size)
        if page_no not in self.held:
            prefetch_offsets = [size + step * stride for step in range(PAGES_HELD)]
            self._fetch(
                {
                    self._page_no(offset)
                    for offset in prefetch_offsets
                    if 0 <= offset < self.end.size_before
                }
            )
        page = self.held[page_no]
        upper_idx = np.searchsorted(page[:, 0], size, side="right")
        return _Boundary(*page[upper_idx - 1].tolist()), _Boundary(
            *page[upper_idx].tolist()
        )

    def _page_no(self, size: int) -> int:
        return (
            bisect_right(self.firsts, size, key=lambda boundary: boundary.size_before)
            - 1
        )

    def _fetch(self, page_nos: set[int]) -> None:
        if len(self.held.keys() | page_nos) > PAGES_HELD:
            self.held.clear()
        pages_df = self.table.filter(
            col("page").isin([self.pages[page_no] for page_no in page_nos])
        )
        rows = np.column_stack(
            pages_df.select("page", *_Boundary._fields)
            .toArrow()
            .sort_by("rows_before")
            .columns
        )
        for page_no in page_nos:
            page_boundaries = rows[rows[:, 0] == self.pages[page_no], 1:]
            self.held[page_no] = np.vstack([page_boundaries, self.firsts[page_no + 1]])


def _find_min_shard_capacity(boundaries: _BoundaryIndex, num_shards: int) -> int:
    """Binary search for the minimum feasible shard capacity.

    The mean shard size and the largest group size are both lower bounds, and their sum is always feasible.
    """
    total_size = boundaries.end.size_before

    def is_feasible(capacity: int) -> bool:
        packed_size = 0
        for _ in range(num_shards):
            packed_size = boundaries.around(packed_size + capacity, capacity)[
                0
            ].size_before
        return packed_size == total_size

    mean_size = -(-total_size // num_shards)
    capacities = range(
        max(mean_size, boundaries.largest_group),
        mean_size + boundaries.largest_group + 1,
    )
    return capacities[bisect_left(capacities, True, key=is_feasible)]


def _cuts(boundaries: _BoundaryIndex, num_shards: int, capacity: int) -> list[int]:
    """Return the starting row offset of each shard, followed by the total row count.

    Greedy packing from the end gives the earliest position of each split point, and from the start the latest.
    Within those bounds, each shard targets an equal share of the remaining size, so that the unused capacity does
    not all end up in the last shard.
    """
    total_size = boundaries.end.size_before
    earliest_splits = [boundaries.end]
    for _ in range(num_shards - 1):
        earliest_splits.append(
            boundaries.around(
                earliest_splits[-1].size_before - capacity - 1, -capacity
            )[1]
        )
    splits = [_Boundary(0, 0)]
    for remaining_shards in range(num_shards, 1, -1):
        packed_size = splits[-1].size_before
        target_size = (total_size - packed_size) // remaining_shards
        lower, upper = boundaries.around(packed_size + target_size, target_size)
        use_lower = (
            lower > splits[-1]
            and 2 * (packed_size + target_size) <= lower.size_before + upper.size_before
        )
        latest_split = boundaries.around(packed_size + capacity, capacity)[0]
        splits.append(
            min(
                max(
                    lower if use_lower else upper, earliest_splits[remaining_shards - 1]
                ),
                latest_split,
            )
        )
    return [split.rows_before for split in [*splits, boundaries.end]]


def _iter_partition_shard_overlaps(
    partition_sizes: Sequence[tuple[int, int]], shard_offsets: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Yield each row range shared by a partition and a shard. There are fewer ranges than partitions plus shards."""
    start = 0
    for partition_id, row_count in partition_sizes:
        for shard in range(
            bisect_right(shard_offsets, start) - 1,
            bisect_left(shard_offsets, start + row_count),
        ):
            yield partition_id, shard_offsets[shard] - start, shard_offsets[
                shard + 1
            ] - start - 1, shard, start - shard_offsets[shard]
        start += row_count
