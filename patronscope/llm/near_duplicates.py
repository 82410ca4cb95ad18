"""Cluster near-duplicate documents using MinHash LSH buckets and star graphs of candidate edges.

1. Documents with identical shingle sets collapse into one node, so exact duplicates are never compared in a bucket.
2. Each bucket selects a hub and compares its members only with that hub, forming a star instead of all pairs.
3. A star misses pairs that are similar to each other but not to the hub. The hub is therefore removed and another
   is selected, for as long as the bucket spans multiple connected components.
4. Buckets that are still large after the first pass mostly hold similar documents that fall below the threshold.
   Their members are rebucketed by their rarest shingles, which splits the bucket without separating a matching pair.

This preserves connectivity within each bucket without capping bucket sizes or enumerating all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronscope.llm.components import connected_components, relabel_nodes
from patronscope.llm.minhash import MinHash
from patronscope.operators.groups import (
    aggregate,
    join_salted,
    get_latest_per_key,
    with_group_values,
)
from patronscope.runtime import (
    ScratchSpace,
    broadcast_if_small,
    materialize,
    create_small_df,
)

# The few buckets left after a pass are slow to resolve, so each pass selects more hubs than the previous one.
HUB_GROWTH_FACTOR = 8
MAX_HUBS = 512

# Hubs with more spokes than this are salted to spread their comparisons across tasks.
SPOKES_PER_TASK = 256

# Columns of a bucket membership row. ``shared`` is an upper bound on the overlap of any edge that bucket must find.
_MEMBER_COLUMNS = ["bucket", "node", "component", "size", "shared"]


def find_near_duplicate_groups(
    documents: DataFrame, threshold: float = 0.75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
    component) and ``kept`` (whether that id is its own). Words are split on whitespace, with ASCII letters lowercased.
    Every edge is verified against the full shingle sets.

    Texts with no words match nothing. Rows with a null id match nothing, have no component and are kept. Duplicate
    rows get the same result, and different texts with the same id share their edges. Empty input produces empty
    output. Texts are never truncated, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    with ScratchSpace(documents.sparkSession) as scratch:
        sketches = scratch.table(minhash.sketches(texts))
        digest_groups = aggregate(
            sketches.filter("size > 0"),
            ["digest"],
            original="min(doc_id)",
            last="max(doc_id)",
        )
        with_canonical_id = with_group_values(
            sketches,
            digest_groups.filter("original < last").drop("last"),
            ["digest"],
            "left",
        )
        nodes = with_canonical_id.selectExpr(
            "*", "if(doc_id > original, original, doc_id) AS node"
        )
        bucketed = nodes.filter("node = doc_id").selectExpr(
            "explode(buckets) AS bucket", "node", "int(size) AS size"
        )
        members = scratch.table(_drop_singleton_buckets(bucketed)).selectExpr(
            "*", "node AS component", "size AS shared"
        )
        members = scratch.table(_filter_multi_component_buckets(members))
        candidate_texts = texts.join(
            broadcast_if_small(members.selectExpr("node AS doc_id").distinct()),
            "doc_id",
        )
        shingle_sets = scratch.table(
            minhash.shingles(candidate_texts).withColumnRenamed("doc_id", "node")
        )
        components = _link_by_stars(
            members, shingle_sets, Fraction(threshold).limit_denominator(10**6), scratch
        )
        groups = relabel_nodes(
            nodes.select("doc_id", "size", "node"), "node", components
        )
        columns = [
            "doc_id",
            "size AS n_shingles",
            "node AS component_id",
            "doc_id <=> node AS kept",
        ]
        return materialize(groups.selectExpr(*columns), columnar=True)


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.75, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`.

    If several rows have the group's id, keep the one whose text sorts last.
    """
    groups = find_near_duplicate_groups(documents, threshold, minhash).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = aggregate(
        groups, ["doc_id"], kept="any(kept)", repeats="count(*)"
    ).filter("NOT kept OR repeats > 1")
    duplicate_ids = materialize(duplicate_ids, columnar=True)
    packed = documents.selectExpr("doc_id", "struct(*) AS document")
    deduplicated = packed.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    if not (tied_ids := duplicate_ids.filter("kept").select("doc_id")).isEmpty():
        tied_rows = packed.join(broadcast_if_small(tied_ids), "doc_id", "left_semi")
        deduplicated = deduplicated.union(
            get_latest_per_key(tied_rows, ["doc_id"], "document.text")
        )
    return deduplicated.select("document.*")


def _link_by_stars(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build star graphs until all buckets are resolved, and return the connected components of the verified edges."""
    edges = create_small_df(members.sparkSession, [], "node bigint, other bigint")
    components = edges.toDF("node", "component")
    hub_count = 1
    while not members.isEmpty():
        stars = scratch.table(_assign_hubs(members, hub_count, threshold))
        edges = edges.union(
            scratch.table(_verify_candidate_edges(stars, shingle_sets, threshold))
        )
        components = connected_components(edges)
        members = scratch.table(
            _filter_multi_component_buckets(
                relabel_nodes(stars.filter("NOT is_hub"), "component", components)
            )
        )
        if (
            hub_count == 1
            and not (
                large_buckets := members.filter(f"crowd > {HUB_GROWTH_FACTOR}")
            ).isEmpty()
        ):
            rebucketed = scratch.table(
                _rebucket_by_rare_shingles(large_buckets, shingle_sets, threshold)
            )
            members = scratch.table(
                _filter_multi_component_buckets(rebucketed)
            ).unionByName(members.filter(f"crowd <= {HUB_GROWTH_FACTOR}"))
        hub_count = min(hub_count * HUB_GROWTH_FACTOR, MAX_HUBS)
    return components


def _drop_singleton_buckets(members: DataFrame) -> DataFrame:
    """Drop nearly all singleton buckets, using a single shuffle that spreads large buckets across tasks."""

    def drop_singletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Keep the first and last rows, since their buckets may continue in an adjacent batch.
            buckets = np.pad(batch["bucket"].to_numpy(), 1, mode="edge")
            yield batch.filter(
                (buckets[1:-1] == buckets[:-2]) | (buckets[1:-1] == buckets[2:])
            )

    return (
        members.repartitionByRange("bucket", "node")
        .sortWithinPartitions("bucket")
        .mapInArrow(drop_singletons, members.schema)
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple components, adding each bucket's member count (``crowd``), minimum
    set size (``smallest``) and largest component (``majority``, null if each has only one member).
    """
    component_stats = aggregate(
        members, ["bucket", "component"], crowd="count(*)", smallest="min(size)"
    )
    bucket_stats = aggregate(
        component_stats,
        ["bucket"],
        mixed="count(*) > 1",
        crowd="sum(crowd)",
        smallest="min(smallest)",
        majority="max_by(component, struct(crowd, component)) FILTER (WHERE crowd > 1)",
    )
    return with_group_values(
        members.select(*_MEMBER_COLUMNS),
        bucket_stats.filter("mixed").drop("mixed"),
        ["bucket"],
    )


def _assign_hubs(members: DataFrame, hub_count: int, threshold: Fraction) -> DataFrame:
    """Add an ``is_hub`` flag to each member, and the ``hubs`` in its bucket that it must be compared with.

    Hubs are ranked by fewest unshared shingles, then by smallest set size. A bucket is resolved once all members
    outside its largest component have been removed, so ``hub_count`` hubs are selected from them. The largest
    component gets one hub, which may match many of the other members at once. Spark takes each task's top rows before
    the shuffle, so the window never processes a whole bucket.
    """
    rank_sql = "row_number() OVER (PARTITION BY bucket ORDER BY size - shared, size, node) AS place"
    minority_members = members.filter("component IS DISTINCT FROM majority").selectExpr(
        "*", rank_sql
    )
    majority_members = members.filter("component = majority").selectExpr("*", rank_sql)
    hubs = minority_members.filter(f"place <= {hub_count}").union(
        majority_members.filter("place = 1")
    )
    hubs_by_bucket = aggregate(
        hubs, ["bucket"], hubs="collect_list(struct(node, component, size, shared))"
    )
    is_candidate = _meets_jaccard_threshold(
        "least(shared, hub.shared)", "size + hub.size", threshold
    )
    return with_group_values(members, hubs_by_bucket, ["bucket"]).selectExpr(
        *_MEMBER_COLUMNS,
        "array_contains(hubs.node, node) AS is_hub",
        f"filter(hubs, hub -> hub.component != component AND {is_candidate}).node AS hubs",
    )


def _verify_candidate_edges(
    stars: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate edges whose full shingle sets meet the Jaccard threshold.

    Candidates are deduplicated across buckets, then spokes are joined to their hubs with a salted join.
    """
    hubs = aggregate(
        stars.filter("size(hubs) > 0"),
        ["node"],
        hubs="array_distinct(flatten(collect_set(hubs)))",
    )
    hubs = broadcast_if_small(hubs)
    spokes = shingle_sets.join(hubs, "node").selectExpr(
        "node", "explode(hubs) AS other", "shingles"
    )
    hub_sets = shingle_sets.join(
        broadcast_if_small(hubs.selectExpr("explode(hubs) AS node").distinct()), "node"
    )
    pairs = join_salted(
        spokes,
        hub_sets.toDF("other", "hub_shingles"),
        ["other"],
        rows_per_salt=SPOKES_PER_TASK,
    )
    overlap = "size(array_intersect(shingles, hub_shingles))"
    return pairs.filter(
        _meets_jaccard_threshold(
            overlap, "size(shingles) + size(hub_shingles)", threshold
        )
    ).select("node", "other")


def _rebucket_by_rare_shingles(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Rebucket members by prefix filtering: one bucket per shingle that could be the rarest a matching pair shares.

    From that shingle onward, in order of increasing frequency, both nodes must have enough shingles left to reach the
    required overlap, counting only those that also occur in another component. Each member therefore ends up in few
    buckets, and often none.
    """
    unresolved = broadcast_if_small(
        aggregate(members, ["node", "component", "size"], smallest="min(smallest)")
    )
    postings = shingle_sets.join(unresolved, "node").selectExpr(
        "node", "component", "explode(shingles) AS bucket"
    )
    frequencies = aggregate(
        postings,
        ["bucket"],
        mixed="min(component) < max(component)",
        holders="count(*)",
    )
    shared_postings = with_group_values(
        postings.drop("component"),
        frequencies.filter("mixed").drop("mixed"),
        ["bucket"],
    )
    suffix_length_sql = (
        "row_number() OVER (PARTITION BY node ORDER BY holders DESC, bucket) AS shared"
    )
    candidates = shared_postings.selectExpr("*", suffix_length_sql).join(
        unresolved, "node"
    )
    return candidates.filter(
        _meets_jaccard_threshold("shared", "size + smallest", threshold)
    ).select(*_MEMBER_COLUMNS)


def _meets_jaccard_threshold(overlap: str, size_sum: str, threshold: Fraction) -> str:
    """Build the SQL predicate ``overlap / (size_sum - overlap) >= threshold`` using integer arithmetic."""
    return f"{threshold.numerator + threshold.denominator}L * {overlap} >= {threshold.numerator}L * ({size_sum})"
