"""Quintile scores for recency, frequency and monetary value.

Bin edges are linearly interpolated quantiles. A value's bin is 1 plus the number of inner edges strictly below it, so
tied values share a bin, which ``ntile`` does not guarantee. No value lies strictly between two adjacent sorted values,
so comparing against an edge's lower neighbour (its *cut point*) gives the same bins without rounding error.
Frequency has too many ties for this and is binned by rank instead, with ties broken by customer ID as a string.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row

from patronscope.functions.geometry import FEATURES, as_array
from patronscope.functions.literals import double_literal, string_literal
from patronscope.operators.groups import aggregate, with_group_values
from patronscope.operators.ranking import quantiles
from patronscope.runtime import materialize, create_small_df

NUM_BINS = 5
EDGE_QUANTILES = tuple(Fraction(edge, NUM_BINS) for edge in range(NUM_BINS + 1))
INNER_QUANTILES = EDGE_QUANTILES[1:-1]
BINNED_BY_VALUE = ("recency", "monetary")
SCORE_COLUMNS = ("r_score", "f_score", "m_score", "rfm_segment", "rfm_score")

_FREQUENCY_RANK = "struct(double(frequency) AS value, customer_id)"


class RepeatedEdgesError(ValueError):
    """Raised when a feature has too many tied values to form five distinct bins."""


@dataclass(frozen=True)
class Quintiles:
    """Each feature's six bin ``edges``, from minimum to maximum, and its median, computed in the same pass.

    Both fields hold structs from :func:`patronscope.operators.ranking.quantiles` and are empty for empty input.
    """

    edges: Mapping[str, Sequence[Row]]
    medians: Mapping[str, Row]

    @classmethod
    def fit(
        cls, customers: DataFrame, *, strict: bool = False, count: int | None = None
    ) -> Quintiles:
        """Compute the quintiles of a materialized customer table. Pass the row ``count``, if known, to avoid a scan.

        With ``strict``, duplicate recency or monetary edges raise :class:`RepeatedEdgesError`. Otherwise
        duplicate edges are kept, which leaves some bins empty.
        """
        probabilities = [*EDGE_QUANTILES, Fraction(1, 2)]
        value_count = None if count is None else count * len(FEATURES)
        quantiles_df = quantiles(
            unpivot_features(customers),
            ["feature"],
            "customer_id",
            probabilities,
            value_count,
        )
        quantiles_by_feature = {
            row.feature: row.quantiles for row in quantiles_df.collect()
        }
        edges = {
            feature: quantiles_by_feature.get(feature, [])[:-1] for feature in FEATURES
        }
        for feature in BINNED_BY_VALUE:
            edge_values = [edge.value for edge in edges[feature]]
            if strict and len(set(edge_values)) < len(edge_values):
                raise RepeatedEdgesError(
                    f"The quintile edges of {feature} repeat: {edge_values}"
                )
        return cls(
            edges,
            {
                feature: quantile_rows[-1]
                for feature, quantile_rows in quantiles_by_feature.items()
            },
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Add the R, F and M scores, their three-digit code ``rfm_segment`` and their sum ``rfm_score``."""
        return _with_scores(customers, customers.columns, *map(self._bin, FEATURES))

    def bin_table(self, customers: DataFrame) -> DataFrame:
        """Return the score, value range and size of each recency and monetary bin, flagging bins with equal edges."""
        count_exprs = [
            [f"count_if({self._bin(name)} = {i + 1})" for i in range(NUM_BINS)]
            for name in BINNED_BY_VALUE
        ]
        rows = []
        for feature, bin_sizes in zip(
            BINNED_BY_VALUE, customers.selectExpr(*map(as_array, count_exprs)).first()
        ):
            edges = [edge.value for edge in self.edges[feature]]
            for bin_no, (lower, upper, size) in enumerate(
                zip(edges, edges[1:], bin_sizes), start=1
            ):
                score = NUM_BINS + 1 - bin_no if feature == "recency" else bin_no
                rows.append((feature, bin_no, score, lower, upper, size))
        schema = "feature string, bin int, score int, lower_edge double, upper_edge double, customers bigint"
        return create_small_df(customers.sparkSession, rows, schema).selectExpr(
            "*", "lower_edge = upper_edge AS repeated"
        )

    def _bin(self, feature: str) -> str:
        cut_points = [edge.lower for edge in self.edges[feature][1:-1]]
        if feature in BINNED_BY_VALUE:
            return _bin(feature, [double_literal(cut.value) for cut in cut_points])
        return _frequency_bin(cut_points)


def score_customers(
    customers: DataFrame, *, strict: bool = False, count: int | None = None
) -> DataFrame:
    """Fit :class:`Quintiles` on a materialized customer table and use them to score it."""
    return Quintiles.fit(customers, strict=strict, count=count).score(customers)


def score_by_group(customers: DataFrame, by: Sequence[str]) -> DataFrame:
    """Score a materialized customer table using per-group quintiles. Duplicate edges are kept."""
    cut_points = aggregate(
        quantiles(
            unpivot_features(customers, by),
            [*by, "feature"],
            "customer_id",
            INNER_QUANTILES,
        ),
        by,
        **{
            f"{name}_cuts": f"any_value(quantiles.lower) FILTER (WHERE feature = '{name}')"
            for name in FEATURES
        },
    )
    edge_indices = range(len(INNER_QUANTILES))
    return _with_scores(
        with_group_values(customers, cut_points, by),
        customers.columns,
        _bin("recency", [f"recency_cuts[{i}].value" for i in edge_indices]),
        _bin(_FREQUENCY_RANK, [f"frequency_cuts[{i}]" for i in edge_indices]),
        _bin("monetary", [f"monetary_cuts[{i}].value" for i in edge_indices]),
    )


def score_customers_approx(
    customers: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Score customers without shuffling them. Each edge is within ``rank_error`` * n + 1 positions of its exact rank.

    Recency and monetary edges come from mergeable sketches. Sketches only accept numbers, so for frequency each of
    the P partitions is sorted locally and every m-th row is sampled, which bounds the rank error at (P + 1) m.
    """
    probabilities = as_array([double_literal(p) for p in INNER_QUANTILES])
    sketches = [
        f"percentile_approx({name}, {probabilities}, {round(10 / rank_error)})"
        for name in BINNED_BY_VALUE
    ]
    with_partition_no = customers.selectExpr(
        "*", "spark_partition_id() + 1 AS partitions"
    )
    num_rows, num_partitions, *cut_points = with_partition_no.selectExpr(
        "count(*)", "coalesce(max(partitions), 1)", *sketches
    ).first()
    r_bin, m_bin = (
        _bin(name, [*map(double_literal, cuts or [])])
        for name, cuts in zip(BINNED_BY_VALUE, cut_points)
    )

    stride = max(int(rank_error * num_rows / (num_partitions + 1)), 1)
    frequencies = customers.selectExpr(
        "'frequency' AS feature", "double(frequency) AS value", "customer_id"
    )
    sample_predicate = (
        f"monotonically_increasing_id() % {2**33} % {stride} = {stride // 2}"
    )
    sample = materialize(
        frequencies.sortWithinPartitions("value", "customer_id").filter(
            sample_predicate
        )
    )
    frequency_cuts = quantiles(
        sample, ["feature"], "customer_id", INNER_QUANTILES
    ).selectExpr("inline(quantiles.lower)")
    return _with_scores(
        customers,
        customers.columns,
        r_bin,
        _frequency_bin(frequency_cuts.collect()),
        m_bin,
    )


def unpivot_features(customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per customer and ``feature`` with its ``value``, so all features are processed in one pass."""
    stack_args = ", ".join(f"'{feature}', double({feature})" for feature in FEATURES)
    return customers.selectExpr(
        *by, f"stack({len(FEATURES)}, {stack_args}) AS (feature, value)", "customer_id"
    )


def _bin(value_expr: str, cut_points: Sequence[str]) -> str:
    return (
        "("
        + " + ".join(["1", *[f"int({value_expr} > {cut})" for cut in cut_points]])
        + ")"
    )


def _frequency_bin(cut_points: Sequence[Row]) -> str:
    format_key = "struct({} AS value, {} AS customer_id)".format
    return _bin(
        _FREQUENCY_RANK,
        [
            format_key(double_literal(cut.value), string_literal(cut.customer_id))
            for cut in cut_points
        ],
    )


def _with_scores(
    df: DataFrame, passthrough_cols: Sequence[str], r_bin: str, f_bin: str, m_bin: str
) -> DataFrame:
    scores = df.selectExpr(
        *passthrough_cols,
        f"{NUM_BINS + 1} - {r_bin} AS r_score",
        f"{f_bin} AS f_score",
        f"{m_bin} AS m_score",
    )
    return scores.selectExpr(
        "*",
        "string(100 * r_score + 10 * f_score + m_score) AS rfm_segment",
        "r_score + f_score + m_score AS rfm_score",
    )
