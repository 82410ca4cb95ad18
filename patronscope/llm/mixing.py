"""Resample sources to target mixture weights with entropy balancing, using only DataFrame operations.

Among the sampling rates that give each source its target word count, entropy balancing (Hainmueller, 2012) picks
those closest to a uniform rate of 1: it minimises the sum of ``r log r - r`` over the documents, with ``r`` capped
at the copy limit. The convex dual has one multiplier per source, and its solution tilts the rates exponentially:

    rate = min(max_copies, exp(multiplier * size))

Long documents get the largest rate changes, so a target is met by repeating or dropping few documents. Sizes are
binned into classes less than 1% wide. This keeps the solver's histogram and the resulting rules small, so text is
never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from patronscope.functions.literals import double_literal
from patronscope.llm.ordering import (
    range_partition_and_sort,
    with_exclusive_prefix_sums,
)
from patronscope.llm.words import words_sql
from patronscope.operators.groups import aggregate, join_null_safe, with_group_values
from patronscope.runtime import materialize, materialize_with_metrics, create_small_df

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

MAX_NEWTON_STEPS = 100
RELATIVE_TOLERANCE = 1e-6

_SIZE = f"bigint(size({words_sql('text')})) AS size"
_SIZE_CLASS = (
    "size - size % shiftleft(1L, greatest(length(bin(size)) - 8, 0)) AS size_class"
)

# Rows with the same sampling unit key are duplicates. Units within a stratum are interchangeable.
_SAMPLING_UNIT_KEYS = ["source", "size_class", "lot"]
_STRATUM_KEYS = ["source", "size_class", "repeats"]

# Fixed-point scale for summing rates, so that results do not depend on summation order.
_PARTS_PER_COPY = 2**20


def weights_by_name(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_lookup = create_small_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return with_group_values(sources, weight_lookup, ["source"], "left")

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_exclusive_prefix_sums(
            range_partition_and_sort(sources, [asc_nulls_last("source")]),
            source_no="1L",
        )
        weight_sql = f"array({', '.join(map(double_literal, weights))})[int(source_no % {len(weights)})]"
        return numbered.selectExpr(*sources.columns, f"{weight_sql} AS weight")

    return add_weights


@dataclass(frozen=True)
class SamplingPlan:
    """A fitted plan specifying how many times each document is sampled.

    Each document's ``lot`` is a seeded hash of its id and text. ``rules`` gives each stratum a base number of
    ``copies``, plus one for units with ``lot <= last_lot``. ``repeated`` lists the few units with duplicate rows.
    """

    sized: DataFrame
    repeated: DataFrame
    rules: DataFrame
    seed: int

    def plan(self) -> DataFrame:
        """Return one row per fitted row: ``doc_id``, ``size`` in words, the ``source_size`` and ``target`` of its
        ``source``, the sampled word count (``taken``), the sampling ``rate`` and the number of ``copies``.
        """
        return self._with_copies(self.sized).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "rate",
            "copies",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Resample the fitted ``documents``, emitting the planned number of copies of each row."""
        keyed = _with_size_class(documents, self.seed, "struct(*) AS document")
        return (
            self._with_copies(keyed)
            .selectExpr("document", "explode(array_repeat(0, copies))")
            .select("document.*")
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        with_repeats = with_group_values(
            df, self.repeated, _SAMPLING_UNIT_KEYS, "left"
        ).fillna({"repeats": 1})
        with_rules = with_group_values(with_repeats, self.rules, _STRATUM_KEYS)
        return with_rules.withColumn(
            "copies", expr("copies + int((lot <= last_lot) IS TRUE)")
        )


def fit_mix(
    documents: DataFrame,
    weigh: WeightFunction,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> SamplingPlan:
    """Fit a sampling plan that targets ``scale`` times the total word count of ``documents``.

    Each source deviates from its target by at most about half its longest document. The result does not depend on
    input partitioning.

    Null sources and ids are treated as ordinary values. Documents with no words get no copies. Rows with the same id,
    source and text are all counted, and are rounded together as one long document. Empty input produces empty output.
    Ties in size are broken by a seeded hash. Texts are never truncated, and other columns are ignored.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError(
            "The scale must not be negative, and at least one copy must be allowed."
        )
    doc_sizes = materialize(_with_size_class(documents, seed, "doc_id"), columnar=True)
    units = range_partition_and_sort(
        aggregate(
            doc_sizes, _SAMPLING_UNIT_KEYS, repeats="count(*)", words="sum(size)"
        ),
        [*_STRATUM_KEYS, "lot"],
    )
    strata = materialize(
        aggregate(units, _STRATUM_KEYS, units="count(*)", words="sum(words)"),
        columnar=True,
    )
    sources = materialize(
        aggregate(strata, ["source"], source_size="sum(words)"), columnar=True
    )
    targets = allocate_capped_targets(weigh(sources), scale, max_copies)
    multipliers = _solve_dual(strata.filter("words > 0"), targets, max_copies)
    with_multipliers = with_group_values(
        strata, join_null_safe(targets, multipliers, ["source"], "left"), ["source"]
    )
    rates = with_multipliers.selectExpr(
        "*", f"if(words = 0 OR target = 0, 0, {_sampling_rate(max_copies)}) AS rate"
    )
    return SamplingPlan(
        doc_sizes,
        units.filter("repeats > 1").select(*_SAMPLING_UNIT_KEYS, "repeats"),
        _round_sampling_rates(rates, units),
        seed,
    )


def allocate_capped_targets(
    sources: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Allocate ``scale`` times the total ``source_size`` across sources in proportion to ``weight``.

    Each source is capped at ``max_copies`` times its size, and the excess is redistributed to the others. If all
    sources reach their cap, the mix is smaller than requested. Null, NaN and negative weights are treated as 0.
    """
    weight_sql = "greatest(nanvl(double(weight), 0), 0) AS weight"
    capacity_sql = f"{max_copies} * source_size AS room"
    sources, metrics = materialize_with_metrics(
        sources.selectExpr("source", "source_size", weight_sql, capacity_sql),
        columnar=True,
        words="coalesce(sum(source_size), 0)",
    )
    words_per_weight = 0.0
    while True:
        allocation = f"weight * {double_literal(words_per_weight)}"
        capped_words, uncapped_weight = sources.selectExpr(
            f"sum(if({allocation} >= room, room, 0))",
            _exact_sum(f"if({allocation} >= room, 0, weight)", decimals=20),
        ).first()
        next_words_per_weight = (
            (scale * metrics["words"] - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.selectExpr(
                "source", "source_size", f"least({allocation}, room) AS target"
            )
        words_per_weight = next_words_per_weight


def _solve_dual(histogram: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``multiplier`` with Newton's method, using one aggregation per step and no collect.

    The dual's gradient is the expected word count minus the target. Each document belongs to one source, so the
    Hessian is diagonal. A step that would leave the interval bracketing the root falls back to bisection.
    """
    mean_sizes = aggregate(
        histogram,
        ["source"],
        typical=f"{_exact_sum('double(words) * size_class')} / sum(words)",
    )
    # Bounds the root: at this multiplier, even a one-word document reaches the source's required average rate.
    bound = "ln(target / source_size)"
    state = join_null_safe(
        targets.filter("target > 0"), mean_sizes, ["source"]
    ).selectExpr(
        "source",
        "target",
        f"if(target >= {max_copies} * source_size, {bound}, {bound} / typical) AS multiplier",
        f"least({bound}, 0) AS low",
        f"greatest({bound}, 0) AS high",
    )
    rate = _sampling_rate(max_copies)
    for _ in range(MAX_NEWTON_STEPS):
        derivatives = aggregate(
            with_group_values(histogram, state, ["source"]),
            state.columns,
            gradient=f"{_exact_sum(f'words * {rate}')} - target",
            hessian=_exact_sum(
                f"if({rate} < {max_copies}, {rate} * words * size_class, 0)"
            ),
        )
        bracketed = derivatives.selectExpr(
            "source",
            "target",
            "multiplier",
            "if(gradient < 0, multiplier, low) AS low",
            "if(gradient > 0, multiplier, high) AS high",
            "multiplier - try_divide(gradient, hessian) AS newton",
            f"abs(gradient) <= {RELATIVE_TOLERANCE} * greatest(target, 1) AS solved",
        )
        bracketed, metrics = materialize_with_metrics(
            bracketed, unsolved="count_if(NOT solved)"
        )
        if not metrics["unsolved"]:
            return bracketed.select("source", "multiplier")
        step = "CASE WHEN solved THEN multiplier WHEN newton > low AND newton < high THEN newton ELSE (low + high) / 2"
        state = bracketed.selectExpr(
            "source", "target", f"{step} END AS multiplier", "low", "high"
        )
    raise ArithmeticError(
        f"The rates of {metrics['unsolved']} sources did not converge."
    )


def _with_size_class(
    documents: DataFrame, seed: int, passthrough_sql: str
) -> DataFrame:
    hash_sql = f"xxhash64({int(seed)}L, doc_id, text) AS lot"
    return documents.selectExpr(passthrough_sql, "source", _SIZE, hash_sql).selectExpr(
        "*", _SIZE_CLASS
    )


def _round_sampling_rates(rates: DataFrame, units: DataFrame) -> DataFrame:
    """Convert fractional sampling rates into integer copy rules per stratum.

    Rounds each source's cumulative sum of rates, longest documents first, so that rounding errors cancel.
    """
    scaled_copies = f"units * bigint(rint(rate * {_PARTS_PER_COPY}))"
    running_sum = f"sum({scaled_copies}) OVER (PARTITION BY source ORDER BY size_class * repeats DESC, repeats)"
    total_copies = f"reached DIV {_PARTS_PER_COPY} - (reached - {scaled_copies}) DIV {_PARTS_PER_COPY} AS total"
    strata = rates.selectExpr(
        "*", f"{running_sum} + {_PARTS_PER_COPY // 2} AS reached"
    ).selectExpr("*", total_copies)
    strata = materialize(strata, columnar=True)
    ranked = with_exclusive_prefix_sums(units, _STRATUM_KEYS, rank="1L")
    cutoff_units = with_group_values(
        ranked,
        strata.selectExpr(*_STRATUM_KEYS, "total % units - 1 AS rank"),
        [*_STRATUM_KEYS, "rank"],
    )
    rules = join_null_safe(
        strata,
        cutoff_units.selectExpr(*_STRATUM_KEYS, "lot AS last_lot"),
        _STRATUM_KEYS,
        "left",
    )
    columns = [
        "source_size",
        "target",
        "rate",
        "int(total DIV units) AS copies",
        "last_lot",
    ]
    return materialize(rules.selectExpr(*_STRATUM_KEYS, *columns), columnar=True)


def _sampling_rate(max_copies: int) -> str:
    return f"least({max_copies}, exp(multiplier * size_class))"


def _exact_sum(value: str, decimals: int = 12) -> str:
    return f"double(sum(CAST({value} AS decimal(38, {decimals}))))"
