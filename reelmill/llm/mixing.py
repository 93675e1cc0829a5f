"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target size divided by its actual size. Each document is emitted floor(rate) times,
plus once more if the hash of its ID, scaled to [0, 1), is below the fractional part of the rate.
Sources stay in a DataFrame throughout, so there is no limit on their number.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from reelmill.functions.expressions import named, quoted, with_columns
from reelmill.llm.words import WHITE_SPACE
from reelmill.operators.ordering import with_global_row_number
from reelmill.operators.skew import join_with_auto_broadcast
from reelmill.sources.workspace import materialize_to_parquet

Weights = Mapping[str | None, float] | Sequence[float]

_WORD = f"[^{WHITE_SPACE}]+"
_DRAW_BITS = 53


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and word count as `size` (0 for null text), materialized so texts are read once."""
    size_expr = f"bigint(coalesce(regexp_count(text, {quoted(_WORD)}), 0)) AS size"
    return materialize_to_parquet(documents.selectExpr("doc_id", "source", size_expr))


def plan_mix(
    sizes: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seeds: int = 32,
) -> DataFrame:
    """Build a sampling plan with the `source_size`, `weight`, `target`, `rate` and `seed` of each source.

    `weights` is either a mapping by source, defaulting to 0, or a sequence assigned round-robin to sources in code
    point order; null counts as a source and sorts last. A total of `budget` times the corpus size is allocated by
    weight. Each target is capped at `max_rate` times its source's size, and the excess is redistributed by weight.
    A source with no words has rate 0.

    A single sample of a small source can be far from its target, so each source tries `seeds` candidate seeds
    and uses the one with the smallest absolute error.
    """
    sources = materialize_to_parquet(
        _assign_weights(
            sizes.groupBy("source").agg(*named(source_size="sum(size)")), weights
        )
    )
    cap_expr = f"{float(max_rate)!r}D * source_size"
    target_expr = (
        f"least({_words_per_weight(sources, budget, cap_expr)!r}D * weight, {cap_expr})"
    )
    rate_expr = f"IF(source_size = 0, 0D, least({target_expr} / source_size, {float(max_rate)!r}D))"
    rates = with_columns(sources, target=target_expr, rate=rate_expr)
    error_exprs = ", ".join(
        f"abs(sum(size * {_copy_count_expr(str(seed))}) - target)"
        for seed in range(seeds)
    )
    seed_errors = (
        _join_sources(sizes, rates)
        .groupBy(*rates.columns)
        .agg(*named(misses=f"array({error_exprs})"))
    )
    return materialize_to_parquet(
        seed_errors.selectExpr(
            *rates.columns, "int(array_position(misses, array_min(misses)) - 1) AS seed"
        )
    )


def with_copy_counts(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each `document_sizes` row to its source's plan and add the number of `copies` to emit."""
    return with_columns(_join_sources(sizes, plan), copies=_copy_count_expr("seed"))


def mix_documents(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample the documents according to the plan, keeping all columns.

    Rows with the same source and `doc_id`, even null, get the same copy count. Sources not in the plan are dropped.
    """
    docs_with_counts = with_copy_counts(
        documents.selectExpr("doc_id", "source", "struct(*) AS document"), plan
    )
    return docs_with_counts.selectExpr("inline(array_repeat(document, int(copies)))")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("A mix needs weights, and none may be negative")
    if isinstance(weights, Mapping):
        when_clauses = " ".join(
            f"WHEN source <=> {'NULL' if source is None else quoted(source)} THEN {float(weight)!r}D"
            for source, weight in weights.items()
        )
        return with_columns(sources, weight=f"CASE {when_clauses} ELSE 0D END")
    ranked = with_global_row_number(
        with_columns(sources, unnamed="source IS NULL"), ["unnamed", "source"], "place"
    )
    weight_literals = ", ".join(f"{float(weight)!r}D" for weight in weights)
    return ranked.selectExpr(
        *sources.columns,
        f"array({weight_literals})[int((place - 1) % {len(weights)})] AS weight",
    )


def _words_per_weight(sources: DataFrame, budget: float, cap_expr: str) -> float:
    """Compute the words allocated per unit of weight by water-filling, iterating until no new source hits its cap."""
    allocation = 0.0
    while True:
        is_capped = f"{cap_expr} <= {allocation!r}D * weight"
        remaining_budget = f"{float(budget)!r}D * sum(source_size) - sum(IF({is_capped}, {cap_expr}, 0))"
        next_allocation = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        if next_allocation is None or next_allocation <= allocation * (1 + 1e-14):
            return allocation
        allocation = next_allocation


def _copy_count_expr(seed_expr: str) -> str:
    uniform_expr = f"shiftrightunsigned(xxhash64(bigint(doc_id), {seed_expr}), {64 - _DRAW_BITS}) / {2**_DRAW_BITS}D"
    return f"(floor(rate) + int({uniform_expr} < rate - floor(rate)))"


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row to its source. Wrapping the join key in an array makes the join null-safe."""
    keyed_df, lookup_df = (
        with_columns(table, source_key="array(source)") for table in (df, sources)
    )
    return join_with_auto_broadcast(
        keyed_df, lookup_df.drop("source"), ["source_key"], ["doc_id"]
    ).drop("source_key")
