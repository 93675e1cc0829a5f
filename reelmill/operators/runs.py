"""Select the records each crawl run saves up to its target count, and compute its final statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelmill.functions.expressions import named, collect_sorted_list, with_columns
from reelmill.functions.text import EMPTY_LIST, distinct_items
from reelmill.operators.cleaning import NORMALIZED_SOURCE
from reelmill.operators.grouping import explode_range
from reelmill.operators.labels import FREQUENCY_ORDER, count_labels
from reelmill.operators.ordering import agg_preceding, top_n_per_group, with_running
from reelmill.operators.skew import HotKeys, fits_broadcast, join_with_auto_broadcast
from reelmill.operators.snapshots import snapshot_name
from reelmill.sources.workspace import materialize_to_parquet

# Default number of records saved per run, records between progress events, and genres listed per report.
DEFAULT_TARGET = 2000
PROGRESS_INTERVAL = 10
TOP_GENRES = 15


def select_admissions(
    candidates: DataFrame,
    runs: DataFrame,
    order: str,
    default_target: int,
    hot_keys: HotKeys,
    how: str = "left",
) -> DataFrame:
    """Select the records each run processes, in `order`, until its accepted count reaches the target.

    Returns `run_id`, the order column, `row_id` (one of the record's duplicates) and `seq` (the 1-based position
    among accepted records). Rejected records are kept because their genres belong to the run's vocabulary.
    Only the ids and the `accepted` flag are sorted, and only runs in `hot_keys` are range-partitioned.
    An inner join (`how`) drops runs that are missing from `runs`.
    """
    statuses = candidates.select("run_id", order, "accepted", "row_id")

    def deduplicate_and_count(rows: DataFrame, hot_runs: HotKeys) -> DataFrame:
        # Repartition non-skewed runs once, so that deduplication and counting share a shuffle.
        grouped = (rows if hot_runs else rows.repartition("run_id")).groupBy(
            "run_id", order, "accepted"
        )
        deduplicated = grouped.agg(*named(row_id="min(row_id)"))
        numbered = with_running(
            deduplicated,
            hot_runs,
            [order],
            earlier=agg_preceding("sum", "int(accepted)"),
        )
        return hot_runs.join(
            numbered, runs.select("run_id", "target_count"), [order], how
        )

    admitted = hot_keys.apply_apart(statuses, deduplicate_and_count).filter(
        f"earlier < coalesce(target_count, {default_target:d})"
    )
    return admitted.selectExpr(
        "run_id", order, "row_id", "IF(accepted, earlier + 1, NULL) AS seq"
    )


def join_admitted_records(
    records: DataFrame, admitted: DataFrame, order: str
) -> DataFrame:
    """Return the full record for each row produced by `select_admissions`.

    If `admitted` is small enough to broadcast, no records are shuffled. Otherwise, records past their run's
    cutoff are filtered out before the shuffle.
    """
    admitted = materialize_to_parquet(admitted)
    join_keys = ["run_id", order, "row_id"]
    if fits_broadcast(admitted):
        return records.join(broadcast(admitted), join_keys).drop("row_id")
    cutoffs = materialize_to_parquet(
        admitted.groupBy("run_id").agg(*named(cut_off=f"max({order})"))
    )
    within_cutoff = join_with_auto_broadcast(
        records, cutoffs, ["run_id"], [order]
    ).filter(f"{order} <= cut_off")
    return within_cutoff.join(admitted, join_keys).drop("cut_off", "row_id")


def count_run_genres(admitted: DataFrame) -> DataFrame:
    """Apply `count_labels` to each run's saved records. Genres found only in rejected records get zero counts."""
    return count_labels(admitted, by=["run_id"], order="seq", counted="accepted")


def count_run_sources(admitted: DataFrame) -> DataFrame:
    """Count the `saved` and `rejected` records per run and source."""
    return admitted.groupBy("run_id", *named(source=NORMALIZED_SOURCE)).agg(
        *named(saved="count_if(accepted)", rejected="count_if(NOT accepted)")
    )


def compute_genre_statistics(admitted: DataFrame) -> DataFrame:
    """For each run with saved records, map every genre seen to its saved record count (`counts`), largest first."""
    # Every record is also counted under a null sentinel genre, which shows whether the run saved anything.
    genres = (
        admitted.selectExpr(
            "run_id",
            "accepted",
            f"explode(array_append({distinct_items('genres')}, NULL)) AS genre",
        )
        .groupBy("run_id", "genre")
        .agg(*named(records="count_if(accepted)"))
    )
    ranked = collect_sorted_list(
        "struct(-records, genre, records)", where="genre IS NOT NULL"
    )
    counts = f"map_from_entries(transform({ranked}, entry -> struct(entry.genre, entry.records)))"
    return (
        genres.groupBy("run_id")
        .agg(*named(saved="max(records)", counts=counts))
        .filter("saved > 0")
        .drop("saved")
    )


def build_closing_reports(
    admitted: DataFrame, runs: DataFrame, default_target: int = DEFAULT_TARGET
) -> DataFrame:
    """Return one row per run with its totals, close reason, snapshot name, sources and top genres."""
    totals = (
        count_run_sources(admitted)
        .groupBy("run_id")
        .agg(
            *named(
                saved="sum(saved)",
                rejected="sum(rejected)",
                sources="count_if(saved > 0)",
                source_records=collect_sorted_list(
                    "struct(source, saved)", where="saved > 0"
                ),
            )
        )
    )
    genres = count_run_genres(admitted).selectExpr(
        "*", "count(*) OVER (PARTITION BY run_id) AS genres_found"
    )
    top_genres = (
        top_n_per_group(genres, ["run_id"], FREQUENCY_ORDER, TOP_GENRES)
        .groupBy("run_id", "genres_found")
        .agg(
            *named(
                leaders=collect_sorted_list(
                    "struct(place, genre, occurrences)", where="occurrences > 0"
                )
            )
        )
    )
    joined = runs.join(totals, "run_id", "left").join(top_genres, "run_id", "left")
    filled = joined.fillna(0, ["saved", "rejected", "sources", "genres_found"])
    share_expr = "struct(top.genre, top.occurrences, 100 * top.occurrences / saved AS percentage)"
    return filled.selectExpr(
        "run_id",
        "saved",
        "rejected",
        f"IF(saved >= coalesce(target_count, {default_target:d}), 'target_reached', 'finished') AS close_reason",
        "genres_found",
        "sources",
        f"coalesce(leaders.genre, {EMPTY_LIST}) AS top_genres",
        f"IF(saved > 0, {snapshot_name('saved', 'closed_at')}, NULL) AS snapshot_name",
        "map_from_entries(source_records) AS source_records",
        f"transform(leaders, top -> {share_expr}) AS top_genre_shares",
    )


def build_progress_events(
    counts: DataFrame, runs: DataFrame, default_target: int = DEFAULT_TARGET
) -> DataFrame:
    """Return an event for each milestone a run reaches as its accepted count grows from `previous` to `accepted`.

    Milestones are the multiples of ten below the target, and the target itself.
    """
    with_targets = counts.join(runs.select("run_id", "target_count"), "run_id", "left")
    with_targets = with_columns(
        with_targets, target=f"coalesce(target_count, {default_target:d})"
    )
    first_step = f"previous DIV {PROGRESS_INTERVAL} + 1"
    last_step = f"IF(accepted < target, accepted, target + {PROGRESS_INTERVAL - 1}L) DIV {PROGRESS_INTERVAL}"
    steps = explode_range(
        with_targets.filter("previous < target"), "step", first_step, last_step
    )
    events = steps.selectExpr(
        "run_id", f"least(step * {PROGRESS_INTERVAL}, target) AS saved", "target"
    )
    return events.selectExpr("*", "saved = target AS target_reached")
