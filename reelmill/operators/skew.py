"""Hot key detection and salted joins for skewed data."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from reelmill.functions.expressions import identifier, named, with_columns
from reelmill.session import get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.reelmill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
BROADCAST_BYTES_SETTING = "spark.reelmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024**2

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLE_SIZE = 500
# Approximate on-disk size of a narrow row.
_ROW_BYTES = 64
# Splits are hash-partitioned, so several small splits per task balance better than one large split.
SPLITS_PER_TASK = 4


@dataclass(frozen=True)
class HotKeys:
    """Salt counts for the hot values of `keys`, indexed by key hash. Affects query plans, never results."""

    keys: Sequence[str]
    salts: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys by sampling, unless Spark estimates that the whole input fits in one task."""
        threshold = _get_hot_key_threshold(df.sparkSession)
        if (
            int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
            < threshold * _ROW_BYTES
        ):
            return cls(keys, {})
        fraction = min(1.0, _SAMPLE_SIZE / threshold)
        sample_df = df.select(*keys).sample(fraction=fraction, seed=0)
        return cls.among(
            sample_df.groupBy(*keys).count(), keys, f"count / {fraction!r}D"
        )

    @classmethod
    def among(
        cls, key_counts: DataFrame, keys: Sequence[str], count_expr: str
    ) -> "HotKeys":
        """Detect hot keys in a table with one row per key, where `count_expr` gives the key's row count.

        Collects at most as many keys as there are shuffle partitions, since any remaining key has
        fewer rows than an average task.
        """
        threshold = _get_hot_key_threshold(key_counts.sparkSession)
        num_partitions = get_shuffle_partitions(key_counts.sparkSession)
        hot_key_sizes = key_counts.selectExpr(
            _hash_expr(keys), f"{count_expr} AS size"
        ).filter(f"size > {threshold}")
        salts = {
            key_hash: SPLITS_PER_TASK
            * min(num_partitions, 2 ** int(size / threshold).bit_length())
            for key_hash, size in hot_key_sizes.orderBy(desc("size")).take(
                num_partitions
            )
        }
        return cls(keys, salts)

    def __bool__(self) -> bool:
        return bool(self.salts)

    @property
    def join_keys(self) -> list[str]:
        """The join key columns, including `_salt` if there are hot keys."""
        return [*self.keys, "_salt"] if self else list(self.keys)

    def scatter(self, df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Salt hot key rows by hashing the `salt_by` columns, which should vary within a key."""
        if not self:
            return df
        return df.selectExpr(
            "*", f"pmod(hash({', '.join(salt_by)}), {self._salt_count()}) AS _salt"
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key row once per salt value."""
        if not self:
            return df
        return df.selectExpr(
            "*", f"explode(sequence(0, {self._salt_count()} - 1)) AS _salt"
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        salt_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join to a lookup table with few rows per key, salting hot keys. `how` must be `inner` or a left join type."""
        return (
            self.scatter(df, salt_by)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop("_salt")
        )

    def apply_apart(
        self, df: DataFrame, transform: Callable[[DataFrame, "HotKeys"], DataFrame]
    ) -> DataFrame:
        """Transform hot and non-hot keys separately, so only hot keys incur the overhead of splitting."""
        if not self:
            return transform(df, self)
        unskewed_df = transform(
            df.filter(f"{self._salt_count()} = 1"), HotKeys(self.keys, {})
        )
        return unskewed_df.unionByName(
            transform(df.filter(f"{self._salt_count()} > 1"), self)
        )

    def _salt_count(self) -> str:
        """Build the SQL expression for a row's salt count.

        Counts are rounded to powers of two, so it needs only a few set lookups however many keys are hot.
        """
        hash_expr = _hash_expr(self.keys)
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.salts.items():
            hashes_by_count[count].append(f"{key_hash}L")
        branches = " ".join(
            f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {count}"
            for count, hashes in hashes_by_count.items()
        )
        return f"CASE {branches} ELSE 1 END"


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key, salting any hot keys."""
    return HotKeys.of(df, keys).join(df, lookup, salt_by, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast. This scans it, so it should be cheap to read twice."""
    size_exprs = [
        f"coalesce(octet_length(string({identifier(name)})), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    row_bytes_expr = " + ".join([f"{8 * (len(df.columns) + 2)}L", *size_exprs])
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return df.selectExpr(f"coalesce(sum({row_bytes_expr}), 0)").first()[0] <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; otherwise leave `df` for a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def join_with_auto_broadcast(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the lookup table's measured size allows it; otherwise fall back to `join_skewed`."""
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return join_skewed(df, lookup, keys, salt_by, how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row. Keys must not be null.

    Without hot keys, this uses a window and one shuffle. With hot keys, it uses map-side aggregation
    and a salted join back to the input. The aggregate has one row per group, so it is never broadcast.
    """
    hot_keys = HotKeys.of(df, keys)
    if hot_keys:
        return hot_keys.join(
            df, df.groupBy(*keys).agg(*named(**aggregates)).hint("merge"), salt_by
        )
    return with_columns(
        df,
        **{
            name: f"{agg_expr} OVER (PARTITION BY {', '.join(keys)})"
            for name, agg_expr in aggregates.items()
        },
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def _hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
