"""Skew-aware lookup joins: broadcast for small lookup tables, salted for large ones.

A lookup within the broadcast threshold is left to Spark, which avoids shuffling the other side.
Above the threshold both sides are shuffled. Rows with a hot key are then salted across all tasks,
and their matching rows are replicated to each. Adaptive query execution alone is not enough: it
splits neither a join whose input is an aggregate nor the lookup side of a left join.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from itertools import count, starmap
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SALT = "_salt"
_MATCHED = "_matched"
_ORIGIN = "_origin"

# Up to this fraction of the broadcast threshold, broadcasting in full is cheaper than pruning.
SENT_WHOLE_SHARE = 0.02

# Hot key hashes cached within `keys_counted_once`, keyed by the semantic hash of the key's plan.
_hot_key_cache: ContextVar[dict[int, set[int]]] = ContextVar("counted_keys")


class RangeCondition(NamedTuple):
    """A range join condition: `value` is between a lookup row's `first` and `last`, inclusive."""

    value: str
    first: str
    last: str

    def holds(self) -> Column:
        return F.col(self.value).between(F.col(self.first), F.col(self.last))


class Lookup(NamedTuple):
    """A lookup table with its equi-join `keys` and an optional range condition.

    `like` is a DataFrame with a similar key distribution that is cheaper to scan for hot keys.
    """

    table: DataFrame
    keys: Sequence[str]
    where: RangeCondition | None = None
    nulls_match: bool = False
    like: DataFrame | None = None


def _get_sql_conf(df: DataFrame):
    """Return the session's JVM SQLConf, which, unlike `spark.conf`, resolves units and fallbacks."""
    return df.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(rows: DataFrame, fraction: float = 1) -> bool:
    """Whether Spark's size estimate is within a `share` of `spark.sql.autoBroadcastJoinThreshold`.

    A frame of unknown size, such as a JDBC scan, does not fit.
    """
    threshold = _get_sql_conf(rows).autoBroadcastJoinThreshold()
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold * fraction


def worth_trimming(lookup: DataFrame) -> bool:
    """Check if a lookup is small enough to broadcast but large enough to benefit from pruning."""
    return fits_broadcast(lookup) and not fits_broadcast(lookup, SENT_WHOLE_SHARE)


@contextmanager
def keys_counted_once() -> Iterator[None]:
    """Cache hot keys within the block, so each key of a DataFrame is counted once across joins.

    Only the few hot key hashes are cached. They affect a join's load balance, never its result.
    """
    token = _hot_key_cache.set({})
    try:
        yield
    finally:
        _hot_key_cache.reset(token)


class LookupKeyFilter:
    """A semi-join filter that prunes lookups to the `keys` values in `rows` before a broadcast.

    Spark's threshold applies to a lookup's compressed files, but a broadcast collects its decoded
    rows again for every plan. The key values form one set of hashes kept on the executors, so one
    extra scan of `rows` serves all lookups. A hash collision only keeps a row that matches nothing.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows, self._keys = rows, keys

    def trim(
        self,
        lookup: DataFrame,
        key: str,
        then: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Prune `lookup` to used `key` values and apply `then`; a no-op if unsafe or not worthwhile."""
        if not worth_trimming(lookup):
            return lookup
        key_type = self._rows.schema[key].dataType
        is_collated = isinstance(key_type, StringType) and key_type != StringType()
        if is_collated or key_type != lookup.schema[key].dataType:
            # Collated or differently typed keys can compare equal but hash differently.
            return lookup
        hashes = {name: F.xxhash64(F.lit(name), name) for name in self._keys}
        used = self._rows.select(
            F.explode(F.array(*hashes.values())).alias("_used")
        ).distinct()
        return then(
            lookup.join(used.hint("merge"), hashes[key] == F.col("_used"), "left_semi")
        )


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    where: Column | RangeCondition | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on same-named `keys` and an optional `where`, keeping the key columns from `rows`."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    if where is not None:
        conditions.append(where.holds() if isinstance(where, RangeCondition) else where)
    joined = rows.join(other.withColumnsRenamed(aliases), reduce(and_, conditions), how)
    return joined.drop(*aliases.values())


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: RangeCondition | None = None,
    nulls_match: bool = False,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, possibly skewed on any key including null, to a lookup with few rows per key.

    Detecting hot keys costs one count over the key columns. `skew_of` is a DataFrame with a key
    distribution similar to `rows` that is cheaper to count, usually the underlying scan. It affects
    the join's load balance, never its result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if not fits_broadcast(lookup):
        salter = _JoinSalter(rows, keys)
        (hot_keys,) = _hot_keys([(rows if skew_of is None else skew_of, [salter.key])])
        if hot_keys:
            rows = salter.apply(rows, deal=hot_keys)
            lookup = salter.apply(lookup, copy=hot_keys)
            keys = [*keys, _SALT]
    return join_on(rows, lookup, keys, how, where=where, nulls_match=nulls_match).drop(
        _SALT
    )


def fanout_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    *,
    where: RangeCondition | None = None,
    nulls_match: bool = False,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Left-join like `lookup_join`, but also handle hot keys on the lookup side."""
    return fanout_joins(rows, [Lookup(lookup, keys, where, nulls_match)], skew_of)


def fanout_joins(
    rows: DataFrame, lookups: Sequence[Lookup], skew_of: DataFrame | None = None
) -> DataFrame:
    """Apply `fanout_join` to each lookup in turn. One count finds hot keys for all shuffle joins."""
    shuffle_keys = {
        i: _JoinSalter(rows, lookup.keys).key
        for i, lookup in enumerate(lookups)
        if not fits_broadcast(lookup.table)
    }
    sides = [(rows if skew_of is None else skew_of, list(shuffle_keys.values()))]
    for i, key in shuffle_keys.items():
        table, keys, _, nulls_match, proxy_df = lookups[i]
        key_source = table if proxy_df is None else proxy_df
        sides.append(
            (key_source if nulls_match else key_source.dropna(subset=keys), [key])
        )
    hot_keys = _hot_keys(sides) if shuffle_keys else []
    left_hot = dict(zip(shuffle_keys, hot_keys))
    right_hot = dict(zip(shuffle_keys, hot_keys[len(shuffle_keys) :]))
    if any(left_hot.values()):
        # Each shuffle leaves a hot key in fewer partitions, so salt by the original partition ID.
        rows = rows.withColumn(_ORIGIN, F.spark_partition_id())
    for i, lookup in enumerate(lookups):
        rows = _salted_left_join(
            rows, lookup, left_hot.get(i, set()), right_hot.get(i, set())
        )
    return rows.drop(_ORIGIN)


def _hot_keys(sides: Sequence[tuple[DataFrame, Sequence[Column]]]) -> list[set[int]]:
    """Return `_find_hot_keys` results, skipping the scan of any side whose keys are all cached."""
    cache = _hot_key_cache.get({})
    plan_hashes = []
    uncached_hashes = []
    uncached_sides = []
    for df, keys in sides:
        side_hashes = [df.select(key).semanticHash() for key in keys]
        plan_hashes.extend(side_hashes)
        if misses := {h: key for h, key in zip(side_hashes, keys) if h not in cache}:
            uncached_hashes.extend(misses)
            uncached_sides.append((df, list(misses.values())))
    if uncached_sides:
        cache.update(zip(uncached_hashes, _find_hot_keys(uncached_sides)))
    return [cache[h] for h in plan_hashes]


def _find_hot_keys(
    sides: Sequence[tuple[DataFrame, Sequence[Column]]],
) -> list[set[int]]:
    """For each key of each side, return the values filling over half an average shuffle partition.

    Each side is read once, and each key has fewer hot values than twice the number of partitions.
    """
    num_partitions = _get_sql_conf(sides[0][0]).numShufflePartitions()
    key_ids = count()

    def unpivot_keys(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
        # A hash is never null, so counting each row under null as well gives the key's total.
        entries = (
            F.struct(F.lit(key_id).alias("key"), value.alias("value"))
            for key, key_id in zip(keys, key_ids)
            for value in (key, F.lit(None))
        )
        return df.select(F.inline(F.array(*entries)))

    counts = (
        reduce(DataFrame.union, starmap(unpivot_keys, sides))
        .groupBy("key", "value")
        .count()
    )
    hot_keys: list[set[int]] = [set() for _ in range(next(key_ids))]
    # Pre-filter so that each key's window is no larger than an average shuffle partition.
    frequent = counts.where(F.col("count") > num_partitions)
    total = F.max("count").over(Window.partitionBy("key"))
    is_hot = F.isnotnull("value") & (
        F.col("count") > F.col("total") / (2 * num_partitions)
    )
    for row in frequent.withColumn("total", total).where(is_hot).collect():
        hot_keys[row.key].add(row.value)
    return hot_keys


def _salted_left_join(
    rows: DataFrame, target: Lookup, left_hot: set[int], right_hot: set[int]
) -> DataFrame:
    """Left-join, salting each side's hot keys and replicating the matching rows of the other side.

    A replica without a match must not be emitted as unmatched, since another replica may match. One
    extra replica therefore joins to the key's distinct ranges, and is kept only if it matches none.
    """
    lookup, keys, where, nulls_match, _ = target
    right_hot = right_hot - left_hot
    if not left_hot and not right_hot:
        return join_on(rows, lookup, keys, "left", where=where, nulls_match=nulls_match)

    salter = _JoinSalter(rows, keys)
    is_right_hot = salter.is_among(right_hot)
    sentinel_salt = salter.tasks
    range_cols = (where.first, where.last) if where else ()
    sentinels = lookup.where(is_right_hot).select(*keys, *range_cols).distinct()
    salted_lookup = salter.apply(lookup, deal=right_hot, copy=left_hot).unionByName(
        sentinels.withColumn(_SALT, F.lit(sentinel_salt)), allowMissingColumns=True
    )
    joined = join_on(
        salter.apply(rows, deal=left_hot, copy=right_hot, extra_copies=1),
        salted_lookup.withColumn(_MATCHED, F.lit(True)),
        [*keys, _SALT],
        "left",
        where=where,
        nulls_match=nulls_match,
    )
    keep_replica = F.isnull(_MATCHED) == (F.col(_SALT) == sentinel_salt)
    return joined.where(~is_right_hot | keep_replica).drop(_SALT, _MATCHED)


class _JoinSalter:
    """Salts both sides of one join. Hot keys are identified by their hashes."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self.tasks = _get_sql_conf(rows).numShufflePartitions()
        key_schema = rows.select(*keys).schema
        self.key = F.xxhash64(
            *(F.col(field.name).try_cast(field.dataType) for field in key_schema)
        )

    def is_among(self, keys: Collection[int]) -> Column:
        return self.key.isin(sorted(keys))

    def apply(
        self,
        df: DataFrame,
        deal: Collection[int] = (),
        copy: Collection[int] = (),
        extra_copies: int = 0,
    ) -> DataFrame:
        """Salt rows with `deal` keys, replicate `copy` keys to every salt, and give others salt 0.

        The salt comes from the input partition ID. This spreads even identical rows and, unlike a
        random salt, is deterministic when a lost task is recomputed.
        """
        partition_id = (
            F.col(_ORIGIN) if _ORIGIN in df.columns else F.spark_partition_id()
        )
        salt = F.when(self.is_among(deal), partition_id % self.tasks).otherwise(0)
        df = df.withColumn(_SALT, salt if deal else F.lit(0))
        if not copy:
            return df
        all_salts = F.sequence(F.lit(0), F.lit(self.tasks - 1 + extra_copies))
        salts = F.when(self.is_among(copy), all_salts).otherwise(F.array(_SALT))
        return df.withColumn(_SALT, F.explode(salts))
