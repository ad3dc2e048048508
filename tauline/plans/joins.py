"""Skew-tolerant joins between a large table and a side table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tauline.functions import sql
from tauline.plans.materialize import Stage, checkpoint

BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 48

SALT = "_salt"
# Keys with more rows than this are salted across several tasks. They are detected from a small sample, which
# affects only partitioning, never the join result.
HOT_KEY_ROWS = 500_000
SIGHTINGS_OF_HOT_KEY = 50
MAX_HOT_KEYS = 2000

# The Bloom filter is a table of 64-bit words. Each key sets a few bits in a single word.
KEYS_PER_WORD = 4
BITS_PER_KEY = 4
MAX_FILTER_WORDS = 2**22
# Each row stores a page of words, because a broadcast row costs several times as much as one word.
WORDS_PER_PAGE = 32
FILTER_KEYS_PER_TASK = 2**17


def lookup_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    computed: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table ``side`` that has a few rows per key, using null-safe equality.

    ``side`` is checkpointed, unless already ``computed``, and its size is estimated. It is broadcast if small;
    otherwise both tables are shuffled, with the hot keys of ``rows`` salted. Without join keys, ``side`` must have
    at most one row, which is inlined as literals. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if not keys:
        return _join_single_row(rows, side, how)
    side = side if computed else checkpoint(side)
    if _size_in_bytes(side) <= BROADCAST_BYTES:
        return join_null_safe(rows, F.broadcast(side), keys, how)
    return _salted_join(rows, side, keys, how)


def bloom_anti_join(rows: DataFrame, side: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` to ``side`` with null-safe equality. Intended for wide tables where few rows match.

    A size-bounded broadcast Bloom filter lets most rows skip the shuffle. Only candidate matches are shuffled and
    compared exactly. ``rows`` is read twice and must be deterministic.
    """
    side = checkpoint(side.select(*sql.names(keys)).distinct())
    if side.dtypes != rows.select(*sql.names(keys)).dtypes:
        # Equal keys of different types hash differently.
        return lookup_join(rows, side, keys, "anti", computed=True)
    unmatched, candidates = split_by_bloom_filter(rows, side, keys)
    return unmatched.union(_salted_join(candidates, side, keys, "anti"))


def split_by_bloom_filter(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], stage: Stage = checkpoint
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and candidate matches against ``side``, without shuffling them.

    Uses a size-bounded broadcast Bloom filter, so the candidates include some false positives. Rows with the same
    key go to the same output. ``side`` is read twice, and its key types must match those of ``rows``.
    """
    n_keys = side.count()
    n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = f"xxhash64({', '.join(sql.names(keys))})"
    word_index = f"(shiftrightunsigned({key_hash}, {6 * BITS_PER_KEY}) % {n_words})"
    page = f"{word_index} DIV {WORDS_PER_PAGE}"
    slot = f"int({word_index} % {WORDS_PER_PAGE})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
        for n in range(BITS_PER_KEY)
    )

    key_masks = side.selectExpr(
        f"{page} AS _page", f"{slot} AS slot", f"{bitmask} AS bits"
    )
    words = (
        key_masks.repartition("_page")
        .groupBy("_page", "slot")
        .agg(F.bit_or("bits").alias("bits"))
    )
    word_maps = words.groupBy("_page").agg(
        F.expr("map_from_entries(collect_list(struct(slot, bits))) AS filled")
    )
    word_array = f"transform(sequence(0, {WORDS_PER_PAGE - 1}), slot -> coalesce(filled[slot], 0L))"
    pages = stage(
        word_maps.selectExpr("_page", f"{word_array} AS _words").coalesce(
            n_keys // FILTER_KEYS_PER_TASK + 1
        )
    )

    probed = rows.join(F.broadcast(pages), F.expr(f"{page} = _page"), "left")
    is_absent = F.expr(f"(({bitmask}) & ~coalesce(_words[{slot}], 0L)) != 0")
    return probed.filter(is_absent).drop(*pages.columns), probed.filter(
        ~is_absent
    ).drop(*pages.columns)


def split_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], stage: Stage = checkpoint
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with definitely unique keys and those with possibly duplicated keys.

    Only the key columns are shuffled. ``rows`` is read several times and must be deterministic.
    """
    counts = rows.groupBy(*sql.names(keys)).agg(F.count("*").alias("_n_rows"))
    return split_by_bloom_filter(
        rows, stage(counts.filter("_n_rows > 1").drop("_n_rows")), keys, stage
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left`` only."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    condition = sql.all_of(
        f"{sql.name(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def salt_hot_keys(
    rows: DataFrame, side: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column that splits each hot key of ``rows``, and replicate ``side`` rows for each salt value.

    The salt hashes a row's values and input partition ID. This distributes both keys confined to one partition and
    duplicate rows, and is deterministic across task retries. Any key outside the top ``MAX_HOT_KEYS`` accounts
    for less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    key_hash = F.xxhash64(*sql.names(keys))
    n_salts = _salts_per_key(rows, key_hash)
    hashable_cols = sql.names(
        name for name, type_name in rows.dtypes if "map<" not in type_name
    )
    salt = F.when(
        n_salts > 1, F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), n_salts)
    ).otherwise(0)
    return (
        rows.withColumn(SALT, salt),
        side.withColumn(SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )


def _salted_join(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    salted_rows, salted_side = salt_hot_keys(rows, side, keys)
    return join_null_safe(
        salted_rows, salted_side.hint("merge"), [*keys, SALT], how
    ).drop(SALT)


def _salts_per_key(rows: DataFrame, key_hash: Column) -> Column:
    sample = rows.select(key_hash.alias("key_hash")).sample(
        min(1.0, SIGHTINGS_OF_HOT_KEY / HOT_KEY_ROWS), seed=0
    )
    key_counts = (
        sample.groupBy("key_hash").count().filter(F.col("count") > SIGHTINGS_OF_HOT_KEY)
    )
    hot_keys = key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    if not hot_keys:
        return F.lit(1)
    entries = ", ".join(
        f"{value}L, {count // SIGHTINGS_OF_HOT_KEY + 1}" for value, count in hot_keys
    )
    is_hot = key_hash.isin([value for value, _ in hot_keys])
    return F.when(is_hot, F.element_at(F.expr(f"map({entries})"), key_hash)).otherwise(
        1
    )


def _size_in_bytes(df: DataFrame) -> int:
    return (
        df.selectExpr(
            f"sum({ROW_OVERHEAD_BYTES} + {sql.row_bytes(df.schema)})"
        ).collect()[0][0]
        or 0
    )


def _join_single_row(rows: DataFrame, side: DataFrame, how: str) -> DataFrame:
    head = side.take(2)
    if len(head) > 1:
        raise ValueError("a side table without keys must not have more than one row")
    if how in ("semi", "anti"):
        return rows.filter(F.lit(bool(head) == (how == "semi")))
    literals = {
        field.name: F.lit(head[0][field.name] if head else None).cast(field.dataType)
        for field in side.schema
    }
    return rows.withColumns(literals).filter(F.lit(bool(head) or how == "left"))
