"""Deterministic hash-based sampling.

Rows are selected by a seeded hash of their values, never by position. The same seed therefore
selects the same rows regardless of ordering, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.functions import sql
from tauline.plans import ordering
from tauline.plans.joins import lookup_join
from tauline.plans.materialize import checkpoint
from tauline.plans.sizes import GroupSizes

DEFAULT_SEED = 1
# Without a row key, this multiple of the sample size is shuffled to count duplicates of the candidate rows.
OVERSAMPLING_MARGIN = 4
# Maximum fraction of such a sample that one row's duplicates may fill when selected together.
HEAVY_HITTER_SHARE = 0.02


def row_hash_sql(columns: Sequence[str], seed: int) -> str:
    """Return SQL for a seeded 64-bit hash of the columns. Spark's hash skips nulls, so null flags are hashed too."""
    hash_inputs = ", ".join(f"{name}, isnull({name})" for name in sql.names(columns))
    return f"xxhash64({int(seed)}L, {hash_inputs})"


def uniform(hash_expr: str) -> str:
    """Return SQL that maps a 64-bit hash to a uniform value in [0, 1)."""
    return f"(shiftrightunsigned({hash_expr}, 11) / {2**53}D)"


def sampled_copies_sql(n_copies: str, hash_expr: str, rate: str) -> str:
    """Return SQL for how many of a row's ``n_copies`` duplicates to sample at ``rate``.

    Copy j (zero-based) draws ``(j + u) / n_copies``. This gives each copy the correct inclusion probability, so a
    row that makes up a third of the table makes up a third of the sample rather than all or none of it.
    """
    return f"least(ceil({n_copies} * ({rate}) - {uniform(hash_expr)}), {n_copies})"


def mark_frequent(hashed_df: DataFrame, min_copies: str) -> DataFrame:
    """Add a ``_frequent`` flag that is true for every ``_hash`` occurring at least ``min_copies`` times.

    Heavy hitters are detected in a small sample, with 60 occurrences expected and 10 required, so the false negative
    rate is below 1e-15. Rarer hashes may also be flagged at random, so callers must check exact counts.
    """
    sample_by_hash = hashed_df.filter(f"rand(0) * ({min_copies}) < 60").groupBy("_hash")
    heavy_hitters = sample_by_hash.agg(
        F.expr(f"count(*) >= least(10, min({min_copies})) AS _frequent")
    ).filter("_frequent")
    flagged_df = lookup_join(
        hashed_df, checkpoint(heavy_hitters), ["_hash"], "left", computed=True
    )
    return flagged_df.withColumn("_frequent", F.col("_frequent").isNotNull())


def sample_bernoulli(
    df: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    hash_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Sample each row with probability ``fraction``, without a shuffle.

    Rows that match on ``hash_columns`` (all columns by default) are kept or dropped together.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"a sampling fraction must lie between 0 and 1, not {fraction}"
        )
    return df.filter(
        f"{uniform(row_hash_sql(hash_columns or df.columns, seed))} < {sql.double_literal(fraction)}"
    )


def pilot_size(n_rows: int) -> int:
    """Return ``sqrt(N) * ln(N)`` rounded to the nearest integer, about 655,000 for a billion rows."""
    return math.floor(math.sqrt(n_rows) * math.log(max(n_rows, 1)) + 0.5)


def pilot_size_sql(factor: int = 1) -> str:
    """Return SQL for ``factor`` times the :func:`pilot_size` of the ``n_rows`` column, capped at ``n_rows``."""
    return f"least({int(factor)} * floor(sqrt(n_rows) * ln(n_rows) + 0.5D), n_rows)"


def pilot_sizes(sizes: GroupSizes, factor: int = 1) -> GroupSizes:
    """Return the sample sizes that :func:`sample_fixed_size` produces for groups of the given sizes."""
    bounds = (
        min(factor * pilot_size(n_rows), n_rows)
        for n_rows in (sizes.smallest, sizes.largest)
    )
    return GroupSizes(
        sizes.table.withColumn("n_rows", F.expr(pilot_size_sql(factor))), *bounds
    )


def sample_fixed_size(
    df: DataFrame,
    keys: Sequence[str] = (),
    sizes: GroupSizes | None = None,
    seed: int = DEFAULT_SEED,
    row_key: Sequence[str] | None = None,
    factor: int = 1,
) -> DataFrame:
    """Uniformly sample exactly ``factor`` times :func:`pilot_size` rows per group, capped at the group size.

    The result has an extra ``draw`` column; the rows with the lowest draws form a random subsample. With a
    unique ``row_key`` the table is read once. Without one, duplicate rows have the same hash, so they are counted
    to avoid keeping or dropping them all together. This shuffles only a small multiple of the sample size: the
    rows with the lowest hashes, plus the heavy hitters found by an earlier scan.
    """
    sizes = sizes or GroupSizes.count(df, keys)
    target_size = pilot_size_sql(factor)
    # Oversample by eight standard deviations to keep the probability of too few candidates below 1e-14.
    rate = f"({target_size} + 8 * sqrt({target_size}) + 32) / n_rows"
    sampling_plan = sizes.table.selectExpr(
        *sql.names(keys), f"{target_size} AS _wanted", f"{rate} AS _rate"
    )
    max_sample_size = pilot_sizes(sizes, factor).largest

    def select_lowest_draws(
        candidates: DataFrame, tie_breakers: Sequence[str]
    ) -> DataFrame:
        if not keys and max_sample_size <= ordering.WINDOW_ROWS:
            return candidates.orderBy("draw", *tie_breakers).limit(max_sample_size)
        ranked_df = ordering.number_rows(
            candidates,
            ["draw", *tie_breakers],
            keys,
            largest_group=2 * max_sample_size + 200,
        )
        return ranked_df.filter("row_no <= _wanted")

    if row_key:
        draws_df = lookup_join(df, sampling_plan, keys, computed=True).withColumn(
            "draw", F.expr(uniform(row_hash_sql(row_key, seed)))
        )
        return select_lowest_draws(draws_df.filter("draw < _rate"), row_key).selectExpr(
            *sql.names(df.columns), "draw"
        )

    prefilter_rate = f"least({OVERSAMPLING_MARGIN} * _rate, 1D)"
    min_copies = f"greatest({OVERSAMPLING_MARGIN * HEAVY_HITTER_SHARE} * _wanted, 2)"
    hashed_df = lookup_join(df, sampling_plan, keys, computed=True).withColumn(
        "_hash", F.expr(row_hash_sql(df.columns, seed))
    )
    prefiltered_df = mark_frequent(hashed_df, min_copies).filter(
        f"_frequent OR {uniform('_hash')} < {prefilter_rate}"
    )
    counts_df = prefiltered_df.groupBy(*sql.names(hashed_df.columns)).agg(
        F.count("*").alias("_copies")
    )
    # If a row had only a ``prefilter_rate`` chance of passing, scale its duplicates' draws to that range.
    spans_df = counts_df.selectExpr(
        "*",
        f"IF(_copies >= {min_copies}, 1D, {prefilter_rate}) AS _span",
        f"{uniform('_hash')} AS _first",
    )
    n_sampled = "least(ceil((_copies * _rate - _first) / _span), _copies)"
    eligible_df = spans_df.filter(f"_first < _span AND {n_sampled} > 0")
    exploded_df = eligible_df.selectExpr(
        "*", f"explode(sequence(0, {n_sampled} - 1)) AS _copy"
    )
    candidates = exploded_df.selectExpr(
        "*", "(_first + _copy * _span) / _copies AS draw"
    )
    return select_lowest_draws(candidates, ["_hash"]).selectExpr(
        *sql.names(df.columns), "draw"
    )
