from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tauline.operators import blocks
from tauline.operators.profile import table_footprint
from tauline.operators.sampling import sample_bernoulli, sample_fixed_size
from tauline.plans import ordering
from tauline.queries import preparation
from tests import by_hand
from tests.frames import make_df, explain_plan

SAMPLERS = {
    "bernoulli": lambda df, seed: sample_bernoulli(df, 0.1, seed),
    "keyed": lambda df, seed: sample_fixed_size(df, seed=seed, row_key=["id"]),
    "keyless": lambda df, seed: sample_fixed_size(df.drop("id"), seed=seed),
}


@pytest.mark.parametrize("sampler", SAMPLERS.values(), ids=SAMPLERS)
def test_sample_depends_on_seed_but_not_partitioning(spark, monkeypatch, sampler):
    df = spark.range(5000).withColumn("value", F.col("id") % 1700)
    sample = sorted(sampler(df, 1).collect())
    assert sorted(sampler(df, 2).collect()) != sample
    monkeypatch.setattr(ordering, "WINDOW_ROWS", 10)
    assert (
        sorted(sampler(df.orderBy(F.desc("id")).repartition(3), 1).collect()) == sample
    )


def test_heavily_duplicated_row_is_sampled_proportionally(spark):
    sample = sample_fixed_size(
        spark.range(30_000).selectExpr("IF(id % 3 = 0, -1, id) AS value")
    ).collect()
    counts = Counter(row.value for row in sample)
    assert len(sample) == by_hand.pilot_size(30_000)
    assert counts.pop(-1) / len(sample) == approx(1 / 3, abs=0.03) and set(
        counts.values()
    ) == {1}


def test_stratified_sample_has_exact_size_per_group(spark):
    sizes = {None: 900, "one": 1, "two": 2, "many": 3000}
    df = make_df(
        spark,
        key=[key for key, n in sizes.items() for _ in range(n)],
        id=range(sum(sizes.values())),
    )
    sample_counts = Counter(
        row.key for row in sample_fixed_size(df, keys=["key"]).collect()
    )
    assert sample_counts == Counter(
        {key: by_hand.pilot_size(n) for key, n in sizes.items()}
    )


def test_oversized_sample_returns_all_rows(spark):
    df = make_df(spark, a=["x", None, "x", None], b=[None, "x", None, None])
    sample_df = sample_fixed_size(df, factor=9)
    assert Counter(sample_df.drop("draw").collect()) == Counter(df.collect())


def test_listing_sample_represents_each_make_proportionally(spark, odd_dir):
    sample_df = preparation.sample_bernoulli(spark, odd_dir)
    sample = sample_df.collect()
    population = preparation.drop_incomplete(spark, odd_dir).collect()
    assert Counter(sample) <= Counter(population) and "Exchange" not in explain_plan(
        sample_df
    )
    sample_counts = Counter(row.make_name for row in sample) + Counter(
        everything=len(sample)
    )
    for make, n in (
        Counter(row.make_name for row in population)
        + Counter(everything=len(population))
    ).items():
        assert abs(sample_counts[make] - n / 100) <= 0.6 * math.sqrt(n) + 3


def test_study_sample_represents_each_run_proportionally(spark, data_dir):
    sample = preparation.sample_fixed_size(spark, data_dir).toPandas()
    population = by_hand.read(data_dir, "study_samples")
    assert (
        len(sample)
        == sample.row_id.nunique()
        == len(sample.merge(population))
        == by_hand.pilot_size(len(population))
    )
    for run_id, fraction in population.run_id.value_counts(normalize=True).items():
        assert (
            abs((sample.run_id == run_id).sum() - len(sample) * fraction)
            <= 6 * math.sqrt(len(sample) * fraction) + 3
        )


def test_contiguous_and_round_robin_block_assignment(spark):
    contiguous = (
        blocks.assign_contiguous_blocks(spark.range(0, 70, 3), ["id"], 10)
        .orderBy("id")
        .collect()
    )
    assert [row.block_id for row in contiguous] == [
        index // 3 + 1 for index in range(24)
    ]
    round_robin = blocks.assign_round_robin_blocks(
        spark.range(-2, 2), F.col("id"), 3
    ).collect()
    assert [row.block_id for row in round_robin] == [1, 2, 0, 1]


def test_keyless_sample_shuffles_small_fraction_of_large_table(spark):
    sample_df = sample_fixed_size(
        spark.range(4_000_000).selectExpr("sqrt(id) AS value")
    )
    assert len(sample_df.collect()) == by_hand.pilot_size(4_000_000)
    assert (
        0
        < max(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage.*rowCount=([\d.E+]+)", explain_plan(sample_df)
                ),
            )
        )
        < 0.04 * 4_000_000
    )


def test_moderately_duplicated_rows_are_sampled_proportionally(spark):
    sample_df = sample_fixed_size(
        spark.range(200_000).selectExpr("IF(id % 2 = 0, -1 - id DIV 40, id) AS value")
    )
    assert sample_df.selectExpr("avg(int(value < 0))").first()[0] == approx(
        0.5, abs=0.06
    )


def test_footprint_with_duplicates_is_proportional_and_independent_of_partitioning(
    spark,
):
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, -1, id) AS value")
    sizes = table_footprint(df, [10, 50, 100]).collect()
    assert [row.n_rows for row in sizes] == approx([9000, 45_000, 90_000], rel=0.03)
    assert table_footprint(df.repartition(3), [10, 50, 100]).collect() == sizes
