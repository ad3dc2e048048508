"""Check that the Jaccard join does not shuffle the texts or prefixes of documents with no near-duplicates."""

from __future__ import annotations

from tauline.llm import jaccard
from tauline.llm.shingles import ShingleEncoder
from tauline.plans.materialize import setting
from tests.frames import shuffle_write_bytes
from tests.llm.corpus import documents, random_text


def test_shuffles_fraction_of_corpus_when_near_duplicates_are_rare(spark):
    # The texts are synthetic.
    texts = [random_text(seed, 3000) for seed in range(300)] + [
        random_text(0, 3000),
        random_text(1, 2900),
    ]
    df = (
        documents(spark, texts)
        .repartition(spark.sparkContext.defaultParallelism // 4 + 1)
        .checkpoint()
    )
    bytes_before = shuffle_write_bytes(spark)
    ShingleEncoder.of(df, 3)
    sketch_bytes = shuffle_write_bytes(spark) - bytes_before

    bytes_before = shuffle_write_bytes(spark)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result = sorted(jaccard.jaccard_join(df, 3, 0.9).collect())
    assert [row.component_id for row in result] == [*range(300), 0, 1]
    assert (
        shuffle_write_bytes(spark) - bytes_before - sketch_bytes
        < sum(map(len, texts)) / 4
    )
