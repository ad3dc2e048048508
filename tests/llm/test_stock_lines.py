"""Check that shared boilerplate lines do not make long documents near-duplicate candidates."""

from __future__ import annotations

from tauline.llm import queries, tiles
from tests.llm.corpus import documents, random_text


def test_long_documents_sharing_only_boilerplate_are_not_fetched(
    spark, monkeypatch, tmp_path
):
    fetched_ids = []
    original_compare_tiles = tiles.compare_tiles

    def spy_compare_tiles(pairs_df, items_df, *args):
        fetched_ids.extend(row.node for row in items_df.select("node").collect())
        return original_compare_tiles(pairs_df, items_df, *args)

    monkeypatch.setattr(tiles, "compare_tiles", spy_compare_tiles)
    # Synthetic boilerplate. Its long words make it sort first in every document's prefix.
    boilerplate = [
        " ".join(f"notice-{line}-clause-{word}" for word in range(25))
        for line in range(21)
    ]
    texts = [
        f"{boilerplate[i]}\n{random_text(i, 3000)}\n{boilerplate[i + 1]}"
        for i in range(20)
    ] + [random_text(99, 3000), random_text(99, 2900)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.similar_documents(spark, str(tmp_path)).collect())
    assert [row.component_id for row in rows] == [*range(21), 20]
    assert sorted(fetched_ids) == [20, 21]
