"""Exact Jaccard self-join on word shingles, using the grouped prefix filter of Bouros et al. (2012).

Two sufficiently similar sorted sets share several of their leading keys, called the *prefix*. The filter cannot
distinguish documents with the same prefix and size, so they form one group, and only groups are indexed and paired.
Candidate group pairs are then expanded into document pairs and verified on their full shingle sets.

The first scan emits only prefixes. A second scan selects the documents that have a candidate, which avoids shuffling
the other texts. A shingle set is several times larger than its compressed text, so full sets are materialized only
inside the tasks that compare them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.llm import tiles
from tauline.llm.arrays import (
    run_start_mask,
    flatten_list_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    iter_text_chunks,
)
from tauline.llm.frames import (
    column,
    shipped,
    temp_column_name,
    text_or_empty,
    expand_struct,
)
from tauline.llm.shingles import ShingleEncoder
from tauline.plans.joins import split_by_bloom_filter, split_duplicate_keys
from tauline.plans.materialize import Stage, checkpoint, scratch_tables, spread

# Prefixes are extended so that similar sets must share this many prefix keys (Wang et al. 2012). The number of
# pairs that share a single key by chance is quadratic in the corpus size.
SHARED_KEYS = 8
# Require one more shared key per this many keys that a similar set may be missing. With a few boilerplate lines,
# long texts can share any fixed number of keys, but not a fixed fraction of their prefixes.
LACKED_PER_SHARED_KEY = 4
BLOCK_SHINGLES = 2**19
OVERLAP_COLUMNS = 4096


def jaccard_join(
    documents: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns one row per integer id: ``n_shingles``, ``component_id`` (the smallest id in its connected component)
    and ``n_links`` (the number of directly linked documents). The threshold is inclusive. Counting links requires
    comparing all pairs in a cluster of distinct near-duplicates. With ``count_links=False``, ``n_links`` is omitted
    and already connected members of a large cluster are not compared; the components are the same.

    Texts are split on ASCII whitespace, A-Z is lowercased, and nothing is truncated. A text shorter than ``n_words``
    words forms a single shingle; a null or blank text has no shingles and is never linked. Rows with a null id are
    dropped. Rows are deduplicated by id, keeping the text with the lowest hash. Other columns are ignored, and empty
    input returns an empty result.
    """
    components = _cluster_documents(
        documents, n_words, threshold, id_col, text_col, count_links
    )
    result = components.select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`jaccard_join` component, preserving all columns.

    At most one row is kept per id. Rows with a null id cannot be linked and are all kept.
    """
    components = _cluster_documents(
        documents, n_words, threshold, id_col, text_col, count_links=False
    )
    key_col = temp_column_name(documents)
    canonical_keys = components.filter("id = component_id").select(
        F.array("id", "text_hash").alias(key_col)
    )
    keyed = documents.withColumn(
        key_col,
        F.array(column(id_col).cast("long"), F.xxhash64(text_or_empty(text_col))),
    )
    deduplicated = (
        keyed.dropDuplicates([key_col])
        .join(canonical_keys, key_col, "semi")
        .drop(key_col)
    )
    return deduplicated.union(documents.filter(column(id_col).isNull()))


def _cluster_documents(
    documents: DataFrame,
    n_words: int,
    threshold: float,
    id_col: str,
    text_col: str,
    count_links: bool,
) -> DataFrame:
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n_words must be positive, and threshold above 0 and at most 1"
        )
    spark = documents.sparkSession
    similarity = JaccardThreshold(Fraction(threshold).limit_denominator(10**6))
    texts = documents.select(
        column(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")
    )
    texts = texts.filter("id IS NOT NULL").withColumn("text_hash", F.xxhash64("text"))

    with scratch_tables(spark) as stage:
        partitioned_texts = spread(texts)
        get_encoder = shipped(spark, ShingleEncoder.of(partitioned_texts, n_words))
        doc_metadata, shared_postings = _build_inverted_index(
            _compute_signatures(partitioned_texts, get_encoder, similarity), stage
        )
        blocking_exprs = {
            "min_shared": similarity.min_shared,
            "stratum": "int(log2(size))",
            "load": f"size / {BLOCK_SHINGLES}",
        }
        nodes = doc_metadata.filter("id = node").withColumns(
            {name: F.expr(expr) for name, expr in blocking_exprs.items()}
        )
        blocks = stage(tiles.assign_blocks(nodes, shared_postings, stage))
        _, candidate_texts = split_by_bloom_filter(texts, blocks, ["id"], stage)

        def find_links(
            block_assignments: DataFrame, block_pairs: DataFrame
        ) -> DataFrame:
            with scratch_tables(spark) as temp_stage:
                items = temp_stage(
                    _join_texts(
                        tiles.filter_paired_items(block_assignments, block_pairs),
                        candidate_texts,
                    )
                )
                return stage(
                    tiles.compare_tiles(
                        block_pairs,
                        items,
                        similarity.compare,
                        temp_stage,
                        partial(_to_shingle_sets, get_encoder),
                    )
                )

        links = []
        if not count_links and not blocks.filter("hub IS NOT NULL").isEmpty():
            *links, blocks = tiles.link_hot_keys(
                blocks, shared_postings, find_links, stage
            )
        links.append(
            find_links(
                blocks,
                stage(
                    tiles.pair_blocks(
                        blocks, shared_postings, stage, "size", similarity.reach
                    )
                ),
            )
        )
        components = tiles.assign_components(
            doc_metadata, reduce(DataFrame.union, links), stage
        )
        return checkpoint(
            components.select("id", "text_hash", "size", "component_id", "n_links")
        )


def _compute_signatures(
    texts: DataFrame, order: Callable[[], ShingleEncoder], similarity: JaccardThreshold
) -> DataFrame:
    """Replace each text with the ``size``, ``digest``, ``prefix`` and ``group`` of its shingle set."""

    @F.arrow_udf("size long, digest long, prefix array<long>")
    def signature(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                similarity.signatures(list(order().sets(chunk)))
                for _, chunk in iter_text_chunks(batch)
            ]
        )

    return (
        expand_struct(texts, signature("text"))
        .drop("text")
        .withColumn("group", F.xxhash64("size", "prefix"))
    )


def _build_inverted_index(
    signatures: DataFrame, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return one metadata row per id, and the postings that groups share. Staged prefixes are freed once indexed."""
    with scratch_tables(signatures.sparkSession) as temp_stage:
        signatures = temp_stage(signatures)
        min_signature = F.min(F.struct("text_hash", "size", "group", "digest")).alias(
            "first"
        )
        doc_metadata = temp_stage(
            signatures.groupBy("id").agg(min_signature).select("id", "first.*")
        )
        doc_metadata = stage(_assign_nodes(doc_metadata, temp_stage))
        groups = _aggregate_groups(signatures, temp_stage)
        postings = groups.select(
            "group", "several", F.posexplode("prefix").alias("position", "key")
        )
        return doc_metadata, stage(tiles.find_shared_postings(postings, temp_stage))


def _aggregate_groups(signatures: DataFrame, stage: Stage) -> DataFrame:
    """Return each group's ``prefix`` and whether it has ``several`` distinct sets. Singletons skip the shuffle."""
    singletons, duplicates = split_duplicate_keys(signatures, ["group"], stage)
    grouped = duplicates.groupBy("group", "prefix").agg(
        (F.min("digest") != F.max("digest")).alias("several")
    )
    return singletons.select("group", "prefix", F.lit(False).alias("several")).union(
        stage(grouped)
    )


def _join_texts(items: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each item to its ``text``."""
    joined = items.join(texts.dropDuplicates(["id", "text_hash"]), ["id", "text_hash"])
    return joined.select("block", "travels", "node", "copies", "group", "text")


def _to_shingle_sets(order: Callable[[], ShingleEncoder], block: pa.Table) -> pa.Table:
    """Replace each text in a block with its full set of ``shingles``."""
    sets = [
        keys
        for _, chunk in iter_text_chunks(block["text"].combine_chunks())
        for keys in order().sets(chunk)
    ]
    return block.drop_columns("text").append_column(
        "shingles", _sets_to_list_array(sets)
    )


def _assign_nodes(doc_metadata: DataFrame, stage: Stage) -> DataFrame:
    """Map documents with identical sets to one ``node``, their smallest id, and count them in ``copies``."""
    by_shingle_set = doc_metadata.filter("size > 0").groupBy("group", "digest")
    nodes = by_shingle_set.agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    joined = doc_metadata.join(stage(nodes), ["group", "digest"], "left")
    return joined.withColumns(
        {"node": F.coalesce("node", "id"), "copies": F.coalesce("copies", F.lit(1))}
    )


@dataclass(frozen=True)
class JaccardThreshold:
    """Candidate filters and exact verification for a Jaccard ``threshold``, all in integer arithmetic."""

    threshold: Fraction

    def may_lack(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum number of a set's keys that can be missing from a similar set."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // denominator

    def extension(self, size: np.ndarray) -> np.ndarray:
        """Return k such that a prefix holds the first k keys shared with a similar set, or all of them if fewer."""
        return SHARED_KEYS + self.may_lack(size) // LACKED_PER_SHARED_KEY

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum number of missing keys plus the prefix extension, capped at the set size."""
        return np.minimum(self.may_lack(size) + self.extension(size), size)

    @property
    def min_shared(self) -> str:
        """SQL expression for the minimum prefix overlap between a set of this ``size`` and a similar set."""
        min_similar_size = f"(size - {self._may_lack_sql('size')})"
        return f"least({self._extension_sql(min_similar_size)}, {min_similar_size})"

    @property
    def reach(self) -> str:
        """SQL expression for the maximum size of a similar set whose first shared keys include the one at ``position``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        min_missing = f"greatest(position + 1 - {self._extension_sql('size')}, 0)"
        return (
            f"(size - {min_missing}) * {numerator + denominator} DIV {numerator} - size"
        )

    def _may_lack_sql(self, size: str) -> str:
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"({size} * {denominator - numerator} DIV {denominator})"

    def _extension_sql(self, size: str) -> str:
        return (
            f"({SHARED_KEYS} + {self._may_lack_sql(size)} DIV {LACKED_PER_SHARED_KEY})"
        )

    def signatures(self, sets: Sequence[np.ndarray]) -> pa.StructArray:
        """Return the size, digest and prefix of each set."""
        sizes = np.array([len(keys) for keys in sets])
        hash_cumsum = lengths_to_offsets(
            mix64(np.concatenate(sets).view(np.uint64)).view(np.int64)
        )
        prefixes = _sets_to_list_array(
            [keys[:length] for keys, length in zip(sets, self.prefix_length(sizes))]
        )
        digests = np.diff(hash_cumsum[lengths_to_offsets(sizes)])
        return pa.StructArray.from_arrays(
            [sizes, digests, prefixes], ["size", "digest", "prefix"]
        )

    def compare(self, left_block: pa.Table, right_block: pa.Table) -> np.ndarray:
        """Filter the group pairs of two blocks by size and prefix, then verify the remaining document pairs."""
        numerator, denominator = self.threshold.as_integer_ratio()
        left = _ShingleBlock(left_block)
        right = _ShingleBlock(right_block)
        left_sizes = left.sizes[left.leaders]
        right_sizes = right.sizes[right.leaders]
        prefixes = left.heads(
            left.leaders, self.prefix_length(left_sizes)
        ), right.heads(right.leaders, self.prefix_length(right_sizes))
        min_size = np.minimum.outer(left_sizes, right_sizes)
        min_overlap = -(
            -numerator * np.maximum.outer(left_sizes, right_sizes) // denominator
        )
        is_candidate = (min_size >= min_overlap) & (
            _intersection_sizes(*prefixes)
            >= np.minimum(min_overlap, self.extension(min_size))
        )

        is_match = is_candidate[np.ix_(left.group, right.group)]
        rows = np.flatnonzero(is_match.any(axis=1))
        columns = np.flatnonzero(is_match.any(axis=0))
        left_sizes = left.sizes[rows]
        right_sizes = right.sizes[columns]
        overlap = _intersection_sizes(
            left.heads(rows, left_sizes), right.heads(columns, right_sizes)
        )
        is_match[np.ix_(rows, columns)] &= denominator * overlap >= numerator * (
            np.add.outer(left_sizes, right_sizes) - overlap
        )
        return is_match


class _ShingleBlock:
    """A block's shingle sets. ``group`` holds each set's group index, and ``leaders`` one representative per group."""

    def __init__(self, members: pa.Table) -> None:
        self.keys, self.offsets = flatten_list_array(
            members["shingles"].combine_chunks()
        )
        self.sizes = np.diff(self.offsets)
        _, self.leaders, self.group = np.unique(
            members["group"].to_numpy(), return_index=True, return_inverse=True
        )

    def heads(
        self, indices: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated prefixes of the sets at ``indices``, along with their ``lengths``."""
        return self.keys[ranges(self.offsets[indices], lengths)], lengths


def _intersection_sizes(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Compute the pairwise intersection sizes of the left and right sets as a product of indicator matrices."""
    unique_keys = [
        sorted_keys[run_start_mask(sorted_keys)]
        for sorted_keys in (np.sort(left[0]), np.sort(right[0]))
    ]
    vocabulary = np.intersect1d(*unique_keys, assume_unique=True)
    counts = np.zeros((len(left[1]), len(right[1])), np.int64)
    if not len(vocabulary):
        return counts
    for a, b in zip(
        _iter_indicator_matrices(*left, vocabulary),
        _iter_indicator_matrices(*right, vocabulary),
    ):
        counts += (a @ b.T).astype(np.int64)
    return counts


def _iter_indicator_matrices(
    keys: np.ndarray, lengths: np.ndarray, vocabulary: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-by-vocabulary indicator matrix in chunks of at most ``OVERLAP_COLUMNS`` columns."""
    vocab_indices = np.searchsorted(vocabulary[:-1], keys)
    chunk_ids = np.where(
        vocabulary[vocab_indices] == keys, vocab_indices // OVERLAP_COLUMNS, -1
    )
    set_indices = np.repeat(np.arange(len(lengths)), lengths)
    for chunk_id, start in enumerate(range(0, len(vocabulary), OVERLAP_COLUMNS)):
        matrix = np.zeros(
            (len(lengths), min(OVERLAP_COLUMNS, len(vocabulary) - start)), np.float32
        )
        in_chunk = chunk_ids == chunk_id
        matrix[set_indices[in_chunk], vocab_indices[in_chunk] - start] = 1
        yield matrix


def _sets_to_list_array(sets: Sequence[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets([len(keys) for keys in sets]), np.concatenate(sets)
    )
