"""Write a corpus as binary token shards, pre-shuffled into training order.

Documents are tokenized, terminated with the end token and concatenated in id order into one stream, which is split
into fixed-length sequences. A keyed permutation assigns each sequence a *slot*, its position in training order, without
a sort on random numbers or a lookup table. Shard n holds the n-th range of slots at a fixed stride and with no header,
so a trainer reads the files sequentially and can resume at any step with one seek.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tauline.llm.arrays import GOLDEN_GAMMA, mix64, iter_rows, iter_text_chunks
from tauline.llm.frames import column
from tauline.llm.pieces import ENCODE_CHUNK_BYTES, PieceModel, PieceTokenizer
from tauline.plans.materialize import scratch_tables
from tauline.sources.storage import StorageConfig, qualify_path

FEISTEL_ROUNDS = 8
# Shards are written in this many sequential batches (waves), so shuffle files hold only part of the tokens at a time.
N_WAVES = 4
LAYOUT_FILE = "layout.json"
FRAGMENT_SCHEMA = "shard int, slot long, start long, ids binary"
INDEX_SCHEMA = "slot long, sequence_no long, shard long, byte_offset long, n_tokens long, sha256 string"


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. Token ids are unsigned little-endian integers of ``id_bytes`` bytes."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    id_bytes: int
    end_id: int
    key: int

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def n_shards(self) -> int:
        return math.ceil(self.n_sequences / self.sequences_per_shard)


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indices`` through a pseudorandom permutation of ``range(size)`` determined only by ``key``.

    A Feistel network permutes the range up to the next power of four. It is reapplied to out-of-range results until
    they are in range (cycle-walking; Black and Rogaway 2002), which takes at most four iterations on average.
    """
    half_bits = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = mix64(
        mix64(np.array([key % 2**64], np.uint64))
        + GOLDEN_GAMMA * np.arange(FEISTEL_ROUNDS, dtype=np.uint64)
    )
    slots = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def write_training_shards(
    documents: DataFrame,
    tokenizer: PieceTokenizer,
    output: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write the shards, a Parquet ``index`` and finally ``layout.json`` to a new or empty ``output`` directory.

    Returns the index, with one row per sequence: its ``slot``, its ``sequence_no`` in the stream, its ``shard`` and
    ``byte_offset``, its ``n_tokens`` and the ``sha256`` of its bytes. Only the last sequence is padded, with end tokens.

    The output depends on the rows and the key, not on the input partitioning: null ids sort first, and ties on id are
    broken by text hash. Rows are not deduplicated, and long texts span as many sequences as needed. Null and empty
    texts are skipped, other columns are ignored, and empty input produces no shards. Each shard is written to a
    temporary file and renamed on completion, so task retries are idempotent.
    """
    if min(sequence_length, sequences_per_shard) < 1:
        raise ValueError("sequence_length and sequences_per_shard must be positive")
    spark = documents.sparkSession
    id_bytes = 2 if tokenizer.n_ids <= 2**16 else 4
    storage = StorageConfig.of(spark)
    output = qualify_path(spark, output)
    filesystem, directory = storage.locate(output)
    if filesystem.get_file_info(fs.FileSelector(directory, allow_not_found=True)):
        raise FileExistsError(f"{output} is not empty")
    filesystem.create_dir(directory)

    texts = documents.select(
        column(id_col).alias("id"), column(text_col).alias("text")
    ).filter("text != ''")
    texts = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_texts = texts.repartitionByRange(
        "id", "text_hash", "origin"
    ).sortWithinPartitions("id", "text_hash")
    tokenize = partial(_iter_token_runs, tokenizer.model, sequence_length, id_bytes)
    with scratch_tables(spark) as stage:
        runs = sorted_texts.select("text").mapInArrow(
            tokenize, "start long, n_tokens long, ids binary"
        )
        runs = stage(runs.withColumn("part", F.spark_partition_id()))
        partition_sizes = dict(sorted(runs.groupBy("part").sum("n_tokens").collect()))
        part_starts = dict(
            zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
        )
        n_sequences = math.ceil(sum(partition_sizes.values()) / sequence_length)
        layout = ShardLayout(
            n_sequences,
            sequence_length,
            sequences_per_shard,
            id_bytes,
            tokenizer.end_id,
            key,
        )

        wave_size = max(math.ceil(layout.n_shards / N_WAVES), 1)
        for first_shard in range(0, max(layout.n_shards, 1), wave_size):
            split_runs = partial(
                _split_runs_into_fragments,
                layout,
                part_starts,
                range(first_shard, first_shard + wave_size),
            )
            fragments = runs.select("part", "start", "ids").mapInArrow(
                split_runs, FRAGMENT_SCHEMA
            )
            shards = fragments.repartitionById(
                wave_size, F.col("shard") - first_shard
            ).sortWithinPartitions("slot", "start")
            index_df = shards.mapInArrow(
                partial(_write_shards, layout, storage, output), INDEX_SCHEMA
            )
            index_df.write.parquet(f"{output}/index", mode="append")
    with filesystem.open_output_stream(f"{directory}/{LAYOUT_FILE}") as stream:
        stream.write(json.dumps(asdict(layout)).encode())
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{output}/index")


def read_sequences(
    output: str, first_slot: int = 0, storage: StorageConfig = StorageConfig()
) -> Iterator[np.ndarray]:
    """Yield each sequence's token ids in training order, starting at ``first_slot``.

    Intended for trainers; does not require a Spark session.
    """
    filesystem, directory = storage.locate(output)
    with filesystem.open_input_stream(f"{directory}/{LAYOUT_FILE}") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    if first_slot >= layout.n_sequences:
        return
    first_shard, n_skipped = divmod(first_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.n_shards):
        with filesystem.open_input_file(_shard_path(directory, shard)) as stream:
            stream.seek(n_skipped * layout.stride if shard == first_shard else 0)
            while sequence := stream.read(layout.stride):
                yield np.frombuffer(sequence, f"<u{layout.id_bytes}")


def _iter_token_runs(
    model: Callable[[], PieceModel],
    run_length: int,
    id_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition into runs of at most ``run_length`` token ids, each with its offset in the partition."""
    piece_model, position = model(), 0
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"], ENCODE_CHUNK_BYTES):
            ids, offsets = piece_model.encode(texts)
            tokens = np.insert(ids, offsets[1:], piece_model.end_id).astype(
                f"<u{id_bytes}"
            )
            starts = np.arange(0, len(tokens), run_length)
            runs = [tokens[start : start + run_length].tobytes() for start in starts]
            n_tokens = np.diff(starts, append=len(tokens))
            yield pa.record_batch(
                {"start": position + starts, "n_tokens": n_tokens, "ids": runs}
            )
            position += len(tokens)


def _split_runs_into_fragments(
    layout: ShardLayout,
    part_starts: dict[int, int],
    shards: range,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split runs at sequence boundaries, and keep the fragments whose slots belong to the given shards."""
    for batch in batches:
        starts, fragments = [], []
        for partition_id, start, ids in iter_rows([batch]):
            start += part_starts[partition_id]
            n_free = layout.sequence_length - start % layout.sequence_length
            for offset, fragment in (
                (start, ids[: n_free * layout.id_bytes]),
                (start + n_free, ids[n_free * layout.id_bytes :]),
            ):
                if fragment:
                    starts.append(offset)
                    fragments.append(fragment)
        slot = permute(
            np.array(starts) // layout.sequence_length, layout.n_sequences, layout.key
        )
        shard = (slot // layout.sequences_per_shard).astype(np.int32)
        fragment_batch = pa.record_batch(
            {"shard": shard, "slot": slot, "start": starts, "ids": fragments}
        )
        yield fragment_batch.filter((shard >= shards.start) & (shard < shards.stop))


def _write_shards(
    layout: ShardLayout,
    storage: StorageConfig,
    output: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream sorted fragments to their shard files, and yield each shard's index rows."""
    filesystem, directory = storage.locate(output)
    padding = layout.end_id.to_bytes(layout.id_bytes, "little")
    for shard, fragments in groupby(iter_rows(batches), itemgetter(0)):
        index = []
        temp_path = f"{directory}/_unfinished-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, buffer_size=2**20) as stream:
            for slot, sequence in groupby(fragments, itemgetter(1)):
                _, _, starts, chunks = zip(*sequence)
                n_tokens = sum(map(len, chunks)) // layout.id_bytes
                data = b"".join(chunks) + padding * (layout.sequence_length - n_tokens)
                location = (
                    slot,
                    starts[0] // layout.sequence_length,
                    shard,
                    len(index) * layout.stride,
                )
                index.append((*location, n_tokens, hashlib.sha256(data).hexdigest()))
                stream.write(data)
        filesystem.move(temp_path, _shard_path(directory, shard))
        yield pa.record_batch(
            list(zip(*index)),
            ["slot", "sequence_no", "shard", "byte_offset", "n_tokens", "sha256"],
        )


def _shard_path(directory: str, shard: int) -> str:
    return f"{directory}/shard-{shard:08d}.bin"
