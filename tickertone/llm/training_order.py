"""Write pre-shuffled token sequences that a trainer can read sequentially, without an index or a further shuffle."""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.ordering import with_shuffled_offsets, permute_column
from tickertone.llm.scratch import persist_table
from tickertone.llm.tokens import Vocabulary, tokenize
from tickertone.session import get_shuffle_partitions
from tickertone.sources import folders

MANIFEST_FILE = "manifest.json"

_INDEX_SCHEMA = "slot bigint, sequence bigint, shard bigint, byte_offset bigint, n_tokens bigint, crc32 bigint"


@dataclass(frozen=True)
class Manifest:
    """Dataset metadata that lets a reader locate any slot."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    id_bytes: int
    pad_id: int
    key: int

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def dtype(self) -> str:
        return f"<u{self.id_bytes}"


def write_training_order(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    *,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
    passes: int = 3,
) -> DataFrame:
    """Write shuffled sequences as `shard-N.bin`, and return (slot, sequence, shard, byte_offset, n_tokens, crc32).

    Documents are terminated with `end_id`, concatenated and split into fixed-length sequences; the last is padded
    with `end_id`. A Feistel permutation seeded by `key` assigns each sequence a slot, its position in training
    order. Each shard stores a range of slots as raw token ids at a fixed stride. The output depends only on the
    input rows and settings, so task retries are idempotent. The manifest is written last, and FileExistsError is
    raised if one already exists. Shards are written in `passes` passes to reduce peak shuffle disk usage.

    Null or empty text contributes only `end_id`. Every row is written, even if its `doc_id` is null or duplicated.
    Other columns are ignored. Empty input produces a manifest and no shards.
    """
    spark = docs.sparkSession
    folder = folders.qualify_path(spark, folder)
    if folders.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        raise FileExistsError(f"{folder} already holds training data")
    id_bytes = vocabulary.id_bytes()
    tokens = tokenize(docs.select("doc_id", "text"), vocabulary, id_bytes)
    with_counts = tokens.selectExpr("*", f"length(ids) div {id_bytes} AS n_ids")
    stream = with_shuffled_offsets(
        with_counts,
        "start",
        line=F.lit(0),
        length=F.col("n_ids"),
        identity=["doc_id", "ids"],
        seed=key,
    )
    n_tokens = stream.select(F.sum("n_ids")).first()[0] or 0
    manifest = Manifest(
        n_tokens, sequence_length, shard_sequences, id_bytes, vocabulary.end_id, key
    )

    def write_group(group_key: tuple, parts: pa.Table) -> pa.Table:
        return _write_shard(folder, manifest, group_key[0].as_py(), parts)

    parts = _split_into_sequence_parts(stream, manifest)
    passes = max(1, min(passes, manifest.n_shards))
    n_partitions = min(manifest.n_shards // passes + 1, get_shuffle_partitions(spark))
    pass_dfs = (
        parts.filter(f"shard % {passes} = {i}").repartitionByRange(
            n_partitions, "shard"
        )
        for i in range(passes)
    )
    index = reduce(
        DataFrame.union,
        (
            persist_table(df.groupBy("shard").applyInArrow(write_group, _INDEX_SCHEMA))
            for df in pass_dfs
        ),
    )
    _write_atomically(folder, MANIFEST_FILE, json.dumps(asdict(manifest)).encode())
    return index


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order. Resuming at `first_slot` takes one seek; all other reads are sequential."""
    file_system, path = _resolve_file_system(folder)
    with file_system.open_input_stream(f"{path}/{MANIFEST_FILE}") as file:
        manifest = Manifest(**json.loads(file.read()))
    for shard in range(first_slot // manifest.shard_sequences, manifest.n_shards):
        with file_system.open_input_file(f"{path}/{_shard_file_name(shard)}") as file:
            file.seek(
                min(
                    max(0, first_slot - shard * manifest.shard_sequences)
                    * manifest.stride,
                    file.size(),
                )
            )
            while record := file.read(manifest.stride):
                yield np.frombuffer(record, manifest.dtype)


def _split_into_sequence_parts(stream: DataFrame, manifest: Manifest) -> DataFrame:
    """Split documents at sequence boundaries into rows of (sequence, position, ids, slot, shard)."""
    length = manifest.sequence_length
    id_bytes = manifest.id_bytes
    begin = f"greatest(start, sequence * {length})"
    end = f"least(start + n_ids, (sequence + 1) * {length})"
    return (
        stream.selectExpr(
            "*",
            f"explode(sequence(start div {length}, (start + n_ids - 1) div {length})) AS sequence",
        )
        .selectExpr(
            "sequence",
            f"{begin} % {length} AS position",
            f"substring(ids, ({begin} - start) * {id_bytes} + 1, ({end} - {begin}) * {id_bytes}) AS ids",
        )
        .withColumn(
            "slot",
            permute_column(
                F.col("sequence"), F.lit(manifest.n_sequences), F.lit(manifest.key)
            ),
        )
        .selectExpr("*", f"slot div {manifest.shard_sequences} AS shard")
    )


def _write_shard(
    folder: str, manifest: Manifest, shard: int, parts: pa.Table
) -> pa.Table:
    first_slot = shard * manifest.shard_sequences
    n_rows = min(manifest.shard_sequences, manifest.n_sequences - first_slot)
    records = np.full(
        (n_rows, manifest.sequence_length), manifest.pad_id, manifest.dtype
    )
    sequences = np.zeros(n_rows, np.int64)
    n_tokens = np.zeros(n_rows, np.int64)
    rows = parts["slot"].to_numpy() - first_slot
    sequences[rows] = parts["sequence"].to_numpy()
    for row, position, packed_ids in zip(
        rows, parts["position"].to_numpy(), parts["ids"]
    ):
        ids = np.frombuffer(packed_ids.as_buffer(), manifest.dtype)
        records[row, position : position + len(ids)] = ids
        n_tokens[row] += len(ids)
    _write_atomically(folder, _shard_file_name(shard), records.tobytes())
    return pa.table(
        {
            "slot": first_slot + np.arange(n_rows),
            "sequence": sequences,
            "shard": np.full(n_rows, shard),
            "byte_offset": np.arange(n_rows) * manifest.stride,
            "n_tokens": n_tokens,
            "crc32": pa.array([zlib.crc32(record) for record in records], pa.int64()),
        }
    )


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    if folder.startswith("file:"):
        return FileSystem.from_uri("/" + folder.removeprefix("file:").lstrip("/"))
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_atomically(folder: str, name: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so a failed or duplicate task attempt never publishes a partial file."""
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        file.write(content)
    file_system.move(temp_path, f"{path}/{name}")
