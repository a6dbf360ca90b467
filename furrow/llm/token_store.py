"""Store token ids in raw binary shards, with constant-time lookup by document id.

A store is a folder of little-endian files:

- `tokens-N.bin`: raw token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Documents are sorted by
  ascending id across the shards, so a trainer can memory-map them as one stream.
- `index-N.hash`: a minimal perfect hash function for index partition N, assigned by the CRC-32 of the document id.
- `index-N.slots`: the document id fingerprint and token location for each hash slot.
- `catalog`: the same locations as a Parquet table, for listing the documents.
- `manifest.json`: the file counts and the token id dtype. It is written last and marks the store as complete.

Tasks access the folder through PyArrow, so it can be on a shared mount, HDFS or an object store.
"""

import json
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, desc, expr, octet_length, row_number

from furrow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    iter_run_bounds,
    splitmix64,
    slice_by_text_bytes,
)
from furrow.llm.perfect_hash import PerfectHash
from furrow.llm.tokenizing import TextEncoder
from furrow.sources.files import Location
from furrow.workspace import releasing_shuffles

TEXT_BYTES_PER_SHARD = 32 << 20
KEYS_PER_INDEX_PARTITION = 1 << 20

_TOKENS_PER_READ = 1 << 21
# Maps Hadoop URI schemes to their PyArrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CATALOG_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("n_tokens", "<i4"),
        ("shard", "<i4"),
    ]
)


def write_token_store(
    documents: DataFrame,
    path: str,
    encoder: TextEncoder,
    shard_bytes: int = TEXT_BYTES_PER_SHARD,
    keys_per_part: int = KEYS_PER_INDEX_PARTITION,
) -> "TokenStore":
    """Tokenize each full `text` and store it by integer `doc_id` in a new or empty folder.

    A null or empty text encodes to just the end-of-text token. Rows with a null id are dropped, and duplicate ids
    keep the lexicographically greatest text. Other columns are ignored, and empty input gives an empty store. Each
    file is renamed into place when complete and is identical on every attempt, so tasks are safe to retry.
    """
    spark = documents.sparkSession
    folder = Location(spark, path)
    if folder.names():
        raise FileExistsError(
            f"Not writing a token store into {path}, which is not empty."
        )
    texts = documents.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "nvl(text, '') AS text"
    )
    count, text_bytes = texts.agg(F.count("*"), F.sum(octet_length("text"))).first()
    min_partitions = max(1, min(count, spark.sparkContext.defaultParallelism))
    files = _StoreFiles(
        folder.qualified(),
        id_type="<u2" if encoder.greatest_id < 2**16 else "<u4",
        n_shards=max(min_partitions, math.ceil((text_bytes or 0) / shard_bytes)),
        n_parts=max(min_partitions, math.ceil(count / keys_per_part)),
    )
    is_first = (
        row_number().over(Window.partitionBy("doc_id").orderBy(desc("text"))) == 1
    )
    deduplicated = (
        texts.repartitionByRange(files.n_shards, "doc_id")
        .withColumn("first", is_first)
        .filter("first")
    )
    ordered = deduplicated.drop("first").sortWithinPartitions("doc_id")
    with releasing_shuffles(spark):
        ordered.mapInArrow(
            partial(files.write_shard, encoder), _CATALOG_SCHEMA
        ).write.parquet(f"{path}/catalog")
    _write_index(spark.read.schema(_CATALOG_SCHEMA).parquet(f"{path}/catalog"), files)
    manifest = {
        name: value for name, value in asdict(files).items() if name != "folder"
    }
    (folder / "manifest.json").create_text(json.dumps(manifest))
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a fully written token store."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Location(spark, path)
        self._catalog = spark.read.schema(_CATALOG_SCHEMA).parquet(f"{path}/catalog")
        self._files = _StoreFiles(
            folder.qualified(), **json.loads((folder / "manifest.json").read_text())
        )
        self._hash_function = lru_cache(maxsize=256)(self._files.hash_function)

    def keys(self) -> DataFrame:
        """Return the `doc_id` of every stored document."""
        return self._catalog.select("doc_id")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each `doc_id` in the index and read its tokens. Null and unknown ids are skipped.

        The result has `doc_id`, `start` (the global token offset), `n_tokens` and `ids` as
        little-endian unsigned 32-bit integers.
        """
        files = self._files
        lookup_keys = keys.filter("doc_id IS NOT NULL").selectExpr(
            "bigint(doc_id) AS doc_id"
        )
        by_part = lookup_keys.withColumn("part", files.part_column()).repartition(
            files.n_parts, "part"
        )
        locations = by_part.sortWithinPartitions("part").mapInArrow(
            files.locate, f"{_CATALOG_SCHEMA}, start long"
        )
        by_shard = locations.repartitionById(
            files.n_shards, "shard"
        ).sortWithinPartitions("start")
        return by_shard.mapInArrow(
            files.read_tokens, "doc_id long, start long, n_tokens long, ids binary"
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found, with one slot read, one token read and no Spark job."""
        files = self._files
        key = np.array([doc_id], np.int64)
        part = zlib.crc32(str(doc_id).encode()) % files.n_parts
        if (slot_idx := self._hash_function(part).slots(key)[0]) < 0:
            return None
        with files.open(f"index-{part:06d}.slots") as slots:
            slot = _read_array(slots, _SLOT_DTYPE, slot_idx, 1)[0]
        if slot["fingerprint"] != splitmix64(key)[0]:
            return None
        with files.open(f"tokens-{slot['shard']:06d}.bin") as shard:
            return _read_array(
                shard, np.dtype(files.id_type), slot["offset"], slot["n_tokens"]
            )


@dataclass(frozen=True)
class _StoreFiles:
    """A store's file layout and the I/O operations that Spark tasks run on it."""

    folder: str
    id_type: str
    n_shards: int
    n_parts: int

    def part_column(self) -> Column:
        return crc32(col("doc_id").cast("string")) % self.n_parts

    def open(self, name: str) -> pa.NativeFile:
        file_system, folder = self._file_system()
        return file_system.open_input_file(f"{folder}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        file_system, folder = self._file_system()
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.draft"
        stream = file_system.open_output_stream(temp_path)
        try:
            with stream:
                yield stream
        except BaseException:
            file_system.delete_file(temp_path)
            raise
        file_system.move(temp_path, f"{folder}/{name}")

    def hash_function(self, part: int) -> PerfectHash:
        with self.open(f"index-{part:06d}.hash") as stream:
            return PerfectHash.from_bytes(stream.read())

    def write_shard(
        self, encoder: TextEncoder, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with self.create(f"tokens-{shard:06d}.bin") as stream:
            for batch in slice_by_text_bytes(batches):
                ids, offsets = encoder.encode(batch["text"])
                stream.write(ids.astype(self.id_type))
                shards = np.full(len(batch), shard, np.int32)
                columns = [
                    batch["doc_id"],
                    shards,
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "offset", "n_tokens"]
                )
                tokens_written += len(ids)

    def write_index_part(self, part: pa.Table, locations: pa.Table) -> pa.Table:
        part_id = part["part"][0].as_py()
        keys = locations["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(keys)
        slots = np.empty(len(keys), _SLOT_DTYPE)
        slot_idx = perfect_hash.slots(keys)
        # The fingerprint is a bijection, so an unknown id can never match a stored one.
        slots["fingerprint"][slot_idx] = splitmix64(keys)
        for name in _SLOT_DTYPE.names[1:]:
            slots[name][slot_idx] = locations[name].to_numpy()
        for suffix, data in (
            ("hash", perfect_hash.to_bytes()),
            ("slots", slots.tobytes()),
        ):
            with self.create(f"index-{part_id:06d}.{suffix}") as stream:
                stream.write(data)
        return part

    def locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=1)
        def load_index_part(part: int) -> tuple[PerfectHash, np.ndarray]:
            with self.open(f"index-{part:06d}.slots") as stream:
                return self.hash_function(part), np.frombuffer(
                    stream.read(), _SLOT_DTYPE
                )

        for batch in batches:
            parts = batch["part"].to_numpy()
            all_keys = batch["doc_id"].to_numpy()
            for start, end in iter_run_bounds(parts):
                perfect_hash, slots = load_index_part(parts[start])
                slot_idx = perfect_hash.slots(all_keys[start:end])
                keys, entries = (
                    all_keys[start:end][slot_idx >= 0],
                    slots[slot_idx[slot_idx >= 0]],
                )
                matched = entries["fingerprint"] == splitmix64(keys)
                columns = {
                    name: entries[name][matched]
                    for name in ("shard", "offset", "n_tokens", "start")
                }
                yield pa.record_batch(
                    {
                        "doc_id": keys[matched],
                        **columns,
                        "n_tokens": columns["n_tokens"].astype(int),
                    }
                )

    def read_tokens(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Read each document's token ids, coalescing reads of adjacent documents."""
        for batch in batches:
            shards, offsets, sizes = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            prefix_sums = lengths_to_offsets(sizes)
            for start, end in iter_run_bounds(
                shards, prefix_sums[:-1] // _TOKENS_PER_READ
            ):
                bounds = prefix_sums[start : end + 1] - prefix_sums[start]
                shard_offsets = offsets[start:end]
                ids = np.empty(bounds[-1], "<u4")
                with self.open(f"tokens-{shards[start]:06d}.bin") as shard:
                    for run_start, run_end in iter_run_bounds(
                        shard_offsets - bounds[:-1]
                    ):
                        chunk = ids[bounds[run_start] : bounds[run_end]]
                        chunk[:] = _read_array(
                            shard,
                            np.dtype(self.id_type),
                            shard_offsets[run_start],
                            len(chunk),
                        )
                documents = batch.slice(start, end - start).select(
                    ["doc_id", "start", "n_tokens"]
                )
                yield documents.append_column("ids", to_binary_array(ids, bounds))

    def _file_system(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(_to_arrow_uri(self.folder))


def _to_arrow_uri(hadoop_path: str) -> str:
    """Convert a fully qualified Hadoop path to a URI or local path for PyArrow. Hadoop paths are not URL-encoded."""
    scheme, _, rest = hadoop_path.partition(":")
    return (
        rest
        if scheme == "file"
        else f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _write_index(catalog: DataFrame, files: _StoreFiles) -> None:
    shard_sizes = catalog.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    bases = shard_sizes.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("base"),
    )
    locations = catalog.join(bases, "shard").withColumns(
        {"start": expr("base + offset"), "part": files.part_column()}
    )
    parts = catalog.sparkSession.range(files.n_parts).toDF("part")
    grouped = parts.groupBy("part").cogroup(locations.groupBy("part"))
    grouped.applyInArrow(
        lambda part, rows: files.write_index_part(part, rows), "part long"
    ).count()


def _read_array(
    stream: pa.NativeFile, dtype: np.dtype, offset: int, count: int
) -> np.ndarray:
    data = stream.read_at(int(count) * dtype.itemsize, int(offset) * dtype.itemsize)
    return np.frombuffer(data, dtype, count)
