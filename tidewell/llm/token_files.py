"""Read and write token ids as flat binary files that training jobs can memory-map.

    <path>/shards/<name>.bin   token ids of consecutive documents, as uint16 or uint32
    <path>/shards/<name>.idx   each document's token offset, then the total token count, as uint64
    <path>/shards/<name>.ids   document ids, as int64
    <path>/manifest/           Parquet, one row per shard: its name, sizes and `base`

All integers are little-endian. A shard's `base` is the total token count of all preceding shards,
so `base + offset` is a document's global offset. Each task attempt writes to a unique file name,
and only shards listed in the manifest are read, so partial output from a lost executor is ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidewell.llm.arrays import to_binary_array, slice_by_size
from tidewell.llm.corpus import select_id_and_text, compute_shard_count
from tidewell.llm.tokenizer import TokenizerFile
from tidewell.operators.ordered import sum_before, with_running
from tidewell.storage.files import Location
from tidewell.storage.scratch import materialize

SHARD_BYTES = 32 * 2**20

_SHARD_SCHEMA = (
    "shard_no INT, name STRING, id_bytes INT, n_documents BIGINT, n_tokens BIGINT"
)
_TOKENS_PER_BATCH = 2**20


def write_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each full `text`, append `end_id`, and write the token ids ordered by `doc_id`.

    `path` must be a directory accessible to both Spark and PyArrow on every executor, with no
    existing manifest. Each shard covers about `shard_bytes` of text. A null or empty text produces
    only `end_id`. Rows with duplicate ids are all written, ordered by text. Rows with a null id
    come first and have no entry in the `.ids` file. Other columns are ignored, and empty input
    produces no shards.
    """
    if not 0 <= end_id < 2**32:
        raise ValueError("The end id must be an unsigned 32-bit integer.")
    spark = documents.sparkSession
    if Location(spark, f"{path}/manifest").exists():
        raise FileExistsError(f"{path} already holds token files")
    shards_uri = Location(spark, f"{path}/shards").uri()
    id_bytes = 2 if max(end_id, *tokenizer.load().get_vocab().values()) < 2**16 else 4

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = tokenizer.encode(batches)
        first = next(encoded, None)
        if first is None:
            return
        shard_no = TaskContext.get().partitionId()
        n_documents = 0
        n_tokens = 0
        name = f"{shard_no:07d}-{uuid4().hex}"
        fs, root = FileSystem.from_uri(shards_uri)
        fs.create_dir(root)
        with (
            fs.open_output_stream(f"{root}/{name}.bin") as tokens_file,
            fs.open_output_stream(f"{root}/{name}.idx") as offsets_file,
            fs.open_output_stream(f"{root}/{name}.ids") as doc_ids_file,
        ):
            offsets_file.write(np.zeros(1, "<u8"))
            for batch, ids in chain([first], encoded):
                sizes = ids.value_lengths().to_numpy().astype(np.int64)
                flat_ids = ids.flatten().to_numpy().astype(f"<u{id_bytes}")
                tokens_file.write(np.insert(flat_ids, np.cumsum(sizes), end_id))
                offsets_file.write((n_tokens + np.cumsum(sizes + 1)).astype("<u8"))
                doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
                n_documents += len(batch)
                n_tokens += len(flat_ids) + len(batch)
        yield pa.record_batch(
            {
                "shard_no": pa.array([shard_no], pa.int32()),
                "name": [name],
                "id_bytes": pa.array([id_bytes], pa.int32()),
                "n_documents": [n_documents],
                "n_tokens": [n_tokens],
            }
        )

    texts = select_id_and_text(documents)
    partitioned = texts.repartitionByRange(
        compute_shard_count(texts, shard_bytes), "doc_id"
    )
    shards = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shard, _SHARD_SCHEMA
    )
    manifest = with_running(
        materialize(shards), [], ["shard_no"], base=sum_before("n_tokens")
    )
    manifest.write.parquet(f"{path}/manifest")


@dataclass(frozen=True)
class Shard:
    """One shard's arrays. Document `n` has the token ids `tokens[offsets[n] : offsets[n + 1]]`."""

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: pa.Array

    @classmethod
    def open(cls, shards_uri: str, name: str, id_bytes: int) -> "Shard":
        """Memory-map a shard's files, or read them into memory if the filesystem is not local."""
        fs, root = FileSystem.from_uri(shards_uri)
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )

        def read_array(suffix: str, dtype: str) -> np.ndarray:
            with open_file(f"{root}/{name}.{suffix}") as file:
                return np.frombuffer(file.read_buffer() or b"", dtype)

        offsets = read_array("idx", "<u8")
        non_null_ids = read_array("ids", "<i8")
        nulls = pa.nulls(len(offsets) - 1 - len(non_null_ids), pa.int64())
        doc_ids = pa.concat_arrays([nulls, pa.array(non_null_ids)])
        return cls(read_array("bin", f"<u{id_bytes}"), offsets, doc_ids)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the token files under `path` and return one row per document.

    The columns are `doc_id`, `start` (global token offset), `n_tokens` and `ids`. `ids` contains
    the token ids, including the end id, as little-endian uint32 regardless of the stored width.
    """
    shards_uri = Location(spark, f"{path}/shards").uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = Shard.open(shards_uri, entry["name"], entry["id_bytes"])
            offsets = shard.offsets.astype(np.int64)
            if not len(shard.tokens) == offsets[-1] == entry["n_tokens"]:
                raise ValueError(
                    f"The shard {entry['name']} does not match its manifest."
                )
            for row_slice in slice_by_size(np.diff(offsets), _TOKENS_PER_BATCH):
                batch_offsets = offsets[row_slice.start : row_slice.stop + 1]
                ids = shard.tokens[batch_offsets[0] : batch_offsets[-1]].astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[row_slice],
                        "start": entry["base"] + batch_offsets[:-1],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": to_binary_array(ids, batch_offsets - batch_offsets[0]),
                    }
                )

    manifest = spark.read.schema(f"{_SHARD_SCHEMA}, base BIGINT").parquet(
        f"{path}/manifest"
    )
    partitioned_by_shard = manifest.repartitionById(
        max(1, manifest.count()), "shard_no"
    )
    return partitioned_by_shard.mapInArrow(
        read_shards, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )
