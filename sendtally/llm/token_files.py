"""Store token ids in Arrow IPC files as fixed-length sequences that a trainer can memory-map.

Each row is one sequence: ``input_ids`` and ``attention_mask`` as fixed-size lists, and the ``doc_ids``
and ``doc_ends`` of the documents that end in it. All record batches in a file except the last have
the same number of rows, so the file footer gives random access to any sequence. Documents can span
sequences but not files; the last sequence in a file is padded and masked.

Every task attempt writes to unique file names. A file only becomes part of the dataset when Spark
commits the Parquet manifest, so files from lost or speculative tasks are never read.
"""

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from sendtally.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    slice_batches,
    map_batches,
)
from sendtally.llm.encoding import Encoder, shared_encoder
from sendtally.llm.frames import doc_id, materialize, text_or_empty
from sendtally.operators.keyed import sum_preceding
from sendtally.sources.files import Folder

_MANIFEST_NAME = "manifest"
_MANIFEST_SCHEMA = (
    "task int, part int, file string, n_documents long, n_tokens long, n_sequences long"
)


@dataclass(frozen=True)
class TokenLayout:
    """Token file layout. ``end_id`` is appended to every document and pads a file's last sequence."""

    end_id: int
    sequence_length: int = 2048
    batch_sequences: int = 256
    file_tokens: int = 1 << 27

    def __post_init__(self) -> None:
        if (
            self.end_id < 0
            or min(self.sequence_length, self.batch_sequences, self.file_tokens) < 1
        ):
            raise ValueError(
                "Sizes must be positive, and the end id must not be negative"
            )


class _EncodedChunk(NamedTuple):
    """A chunk of token ids, with the ids and exclusive end offsets of the documents that end in it."""

    ids: np.ndarray
    doc_ids: pa.Array
    ends: np.ndarray


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, layout: TokenLayout
) -> None:
    """Encode every text and write the token ids to a new ``folder``, in ascending ``doc_id`` order.

    The folder must be on a file system that both Spark and Arrow can access. A null or empty text
    produces only the end id, and a long text spans as many sequences as needed. Every row is written:
    null document ids sort first, and ties are broken by a hash of the text. Other columns are
    ignored. Empty input produces a dataset with no token files.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.holds(_MANIFEST_NAME):
        raise FileExistsError(f"{folder} already holds token files")
    location = target.absolute_path
    tokenizer_definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        chunks = _encode_batches(
            batches, shared_encoder(tokenizer_definition.value), layout.end_id
        )
        for part, first_chunk in enumerate(chunks):
            file_name = f"part-{partition_id:05d}-{part:04d}-{uuid.uuid4().hex}.arrow"
            counts = _write_file(
                location, file_name, itertools.chain([first_chunk], chunks), layout
            )
            file_key = {
                "task": pa.array([partition_id], pa.int32()),
                "part": pa.array([part], pa.int32()),
            }
            yield pa.record_batch(
                file_key | {"file": [file_name]} | {k: [n] for k, n in counts.items()}
            )

    # Duplicate rows are interchangeable, so they can be split by source partition to avoid skew.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    texts = docs.select(doc_id(), text_or_empty(), spark_partition_id().alias("origin"))
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    manifest = materialize(map_batches(sorted_texts, write_partition, _MANIFEST_SCHEMA))
    # There is only one row per file, so these running totals can be computed in a single task.
    offset_cols = {
        name: sum_preceding(col(count_col), [], ["task", "part"])
        for name, count_col in (
            ("first_token", "n_tokens"),
            ("first_sequence", "n_sequences"),
        )
    }
    manifest.withColumns(offset_cols).drop("task", "part").write.parquet(
        f"{location}/{_MANIFEST_NAME}"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per written document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds its token ids,
    including the end id, as little-endian unsigned 32-bit integers.
    """
    location = Folder(spark, folder).absolute_path

    def read_partition(batches: Batches) -> Batches:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with _open(f"{location}/{entry['file']}") as source:
                yield from _reassemble_documents(
                    pa.ipc.open_file(source), entry["first_token"]
                )

    manifest = spark.read.parquet(f"{location}/{_MANIFEST_NAME}").select(
        "file", "first_token"
    )
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        repartitioned,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenSequences:
    """Random access to the sequences in a folder, for a training loop. Does not require Spark.

    Local files are memory-mapped, and the returned arrays are zero-copy views of the mapping.
    """

    def __init__(self, folder: str):
        fs, path = _resolve_file_system(f"{folder}/{_MANIFEST_NAME}")
        manifest = pq.read_table(path, filesystem=fs).sort_by("first_sequence")
        self._files = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._firsts = manifest["first_sequence"].to_numpy()
        self._length = int(manifest["n_sequences"].to_numpy().sum())

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and its attention mask, which is false for padding."""
        index = range(self._length)[index]
        file_index = np.searchsorted(self._firsts, index, "right") - 1
        with _open(self._files[file_index]) as source:
            reader = pa.ipc.open_file(source)
            rows_per_batch = int(reader.schema.metadata[b"batch_sequences"])
            batch_index, row = divmod(
                index - int(self._firsts[file_index]), rows_per_batch
            )
            batch = reader.get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _resolve_file_system(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style path (unescaped, ``s3a`` for S3) to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(?:(\w+):(//[^/]*)?)?(.*)", location
    ).groups("")
    if not scheme:
        return pyarrow.fs.LocalFileSystem(), str(Path(path).absolute())
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{authority}{quote(path)}")


def _open(location: str) -> pa.NativeFile:
    fs, path = _resolve_file_system(location)
    is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else fs.open_input_file(path)


def _encode_batches(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[_EncodedChunk]:
    dtype = np.uint16 if max(encoder.highest_id, end_id) < 1 << 16 else np.uint32
    for batch in slice_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        terminated_ids = np.insert(ids.astype(dtype, copy=False), offsets[1:], end_id)
        yield _EncodedChunk(
            terminated_ids, batch["doc_id"], offsets[1:] + np.arange(1, len(offsets))
        )


def _write_file(
    folder: str, file_name: str, chunks: Iterable[_EncodedChunk], layout: TokenLayout
) -> dict:
    """Write chunks until they are exhausted or the file is full, and return the counts written."""
    counts = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}

    def take_until_full() -> Iterator[_EncodedChunk]:
        for chunk in chunks:
            counts["n_documents"] += len(chunk.ends)
            counts["n_tokens"] += len(chunk.ids)
            yield chunk
            if counts["n_tokens"] >= layout.file_tokens:
                return

    fs, path = _resolve_file_system(folder)
    fs.create_dir(path)
    rechunked = _rechunk(
        take_until_full(), layout.sequence_length * layout.batch_sequences
    )
    batches = (_to_sequence_batch(chunk, layout) for chunk in rechunked)
    first_batch = next(batches)
    schema = first_batch.schema.with_metadata(
        {"batch_sequences": str(layout.batch_sequences)}
    )
    with fs.open_output_stream(f"{path}/{file_name}") as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for batch in itertools.chain([first_batch], batches):
            writer.write_batch(batch)
            counts["n_sequences"] += len(batch)
    return counts


def _rechunk(
    chunks: Iterable[_EncodedChunk], chunk_size: int
) -> Iterator[_EncodedChunk]:
    """Regroup token ids into chunks of ``chunk_size``; the last chunk may be shorter."""
    remainder = None
    for ids, doc_ids, ends in chunks:
        if remainder is not None:
            ends = np.concatenate([remainder.ends, ends + len(remainder.ids)])
            doc_ids = pa.concat_arrays([remainder.doc_ids, doc_ids])
            ids = np.concatenate([remainder.ids, ids])
        while len(ids) >= chunk_size:
            n_complete = np.searchsorted(ends, chunk_size, "right")
            yield _EncodedChunk(
                ids[:chunk_size], doc_ids[:n_complete], ends[:n_complete]
            )
            ids = ids[chunk_size:]
            doc_ids = doc_ids[n_complete:]
            ends = ends[n_complete:] - chunk_size
        remainder = _EncodedChunk(ids, doc_ids, ends)
    if remainder is not None and len(remainder.ids):
        yield remainder


def _to_sequence_batch(chunk: _EncodedChunk, layout: TokenLayout) -> pa.RecordBatch:
    length = layout.sequence_length
    padded = np.pad(
        chunk.ids, (0, -len(chunk.ids) % length), constant_values=layout.end_id
    )
    mask = np.arange(len(padded), dtype=np.int32) < len(chunk.ids)
    row_offsets = np.searchsorted(
        chunk.ends, np.arange(0, len(padded) + 1, length), "right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "doc_ids": to_list_array(chunk.doc_ids, row_offsets),
            "doc_ends": to_list_array(
                ((chunk.ends - 1) % length + 1).astype(np.int32), row_offsets
            ),
        }
    )


def _reassemble_documents(reader: pa.ipc.RecordBatchFileReader, start: int) -> Batches:
    """Reassemble a file's documents from the sequences that they span."""
    pending = np.empty(0, "<u4")
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        rows = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
        ends = (
            rows * batch["input_ids"].type.list_size
            + batch["doc_ends"].flatten().to_numpy()
        )
        offsets = np.concatenate([[0], ends + len(pending)])
        ids = np.concatenate(
            [pending, batch["input_ids"].flatten().to_numpy()], dtype="<u4"
        )
        packed_ids = to_binary_array(ids, offsets)
        columns = [
            batch["doc_ids"].flatten(),
            start + offsets[:-1],
            np.diff(offsets),
            packed_ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
        pending = ids[offsets[-1] :]
        start = start + offsets[-1]
