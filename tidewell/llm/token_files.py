"""Store token ids as Arrow files of fixed-length sequences, which a trainer can memory-map for random access.

Documents are range-partitioned and sorted, and each task packs its partition into one *shard*: an Arrow IPC file, whose
footer gives random access to its batches. Each row of a batch is one sequence:

- ``input_ids``, a fixed-size list of the narrowest unsigned integers that hold the vocabulary;
- ``attention_mask``, a fixed-size list that is false on the padding at the end of a shard;
- ``document_start``, a fixed-size list that is true on the first token of each document;
- ``doc_ids``, the ids of the documents that start in the sequence.

The Parquet table ``manifest`` lists the shards. Spark commits it, and each task attempt writes to a unique file name,
so files left by failed or speculative attempts are never read.
"""

import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    length,
    make_valid_utf8,
    monotonically_increasing_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tidewell.llm.arrays import lengths_to_offsets
from tidewell.llm.text import BATCH_BYTES, pieces, text_bytes
from tidewell.llm.tokenizing import encode, token_widths
from tidewell.llm.workers import cache_per_worker
from tidewell.sources.folders import Folder

SEQUENCES_PER_BATCH = 256

_MANIFEST_SCHEMA = (
    "shard long, file string, n_documents long, n_tokens long, n_sequences long"
)
_DIGEST_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
)

# (token ids, document-start mask, document ids) for a chunk of documents.
_TokenChunk = tuple[np.ndarray, np.ndarray, list]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    order: Sequence[Column | str] = ("doc_id",),
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids in ascending ``order`` to a new shared folder.

    A null text is treated as empty and yields only the end id. Long texts span multiple sequences without truncation.
    Invalid UTF-8 is replaced and duplicate rows are kept. Nulls sort first, and ties are broken by a hash of the text.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    if sequence_length < 1 or not 0 <= end_id < 1 << 32:
        raise ValueError(
            "Sequences need a length, and the end id must fit 32 unsigned bits"
        )
    get_encoder = cache_per_worker(
        spark, _build_encoder, Path(tokenizer_file).read_bytes()
    )
    root = folder.absolute()

    def encode_batches(
        batches: Iterable[pa.RecordBatch], id_dtype: np.dtype
    ) -> Iterator[_TokenChunk]:
        _, tokenizer, widths, cache = get_encoder()
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for texts in pieces(batch["text"], 2 * BATCH_BYTES):
                ids, offsets = encode(texts, tokenizer, widths, cache)
                ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
                start_mask = np.zeros(len(ids), bool)
                start_mask[offsets[:-1] + np.arange(len(texts))] = True
                yield ids, start_mask, [next(doc_ids) for _ in texts]

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_dtype = np.min_scalar_type(max(get_encoder()[0], end_id))
        packed = _pack_batches(
            encode_batches(batches, id_dtype), sequence_length, id_dtype
        )
        first_batch = next(packed, None)
        if first_batch is not None:
            yield _write_shard(
                chain([first_batch], packed),
                first_batch.schema,
                root,
                TaskContext.get().partitionId(),
            )

    sort_keys = [f"key_{i}" for i in range(len(order) + 1)]
    text = text_bytes(make_valid_utf8("text"))
    keyed_df = docs.select(
        col("doc_id").cast("long"), text, *order, xxhash64(text)
    ).toDF("doc_id", "text", *sort_keys)
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    folder.create()
    sorted_df.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{folder.path}/manifest"
    )


def stored_order() -> list[Column]:
    """Return sort keys for ``order`` that preserve the row order of input files produced by a sorted write."""
    file_name = input_file_name()
    return [
        length(file_name),
        file_name,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read all shards and return each document's offset and checksum for integrity checks.

    The columns are ``doc_id``; ``start``, the document's global token offset; ``n_tokens``, including the end id; and
    ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers.
    """
    folder = Folder(spark, path)
    root = folder.absolute()
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder.pattern}/manifest")
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            filesystem, shard_path = _resolve_filesystem(f"{root}/{shard['file']}")
            with filesystem.open_input_file(shard_path) as file:
                yield from _iter_shard_digests(pa.ipc.open_file(file), shard["before"])

    shards = manifest.select("file", token_offset.alias("before")).repartition(
        max(manifest.count(), 1)
    )
    return shards.mapInArrow(
        read_shards, ", ".join(f"{name} long" for name in _DIGEST_SCHEMA.names)
    )


class Sequences:
    """A map-style dataset over the sequences in an output folder, for a trainer's data loader. Does not require Spark.

    Each item is a single-row batch. On a mounted file system, reads are zero-copy from the memory-mapped file.
    """

    def __init__(self, path: str):
        self._files, self._root = _resolve_filesystem(str(path))
        manifest = pq.read_table(
            f"{self._root}/manifest", filesystem=self._files
        ).sort_by("shard")
        self._names = manifest["file"].to_pylist()
        self._bounds = lengths_to_offsets(manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, number: int) -> pa.RecordBatch:
        number = range(len(self))[number]
        shard_index = np.searchsorted(self._bounds, number, "right") - 1
        batch_index, row_index = divmod(
            number - self._bounds[shard_index], SEQUENCES_PER_BATCH
        )
        with self._files.open_input_file(
            f"{self._root}/{self._names[shard_index]}"
        ) as file:
            return pa.ipc.open_file(file).get_batch(batch_index).slice(row_index, 1)


def _build_encoder(vocabulary: bytes) -> tuple[int, Tokenizer, np.ndarray | None, dict]:
    """Load a tokenizer and return (max token id, tokenizer, token widths, empty cache for ``encode``)."""
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return max(tokenizer.get_vocab().values()), tokenizer, token_widths(tokenizer), {}


def _pack_batches(
    chunks: Iterable[_TokenChunk], sequence_length: int, id_dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Pack token chunks into full batches, followed by a partial batch for any remainder."""
    ids = np.zeros(0, id_dtype)
    start_mask = np.zeros(0, bool)
    doc_ids = []
    batch_tokens = sequence_length * SEQUENCES_PER_BATCH
    for chunk in chunks:
        ids = np.concatenate([ids, chunk[0]])
        start_mask = np.concatenate([start_mask, chunk[1]])
        doc_ids = doc_ids + chunk[2]
        while len(ids) >= batch_tokens:
            n_docs = np.count_nonzero(start_mask[:batch_tokens])
            yield _to_record_batch(
                ids[:batch_tokens],
                start_mask[:batch_tokens],
                doc_ids[:n_docs],
                sequence_length,
            )
            ids = ids[batch_tokens:]
            start_mask = start_mask[batch_tokens:]
            doc_ids = doc_ids[n_docs:]
    if len(ids):
        yield _to_record_batch(ids, start_mask, doc_ids, sequence_length)


def _to_record_batch(
    ids: np.ndarray, start_mask: np.ndarray, doc_ids: list, sequence_length: int
) -> pa.RecordBatch:
    padding = -len(ids) % sequence_length
    flat_columns = {
        "input_ids": ids,
        "attention_mask": np.ones(len(ids), bool),
        "document_start": start_mask,
    }
    list_columns = {
        name: pa.FixedSizeListArray.from_arrays(
            np.pad(values, (0, padding)), sequence_length
        )
        for name, values in flat_columns.items()
    }
    doc_offsets = np.searchsorted(
        np.flatnonzero(start_mask),
        np.arange(0, len(ids) + padding + 1, sequence_length),
    )
    return pa.record_batch(
        {
            **list_columns,
            "doc_ids": pa.ListArray.from_arrays(
                doc_offsets, pa.array(doc_ids, pa.int64())
            ),
        }
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, root: str, shard_id: int
) -> pa.RecordBatch:
    """Write one shard and return its manifest entry."""
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}.arrow"
    entry = {
        "shard": shard_id,
        "file": file_name,
        "n_documents": 0,
        "n_tokens": 0,
        "n_sequences": 0,
    }
    filesystem, shard_path = _resolve_filesystem(f"{root}/{file_name}")
    with filesystem.open_output_stream(shard_path) as stream, pa.ipc.new_file(
        stream, schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
            entry["n_documents"] += len(batch["doc_ids"].values)
            entry["n_tokens"] += batch["attention_mask"].values.true_count
            entry["n_sequences"] += len(batch)
    return pa.RecordBatch.from_pylist([entry])


def _iter_shard_digests(
    reader: pa.RecordBatchFileReader, token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's document digests batch by batch. The last document of a batch may continue in the next."""
    digests = []
    for batch_index in range(reader.num_record_batches):
        batch = reader.get_batch(batch_index)
        ids = (
            batch["input_ids"]
            .flatten()
            .to_numpy()[: batch["attention_mask"].flatten().true_count]
            .astype("<u4")
        )
        starts = np.flatnonzero(
            batch["document_start"].flatten().to_numpy(zero_copy_only=False)
        ).tolist()
        if digests:
            continuation = ids[: starts[0] if starts else len(ids)]
            digests[-1]["n_tokens"] += len(continuation)
            digests[-1]["ids_crc32"] = zlib.crc32(
                continuation, digests[-1]["ids_crc32"]
            )
        for doc_id, (start, end) in zip(
            batch["doc_ids"].flatten().to_pylist(), pairwise([*starts, len(ids)])
        ):
            digests.append(
                dict(
                    zip(
                        _DIGEST_SCHEMA.names,
                        (
                            doc_id,
                            token_offset + start,
                            end - start,
                            zlib.crc32(ids[start:end]),
                        ),
                    )
                )
            )
        yield pa.RecordBatch.from_pylist(digests[:-1], _DIGEST_SCHEMA)
        digests = digests[-1:]
        token_offset = token_offset + len(ids)
    yield pa.RecordBatch.from_pylist(digests, _DIGEST_SCHEMA)


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return pyarrow.fs.LocalFileSystem(use_mmap=True), path.removeprefix(
            "file://"
        ).removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )
