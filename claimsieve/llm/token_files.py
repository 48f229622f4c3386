"""Training data as Arrow files of equal-length token sequences.

Every range of documents becomes one pair of Arrow IPC files. `<name>.arrow`
holds record batches with two fixed-size-list columns: `ids`, and `mask`, which
is false for the padding after a file's last document. Token n of a file lies
in a batch and at a place that follow from n alone, so a reader maps the file
into memory and takes any stretch of tokens without copying or decoding.
`<name>-documents.arrow` says where each document starts.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.subwords import encoder
from claimsieve.llm.words import slices
from claimsieve.scratch import Scratch

FILES = "part int, path string, n_tokens long"


class TokenFileWriter:
    """Writes tokens and documents; `batch` is the number of sequences in a
    record batch."""

    def __init__(self, path: str, kind: np.dtype, length: int, batch: int = 256):
        self.files, at = pafs.FileSystem.from_uri(path)
        self.kind, self.length, self.batch = pa.from_numpy_dtype(kind), length, batch
        self.schema = pa.schema({"ids": pa.list_(self.kind, length), "mask": pa.list_(pa.bool_(), length)})
        self.documents_schema = pa.schema({"row": pa.int64(), "start": pa.int64(), "length": pa.int64()})
        self.sinks = [self.files.open_output_stream(at + end) for end in (".arrow", "-documents.arrow")]
        self.tokens = pa.ipc.new_file(self.sinks[0], self.schema)
        self.documents = pa.ipc.new_file(self.sinks[1], self.documents_schema)
        self.rest, self.n_tokens = np.zeros(0, kind), 0

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in (ids, mask)]
        self.tokens.write_batch(pa.record_batch(columns, schema=self.schema))

    def add(self, rows: list, ids: np.ndarray, bounds: np.ndarray) -> None:
        """Add documents by their row ids, all their tokens, and where each
        document's tokens start and the last one's end."""
        columns = [pa.array(rows, pa.int64()), pa.array(bounds[:-1] + self.n_tokens), pa.array(np.diff(bounds))]
        self.documents.write_batch(pa.record_batch(columns, schema=self.documents_schema))
        self.n_tokens += len(ids)
        ids = np.concatenate([self.rest, ids.astype(self.rest.dtype)])
        full = self.length * self.batch
        for at in range(0, len(ids) - full + 1, full):
            self._write(ids[at : at + full], full)
        self.rest = ids[len(ids) // full * full :]

    def close(self) -> None:
        if len(self.rest):
            padding = np.zeros(-len(self.rest) % self.length, self.rest.dtype)
            self._write(np.concatenate([self.rest, padding]), len(self.rest))
        for file in (self.tokens, self.documents, *self.sinks):
            file.close()


class TokenFile:
    """Random access to a written pair of files."""

    def __init__(self, path: str):
        files, at = pafs.FileSystem.from_uri(path)
        local = isinstance(files, pafs.LocalFileSystem)
        opened = [pa.memory_map(at + end) if local else files.open_input_file(at + end) for end in (".arrow", "-documents.arrow")]
        self.tokens, self.documents = map(pa.ipc.open_file, opened)
        self.length = self.tokens.schema.field("ids").type.list_size
        self.batch = self.tokens.get_batch(0).num_rows * self.length if self.tokens.num_record_batches else 1

    def read(self, start: int, length: int) -> Iterator[np.ndarray]:
        """The tokens from `start` on, as views into the file's batches."""
        while length > 0:
            number, at = divmod(start, self.batch)
            ids = self.tokens.get_batch(number).column("ids").flatten().to_numpy()[at : at + length]
            yield ids
            start, length = start + len(ids), length - len(ids)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048, row: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise whole documents in ascending `row` order, append `end_id` to
    each, and write them under `folder`, which every executor must reach.

    Returns a row per pair of files: part (their order), path and n_tokens. A
    task that runs twice writes under two names, and only the finished one is
    listed. A null text has the end id alone; null row ids come first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        kind = np.dtype(np.uint16 if encode.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        part, path, writer = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}", None
        for batch in slices(batches, text, 8 << 20):
            writer = writer or TokenFileWriter(path, kind, length)
            ids, bounds = encode.encode(batch.column(text))
            ids = np.insert(ids, bounds[1:], end_id)
            writer.add(batch.column(row).to_pylist(), ids, bounds + np.arange(len(bounds)))
        if writer:
            writer.close()
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([path]), pa.array([writer.n_tokens])], ["part", "path", "n_tokens"])

    spark = documents.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(folder)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(target)
    ordered = documents.select(F.col(row), F.col(text)).repartitionByRange(row).sortWithinPartitions(row)
    return Scratch(spark, "token-files").store(ordered.mapInArrow(write, FILES), "files")


def read_token_files(files: DataFrame, row: str = "doc_id") -> DataFrame:
    """Read every document back: `row`, start (tokens of all documents before
    it), n_tokens, and ids_crc32 over its ids as little-endian 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                file = TokenFile(path)
                for number in range(file.documents.num_record_batches):
                    documents = file.documents.get_batch(number)
                    sums = []
                    for start, length in zip(*(documents.column(c).to_pylist() for c in ("start", "length"))):
                        crc = 0
                        for ids in file.read(start, length):
                            crc = zlib.crc32(ids.astype("<u4"), crc)
                        sums.append(crc)
                    start = pa.array(documents.column("start").to_numpy() + before)
                    yield pa.record_batch(
                        [documents.column("row"), start, documents.column("length"), pa.array(sums, pa.int64())],
                        [row, "start", "n_tokens", "ids_crc32"],
                    )

    # One row per pair of files.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    schema = f"`{row}` long, start long, n_tokens long, ids_crc32 long"
    return placed.repartition(max(1, files.count())).mapInArrow(read, schema)
