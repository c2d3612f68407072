"""Token ids on disk, each in as few bits as the vocabulary needs.

A file holds the ids of consecutive documents:

- ids in blocks of ``BLOCK_IDS``; bit k of id i of a block is its bit
  ``i * width + k``, so a whole block unpacks with numpy;
- the byte offset of each block, for random access;
- per document its doc_id, whether it has one, and its number of ids;
- a footer: width, number of ids, blocks and documents, and a magic number.

All numbers are little-endian. Files are listed in a manifest with the number
of ids in the files before, which gives every document its place in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.common import scratch_path, stored
from churnscope.llm.files import open_read, write_new
from churnscope.llm.tokens import encoder

BLOCK_IDS = 1 << 16
_FOOTER = np.dtype([("width", "<i8"), ("ids", "<i8"), ("blocks", "<i8"), ("docs", "<i8"), ("magic", "S8")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("named", "<i8"), ("ids", "<i8")])
_MAGIC = b"BITTOKEN"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as consecutive ``width``-bit numbers, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = (ids[:, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8), bitorder="little").tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count).astype("<u4")
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little").reshape(count, width)
    return bits.astype(np.uint32) @ (np.uint32(1) << np.arange(width, dtype=np.uint32))


class _Writer:
    """Collects ids and writes them block by block."""

    def __init__(self, stream, width: int):
        self.stream, self.width, self.ids = stream, width, 0
        self._held, self._waiting, self._offsets, self._documents = [], 0, [], []

    def add(self, ids: np.ndarray, documents: np.ndarray) -> None:
        self._held.append(ids)
        self._documents.append(documents)
        self._waiting += len(ids)
        self.ids += len(ids)
        if self._waiting >= BLOCK_IDS:
            self._write(self._waiting - self._waiting % BLOCK_IDS)

    def _write(self, count: int) -> None:
        held = np.concatenate(self._held) if self._held else np.zeros(0, np.uint32)
        for start in range(0, count, BLOCK_IDS):
            self._offsets.append(self.stream.tell())
            self.stream.write(pack(held[start: min(count, start + BLOCK_IDS)], self.width))
        self._held, self._waiting = [held[count:]], self._waiting - count

    def close(self) -> None:
        self._write(self._waiting)
        documents = np.concatenate(self._documents) if self._documents else np.zeros(0, _DOCUMENT)
        self.stream.write(np.array(self._offsets, "<i8").tobytes() + documents.tobytes())
        self.stream.write(np.array([(self.width, self.ids, len(self._offsets), len(documents), _MAGIC)],
                                   _FOOTER).tobytes())
        self.stream.close()


class TokenFile:
    """Random access to one file."""

    def __init__(self, uri: str):
        self._file = open_read(uri)
        size = self._file.size()
        footer = np.frombuffer(self._file.read_at(_FOOTER.itemsize, size - _FOOTER.itemsize), _FOOTER)[0]
        if footer["magic"] != _MAGIC:
            raise ValueError(f"{uri} is not a complete token file")
        self.width, self.ids = int(footer["width"]), int(footer["ids"])
        blocks, docs = int(footer["blocks"]), int(footer["docs"])
        index = size - _FOOTER.itemsize - docs * _DOCUMENT.itemsize
        self.documents = np.frombuffer(self._file.read_at(docs * _DOCUMENT.itemsize, index), _DOCUMENT)
        self._end = index - 8 * blocks
        self._offsets = np.append(np.frombuffer(self._file.read_at(8 * blocks, self._end), "<i8"), self._end)

    def read(self, start: int, count: int) -> np.ndarray:
        """Ids ``start`` to ``start + count`` of the file."""
        if not count:
            return np.zeros(0, "<u4")
        first, last = start // BLOCK_IDS, (start + count - 1) // BLOCK_IDS
        found = []
        for block in range(first, last + 1):
            lo, hi = int(self._offsets[block]), int(self._offsets[block + 1])
            found.append(unpack(self._file.read_at(hi - lo, lo), self.width,
                                min(BLOCK_IDS, self.ids - block * BLOCK_IDS)))
        return np.concatenate(found)[start - first * BLOCK_IDS:][:count]


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write their ids in ascending doc_id order.

    Each document ends with ``end_id``; a null text counts as empty. Equal
    doc_ids stay together and null ones come first. Returns the manifest, one
    row per file: uri, part, ids, start (ids in the files before). An empty
    table has an empty manifest.
    """
    folder = folder or scratch_path(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, writer, uri = encoder(vocabulary), None, None
        width = max(words.vocabulary - 1, end_id).bit_length()
        for batch in batches:
            named = np.asarray(batch.column(0).is_valid())
            doc_ids = batch.column(0).fill_null(0).to_numpy()
            for row, ids, offsets in words.encode(batch.column(1)):
                if writer is None:
                    uri, stream = write_new(folder, ".tokens")
                    writer = _Writer(stream, width)
                documents = np.zeros(len(offsets) - 1, _DOCUMENT)
                rows = slice(row, row + len(documents))
                documents["doc_id"], documents["named"] = doc_ids[rows], named[rows]
                documents["ids"] = np.diff(offsets) + 1
                writer.add(np.insert(ids, offsets[1:], end_id), documents)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"uri": uri, "part": TaskContext.get().partitionId(), "ids": writer.ids}])

    order = ["doc_id", F.xxhash64("text")]
    files = stored(docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(write, "uri string, part long, ids long"), "token-manifest")
    # One row per file, so one task can add them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """The documents in token files: doc_id, start (ids before it), n_tokens, ids (unsigned 32-bit little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                source = TokenFile(uri)
                documents = source.documents
                edges = np.concatenate(([0], np.cumsum(documents["ids"])))
                row = 0
                while row < len(documents):
                    end = max(row + 1, int(np.searchsorted(edges, edges[row] + 16 * BLOCK_IDS, "right")) - 1)
                    data = source.read(int(edges[row]), int(edges[end] - edges[row])).tobytes()
                    cuts = (4 * (edges[row: end + 1] - edges[row])).tolist()
                    part = documents[row:end]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part["doc_id"], mask=part["named"] == 0), pa.array(base + edges[row:end]),
                         pa.array(part["ids"]), pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
                    row = end

    files = manifest.select("uri", "start").repartition("uri")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
