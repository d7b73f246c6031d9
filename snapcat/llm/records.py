"""Token ids as files of length-delimited binary records, with an offset index for shuffled reads.

A record is: length of the content (8 bytes), masked checksum of those 8 bytes (4), the content, masked checksum of the
content (4).  The checksum is CRC-32; masking rotates it by 15 bits and adds a constant, so that a checksum stored in
checked data does no harm.  The content is: 1 if the document has an id (1 byte), the id (8), bytes of a token id (1),
and the token ids.  All numbers are little-endian.  Beside each file, ``<file>.index`` has the place of every record as 8 bytes.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcat.llm.tokens import SLICE_BYTES, encoder, tokenizer_path
from snapcat.llm.words import text_slices
from snapcat.llm.work import read_table, release_memory, saved
from snapcat.sinks.fs import fresh_dir, mkdirs

_DOCUMENT = "<?qB"


def masked_checksum(data: bytes) -> bytes:
    value = zlib.crc32(data)
    return struct.pack("<I", ((value >> 15 | value << 17) + 0xA282EAD8) & 0xFFFFFFFF)


def framed(content: bytes) -> bytes:
    head = struct.pack("<Q", len(content))
    return b"".join((head, masked_checksum(head), content, masked_checksum(content)))


def read_record(stream) -> bytes | None:
    """Next record's content, or None at the end; a damaged record is an error."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or masked_checksum(head[:8]) != head[8:]:
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    content, check = stream.read(size), stream.read(4)
    if len(content) < size or masked_checksum(content) != check:
        raise ValueError("damaged record content")
    return content


def write_token_records(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = 0,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts and write them in ascending order of id; returns the list of files.

    Each task writes files of its own under a new name; only those of tasks that ended well are in the list, which is saved
    beside them, so a repeated task does no harm.  ``folder`` is one that executors share and that Arrow's file systems can
    open.  A null text is an empty one, which has just the end id; a null id comes first; rows with one id are in the order of their
    texts.  Returns ``part``, ``path``, ``records`` and ``tokens``, in the order of ``part``; no rows give no files.
    """
    path = tokenizer_path(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]):
        part, store, at, tokens, places = TaskContext.get().partitionId(), None, 0, 0, []
        for batch in batches:
            for rows, texts in text_slices(batch, "text", SLICE_BYTES) if batch.num_rows else ():
                if store is None:
                    system, base = arrow_fs.FileSystem.from_uri(folder)
                    name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.records"
                    store = system.open_output_stream(f"{base}/{name}")
                    ids = encoder(path)
                    end = np.array([end_id], ids.dtype).tobytes()
                for key, own in zip(rows.column(0).to_pylist(), ids.encode_bytes(texts), strict=True):
                    record = framed(struct.pack(_DOCUMENT, key is not None, key or 0, ids.dtype.itemsize) + own + end)
                    store.write(record)
                    places.append(at)
                    at += len(record)
                    tokens += len(own) // ids.dtype.itemsize + 1
        if store is not None:
            store.close()
            with system.open_output_stream(f"{base}/{name}.index") as index:
                index.write(np.array(places, "<i8").tobytes())
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [f"{folder}/{name}"],
                                              "records": [len(places)], "tokens": [tokens]})
        release_memory()

    mkdirs(docs.sparkSession, folder)
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    return saved(ordered.mapInArrow(write, "part int, path string, records bigint, tokens bigint"), "record-files")


def read_token_records(files: DataFrame) -> DataFrame:
    """Read listed files back: ``id``, ``start`` (token ids in all records before it), ``n_tokens`` and ``ids``.

    ``ids`` has four bytes for each token id.  Every checksum is verified.
    """
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.withColumn("start", F.coalesce(before, F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row in batch.to_pylist():
                system, name = arrow_fs.FileSystem.from_uri(row["path"])
                start, out, size = row["start"], [], 0
                with system.open_input_stream(name, buffer_size=1 << 20) as stream:
                    while (content := read_record(stream)) is not None:
                        known, key, width = struct.unpack_from(_DOCUMENT, content)
                        ids = np.frombuffer(content, f"<u{width}", offset=struct.calcsize(_DOCUMENT)).astype("<u4")
                        out.append((key if known else None, start, len(ids), ids.tobytes()))
                        start, size = start + len(ids), size + ids.nbytes
                        if size > 1 << 22:
                            yield _batch(out)
                            out, size = [], 0
                if out:
                    yield _batch(out)
        release_memory()

    return (placed.select("path", "start").repartition("path")
            .mapInArrow(read, "id bigint, start bigint, n_tokens bigint, ids binary"))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()),
                                        strict=True)], ["id", "start", "n_tokens", "ids"])


def read_one(path: str, number: int) -> bytes:
    """Content of one record of a file, found through its index."""
    system, name = arrow_fs.FileSystem.from_uri(path)
    with system.open_input_file(f"{name}.index") as index:
        index.seek(8 * number)
        place = int(np.frombuffer(index.read(8), "<i8")[0])
    with system.open_input_file(name) as stream:
        stream.seek(place)
        return read_record(stream)


def document_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all ``documents`` as binary records and report each document from the files."""
    files = write_token_records(read_table(spark, tables_dir, "documents"), fresh_dir(spark, "token-records"))
    return read_token_records(files).select(F.col("id").alias("doc_id"), "start", "n_tokens",
                                            F.crc32("ids").alias("ids_crc32"))
