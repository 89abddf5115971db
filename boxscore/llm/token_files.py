"""Binary token files: documents as Simple-8b coded token ids in ``doc_id`` order.

A file is a sequence of frames, each with some whole documents: a header of
five unsigned 64-bit counts (documents, ids, words, blocks, escaped values),
then the document ids, their lengths, the words, the escaped values and the
word offset of every block (unsigned 32-bit).  Readers need memory for one
frame only.  A task writes a file under a name of its own and returns it as a
manifest row; only files in the committed manifest count, so repeated or lost
tasks leave no trace in the result.
"""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxscore.llm import simple8b
from boxscore.llm.tables import id_and_text, limit_batches, read_documents, tokenizer_file, written
from boxscore.llm.wordpieces import encoder, slices
from boxscore.sources.storage import new_folder

MANIFEST = "file string, part long, docs long, tokens long"
TOKENS = "doc_id long, start long, ids binary"


def _open_folder(uri: str):
    """File system and path of a folder given as a plain path or a URI, for executors."""
    from pyarrow import fs

    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", uri))
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def frame_bytes(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One frame with the given documents, whose ids follow one another."""
    words, offsets, escaped = simple8b.encode(ids)
    counts = [len(lengths), len(ids), len(words), len(offsets), len(escaped)]
    parts = [np.array(counts, "<u8"), doc_ids.astype("<i8"), lengths.astype("<u8"), words.astype("<u8"), escaped.astype("<u8"), offsets.astype("<u4")]
    return b"".join(p.tobytes() for p in parts)


def read_frames(stream):
    """(document ids, lengths, token ids) of every frame in an open binary stream."""
    while head := stream.read(40):
        docs, n, words, blocks, escaped = np.frombuffer(head, "<u8").astype(int).tolist()
        get = lambda count, kind: np.frombuffer(stream.read(count * int(kind[2])), kind)
        doc_ids, lengths, coded, extra = get(docs, "<i8"), get(docs, "<u8"), get(words, "<u8"), get(escaped, "<u8")
        yield doc_ids, lengths.astype(np.int64), simple8b.decode(coded, get(blocks, "<u4"), extra, n).astype("<u4")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Encode every whole text, append ``end_id`` and write token files; return their manifest.

    Files hold ascending ranges of ``doc_id`` in the order of ``part``.  A null
    or empty text gives a document with the end id alone.  Rows without a
    ``doc_id`` cannot be addressed in the files and are refused with an error.
    """

    def write(batches):
        from pyspark import TaskContext

        fs, path = _open_folder(folder)
        part = TaskContext.get().partitionId()
        name, out, n_docs, n_tokens = f"{part:06d}-{uuid.uuid4().hex}.tokens", None, 0, 0
        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_numpy(), batch.column("text")
            for a, b in slices(texts):
                ids, lengths = encoder(vocabulary).encode(texts[a:b], end_id)
                if out is None:
                    fs.create_dir(path, recursive=True)
                    out = fs.open_output_stream(f"{path}/{name}")
                out.write(frame_bytes(doc_ids[a:b], lengths, ids))
                n_docs, n_tokens = n_docs + b - a, n_tokens + len(ids)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "part": [part], "docs": [n_docs], "tokens": [n_tokens]})

    limit_batches(docs.sparkSession)
    rows = id_and_text(docs).withColumn(
        "doc_id", F.coalesce("doc_id", F.raise_error(F.lit("a document without doc_id")).cast("long"))
    )
    return written(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Documents of the manifest's files: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """

    def read(batches):
        fs, path = _open_folder(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                with fs.open_input_stream(f"{path}/{name}") as stream:
                    for doc_ids, lengths, ids in read_frames(stream):
                        ends = np.cumsum(lengths)
                        cut = np.append(0, ends * 4).astype(np.int32)
                        data = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(cut), pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(start + ends - lengths), data], ["doc_id", "start", "ids"])
                        start += int(ends[-1])

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
    return files.repartition(max(1, manifest.count())).mapInArrow(read, TOKENS)


def token_file_index(spark, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document.

    ``doc_id, start, n_tokens, ids_crc32``: where the document begins in the
    token stream, its length with the end id, and the checksum of its ids.
    """
    at = new_folder(spark, "tokens")
    manifest = write_token_files(read_documents(spark, folder), at, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(manifest, at).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
