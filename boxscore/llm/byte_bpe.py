"""Byte-level BPE by rank file: encoding in overlapping chunks, and decoding.

Long texts are cut into overlapping chunks, which are pre-tokenised in
parallel from arbitrary places.  Where a boundary in one chunk's tail is also
a boundary in the next one's head, both agree from there on; the text is cut
at the first such place and the pieces are encoded separately.  If a chunk
finds no common boundary, its whole text stays one piece.  Texts of one chunk
are encoded as they are.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxscore.llm.tables import id_and_text, limit_batches, read_documents, tokenizer_file, written

#: Where texts are split before merging: contractions, then letters, digits and other signs, each
#: with a space before, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _encoding(path: str, pattern: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_ranks(path), special_tokens={})


def boundaries(text: str, pattern: str) -> list[int]:
    """Ends of pre-tokens that do not end in white space and cannot depend on what follows ``text``."""
    import regex

    ends = (m.end() for m in regex.compile(pattern).finditer(text))
    return [e for e in ends if e <= len(text) - 4 and not text[e - 1].isspace()]


def _stitched(texts: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """``row, piece, text``: long texts cut where the pre-tokens of neighbouring chunks agree."""

    def pretokenise(batches):
        for batch in batches:
            heads, tails = [], []
            for start, text in zip(batch.column("start").to_pylist(), batch.column("text").to_pylist()):
                ends = boundaries(text, pattern)
                heads.append([start + e for e in ends if e <= overlap])
                tails.append([start + e for e in ends if e >= chunk])
            columns = [batch.column("row"), batch.column("start"), pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "start", "head", "tail"])

    starts = F.sequence(F.lit(0), F.length("text").cast("long") - 1, F.lit(chunk))
    chunks = texts.select("row", "text", F.explode(starts).alias("start")).select(
        "row", "start", F.expr(f"substring(text, cast(start + 1 as int), {chunk + overlap})").alias("text")
    )
    seen = chunks.mapInArrow(pretokenise, "row long, start long, head array<long>, tail array<long>")
    tail_before = F.lag("tail").over(Window.partitionBy("row").orderBy("start"))
    agreed = F.when(F.col("start") == 0, F.lit(0)).otherwise(F.array_min(F.array_intersect(tail_before, "head")))
    cuts = seen.withColumn("cut", agreed).groupBy("row").agg(
        F.when(F.count("cut") == F.count("*"), F.sort_array(F.collect_list("cut"))).otherwise(F.array(F.lit(0).cast("long"))).alias("cuts")
    )
    return (
        texts.join(cuts, "row")
        .select("row", "text", "cuts", F.posexplode("cuts").alias("piece", "cut"))
        .withColumn("next", F.coalesce(F.get("cuts", F.col("piece") + 1), F.length("text").cast("long")))
        .select("row", "piece", F.expr("substring(text, cast(cut + 1 as int), cast(next - cut as int))").alias("text"))
    )


def encode(docs: DataFrame, ranks: str, pattern: str = SPLIT, chunk: int = 32_768, overlap: int = 1024) -> DataFrame:
    """``doc_id, ids``: token ids of every whole text, without special tokens.

    A null or empty text has no ids.  Rows that repeat a ``doc_id``, or have
    none, are encoded each on their own.
    """

    def encoded(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            ids = [_encoding(ranks, pattern).encode_ordinary(t) if t else [] for t in texts]
            keys = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(ids, pa.list_(pa.int32()))], [*batch.schema.names[:-1], "ids"])

    limit_batches(docs.sparkSession)
    rows = id_and_text(docs)
    short = rows.where(F.coalesce(F.length("text"), F.lit(0)) <= chunk).mapInArrow(encoded, "doc_id long, ids array<int>")
    long = written(rows.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    pieces = _stitched(long.select("row", "text"), pattern, chunk, overlap).mapInArrow(encoded, "row long, piece int, ids array<int>")
    whole = pieces.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
    joined = long.select("row", "doc_id").join(whole, "row").select("doc_id", F.flatten("pieces.ids").alias("ids"))
    return short.unionByName(joined)


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes of all tokens in ``ids`` one after the other (binary)."""

    def decoded(batches):
        table = _ranks(ranks)
        tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            tokens[rank] = token
        tokens = pa.array(tokens, pa.binary())
        for batch in batches:
            ids = batch.column("ids")
            flat = tokens.take(ids.flatten())
            ends = np.frombuffer(flat.buffers()[1], np.int32)[flat.offset : flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int32)
            lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            cut = ends[np.append(0, np.cumsum(lengths))].astype(np.int32)
            data = flat.buffers()[2] if len(flat) else None
            whole = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(cut), data or pa.py_buffer(b"")])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, whole], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, decoded binary")


def round_trip_digests(spark, folder: str) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return decode(encode(read_documents(spark, folder), ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
