"""Packing documents into token windows by Karmarkar-Karp multiway differencing.

Every partition packs its own documents in blocks of many windows, so nothing
is shuffled and a task holds one block.  Documents are cut into full windows
and a rest; rests are cut into pieces small enough to balance well.  A piece
alone is a partial partition of the block into windows: one window holds it,
the others are empty.  The two partial partitions with the largest imbalance
are merged again and again, the fullest windows of one with the emptiest of
the other, until one nearly equal partition is left.  Where its fullest window
exceeds the capacity, the block is packed anew with more windows.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxscore.llm.tables import id_and_text, limit_batches, read_documents, tokenizer_file
from boxscore.llm.wordpieces import encoder, slices

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def differencing(sizes: list[int], windows: int) -> np.ndarray:
    """The window of every piece, with nearly equal sums over ``windows`` windows."""
    if windows == 1 or not len(sizes):
        return np.zeros(len(sizes), np.int64)
    leaves = len(sizes)
    sums: dict[int, np.ndarray] = {}
    heap = []
    for i, size in enumerate(sizes):
        sums[i] = np.zeros(windows, np.int64)
        sums[i][-1] = size
        heap.append((-int(size), i))
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = sums.pop(a) + sums.pop(b)[::-1]
        order = np.argsort(total, kind="stable")
        total = total[order] - total[order[0]]
        node = leaves + len(merges)
        sums[node] = total
        merges.append((a, b, order))
        heapq.heappush(heap, (-int(total[-1]), node))
    # From the last merge back to the pieces: which window each slot became.
    became = {heap[0][1]: np.arange(windows)}
    for node in range(leaves + len(merges) - 1, leaves - 1, -1):
        a, b, order = merges[node - leaves]
        slots = np.empty(windows, np.int64)
        slots[order] = became.pop(node)
        became[a], became[b] = slots, slots[::-1]
    return np.array([became[i][-1] for i in range(leaves)])


def balanced_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """The window of every piece, with as few windows as differencing can keep within ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        window = differencing(sizes, windows)
        fullest = int(np.bincount(window, sizes).max()) if len(sizes) else 0
        if fullest <= capacity:
            return window
        windows += max(1, windows * (fullest - capacity) // (2 * capacity))


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int = 1, capacity: int = 2048, piece: int = 512, block: int = 128
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and pack all ids into windows of ``capacity``.

    Returns a row for each piece: ``doc_id``, ``start`` (the document's ids
    before it), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.  Null and empty texts give
    the end id alone.  Rests of documents are cut into pieces of at most
    ``piece`` ids; a block has about ``block`` windows.
    """

    def pack(batches):
        from pyspark import TaskContext

        sequence = TaskContext.get().partitionId() << 32
        full, rests, waiting = [], [], 0

        def emit():
            nonlocal sequence, full, rests, waiting
            rows = []
            for doc_id, start, ids, total in full:
                rows.append((doc_id, start, ids, total, sequence, 0))
                sequence += 1
            window = balanced_windows([len(r[2]) // 4 for r in rests], capacity)
            offsets = np.zeros(int(window.max(initial=-1)) + 1, np.int64)
            for w, (doc_id, start, ids, total) in zip(window.tolist(), rests):
                rows.append((doc_id, start, ids, total, sequence + w, int(offsets[w])))
                offsets[w] += len(ids) // 4
            sequence += len(offsets)
            full, rests, waiting = [], [], 0
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            doc_ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for a, b in slices(texts):
                all_ids, lengths = encoder(vocabulary).encode(texts[a:b], end_id)
                data, ends = all_ids.astype("<u4").tobytes(), np.cumsum(lengths).tolist()
                for doc_id, total, end in zip(doc_ids[a:b], lengths.tolist(), ends):
                    ids = data[4 * (end - total) : 4 * end]
                    whole = total - total % capacity
                    full += [(doc_id, s, ids[4 * s : 4 * (s + capacity)], total) for s in range(0, whole, capacity)]
                    rests += [(doc_id, s, ids[4 * s : 4 * min(s + piece, total)], total) for s in range(whole, total, piece)]
                    waiting += total
                    if waiting >= block * capacity:
                        yield emit()
        if waiting:
            yield emit()

    limit_batches(docs.sparkSession)
    return id_and_text(docs).mapInArrow(pack, PIECES)


def packed_piece_index(spark, folder: str) -> DataFrame:
    """Pack all documents into windows of 2048 ids and describe each piece by length and checksum."""
    pieces = pack_documents(read_documents(spark, folder), tokenizer_file("word_bpe_49k.json"))
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select(
        "doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
