"""Token files, packing and byte-level BPE against the tokenizer libraries' own results."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from boxscore.llm import byte_bpe, packing, simple8b, token_files, wordpieces
from boxscore.llm.tables import tokenizer_file
from boxscore.sources.storage import new_folder
from tests.llm.rows import LONG, TEXTS, documents


def expected(name, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return {i * 3: tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for i, t in enumerate(TEXTS)}


#: Made-up fragments whose mixtures hold every kind of white space, signs beside letters and characters that change their length in lower case.
FRAGMENTS = ["a", "b", "The", "İ", "é", "e\u0301", "ß", "Σ", "1", "0", "23", "½", ".", ",", "!", "'", "'s", "'ll", "-", "_", "日本", "か", "“", "😀", "\u200b"]
FRAGMENTS += [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "\u2003", "\u3000", "\x85", "\x1c", "\x0b", "def f():\n\treturn 1\n", "<|endoftext|>"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("max_chars", [500, 10_000_000])
def test_pieces_give_the_ids_of_whole_texts(name, max_chars):
    random = np.random.default_rng(7)
    texts = ["".join(random.choice(FRAGMENTS, random.integers(0, 14))) for _ in range(6000)] + [None, "", LONG]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    want = [e.ids + [9] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    pieces = wordpieces.PieceEncoder(tokenizer_file(name), max_chars)
    column = pa.array(texts, pa.string())
    for a, b in wordpieces.slices(column, 3000):
        ids, lengths = pieces.encode(column[a:b], 9)
        assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == want[a:b]


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
@pytest.mark.parametrize("top", [1, 2, 50_000, 2**59, 2**64 - 1])
def test_simple8b_round_trip(n, top):
    values = (np.random.default_rng(n).random(n) ** 4 * top).astype(np.uint64)
    words, offsets, escaped = simple8b.encode(values)
    assert (simple8b.decode(words, offsets, escaped, n) == values).all()
    assert len(words) <= n


def test_token_files_give_back_all_ids_in_order(spark):
    folder = new_folder(spark, "tokens")
    manifest = token_files.write_token_files(documents(spark), folder, tokenizer_file("byte_bpe_50k.json"))
    want, start = expected("byte_bpe_50k.json", 0), 0
    for row in token_files.read_token_files(manifest, folder).orderBy("doc_id").collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == want.pop(row.doc_id)
        assert row.start == start
        start += len(row.ids) // 4
    assert not want


def test_packing_places_every_id_once(spark):
    pieces = packing.pack_documents(documents(spark), tokenizer_file("word_bpe_49k.json"), capacity=64, piece=16).collect()
    want, sequences = expected("word_bpe_49k.json", 1), {}
    got = {i: [] for i in want}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(got[p.doc_id]) and p.doc_tokens == len(want[p.doc_id])
        got[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    assert got == want
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64


def test_differencing_balances_and_adds_windows():
    sizes = np.random.default_rng(1).integers(1, 200, 500).tolist()
    sums = np.bincount(packing.differencing(sizes, 20), sizes)
    assert sums.max() - sums.min() <= 5
    assert packing.balanced_windows([60, 60, 60], 100).max() == 2  # two windows would do by size alone


@pytest.mark.parametrize("chunk, overlap", [(32_768, 1024), (300, 40)])
def test_byte_bpe_matches_whole_text_encoding(spark, chunk, overlap):
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    whole = byte_bpe._encoding(ranks, byte_bpe.SPLIT)
    coded = byte_bpe.decode(byte_bpe.encode(documents(spark), ranks, chunk=chunk, overlap=overlap), ranks).collect()
    assert len(coded) == len(TEXTS)
    for row in coded:
        text = TEXTS[row.doc_id // 3] or ""
        assert row.ids == whole.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_empty_tables(spark):
    none, ranks = documents(spark).limit(0), tokenizer_file("byte_bpe_multi_50k.tiktoken")
    folder = new_folder(spark, "tokens")
    manifest = token_files.write_token_files(none, folder, tokenizer_file("byte_bpe_50k.json"))
    assert token_files.read_token_files(manifest, folder).count() == 0
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert byte_bpe.decode(byte_bpe.encode(none, ranks), ranks).count() == 0
