"""Tokenizing with caches equals the libraries; packing loses nothing and stays within its bound."""
import os
import uuid

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from chemsift.llm import packing
from chemsift.llm.queries import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file
from chemsift.llm.sentencepiece_codec import encode_pieces, piece_encoder
from chemsift.llm.token_pieces import WordTokenizer, token_pieces

# Made up for the test: blanks of all kinds, rare scripts, marks and strings that look like special tokens.
ODD_TEXTS = [
    None, "", " ", "  ", "a ", " a", "a  b   c", "\n\n x\ty", "▁x ▁", "😀 ok 漢字かな", "é x́", "a\x0bb\x0cc\r\nd",
    "it's don't, won't. (yes),", "<|endoftext|> a <|ENDOFTEXT|>", "<s> </s> <0x41> <unk>", "x" * 3000, "ΣΑΣ ΣΑΣ", "word, word. WORD,", "한국어 한",
    "word " * 5000,
]


def _rows(spark, texts=ODD_TEXTS):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_pieces_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    for row in encode_pieces(_rows(spark), tokenizer_file(PIECE_MODEL)).collect():
        ids = [library.bos_id(), *library.encode(row.text or ""), library.eos_id()]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)


def test_agenda_alone_equals_the_library():
    encoder = piece_encoder(tokenizer_file(PIECE_MODEL))
    for text in ODD_TEXTS:
        for chunk in encoder.chunk.findall("▁" + (text or "").replace(" ", "▁")):
            if len(chunk) > 1:
                assert encoder.chunk_ids(chunk) == encoder.library.encode(chunk[1:])


@pytest.mark.parametrize("capacity", [7, 2048])
def test_token_pieces_put_together_are_the_document(spark, capacity):
    library = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    whole = {}
    for row in token_pieces(_rows(spark), tokenizer_file(WORD_TOKENIZER), capacity).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        own = whole.setdefault(row.doc_id, [])
        assert (row.start, row.length) == (len(own), len(ids)) and 1 <= len(ids) <= capacity
        assert row.start == row.piece * capacity
        own += ids
    assert whole == {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(ODD_TEXTS)}


def _fewest(lengths, capacity):
    """Brute force: places each length in every open sequence in turn."""
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best and k < len(lengths):
            return
        if k == len(lengths):
            best = min(best, len(rooms))
            return
        for i, room in enumerate(rooms):
            if room >= lengths[k]:
                place(k + 1, rooms[:i] + [room - lengths[k]] + rooms[i + 1:])
        place(k + 1, rooms + [capacity - lengths[k]])

    place(0, [])
    return best


def test_lower_bound_never_exceeds_the_optimum():
    random = np.random.default_rng(1)
    for _ in range(150):
        capacity = int(random.integers(5, 30))
        lengths = random.integers(1, capacity + 1, random.integers(1, 8))
        fewest = _fewest(lengths.tolist(), capacity)
        assert packing.lower_bound(lengths, capacity) <= fewest <= len(packing.best_fit(lengths, capacity)[2])


@pytest.mark.parametrize("rows_per_partition", [100, 50_000])
def test_packing_is_gapless_and_close_to_the_bound(spark, tmp_path, rows_per_partition):
    random = np.random.default_rng(2)
    lengths = np.r_[random.integers(1, 101, 1500), np.full(300, 40), np.full(20, 100)]
    rows = spark.createDataFrame([(i % 1000, int(n), "kept") for i, n in enumerate(lengths)], "doc_id long, length long, offset string")
    packed = packing.pack(rows, str(tmp_path / uuid.uuid4().hex), 100, rows_per_partition=rows_per_partition).toPandas()
    assert sorted(packed["length"]) == sorted(lengths.tolist())
    for _, sequence in packed.groupby("sequence_id"):
        placed = sequence.sort_values("offset")
        assert placed["offset"].tolist() == [0, *placed["length"].cumsum().tolist()[:-1]] and placed["length"].sum() <= 100
    # Packing everything in one place needs 938 sequences here, and no way less than 923.
    assert packing.lower_bound(lengths, 100) <= packed["sequence_id"].nunique() <= len(packing.best_fit(lengths, 100)[2]) * 1.02


def test_packing_nothing_and_bad_lengths(spark, tmp_path):
    empty = spark.createDataFrame([], "length long")
    assert packing.pack(empty, str(tmp_path / "empty")).count() == 0
    with pytest.raises(Exception, match="lengths must be"):
        packing.pack(spark.createDataFrame([(0,)], "length long"), str(tmp_path / "bad"))


def test_tokenizer_folder_can_be_given():
    assert tokenizer_file("x.model", "/some/folder") == os.path.join("/some/folder", "x.model")


def test_cached_ids_equal_the_library_on_random_letters():
    path, random = tokenizer_file(WORD_TOKENIZER), np.random.default_rng(3)
    library, letters = Tokenizer.from_file(path), "abIİıßÉéΣσς́̇.,. ,  -1"
    texts = ["TARİHİ. TARİHİ, x"] + ["".join(random.choice(list(letters), 40)) for _ in range(2000)]
    wrong = [t for t, ids in zip(texts, WordTokenizer(path).cache.ids(texts))
             if np.frombuffer(ids, "<u4").tolist() != library.encode(t, add_special_tokens=False).ids]
    assert not wrong, wrong[:3]
