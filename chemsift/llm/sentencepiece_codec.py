"""Encodes texts with a merge-type SentencePiece vocabulary, and decodes them again.

Encoding starts from single characters.  An agenda holds every adjacent pair that forms a piece, ordered by
the piece's score and then by place; the best pair is merged until none is left.  Characters without a piece
become byte pieces.  All chunks that are new in an Arrow batch are also encoded by the sentencepiece library
in one call, and where the two differ, the library's ids stand.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chemsift.llm.chunk_cache import ChunkCache, packed

SPACE = "▁"


class PieceEncoder:
    """One loaded model; ``ids`` and ``decode`` do whole texts."""

    def __init__(self, model_file: str):
        self.library = library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.piece_ids: dict[str, int] = {}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        for i in range(library.get_piece_size()):
            if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i)):
                self.piece_ids[library.id_to_piece(i)] = i
        if library.unk_id() in self.byte_ids:
            raise ValueError("the vocabulary must have a piece for every byte")
        self.order = {piece: -library.get_score(i) for piece, i in self.piece_ids.items()}
        # No piece of a usual vocabulary holds a space after another character, so words can be encoded one by one.
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.piece_ids)
        self.chunk = re.compile(r"(?s).+" if crossing else f"{SPACE}+[^{SPACE}]*")
        self.cache = ChunkCache(lambda text: self.chunk.findall(SPACE + text.replace(" ", SPACE)) if text else [],
                                self._checked)

    def merge(self, chunk: str) -> list[str]:
        """The pieces of ``chunk``, in which spaces are already written as ``SPACE``."""
        order, symbols, n = self.order, list(chunk), len(chunk)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in order:
                agenda.append((order[pair], i, pair))
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                wider = pair + symbols[k]
                if wider in order:
                    heappush(agenda, (order[wider], i, wider))
            h = before[i]
            if h >= 0:
                wider = symbols[h] + pair
                if wider in order:
                    heappush(agenda, (order[wider], h, wider))
        return [s for s in symbols if s]

    def chunk_ids(self, chunk: str) -> list[int]:
        out: list[int] = []
        for piece in self.merge(chunk):
            i = self.piece_ids.get(piece)
            if i is None:
                out.extend(self.byte_ids[b] for b in piece.encode())
            else:
                out.append(i)
        return out

    def _checked(self, chunks: list[str]) -> list[bytes]:
        own = [self.chunk_ids(chunk) for chunk in chunks]
        # The library puts one space before a text, which is the chunk's first character.
        theirs = self.library.encode([chunk[1:] if len(chunk) > 1 else "" for chunk in chunks], num_threads=1)
        for k, chunk in enumerate(chunks):
            if own[k] != theirs[k] and len(chunk) > 1:
                own[k] = theirs[k]
        return [packed(ids) for ids in own]


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_pieces(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Adds ``ids`` and ``decoded`` to every row.

    ``ids`` is binary: little-endian unsigned 32-bit ids with the begin and end ids around them, exactly as
    the sentencepiece library gives them for the whole text.  ``decoded`` is the library's text for these
    ids.  A null text counts as empty: it has only the begin and end ids and decodes to an empty text.
    Columns of the input that have the name of a result are replaced.
    """

    @F.pandas_udf("ids binary, decoded string")
    def coded(texts: pd.Series) -> pd.DataFrame:
        encoder = piece_encoder(model_file)
        first, last = packed([encoder.library.bos_id()]), packed([encoder.library.eos_id()])
        ids, decoded = [], []
        for body in encoder.cache.ids(t or "" for t in texts):
            whole = first + body + last
            ids.append(whole)
            decoded.append(encoder.library.decode(np.frombuffer(whole, "<u4").tolist()))
        return pd.DataFrame({"ids": ids, "decoded": decoded})

    made = coded(F.col(text))
    return df.withColumns({"ids": made["ids"], "decoded": made["decoded"]})
