"""Byte-level BPE: texts to token ids and back, from a file of ranked byte strings."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: Texts are cut into these pieces, and each piece is encoded by itself.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Printable characters stand for their own byte; the other bytes get the characters from 256 on.
PLAIN_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_TO_CHAR = {b: chr(b) for b in PLAIN_BYTES} | {
    b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*PLAIN_BYTES}))}

_CACHED_WORDS = 400_000
_WORDS_A_CALL = 20_000


class ByteBpe:
    """Encoder and decoder over one rank file.

    The tokenizers library merges characters, so each byte is written as one printable character
    first. Every way to make a token from two others counts as a merge, in the order of ranks.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        shown = {token: self._shown(token) for token in ranks}
        merges = [(shown[token[:i]], shown[token[i:]]) for token in sorted(ranks, key=ranks.get)
                  for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        self._bpe = Tokenizer(models.BPE(vocab={shown[t]: r for t, r in ranks.items()}, merges=merges,
                                         ignore_merges=True))
        self._tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._ids: dict[str, bytes] = {}  # of words met lately
        self._older: dict[str, bytes] = {}  # of words met before those

    @staticmethod
    def _shown(piece: bytes) -> str:
        return piece.decode("latin-1").translate(BYTE_TO_CHAR)

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        out = []
        for lo in range(0, len(pieces), _WORDS_A_CALL):
            part = pieces[lo:lo + _WORDS_A_CALL]
            found = self._bpe.encode([self._shown(p.encode()) for p in part], is_pretokenized=True,
                                     add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = 4 * np.searchsorted(np.array(found.word_ids), np.arange(len(part)), "right")
            start = 0
            for end in ends.tolist():
                out.append(ids[start:end])
                start = end
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers.

        No piece reaches over a space that follows a character other than white space, so what
        stands between such spaces is encoded once and remembered.
        """
        words = [text.split(" ") for text in texts]
        new = {w for text in words for w in text[1:]} - self._ids.keys()
        known = new & self._older.keys()
        self._ids.update((w, self._older[w]) for w in known)
        new -= known
        open_ended = {w for w in new if not w or w[-1].isspace()}  # a piece may go on after these
        new = list(new - open_ended)
        rests = [None if not text[0] or text[0][-1].isspace() or not open_ended.isdisjoint(text[1:])
                 else text[1:] for text in words]
        heads = [SPLIT.findall(text if rest is None else parts[0])
                 for text, parts, rest in zip(texts, words, rests, strict=True)]
        pieces = SPLIT.findall("".join([" " + w for w in new]))
        distinct = list({*pieces, *(p for head in heads for p in head)})
        ids = dict(zip(distinct, self._encode_pieces(distinct), strict=True))
        coded = list(map(ids.__getitem__, pieces))
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        word_ends = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)) + 1)
        joined, start = b"".join(coded), 0
        byte_ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))
        for word, end in zip(new, byte_ends[np.searchsorted(ends, word_ends)].tolist() if new else [], strict=True):
            self._ids[word] = joined[start:end]
            start = end
        out = [b"".join([*map(ids.__getitem__, head), *map(self._ids.__getitem__, rest or ())])
               for head, rest in zip(heads, rests, strict=True)]
        if len(self._ids) > _CACHED_WORDS:
            self._ids, self._older = {}, self._ids
        return out

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for. Characters split over tokens come back whole, as the
        bytes are joined before anything reads them as text."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, ids: bytes) -> list[int]:
        """For each token, the character of the text in which it begins. Tokens inside a split
        character begin in that character."""
        out, at = [], -1
        for i in np.frombuffer(ids, "<u4").tolist():
            token = self._tokens[i]
            starts = sum(b & 0xC0 != 0x80 for b in token)
            out.append(max(at + (token[0] & 0xC0 != 0x80), 0))
            at += starts
        return out


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """One encoder a process."""
    return ByteBpe(path)


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None,
                 with_offsets: bool = False, with_decoded: bool = False) -> DataFrame:
    """Per row of ``docs``: ``ids``, the token ids as little-endian 32-bit integers; on request
    ``offsets``, the character in which each token begins, and ``decoded``, the bytes read back
    from the ids.

    ``ranks`` is the path of the rank file, readable on every executor. Strings that look like
    special tokens are ordinary text. Null texts count as empty and give no ids. Repeated rows
    give repeated results; other columns are ignored, whatever their names.
    """
    path = ranks or rank_file()
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    extra = [("offsets", "array<int>", pa.list_(pa.int32()))] * with_offsets + [("decoded", "binary", pa.binary())] * with_decoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids = bpe.encode(part.column(1).to_pylist())
                columns = [part.column(0), pa.array(ids, pa.binary())]
                for name, _, kind in extra:
                    columns.append(pa.array(map(bpe.offsets if name == "offsets" else bpe.decode, ids), kind))
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", *(name for name, _, _ in extra)])

    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(run, ", ".join([f"id {kind}", "ids binary", *(f"{n} {t}" for n, t, _ in extra)]))
    return found.withColumnRenamed("id", id_col)
