"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

A text is cut before spaces and between letters and other characters. No piece
of the vocabulary reaches over such a place (checked when the model is loaded),
so the parts can be encoded one by one. Within a part, an agenda holds the score
of every pair of adjacent symbols; the pair with the best score, the leftmost of
equals, is joined and its new neighbours enter the agenda, until nothing can be
joined. Symbols outside the vocabulary become byte pieces.

Parts repeat a great deal, so each worker keeps the ids of those it has met, up
to a fixed number. All parts that are new in an Arrow batch are also encoded by
the sentencepiece library in one call. Where the two differ, the library's ids
are used and the text counts in ``n_corrected``.
"""

from __future__ import annotations

import hashlib
import heapq
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

SPACE = "▁"
#: Stands before a part that the library encodes, so that its own leading space joins with nothing.
GUARD = "\n"
KEPT_PARTS = 300_000
#: From this length on the agenda is a heap; below, a list of the scores in order is faster.
LONG_PART = 64
LONGEST_KEPT = 64
ENCODED = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string()), ("n_corrected", pa.int32())])
IDS = pa.struct([("ids", pa.list_(pa.int32()))])
DIGESTS = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()),
                     ("n_corrected", pa.int32())])


class PieceEncoder:
    """Encodes and decodes whole texts with the given model file's content."""

    def __init__(self, model: bytes):
        self.library = spm.SentencePieceProcessor(model_proto=model)
        sp = self.library
        self.ranks = {sp.id_to_piece(i): (-sp.get_score(i), i) for i in range(sp.get_piece_size())
                      if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
        self.scores = {piece: score for piece, (score, _) in self.ranks.items()}
        letters = "".join(sorted({c for piece in self.ranks for c in piece if c.isalpha()}))
        self.parts = re.compile(f"{SPACE}*(?:[{letters}]+|[^{letters}{SPACE}]+)|{SPACE}+")
        if any(GUARD in piece or not self.parts.fullmatch(piece) for piece in self.ranks):
            raise ValueError("this vocabulary has pieces that reach over a cut; texts can't be encoded in parts")
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not sp.is_byte(self.bytes[0]):
            raise ValueError("this vocabulary has no byte pieces for symbols outside it")
        self.guard_ids = len(sp.encode(GUARD))
        self.ends = (np.array([sp.bos_id()], "<u4").tobytes(), np.array([sp.eos_id()], "<u4").tobytes())
        self.kept: dict[str, bytes] = {}

    def merge(self, part: str) -> list[int]:
        """Ids of one part, by the agenda of adjacent pairs."""
        ids = []
        for symbol in self.join_long(part) if len(part) >= LONG_PART else self.join_short(part):
            if symbol in self.ranks:
                ids.append(self.ranks[symbol][1])
            else:
                ids.extend(self.bytes[b] for b in symbol.encode("utf-8", "surrogatepass"))
        return ids

    def join_short(self, part: str) -> list[str]:
        """Symbols of a part; the agenda is the list of its pairs' scores, in order."""
        score, none = self.scores.get, float("inf")
        symbols = list(part)
        agenda = [score(part[i:i + 2], none) for i in range(len(part) - 1)]
        while agenda and (best := min(agenda)) < none:
            i = agenda.index(best)
            symbols[i] = joined = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = score(symbols[i - 1] + joined, none)
            if i < len(agenda):
                agenda[i] = score(joined + symbols[i + 1], none)
        return symbols

    def join_long(self, part: str) -> list[str]:
        """Symbols of a part of any length; the agenda is a heap of scores and places."""
        scores = self.scores
        symbols: list[str | None] = list(part)
        after = list(range(1, len(part) + 1))
        before = list(range(-1, len(part) - 1))
        agenda = []
        for i in range(len(part) - 1):
            pair = part[i:i + 2]
            if pair in scores:
                agenda.append((scores[pair], i, pair))
        heapq.heapify(agenda)
        while agenda:
            _, i, joined = heapq.heappop(agenda)
            left = symbols[i]
            j = after[i]
            if left is None or j >= len(symbols) or len(left) + len(symbols[j]) != len(joined) \
                    or left + symbols[j] != joined:
                continue  # one of the two has been joined with another symbol meanwhile
            symbols[i], symbols[j] = joined, None
            after[i] = k = after[j]
            if k < len(symbols):
                before[k] = i
                pair = joined + symbols[k]
                if pair in scores:
                    heapq.heappush(agenda, (scores[pair], i, pair))
            if (h := before[i]) >= 0:
                pair = symbols[h] + joined
                if pair in scores:
                    heapq.heappush(agenda, (scores[pair], h, pair))
        return [symbol for symbol in symbols if symbol is not None]

    def checked(self, parts: list[str]) -> tuple[dict[str, bytes], set[str]]:
        """Ids of each part as bytes, and the parts where the library differs."""
        found = {part: self.merge(part) for part in parts}
        theirs = self.library.encode([GUARD + part.replace(SPACE, " ") for part in parts], num_threads=1)
        theirs = [ids[self.guard_ids:] for ids in theirs]
        differing = {part: ids for part, ids in zip(parts, theirs) if ids != found[part]}
        return {part: struct.pack(f"<{len(ids)}I", *ids) for part, ids in (found | differing).items()}, set(differing)

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, int]]:
        """Per text its ids with begin and end, as little-endian bytes, and the
        number of its parts that the library corrected."""
        cut = [self.parts.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        kept = self.kept
        fresh, differing = self.checked(list({p for parts in cut for p in parts}.difference(kept)))
        room = len(kept) + len(fresh) <= KEPT_PARTS  # the parts met first include the most frequent ones
        kept.update(fresh)
        begin, end = self.ends
        out = [(begin + b"".join(map(kept.__getitem__, parts)) + end,
                sum(p in differing for p in parts) if differing else 0) for parts in cut]
        for part in fresh:
            if not room or len(part) > LONGEST_KEPT or part in differing:
                del kept[part]
        return out

    def decode(self, ids: bytes) -> str:
        return self.library.decode(np.frombuffer(ids, "<u4").tolist())


def _groups(texts: pa.Array, most_bytes: int = 1_000_000) -> Iterator[list[str | None]]:
    """Texts in order, in lists of bounded size; a longer text comes alone."""
    group, size = [], 0
    for text in texts:
        text = text.as_py()
        if group and size + len(text or "") > most_bytes:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group


def read_model(path: str) -> bytes:
    """The model file's content; it goes to the workers with the task."""
    with open(path, "rb") as file:
        return file.read()


_encoders: dict[str, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each worker process and model."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def _with_results(df: DataFrame, text: str, model: bytes, types: pa.StructType, result) -> DataFrame:
    """Adds the fields of ``types``, which ``result`` makes from the ids of a text."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(from_arrow_type(types))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for group in _groups(batch):
                texts = list(dict.fromkeys(group))  # repeated rows often follow each other
                done = {text: result(encoder, *found) for text, found in zip(texts, encoder.encode(texts))}
                yield pa.array([done[text] for text in group], type=types)

    kept = df.drop(*(field.name for field in types if field.name != text))
    return kept.select("*", encode(F.col(text)).alias("_pieces")).select(*kept.columns, "_pieces.*")


def encode_texts(df: DataFrame, text: str, model: bytes) -> DataFrame:
    """Adds ``ids`` (with begin and end id), ``decoded`` (the text that these ids
    give) and ``n_corrected``, in place of columns of these names. A null text
    counts as empty: begin and end id only."""
    return _with_results(df, text, model, ENCODED, lambda encoder, ids, corrected: {
        "ids": np.frombuffer(ids, "<i4"), "decoded": encoder.decode(ids), "n_corrected": corrected})


def encode_ids(df: DataFrame, text: str, model: bytes) -> DataFrame:
    """Adds only ``ids``, as ``encode_texts`` does. Nothing is decoded."""
    return _with_results(df, text, model, IDS, lambda encoder, ids, corrected: {"ids": np.frombuffer(ids, "<i4")})


def token_digests(df: DataFrame, text: str, model: bytes) -> DataFrame:
    """Adds the number of ids and digests of the ids (as little-endian 32-bit
    integers) and of the decoded text, so that runs can be compared without
    storing the ids. A null text counts as empty."""
    def digest(encoder: PieceEncoder, ids: bytes, corrected: int) -> dict:
        decoded = encoder.decode(ids).encode("utf-8", "surrogatepass")
        return {"n_tokens": len(ids) // 4, "ids_sha256": hashlib.sha256(ids).hexdigest(),
                "decoded_sha256": hashlib.sha256(decoded).hexdigest(), "n_corrected": corrected}

    return _with_results(df, text, model, DIGESTS, digest)
