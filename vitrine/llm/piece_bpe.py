"""SentencePiece BPE encoding in vectorised merge rounds, and decoding.

The words of a batch lie in one flat array of symbols. In each round, every
word looks up its neighbouring pairs, takes its best one and merges it, all
words at once; finished words leave the array. A word begins at a space, since no
piece of the supported models spans the border before one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from vitrine.llm.token_bytes import ship_file

BLANK = "▁"
CODES = 0x110000
GENERATION_WORDS = 300_000
CHUNK_CHARACTERS = 1 << 20
_NEVER = np.iinfo(np.int32).max


class PieceModel:
    """A BPE model with byte fallback, read from a ``.model`` file.

    Models with a normaliser, without the leading blank or with pieces that hold a blank after
    another character are refused with ``ValueError``.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece import sentencepiece_model_pb2 as schema

        with open(path, "rb") as source:
            data = source.read()
        spec = schema.ModelProto.FromString(data)
        rules = spec.normalizer_spec
        if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or spec.trainer_spec.model_type != schema.TrainerSpec.BPE or not spec.trainer_spec.byte_fallback):
            raise ValueError("only byte-fallback BPE models without normalisation are supported")
        self.library = library = SentencePieceProcessor(model_proto=data)
        self.end_id, self.size = library.eos_id(), library.vocab_size()
        kinds = schema.ModelProto.SentencePiece
        normal = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        if any(BLANK in piece.lstrip(BLANK) for piece in normal) or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED)
                                                                        for p in spec.pieces):
            raise ValueError("pieces across words, user-defined and unused pieces are not supported")
        self._bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self._symbols = np.arange(CODES) + self.size
        for piece, i in normal.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = i
        scores = np.array([p.score for p in spec.pieces])
        rank = np.unique(-scores, return_inverse=True)[1]
        pairs, self._alone = [], np.ones(self.size, dtype=bool)
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                sides = [normal.get(part, self._symbols[ord(part)] if len(part) == 1 else None)
                         for part in (piece[:cut], piece[cut:])]
                if None not in sides:
                    pairs.append((int(sides[0]) * (self.size + CODES) + int(sides[1]), rank[i], i))
                for side in sides:
                    if side is not None and side < self.size and rank[i] <= rank[side]:
                        self._alone[side] = False
        self._pairs, self._ranks, self._merged = np.array(sorted(pairs), dtype=np.int64).T
        self._pieces = [b"" if library.is_control(i) else bytes([int(p.piece[3:5], 16)]) if library.is_byte(i)
                        else p.piece.replace(BLANK, " ").encode() for i, p in enumerate(spec.pieces)]
        self._pieces[library.unk_id()] = spec.trainer_spec.unk_surface.encode()
        self._lengths = np.array([len(p) for p in self._pieces])
        self._flat = np.frombuffer(b"".join(self._pieces), dtype=np.uint8)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._known: dict[bool, tuple[dict[str, bytes], dict[str, bytes]]] = {True: ({}, {}), False: ({}, {})}

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """Ids of every word, blanks already written as pieces have them."""
        lengths = np.array([len(w) for w in words])
        symbols = self._symbols[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")]
        owner = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            last = np.append(owner[1:] != owner[:-1], True)
            keys = symbols * (self.size + CODES) + np.append(symbols[1:], 0)
            at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
            rank = np.where((self._pairs[at] == keys) & ~last, self._ranks[at], _NEVER)
            begins = np.flatnonzero(np.append(True, last[:-1]))
            sizes = np.diff(np.append(begins, len(symbols)))
            best = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            active = best != _NEVER
            done.append((owner[~active], symbols[~active]))
            chosen = np.flatnonzero((rank == best) & active)
            fresh = np.append(True, owner[chosen][1:] != owner[chosen][:-1])
            run = np.maximum.accumulate(np.where(fresh | np.append(True, np.diff(chosen) > 1), chosen, 0))
            several = self._alone[self._merged[at[chosen]]]
            chosen = chosen[fresh | several & ((chosen - run) % 2 == 0)]
            symbols[chosen] = self._merged[at[chosen]]
            active[chosen + 1] = False
            symbols, owner = symbols[active], owner[active]
        owner, symbols = (np.concatenate(x) for x in zip(*done)) if done else (owner, symbols)
        order = np.argsort(owner, kind="stable")
        owner, symbols = self._with_bytes(owner[order], symbols[order])
        return np.split(symbols.astype("<i4"), np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])

    def _with_bytes(self, owner: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece become the pieces of their UTF-8 bytes."""
        unknown = np.flatnonzero(symbols >= self.size)
        if not len(unknown):
            return owner, symbols
        codes, which = np.unique(symbols[unknown] - self.size, return_inverse=True)
        spelled = [self._bytes[list(chr(c).encode("utf-8", "replace"))] for c in codes]
        lengths = np.ones(len(symbols), dtype=np.int64)
        lengths[unknown] = np.array([len(s) for s in spelled])[which]
        places = np.cumsum(lengths) - lengths
        out = np.repeat(symbols, lengths)
        for k in range(4):
            there = [len(s) > k for s in spelled]
            has = np.array(there)[which]
            out[places[unknown[has]] + k] = np.array([s[k] if len(s) > k else 0 for s in spelled])[which[has]]
        return np.repeat(owner, lengths), out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers, without an end id.

        Words not met lately are merged together for all ``texts``.
        """
        split = [self._words(text) for text in texts]
        for lines in (True, False):
            young, old = self._known[lines]
            if len(young) > GENERATION_WORDS:
                young, old = self._known[lines] = {}, young
            new = {word for own, words in split if own is lines for word in words if word not in young}
            young.update((word, old[word]) for word in new if word in old)
            new = [word for word in new if word not in young]
            if new:
                merged = self.merge([(word if lines and word[:1] == "\n" else BLANK + word).replace(" ", BLANK)
                                     for word in new])
                young.update((word, ids.tobytes()) for word, ids in zip(new, merged))
        return [b"".join(map(self._known[lines][0].__getitem__, words)) for lines, words in split]

    def _words(self, text: str) -> tuple[bool, list[str]]:
        """Words without the blank before them, and whether line breaks start words of their own, without a blank."""
        if not text:
            return True, []
        text = text.replace(BLANK, " ")
        lines = " \n" not in text
        words = (text.replace("\n", " \n") if lines else text).split(" ")
        return lines, self._with_blanks(words, lines) if "" in words else words

    @staticmethod
    def _with_blanks(words: list[str], lines: bool) -> list[str]:
        """Join runs of spaces to the word after them; the first space of each word stays implied."""
        out, blanks = [], 0
        for word in words:
            if lines and word[:1] == "\n" and blanks:
                out.append(" " * (blanks - 1))
                blanks = 0
            if word:
                out.append(" " * blanks + word)
                blanks = 0
            else:
                blanks += 1
        return out + [" " * (blanks - 1)] if blanks else out

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The text of each document, whose ids end at ``ends`` in the flat array ``ids``."""
        lengths = self._lengths[ids]
        stops = np.cumsum(lengths)
        at = np.arange(stops[-1] if len(stops) else 0) + np.repeat(self._starts[ids] - stops + lengths, lengths)
        data, cuts = self._flat[at].tobytes(), np.concatenate([[0], stops])[np.concatenate([[0], ends])]
        texts = []
        for k, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
            begin = ends[k - 1] if k else 0
            try:
                first = self._pieces[ids[begin]][:1] if high > low else b""
                if high > low and first != b" ":
                    raise ValueError("a text that does not begin like an encoded one")
                texts.append(data[low + 1:high].decode())
            except ValueError:
                texts.append(self.library.decode(ids[begin:ends[k]].tolist()))
        return texts


@lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_and_decode(spark: SparkSession, docs: DataFrame, model_file: str) -> DataFrame:
    """Ids of every text with an end id, and the text they decode to: ``doc_id, ids, decoded``.

    Takes ``doc_id`` and ``text``; further columns are ignored. NULL counts as
    an empty text, whose only id is the end id.
    """
    name = ship_file(spark, model_file)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(SparkFiles.get(name))
        end = np.array([model.end_id], dtype="<i4").tobytes()

        def emit(first: int, codes: list[bytes], batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, ends = np.frombuffer(b"".join(codes), dtype="<i4"), np.cumsum([len(c) // 4 for c in codes])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids, pa.int32()))
            return pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(codes)), lists,
                                               pa.array(model.decode(ids, ends), pa.string())],
                                              names=["doc_id", "ids", "decoded"])

        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            first = 0
            while first < len(ends):
                last = max(first + 1, int(np.searchsorted(ends, CHUNK_CHARACTERS + (ends[first - 1] if first else 0))))
                texts = [text or "" for text in batch.column(1).slice(first, last - first).to_pylist()]
                yield emit(first, [code + end for code in model.encode(texts)], batch)
                first = last

    return docs.select("doc_id", "text").mapInArrow(convert, f"doc_id {id_type}, ids array<int>, decoded string")
