"""Toxicity scores from a subsequence string kernel.

Two words are similar in as far as they share subsequences of three letters,
a subsequence counting less the more letters it skips. ``idxiot`` and
``i.d.i.o.t`` therefore stay close to the insult they hide. A support vector machine
is fitted on the kernel values between words and a set of landmark words (the
Nyström approximation). Its decision function is a sum over subsequences, so
it folds into one table of weights, and scoring a text means summing table entries over its
letters. Insults that differ from harmless words in their ending only are too
close to them for the kernel, so whole words that mark toxic texts are also
looked up as they are. The same goes for common harmless words that resemble an
insult with a letter inserted or left out. A text is as toxic as its worst word.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOXIC_TEXTS = 2000
CLEAN_TEXTS = 4000
LANDMARKS = 320
ALTERED_WORDS = 60
ALTERED_COPIES = 60
CHUNK_CHARACTERS = 1 << 20
DECAY = 0.75
SLOPE = 6.0
_GAPS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]
_LETTERS = 32
_SKIP = 255
_PLACES = 64
_LONGEST = 1 << 12


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Symbol of each character: 1-26 for a to z, 27-31 for all other letters, 0 for white space."""
    table = np.full(0x110000, _SKIP, dtype=np.uint8)
    for code in range(0x10000):
        char = chr(code)
        if char.isspace():
            table[code] = 0
        elif char.isalpha():
            lower = ord(char.lower()[0])
            table[code] = lower - 96 if 97 <= lower <= 122 else 27 + lower % 5
    return table


@lru_cache(maxsize=1)
def _norms() -> np.ndarray:
    """Length of a word's kernel vector by its number of symbols, were all its subsequences different."""
    sizes = np.arange(_LONGEST)
    return np.sqrt(np.maximum(1, sum(np.maximum(0, sizes - far) * DECAY ** (2 * far - 4) for _, far in _GAPS)))


def spell(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all words, where each begins, and its text. A word begins with symbol 0.

    Characters other than letters are left out, and letters standing alone in a
    row (``i d i o t``) make one word.
    """
    lengths = np.array([len(t) + 1 for t in texts])
    codes = np.frombuffer(("\n" + "\n".join(texts)).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    symbols = _symbols()[codes]
    places = np.flatnonzero(symbols != _SKIP)
    symbols = symbols[places]
    solid = (symbols > 0) | (np.append(symbols[1:], 0) > 0)
    symbols, places = symbols[solid], places[solid]
    begins = np.flatnonzero(symbols == 0)
    owner = np.searchsorted(np.cumsum(lengths) - lengths, places[begins], side="right") - 1
    alone = np.diff(np.append(begins, len(symbols))) == 2
    joined = np.flatnonzero(alone[1:] & alone[:-1] & (owner[1:] == owner[:-1])) + 1
    symbols = np.delete(symbols, begins[joined])
    return symbols, np.flatnonzero(symbols == 0), np.delete(owner, joined)


def kernel_sums(symbols: np.ndarray, begins: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Each word's normalised kernel vector times ``table``, which has a row for each subsequence."""
    if not len(begins):
        return np.zeros((0, *table.shape[1:]), dtype=np.float32)
    word = np.cumsum(symbols == 0, dtype=np.int32)
    wide = symbols.astype(np.int32)
    total = np.zeros((len(symbols), *table.shape[1:]), dtype=np.float32)
    for near, far in _GAPS:
        if len(symbols) > far:
            inside = word[far:] == word[:-far]
            at = (wide[:-far] * _LETTERS + wide[near:len(wide) - far + near]) * _LETTERS + wide[far:]
            weight = inside * np.float32(DECAY ** (far - 2))
            total[:-far] += table[at] * (weight if table.ndim == 1 else weight[:, None])
    sizes = np.minimum(np.diff(np.append(begins, len(symbols))), _LONGEST - 1)
    norms = _norms()[sizes]
    return np.add.reduceat(total, begins, axis=0) / (norms if table.ndim == 1 else norms[:, None])


def word_keys(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's letters and their places."""
    if not len(begins):
        return np.zeros(0, dtype=np.uint64)
    place = np.arange(len(symbols)) - np.repeat(begins, np.diff(np.append(begins, len(symbols))))
    return np.add.reduceat(_letter_keys()[symbols, place % _PLACES] * (place // _PLACES + 1).astype(np.uint64), begins)


@lru_cache(maxsize=1)
def _letter_keys() -> np.ndarray:
    return np.random.default_rng(5).integers(0, 1 << 64, (_LETTERS, _PLACES), dtype=np.uint64)


@dataclass
class ToxicityModel:
    """Weights per subsequence, the decision offset, the slope and middle of the probability curve, and whole words.

    ``insults`` and ``harmless`` hold the sorted ``word_keys`` of words that are known as they stand.
    """

    weights: np.ndarray
    offset: float = 0.0
    slope: float = 0.0
    middle: float = 0.0
    insults: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.uint64))
    harmless: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.uint64))

    def worst_words(self, texts: list[str]) -> np.ndarray:
        """The highest decision value among each text's words, -2 for a text without any or with only mild ones.

        A word that is an insult as it stands lies at least 1 above the middle, one known as harmless does not count.
        """
        symbols, begins, owner = spell(texts)
        worst = np.full(len(texts), -2.0)
        np.maximum.at(worst, owner, self.word_values(symbols, begins))
        return worst

    def word_values(self, symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
        values = kernel_sums(symbols, begins, self.weights) + self.offset
        if len(self.insults) or len(self.harmless):
            keys = word_keys(symbols, begins)
            values[_listed(keys, self.harmless)] = -2
            insults = _listed(keys, self.insults)
            values[insults] = np.maximum(values[insults], self.middle + 1)
        return values

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic."""
        if not self.slope:
            return np.zeros(len(texts))
        return 1 / (1 + np.exp(-self.slope * (self.worst_words(texts) - self.middle)))


def _listed(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys stand in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(keys), dtype=bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and beginnings of words written with the bytes 96 to 127."""
    symbols = np.frombuffer(b"`" + b"`".join(words), dtype=np.uint8) - 96
    return symbols, np.flatnonzero(symbols == 0)


def _word_sets(texts: list[str]) -> list[set[bytes]]:
    out = []
    for text in texts:
        symbols, _, _ = spell([text])
        out.append(set((symbols + 96).tobytes().split(b"`")) - {b""})
    return out


def _marks(word: bytes) -> set[bytes]:
    """The five-letter stems of a word and the word itself, with its beginning and end."""
    word = b"`" + word + b"`"
    return {word, *(word[k:k + 5] for k in range(len(word) - 4))}


def _unlike(words: list[set[bytes]]) -> list[set[bytes]]:
    """One text of each kind: near copies mostly share the word that comes first in a random order."""
    return list({min(own, key=hash_of, default=b""): own for own in words}.values())


def _insult_marks(toxic: list[set[bytes]], clean: list[set[bytes]]) -> set[bytes]:
    """Stems and whole words that occur in so many toxic and so few clean texts that chance does not explain it."""
    toxic = _unlike(toxic)
    counts = Counter(mark for words in toxic for mark in set().union(*map(_marks, words)))
    share = sum(map(len, toxic)) / max(1, sum(map(len, toxic)) + sum(map(len, clean)))
    least = max(3, np.log(100 * len(counts) + 1) / -np.log(min(share, 0.9)))
    often = {mark for mark, n in counts.items() if n >= least}
    innocent = Counter(mark for words in clean for mark in often & set().union(*map(_marks, words)))
    return {mark for mark in often if innocent[mark] * 50 * len(toxic) <= counts[mark] * len(clean)}


def _altered(words: list[bytes], copies: int, seed: int) -> list[bytes]:
    """Copies of words of four letters or more with a letter inserted, or in every third copy left out, inside the word."""
    rng, out = np.random.default_rng(seed), {}
    for word in words:
        for k in range(copies if len(word) > 3 else 0):
            skipped = k % 3 == 2
            at = int(rng.integers(1, len(word) - skipped))
            letter = b"" if skipped else bytes([int(rng.integers(97, 128))])
            out[word[:at] + letter + word[at + skipped:]] = None
    return list(out)


def _fit_margin(features: np.ndarray, sign: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps."""
    at = np.zeros(features.shape[1])
    penalty = ridge * np.eye(len(at))
    penalty[-1, -1] = 1e-9
    for _ in range(30):
        active = sign * (features @ at) < 1
        part = features[active] * weight[active, None]
        step = np.linalg.solve(part.T @ features[active] + penalty, part.T @ sign[active])
        if np.abs(step - at).max() < 1e-6:
            break
        at = step
    return at


def fit_toxicity(texts: list[str], toxic: list[bool]) -> ToxicityModel:
    """Learn from labelled texts. Without both kinds of label, every text scores 0."""
    return fit_words(_word_sets(texts), toxic)


def fit_words(words: list[set[bytes]], toxic: list[bool]) -> ToxicityModel:
    """Learn from the distinct words of labelled texts, spelled with the bytes 96 to 127.

    Words holding a stem that marks toxic texts are examples of insults, and so are altered copies of those that
    consist mostly of such stems. Other copies serve to place the middle. The words of clean texts
    are examples of others, first a spread of them, then in three
    rounds those that the model finds most insulting.
    """
    nothing = ToxicityModel(np.zeros(_LETTERS ** 3, dtype=np.float32))
    bad, good = ([w for w, t in zip(words, toxic) if t is kind] for kind in (True, False))
    marks = _insult_marks(bad, good) if bad and good else set()
    whole = sorted(mark[1:-1] for mark in marks if mark[:1] == mark[-1:] == b"`")
    stems = {mark for mark in marks if len(mark) <= 5}
    innocent = sorted(set().union(*good), key=lambda w: hash_of(w)) if good else []
    known = set(innocent)
    insults = Counter(w for own in bad for w in own if w not in known and _marks(w) & stems)
    positive = [w for w, _ in sorted(insults.items(), key=lambda x: (-x[1], hash_of(x[0])))[:1500]]
    found = np.sort(word_keys(*_spelled(whole))) if whole else nothing.insults
    if not innocent or not marks:
        return nothing
    if not positive:
        return ToxicityModel(nothing.weights, offset=-1.0, slope=SLOPE, insults=found)
    telling = [w for w in positive if 2 * len(_marks(w) & stems) >= len(_marks(w)) - 1][:ALTERED_WORDS]
    altered = sorted((w for w in _altered(telling, ALTERED_COPIES, 1) if w not in known), key=hash_of)
    taught = set(altered)
    fresh = sorted((w for w in _altered(telling, ALTERED_COPIES, 2) if w not in known and w not in taught), key=hash_of)
    fresh = fresh[:len(bad)]
    negative = innocent[:3000]
    symbols, begins = _spelled(innocent)
    edges = np.append(begins, len(symbols))
    model = nothing
    for turn in range(4):
        landmarks = positive[:LANDMARKS // 4] + altered[:LANDMARKS // 4] + negative[-(LANDMARKS // 2):]
        vectors = np.zeros((_LETTERS ** 3, len(landmarks)), dtype=np.float32)
        for k, landmark in enumerate(landmarks):
            own = np.append(0, np.frombuffer(landmark, dtype=np.uint8) - 96).astype(np.int64)
            for near, far in _GAPS:
                at = (own[:-far] * _LETTERS + own[near:len(own) - far + near]) * _LETTERS + own[far:]
                np.add.at(vectors[:, k], at, DECAY ** (far - 2) / _norms()[min(len(own), _LONGEST - 1)])
        values, basis = np.linalg.eigh(kernel_sums(*_spelled(landmarks), vectors).astype(float))
        strong = values > 1e-3
        basis = basis[:, strong] / np.sqrt(values[strong])
        insulting = positive + altered
        examples = insulting + negative
        near = np.concatenate([kernel_sums(*_spelled(examples[k:k + 500]), vectors) for k in range(0, len(examples), 500)])
        sign = np.where(np.arange(len(examples)) < len(insulting), 1.0, -1.0)
        weight = np.where(sign > 0, 1 / len(insulting), 1 / len(negative))
        at = _fit_margin(np.column_stack([near @ basis, np.ones(len(near))]), sign, weight)
        model = ToxicityModel((vectors @ (basis @ at[:-1])).astype(np.float32), float(at[-1]))
        values = np.concatenate([
            kernel_sums(symbols[edges[k]:edges[min(k + 50_000, len(begins))]],
                        begins[k:k + 50_000] - edges[k], model.weights) for k in range(0, len(begins), 50_000)])
        if turn < 3:
            hard = [innocent[k] for k in np.argsort(-values, kind="stable")[:1000]]
            negative = list(dict.fromkeys(negative + hard[::-1])) if turn else negative + hard[::-1]
    harmless = _common_words([innocent[k] for k in np.flatnonzero(values + model.offset > -0.5)], good, bad)
    if harmless:
        model.harmless = np.sort(word_keys(*_spelled(harmless)))
    worst = np.array([max(model.word_values(*_spelled(list(own))), default=-2.0) if own else -2.0 for own in words])
    changed = kernel_sums(*_spelled(fresh), model.weights) + model.offset if fresh else np.zeros(0)
    model = _calibrated(model, np.append(worst, changed), np.append(np.array(toxic), np.ones(len(fresh), dtype=bool)))
    model.insults = found
    return model


def _common_words(words: list[bytes], clean: list[set[bytes]], toxic: list[set[bytes]]) -> list[bytes]:
    """Those of ``words`` in at least three clean texts and no larger part of the toxic ones."""
    wanted = set(words)
    here, there = (Counter(w for own in texts for w in own & wanted) for texts in (clean, toxic))
    return [w for w in words if here[w] >= 3 and here[w] * len(toxic) >= there[w] * len(clean)]


def hash_of(word: bytes) -> int:
    """An order of words that has nothing to do with their letters."""
    return zlib.crc32(word) * 2654435761 % (1 << 32)


def _calibrated(model: ToxicityModel, worst: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Put the middle where fewest texts fall on the wrong side, in the centre of the gap."""
    order = np.argsort(worst)
    values, marks = worst[order], toxic[order]
    wrong = np.append(0, np.cumsum(marks)) + np.append(np.cumsum(~marks[::-1])[::-1], 0)
    edges = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    width = np.concatenate([[0], np.diff(values), [0]])
    best = max(np.flatnonzero(wrong == wrong.min()), key=lambda k: width[k])
    model.slope, model.middle = SLOPE, float(edges[best])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, toxic_texts: int = TOXIC_TEXTS,
                   clean_texts: int = CLEAN_TEXTS) -> ToxicityModel:
    """Fit a model on at most ``toxic_texts`` and ``clean_texts`` labelled texts of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``; an id labelled both ways counts as
    toxic, NULLs are left out. The texts are chosen by a hash of the id. Only their distinct words are sent on, to
    the one task that fits the model, and only the model returns from there.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for kind, most in ((1, toxic_texts), (0, clean_texts))]
    words = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
             .select((F.col("toxic") == 1).alias("toxic"), "text").mapInArrow(_distinct_words, "toxic boolean, words binary"))
    fitted = words.repartition(1).mapInArrow(_fit_in_task, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else fit_words([], [])


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [b"`".join(sorted(_word_sets([text or ""])[0])) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], names=["toxic", "words"])


def _fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((words, toxic) for batch in batches for toxic, words in zip(*(c.to_pylist() for c in batch.columns)))
    model = fit_words([set(words.split(b"`")) - {b""} for words, _ in rows], [toxic for _, toxic in rows])
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity``, 0 to 1, from every whole text.

    A column of that name is replaced. NULL and empty texts score like texts
    without any insult.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
            out, first = [np.zeros(0)], 0
            while first < len(ends):
                limit = CHUNK_CHARACTERS + (ends[first - 1] if first else 0)
                last = max(first + 1, int(np.searchsorted(ends, limit)))
                out.append(shared.value.scores([t or "" for t in texts.slice(first, last - first).to_pylist()]))
                first = last
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(out))],
                                             names=[*batch.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, toxicity double")
