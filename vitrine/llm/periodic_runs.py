"""Stretches of words that repeat themselves at least four times in a row, and texts without the repeats.

The last word of a repetition ends a phrase that also ended one period earlier.
A suffix automaton holds all phrases of a stretch of words, the longer ones
below the shorter ones that end them. Each appended word gives all phrases that it ends a
new last occurrence: the path from the whole prefix up to the root is recoloured, as the access operation of a
link-cut tree does. Every one-coloured segment of the old path tells how far back its longest
phrase ended before. If the phrase is longer than this distance, a square ends here, and the
phrase and the distance together are the repetition up to this word.

The tree no longer changes once all words are known, so its paths hang together by their largest
subtrees, and each path keeps its segments in a stack. Only words that recur
closely enough to be part of a repetition are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vitrine.llm.word_hashes import Words, mix, split_words, text_chunks

LEAST_WORDS = 6
LEAST_REPEATS = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The longest phrase and the parent of each state, and the state of every prefix. State 0 is the root."""
    longest, parent, following, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        state = len(longest)
        longest.append(longest[last] + 1)
        parent.append(0)
        following.append({})
        at, last = last, state
        while at >= 0 and word not in following[at]:
            following[at][word] = state
            at = parent[at]
        if at >= 0:
            target = following[at][word]
            if longest[target] > longest[at] + 1:
                copy = len(longest)
                longest.append(longest[at] + 1)
                parent.append(parent[target])
                following.append(following[target].copy())
                while at >= 0 and following[at].get(word) == target:
                    following[at][word] = copy
                    at = parent[at]
                parent[target] = copy
                target = copy
            parent[state] = target
        prefixes.append(state)
    return longest, parent, prefixes


def _path_heads(longest: list[int], parent: list[int]) -> list[int]:
    """The uppermost state of each state's path, when every state's path goes on into its largest subtree."""
    order = np.argsort(longest, kind="stable").tolist()
    size, heir = [1] * len(longest), [0] * len(longest)
    for state in reversed(order[1:]):
        above = parent[state]
        size[above] += size[state]
        if not heir[above] or size[state] > size[heir[above]]:
            heir[above] = state
    head = list(range(len(longest)))
    for state in order[1:]:
        if heir[parent[state]] == state:
            head[state] = head[parent[state]]
    return head


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every maximal run of at least six words and four periods."""
    longest, parent, prefixes = suffix_automaton(words)
    head = _path_heads(longest, parent)
    segments: list[list[tuple[int, int]]] = [[] for _ in longest]
    ends = {}
    for here, state in enumerate(prefixes):
        known = here
        while state > 0:
            top, depth = head[state], longest[state]
            path, passed = segments[top], []
            while path and path[-1][0] <= depth:
                passed.append(path.pop())
            if path and not (passed and passed[-1][0] == depth):
                passed.append((depth, path[-1][1]))
            # Longer phrases have ended less recently, so each end's longest phrase comes first from below.
            for phrase, before in reversed(passed):
                if before != known:
                    known, period = before, here - before
                    if phrase >= (LEAST_REPEATS - 1) * period and phrase + period >= LEAST_WORDS:
                        ends[here + 1 - phrase - period, period] = here + 1
            path.append((depth, here))
            state = parent[top]
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def _recurring(words: Words) -> Iterator[tuple[int, int]]:
    """Begins and ends of the stretches outside which no word can be part of a run.

    All words of a run but those of its first period have occurred within one period before. So for periods up to
    1, 2, 4, ... only long enough rows of such words matter, and what precedes them by a period.
    """
    count = len(words.hashes)
    keys = words.hashes ^ mix(words.docs.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    gap = np.full(count, count + 1)
    gap[order[same + 1]] = order[same + 1] - order[same]
    first = np.searchsorted(words.docs, words.docs)
    change = np.zeros(count + 1, dtype=np.int64)
    reach = 1
    while reach < 2 * count:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gap <= reach, [False]])))
        begins, ends = edges[::2], edges[1::2]
        least = max(LEAST_WORDS - 1, (LEAST_REPEATS - 1) * (reach // 2 + 1))
        rows = ends - begins >= least
        begins, ends = begins[rows], ends[rows]
        np.add.at(change, np.maximum(begins - reach, first[begins] if len(begins) else begins), 1)
        np.add.at(change, ends, -1)
        reach *= 2
    inside = np.cumsum(change)[:count] > 0
    piece = np.where(inside, words.docs + 1, 0)
    cuts = np.flatnonzero(np.diff(np.concatenate([[0], piece, [0]])))
    for begin, end in zip(cuts[:-1], cuts[1:]):
        if inside[begin]:
            yield int(begin), int(end)


def _without_repeats(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    words = text.split()
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[k] for k in np.flatnonzero(kept)]
    return b" ".join(words)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, texts = [], []
        for _, data, offsets in text_chunks(batch.column(1)):
            words = split_words(data, offsets)
            own = [[] for _ in offsets[1:]]
            for begin, end in _recurring(words):
                document = int(words.docs[begin])
                shift = begin - int(np.searchsorted(words.docs, document))
                _, ids = np.unique(words.hashes[begin:end], return_inverse=True)
                own[document] += [(start + shift, length, period) for start, length, period in find_runs(ids.tolist())]
            text = data.tobytes()
            texts += [_without_repeats(text[a:b], found) for a, b, found in zip(offsets[:-1], offsets[1:], own)]
            runs += own
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.list_(RUN)), pa.array(texts, pa.binary()).cast(pa.string())],
                                         names=["doc_id", "runs", "collapsed_text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of each whole text and the text without their repeats.

    A run is a stretch of consecutive words of at least four periods and six words that no neighbouring word
    continues; ``start`` counts words from 0, and runs are in order of ``start`` and ``period``. ``collapsed_text`` keeps the
    words that lie in no run beyond its first period, joined by single spaces. NULL and empty texts have no runs and
    an empty text. Every row is judged by itself, and other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _collapse, f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed_text string")
