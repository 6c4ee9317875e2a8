import os
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.helpers import corpus, documents
from vitrine.llm.packing import pack_documents, pack_lengths
from vitrine.llm.token_bytes import WordEncoder
from vitrine.llm.token_records import frame, read_token_records, unframe, write_token_records

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(FILE)


def ids_of(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_word_cache_gives_the_library_ids():
    rng, encode = random.Random(2), WordEncoder(FILE)
    parts = [" ", "\n", "\t", "  ", "\xa0", "\x85", "\x1f", "a", "é", "中", "word", "Word.", "it's", "'ll", "12", "²", "ª", ".",
             ",", "<|endoftext|>", "😀", "_", " x", "\ny", "\r\n", "​", "﻿"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    texts += [" ".join(rng.choice(["ab", "Ab.", "ñu!", "\nz", "9.", "中文", "a\nb"]) for _ in range(9)) for _ in range(2000)]
    for text in texts + [t or "" for _, t in corpus()]:
        assert encode(text) == packed(ids_of(text)), repr(text)


def test_records_round_trip(spark, tmp_path):
    rows = corpus(8)
    df = documents(spark, rows).withColumnRenamed("lang", "ids")
    write_token_records(spark, df, str(tmp_path / "records"), FILE, 2)
    start, want = 0, {}
    for i, text in sorted(rows, key=lambda x: x[0]):
        ids = [*ids_of(text), 2]
        want[i] = (start, packed(ids))
        start += len(ids)
    for seed in (None, 5):
        back = read_token_records(spark, str(tmp_path / "records"), 16, seed).collect()
        assert len(back) == len(rows)
        assert {r.doc_id: (r.start, bytes(r.ids)) for r in back} == want


def test_damage_is_noticed():
    record = frame(b"payload") + frame(b"")
    assert unframe(memoryview(record), 0) == (b"payload", 23)
    assert unframe(memoryview(record), 23)[0] == b""
    for at in range(23):
        broken = bytearray(record)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            unframe(memoryview(bytes(broken)), 0)


def test_empty_and_unnamed_rows(spark, tmp_path):
    df = spark.createDataFrame([(None, "a", 1), (2, None, 2), (2, "", 3), (None, "b", 4)],
                               "doc_id long, text string, part int")
    write_token_records(spark, df, str(tmp_path / "some"), FILE, 2)
    assert sorted(r.start for r in read_token_records(spark, str(tmp_path / "some")).collect()) == [0, 2, 4, 5]
    write_token_records(spark, df.where("false"), str(tmp_path / "none"), FILE, 2)
    assert read_token_records(spark, str(tmp_path / "none")).count() == 0
    assert pack_documents(spark, df, FILE).count() == 4
    assert pack_documents(spark, df.where("false"), FILE).count() == 0


def test_packing_places_every_token_once(spark):
    rows = corpus(9)
    placed, pieces = defaultdict(list), defaultdict(list)
    for r in pack_documents(spark, documents(spark, rows), FILE, 0, 256).collect():
        placed[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for i, text in rows:
        ids, at = [*ids_of(text), 0], 0
        for k, (piece, start, length, check) in enumerate(sorted(pieces[i])):
            assert (piece, start, check) == (k, at, zlib.crc32(packed(ids[at:at + length])))
            assert length == 256 or k == 0
            at += length
        assert at == len(ids)
    for own in placed.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256


@pytest.mark.parametrize("shape, most", [("falling", 1.005), ("even", 1.04)])
def test_packing_is_close_to_full(shape, most):
    draw = np.random.default_rng(3)
    lengths = draw.integers(1, 2049, 20000) if shape == "even" else 1 + draw.exponential(400, 20000).astype(int) % 2048
    sequences, _ = pack_lengths(lengths, 2048)
    assert sequences.max() + 1 <= most * lengths.sum() / 2048
