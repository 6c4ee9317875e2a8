import os
import random

import numpy as np
from sentencepiece import SentencePieceProcessor

from tests.llm.helpers import corpus, documents
from vitrine.llm.piece_bpe import PieceModel, encode_and_decode

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=FILE)
PARTS = [" ", "\n", "\t", "  ", "   ", "▁", "a", "b", "é", "中", "word", "the", "The", "</s>", "<s>", "<unk>", "<0x41>", "😀",
         "\x00", " \n", "\n ", "aaaa", "ing", "er", "tion", "....", "----"]


def test_equals_the_library():
    rng, model = random.Random(4), PieceModel(FILE)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(5000)]
    texts += ["", " " * 300, "a" * 3000, "ab" * 999, "\n" * 50, "a" + " " * 77 + "b"] + [t or "" for _, t in corpus()]
    found = [np.frombuffer(code, dtype="<i4").tolist() for code in model.encode(texts)]
    assert found == LIBRARY.encode(texts)
    for _ in range(500):
        ids = [rng.randrange(LIBRARY.vocab_size()) for _ in range(rng.randint(0, 9))]
        assert model.decode(np.array(ids, dtype=np.int64), np.array([len(ids)])) == [LIBRARY.decode(ids)]


def test_documents(spark):
    rows = corpus(2)
    want = {i: ([*LIBRARY.encode(t or ""), LIBRARY.eos_id()], LIBRARY.decode(LIBRARY.encode(t or ""))) for i, t in rows}
    df = documents(spark, rows)
    assert {r.doc_id: (r.ids, r.decoded) for r in encode_and_decode(spark, df, FILE).collect()} == want
    assert encode_and_decode(spark, df.where("false"), FILE).count() == 0
