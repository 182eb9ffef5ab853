import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ferry.llm.packing import WordTokenizer, cut, pack

ODD = ["", " ", "\n\n", "a", "It's  A\ttest of\x1cNFC é ́x İΣ", "<|endoftext|> x<|startoftext|>y", "$$$ 12 ½ don't\r\nwe'll", "word " * 5000, "ü" * 3000, "\x0b日本語 текст"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_remembered_words_give_the_same_ids(vocabulary):
    whole, own = Tokenizer.from_file(vocabulary), WordTokenizer(vocabulary)
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("aB' é́\n\t .9s<|>\x1f", k=60)) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(own.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_cuts_cover_documents():
    for tokens in range(1, 9000):
        pieces = cut(tokens)
        assert sum(pieces) == tokens and min(pieces) > 0 and max(pieces) <= 2048 and len(pieces) < 9 + tokens // 2048


@pytest.mark.parametrize("parts", [1, 7])
def test_every_id_once_without_gaps(spark, vocabulary, parts):
    rng = random.Random(3)
    texts = ODD + [None] + [" ".join(rng.choices(["alpha", "beta", "gamma", "x"], k=rng.randrange(3000))) for _ in range(300)]
    rows = [(i, t, "k") for i, t in enumerate(texts)] + [(None, "no id", "k")]
    df = spark.createDataFrame(rows, "doc_id int, text string, share string").repartition(parts)
    got = pack(df, vocabulary, with_ids=True).collect()
    whole, documents, sequences = Tokenizer.from_file(vocabulary), defaultdict(list), defaultdict(list)
    for r in got:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        documents[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, _ in rows:
        ids = [i for _, piece, _ in sorted(documents[doc_id]) for i in piece]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert {n for _, _, n in documents[doc_id]} == {len(ids)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    tokens = sum(r.length for r in got)
    assert len(sequences) * 2048 < 1.04 * tokens + 2048
    assert pack(df.limit(0), vocabulary).collect() == []
