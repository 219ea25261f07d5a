import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import bpe


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(os.path.join(tokenizer_dir, bpe.VOCABULARY_FILE))


def test_ids_and_texts_match_the_public_library(library, tokenizer_dir):
    codec = bpe.Codec(bpe.read_vocabulary(tokenizer_dir))
    rng = random.Random(1)
    letters = [chr(c) for c in [*range(0x180), 0x1680, 0x180E, *range(0x2000, 0x2010), 0x3000, 0xFEFF, 0x301, 0x1F600]]
    parts = ["the", " ", "  ", "'ll", "don't", "<|endoftext|>", "<|end", "12", "\n\n", "é", "---", "ing", "ab" * 300]
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 12))) for _ in range(3000) for pool in (letters, parts)]
    for text, ids in zip(texts, codec.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert codec.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_document_digests(spark, library, tokenizer_dir):
    texts = {1: "Hello world, hello", 2: None, 3: "", 4: "a b " * 30_000, 5: "Hello world, hello"}
    docs = spark.createDataFrame([(i, t, b"x") for i, t in texts.items()], "doc_id long, text string, token_ids binary")
    for r in bpe.token_digests(docs, tokenizer_dir).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    vocabulary = bpe.read_vocabulary(tokenizer_dir)
    encoded = bpe.encode(docs, vocabulary)
    decoded = encoded.select("text", bpe.decode(encoded.token_ids, spark, vocabulary).alias("decoded")).collect()
    assert all(r.decoded == (r.text or "") for r in decoded)
    assert bpe.token_digests(docs.limit(0), tokenizer_dir).count() == 0
