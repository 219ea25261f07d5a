import re

import numpy as np

from fleetpulse.llm import words as w


def test_words_are_split_and_equal_words_share_hashes():
    texts = ["The cat", "", None, "a the  CAT!cat ", "é-É", "--"]
    got = w.hash_words(texts)
    plain = [re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (t or "").lower()) for t in texts]
    assert [len(got.of(i)) for i in range(len(texts))] == [len(p) for p in plain]
    pairs = {(x, int(h)) for i, p in enumerate(plain) for x, h in zip(p, got.of(i))}
    assert len(pairs) == len({x for x, _ in pairs}) == len({h for _, h in pairs})


def test_running_hashes_do_not_depend_on_position():
    a = w.hash_words(["one two three four five", "x y one two three four five z"])
    assert w.running_hashes(a.of(0), 5)[0] in w.running_hashes(a.of(1), 5)
    assert len(np.unique(w.running_hashes(a.of(1), 3))) == 6
    assert len(w.running_hashes(a.of(0), 6)) == 0


def test_chunks_cover_all_rows():
    texts = ["x" * 10, None, "y" * (w.CHUNK_BYTES + 1), "", "z"]
    assert [i for part in w.chunks(texts) for i in range(part.start, part.stop)] == list(range(5))
    assert list(w.chunks([])) == []
