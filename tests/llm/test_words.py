import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm.words import PUNCTUATION, SlotCache, WordReader, text_blocks

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbB1 .\n-éЖ", max_size=30)), max_size=12)


@given(TEXTS, st.integers(1, 40))
def test_words_are_those_of_the_regular_expression(texts, block_bytes):
    reader, found = WordReader(PUNCTUATION), []
    for _, data, offsets in text_blocks(pa.array(texts, pa.string()), block_bytes):
        words = reader.read(data, offsets)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            found.append([words.text_of(i).decode() for i in range(a, b)])
            assert all(words.hashes[i] == reader.hash_of(words.text_of(i).lower()) for i in range(a, b))
    assert found == [re.findall(r"[0-9A-Za-z\u0080-\U0010FFFF]+", t or "") for t in texts]


def test_cache_returns_what_was_computed_even_when_slots_clash():
    cache, hashes = SlotCache(1, bits=2), np.random.default_rng(1).integers(1, 1 << 63, 200, dtype=np.uint64)
    for _ in range(3):
        assert (cache.get(hashes, lambda new: (hashes[new] % 97)[:, None].astype(float))[:, 0] == hashes % 97).all()
