import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm.packing import (TextEncoder, assemble_sequences, default_ranks, pack_documents, plan_packing, read_ranks)


@given(st.dictionaries(st.integers(1, 60), st.integers(1, 40), min_size=1))
def test_plan_fills_sequences_without_gaps(counts):
    plan, sequences = sorted(plan_packing(counts, 60)), {}
    for row, (size, first, sequence, each, offset) in enumerate(plan):
        end = plan[row + 1][1] if row + 1 < len(plan) and plan[row + 1][0] == size else counts[size]
        for k in range(end - first):
            sequences.setdefault(sequence + k // each, []).append((offset + k % each * size, size))
    assert sum(map(len, sequences.values())) == sum(counts.values())
    for pieces in sequences.values():
        pieces.sort()
        ends = np.cumsum([size for _, size in pieces])
        assert [at for at, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= 60


def test_ids_equal_those_of_the_whole_text(documents):
    texts = [r.text for r in documents.collect()] + ["", None, " a", "a  b", "a \n b", "it's 12　   x", "<|endoftext|> é\n", "a<|endoftext|><|endoftext|> b", "<|endoftext|", "a\nb c"]
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = [ids.tolist() for block, bounds in TextEncoder(read_ranks(default_ranks())).encode_blocks(pa.array(texts))
           for ids in np.split(block, bounds[1:-1])]
    assert got == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_sequences_hold_every_piece(odd_documents):
    nameless = odd_documents.where("doc_id > 4").withColumn("doc_id", F.lit(None).cast("long"))
    places, tokens = pack_documents(odd_documents.union(nameless), read_ranks(default_ranks()), 64)
    sequences = {r.sequence_id: bytes(r.ids) for r in assemble_sequences(places, tokens).collect()}
    rows = places.collect()
    for r in rows:
        ids = sequences[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)]
        assert zlib.crc32(ids) == r.ids_crc32 and len(ids) == 4 * r.length
    assert {r.length for r in rows if r.piece > 0} == {64}
    assert sum(r.length for r in rows) == sum(map(len, sequences.values())) // 4
