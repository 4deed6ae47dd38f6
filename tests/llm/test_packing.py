"""Packing: exact ids, whole round trip, gapless sequences, and few of them."""

from __future__ import annotations

import os
import random
from collections import defaultdict

from tokenizers import Tokenizer

from reviewlens.llm.packing import pack, plan, token_sequences

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_sequences_give_back_every_document(spark, odd_docs):
    docs = odd_docs.unionByName(spark.createDataFrame([(9, "ends <|endoftext|> here", "en", "a", 1, "", "", 1)], odd_docs.schema))
    packed = pack(docs, FILE, capacity=64, keep_ids=True).cache()
    sequences = {r["sequence_id"]: r["ids"] for r in token_sequences(packed).collect()}
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        ids = sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]]
        assert ids == r["ids"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], ids))
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in filled.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    encode = Tokenizer.from_file(FILE).encode
    for r in docs.distinct().collect():
        expected = [*encode(r["text"] or "", add_special_tokens=False).ids, 0]
        got = sorted(pieces[r["doc_id"]])
        copies = 2 if r["doc_id"] == 1 else 1
        assert sum((ids for _, _, ids in got[::copies]), []) == expected
        assert all(len(ids) == 64 for piece, _, ids in got if piece)
        assert [start for _, start, _ in got[::copies]] == [sum(len(x[2]) for x in got[::copies][:k]) for k in range(len(got) // copies)]


def test_empty_table(no_docs):
    assert pack(no_docs, FILE).count() == 0


def test_plan_places_each_piece_once_in_few_sequences():
    draw = random.Random(1)
    for capacity, top in ((2048, 2048), (100, 40), (100, 100), (2048, 700), (9, 9)):
        lengths = [min(top, 1 + int(draw.expovariate(4 / top))) for _ in range(3000)]
        counts = {x: lengths.count(x) for x in set(lengths)}
        placed, used = defaultdict(int), defaultdict(list)
        for s in plan(counts, capacity):
            assert s.first == placed[s.length]
            placed[s.length] += s.each * s.bins
            for b in range(s.bins):
                used[s.sequence + b] += [(s.offset + k * s.length, s.length) for k in range(s.each)]
        assert placed == counts
        for places in used.values():
            places.sort()
            assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:], strict=False)) and sum(places[-1]) <= capacity
        assert len(used) <= 1.02 * -(-sum(lengths) // capacity) + 1
