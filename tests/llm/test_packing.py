"""Packing: token ids against the reference tokenizer, gapless sequences, and few of them."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm.encoder import VOCABULARY, read_vocabulary
from marquee.llm.packing import pack_documents, plan_bins


def test_pieces_restore_the_documents(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["für", "the", "<|endoftext|>", "naïve\n", "1234", "don't", "  ", "漢字", "🙂"]) for _ in range(rng.choice([3, 200, 900]))) for _ in range(60)]
    texts += [None, "", " ", "a" * 20_000, "é\x00\x07"]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    got = pack_documents(table, read_vocabulary(), capacity=256, with_ids=True).toPandas()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    for i, text in enumerate(texts):
        parts = got[got["doc_id"] == i].sort_values("piece")
        ids = np.concatenate(parts["ids"].tolist())
        assert ids.tolist() == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert parts["start"].tolist() == [0, *parts["length"].cumsum()[:-1]] and (parts["length"][1:] == 256).all()
        assert [zlib.crc32(np.asarray(p, dtype="<u4").tobytes()) for p in parts["ids"]] == parts["ids_crc32"].tolist()
    placed = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (placed["offset"].first() == 0).all() and (placed["length"].sum() <= 256).all()
    assert (placed["length"].cumsum() - got["length"].loc[placed["length"].cumsum().index] == got["offset"].loc[placed["length"].cumsum().index]).all()


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), read_vocabulary()).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 100])
    counts = {n: rng.choice([1, 2, 7, 300]) for n in rng.sample(range(1, capacity + 1), rng.randrange(1, capacity))}
    places = plan_bins(counts, capacity)
    bins = {}
    for i, (length, rank, per_bin, first, offset) in enumerate(places):
        end = places[i + 1][1] if i + 1 < len(places) and places[i + 1][0] == length else counts[length]
        for k in range(end - rank):
            bins.setdefault(int(first + k // per_bin), []).append((int(offset + k % per_bin * length), int(length)))
    assert sum(map(len, bins.values())) == sum(counts.values())
    for items in bins.values():
        at = 0
        for offset, length in sorted(items):
            assert offset == at
            at += length
        assert at <= capacity and sum(3 * n > capacity for _, n in items) <= 2
    longest_first = []
    for n in sorted((n for n in counts for _ in range(counts[n])), reverse=True):
        fits = [i for i, free in enumerate(longest_first) if free >= n]
        if fits:
            longest_first[min(fits, key=longest_first.__getitem__)] -= n
        else:
            longest_first.append(capacity - n)
    assert len(bins) <= len(longest_first) * 1.02 + 1
