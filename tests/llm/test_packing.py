import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from llm.conftest import rows_of
from tessera.llm import packing
from tessera.llm.queries import vocabulary


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizers")
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def words(tokenizer):
    return vocabulary()


def test_words_encode_as_whole_texts_do(tokenizer, words):
    texts = ["", " ", "a  b", "a \n b", "a\n b", "x \n\n  y ", " lead", "tail ", "don't we'll", "  a 　 b", "a<|endoftext|> b", "\x00 a", "é ß 漢字 😀", "a\t b\r\n c", "a  b"]
    own = random.Random(0)
    texts += ["".join(own.choice([" ", " ", "\n", "a", "B", "é", "'s", "1", ".", "\t", " "]) for _ in range(30)) for _ in range(500)]
    encode = packing.Encoder(words)
    for _ in range(2):  # the second time from kept words
        for text, ids in zip(texts, map(encode, texts)):
            assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_token_has_one_place(odd_docs, tokenizer, words):
    capacity = 64
    texts = rows_of(odd_docs, "text")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed(odd_docs, words, capacity).collect():
        assert len(r["ids"]) == 4 * r["length"] <= 4 * capacity
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, r in texts.items():
        own = sorted(pieces[i])
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2]
        assert b"".join(p[3] for p in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert [p[0] for p in own] == list(range(len(own))) and all(p[2] == capacity for p in own[1:])
        assert [p[1] for p in own] == [sum(q[2] for q in own[:k]) for k in range(len(own))]
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity


def fewest(lengths, capacity):
    """The smallest number of sequences, by trying everything."""
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for r in {r for r in rooms if r >= lengths[k]}:
            rest = list(rooms)
            rest[rest.index(r)] -= lengths[k]
            place(k + 1, rest)
        place(k + 1, [*rooms, capacity - lengths[k]])

    lengths = sorted(lengths, reverse=True)
    place(0, [])
    return best


def test_reduction_never_costs_a_sequence():
    own = random.Random(1)
    for _ in range(300):
        capacity = own.choice([10, 17, 30])
        lengths = [own.randrange(1, capacity + 1) for _ in range(own.randrange(1, 9))]
        counts = [lengths.count(n) for n in range(capacity + 1)]
        fixed = sum(g.count for g in packing.reduce_by_dominance(counts, capacity))
        rest = [n for n, c in enumerate(counts) for _ in range(c)]
        assert fixed + fewest(rest, capacity) == fewest(lengths, capacity), (capacity, lengths)


def at_least(counts, capacity):
    """A lower bound: pieces over half need a sequence each, and smaller ones fill only the room beside those they fit."""
    best = 0
    for least in range(capacity // 2 + 1):
        alone = sum(c for n, c in counts.items() if n > capacity - least)
        large = [(n, c) for n, c in counts.items() if capacity - least >= n > capacity / 2]
        small = sum(n * c for n, c in counts.items() if capacity / 2 >= n >= least)
        room = sum((capacity - n) * c for n, c in large)
        best = max(best, alone + sum(c for _, c in large) + max(0, -(-(small - room) // capacity)))
    return best


def test_plan_places_all_ranks_once():
    own = random.Random(2)
    for capacity in (12, 1_024):
        counts = {own.randrange(1, capacity + 1): own.randrange(1, 400) for _ in range(200)}
        places = packing.plan(counts, capacity)
        ranks = defaultdict(list)
        for length, first, end, _, _ in places:
            ranks[length].append((first, end))
        for n, count in counts.items():
            own_ranks = sorted(ranks[n])
            assert own_ranks[0][0] == 0 and own_ranks[-1][1] == count and all(a[1] == b[0] for a, b in zip(own_ranks, own_ranks[1:]))
        used = max(s + e - f for _, f, e, s, _ in places)
        assert used <= 1.02 * at_least(counts, capacity) + 1


def test_plan_depends_on_the_distinct_lengths_only():
    for counts in ({600: 10**9, 400: 10**9}, {500: 10**9 + 1, 7: 3}, {n: 10**8 + n for n in range(1, 1_025)}):
        places = packing.plan(counts)
        assert len(places) <= 40 * len(counts) + 1_024
        assert sum((end - first) * n for n, first, end, _, _ in places) == sum(n * c for n, c in counts.items())
    assert len(packing.plan({600: 10**9, 400: 10**9})) == 2


def test_no_documents(no_docs, words):
    assert packing.packed(no_docs, words).count() == 0


def test_very_long_white_space(monkeypatch):
    encode = packing.Encoder(vocabulary())
    texts = ["a  b" + " " * 900 + "c", "\n" * 700, "x" + "\n" * 500 + "y z" + " \t\n" * 300, " " * 450 + "　word", "no blank"]
    want = [encode(t) for t in texts]
    assert len(encode(" " * 2_000_000 + "end")) == 4 * (1_999_999 + len(encode(" end")) // 4)
    assert len(encode("\n" * 2_000_000)) == 4 * 1_000_000
    monkeypatch.setattr(packing, "LONG_BLANK", 400)
    assert [packing.Encoder(vocabulary())(t) for t in texts] == want
