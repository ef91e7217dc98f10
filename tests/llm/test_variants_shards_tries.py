"""Spelling variants, shards and conversation tries against brute force, on rows made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from churnwise.llm.conversation_trie import prefix_trie, turn_sequences
from churnwise.llm.shard_layout import shard_documents
from churnwise.llm.spelling_variants import group_variants


def _edits(word, letters):
    gone = {word[:i] + word[i + 1 :] for i in range(len(word))}
    other = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in letters}
    more = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (gone | other | more) - {word}


def test_word_forms(spark):
    rng = random.Random(3)
    long = "".join(rng.choice("abé") for _ in range(32))
    words = [None, "", "abc", "ÀÀÀÀÀ", "àÀÀÀÀ"] * 3 + [long, long + "b", "a" + long, long[:20] + "bb" + long[20:], "a" * 300, "a" * 301] * 3
    for _ in range(150):
        base = "".join(rng.choice("abé") for _ in range(rng.randrange(4, 9)))
        words += [base] * rng.choice([1, 2, 3, 3, 5, 6, 12, 40])
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 5 and n >= 3}
    expected = {}
    for word, n in counts.items():
        near = [(-counts[o], o) for o in _edits(word, "abéàÀ") if o in counts]
        first = min(near, default=None)
        form = first[1] if first and -first[0] >= 2 * n else None
        expected[word] = [form, None, n, len(near), -first[0] if form else None]
    for word, row in expected.items():
        root = word
        while expected[root][0]:
            root = expected[root][0]
        row[1] = root
    rows = spark.createDataFrame([(w, 0) for w in words], "word string, n int")
    got = [tuple(r) for r in group_variants(rows).collect()]
    assert sorted(got) == sorted((w, *row) for w, row in expected.items())
    assert sum(row[0] is not None for row in expected.values()) > 10
    assert group_variants(rows.limit(0)).count() == 0


@pytest.mark.parametrize("n", [0, 5, 1000])
def test_shards_are_even_and_keep_equal_texts_together(spark, n):
    rng = random.Random(n)
    # A third of the rows has one text; others come in small groups or alone. Null and repeated ids are dealt out too.
    texts = [rng.choice(["hot", f"pair {i // 2}", f"é {i}"]) for i in range(n)]
    rows = [(None if i == 3 else i // 2 * 2 if i < 8 else i, t if i else None, i) for i, t in enumerate(texts)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard int"), shards=8).collect()
    assert Counter((r.doc_id, r.size) for r in got) == Counter((d, len((t or "").encode()) + 8) for d, t, _ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == n
    if n == 1000:
        where = defaultdict(set)
        for r in got:
            where[r.text_crc32].add(r.shard)
        held = Counter(texts)
        apart = sum(len(shards) > 1 for crc, shards in where.items())
        assert apart <= 0.05 * sum(c > 1 for c in held.values()) + 1


def test_shards_follow_links_of_several_kinds(spark):
    rows = [(i, f"text {i}", f"site {i % 40}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string")
    got = shard_documents(docs, shards=4, linked_by=[F.col("text"), F.col("site")]).collect()
    where = defaultdict(Counter)
    for r in got:
        where[r.doc_id % 40][r.shard] += 1
    assert sum(c.most_common(1)[0][1] for c in where.values()) > 700


def _trie(convs):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs:
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])

    def below(node):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        parts = [below(c) for c in children[node]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    for node, held in members.items():
        ends = sorted(conv for conv, turns in convs if turns == node)
        yield (min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children[node]), *below(node), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())


@pytest.mark.parametrize("container_turns", [3, 50, 10_000])
def test_conversation_trie(spark, container_turns):
    rng = random.Random(4)
    # A third of the conversations is the same; turns come unordered, with null roles, texts and numbers.
    convs = {c: tuple((rng.choice(["user", ""]), rng.choice(["hé", "", "so"])) for _ in range(rng.randrange(1, 7))) for c in range(120)}
    for c in range(0, 120, 3):
        convs[c] = (("user", "same"), ("", "old")) * 5
    rows = [(c, t or None, role or None, text or None, 1) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    sequences = turn_sequences(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int"))
    sequences = sequences.unionByName(spark.createDataFrame([(500, None)], "conv_id long, turns array<struct<id:bigint,bytes:bigint>>"))
    got = [tuple(r) for r in prefix_trie(sequences, container_turns).collect()]
    assert Counter(got) == Counter(_trie([*convs.items(), (500, ())]))
    assert prefix_trie(sequences.limit(0), container_turns).count() == 0
