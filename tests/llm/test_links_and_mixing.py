"""Near copies, vectors, components and source mixing against brute force."""

import random
import time
from collections import defaultdict

import numpy as np
import pytest

from churnwise.llm.components import connected_components
from churnwise.llm.ngram_join import _texts_of, link_documents, signatures
from churnwise.llm.shared_storage import stored, written
from churnwise.llm.source_mixing import mix_sources, take_mix
from churnwise.llm.vector_dedup import link_vectors


class Groups:
    def __init__(self, members):
        self.parent = {m: m for m in members}

    def least(self, m):
        while self.parent[m] != m:
            m = self.parent[m]
        return m

    def join(self, a, b):
        a, b = self.least(a), self.least(b)
        self.parent[max(a, b)] = min(a, b)


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(1000, 1060)]
    groups = Groups({x for link in links if link[0] != link[1] for x in link})
    for a, b in links:
        if a != b:
            groups.join(a, b)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame([*links, (None, 5)], "a long, b long")).collect()}
    assert got == {m: groups.least(m) for m in groups.parent}


def test_stored_steps_leave_no_shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {name for name in (files.getAllFiles().apply(i).getName() for i in range(files.getAllFiles().size())) if name.startswith("shuffle_")}

    before = shuffles()
    numbers = spark.range(1000).repartition(5, "id")
    kept = [stored(numbers), written(numbers)]
    end = time.monotonic() + 20
    while (left := {name for name in shuffles() - before if name.endswith(".data")}) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left
    assert [table.count() for table in kept] == [1000, 1000]


def _shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))) if words else frozenset()


def test_linked_documents(spark):
    rng = random.Random(5)
    texts = [None, "", "A b", "a B"]
    for _ in range(60):
        base = [f"w{rng.randrange(300)}" for _ in range(rng.choice([3, 5, 8, 10, 12, 14, 15, 16, 25, 40, 90]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2])):
                copy = copy[1:] if rng.random() < 0.5 else [*copy, f"z{rng.randrange(9)}"]
            texts.append(" ".join(copy))
    # A group larger than one block, with more and less distant copies.
    base = [f"v{i}" for i in range(120)]
    for _ in range(400):
        copy = list(base)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(120)] = f"u{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = [_shingles(t) for t in texts]
    groups = Groups(range(len(texts)))
    holders = defaultdict(list)
    for i, own in enumerate(sets):
        for j in {j for shingle in own for j in holders[shingle]}:
            if 100 * len(own & sets[j]) >= 85 * len(own | sets[j]):
                groups.join(i, j)
        for shingle in own:
            holders[shingle].append(i)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, component int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs).collect()}
    assert got == {i: (len(own), groups.least(i)) for i, own in enumerate(sets)}


def test_only_texts_to_compare_are_shuffled(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    got = {r.doc_id: r.text for r in _texts_of(docs, docs.where("doc_id % 500 = 7").select("doc_id")).collect()}
    assert {i for i in got if i % 500 == 7} == set(range(7, 5000, 500)) and len(got) < 100
    assert all(text == f"text {i}" for i, text in got.items())


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_linked_sets_share_a_signature(percent):
    rng = np.random.default_rng(8)
    for common in range(1, 60):
        for differing in range(common * (100 - percent) // percent + 1):
            for only_left in range(differing + 1):
                drawn = rng.integers(0, 2**63, common + differing, dtype=np.uint64)
                left, right = drawn[: common + only_left], np.r_[drawn[:common], drawn[common + only_left :]]
                assert np.isin(signatures(np.sort(left), percent), signatures(np.sort(right), percent)).any()


def test_linked_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + rng.normal(size=16) * rng.choice([0.02, 0.1, 1.0])).tolist(), int(i % 3)) for i in range(500)]
    rows += [(500 + i, rows[0][1], rows[0][2]) for i in range(30)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, [1.0], 1)]
    units = np.array([r[1] for r in rows])
    units /= np.linalg.norm(units, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    found = np.array([got[r[0]].n_links for r in rows])
    assert (found <= linked.sum(1)).all() and found.sum() >= 0.9 * linked.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([0, 1, 5, 40, 300]), rng.choice(["a", "b", "b", "b", None])) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (5000, None, "c"), (5001, "x " * 4000, "c")], "doc_id long, text string, source string")
    mixed = mix_sources(docs, group_rows=64)
    first = sorted(map(tuple, mixed.collect()))
    assert first == sorted(map(tuple, mix_sources(docs.repartition(5), group_rows=64).collect()))
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target, size = defaultdict(int), {}, defaultdict(int)
    for doc, own, source_size, goal, used in first:
        assert 0 <= used <= 2 * own
        taken[source[doc]] += used
        size[source[doc]] += own
        target[source[doc]] = goal
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for name, goal in target.items():
        assert goal <= 2 * size[name] and taken[name] == pytest.approx(goal, abs=2)
    assert take_mix(docs, mixed).selectExpr("sum(regexp_count(text, 'w|x'))").first()[0] == sum(taken.values())
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_uses_whole_documents(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(rng.randint(1, 200))), rng.choice("ab")) for i in range(300)]
    rows += [(1000 + i, f"one text of source number {i} " * (i + 1), f"s{i // 2}") for i in range(7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, group_rows=32)
    assert all(r.taken % r["size"] == 0 for r in mixed.collect())
    text = {i: t for i, t, _ in rows}
    assert all(r.text == text[r.doc_id] for r in take_mix(docs, mixed).collect())


def test_empty_tables(spark):
    assert link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_repeated_and_null_ids_share_what_the_mix_takes(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (None, "c d e", 0), (2, "f", 0), (3, None, 0)], "doc_id long, text string, size int")
    mixed = spark.createDataFrame([(1, 2, 4), (1, 2, 2), (None, 3, 3), (2, 1, 0), (3, 0, 0)], "doc_id long, size long, taken long")
    got = take_mix(docs, mixed)
    assert got.columns == docs.columns
    assert sorted(str(r.text) for r in got.collect()) == ["a b", "a b", "a b", "c d e"]
