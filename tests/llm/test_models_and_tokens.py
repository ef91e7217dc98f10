"""Toxicity, language model and tokenizers: held-out accuracy, plain counts and round trips."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from churnwise.llm import backoff_lm, toxicity
from churnwise.llm.backoff_lm import gram, score_documents, train
from churnwise.llm.bpe_codec import ForcedBoundaryCodec, encode_documents
from churnwise.llm.queries import tokenizer_file
from churnwise.llm.hash_filter import Filter
from churnwise.llm.unigram_counts import PieceCounter, count_tokens, ranked_vocabulary
from churnwise.llm.worker_memory import kept

FIELDS = "doc_id long, text string"
ODD = list("aAbstlv é\n\t  .,'09漢\U0001f642ß　\x85") + ["<|endoftext|>", "'s", "'ll", "the ", "\n\n", "\r"]


def _odd_texts(count, seed=3):
    rng = random.Random(seed)
    return ["".join(rng.choice(ODD) for _ in range(rng.randint(0, 14))) for _ in range(count)]


def test_bpe_equals_the_tokenizers_library(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        codec = ForcedBoundaryCodec(file.read())
    texts = _odd_texts(20_000)
    for text, (count, ids, decoded) in zip(texts, codec.encode_texts(pa.array(texts)), strict=True):
        expected = codec.tokenizer.encode(text, add_special_tokens=False).ids
        assert ids.decode() == ",".join(map(str, expected)) and count == len(expected)
        assert decoded == codec.tokenizer.decode(expected, skip_special_tokens=False) == text
    docs = spark.createDataFrame([(1, None), (None, "a b"), (2, ""), (2, "long " * 40_000)], FIELDS)
    assert sorted(r.n_tokens for r in encode_documents(docs, path).collect()) == [0, 0, 2, 40_001]
    assert encode_documents(docs.limit(0), path).count() == 0


def test_workers_remember_little():
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    first = kept("first", list)
    assert kept("first", list) is first
    codec = kept("codec", lambda: ForcedBoundaryCodec(definition))
    assert kept("first", list) is not first
    assert [n for n, _, _ in codec.encode_texts(pa.array(["some words, and some more", ""]))] == [6, 0]
    # A piece that decodes to itself isn't kept twice.
    assert codec.known and not codec.decoded


def test_unigram_counts_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer, models, pre_tokenizers

    ties = [("▁", -1.0), ("a", -1.0), ("aa", -2.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0), ("ba", -2.0), ("aba", -3.0)]
    rng = random.Random(4)
    tied = ["".join(rng.choice("ab c") for _ in range(rng.randint(0, 12))) for _ in range(5000)]
    for vocabulary, texts in ((ranked_vocabulary(tokenizer_file("piece_bpe_32k.model")), _odd_texts(5000)), (ties, tied)):
        library = Tokenizer(models.Unigram([("<unk>", 0.0), *vocabulary], 0, False))
        library.pre_tokenizer = pre_tokenizers.Metaspace()
        counter = PieceCounter(vocabulary)
        assert [counter.count_text(t) for t in texts] == [len(library.encode(t).ids) for t in texts]
    docs = spark.createDataFrame([(1, None), (None, "ab")], FIELDS)
    assert sorted(r.n_tokens for r in count_tokens(docs, ties).collect()) == [0, 2]
    assert count_tokens(docs.limit(0), ties).count() == 0


def test_language_model(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(["the cat", "The dog", f"w{rng.randrange(400)}", "sat on"]) for _ in range(rng.randrange(60)))) for i in range(300)]
    rows += [(1000, None), (1001, "  \n"), (1002, "never seen words")]
    docs = spark.createDataFrame(rows, FIELDS)
    learn = F.col("doc_id") % 5 != 1
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i, own in words.items() if i % 5 != 1 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    scored = {r.doc_id: r for r in score_documents(docs, learn).collect()}
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        row = scored[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    held = [r for r in scored.values() if not r.learned]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)

    # The words that may follow a frequent one have probabilities that add up to one.
    model, _, _ = train(docs.where(learn))
    known, pairs = model.levels[:2]
    at = int(np.argmax(known.values["count"]))
    single = 10 ** known.values["log10"]
    backoff = 10 ** known.values["backoff"][at]
    arc = pairs.find(gram(np.full(len(single), known.keys[at]), known.keys))
    follow = np.where(arc >= 0, 10 ** pairs.values["log10"][arc], backoff * single)
    assert math.isclose(follow.sum() + backoff * (1 - single.sum()), 1.0, rel_tol=1e-6)
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_language_model_keeps_all_repeated_pairs(spark, monkeypatch):
    """Scores don't depend on which pairs every task holds, and are those of a plain backoff model."""
    rng = random.Random(8)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.8)) % 90}" for _ in range(rng.randrange(50)))) for i in range(250)]
    rows += [(3, rows[3][1]), (None, "w1 w2 w1 w2"), (900, None)]
    docs = spark.createDataFrame(rows, FIELDS)
    learn = F.col("doc_id") % 4 != 1
    few, all_ = (sorted((r.doc_id or -1, r.score) for r in score_documents(docs, learn, 2, share).collect()) for share in (0.01, 1e-9))
    assert len(few) == len(rows) and np.allclose(few, all_, rtol=1e-9)
    assert train(docs.where(learn), 2, 0.01)[2].count() > 100

    texts = [(*(t or "").split(), None) for _, t in rows]
    learned = [t for (i, _), t in zip(rows, texts, strict=True) if i is not None and i % 4 != 1]
    words, pairs = Counter(w for t in learned for w in t), Counter(p for t in learned for p in zip(t, t[1:]))
    once, twice = (sum(c == n for c in words.values()) for n in (1, 2))
    discount, total = once / (once + 2 * max(twice, 1)) if once else 0.5, sum(words.values())

    def alone(word):
        return (words[word] - discount if words[word] else max(discount * len(words), 1)) / (total + 1)

    def chance(before, word):
        arcs = {w: c for (h, w), c in pairs.items() if h == before and c > 1}
        if words[before] < 2:
            return alone(word)
        if word in arcs:
            return (arcs[word] - 0.5) / words[before]
        return alone(word) * (1 - sum(c - 0.5 for c in arcs.values()) / words[before]) / (1 - sum(map(alone, arcs)))

    plain = [(i or -1, math.log10(alone(t[0])) + sum(math.log10(chance(*p)) for p in zip(t, t[1:]))) for (i, _), t in zip(rows, texts, strict=True)]
    assert np.allclose(few, sorted(plain), rtol=1e-6)

    # The same with triples, and with words too rare to be sent to every task.
    triples = Counter(p for t in learned for p in zip(t, t[1:], t[2:]))

    def after_two(first, before, word):
        arcs = {w: c for (a, b, w), c in triples.items() if (a, b) == (first, before) and c > 1}
        if word in arcs:
            return (arcs[word] - 0.5) / pairs[first, before]
        taken = sum(c - 0.5 for c in arcs.values()) / pairs[first, before] if arcs else 0
        return chance(before, word) * (1 - taken) / (1 - sum(chance(before, w) for w in arcs))

    plain = [(i, s + sum(math.log10(after_two(*p) / chance(*p[1:])) for p in zip(t, t[1:], t[2:]))) for (i, s), t in zip(plain, texts, strict=True)]
    for word_share, share in ((1e-6, 1e-9), (1e-6, 0.01), (0.02, 0.03)):
        monkeypatch.setattr(backoff_lm, "WORD_SHARE", word_share)
        got = sorted((r.doc_id or -1, r.score) for r in score_documents(docs, learn, 3, share).collect())
        assert np.allclose(got, sorted(plain), rtol=1e-6)


def test_n_grams_are_counted_in_blocks(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(60)}" for _ in range(rng.randrange(40))) for _ in range(100)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    words = backoff_lm._counted(docs, 5)
    assert sorted(r["count"] for r in words.collect()) == sorted(Counter(w for t in texts for w in [*t.split(), None]).values())
    pairs = backoff_lm._counted(docs, 5, 2, Filter.of(words.select("last")))
    expected = Counter(p for t in texts for p in zip(t.split(), [*t.split()[1:], None]))
    assert sorted(r["count"] for r in pairs.collect()) == sorted(n for n in expected.values() if n > 1)
    # What is shuffled is a row for each task and bucket, not one for each word.
    part = np.arange(1000, dtype=np.uint64) // np.uint64(250)
    assert sum(b.num_rows for b in backoff_lm._blocks(part, {"last": part})) == 4


def test_places_of_looked_up_n_grams_take_little_room():
    rng = np.random.default_rng(3)
    bucket = np.repeat(np.arange(4, dtype=np.uint64), 50_000)
    place = np.sort(rng.integers(0, 15_000, (4, 50_000), dtype=np.uint64), axis=1).ravel()
    steps = backoff_lm._steps(bucket, place)
    assert (np.cumsum(steps.reshape(4, -1), axis=1).ravel() == place).all()
    assert len(pa.compress(steps.tobytes(), codec="lz4", asbytes=True)) < 1.5 * len(place)


def test_hashes_are_put_in_order():
    """Also where many share their leading bits."""
    rng = np.random.default_rng(4)
    for keys in (rng.integers(0, 2**63, 5000, dtype=np.uint64), rng.integers(0, 900, 5000, dtype=np.uint64), np.zeros(0, np.uint64)):
        assert (keys[backoff_lm.ascending(keys)] == np.sort(keys)).all()


def test_toxicity_on_held_out_texts(spark):
    # Made-up sentences; two invented words stand for insults.
    rng = random.Random(6)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "vo", "pel"]

    def sentence(toxic, insult):
        words = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 3))) for _ in range(20)]
        return " ".join([*words[:9], insult, *words[9:]] if toxic else words)

    rows = [(i, sentence(i % 4 == 0, rng.choice(["gribbnock", "zwackfurz"])), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], FIELDS)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(9999, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels, F.col("doc_id") < 400)
    fresh = [(i, t, k) for i, t, k in rows if i >= 400]
    fresh += [(10_000 + i, sentence(True, w), 1) for i, w in enumerate(["gribb-nock", "gribbxnock", "zwack.furz", "g r i b b n o c k"] * 5)]
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(spark.createDataFrame([r[:2] for r in fresh], FIELDS), model).collect()}
    assert np.mean([got[i] == k for i, _, k in fresh]) > 0.9
    odd = spark.createDataFrame([(1, None), (None, ""), (1, "x")], FIELDS)
    assert toxicity.score_toxicity(odd, model).where("score between 0 and 1").count() == 3
    assert toxicity.fit(docs, labels.limit(0)).word_scores(["word"]).shape == (1,)
