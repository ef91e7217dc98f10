"""Toxicity scores from a subsequence string kernel.

Two words are alike when they share subsequences of characters, also with gaps: an insult
with inserted or spaced-out characters stays close to its plain form. A support
vector machine learns from labelled texts which words mark toxic ones, in the space spanned by
a few hundred landmark words (the Nyström method). Its decision collapses
into one table of weights by subsequence, so a word costs some look-ups. A text's score
comes from its most telling words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.words import OBJECT_SLICE_BYTES, slices
from churnwise.llm.worker_memory import kept

#: Labelled texts to learn from, at most; taken by the hash of their doc_id.
TRAINING_ROWS = 8000
LANDMARKS = 384
#: Words the machine is trained on, at most.
TRAINING_WORDS = 12_000
THRESHOLD = 0.3
#: Distinct words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

#: Distances between the characters of a subsequence; each skipped character
#: costs a factor of DECAY.
STEPS = ((1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1), (1, 1, 1), (1, 1, 2), (1, 2, 1), (2, 1, 1))
DECAY = 0.6
#: Parts of the labelled texts that are judged with words learned from the others.
FOLDS = 3
PENALTY = 0.01
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
_ODD = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F)

#: Letters written one by one, as in "f o o l".
_SPACED = re.compile(r"(?<!\S)(?:\w[ ]){2,}\w(?!\S)")
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def text_words(text: str) -> set[str]:
    """A text's distinct words in lower case, without punctuation at the ends; letters written one by
    one count as a word too."""
    text = text.lower()
    words = set(text.split())
    words.update(run.replace(" ", "") for run in _SPACED.findall(text))
    return words


class Subsequences:
    """The subsequences of many words, laid out in one row with gaps between the words that
    no step can cross."""

    def __init__(self, words: list[str]):
        bare = [word.strip(_EDGES) or word for word in words]
        text = "".join([f"\x02{word}\x03\0\0\0\0" for word in bare])
        self.codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.lengths = np.fromiter(map(len, bare), np.int64, len(bare)) + 6
        self.starts = np.cumsum(self.lengths) - self.lengths
        squares = np.zeros(len(self.codes), np.float32)
        for _, inside, weight in self.sweep(hashed=False):
            squares += inside * np.float32(weight * weight)
        self.norms = np.sqrt(np.maximum(np.add.reduceat(squares, self.starts), 1e-9)) if words else np.zeros(0)

    def sweep(self, hashed: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each pattern of steps: the bucket of the subsequence that starts at each position,
        whether there is one, and its weight."""
        n = len(self.codes)
        padded = np.r_[self.codes, np.zeros(8, np.uint32)]
        there = padded > 0
        parts = [padded * np.uint32(odd) for odd in _ODD] if hashed else []
        for steps in STEPS:
            inside = there[:n].copy()
            key = parts[0][:n].copy() if hashed else None
            at = 0
            for place, step in enumerate(steps, 1):
                at += step
                inside &= there[at : at + n]
                if hashed:
                    key += parts[place][at : at + n]
            if hashed:
                key ^= key >> np.uint32(15)
                key *= np.uint32(0x2C1B3C6D)
                key >>= np.uint32(32 - BUCKET_BITS)
            yield key, inside, DECAY ** (sum(steps) - len(steps))

    def listed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket, weight and word of every subsequence, the weights of a word having length one."""
        owner = np.repeat(np.arange(len(self.lengths)), self.lengths)
        parts = [(key[inside].astype(np.int64), weight / self.norms[owner[inside]], owner[inside]) for key, inside, weight in self.sweep()]
        return tuple(map(np.concatenate, zip(*parts, strict=True)))

    def weighed(self, weights: np.ndarray) -> np.ndarray:
        """The sum of each word's weighted subsequences."""
        total = np.zeros(len(self.codes), np.float32)
        for key, inside, weight in self.sweep():
            total += weights[key] * inside * np.float32(weight)
        return np.add.reduceat(total, self.starts) / self.norms


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Similarity of each word to each landmark."""
    bucket, weight, owner = Subsequences(landmarks).listed()
    table = np.zeros((BUCKETS, len(landmarks)), np.float32)
    np.add.at(table, (bucket, owner), weight)
    result = np.zeros((len(words), len(landmarks)), np.float32)
    for a in range(0, len(words), 100):
        bucket, weight, owner = Subsequences(words[a : a + 100]).listed()
        order = np.argsort(owner, kind="stable")
        heads = np.flatnonzero(np.diff(owner[order], prepend=-1))
        result[a + owner[order][heads]] = np.add.reduceat(table[bucket[order]] * weight[order, None].astype(np.float32), heads)
    return result


def support_vectors(x: np.ndarray, for_toxic: np.ndarray, for_clean: np.ndarray, penalty: float) -> np.ndarray:
    """Weights and bias that minimise the squared hinge loss by Newton steps. Each row counts
    as a toxic example with one weight and as a clean one with the other."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        value = x @ w
        toxic, clean = for_toxic * (value < 1), for_clean * (value > -1)
        hessian = (x * (toxic + clean)[:, None]).T @ x + penalty * np.eye(len(w))
        new = np.linalg.solve(hessian, x.T @ (toxic - clean))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def top_scores(scores: np.ndarray, n_words: int) -> np.ndarray:
    """What decides about a text: its three highest word scores, and its length."""
    best = np.sort(scores)[-3:][::-1] if len(scores) else np.zeros(0)
    return np.r_[best, np.full(3 - len(best), -1.0), np.log1p(n_words)]


@dataclass
class ToxicWords:
    """weights: by subsequence bucket.  final: from top_scores to log-odds."""

    weights: np.ndarray
    bias: float
    final: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        return np.clip(Subsequences(words).weighed(self.weights) + self.bias, -1.0, 3.0) if words else np.zeros(0)


def learn(texts: list[str], toxic: np.ndarray) -> ToxicWords:
    """Fit word and text scores on labelled texts.

    Each word is a toxic example as often as toxic texts hold it, and a clean one as often as others
    do. Every third of the texts is judged with words learned from the other two, which shows
    how word scores tell about texts not seen; the result uses the mean of the three. Without
    labels of both kinds, every text gets the share of toxic ones.
    """
    toxic = np.asarray(toxic, bool)
    odds = (toxic.sum() + 0.1) / ((~toxic).sum() + 1)
    always = ToxicWords(np.zeros(BUCKETS, np.float32), -1.0, np.r_[np.zeros(4), np.log(odds)])
    if not toxic.any() or toxic.all():
        return always
    # Thirds of the toxic and of the other texts alike.
    third = np.empty(len(texts), int)
    for kind in (toxic, ~toxic):
        third[kind] = np.arange(kind.sum()) % FOLDS
    # Equal words of different texts share one string. A tuple takes a tenth of a set's memory.
    pool: dict[str, str] = {}
    words = [tuple([pool.setdefault(word, word) for word in text_words(text)]) for text in texts]
    counts = {kind: [Counter() for _ in range(FOLDS)] for kind in (True, False)}
    for own, is_toxic, fold in zip(words, toxic.tolist(), third, strict=True):
        counts[is_toxic][fold].update(own)
    held = sum((c for kind in counts.values() for c in kind), Counter())
    # A word of a single text tells nothing about others.
    names = sorted(word for word, n in held.items() if n > 1) or sorted(held)
    if not names:
        return always
    toxic_texts, clean_texts = (np.array([[c[word] for word in names] for c in counts[kind]], float) for kind in (True, False))

    t, c, rate = toxic_texts.sum(0), clean_texts.sum(0), toxic.mean()
    by_surplus = np.argsort(-(t * (1 - rate) - c * rate) / np.sqrt(rate * (1 - rate) * (t + c) + 1), kind="stable")
    by_count = np.argsort(-c, kind="stable")
    landmarks = [names[i] for i in np.unique(np.r_[by_surplus[: LANDMARKS * 2 // 3], by_count[: LANDMARKS // 3]])]
    chosen = np.unique(np.r_[by_surplus[: TRAINING_WORDS // 2], by_count[: TRAINING_WORDS // 2]])
    inner = kernel(landmarks, landmarks).astype(float)
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    keep = values > 1e-4
    root = vectors[:, keep] / np.sqrt(values[keep])
    x = kernel([names[i] for i in chosen], landmarks) @ root
    bucket, weight, owner = Subsequences(landmarks).listed()

    models, features = [], np.zeros((len(texts), 4))
    for fold in range(FOLDS):
        even = [(part.sum(0) - part[fold])[chosen] for part in (toxic_texts, clean_texts)]
        w = support_vectors(x, *[part * toxic.sum() / max(part.sum(), 1) for part in even], penalty=PENALTY)
        weights = np.bincount(bucket, weight * (root @ w[:-1])[owner], BUCKETS)
        models.append(ToxicWords(weights.astype(np.float32), float(w[-1]), np.zeros(5)))
        for i in np.flatnonzero(third == fold):
            features[i] = top_scores(models[-1].word_scores(sorted(words[i])), len(words[i]))
    return ToxicWords(
        np.mean([m.weights for m in models], axis=0), float(np.mean([m.bias for m in models])), logistic(features, toxic)
    )


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and bias of a logistic regression, by Newton steps."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _text_scores(texts: list[str], model: ToxicWords, known: dict[str, float]) -> np.ndarray:
    """Chance of each text being toxic. known: scores of words met before."""
    words = [text_words(text) for text in texts]
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    new = [word for word in set().union(*words) if word not in known]
    known.update(zip(new, model.word_scores(new).tolist(), strict=True))
    features = np.stack([top_scores(np.fromiter(map(known.__getitem__, own), float, len(own)), len(own)) for own in words])
    return 1 / (1 + np.exp(-(features @ model.final[:-1] + model.final[-1])))


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, training_rows: int = TRAINING_ROWS) -> ToxicWords:
    """Learn from labels (doc_id, toxic 0 or 1) of documents.

    learn_from: condition on doc_id that a label must meet. At most training_rows labelled texts, those with the
    least hash of their doc_id, are gathered. Labels that are null or without a document are not used.
    """
    usable = labels.select("doc_id", "toxic").where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    if learn_from is not None:
        usable = usable.where(learn_from)
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training_rows)
    # The sample is bounded by training_rows.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "toxic")), strict=True)]
        rows.sort()
        model = learn([text for _, text, _ in rows], np.array([toxic > 0 for _, _, toxic in rows], bool))
        yield pa.RecordBatch.from_arrays(
            [pa.array([model.weights.tobytes()]), pa.array([model.bias]), pa.array([model.final.tolist()])], ["weights", "bias", "final"]
        )

    # One task fits the model, away from the driver; an empty sample leaves nothing to learn from.
    fitted = texts.select("doc_id", "text", "toxic").repartition(1).mapInArrow(teach, "weights binary, bias double, final array<double>").first()
    if fitted is None:
        return learn([], np.zeros(0, bool))
    return ToxicWords(np.frombuffer(fitted.weights, np.float32), fitted.bias, np.array(fitted.final))


def _scored(batches: Iterator[pa.RecordBatch], key: str, shared) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    model, known = kept(key, lambda: (shared.value, {}))
    for part in slices(batches, size=OBJECT_SLICE_BYTES):
        yield part, _text_scores([text or "" for text in part.column("text").to_pylist()], model, known)


def score_toxicity(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """The chance of each whole text being toxic, and whether it reaches THRESHOLD.

    Only the text decides: null and empty texts get the score of a text without words. Rows stay as they are,
    repeated rows and null doc_ids too; other columns are ignored. An empty table gives an empty result.

    Returns doc_id, score, predicted (1 or 0).
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, key, shared):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """The rows of docs, with all columns, whose text stays below THRESHOLD."""
    shared, key = docs.sparkSession.sparkContext.broadcast(model), uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, key, shared):
            yield part.filter(pa.array(scores < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)
