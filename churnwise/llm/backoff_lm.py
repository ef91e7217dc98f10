"""Scoring documents with a backoff language model in automaton form.

Frequent words, pairs and triples of words are the states of a weighted automaton. An arc
reads the next word and adds its log-probability; where a state has no such arc,
a failure arc leads to the state of the shorter history and adds that state's
backoff weight. A text's score is the sum along its path.

The automaton has two parts. n-grams that hold a fixed share of all tokens are sent to
every task: their number is at most one over that share, whatever the corpus size. All other words, and all other
pairs and triples seen at least twice, are in distributed tables that grow with the corpus. The traversal
takes the failure arc where such an arc may exist, and a join adds what the
arc would have gained. Where an arc is kept changes no score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.hash_filter import Filter
from churnwise.llm.shared_storage import written, written_for_now
from churnwise.llm.words import Words, mix, slices

#: A word at least this share of all tokens is in the automaton: at most a million words.
WORD_SHARE = 1e-6
#: The same for pairs and triples: at most 100,000 of each are sent to every task, the others are looked up by a join.
NGRAM_SHARE = 1e-5
#: n-grams seen once say little.
LEAST_COUNT = 2
ORDER = 3
#: n-grams are dealt to buckets by their hash, one for each so many bytes of text: what a task counts or looks up at once.
BUCKET_BYTES = 6 << 20
LEAST_BUCKETS = 64
#: n-grams that a task gathers before it deals them out.
GATHERED = 4_000_000

#: Stands for the end of a text, which counts as a token.
END = np.uint64(0x51ED270B0A1F39C5)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def gram(history: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hash of an n-gram from those of the two shorter ones in it, without its last and without its first word."""
    return mix(history * _STEP + last)


def longer(grams: np.ndarray) -> np.ndarray:
    """The n-grams that end at each token, from those with one word less."""
    return gram(np.r_[np.zeros(1, np.uint64), grams[:-1]], grams)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text's words and then END; and the first
    token's index of each text, with one entry more than texts."""
    words = Words(texts)
    ends = words.first[1:] + np.arange(len(texts))
    out = np.empty(words.first[-1] + len(texts), np.uint64)
    is_end = np.zeros(len(out), bool)
    is_end[ends] = True
    out[is_end] = END
    out[~is_end] = words.hashes()
    return out, np.r_[0, ends + 1]


def ascending(keys: np.ndarray) -> np.ndarray:
    """The order that sorts 64-bit hashes. Sorting leading bits and row numbers as one number takes a fraction of the time of argsort."""
    low = np.uint64(len(keys).bit_length())
    order = (np.sort(keys >> low << low | np.arange(len(keys), dtype=np.uint64)) & ((np.uint64(1) << low) - np.uint64(1))).view(np.int64)
    there = keys[order]
    # Few hashes share their leading bits and differ in the others.
    return order if (there[1:] >= there[:-1]).all() else order[np.argsort(there, kind="stable")]


@dataclass
class Table:
    """Values by 64-bit key, for whole arrays at a time."""

    keys: np.ndarray
    values: dict[str, np.ndarray]

    def __post_init__(self) -> None:
        order = ascending(self.keys)
        self.keys = self.keys[order]
        self.values = {name: column[order] for name, column in self.values.items()}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 where it has none."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


@dataclass
class Automaton:
    """levels[n - 1]: the n-grams with their log-probability and backoff weight."""

    total: int
    distinct: int
    discount: float
    levels: list[Table] = field(default_factory=list)

    def word_log10(self, count):
        """Log-probability of a word by its training count. Discounting reserves a share for
        words never seen, which count as one unknown word, as in the base score."""
        unseen = max(self.discount * self.distinct, 1.0) / (self.total + 1)
        known = np.maximum(np.asarray(count, float) - self.discount, 1e-300) / (self.total + 1)
        return np.log10(np.where(np.asarray(count) > 0, known, unseen))

    def score(self, words: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each token, and its row among the frequent words (-1: a rare
        word, whose own log-probability is left out). place: index within the text."""
        found = self.levels[0].find(words)
        result = np.where(found >= 0, self.levels[0].values["log10"][found], 0.0) if len(self.levels[0].keys) else np.zeros(len(words))
        grams, rows = words, found
        for n, level in enumerate(self.levels[1:], 2):
            # The state before each token: the n - 1 words that precede it.
            state = np.where(place >= n - 1, np.r_[-1, rows[:-1]], -1)
            in_state = np.flatnonzero(state >= 0)
            grams = longer(grams)
            arc = level.find(grams[in_state])
            taken = arc >= 0
            result[in_state] += self.levels[n - 2].values["backoff"][state[in_state]]
            if taken.any():
                result[in_state[taken]] = level.values["log10"][arc[taken]]
            rows = np.full(len(words), -1)
            rows[in_state] = arc
        return result, found


def bucket_count(docs: DataFrame) -> int:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(LEAST_BUCKETS, size // BUCKET_BYTES)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Equal shares of all hashes, in their order."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _bucket_of(gram: str, buckets: int) -> Column:
    return F.shiftright(F.shiftrightunsigned(gram, 32) * F.lit(buckets).cast("long"), 32)


def _parts(column: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of a column, cut at the given rows."""
    offsets = pa.py_buffer((bounds * column.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(column))])


def _blocks(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket, with the bytes of its part of every column. bucket: in ascending order."""
    heads = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)])
    ends = np.r_[heads, len(bucket)]
    block = pa.RecordBatch.from_arrays([pa.array(bucket[heads].astype(np.int64)), *(_parts(c, ends) for c in columns.values())], ["bucket", *columns])
    rows = max(1, len(heads) * 200_000 // max(len(bucket), 1))
    for a in range(0, len(heads), rows):
        yield block.slice(a, rows)


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(part, kind) for part in table.column(column).to_pylist())])


def _summed(keys: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Where each distinct key stands first, in ascending order of keys, those keys, and their sums."""
    order = ascending(keys)
    keys = keys[order]
    heads = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return order[heads], keys[heads], [np.add.reduceat(v[order], heads) if len(heads) else v for v in values]


def _counted(docs: DataFrame, buckets: int, n: int = 1, repeated: Filter | None = None) -> DataFrame:
    """Counts of n-grams: of all words, and of longer ones seen at least LEAST_COUNT times. Those that hold a shorter one seen once are left
    out early: they can't be seen twice. Returns the two shorter n-grams in each, and the count: history (0 for words), last, count."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated)

    def dealt(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        history, last = np.concatenate(gathered, axis=1)
        first, grams, (count,) = _summed(gram(history, last) if n > 1 else last, [np.ones(len(last), np.int64)])
        columns = {"last": last[first], "count": count.astype(np.uint32)}
        yield from _blocks(_bucket(grams, buckets), columns | ({"history": history[first]} if n > 1 else {"history": np.zeros(len(first), np.uint64)}))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        size = 0
        for part in slices(batches):
            last, bounds = tokens(part.column("text"))
            history = np.zeros(len(last), np.uint64)
            keep = np.ones(len(last), bool)
            if n > 1:
                for _ in range(n - 2):
                    last = longer(last)
                history[1:] = last[:-1]
                held = shared.value.may_hold(last)
                place = np.arange(len(last)) - np.repeat(bounds[:-1], np.diff(bounds))
                keep = held & np.r_[False, held[:-1]] & (place >= n - 1)
            gathered.append(np.stack([history[keep], last[keep]]))
            size += gathered[-1].shape[1]
            if size > GATHERED:
                yield from dealt(gathered)
                gathered, size = [], 0
        if size:
            yield from dealt(gathered)

    def count(table: pa.Table) -> pa.Table:
        history, last = (_joined(table, c, np.uint64) for c in ("history", "last"))
        first, _, (total,) = _summed(gram(history, last) if n > 1 else last, [_joined(table, "count", np.uint32).astype(np.int64)])
        keep = total >= (LEAST_COUNT if n > 1 else 1)
        first = first[keep]
        return pa.table({"history": history[first].view(np.int64), "last": last[first].view(np.int64), "count": total[keep]})

    blocks = docs.select("text").mapInArrow(deal, "bucket long, last binary, count binary, history binary")
    return blocks.groupBy("bucket").applyInArrow(count, "history long, last long, count long")


def _level(grams: DataFrame, least: float) -> Table:
    """The n-grams with at least that count; their number is bounded by the share behind it."""
    rows = grams.where(F.col("count") >= least).select("gram", "log10", "count", "backoff").toArrow()
    return Table(rows.column("gram").to_numpy().view(np.uint64), {c: rows.column(c).to_numpy() for c in ("log10", "count", "backoff")})


def _with_backoff(grams: DataFrame, longer_ones: DataFrame) -> DataFrame:
    """Adds what the arcs of each state leave to the failure arc: they take their share of the state's probability, and backoff spreads
    the rest over the words that have none."""
    arcs = longer_ones.groupBy(F.col("history").alias("gram")).agg(F.sum(F.col("count") - 0.5).alias("used"), F.sum(F.pow(F.lit(10.0), "shorter")).alias("covered"))
    least = F.lit(1e-9)
    backoff = F.log10(F.greatest(1 - F.col("used") / F.col("count"), least) / F.greatest(1 - F.col("covered"), least))
    return grams.join(arcs, "gram", "left").select(*grams.columns, F.coalesce(backoff, F.lit(0.0)).alias("backoff"))


def _arcs(longer_ones: DataFrame, states: DataFrame) -> DataFrame:
    """gram, count, log10 of n-grams, and excess: how far log10 exceeds the failure arc and the shorter n-gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            history, last, count, shorter, of, backoff = (part.column(i).to_numpy() for i in range(6))
            log10 = np.log10((count - 0.5) / of)
            grams = gram(history.view(np.uint64), last.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(grams), part.column("count"), pa.array(log10), pa.array(log10 - backoff - shorter)], ["gram", "count", "log10", "excess"])

    known = states.select(F.col("gram").alias("history"), F.col("count").alias("of"), "backoff")
    rows = longer_ones.join(known, "history").select("history", "last", "count", "shorter", "of", "backoff")
    return rows.mapInArrow(run, "gram long, count long, log10 double, excess double")


def train(docs: DataFrame, order: int = ORDER, share: float = NGRAM_SHARE, buckets: int = LEAST_BUCKETS) -> tuple[Automaton, DataFrame, DataFrame]:
    """The frequent part of the automaton of all texts in docs; every word's count and backoff weight (word, count, backoff); and for
    pairs, triples and so on the arcs that hold less than that share of all tokens (n, gram, gain)."""
    words, delete_grams = written_for_now(_counted(docs, buckets).select(F.col("last").alias("gram"), "count"))
    total, distinct, once, twice = words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1), F.count_if(F.col("count") == 2)
    ).first()
    # Below 1, so that a word seen once keeps a probability.
    model = Automaton(total, distinct, once / (once + 2 * max(twice, 1)) if once else 0.5)
    grams = words.withColumn("log10", F.log10((F.col("count") - F.lit(model.discount)) / F.lit(total + 1.0)))
    least, rarer = max(LEAST_COUNT, WORD_SHARE * total), []
    for n in range(2, order + 2):
        if n <= order:
            repeated = grams.where(F.col("count") >= LEAST_COUNT)
            shorter = repeated.select(F.col("gram").alias("last"), F.col("log10").alias("shorter"))
            # Stored before the join, so that the disk needn't hold the shuffles of both.
            counted, delete_counted = written_for_now(_counted(docs, buckets, n, Filter.of(repeated.select("gram"))))
            found, delete_found = written_for_now(counted.join(shorter, "last"))
            delete_counted()
            grams = written(_with_backoff(grams, found))
            delete_grams()
        else:
            grams = grams.withColumn("backoff", F.lit(0.0))
        model.levels.append(_level(grams, least))
        if n == 2:
            words = grams.select(F.col("gram").alias("word"), "count", "backoff")
        else:
            # A state's backoff weight counts wherever the state is reached, since another token follows.
            rarer.append(grams.where(F.col("count") < least).select(F.lit(n - 1).alias("n"), "gram", (F.col("excess") + F.col("backoff")).alias("gain")))
        least = max(LEAST_COUNT, share * total)
        if n <= order:
            grams, delete_grams = written_for_now(_arcs(found, grams))
            delete_found()
    return model, words, reduce(DataFrame.unionByName, rarer)


def _steps(bucket: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How far each place lies after the one before it in the same bucket."""
    first = np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)]
    return np.where(first, place, place - np.r_[place[:1], place[:-1]]).astype(np.uint32)


def _gains(rows: DataFrame, model: Automaton, arcs: dict[int, DataFrame], buckets: int) -> DataFrame:
    """What the distributed n-grams add to each text: text_key, and the sum of every column of arcs but gram. arcs: by number of words.
    Only n-grams without an arc in the model are looked up. A filter drops most that have none anywhere before the shuffle.

    Texts are looked up in lots. Within a lot a text is known by its place, written as the step from the place before, which
    is mostly 0 or 1 and takes little room beside an n-gram. The lot's first row brings the keys of its texts."""
    shared = rows.sparkSession.sparkContext.broadcast({n: (model.levels[n - 1], Filter.of(grams.select("gram"))) for n, grams in arcs.items()})
    every = reduce(DataFrame.unionByName, arcs.values())
    values = [c for c in every.columns if c != "gram"]

    def dealt(lot: int, gathered: list[np.ndarray], texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        grams, place = np.concatenate(gathered, axis=1)
        # By bucket, and there as in the texts: a text's n-grams stay side by side.
        order = np.sort(_bucket(grams, buckets) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64))
        at = (order & np.uint64(0xFFFFFFFF)).view(np.int64)
        bucket = order >> np.uint64(32)
        keys = [np.concatenate(texts).tobytes()]
        for block in _blocks(bucket, {"grams": grams[at], "steps": _steps(bucket, place[at])}):
            yield block.append_column("lot", pa.array(np.full(block.num_rows, lot))).append_column("texts", pa.array(keys + [None] * (block.num_rows - len(keys)), pa.binary()))
            keys = []

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lot = TaskContext.get().partitionId() << 32
        gathered: list[np.ndarray] = []
        texts: list[np.ndarray] = []
        size = before = 0
        for part in slices(batches):
            grams, bounds = tokens(part.column("text"))
            place = np.arange(len(grams)) - np.repeat(bounds[:-1], np.diff(bounds))
            asked, ends = [], []
            for n in range(1, max(shared.value) + 1):
                grams = longer(grams) if n > 1 else grams
                if n in shared.value:
                    level, possible = shared.value[n]
                    at = np.flatnonzero(possible.may_hold(grams) & (place >= n - 1))
                    at = at[level.find(grams[at]) < 0]
                    asked.append(grams[at])
                    ends.append(at)
            at = np.concatenate(ends)
            order = np.argsort(at, kind="stable") if len(ends) > 1 else slice(None)
            owner = np.repeat(np.arange(before, before + part.num_rows, dtype=np.uint64), np.diff(bounds))
            gathered.append(np.stack([np.concatenate(asked)[order], owner[at[order]]]))
            texts.append(part.column("text_key").to_numpy())
            size, before = size + len(at), before + part.num_rows
            if size + before > GATHERED:
                yield from dealt(lot, gathered, texts)
                gathered, texts, size, before, lot = [], [], 0, 0, lot + 1
        if size:
            yield from dealt(lot, gathered, texts)

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return answers.empty_table()
        table = Table(known.column("gram").to_numpy().view(np.uint64), {c: known.column(c).to_numpy() for c in values})
        grams, steps = _joined(asked, "grams", np.uint64), _joined(asked, "steps", np.uint32)
        starts = np.r_[0, np.cumsum(pc.binary_length(asked.column("steps")).to_numpy() // steps.itemsize)]
        is_first = steps > 0
        is_first[starts[:-1]] = True
        first = np.flatnonzero(is_first)
        at = table.find(grams)
        found = np.flatnonzero(at >= 0)
        bounds = np.searchsorted(first, starts)
        sums = []
        for c in values:
            gain = np.zeros(len(grams))
            gain[found] = table.values[c][at[found]]
            sums.append(_parts(np.add.reduceat(gain, first), bounds))
        return pa.Table.from_arrays([asked.column("lot"), asked.column("texts"), _parts(steps[first], bounds), *sums], schema=answers)

    def add(table: pa.Table) -> pa.Table:
        texts = _joined(table.filter(pc.is_valid(table.column("texts"))), "texts", np.int64)
        sums = np.zeros((len(values), len(texts)))
        for steps, *parts in zip(*(table.column(c).to_pylist() for c in ("steps", *values)), strict=True):
            place = np.cumsum(np.frombuffer(steps, np.uint32), dtype=np.int64)
            for i, part in enumerate(parts):
                sums[i, place] += np.frombuffer(part)
        return pa.table({"text_key": texts} | dict(zip(values, sums, strict=True)))

    answers = pa.schema([("lot", pa.int64()), *((c, pa.binary()) for c in ("texts", "steps", *values))])
    asked = rows.select("text", "text_key").mapInArrow(ask, "bucket long, grams binary, steps binary, lot long, texts binary")
    known = every.withColumn("bucket", _bucket_of("gram", buckets))
    summed = asked.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(answer, ", ".join(["lot long", *(f"{c} binary" for c in ("texts", "steps", *values))]))
    each = summed.groupBy("lot").applyInArrow(add, ", ".join(["text_key long", *(f"{c} double" for c in values)]))
    # Rows that repeat can be in several lots.
    return each.groupBy("text_key").agg(*(F.sum(c).alias(c) for c in values))


def score_documents(docs: DataFrame, learn: Column, order: int = ORDER, share: float = NGRAM_SHARE) -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows where learn is true.

    Tokens are a text's words (A-Z as a-z) and its end; a null or empty text has only its end.
    base_score adds one to every count: the sum of log10((c + 1) / (N + V + 1)) over the
    tokens, c being a token's training count, N all training tokens and V the distinct ones.
    score is the automaton's. Rows that repeat doc_id and text each get their result; with no rows to learn
    from, every token is unknown. An empty table gives an empty result.

    Returns doc_id, learned, n_tokens, n_known (c > 0), train_tokens (N), base_score, score.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learned"))
    rows = rows.withColumn("text_key", F.xxhash64("text", "doc_id", "learned"))
    buckets = bucket_count(rows)
    model, counts, arcs = train(rows.where("learned"), order, share, buckets)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    norm, unseen = float(np.log10(model.total + model.distinct + 1.0)), float(model.word_log10(0))
    gain_of = np.log10(model.levels[0].values["count"] + 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for part in slices(batches):
            words, bounds = tokens(part.column("text"))
            lengths = np.diff(bounds)
            owner = np.repeat(np.arange(part.num_rows), lengths)
            place = np.arange(len(words)) - bounds[:-1][owner]
            scores, found = automaton.score(words, place)
            known = found >= 0
            # Rare words count as never seen here.
            base = np.where(known, gain_of[found], 0.0) if len(gain_of) else np.zeros(len(words))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_key"),
                    part.column("learned"),
                    pa.array(lengths),
                    pa.array(np.bincount(owner, known, part.num_rows)),
                    pa.array(np.bincount(owner, base - norm, part.num_rows)),
                    pa.array(np.bincount(owner, np.where(known, scores, scores + unseen), part.num_rows)),
                ],
                ["doc_id", "text_key", "learned", "n_tokens", "n_known", "base_score", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = f"doc_id {kind}, text_key long, learned boolean, n_tokens long, n_known double, base_score double, score double"
    parts = rows.select("doc_id", "text", "text_key", "learned").mapInArrow(run, fields)
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    summed = parts.groupBy("doc_id", "text_key", "learned").agg(F.count("*").alias("copies"), *sums)

    seen = F.log10((F.col("count") - F.lit(model.discount)) / F.lit(model.total + 1.0))
    rare = counts.where(F.col("count") < max(LEAST_COUNT, WORD_SHARE * model.total)).select(
        F.col("word").alias("gram"), F.lit(1.0).alias("known"), F.log10(F.col("count") + 1.0).alias("base"), (seen + F.col("backoff") - unseen).alias("gain")
    )
    longest = arcs.where(F.col("n") == order).select("gram", F.lit(0.0).alias("known"), F.lit(0.0).alias("base"), "gain")
    # Stored one by one, so that the disk holds one shuffle at a time. Words are few beside pairs, and go with the longest n-grams.
    for looked_up in ({1: rare, order: longest}, *({n: arcs.where(F.col("n") == n).select("gram", "gain")} for n in range(2, order))):
        gains = written(_gains(rows, model, looked_up, buckets))
        added = {"n_known": "known", "base_score": "base", "score": "gain"} if 1 in looked_up else {"score": "gain"}
        summed = summed.join(gains, "text_key", "left").withColumns({c: F.col(c) + F.coalesce(gain, F.lit(0.0)) for c, gain in added.items()}).drop(*added.values())
    each = {c: (F.col(c) / F.col("copies")) for c in ("n_tokens", "n_known", "base_score", "score")}
    # Rows that repeat were summed together: share out, and return as many.
    return summed.select(
        "doc_id",
        "learned",
        each["n_tokens"].cast("long").alias("n_tokens"),
        F.round(each["n_known"]).cast("long").alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        each["base_score"].alias("base_score"),
        each["score"].alias("score"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")
