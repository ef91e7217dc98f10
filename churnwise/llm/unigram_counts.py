"""Token counts of a unigram tokenizer without making the tokens.

An Aho-Corasick automaton finds all vocabulary pieces that end at each character; dynamic
programming carries the best score and that path's number of pieces forward. No
back-pointers, pieces or ids are kept. Words are split off at spaces, as the
tokenizer does, so equal words are worked out once per worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnwise.llm.words import slices

SPACE = "▁"
#: What an unknown character costs below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Distinct words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000


def ranked_vocabulary(piece_file: str) -> list[tuple[str, float]]:
    """(piece, score) of a sentencepiece file's ordinary pieces. The scores of a file made for merging
    are ranks; under Zipf's law a piece of rank r has a log-probability near -log(r)."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=piece_file)
    ordinary = [i for i in range(len(pieces)) if not (pieces.IsControl(i) or pieces.IsUnknown(i) or pieces.IsByte(i))]
    ranks = np.argsort(np.argsort([-pieces.GetScore(i) for i in ordinary], kind="stable"), kind="stable")
    return [(pieces.IdToPiece(i), float(-np.log(rank + 2))) for i, rank in zip(ordinary, ranks.tolist(), strict=True)]


class PieceCounter:
    """Counts the pieces of the best segmentation of words."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Pieces of a word. Of equal scores the path whose last piece starts first wins; a run of unknown
        characters is one piece. Pieces that end at a character come longest first, so a later one must
        be strictly better."""
        size = len(word)
        best = [0.0] + [None] * size
        pieces = [0] * (size + 1)
        ends_unknown = [False] * (size + 1)
        single = [False] * (size + 1)
        settled = 0

        def settle(end: int) -> None:
            """Allow an unknown character where no piece covers just that one."""
            if not single[end]:
                score = best[end - 1] + self.unknown
                if best[end] is None or score > best[end]:
                    best[end] = score
                    pieces[end] = pieces[end - 1] + (not ends_unknown[end - 1])
                    ends_unknown[end] = True

        for last, (length, value) in self.automaton.iter(word):
            while settled < last:
                settled += 1
                settle(settled)
            end = last + 1
            score = best[end - length] + value
            if length == 1:
                single[end] = True
            if best[end] is None or score > best[end]:
                best[end] = score
                pieces[end] = pieces[end - length] + 1
        while settled < size:
            settled += 1
            settle(settled)
        return pieces[size]

    def count_text(self, text: str) -> int:
        """Pieces of a text: each space starts a new word, and so does the text."""
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            del words[0]
        known = self.known
        counts = list(map(known.get, words, repeat(0)))
        if 0 in counts:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for i, n in enumerate(counts):
                if not n:
                    word = words[i]
                    counts[i] = known[word] = known.get(word) or self.count(SPACE + word)
        return sum(counts)


_counters: dict[int, PieceCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """Number of unigram tokens of every text.

    vocabulary: (piece, log-probability) pairs. Counts equal the length of the encoding by a
    Unigram model of the tokenizers library with that vocabulary and its Metaspace pre-tokenizer.
    A null or empty text has none. Rows stay as they are, repeated rows and null
    doc_ids too; other columns are ignored.

    Returns doc_id, n_tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = hash(tuple(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _counters:
            _counters.clear()
            _counters[key] = PieceCounter(shared.value)
        counter = _counters[key]
        for part in slices(batches):
            counts = [counter.count_text(text or "") for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long")
