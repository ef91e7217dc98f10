"""Byte-level BPE encoding and decoding by forced boundaries.

A pair of bytes that occurs inside no token of the vocabulary can never be
merged over, so a text may be cut there. The pieces, mostly single words, are encoded
independently and their ids concatenated; a piece seen before costs one look-up. A
long text is thus never encoded as a whole, and equal words are encoded once
per worker.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnwise.llm.words import OBJECT_SLICE_BYTES, slices, text_bytes
from churnwise.llm.worker_memory import kept

#: Distinct pieces a worker remembers before it starts afresh.
REMEMBERED_PIECES = 200_000

#: How byte-level BPE splits a text before merging.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space outside ASCII, in UTF-8.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")

_FIELDS = "n_tokens long, ids binary, decoded string"


def byte_characters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes: most
    Latin-1 bytes stand for themselves, the others for characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ForcedBoundaryCodec:
    """Encodes and decodes like the tokenizers library does with the same
    tokenizer file, special tokens in the text included. Pieces without special tokens go
    through tiktoken, which merges the same vocabulary several times faster."""

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        described = json.loads(definition)
        to_byte = byte_characters()
        added = {t["id"] for t in described["added_tokens"]}
        self.token_bytes = {
            i: bytes(to_byte[c] for c in token) for token, i in described["model"]["vocab"].items() if all(c in to_byte for c in token)
        }
        # Merges must be ranked by the ids they make, as tiktoken takes them.
        made = ["".join(m if isinstance(m, list) else m.split(" ")) for m in described["model"]["merges"]]
        ids = [described["model"]["vocab"][token] for token in made]
        if ids != sorted(ids):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        self.merger = tiktoken.Encoding(
            "pieces", pat_str=WORD_SPLIT, mergeable_ranks={b: i for i, b in self.token_bytes.items() if i not in added}, special_tokens={}
        )
        self.special = [t["content"].encode() for t in described["added_tokens"]]
        self.token_bytes |= {t["id"]: t["content"].encode() for t in described["added_tokens"]}
        joined = np.zeros((256, 256), bool)
        for token in self.token_bytes.values():
            if len(token) > 1:
                pairs = np.frombuffer(token, np.uint8)
                joined[pairs[:-1], pairs[1:]] = True
        # How a run of white space is split depends on what follows it, an apostrophe may start a
        # contraction, and a character must stay whole: no cuts there.
        joined[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32], :] = True
        joined[:, ord("'")] = True
        joined[:, 128:192] = True
        self.cut = ~joined
        # For texts with white space of several bytes, which the last byte does not tell.
        self.cut_after_ascii = self.cut.copy()
        self.cut_after_ascii[128:, :] = False
        #: The ids of pieces, and what they decode to where that isn't the piece itself.
        self.known: dict[bytes, bytes] = {}
        self.decoded: dict[bytes, bytes] = {}

    def pieces(self, data: np.ndarray) -> list[bytes]:
        """A text's bytes, cut at every forced boundary outside special tokens."""
        whole = data.tobytes()
        if not whole:
            return []
        cut = self.cut_after_ascii if WIDE_SPACE.search(whole) else self.cut
        cuts = np.flatnonzero(cut[data[:-1], data[1:]]) + 1
        for special in self.special:
            at = whole.find(special)
            while at >= 0:
                cuts = cuts[(cuts <= at) | (cuts >= at + len(special))]
                at = whole.find(special, at + len(special))
        bounds = [0, *cuts.tolist(), len(whole)]
        return [whole[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def learn(self, pieces: set[bytes]) -> None:
        """Encode pieces not seen before, and decode their ids."""
        if len(self.known) > REMEMBERED_PIECES:
            self.known.clear()
            self.decoded.clear()
        new = [p for p in pieces if p not in self.known]
        encode = self.merger.encode_ordinary
        for piece in new:
            if any(map(piece.__contains__, self.special)):
                ids = self.tokenizer.encode(piece.decode(), add_special_tokens=False).ids
            else:
                ids = encode(piece.decode())
            self.known[piece] = ",".join(map(str, ids)).encode()
            decoded = b"".join(map(self.token_bytes.__getitem__, ids))
            if decoded != piece:
                self.decoded[piece] = decoded

    def encode_texts(self, texts: pa.Array) -> Iterator[tuple[int, bytes, str]]:
        """Number of tokens, decimal ids joined by commas, and decoded text of each text."""
        data, bounds = text_bytes(texts)
        cut = [self.pieces(data[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        distinct = set().union(*cut)
        self.learn(distinct)
        if not distinct <= self.known.keys():
            self.learn(distinct)
        for pieces in cut:
            if not pieces:
                yield 0, b"", ""
                continue
            ids = b",".join(map(self.known.__getitem__, pieces))
            decoded = b"".join(self.decoded.get(p, p) for p in pieces) if self.decoded else b"".join(pieces)
            yield ids.count(b",") + 1, ids, decoded.decode(errors="replace")


def _codec(definition: str) -> ForcedBoundaryCodec:
    """This worker's codec for a tokenizer; it keeps its known pieces between tasks."""
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return kept(hashlib.sha256(definition.encode()).hexdigest(), lambda: ForcedBoundaryCodec(definition))


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text, and the text they decode to.

    tokenizer_file: a byte-level BPE tokenizer of the tokenizers library, read on the
    driver. Ids equal those of its encode(text, add_special_tokens=False) without truncation or
    padding: the strings of special tokens in a text become those tokens. The decoded text
    equals decode(ids, skip_special_tokens=False). A null or empty text has no
    tokens. Rows stay as they are, repeated rows and null doc_ids too; other columns are ignored.

    Returns doc_id, n_tokens, ids (decimal, joined by commas, as binary), decoded.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition.value)
        for part in slices(batches, size=OBJECT_SLICE_BYTES):
            counts, ids, decoded = zip(*codec.encode_texts(part.column("text")), strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {_FIELDS}")
