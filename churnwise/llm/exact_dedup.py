"""Exact duplicate documents, found with counting quotient filters.

Every partition summarises its texts' 64-bit fingerprints in a counting quotient
filter, cut into blocks by the fingerprint's leading bits. Blocks of all
partitions merge without loss, because each keeps its remainders sorted; only
fingerprints counted more than once send their texts on to a comparison byte
by byte. What crosses the network for a text without copies is a few bytes of
filter, and a group of copies sends one row per partition, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Fingerprints a merged filter block should hold at most, on average.
BLOCK_FINGERPRINTS = 1 << 18
QUOTIENT_BITS = 16

_BLOCK_FIELDS = "block long, quotients binary, runs binary, remainders binary, counts binary"


def pack_block(fingerprints: np.ndarray, counts: np.ndarray, block_bits: int) -> tuple[bytes, ...]:
    """One filter block from sorted fingerprints: the quotients in use, the run
    of remainders each has, the remainders in order, and their counts."""
    shift = np.uint64(64 - block_bits - QUOTIENT_BITS)
    quotients = (fingerprints >> shift) & np.uint64(2**QUOTIENT_BITS - 1)
    used, runs = np.unique(quotients.astype(np.uint16), return_counts=True)
    remainders = fingerprints & ((np.uint64(1) << shift) - np.uint64(1))
    return (used.tobytes(), runs.astype(np.uint32).tobytes(), remainders.tobytes(), counts.astype(np.int64).tobytes())


def unpack_block(block: int, packed: tuple[bytes, ...], block_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints and counts that pack_block stored."""
    used, runs, remainders, counts = packed
    shift = np.uint64(64 - block_bits - QUOTIENT_BITS)
    quotients = np.repeat(np.frombuffer(used, np.uint16).astype(np.uint64), np.frombuffer(runs, np.uint32))
    head = np.uint64(block << QUOTIENT_BITS) | quotients
    return (head << shift) | np.frombuffer(remainders, np.uint64), np.frombuffer(counts, np.int64)


def _summed(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    heads = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]])
    return fingerprints[heads], np.add.reduceat(counts, heads)


def repeated_fingerprints(fingerprints: DataFrame, block_bits: int) -> DataFrame:
    """Fingerprints (column fp) that occur more than once, from merged filters."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            if batch.num_rows:
                new = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
                prints, counts = _summed(np.r_[prints, new], np.r_[counts, np.ones(len(new), np.int64)])
        if not len(prints):
            return
        blocks = (prints >> np.uint64(64 - block_bits)).astype(np.int64)
        heads = np.flatnonzero(np.r_[True, blocks[1:] != blocks[:-1]])
        rows = [
            (int(blocks[a]), *pack_block(prints[a:b], counts[a:b], block_bits))
            for a, b in zip(heads, np.r_[heads[1:], len(blocks)], strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), [pa.int64()] + [pa.binary()] * 4, strict=True)],
            ["block", "quotients", "runs", "remainders", "counts"],
        )

    def merge(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack_block(int(key[0]), tuple(row), block_bits) for row in blocks.iloc[:, 1:].itertuples(index=False)]
        prints, counts = _summed(*(np.concatenate(part) for part in zip(*parts, strict=True)))
        return pd.DataFrame({"fp": prints[counts > 1].view(np.int64)})

    return fingerprints.mapInArrow(build, _BLOCK_FIELDS).groupBy("block").applyInPandas(merge, "fp long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For every row of docs (doc_id, text): the doc_id that stays of all rows with
    the same text, and how many rows have it.

    Texts are equal when their bytes are; a null text equals the empty one. The
    largest doc_id stays. Each row counts, also when rows repeat: rows that
    share the text and the staying doc_id are all marked kept. Where every copy has a null
    doc_id, keep_id is null and the rows are kept. Other columns are ignored; an
    empty table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    rows = docs.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    prints = rows.select(F.xxhash64("text").alias("fp"))
    # At least 256 blocks: enough to keep every core busy on a small corpus.
    block_bits = max(8, (rows.count() // BLOCK_FINGERPRINTS).bit_length())
    repeated = repeated_fingerprints(prints, block_bits)

    suspects = rows.withColumn("fp", F.xxhash64("text")).join(repeated, "fp", "left_semi")
    groups = (
        suspects.groupBy("text")
        .agg(F.max("doc_id").alias("group_keep"), F.count("*").alias("group_rows"))
        .select(F.sha2("text", 256).alias("text_sha256"), "group_keep", "group_rows")
        .where("group_rows > 1")
    )
    keep = F.when(F.col("group_rows").isNull(), F.col("doc_id")).otherwise(F.col("group_keep"))
    return (
        rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, "text_sha256", "left")
        .select(
            "doc_id",
            keep.alias("keep_id"),
            F.coalesce("group_rows", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(keep).alias("kept"),
            "text_sha256",
        )
    )
