"""Removal of lines that many documents share, with built-in functions only.

Line hashes are range-partitioned and sorted by hash, document and position, so a
line that a large share of all documents holds is spread over several
partitions. Each partition streams through its run of a hash once and reports the
first document and a count; those few reports decide which document keeps the line. The
result is a sparse bitmap of dropped lines for each document, 64 lines to a
number, not the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.native_text import SPACES, ascii_lower
from churnwise.llm.shared_storage import stored

MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at both ends stripped, A-Z as a-z."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def _with_row_key(docs: DataFrame, *others: Column) -> DataFrame:
    """doc_id and text of each row. Rows are told apart by doc_id and text_key."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"), *others)


def shared_line_bitmaps(
    docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """One row per document that loses lines: doc_id, text_key (hash of its text)
    and dropped, a map from i to a number whose bit j says that line 64 * i + j goes.
    """
    lines = _with_row_key(docs).select(
        "doc_id", "text_key", F.posexplode(F.split("text", "\n", -1)).alias("position", "line")
    )
    long_enough = F.char_length(F.btrim("line", F.lit(SPACES))) >= min_characters
    keyed = lines.where(long_enough).withColumn("key", line_key(F.col("line")))
    # Two hashes with unlike seeds: 128 bits, so no two lines of any corpus are taken for one.
    hashed = keyed.select(
        F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(7), "key").alias("h2"), "doc_id", "text_key", "position"
    )
    order = ["h1", "h2", F.desc("doc_id"), "text_key", "position"]
    # Within a partition each document's places of a line follow each other, so this
    # grouping needs no further exchange.
    held = stored(
        hashed.repartitionByRange(*order[:-1])
        .sortWithinPartitions(*order)
        .groupBy("h1", "h2", "doc_id", "text_key")
        .agg(F.collect_list("position").alias("positions"))
    )
    verdicts = (
        held.groupBy("h1", "h2")
        .agg(F.max("doc_id").alias("keeper"), F.count("*").alias("holders"))
        .where(F.col("holders") >= min_documents)
        .select("h1", "h2", "keeper")
    )
    dropped = (
        held.join(verdicts, ["h1", "h2"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .select("doc_id", "text_key", F.explode("positions").alias("position"))
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("position") % 64)
    return (
        dropped.groupBy("doc_id", "text_key", F.floor(F.col("position") / 64).cast("int").alias("block"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("doc_id", "text_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))
    )


def drop_shared_lines(
    docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Documents without the lines that others hold too.

    Texts are split at line breaks; a null or empty text is one empty line. A line
    whose key (see line_key) has at least min_characters code points and is found
    in at least min_documents documents stays only in the one with the largest doc_id,
    there at every place. The other lines stay in order, joined by line breaks. Rows that repeat both
    doc_id and text count as one document and get the same result; a null doc_id
    ranks below all others. An empty table gives an empty result.

    Returns doc_id, n_lines (before), n_dropped, kept_text, and row (the other columns of docs in a struct).
    """
    rows = _with_row_key(docs, F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"))
    bitmaps = shared_line_bitmaps(docs, min_characters, min_documents).select(
        F.col("doc_id").alias("bitmap_doc"), F.col("text_key").alias("bitmap_key"), "dropped"
    )
    lines = F.split("text", "\n", -1)

    def stays(_: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at("dropped", F.floor(i / 64).cast("int")), F.lit(0).cast("long"))
        return F.call_function("getbit", bits, i % 64) == 0

    n_dropped = F.aggregate(F.map_values("dropped"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    changed = F.col("dropped").isNotNull()
    return rows.join(
        bitmaps, F.col("doc_id").eqNullSafe(F.col("bitmap_doc")) & (F.col("text_key") == F.col("bitmap_key")), "left"
    ).select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        F.when(changed, n_dropped).otherwise(F.lit(0).cast("long")).alias("n_dropped"),
        F.when(changed, F.array_join(F.filter(lines, stays), "\n")).otherwise(F.col("text")).alias("kept_text"),
        "row",
    )
