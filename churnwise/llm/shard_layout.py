"""Documents dealt to shards of equal size, with linked documents side by side.

Balanced label propagation: every linked document starts in a shard of its own choice. In each round it asks to move where most
documents of its strongest link are. How many may move between two shards is limited: as many as come
back the other way, and what room is left. Documents without links then fill the shards up. All steps
are joins and aggregates of Spark; the driver sees counts per pair of shards only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.shared_storage import stored

ROUNDS = 12
#: Documents of one link are moved together up to this number; beyond it they form several links.
LINK_DOCUMENTS = 1_000_000
#: Documents that ask for the same move are let through in this many lots.
LOTS = 256
#: Documents numbered by one task.
NUMBERED_ROWS = 50_000


def _links(rows: DataFrame, total: int, shards: int) -> DataFrame:
    """row, link for every link that at least two documents share, very common links cut into parts."""
    keys = rows.select("row", F.explode("links").alias("link")).distinct()
    holders = keys.groupBy("link").agg(F.count("*").alias("holders")).where("holders > 1")
    # Fewer than a thousand links per key column can each hold a thousandth of the rows, so these always fit in a broadcast.
    common = F.broadcast(holders.where(F.col("holders") * 1000 > total))
    rare = holders.where(F.col("holders") * 1000 <= total)
    shared = keys.join(common, "link").unionByName(keys.join(common, "link", "left_anti").join(rare, "link"))
    most = max(1, min(total // (4 * shards), LINK_DOCUMENTS))
    part = F.pmod(F.xxhash64("row", F.lit("part")), F.ceil(F.col("holders") / most))
    return shared.select("row", F.xxhash64("link", part).alias("link"))


def _let_through(wishes: list, loads: dict[int, int], capacity: int) -> list[tuple[int, int, int]]:
    """How many documents may move from one shard to another, for every pair of shards that any ask for."""
    asked = {(w["shard"], w["to"]): w["n"] for w in wishes}
    swaps = {pair: min(n, asked.get(pair[::-1], 0)) for pair, n in asked.items()}
    quotas = []
    for (here, to), n in asked.items():
        waiting = sum(asked[p] - swaps[p] for p in asked if p[1] == to)
        room = max(capacity - loads.get(to, 0), 0)
        quotas.append((here, to, swaps[here, to] + (min(n - swaps[here, to], room * (n - swaps[here, to]) // waiting) if waiting else 0)))
    return quotas


def propagate(links: DataFrame, shards: int, capacity: int, rounds: int = ROUNDS) -> DataFrame:
    """row, link, shard: each linked document's shard after all rounds, or once none asks to move."""
    spark = links.sparkSession
    state = stored(links.select("row", "link", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")))
    for _ in range(rounds):
        votes = state.groupBy("link", "shard").agg(F.count("*").alias("votes"))
        # Among shards with equally many documents of a link, its hash chooses, so that ties don't fill the first shards.
        strongest = votes.groupBy("link").agg(F.max(F.struct("votes", F.xxhash64("link", "shard").alias("tie"), F.col("shard").alias("to"))).alias("pull"))
        wishes = stored(
            state.join(strongest, "link")
            .groupBy("row", "shard")
            .agg(F.max("pull").getField("to").alias("to"))
            .withColumn("lot", F.pmod(F.xxhash64("row", F.lit("lot")), F.lit(LOTS)).cast("int"))
        )
        moves = wishes.where("shard != to")
        asked = moves.groupBy("shard", "to").agg(F.count("*").alias("n")).collect()
        if not asked:
            break
        loads = {r["shard"]: r["n"] for r in wishes.groupBy("shard").agg(F.count("*").alias("n")).collect()}
        quotas = F.broadcast(spark.createDataFrame(_let_through(asked, loads, capacity), "shard int, to int, quota long"))
        lots = moves.groupBy("shard", "to", "lot").agg(F.count("*").alias("n"))
        so_far = F.sum("n").over(Window.partitionBy("shard", "to").orderBy("lot"))
        passed = lots.withColumn("so_far", so_far).join(quotas, ["shard", "to"]).where("so_far <= quota").select("shard", "to", "lot", F.lit(True).alias("passed"))
        moved = stored(moves.join(F.broadcast(passed), ["shard", "to", "lot"]).select("row", "to"))
        if moved.isEmpty():
            break
        state = stored(state.join(moved, "row", "left").select("row", "link", F.coalesce("to", "shard").alias("shard")))
    return state


def _numbered(rows: DataFrame, lane: str, order: Column, total: int) -> DataFrame:
    """Add number: 0, 1, 2 and so on within each lane, worked out in many small windows."""
    buckets = total // NUMBERED_ROWS + 1
    rows = rows.withColumn("bucket", F.pmod(order, F.lit(buckets)).cast("int")).withColumn("place", order)
    sizes = rows.groupBy(lane, "bucket").agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.partitionBy(lane).orderBy("bucket")) - F.col("size")
    inside = F.row_number().over(Window.partitionBy(lane, "bucket").orderBy("place", "row")) - 1
    numbered = rows.withColumn("inside", inside).join(sizes.select(lane, "bucket", before.alias("before")), [lane, "bucket"])
    return numbered.withColumn("number", F.col("before") + F.col("inside")).drop("bucket", "place", "inside", "before")


def _at(values: list[int], place: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), place.cast("int") + 1)


def shard_documents(docs: DataFrame, shards: int = 24, linked_by: list[Column] | None = None) -> DataFrame:
    """The shard of each row of docs (doc_id, text), and its place there.

    Shards hold equally many rows, give or take one. linked_by: documents with equal non-null values of such
    a column are linked and come into one shard as far as there is room; by default those with equal texts. A null text equals an empty one.
    Rows that repeat a doc_id are dealt out one by one, rows with a null doc_id too. Other columns are ignored; an
    empty table gives an empty result.

    Returns doc_id, size (UTF-8 bytes and 8 for the id), text_crc32, shard from 0, slot from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    links = [text] if linked_by is None else linked_by
    keys = [F.when(c.isNotNull(), F.xxhash64(F.lit(i), c)) for i, c in enumerate(links)]
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.array_compact(F.array(*keys)).alias("links"),
        )
    )
    total = rows.count()
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    linked = propagate(_links(rows, total, shards), shards, capacity[-1]).groupBy("row").agg(F.min("link").alias("link"), F.first("shard").alias("lane"))
    # Documents without links wait in a lane of their own.
    lanes = rows.drop("links").join(linked, "row", "left").withColumn("lane", F.coalesce("lane", F.lit(shards)))
    numbered = stored(_numbered(lanes, "lane", F.coalesce("link", F.xxhash64("row")), total))

    found = {r["lane"]: r["n"] for r in numbered.groupBy("lane").agg(F.count("*").alias("n")).collect()}
    settled = [min(found.get(shard, 0), capacity[shard]) for shard in range(shards)]
    # What doesn't fit comes first among those that fill up the room left, then the waiting ones.
    queue = [0]
    for shard in range(shards):
        queue.append(queue[-1] + found.get(shard, 0) - settled[shard])
    ends = [0]
    for shard in range(shards):
        ends.append(ends[-1] + capacity[shard] - settled[shard])
    lane = F.col("lane")
    stays = (lane < shards) & (F.col("number") < _at([*settled, 0], lane))
    turn = F.when(~stays, F.col("number") - _at([*settled, 0], lane) + _at(queue, lane))
    # The first shard whose room ends beyond the turn.
    room_ends = F.array(*[F.lit(end).cast("long") for end in ends[1:]])
    filled = F.size(F.filter(room_ends, lambda end: end <= F.col("turn")))
    placed = numbered.withColumn("turn", turn).withColumn("shard", F.when(F.col("turn").isNull(), lane).otherwise(filled).cast("int"))
    slot = F.when(F.col("turn").isNull(), F.col("number")).otherwise(F.col("turn") - _at(ends, F.col("shard")) + _at([*settled, 0], F.col("shard")))
    return placed.select("doc_id", "size", "text_crc32", "shard", slot.cast("long").alias("slot"))
