"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a word target. Each of its documents should be taken target / size
times, a number that is seldom whole. The cube method moves the fractional
parts to 0 or 1 in directions that change neither the expected number of words nor of
documents, so both totals stay where they were. A source is worked through in
groups of bounded size; what a group leaves undecided (at most two documents) moves on to
the next level. The last undecided documents of a source are rounded to the outcome nearest its target,
if need be in exchange for a few documents decided before. So every document is used whole.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.native_text import WORD_PATTERN
from churnwise.llm.shared_storage import stored

#: Weights given to the sources in order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix, as a share of all words.
TOTAL_SHARE = 1.5
#: A document is used at most this many times.
MAX_REPEATS = 2.0
#: Documents that one group moves through the cube.
GROUP_ROWS = 1024
#: Decided documents of a source, about, that may change places with the last undecided ones.
LANDING_ROWS = 64
#: Sums of words that are tried for them.
LANDING_SUMS = 20_000

_EPSILON = 1e-9


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Word targets of the sources, from documents with source and size.

    Sources in code-point order, null last, share total_share of all words by weight. A target
    stops at max_repeats times the source's size; the excess goes to the others by
    weight until none is above. Returns source, source_size, documents, target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    # The windows below run over one row per source.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = totals.select(
        "*", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"), (F.col("source_size") * max_repeats).alias("cap")
    )
    # In order of cap by weight, the sources that stop at their cap come first.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everywhere) * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = weighted.withColumn("level", left / F.sum("weight").over(onward))
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level")))
    return level.withColumn("open", open_level.over(everywhere)["level"]).select(
        "source",
        "source_size",
        "documents",
        F.least("cap", F.coalesce(F.col("open") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def move_through_cube(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move chances in [0, 1] to 0 or 1, all but two or fewer, keeping sum(chances) and
    sum(chances * sizes) as they are. Each chance is its outcome's expected value."""
    chances = chances.astype(float).copy()
    undecided = [i for i in range(len(chances)) if _EPSILON < chances[i] < 1 - _EPSILON]
    draws = rng.random(len(undecided) + 1).tolist()
    values, amounts = chances.tolist(), sizes.astype(float).tolist()
    active: list[int] = []
    while True:
        while len(active) < 3 and undecided:
            active.append(undecided.pop())
        if len(active) < 3:
            break
        a, b, c = active
        # Orthogonal to (1, 1, 1) and to the three sizes.
        step = (amounts[c] - amounts[b], amounts[a] - amounts[c], amounts[b] - amounts[a])
        if not any(step):
            step = (1.0, -1.0, 0.0)
        up = min(((1 - values[i]) / s if s > 0 else -values[i] / s) for i, s in zip(active, step, strict=True) if s)
        down = min((values[i] / s if s > 0 else (values[i] - 1) / s) for i, s in zip(active, step, strict=True) if s)
        move = up if draws.pop() * (up + down) < down else -down
        for i, s in zip(active, step, strict=True):
            values[i] += move * s
        decided = [i for i in active if not _EPSILON < values[i] < 1 - _EPSILON]
        for i in decided:
            values[i] = float(round(values[i]))
        active = [i for i in active if i not in decided]
    return np.array(values)


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round all chances to 0 or 1 so that sum(chances * sizes) stays as near to what it was as is found.
    Decided ones change only if that brings it nearer."""
    undecided = (chances > _EPSILON) & (chances < 1 - _EPSILON)
    result = np.where(undecided, 0.0, np.round(chances))
    if not undecided.any():
        return result
    wanted = float((chances * sizes)[undecided].sum())
    span = wanted + int(sizes.max())
    # Each sum with the document that led to it and the sum before.
    reached: dict[int, tuple[int, int] | None] = {0: None}
    best = 0
    for i in np.argsort(~undecided, kind="stable").tolist():
        change = int(sizes[i]) if result[i] == 0 else -int(sizes[i])
        for before in list(reached):
            after = before + change
            if after not in reached and abs(after - wanted) <= span:
                reached[after] = (i, before)
        best = min(reached, key=lambda words: (abs(words - wanted), -words))
        if abs(best - wanted) <= 0.5 or len(reached) > LANDING_SUMS:
            break
    while (step := reached[best]) is not None:
        i, best = step
        result[i] = 1 - result[i]
    return result


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: float = MAX_REPEATS,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """How many words the mix takes of each document (doc_id, text, source).

    A document's size is its number of words, 0 for a null or empty text. taken counts
    repeats: a document of 10 words used twice has 20. Documents are used whole, so the words of a source with few
    documents may miss its target. Reruns over the same rows
    agree. A null source is a source of its own. Rows that repeat each take part;
    rows alike in doc_id, source and size may get either's outcome. An empty table gives an
    empty result.

    Returns doc_id, size, source_size, target, taken.
    """
    sizes = stored(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")
        )
    )
    targets = stored(source_targets(sizes, weights, total_share, max_repeats))
    largest = targets.agg(F.max("documents")).first()[0] or 0

    named = targets.withColumnRenamed("source", "target_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = sizes.join(F.broadcast(named) if targets.count() < 10_000 else named, F.col("source").eqNullSafe(F.col("target_source")), "left").select(
        "doc_id", "source", "size", "source_size", "documents", "target", F.floor(rate).cast("double").alias("whole"), (rate - F.floor(rate)).alias("chance")
    )

    def decide(level: int):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["doc_id", "size"], kind="stable")
            seed = [level, len(group), int(group["size"].sum()), int(group["doc_id"].fillna(-1).iloc[0]) & (2**63 - 1)]
            group["chance"] = move_through_cube(group["chance"].to_numpy(), group["size"].to_numpy(), np.random.default_rng(seed))
            return group

        return run

    settled = None
    open_rows = largest
    level = 0
    while open_rows > 2:
        groups = math.ceil(open_rows / group_rows)
        bucket = F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.lit(groups))
        rows = stored(
            rows.withColumn("bucket", bucket).groupBy("source", "bucket").applyInPandas(
                decide(level), rows.withColumn("bucket", bucket).schema
            ).drop("bucket")
        )
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        done = rows.where(~undecided)
        settled = done if settled is None else settled.unionByName(done)
        rows = rows.where(undecided)
        if groups == 1:
            break
        open_rows = 2 * groups
        level += 1
    outcome = rows if settled is None else settled.unionByName(rows)

    def land_source(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "size"], kind="stable")
        group["chance"] = land(group["chance"].to_numpy(), group["size"].to_numpy())
        return group

    one_in = F.greatest(F.floor(F.col("documents") / LANDING_ROWS), F.lit(1))
    landing = ((F.col("chance") > 0) & (F.col("chance") < 1)) | (F.pmod(F.xxhash64("doc_id", "size", F.lit(-1)), one_in) == 0)
    landed = outcome.where(landing).groupBy("source").applyInPandas(land_source, outcome.schema)
    outcome = outcome.where(~landing).unionByName(landed)
    taken = F.round((F.col("whole") + F.col("chance")) * F.col("size"))
    return outcome.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def take_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of docs as often as the mix takes them (doc_id, size, taken from mix_sources).

    A document taken twice gives two equal rows. Rows that share a doc_id, a null one included, share out what the mix takes of it.
    All columns stay.
    """
    uses = F.coalesce(F.round(F.col("taken") / F.nullif("size", F.lit(0))), F.lit(0)).cast("int")
    by_id = mixed.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.sum(uses).alias("uses"), F.count("*").alias("rows")).where("uses > 0")
    order = Window.partitionBy("row.doc_id").orderBy(F.col("row.text"))
    rows = docs.select(F.struct("*").alias("row")).withColumn("place", F.row_number().over(order))
    chosen = rows.join(by_id, F.col("row.doc_id").eqNullSafe(F.col("mixed_id")))
    own = F.floor(F.col("uses") / F.col("rows")) + (F.col("place") <= F.col("uses") % F.col("rows")).cast("int")
    repeated = chosen.select("row", F.explode(F.array_repeat(F.lit(0), own.cast("int"))))
    return repeated.select(*[F.col("row")[c].alias(c) for c in docs.columns])
