"""Groups of words that differ by one letter, found by walking all words through one trie.

The trie is a distributed edge table. A state of the walk is a word's place in the trie beside another node
that the same letters reach with one edit; words that begin alike share their states until they part.
Level by level the states are joined with the edges that continue both sides by the same
letter. States whose both sides end a word are the neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.shared_storage import stored, written, written_apart

MIN_LETTERS = 5
MIN_OCCURRENCES = 3
#: A form occurs at least so many times as often as its variant.
FORM_RATIO = 2
#: Words beyond this length are compared by their halves, so that one endless word doesn't add a level per letter.
LONG_WORD = 32
#: Each level of the trie is stored in so many files at most.
LEVEL_FILES = 16


def trie_edges(words: DataFrame) -> DataFrame:
    """Edges of the trie of words (column word): depth, parent, letter, node, and whether node and parent end a word."""
    spelled = words.select("word", F.explode(F.sequence(F.lit(1), F.char_length("word"))).alias("depth"))
    nodes = spelled.select(
        "depth",
        F.xxhash64(F.expr("left(word, depth - 1)")).alias("parent"),
        F.expr("substring(word, depth, 1)").alias("letter"),
        F.xxhash64(F.expr("left(word, depth)")).alias("node"),
        (F.col("depth") == F.char_length("word")).alias("ends"),
    )
    edges = nodes.groupBy("depth", "parent", "letter", "node").agg(F.max("ends").alias("ends"))
    whole = words.select(F.xxhash64("word").alias("parent"), F.lit(True).alias("whole")).distinct()
    return edges.join(whole, "parent", "left").select("*", F.coalesce("whole", F.lit(False)).alias("parent_ends")).drop("whole")


def _trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs a, b of word hashes that one edit turns into each other, some of them repeated."""
    parts = F.pmod("node", F.lit(LEVEL_FILES))
    levels = written_apart(trie_edges(words).repartition("depth", parts), "depth")
    found = words.sparkSession.createDataFrame([], "a long, b long")
    states = None
    for depth, level in sorted(levels.items()):
        one, other = level.alias("one"), level.alias("other")
        replaced = one.join(other, (F.col("one.parent") == F.col("other.parent")) & (F.col("one.letter") < F.col("other.letter"))).select(
            F.col("one.node").alias("a"), F.col("other.node").alias("b"), (F.col("one.ends") & F.col("other.ends")).alias("near")
        )
        # One side has a letter more than the other.
        reached = replaced.unionByName(level.select(F.col("node").alias("a"), F.col("parent").alias("b"), (F.col("ends") & F.col("parent_ends")).alias("near")))
        if states is not None:
            last = level.unionByName(levels[depth - 1]).alias("other")
            reached = reached.unionByName(
                states.join(one, F.col("a") == F.col("one.parent"))
                .join(last, (F.col("b") == F.col("other.parent")) & (F.col("one.letter") == F.col("other.letter")))
                .select(F.col("one.node").alias("a"), F.col("other.node").alias("b"), (F.col("one.ends") & F.col("other.ends")).alias("near"))
            )
        states = written(reached)
        found = found.unionByName(states.where("near").select("a", "b"))
    return found


def _long_neighbours(words: DataFrame) -> DataFrame:
    """The like for pairs with a long word: an edit leaves one half of the shorter word as it is."""
    length = F.char_length("word")
    halves = (
        words.where(length >= LONG_WORD)
        .select(F.xxhash64("word").alias("id"), "word", F.explode(F.array(length - 1, length)).alias("shorter"))
        .select(
            "id",
            "word",
            F.explode(
                F.array(
                    F.xxhash64("shorter", F.lit("start"), F.expr("left(word, shorter div 2)")),
                    F.xxhash64("shorter", F.lit("end"), F.expr("right(word, shorter - shorter div 2)")),
                )
            ).alias("half"),
        )
    )
    one, other = halves.alias("one"), halves.alias("other")
    alike = one.join(other, (F.col("one.half") == F.col("other.half")) & (F.col("one.word") < F.col("other.word")))
    return alike.where(_one_edit("one.word", "other.word")).select(F.col("one.id").alias("a"), F.col("other.id").alias("b"))


def _one_edit(a: str, b: str) -> Column:
    return F.levenshtein(F.col(a), F.col(b), 1) == 1


def _last_forms(forms: DataFrame) -> DataFrame:
    """word, root: the end of each word's chain of forms. Each form is more frequent than the one before, so chains end."""
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(reached.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def group_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """The usual form of each distinct word of words (column word, one row per occurrence).

    Words with too few letters (code points) or occurrences are left out, and so are nulls. Two words are near if one inserted,
    deleted or replaced letter turns one into the other. The form of a word is its most frequent near word,
    of equally frequent ones the first in code-point order, if that occurs at least twice as often; else
    null. The root is the last of the word's chain of forms, the word itself without one. Other columns are ignored; an empty
    table gives an empty result.

    Returns word, form, root, n, n_near, form_n.
    """
    counts = words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    counts = written(counts.where(F.col("n") >= min_occurrences))
    pairs = _trie_neighbours(counts.where(F.char_length("word") <= LONG_WORD)).unionByName(_long_neighbours(counts)).distinct()
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")).select("pair.*")
    named = counts.select(F.xxhash64("word").alias("id"), "word", "n")
    near = (
        both.join(named.select(F.col("id").alias("a"), "word"), "a")
        .join(named.select(F.col("id").alias("b"), F.col("word").alias("other"), F.col("n").alias("other_n")), "b")
        .where(_one_edit("word", "other"))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("first"))
    )
    usual = -F.col("first.rank") >= FORM_RATIO * F.col("n")
    formed = written(
        counts.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("first.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, -F.col("first.rank")).cast("long").alias("form_n"),
        )
    )
    roots = _last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
