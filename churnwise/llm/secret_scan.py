"""Scan of whole texts for secrets, with built-in functions only.

Three patterns find assigned passwords, access keys and long hexadecimal runs. Beyond
them, every other long token of letters and digits goes through a battery of
randomness tests: its likely encoding gives the alphabet; a chi-squared test asks whether
the alphabet is used evenly, a runs test whether high and low characters alternate as
chance would have it, and a serial correlation test whether neighbours are unrelated. Keys
pass all three, words and file names do not. How many must pass to be reported is
decided per length, from the spread of all p-values: short tokens pass by luck more
often, so they need better values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.shared_storage import stored

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Tokens worth testing: long runs of key characters with both letters and digits.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
MIXED = r"^(?=.*[0-9])(?=.*[A-Za-z])"
#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Largest share of reported distinct tokens that may be no random strings.
FALSE_SHARE = 0.05
#: Distinct tokens that this share is estimated from, at least: bands with fewer take in their neighbours.
ENOUGH_TOKENS = 1600
#: p-value from which tokens are reported where all lengths together have fewer.
FEW_LIMIT = 0.05
#: Length bands there can be: texts hold less than 2^31 characters.
BANDS = 31
#: p-values are counted in this many steps, for each doubling of the length.
STEPS = 50

#: Encodings in the order tried: the first whose characters cover the token is taken.
ENCODINGS = (
    ("0123456789abcdef", r"^[0-9a-f]+$"),
    ("0123456789ABCDEF", r"^[0-9A-F]+$"),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", r"^[A-Z2-7]+$"),
    ("0123456789abcdefghijklmnopqrstuvwxyz", r"^[0-9a-z]+$"),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"^[0-9A-Z]+$"),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", r"^[0-9A-Za-z]+$"),
    ("+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz", r"."),
)


def found(text: Column, kind: int, pattern: str) -> Column:
    """All leftmost non-overlapping matches: their kind, number, value, and the code points
    between each and the one before. Texts without a match take only the first look."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    parts = F.zip_with(
        F.slice(between, F.lit(1), F.size(values)), values, lambda gap, value: F.struct(F.char_length(gap).alias("gap"), value.alias("value"))
    )
    numbered = F.transform(
        parts, lambda part, i: F.struct(F.lit(kind).alias("kind"), i.alias("number"), part["gap"].alias("gap"), part["value"].alias("value"))
    )
    return F.when(text.rlike(pattern), numbered)


def upper_tail(z: Column) -> Column:
    """Chance that a normal deviate exceeds z, by a logistic approximation good to 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _add_place(done: Column, place: Column) -> Column:
    return F.struct(
        (done["all"] + place).alias("all"),
        (done["squares"] + place * place).alias("squares"),
        (done["products"] + done["last"] * place).alias("products"),
        place.alias("last"),
    )


def with_random_chance(tokens: DataFrame, token: Column) -> DataFrame:
    """Add chance: the p-value of a token being drawn at random from the alphabet of its encoding, the
    least of the three tests' p-values, corrected for taking the least. Null for a null token.
    Linear in the token's length. Each step reads the columns of the one before, so that nothing is worked out twice.
    """
    t, n, size = F.col("_token"), F.col("_n"), F.col("_size")
    zero = F.lit(0.0)

    def occurrences(text: Column, part: Column, width: int = 1) -> Column:
        return (F.char_length(text) - F.char_length(F.replace(text, part, F.lit("")))) / width

    kept = tokens.columns
    encoding = F.coalesce(*[F.when(t.rlike(pattern), F.lit(i)) for i, (_, pattern) in enumerate(ENCODINGS)])
    alphabets = F.array(*[F.lit(letters) for letters, _ in ENCODINGS])
    # Characters of an alphabet's lower and upper half, as 0 and 1.
    halves = F.array(*[F.lit("0" * (len(a) // 2) + "1" * (len(a) - len(a) // 2)) for a, _ in ENCODINGS])
    tokens = tokens.withColumn("_token", token).withColumn("_encoding", encoding + 1)
    tokens = tokens.withColumns({"_letters": F.element_at(alphabets, F.col("_encoding")), "_halves": F.element_at(halves, F.col("_encoding"))})
    tokens = tokens.withColumns(
        {
            "_n": F.char_length(t).cast("double"),
            "_size": F.char_length("_letters").cast("double"),
            "_bits": F.call_function("translate", t, F.col("_letters"), F.col("_halves")),
            "_squares": F.aggregate(F.split("_letters", ""), zero, lambda total, c: total + F.pow(occurrences(t, c), F.lit(2.0))),
            # Sums over the characters' places in the alphabet, gathered in one pass.
            "_sums": F.aggregate(
                F.split(t, ""),
                F.struct(zero.alias("all"), zero.alias("squares"), zero.alias("products"), zero.alias("last")),
                lambda done, c: _add_place(done, F.call_function("instr", F.col("_letters"), c).cast("double")),
            ),
            "_first": F.call_function("instr", F.col("_letters"), F.left(t, F.lit(1))).cast("double"),
        }
    )
    bits, sums, mean = F.col("_bits"), F.col("_sums"), F.col("_mean")
    tokens = tokens.withColumns(
        {
            "_chi": (F.col("_squares") * size / n - n) / (size - 1),
            "_spread": 2 / (9 * (size - 1)),
            "_high": occurrences(bits, F.lit("1")),
            "_runs": 1 + occurrences(bits, F.lit("01"), 2) + occurrences(bits, F.lit("10"), 2),
            "_mean": sums["all"] / n,
        }
    )
    tokens = tokens.withColumns(
        {
            "_pairs": 2 * F.col("_high") * (n - F.col("_high")),
            "_variance": sums["squares"] - n * mean * mean,
            "_neighbours": sums["products"] - mean * (2 * sums["all"] - F.col("_first") - sums["last"]) + (n - 1) * mean * mean,
            "_uneven": (F.cbrt("_chi") - (1 - F.col("_spread"))) / F.sqrt("_spread"),
        }
    )
    pairs = F.col("_pairs")
    tokens = tokens.withColumns(
        {
            "_alternation": F.when(pairs > n, F.abs(F.col("_runs") - pairs / n - 1) / F.sqrt(pairs * (pairs - n) / (n * n * (n - 1)))),
            "_correlation": F.when(F.col("_variance") > 1e-9, F.abs(F.col("_neighbours") / F.col("_variance") + 1 / n) * F.sqrt(n)),
        }
    )
    least = F.least(
        F.lit(1.0),
        upper_tail(F.col("_uneven")),
        F.coalesce(2 * upper_tail(F.col("_alternation")), zero),
        F.coalesce(2 * upper_tail(F.col("_correlation")), zero),
    )
    return tokens.withColumn("_least", least).select(*kept, F.when(t.isNotNull(), 1 - F.pow(1 - F.col("_least"), F.lit(3.0))).alias("chance"))


def length_band(token: Column) -> Column:
    return F.floor(F.log2(F.char_length(token))).cast("int")


def report_limits(tested: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """For each length band the p-value from which tokens are reported: band, limit.

    tested has token, band and chance. Each distinct token counts once, however often it is copied.
    p-values of random tokens spread evenly over 0 to 1, those of others pile up near 0. So twice the
    tokens above one half estimates the random ones, and what exceeds their even spread
    above a limit is false. The limit is the least that keeps the false ones under false_share, and at least one step.
    A band with fewer than ENOUGH_TOKENS is estimated together with the bands next to it, nearest first, until there are
    enough. Where all bands together hold fewer, the limit is FEW_LIMIT.
    """
    step = F.least(F.floor(F.col("chance") * STEPS), F.lit(STEPS - 1))
    counts = tested.select("token", "band", "chance").dropDuplicates(["band", "token"]).groupBy("band", step.alias("step")).agg(F.count("*").alias("tokens"))
    # At most STEPS rows for each pair of bands.
    offered = counts.select(F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("for"), F.col("band").alias("from"), "step", "tokens")
    offered = offered.withColumn("distance", F.abs(F.col("for") - F.col("from")))
    nearer = Window.partitionBy("for").orderBy("distance").rangeBetween(Window.unboundedPreceding, -1)
    pooled = (
        offered.withColumn("nearer", F.coalesce(F.sum("tokens").over(nearer), F.lit(0)))
        .where(F.col("nearer") < ENOUGH_TOKENS)
        .groupBy(F.col("for").alias("band"), "step")
        .agg(F.sum("tokens").alias("tokens"))
    )
    band = Window.partitionBy("band")
    above = pooled.select(
        "band",
        "step",
        F.sum("tokens").over(band).alias("all"),
        F.sum("tokens").over(band.orderBy(F.desc("step"))).alias("reported"),
        (2 * F.sum(F.when(F.col("step") >= STEPS // 2, F.col("tokens")).otherwise(0)).over(band)).alias("random"),
    )
    false = F.col("reported") - F.col("random") * (1 - F.col("step") / STEPS)
    least = F.min(F.when(false <= false_share * F.col("reported"), F.greatest(F.col("step"), F.lit(1)) / STEPS))
    return above.groupBy("band").agg(F.when(F.max("all") < ENOUGH_TOKENS, F.lit(FEW_LIMIT)).otherwise(least).alias("limit"))


def scan_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Secrets in every whole text, as spans in code points, end exclusive.

    Kinds: assign (a value of 6 or more characters assigned to a name such as password or api_key),
    access (AKIA and 16 or more capitals and digits), hex (24 or more hexadecimal digits), and random (tokens
    that pass the randomness tests and hold none of the others). Spans of different kinds may
    overlap. A null text has none. Rows that repeat doc_id and text get the same
    result; other columns are ignored. An empty table gives an empty result.

    Returns doc_id, n_assign, n_access, n_hex, n_random, base (spans of the first three kinds),
    spans (all), both as comma-joined kind:start:end by start, then kind.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    text = F.col("text")
    patterns = (ASSIGN, ACCESS, HEX, f"{ASSIGN}|{TOKEN}")
    everything = F.flatten(F.array_compact(F.array(*[found(text, kind, pattern) for kind, pattern in enumerate(patterns)])))
    value = F.col("value")
    reading = Window.partitionBy("doc_id", "text_key", "kind").orderBy("number")
    placed = (
        rows.select("doc_id", "text_key", F.inline(everything))
        .dropDuplicates(["doc_id", "text_key", "kind", "number"])
        .withColumn("end", F.sum(F.col("gap") + F.char_length("value")).over(reading))
    )
    good_value = F.char_length(F.regexp_extract(value, ASSIGN, 2)) >= ASSIGN_VALUE
    testable = ~value.rlike(ASSIGN) & value.rlike(MIXED) & ~value.rlike(ACCESS) & ~value.rlike(HEX)
    wanted = F.when(F.col("kind") == 0, good_value).when(F.col("kind") == 3, testable).otherwise(F.lit(True))
    tested = with_random_chance(placed.where(wanted), F.when(F.col("kind") == 3, value))
    start = F.col("end") - F.char_length("value")
    spans = stored(tested.select("doc_id", "text_key", "kind", start.alias("start"), "end", F.xxhash64("value").alias("token"), length_band(value).alias("band"), "chance"))
    # One row for each doubling of the length, BANDS at most.
    limits = F.broadcast(report_limits(spans.where("kind = 3"), false_share))
    reported = spans.join(limits, "band", "left").where((F.col("kind") < 3) | (F.col("chance") >= F.col("limit")))

    names = F.array(*map(F.lit, KINDS))

    def written(found_spans: Column) -> Column:
        return F.array_join(
            F.transform(found_spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    per_document = reported.groupBy(F.col("doc_id").alias("span_doc"), F.col("text_key").alias("span_key")).agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("found"),
        *[F.count_if(F.col("kind") == kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)],
    )
    same_row = F.col("doc_id").eqNullSafe(F.col("span_doc")) & (F.col("text_key") == F.col("span_key"))
    return (
        rows.select("doc_id", "text_key")
        .join(per_document, same_row, "left")
        .select(
            "doc_id",
            *[F.coalesce(f"n_{name}", F.lit(0)).cast("long").alias(f"n_{name}") for name in KINDS],
            F.coalesce(written(F.filter("found", lambda s: s["kind"] < 3)), F.lit("")).alias("base"),
            F.coalesce(written(F.col("found")), F.lit("")).alias("spans"),
        )
    )
