"""Secret scan, exact copies and shared lines against plain Python."""

import hashlib
import random
import re
import string
from collections import defaultdict

import pytest

from churnwise.llm.exact_dedup import exact_duplicates, pack_block, unpack_block
from churnwise.llm.line_dedup import drop_shared_lines
from churnwise.llm.secret_scan import FEW_LIMIT, report_limits, scan_secrets

FIELDS = "doc_id long, text string"

# Made-up credentials and odd texts for the tests below.
TEXTS = [
    "secret: token: abcdef \U0001f642 password=abc api_key='ABCdef123' AKIA" + "Q" * 16 + " " + "0123456789abcdef" * 2,
    None,
    "",
    "Ünïcode \U0001f642\U0001f642 PASSWD = \"p4ss.word/x\" tail",
    "a" * 40 + " " + "x" * 50_000,
    "AKIASHORT AKIA" + "1" * 30,
]


def _frame(spark, texts):
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)]
    # Columns that clash with names the operators use themselves.
    return spark.createDataFrame(rows, FIELDS + ", dropped string, kind int")


def _plain_spans(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_secret_patterns(spark):
    got = {r.doc_id: r for r in scan_secrets(_frame(spark, TEXTS)).collect()}
    assert {i: r.base for i, r in got.items()} == {i: _plain_spans(t or "") for i, t in enumerate(TEXTS)}


def test_random_tokens_are_reported_and_file_names_are_not(spark):
    rng = random.Random(1)
    letters = string.ascii_letters + string.digits
    keys = ["".join(rng.choice(letters) for _ in range(rng.randint(20, 60))) for _ in range(1500)]
    names = [f"report-2024-final-version-{i:02d}-copy" for i in range(90)]
    got = {r.doc_id: r.n_random for r in scan_secrets(_frame(spark, keys + names)).collect()}
    found, false = sum(got[i] for i in range(1500)), sum(got[i] for i in range(1500, 1590))
    assert found > 1300 and false <= 0.05 * (found + false)


def test_copies_and_few_tokens_do_not_hide_keys(spark):
    # p-values as of 2,000 random keys; one of them is copied 3,000 times. Bands 6 to 20 hold five keys each.
    rng = random.Random(7)
    rows = [(i, 5, (i + 0.5) / 2000) for i in range(2000)] + [(620, 5, 620.5 / 2000)] * 3000
    few = [(i, 6 + i // 5, rng.random()) for i in range(75)]

    def limits(tested):
        return {r.band: r.limit for r in report_limits(spark.createDataFrame(tested, "token long, band int, chance double")).collect()}

    found = limits(rows + few)
    assert found[5] == 0.02
    assert sum(chance >= found[band] for _, band, chance in few) > 0.85 * len(few)
    # Too few tokens of any length for an estimate.
    assert {limits(few)[band] for _, band, _ in few} == {FEW_LIMIT}


def test_a_band_of_few_tokens_keeps_the_error_limit(spark):
    # Each of the two bands holds 900 random keys and 100 ordinary words with p-values up to 0.2.
    rows = [(i, band, (i + 0.5) / 900) for band in (5, 6) for i in range(900)]
    rows += [(1000 + i, band, (i + 0.5) / 500) for band in (5, 6) for i in range(100)]
    for r in report_limits(spark.createDataFrame(rows, "token long, band int, chance double")).where("band in (5, 6)").collect():
        reported = [token for token, band, chance in rows if band == r.band and chance >= r.limit]
        assert sum(token >= 1000 for token in reported) <= 0.06 * len(reported) and len(reported) > 800


def test_exact_duplicates(spark):
    texts = ["b", "a", None, "", "a", "a ", "A"] + ["many"] * 50
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    got = {r.doc_id: tuple(r)[1:] for r in exact_duplicates(_frame(spark, texts)).collect()}
    assert got == {
        i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }


def test_filter_blocks_lose_nothing():
    import numpy as np

    prints = np.unique(np.random.default_rng(3).integers(0, 2**63, 5000, dtype=np.uint64) >> np.uint64(8))
    counts = np.arange(1, len(prints) + 1)
    back = unpack_block(0, pack_block(prints, counts, 8), 8)
    assert (back[0] == prints).all() and (back[1] == counts).all()


def test_shared_lines(spark):
    shared = "This line is found in many documents"
    texts = [f"{shared}\nown {i}\n  {shared.upper()}\t\n\nshort" for i in range(5)]
    texts += [None, "", "\n", "É" + shared + "\né" + shared, "twice here, twice here\n" * 3, "\n".join(map(str, range(3000))) + "\n" + shared]
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower()

    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in drop_shared_lines(_frame(spark, texts)).collect()}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x).decode()) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert got[i] == (len(lines), len(lines) - len(kept), "\n".join(kept))


@pytest.mark.parametrize("operator", [scan_secrets, exact_duplicates, drop_shared_lines])
def test_empty_tables_and_repeated_rows(spark, operator):
    assert operator(_frame(spark, [])).count() == 0
    twice = spark.createDataFrame([(1, "x y"), (1, "x y"), (None, None), (None, "z")], FIELDS)
    assert operator(twice).count() == 4
