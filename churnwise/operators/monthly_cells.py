"""Monthly membership counts as additive per-month differences.

A membership counted in months lo..hi contributes +1 at lo and -1 at the
month after hi (nothing when it is open-ended); its end month contributes +1
to the lost count. Contributions of different memberships add up, so a
change to a few memberships is applied by retracting their old contributions
and adding the new ones, and the counts of month m are the running sums of
the differences up to m. Cells are keyed by (kind, month, segment, plan),
the segment being the member's branch by default; ``n_all`` counts
memberships (a cell exists while it is positive) and ``n_user`` those with a
non-NULL user_id (the reported count).

Each membership yields at most five cells whatever its length, so the
counts cost one small aggregate instead of one row per covered month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.dates import month_sequence, month_start, next_month
from churnwise.operators.calendar import MonthRange
from churnwise.operators.memberships import with_empty_months

CELLS = "kind string, month date, branch_id int, plan string, n_all bigint, n_user bigint"
OPENING, DURING, LOST = "opening", "during", "lost"


def _cell(kind: str, month: Column, sign: int, when: Column) -> Column:
    """A difference cell as a struct, or NULL when ``when`` does not hold."""
    user = F.col("user_id").isNotNull().cast("bigint")
    return F.when(
        when,
        F.struct(
            F.lit(kind).alias("kind"),
            month.alias("month"),
            F.lit(sign).cast("bigint").alias("n_all"),
            (user * sign).alias("n_user"),
        ),
    )


def contributions(memberships_seg: DataFrame, sign: int = 1, segment: str = "branch_id") -> DataFrame:
    """Difference cells of memberships carrying the member's ``segment``, all
    from one pass: each membership row becomes up to five cells."""
    end = month_start("end_date")
    ended = F.col("end_date").isNotNull()
    open_lo, during_lo = next_month("start_date"), month_start("start_date")
    cells = F.array(
        _cell(OPENING, open_lo, sign, ~ended | (open_lo <= end)),
        _cell(OPENING, F.add_months(end, 1), -sign, ended & (open_lo <= end)),
        _cell(DURING, during_lo, sign, ~ended | (during_lo <= end)),
        _cell(DURING, F.add_months(end, 1), -sign, ended & (during_lo <= end)),
        _cell(LOST, end, sign, ended),
    )
    exploded = memberships_seg.select(segment, "plan", F.explode(F.filter(cells, lambda c: c.isNotNull())).alias("c"))
    return merge_cells(exploded.select("c.kind", "c.month", segment, "plan", "c.n_all", "c.n_user"), segment)


def merge_cells(cells: DataFrame, segment: str = "branch_id") -> DataFrame:
    """Sum difference cells per key, dropping cells that cancel out."""
    return (
        cells.groupBy("kind", "month", segment, "plan")
        .agg(F.sum("n_all").cast("bigint").alias("n_all"), F.sum("n_user").cast("bigint").alias("n_user"))
        .filter((F.col("n_all") != 0) | (F.col("n_user") != 0))
    )


# -- wide form: all kinds as columns, one aggregate and one window ----------------------

WIDE = ["d_open_all", "d_open", "d_during_all", "d_during", "lost_all", "lost"]


def _wide_cell(month: Column, values: dict[str, Column], when: Column) -> Column:
    fields = [month.alias("month")] + [values.get(c, F.lit(0).cast("bigint")).alias(c) for c in WIDE]
    return F.when(when, F.struct(*fields))


def wide_deltas(memberships_seg: DataFrame, segment: str = "branch_id") -> DataFrame:
    """Per (month, segment, plan): changes of the opening and during counts
    and the lost counts, from at most five cells per membership."""
    user = F.col("user_id").isNotNull().cast("bigint")
    one = F.lit(1).cast("bigint")
    end = month_start("end_date")
    ended = F.col("end_date").isNotNull()
    open_lo, during_lo = next_month("start_date"), month_start("start_date")
    cells = F.array(
        _wide_cell(open_lo, {"d_open_all": one, "d_open": user}, ~ended | (open_lo <= end)),
        _wide_cell(F.add_months(end, 1), {"d_open_all": -one, "d_open": -user}, ended & (open_lo <= end)),
        _wide_cell(during_lo, {"d_during_all": one, "d_during": user}, ~ended | (during_lo <= end)),
        _wide_cell(F.add_months(end, 1), {"d_during_all": -one, "d_during": -user}, ended & (during_lo <= end)),
        _wide_cell(end, {"lost_all": one, "lost": user}, ended),
    )
    exploded = memberships_seg.select(segment, "plan", F.explode(F.filter(cells, lambda c: c.isNotNull())).alias("c"))
    return exploded.groupBy("c.month", segment, "plan").agg(*[F.sum(f"c.{c}").cast("bigint").alias(c) for c in WIDE])


def wide_from_cells(cells: DataFrame, segment: str = "branch_id") -> DataFrame:
    """The wide form of merged long cells (as kept by the incremental store)."""

    def pick(kind: str, col: str):
        return F.sum(F.when(F.col("kind") == kind, F.col(col)).otherwise(0)).cast("bigint")

    return cells.groupBy("month", segment, "plan").agg(
        pick(OPENING, "n_all").alias("d_open_all"),
        pick(OPENING, "n_user").alias("d_open"),
        pick(DURING, "n_all").alias("d_during_all"),
        pick(DURING, "n_user").alias("d_during"),
        pick(LOST, "n_all").alias("lost_all"),
        pick(LOST, "n_user").alias("lost"),
    )


def monthly_counts(wide: DataFrame, months: MonthRange, segment: str = "branch_id") -> DataFrame:
    """Per calendar month and (segment, plan): memberships open at the start
    (``open_all``, ``opening``), active during the month (``during_all``,
    ``during``) and lost in it (``lost_all``, ``lost``); ``*_all`` counts all
    memberships, the other counts those with a user. Running sums over the
    change months hold until the next change, so each row is expanded over
    its span of calendar months; only months with a count are kept."""
    if months.empty:
        return wide.limit(0).select(
            "month", segment, "plan", *[F.lit(0).cast("bigint").alias(c) for c in ("open_all", "opening", "during_all", "during", "lost_all", "lost")]
        )
    order = Window.partitionBy(segment, "plan").orderBy("month")
    run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = wide.select(
        "month",
        segment,
        "plan",
        F.sum("d_open_all").over(run).alias("open_all"),
        F.sum("d_open").over(run).alias("opening"),
        F.sum("d_during_all").over(run).alias("during_all"),
        F.sum("d_during").over(run).alias("during"),
        "lost_all",
        "lost",
        F.lead("month").over(order).alias("_next"),
    )
    first, last = months.first_lit(), months.last_lit()
    lo = F.greatest(F.col("month"), first)
    hi = F.least(F.coalesce(F.add_months(F.col("_next"), -1), last), last)
    spans = r.filter(lo <= hi).withColumn("m", F.explode(month_sequence(lo, hi)))
    here = F.col("m") == F.col("month")
    out = spans.select(
        F.col("m").alias("month"),
        segment,
        "plan",
        "open_all",
        "opening",
        "during_all",
        "during",
        F.when(here, F.col("lost_all")).otherwise(0).cast("bigint").alias("lost_all"),
        F.when(here, F.col("lost")).otherwise(0).cast("bigint").alias("lost"),
    )
    return out.filter((F.col("open_all") > 0) | (F.col("during_all") > 0) | (F.col("lost_all") > 0))


def counts_of(counts: DataFrame, calendar: DataFrame, kind: str, measure: str, segment: str = "branch_id") -> DataFrame:
    """One of the monthly count models (opening, during or lost) with its
    empty-month rows."""
    present, value = {OPENING: ("open_all", "opening"), DURING: ("during_all", "during"), LOST: ("lost_all", "lost")}[kind]
    rows = counts.filter(F.col(present) > 0).select("month", segment, "plan", F.col(value).alias(measure))
    return with_empty_months(rows, calendar, [segment, "plan"], measure)
