"""Mixing sources to target weights with a time-varying curriculum.

Training time runs from 0 to 1. Every source has a weight schedule, a
piecewise linear function of time, whose integral says how many words of the
source training needs up to any moment. A document's place in its source's
running word total is turned into the moment at which that many words are
needed; that moment is its training position. Sources that need more words
than they have repeat all their documents before any is repeated again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from storelens.llm.storage import located, saved

WORD = r"[^\x20\x09-\x0D]+"
#: The order within a source is cut into 2^12 equal stretches, whose totals place each document.
BITS, STRETCH_BITS = 64, 12


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; NULL counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


@dataclass(frozen=True)
class Schedule:
    """Relative weight over training time: points (time, weight) joined by straight lines.

    Times rise from 0 to 1. Only the shape matters, since a source's target
    fixes how much of it is taken in all.
    """

    points: tuple[tuple[float, float], ...] = ((0.0, 1.0), (1.0, 1.0))

    def __post_init__(self):
        times = [t for t, _ in self.points]
        if times[0] != 0 or times[-1] != 1 or any(a >= b for a, b in zip(times, times[1:])):
            raise ValueError("times must rise from 0 to 1")
        if any(w < 0 for _, w in self.points) or all(w == 0 for _, w in self.points):
            raise ValueError("weights must not be negative nor all zero")

    def moment(self, share: Column) -> Column:
        """The time by which ``share`` of the source's words are needed: the inverse of the integral."""
        legs = [(t, v, u - t, w - v) for (t, v), (u, w) in zip(self.points, self.points[1:])]
        areas = [v * dt + dv * dt / 2 for _, v, dt, dv in legs]
        area = share * F.lit(sum(areas))
        out, before = F.lit(1.0), sum(areas)
        for (t, v, dt, dv), own in reversed(list(zip(legs, areas, strict=True))):
            before -= own
            if own == 0:
                continue
            rest = F.greatest(area - F.lit(before), F.lit(0.0))
            # Solves v x + dv x^2 / (2 dt) = rest in a form that also holds for level stretches.
            root = F.sqrt(F.greatest(F.lit(v * v) + F.lit(2 * dv / dt) * rest, F.lit(0.0)))
            x = F.when(rest == 0, 0.0).otherwise(2 * rest / (F.lit(v) + root))
            out = F.when(area < F.lit(before + own), F.lit(t) + F.least(x, F.lit(dt))).otherwise(out)
        return out


#: Heavy sources lead at first, light ones towards the end.
EARLY = Schedule(((0.0, 1.5), (1.0, 0.5)))
STEADY = Schedule()
LATE = Schedule(((0.0, 0.5), (1.0, 1.5)))


def fill_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Shares of all words by weight, none above ``most`` times its source's size.

    What a source can't take is shared out again by weight, until none is above.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), [i for i, w in enumerate(weights) if w > 0]
    while open_ and left > 0:
        weight = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / weight
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def words_before(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``docs`` (source, size...) with ``__before``: the words of the source's documents earlier in its order.

    The order is a fixed shuffle by the hash of ``keys``. Totals of equal
    stretches of that order are added up first, so the largest source is
    spread over many tasks.
    """
    order = F.xxhash64(*keys)
    rows = docs.withColumns({"__order": order, "__stretch": F.shiftrightunsigned(order, BITS - STRETCH_BITS)})
    totals = rows.groupBy("source", "__stretch").agg(F.sum("size").alias("__words"))
    earlier = Window.partitionBy("source").orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("source").alias("__source"),
        F.col("__stretch").alias("__of"),
        F.coalesce(F.sum("__words").over(earlier), F.lit(0)).alias("__start"),
    )
    joined = rows.join(starts, rows["source"].eqNullSafe(starts["__source"]) & (rows["__stretch"] == starts["__of"]))
    within = Window.partitionBy("source", "__stretch").orderBy("__order", *keys).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("__start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return joined.withColumn("__before", before).drop("__order", "__stretch", "__source", "__of", "__start")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    schedules: Sequence[Schedule] = (EARLY, STEADY, LATE),
    most: int = 3,
    text: str = "text",
    source: str = "source",
    id: str = "doc_id",
) -> DataFrame:
    """What the mix takes of each document, sorted by first training position.

    Sources in code point order, NULL last, get ``weights`` and ``schedules``
    in turn. Returns one row per row of ``docs``: id, source, file and row
    (where it is stored), size (words), source_size, target (of its source),
    taken (words the mix takes of it, repeats counted) and positions, one per
    copy, from 0 to 1. Where a source's need ends within a copy, ``taken``
    counts only the words needed. Documents that aren't taken have no
    positions and come last; documents without words are never taken. The
    order within a source depends on identifiers and sizes alone, so reruns
    agree. Other columns of ``docs`` don't matter; an empty table gives no rows.

    The number of sources must fit the driver; documents never go there.
    """
    docs, place = located(docs)
    sized = saved(
        docs.select(F.col(id).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"), place["file"].alias("file"), place["row"].alias("row")),
        "sizes",
    )
    totals = {row[0]: row[1] for row in sized.groupBy("source").agg(F.sum("size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    own = [weights[i % len(weights)] for i in range(len(names))]
    targets = fill_targets([totals[s] for s in names], own, most)
    table = [(s, i % len(schedules), totals[s], t) for i, (s, t) in enumerate(zip(names, targets, strict=True))]
    plan = docs.sparkSession.createDataFrame(
        table, f"__name {sized.schema['source'].dataType.simpleString()}, __schedule int, source_size bigint, target double"
    )
    placed = words_before(sized, ["id", "size"])
    rows = placed.join(F.broadcast(plan), placed["source"].eqNullSafe(plan["__name"])).drop("__name")

    def start(copy: Column) -> Column:
        return F.col("__before") + copy * F.col("source_size")

    def needed(copy: Column) -> Column:
        return F.least(F.col("size"), F.round("target").cast("bigint") - start(copy)).cast("bigint")

    def moment(share: Column) -> Column:
        out = schedules[0].moment(share)
        for i, schedule in enumerate(schedules[1:], 1):
            out = F.when(F.col("__schedule") == i, schedule.moment(share)).otherwise(out)
        return out

    copies = F.filter(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: (start(k) < F.round("target")) & (F.col("size") > 0))
    return (
        rows.withColumn("__copies", copies)
        .withColumn("taken", F.aggregate("__copies", F.lit(0).cast("bigint"), lambda total, k: total + needed(k)))
        .withColumn("positions", F.transform("__copies", lambda k: moment(start(k) / F.col("target"))))
        .select("id", "source", "file", "row", "size", "source_size", "target", "taken", "positions")
        .orderBy(F.coalesce(F.try_element_at("positions", F.lit(1)), F.lit(2.0)), "id")
    )


def training_order(docs: DataFrame, **how) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, one row per copy, sorted by training position.

    Takes the parameters of :func:`mix`. Whole texts are kept, also where a
    source's need ends within a copy.
    """
    docs, place = located(docs)
    copies = mix(docs, **how).select("file", "row", F.explode("positions").alias("position"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), place.alias("place"))
    taken = rows.join(copies, (rows["place.file"] == copies["file"]) & (rows["place.row"] == copies["row"]))
    return taken.orderBy("position").select("doc.*")
