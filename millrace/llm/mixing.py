"""Mix document sources to target weights by entropy balancing.

Every source gets a target number of words. Among all document rates that
reach the targets, entropy balancing takes those closest to one copy of each
document: ``rate = exp(tilt * size / mean size)``, at most the copy limit, with
one tilt per source. The tilts solve a convex dual by Newton steps, each one
aggregation over the documents' size counts. Rates are then rounded into whole
copies so that a source's words miss its target by less than a short document.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.frames import number_within, same_keys, stored, word_count

SOURCE_FIELDS = "source string, source_no int, source_size long, target double"


def water_fill(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight; no share exceeds ``most`` times its
    size, and what lies above is shared again among the others by weight."""
    shares, left, free = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            shares[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(shares[i] for i in full)
        free = free - full if full else set()
    return shares


def source_targets(sized: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Per source its number, size and target words. Sources are numbered by
    code point, NULL last, and weighted by ``weights`` in turn. One row per
    source passes through the driver."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r["size"] for r in rows]
    targets = water_fill(sizes, [weights[i % len(weights)] for i in range(len(rows))], most)
    made = [(r.source, i, r["size"], t) for i, (r, t) in enumerate(zip(rows, targets))]
    return sized.sparkSession.createDataFrame(made, SOURCE_FIELDS)


def solve_tilts(classes: DataFrame, sources: DataFrame, most: float, steps: int = 40) -> DataFrame:
    """The tilt of every source, by safeguarded Newton steps on the dual.

    ``classes`` holds ``source_no``, ``size`` and ``docs``. Each step sums the
    words taken at the present tilts and their slope; a step that would leave
    the bracket around the root halves it instead. A source whose target is all
    the copies allowed has an infinite tilt.
    """
    spark = classes.sparkSession
    state = {
        r.source_no: {"goal": r.target, "mean": r.mean, "tilt": 0.0, "low": -60.0, "high": 60.0, "open": r.mean > 0}
        if r.target < most * r.source_size
        else {"goal": r.target, "mean": r.mean, "tilt": np.inf, "low": 0.0, "high": np.inf, "open": False}
        for r in sources.join(
            classes.groupBy("source_no").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean")),
            "source_no",
        ).collect()
    }
    x = F.col("size") / F.col("mean")
    rate = F.least(F.lit(float(most)), F.exp(F.least(F.lit(50.0), F.col("tilt") * x)))
    words = F.col("docs") * F.col("size") * rate
    fields = "source_no int, tilt double, mean double"
    for _ in range(steps):
        tilts = spark.createDataFrame([(k, s["tilt"], s["mean"]) for k, s in state.items()], fields)
        if not any(s["open"] for s in state.values()):
            break
        taken = classes.join(F.broadcast(tilts), "source_no").groupBy("source_no").agg(
            F.sum(words).alias("words"), F.sum(F.when(rate < most, words * x).otherwise(0.0)).alias("slope")
        )
        for r in taken.collect():
            s = state[r.source_no]
            if not s["open"]:
                continue
            miss = r.words - s["goal"]
            if abs(miss) <= 1e-5 * max(1.0, s["goal"]):
                s["open"] = False  # the tilt that reached the target stays
                continue
            s["low" if miss < 0 else "high"] = s["tilt"]
            s["open"] = s["high"] - s["low"] > 1e-9
            step = s["tilt"] - miss / r.slope if r.slope else np.inf
            s["tilt"] = step if s["low"] < step < s["high"] else (s["low"] + s["high"]) / 2
    return spark.createDataFrame([(k, s["tilt"], s["mean"]) for k, s in state.items()], fields)


def round_copies(classes: pd.DataFrame, most: int) -> pd.DataFrame:
    """Whole copies for each size of one source, longest documents first. What a
    size misses or exceeds is carried to the next shorter one."""
    classes = classes.sort_values("size", ascending=False)
    owed, copies = 0.0, []
    for size, docs, rate in zip(classes["size"], classes["docs"], classes["rate"]):
        if not size:
            copies.append(int(docs))
            continue
        owed += size * docs * rate
        copies.append(int(min(most * docs, max(0, round(owed / size)))))
        owed -= copies[-1] * size
    return classes.assign(copies=copies)[["source_no", "size", "docs", "copies"]]


def mix_sources(docs: DataFrame, weights: Sequence[float], most: int = 3) -> DataFrame:
    """How many copies of every row of ``docs`` the mix takes.

    ``docs`` holds doc_id, text and source; other columns are not read. Returns
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words
    that the row's source should give), ``copies`` (0 to ``most``) and ``taken``
    (copies times size). NULL texts have size 0, and documents without words are
    taken once. Rows that are equal in these columns may get different copies.
    The same rows always give the same result.
    """
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    counts = stored(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("docs")), "source-sizes")
    per_source = counts.select("source", (F.col("size") * F.col("docs")).alias("size"))
    sources = source_targets(per_source, weights, most)
    classes = counts.join(F.broadcast(sources), same_keys(counts, sources, ["source"])).select(
        "source_no", "size", "docs"
    )
    tilts = solve_tilts(classes, sources, most)
    rate = F.least(F.lit(float(most)), F.exp(F.least(F.lit(50.0), F.col("tilt") * F.col("size") / F.col("mean"))))
    rated = classes.join(F.broadcast(tilts), "source_no").withColumn(
        "rate", F.when(F.col("mean") > 0, rate).otherwise(1.0)
    )
    rounded = rated.groupBy("source_no").applyInPandas(
        lambda part: round_copies(part, most), "source_no int, size long, docs long, copies long"
    )
    plan = rounded.join(F.broadcast(sources), "source_no")
    plan = stored(plan.select("source", "size", "docs", "copies", "source_size", "target"), "source-copies")
    ranked = number_within(sized, ["source", "size"], ["doc_id"], "_rank")
    each = F.floor(plan["copies"] / plan["docs"])
    copies = (each + (F.col("_rank") < plan["copies"] % plan["docs"]).cast("int")).cast("int")
    return ranked.join(plan, same_keys(ranked, plan, ["source", "size"])).select(
        "doc_id", ranked["source"], ranked["size"], "source_size", "target",
        copies.alias("copies"), (copies * ranked["size"]).cast("long").alias("taken"),
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``mix`` takes it."""
    keys = ["doc_id", "source", "size"]
    lists = mix.groupBy(*keys).agg(F.collect_list("copies").alias("_copies"))
    sized = docs.withColumn("size", word_count(F.col("text")))
    joined = sized.join(lists, same_keys(sized, lists, keys)).select(*(sized[c] for c in sized.columns), "_copies")
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(1)))
    taken = joined.withColumn("_place", F.when(F.size("_copies") > 1, place).otherwise(1))
    copies = F.element_at("_copies", F.col("_place"))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select(*docs.columns)
