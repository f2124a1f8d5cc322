"""Assign documents to shards of bounded size by extendible hashing.

A directory maps hash prefixes to shards. It starts with one shard for all
documents; only a shard above the byte limit is split on one more bit of the
hash, so prefixes differ in length and no document moves between shards that
were not split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import number_within, stored

# Hash bits examined in one pass over the sizes. A pass sums at most 2**BITS
# cells; cells that are still too large go on with the next bits.
BITS = 16


def _split_pass(sizes: DataFrame, limit: int) -> DataFrame:
    """``sizes`` (``_prefix``, ``_hash``, ``_size``) with ``_depth``: how many
    of the next BITS bits each row's shard needs, NULL if more than those."""
    cells = sizes.groupBy("_prefix", F.shiftrightunsigned("_hash", 64 - BITS).alias("_cell")).agg(
        F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_docs")
    )
    levels = cells.withColumn("_depth", F.explode(F.sequence(F.lit(0), F.lit(BITS))))
    at = F.expr(f"shiftright(_cell, {BITS} - _depth)")
    totals = levels.groupBy("_prefix", "_depth", at.alias("_at")).agg(
        F.sum("_bytes").alias("_total"), F.sum("_docs").alias("_count")
    )
    fits = (F.col("_total") <= limit) | (F.col("_count") == 1)
    shards = levels.withColumn("_at", at).join(totals.where(fits), ["_prefix", "_depth", "_at"])
    return shards.groupBy("_prefix", "_cell").agg(F.min("_depth").alias("_depth"))


def assign_shards(docs: DataFrame, keys: Sequence[str], size: str, limit: int) -> DataFrame:
    """All rows of ``docs`` with ``shard``: the bits, as text, of its hash prefix.

    Every shard holds at most ``limit`` bytes of ``size`` (NULL counts as 0),
    except a single row that is larger by itself. An empty table gives no
    shards; one shard has the empty prefix. Rows with equal keys share their
    whole hash: where they alone exceed the limit, they are numbered and the
    hash of key and number is split further, under a prefix that ends in ``+``.
    Columns named shard or starting with ``_`` are replaced.
    """
    out = [c for c in docs.columns if c != "shard" and not c.startswith("_")]
    todo = docs.select(
        *out, F.lit("").alias("_prefix"), F.xxhash64(*keys).alias("_hash"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("_size"),
    )
    todo = stored(todo, "shard-sizes")
    finished, bits_left = None, 64
    while True:
        depths = _split_pass(todo, limit)
        cell = F.shiftrightunsigned("_hash", 64 - BITS)
        placed = todo.withColumn("_cell", cell).join(depths, ["_prefix", "_cell"], "left")
        bits = F.lpad(F.bin("_cell"), BITS, "0")
        prefix = F.concat("_prefix", F.when(F.col("_depth").isNull(), bits).otherwise(bits.substr(F.lit(1), F.col("_depth"))))
        placed = placed.withColumn("_prefix", prefix)
        done = placed.where("_depth is not null").select(*out, F.col("_prefix").alias("shard"))
        finished = done if finished is None else finished.unionByName(done)
        over = placed.where("_depth is null").drop("_cell", "_depth")
        if over.isEmpty():
            return finished
        bits_left -= BITS
        over = over.withColumn("_hash", F.shiftleft("_hash", BITS))
        if not bits_left:
            over = number_within(stored(over, "shard-overflow"), ["_prefix"], [*keys, "_size"], "_copy")
            over = over.withColumn("_hash", F.xxhash64(*keys, "_copy")).drop("_copy")
            over, bits_left = over.withColumn("_prefix", F.concat("_prefix", F.lit("+"))), 64
        todo = stored(over, "shard-sizes")
