"""Find hashes that occur more than once in a corpus, in memory of a fixed size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.frames import stored

# The bitmap has this many bits, so its size never grows with the corpus. One
# that fills up lets more hashes through and loses none.
FILTER_BITS = 28
FILTER_BLOCKS = 256


def recurring_hashes(counted: DataFrame) -> np.ndarray:
    """Bitmap of the hashes that occur more than once; ``counted`` holds ``hash``
    (64 bits) and ``seen``, how often a task has met it."""

    def bitmaps(block: pa.Table) -> pa.Table:
        bits = np.zeros((1 << FILTER_BITS) // FILTER_BLOCKS, bool)
        bits[block.column("bit").to_numpy() & len(bits) - 1] = True
        return pa.table({"block": block.column("block").slice(0, 1), "bits": [np.packbits(bits).tobytes()]})

    several = counted.groupBy("hash").agg(F.sum("seen").alias("seen")).where("seen > 1")
    # Only distinct bits travel on, so a block never exceeds its share of the bitmap.
    bits = several.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("bit")).distinct()
    width = FILTER_BITS - FILTER_BLOCKS.bit_length() + 1
    placed = bits.withColumn("block", F.shiftrightunsigned("bit", width).cast("int"))
    whole = np.zeros((FILTER_BLOCKS, (1 << FILTER_BITS) // FILTER_BLOCKS // 8), np.uint8)
    for row in stored(placed.groupBy("block").applyInArrow(bitmaps, "block int, bits binary"), "recurring-hashes").collect():
        whole[row.block] = np.frombuffer(row.bits, np.uint8)
    return whole.ravel()


def may_recur(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash that occurs more than once, and for few others."""
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return (bitmap[bit >> np.uint64(3)] >> (np.uint8(7) - (bit & np.uint64(7)).astype(np.uint8))) & 1 > 0


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` successive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values
