"""A fixed-size filter that tells which 64-bit hashes may belong to a set."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 16


class HashFilter:
    """A bit for each range of 64-bit hashes, set if the range holds a member.

    Its size does not depend on the data. A hash that merely shares its bit with
    a member also passes, which costs some traffic and never a result; choose
    more ``bits`` for sets of billions.
    """

    def __init__(self, hashes: DataFrame, column: str, bits: int = 27):
        """``hashes`` holds the members as longs."""
        bit = F.shiftrightunsigned(column, 64 - bits)

        def filled(batch: pd.DataFrame) -> pd.DataFrame:
            bitmap = np.zeros(BLOCK, dtype=bool)
            bitmap[batch["at"]] = True
            return pd.DataFrame({"block": [batch["block"].iloc[0]], "bitmap": [np.packbits(bitmap).tobytes()]})

        blocks = (hashes.select((bit / BLOCK).cast("int").alias("block"), (bit % BLOCK).cast("int").alias("at"))
                  .distinct().groupBy("block").applyInPandas(filled, "block int, bitmap binary"))
        bitmap = np.zeros(((1 << bits) // BLOCK, BLOCK // 8), dtype=np.uint8)
        for row in blocks.toLocalIterator():
            bitmap[row["block"]] = np.frombuffer(row["bitmap"], np.uint8)
        self.bits, self.bitmap = bits, hashes.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))

    def passes(self, values: np.ndarray) -> np.ndarray:
        """Whether each unsigned 64-bit hash may be a member."""
        at = (values >> np.uint64(64 - self.bits)).astype(np.int64)
        return (self.bitmap.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
