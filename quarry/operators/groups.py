"""A function over one ordered group at a time, also when the group is larger than memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


BATCH_ROWS = 10_000


def map_groups(df: DataFrame, keys: Sequence[str], order: Sequence[str], schema: str,
               fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterable[tuple]]) -> DataFrame:
    """``fn(key, pieces)`` for every group, where ``pieces`` yields the group's rows in ``order``, a batch at a time; it gives
    rows as tuples in the order of ``schema``.

    Spark sorts each partition (on disk if need be) and only one batch is in memory, so ``fn`` can carry what it needs from
    row to row without ever holding its group. It may stop reading early. Null keys form a group, with None in its key.
    ``order`` should be total, or rows that tie may change places when a lost task runs again.
    """
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def pieces():
            for pdf in batches:
                group = pdf.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(pdf)]
                for start, end in zip(cuts, cuts[1:]):
                    if end > start:
                        yield tuple(None if pd.isna(v) else v for v in (pdf[k].iat[start] for k in keys)), pdf.iloc[start:end]

        found = (row for key, group in groupby(pieces(), key=lambda piece: piece[0]) for row in fn(key, (piece for _, piece in group)))
        for rows in batched(found, BATCH_ROWS):  # small groups share a batch on their way back
            yield pd.DataFrame(rows)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)
