"""Sums along a linked list too large for one machine.

Where a list only says what follows each element, its order is found by contraction. In
each round every element draws a coin from a hash, and one with heads that follows one with
tails leaves the list; its predecessor takes over its values. A quarter goes each round, so
all rounds together handle about four times the list. Once the rest fits one task, its sums
are found there, and the elements that left get theirs from their predecessors, last round first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.tables import written

#: Elements whose sums one task finds, about half a megabyte of them.
LAST_ELEMENTS = 20_000


def sums_to_end(elements: np.ndarray, following: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
    """Sum of each of the ``values`` from every element to the end, by pointer jumping.

    ``following`` holds the next element, or one that isn't in the list where it ends.
    """
    order = np.argsort(elements)
    place = np.minimum(np.searchsorted(elements, following, sorter=order), len(elements) - 1)
    ahead = np.append(np.where(elements[order[place]] == following, order[place], len(elements)), len(elements))
    totals = [np.append(v, 0) for v in values]
    while (ahead < len(elements)).any():
        totals = [total + total[ahead] for total in totals]
        ahead = ahead[ahead]
    return [total[:-1] for total in totals]


def _rest_ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if batches:
        table = pa.Table.from_batches(batches)
        element, following, *values = (table[c].to_numpy() for c in table.column_names)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (element, *sums_to_end(element, following, values))],
                                         names=[c for i, c in enumerate(table.column_names) if i != 1])


def ranked(links: DataFrame, last_elements: int = LAST_ELEMENTS) -> DataFrame:
    """``element`` and, for each further column, its sum from the element to the list's end.

    ``links`` has a row for each ``element`` with the one ``following`` it (-1 at the end) and
    any number of columns of whole numbers. Several lists may be in it; a cycle has no end
    and must not occur.
    """
    names = [c for c in links.columns if c not in ("element", "following")]
    links = written(links.select("element", "following", *names), "list")
    removed = []
    while links.count() > last_elements:
        heads = F.xxhash64("element", F.lit(len(removed))) % 2 == 0
        stay = links.where(~heads)
        go = links.where(heads).select(*(F.col(c).alias(f"next_{c}") for c in links.columns))
        both = F.col("element").isNotNull() & F.col("next_element").isNotNull()
        round_ = written(stay.join(go, stay["following"] == go["next_element"], "full_outer").select(
            F.coalesce("element", "next_element").alias("element"),
            F.coalesce("next_following", "following").alias("following"),
            *((F.coalesce(c, F.lit(0)) + F.coalesce(f"next_{c}", F.lit(0))).alias(c) for c in names),
            F.when(both, F.col("next_element")).alias("removed"), *(F.col(c).alias(f"before_{c}") for c in names)), "list")
        removed.append(round_.where("removed is not null").select(
            "removed", "element", *(f"before_{c}" for c in names)))
        links = round_.select("element", "following", *names)
    schema = "element long, " + ", ".join(f"{c} long" for c in names)
    found = [written(links.coalesce(1).mapInArrow(_rest_ranked, schema), "list-sums")]
    for gone in reversed(removed):
        known = reduce(DataFrame.union, found)
        found.append(written(gone.join(known, "element").select(
            F.col("removed").alias("element"), *((F.col(c) - F.col(f"before_{c}")).alias(c) for c in names)), "list-sums"))
    return reduce(DataFrame.union, found)
