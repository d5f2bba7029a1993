"""Build connected components from candidate buckets without enumerating all pairs in a bucket.

Each node is first compared with the most central node it shares a bucket with, which connects nearly all true
components in linear work. A bucket then remains unresolved only while it spans several components. Its *outsiders*,
the members outside its largest component, are used as pivots over successive iterations. Each pivot is compared with
every member of the other components and then removed from the bucket. Any two nodes that share a bucket are
therefore either connected or compared directly.

Large buckets are salted, and a cheap prefilter in each task prunes non-matching pairs before they are emitted as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.corpus import materialize
from stationlake.operators.components import with_component

PIVOTS_PER_BUCKET = 128

_MEMBERS_PER_SALT = 512
_CELL_KEY = ("bucket", "salt")

PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _initial_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with its most central bucket leader, using a node's total bucket size as a proxy for centrality."""
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    leaders = (
        members.join(weights, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("weight", "node")).alias("leader"))
    )
    with_leaders = members.join(materialize(leaders, "leaders"), "bucket")
    return (
        with_leaders.groupBy("node")
        .agg(F.max("leader").node.alias("other"))
        .filter("node <> other")
    )


def _unresolved_buckets(
    members: DataFrame, links: DataFrame, num_pivots: int
) -> DataFrame:
    """Return the members of multi-component buckets, flagging about ``num_pivots`` outsiders per bucket as pivots."""
    assigned = with_component(members.select("bucket", "node"), "node", links)
    component_sizes = assigned.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        F.ceil(F.sum("count") / _MEMBERS_PER_SALT).alias("salts"),
    )
    outside = F.col("component") != F.col("largest")
    sampled = (
        F.pmod(F.xxhash64("node", F.lit(num_pivots)), 2**30)
        / 2**30
        * F.col("outsiders")
        < num_pivots
    )
    return assigned.join(
        materialize(buckets.filter("outsiders > 0"), "buckets"), "bucket"
    ).select(
        "bucket",
        "node",
        "component",
        "salts",
        (outside & sampled).alias("pivot"),
        (outside & ~sampled).alias("waiting"),
    )


def _compare_with_pivots(
    batches: Iterator[pa.RecordBatch], could_link: PairFilter
) -> Iterator[pa.RecordBatch]:
    """Buffer the members of each (bucket, salt) cell and compare its pivots with them. Members must be sorted first."""
    current_key = None
    for batch in batches:
        keys = np.column_stack([batch[name] for name in (*_CELL_KEY, "passing")])
        summaries = batch["summary"].flatten().to_numpy().reshape(len(batch), -1)
        rows = np.column_stack([batch["node"], batch["component"], summaries])
        nodes = []
        others = []
        run_starts = np.flatnonzero(
            np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        )
        for (*key, is_pivot), run in zip(
            keys[run_starts].tolist(), np.split(rows, run_starts[1:]), strict=True
        ):
            if key != current_key:
                current_key, members = key, rows[:0]
            if not is_pivot:
                members = np.vstack([members, run])
            for pivot in run if is_pivot else ():
                nodes.append(pivot[0])
                others.append(
                    members[
                        (members[:, 1] != pivot[1])
                        & could_link(pivot[2:], members[:, 2:]),
                        0,
                    ]
                )
        if nodes:
            yield pa.record_batch(
                {
                    "node": np.repeat(nodes, list(map(len, others))),
                    "other": np.concatenate(others),
                }
            )


def _pivot_pairs(members: DataFrame, could_link: PairFilter) -> DataFrame:
    member_salt = "array(struct(pmod(xxhash64(node), salts) AS salt, 0 AS passing))"
    pivot_salts = "if(pivot, transform(sequence(0L, salts - 1), each -> struct(each AS salt, 1 AS passing)), array())"
    return (
        members.selectExpr(
            "bucket",
            "node",
            "component",
            "summary",
            f"inline(concat({member_salt}, {pivot_salts}))",
        )
        .repartition(*_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY, "passing")
        .mapInArrow(
            partial(_compare_with_pivots, could_link=could_link),
            "node long, other long",
        )
        .selectExpr("greatest(node, other) AS node", "least(node, other) AS other")
        .distinct()
    )


def link_buckets(
    members: DataFrame,
    summaries: DataFrame,
    could_link: PairFilter,
    verify: Callable[[DataFrame], DataFrame],
    num_pivots: int = PIVOTS_PER_BUCKET,
) -> DataFrame:
    """Return enough verified links to produce the same connected components as all true links within buckets.

    ``members`` has ``bucket``, ``node`` and the bucket's ``size``. ``summaries`` has one ``summary``, a short array
    of longs, per ``node``. ``could_link`` tests one summary against a matrix of others and must have no false
    negatives. ``verify`` filters (``node``, ``other``) pairs to the true links. ``num_pivots`` is the number of
    pivots per bucket in the first iteration; it does not affect the resulting components.
    """
    links = materialize(verify(_initial_candidate_pairs(members)), "links")
    for iteration in count():
        members = materialize(
            _unresolved_buckets(members, links, num_pivots * 16**iteration), "open"
        )
        has_pivots, has_pending = members.agg(F.max("pivot"), F.max("waiting")).first()
        if has_pivots:
            pairs = _pivot_pairs(members.join(summaries, "node"), could_link)
            links = links.unionByName(materialize(verify(pairs), "links"))
        if not has_pending:
            return links
        members = members.filter("NOT pivot")


def with_component_id(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``classes``: the minimum ``least_id`` in the connected component of each ``node``."""
    assigned = with_component(classes, "node", links)
    min_ids = assigned.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return assigned.join(materialize(min_ids, "least"), "component")
