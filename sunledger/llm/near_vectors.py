"""Near-duplicate embeddings by NN-descent.

Equal vectors form a class first.  Each class starts with a short list of near
neighbours, taken from its surroundings in a few random orders.  The lists are
refined by joining neighbours with neighbours of neighbours until few change.

Where a list is full of near-duplicates it can't name them all, nor those beyond
them.  The vectors that lists chain together therefore form a group, and the
search goes on for the nearest vectors outside each one's group, in new random
orders, until no group has a near one outside.  An audit compares the groups with
a scan for some vectors; while it misses links, the lists grow.

The vectors of a group are then compared with each other in blocks, and the
pairs at or above the threshold are the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.llm.components import components
from sunledger.llm.groups import whole_groups
from sunledger.llm.staging import staged

THRESHOLD = 0.93
LOOSE = THRESHOLD - 0.05
LIST = 8
ORDERS = 6
KEY_BITS = 24
BLOCK = 512
AUDITED = 1000
LEAST_RECALL = 0.99

EDGES = "a long, b long, cosine double"


def _unit_vectors(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equal length, scaled to length 1 in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _edges(a: np.ndarray, b: np.ndarray, cosine: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(cosine, pa.float64())], ["a", "b", "cosine"])


def _classes(vectors: DataFrame) -> DataFrame:
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.filter(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable)
    space = F.xxhash64("label", F.size("embedding"))
    return rows.groupBy(space.alias("space"), "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))


def _shortest(edges: DataFrame, size: int) -> DataFrame:
    """The ``size`` nearest neighbours of each ``a``."""
    best = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= size).drop("rank")


def _first_lists(classes: DataFrame, size: int, drawn: int) -> DataFrame:
    """Neighbours outside the own group along random orders: by the signs of projections on random directions.

    ``drawn`` counts the orders drawn before.  Neighbours of one group in a row
    count as their first and last, so that a large group hides nobody.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["embedding"].offsets.to_numpy())
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                unit = _unit_vectors(rows["embedding"])
                for order in range(drawn, drawn + ORDERS):
                    directions = np.random.default_rng([order, length]).standard_normal((int(length), KEY_BITS))
                    key = (unit @ directions > 0) @ (1 << np.arange(KEY_BITS))
                    spot = [pa.array(np.full(len(rows), order), pa.int32()), rows["space"], pa.array(key, pa.int64())]
                    columns = [*spot, rows["id"], rows["component"], rows["embedding"]]
                    yield pa.RecordBatch.from_arrays(columns, ["order", "space", "key", "id", "component", "embedding"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            space, order, ids, group = (batch[c].to_numpy() for c in ("space", "order", "id", "component"))
            borders = np.r_[0, np.flatnonzero((space[1:] != space[:-1]) | (order[1:] != order[:-1])) + 1, len(ids)]
            for start, end in zip(borders[:-1], borders[1:]):
                change = group[start + 1 : end] != group[start : end - 1]
                ends = start + np.flatnonzero(np.r_[True, change] | np.r_[change, True])
                if len(ends) < 2:
                    continue
                unit, own, its_group = _unit_vectors(batch["embedding"].take(pa.array(ends))), ids[ends], group[ends]
                for step in range(1, min(size, len(ends) - 1) + 1):
                    apart = its_group[:-step] != its_group[step:]
                    a, b, cosine = own[:-step][apart], own[step:][apart], (unit[:-step] * unit[step:]).sum(axis=1)[apart]
                    yield _edges(np.r_[a, b], np.r_[b, a], np.r_[cosine, cosine])

    kind = dict(classes.dtypes)["embedding"]
    columns = f"order int, space long, key long, id long, component long, embedding {kind}"
    placed = classes.select("space", "id", "component", "embedding").mapInArrow(place, columns)
    ordered = placed.repartitionByRange("order", "space", "key", "id").sortWithinPartitions("order", "space", "key", "id")
    return _shortest(ordered.mapInArrow(link, EDGES), size)


def _hubs(lists: DataFrame, size: int) -> DataFrame:
    """Each vector as ``hub`` of its neighbours in both directions."""
    back = Window.partitionBy("b").orderBy(F.desc("cosine"), "a")
    reverse = lists.withColumn("rank", F.row_number().over(back)).filter(F.col("rank") <= size)
    return lists.select(F.col("a").alias("hub"), F.col("b").alias("id")).unionByName(reverse.select(F.col("b").alias("hub"), F.col("a").alias("id")))


def _refined(lists: DataFrame, inner: DataFrame, classes: DataFrame, size: int) -> DataFrame:
    """Lists after each vector's neighbours, in both directions and in its group too, have met each other."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "hub"):
            ids, group, worst = (table[c].to_numpy() for c in ("id", "component", "worst"))
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end - start < 2:
                    continue
                unit, own, its_group = _unit_vectors(table["embedding"].slice(start, end - start)), ids[start:end], group[start:end]
                cosine = unit @ unit.T
                cosine[(cosine <= worst[start:end, None]) | (its_group[:, None] == its_group[None, :])] = -3
                if end - start > size:  # no more of them fit into a list
                    cosine[cosine < np.partition(cosine, -size, axis=1)[:, -size, None]] = -3
                x, y = np.nonzero(cosine > -3)
                yield _edges(own[x], own[y], cosine[x, y])

    members = _hubs(lists, size).unionByName(inner).distinct()
    worst = lists.groupBy(F.col("a").alias("id")).agg(F.when(F.count("*") >= size, F.min("cosine")).otherwise(-2.0).alias("worst"))
    known = classes.select("id", "component", "embedding").join(worst, "id", "left").withColumn("worst", F.coalesce("worst", F.lit(-2.0)))
    met = members.join(known, "id").repartition("hub").sortWithinPartitions("hub").select("hub", "id", "component", "worst", "embedding").mapInArrow(meet, EDGES)
    return _shortest(lists.unionByName(met), size)


def _nearness(lists: DataFrame) -> float:
    """Grows as lists improve, mostly by their near entries."""
    return lists.agg(F.sum(F.pow(F.greatest("cosine", F.lit(0.0)), F.lit(16)))).first()[0] or 0.0


def _grouped(classes: DataFrame, near: DataFrame) -> DataFrame:
    """``classes`` with the group, as ``component``, that the pairs ``near`` chain each one to."""
    found = classes.drop("component").join(components(near), "id", "left")
    return staged(found.withColumn("component", F.coalesce("component", "id")), "vector-groups")


def _sides(edges: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``inside``: whether a pair is of one group."""
    label = lambda c: classes.select(F.col("id").alias(c), F.col("component").alias(f"group_{c}"))
    both = edges.join(label("a"), "a").join(label("b"), "b")
    return both.select("a", "b", "cosine", (F.col("group_a") == F.col("group_b")).alias("inside"))


def _recall(classes: DataFrame) -> float:
    """Share of true links that stay within a group, averaged over one vector of each of many groups.

    Large groups count no more than pairs do.
    """
    chosen = classes.groupBy("component").agg(F.min(F.struct(F.xxhash64("id").alias("draw"), "id")).alias("one")).orderBy("one").limit(AUDITED)
    some = classes.join(chosen.select("one.id"), "id").select("id", "space", "component", "embedding").toArrow()
    if not len(some):
        return 1.0
    ids, spaces, groups = (some[c].to_numpy() for c in ("id", "space", "component"))
    places = {space: np.flatnonzero(spaces == space) for space in np.unique(spaces)}
    units = {space: _unit_vectors(some["embedding"].take(pa.array(at))) for space, at in places.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        true, found = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        for batch in batches:
            own, space, group = (batch[c].to_numpy() for c in ("id", "space", "component"))
            for its_space, at in places.items():
                near = np.flatnonzero(space == its_space)
                if len(near):
                    linked = (_unit_vectors(batch["embedding"].take(pa.array(near))) @ units[its_space].T >= THRESHOLD) & (own[near, None] != ids[at])
                    true[at] += linked.sum(axis=0)
                    found[at] += (linked & (group[near, None] == groups[at])).sum(axis=0)
        some = np.flatnonzero(true)
        yield pa.RecordBatch.from_arrays([pa.array(c[some], pa.int64()) for c in (ids, true, found)], ["id", "true", "found"])

    counts = classes.select("id", "space", "component", "embedding").mapInArrow(scan, "id long, true long, found long")
    shares = counts.groupBy("id").agg((F.sum("found") / F.sum("true")).alias("share"))
    return shares.agg(F.coalesce(F.avg("share"), F.lit(1.0))).first()[0]


def _groups(classes: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the classes that near neighbours chain together, without those that are their own component."""
    size, drawn = LIST, 0
    classes = classes.withColumn("component", F.col("id"))
    near = lists = inner = None
    while True:
        fresh = _first_lists(classes, size, drawn)
        drawn += ORDERS
        lists = staged(fresh if lists is None else _shortest(lists.unionByName(fresh), size), "neighbours")
        hubs = lists.limit(0).select(F.col("a").alias("hub"), F.col("b").alias("id")) if inner is None else staged(_hubs(inner, size), "inner-neighbours")
        reach = _nearness(lists)
        while True:
            lists = staged(_refined(lists, hubs, classes, size), "neighbours")
            before, reach = reach, _nearness(lists)
            if reach - before <= 0.01 * before:
                break
        more = lists.filter(F.col("cosine") >= LOOSE)
        if more.isEmpty():
            if _recall(classes) >= LEAST_RECALL:
                return classes.filter("id != component").select("id", "component")
            size *= 2
            continue
        near = more if near is None else near.unionByName(more)
        classes = _grouped(classes, near.select("a", "b"))
        sides = staged(_sides(lists if inner is None else lists.unionByName(inner), classes), "neighbours")
        lists, inner = sides.filter("not inside").drop("inside"), _shortest(sides.filter("inside").drop("inside"), size)


def _links(classes: DataFrame, groups: DataFrame) -> DataFrame:
    """For each class and block it was compared in: rows it links to, and a class it is connected with."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in whole_groups(batches, "unit"):
            ids, sizes, block = (table[c].to_numpy() for c in ("id", "n", "own"))
            for start, end in zip(cuts[:-1], cuts[1:]):
                own, side = ids[start:end], block[start:end]
                unit = _unit_vectors(table["embedding"].slice(start, end - start))
                linked = (unit @ unit.T >= THRESHOLD) & (own[:, None] != own[None, :])
                if side.min() != side.max():
                    linked &= side[:, None] != side[None, :]  # pairs of one block are another unit's
                lowest = own.copy()
                while True:
                    lower = np.minimum(lowest, np.where(linked, lowest[None, :], lowest.max()).min(axis=1))
                    if (lower == lowest).all():
                        break
                    lowest = lower
                some = linked.any(axis=1)
                columns = [own[some], lowest[some], (linked @ sizes[start:end])[some]]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "links"])

    stars = groups.unionByName(groups.select(F.col("component").alias("id"), "component").distinct())
    blocks = stars.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = stars.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    units = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    unit = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    rows = units.select(unit.alias("unit"), "id", "own").join(classes.select("id", "n", "embedding"), "id")
    return rows.repartition("unit").sortWithinPartitions("unit").select("unit", "id", "n", "own", "embedding").mapInArrow(compare, "a long, b long, links long")


def near_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two rows are linked when their labels and lengths are equal and their cosine
    is at least 0.93.  A null label or vector, one without a value other than 0,
    and one that holds a null, NaN or infinite value is linked with nothing.
    ``component_id`` is the lowest id that links reach, and ``kept`` marks the row
    that has it.  Ids should be unique.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    classes = staged(_classes(vectors), "vector-classes")
    links = staged(_links(classes, _groups(classes)), "vector-links")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    found = components(links)
    known = classes.join(counts, "id", "left").join(found, "id", "left")
    known = known.select("space", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    rows = vectors.withColumn("space", F.when(F.col("label").isNotNull(), F.xxhash64("label", F.size("embedding"))))
    joined = rows.join(known, ["space", "embedding"], "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
