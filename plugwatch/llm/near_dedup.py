"""Near-duplicate documents with an LSH forest over MinHash signatures.

A document is its set of distinct word shingles.  Documents with equal sets
are merged first.  Each tree of the forest sorts the remaining signatures by
its own sequence of minima; documents that share a prefix stand next to each
other, and the closest neighbours with a long enough common prefix become
candidates.  Range partitioning cuts the order wherever rows are dense, so a
region of many similar documents is resolved at a greater depth and spread
over many tasks, and no pairs are formed within a group.

Candidates whose signatures agree well enough are confirmed on the full
shingle sets: first each document's best direct neighbour, at last every
candidate that still lies between two components.  A large group is mostly
joined by then, so its many other candidates need no work.

Many edited copies can be near one original but not near each other, and most
of them do not stand next to it in any tree.  Where more documents share a
prefix than are compared as neighbours, the most linked one is their hub, and
each document is first compared with the hub of its most crowded region.  In
every region that then still holds several components, all pairs of documents
of different components are compared, in blocks of bounded size; a block
returns only as many links as join its components.  So every pair that shares
a prefix is compared or already in one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plugwatch.llm.components import connected_components
from plugwatch.llm.store import BROADCAST_ROWS, stored, table
from plugwatch.llm.words import constants, mix, runs, shingles, text_blocks

# Twenty trees of six minima, neighbours with at least four equal leading
# minima: a pair at similarity 0.8 shares such a prefix in one tree with
# probability 0.41, in none of twenty with 0.00003.
TREES = 20
TREE_DEPTH = 6
LEAST_PREFIX = 4
# Following rows of the sorted order that a document is compared with.
NEIGHBOURS = 4
# Links that the hub of a larger region has at least.
LEAST_LINKS = 2
# Documents of a crowded region that one task compares with as many others, and
# how many of them at a time.
BLOCK_DOCUMENTS = 1024
COMPARED_AT_ONCE = 256
# Compared pairs of one document that are put into one task.
PAIRS_TOGETHER = 256
# Signature agreement below the threshold that still leads to a full check:
# 3.5 standard errors of the estimate.
SLACK_ERRORS = 3.5
_MINIMUM_BYTES = 2


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    factors = constants(TREES * TREE_DEPTH, 77)
    for batch in batches:
        for begin, end, words in text_blocks(batch.column("text")):
            hashes, bounds = words.hashes, words.bounds
            sets = [shingles(hashes[a:b], size) for a, b in zip(bounds[:-1], bounds[1:])]
            counts = np.array([len(s) for s in sets], dtype=np.int64)
            filled = np.flatnonzero(counts)
            identity, minima = np.empty(len(sets), object), np.empty(len(sets), object)
            if len(filled):
                flat = np.concatenate([sets[i] for i in filled])
                first = np.cumsum(counts[filled]) - counts[filled]
                # Two independent sums of the elements name the set.
                name = np.stack([np.add.reduceat(flat, first), np.add.reduceat(mix(flat), first)], 1)
                # The minima of a long text all begin with zeros; only their low bits tell them apart.
                low = np.stack([np.minimum.reduceat(flat * f, first) & np.uint64(0xFFFF)
                                for f in factors], 1).astype(">u2")
                for row, i in enumerate(filled):
                    identity[i], minima[i] = name[row].tobytes(), low[row].tobytes()
            yield pa.record_batch({
                "id": batch.column("id").slice(begin, end - begin),
                "n_shingles": pa.array(counts),
                "set_name": pa.array(identity, pa.binary()),
                "minima": pa.array(minima, pa.binary())})


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of consecutive rows of one sorted partition.

    The first and last rows are also returned alone (``b`` null), so that
    pairs across the partition's borders can be formed afterwards.
    """
    keys = ids = None
    length = 1 + TREE_DEPTH * _MINIMUM_BYTES
    prefix = 1 + LEAST_PREFIX * _MINIMUM_BYTES
    begun = False
    for batch in batches:
        if not len(batch):
            continue
        new = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint8).reshape(-1, length)
        new_ids = batch.column("id").to_numpy(zero_copy_only=False)
        if not begun:
            yield _border(new[:NEIGHBOURS], new_ids[:NEIGHBOURS])
            begun = True
        old = 0 if keys is None else len(keys)
        keys = new if keys is None else np.concatenate([keys, new])
        ids = new_ids if ids is None else np.concatenate([ids, new_ids])
        for step in range(1, NEIGHBOURS + 1):
            start = max(0, old - step)
            stop = max(start, len(keys) - step)
            same = start + np.flatnonzero(
                (keys[start:stop, :prefix] == keys[start + step:stop + step, :prefix]).all(1))
            yield pa.record_batch({
                "a": pa.array(ids[same]), "b": pa.array(ids[same + step]),
                "step": pa.array(np.full(len(same), step)), "key": pa.nulls(len(same), pa.binary())})
        keys, ids = keys[-NEIGHBOURS:], ids[-NEIGHBOURS:]
    if begun:
        yield _border(keys, ids)


def _border(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": pa.array(ids), "b": pa.nulls(len(ids), pa.int64()),
                            "step": pa.nulls(len(ids), pa.int64()),
                            "key": pa.array([k.tobytes() for k in keys], pa.binary())})


def _agreeing(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16)
                       .reshape(len(batch), -1) for c in ("minima_a", "minima_b"))
        agreement = (left == right).mean(1)
        near = pa.array(agreement >= least)
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"),
                               "agreement": pa.array(agreement)}).filter(near)


def _confirmed(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs with 100 * shared shingles >= percent * all shingles, on the full sets."""
    for batch in batches:
        sides = []
        for name in ("text_a", "text_b"):
            sides.append([shingles(words.hashes[a:b], size)
                          for _, _, words in text_blocks(batch.column(name), 1 << 16)
                          for a, b in zip(words.bounds[:-1], words.bounds[1:])])
        linked = np.zeros(len(batch), dtype=bool)
        for i, (left, right) in enumerate(zip(*sides)):
            total = len(left) + len(right)
            shared = total - len(np.union1d(left, right))
            linked[i] = 100 * shared >= percent * (total - shared)
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _linked(pairs: DataFrame, source: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are near on their full texts; the text of an id in many pairs goes to several tasks."""
    pairs = stored(pairs.select("a", "b"), "compared-pairs")
    shares = F.ceil(F.count(F.lit(1)) / PAIRS_TOGETHER).cast("int").alias("shares")
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(shares), "compared-documents")
    texts = source.join(_small(ends), "id").dropDuplicates(["id"])
    texts = texts.select("id", "text", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    shared = _small(ends.where("shares > 1"))
    for end, other in ("ab", "ba"):
        pairs = pairs.join(shared.select(F.col("id").alias(end), "shares"), end, "left").withColumn(
            f"share_{end}", F.coalesce(F.pmod(F.hash(other), "shares"), F.lit(0))).drop("shares")
    for end in "ab":
        pairs = pairs.join(texts.toDF(end, f"text_{end}", f"share_{end}"), [end, f"share_{end}"])
    return stored(pairs.select("a", "b", "text_a", "text_b").mapInArrow(
        partial(_confirmed, size=size, percent=percent), "a long, b long"), "confirmed-links")


def _crowded(sets: DataFrame) -> DataFrame:
    """(id, tree, region, rank): prefixes that more documents share than are compared as neighbours.

    ``rank`` orders a document's regions, the most crowded one first.
    """
    width = TREE_DEPTH * _MINIMUM_BYTES
    members = stored(sets.select("id", F.posexplode(F.array(*[
        F.xxhash64(F.lit(t), F.substring("minima", 1 + t * width, LEAST_PREFIX * _MINIMUM_BYTES))
        for t in range(TREES)])).alias("tree", "region")), "regions")
    crowded = stored(members.groupBy("region").count().where(F.col("count") > NEIGHBOURS + 1), "crowded-regions")
    order = Window.partitionBy("id").orderBy(F.col("count").desc(), "region")
    return stored(members.join(_small(crowded), "region").select(
        "id", "tree", "region", F.row_number().over(order).alias("rank")), "crowded-members")


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _hub_pairs(members: DataFrame, links: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs (a, b) of each document a and the hub b of its most crowded region, if it is in another component."""
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("degree"))
    hubs = (members.join(degrees.where(F.col("degree") >= LEAST_LINKS), "id").groupBy("region")
            .agg(F.max(F.struct("degree", (-F.col("id")).alias("lead"))).alias("hub"))
            .select("region", (-F.col("hub.lead")).alias("b")))
    hubs = stored(hubs.join(labels.select(F.col("id").alias("b"), F.col("component").alias("hub_component")), "b"), "hubs")
    return (members.where("rank = 1").join(_small(hubs), "region").join(labels, "id", "left")
            .where(F.coalesce("component", "id") != F.col("hub_component")).select(F.col("id").alias("a"), "b"))


def _candidates(block: pa.Table, columns: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Agreeing pairs of different components, as positions of outsiders and of some of the ``columns``.

    A pair that already shares a prefix in an earlier tree is compared there.
    """
    components, tree = block.column("component").to_numpy(), block.column("tree")[0].as_py()
    minima = np.frombuffer(b"".join(block.column("minima").to_pylist()), np.uint16).reshape(len(block), -1)
    earlier = minima.reshape(len(block), TREES, TREE_DEPTH)[:, :tree, :LEAST_PREFIX]
    rows = np.flatnonzero(block.column("outsider").to_numpy())
    across = np.ascontiguousarray(minima[columns].T)
    for at in range(0, len(rows), COMPARED_AT_ONCE):
        some = rows[at:at + COMPARED_AT_ONCE]
        equal = np.zeros((len(some), len(columns)), np.uint8)
        for own, other in zip(minima[some].T, across):
            equal += own[:, None] == other
        i, j = np.nonzero((equal >= least * len(across)) & (components[some][:, None] != components[columns]))
        i, j = some[i], columns[j]
        new = ~(earlier[i] == earlier[j]).all(2).any(1)
        yield i[new], j[new]


def _with_partners(block: pa.Table, least: float) -> pa.Table:
    """The documents of one block that are in a candidate pair, each once."""
    ids, outside = block.column("id").to_numpy(), block.column("outsider").to_numpy()
    found = np.zeros(len(block), dtype=bool)
    for i, j in _candidates(block, np.flatnonzero(~outside), least):
        found[i] = found[j] = True
    found &= outside | ~np.isin(ids, ids[found & outside])
    return block.filter(pa.array(found))


def _near(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether the set ``own`` is near each of the ``others``."""
    near = np.zeros(len(others), dtype=bool)
    for some in np.array_split(np.arange(len(others)), 1 + len(others) // COMPARED_AT_ONCE):
        if len(some):
            lengths = np.array([len(others[k]) for k in some])
            flat = np.concatenate([others[k] for k in some])
            known = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
            shared = np.add.reduceat(known, np.cumsum(lengths) - lengths, dtype=np.int64)
            near[some] = 100 * shared >= percent * (len(own) + lengths - shared)
    return near


def _block_links(block: pa.Table, least: float, size: int, percent: int) -> pa.Table:
    """Pairs of one block that are near on their full sets: as many as join its components, not all."""
    sets = [shingles(words.hashes[a:b], size)
            for chunk in block.column("text").chunks for _, _, words in text_blocks(chunk)
            for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    ids, components = block.column("id").to_numpy(), block.column("component").to_numpy().copy()
    links = []
    for rows, columns in _candidates(block, np.arange(len(block)), least):
        for some in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(rows)) + 1) if len(rows) else ():
            row, others = rows[some[0]], columns[some]
            others = others[components[others] != components[row]]
            others = others[_near(sets[row], [sets[k] for k in others], percent)]
            joined, first = np.unique(components[others], return_index=True)
            links += [(ids[row], ids[k]) for k in others[first]]
            components[np.isin(components, joined)] = components[row]
    ends = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": ends.min(1), "b": ends.max(1)})


def _region_links(members: DataFrame, minima: DataFrame, labels: DataFrame, source: DataFrame,
                  least: float, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join all components with near documents in a crowded region.

    Members outside a region's largest component are compared with all of its
    members.  Both are dealt into blocks, so a task holds a bounded number.
    Pairs stay inside the task; what leaves it grows with the documents.
    """
    placed = stored(members.join(labels, "id", "left").select(
        "id", "tree", "region", F.coalesce("component", "id").alias("component")), "placed-members")
    sizes = placed.groupBy("region", "component").agg(F.count(F.lit(1)).alias("n"))
    regions = sizes.groupBy("region").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("parts"))

    def blocks(n):
        return F.ceil(n / BLOCK_DOCUMENTS).cast("int")

    regions = stored(regions.where("parts > 1").select(
        "region", F.col("largest.component").alias("largest"), blocks(F.col("n") - F.col("largest.n")).alias("rows"),
        blocks(F.col("n")).alias("columns")), "open-regions")
    placed = placed.join(_small(regions), "region")

    def compared(block: pa.Table) -> pa.Table:
        return _with_partners(block, least)

    def confirmed(block: pa.Table) -> pa.Table:
        return _block_links(block, least, size, percent)

    sides = []
    for outsider, own, other in ((True, "rows", "columns"), (False, "columns", "rows")):
        side = placed.where("component <> largest") if outsider else placed
        sides.append(side.select(
            "tree", "region", "id", "component", F.lit(outsider).alias("outsider"), F.pmod(F.hash("id"), own).alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)))
    dealt = sides[0].unionByName(sides[1]).withColumn("block", F.xxhash64("region", "rows", "columns"))
    dealt = dealt.select("block", "tree", "id", "component", "outsider").join(minima, "id")
    found = stored(dealt.groupBy("block").applyInArrow(compared, dealt.schema), "block-documents")
    texts = source.join(_small(found.select("id").distinct()), "id", "left_semi").dropDuplicates(["id"])
    return stored(found.join(texts, "id").groupBy("block").applyInArrow(confirmed, "a long, b long"), "region-links")


def _best(near: DataFrame) -> DataFrame:
    """The pair of each document with the closest of its partners."""
    either = near.select("a", "b", "agreement").union(near.select("b", "a", "agreement"))
    best = either.groupBy("a").agg(F.max(F.struct("agreement", (-F.col("b")).alias("b"))).alias("best"))
    return best.select(F.least("a", -F.col("best.b")).alias("a"),
                       F.greatest("a", -F.col("best.b")).alias("b")).distinct()


def _between(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs whose ends are in different components."""
    for end in "ab":
        pairs = pairs.join(labels.select(F.col("id").alias(end), F.col("component").alias(f"c{end}")), end, "left")
    return pairs.where(F.coalesce("ca", "a") != F.coalesce("cb", "b")).drop("ca", "cb")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by shingle similarity of at least ``percent`` / 100.

    Returns one row per input row: ``id_col`` (an integer id), ``n_shingles``,
    ``component_id`` (the smallest id that links reach) and ``kept`` (it is
    that id).  A text with fewer words than a shingle is one shingle.  Null,
    empty and blank texts have no shingles and link with nothing.  Rows with
    a null id are returned with a null component and are kept.  Rows that
    repeat an id count as one document and appear once each.
    """
    source = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(source.mapInArrow(
        partial(_signatures, size=shingle_words),
        "id long, n_shingles long, set_name binary, minima binary"), "signatures")
    sets = stored(signed.where("n_shingles > 0 and id is not null").groupBy("set_name").agg(
        F.min("id").alias("id"), F.min("minima").alias("minima")), "distinct-sets")

    width = TREE_DEPTH * _MINIMUM_BYTES
    trees = F.explode(F.array(*[
        F.concat(F.lit(bytearray([t])), F.substring("minima", 1 + t * width, width))
        for t in range(TREES)])).alias("key")
    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    ordered = (sets.select(trees, "id").repartitionByRange(parts, "key", "id")
               .sortWithinPartitions("key", "id"))
    found = stored(ordered.mapInArrow(_neighbours, "a long, b long, step long, key binary"), "forest-neighbours")
    # A few rows for each partition, in the same order as before.
    borders = (found.where("b is null").select("key", F.col("a").alias("id")).distinct().coalesce(1)
               .sortWithinPartitions("key", "id").mapInArrow(_neighbours, "a long, b long, step long, key binary"))
    pairs = stored(
        found.union(borders).where("b is not null and a <> b")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.min("step").alias("step")),
        "forest-pairs")
    share = percent / 100
    least = share - SLACK_ERRORS * (share * (1 - share) / (TREES * TREE_DEPTH)) ** 0.5
    minima = sets.select("id", "minima")

    def agreeing(some: DataFrame) -> DataFrame:
        return (some.select("a", "b").join(minima.toDF("a", "minima_a"), "a").join(minima.toDF("b", "minima_b"), "b")
                .mapInArrow(partial(_agreeing, least=least), "a long, b long, agreement double"))

    near = stored(agreeing(pairs.where("step = 1")), "near-pairs")
    first = stored(_best(near), "best-pairs")
    links = _linked(first, source, shingle_words, percent)
    labels = connected_components(links)

    def joined(more: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Links and components with those of ``more`` pairs that are near."""
        added = _linked(more, source, shingle_words, percent)
        if added.isEmpty():
            return links, labels
        return links.union(added), connected_components(links.union(added))

    members = _crowded(sets)
    links, labels = joined(agreeing(_hub_pairs(members, links, labels)))
    # All other pairs between components: those of crowded regions, then those of the others.
    added = _region_links(members, minima, labels, source, least, shingle_words, percent)
    if not added.isEmpty():
        links = links.union(added)
        labels = connected_components(links)
    links, labels = joined(agreeing(_between(pairs.join(first, ["a", "b"], "left_anti"), labels)))

    named = sets.select("set_name", F.col("id").alias("set_id")).join(
        labels.select(F.col("id").alias("set_id"), "component"), "set_id", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "set_id", "id"))
    return (signed.join(named, "set_name", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy components of all documents on two-word shingles, one row per document."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle_words=2)
