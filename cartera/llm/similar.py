"""Near-duplicate classes: a Jaccard join over word n-grams by count vectors in R-trees.

A document's set holds its distinct runs of ``width`` words.  Two documents are linked when
``100 * shared >= percent * all`` of their shingles; a class is what links connect.

* **Points.**  Shingles are hashed into groups; a set's counts by group are a point.  Two sets
  share at most the sum of the smaller count in each group, which a node of an R-tree bounds from
  above for all points below it.  Large sets have more groups, as the bound is only tight while
  counts are small; points of different sets are folded to the smaller number of groups.
* **Cells.**  One tree over all points can't prune: with this many dimensions every node would
  be visited.  So trees stand in cells.  Linked sets differ in at most ``d`` shingles, which
  their sizes limit; if shingles are dealt into more than ``d`` blocks, at least one block holds
  the same in both.  Sets that agree in a block, among those of similar size, are a cell.
* **Joins.**  The trees of the cells find pairs that may be linked; connected by them, sets
  come together once more, and trees find the pairs whose shingles are then compared.  Within a
  join, pairs that links connect already are skipped: classes lose nothing by it.

Equal sets are one point from the start.  Cells and classes beyond :data:`MEMBERS` sets are cut
into parts that are joined pair by pair in separate tasks, so none must fit into a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartera.llm.joins import counted
from cartera.llm.words import Words, find_words, mix, text_slices
from cartera.operators.components import link_components
from cartera.sources.tables import table_path
from cartera.sources.workspace import shared_dir

WIDTH, PERCENT = 5, 80
#: A point has a power of two of groups: about one for each so many shingles, and at least the minimum.
SHINGLES_PER_GROUP, MIN_GROUPS = 4, 64
#: Points below an R-tree node.
FANOUT = 32
#: Sets that meet in one task, at most twice as many.
MEMBERS = 4096
#: Shingles of a class that meet in one task, at most twice as many.
MEMBER_SHINGLES = 8_000_000
_GROUP_SEED, _BLOCK_SEED = np.uint64(0x51ED2701), np.uint64(0x9E3779B1)


# --- sets of shingles ---------------------------------------------------------------------------


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes of each text, texts in order, and how many each has.

    A text of fewer words, but not none, has its whole sequence as one shingle.
    """
    codes, at = words.shingles(width)
    texts = words.texts[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    first = np.concatenate([[0], np.cumsum(words.counts)])
    whole = [mix(np.array([len(w), *w], np.uint64) * np.arange(3, len(w) + 4, dtype=np.uint64)).sum(dtype=np.uint64)
             for w in (mix(words.codes[first[i] : first[i + 1]]) for i in short)]
    codes = np.concatenate([codes, np.array(whole, np.uint64)])
    texts = np.concatenate([texts, short])
    order = np.lexsort((codes, texts))
    codes, texts = codes[order], texts[order]
    fresh = np.ones(len(codes), bool)
    fresh[1:] = (codes[1:] != codes[:-1]) | (texts[1:] != texts[:-1])
    return codes[fresh], np.bincount(texts[fresh], minlength=len(words.counts))


def set_codes(codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One code for each set; equal sets, and hardly any others, have the same."""
    total = np.zeros(len(sizes), np.uint64)
    np.add.at(total, np.repeat(np.arange(len(sizes)), sizes), mix(codes))
    return mix(total ^ sizes.astype(np.uint64))


def groups_of(sizes: np.ndarray) -> np.ndarray:
    """Groups of the points of sets of these sizes."""
    wanted = np.maximum(sizes / SHINGLES_PER_GROUP, MIN_GROUPS)
    return (2 ** np.floor(np.log2(wanted))).astype(np.int64)


def points_of(codes: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Shingles of each set by group, one point after the other."""
    first = np.cumsum(groups) - groups
    owner = np.repeat(np.arange(len(sizes)), sizes)
    group = mix(codes ^ _GROUP_SEED) % groups[owner].astype(np.uint64)
    return np.bincount(first[owner] + group.astype(np.int64), minlength=int(groups.sum())).astype("<u2")


def shared_needed(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray:
    """Shingles that linked sets of sizes ``a`` and ``b`` share at least."""
    return -(-percent * (a + b) // (100 + percent))


# --- cells --------------------------------------------------------------------------------------


class Bands:
    """Ranges of set sizes: linked sets are in one range or in neighbouring ones."""

    def __init__(self, percent: int) -> None:
        self.percent, self.ratio = percent, 100 / percent * (1 + 1e-9)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(sizes, 1)) / log(self.ratio)).astype(np.int64)

    def blocks(self, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Blocks for sets up to the top of ``band``, and how many of them may be left out when empty."""
        largest = np.floor(self.ratio ** (band + 1.0) * (1 + 1e-9)).astype(np.int64)
        blocks = 2 * largest * (100 - self.percent) // (100 + self.percent) + 1
        spare = 2 + blocks // 50
        return blocks + spare, spare


def cell_keys(codes: np.ndarray, sizes: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Cells of each set, and the index of the set.

    A set is dealt into blocks for its own range of sizes and for the next, where it meets larger
    sets.  Empty blocks say little, so up to ``spare`` of them are left out; there are so many more
    blocks that linked sets still agree in another one.
    """
    owner, hashed = np.repeat(np.arange(len(sizes)), sizes), mix(codes ^ _BLOCK_SEED)
    keys, sets = [], []
    for up in (0, 1):
        band = bands.of(sizes) + up
        blocks, spare = bands.blocks(band)
        blocks = np.where(sizes > 0, blocks, 0)
        first = np.cumsum(blocks) - blocks
        block = (hashed >> np.uint64(16)) % blocks[owner].astype(np.uint64)
        content = np.zeros(int(blocks.sum()), np.uint64)
        np.add.at(content, first[owner] + block.astype(np.int64), hashed)
        holder = np.repeat(np.arange(len(sizes)), blocks)
        empty = content == 0
        used = ~empty | (np.bincount(holder[empty], minlength=len(sizes)) > spare)[holder]
        place = (np.arange(len(content)) - first[holder]) * 1000 + band[holder]
        keys.append(mix(content ^ mix(place.astype(np.uint64)))[used])
        sets.append(holder[used])
    return np.concatenate(keys), np.concatenate(sets)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of equal keys."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(keys)))


def parts_to_join(members: np.ndarray) -> list[np.ndarray]:
    """``members``, or for many of them all pairs of parts, so that any two are in one array."""
    if len(members) <= 2 * MEMBERS:
        return [members]
    parts = np.array_split(members, -(-len(members) // MEMBERS))
    return [np.concatenate([a, b]) for i, a in enumerate(parts) for b in parts[i + 1 :]]


def shared_cells(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaves and their nodes for all cells with two nodes or more; cells of the same nodes are one leaf."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes = keys[fresh], nodes[fresh]
    starts, lengths = _runs(keys)
    many = lengths > 1
    held = np.repeat(many, lengths)
    nodes, lengths = nodes[held], lengths[many]
    large = lengths > 2 * MEMBERS
    if large.any():
        split = [p for n, big in zip(np.split(nodes, np.cumsum(lengths)[:-1]), large) for p in (parts_to_join(n) if big else [n])]
        nodes, lengths = np.concatenate(split), np.array([len(p) for p in split])
    if not len(nodes):
        return nodes, nodes
    total = np.add.reduceat(mix(nodes), np.cumsum(lengths) - lengths)
    leaf = mix(total ^ lengths.astype(np.uint64))
    _, first = np.unique(leaf, return_index=True)
    chosen = np.zeros(len(leaf), bool)
    chosen[first] = True
    return np.repeat(leaf, lengths)[np.repeat(chosen, lengths)], nodes[np.repeat(chosen, lengths)]


# --- R-tree join --------------------------------------------------------------------------------


def tree_links(
    points: np.ndarray, percent: int, check: Callable[[int, np.ndarray], np.ndarray] | None = None, every: bool = False
) -> list[tuple[int, int]]:
    """Pairs of ``points`` that connect all that may be linked, or that ``check`` confirms to be.

    ``check(i, others)`` tells which of ``others`` are linked with ``i``.  With ``every``, pairs that
    others connect already are listed too.
    """
    sizes = points.sum(1, dtype=np.int64)
    order = np.lexsort((*points.T[:4], sizes))
    points, sizes = points[order], sizes[order]
    starts = np.arange(0, len(points), FANOUT)
    corners, largest = np.maximum.reduceat(points, starts), np.maximum.reduceat(sizes, starts)
    smallest = np.minimum.reduceat(sizes, starts)
    root, links = np.arange(len(points)), []
    for i in range(1, len(points)):
        node = np.flatnonzero((starts < i) & (100 * largest >= percent * sizes[i]))
        bound = np.minimum(points[i], corners[node]).sum(1, dtype=np.int64)
        node = node[bound >= shared_needed(sizes[i], smallest[node], percent)]
        near = (starts[node][:, None] + np.arange(FANOUT)).ravel()
        near = near[near < i]
        near = near if every else near[root[near] != root[i]]
        near = near[np.minimum(points[i], points[near]).sum(1, dtype=np.int64) >= shared_needed(sizes[i], sizes[near], percent)]
        if check is not None and len(near):
            near = near[check(int(order[i]), order[near])]
        for j in near:
            if every or root[j] != root[i]:
                links.append((int(order[i]), int(order[j])))
                root[root == root[j]] = root[i]
    return links


def may_link(leaves: np.ndarray, points: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs of rows that connect all pairs which may be linked, for leaves that stand together."""
    starts, lengths = _runs(leaves)
    groups = np.minimum.reduceat([len(p) for p in points], starts)
    pairs = [np.zeros((0, 2), np.int64)]
    for n, g in sorted(set(zip(np.minimum(lengths, 9).tolist(), groups.tolist()))):
        first = starts[(np.minimum(lengths, 9) == n) & (groups == g)]
        if n == 9:
            for start, end in zip(first, first + lengths[np.searchsorted(starts, first)]):
                held = np.array([_folded(p, g) for p in points[start:end]])
                pairs.append(np.array(tree_links(held, percent), np.int64).reshape(-1, 2) + start)
            continue
        for some in np.array_split(first, -(-len(first) * n * g // 4_000_000)):  # all pairs of small leaves at once
            held = np.array([_folded(p, g) for start in some for p in points[start : start + n]]).reshape(-1, n, g)
            size = held.sum(2, dtype=np.int64)
            for i, j in zip(*np.triu_indices(n, 1)):
                shared = np.minimum(held[:, i], held[:, j]).sum(1, dtype=np.int64)
                close = some[shared >= shared_needed(size[:, i], size[:, j], percent)]
                pairs.append(np.column_stack([close + i, close + j]))
    return np.concatenate(pairs)


def _folded(point: np.ndarray, groups: int) -> np.ndarray:
    return point.reshape(-1, groups).sum(0, dtype=np.uint16)


def true_links(sets: list[np.ndarray], percent: int, every: bool = False) -> list[tuple[int, int]]:
    """Pairs of shingle sets that are linked and connect all linked sets, or ``every`` linked pair."""
    sizes = np.array([len(s) for s in sets])
    codes, at = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.cumsum(sizes) - sizes
    mine = np.zeros(len(codes), bool)

    def check(i: int, others: np.ndarray) -> np.ndarray:
        own = at[first[i] : first[i] + sizes[i]]
        mine[own] = True
        shared = np.array([np.count_nonzero(mine[at[first[j] : first[j] + sizes[j]]]) for j in others])
        mine[own] = False
        return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)

    groups = np.full(len(sets), groups_of(sizes).min())
    return tree_links(points_of(np.concatenate(sets), sizes, groups).reshape(len(sets), -1), percent, check, every)


# --- Spark --------------------------------------------------------------------------------------


def _whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows in the same order, cut only where ``key`` changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        if not len(keys):
            continue
        other = np.flatnonzero(keys != keys[-1])
        last = int(other[-1]) + 1 if len(other) else 0
        if held and (last or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``node`` (the set's code; NULL if empty) and ``point`` of every row."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            codes, sizes = shingle_sets(find_words(batch.column("text"), lower=True), width)
            node = pa.array(set_codes(codes, sizes).view(np.int64), mask=sizes == 0)
            groups = groups_of(sizes)
            # With 4 to 8 shingles for each group, no count comes near 256, so a byte holds it.
            points = np.split(points_of(codes, sizes, groups).astype("u1"), np.cumsum(groups)[:-1])
            point = pa.array([p.tobytes() if n else b"" for p, n in zip(points, sizes)], pa.binary())
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes), node, point]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "node", "point"])

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    return texts.mapInArrow(run, f"doc_id {kind}, text_hash long, n_shingles long, node long, point binary")


def find_cells(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``leaf`` and ``node`` of all cells that two sets or more share.

    Keys travel in arrays, one for each shard that a task has keys for; a task sends equal sets once.
    """
    source, bands = docs.select("text"), Bands(percent)
    shards = 2 * max(8, source.rdd.getNumPartitions())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for batch in text_slices(batches, "text"):
            codes, sizes = shingle_sets(find_words(batch.column("text"), lower=True), width)
            nodes = set_codes(codes, sizes)
            new = np.zeros(len(nodes), bool)
            new[np.unique(nodes, return_index=True)[1]] = True
            new &= ~np.isin(nodes, seen) & (sizes > 0)
            seen = np.concatenate([seen, nodes[new]])
            codes, sizes, nodes = codes[np.repeat(new, sizes)], sizes[new], nodes[new]
            keys, sets = cell_keys(codes, sizes, bands)
            shard = (keys >> np.uint64(40)) % np.uint64(shards)
            order = np.argsort(shard, kind="stable")
            keys, sets, shard = keys[order], sets[order].astype("<u4"), shard[order]
            starts, lengths = _runs(shard)
            rows = [(int(shard[s]), keys[s : s + n].tobytes(), *_own(nodes, sets[s : s + n])) for s, n in zip(starts, lengths)]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                ["shard", "keys", "sets", "nodes"],
            )

    def merge(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        nodes = [np.frombuffer(n, np.uint64)[np.frombuffer(s, "<u4")] for n, s in zip(table["nodes"].to_pylist(), table["sets"].to_pylist())]
        leaf, node = shared_cells(keys, np.concatenate(nodes))
        return pa.table({"leaf": leaf.view(np.int64), "node": node.view(np.int64)})

    dealt = source.mapInArrow(deal, "shard long, keys binary, sets binary, nodes binary")
    return dealt.groupBy("shard").applyInArrow(merge, "leaf long, node long").distinct()


def _own(nodes: np.ndarray, sets: np.ndarray) -> tuple[bytes, bytes]:
    """Indices into the nodes that ``sets`` name, and those nodes."""
    named, at = np.unique(sets, return_inverse=True)
    return at.astype("<u4").tobytes(), nodes[named].tobytes()


def _close(rows: DataFrame, points: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes of a leaf whose points allow it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_runs(batches, "leaf"):
            points = [np.frombuffer(p, "u1") for p in table["point"].to_pylist()]
            pairs, node = may_link(table["leaf"].to_numpy(), points, percent), table["node"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(node[pairs[:, 0]]), pa.array(node[pairs[:, 1]])], ["a", "b"])

    together = rows.join(points, "node").repartition("leaf").sortWithinPartitions("leaf")
    return together.select("leaf", "node", "point").mapInArrow(run, "a long, b long").distinct()


def _confirm(docs: DataFrame, table: DataFrame, classes: DataFrame, width: int, percent: int, every: bool) -> DataFrame:
    """True links ``a``, ``b`` within ``classes`` (``id``, ``label``) of nodes that may be linked: ``every`` one, or enough to connect them."""
    chosen = table.join(classes, F.col("node") == F.col("id")).groupBy("node", "label").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"),
        F.coalesce(F.min_by("text_hash", "doc_id"), F.min("text_hash")).alias("text_hash"),
    )
    size = chosen.groupBy("label").agg(
        F.ceil(F.greatest(F.sum("n") / MEMBER_SHINGLES, F.count("*") / MEMBERS)).cast("int").alias("parts")
    )
    placed = chosen.join(size, "label").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0))))
    joins = placed.select("doc_id", "text_hash", "node", "label", "part", other.alias("other")).select(
        "doc_id", "text_hash", "node", F.xxhash64("label", F.least("part", "other"), F.greatest("part", "other")).alias("meeting")
    ).checkpoint()
    wanted = counted(joins.select(F.col("doc_id").alias("wanted_id"), "text_hash").distinct())

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            codes, sizes = shingle_sets(find_words(batch.column("text"), lower=True), width)
            held = [s.tobytes() for s in np.split(codes, np.cumsum(sizes)[:-1])]
            node = pa.array(set_codes(codes, sizes).view(np.int64))
            yield pa.RecordBatch.from_arrays([node, pa.array(held, pa.binary())], ["node", "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in _whole_runs(batches, "meeting"):
            starts, lengths = _runs(whole["meeting"].to_numpy())
            for start, n in zip(starts.tolist(), lengths.tolist()):
                part = whole.slice(start, n)
                node = part["node"].to_numpy()
                found = true_links([np.frombuffer(c, np.uint64) for c in part["codes"].to_pylist()], percent, every) if n > 1 else []
                at = np.array(found, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(node[at[:, 0]]), pa.array(node[at[:, 1]])], ["a", "b"])

    same = docs["doc_id"].eqNullSafe(wanted["wanted_id"]) & (F.xxhash64(docs["text"]) == wanted["text_hash"])
    texts = docs.join(wanted, same, "left_semi").select("text")
    held = texts.mapInArrow(sets, "node long, codes binary").dropDuplicates(["node"])
    meetings = joins.select("node", "meeting").distinct().join(held, "node")
    together = meetings.repartition("meeting").sortWithinPartitions("meeting")
    return together.select("meeting", "node", "codes").mapInArrow(compare, "a long, b long")


def _find_links(docs: DataFrame, width: int, percent: int, every: bool = False) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`describe_sets`, stored, and the links of :func:`_confirm`."""
    shared_dir(docs.sparkSession)
    table = describe_sets(docs, width).checkpoint()
    points = table.where("node is not null").select("node", "point").dropDuplicates(["node"])
    near = link_components(_close(find_cells(docs, width, percent), points, percent))
    return table, _confirm(docs, table.where("node is not null"), near, width, percent, every)


def _row_classes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows as of :func:`similarity_classes`, with ``text_hash`` and ``label``, the class's own code (NULL without shingles)."""
    table, links = _find_links(docs, width, percent)
    classes = link_components(links).select(F.col("id").alias("node"), "label")
    rows = table.select("doc_id", "text_hash", "n_shingles", "node").join(classes, "node", "left")
    rows = rows.withColumn("label", F.coalesce("label", "node"))
    first = rows.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return rows.join(first, "label", "left").select(
        "doc_id", "text_hash", "label", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similarity_classes(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The class of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``doc_id``; ``n_shingles``, the size of its set; ``component_id``, the smallest ``doc_id`` of
    its class.  NULL and empty texts have no shingles and are alone.  Repeated rows are in one
    class, and a row without id gets the id of its class, if another row has one.
    """
    return _row_classes(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def similar_pairs(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """All links between different sets of shingles, and the number of links of every row of ``docs``.

    The links have ``doc_a`` and ``doc_b``, the smallest ids of rows with these sets, and ``copies_a``
    and ``copies_b``, how many rows have them.  The rows have ``doc_id`` and ``n_links``, the other
    rows that each is linked with, copies included.
    """
    table, links = _find_links(docs, width, percent, every=True)
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    texts = table.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc"), F.count("*").alias("copies"))
    end = lambda x: texts.select(F.col("node").alias(x), F.col("doc").alias(f"doc_{x}"), F.col("copies").alias(f"copies_{x}"))
    pairs = links.join(end("a"), "a").join(end("b"), "b")
    linked = pairs.select(F.col("a").alias("node"), F.col("copies_b").alias("n")).union(pairs.select("b", "copies_a"))
    linked = linked.union(texts.select("node", F.col("copies") - 1)).groupBy("node").agg(F.sum("n").alias("n_links"))
    rows = table.select("doc_id", "node").join(linked, "node", "left").select("doc_id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return pairs.select("doc_a", "copies_a", "doc_b", "copies_b"), rows


def one_of_each_class(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The row of smallest ``doc_id`` of every class, with all columns of ``docs``.

    Texts that share an id are judged each by itself.  Of rows that are equal in id and text one stays, also
    where the id is NULL.  Different texts without id all stay.
    """
    classes = _row_classes(docs, width, percent).checkpoint()
    leads = F.col("doc_id").eqNullSafe(F.col("component_id"))
    others = classes.where(~leads & F.col("doc_id").isNotNull()).select("doc_id", "text_hash")
    repeated = not classes.groupBy("doc_id").count().where("count > 1").isEmpty()
    if repeated:  # several texts of a class may have its smallest id
        leading = classes.where(leads & F.col("label").isNotNull() & F.col("doc_id").isNotNull())
        first = leading.groupBy("label").agg(F.min("text_hash").alias("first_hash"))
        others = others.union(leading.join(first, "label").where("text_hash <> first_hash").select("doc_id", "text_hash"))
    others = counted(others.select(F.col("doc_id").alias("other_id"), "text_hash").distinct())
    same = (docs["doc_id"] == others["other_id"]) & (F.xxhash64(docs["text"]) == others["text_hash"])
    kept = docs.join(others, same, "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of all documents that share 85% of their four-word shingles, directly or through others."""
    return similarity_classes(spark.read.parquet(table_path(data_dir, "documents")), width=4, percent=85)
