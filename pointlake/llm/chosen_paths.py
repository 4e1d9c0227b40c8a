"""Near-duplicate documents by a chosen-path set similarity join (Christiani, Pagh and Sivertsen, 2018).

A document is the set of its word shingles. A min-wise hash function picks one
shingle of each set, and two sets get the same one with a probability equal to
their similarity. Each tree sends every document along two such choices at a
time, to the nodes of the shingles picked, and branches crowded nodes again
with two fresh choices. Unrelated documents that share a common passage soon
part, while similar ones go on together. Small nodes are compared exhaustively.
A pair at the threshold is lost in one tree in fifteen at most, so that four independent
trees leave one such pair in 50,000.

Equal sets are joined first, so a group of copies is one member however large it
is. A crowd that branching can't part is compared in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointlake.llm.components import component_of_nodes
from pointlake.llm.staging import checkpointed

TREES, BRANCHES, DEPTH = 4, 2, 3
CHOICES = TREES * BRANCHES * DEPTH
# Of 24 choices, a pair with similarity 0.85 shares fewer than 11 once in a million times.
SHARED_CHOICES = 11
SMALL = 512

_random = np.random.default_rng(12)
_PLACES = _random.integers(0, 1 << 63, 64, np.uint64) | np.uint64(1)
_CHOOSERS = _random.integers(0, 1 << 63, CHOICES, np.uint64) | np.uint64(1)


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles; of a shorter text, the whole sequence is one."""
    words = text.encode().lower().split()  # bytes: only A-Z and ASCII white space matter
    if len(words) < width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = len(words) - width + 1
    return np.unique(sum(hashes[i : i + n] * _PLACES[i] for i in range(width)))


def choices(held: np.ndarray) -> np.ndarray:
    """The shingle that each min-wise function picks, as 32 bits."""
    mixed = held ^ (held >> np.uint64(32))
    picked = np.array([(mixed * chooser).min() for chooser in _CHOOSERS])
    return (picked ^ (picked >> np.uint64(32))).astype(np.uint32).view(np.int32)


def _grouped(key: str, work: Callable[[pa.Table], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``work`` to pieces of a partition sorted by ``key``, each of whole groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(key).to_numpy()
            ends = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if waiting and len(keys) and waiting[-1].column(key)[-1].as_py() != keys[0]:
                yield work(pa.Table.from_batches(waiting))
                waiting = []
            if ends:
                yield work(pa.Table.from_batches([*waiting, batch.slice(0, ends)]))
                waiting = []
            if len(keys):
                waiting.append(batch.slice(ends))
        if waiting:
            yield work(pa.Table.from_batches(waiting))

    return run


def _lowest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows reaches over the links ``a - b``."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        low = low[low]
        if np.array_equal(low, before):
            return low


def _alike_in_nodes(percent: int) -> Callable[[pa.Table], pa.RecordBatch]:
    """Groups of rows within a node that may be similar, by their sizes and choices."""

    def work(rows: pa.Table) -> pa.RecordBatch:
        node, digest, size = (rows.column(c).to_numpy() for c in ("node", "digest", "n_shingles"))
        picked = rows.column("choices").combine_chunks().flatten().to_numpy().reshape(-1, CHOICES)
        found, left, apart = [], np.arange(len(node)), 0
        while len(left):
            apart += 1
            left = left[left + apart < len(node)]
            left = left[node[left] == node[left + apart]]
            other = left + apart
            sized = 100 * np.minimum(size[left], size[other]) >= percent * np.maximum(size[left], size[other])
            a, b = left[sized], other[sized]
            near = (picked[a] == picked[b]).sum(axis=1) >= SHARED_CHOICES
            found.append((a[near], b[near]))
        a, b = (np.concatenate(part) for part in zip(*found)) if found else (left, left)
        group = _lowest_reachable(len(node), a, b)
        member = np.union1d(a, b)
        # Groups of the same documents in several nodes get the same name.
        name = np.zeros(len(node), np.uint64)
        own = digest.view(np.uint64)
        np.add.at(name, group[member], (own[member] ^ (own[member] >> np.uint64(29))) * _PLACES[0])
        return pa.RecordBatch.from_arrays([pa.array(name[group[member]].view(np.int64)), pa.array(digest[member])], ["crowd", "digest"])

    return work


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the sorted sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, element = owner[times[element] > 1], element[times[element] > 1]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], np.unique(element[order], return_inverse=True)[1]
    counts = np.zeros((len(sets), len(sets)))
    for start in range(0, int(element[-1]) + 1 if len(element) else 0, 4096):
        some = slice(*np.searchsorted(element, [start, start + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[some], element[some] - start] = 1
        counts += held @ held.T
    np.fill_diagonal(counts, [len(s) for s in sets])
    return counts


def _links_in_crowds(width: int, percent: int) -> Callable[[pa.Table], pa.RecordBatch]:
    """Links of all rows of a crowd that are connected by similar pairs, on their full sets."""

    def work(rows: pa.Table) -> pa.RecordBatch:
        crowd, digest, texts = rows.column("crowd").to_numpy(), rows.column("digest").to_numpy(), rows.column("text")
        links = []
        starts = np.flatnonzero(np.r_[True, crowd[1:] != crowd[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(crowd)]):
            _, one = np.unique(digest[start:end], return_index=True)
            sets = [shingles(texts[int(start + i)].as_py(), width) for i in one]
            shared, sizes = shared_counts(sets), np.array([len(s) for s in sets])
            a, b = np.nonzero(100 * shared >= percent * (sizes[:, None] + sizes - shared))
            own = digest[start + one]
            links.append((own, own[_lowest_reachable(len(sets), a, b)]))
        a, b = map(np.concatenate, zip(*links))
        return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return work


def _small_nodes(classes: DataFrame) -> DataFrame:
    """``node, digest, n_shingles, choices``: each set in every node that it shares, at most about ``SMALL`` sets in each."""
    held = ["digest", "n_shingles", "choices"]
    crowded = classes.select(*held, F.explode(F.array(*map(F.lit, range(TREES)))).alias("tree"), F.lit(0).cast("long").alias("node"))
    small = []
    for level in range(DEPTH):
        places = [(F.col("tree") * DEPTH + level) * BRANCHES + branch for branch in range(BRANCHES)]
        ways = F.array(*(F.xxhash64("node", place, F.get("choices", place)) for place in places))
        sent = crowded.select(*held, "tree", F.explode(ways).alias("node"))
        sizes = sent.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        met = checkpointed(sent.join(sizes, "node"))
        small.append(met.where(F.col("size") <= SMALL))
        crowded = met.where(F.col("size") > SMALL)
    # What stays crowded is dense: each block of it meets every other block.
    blocks = F.ceil(F.col("size") * 2 / SMALL).cast("int")
    own, other = F.pmod(F.xxhash64("digest", "node"), blocks).cast("int"), F.col("other")
    dense = crowded.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).where("own <> other")
    small.append(dense.withColumn("node", F.xxhash64("node", F.least("own", other), F.greatest("own", other))))
    nodes = small[0].select("node", *held)
    for more in small[1:]:
        nodes = nodes.union(more.select("node", *held))
    return nodes


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 85) -> DataFrame:
    """``id_col, n_shingles, component_id``: one row per row of ``docs``.

    Texts link if their shingle sets share at least ``percent`` of their union (50 or more);
    ``component_id`` is the smallest id reachable over links. Words are runs without ASCII white space,
    with A-Z in lower case. Null texts and texts without words link with nothing. Repeated rows are kept;
    rows with a null id get the smallest id of their component, or null.
    A task holds at most about 512 texts at once.
    """

    @F.pandas_udf("digest long, n_shingles long, choices array<int>")
    def summary(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            held = shingles(text, width)
            digest = np.uint64(xxhash.xxh64_intdigest(held.tobytes())).view(np.int64)
            rows.append((digest, len(held), choices(held) if len(held) else []))
        return pd.DataFrame(rows, columns=["digest", "n_shingles", "choices"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(id_col, text).alias("row"))
    marked = checkpointed(rows.select("id", "row", summary("text").alias("s")).select("id", "row", "s.*"))
    filled = marked.where("n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.any_value("n_shingles").alias("n_shingles"), F.any_value("choices").alias("choices"), F.min("row").alias("row"))

    nodes = _small_nodes(classes).repartition("node").sortWithinPartitions("node")
    crowds = nodes.mapInArrow(_grouped("node", _alike_in_nodes(percent)), "crowd long, digest long").distinct()
    members = checkpointed(crowds.join(classes.select("digest", "row"), "digest"))
    texts = rows.select("row", "text").join(members, "row").select("crowd", "digest", "text")
    compared = texts.repartition("crowd").sortWithinPartitions("crowd")
    links = compared.mapInArrow(_grouped("crowd", _links_in_crowds(width, percent)), "a long, b long")

    groups = component_of_nodes(links)
    lowest = filled.groupBy("digest").agg(F.min("id").alias("low"))
    joined = lowest.join(groups, lowest["digest"] == groups["node"], "left").select("digest", "low", F.coalesce("component", "digest").alias("component"))
    named = joined.join(joined.groupBy("component").agg(F.min("low").alias("first")), "component").select("digest", "first")
    return marked.join(named, "digest", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id")
    )
