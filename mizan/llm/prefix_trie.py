"""Prefix trie of conversations: which beginnings they share, and what sharing them saves.

Every turn becomes an id, and conversations are dealt to tasks by ranges of
their id sequences, so a trie node is a run of neighbouring rows. A task puts
the ids into padded matrices of a few columns, sorts the rows, and finds each
depth's nodes from the columns' changes, carried to the right; runs are then
summed depth by depth. Only nodes on the path of a range's first or last row
can go on in another range: they are added up across ranges at the end, two
paths per range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mizan.session import materialize

#: Turns that a range should hold, and columns of a matrix.
RANGE_TURNS, COLUMNS = 500_000, 16
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: ``path`` names a node that may go on in another range, ``under`` such a parent; ``size`` and ``ends`` are the
#: code points of the node's last text and the conversations that end there.
PART = f"{NODE}, ends_sha256 string, path binary, under binary, size long, ends string"
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` from one row per turn (``conv_id, turn, role, text``).

    ``turns`` holds two hashes of role and text and the text's code points, by
    ``turn`` with NULL first; turns of one place stand by their hashes. NULL
    roles and texts count as empty. The texts themselves aren't shuffled.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                    F.length(text).cast("long").alias("size"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_t")).select(
        "conv_id", F.transform("_t", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size"))).alias("turns"))


class _Nodes:
    """The nodes of one range, parents before children, each depth in row order."""

    def __init__(self, conv: np.ndarray, begins: np.ndarray, ids: np.ndarray):
        lengths = np.diff(begins)
        self.levels = [(0, 1)]
        found = {"parent": [np.array([-1])], "n": [np.array([len(conv)])], "conv": [np.array([conv.min()])],
                 "turn": [np.array([-1])]}
        self.end_of = np.zeros(len(conv), np.int64)
        total, depth, at = 1, 0, np.zeros(len(conv), np.int64)
        rows = np.flatnonzero(lengths)
        while len(rows):
            width = min(COLUMNS, int(lengths[rows].max()) - depth)
            places = begins[rows, None] + depth + np.arange(width)
            inside = np.arange(depth, depth + width) < lengths[rows, None]
            matrix = np.where(inside, ids[np.where(inside, places, 0)], 0)
            order = np.lexsort((conv[rows], *matrix.T[::-1], at[rows]))
            rows, matrix, places, inside = rows[order], matrix[order], places[order], inside[order]
            changed = np.ones(matrix.shape, bool)
            changed[1:] = matrix[1:] != matrix[:-1]
            changed[1:, 0] |= at[rows[1:]] != at[rows[:-1]]
            changed = np.logical_or.accumulate(changed, 1)
            for k in range(width):
                here = np.flatnonzero(inside[:, k])
                starts = np.flatnonzero(changed[here, k])
                members = rows[here]
                found["parent"].append(at[members[starts]])
                found["n"].append(np.add.reduceat(np.ones(len(here), np.int64), starts))
                found["conv"].append(np.minimum.reduceat(conv[members], starts))
                found["turn"].append(places[here[starts], k])
                at[members] = total + np.cumsum(changed[here, k]) - 1
                self.levels.append((total, total + len(starts)))
                total += len(starts)
            depth += width
            done = lengths[rows] <= depth
            self.end_of[rows[done]] = at[rows[done]]
            rows = rows[~done]
        self.parent, self.n, self.conv, self.turn = (np.concatenate(found[c]) for c in ("parent", "n", "conv", "turn"))


def _edge_nodes(parent: np.ndarray, has_ends: np.ndarray) -> list[int]:
    """Nodes on the paths of the first and the last row; rows that end at a node come before longer ones."""
    first = np.searchsorted(parent, np.arange(len(parent)), "left")
    last = np.searchsorted(parent, np.arange(len(parent)), "right") - 1
    edge, node = {0}, 0
    while not has_ends[node]:
        node = int(first[node])
        edge.add(node)
    node = 0
    while last[node] >= first[node]:
        node = int(last[node])
        edge.add(node)
    return sorted(edge)


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held).combine_chunks()
    conv = rows.column("conv_id").to_numpy()
    lists = rows.column("turns").combine_chunks()
    begins = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
    a, b, size = (c.to_numpy() for c in lists.flatten().flatten())
    order = np.lexsort((b, a))
    fresh = np.ones(len(a), bool)
    fresh[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    ids = np.zeros(max(len(a), 1), np.int64)
    ids[order] = np.cumsum(fresh)

    t = _Nodes(conv, begins, ids)
    count = len(t.parent)
    size = np.where(t.turn < 0, 0, size[t.turn] if len(size) else 0)
    enders = np.lexsort((conv, t.end_of))
    end_nodes, end_starts = np.unique(t.end_of[enders], return_index=True)
    has_ends = np.zeros(count, bool)
    has_ends[end_nodes] = True
    edge = _edge_nodes(t.parent, has_ends)
    inner = np.ones(count, bool)
    inner[edge] = False

    children, leaves, saved = np.zeros(count, np.int64), np.zeros(count, np.int64), np.where(inner, (t.n - 1) * size, 0)
    depth = np.zeros(count, np.int64)
    for d in range(len(t.levels) - 1, -1, -1):
        level = slice(*t.levels[d])
        depth[level] = d
        leaves[level] += inner[level] & (children[level] == 0)
        if d:
            # Siblings stand together, so each parent's children are one run.
            starts = np.flatnonzero(np.diff(t.parent[level], prepend=-1))
            parents = t.parent[level][starts]
            for into, values in ((children, inner[level].astype(np.int64)), (leaves, leaves[level] * inner[level]),
                                 (saved, saved[level] * inner[level])):
                into[parents] += np.add.reduceat(values, starts)

    names = conv[enders].astype(str).tolist()
    ends, hashes = [None] * count, [None] * count
    for node, start, stop in zip(end_nodes.tolist(), end_starts.tolist(), [*end_starts[1:].tolist(), len(names)]):
        ends[node] = ",".join(names[start:stop])
    empty = hashlib.sha256().hexdigest()
    paths: list[bytes | None] = [None] * count
    for node in edge:
        turn = t.turn[node]
        step = paths[t.parent[node]] + a[turn].tobytes() + b[turn].tobytes() if node else b""
        paths[node] = hashlib.blake2b(step, digest_size=16).digest()
    for node in np.flatnonzero(inner).tolist():
        hashes[node] = hashlib.sha256(ends[node].encode()).hexdigest() if ends[node] else empty
        ends[node] = None
    under = [paths[p] if p >= 0 else None for p in t.parent.tolist()]
    known = inner & np.append(inner, False)[t.parent]
    columns = [t.conv, depth, pa.array(np.where(known, t.conv[t.parent], 0), mask=~known), t.n, children, leaves, saved]
    out = pa.Table.from_arrays([*(pa.array(c) for c in columns), pa.array(hashes, pa.string()), pa.array(paths, pa.binary()),
                                pa.array(under, pa.binary()), pa.array(size), pa.array(ends, pa.string())],
                               names=[f.strip().split(" ")[0] for f in PART.split(",")])
    yield from out.to_batches(max_chunksize=20_000)


def _recombine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finish the nodes that several ranges share; sees at most two paths per range."""
    rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: -r["depth"])
    by_path = {r["path"]: r for r in rows}
    for r in rows:
        r["n_leaves"] += r["n_children"] == 0
        r["saved_tokens"] += (r["n_convs"] - 1) * r["size"]
        parent = by_path.get(r["under"])
        if parent:
            r["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += r["n_leaves"]
            parent["saved_tokens"] += r["saved_tokens"]
    if rows:
        names = [f.strip().split(" ")[0] for f in NODE.split(",")]
        kinds = [pa.int64()] * len(names) + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip([*names, "path"], kinds)], names=[*names, "path"])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per path over its pieces in order, read one after the other."""
    path, running = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([running.hexdigest()])], names=["path", "ends_sha256"])

    for b in batches:
        for p, ends in zip(b.column("path").to_pylist(), b.column("ends").to_pylist()):
            if p != path:
                if running:
                    yield done()
                path, running = p, hashlib.sha256(ends.encode())
            else:
                running.update(b"," + ends.encode())
    if running:
        yield done()


def prefix_trie(conversations: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per node of the trie over ``conversations`` (distinct ``conv_id``, and ``turns`` as ``turn_sequences`` gives them).

    A node stands for the first ``depth`` turns that ``n_convs`` conversations
    share; the root, of depth 0, for all of them, also those without turns.
    ``conv_id`` is the smallest of them and ``parent_conv_id`` the parent's.
    ``n_leaves`` and ``saved_tokens`` cover the node and all below it: nodes
    without children, and the code points of last texts that needn't be
    repeated. ``ends_sha256`` is the checksum of the ids, ascending and joined
    by commas, of conversations that end at the node. No conversations, no
    nodes. One conversation's turns, 24 bytes each, must fit in a row.
    """
    spark = conversations.sparkSession
    line = materialize(conversations.select("conv_id", "turns"), "turn_sequences")
    turns = line.agg(F.sum(F.size("turns"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-turns // range_turns))
    # Equal conversations go on by id, so a very common one is spread over several ranges.
    parts = materialize(line.repartitionByRange(ranges, "turns", "conv_id").mapInArrow(_range_nodes, PART), "trie_ranges")

    shared = parts.where("path IS NOT NULL")
    summed = shared.groupBy("path").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("under").alias("under"),
        F.first("size").alias("size"), *(F.sum(c).alias(c) for c in SUMS))
    shared_nodes = materialize(summed.coalesce(1).mapInArrow(_recombine, f"{NODE}, path binary"), "trie_shared")
    checksums = shared.where("ends IS NOT NULL").select("path", "ends", F.substring_index("ends", ",", 1).cast("long").alias("_first"))
    checksums = checksums.repartition("path").sortWithinPartitions("path", "_first").mapInArrow(
        _hash_ends, "path binary, ends_sha256 string")
    names = [f.strip().split(" ")[0] for f in NODE.split(",")]
    shared_nodes_hashed = shared_nodes.join(checksums, "path", "left").select(
        *names, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    # At most two conversations' nodes per range.
    above = F.broadcast(shared_nodes.select(F.col("path").alias("under"), F.col("conv_id").alias("_above")))
    own = parts.where("path IS NULL").join(above, "under", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_above")).select(*names, "ends_sha256")
    return own.unionByName(shared_nodes_hashed)
