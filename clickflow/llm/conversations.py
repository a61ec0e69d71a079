"""Conversations as a trie of turns: which openings they share, and how much text
is saved by storing or computing a shared opening once.

Each distinct turn has an id of fixed width, and a conversation is the ids of its
turns one after the other. Equal conversations become one key. The keys are
sorted, and each block of consecutive keys goes into an adaptive radix tree over
their bytes. The tree also parts within ids; only where an id ends is a node of
the trie.

Most nodes lie within one block. A node that is also an opening of the key next
to its block is shared with that block. Each block counts for it only what no
block before has counted, so that the shares of all blocks add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.radix import RadixTree
from clickflow.llm.ranks import ranked
from clickflow.sources.workspace import stored

#: Distinct conversations in one tree.
BLOCK = 1024
#: Bytes of a turn's id.
WIDTH = 16
#: Ids of equal conversations are joined to texts in ranges of two to this power.
RANGE = 8

KEYS = pa.schema([("key", pa.binary()), ("chars", pa.list_(pa.int32())), ("n", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.string())])
SHARES = "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"


def _keys(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """``conv_id``, ``key`` with the ids of all turns, and ``chars`` with their lengths."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    id = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select("conv_id", F.struct("turn", id.alias("id"), F.length(text).alias("chars")).alias("turn"))
    if others is not None:
        rows = rows.unionByName(others.select("conv_id", F.lit(None).alias("turn")))
    rows = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return rows.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.chars").alias("chars"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key from the sorted ranges of its conversations. However
    many these are, only a digest of their ids is held."""
    done: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if done and done[-1]["key"] == row["key"]:
                done[-1]["n"] += row["n"]
                done[-1]["ends"].update(b"," + row["ids"].encode())
                continue
            if len(done) >= BLOCK:
                yield _finished(done)
                done = []
            done.append({k: row[k] for k in ("key", "chars", "n", "conv_id")} | {"ends": hashlib.sha256(row["ids"].encode())})
    if done:
        yield _finished(done)


def _finished(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([r | {"ends": r["ends"].hexdigest()} for r in rows], schema=KEYS)


def _distinct(conversations: DataFrame) -> DataFrame:
    """Each ``key`` once, with the number ``n`` of its conversations, the smallest
    ``conv_id`` and a digest of all."""
    ranges = conversations.groupBy("key", F.shiftright("conv_id", RANGE).alias("range")).agg(
        F.any_value("chars").alias("chars"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), F.sort_array(F.collect_list("conv_id")).alias("ids")
    )
    ranges = ranges.withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ","))
    in_order = ranges.repartition("key").sortWithinPartitions("key", "range").select("key", "chars", "n", "conv_id", "ids")
    return in_order.mapInArrow(_joined, "key binary, chars array<int>, n long, conv_id long, ends string")


@dataclass
class _Part:
    """What is known of a radix node and all below it. ``tops``: the trie nodes
    below that have no parent yet."""

    n: int = 0
    conv: int | None = None
    last: int = -1
    leaves: int = 0
    saved: int = 0
    tops: list[dict] = field(default_factory=list)

    def add(self, n: int, conv: int, last: int) -> None:
        self.n += n
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.last = max(self.last, last)


def _ids(key: bytes, other: bytes | None) -> list[bytes]:
    """The ids of the trie nodes that two keys share, from the root down."""
    if other is None:
        return []
    digest, found = hashlib.blake2b(digest_size=WIDTH), []
    for at in range(0, len(commonprefix([key, other])) // WIDTH * WIDTH + 1, WIDTH):
        digest.update(key[at - WIDTH : at] if at else b"")
        found.append(digest.digest())
    return found


def trie_nodes(rows: list[dict], before: bytes | None, after: bytes | None) -> list[dict]:
    """The trie nodes of sorted distinct keys, with the keys next to them on
    either side. A node that these have, too, gets an id, ``node``."""
    tree = RadixTree()
    for i, row in enumerate(rows):
        tree.add(row["key"], i)
    with_before, with_after = _ids(rows[0]["key"], before), _ids(rows[-1]["key"], after)
    order = list(tree.top_down())
    parts = [_Part() for _ in order]
    found = []
    for place in range(len(order) - 1, -1, -1):
        (node, above, end), part = order[place], parts[place]
        if node.own >= 0:
            part.add(rows[node.own]["n"], rows[node.own]["conv_id"], node.own)
        start = end - len(node.path)
        for depth in range(end // WIDTH, -1 if above < 0 else start // WIDTH, -1):
            old = node.first == 0 and depth < len(with_before)
            goes_on = part.last == len(rows) - 1 and depth < len(with_after)
            id = with_before[depth] if old else with_after[depth] if goes_on else None
            chars = rows[node.first]["chars"][depth - 1] if depth else 0
            part.saved += (part.n - (not old)) * chars
            part.leaves += not part.tops and not goes_on
            for child in part.tops:
                child["parent"], child["parent_conv_id"] = id, None if id else part.conv
            ends = rows[node.own]["ends"] if node.own >= 0 and depth * WIDTH == end else None
            own = {"node": id, "parent": None, "conv_id": part.conv, "depth": depth, "parent_conv_id": None, "n_convs": part.n}
            own |= {"n_children": sum(c["new"] for c in part.tops), "n_leaves": part.leaves, "saved_tokens": part.saved, "ends": ends, "new": not old}
            found.append(own)
            part.tops = [own]
        if above >= 0:
            up = parts[above]
            up.add(part.n, part.conv, part.last)
            up.leaves, up.saved = up.leaves + part.leaves, up.saved + part.saved
            up.tops += part.tops
        parts[place] = None
    return found


def _block_nodes(block: pa.Table) -> pa.Table:
    rows = block.sort_by("place").to_pylist()
    own = [r for r in rows if r["own"]]
    found = []
    if own:  # the last block's neighbour may have no keys of its own
        before = rows[0]["key"] if not rows[0]["own"] else None
        after = rows[-1]["key"] if not rows[-1]["own"] else None
        found = trie_nodes(own, before, after)
    kind = {"node": pa.binary(), "parent": pa.binary(), "ends": pa.string()}
    names = [column.split()[0] for column in SHARES.split(", ")]
    return pa.table({name: pa.array([r[name] for r in found], kind.get(name, pa.int64())) for name in names})


def prefix_trie(
    turns: DataFrame,
    others: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block: int = BLOCK,
) -> DataFrame:
    """The nodes of the trie of all conversations. A node at ``depth`` d is a
    distinct sequence of d turns (role and text); its members are the
    conversations that start with it, and the root has all.

    Returns for each node ``conv_id``, its smallest member; ``depth``;
    ``parent_conv_id``, that of its parent (null for the root); ``n_convs``,
    ``n_children``, and ``n_leaves``, the nodes without children at or below it;
    ``saved_tokens``, the characters of last turns at or below it that members
    repeat; and ``ends_sha256``, a digest of the ids of the conversations that
    end there, ascending and joined by commas.

    Turns are in the order of ``turn_col``, nulls first; repeated numbers are
    put in a fixed order. A null role or text counts as empty. ``others`` may
    name conversations without turns in its column ``id_col``; they end at the
    root. Rows without a conversation's id are left out. Ids are whole numbers.
    No conversations have no nodes. The ids and lengths of a conversation's turns, not
    their texts, are held in one row.
    """
    turns = turns.select(F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    if others is not None:
        others = others.select(F.col(id_col).cast("long").alias("conv_id"))
    keys = ranked(_distinct(_keys(turns, others)), "key", name="conversation-keys")
    number, at = F.floor(F.col("place") / block), F.col("place") % block
    # the keys at a block's ends are also dealt to the block beside it
    dealt = F.explode(F.sequence(number - (at == 0).cast("int"), number + (at == block - 1).cast("int")))
    keys = keys.select("*", dealt.alias("dealt")).withColumn("own", F.col("dealt") == number)
    shares = stored(keys.groupBy("dealt").applyInArrow(_block_nodes, SHARES), "trie-shares")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    alike = [F.min(name).alias(name) for name in ("parent", "conv_id", "depth", "parent_conv_id")]
    shared = stored(shares.where("node is not null").groupBy("node").agg(*alike, *sums, F.max("ends").alias("ends")), "shared-nodes")
    nodes = shares.where("node is null").unionByName(shared)
    parents = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("known"))
    below = nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("known")).drop("known")
    nodes = nodes.where("parent is null").unionByName(below)
    ends = F.coalesce("ends", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends)
