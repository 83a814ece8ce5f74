"""Find all documents whose word n-gram sets are similar, and group them by their links.

The overlaps of all documents are the product of the document by n-gram matrix with its transpose.
Most of it is never computed. Similar sets must share an n-gram among the first few of a common
order, rare n-grams first, since the rest alone is too small for the overlap that the sizes demand.
Documents that share none of those are in different blocks of the product. Blocks are multiplied
row by row: shared n-grams are added up per partner, and partners below the bound are discarded.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tidemark.llm.components import components
from tidemark.llm.occurrences import replies_of, rows_of, spread_of, stored_chunks, with_replies
from tidemark.llm.shingles import digest, shingle_sets, text_slices
from tidemark.session import checkpointed

BLOCK_SHINGLES = 3 << 18


def node_of(key: bytes) -> int:
    """The short name of a set in the graph of candidates."""
    return int.from_bytes(key[:8], "little", signed=True)


def least_overlap(size: int, percent: int) -> int:
    """N-grams that a set of ``size`` shares at least with any set that is ``percent`` % similar."""
    return -(-size * percent // 100)


class Block:
    """Sets of one block of documents, joined into groups as they are added."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        flat = np.concatenate(sets)
        _, self.columns, counts = np.unique(flat, return_inverse=True, return_counts=True)
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.counts, self.percent = counts, percent
        self.group = np.arange(len(sets))
        self.members = {k: [k] for k in range(len(sets))}

    def row(self, k: int) -> np.ndarray:
        return self.columns[self.starts[k]:self.starts[k + 1]]

    def join(self, a: int, b: int) -> None:
        """Give the documents of the smaller group the name of the larger."""
        small, large = sorted((int(self.group[a]), int(self.group[b])), key=lambda g: len(self.members[g]))
        self.group[self.members[small]] = large
        self.members[large] += self.members.pop(small)

    def groups(self) -> np.ndarray:
        """Each document's group, named by one of its documents, in order of size.

        A column lists its documents by group. Once a document is linked with one of a group, the rest of
        that group needs no comparison, so many near copies of one text take a step each.
        """
        listed: dict[int, dict[int, list[int]]] = {}
        shares = np.zeros(len(self.counts), bool)
        for k in np.argsort(self.sizes, kind="stable").tolist():
            row = self.row(k)
            order = row[np.lexsort((row, self.counts[row]))]
            prefix = order[:len(row) - least_overlap(len(row), self.percent) + 1]
            prefix = prefix[self.counts[prefix] > 1].tolist()
            partners: dict[int, list[list[int]]] = {}
            for column in prefix:
                here = listed.setdefault(column, {})
                for name in [g for g in here if self.group[g] != g]:
                    here.setdefault(int(self.group[name]), []).extend(here.pop(name))
                for name, documents in here.items():
                    partners.setdefault(name, []).append(documents)
            shares[row] = True
            for lists in sorted(partners.values(), key=len, reverse=True):
                self.link(k, lists, shares)
            shares[row] = False
            for column in prefix:
                listed[column].setdefault(int(self.group[k]), []).append(k)
        return self.group

    def link(self, k: int, lists: list[list[int]], shares: np.ndarray) -> None:
        """Join ``k`` with the group whose documents are in ``lists`` if it is similar to any of them."""
        tried: set[int] = set()
        # The latest document of the first list is a good guess; then all, those with most shared n-grams first.
        for others in ([lists[0][-1]], None):
            if others is None:
                others = [o for o, _ in Counter(o for some in lists for o in some).most_common()]
            for other in others:
                if other in tried or 100 * self.sizes[other] < self.percent * self.sizes[k]:
                    continue
                tried.add(other)
                overlap = int(np.count_nonzero(shares[self.row(other)]))
                if 100 * overlap >= self.percent * (self.sizes[k] + self.sizes[other] - overlap):
                    if self.group[k] != self.group[other]:
                        self.join(k, other)
                    return


def all_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """The n-grams of a chunk's distinct sets; a copy of a set must not make its n-grams look shared."""
    return np.concatenate([np.empty(0, np.uint64), *{digest(s): s for s in sets}.values()])


def chunk_sets(row: dict, size: int) -> list[np.ndarray]:
    return shingle_sets(np.frombuffer(row["texts"], np.uint8), np.array([0, *row["ends"]], np.int64), size)


def encoded_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each document's set size and key; also, if a similar set may exist, its prefix and its text.

    The order of n-grams puts those of a single document first, then those of few chunks, so passages that many
    documents share come last. A prefix that has only n-grams of its own document matches nothing, so that
    document is settled. Of the others, only the shared n-grams of the prefix are kept.
    An n-gram of one document that passes for a shared one only makes a prefix longer, so short hashes do.
    """
    chunks = with_replies(stored_chunks(docs, "doc_id", "text"), lambda row: all_hashes(chunk_sets(row, size)), "found", np.uint32)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            sets, seen = chunk_sets(row, size), set()
            known, spread = spread_of(all_hashes(sets), replies_of(row, "found"))
            rows = []
            for k, (doc_id, s) in enumerate(zip(row["doc_ids"], sets)):
                key, grams, text = digest(s), None, None
                if len(s) and key not in seen:  # a copy in the same chunk adds nothing
                    rank = spread[np.searchsorted(known, s)]
                    own = np.count_nonzero(rank == 0)
                    prefix = len(s) - least_overlap(len(s), percent) + 1
                    if prefix > own:
                        grams = s[np.argsort(rank, kind="stable")[own:prefix]].view(np.int64)
                        text = row["texts"][row["ends"][k - 1] if k else 0:row["ends"][k]]
                seen.add(key)
                rows.append((doc_id, len(s), key, node_of(key), grams, text))
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             names=["doc_id", "n", "key", "node", "grams", "text"])

    return checkpointed(chunks.mapInArrow(encode, "doc_id long, n long, key binary, node long, grams array<long>, text binary"))


def candidate_links(encoded: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets which share an n-gram of their prefixes.

    Each set is linked with the smallest one of the n-gram, which is found before the shuffle.
    """
    grams = encoded.where("grams is not null").select("node", F.explode("grams").alias("gram"))
    first = grams.groupBy("gram").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last")
    return grams.join(first, "gram").where("node != b").select(F.col("node").alias("a"), "b").distinct()


def link_blocks(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Multiply each block (columns block, text): ``node, key, head``, head being one key of the document's group."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sets = None, {}

        def joined() -> pa.RecordBatch:
            keys = list(sets)
            heads = [keys[g] for g in Block(list(sets.values()), percent).groups()]
            return pa.RecordBatch.from_arrays([pa.array(map(node_of, keys), pa.int64()), pa.array(keys, pa.binary()),
                                               pa.array(heads, pa.binary())], names=["node", "key", "head"])

        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for first, end, raw, offsets in text_slices(batch.column(1)):
                for at, s in zip(blocks[first:end], shingle_sets(raw, offsets, size)):
                    if at != block:
                        if sets:
                            yield joined()
                        block, sets = at, {}
                    sets[digest(s)] = s
        if sets:
            yield joined()

    dealt = rows.select("block", "text").repartition("block").sortWithinPartitions("block")
    return dealt.mapInArrow(multiply, "node long, key binary, head binary")


def outsiders(split: DataFrame, encoded: DataFrame, links: DataFrame, graph: DataFrame, block_shingles: int) -> DataFrame:
    """The blocks in which documents outside their candidate group's common component meet the others.

    A document visits the blocks that hold one of its prefix n-grams; there it meets the documents with that n-gram.
    Visitors need not meet each other there, since each also visits the other's block. So the visitors of a block are
    dealt to as many copies of it as keep each copy small.
    """
    keys = links.select("node", "key").distinct().join(graph.withColumnsRenamed({"node": "key", "component": "head"}), "key", "left")
    placed = split.select("node", "component").join(keys.select("node", F.coalesce("head", "key").alias("head")), "node").distinct()
    centre = placed.where("node = component").select("component", F.col("head").alias("centre"))
    outside = placed.join(centre, "component").where("head != centre").select("node", "component").distinct()
    sets = split.select("node", "n", "block").distinct()
    grams = encoded.select("node", F.explode("grams").alias("gram")).join(sets.select("node", "block"), "node").distinct()
    away = grams.join(outside.select("node").distinct(), "node", "left_semi")
    places = grams.select("gram", F.col("block").alias("host")).distinct()
    visits = away.join(places, "gram").where("block != host")
    guests = visits.select("node", "host").distinct().join(sets.select("node", "n"), "node")
    copies = guests.groupBy("host").agg(F.ceil(F.sum("n") / block_shingles).alias("copies"))
    visits = visits.join(copies, "host").withColumn("copy", F.pmod(F.xxhash64("node", "host"), "copies"))
    hosts = grams.withColumnsRenamed({"node": "host_node", "block": "host"}).join(
        visits.select("gram", "host", "copy").distinct(), ["gram", "host"])
    meetings = visits.select("node", "host", "copy").union(hosts.select("host_node", "host", "copy")).distinct()
    texts = split.select("node", "text").join(meetings.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    return meetings.join(texts, "node").select(F.xxhash64("host", "copy").alias("block"), "text")


def linked_sets(encoded: DataFrame, size: int, percent: int, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``node, component`` for the keys of all sets that are similar to another one, in the same component as it.

    ``encoded`` has a row for each set: its size n, its key and node, and, for sets that may have a partner, the
    text and the hashes (grams) of which similar sets share one.

    Sets that may be linked are compared together in blocks of about ``block_shingles`` n-grams. A
    larger set of candidates is split: each part is compared within itself and with one set that
    all parts hold. Only sets that this leaves outside the common group then meet the other parts.
    """
    found = components(candidate_links(encoded))
    weights = encoded.where("n > 0").groupBy("node").agg(F.max("n").alias("n"))
    members = found.join(weights, "node")
    totals = members.groupBy("component").agg(F.sum("n").alias("total"))
    bins = max(1, (totals.agg(F.sum("total")).first()[0] or 0) // block_shingles)
    parts = F.ceil(F.col("total") / block_shingles)
    # Small candidate groups share a block; the parts of a large one have negative blocks of their own.
    own = -1 - F.abs(F.xxhash64("component", F.pmod(F.xxhash64("node"), "parts")) % (1 << 62))
    members = checkpointed(members.join(totals, "component").withColumn("parts", parts).select(
        "node", "component", "parts", "n",
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(own).alias("block")))

    texts = checkpointed(encoded.where("text is not null").select("node", "text").join(members, "node"))
    split = texts.where("parts > 1")
    blocks = members.where("parts > 1").select("component", "block").distinct()
    # The component's name is its smallest node, which every part of it gets.
    centres = split.where("node = component").select("component", "text").join(blocks, "component")
    links = checkpointed(link_blocks(texts.select("block", "text").union(centres.select("block", "text")), size, percent))
    graph = components(links.select(F.col("key").alias("a"), F.col("head").alias("b")))
    if not blocks.isEmpty():
        links = links.union(link_blocks(outsiders(split, encoded, links, graph, block_shingles), size, percent))
        graph = components(links.select(F.col("key").alias("a"), F.col("head").alias("b")))
    return graph


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when their sets of ``size``-word n-grams are ``percent`` % similar
    (Jaccard) or more; ``component_id`` is the smallest doc_id that links lead to, the document's own
    included. Equal sets are one node of the graph, so copies cost one row each. A document without
    words is linked with nothing. Rows with the same id keep a row each; a null id is never the
    smallest unless all are null.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    encoded = encoded_sets(docs, size, percent)
    graph = linked_sets(encoded, size, percent, block_shingles)
    grouped = encoded.select("doc_id", "n", "key").join(graph.withColumnRenamed("node", "key"), "key", "left")
    grouped = grouped.withColumn("group", F.when(F.col("n") > 0, F.coalesce("component", "key")))
    least = grouped.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("least", "doc_id").alias("component_id"))
