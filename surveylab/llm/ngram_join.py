"""Documents linked by shared word n-grams: a Jaccard self-join on prefix trees."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveylab.llm.components import components
from surveylab.llm.tables import WORD, Workspace, by_batch, documents, text_or_empty

N = 5
#: Sets link when SHARE[1] * intersection >= SHARE[0] * union.
SHARE = (3, 4)
HALF = 1 << 63  # of the hash values
SEVERAL = 0  # stands for the names of two or more sets
COMMON_ENTRIES = 1 << 22
COMMON_LEAST = 16
COMMON_BELOW = 3 << 61  # prefixes hold about the lowest quarter of a set's hash values, seldom any above three eighths
SMALL_GROUP = 64
GROUP_SETS = 1000
PACKED_VALUES = 1 << 21
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


class _Hashes(dict):
    """Hashes of words, filled in when a word is first looked up."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


class Shingler:
    """Sets of hashed word n-grams in ascending order; words are hashed once while they are remembered."""

    def __init__(self, most_words: int = 300_000):
        self.words = _Hashes()
        self.most = most_words

    def __call__(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        if len(self.words) > self.most:
            self.words.clear()
        h = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        n = min(N, len(h))
        out = np.full(len(h) - n + 1, n, np.uint64)
        for k in range(n):
            out = (out ^ (out >> np.uint64(29))) * _MIX[k] + h[k : len(h) - n + 1 + k]
        out = (out ^ (out >> np.uint64(32))) * _MIX[0]
        return np.unique(out ^ (out >> np.uint64(29)))


def set_key(grams: np.ndarray) -> int:
    """A 64-bit name for a set; equal sets share it."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def links(size_a, size_b, shared):
    """Whether sets of these sizes with so many shared n-grams are linked."""
    return (SHARE[0] + SHARE[1]) * shared >= SHARE[0] * (size_a + size_b)


def _pack(parts: int, grams: np.ndarray, owners: np.ndarray | None = None) -> dict:
    """Split n-grams in ascending order, and the sets they are from, into ranges of hash values."""
    part = ((grams >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    cuts = np.searchsorted(part, np.arange(parts + 1))
    used = np.flatnonzero(np.diff(cuts))
    out = {"part": used.tolist(), "grams": [grams[cuts[p] : cuts[p + 1]].tobytes() for p in used]}
    if owners is not None:
        out["owners"] = [owners[cuts[p] : cuts[p + 1]].tobytes() for p in used]
    return out


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def unshared_grams(texts: DataFrame, total: int) -> DataFrame:
    """``node`` and ``alone``: how many n-grams with hash values below ``HALF`` no other set has.

    Of an n-gram that several sets of one task have, only the n-gram is sent
    on, so no n-gram gathers more than a few rows from each task. Sets are told
    how many of the n-grams that they sent are shared. A set that several tasks
    read has each of its n-grams counted as often, hence the mean.
    """
    parts = max(1, total // PACKED_VALUES)

    def counted(nodes: np.ndarray, alone: np.ndarray, times: np.ndarray) -> dict:
        return _pack(parts, nodes.view(np.uint64), np.stack([alone, times], 1))

    def post(batches):
        shingle, grams, owners, size = Shingler(), [], [], 0

        def flush():
            g, o, place, sizes = _groups(np.concatenate(grams), np.concatenate(owners))
            first = place == 0
            yield _pack(parts, g[first], np.where(sizes > 1, SEVERAL, o)[first])
            nodes = np.unique(o.view(np.uint64))
            alone = np.bincount(np.searchsorted(nodes, o[sizes == 1].view(np.uint64)), minlength=len(nodes))
            yield counted(nodes, alone, np.ones(len(nodes), np.int64))

        def marked(blocks):
            for counts, out in zip((False, True), blocks):
                yield out | {"counts": [counts] * len(out["part"])}

        for rows in batches:
            for text in rows["text"]:
                found = shingle(text)
                if len(found):
                    grams.append(found[: np.searchsorted(found, np.uint64(HALF))])
                    owners.append(np.full(len(grams[-1]), set_key(found)))
                    size += len(grams[-1])
                if size > PACKED_VALUES:
                    yield from marked(flush())
                    grams, owners, size = [], [], 0
        if size:
            yield from marked(flush())

    def answer(table: pa.Table) -> pa.Table:
        passed = table.filter(table.column("counts")).select(["part", "grams", "owners"])
        posted = table.filter(pc.invert(table.column("counts")))
        grams, owners = _joined(posted, "grams", np.uint64), _joined(posted, "owners", np.int64)
        g, o, place, sizes = _groups(grams, owners)
        shared = np.append(g[(place == 0) & ((sizes > 1) | (o == SEVERAL))], np.uint64(HALF))
        told = owners[(shared[np.searchsorted(shared, grams)] == grams) & (owners != SEVERAL)]
        nodes, counts = np.unique(told.view(np.uint64), return_counts=True)
        return pa.concat_tables([passed, pa.table(counted(nodes, -counts, np.zeros_like(counts)), schema=passed.schema)])

    def add(table: pa.Table) -> pa.Table:
        nodes, which = np.unique(_joined(table, "grams", np.uint64), return_inverse=True)
        alone, times = _joined(table, "owners", np.int64).reshape(-1, 2).T
        sums = [np.bincount(which, weights=x, minlength=len(nodes)) for x in (alone, times)]
        return pa.table({"node": nodes.view(np.int64), "alone": np.rint(sums[0] / sums[1]).astype(np.int64)})

    found = by_batch(texts, post, "part int, grams binary, owners binary, counts boolean")
    found = found.groupBy("part").applyInArrow(answer, "part int, grams binary, owners binary")
    return found.groupBy("part").applyInArrow(add, "node long, alone long")


def common_grams(sets: DataFrame, total: int) -> np.ndarray:
    """The n-grams with hash values below ``COMMON_BELOW`` that many sets have, at most ``COMMON_ENTRIES``.

    They only decide the order in which sets are compared. An n-gram needs
    ``COMMON_LEAST`` sets, more where the corpus is so large that the list
    would outgrow its bound.
    """
    parts = max(1, total // PACKED_VALUES)
    least = max(COMMON_LEAST, -(-total // COMMON_ENTRIES))

    def count(batches):
        held, size = [], 0
        for rows in batches:
            for packed in rows["grams"]:
                grams = np.frombuffer(packed, np.uint64)
                held.append(grams[: np.searchsorted(grams, np.uint64(COMMON_BELOW))])
                size += len(held[-1])
                if size > PACKED_VALUES:
                    yield _pack(parts, np.sort(np.concatenate(held)))
                    held, size = [], 0
        if size:
            yield _pack(parts, np.sort(np.concatenate(held)))

    def most(table: pa.Table) -> pa.Table:
        grams, counts = np.unique(_joined(table, "grams", np.uint64), return_counts=True)
        return pa.table({"gram": grams[counts >= least].view(np.int64)})

    rows = by_batch(sets.select("grams"), count, "part int, grams binary").groupBy("part").applyInArrow(most, "gram long").toPandas()
    return np.sort(rows["gram"].to_numpy(np.int64).view(np.uint64))


def _prefix(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The first n-grams in the order rare before common: linked sets share at least one of them."""
    n = len(grams) - -(-SHARE[0] * len(grams) // SHARE[1]) + 1
    if len(common):
        seen = common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] == grams
        if seen[:n].any():
            return np.concatenate([grams[~seen], grams[seen]])[:n]
    return grams[:n]


def _signature(grams: np.ndarray) -> bytes:
    """One bit per hash bucket: whether it holds an odd number of n-grams. Larger sets have more bits."""
    bits = max(512, 1 << (2 * len(grams)).bit_length())
    counts = np.bincount((grams >> np.uint64(20)).astype(np.int64) & (bits - 1), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def _can_link(size_a: int, size_b: int, bits_a: bytes, bits_b: bytes) -> bool:
    """False only if the sets can't link: every differing bit stands for an n-gram that one of them lacks."""
    a, b = np.frombuffer(bits_a, np.uint64), np.frombuffer(bits_b, np.uint64)
    while len(a) != len(b):
        long = a if len(a) > len(b) else b
        folded = long[: len(long) // 2] ^ long[len(long) // 2 :]
        a, b = (folded, b) if long is a else (a, folded)
    differ = int(np.bitwise_count(a ^ b).sum())
    return links(size_a, size_b, (size_a + size_b - differ) / 2)


def _groups(grams: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (n-gram, owner) rows in order, each row's place among its n-gram's owners, and their number."""
    order = np.lexsort((owners, grams))
    g, o = grams[order], owners[order]
    new = np.ones(len(g), bool)
    new[1:] = (g[1:] != g[:-1]) | (o[1:] != o[:-1])
    g, o = g[new], o[new]
    first = np.flatnonzero(np.concatenate([[True], g[1:] != g[:-1]])) if len(g) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(first, len(g)))
    return g, o, np.arange(len(g)) - np.repeat(first, sizes), np.repeat(sizes, sizes)


def _pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(np.stack([a, b], 1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def candidate_links(sets: DataFrame, total: int, common: np.ndarray) -> DataFrame:
    """Pairs (a, b) of names of sets that share an n-gram of their prefixes.

    Up to ``SMALL_GROUP`` sets with one n-gram are paired with each other, with
    ``sure`` false: their signatures may still tell them apart. Of more sets,
    all are tied to the first, with ``sure`` true. Such sets consist mostly of
    common n-grams, and tasks tie them before the shuffle, so no n-gram
    gathers more than a few sets from each task.
    """
    parts = max(1, total // (2 * PACKED_VALUES))

    def post(batches):
        grams, owners, size = [], [], 0

        def flush():
            g, o, place, _ = _groups(np.concatenate(grams), np.concatenate(owners))
            tied = place > SMALL_GROUP
            a, b = _pairs(o[tied], o[np.flatnonzero(tied) - place[tied]])
            none = [None] * len(a)
            yield {"part": (a % parts).tolist(), "grams": none, "owners": none, "a": a.tolist(), "b": b.tolist()}
            packed = _pack(parts, g[~tied], o[~tied])
            yield packed | {"a": [None] * len(packed["part"]), "b": [None] * len(packed["part"])}

        for rows in batches:
            for node, packed in zip(rows["node"], rows["grams"]):
                grams.append(_prefix(np.frombuffer(packed, np.uint64), common))
                owners.append(np.full(len(grams[-1]), node))
                size += len(grams[-1])
                if size > PACKED_VALUES:
                    yield from flush()
                    grams, owners, size = [], [], 0
        if size:
            yield from flush()

    def pair(table: pa.Table) -> pa.Table:
        tied = table.filter(table.column("a").is_valid())
        posted = table.filter(table.column("grams").is_valid())
        g, o, place, sizes = _groups(_joined(posted, "grams", np.uint64), _joined(posted, "owners", np.int64))
        large = np.flatnonzero((sizes > SMALL_GROUP) & (place > 0))
        sure = _pairs(
            np.concatenate([o[large], tied.column("a").to_numpy()]), np.concatenate([o[large - place[large]], tied.column("b").to_numpy()])
        )
        rows, found = np.flatnonzero((sizes > 1) & (sizes <= SMALL_GROUP)), [(o[:0], o[:0])]
        for step in range(1, SMALL_GROUP):
            rows = rows[place[rows] + step < sizes[rows]]
            found.append(_pairs(o[rows], o[rows + step]))
        maybe = _pairs(*map(np.concatenate, zip(*found)))
        return pa.table(
            {
                "a": np.concatenate([sure[0], maybe[0]]), "b": np.concatenate([sure[1], maybe[1]]),
                "sure": np.arange(len(sure[0]) + len(maybe[0])) < len(sure[0]),
            }
        )

    schema = "part int, grams binary, owners binary, a long, b long"
    found = by_batch(sets.select("node", "grams"), post, schema).groupBy("part").applyInArrow(pair, "a long, b long, sure boolean")
    return found.groupBy("a", "b").agg(F.max("sure").alias("sure"))


def _told_apart(pairs: DataFrame, sets: DataFrame, work: Workspace) -> DataFrame:
    """``pairs`` without those whose sizes or signatures rule a link out. ``sets``: ``node``, ``n_shingles``, ``signature``."""
    pairs = work.keep(pairs)
    sides = [sets.toDF(f"{side}", f"n_{side}", f"bits_{side}") for side in ("a", "b")]
    maybe = pairs.filter("not sure").join(sides[0], "a").join(sides[1], "b")
    maybe = maybe.filter(F.greatest("n_a", "n_b") * SHARE[0] <= F.least("n_a", "n_b") * SHARE[1])

    def compare(batches):
        for rows in batches:
            keep = [_can_link(*x) for x in zip(*(rows[c] for c in ("n_a", "n_b", "bits_a", "bits_b")))]
            yield {side: [x for x, k in zip(rows[side], keep) if k] for side in ("a", "b")}

    return by_batch(maybe, compare, "a long, b long").union(pairs.filter("sure").select("a", "b"))


class PrefixTree:
    """Sets in ascending order of their n-grams, stored once per shared beginning.

    A node holds the n-grams up to the next fork. Found sets are taken out, and
    a branch without sets is not entered again.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u8").tobytes())
        self.grams: list[np.ndarray] = []
        self.depth: list[int] = []
        self.parent: list[int] = []
        self.children: list[list[int]] = []
        self.ends: list[list[int]] = []
        self.left: list[int] = []
        self.sizes: list[tuple[int, int]] = []
        self.leaf = [0] * len(sets)
        self.roots = self._grow(order)

    def _node(self, parent: int, grams: np.ndarray, start: int, members: list[int]) -> int:
        lengths = [len(self.sets[k]) for k in members]
        self.grams.append(grams)
        self.depth.append(start + len(grams))
        self.parent.append(parent)
        self.children.append([])
        self.ends.append([])
        self.left.append(len(members))
        self.sizes.append((min(lengths), max(lengths)))
        return len(self.grams) - 1

    def _grow(self, order: list[int]) -> list[int]:
        roots: list[int] = []
        todo = [(-1, 0, order)]
        while todo:
            parent, start, members = todo.pop()
            at = 0
            while at < len(members):
                lead = self.sets[members[at]]
                if len(lead) == start:
                    self.ends[parent].append(members[at])
                    self.leaf[members[at]] = parent
                    at += 1
                    continue
                end = at + 1
                while end < len(members) and self.sets[members[end]][start] == lead[start]:
                    end += 1
                last = self.sets[members[end - 1]]
                n = min(len(lead), len(last))
                apart = np.flatnonzero(lead[start:n] != last[start:n])
                stop = start + int(apart[0]) if len(apart) else n
                node = self._node(parent, lead[start:stop], start, members[at:end])
                (roots if parent < 0 else self.children[parent]).append(node)
                todo.append((node, stop, members[at:end]))
                at = end
        return roots

    def remove(self, k: int) -> None:
        node = self.leaf[k]
        self.ends[node].remove(k)
        while node >= 0:
            self.left[node] -= 1
            node = self.parent[node]

    def linked(self, probe: np.ndarray) -> list[int]:
        """The sets still in the tree that link with ``probe``; branches share the overlap of their beginning."""
        found, size = [], len(probe)
        todo = [(node, 0, 0) for node in self.roots]
        while todo:
            node, shared, passed = todo.pop()
            low, high = self.sizes[node]
            before = self.depth[node] - len(self.grams[node])
            best = min(max(before + size - passed, low), high)
            if not self.left[node] or not links(size, best, shared + min(size - passed, best - before)):
                continue
            grams = self.grams[node]
            at = np.searchsorted(probe, grams)
            shared += int((probe[np.minimum(at, size - 1)] == grams).sum())
            passed = int(at[-1]) + int(at[-1] < size and probe[at[-1]] == grams[-1])
            depth = self.depth[node]
            best = min(max(depth + size - passed, low), high)
            if not links(size, best, shared + min(size - passed, best - depth)):
                continue
            if links(size, depth, shared):
                found += self.ends[node]
            todo += [(child, shared, passed) for child in self.children[node]]
        return found


def tree_links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all linked sets: each set is found once, from a set that it links with."""
    tree = PrefixTree(sets)
    waiting = set(range(len(sets)))
    while waiting:
        start = waiting.pop()
        tree.remove(start)
        todo = [start]
        while todo and waiting:
            k = todo.pop()
            for other in tree.linked(sets[k]):
                tree.remove(other)
                waiting.discard(other)
                todo.append(other)
                yield k, other


def _verified(sets: DataFrame, groups: DataFrame, work: Workspace) -> DataFrame:
    """Links between the sets of each candidate group.

    ``sets`` has ``node`` and ``grams``, ``groups`` has ``node`` and
    ``component``. A group is dealt into blocks of about ``GROUP_SETS`` sets,
    and each pair of blocks is joined by itself.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / GROUP_SETS).cast("int")
    dealt = work.keep(groups.join(sizes, "component").select("node", "component", blocks.alias("blocks")))
    bundles = max(1, dealt.count() // GROUP_SETS)
    named = sets.select("node", "grams").join(dealt, "node")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = named.withColumn("own", own).withColumn("other", other).select(
        "node", "grams", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bundles)))
        .otherwise(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))).alias("bundle"),
    )

    def join(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        places = list(zip(*(table.column(c).to_pylist() for c in ("component", "i", "j"))))
        members: dict[tuple, list[int]] = {}
        for k, place in enumerate(places):
            members.setdefault(place, []).append(k)
        grams = table.column("grams")
        out = []
        for rows in members.values():
            sets = [np.frombuffer(grams[k].as_py(), np.uint64) for k in rows]
            out += [(nodes[rows[a]], nodes[rows[b]]) for a, b in tree_links(sets)]
        return pa.table({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})

    return placed.groupBy("bundle").applyInArrow(join, "a long, b long")


def _address(docs: DataFrame, key: str, text: str) -> Column:
    return F.xxhash64(docs[key].cast("long"), F.coalesce(docs[text].cast("string"), F.lit("")))


def _linkable(rows: DataFrame, sized: DataFrame, work: Workspace) -> DataFrame:
    """``node``, ``n_shingles``, ``signature`` and ``grams`` of the sets that may link with another set.

    Linked sets lack at most a quarter of each other's n-grams. A set with more
    n-grams that no other set has is left out, and with it most texts that only
    share a passage. ``rows`` has ``row`` and ``text``, ``sized`` the name and
    size of each row's set.
    """
    total = sized.agg(F.sum("n_shingles")).first()[0] or 0
    named = sized.filter("n_shingles > 0").groupBy("node").agg(F.first("n_shingles").alias("n"), F.min("row").alias("row"))
    lacking = F.floor(F.col("n") * (SHARE[1] - SHARE[0]) / SHARE[1])
    chosen = named.join(unshared_grams(rows.select("text"), total), "node", "left")
    chosen = work.keep(chosen.filter(F.coalesce("alone", F.lit(0)) <= lacking).select("row"))

    def name(batches):
        shingle = Shingler()
        for batch in batches:
            sets = [shingle(t) for t in batch["text"]]
            yield {
                "node": [set_key(s) for s in sets], "n_shingles": [len(s) for s in sets],
                "signature": [_signature(s) for s in sets], "grams": [s.tobytes() for s in sets],
            }

    schema = "node long, n_shingles long, signature binary, grams binary"
    return work.keep(by_batch(rows.join(chosen, "row").select("text"), name, schema).dropDuplicates(["node"]))


def _members(docs: DataFrame, key: str, text: str, work: Workspace) -> DataFrame:
    """``doc_id``, ``row``, ``n_shingles`` and ``member``, the component's number, of every document; null without words."""

    def measure(batches):
        shingle = Shingler()
        for rows in batches:
            sets = [shingle(t) for t in rows["text"]]
            yield {"doc_id": rows["doc_id"], "row": rows["row"], "n_shingles": [len(s) for s in sets], "node": [set_key(s) for s in sets]}

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))
    rows = rows.withColumn("row", _address(rows, "doc_id", "text"))
    sized = work.keep(by_batch(rows, measure, "doc_id long, row long, n_shingles long, node long"))
    sets = _linkable(rows.select("row", "text"), sized, work)
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    pairs = candidate_links(sets, total, common_grams(sets, total))
    groups = components(_told_apart(pairs, sets.select("node", "n_shingles", "signature"), work), work)
    found = components(work.keep(_verified(sets, groups, work)), work)
    member = F.when(F.col("n_shingles") > 0, F.coalesce("component", "node"))
    return work.keep(sized.join(found, "node", "left").select("doc_id", "row", "n_shingles", member.alias("member")))


def linked_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of word 5-grams (ASCII letters in lower
    case) have a Jaccard similarity of 0.75 or more. A text of fewer words is
    one n-gram; a null text or one without words links with nothing. The
    component is named by the smallest id that links lead to. Repeated rows and
    equal sets belong together. Sets are named by 64-bit hashes.
    """
    work = Workspace(docs.sparkSession, "ngram_join")
    placed = _members(docs, key, text, work)
    least = work.keep(placed.filter("member is not null").groupBy("member").agg(F.min("doc_id").alias("component_id")))
    return placed.join(least, "member", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id, null ids last.

    Of documents with equal id and text one stays. Documents without words are
    in no component; of these only fully repeated rows are dropped.
    """
    work = Workspace(docs.sparkSession, "without_near_copies")
    placed = _members(docs, key, text, work).filter("member is not null")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first = work.keep(placed.groupBy("member").agg(F.min(order).alias("first")))
    dropped = placed.join(first, "member").filter(order != F.col("first")).select("doc_id", "row")
    same = docs[key].cast("long").eqNullSafe(dropped["doc_id"]) & (_address(docs, key, text) == dropped["row"])
    others = F.struct(F.lit(0).alias("none"), *(c for c in docs.columns if c not in (key, text)))
    left = docs.join(dropped, same, "left_anti")
    wordless = ~text_or_empty(text).rlike(WORD)
    return left.withColumn("_others", F.when(wordless, others)).dropDuplicates([key, text, "_others"]).select(*docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Link all documents by their word 5-grams."""
    return linked_documents(documents(spark, folder))
