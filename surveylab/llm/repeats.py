"""Remove long byte strings that occur more than once, with suffix arrays over the places where repeats can be.

Equal strings of ``LENGTH`` bytes have the same anchors: 32-byte pieces whose
hash is least within the string. Anchors that occur once rule a repeat out.
Around the others the text is cut out and sent to the anchor's shard, so equal
strings meet there, and a suffix array per shard finds them exactly. An anchor
with more places than a shard holds is dealt over several; these then compare
their distinct strings by 128-bit names.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylab.llm.tables import Workspace, by_batch, documents, text_or_empty

LENGTH = 200
ANCHOR = 32
SPAN = LENGTH - ANCHOR + 1  # anchors that start within one string
KEY_BITS = 21  # three numbers fill the 63 bits of a sort key
SHARD_BYTES = 2_000_000
HELD = 1 << 20
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _words(raw: bytes, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from each position on, as integers."""
    return np.ndarray((len(raw) - 7,), kind, raw, strides=(1,))


def _sliding(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """The least or largest of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = best(values[:-step], values[step:])
        have += step
    return values


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all strings of ``LENGTH`` bytes. Long texts are taken in overlapping pieces."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, len(raw) - LENGTH + 1, HELD):
        words = _words(raw[start : start + HELD + LENGTH - 1])
        n = len(words) - 24
        h = words[:n] * _MIX[0]
        for k in (1, 2, 3):
            h ^= h >> np.uint64(31)
            h += words[8 * k : 8 * k + n]
            h *= _MIX[k]
        least = _sliding(h, SPAN, np.minimum)
        edge = np.zeros(SPAN - 1, np.uint64)
        at = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), SPAN, np.maximum) == h)
        places.append(at + start)
        hashes.append(h[at])
    at, first = np.unique(np.concatenate(places), return_index=True)
    return at, np.concatenate(hashes)[first]


def suffix_order(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``raw`` by its first ``LENGTH`` bytes, and whether each differs there from the one before.

    Larsson-Sadakane refinement: suffixes are sorted by five bytes, then
    repeatedly by the rank of what follows, and only those that still share a
    rank are sorted again. Rank, following rank and position share one integer
    as the sort key, so ``raw`` must be shorter than 2 MiB.
    """
    size = len(raw)
    if size >= 1 << KEY_BITS:
        raise ValueError(f"a suffix array holds less than {1 << KEY_BITS} bytes, not {size}")
    places = (1 << KEY_BITS) - 1
    keys = _words(raw + bytes(8), ">u8")[:size].astype(np.uint64) >> np.uint64(24)
    keys = np.sort((keys << np.uint64(KEY_BITS)).view(np.int64) | np.arange(size))
    order = keys & places
    keys >>= KEY_BITS
    new = np.ones(size + 1, bool)
    new[1:-1] = keys[1:] != keys[:-1]
    have, rank = 5, np.empty(size, np.int32)
    while have < LENGTH:
        step = min(have, LENGTH - have)
        along = np.cumsum(new[:-1])
        rank[order] = along
        rows = np.flatnonzero(~(new[:-1] & new[1:]))
        suffixes = order[rows]
        follow = np.concatenate([rank[step:], np.zeros(min(step, size), np.int32)])[suffixes].astype(np.int64)
        keys = np.sort((along[rows] << 2 * KEY_BITS) | (follow << KEY_BITS) | suffixes)
        order[rows] = keys & places
        keys >>= KEY_BITS
        new[rows[1:]] = keys[1:] != keys[:-1]
        have += step
    return order, new[:-1]


def same_strings(raw: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in suffix order, and a number for each: equal if the strings of ``LENGTH`` bytes there are."""
    order, new = suffix_order(raw)
    wanted = np.zeros(len(raw), bool)
    wanted[starts] = True
    chosen = wanted[order]
    group = np.cumsum(new)[chosen]
    return order[chosen], np.cumsum(np.diff(group, prepend=group[:1]) != 0)


class Shard:
    """Cut-out texts with a suffix array, and which of their strings occur at more than one place."""

    def __init__(self, texts: list[bytes], homes: np.ndarray, several: np.ndarray):
        lengths = np.array([len(t) for t in texts])
        self.begin = np.cumsum(lengths) - lengths
        self.raw = b"".join(texts)
        counts = lengths - LENGTH + 1
        text = np.repeat(np.arange(len(texts)), counts)
        within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.order, group = same_strings(self.raw, self.begin[text] + within)
        text = np.searchsorted(self.begin, self.order, side="right") - 1
        # One place can lie in several cut-outs, so places are compared, not cut-outs.
        place = homes[text] + (self.order - self.begin[text])
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        self.first, self.group = first, group
        self.twice = np.minimum.reduceat(place, first) != np.maximum.reduceat(place, first)
        self.twice |= np.maximum.reduceat(several[text], first)
        self.low = np.minimum.reduceat(place, first)

    def strings(self) -> np.ndarray:
        """One string of each group, in suffix order."""
        at = self.order[self.first]
        return np.lib.stride_tricks.sliding_window_view(np.frombuffer(self.raw, np.uint8), LENGTH)[at].copy().view(f"S{LENGTH}").ravel()

    def merge(self, other: Shard) -> None:
        """Mark the strings that two shards share, by binary search of one's strings among the other's."""
        mine, theirs = self.strings(), other.strings()
        at = np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)
        same = np.flatnonzero(theirs[at] == mine)
        at = at[same]
        twice = self.twice[same] | other.twice[at] | (self.low[same] != other.low[at])
        self.twice[same] = twice
        other.twice[at] = twice

    def repeated(self) -> np.ndarray:
        """Positions at which a repeated string starts."""
        return np.sort(self.order[self.twice[self.group]])


def _repeated_starts(texts: list[bytes], homes: np.ndarray, several: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each cut-out text, the runs [first, last] of positions at which a repeated string starts."""
    cuts, held = [0], 0
    for k, text in enumerate(texts):
        if held + len(text) > SHARD_BYTES:
            cuts.append(k)
            held = 0
        held += len(text)
    cuts.append(len(texts))
    shards = [Shard(texts[a:b], homes[a:b], several[a:b]) for a, b in zip(cuts, cuts[1:]) if a < b]
    for k, shard in enumerate(shards):
        for other in shards[:k]:
            shard.merge(other)
    runs: list[list[tuple[int, int]]] = []
    for shard in shards:
        at = shard.repeated()
        text = np.searchsorted(shard.begin, at, side="right") - 1
        new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(text) != 0)])) if len(at) else at
        found: list[list[tuple[int, int]]] = [[] for _ in shard.begin]
        for a, b in zip(new, np.append(new[1:], len(at))):
            found[text[a]].append((int(at[a] - shard.begin[text[a]]), int(at[b - 1] - shard.begin[text[a]])))
        runs += found
    return runs


def _repeated_anchors(texts: DataFrame, parts: int) -> DataFrame:
    """``node``, ``at`` and ``anchor`` of the anchors that occur at two places or more.

    Two places per anchor and task are enough to tell the other tasks, so a very
    common anchor stays small.
    """

    def post(batches):
        held, size = [], 0

        def flush():
            hashes, nodes, places = map(np.concatenate, zip(*held))
            order = np.lexsort((places, nodes, hashes))
            hashes, nodes, places = hashes[order].view(np.int64), nodes[order], places[order]
            # Copies of a text in several batches post the same places, which count once.
            new = np.concatenate([[True], (np.diff(hashes) != 0) | (np.diff(nodes) != 0) | (np.diff(places) != 0)])
            hashes, nodes, places = hashes[new], nodes[new], places[new]
            same = np.concatenate([[False], hashes[1:] == hashes[:-1]])
            first = np.maximum.accumulate(np.where(same, 0, np.arange(len(hashes))))
            sure = np.arange(len(hashes)) - first > 1
            part = np.where(sure, places, hashes) % parts
            order = np.argsort(part * 2 + sure, kind="stable")
            keys = (part * 2 + sure)[order]
            cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            columns = {"anchors": hashes[order], "nodes": nodes[order], "places": places[order]}
            yield {"part": keys[cuts[:-1]] // 2, "sure": (keys[cuts[:-1]] % 2).astype(bool)} | {
                name: [c[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for name, c in columns.items()
            }

        for rows in batches:
            for node, text in dict(zip(rows["node"], rows["text"])).items():
                at, hashes = anchors(text.encode())
                held.append((hashes, np.full(len(at), node), at))
                size += len(at)
            if size > HELD:
                yield from flush()
                held, size = [], 0
        if size:
            yield from flush()

    def meet(table: pa.Table) -> pa.Table:
        def joined(rows, name):
            return np.frombuffer(b"".join(rows.column(name).to_pylist()), np.int64)

        names = ("anchors", "nodes", "places")
        posted, sure = table.filter(pa.compute.invert(table.column("sure"))), table.filter(table.column("sure"))
        a, n, p = (joined(posted, name) for name in names)
        order = np.lexsort((p, n, a))
        a, n, p = a[order], n[order], p[order]
        new = np.concatenate([[True], (np.diff(a) != 0) | (np.diff(n) != 0) | (np.diff(p) != 0)])[: len(a)]
        a, n, p = a[new], n[new], p[new]
        same = a[1:] == a[:-1]
        keep = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(a) else np.zeros(0, bool)
        found = [np.concatenate([x[keep], joined(sure, name)]) for x, name in zip((a, n, p), names)]
        return pa.table(dict(zip(("anchor", "node", "at"), found)))

    schema = "part int, sure boolean, anchors binary, nodes binary, places binary"
    return by_batch(texts, post, schema).groupBy("part").applyInArrow(meet, "anchor long, node long, at long")


def deal_places(found: DataFrame, work: Workspace) -> DataFrame:
    """Add ``part``, the group that compares a place, and ``dealt``, whether other groups have places of its anchor too."""
    held = SHARD_BYTES // (4 * LENGTH)  # about half a shard each
    parts = F.lit(max(1, found.count() // held))
    common = work.keep(found.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > held))
    ways = F.ceil(F.col("n") / held)
    turn = F.when(F.col("n").isNull(), 0).otherwise(F.pmod(F.xxhash64("node", "at"), ways))
    return found.join(common, "anchor", "left").select(
        "node", "at", F.pmod(F.pmod("anchor", parts) + turn, parts).alias("part"), F.col("n").isNotNull().alias("dealt")
    )


def repeated_spans(texts: DataFrame, work: Workspace) -> DataFrame:
    """``node`` and ``spans``, sorted (start, end) pairs of repeated bytes, for each distinct text that has any.

    ``texts`` has ``node``, a hash that names the text, and ``text``.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = work.keep(_repeated_anchors(texts, max(1, size // (64 * HELD))))
    wanted = deal_places(found, work).groupBy("node").agg(F.collect_set(F.struct("at", "part", "dealt")).alias("anchors"))
    whole = texts.groupBy("node").agg(F.first("text").alias("text")).join(wanted, "node")

    def cut(batches):
        for rows in batches:
            for node, text, places in zip(rows["node"], rows["text"], rows["anchors"]):
                raw, pieces = text.encode(), {}
                for place in places:
                    begin = max(0, place["at"] - SPAN + 1)
                    piece = raw[begin : place["at"] + LENGTH]
                    pieces.setdefault((place["part"], place["dealt"], piece), []).append(begin)
                part, dealt, piece = zip(*pieces)
                yield {"part": part, "dealt": dealt, "piece": piece, "node": [node] * len(pieces), "begins": list(pieces.values())}

    def compare(table: pa.Table) -> pa.Table:
        homes: dict[bytes, list[tuple[int, int]]] = {}
        shared = set()
        for piece, node, begins, dealt in zip(*(table.column(c).to_pylist() for c in ("piece", "node", "begins", "dealt"))):
            homes.setdefault(piece, []).extend((node, begin) for begin in begins)
            if dealt:
                shared.add(piece)
        numbers = {node: k << 40 for k, node in enumerate({node for places in homes.values() for node, _ in places})}
        home = np.array([numbers[places[0][0]] + places[0][1] for places in homes.values()])
        several = np.array([len(set(places)) > 1 for places in homes.values()])
        found = _repeated_starts(list(homes), home, several)
        out = [
            (node, begin + a, begin + b + LENGTH, None)
            for runs, places in zip(found, homes.values())
            for node, begin in places
            for a, b in runs
        ]
        # Each distinct string of a dealt anchor once: with its place, or without one if it is known to be repeated.
        strings: dict[bytes, tuple] = {}
        for runs, (piece, places) in zip(found, homes.items()):
            if piece in shared:
                node, begin = places[0]
                known = {k for a, b in runs for k in range(a, b + 1)}
                for k in range(len(piece) - LENGTH + 1):
                    place = (None, None, None) if k in known else (node, begin + k, begin + k + LENGTH)
                    strings[xxhash.xxh3_128_digest(piece[k : k + LENGTH])] = place
        out += [(*place, string) for string, place in strings.items()]
        return pa.table({f.name: pa.array([row[k] for row in out], f.type) for k, f in enumerate(compared)})

    compared = pa.schema([("node", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("string", pa.binary())])
    pieces = by_batch(whole, cut, "part long, dealt boolean, piece binary, node long, begins array<long>")
    rows = pieces.groupBy("part").applyInArrow(compare, "node long, start long, end long, string binary")
    # Each group names a string once, so few rows share a name. Spans without a name only pass through.
    same = Window.partitionBy("string", F.when(F.col("string").isNull(), F.col("node")))
    place = F.struct("node", "start")
    spans = rows.select("*", F.min(place).over(same).alias("low"), F.max(place).over(same).alias("high"))
    spans = spans.filter("node is not null and (string is null or low <> high)")
    return work.keep(spans.groupBy("node").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")))


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``kept`` bytes, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte within a string of ``LENGTH`` bytes that also starts elsewhere,
    in the same or another document, is removed. Strings are judged on the
    input. Null texts count as empty; repeated rows are copies of each other.
    Equal texts are compared once, named by a 64-bit hash.
    """
    work = Workspace(docs.sparkSession, "repeats")
    body = text_or_empty(text)
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("node"))
    copies = rows.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1").select("node", F.lit(True).alias("copied"))
    found = work.keep(repeated_spans(rows.select("node", "text"), work).join(copies, "node", "full"))

    def remove(batches):
        for rows in batches:
            out = {name: [] for name in ("kept", "n_bytes", "n_removed", "n_spans")} | {"doc_id": rows["doc_id"]}
            for text, spans, copied in zip(rows["text"], rows["spans"], rows["copied"]):
                raw, kept, at, runs = text.encode(), [], 0, []
                whole = [(0, len(raw))] if copied and len(raw) >= LENGTH else []
                for start, end in whole or [(s["start"], s["end"]) for s in spans or ()]:
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(end, runs[-1][1])
                    else:
                        runs.append([start, end])
                for start, end in runs:
                    kept.append(raw[at:start])
                    at = end
                kept = b"".join([*kept, raw[at:]])
                for name, value in zip(out, (kept, len(raw), len(raw) - len(kept), len(runs))):
                    out[name].append(value)
            yield out

    return by_batch(
        rows.join(found, "node", "left"), remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut repeated strings from all documents; returns sizes and a digest of what is left of each."""
    return cut_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
