"""Tokenised corpora as compact files: whole texts to ids, ids to coded blocks, and back."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveylab.llm.idcoder import Entries, checksum, decode_blocks, encode_blocks
from surveylab.llm.tables import Workspace, by_batch, documents, text_or_empty

END_ID = 1
BLOCK_IDS = 4096
BLOCKS_AT_ONCE = 512
WORDS_HELD = 300_000

#: One row per block. The lists hold, for each document with ids in the block: its id, its number and its first id's
#: position within the shard, how many of its ids the block has, and whether these are all.
FILE_SCHEMA = (
    "shard int, block int, n_ids int, checksum long, vocabulary int, payload binary, "
    "doc_id array<long>, doc array<long>, start array<long>, ids array<int>, whole array<boolean>"
)
FILE_COLUMNS = [column.split()[0] for column in FILE_SCHEMA.split(", ")]
PIECE_COLUMNS = {
    "shard": "shard int", "doc": "doc long", "block": "block int", "doc_id": "doc_id long", "start": "start long",
    "n_tokens": "n_tokens long", "crc": "crc long", "ids": "ids binary",
}


class WordTokenizer:
    """Ids of texts from a tokenizer file whose tokens never span white space; repeated words are looked up."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.known: dict[bytes, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        words = text.encode().split()
        new = [w for w in set(words) if w not in self.known]
        if new:
            if len(self.known) + len(new) > WORDS_HELD:
                self.known, new = {}, list(set(words))
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        """Encode words as lines of one text and split the ids by where their tokens start."""
        lines = [word.decode() for word in words]
        ends = np.cumsum([len(line) + 1 for line in lines])
        found = self.tokenizer.encode("\n".join(lines), add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        starts = np.array([start for start, _ in found.offsets], np.int64)
        cuts = [0, *np.searchsorted(starts, ends).tolist()]
        for word, begin, end in zip(words, cuts, cuts[1:]):
            self.known[word] = ids[begin:end].tobytes()


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a Python worker, which so keeps the words of its earlier tasks."""
    return WordTokenizer(path)


def _blocks_of(rows: Iterator[tuple[int, bytes]], vocabulary: int, shard: int) -> Iterator[dict]:
    """Group a shard's documents into coded blocks, holding the ids of ``BLOCKS_AT_ONCE`` blocks at a time."""
    entries = Entries(vocabulary)
    end = np.array([END_ID], "<u4").tobytes()
    most = BLOCK_IDS * BLOCKS_AT_ONCE
    held: list[bytes] = []
    docs: list[tuple[int, int, int, int, int, int]] = []  # id, number, start, length; first and last position held
    coded = blocks = 0  # of the shard so far

    def code() -> dict:
        nonlocal coded, blocks
        ids = np.frombuffer(b"".join(held), "<u4").astype(np.int32)
        length = max(256, min(BLOCK_IDS, -(-len(ids) // BLOCKS_AT_ONCE)))
        parts = [ids[i : i + length] for i in range(0, len(ids), length)]
        out, first = {name: [] for name in FILE_COLUMNS}, 0
        for part, payload in zip(parts, encode_blocks(parts, entries)):
            low, high, inside = coded, coded + len(part), []
            while first < len(docs) and docs[first][4] < high:
                doc_id, doc, start, n, begin, stop = docs[first]
                here = min(stop, high) - max(begin, low)
                inside.append((doc_id, doc, start, here, here == n))
                if stop > high:
                    break
                first += 1
            row = (shard, blocks, len(part), checksum(part), vocabulary, payload, *map(list, zip(*inside)))
            for name, value in zip(FILE_COLUMNS, row):
                out[name].append(value)
            coded, blocks = high, blocks + 1
        held.clear()
        docs.clear()
        return out

    at = 0
    for doc, (doc_id, ids) in enumerate(rows):
        ids += end
        start, n = at, len(ids) // 4
        while at < start + n:
            take = min(start + n - at, coded + most - at)
            held.append(ids[4 * (at - start) : 4 * (at - start + take)])
            docs.append((doc_id, doc, start, n, at, at + take))
            at += take
            if at == coded + most:
                yield code()
    if held:
        yield code()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all documents in ascending order of ``key``; each text ends with the id ``END_ID``.

    Null keys come first, equal keys go by the hash of their text. Null texts
    have the end id alone. Each range of keys is a shard of its own, so no task
    sees more than a range.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    kinds = to_arrow_schema(_parse_datatype_string(FILE_SCHEMA))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        rows = ((k, words.ids(t.as_py())) for b in batches for k, t in zip(b.column(0).to_pylist(), b.column(1)))
        for out in _blocks_of(rows, words.vocabulary, TaskContext.get().partitionId()):
            for i in range(0, len(out["shard"]), 256):
                arrays = [pa.array(out[f.name][i : i + 256], type=f.type) for f in kinds]
                yield pa.RecordBatch.from_arrays(arrays, schema=kinds)

    rows = docs.select(F.col(key).cast("long").alias("key"), text_or_empty(text).alias("text"))
    order = ("key", F.xxhash64("text"))
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Decode token files: per document its ``start`` among all ids, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``ids`` are little-endian 32-bit integers, left out unless ``with_ids``. A
    document that spans blocks is put together from its pieces; only these
    pieces are shuffled as ids. A block that doesn't match its checksum raises
    an error.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)

    def decode(batches):
        for batch in batches:
            for i in range(0, len(batch["shard"]), BLOCKS_AT_ONCE):
                rows = {name: column[i : i + BLOCKS_AT_ONCE] for name, column in batch.items()}
                parts = decode_blocks(rows["payload"], rows["n_ids"], Entries(rows["vocabulary"][0]))
                yield _pieces(rows, parts, with_ids)

    pieces = by_batch(files, decode, ", ".join(PIECE_COLUMNS.values()))
    joined = F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "ids"))), lambda p: F.hex(p["ids"])), ""))
    docs = pieces.groupBy("shard", "doc").agg(
        F.first("doc_id").alias("doc_id"), F.first("start").alias("start"), F.sum("n_tokens").alias("n_tokens"),
        F.max("crc").alias("crc"), joined.alias("ids"),
    )
    sizes = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return docs.join(offsets, "shard").select(
        "doc_id",
        (F.col("offset") + F.col("start")).alias("start"),
        "n_tokens",
        F.coalesce("crc", F.crc32("ids")).alias("ids_crc32"),
        *(["ids"] if with_ids else []),
    )


def _pieces(rows: dict, parts: list[np.ndarray], with_ids: bool) -> dict:
    """Cut decoded blocks into the parts of their documents."""
    out = {name: [] for name in PIECE_COLUMNS}
    for k, part in enumerate(parts):
        if checksum(part) != rows["checksum"][k]:
            raise ValueError(f"block {rows['block'][k]} of shard {rows['shard'][k]} is damaged")
        at = 0
        for doc_id, doc, start, n, whole in zip(*(rows[name][k] for name in FILE_COLUMNS[6:])):
            piece = part[at : at + n]
            at += n
            ids = piece.astype("<u4").tobytes() if with_ids or not whole else b""
            values = (rows["shard"][k], doc, rows["block"][k], doc_id, start, n, checksum(piece) if whole else None, ids)
            for name, value in zip(PIECE_COLUMNS, values):
                out[name].append(value)
    return out


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the documents' ids to token files, read these back and return each document's place and checksum."""
    work = Workspace(docs.sparkSession, "token_files")
    path = f"{work.folder}/ids"
    write_token_files(docs, path, tokenizer)
    return read_token_files(docs.sparkSession, path, with_ids=False)


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back: start, length and checksum of each document's ids."""
    return token_digests(documents(spark, folder), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
