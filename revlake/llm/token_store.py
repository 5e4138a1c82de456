"""Token ids in binary shards, with a minimal perfect hash index by document key.

A shard is one file: the ids of its documents in ascending key order, each
document closed by the end id, then a directory with each document's key and
number of ids. The ids need 16 bits each for vocabularies up to 65,536 tokens.
The index gives the place of a document in constant time: a key's bucket holds
a displacement table that sends each of its keys to a slot of its own; the slot
holds a fingerprint of the key and the places of its documents. Only the bytes at
these places are read, so the tasks open the shards themselves, through Arrow's file
systems (local and shared folders, HDFS, S3, Google Cloud Storage).
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm import perfect_hash
from revlake.llm.storage import stored
from revlake.llm.tokens import share_tokenizer, shared_encoder, slices
from revlake.session import new_work_dir

KEYS_PER_BUCKET = 20_000
# Text that goes into one shard; only a longer text makes a larger one.
SHARD_BYTES = 64 << 20
_ENTRY = np.dtype([("key", "<i8"), ("null", "<i8"), ("size", "<i8")])
_PLACES = "shard int, offset long, doc_id long, n_tokens long"
# What can be read of a document's ids, given as little-endian bytes, 32 bits each.
_READERS = {"ids": ("binary", bytes), "ids_crc32": ("long", zlib.crc32)}
# Most ids read at once, but for a longer document.
_MOST_IDS = 1 << 21
# Documents of one key that follow each other in a shard: the place of the first one's ids,
# its row in the directory, and how many they are.
_RUN = ["shard", "offset", "row", "documents"]
_INDEX = ("bucket long, seeds binary, fingerprints binary, firsts binary, "
          "shards binary, offsets binary, rows binary, documents binary")


@dataclass(frozen=True)
class TokenStore:
    """Where a store lies, the bytes of an id, and the shards' names, with `{}` for the number."""

    path: str
    id_bytes: int
    names: str = ""

    @property
    def shards(self) -> str:
        return f"{self.path}/shards"

    @property
    def index(self) -> str:
        return f"{self.path}/index"


def write_store(docs: DataFrame, tokenizer_path: str, shard_bytes: int = SHARD_BYTES) -> TokenStore:
    """Encode every text, write the shards and index them.

    Null texts are empty. Documents without a key come first and are found under
    the null key; documents that share a key follow each other, ordered by a hash of the text.
    """
    spark = docs.sparkSession
    tokenizer = share_tokenizer(spark, tokenizer_path)
    id_bytes = shared_encoder(tokenizer).dtype.itemsize
    path = new_work_dir(spark, "tokens")

    def run(batches):
        encoder, entries = shared_encoder(tokenizer), []
        for batch in slices(batches):
            ids, ends = encoder.encode(batch.column("text"))
            starts = np.concatenate([[0], ends[:-1]])
            keys = batch.column("doc_id")
            entry = np.zeros(len(batch), _ENTRY)
            entry["key"], entry["null"] = keys.fill_null(0).to_numpy(), keys.is_null().to_numpy(False)
            entry["size"] = ends - starts
            entries.append(entry)
            # The writer's row separator is the end id.
            yield pa.record_batch([[ids[a:e - 1].tobytes() for a, e in zip(starts, ends)]], ["ids"])
        if entries:
            table = np.concatenate(entries).tobytes()
            size = np.int64(len(table)).tobytes()
            yield pa.record_batch([[table + size]], ["ids"])

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = (docs.select("doc_id", "text").withColumn("tie", F.xxhash64("text"))
               .repartitionByRange(size // shard_bytes + 1, "doc_id", "tie").sortWithinPartitions("doc_id", "tie"))
    (ordered.select("doc_id", "text").mapInArrow(run, "ids binary")
     .select(F.col("ids").cast("string").alias("value"))
     .write.option("lineSep", "\0" * id_bytes).option("maxRecordsPerFile", 0)
     .text(f"{path}/shards"))
    first = _files(spark, TokenStore(path, id_bytes)).select("path").first()
    store = TokenStore(path, id_bytes, re.sub(r"part-\d+-", "part-{:05d}-", first["path"]) if first else "")
    _write_index(spark, store)
    return store


def _files(spark: SparkSession, store: TokenStore) -> DataFrame:
    """`path` and `shard` of each file with documents; what the files hold is not read."""
    files = spark.read.format("binaryFile").load(store.shards).where("length > 0")
    return files.select("path", F.regexp_extract("path", r"part-(\d+)-[^/]*$", 1).cast("int").alias("shard"))


class _Shard:
    """One shard, of which only the asked parts are read."""

    def __init__(self, path: str, id_bytes: int):
        from pyarrow.fs import FileSystem

        system, inner = FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
        self._file, self._id_bytes = system.open_input_file(inner), id_bytes
        end = self._file.size() - id_bytes - 8
        size = int(np.frombuffer(self._file.read_at(8, end), "<i8")[0])
        self._directory, self.documents = end - size, size // _ENTRY.itemsize

    def entries(self, row: int, count: int) -> np.ndarray:
        place = self._directory + row * _ENTRY.itemsize
        return np.frombuffer(self._file.read_at(count * _ENTRY.itemsize, place), _ENTRY)

    def ids(self, start: int, count: int) -> np.ndarray:
        wide = self._file.read_at(count * self._id_bytes, start * self._id_bytes)
        return np.frombuffer(wide, f"<u{self._id_bytes}").astype("<u4")

    def read(self, number: int, offset: int, row: int, count: int, read: str | None):
        """Record batches of the documents from a row on, whose ids begin at the offset."""
        table = self.entries(row, count)
        ends = offset + np.cumsum(table["size"])
        starts, at = ends - table["size"], 0
        while at < count:
            stop = max(at + 1, int(np.searchsorted(ends, starts[at] + _MOST_IDS, "right")))
            part = slice(at, stop)
            columns = [pa.array(np.full(stop - at, number), pa.int32()), starts[part],
                       pa.array(table["key"][part], mask=table["null"][part] == 1), table["size"][part]]
            if read:
                ids, kind = self.ids(starts[at], ends[stop - 1] - starts[at]), _READERS[read]
                columns.append([kind[1](cell) for cell in np.split(ids, ends[at:stop - 1] - starts[at])])
            yield pa.record_batch(columns, _names(read))
            at = stop


def _schema(read: str | None) -> str:
    return f"{_PLACES}, {read} {_READERS[read][0]}" if read else _PLACES


def _names(read: str | None) -> list[str]:
    return [column.split()[0] for column in _schema(read).split(", ")]


def read_documents(spark: SparkSession, store: TokenStore, read: str | None = "ids") -> DataFrame:
    """All documents of the shards: `shard`, `offset` of the first id there, `doc_id`,
    `n_tokens`, and `ids` (little-endian, 32 bits each), or `ids_crc32`, or neither."""
    id_bytes = store.id_bytes

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard = _Shard(row["path"], id_bytes)
                yield from shard.read(row["shard"], 0, 0, shard.documents, read)

    return _files(spark, store).mapInArrow(run, _schema(read))


def read_sizes(spark: SparkSession, store: TokenStore) -> DataFrame:
    """The number of ids in each shard: `shard`, `size`."""
    return spark.read.parquet(f"{store.path}/sizes")


def _digest():
    """A 64-bit hash that tells all keys of type long apart."""
    return F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.when(F.col("doc_id").isNull(), 1))


def _runs(spark: SparkSession, store: TokenStore) -> DataFrame:
    """The runs of equal keys in each shard, read from the directories."""
    id_bytes = store.id_bytes

    def run(batches):
        for batch in batches:
            for file in batch.to_pylist():
                shard = _Shard(file["path"], id_bytes)
                table = shard.entries(0, shard.documents)
                heads = np.flatnonzero(np.append(True, table[["key", "null"]][1:] != table[["key", "null"]][:-1]))
                offsets, first = np.cumsum(table["size"]) - table["size"], table[heads]
                yield pa.record_batch([
                    pa.array(np.full(len(heads), file["shard"]), pa.int32()), offsets[heads], heads,
                    np.diff(heads, append=len(table)), np.add.reduceat(table["size"], heads),
                    pa.array(first["key"], mask=first["null"] == 1)], [*_RUN, "size", "doc_id"])

    return _files(spark, store).mapInArrow(
        run, "shard int, offset long, row long, documents long, size long, doc_id long")


def _write_index(spark: SparkSession, store: TokenStore) -> None:
    runs = stored(_runs(spark, store), "token-places")
    runs.groupBy("shard").agg(F.sum("size").alias("size")).write.parquet(f"{store.path}/sizes")
    buckets = max(1, runs.count() // KEYS_PER_BUCKET)
    spark.createDataFrame([(buckets,)], "buckets long").write.parquet(f"{store.path}/layout")
    keyed = runs.select(*_RUN, _digest().alias("digest")).withColumn("bucket", F.pmod("digest", F.lit(buckets)))
    keyed.groupBy("bucket").applyInArrow(_index_bucket, _INDEX).write.parquet(store.index)


def _index_bucket(table: pa.Table) -> pa.Table:
    table = table.sort_by([("digest", "ascending"), ("shard", "ascending")])
    digests, firsts = np.unique(table["digest"].to_numpy(), return_index=True)
    seeds, slot = perfect_hash.build(digests)
    by_slot = np.argsort(slot)
    counts = np.diff(np.append(firsts, len(table)))[by_slot]
    rows = np.arange(len(table)) + np.repeat(
        firsts[by_slot] - np.cumsum(counts) + counts, counts)
    columns = [seeds, _fingerprint(digests[by_slot]), np.concatenate([[0], np.cumsum(counts)]),
               *[table[name].to_numpy()[rows] for name in _RUN]]
    kinds = ["<u4", "<u2", "<i8", "<i4", "<i8", "<i8", "<i8"]
    cells = [[c.astype(k).tobytes()] for c, k in zip(columns, kinds)]
    return pa.table([table["bucket"][:1], *cells], [c.split()[0] for c in _INDEX.split(", ")])


def _fingerprint(digests: np.ndarray) -> np.ndarray:
    return (perfect_hash.mix(digests, 0xF1) >> np.uint64(48)).astype("<u2")


def locate(spark: SparkSession, store: TokenStore, keys: DataFrame) -> DataFrame:
    """Where the documents of the keys (`doc_id`, repeats count once) lie: one row per shard
    that holds some, with the first one's `offset` and directory `row` and how many follow.

    A key that was never stored gives no row, but for one in 65,536 whose fingerprint agrees
    by chance; compare the key of the document found where that matters.
    """
    buckets = spark.read.parquet(f"{store.path}/layout").first()["buckets"]
    asked = (keys.select("doc_id").distinct().withColumn("digest", _digest())
             .withColumn("bucket", F.pmod("digest", F.lit(buckets))))
    index = spark.read.schema(_INDEX).parquet(store.index)
    return asked.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(
        _look_up, "doc_id long, shard int, offset long, row long, documents long")


def _look_up(keys: pa.Table, index: pa.Table) -> pa.Table:
    names, kinds = ["doc_id", *_RUN], [pa.int64(), pa.int32(), *[pa.int64()] * 3]
    if not len(keys) or not len(index):
        return pa.table([pa.array([], kind) for kind in kinds], names)
    cell = lambda name, kind: np.frombuffer(index[name][0].as_py(), kind)
    seeds, firsts = cell("seeds", "<u4"), cell("firsts", "<i8")
    digests = keys["digest"].to_numpy()
    slot = perfect_hash.find(digests, seeds, len(firsts) - 1)
    found = np.flatnonzero(cell("fingerprints", "<u2")[slot] == _fingerprint(digests))
    counts = (firsts[slot + 1] - firsts[slot])[found]
    rows = np.arange(counts.sum()) + np.repeat(firsts[slot[found]] - np.cumsum(counts) + counts, counts)
    places = [cell(name, kind)[rows] for name, kind in
              [("shards", "<i4"), ("offsets", "<i8"), ("rows", "<i8"), ("documents", "<i8")]]
    return pa.table([keys["doc_id"].combine_chunks().take(pa.array(np.repeat(found, counts))), *places], names)


def fetch(spark: SparkSession, store: TokenStore, keys: DataFrame,
          read: str | None = "ids") -> DataFrame:
    """The documents of the keys, found through the index: `shard`, `offset`, `doc_id`,
    `n_tokens`, and what `read_documents` reads of the ids. Only these documents' bytes are
    read. A checksum is computed there, which keeps the ids from moving between machines."""
    names, id_bytes = store.names, store.id_bytes

    def run(batches):
        number, shard = None, None
        for batch in batches:
            for place in batch.to_pylist():
                if place["shard"] != number:
                    number = place["shard"]
                    shard = _Shard(names.format(number), id_bytes)
                for found in shard.read(number, place["offset"], place["row"], place["documents"], read):
                    # Another key may share the fingerprint of one that was never stored.
                    if found.column("doc_id")[0].as_py() == place["doc_id"]:
                        yield found

    # A fixed number of tasks: a place is small, but its document may not be.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = locate(spark, store, keys).repartition(tasks, "shard").sortWithinPartitions("shard", "offset")
    return places.mapInArrow(run, _schema(read))
