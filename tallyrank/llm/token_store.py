"""Token ids in files with direct access to any token.

Each id is split into 8-bit chunks. Level 0 of a file holds the lowest chunk of all
ids; a continuation bitmap marks the ids that go on, and level 1 holds the next chunk
of those only, and so on. A rank directory over each bitmap gives an id's place on
the next level, so any token is read from a few bytes without decoding the others.

File layout, little-endian: the magic ``TDAC``, uint32 levels, uint64 tokens, uint64
documents; then int64 doc ids, uint8 flags (1: the id is null) and uint64 ends of the
documents; then for each level uint64 length, the chunks, the bitmap (one bit a chunk,
lowest first, padded to 64 bits) and uint32 ranks, one before each 64 bits.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.operators.layout import scratch_path, write_table

MAGIC = b"TDAC"
END_OF_DOCUMENT = 2

#: White space as Unicode defines it, which the tokenizers' pre-splitting follows.
_SPACE = [chr(c) for c in (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
_SHORT_SPACE = np.isin(np.arange(256), [ord(c) for c in _SPACE if c.isascii()])
_WIDE_SPACE = {n: [int.from_bytes(b) for c in _SPACE if len(b := c.encode()) == n] for n in (2, 3)}
_WIDE_START = np.isin(np.arange(256), [c.encode()[0] for c in _SPACE if not c.isascii()])


def _is_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte of a UTF-8 text belongs to white space."""
    space = _SHORT_SPACE[data]
    starts = np.flatnonzero(_WIDE_START[data])
    for n, codes in _WIDE_SPACE.items():
        starts = starts[starts <= len(data) - n]
        code = np.zeros(len(starts), dtype=np.int64)
        for i in range(n):
            code = code << 8 | data[starts + i]
        found = starts[np.isin(code, codes)]
        for i in range(n):
            space[found + i] = True
    return space


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.LargeBinaryArray:
    """The parts of ``data`` that end at these bytes."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _parts(array: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array without nulls, and the places where its values begin and end in them."""
    _, offsets, data = array.buffers()
    places = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1] if len(array) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8)[places[0] : places[-1]], places - places[0]


class Encoder:
    """Encodes whole texts piece by piece and remembers frequent pieces, up to ``remember`` of them.

    A piece is a word with the white space before it, or the white space at the end of a text. No token
    spans the end of a word and the white space after it where a tokenizer splits at the start of white
    space, as byte-level BPE does. Each different piece is encoded once for all texts given together.
    """

    def __init__(self, path: str, remember: int = 400_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.remember = Tokenizer.from_file(path), remember
        self.known = self.known_ids = pa.array([], pa.large_binary())
        # Each character of a byte-level token stands for one byte.
        self.bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])

    def _encode(self, pieces: pa.LargeBinaryArray, together: int = 1 << 14) -> pa.LargeBinaryArray:
        """The ids of pieces that start with white space and end with a word. They are encoded as one text, which is faster, and cut apart by their bytes."""
        data, places = _parts(pieces)
        ids, ends, before = [], [], 0
        for i in range(0, len(pieces), together):
            cuts = places[i : i + together + 1]
            own = np.array(self.tokenizer.encode_batch_fast([data[cuts[0] : cuts[-1]].tobytes().decode()], add_special_tokens=False)[0].ids, dtype="<u4")
            ids.append(own)
            ends.append(before + np.searchsorted(np.cumsum(self.bytes[own]), cuts[1:] - cuts[0]) + 1)
            before += len(own)
        return _binary(np.concatenate(ids), 4 * np.concatenate(ends)) if ids else pieces

    def _encode_alone(self, pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        found = self.tokenizer.encode_batch_fast(pieces.cast(pa.large_string()).to_pylist(), add_special_tokens=False)
        return pa.array([np.array(e.ids, dtype="<u4").tobytes() for e in found], pa.large_binary())

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        data, places = _parts(pc.fill_null(texts, "").cast(pa.large_binary()))
        space = _is_space(data)
        starts = np.zeros(len(data) + 1, dtype=bool)
        starts[1:-1] = space[1:] & ~space[:-1]
        starts[places] = True
        cuts = np.flatnonzero(starts)
        pieces = _binary(data, cuts[1:]).dictionary_encode()
        own = pieces.dictionary
        place = pc.index_in(own, value_set=self.known)
        fresh = own.filter(place.is_null())
        chars, ends = _parts(fresh)
        blank = _is_space(chars)
        joins = pa.array(blank[ends[:-1]] & ~blank[ends[1:] - 1])
        joined, alone = fresh.filter(joins), fresh.filter(pc.invert(joins))
        known = pa.concat_arrays([self.known, joined, alone])
        ids = pa.concat_arrays([self.known_ids, self._encode(joined), self._encode_alone(alone)])
        tokens, ends = _parts(ids.take(pc.index_in(own, value_set=known).take(pieces.indices)))
        if len(self.known) < self.remember:
            self.known, self.known_ids = known[: self.remember], ids[: self.remember]
        # The texts' own places among the pieces give their places among the ids.
        return np.split(tokens.view("<u4"), ends[np.searchsorted(cuts, places[1:-1])] // 4) if len(texts) else []


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """One encoder for each Python worker, so that later tasks know the frequent pieces."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def pack(ids: np.ndarray, doc_ids: list[int | None], ends: np.ndarray) -> bytes:
    """The bytes of one file."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(np.concatenate([more, np.zeros(-len(more) % 64, bool)]), bitorder="little")
        ones = np.bitwise_count(bits.view("<u8")).astype(np.uint32)
        levels.append(struct.pack("<Q", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes() + bits.tobytes() + (np.cumsum(ones, dtype=np.uint32) - ones).tobytes())
        if not more.any():
            break
        rest = rest[more] >> 8
    head = MAGIC + struct.pack("<IQQ", len(levels), len(ids), len(doc_ids))
    keys = np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes() + np.array([d is None for d in doc_ids], np.uint8).tobytes()
    return head + keys + np.asarray(ends, dtype="<u8").tobytes() + b"".join(levels)


class TokenFile:
    """Reads a packed file: ``file[i]`` is one token, ``file.tokens(a, b)`` a range, ``file.document(k)`` a document."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token file")
        count, self.n, docs = struct.unpack_from("<IQQ", data, 4)
        at = 24
        self.doc_ids = np.frombuffer(data, "<i8", docs, at)
        self.null_ids = np.frombuffer(data, np.uint8, docs, at + 8 * docs).astype(bool)
        self.ends = np.frombuffer(data, "<u8", docs, at + 9 * docs).astype(np.int64)
        at += 17 * docs
        self.levels = []
        for _ in range(count):
            (n,) = struct.unpack_from("<Q", data, at)
            blocks = -(-n // 64)
            chunks, bits = np.frombuffer(data, np.uint8, n, at + 8), np.frombuffer(data, "<u8", blocks, at + 8 + n)
            self.levels.append((chunks, bits, np.frombuffer(data, "<u4", blocks, at + 8 + n + 8 * blocks)))
            at += 8 + n + 12 * blocks

    def _rank(self, level: int, i: int) -> int:
        """Ids before place i of a level that go on to the next one."""
        _, bits, ranks = self.levels[level]
        if i // 64 == len(bits):
            return int(ranks[-1]) + int(bits[-1]).bit_count() if len(bits) else 0
        return int(ranks[i // 64]) + (int(bits[i // 64]) & ((1 << i % 64) - 1)).bit_count()

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        value, shift = 0, 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[i]) << shift
            if not int(bits[i // 64]) >> i % 64 & 1:
                break
            i, shift = self._rank(level, i), shift + 8
        return value

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Tokens start to end - 1; reads only their own chunks on each level."""
        out, place, shift = np.zeros(end - start, dtype="<u4"), None, 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            own = chunks[start:end].astype(np.uint32) << np.uint32(shift)
            if place is None:
                out |= own
            else:
                out[place] |= own
            first = start // 64
            more = np.unpackbits(bits[first : -(-end // 64)].view(np.uint8), bitorder="little")[start - 64 * first :][: end - start].astype(bool)
            if not more.any():
                break
            place = np.flatnonzero(more) if place is None else place[more]
            start, end, shift = self._rank(level, start), self._rank(level, end), shift + 8
        return out

    def document(self, k: int) -> np.ndarray:
        return self.tokens(int(self.ends[k - 1]) if k else 0, int(self.ends[k]))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI or plain path, and the path in it."""
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


MANIFEST = "part int, seq int, path string, n_docs long, n_tokens long"


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, file_tokens: int = 1 << 23) -> DataFrame:
    """Encodes (doc_id, text), ends each document with id 2 and writes token files to ``folder``.

    Files follow each other in ascending doc_id order, null first; equal ids stand in the
    order of their texts. A null or empty text gives the end id alone. Returns the manifest,
    one row a file, with ``start``: the tokens before it. A task that runs again writes files
    of other names, and the manifest, stored beside them, lists those of the run that ended well.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encode, (store, path) = TaskContext.get().partitionId(), encoder(tokenizer), open_folder(folder)
        store.create_dir(path, recursive=True)
        ids: list[np.ndarray] = []
        keys: list[int | None] = []
        seq = held = 0

        def flush() -> pa.RecordBatch:
            nonlocal ids, keys, seq, held
            ends = np.cumsum([len(x) for x in ids])
            name = f"tokens-{part:06d}-{seq:04d}-{uuid.uuid4().hex}.dac"
            with store.open_output_stream(f"{path}/{name}") as out:
                out.write(pack(np.concatenate(ids), keys, ends))
            row = pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "seq": pa.array([seq], pa.int32()), "path": [name], "n_docs": [len(keys)], "n_tokens": [held]})
            ids, keys, seq, held = [], [], seq + 1, 0
            return row

        end = np.array([END_OF_DOCUMENT], dtype=np.uint32)
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                piece = batch.slice(at, 2048)
                for key, own in zip(piece.column(0).to_pylist(), encode(piece.column(1))):
                    ids.append(np.concatenate([own, end]))
                    keys.append(key)
                    held += len(own) + 1
                    if held >= file_tokens:
                        yield flush()
        if keys:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = write_table(ordered.mapInArrow(write, MANIFEST), f"{folder}/manifest")
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_digests(manifest: DataFrame, folder: str) -> DataFrame:
    """Reads every document back: doc_id, start, n_tokens and the crc32 of its ids as little-endian uint32."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_stream(f"{base}/{row['path']}") as source:
                    file = TokenFile(source.read())
                starts = np.concatenate([[0], file.ends[:-1]])
                sums = [zlib.crc32(file.document(k).tobytes()) for k in range(len(file.ends))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, mask=file.null_ids), pa.array(starts + row["start"]), pa.array(file.ends - starts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = max(1, manifest.count())
    return manifest.select("path", "start").repartition(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_digests(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Writes the token files of ``docs`` to a new folder under the checkpoint folder and reads them back."""
    folder = scratch_path(spark, "tokens")
    return read_digests(write_tokens(docs, folder, tokenizer), folder)
