"""Token ids of a corpus as bit-packed files with random access.

File format: a Parquet dataset with one row per segment of documents, in ascending document
order. A segment stores each id in ``bits`` bits, the fewest that hold the vocabulary's
largest id, least significant bit first. Every ``BLOCK`` ids start a new block at the byte
``block_at[i]`` of ``packed``, so a reader can unpack any block alone. ``ends`` holds each
document's end among the segment's ids. ``part`` orders the writing tasks, and ``before``
counts the ids that the same task has written earlier.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassenbuch.llm import words as W
from kassenbuch.llm.tables import map_batches, release_memory, table
from kassenbuch.session import fresh_path

BLOCK = 4096
SEGMENT_IDS = 2_000_000
# Distinct pieces of text whose ids a worker remembers.
MEMORY = 200_000
# Words that the tokenizer gets as one text.
TOGETHER = 500
# Bytes of text whose pieces are looked up together.
SLICE_BYTES = 2 << 20
_WORD = re.compile(r" ?\S+")
_LETTER = W.LETTERS & (np.arange(256) >= 0x41) & (np.arange(256) < 0x80)
_MARK = np.isin(np.arange(256), list(b".,;:!?'\")"))
# The last two bytes of white space outside ASCII. Some other characters share them.
_WIDE_SPACE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A]), np.isin(
    np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]
)

FORMAT = (
    "part int, before long, bits int, n_ids long, doc_ids array<long>, ends array<long>,"
    " block_at array<long>, packed binary"
)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bytes where pieces start: every text, white space after any other character, and
    punctuation after a letter."""
    space = ~W.NOT_SPACE[data]
    starts = np.zeros(len(data) + 1, np.bool_)
    starts[1:-1] = space[1:] & ~space[:-1]
    starts[2:-1] &= ~(_WIDE_SPACE[0][data[:-2]] & _WIDE_SPACE[1][data[1:-1]])
    starts[1:-1] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


class PieceEncoder:
    """A byte-level tokenizer that encodes every distinct piece of text once.

    Special tokens that stand in a text get their own ids, as the library does by default.

    The tokenizer must never join a non-space character with white space after it, or a
    letter with one of ``.,;:!?'")`` after it, so that a text may be cut there and the ids of
    its pieces joined; nor may special tokens hold such a place. For the same reason, unknown
    words are encoded many at a time, with a line end between them.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        (self.line_end,) = self._ids(["\n"])[0]
        # Pieces seen lately, and those of the time before, which are forgotten if not seen again.
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(one.ids, "<u4") for one in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> None:
        words, others = [], []
        for piece in pieces:
            (words if _WORD.fullmatch(piece) else others).append(piece)
        # One group after the other: the library's results take far more memory than the ids.
        for at in range(0, len(words), TOGETHER):
            group = words[at : at + TOGETHER]
            (ids,) = self._ids(["\n".join(group)])
            ends = (4 * np.flatnonzero(ids == self.line_end)).tolist()
            raw = ids.tobytes()
            own = [raw[a:b] for a, b in zip([0, *(end + 4 for end in ends)], [*ends, len(raw)])]
            self.known.update(zip(group, own, strict=True))
        for at in range(0, len(others), TOGETHER):
            group = others[at : at + TOGETHER]
            self.known.update(zip(group, (ids.tobytes() for ids in self._ids(group))))

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """The ids of distinct pieces."""
        if len(self.known) > MEMORY // 2:
            self.known, self.earlier = {}, self.known
        unseen = [piece for piece in pieces if piece not in self.known]
        self.known.update((piece, self.earlier[piece]) for piece in unseen if piece in self.earlier)
        self._learn([piece for piece in unseen if piece not in self.earlier])
        return [self.known[piece] for piece in pieces]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Runs of texts ``(first, last, ids, ends)``; text i has ``ids[ends[i]:ends[i + 1]]``."""
        for first, last, data, offsets in W.text_slices(column, SLICE_BYTES):
            starts = piece_starts(data, offsets)
            cuts = np.append(starts, len(data)).astype(np.int32)
            pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
            found = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
            ends = np.cumsum([0, *map(len, found)]) // 4
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(found), np.int32))
            lists = lists.take(pieces.indices)
            ends = lists.offsets.to_numpy()[np.searchsorted(starts, offsets)]
            yield first, last, lists.values.to_numpy().view("<u4"), ends


_ENCODERS: dict[int, PieceEncoder] = {}


def _encoder(definition: str) -> PieceEncoder:
    """The worker's encoder, kept between tasks."""
    key = hash(definition)
    if key not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS.clear()
        _ENCODERS[key] = PieceEncoder(definition)
    return _ENCODERS[key]


def pack_bits(ids: np.ndarray, bits: int) -> tuple[bytes, list[int]]:
    """Ids in fixed width, and the byte at which each block begins."""
    if bits == 16:  # whole bytes need no shifting of bits
        packed, size = ids.astype("<u2").tobytes(), 2 * BLOCK
        return packed, list(range(0, len(packed), size))
    parts, starts, at = [], [], 0
    for i in range(0, len(ids), BLOCK):
        flags = np.unpackbits(ids[i : i + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
        parts.append(np.packbits(flags[:, :bits], bitorder="little").tobytes())
        starts.append(at)
        at += len(parts[-1])
    return b"".join(parts), starts


def unpack_bits(packed: bytes, bits: int, n_ids: int, block_at: list[int], first: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``end`` of a segment; only the blocks that hold them are unpacked."""
    end = n_ids if end is None else min(end, n_ids)
    if first >= end:
        return np.zeros(0, "<u4")
    if bits == 16:
        return np.frombuffer(packed, "<u2", end - first, 2 * first).astype("<u4")
    parts = []
    for block in range(first // BLOCK, -(-end // BLOCK)):
        size = min(BLOCK, n_ids - block * BLOCK)
        raw = np.frombuffer(packed, np.uint8, -(-size * bits // 8), block_at[block])
        flags = np.zeros((size, 32), np.uint8)
        flags[:, :bits] = np.unpackbits(raw, count=size * bits, bitorder="little").reshape(size, bits)
        parts.append(np.packbits(flags, axis=1, bitorder="little").view("<u4").ravel())
    skipped = first // BLOCK * BLOCK
    return np.concatenate(parts)[first - skipped : end - skipped]


def default_tokenizer() -> str:
    """The tokenizer file of the corpus, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_token_ids(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs (doc_id, text)``; a null text has no ids.

    ``tokenizer_file`` is read on the driver and must define a byte-level tokenizer.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for first, last, ids, ends in encoder.encode(batch.column("text")):
                lists = pa.ListArray.from_arrays(ends, ids.view(np.int32))
                yield pa.record_batch({"doc_id": batch.column("doc_id")[first:last], "ids": lists})
        release_memory()

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def write_token_ids(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Write the ids of all ``docs (doc_id, text)``, each text followed by ``end_id``.

    Documents are ordered by id, null first; rows that share an id by a hash of their text. A
    null text counts as empty. ``tokenizer_file`` is read on the driver and must define a
    byte-level tokenizer; ``path`` must not exist.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    largest = Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True) - 1
    bits = max(1, max(largest, end_id).bit_length())
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, doc_ends, parts, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            packed, starts = pack_bits(ids, bits)
            row = {
                "part": part,
                "before": before,
                "bits": bits,
                "n_ids": len(ids),
                "doc_ids": doc_ids,
                "ends": doc_ends,
                "block_at": starts,
                "packed": packed,
            }
            return pa.RecordBatch.from_pylist([row], SCHEMA)

        for batch in batches:
            for first, last, ids, ends in encoder.encode(batch.column("text")):
                doc_ids += batch.column("doc_id")[first:last].to_pylist()
                parts.append(np.insert(ids, ends[1:], np.uint32(end_id)))
                doc_ends += (size + ends[1:] + np.arange(1, len(ends))).tolist()
                size += len(parts[-1])
                if size >= SEGMENT_IDS:
                    yield segment()
                    before += size
                    doc_ids, doc_ends, parts, size = [], [], [], 0
        if parts:
            yield segment()

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("_tie"))
    rows = rows.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie")
    rows.select("doc_id", "text").mapInArrow(write, FORMAT).write.option("compression", "zstd").parquet(path)


SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("before", pa.int64()),
        ("bits", pa.int32()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("block_at", pa.list_(pa.int64())),
        ("packed", pa.binary()),
    ]
)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Segments of a written corpus with ``start``, the number of ids before each."""
    segments = spark.read.parquet(path)
    # One row per writing task.
    sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return segments.join(sizes.select("part", earlier.alias("_earlier")), "part").select(
        *segments.columns, (F.col("_earlier") + F.col("before")).alias("start")
    )


def document_checksums(segments: DataFrame) -> DataFrame:
    """Per document its place among all ids, its number of ids and their CRC-32."""

    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        out: dict[str, list] = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
        for i in range(batch.num_rows):
            row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
            ids = unpack_bits(row["packed"], row["bits"], row["n_ids"], row["block_at"])
            first = 0
            for doc_id, end in zip(row["doc_ids"], row["ends"]):
                out["doc_id"].append(doc_id)
                out["start"].append(row["start"] + first)
                out["n_tokens"].append(end - first)
                out["ids_crc32"].append(zlib.crc32(ids[first:end]))
                first = end
        return pa.record_batch({c: pa.array(v, pa.int64()) for c, v in out.items()})

    return map_batches(segments, check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark, sf_dir: str) -> DataFrame:
    """Place and checksum of every document in the corpus's token files."""
    path = fresh_path(spark, "token-ids")
    write_token_ids(table(spark, sf_dir, "documents"), default_tokenizer(), path)
    return document_checksums(read_token_ids(spark, path))
