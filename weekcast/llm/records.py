"""Token ids as length-delimited binary records with a separate offset index.

A record is: payload length (8 bytes), masked checksum of those 8 bytes (4),
payload, masked checksum of the payload (4); numbers are little-endian and the
checksum is CRC-32C, rotated and offset.  The payload is the document's ids in
as few bytes per id as the vocabulary needs.  The index is a Parquet table with
each record's file and offset, so that readers can fetch records in any order.
"""

from __future__ import annotations

import functools
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder, ship_library
from .common import ChunkTable, read_table, text_batches

#: Reversed Castagnoli polynomial, and the constant added to a rotated checksum.
POLYNOMIAL = 0x82F63B78
MASK = 0xA282EAD8
#: Bytes that one look-up covers per row; longer data is folded block by block.
BLOCK = 64

#: Letters, and signs that end a run of letters, in every reading of Unicode.
LETTERS, ENDS = "A-Za-zÀ-ÖØ-öø-ÿ", r" \n.,;:!?%&$#*|"
#: A plain word, or white space and the text up to the next blank or line break.
#: Byte-level vocabularies of this kind have no piece that reaches across the start of either.
CHUNK = re.compile(rf" ?[{LETTERS}]+(?=[{ENDS}]|$)|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
PLAIN = re.compile(rf" ?[{LETTERS}]+")


def _tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """The checksum of each byte value at each distance from the end of a block, and shifts by 1, 2, 4.. blocks."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(POLYNOMIAL), one >> 1)
    rows = [one]
    for _ in range(BLOCK - 1):
        rows.append(one[rows[-1] & 0xFF] ^ (rows[-1] >> 8))
    shift = np.array([rows[BLOCK - 1 - k] for k in range(4)])
    shifts = [shift]
    for _ in range(31):
        shifts.append(_shifted(shifts[-1], shifts[-1]))
    return np.array(rows[::-1]), shifts


def _shifted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Checksums after as many zero bytes as the table stands for."""
    return table[0][values & 0xFF] ^ table[1][values >> 8 & 0xFF] ^ table[2][values >> 16 & 0xFF] ^ table[3][values >> 24]


BYTE_TABLE, SHIFTS = _tables()


def crc32c(parts: list[bytes]) -> np.ndarray:
    """CRC-32C of each part, none of them empty.

    Parts are padded to whole blocks in front.  All blocks are looked up together,
    each sum is moved to its part's end by powers of two, and the sums are folded.
    """
    sizes = np.array([len(part) for part in parts])
    blocks = -(-sizes // BLOCK)
    ends = np.cumsum(blocks) * BLOCK
    padded = np.frombuffer(b"".join(piece for part, n in zip(parts, blocks, strict=True)
                                    for piece in (bytes(n * BLOCK - len(part)), part)), dtype=np.uint8).copy()
    # The sum starts with 32 ones, which fall on the first 4 bytes; what a shorter part leaves of them is added at the end.
    padded[((ends - sizes)[:, None] + np.arange(4))[np.arange(4) < sizes[:, None]]] ^= 0xFF
    left = np.uint64(0xFFFFFFFF) >> (8 * np.minimum(sizes, 4)).astype(np.uint64)
    table, rows = BYTE_TABLE.ravel(), padded.reshape(-1, BLOCK)
    sums = np.zeros(len(rows), dtype=np.uint32)
    for place in range(BLOCK):
        sums ^= table[rows[:, place] + np.intp(256 * place)]
    behind = np.repeat(np.cumsum(blocks), blocks) - 1 - np.arange(len(rows))
    for power in range(int(blocks.max()).bit_length()):
        moved = (behind >> power & 1).astype(bool)
        sums[moved] = _shifted(SHIFTS[power], sums[moved])
    return np.bitwise_xor.reduceat(sums, np.cumsum(blocks) - blocks) ^ left.astype(np.uint32) ^ np.uint32(0xFFFFFFFF)


def masked(parts: list[bytes]) -> list[bytes]:
    """The checksum of each part as it stands in a record."""
    if not parts:
        return []
    values = crc32c(parts)
    stored = ((values >> 15 | values << 17) + np.uint32(MASK)).astype("<u4").tobytes()
    return [stored[at:at + 4] for at in range(0, len(stored), 4)]


def frame(payloads: list[bytes]) -> list[bytes]:
    """Each payload as a record."""
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    return [b"".join(fields) for fields in zip(lengths, masked(lengths), payloads, masked(payloads), strict=True)]


def unframe(records: list[bytes]) -> list[bytes]:
    """The payload of each record; a damaged record raises an error."""
    payloads = [record[12:-4] for record in records]
    if any(len(record) < 17 for record in records) or frame(payloads) != records:
        raise ValueError("damaged record")
    return payloads


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
    return {b: chr(256 + n) for n, b in enumerate(hidden)}


@functools.cache
def load_tokenizer(path: str):
    """The tokenizer; a Python worker keeps it between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.cache
def text_encoder(path: str) -> tuple[ChunkTable, int]:
    """A table that gives the ids of whole texts as bytes, and its bytes per id; a Python worker keeps it between tasks."""
    tokenizer, letters = load_tokenizer(path), _byte_letters()
    width = 2 if tokenizer.get_vocab_size() <= 1 << 16 else 4
    dtype, line_end, tokenize = f"<u{width}", tokenizer.token_to_id(letters[10]), tokenizer.model.tokenize

    def in_letters(text: str) -> str:
        if text.isascii():
            return text.replace(" ", letters[32]).replace("\n", letters[10])
        return text.encode().decode("latin-1").translate(letters)

    def plain_ids(words: list[str]) -> Iterator[tuple[str, bytes]]:
        # No piece joins a line end with a letter, so many words, one per line, are encoded at a time.
        for start in range(0, len(words), 400):
            some = words[start:start + 400]
            ids = np.array([piece.id for piece in tokenize(in_letters("\n".join([*some, ""])))], dtype=dtype)
            data, begin = ids.tobytes(), 0
            for word, end in zip(some, (np.flatnonzero(ids == line_end) * width).tolist(), strict=True):
                yield word, data[begin:end]
                begin = end + width

    def segment(chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        plain, wide, others = [], [], []
        for chunk in chunks:
            (others if not PLAIN.fullmatch(chunk) else plain if chunk.isascii() else wide).append(chunk)
        yield from plain_ids(plain)
        yield from plain_ids(wide)
        for chunk, found in zip(others, tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            yield chunk, np.array(found.ids, dtype=dtype).tobytes()

    return ChunkTable(CHUNK.findall, segment, most_bytes=128_000_000), width


#: Where each record stands: its file, offset and size in bytes, and bytes per id.
INDEX = "doc_id long, file string, width int, offset long, size long, n_tokens long"
#: Bytes of records that a task reads back, and that it holds at once.
TASK_BYTES, HELD_BYTES = 16_000_000, 4_000_000


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> None:
    """Encode documents (doc_id, text) and write them in ascending doc_id order under ``folder``.

    A null text is an empty one and gives the end id alone.  Null ids come first;
    documents with equal ids stand in the order of a hash of their texts.  Every
    attempt of a task writes a file of its own name, and only files of finished
    attempts are in the index, so a repeated task leaves no doubled records.
    """
    ship_library(docs.sparkSession)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        store.create_dir(f"{root}/records", recursive=True)
        (encode, width), name, offset = text_encoder(tokenizer_path), f"{uuid.uuid4().hex}.rec", 0
        end = end_id.to_bytes(width, "little")
        with store.open_output_stream(f"{root}/records/{name}") as out:
            for piece in text_batches(frames):
                records = frame([ids + end for ids in encode(piece["text"].fillna("").tolist())])
                out.write(b"".join(records))
                sizes = np.array([len(record) for record in records])
                yield pd.DataFrame({"doc_id": piece["doc_id"].astype("Int64").to_numpy(), "file": name, "width": width,
                                    "offset": offset + np.cumsum(sizes) - sizes, "size": sizes, "n_tokens": (sizes - 16) // width})
                offset += int(sizes.sum())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInPandas(write, INDEX).write.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record back from its file, checked: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before this one; ``ids_crc32`` is
    the CRC-32 of the ids as little-endian 32-bit numbers.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                                      F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy(F.asc_nulls_first("first_id"), F.asc_nulls_first("last_id"), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("file_start"))
    inside = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    placed = index.withColumn("before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(starts, "file")

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        for piece in frames:
            for name, rows in piece.groupby("file", sort=False):
                with store.open_input_file(f"{root}/records/{name}") as source:
                    for _, some in rows.groupby(rows["size"].cumsum() // HELD_BYTES):
                        payloads = unframe([source.read_at(size, at) for size, at in zip(some["size"], some["offset"], strict=True)])
                        ids = [np.frombuffer(payload, dtype=f"<u{width}").astype("<u4")
                               for payload, width in zip(payloads, some["width"], strict=True)]
                        yield pd.DataFrame({"doc_id": some["doc_id"].astype("Int64").to_numpy(), "start": some["start"].to_numpy(),
                                            "n_tokens": list(map(len, ids)), "ids_crc32": [zlib.crc32(found) for found in ids]})

    # Tasks are dealt by the bytes of the records, since the index alone is small.
    tasks = 1 + (index.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES
    rows = placed.select("doc_id", (F.col("file_start") + F.col("before")).alias("start"), "file", "offset", "size", "width")
    dealt = rows.repartition(tasks, "file", F.floor(F.col("offset") / TASK_BYTES)).sortWithinPartitions("file", "offset")
    return dealt.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_records(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records, read the files back and describe each record."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = run_folder(spark, "records")
    write_records(read_table(spark, folder, "documents"), target, path, end_id=2)
    return read_records(spark, target)
