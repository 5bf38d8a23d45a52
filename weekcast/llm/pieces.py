"""SentencePiece encoding and decoding through a table of distinct chunks.

White space is written as a marker.  When no piece of the vocabulary reaches
from another character into a marker, a text's ids are those of its marked words
in a row.  So each task segments every distinct marked word once and looks up
the others by position.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ChunkTable, computed_once, prepare, read_table, text_groups

MARKER = "▁"


#: Blanks and what follows them up to the next blank.
CHUNK = re.compile(r" +[^ ]*")


@functools.cache
def load_model(path: str):
    """The model; a Python worker keeps it between tasks."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def text_encoder(path: str) -> ChunkTable:
    """A table that gives the ids of whole texts as 32-bit numbers."""
    model = load_model(path)
    crosses = re.compile(f"[^{MARKER}]{MARKER}")
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    # A model that rewrites characters or joins words segments whole texts.
    splits = model.normalize("  x ﬁ  ") == f"{MARKER * 3}x{MARKER}ﬁ{MARKER * 2}" and not any(map(crosses.search, pieces))

    def split(text: str) -> list[str]:
        if not splits or not text:
            return [" " + text] if text else []
        return CHUNK.findall(" " + text.replace(MARKER, " "))

    def segment(chunks: list[str]) -> Iterator[tuple[str, bytes]]:
        # The model itself adds the first blank of a text.  A lone blank, which ends a text, is a piece of its own.
        for start in range(0, len(chunks), 10_000):
            some = chunks[start:start + 10_000]
            for chunk, ids in zip(some, model.encode([c[1:] for c in some], num_threads=1), strict=True):
                yield chunk, array("i", ids or [model.piece_to_id(MARKER)]).tobytes()

    return ChunkTable(split, segment)


def encode(text: Column, model_path: str) -> Column:
    """The piece ids of a text as an array, without begin or end ids; none for a null or empty text."""
    @F.arrow_udf("array<int>")
    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = text_encoder(model_path)
        for texts in batches:
            found = [ids for group in text_groups(text.as_py() or "" for text in texts) for ids in table(group)]
            ends = np.cumsum([0, *map(len, found)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))

    return segment(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text of an array of piece ids."""
    @F.arrow_udf("string")
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_model(model_path)
        for rows in batches:
            yield pa.array([model.decode(row.values.to_pylist()) if row.is_valid else None for row in rows], pa.string())

    return join(ids)


def tokenize(docs: DataFrame, model_path: str, carry: list[str]) -> DataFrame:
    """Documents as (doc, ids): the carried columns in a struct, and the ids of the whole text."""
    prepare(docs.sparkSession)
    kept = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc")
    return computed_once(docs, [kept], ids=encode(F.col("text"), model_path))


def default_model(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and give digests of both."""
    path = default_model(tokenizer_dir)
    tokens = tokenize(read_table(spark, folder, "documents"), path, ["doc_id"])
    return tokens.select("doc.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                         F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"))
