"""Packing tokenized documents into training sequences: concatenate and cut.

The first pass tokenizes and writes every document with the partition it lies in and the tokens before it there. A running
sum over the partitions' totals turns that into the document's place in one long row of all tokens. The second pass cuts
this row every `length` tokens. No task sees more than its own documents, and only the last sequence can fall short.
"""

from __future__ import annotations

import json
import os
import struct
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.scratch import Scratch
from souk.llm.vocabulary import byte_level_table, entry_bytes, joined_runs

# text that is split at a time, and documents whose token ids are held at a time
SPLIT_BYTES, DOCUMENTS_AT_ONCE = 32 << 20, 512

_TOKENIZED = "part int, id bigint, before bigint, tokens bigint, ids binary"
# marks the end of a word while byte pairs are merged; this byte never occurs in UTF-8
_WORD_END = b"\xff"


class PieceTokenizer:
    """Tokenizes many texts by tokenizing each distinct piece between blanks once.

    Fits tokenizers that drop white space, so that a piece has the same tokens wherever it stands. Latin pieces are lower-cased, split by the
    tokenizer file's own pattern and merged by its ranks, which takes a quarter of the time of a call to the tokenizer; all others are left to
    the tokenizer. Nothing is kept from one group of texts to the next.
    """

    def __init__(self, tokenizer_file: str):
        import regex
        from tiktoken import _tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            parts = json.load(f)
        end = parts["model"]["end_of_word_suffix"]
        special, table = {x["content"] for x in parts["added_tokens"]}, byte_level_table()
        ranks = {
            entry_bytes(entry.removesuffix(end), table) + (_WORD_END if entry.endswith(end) else b""): number
            for entry, number in parts["model"]["vocab"].items() if entry not in special
        }
        split = next(x["pattern"]["Regex"] for x in parts["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self.words = regex.compile(split).findall
        self.latin = regex.compile(r"[\x00-;=-\xff]*").fullmatch  # special tokens start with <
        self.merge = _tiktoken.CoreBPE(ranks, {}, split).encode_single_piece

    def piece(self, piece: str) -> list[int]:
        if self.latin(piece):
            return [x for word in self.words(piece.lower()) for x in self.merge(word.encode() + _WORD_END)]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def texts(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Token ids (unsigned 32-bit, little-endian) of each text, `DOCUMENTS_AT_ONCE` texts at a time."""
        pieces = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = pc.dictionary_encode(pieces.flatten())
        ids, sizes = array("I"), np.empty(len(coded.dictionary), np.int64)
        for i, piece in enumerate(coded.dictionary):
            found = self.piece(piece.as_py())
            ids.extend(found)
            sizes[i] = len(found)
        values = np.frombuffer(ids, np.uint32)
        codes, edges = coded.indices.to_numpy(), np.asarray(pieces.offsets) - pieces.offsets[0].as_py()
        for first in range(0, len(texts), DOCUMENTS_AT_ONCE):
            bounds = edges[first : first + DOCUMENTS_AT_ONCE + 1]
            own = codes[bounds[0] : bounds[-1]]
            ends = np.concatenate([[0], np.cumsum(sizes[own])])
            packed = joined_runs(values, sizes, own).tobytes()
            cuts = (4 * ends[bounds - bounds[0]]).tolist()
            yield [packed[a:b] for a, b in pairwise(cuts)]


def tokenize(docs: DataFrame, tokenizer_file: str, end_token: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(part, id, before, tokens, ids): each document's token ids, `end_token` last, and its place within its partition."""

    def groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The batch in parts of about `SPLIT_BYTES` of text."""
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        cuts = np.flatnonzero(np.diff(sizes // SPLIT_BYTES, prepend=0)).tolist()
        for start, end in pairwise(sorted({0, *cuts, batch.num_rows})):
            yield batch.slice(start, end - start)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, end = PieceTokenizer(tokenizer_file), struct.pack("<I", end_token)
        part, before = TaskContext.get().partitionId(), 0
        for batch in (group for whole in batches for group in groups(whole)):
            done = 0
            for found in tokenizer.texts(batch.column(1)):
                ids = [x + end for x in found]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part, np.int32)), batch.column(0).slice(done, len(ids)), pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())],
                    names=["part", "id", "before", "tokens", "ids"],
                )
                done += len(ids)

    return docs.select(F.col(id_column).cast("bigint"), text_column).mapInArrow(encode, _TOKENIZED)


def pack(docs: DataFrame, tokenizer_file: str, end_token: int = 1, length: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of `length` tokens.

    Columns: id, start (the document's tokens before the piece), length, ids (binary, unsigned 32-bit, little-endian),
    doc_tokens, sequence_id, offset (where the piece starts in its sequence). Pieces fill the sequences without gaps.

    NULL and empty texts are one `end_token`. Rows with NULL or repeated ids are packed like others. The tokenizer must
    drop white space, see `PieceTokenizer`. Other columns are ignored; an empty table gives an empty result.
    """
    written = Scratch(docs.sparkSession).write(tokenize(docs, tokenizer_file, end_token, id_column, text_column), "tokens")
    totals = written.groupBy("part").agg(F.sum("tokens").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    # one row for each task of the first pass, so small at any size
    placed = written.join(F.broadcast(offsets), "part").withColumn("at", F.col("base") + F.col("before"))
    cut = placed.withColumn("sequence_id", F.explode(F.expr(f"sequence(at div {length}, (at + tokens - 1) div {length})")))
    cut = cut.withColumn("start", F.expr(f"greatest(0, sequence_id * {length} - at)"))
    cut = cut.withColumn("length", F.expr(f"least(tokens, (sequence_id + 1) * {length} - at) - start"))
    return cut.select(
        "id", "start", "length", F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"),
        F.col("tokens").alias("doc_tokens"), "sequence_id", F.expr(f"at + start - sequence_id * {length}").alias("offset"),
    )
