"""How the tokens of two tokenizers correspond over a corpus.

Both tokenizers cut the same bytes, at different places. Tokens of a document are sorted by where they start, so an as-of join finds for
each token start the token of the other side that covers it. Every overlapping pair has one token that starts inside the other, so both
directions together give all overlaps. Where tokens of both sides end at one place, a group ends.

How often a pair of ids is linked is only known over the whole corpus. So documents are handled in blocks: a block lists each of its
pairs once with its number of links, these lists are added up, and what is learned of a pair goes back to the blocks that hold it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.blocks import from_planes, to_planes
from souk.llm.scratch import Scratch
from souk.llm.vocabulary import byte_level_table, entry_bytes, joined_runs

# characters that are aligned at a time, and characters whose pairs share one list
BATCH_CHARS, BLOCK_CHARS = 1 << 20, 1 << 23
# A token of either side never goes on behind a single blank between other signs, so texts are tokenized in pieces that were cut there.
_CUT = re.compile(r"(?<! ) (?=\S)")
PIECES_AT_ONCE = 4096

# where byte-level vocabularies split a text before they merge bytes
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ROW = pa.struct([("row", pa.int64()), ("id", pa.int64()), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")), ("groups_sha256", pa.string())])
_BLOCK = (
    "pairs array<bigint>, links array<bigint>, places binary, "
    "rows array<struct<row: bigint, id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string>>"
)
_PART = "row bigint, id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, n_best bigint, count_sum bigint"


class Side:
    """One tokenizer: token ids of texts that stand behind a blank, and the bytes of each id."""

    def __init__(self, entries: list[bytes], encode: Callable[[list[str]], list[list[int]]]):
        self.entries, self.encode = entries, encode
        self.sizes = np.array([len(x) for x in entries])
        self.forget()

    def forget(self) -> None:
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def learn(self, pieces: list[str], sizes: np.ndarray) -> None:
        """Add the pieces' ids to `ids` and their number to `counts`: -1 for a piece whose bytes the tokenizer doesn't give back."""
        counts, values, order = np.full(len(pieces), -1), [], []
        # pieces are tokenized together, but for ends of texts whose blanks would run into the next piece
        apart = np.array([p.endswith(" ") for p in pieces], bool)
        joined = np.flatnonzero(~apart)
        groups = [joined[i : i + PIECES_AT_ONCE] for i in range(0, len(joined), PIECES_AT_ONCE)] + list(np.flatnonzero(apart)[:, None])
        while groups:
            texts, again = [" ".join(map(pieces.__getitem__, g.tolist())) for g in groups], []
            for group, text, ids in zip(groups, texts, self.encode(texts), strict=True):
                if b"".join(map(self.entries.__getitem__, ids)) == f" {text}".encode():
                    values.append(np.array(ids, np.int32))
                    counts[group] = np.diff(np.searchsorted(np.cumsum(self.sizes[values[-1]]), np.cumsum(sizes[group])) + 1, prepend=0)
                    order.append(group)
                elif len(group) > 1:
                    again += np.array_split(group, min(len(group), 16))
            groups = again
        if order:
            order = np.concatenate(order)
            self.ids = np.concatenate([self.ids, joined_runs(np.concatenate(values), counts[order], np.argsort(order))])
        self.counts = np.concatenate([self.counts, counts])


class TokenizerPair:
    """A byte-level tokenizer (a) and a SentencePiece model with byte fallback (b). Each distinct piece of text is tokenized once, until `forget`."""

    def __init__(self, byte_level_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        known, b, table = Tokenizer.from_file(byte_level_file), SentencePieceProcessor(model_file=piece_file), byte_level_table()
        special = known.get_added_tokens_decoder()
        ranks = {entry_bytes(entry, table): i for entry, i in known.get_vocab().items() if i not in special}
        # merges ten thousand pieces in the time that the vocabulary's own library takes for two thousand
        a = Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        entries_a, pieces = [b""] * known.get_vocab_size(), [b.id_to_piece(i) for i in range(b.get_piece_size())]
        for entry, i in ranks.items():
            entries_a[i] = entry
        entries_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sides = Side(entries_a, lambda x: [a.encode_ordinary(f" {t}") for t in x]), Side(entries_b, lambda x: b.encode(x, num_threads=1))
        # each id in decimal with the sign that can follow it
        self.signs = max(len(s.entries) for s in self.sides)
        self.written = [f"{i}{sign}" for sign in ",|;" for i in range(self.signs)]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        for side in self.sides:
            side.forget()

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """For texts in pieces: whether both sides give back a text's bytes, then for each side the ids of all such texts and the place of each id's text."""
        before, known = len(self.known), self.known
        codes = np.array([known.setdefault(p, len(known)) for text in texts for p in text], np.int64)
        new = list(islice(known, before, None))
        sizes = np.array([len(p.encode()) + 1 for p in new], np.int64)
        for side in self.sides:
            side.learn(new, sizes)
        owners = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
        whole = np.ones(len(texts), bool)
        whole[owners[(np.minimum(*(s.counts for s in self.sides)) < 0)[codes]]] = False
        used = whole[owners]
        codes, owners = codes[used], owners[used]
        return whole, *((joined_runs(s.ids, np.maximum(s.counts, 0), codes), np.repeat(owners, s.counts[codes])) for s in self.sides)


def align(starts_a: np.ndarray, documents_a: np.ndarray, starts_b: np.ndarray, documents_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(place in a, place in b) of all tokens that overlap, sorted, then the group of each token of a and of b, numbered over all documents.

    Starts are counted over all documents, which follow each other; both sides cover the same bytes.
    """
    a = pd.DataFrame({"start": starts_a, "document": documents_a, "a": np.arange(len(starts_a))})
    b = pd.DataFrame({"start": starts_b, "document": documents_b, "b": np.arange(len(starts_b))})
    covered_a, covered_b = pd.merge_asof(a, b, on="start", by="document"), pd.merge_asof(b, a, on="start", by="document")
    # tokens that start together are found in both directions; each other start adds one link, in the order of all starts
    at = np.searchsorted(starts_b, starts_a)
    same = starts_b[np.minimum(at, len(b) - 1)] == starts_a if len(b) else np.zeros(0, bool)
    shared = np.zeros(len(b), bool)
    shared[at[same]] = True
    places = np.arange(len(a)) + np.concatenate([[0], np.cumsum(~shared)])[at]
    links, backward = np.empty((2, len(a) + len(b) - int(shared.sum())), np.int64), np.ones(len(a) + len(b) - int(shared.sum()), bool)
    backward[places] = False
    for i, name in enumerate("ab"):
        links[i, places], links[i, backward] = covered_a[name], covered_b[name][~shared]
    # a group starts where tokens of both sides do, which is where the one before it ends
    return *links, np.cumsum(same) - 1, np.cumsum(shared) - 1


class Block:
    """Collects documents that share one list of pairs."""

    def __init__(self, pair: TokenizerPair):
        self.pair, self.rows, self.lists, self.chars = pair, [], [], 0
        pair.forget()

    def add(self, parts: list[tuple[int, int | None, list[str], hashlib._Hash, bool]], chars: int) -> None:
        """Align parts of documents: row, id, pieces of text, digest so far, and whether the document ends here."""
        whole, (ids_a, owners_a), (ids_b, owners_b) = self.pair.encode([p[2] for p in parts])
        starts_a, starts_b = (np.cumsum(n) - n for n in (self.pair.sides[0].sizes[ids_a], self.pair.sides[1].sizes[ids_b]))
        links_a, links_b, groups_a, groups_b = align(starts_a, owners_a, starts_b, owners_b)
        places, pairs = pd.factorize(ids_a[links_a].astype(np.int64) << 32 | ids_b[links_b])
        self.lists.append((pairs, places.astype(np.uint32), np.bincount(places, minlength=len(pairs))))
        self.chars += chars

        # the ids of all groups in reading order, each with the sign that follows it: a1,a2|b1;a3|b2;
        in_a, in_b = (np.bincount(g) for g in (groups_a, groups_b))
        order_a = np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[groups_a]
        order_b = np.arange(len(ids_b)) + np.cumsum(in_a)[groups_b]
        shown = np.empty(len(ids_a) + len(ids_b), np.int64)
        shown[order_a] = ids_a + self.pair.signs * (np.diff(groups_a, append=-1) != 0)
        shown[order_b] = ids_b + 2 * self.pair.signs * (np.diff(groups_b, append=-1) != 0)
        written = list(map(self.pair.written.__getitem__, shown.tolist()))
        n_a, n_b, n_links = (np.bincount(x, minlength=len(parts)) for x in (owners_a, owners_b, owners_a[links_a]))
        n_groups = np.bincount(owners_a[np.diff(groups_a, prepend=-1) != 0], minlength=len(parts))
        ends = np.cumsum(n_a + n_b).tolist()
        for i, (row, doc, _, digest, done) in enumerate(parts):
            text = "".join(written[ends[i] - int(n_a[i] + n_b[i]) : ends[i]])
            digest.update((text[:-1] if done else text).encode())  # no sign after the last group
            shown = (digest.hexdigest() if whole[i] and text else "") if done else None
            self.rows.append((row, doc, int(n_a[i]), int(n_b[i]), int(n_groups[i]), int(n_links[i]), shown))

    def batch(self) -> pa.RecordBatch:
        pairs, at = np.unique(np.concatenate([x[0] for x in self.lists]), return_inverse=True)
        links = np.bincount(at, np.concatenate([x[2] for x in self.lists]), len(pairs)).astype(np.int64)
        parts = np.split(at.astype(np.uint32), np.cumsum([len(x[0]) for x in self.lists])[:-1])
        places = np.concatenate([own[x[1]] for own, x in zip(parts, self.lists, strict=True)])
        rows = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*self.rows, strict=True), _ROW, strict=True)], fields=list(_ROW))
        listed = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x if isinstance(x, pa.Array) else pa.array(x)) for x in (pairs, links, rows)]
        return pa.RecordBatch.from_arrays([listed[0], listed[1], pa.array([to_planes(places)]), listed[2]], names=["pairs", "links", "places", "rows"])


def align_corpus(docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text", batch_chars: int = BATCH_CHARS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """How the tokens of both tokenizers correspond in each document; tokens are linked where their bytes overlap.

    Columns: id, n_a and n_b (tokens), n_groups (runs of tokens between common ends), n_links, groups_sha256 (digest of the groups as
    `a1,a2|b1;a3|b2,b3`), n_best (links whose pair of ids has the most links in the corpus among all pairs with its b id, ties included) and
    count_sum (the corpus' links of each link's pair, added up).

    A text stands behind one blank. NULL and empty texts have no tokens: zeros and an empty string; so have texts whose bytes a tokenizer
    doesn't give back. Rows with NULL or repeated ids are handled like others, and other columns are ignored. An empty table gives an empty
    result. Long texts are aligned in parts, so memory is bounded unless a text has no blanks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = TokenizerPair(byte_level_file, piece_file)
        row, block, waiting, size = TaskContext.get().partitionId() << 33, Block(pair), [], 0
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text, row, digest = value.as_py(), row + 1, hashlib.sha256()
                pieces, cuts = _CUT.split(text) if text else [], [0]
                if len(text or "") > batch_chars:
                    cuts += np.flatnonzero(np.diff(np.cumsum([len(p) + 1 for p in pieces]) // batch_chars)).tolist()
                parts = [pieces[i:j] for i, j in pairwise([*cuts, len(pieces)])]
                if len(parts) > 1 and not all(pair.encode([part])[0][0] for part in parts):
                    parts = [[]]  # one part fails, so the text as a whole has no tokens
                for i, part in enumerate(parts):
                    waiting.append((row, doc, part, digest, i == len(parts) - 1))
                    size += min(len(text or ""), batch_chars)
                    if size >= batch_chars or len(waiting) >= PIECES_AT_ONCE:
                        block.add(waiting, size)
                        waiting, size = [], 0
                        if block.chars >= block_chars:
                            yield block.batch()
                            block = Block(pair)
        if waiting:
            block.add(waiting, size)
        if block.rows:
            yield block.batch()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                known, rows = (batch.column(c)[i].values for c in ("known", "rows"))
                values = [np.asarray(x) for x in known.flatten()] if known is not None else [np.empty(0, np.int64)] * 3
                order = np.argsort(values[0])
                places = batch.column("places")[i].as_py()
                places = from_planes(places, np.uint32) if places else np.empty(0, np.uint32)
                ends = np.concatenate([[0], np.cumsum(np.asarray(rows.field("n_links")))])
                sums = [pa.array(np.diff(np.concatenate([[0], np.cumsum(x[order][places])])[ends])) for x in values[1:]]
                yield pa.RecordBatch.from_arrays([*rows.flatten(), *sums], names=[*(f.name for f in _ROW), "n_best", "count_sum"])

    scratch = Scratch(docs.sparkSession)
    written = docs.select(F.col(id_column).cast("bigint"), text_column).mapInArrow(blocks, _BLOCK).withColumn("block", F.monotonically_increasing_id())
    written = scratch.write(written, "blocks", rows_per_group=4)
    listed = written.select("block", F.posexplode(F.arrays_zip("pairs", "links"))).select("block", F.col("pos").alias("place"), "col.pairs", "col.links")
    b = F.expr("pairs & 4294967295").alias("b")
    counts = scratch.write(listed.groupBy("pairs").agg(F.sum("links").alias("count")), "counts")
    judged = counts.select("*", b).join(counts.groupBy(b).agg(F.max("count").alias("highest")), "b").selectExpr("pairs", "bigint(count = highest) AS best", "count")
    known = listed.join(judged, "pairs").groupBy("block").agg(F.collect_list(F.struct(F.col("place").cast("bigint"), "best", "count")).alias("known"))
    parts = written.select("block", "places", "rows").join(known, "block", "left").mapInArrow(measure, _PART)
    # a long text has several parts
    sums = [F.sum(c).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return parts.groupBy("row").agg(F.first("id").alias("id"), *sums, F.max("groups_sha256").alias("groups_sha256")).drop("row")
