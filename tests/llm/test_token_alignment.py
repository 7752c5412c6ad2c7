"""Alignment of two tokenizers, against a version that compares all pairs of tokens."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from souk.llm.token_alignment import align_corpus


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(parts):
    ends, out = 0, []
    for number, part in parts:
        out.append((number, ends, ends + len(part)))
        ends += len(part)
    return out


def expected(docs, files):
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    hidden = iter(range(256, 512))
    table = {chr(n if chr(n).isprintable() and n != 32 and n < 256 else next(hidden)): n for n in range(256)}
    rows, counts = [], Counter()
    for doc, text in docs:
        whole, left, right = f" {text or ''}".encode(), [], []
        if text:
            left = spans((i, bytes(table[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids)
            right = spans((i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text))
            same = b"".join(bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b.encode(text)) == whole
            left, right = (left, right) if same else ([], [])
        links = [(x[0], y[0]) for x in left for y in right if x[1] < y[2] and y[1] < x[2]]
        counts.update(links)
        groups, start = [], 0
        for end in sorted({x[2] for x in left} & {y[2] for y in right}):
            groups.append("|".join(",".join(str(x[0]) for x in side if start <= x[1] < end) for side in (left, right)))
            start = end
        rows.append((doc, left, right, groups, links))
    highest = {}
    for (_, y), n in counts.items():
        highest[y] = max(n, highest.get(y, 0))
    return sorted(
        ((doc, len(left), len(right), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links),
          hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for doc, left, right, groups, links in rows), key=repr)


@pytest.mark.parametrize("batch_chars", [1 << 21, 300])
def test_alignment_matches_a_comparison_of_all_pairs(spark, data_dir, files, batch_chars):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("n_chars < 1500").limit(60).collect()]
    docs += [
        (None, "no id"), (1, None), (2, ""), (2, " "), (3, "trailing blanks   "), (3, "  leading\n\n lines \n"), (4, "with ▁ inside " * 90), (5, "<|endoftext|> <s> </s> <0x41>"),
        (6, "漢字とかな交じり文 한국어 🙂👩‍👩‍👧 é é  x  y  z"), (7, "don't  we'll\tgo\r\n123 4567,89 ..., !?"), (8, "end"), (9, "end"), (10, "a\u0000b \x1c c"), (11, "words of a long text 1,2 " * 60),
    ]
    df = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, n_a int").repartition(3)
    found = align_corpus(df, *files, batch_chars=batch_chars, block_chars=4 * batch_chars)
    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    found, wanted = sorted((tuple(r) for r in found.select(columns).collect()), key=repr), expected(docs, files)
    assert [x for x in found if x not in wanted] == []
    assert found == wanted


def test_empty_table_and_table_without_tokens(spark, files):
    df = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert align_corpus(df.limit(0), *files).count() == 0
    assert sorted(tuple(r) for r in align_corpus(df, *files).select("id", "n_a", "n_links", "count_sum", "groups_sha256").collect()) == [(1, 0, 0, 0, ""), (2, 0, 0, 0, "")]
