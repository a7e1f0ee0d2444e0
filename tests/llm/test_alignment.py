"""Alignment of two tokenizers against plain Python; all texts are made up."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tiktoken

from airlens.llm import alignment
from airlens.llm.bpe import PATTERN, RANK_FILE, read_ranks, tokenizer_folder
from airlens.llm.coder import TextCoder

TEXTS = [
    None, "", " ", "one two three", "one two three", "Grüße aus 日本 \n\n  two  ", "<|endoftext|> </s> <0x41>",
    "▁ underline", "=" * 500 + " three", "👩‍👩‍👧 é \x00   end", "a" * 3000, "two " * 400, "\t\r\n  x",
]


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(os.path.join(tokenizer_folder(), RANK_FILE))


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(tokenizer_folder(), alignment.PIECE_FILE), "rb") as file:
        return file.read()


def plain_groups(text, coder, tokens, pieces, splitter):
    """Pairs of id lists between common cuts, or nothing for a text that a side alters."""
    if not text:
        return []
    sides = [(coder.encode_ordinary(" " + text), tokens), (splitter.encode(text), pieces)]
    if any(b"".join(table[i] for i in ids) != (" " + text).encode() for ids, table in sides):
        return []
    ends = []
    for ids, table in sides:
        total, found = 0, []
        for i in ids:
            total += len(table[i])
            found.append(total)
        ends.append(found)
    groups, low = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, end in zip(ids, found) if low < end <= cut] for (ids, _), found in zip(sides, ends)])
        low = cut
    return groups


@pytest.mark.parametrize("records", [5, 1 << 20])
def test_alignment_equals_plain_loops(spark, tokens, model, monkeypatch, records):
    monkeypatch.setattr(alignment, "RUN_RECORDS", records)
    rows = [(i % 9 if i != 3 else None, text, "clash", i) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, run string, n_a long").repartition(3)
    found = alignment.align_texts(docs, tokens, model, carry=("doc_id", "text")).collect()
    assert len(found) == len(TEXTS)

    coder = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    splitter = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = alignment.piece_bytes(splitter)
    groups = {text: plain_groups(text, coder, tokens, pieces, splitter) for text in TEXTS}
    links = {text: Counter((a, b) for left, right in groups[text] for a in left for b in right) for text in TEXTS}
    counts = Counter(pair for text in TEXTS for pair in links[text])
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    for row in found:
        mine, pairs = groups[row["text"]], links[row["text"]]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in mine)
        assert row["groups_sha256"] == (hashlib.sha256(written.encode()).hexdigest() if mine else "")
        assert (row["n_a"], row["n_b"]) == tuple(sum(len(group[side]) for group in mine) for side in (0, 1))
        assert (row["n_groups"], row["n_links"]) == (len(mine), sum(pairs.values()))
        assert row["n_best"] == sum(n for pair, n in pairs.items() if counts[pair] == highest[pair[0]])
        assert row["count_sum"] == sum(n * counts[pair] for pair, n in pairs.items())


def test_alignment_of_an_empty_table(spark, tokens, model):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_texts(docs, tokens, model).count() == 0


@pytest.mark.parametrize("space", [" ", "\n", "  ", "\t "])
def test_long_white_space_is_encoded_as_if_split_by_the_pattern(tokens, space, monkeypatch):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    coder = TextCoder(tokens)
    for text in (f"a{space * 9000}b", f"a{space * 9000}", f"{space * 9000}\n7 x{space * 12000}!", space * 10001):
        assert coder.encode(text).tolist() == library.encode_ordinary(text)
    assert sum(len(tokens[i]) for i in coder.encode(f"a{space * 1_000_000}b").tolist()) == 2 + 1_000_000 * len(space.encode())
