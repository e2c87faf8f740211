"""Token alignment against whole-text encodings aligned by decoded bytes, on texts made up for these tests."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from vitalflow.llm import alignment

TEXTS = [
    "The quick brown fox, the quick brown fox.\nA new line\n\nand  two  spaces ", " leading", "a b", "", None,
    "Ünïcödé çà et là 漢字かな交じり文 😀😀 naïve", "word▁with its own mark", "<|endoftext|> and <s> are plain </s> text <0x41>",
    "\t tabs \x1c and odd   spaces　", "xyz" * 3000, "the the the the", "the the the the", "same words again " * 400,
    "nul \0 and \x7f bytes", "é combining ́ marks", "ﬁ ligature ①",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def ends(tokens):
    at, out = 0, []
    for t in tokens:
        at += len(t)
        out.append(at)
    return out


def brute_groups(text, files):
    """[(first ids, second ids)], or [] where a tokenizer does not give the text back."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    if not text:
        return []
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    symbols = alignment.byte_symbols()
    a = first.encode(" " + text, add_special_tokens=False).ids
    b = second.encode(text)
    a_bytes = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
    b_bytes = [
        bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
        for i in b
    ]
    raw = (" " + text).encode()
    if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
        return []
    groups = defaultdict(lambda: ([], []))
    cuts = sorted(set(ends(a_bytes)) & set(ends(b_bytes)))
    for side, (ids, places) in enumerate(((a, ends(a_bytes)), (b, ends(b_bytes)))):
        for i, end in zip(ids, places):
            groups[next(c for c in cuts if c >= end)][side].append(i)
    return [groups[c] for c in cuts]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, TEXTS[2], None, None)], "doc_id long, text string, pairs string, block int")


def as_text(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_groups_match_whole_texts_aligned_by_bytes(docs, files):
    found = {r.doc_id: r for r in alignment.align(docs, *files).collect()}
    for i, text in enumerate(TEXTS):
        groups = brute_groups(text, files)
        assert found[i].groups == as_text(groups), text
        want = (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(len(a) * len(b) for a, b in groups))
        assert (found[i].n_a, found[i].n_b, found[i].n_groups, found[i].n_links) == want
    assert found[6].groups == "" and found[5].groups and found[7].groups


def test_report_counts_documents_that_hold_a_link(docs, files):
    rows = [(r.doc_id, brute_groups(r.text, files)) for r in docs.collect()]
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for _, groups in rows]
    count = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    want = []
    for (doc, groups), found in zip(rows, links):
        best = sum(n for pair, n in found.items() if count[pair] == most[pair[0]])
        digest = hashlib.sha256(as_text(groups).encode()).hexdigest() if groups else ""
        want.append((doc, sum(found.values()), best, sum(n * count[p] for p, n in found.items()), digest))
    report = alignment.alignment_report(docs.repartition(3), *files)
    got = [(r.doc_id, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in report.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert alignment.alignment_report(docs.limit(0), *files).collect() == []


def test_joined_pieces_align_like_single_ones(files, monkeypatch):
    tokenizers = alignment.aligner(*files)
    pieces = [p for t in TEXTS if t for p in alignment.CUT.split(t)] + ["漢字", "é", "😀x", "don't", "x.y", "), ("]
    together = tokenizers.align(pieces)
    monkeypatch.setattr(alignment, "JOINED_PIECES", 1)
    alone = tokenizers.align(pieces)
    assert together.groups == alone.groups and (together.links == alone.links).all()
    monkeypatch.setattr(alignment, "JOINED_PIECES", 3)
    assert tokenizers.align(pieces).groups == alone.groups
