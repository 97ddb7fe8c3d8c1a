"""Encoding, decoding and alignment against the tokenizers' own libraries."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from socialake.llm import alignment, bpe
from socialake.llm.alignment import align_tokenizers, build_bitmaps, read_bitmaps
from socialake.llm.bpe import decode_tokens, encode_texts, load_vocabulary

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# Made-up texts with odd spacing, scripts, repeated letters, special tokens and control characters.
TEXTS = [
    None,
    "",
    " ",
    "plain words, and more words",
    "aaaa aaa aaaaaaaaa aa",
    "  two  spaces\n\n\tand lines \r\n  end  ",
    "a<|endoftext|> b<|endoftext|><|endoftext|>",
    "don't we'll I'D 12345 ²³ ٣",
    "日本語のテキスト と русский, हिन्दी 👩‍🔬",
    "\x00\x1c x\x85y　z​",
    "under▁score ▁ and <0x0A> </s> <unk>",
    "=" * 500 + " " * 300 + "x",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(BYTES)


@pytest.fixture
def texts(prose):
    return [*TEXTS, "plain words, and more words", *(prose(n, n) for n in (1, 50, 900))]


def test_encoding_equals_the_library_and_decodes_exactly(spark, vocabulary, texts, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 700)  # several blocks in a task
    own = Tokenizer.from_file(BYTES)
    docs = spark.createDataFrame([(i, text, 7, "mine") for i, text in enumerate(texts)], "doc_id long, text string, n_tokens int, other string")
    encoded = encode_texts(docs, vocabulary)
    assert encoded.columns == ["doc_id", "text", "other", "tokens", "n_tokens"]
    for row in decode_tokens(encoded, vocabulary).collect():
        wanted = own.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == wanted
        assert (row.n_tokens, row.other) == (len(wanted), "mine")
        assert row.text == own.decode(wanted, skip_special_tokens=False) == (texts[row.doc_id] or "")


def test_special_tokens_can_be_plain_text(spark, vocabulary):
    own = Tokenizer.from_file(BYTES)
    own.encode_special_tokens = True
    docs = spark.createDataFrame([(TEXTS[6],)], "text string")
    [row] = encode_texts(docs, vocabulary, special_tokens=False).collect()
    assert np.frombuffer(row.tokens, "<u4").tolist() == own.encode(TEXTS[6], add_special_tokens=False).ids


def test_tokens_that_split_a_character_decode_as_the_library_does(spark, vocabulary):
    own = Tokenizer.from_file(BYTES)
    ids = own.encode("日本 é", add_special_tokens=False).ids
    cut = [ids[:n] for n in range(len(ids) + 1)] + [ids[1:]]
    packed = spark.createDataFrame([(i, bytearray(np.array(part, "<u4").tobytes())) for i, part in enumerate(cut)], "i int, tokens binary")
    for row in decode_tokens(packed, vocabulary).collect():
        assert row.text == own.decode(cut[row.i], skip_special_tokens=False)


def test_no_documents(spark, vocabulary):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_tokens(encode_texts(empty, vocabulary), vocabulary).count() == 0
    rows, totals = align_tokenizers(empty, BYTES, PIECES)
    assert rows.count() == totals.count() == 0


def test_words_forgotten_between_texts_are_learned_again(vocabulary, texts, monkeypatch):
    from socialake.llm import chunks

    monkeypatch.setattr(chunks, "REMEMBERED", 3)
    own, encoder = Tokenizer.from_file(BYTES), bpe.Encoder(vocabulary)
    for text in texts:
        assert encoder.encode([text])[0].tolist() == own.encode(text or "", add_special_tokens=False).ids


def aligned_one_by_one(texts):
    """The links and groups of every text, by walking both libraries' tokens side by side."""
    first = Tokenizer.from_file(BYTES)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    letters = bpe.byte_characters()
    out = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            out.append(([], [], [], []))
            continue
        ends_a, ends_b = (np.cumsum([len(x) for x in side]).tolist() for side in (a_bytes, b_bytes))
        links, groups, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            links.append((a[x - 1], b[y - 1]))
            i, j = x, y
        out.append((a, b, links, groups))
    return out


def test_alignment_equals_walking_both_token_lists(spark, texts, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 3000)
    wanted = aligned_one_by_one(texts)
    counts = Counter(link for _, _, links, _ in wanted for link in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    docs = spark.createDataFrame([(text, i, "x") for i, text in enumerate(texts)], "text string, doc_id long, a string")
    rows, totals = align_tokenizers(docs, BYTES, PIECES)
    found = {row.doc_id: row for row in rows.collect()}
    assert len(found) == len(texts) == rows.count()
    for i, (a, b, links, groups) in enumerate(wanted):
        row = found[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
        assert row.n_best == sum(counts[link] == best[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    held = Counter(link for _, _, links, _ in wanted for link in set(links))
    assert {(r.a, r.b): (r.links, r.documents, r.best) for r in totals.collect()} == {k: (n, held[k], n == best[k[1]]) for k, n in counts.items()}


def test_bitmaps_count_documents_and_repeats():
    rng = np.random.default_rng(1)
    links, places = rng.integers(0, 5, 3000), np.sort(rng.integers(0, 40, 3000) ** 2)
    links[:700] = 3  # one link very often in few documents
    pairs, documents, times, entries, starts = build_bitmaps(links, places)
    assert times.tolist() == [int((links == p).sum()) for p in pairs]
    assert documents.tolist() == [len(set(places[links == p])) for p in pairs]
    back = read_bitmaps(entries, np.repeat(pairs + 1, np.diff(starts)), 1600)
    assert back.tolist() == [int((links[places == d] + 1).sum()) for d in range(1600)]
