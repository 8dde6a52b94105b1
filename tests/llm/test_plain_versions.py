"""Corpus operators against plain Python versions of what they compute. All texts are made up."""

import os
import random
import re
import zlib

import numpy as np
import xxhash
from tokenizers import Tokenizer

from shopstream.llm import packing, personal_data, simhash
from tests.llm.test_corpus_operators import ODD_TEXTS, make_documents, tokenizer_file, words

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_spans_of_every_kind(spark):
    source = random.Random(11)
    parts = ["4111111111111111", "4111 1111-1111 1111", "5500005555555559", "4111111111111112", "+1 (826) 555-4081", "+44", "+49.30-1234567",
             "190.1.2.3", "1.2.3.4.5", "256.1.1.1", "0000.1.2.255", "a@b.org", "x@y", "@", "+", "12", "7", "é😀", "id", "(", "-", ".", "٣"]
    texts = ["".join(source.choice(parts) + source.choice(["", " ", " ", ", ", "\n"]) for _ in range(12)) for _ in range(400)]
    rows = personal_data.find_personal_data(make_documents(spark, texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        for kind, pattern in PATTERNS.items():
            want = [m.span() for m in re.finditer(pattern, text) if holds(kind, m[0])]
            assert [(s.start, s.end) for s in row.known[kind]] == want, (kind, text)


def test_fingerprints(spark):
    source = random.Random(12)
    texts = [*ODD_TEXTS, *[words(source, n) for n in range(1, 40)], "Ab AB aB ab ÉA éa \x0b x y"]
    rows = simhash.near_duplicates(make_documents(spark, texts), shingle_words=4, most_bits=4).collect()
    found = {r.doc_id: r.fp % 2**64 for r in rows}
    for doc_id, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        split = re.findall(r"[^\x20\x09-\x0D]+", lower)
        shingles = [" ".join(split[k : k + 4]) for k in range(max(1, len(split) - 3))] if split else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert found[doc_id] == want, text


def test_packed_pieces_hold_the_tokenizer_ids(spark):
    source, size = random.Random(13), 64
    texts = [*ODD_TEXTS, *[words(source, n) for n in range(1, 60)]]
    file = tokenizer_file("word_bpe_49k.json")
    rows = packing.pack(make_documents(spark, texts), file, end_id=1, size=size).collect()
    plain, want = Tokenizer.from_file(os.fspath(file)), set()
    for doc_id, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), size)):
            part = np.array(ids[at : at + size], "<u4")
            want.add((doc_id, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= size
