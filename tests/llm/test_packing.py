"""Training windows hold every id of every document once; all texts are made up."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendlake.llm import packing

DOCS = "doc_id long, text string, start long, ids string"


def ids_of(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(packing.tokenizer_file())
    t.encode_special_tokens = True
    return t


def some_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["Tree", "tree,", "don't", "3rd", "naïve", "É.", "क़.", "İs", "日本", "x́", ",", "a\tb", "\x1c",
             "<|endoftext|>", "", "\n", *(f"w{chr(97 + i)}b" for i in range(26))]
    return [None, "", " \n", *(" ".join(rng.choices(words, k=rng.randrange(400))) for _ in range(80)),
            " ".join(rng.choices(words, k=9000))]


def test_windows_are_full_and_hold_each_id_once(spark, tokenizer):
    texts = some_texts()
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "no key", 1, None)], DOCS)
    pieces = packing.packed_windows(docs, packing.tokenizer_file(), window=256).collect()
    of, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        of[p.doc_id].append(p)
        windows[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length > 0
    assert of.keys() == {*range(len(texts)), None}
    for doc, found in of.items():
        expected = ids_of(tokenizer, "no key" if doc is None else texts[doc])
        found.sort(key=lambda p: p.start)
        assert [p.start for p in found] == [0, *np.cumsum([p.length for p in found])[:-1]]
        assert np.frombuffer(b"".join(p.ids for p in found), "<u4").tolist() == expected
        assert {p.doc_tokens for p in found} == {len(expected)}
    for found in windows.values():
        found.sort(key=lambda p: p.offset)
        assert [p.offset for p in found] == [0, *np.cumsum([p.length for p in found])[:-1]]
        size = sum(p.length for p in found)
        assert size <= 256 and size & (size - 1) == 0


def test_pieces_go_where_the_squares_grow_least():
    rng = random.Random(4)
    packer = packing.Packer(32)
    counts: dict[int, int] = defaultdict(int)
    for doc in range(500):
        size = rng.randint(1, 31)

        def squares(level: int) -> int:
            after = dict(counts)
            after[level] = after.get(level, 0) - 1
            after[level + size] = after.get(level + size, 0) + 1
            return sum(n * n for at, n in after.items() if 0 < at < 32)

        choices = [0, *(level for level, n in counts.items() if n and level + size <= 32)]
        best = min(choices, key=lambda level: (squares(level), -level))
        for level, change in ((best, -1), (best + size, 1)):
            if 0 < level < 32:
                counts[level] += change
        list(packer.add(packing.Piece(doc, 0, np.zeros(size, "<u2"), size)))
        assert [len(w) for w in packer.open] == [counts[level] for level in range(32)]


def test_open_windows_are_bounded():
    packer = packing.Packer(64, most_open=10)
    full = [w for doc in range(200) for w in packer.add(packing.Piece(doc, 0, np.full(40, doc, "<u2"), 40))]
    assert packer.n_open <= 10
    every = [*full, *packer.close()]
    assert all(sum(len(p.ids) for p in w) == 64 for w in full)
    assert sum(len(p.ids) for w in every for p in w) == 8000


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    assert packing.packed_windows(docs, packing.tokenizer_file()).collect() == []


def test_columns_of_the_report(spark, data_root, tokenizer):
    found = packing.document_windows(spark, f"{data_root}/odd")
    assert found.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    for p in found.limit(50).collect():
        ids = np.array(ids_of(tokenizer, texts[p.doc_id])[p.start:p.start + p.length], "<u4")
        assert p.ids_crc32 == zlib.crc32(ids.tobytes())
