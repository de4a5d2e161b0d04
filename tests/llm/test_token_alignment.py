"""Token alignment against whole texts aligned one by one; all texts are made up for the test."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wattgrid.llm import token_alignment
from wattgrid.llm.tokens import byte_symbols

TEXTS = [None, "", " ", "  two  spaces ", "a\n\n  b \r\n c\t d", "ends in space ", "<|endoftext|> <s>hi</s> <unk>",
         "a▁b", "▁", "naïve \U0001f600\U0001f601 ﬁ ½ Ａ 世界", "x  y  z",
         "It's John's, isn't it?", "nul\x00 \x1c \x85 end", "w" * 5000, "def f(x):\n    return x;\r\n}", "<0x41>",
         "é กำ", " lead", "\n lead", "it's it's it's"]


def _texts():
    draw = random.Random(2)
    signs = ["ab", " ", " ", "  ", "\n", "\t", " ", "'s", ".", "123", "é", "\U0001f600", "The", "世", "\r"]
    return TEXTS + ["".join(draw.choice(signs) for _ in range(draw.randrange(60))) for _ in range(300)]


def _aligned(text, a, b, values):
    """Groups of token ids, cut at the byte offsets where tokens of both sides end."""
    if not text:
        return []
    ids_a = a.encode(f" {text}", add_special_tokens=False).ids
    ids_b = b.encode(text)
    bytes_a = [bytes(values[s] for s in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i in ids_b for p in [b.id_to_piece(i)]]
    if not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return []
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in (bytes_a, bytes_b)]
    groups, i, j = [], 0, 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        k, m = ends[0].index(cut) + 1, ends[1].index(cut) + 1
        groups.append((ids_a[i:k], ids_b[j:m]))
        i, j = k, m
    return groups


def test_alignment_equals_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARACTERS", 2000)
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    values = {symbol: value for value, symbol in enumerate(byte_symbols())}
    texts = _texts()
    groups = [_aligned(t, a, b, values) for t in texts]
    links = [[(x, y) for own_a, own_b in own for x in own_a for y in own_b] for own in groups]
    held = Counter(pair for own in links for pair in set(own))
    best = Counter()
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    expected = [(i, sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(links[i]),
                 sum(held[p] == best[p[0]] for p in links[i]), sum(held[p] for p in links[i]),
                 hashlib.sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y))
                                         for x, y in own).encode()).hexdigest() if own else "")
                for i, own in enumerate(groups)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)],
                                 "doc_id long, text string, block string").repartition(3)
    found = token_alignment.align_tokenizers(docs, *files)
    assert sorted(map(tuple, found.collect())) == expected
    assert sum(bool(own) for own in groups) > 250
    assert token_alignment.align_tokenizers(docs.limit(0), *files).count() == 0


def test_intervals_that_touch_stay_apart():
    order, group = token_alignment.coalesce_intervals(np.array([0, 2, 0, 3, 3, 5]), np.array([2, 3, 3, 5, 4, 6]))
    assert order.tolist() == [0, 2, 1, 4, 3, 5] and group.tolist() == [0, 0, 0, 1, 1, 2]
