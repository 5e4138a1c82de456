"""Aligned tokens against a plain version that compares every two tokens of a text."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer, decoders

from revlake.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, pair string, n string"
# Made up for the test: odd texts, with special tokens' strings, control signs and repeats.
TEXTS = [None, "", " ", "a", "Alignment of unhappy tokenizers.", "two  spaces\n\nand lines \n", " leads", "ends ",
         "Größe über 12 € 日本語 é", "an <|endoftext|> and </s> here", "zero \x00 sign", "a b c d e f",
         "sign ▁ of a space", "\t\r\n tabs\there", "repeat me please, repeat me", "repeat me please, repeat me",
         "x" * 3000, "all " + "".join(map(chr, range(32)))]


def tokens_of(text):
    a, b = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    whole = (" " + (text or "")).encode()
    if not text:
        return [], []
    spelled = {v: k for k, v in _spelling().items()}
    left = [(i, bytes(spelled[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
              else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if any(b"".join(cell for _, cell in side) != whole for side in (left, right)):
        return [], []
    placed = []
    for side in (left, right):
        at, found = 0, []
        for i, cell in side:
            found.append((i, at, at + len(cell)))
            at += len(cell)
        placed.append(found)
    return placed


def _spelling():
    """How the byte-level tokenizer spells each byte, asked of the library itself."""
    decoder, spelling = decoders.ByteLevel(), {}
    for sign in (chr(c) for c in range(0x21, 0x144)):
        text = decoder.decode([sign])
        if len(text) == 1 and text != "�" and ord(text) < 128:
            spelling[ord(text)] = sign
    # Bytes of longer characters: printable ones of Latin-1 spell themselves, the others follow in order.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in printable]
    spelling |= {byte: chr(byte) for byte in printable if byte > 127}
    return spelling | {byte: chr(256 + k) for k, byte in enumerate(rest) if byte > 127}


def test_equal_to_comparing_every_two_tokens(spark):
    rows = [(k, text, "p", "n") for k, text in enumerate(TEXTS)] + [(None, TEXTS[4], None, None), (3, "a", "", "")]
    found = alignment.align(spark.createDataFrame(rows, SCHEMA), BYTE_LEVEL, PIECES).collect()
    aligned = [(row[0], *tokens_of(row[1])) for row in rows]
    links = [[(a, b) for a, s, e in left for b, t, f in right if s < f and t < e] for _, left, right in aligned]
    counts = Counter(pair for pairs in links for pair in pairs)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    expected = Counter()
    for (doc_id, left, right), pairs in zip(aligned, links):
        stops = sorted({e for _, _, e in left} & {e for _, _, e in right})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (left, right))
                  for low, high in zip([0, *stops], stops)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if left else ""
        expected[(doc_id, len(left), len(right), len(stops), len(pairs), sum(counts[p] == highest[p[1]] for p in pairs),
                  sum(counts[p] for p in pairs), digest)] += 1
    assert Counter(tuple(r) for r in found) == expected
    assert sum(row[1] > 0 for row in expected) > 12


def test_no_documents(spark):
    assert alignment.align(spark.createDataFrame([], SCHEMA), BYTE_LEVEL, PIECES).count() == 0
