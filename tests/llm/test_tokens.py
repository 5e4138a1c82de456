"""Token ids against the tokenizer library itself, and keyed access to stored ids."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from revlake.llm import token_store
from revlake.llm.tokens import Encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SIGNS = [" ", " ", "\n", "\n", "\t", "\r", " ", "　", "a", "b", "é", "ß", "Z", "1", ".", ",", "'", "s", "'re",
         "!", "-", "_", "ª", "日", "́", "\x00", "\x1c", "<|endoftext|>"]


def test_ids_equal_those_of_whole_texts():
    # Made up for the test: short random strings of every kind of character.
    chosen = random.Random(5)
    texts = ["".join(chosen.choices(SIGNS, k=chosen.randint(0, 14))) for _ in range(20_000)] + [None]
    with open(TOKENIZER, encoding="utf-8") as file:
        definition = file.read()
    for plain_specials in (False, True):
        library = Tokenizer.from_str(definition)
        library.encode_special_tokens = plain_specials
        ids, ends = Encoder(definition, plain_specials).encode(pa.array(texts))
        found = [part.tolist() for part in np.split(ids, ends[:-1])]
        whole = library.encode_batch([text or "" for text in texts], add_special_tokens=False)
        assert found == [one.ids + [0] for one in whole]


def test_documents_are_fetched_from_several_shards(spark):
    rows = [(k // 3 if k < 90 else None, f"text {k} " * (k % 7)) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    store = token_store.write_store(docs, TOKENIZER, shard_bytes=500)
    assert token_store.read_sizes(spark, store).count() > 3
    library = Tokenizer.from_file(TOKENIZER)
    expected = {}
    for doc_id, text in rows:
        expected.setdefault(doc_id, []).append(library.encode(text).ids + [0])
    for keys in ([(5,)], [(None,)], [(29,), (700,), (0,)], []):
        found = {}
        asked = spark.createDataFrame(keys, "doc_id long")
        for row in token_store.fetch(spark, store, asked).collect():
            found.setdefault(row.doc_id, []).append(np.frombuffer(row.ids, "<u4").tolist())
        assert {k: sorted(v) for k, v in found.items()} == {
            key: sorted(expected[key]) for (key,) in keys if key in expected}


def test_an_empty_table_gives_an_empty_store(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    store = token_store.write_store(none, TOKENIZER)
    assert token_store.fetch(spark, store, none).count() == 0
    assert token_store.read_documents(spark, store).count() == 0
