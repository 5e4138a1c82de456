"""Token ids of whole texts, encoded a distinct word at a time.

A byte-level tokenizer first cuts a text into words and then encodes each word
by itself. Most words of a corpus are repetitions, so each distinct one is
encoded once per worker process and the ids of a text are gathered from that table. The
result equals encoding the whole text.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

END_OF_DOCUMENT = 0

# Unicode's white space.
WHITE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# Texts are cut before the white space that a visible character follows, and between a letter
# and punctuation: the tokenizer joins nothing across these places. Of several white spaces in
# a row only the last is cut off, as the others form one word; a single line break is one itself.
_CUT = "\x00"
_SEVERAL = f"[{WHITE}][{WHITE}]"
_LAST = (f"([{WHITE}])([^{WHITE}])", _CUT + r"\1\2")
_PUNCTUATION = (r"(\pL)([.,])", r"\1" + _CUT + r"\2")
# Words that are one word to the tokenizer, too: a space and Latin letters.
_LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_PLAIN = re.compile(f" ?[{_LATIN}]+")
# Words kept in the table; a full table is emptied, which costs time only.
_TABLE_WORDS = 600_000


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """The tokenizer file, read here and sent to each worker process once."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"definition": file.read()})


def shared_encoder(tokenizer: Broadcast) -> Encoder:
    """This worker process's encoder, which keeps its table of words between tasks."""
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    return tokenizer.value["encoder"]


class Encoder:
    """Encodes batches of texts into one flat array of ids.

    A special token's string in a text gives that token, or is plain text with `plain_specials`.
    """

    def __init__(self, definition: str, plain_specials: bool = False):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = plain_specials
        self._model = self._tokenizer.model
        letters = [chr(c) for c in range(0x250) if _PLAIN.fullmatch(chr(c))] + [" "]
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {ord(c): spelled(c)[0][0] for c in letters}
        specials = [] if plain_specials else self._tokenizer.get_added_tokens_decoder().values()
        self._uncut = "|".join([_CUT, *(re.escape(token.content) for token in specials)])
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        spelling, tokenize, kind = self._spelling, self._model.tokenize, self.dtype
        code = {2: "H", 4: "I"}[kind.itemsize]
        others = []
        for word in words:
            if _PLAIN.fullmatch(word):
                tokens = tokenize(word.translate(spelling))
                self._known[word] = array(code, [token.id for token in tokens]).tobytes()
            else:
                others.append(word)
        found = self._tokenizer.encode(others, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, kind).tobytes()
        counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(others))
        ends = (np.cumsum(counts) * kind.itemsize).tolist()
        self._known.update(zip(others, [ids[a:b] for a, b in zip([0, *ends], ends)]))

    def cut(self, texts: pa.Array) -> pa.Array:
        """Each text as a list of its words, which can be encoded by themselves."""
        several = pc.match_substring_regex(texts, _SEVERAL)
        words = pc.replace_substring(pc.replace_substring(texts, " ", _CUT + " "), "\n", _CUT + "\n" + _CUT)
        if pc.any(several).as_py():
            words = pc.replace_with_mask(
                words, several, pc.replace_substring_regex(texts.filter(several), *_LAST))
        return pc.split_pattern(pc.replace_substring_regex(words, *_PUNCTUATION), _CUT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, each text closed by the end id, and
        where each text's ids end. A null text is an empty one."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self._uncut)
        words = self.cut(pc.if_else(whole, pa.scalar("", pa.large_string()), texts))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in self._known]
        if len(self._known) + len(new) > _TABLE_WORDS:
            self._forget()
            new = distinct
        if new:
            self._learn(new)
        cells = pa.array([self._known[word] for word in distinct], pa.large_binary())
        found = cells.take(coded.indices)
        _, stops, data = found.buffers()
        stops = np.frombuffer(stops, np.int64, len(found) + 1) // self.dtype.itemsize
        ids = np.frombuffer(data or b"", self.dtype, stops[-1])
        ends = stops[words.offsets.to_numpy() - words.offsets[0].as_py()]
        lengths = np.diff(ends)
        if pc.any(whole).as_py():
            return self._with_whole(texts, whole.to_numpy(zero_copy_only=False), ids, lengths)
        return np.insert(ids, ends[1:], END_OF_DOCUMENT), np.cumsum(lengths + 1)

    def _with_whole(self, texts, whole, ids, lengths) -> tuple[np.ndarray, np.ndarray]:
        """As encode, with the texts that hold the cut mark or a special token encoded in one piece."""
        parts, stops = [], np.concatenate([[0], np.cumsum(lengths)])
        for k, uncut in enumerate(whole):
            own = ids[stops[k]:stops[k + 1]]
            if uncut:
                own = np.array(self._tokenizer.encode(
                    texts[k].as_py(), add_special_tokens=False).ids, self.dtype)
            parts += [own, np.array([END_OF_DOCUMENT], self.dtype)]
        return np.concatenate(parts), np.cumsum([len(a) + 1 for a in parts[::2]])


def slices(batches, most_bytes: int = 8 << 20, column: str = "text"):
    """Record batches cut so that their texts (or another column's bytes) stay small; a
    longer text is a slice of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
        at, stops = 0, np.cumsum(sizes)
        while at < len(batch):
            before = stops[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(stops, before + most_bytes, "right")))
            # Copied, not sliced: some string functions of Arrow misread a slice's offset.
            yield batch.take(pa.array(range(at, end)))
            at = end
