"""Encode texts with a published BPE tokenizer and decode them again, whatever their length.

Works with tokenizer files whose pre-tokenizer drops white space: their words are encoded
independently, so each distinct word is encoded once and remembered.

A word may itself be very long (text without any space).  Its unsplit parts are encoded by tree
concatenation: pieces are encoded in parallel, then neighbours are joined pairwise.  At a join, a
window of tokens around the cut is encoded again, growing until its outermost tokens agree with
both sides; every pair of neighbouring tokens then occurs in a true encoding, which makes the whole
one the tokenizer's own.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

LONG_WORD = 4096
PIECE = 2048
CACHED_WORDS = 200_000
CHUNK_BYTES = 2_000_000


class WordEncoder:
    """A tokenizer with a memory for words and a way through words of any length."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.definition = definition
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = {t.content: i for i, t in added.items()}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.tokens = pa.array([self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())], pa.string())

    @cached_property
    def suffix(self) -> str:
        return json.loads(self.definition)["model"].get("end_of_word_suffix") or ""

    def _model_alone(self, suffix: str | None) -> Tokenizer:
        """The BPE model without any text processing around it; made only if a long word needs it."""
        plain = {**json.loads(self.definition), "normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": []}
        plain["model"] = {**plain["model"], "end_of_word_suffix": suffix}
        return Tokenizer.from_str(json.dumps(plain))

    @cached_property
    def ending(self) -> Tokenizer:
        """Encodes a part that ends a word."""
        return self._model_alone(self.suffix or None)

    @cached_property
    def inner(self) -> Tokenizer:
        """Encodes a part that the word goes on after."""
        return self._model_alone(None)

    def _words(self, words: list[str]) -> list[bytes]:
        """Token ids of distinct words.  Two generations are remembered; the older one is dropped
        when the newer one is full, and words still in use move on."""
        if len(self.known) > CACHED_WORDS:
            self.before, self.known = self.known, {}
        known, before = self.known, self.before
        new = [w for w in words if w not in known and w not in before and len(w) <= LONG_WORD]
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            known[word] = np.array(found.ids, "<u4").tobytes()
        out = []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = before.get(word)
                if ids is None:
                    ids = self._long_word(word)
                else:
                    known[word] = ids
            out.append(ids)
        return out

    def encode(self, texts: pa.Array) -> pa.Array:
        """Per text its token ids as binary, four little-endian bytes each.

        Words are looked up once per call; Arrow puts their ids side by side in the texts' order, so
        that the ids of a text are one slice.
        """
        texts = pc.replace_substring(texts.cast(pa.large_string()), "\n", " ")
        lists = pc.split_pattern(texts, " ")
        words = lists.flatten().dictionary_encode()
        ids = pa.array(self._words(words.dictionary.to_pylist()), pa.large_binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64) if len(ids) else np.zeros(1, np.int64)
        bounds = ends[lists.offsets.to_numpy()]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), ids.buffers()[2]])

    def _long_word(self, word: str) -> bytes:
        ids: list[int] = []
        for part in self.special_pattern.split(word) if self.special_pattern else [word]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                normal = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
                for unsplit, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                    ids += self.encode_unsplit(unsplit)
        return np.array(ids, "<u4").tobytes()

    def encode_unsplit(self, text: str) -> list[int]:
        """Encode one part that the pre-tokenizer leaves whole, by tree concatenation."""
        cuts = [text[at:at + PIECE] for at in range(0, len(text), PIECE)]
        parts = [e.ids for e in self.inner.encode_batch(cuts[:-1], add_special_tokens=False)]
        parts.append(self.ending.encode(cuts[-1], add_special_tokens=False).ids)
        while len(parts) > 1:
            joined = [self._join(parts[i], parts[i + 1], i + 2 == len(parts)) for i in range(0, len(parts) - 1, 2)]
            parts = joined + parts[len(joined) * 2:]
        return parts[0]

    def _join(self, left: list[int], right: list[int], at_end: bool) -> list[int]:
        reach = 4
        while True:
            a, b = left[-reach:], right[:reach]
            last = at_end and len(b) == len(right)
            window = "".join(map(self.inner.id_to_token, a + b))
            if last and self.suffix:
                window = window.removesuffix(self.suffix)
            ids = (self.ending if last else self.inner).encode(window, add_special_tokens=False).ids
            if (len(a) == len(left) or ids[0] == a[0]) and (len(b) == len(right) or ids[-1] == b[-1]):
                return left[:-reach] + ids + right[reach:]
            reach *= 2

    def decode(self, encoded: pa.Array) -> pa.Array:
        """The tokenizer's decoding of each text's ids, special tokens kept.

        A tokenizer file without a decoder joins its tokens by single spaces.
        """
        bounds = np.frombuffer(encoded.buffers()[1], np.int64) // 4
        ids = np.frombuffer(encoded.buffers()[2] or b"", "<u4")[:bounds[-1]]
        if self.tokenizer.decoder is None:
            return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.tokens.take(pa.array(ids))), " ")
        lists = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(self.tokenizer.decode_batch(lists, skip_special_tokens=False), pa.large_string())


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(definition) -> WordEncoder:
    """The encoder of a broadcast tokenizer file; a worker keeps it, and its words, between tasks."""
    key = hash(definition.value)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition.value)
    return _ENCODERS[key]


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, token_ids, decoded) of every row, from its whole text.

    ``token_ids`` is binary, four little-endian bytes per token; ``decoded`` is the tokenizer's own
    decoding with special tokens kept.  Null counts as empty and gives no tokens and an empty text.
    The tokenizer file is read once, where the job starts, and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        encoder = _encoder(definition)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
            at = 0
            while at < len(texts):
                upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + CHUNK_BYTES, "right")))
                ids = encoder.encode(texts.slice(at, upto - at))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, upto - at), ids.cast(pa.binary()), encoder.decode(ids).cast(pa.string())],
                    ["id", "token_ids", "decoded"])
                at = upto

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = texts.mapInArrow(encode, f"id {texts.schema['id'].dataType.simpleString()}, token_ids binary, decoded string")
    return out.withColumnRenamed("id", id_col)
