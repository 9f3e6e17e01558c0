"""Tokenize batches of texts using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from starsift.llm.frames import split_batches
from starsift.llm.words import between, raw_bytes

ID_BYTES = 4
MAX_CACHED_WORDS = 400_000
_BATCH_BYTES = 4 << 20

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = f"^ ?[{_LETTERS}]+$"

# UTF-8 lead bytes that can never start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.isin(range(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5])

# Covers every kind of character that can be adjacent to a split point.
_PROBE_TEXT = "It's  a test, Été.\xa0 x.\nY\n\nz \n 12345 camelCase,and... \t(e ́) 日本 ΟΔΟΣ. end  "

# A record batch, its concatenated token ids, and each row's offsets into those ids.
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, path: str, end_id: int, directory: str | None = None) -> "Vocabulary":
        """Load a vocabulary file, resolving a relative path in ``directory`` or ``$TOKENIZER_DIR``."""
        directory = (
            os.environ.get("TOKENIZER_DIR", "") if directory is None else directory
        )
        return cls(Path(directory, path).read_text(encoding="utf-8"), end_id)

    @property
    def bits(self) -> int:
        """The minimum bit width that fits every token id."""
        ids = Tokenizer.from_str(self.definition).get_vocab().values()
        return max(1, self.end_id, *ids).bit_length()

    def encoder(
        self, spark: SparkSession
    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
        """Return an executor-side function that encodes each row's ``text`` and appends ``end_id``.

        The definition is broadcast, so executors don't need a copy of the file.
        """
        broadcast_definition = spark.sparkContext.broadcast(self.definition)
        end_id = self.end_id

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
            encoder = None
            for batch in split_batches(batches, max_bytes=_BATCH_BYTES):
                encoder = encoder or Encoder(broadcast_definition.value)
                ids, offsets = encoder.encode(batch["text"])
                yield batch, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                    len(offsets)
                )

        return encode


class Encoder:
    """Equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, but several times faster.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words, each
    distinct word is encoded once, and Arrow copies the cached token ids to every occurrence. Falls
    back to encoding whole texts if the tokenizer is not byte-level, or if splitting changes the
    encoding of a probe text.
    """

    def __init__(
        self, definition: str, max_cached_words: int = MAX_CACHED_WORDS
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the model's cache: it outlives the tokenizer, so workers would leak one per task.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._max_cached_words = max_cached_words
        self._spelling = self._letter_spelling()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content for token in added_tokens]
        # Whitespace before an added token is tokenized as trailing whitespace, so don't split it.
        self._starts_word = _IS_VISIBLE_LEAD_BYTE.copy()
        self._starts_word[[token.encode()[0] for token in self._added]] = False
        self.by_words = self._spelling is not None and self._passes_probe()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids (little-endian, 32-bit) and each text's offsets."""
        if self.by_words:
            return self._encode_by_words(texts)
        ids = [
            np.array(self._encode_whole(text), "<u4").tobytes()
            for text in texts.to_pylist()
        ]
        return _binary_to_ids(pa.array(ids, pa.binary()))

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Frequent words tend to be cached early, so evict the newest entries.
        if len(self._words) > self._max_cached_words:
            oldest = slice(self._max_cached_words // 2)
            self._words, self._ids = self._words[oldest], self._ids[oldest]
        words, word_offsets = _pretokenize(texts, self._starts_word)
        n_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_each(self._words[n_cached:])]
        )
        ids, offsets = _binary_to_ids(self._ids.take(dict_encoded.indices[n_cached:]))
        return ids, offsets[word_offsets]

    def _encode_each(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        plain_mask = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        ids, offsets = [], [0]
        for word, is_plain in zip(
            words.to_numpy(zero_copy_only=False), plain_mask.tolist()
        ):
            if is_plain:
                ids += [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            else:
                ids += self._encode_whole(word)
            offsets.append(len(ids))
        return ids_to_binary(np.array(ids, "<u4"), np.array(offsets))

    def _letter_spelling(self) -> list[str] | None:
        """Build a table mapping Latin letters and a leading space to their pre-tokenized form.

        This lets plain words skip normalization and pre-tokenization, which cost more than merging.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return None
        config = json.loads(pre_tokenizer.__getstate__())
        if all(
            step["type"] != "ByteLevel"
            for step in config.get("pretokenizers", [config])
        ):
            return None

        def preprocess(text: str) -> str:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )

        translation_table = [preprocess(chr(code_point)) for code_point in range(0x100)]
        translation_table[ord(" ")] = preprocess(" a").removesuffix(preprocess("a"))
        return translation_table

    def _passes_probe(self) -> bool:
        probe = " ".join(
            [_PROBE_TEXT, _LETTERS, *(f"{token} a{token}b" for token in self._added)]
        )
        return self._encode_by_words(pa.array([probe]))[
            0
        ].tolist() == self._encode_whole(probe)


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap sequences of little-endian 32-bit token ids in an Arrow binary array (zero-copy)."""
    byte_offsets = (offsets * ID_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pretokenize(
    texts: pa.Array, starts_word: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries into pieces that are mostly plain words.

    Splits before a space and around a line feed if ``starts_word`` is true for the next byte, and
    between a Latin letter and a following period or comma.
    """
    data, text_offsets = raw_bytes(texts)
    can_start_word = np.append(starts_word[data], False)
    can_start_word[text_offsets] = False
    is_split = np.append((data == ord(" ")) & can_start_word[1:], False)
    line_feeds = np.flatnonzero((data == ord("\n")) & can_start_word[1:])
    punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_byte, second_prev_byte = (
        data.take(punctuation - lag, mode="clip") for lag in (1, 2)
    )
    is_accented = (second_prev_byte == 0xC3) & (prev_byte & 0xDF != 0x97)
    after_letter = punctuation[between(prev_byte | 32, "a", "z") | is_accented]
    is_split[
        np.concatenate([line_feeds, line_feeds + 1, after_letter, text_offsets])
    ] = True
    splits = np.flatnonzero(is_split).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    return words, np.searchsorted(splits, text_offsets)


def _binary_to_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = raw_bytes(encoded)
    return data.view("<u4"), byte_offsets // ID_BYTES
