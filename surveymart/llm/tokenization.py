"""Encode texts inside Spark tasks using a tokenizer file."""

from __future__ import annotations

import hashlib
import os
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from importlib import metadata
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from surveymart.llm.batches import flat_bytes
from surveymart.llm.words import Words, split_words_by_mask

# Token IDs are serialized as raw bytes of this dtype, which is far cheaper than numeric arrays.
ID_TYPE = np.dtype("<u4")

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_SPACE, _IS_LETTER, _IS_MARK = (
    np.array([chr(byte) in chars for byte in range(256)])
    for chars in (string.whitespace, string.ascii_letters, ".,;:!?#$%&*")
)
# This text exposes any dependence of the token IDs on whitespace, case or adjacent words.
_PROBE_TEXT = " It'S  12 34,\tof THE\r\n(New York). a.'s b,,c; d:e! f?! . \u0301e\x0b'll\x0c\u4e2d \u6587 I\u0307\n\n"

_WORD_CACHE_BYTES = 32 << 20
_MAX_CHUNKS = 256
_WORDS_PER_CALL = 100


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition. It is serialized with the tasks, so executors need only the library, not the file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Read a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            Path(path).suffix
        )
        if not library:
            raise ValueError(f"expected a .json or .model tokenizer file, not {path}")
        return cls(library, Path(path).read_bytes())

    @cached_property
    def version(self) -> str:
        """A digest of the file content and the library version."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)}\n".encode() + self.content
        ).hexdigest()

    @cached_property
    def reads_word_by_word(self) -> bool:
        """Whether encoding lowercased words and punctuation separately gives the same IDs, regardless of whitespace."""
        if self.library != "tokenizers":
            return False
        tokenizer = self.load()
        words = (
            _pretokenize(pa.array([_PROBE_TEXT.encode()], pa.large_binary()))
            .values.cast(pa.string())
            .to_pylist()
        )
        text_ids, *word_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (_PROBE_TEXT, *words)
        )
        return text_ids == [token_id for ids in word_ids for token_id in ids]

    def load(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        """Load the underlying tokenizer with truncation and padding disabled."""
        if self.library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self.content)
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class Encoder:
    """Encodes UTF-8 texts as token IDs, without adding BOS, EOS or other special tokens.

    If the tokenizer encodes words independently, each distinct word is encoded once and cached, giving the same IDs
    several times faster. Broadcast the encoder so that each Python worker reuses its bounded cache across tasks.
    """

    def __init__(self, file: TokenizerFile) -> None:
        self._file = file
        self._by_word = file.reads_word_by_word
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        return self._file.load()

    def encode(self, texts: pa.LargeBinaryArray) -> list[bytes]:
        """Return each text's token IDs as the raw bytes of an ``ID_TYPE`` array."""
        if not self._by_word:
            return list(map(self._encode_whole, texts.to_pylist()))
        words = _pretokenize(texts)
        dict_array = words.values.dictionary_encode()
        ids, offsets = flat_bytes(
            self._encode_words(dict_array.dictionary).take(dict_array.indices)
        )
        encoded = [
            ids[start:end].tobytes() for start, end in pairwise(offsets[words.bounds])
        ]
        # Added tokens are matched first and verbatim, so texts that may contain one are encoded without splitting.
        if patterns := [
            re.escape(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]:
            for index in np.flatnonzero(
                pc.match_substring_regex(texts, "|".join(patterns), ignore_case=True)
            ):
                encoded[index] = self._encode_whole(texts[index].as_py())
        return encoded

    def _encode_whole(self, raw: bytes) -> bytes:
        text = raw.decode(errors="replace")
        if self._file.library == "sentencepiece":
            return np.array(self._tokenizer.encode(text), ID_TYPE).tobytes()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.cast(pa.binary())
        # Looking up cached words in the current batch keeps the hash table small and avoids indexing the cache.
        hits = self._known.append_column(
            "place", pc.index_in(self._known["word"], words)
        ).drop_null()
        miss_indices = np.flatnonzero(
            np.bincount(hits["place"], minlength=len(words)) == 0
        )
        new_words = words.take(miss_indices)
        new_ids = [
            ids
            for batch in batched(new_words.to_pylist(), _WORDS_PER_CALL)
            for ids in self._encode_each(batch)
        ]
        new_entries = pa.table([new_words, new_ids], schema=self._known.schema)
        self._known = pa.concat_tables([self._known, new_entries])
        # The most frequent words are cached first, so evict the newest entries.
        while self._known.nbytes > _WORD_CACHE_BYTES:
            self._known = self._known[: len(self._known) * 7 // 8]
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        ids = pa.concat_arrays([*hits["ids"].chunks, *new_entries["ids"].chunks])
        return ids.take(np.argsort(np.append(hits["place"], miss_indices))).cast(
            pa.large_binary()
        )

    def _encode_each(self, words: Sequence[bytes]) -> list[bytes]:
        texts = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        id_bytes = np.array(encoding.ids, ID_TYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        return [id_bytes[start:end] for start, end in pairwise(offsets.tolist())]


def _pretokenize(texts: pa.LargeBinaryArray) -> Words:
    """Lowercase A-Z, then split on ASCII whitespace and wherever a punctuation mark follows an ASCII letter."""
    data, offsets = flat_bytes(texts)
    punct_positions = np.flatnonzero(_IS_MARK.take(data))
    split_points = np.append(
        offsets, punct_positions[_IS_LETTER[data[punct_positions - 1]]]
    )
    return split_words_by_mask(
        _LOWER.take(data), ~_IS_SPACE.take(data), offsets, split_points
    )
