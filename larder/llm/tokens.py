"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from larder.llm.tasks import to_list_array
from larder.llm.words import Words

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "word_bpe_49k.json"

_REMEMBERED_WORDS = 1_000_000
# Longer words, such as encoded files or whole sentences in a script without spaces, rarely repeat.
_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 512
# A tokenizer is assumed to ignore whitespace if encoding this text whole and word by word gives the same ids.
_WHITE_SPACE_PROBE = " It's  two\twords,\r\nof the 12 kinds . \u0301e\x0b\x0cEnd \n\n"


class _WordCache:
    """A bounded cache of short words and their token ids, stored as two compact arrays."""

    def __init__(self) -> None:
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def add(self, words: pa.StringArray, ids: pa.ListArray) -> None:
        is_short = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_BYTES)
        words = words.filter(is_short)
        ids = ids.filter(is_short)
        # Frequent words tend to appear early, so evict the newest entries when the cache is full.
        num_retained = (
            len(self.words)
            if len(self.words) < _REMEMBERED_WORDS
            else _REMEMBERED_WORDS * 3 // 4
        )
        self.words, self.ids = pa.concat_arrays(
            [self.words[:num_retained], words]
        ), pa.concat_arrays([self.ids[:num_retained], ids])


@lru_cache(maxsize=1)
def _get_word_cache(definition: str) -> _WordCache:
    """Return the word cache for this tokenizer definition, reused across tasks in a worker process."""
    return _WordCache()


class Encoder:
    """Encodes text slices. If the tokenizer ignores whitespace, token ids are cached per word."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _get_word_cache(definition)
        per_word_ids = self._encode_words(_WHITE_SPACE_PROBE.split()).flatten()
        self._by_word = np.array_equal(
            per_word_ids, self._encode_text(_WHITE_SPACE_PROBE)
        )

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. No special tokens are added."""
        if not self._by_word:
            encoded = [self._encode_text(text) for text in texts.to_pylist()]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        words = Words.of(texts)
        ids_by_word = self._look_up(words.vocabulary)
        return ids_by_word.take(words.codes).flatten().to_numpy(), words.total(
            ids_by_word.value_lengths()
        )

    def _look_up(self, vocabulary: pa.StringArray) -> pa.ListArray:
        vocab_indices = pc.index_in(self._memory.words, vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        cached_ids = self._memory.ids.filter(vocab_indices.is_valid())
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        word_batches = np.array_split(
            new_words.to_numpy(zero_copy_only=False),
            len(miss_indices) // _WORDS_PER_CALL + 1,
        )
        new_ids = pa.concat_arrays(
            [self._encode_words(words.tolist()) for words in word_batches]
        )
        self._memory.add(new_words, new_ids)
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(np.array(encoding.ids, TOKEN_ID_DTYPE), token_counts)


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer definition broadcast to the executors, so only the driver needs the file."""

    definition: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | os.PathLike | None = None
    ) -> "SharedTokenizer":
        """Read and broadcast a tokenizer file. Defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        return cls(spark.sparkContext.broadcast(path.read_text(encoding="utf-8")))

    def encoder(self) -> Encoder:
        """Create an encoder for a single task."""
        return Encoder(self.definition.value)
