"""Vectorized tokenization of text batches. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from larder.llm.tasks import lengths_to_offsets

# Constants from the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash to an integer array."""
    values = values.astype(np.uint64) + _GOLDEN_RATIO
    for shift, multiplier in _MIX_STEPS:
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes and the offsets delimiting each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. Expensive operations run once per vocabulary entry."""

    vocabulary: pa.StringArray
    # Per word: its vocabulary index and the index of its source text.
    codes: np.ndarray
    owners: np.ndarray
    # Word count per text.
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        """Tokenize ``texts``, which must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_non_empty]
        codes = encoded.indices.to_numpy()[is_non_empty].astype(np.int64)
        return cls(
            encoded.dictionary,
            codes,
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum values by text, given one integer per word."""
        return np.diff(lengths_to_offsets(word_values)[lengths_to_offsets(self.counts)])

    def total(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum values over each text's words, given one integer per vocabulary entry."""
        return self.sum_by_text(np.asarray(vocab_values)[self.codes])

    def characters_among(self, characters: str) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each vocabulary entry."""
        byte_mask = np.zeros(256, bool)
        byte_mask[list(characters.encode("ascii"))] = True
        vocab_bytes, offsets = utf8_bytes(self.vocabulary)
        return np.diff(lengths_to_offsets(byte_mask[vocab_bytes])[offsets])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash and start position of every shingle of ``width`` consecutive words.

        A text with at least one but fewer than ``width`` words produces a single shingle of all its words.
        """
        vocab_entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_entries), np.uint64, len(vocab_entries)
        )
        positions = np.arange(len(self.codes))
        # Zero-pad between texts so shingles never cross a text boundary.
        padded_positions = positions + self.owners * width
        padded_length = len(positions) + len(self.counts) * width
        padded_hashes = np.zeros(padded_length + width, np.uint64)
        padded_hashes[padded_positions] = vocab_hashes[self.codes]
        shingle_hashes = np.zeros(padded_length, np.uint64)
        for offset in range(width):
            shingle_hashes *= _GOLDEN_RATIO
            shingle_hashes += padded_hashes[offset : offset + padded_length]
        last_starts = lengths_to_offsets(self.counts)[:-1] + np.maximum(
            self.counts - width, 0
        )
        starts = np.flatnonzero(positions <= last_starts[self.owners])
        return mix64(shingle_hashes[padded_positions[starts]]), starts
