"""Tokenize batches of text into dictionary-encoded words, so expensive work runs once per distinct word in a batch."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.support.arrays import (
    binary_array,
    distinct,
    to_byte_buffers,
    hash_each,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

_ASCII_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """`index` holds the words of all texts in order, as indices into `vocabulary`; `counts` is the words per text."""

    vocabulary: pa.Array
    index: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, counts: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        return hash_each(
            self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )

    def hashed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the most compressible form: delta-encoded sorted hashes, each word's index into them, and counts."""
        hashes, inverse = distinct(self.hashes())
        return np.diff(hashes, prepend=np.uint64(0)), inverse[self.index], self.counts

    def where(self, vocab_mask: pa.Array) -> TokenizedTexts:
        """Keep only the words selected by `vocab_mask`, which has one boolean per vocabulary entry."""
        mask = vocab_mask.to_numpy(zero_copy_only=False)
        if mask.all():
            return self
        token_mask = mask[self.index]
        new_idx = (np.cumsum(mask) - 1).astype(np.int32)
        return TokenizedTexts(
            self.vocabulary.filter(vocab_mask),
            new_idx[self.index[token_mask]],
            row_sums(token_mask, self.counts),
        )

    def split_into(self, subtokens: TokenizedTexts) -> TokenizedTexts:
        """Replace each word with its subtokens, given the tokenization of each vocabulary entry."""
        lengths = subtokens.counts[self.index]
        index = subtokens.index[
            concat_ranges(lengths_to_offsets(subtokens.counts)[self.index], lengths)
        ]
        return TokenizedTexts(
            subtokens.vocabulary, index, row_sums(lengths, self.counts)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = TokenizedTexts.of(
        word_lists.flatten(), word_lists.value_lengths().to_numpy().astype(np.int64)
    )
    return words.where(pc.not_equal(words.vocabulary, ""))


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase runs of Unicode letters, marks and digits."""
    data, offsets = to_byte_buffers(texts)
    words = split_words(
        binary_array(
            data.tobytes().translate(_ASCII_NORMALIZATION_TABLE), offsets
        ).view(pa.large_string())
    )
    lowercased = pc.utf8_lower(words.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    separated = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", " "
    )
    return words.split_into(
        split_words(pc.replace_with_mask(lowercased, has_non_alnum, separated))
    )
