"""Tokenize batches of texts and compute 64-bit hashes of their words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.ragged import Ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + GOLDEN_GAMMA
    values ^= values >> np.uint64(30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a tabulation hash of each string by summing one hash per (position, byte) pair."""
    data = Ragged.from_binary(strings)
    positions = np.arange(len(data.values)) - np.repeat(data.starts[:-1], data.sizes)
    prefix_sums = np.zeros(len(data.values) + 1, np.uint64)
    np.cumsum(
        mix64((positions << 8 | data.values).view(np.uint64)), out=prefix_sums[1:]
    )
    return mix64(np.diff(prefix_sums[data.starts]))


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace and return each text's word indices and the vocabulary."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = Ragged(
        encoded.indices.to_numpy(), word_lists.offsets.to_numpy().astype(np.int64)
    )
    return (
        codes.where(codes.values != encoded.dictionary.index("").as_py()),
        encoded.dictionary,
    )


def hash_words(texts: pa.Array) -> Ragged:
    """Hash each word of each text."""
    codes, vocabulary = split_words(texts)
    return codes.with_values(hash_strings(vocabulary)[codes.values])


def hash_ngrams(hashes: Ragged, length: int) -> Ragged:
    """Hash each row's n-grams of the given ``length``. A shorter, non-empty row yields one hash."""
    row_ends = np.repeat(hashes.starts[1:], hashes.sizes)
    remaining = row_ends - np.arange(len(row_ends))
    ngram_hashes = hashes.values
    for offset in range(1, length):
        ngram_hashes = mix64(ngram_hashes)
        ngram_hashes[:-offset] += hashes.values[offset:] * (
            remaining[:-offset] > offset
        )
    is_ngram_start = remaining >= length
    is_ngram_start[hashes.firsts] = True
    return hashes.with_values(ngram_hashes).where(is_ngram_start)
