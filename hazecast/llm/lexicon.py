"""Map words to their input embeddings for the toxicity network.

Every word is represented by its character trigrams, which are hashed into shared buckets. With few
labels, giving every feature its own embedding would overfit. Dedicated embeddings are therefore
limited to the most frequent words, and to words and n-grams overrepresented in positive examples.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.llm.ragged import Ragged, sizes_to_offsets
from hazecast.llm.words import GOLDEN_GAMMA, hash_strings, split_words

# Character n-gram lengths, including the two word boundary markers.
_CHAR_NGRAM_LENGTHS = range(3, 7)
# Minimum likelihood-ratio (G-test) statistic for a key to be discriminative (p of about 1e-5).
_MIN_EVIDENCE = 18.0
_FILTER_SHIFT = np.uint64(64 - 18)


def split_normalized_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Apply ``split_words`` after lowercasing and replacing ASCII punctuation with spaces."""
    translation_table = [
        byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
    ]
    text_bytes = Ragged.from_binary(pc.utf8_lower(texts))
    normalized = np.frombuffer(
        text_bytes.values.tobytes().translate(bytes(translation_table)), np.uint8
    )
    return split_words(text_bytes.with_values(normalized).to_binary().view(pa.string()))


def is_word_key(keys: np.ndarray) -> np.ndarray:
    """Return a mask of whole-word keys. The lowest bit is 1 for words and 0 for character n-grams."""
    return (keys & np.uint64(1)).astype(bool)


def lookup_embedding_indices(
    keys: np.ndarray, buckets: int, vocabulary: pa.Array
) -> Ragged:
    """Return the embedding indices for each word. Only the empty word has none.

    A word and its character n-grams have dedicated indices if they are in the sorted ``keys``. The
    trigram hash ``buckets`` are indexed after those.
    """
    key_filter = np.zeros(1 << (64 - int(_FILTER_SHIFT)), bool)
    key_filter[keys >> _FILTER_SHIFT] = True
    word_ids, embedding_indices = [], []
    for length, (key_word_ids, hashes) in zip(
        (None, *_CHAR_NGRAM_LENGTHS), _iter_subword_keys(vocabulary), strict=True
    ):
        if length == _CHAR_NGRAM_LENGTHS.start:
            word_ids.append(key_word_ids)
            embedding_indices.append(
                len(keys) + (hashes >> np.uint64(32)).view(np.int64) % buckets
            )
        candidates = np.flatnonzero(
            key_filter[(hashes >> _FILTER_SHIFT).view(np.int64)]
        )
        key_indices = np.searchsorted(keys, hashes[candidates], side="right") - 1
        found = keys[key_indices] == hashes[candidates]
        word_ids.append(key_word_ids[candidates[found]])
        embedding_indices.append(key_indices[found])
    word_ids = np.concatenate(word_ids)
    counts = np.bincount(word_ids, minlength=len(vocabulary))
    return Ragged(
        np.concatenate(embedding_indices)[np.argsort(word_ids, kind="stable")],
        sizes_to_offsets(counts),
    )


def select_embedding_keys(
    word_ids: Ragged,
    vocabulary: pa.Array,
    labels: np.ndarray,
    max_common_words: int,
    max_discriminative_keys: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys to embed and the log lift of each in the positive examples."""
    distinct_words = word_ids.distinct()[0]
    doc_freq = np.bincount(distinct_words.values, minlength=len(vocabulary))
    pos_freq = np.bincount(
        distinct_words.values, labels[distinct_words.owners], len(vocabulary)
    )
    base_rate = (pos_freq.sum() + 1) / (doc_freq.sum() + 2)

    discriminative = []
    for key_word_ids, hashes in _iter_subword_keys(vocabulary):
        keys = np.unique(hashes[pos_freq[key_word_ids] > 0])
        key_indices = np.searchsorted(keys, hashes)
        found = np.append(keys, np.uint64(0))[key_indices] == hashes
        positives, total = (
            np.bincount(key_indices[found], freq[key_word_ids[found]])
            for freq in (pos_freq, doc_freq)
        )
        positives = positives[: len(keys)]
        total = total[: len(keys)]
        negatives = total - positives
        expected = total * base_rate
        g_statistic = 2 * positives * np.log(positives / expected)
        g_statistic += (
            2 * negatives * np.log(np.maximum(negatives, 1) / (total - expected))
        )
        lift = np.log((positives + 1) / (negatives * base_rate / (1 - base_rate) + 1))
        selected = (g_statistic >= _MIN_EVIDENCE) & (lift > 1)
        discriminative += zip(
            g_statistic[selected], keys[selected], lift[selected], strict=True
        )

    common_words = vocabulary.take(
        np.argsort(-doc_freq, kind="stable")[:max_common_words]
    )
    lift_by_key = dict.fromkeys(next(_iter_subword_keys(common_words))[1], 0.0)
    lift_by_key |= {
        key: lift
        for _, key, lift in sorted(discriminative, reverse=True)[
            :max_discriminative_keys
        ]
    }
    keys = sorted(lift_by_key)
    return np.array(keys, np.uint64), np.array(
        [lift_by_key[key] for key in keys], np.float32
    )


def _iter_subword_keys(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(word_ids, keys)`` for the whole words, then for each character n-gram length."""
    yield np.arange(len(vocabulary)), hash_strings(vocabulary) | np.uint64(1)
    padded = pc.binary_join_element_wise("", vocabulary, "", " ")
    text = Ragged.from_binary(padded).values.tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_ids = np.repeat(
        np.arange(len(padded), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )
    hashes = code_points * GOLDEN_GAMMA
    for length in range(2, _CHAR_NGRAM_LENGTHS.stop):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * GOLDEN_GAMMA
        if length in _CHAR_NGRAM_LENGTHS:
            within_word = np.flatnonzero(
                word_ids[: len(hashes)] == word_ids[length - 1 :]
            )
            yield word_ids[within_word], hashes[within_word] << np.uint64(1)
