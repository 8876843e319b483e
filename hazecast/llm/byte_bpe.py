"""Byte-level BPE for whole batches of texts, in which each distinct word is encoded once.

The ids are those that the ``tokenizers`` library gives for the same file, at about eight times
its speed.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from hazecast.llm.ragged import Ragged

# How byte-level BPE splits text before merging. Its rule for the last white space before a word
# is applied by ``_cut_words``, which spares the pattern a lookahead that overflows on long runs.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# Unicode's white space in UTF-8. Python also counts the four information separators.
_WHITE_SPACE = [
    chr(c).encode() for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c < 0x20
]
# Words are encoded in one call with this between them. It holds a cut, so no word contains it.
_SEPARATOR = "< >"
_SEPARATOR_ID = 2**32 - 2


class ByteBpeTokenizer:
    """The tokenizer in a ``tokenizers`` JSON file. It travels with tasks, which need no file.

    The string of an added token gives its id. Without ``match_added`` it is ordinary text, so that
    no document can inject one.
    """

    def __init__(self, path: str, match_added: bool = True) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (
            spec["normalizer"]
            or not plain.items() <= (spec["pre_tokenizer"] or {}).items()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        added = {token["id"]: token["content"] for token in spec["added_tokens"]}
        self._added = (
            sorted(added.items(), key=lambda own: -len(own[1])) if match_added else []
        )
        alphabet = _build_byte_alphabet()
        ranks = {
            token.translate(alphabet).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if rank not in added
        }
        self._encoding = tiktoken.Encoding(
            "byte-level",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR: _SEPARATOR_ID},
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """The ids of each text; a null text has none."""
        return self._encode_around(texts.fill_null(""), self._added)

    def _encode_around(self, texts: pa.Array, added: list[tuple[int, str]]) -> Ragged:
        """Encode the parts between the first of the ``added`` tokens, and put its id between."""
        if not added:
            return self._encode_plain(texts)
        (token_id, token), *others = added
        parts = pc.split_pattern(texts, token)
        ids = self._encode_around(parts.flatten(), others)
        firsts = parts.offsets.to_numpy()
        values = np.insert(ids.values, np.delete(ids.starts, firsts), token_id)
        return Ragged(values, ids.starts[firsts] + firsts - np.arange(len(firsts)))

    def _encode_plain(self, texts: pa.Array) -> Ragged:
        data = Ragged.from_binary(texts)
        cuts = _find_word_boundaries(data)
        words = Ragged(data.values, cuts).to_binary().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices.to_numpy())
        return Ragged(ids.values, ids.starts[np.searchsorted(cuts, data.starts)])

    def _encode_words(self, words: pa.Array) -> Ragged:
        ended = pc.binary_join_element_wise(words, b"", _SEPARATOR.encode())
        joined = Ragged.from_binary(ended).values.tobytes().decode()
        ids = self._encoding.encode_to_numpy(joined, allowed_special="all")
        ends = np.flatnonzero(ids == _SEPARATOR_ID) + 1
        return Ragged(ids, np.append(0, ends)).where(ids != _SEPARATOR_ID)


def _build_byte_alphabet() -> dict[int, int]:
    """The file writes visible Latin-1 bytes as themselves, and the rest from U+0100 on."""
    hidden = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(hidden, 0x100))


def _find_word_boundaries(data: Ragged) -> np.ndarray:
    """The bounds of the texts, and each last white space that has more of its text after it."""
    padded = np.append(data.values, np.zeros(3, np.uint8))
    may_start = np.zeros(256, bool)
    may_start[[space[0] for space in _WHITE_SPACE]] = True
    suspects = np.flatnonzero(may_start[padded])

    widths = np.zeros(len(padded), np.uint8)
    widths[suspects] = padded[suspects] < 0x80
    wide = suspects[widths[suspects] == 0]
    leading = padded[wide].astype(np.int64)
    for width in (2, 3):
        leading = leading << 8 | padded[wide + width - 1]
        known = [int.from_bytes(space) for space in _WHITE_SPACE if len(space) == width]
        widths[wide[np.isin(leading, known)]] = width

    cuts = np.zeros(len(padded), bool)
    cuts[data.starts] = True
    spaces = suspects[widths[suspects] > 0]
    following = spaces + widths[spaces]
    cuts[spaces[(widths[following] == 0) & ~cuts[following]]] = True
    return np.flatnonzero(cuts)
