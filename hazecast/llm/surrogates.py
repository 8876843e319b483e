"""PII pseudonymization with keyed surrogates that preserve entity type, format, script and gender.

A keyed permutation arranges all values of a format in a cycle, and each value is replaced by its
successor. If the successor collides with a real value or another surrogate, a later candidate from
elsewhere in the cycle is used. A densely used format falls back to candidates one character longer.

A name, address, number or credential maps to the same surrogate everywhere, so these identifiers
are checked for collisions across the whole corpus. Only the colliding identifiers are joined back
to the documents, each as a rank in its candidate sequence.
"""

import hashlib
import math
import string
import unicodedata
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain, islice, zip_longest

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.collisions import resolve_collisions
from hazecast.llm.entities import Entity, find_entities, iban_remainder, luhn_remainder
from hazecast.llm.frames import (
    BROADCAST_ROWS,
    ScratchSpace,
    map_texts,
    temp_column_name,
)
from hazecast.llm.person_names import (
    GIVEN_NAMES,
    SYNTHETIC_NAME_SUFFIXES,
    INFLECTED_SURNAME_SUFFIXES,
)
from hazecast.runtime import materialize

# An entity's kind and its canonical value.
EntityValue = tuple[str, str]

# Sets of interchangeable characters. Vowels are kept separate so surrogates stay pronounceable.
_ALPHABETS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëíîïóôöúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
_VOWELS = "aeiouаеиоуыэюяйαεηιουω"
_HEX_ALPHABETS = (string.digits, "abcdef")
# Valid IPv4 octet values, keyed by number of digits.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_FEISTEL_ROUNDS = 8
# Longer values are permuted in chunks of this many characters, which keeps the runtime linear.
_FALLBACK_ALPHABET_SIZE = 256
_GIVEN_NAME_KINDS = ("female_name", "male_name")
# Number of candidates taken from the given-name list before falling back to synthetic names.
_LISTED_CANDIDATES = 8
# Number of candidates tried in one format before moving to a wider format.
_FORMAT_CANDIDATES = 32

_VALUE_TYPE = pa.struct([("kind", pa.string()), ("value", pa.string())])
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_IDENTIFIERS_SCHEMA = "array<struct<kind: string, value: string>>"
_RESULT_SCHEMA = (
    "text string, entities array<struct<kind: string, start: int, end: int>>"
)


def replace_entities(
    documents: DataFrame,
    key: str | bytes,
    text_col: str = "text",
    entities_col: str = "entities",
) -> DataFrame:
    """Replace the PII in each full text with surrogates. Anyone with the ``key`` can reverse this.

    Covers names, email and IP addresses, phone, card, bank and social security numbers, and
    credentials. Adds or replaces ``entities_col`` with each surrogate's ``kind`` and its ``start``
    and ``end`` in the new text, as 0-based code point offsets. Null texts and texts without
    entities are unchanged and get an empty list. Duplicate rows get identical results, other
    columns are preserved, and empty input gives empty output. ``documents`` is read twice.

    Identifiers map one-to-one to surrogates across all documents. A surrogate never equals a real
    value in the corpus; if real values fill too much of its format, it is lengthened by a
    character. During the collision check, the real identifiers are stored in scratch tables in the
    shared directory.
    """
    surrogates = Surrogates(key)
    text = F.col(text_col)
    hash_col, ranks_col, result_col = map(
        temp_column_name, ("text_hash", "ranks", "replaced")
    )
    ranks_df = _resolve_collisions_by_text(
        documents.select(text.alias("text")), surrogates
    )
    join_condition = F.xxhash64(text) == F.col(hash_col)
    joined_df = documents.join(
        ranks_df.toDF(hash_col, ranks_col), join_condition, "left"
    )
    replaced = map_texts(
        text, surrogates.apply, _RESULT_SCHEMA, beside=[F.col(ranks_col)]
    )
    output_cols = {
        text_col: F.coalesce(F.col(result_col)["text"], text),
        entities_col: F.col(result_col)["entities"],
    }
    return (
        joined_df.withColumn(result_col, replaced)
        .withColumns(output_cols)
        .drop(hash_col, ranks_col, result_col)
    )


def _resolve_collisions_by_text(
    texts: DataFrame, surrogates: "Surrogates"
) -> DataFrame:
    """Return the hash of each text with colliding identifiers, and their candidate ``ranks``."""
    identifiers = map_texts(F.col("text"), _list_identifiers, _IDENTIFIERS_SCHEMA)
    exploded_df = texts.select(
        F.xxhash64("text").alias("text_hash"), F.posexplode_outer(identifiers)
    )
    with ScratchSpace() as scratch:
        mentions_df = scratch.table(
            exploded_df.select("text_hash", "pos", "col.*").dropna(), "mentions"
        )
        collisions_df = resolve_collisions(mentions_df, surrogates.candidates, scratch)
        ranks = F.map_from_entries(F.collect_set(F.struct("pos", "rank"))).alias(
            "ranks"
        )
        ranks_df = (
            mentions_df.join(collisions_df, ["kind", "value"])
            .groupBy("text_hash")
            .agg(ranks)
        )
        ranks_df = materialize(ranks_df, "ranks")
    num_entries = ranks_df.agg(F.sum(F.size("ranks"))).first()[0] or 0
    return ranks_df.hint(
        "broadcast" if num_entries <= BROADCAST_ROWS else "shuffle_hash"
    )


def _list_identifiers(texts: pa.Array) -> pa.Array:
    identifiers = [[]] * len(texts)
    for row, entities in find_entities(texts).items():
        identifiers[row] = list(
            dict.fromkeys(_extract_entity_values(texts[row].as_py(), entities))
        )
    return pa.array(identifiers, pa.list_(_VALUE_TYPE))


def _extract_entity_values(text: str, entities: list[Entity]) -> list[EntityValue]:
    return [(e.kind, _canonicalize(e.kind, text[e.start : e.end])) for e in entities]


class Surrogates:
    """Generates deterministic surrogates from a secret key."""

    def __init__(self, key: str | bytes) -> None:
        if not key:
            raise ValueError("Surrogates need a secret key.")
        self._key = hashlib.sha256(
            key.encode() if isinstance(key, str) else key
        ).digest()

    def apply(self, texts: pa.Array, ranks: pa.Array | None = None) -> pa.Array:
        """Return a struct per input with the new ``text`` (null if unchanged) and its ``entities``.

        For each text, ``ranks`` maps identifiers, indexed in order of first mention, to the rank
        of the candidate to use instead of the first. Without ``ranks``, collisions are resolved
        within each text independently.
        """
        new_texts = [None] * len(texts)
        spans = [[]] * len(texts)
        for row, entities in find_entities(texts).items():
            row_ranks = None if ranks is None else dict(ranks[row].as_py() or ())
            new_texts[row], spans[row] = self._rewrite(
                texts[row].as_py(), entities, row_ranks
            )
        fields = pa.array(new_texts, pa.string()), pa.array(spans, pa.list_(_SPAN_TYPE))
        return pc.make_struct(*fields, field_names=["text", "entities"])

    def _rewrite(
        self, text: str, entities: list[Entity], ranks: Mapping[int, int] | None
    ) -> tuple[str, list[tuple]]:
        values = _extract_entity_values(text, entities)
        if ranks is None:
            mapping = self._choose_among(set(values))
        else:
            indexed = enumerate(dict.fromkeys(values))
            mapping = {
                value: self._candidate(*value, ranks.get(i, 0)) for i, value in indexed
            }
        parts, spans, input_pos, output_pos = [], [], 0, 0
        for entity, value in zip(entities, values, strict=True):
            surrogate = _apply_original_format(
                text[entity.start : entity.end], entity.kind, mapping[value]
            )
            parts += text[input_pos : entity.start], surrogate
            start = output_pos + entity.start - input_pos
            input_pos = entity.end
            output_pos = start + len(surrogate)
            spans.append((entity.kind, start, output_pos))
        return "".join([*parts, text[input_pos:]]), spans

    def _choose_among(self, values: set[EntityValue]) -> dict[EntityValue, str]:
        """Map one text's values to distinct surrogates that differ from all of those values."""
        used = {canonical for _, canonical in values}
        mapping = {}
        for value in sorted(values):
            mapping[value] = next(
                new for new in self.candidates(*value) if new not in used
            )
            used.add(mapping[value])
        return mapping

    def _candidate(self, kind: str, value: str, rank: int) -> str:
        return next(islice(self.candidates(kind, value), rank, None))

    def candidates(self, kind: str, value: str) -> Iterator[str]:
        """Yield the candidate surrogates for a canonical ``value``, in order of preference."""
        match kind:
            case "female_name" | "male_name":
                yield from self._given_names(kind, value)
            case "surname":
                suffix = next(
                    s
                    for s in (*INFLECTED_SURNAME_SUFFIXES, "")
                    if value[2:].endswith(s)
                )
                stems = self._respell(kind, value.removesuffix(suffix))
                yield from (stem + suffix for stem in stems)
            case "ipv4":
                parts = [int(part) for part in value.split(".")]
                same_width = self._ring(
                    kind, parts, [_OCTETS[len(str(part))] for part in parts]
                )
                any_width = self._ring(kind, parts, [range(256)] * len(parts))
                for octets in chain(islice(same_width, _FORMAT_CANDIDATES), any_width):
                    yield ".".join(map(str, octets))
            case "card":
                # Preserve the card network digit and the Luhn remainder, whether valid or not.
                for account in self._respell(kind, value[1:-1]):
                    luhn_delta = luhn_remainder(value) - luhn_remainder(
                        f"{value[0]}{account}0"
                    )
                    yield f"{value[0]}{account}{luhn_delta % 10}"
            case "iban":
                for account in self._respell(kind, value[4:]):
                    yield f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
            case "ipv6" | "secret" if set(value) <= set(string.hexdigits + ":"):
                yield from self._respell(kind, value, _HEX_ALPHABETS)
            case _:
                yield from self._respell(kind, value)

    def _given_names(self, kind: str, value: str) -> Iterator[str]:
        """Yield known names of the same script and gender, then synthetic ones suffixed to match."""
        script_gender = _get_unicode_script(value[0]).title(), kind.removesuffix(
            "_name"
        )

        def keyed_hash(name: str) -> bytes:
            return hashlib.blake2s(f"{value} {name}".encode(), key=self._key).digest()

        names = {
            _canonicalize(kind, name) for name in GIVEN_NAMES.get(script_gender, ())
        } - {value}
        yield from sorted(names, key=keyed_hash)[:_LISTED_CANDIDATES]
        suffix = SYNTHETIC_NAME_SUFFIXES.get(script_gender, "")
        for stem in self._respell(kind, value[:2] + value[2:].rstrip(_VOWELS)):
            yield stem + suffix

    def _respell(
        self, kind: str, value: str, known_alphabets: Sequence[str] = _ALPHABETS
    ) -> Iterator[str]:
        while True:
            alphabets = {
                symbol: _get_alphabet(symbol, known_alphabets) for symbol in set(value)
            }
            chunks = [
                value[i : i + _FALLBACK_ALPHABET_SIZE]
                for i in range(0, len(value), _FALLBACK_ALPHABET_SIZE)
            ]
            cycles = (
                self._ring(kind, chunk, list(map(alphabets.get, chunk)))
                for chunk in chunks
            )
            for new_chunks in islice(zip_longest(*cycles), _FORMAT_CANDIDATES):
                yield "".join(
                    chain.from_iterable(
                        new or old for new, old in zip(new_chunks, chunks)
                    )
                )
            value = _lengthen_value(value)

    def _ring(
        self, kind: str, symbols: Sequence, alphabets: Sequence[Sequence]
    ) -> Iterator[list]:
        """Yield every other sequence with one symbol from each alphabet.

        The successor of ``symbols`` in the keyed cycle comes first. The rest start from an offset
        derived from ``symbols``, so adjacent values do not compete for the same fallbacks.
        """
        encoded = 0
        domain_size = math.prod(map(len, alphabets))
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            encoded = encoded * len(alphabet) + alphabet.index(symbol)
        permute = self._permutation(kind, domain_size)
        position = permute(encoded, range(_FEISTEL_ROUNDS))
        offset = permute(position, range(_FEISTEL_ROUNDS))
        for rank in range(domain_size - 1):
            step = 2 + (offset + rank) % (domain_size - 2) if rank else 1
            encoded = permute(
                (position + step) % domain_size, range(_FEISTEL_ROUNDS)[::-1]
            )
            decoded = []
            for alphabet in reversed(alphabets):
                encoded, index = divmod(encoded, len(alphabet))
                decoded.append(alphabet[index])
            yield decoded[::-1]

    def _permutation(self, kind: str, domain_size: int) -> Callable[[int, range], int]:
        """Return a keyed Feistel permutation of ``range(domain_size)``.

        Running the rounds in reverse order inverts it.
        """
        half_bits = max(1, ((domain_size - 1).bit_length() + 1) // 2)
        half_bytes = (half_bits + 7) // 8
        mask = (1 << half_bits) - 1
        key_prefix = self._key + f"{kind}:{domain_size:x}:".encode()

        def permute(value: int, rounds: range) -> int:
            while True:
                halves = [value >> half_bits, value & mask]
                for round_idx in rounds:
                    message = (
                        key_prefix
                        + bytes([round_idx])
                        + halves[round_idx % 2].to_bytes(half_bytes)
                    )
                    round_output = int.from_bytes(
                        hashlib.shake_256(message).digest(half_bytes)
                    )
                    halves[1 - round_idx % 2] ^= round_output & mask
                value = halves[0] << half_bits | halves[1]
                if value < domain_size:
                    return value

        return permute


def _lowercase_char(symbol: str) -> str:
    return symbol.lower()[0]


def _get_unicode_script(symbol: str) -> str:
    return unicodedata.name(symbol, "").partition(" ")[0]


def _canonicalize(kind: str, value: str) -> str:
    """Normalize a value so that differently formatted mentions of it compare equal."""
    if kind == "ipv4":
        return ".".join(str(int(part)) for part in value.split("."))
    if kind in ("card", "iban", "phone", "ssn"):
        value = "".join(filter(str.isalnum, value))
    return "".join(map(_lowercase_char, value))


def _lengthen_value(value: str) -> str:
    """Insert a digit or letter after the first alphanumeric character of ``value``."""
    first_alnum = next((i for i, symbol in enumerate(value) if symbol.isalnum()), 0)
    head = value[: first_alnum + 1]
    tail = value[first_alnum + 1 :]
    filler = "0" if head[-1:].isdigit() else "a"
    if head[-1:].isalpha() and _get_unicode_script(head[-1]) != "LATIN":
        filler = _lowercase_char(head[-1])
    return head + (filler.upper()[0] if tail.isupper() else filler) + tail


def _apply_original_format(original: str, kind: str, canonical: str) -> str:
    """Format ``canonical`` with the casing and separators of ``original``."""
    if kind == "ipv4" or (kind in _GIVEN_NAME_KINDS and original.islower()):
        return canonical
    if kind in _GIVEN_NAME_KINDS:
        return canonical.upper() if original.isupper() else canonical.title()
    for _ in range(sum(map(str.isalnum, canonical)) - sum(map(str.isalnum, original))):
        original = _lengthen_value(original)
    symbols = filter(str.isalnum, canonical)
    return "".join(
        (
            (next(symbols).upper() if char.isupper() else next(symbols))
            if char.isalnum()
            else char
        )
        for char in original
    )


def _get_alphabet(symbol: str, known_alphabets: Sequence[str]) -> str:
    """Return the known alphabet that contains ``symbol``.

    Falls back to nearby code points with the same Unicode script and category.
    """

    def classify(char: str) -> tuple[str, str]:
        return unicodedata.category(char), _get_unicode_script(char)

    def case_round_trips(char: str) -> bool:
        return char.upper().lower() == char

    for alphabet in known_alphabets:
        if symbol in alphabet:
            return alphabet
    if not symbol.isalnum() or not case_round_trips(symbol):
        return symbol
    nearby = map(chr, range(ord(symbol) & ~0x7F, (ord(symbol) | 0x7F) + 1))
    char_class = classify(symbol)
    similar = (
        char
        for char in nearby
        if classify(char) == char_class and case_round_trips(char)
    )
    return "".join(
        char
        for char in similar
        if not any(char in alphabet for alphabet in known_alphabets)
    )
