"""Detection of personally identifiable information (PII) and credentials in text."""

import ipaddress
from itertools import chain, starmap
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from hazecast.llm.name_spans import (
    NAME_PREFILTER_REGEX,
    find_names,
    find_names_in_email,
)

_SECRET_KEYWORDS = "token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key"
_SECRET_PREFIXES = "AKIA|ASIA|gh[pousr]_|xox[abp]-|sk-|[sr]k_(?:live|test)_"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_NUMBER_START = r"(?<![A-Za-z\d]|\d[.,-])"
_NUMBER_END = r"(?![A-Za-z\d]|[.-]\d)"

# Regexes for each entity kind; earlier entries take precedence when matches overlap. Only the
# ``value`` group is replaced, which preserves country codes, top-level domains and key prefixes.
_ENTITY_REGEXES = [
    ("email", r"(?<![\w.%+-])(?P<value>[\w.%+-]++@(?:[\w-]++\.)+)\p{L}{2,}"),
    ("secret", rf"\b(?:{_SECRET_PREFIXES})(?P<value>[\w-]{{16,}})"),
    (
        "secret",
        rf"""(?i:{_SECRET_KEYWORDS})["']? *[:=] *["'](?P<value>[^\s"']{{6,}})""",
    ),
    (
        "secret",
        rf"(?i:{_SECRET_KEYWORDS}) *[:=] *(?=[A-Za-z_+/-]*+\d)(?P<value>[\w+/-]{{8,}})",
    ),
    ("iban", r"\b(?P<value>[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b"),
    ("ipv4", rf"(?<![A-Za-z\d]|\d\.)(?P<value>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.?\d)"),
    ("ipv6", r"(?<![\w:])(?P<value>(?:[\da-fA-F]{0,4}:){3,7}[\da-fA-F]{1,4})(?![\w:])"),
    ("card", rf"{_NUMBER_START}(?<!\+)(?P<value>\d{{13,19}}){_NUMBER_END}"),
    (
        "card",
        rf"{_NUMBER_START}(?P<value>\d{{4}}([ -])\d{{4}}\2\d{{4}}\2\d{{4}}){_NUMBER_END}",
    ),
    ("card", rf"{_NUMBER_START}(?P<value>\d{{4}}([ -])\d{{6}}\2\d{{5}}){_NUMBER_END}"),
    ("ssn", rf"{_NUMBER_START}(?P<value>\d{{3}}-\d{{2}}-\d{{4}}){_NUMBER_END}"),
    (
        "phone",
        rf"{_NUMBER_START}(?:\+?1[ .-]?)?"
        rf"(?P<value>(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}){_NUMBER_END}",
    ),
    (
        "phone",
        r"(?<![\w+])\+(?:[17]|\d{3}(?=[ .(-])|\d{2})[ .-]?"
        r"(?P<value>(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11})(?!\d)",
    ),
    (
        "phone",
        rf"{_NUMBER_START}0(?P<value>[1-9]\d{{0,3}}[ /](?: ?\d){{7,8}}){_NUMBER_END}",
    ),
]
# Only email addresses are matched in Unicode mode; the other patterns use ASCII mode.
_COMPILED_PATTERNS = [
    (kind, regex.compile(pattern, regex.UNICODE if kind == "email" else regex.ASCII))
    for kind, pattern in _ENTITY_REGEXES
]
# A text can only contain an entity kind if it matches that kind's prefilter. Arrow evaluates
# these much faster than the full regexes.
_PREFILTER_PATTERNS = {
    "email": "@",
    "secret": f"{_SECRET_PREFIXES}|(?i:{_SECRET_KEYWORDS})",
    "iban": r"[A-Z]{2}\d{2}",
    "ipv4": r"\d\.\d+\.\d",
    "ipv6": r":[\da-fA-F]*:",
    "card": r"\d{4}[ -]?\d{4}",
    "ssn": r"\d-\d\d-\d",
    "phone": r"\+\d|\d{3}[ .-]\d{4}|0\d+[ /]\d",
    "name": NAME_PREFILTER_REGEX,
}


class Entity(NamedTuple):
    """A detected entity of type ``kind``, located at ``text[start:end]``."""

    start: int
    end: int
    kind: str


def find_entities(texts: pa.Array) -> dict[int, list[Entity]]:
    """Return sorted, non-overlapping entities by text index, omitting texts that have none."""
    is_candidate = pc.match_substring_regex(
        texts, "|".join(_PREFILTER_PATTERNS.values())
    ).fill_null(False)
    rows, texts = pc.indices_nonzero(is_candidate).to_pylist(), texts.filter(
        is_candidate
    )
    kind_masks = {
        k: pc.match_substring_regex(texts, pattern).to_pylist()
        for k, pattern in _PREFILTER_PATTERNS.items()
    }
    entities_by_row = {
        row: _extract_entities(
            text, {kind for kind in kind_masks if kind_masks[kind][index]}
        )
        for index, (row, text) in enumerate(zip(rows, texts.to_pylist(), strict=True))
    }
    return {row: entities for row, entities in entities_by_row.items() if entities}


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_entities(text: str, kinds: set[str]) -> list[Entity]:
    structured = (
        Entity(*match.span("value"), kind)
        for kind, pattern in _COMPILED_PATTERNS
        if kind in kinds
        for match in pattern.finditer(text)
        if _is_valid_entity(kind, match["value"])
    )
    names = starmap(Entity, find_names(text) if "name" in kinds else ())
    covered, entities = bytearray(len(text)), []
    for entity in chain(structured, names):
        if covered.find(1, entity.start, entity.end) < 0:
            covered[entity.start : entity.end] = b"\1" * (entity.end - entity.start)
            entities += _parts(text, entity)
    return sorted(entities)


def _is_valid_entity(kind: str, value: str) -> bool:
    alnum_chars = "".join(filter(str.isalnum, value))
    if kind == "card":
        # Accept 16 digits even if the checksum fails: a mistyped card number is still sensitive.
        return len(alnum_chars) == 16 or (
            alnum_chars[0] in "3456" and luhn_remainder(alnum_chars) == 0
        )
    if kind == "iban":
        return iban_remainder(alnum_chars) == 1
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return bool(alnum_chars)


def _parts(text: str, entity: Entity) -> list[Entity]:
    """Split a name-based email address into names and a domain to keep surrogates consistent."""
    if entity.kind == "email" and (names := find_names_in_email(text, entity.start)):
        given_name, family_name = starmap(Entity, names)
        return [
            given_name,
            family_name,
            Entity(family_name.end + 1, entity.end, "email"),
        ]
    return [entity]
