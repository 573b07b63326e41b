"""Pseudonymize personal data with keyed surrogates of the same type, format, script and gender.

The key defines a secret cyclic permutation of all values of a format, and each entity maps to the
next valid value in the cycle. The mapping is therefore deterministic and one-to-one across the
corpus, with no lookup table to shuffle. Within a document, collisions are resolved by advancing
along the cycle past values that appear in the document or have already been assigned.
"""

import hashlib
import math
import re
import string
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, compress, islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from brontide.llm.batches import (
    lengths_to_bounds,
    to_list_array,
    apply_text_udf,
    to_struct_array,
)
from brontide.llm.entities import (
    VALIDATORS,
    DETECTORS,
    GIVEN_NAME_TO_GROUP,
    STREET_WORD,
    Mention,
    find_mentions,
)
from brontide.llm.frames import with_struct_fields

# Vowels and consonants of the Latin, Cyrillic and Greek scripts. Swapping letters within these
# groups keeps a word pronounceable.
_PHONETIC_GROUPS = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåèéêëìíîïòóôõöøùúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)
# Swapping characters within these groups keeps hexadecimal strings valid.
_CODE_ALPHABETS = (string.digits, "abcdef", "ghijklmnopqrstuvwxyz")
_OCTETS = {
    1: tuple(map(str, range(10))),
    2: tuple(map(str, range(10, 100))),
    3: tuple(map(str, range(100, 256))),
}
# Days and months are replaced within their group to preserve the date's apparent field order.
_DATE_FIELDS = (
    tuple(map(str, range(1, 10))),
    tuple(f"{month:02}" for month in range(1, 13)),
    tuple(map(str, range(13, 32))),
)
# Preserve substrings that indicate type, layout, country or gender but do not identify a person.
_PRESERVED_PATTERNS = {
    "email": r"\.\w+$",
    "phone": r"^\+?1(?=(?:\D*\d){10})|^\+\d{1,3}(?!\d)|^\+\d\d|^\(?0+",
    "card": r"^\d",
    "iban": r"^\D\D",
    "secret": r"\\[nr]",
    "street": STREET_WORD,
    "surname": r"(?i)(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|sk[ia]|[οόηήαά]ς|ο[υύ]|[aeiouаяαηή])$",
}
_PRONOUNCEABLE_KINDS = ("email", "street", "surname")
_NAMES_BY_UPPER_CASE = {name.upper(): name for name in GIVEN_NAME_TO_GROUP}
_TWO_WORD_MAILBOX = re.compile(
    r"(?P<given_name>[^\W\d_]++)[._-](?P<surname>[^\W\d_]++)(?P<email>.+)"
)

_FEISTEL_ROUNDS = 10
_CANDIDATES = 256
# Big-integer arithmetic is quadratic in a value's length, so long entities are replaced in chunks.
_SLOTS_PER_VALUE = 256
_ENTITY = pa.struct({"kind": pa.string(), "start": pa.int64(), "length": pa.int64()})


@dataclass(frozen=True)
class EntityValue:
    """A layout-independent entity, encoded as a mixed-radix ``number`` over slot ``choices``."""

    kind: str
    choices: tuple[Sequence[str], ...]
    number: int


@dataclass(frozen=True)
class SurfaceForm:
    """An entity's original text and the spans of its replaceable slots."""

    text: str
    slots: tuple[tuple[int, int], ...]
    value: EntityValue

    @classmethod
    def parts_of(cls, text: str, kind: str) -> Iterator[Self]:
        """Split a mention into chunks, up to its last slot. Values ignore case and punctuation."""
        cursor = 0
        for field_start, field, field_kind in _fields(text, kind):
            for chunk in batched(_slots(field, field_kind), _SLOTS_PER_VALUE):
                slots, choices, number = [], [], 0
                for start, end, options, current in chunk:
                    slots.append(
                        (field_start + start - cursor, field_start + end - cursor)
                    )
                    choices.append(options)
                    number = number * len(options) + options.index(current)
                value = EntityValue(field_kind, tuple(choices), number)
                yield cls(text[cursor : field_start + end], tuple(slots), value)
                cursor = field_start + end

    def with_number(self, number: int) -> str:
        """Render the value encoded by ``number`` with this surface form's layout and case."""
        parts, cursor = [], len(self.text)
        for (start, end), options in zip(
            reversed(self.slots), reversed(self.value.choices)
        ):
            number, idx = divmod(number, len(options))
            parts += self.text[end:cursor], _match_case(
                self.text[start:end], options[idx]
            )
            cursor = start
        return self.text[:cursor] + "".join(reversed(parts))


def _match_case(original: str, replacement: str) -> str:
    if original.isupper():
        return replacement.upper()
    return replacement.lower() if original.islower() else replacement


def _fields(text: str, kind: str) -> list[tuple[int, str, str]]:
    """Split a mention into ``(start, text, kind)`` fields.

    Names in an email address become separate fields, so they match the owner's surrogate name.
    """
    match = _TWO_WORD_MAILBOX.match(text) if kind == "email" else None
    if match and match["given_name"].upper() in _NAMES_BY_UPPER_CASE:
        return [
            (match.start(group), field, group)
            for group, field in match.groupdict().items()
        ]
    return [(0, text, kind)]


def _slots(text: str, kind: str) -> Iterator[tuple[int, int, Sequence[str], str]]:
    """Yield the start, end, allowed values and current value of each replaceable span."""
    if kind == "given_name":
        name = _NAMES_BY_UPPER_CASE[text.upper()]
        yield 0, len(text), GIVEN_NAME_TO_GROUP[name], name
    elif kind == "ipv4":
        for match in re.finditer(r"\d+", text):
            octet = str(int(match[0]))
            yield *match.span(), _OCTETS[len(octet)], octet
    elif kind == "birth_date":
        for match in re.finditer(r"\d+", text):
            if len(match[0]) == 4:
                yield match.end() - 1, match.end(), string.digits, match[0][-1]
            else:
                options = next(group for group in _DATE_FIELDS if match[0] in group)
                yield *match.span(), options, match[0]
    else:
        matches = (
            re.finditer(_PRESERVED_PATTERNS[kind], text)
            if kind in _PRESERVED_PATTERNS
            else ()
        )
        preserved_positions = {pos for match in matches for pos in range(*match.span())}
        groups = (
            (*_PHONETIC_GROUPS, string.digits)
            if kind in _PRONOUNCEABLE_KINDS
            else _CODE_ALPHABETS
        )
        char_to_group = {char: group for group in groups for char in group}
        for pos, char in enumerate(text):
            if char.isalnum() and pos not in preserved_positions:
                lower = char.lower()[0].replace("ς", "σ")
                if lower not in char_to_group:
                    group = _same_script_chars(lower, groups)
                    char_to_group |= dict.fromkeys(group, group)
                yield pos, pos + 1, char_to_group[lower], lower


def _same_script_chars(letter: str, excluded_groups: Sequence[str]) -> str:
    """Return the characters near ``letter`` in Unicode that share its script and category."""

    def classify(char: str) -> tuple[str, str, int]:
        script = unicodedata.name(char, "").partition(" ")[0]
        return script, unicodedata.category(char), len(char.upper())

    start = ord(letter) // 128 * 128
    target = classify(letter)
    excluded = "".join(excluded_groups)
    nearby = map(chr, range(start, start + 128))
    return "".join(
        char for char in nearby if classify(char) == target and char not in excluded
    )


def keyed_cycle(key: bytes, size: int, start: int) -> Iterator[int]:
    """Yield all other integers below ``size`` in keyed cyclic order, beginning after ``start``.

    A Feistel network maps each integer to its position in the cycle.
    """
    modulus = math.isqrt(size - 1) + 1
    n_bytes = modulus.bit_length() // 8 + 1
    keyed_hasher = hashlib.shake_256(key)

    def round_function(round_idx: int, half: int) -> int:
        hasher = keyed_hasher.copy()
        hasher.update(bytes([round_idx]) + half.to_bytes(n_bytes))
        return int.from_bytes(hasher.digest(n_bytes + 8))

    left, right = divmod(start, modulus)
    for round_idx in range(_FEISTEL_ROUNDS):
        left, right = right, (left + round_function(round_idx, right)) % modulus
    position = left * modulus + right
    for offset in range(1, modulus * modulus):
        left, right = divmod((position + offset) % (modulus * modulus), modulus)
        for round_idx in reversed(range(_FEISTEL_ROUNDS)):
            left, right = (right - round_function(round_idx, left)) % modulus, left
        if left * modulus + right < size:
            yield left * modulus + right


def _choose_surrogate(
    form: SurfaceForm,
    key: bytes,
    originals: set[EntityValue],
    assigned: set[EntityValue],
) -> EntityValue:
    """Return the next valid value in the cycle that causes no collision in the document.

    If the document contains nearly all values of a format, fall back to permuting the originals.
    """
    value = form.value
    is_valid = VALIDATORS.get(form.value.kind, bool)
    format_key = hashlib.blake2b(
        repr((value.kind, value.choices)).encode(), key=key
    ).digest()
    cycle = keyed_cycle(format_key, math.prod(map(len, value.choices)), value.number)
    valid_numbers = (number for number in cycle if is_valid(form.with_number(number)))
    candidates = (replace(value, number=number) for number in valid_numbers)
    collisions = []
    for candidate in islice((c for c in candidates if c not in assigned), _CANDIDATES):
        if candidate not in originals:
            return candidate
        collisions.append(candidate)
    return collisions[0] if collisions else value


def replace_mentions(
    text: str, mentions: list[Mention], key: bytes
) -> tuple[str, list[dict]]:
    """Return the pseudonymized text and the kind, start and length of each surrogate in it."""
    mention_forms = [
        list(SurfaceForm.parts_of(text[m.start : m.end], m.kind)) for m in mentions
    ]
    originals = {form.value for forms in mention_forms for form in forms}
    key = hashlib.sha256(key).digest()
    surrogates: dict[EntityValue, EntityValue] = {}
    assigned: set[EntityValue] = set()

    def pseudonymize(form: SurfaceForm) -> str:
        if form.value not in surrogates:
            surrogates[form.value] = _choose_surrogate(form, key, originals, assigned)
            assigned.add(surrogates[form.value])
        return form.with_number(surrogates[form.value].number)

    parts, entities, cursor, shift = [], [], 0, 0
    for mention, forms in zip(mentions, mention_forms):
        old = text[mention.start : mention.end]
        new = (
            "".join(map(pseudonymize, forms))
            + old[sum(len(form.text) for form in forms) :]
        )
        parts += text[cursor : mention.start], new
        entities.append(
            {"kind": mention.kind, "start": mention.start + shift, "length": len(new)}
        )
        cursor = mention.end
        shift = shift + len(new) - len(old)
    return "".join(parts) + text[cursor:], entities


def with_surrogates(text: Column, key: bytes) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``entities`` replaced in it."""

    def pseudonymize_batch(strings: pa.Array) -> pa.Array:
        hints = (
            pc.match_substring_regex(strings, d.hint).fill_null(False)
            for d in DETECTORS
        )
        has_hint = np.column_stack(
            [hint.to_numpy(zero_copy_only=False) for hint in hints]
        )
        texts = []
        entities = []
        counts = np.zeros(len(strings), np.int64)
        for row in np.flatnonzero(has_hint.any(axis=1)):
            original = strings[row].as_py()
            mentions = find_mentions(original, compress(DETECTORS, has_hint[row]))
            pseudonymized, row_entities = replace_mentions(original, mentions, key)
            texts.append(pseudonymized)
            entities += row_entities
            counts[row] = len(row_entities)
        return to_struct_array(
            text=pc.replace_with_mask(
                strings, has_hint.any(axis=1), pa.array(texts, strings.type)
            ),
            entities=to_list_array(
                pa.array(entities, _ENTITY), lengths_to_bounds(counts)
            ),
        )

    if not key:
        raise ValueError("Surrogates need a secret key.")
    schema = "struct<text:string,entities:array<struct<kind:string,start:bigint,length:bigint>>>"
    return apply_text_udf(pseudonymize_batch, text, schema)


def replace_personal_data(documents: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize each row's full ``text`` and add the ``entities`` that were replaced.

    Each entity records its kind and its surrogate's start and length in code points; original
    values are not included in the result. Anyone with ``key`` can reverse the surrogates.

    Null texts and texts without entities are unchanged, and identical inputs give identical
    outputs. When mentions overlap, the earliest is replaced, with ties going to the longest. There
    is no limit on text or entity length.
    """
    return with_struct_fields(documents, with_surrogates(col("text"), key))
