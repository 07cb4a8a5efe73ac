"""Candidate span generation and feature extraction for PII detection.

*Base* spans match strict formats and are always redacted. The other generators favour recall: their spans may overlap,
and many are false positives. Every pattern runs in time linear in the text length.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "secret")

# Texts that do not match this pattern yield no spans from any generator.
PREFILTER_PATTERN = r"(?i)[0-9@:=]|[\[(]at[\])]| dot "

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER_GROUP = re.compile(r"[0-9]+")
_GROUP_SEPARATOR = re.compile(r"\)?[ ./-]?\(?")
_MAX_GROUPS = 6
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4}")

# (kind, hint, pattern): the fast hint regex locates regions, where the slower pattern captures the span as group 1.
_GENERATORS = [
    (kind, re.compile(hint), re.compile(pattern))
    for kind, hint, pattern in [
        (
            "email",
            r"@|\[at\]|\(at\)|\[AT\]|\(AT\)| dot | DOT ",
            r"(?i)(?<![\w.%+-])([\w.%+-]{1,64}(?: ?@ ?| ?[\[(]at[\])] ?| at )[\w-]{1,63}"
            r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}){1,4})",
        ),
        (
            "ip",
            r":[0-9A-Fa-f]{0,4}:",
            r"(?i)(?<![\w:])([0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){2,7})(?![\w:])",
        ),
        (
            "iban",
            r"[0-9](?<=[A-Z]{2}[0-9])",
            r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b",
        ),
        (
            "secret",
            r"[0-9](?:[A-Za-z]|(?<=[A-Za-z][0-9]))",
            r"(?<![\w+/-])((?=[\w+/-]*[0-9])[A-Za-z0-9_+/-]{20,}={0,2})",
        ),
        (
            "secret",
            r"[:=]",
            r"(?i)(?:pass(?:wor[dt])?|pwd|secret|token|key)[\"']? ?[:=] ?[\"']?([^\s\"']{6,})",
        ),
    ]
]
_HINT_WINDOW_CHARS = 330
_SPACE = re.compile(r"\s|\Z")

# Context keywords that indicate a span's kind when they appear shortly before it.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "host", "client", "address", "login from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "national id", "tax id", "passport"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "birth_date": (
        "born",
        "born on",
        "dob",
        "birthday",
        "date of birth",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "password",
        "passwort",
        "pwd",
        "secret",
        "token",
        "api_key",
        "key",
        "bearer",
    ),
    "harmless": (
        *(
            "order",
            "invoice",
            "isbn",
            "sku",
            "serial",
            "tracking",
            "ticket",
            "item",
            "version",
            "build",
            "commit",
        ),
        *(
            "checksum",
            "sha1",
            "total",
            "price",
            "population",
            "published",
            "updated",
            "timestamp",
            "pages",
            "score",
        ),
    ),
}
_CUE = re.compile(
    "|".join(
        rf"(?<![^\W_])(?P<{name}>{'|'.join(words)})\b" for name, words in CUES.items()
    )
)
_CONTEXT_CHARS = 32
_CHAR_CLASS_TABLE = str.maketrans(
    string.digits + string.ascii_letters, "0" * 10 + "a" * 26 + "A" * 26
)


class Span(NamedTuple):
    """A text range ``start:end``, in code points, labelled with a PII kind."""

    kind: str
    start: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base format, excluding those that fail validation."""
    spans, prev_end = [], 0
    for domain in _DOMAIN.finditer(text):
        # Scan backwards from each domain to avoid trying to match a local part at every character.
        min_start = max(prev_end, text.rfind("@", prev_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            spans.append(Span("email", start, prev_end := domain.end()))
    formats = (
        ("ip", _DOTTED_QUAD, _is_ip),
        ("card", _DIGIT_RUN, _is_card),
        ("phone", _INTERNATIONAL_PHONE, _is_phone),
    )
    for kind, pattern, is_valid in formats:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def candidate_spans(text: str) -> Iterator[Span]:
    """Yield the candidate spans from all generators."""
    yield from _number_spans(text)
    for kind, hint, pattern in _GENERATORS:
        for start, end in _find_hint_regions(text, hint):
            yield from (
                Span(kind, *match.span(1))
                for match in pattern.finditer(text, start, end)
            )


def span_features(text: str, span: Span) -> list[float]:
    """Extract format, checksum and context features for a span."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 3]
    shape = value.translate(_CHAR_CLASS_TABLE)
    groups = _NUMBER_GROUP.findall(value) or [""]
    digits = "".join(groups)
    before_lower = before.lower()
    cue_distances = dict.fromkeys(CUES, _CONTEXT_CHARS)
    cue_distances |= {
        cue.lastgroup: len(before_lower) - cue.end()
        for cue in _CUE.finditer(before_lower)
    }
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        *map(shape.count, "0aA -./:@+"),
        shape.count("(") + shape.count("["),
        shape.count("(") != shape.count(")"),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        min(map(len, groups)),
        int(digits[:1] or -1),
        span.kind == "card" and passes_luhn(digits),
        span.kind == "iban" and iban_remainder(value) == 1,
        not value.strip(string.hexdigits),
        math.log2(len(value))
        - sum(count * math.log2(count) for count in Counter(value).values())
        / len(value),
        cue_distances[span.kind],
        cue_distances["harmless"],
        min(
            distance
            for name, distance in cue_distances.items()
            if name not in (span.kind, "harmless")
        ),
        before[-1:].isalnum(),
        before[-1:] in ("-", ".", "/", "+", "("),
        "0" in before[-3:].translate(_CHAR_CLASS_TABLE),
        "=" in before[-3:] or ":" in before[-3:],
        after[:1].isalnum(),
        "0" in after.translate(_CHAR_CLASS_TABLE),
        after[:2].translate(_CHAR_CLASS_TABLE) in ("-0", ".0", "/0"),
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = value.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= sum(map(str.isdigit, value)) <= 15


def _number_spans(text: str) -> Iterator[Span]:
    """Yield short runs of digit groups, even within a longer number, once per kind that fits the digit count."""
    window = []
    for group in _NUMBER_GROUP.finditer(text):
        is_adjacent = window and _GROUP_SEPARATOR.fullmatch(
            text, window[-1].end(), group.start()
        )
        window = [*window[1 - _MAX_GROUPS :], group] if is_adjacent else [group]
        n_digits, end = 0, group.end()
        for first_group in reversed(window):
            start = first_group.start()
            n_digits = n_digits + len(first_group[0])
            if 13 <= n_digits <= 19:
                yield Span("card", start, end)
            if 7 <= n_digits <= 15:
                yield Span("phone", start - text.endswith(("+", "("), 0, start), end)
            if n_digits == 9:
                yield Span("national_id", start, end)
            if n_digits <= 8 and _DATE.fullmatch(text, start, end):
                yield Span("birth_date", start, end)


def _find_hint_regions(text: str, hint: re.Pattern) -> list[list[int]]:
    """Return non-overlapping regions around the hint's matches, each ending at whitespace or the end of the text."""
    regions = []
    for match in hint.finditer(text):
        if not regions or match.start() - _HINT_WINDOW_CHARS > regions[-1][1]:
            regions.append([max(match.start() - _HINT_WINDOW_CHARS, 0), 0])
        if min(match.end() + _HINT_WINDOW_CHARS, len(text)) > regions[-1][1]:
            regions[-1][1] = _SPACE.search(
                text, match.end() + _HINT_WINDOW_CHARS
            ).start()
    return regions
