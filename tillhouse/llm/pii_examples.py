"""Generate labelled training data by inserting synthetic PII and hard negatives into text from an unlabelled corpus.

Template placeholders: ``#`` digit, ``~`` hex digit, ``^`` uppercase letter, ``*`` alphanumeric character, ``&`` word.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from functools import partial

from tillhouse.llm.pii_candidates import CUES, KINDS, Span, iban_remainder, passes_luhn

# Formats that count as PII by default, unless a context cue indicates otherwise.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "& [at] & [dot] com",
        "&.&(at)&.org",
        "& at & dot com",
        "&## @ &.net",
        "&[at]&.&.com",
        "&ü&@&é.de",
    ),
    "ip": (
        "2~~~:~~~:~~~~:~~:~~~~:~~~~:~~~:~~~~",
        "2~~~:~~~::~~~~:~~~",
        "fe80::~~~~:~~~~:~~~~:~~~~",
    ),
    "card": (
        "4### #### #### ####",
        "5### #### #### ####",
        "4###-####-####-####",
        "#" * 16,
        "3### ###### #####",
    ),
    "phone": (
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
            "0###/#######",
        ),
        *("+# (###) ###-####", "+## ## #### ####", "+###########"),
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "FR" + "#" * 25,
        "GB## ^^^^ #### #### #### ##",
        "NL##^^^^##########",
    ),
    "secret": ("^^^^#^^^^#^^#^^^^^^#", "sk_#" + "*" * 28, "*" * 38 + "#*"),
}

# Formats that count as PII only when preceded by a context cue.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("##########", "###-####", "### ### ###"),
    "national_id": ("#########", "### ## ####"),
    "birth_date": ("19##-0#-1#", "20##-1#-2#", "1#.0#.19##", "#/2#/19##"),
    "secret": ("~" * 32, "~" * 40, "~" * 64, "&##!", "*****#****"),
}

_NON_PII_TEMPLATES = (
    *("#.##.#", "#.#.####.#####", "###.###.###.###", "##.###.##.###", "###.##.#.##"),
    *(
        "19## - 20##",
        "20## 20## 20## 20##",
        "1#:3#:2#",
        "20##-0#-1# 1#:2#",
        "17###########",
    ),
    *(
        "########",
        "# ### ### ###",
        "######.##",
        "#.##########",
        "## # ### ## # ## ###",
        "# # ## # ## #",
    ),
    *(
        "97#-#-####-####-#",
        "^^##^^^^####",
        "^^## #### ####",
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    ),
    *("& at &.&", "&-&-&-&-20##-&", "&/&/##/&/&_&", "key: &&"),
)

# Numbers adjacent to a value, as in tables or logs, which make a base pattern match past the value's boundary.
_ADJACENT_NUMBER_TEMPLATES = ("#", "##", "###", "1#/2#", "3##.#.#.##", "##.##")
_ADJACENT_NUMBER_RATE = 0.2

_ALPHABETS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
_CUE_TEMPLATES = ("{} ", "{}: ", "{} = ", '{} = "', "{}=", "{} no. ", "{} is ")
_ENDINGS = (" ", " ", " ", ", ", ".\n", '" ', "! ")


def generate_synthetic_examples(
    corpus: Sequence[str], num_examples: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short texts with their PII spans. Each mixes words from ``corpus`` with one to three synthetic values."""
    rng = random.Random(seed)
    words = [
        word for text in corpus for word in re.findall(r"[^\W\d_]{1,12}", text)
    ] or ["text"]
    for _ in range(num_examples):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(words))
            text += "".join(
                f"{word} "
                for word in words[start : start + rng.choice([0, 2, 5, 8, 8])]
            )
            kind, cue, value = _sample_value(rng, words)
            if cue:
                text += rng.choice(_CUE_TEMPLATES).format(
                    rng.choice([cue, cue, cue.title(), cue.upper()])
                )
            elif rng.random() < _ADJACENT_NUMBER_RATE:
                text += _fill_template(_ADJACENT_NUMBER_TEMPLATES, rng, words) + " "
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            suffix = (
                f" {_fill_template(_ADJACENT_NUMBER_TEMPLATES, rng, words)}"
                if rng.random() < _ADJACENT_NUMBER_RATE
                else ""
            )
            text += value + suffix + rng.choice(_ENDINGS)
        yield text + rng.choice(words), spans


def _sample_value(
    chance: random.Random, words: Sequence[str]
) -> tuple[str | None, str | None, str]:
    """Sample a ``(kind, cue, value)`` tuple. ``kind`` is None for non-PII values, and the preceding cue is optional."""
    fill = partial(_fill_template, chance=chance, words=words)
    kind, draw = chance.choice(KINDS), chance.random()
    cue = chance.choice(CUES[kind])
    non_pii_cue = chance.choice(CUES["harmless"])
    if draw < 0.25:
        return None, chance.choice([None, non_pii_cue]), fill(_NON_PII_TEMPLATES)
    if kind in _AMBIGUOUS_TEMPLATES and (
        draw < 0.6 or kind not in _UNAMBIGUOUS_TEMPLATES
    ):
        value = chance.choice([str, str, str.upper])(fill(_AMBIGUOUS_TEMPLATES[kind]))
        return chance.choice(
            [
                (kind, cue, value),
                (kind, cue, value),
                (None, None, value),
                (None, non_pii_cue, value),
            ]
        )
    value = fill(_UNAMBIGUOUS_TEMPLATES[kind])
    if kind in ("card", "phone") and draw > 0.85:
        return None, non_pii_cue, value
    # Real data contains typos, so a number with an invalid check digit is still labelled as PII.
    return (
        kind,
        chance.choice([None, cue]),
        value if chance.random() < 0.3 else _with_check_digits(kind, value),
    )


def _fill_template(
    templates: Sequence[str], chance: random.Random, words: Sequence[str]
) -> str:
    template = chance.choice(templates)
    return "".join(
        chance.choice(words if char == "&" else _ALPHABETS.get(char, char))
        for char in template
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(re.sub(r"\D", "", value[:-1]) + digit)
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{value[4:]}'):02}{value[4:]}"
    return value
