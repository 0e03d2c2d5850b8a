"""Synthetic labelled sentences for training when no annotated text is available. They contain no real PII.

Template placeholders: # is a digit, % a hexadecimal digit, ^ an uppercase letter or digit, * a letter or digit,
~ a word and & a capitalised word.
"""

import random
import string
from collections.abc import Iterator

from tablewright.llm.pii.crf import Example
from tablewright.llm.pii.rules import Span, extract_digits, luhn_remainder

# Templates for each entity type.
_FORMATS = {
    "email": tuple(
        local_part + at + dot.join(domain)
        for local_part in ("~", "~.~", "~.##", "~_~##")
        for at, dot in (
            ("@", "."),
            (" [at] ", " [dot] "),
            (" (at) ", " (dot) "),
            ("[at]", "."),
        )
        for domain in (("~", "~"), ("~-~", "~"), ("~#", "~", "~"))
    ),
    "ip": (
        "1##.##.1##.##",
        "##.1##.#.1##",
        "1##.1##.##.#",
        "##.##.1##.1##",
        "1##.1##.1##.1##",
        "2001:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
        "2001:%%%:%%%%::%%%%:%%%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "#" * 16,
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### #######",
        "+## # ## ## ## ##",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    "national_id": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB## ^^^^ #### #### #### ##",
        "ES## #### #### #### #### ####",
        "FR## #### #### #### #### #### ###",
        "MT## ^^^^ #### #### #### #### #### ###",
    ),
    "secret": (
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "*" * 24 + "#" + "*" * 15,
        "^" * 12 + "#" + "^" * 7,
    ),
    "name": ("& &", "&", "& &-&", "& & &"),
}
ENTITY_TYPES = tuple(_FORMATS)

# Prefixes for each entity type. Only these distinguish a secret from a checksum, or a name from a capitalised word.
_PREFIXES = {
    "email": ("", "", "", "mail ", "Email: ", "contact ", "<"),
    "ip": ("", "", "", "IP ", "host ", "from ", "address: "),
    "card": ("", "", "", "card ", "Visa ", "card number: "),
    "phone": ("", "", "", "call ", "Tel. ", "phone: ", "Fax ", "mobile "),
    "national_id": ("", "SSN ", "SSN: ", "security number "),
    "iban": ("", "IBAN ", "IBAN: ", "account "),
    "secret": (
        'token = "',
        "token: ",
        'api_key = "',
        "key=",
        'secret = "',
        "secret: ",
        "password: ",
        "Bearer ",
    ),
    "name": (
        "Mr. ",
        "Mr ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Prof. ",
        "Herr ",
        "Frau ",
        "Mme ",
        "Sr. ",
        "Sra. ",
        "name is ",
        "Name: ",
    ),
}
_CLOSING_DELIMITERS = {'"': '"', "<": ">", "(": ")"}

# Hard negatives that resemble PII: dates, amounts, versions, references and checksums.
_NEGATIVE_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "19##",
    "#.#",
    "#.#.#",
    "v#.##.#",
    "version #.#",
    "& #.#",
    "& & #",
    "20##-0#-1#",
    "##.##.20##",
    "##/##/####",
    "##:##",
    "##:##:##",
    "19##-20##",
    "###-###",
    "(20##)",
    "[##]",
    "$#,###.##",
    "#,###,###",
    "## ### ###",
    "#.#####",
    "# ## ### #",
    "ISBN 978-#-###-#####-#",
    "order ########",
    "#" * 10,
    "#" * 13,
    "#" * 16,
    "#" * 16,
    "^^-####",
    "~#",
    "@~",
    "~ @ ##",
    "~_# = ##",
    "commit " + "%" * 40,
    "sha256: " + "%" * 64,
    "%" * 32,
    "%" * 40,
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
)

_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_STOP_WORDS = ("the", "is", "at", "of", "and", "to", "from", "de", "la", "und")
_ENDINGS = ("",) * 12 + (".", ".", ",", ",", ".\n", "!!", "?", ";", ":", " |", "***")


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol in "~&":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
            return word if symbol == "~" else word.capitalize()
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, template))


def _with_luhn_remainder(number: str, remainder: int) -> str:
    return number[:-1] + str(
        (remainder - luhn_remainder(extract_digits(number[:-1] + "0"))) % 10
    )


def _generate_filler_text(rng: random.Random) -> str:
    templates = rng.choices(
        ("~", "~", "~", "~", "&", *rng.sample(_STOP_WORDS, 2)),
        k=rng.choice((0, 1, 2, 3)),
    )
    return "".join(
        _fill_template(template, rng) + rng.choice(_ENDINGS) + " "
        for template in templates
    )


def generate_synthetic_examples(num_examples: int, seed: int = 0) -> Iterator[Example]:
    """Yield labelled sentences of random words, each with two inserted values that are entities or hard negatives."""
    rng = random.Random(seed)
    for _ in range(num_examples):
        text, spans = _generate_filler_text(rng), []
        for entity_type in rng.choices(
            (*ENTITY_TYPES, "email", "phone", "name", *[None] * len(ENTITY_TYPES)), k=2
        ):
            if entity_type is None:
                negative = _fill_template(rng.choice(_NEGATIVE_FORMATS), rng)
                text += (
                    _with_luhn_remainder(negative, rng.randint(1, 9))
                    if negative[:13].isdigit()
                    else negative
                )
            else:
                prefix = rng.choice(_PREFIXES[entity_type])
                entity = _fill_template(rng.choice(_FORMATS[entity_type]), rng)
                if entity_type == "email" and rng.random() < 0.25:
                    entity = entity.upper()
                if prefix == "password: " and rng.random() < 0.5:
                    entity = _fill_template(rng.choice(("~", "~~", "&~")), rng)
                text += prefix + (
                    _with_luhn_remainder(entity, 0) if entity_type == "card" else entity
                )
                spans.append(Span(entity_type, len(text) - len(entity), len(text)))
                text += _CLOSING_DELIMITERS.get(prefix[-1:], "")
            text += rng.choice(_ENDINGS) + " " + _generate_filler_text(rng)
        yield text, spans
