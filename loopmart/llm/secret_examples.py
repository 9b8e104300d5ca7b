"""Synthetic training examples for the secret tagger, for use when no labelled data is available.

Real credentials cannot be collected and shared as training data. Instead, random strings in common
credential formats, none of them valid, are injected into ordinary text and config files alongside
hard negatives (harmless strings that look similar).
"""

import string
import uuid
from collections.abc import Sequence
from random import Random

Example = tuple[str, list[tuple[int, int]]]

_HEX = string.hexdigits[:16]
_DIGITS = string.digits
_UPPER_ALPHANUMERIC = string.ascii_uppercase + _DIGITS
_ALPHANUMERIC = string.ascii_letters + _DIGITS
# Each format is (prefix, alphabet, min length, max length). Lengths exclude the prefix.
_SECRET_FORMATS = (
    ("", _HEX, 16, 64),
    ("", _HEX.upper(), 24, 64),
    ("", _ALPHANUMERIC, 16, 48),
    ("", _ALPHANUMERIC + "+/", 32, 64),
    ("AIza", _ALPHANUMERIC + "-_", 35, 35),
    ("AKIA", _UPPER_ALPHANUMERIC, 16, 16),
    ("ASIA", _UPPER_ALPHANUMERIC, 16, 16),
    ("eyJ", _ALPHANUMERIC + ".", 60, 120),
    ("ghp_", _ALPHANUMERIC, 36, 36),
    ("glpat-", _ALPHANUMERIC, 20, 20),
    ("hf_", string.ascii_letters, 34, 34),
    ("npm_", _ALPHANUMERIC, 36, 36),
    ("sk-", _ALPHANUMERIC, 32, 48),
    ("sk_live_", _ALPHANUMERIC, 24, 34),
    ("xoxb-", _ALPHANUMERIC + "-", 40, 50),
)
_SECRET_NAMES = (
    "access_key api_key auth client_secret credentials passphrase password private_key pwd"
    " secret_key session token"
).split()
_NON_SECRET_NAMES = (
    "build class color date host id name order path port url user version".split()
)
_ASSIGNMENT_TEMPLATES = (
    "{name}={}",
    "{name} = {}",
    '{name} = "{}"',
    "{name}: {}",
    '"{name}": "{}",',
)
_UNNAMED_TEMPLATES = (
    "{}",
    "{}",
    '"{}"',
    "Authorization: Bearer {}",
    "key {}",
    "token is {}",
)


def generate_synthetic_examples(
    base_texts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` texts, each with the code point spans of its injected secrets."""
    random = Random(seed)
    examples = []
    for index in range(count):
        words = base_texts[index % len(base_texts)].split(" ") if base_texts else []
        is_config_file = not words or random.random() < 0.25
        parts = [] if is_config_file else [(word, "", "") for word in words]
        for _ in range(
            random.randint(3, 8) if is_config_file else random.randint(0, 3)
        ):
            generate = (
                _generate_secret if random.random() < 0.4 else _generate_hard_negative
            )
            parts.insert(random.randint(0, len(parts)), generate(random))
        text, spans = "", []
        for left_context, secret, right_context in parts:
            if secret:
                spans.append(
                    (len(text + left_context), len(text + left_context + secret))
                )
            text += (
                left_context
                + secret
                + right_context
                + ("\n" if is_config_file else " ")
            )
        examples.append((text, spans))
    return examples


def _generate_secret(random: Random) -> tuple[str, str, str]:
    """Return a synthetic secret as (left context, secret, right context)."""
    prefix, alphabet, min_length, max_length = random.choice(_SECRET_FORMATS)
    value = prefix + _random_string(random, alphabet, min_length, max_length)
    template = random.choice(_ASSIGNMENT_TEMPLATES + _UNNAMED_TEMPLATES)
    if template in _ASSIGNMENT_TEMPLATES and random.random() < 0.3:
        value = _random_string(random, _ALPHANUMERIC, 8, 14)
    left_context, right_context = template.split("{}")
    name = random.choice(_SECRET_NAMES)
    return (
        left_context.format(name=random.choice([name, name, name.upper()])),
        value,
        right_context,
    )


def _generate_hard_negative(random: Random) -> tuple[str, str, str]:
    def digits(min_length: int, max_length: int) -> str:
        return _random_string(random, _DIGITS, min_length, max_length)

    def word() -> str:
        return _random_string(random, string.ascii_lowercase, 2, 9)

    words = [word() for _ in range(random.randint(2, 5))]
    value = random.choice(
        [
            digits(1, 19),
            digits(13, 19),
            ".".join(digits(1, 3) for _ in range(random.randint(2, 4))),
            f"+1 ({digits(3, 3)}) {digits(3, 3)}-{digits(4, 4)}",
            f"20{digits(2, 2)}-{digits(2, 2)}-{digits(2, 2)}T{digits(2, 2)}:{digits(2, 2)}",
            f"{''.join(words[:3])}.{digits(1, 3)}@{word()}{digits(0, 1)}.example.com",
            f"https://example.org/{'/'.join(words)}?id={digits(1, 8)}",
            str(uuid.UUID(int=random.getrandbits(128))),
            _random_string(random, _HEX, 6, 8),
            word() + digits(1, 4),
            "_".join(words),
            "".join(map(str.title, words[:3])),
            *(
                convert_case("".join(words))
                for convert_case in (str.lower, str.upper, str.title)
            ),
        ]
    )
    template = random.choice(
        [*_ASSIGNMENT_TEMPLATES, *["{}"] * len(_ASSIGNMENT_TEMPLATES)]
    )
    return template.format(value, name=random.choice(_NON_SECRET_NAMES)), "", ""


def _random_string(
    random: Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(random.choices(alphabet, k=random.randint(min_length, max_length)))
