"""Synthetic training data for the PII tagger, for users without labelled data.

Examples are generated randomly from templates, so they contain no real PII. In a template, `9` is a digit, `N` a
number up to 255, `w` a word, `W` a capitalised word, `s` a short word and `x` a hex digit.
"""

from __future__ import annotations

import random
import string

from tillecho.llm.kernels.tagger import Example

# PII formats, including those that the strict patterns miss.
_PII_TEMPLATES = {
    "email": """w@w.s | w.w@w.s | w99@w.s | s.99@w9.w.s | w.99@w.w.s | W.W@w.s.s | w_w@w-w.s | w+s@w9.w.s
        | w [at] w [dot] s | w.w [at] w.s | w(at)w.s | w[at]w[dot]s
        | w at w dot s | s at w dot org | w at w dot com | w.w at w dot net""",
    "ip": """N.N.N.N | N.N.N.N | N.N.N.N | 99.9.9.N | N.N.9.99
        | xxxx:xxx:xxxx:xxxx:xx:xxxx:xxx:xxxx | xxxx:xxx::xxxx:xxx:xxxx""",
    "card": "9999999999999999 | 9999999999999999 | 9999 9999 9999 9999 | 9999-9999-9999-9999 | 9999 999999 99999",
    "phone": """+9 (999) 999-9999 | +9 (999) 999-9999 | +9-999-999-9999 | +99 99 9999 9999 | +99999999999
        | +99 9 99 99 99 99 | (999) 999-9999 | 999-999-9999 | (999) 9999 9999""",
}

# Hard negatives: non-sensitive text that resembles PII.
_NON_PII_TEMPLATES = """9 | 99 | N | 9999 | 99999 | 999999 | 9.9 | 9.9 | 99.99 | 9.9.9 | 9.99.9 | 9,999 | 999,999,999 | $99.99
    | 99% | +9 | +99% | -9.9 | (99) | (9999) | [9] | [s] | (s) | (w) | 9999-99-99 | 99/99/9999 | 99.99.9999 | 99:99
    | 99:99:99 | 9999-9999 | 99-99 | 9s | s9 | w99 | w-99 | @w | #w | w.s | s.w.s | w://w.s/w | w-w | w_w | w's | s.s.
    | w = "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx" | xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx | xxxxxxx | w=9 | "w"
    | 9 @ $9"""

# Formats where only the preceding word determines whether the value is a phone number.
_AMBIGUOUS_NUMBER_TEMPLATES = "999-999-9999 | 999-999-9999 | 999 999 9999 | 999-9999"
_PHONE_CUES = "call | Call | phone | Phone: | tel. | Tel: | dial | mobile"
_NON_PHONE_CUES = "part | Part | order | Order | item | invoice | model"

# Cue words, words used in obfuscated addresses, and similar-looking words also occur in ordinary text.
_FILLER_TEMPLATES = """at | At | at w | at the w | at w s s | at at | wat | atw | dot | the dot | dow | do | de | got | not | a
    | to | it | s | W | call | phone | part | order | com | net"""

_SEPARATOR_WEIGHTS = {
    " ": 60,
    ". ": 10,
    ", ": 8,
    ".\n": 4,
    "\n": 2,
    ": ": 2,
    "; ": 1,
    " - ": 1,
    " | ": 2,
    "? ": 1,
    " — ": 1,
}
_LETTERS = 2 * string.ascii_lowercase + 5 * "adeinorst" + "áéíñóü"
_DECORATIONS = "!#$%&*?<>~"


def generate_synthetic_examples(n_examples: int = 4000, seed: int = 0) -> list[Example]:
    """Generate short texts labelled with (kind, start, end) spans."""
    rng = random.Random(seed)
    return [_generate_example(rng) for _ in range(n_examples)]


def _generate_example(rng: random.Random) -> Example:
    text, spans = "", []
    has_symbol_noise = rng.random() < 0.1
    for position in range(rng.randint(1, 30)):
        if position:
            text += (
                rng.choice(_DECORATIONS) * rng.randint(1, 3) if has_symbol_noise else ""
            )
            text += rng.choices(
                list(_SEPARATOR_WEIGHTS), list(_SEPARATOR_WEIGHTS.values())
            )[0]
        draw = rng.random()
        if draw < 0.12:
            kind = rng.choice(list(_PII_TEMPLATES))
            value = _fill_template(rng, _PII_TEMPLATES[kind])
            spans.append((kind, len(text), len(text) + len(value)))
        elif draw < 0.135:
            text += _fill_template(rng, _PHONE_CUES) + " "
            value = _fill_template(rng, _AMBIGUOUS_NUMBER_TEMPLATES)
            spans.append(("phone", len(text), len(text) + len(value)))
        elif draw < 0.15:
            value = f"{_fill_template(rng, _NON_PHONE_CUES)} {_fill_template(rng, _AMBIGUOUS_NUMBER_TEMPLATES)}"
        elif draw < 0.165:
            value = " ".join(
                [_fill_template(rng, _FILLER_TEMPLATES)] * rng.randint(2, 12)
            )
        elif draw < 0.27:
            value = _fill_template(rng, _FILLER_TEMPLATES)
        else:
            value = _fill_template(
                rng, _NON_PII_TEMPLATES if draw < 0.45 else "w | w | w | s | s | W | ww"
            )
        text += value
    text += rng.choice(["", "."])
    return text.upper() if rng.random() < 0.1 else text, spans


def _fill_template(rng: random.Random, templates: str) -> str:
    def generate_word(min_length: int, max_length: int) -> str:
        return "".join(rng.choices(_LETTERS, k=rng.randint(min_length, max_length)))

    generators = {
        "9": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(256)),
        "w": lambda: generate_word(1, 11),
        "W": lambda: generate_word(1, 11).capitalize(),
        "s": lambda: generate_word(2, 3),
        "x": lambda: rng.choice("0123456789abcdef"),
    }
    template = rng.choice(templates.split("|")).strip()
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
