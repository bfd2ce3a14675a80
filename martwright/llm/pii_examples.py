"""Synthetic training data for the PII model, for use when no real annotations are available.

All values are randomly generated rather than taken from real people. Examples mix them with hard negatives, such as
order numbers, dates and checksums, and with both PII and non-PII cue words.
"""

import random
import string
from collections.abc import Iterator

from martwright.llm.pii_candidates import (
    CUES,
    NON_PII_CUES,
    INTRODUCTIONS,
    KEY_PREFIXES,
    KINDS,
    TITLES,
    iban_remainder,
)
from martwright.llm.pii_patterns import Span, luhn_remainder

# Each template placeholder expands to a random character from its alphabet. W expands to a random word and N to a name.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
    "~": string.ascii_letters + string.digits + "!$?_",
}
# Templates for each kind that are recognizable as PII without a cue word.
_UNAMBIGUOUS_TEMPLATES = {
    "telephone": (
        "(%##) %##-####|%##-%##-####|%##.%##.####|1-%##-%##-####|+1 (%##) %##-####|+1 %## %## ####|+%# ## #### ####"
        "|+%# # ## ## ## ##|+%# ### #######|+%##########|0# ## ## ## ##|0## #### ####|0###/#######"
    ),
    "ssn": "###-##-####",
    "host": "2&&&:&&&:&&&&:&&&&:&&&&:&&&&:&&&:&&&&|2&&&:&&&::&&&&:&&|fe80::&&&&:&&&:&&&&:&&&&|2&&&:&&&&:&&::&",
    "mailbox": (
        "W [at] W [dot] com|W.W(at)W.org|W at W dot net|W dot W at W dot com|W##[at]W[dot]co[dot]uk|W AT W DOT de"
        "|W @ W.fr|W {at} W.es"
    ),
    "street": (
        "%## N Street|%# N N Road|%### N Ave|%#B N St|Nstraße %#|Nstr. %a|%# rue de la N|%, avenue N N|Calle N %#"
        "|Paseo de la N, %##"
    ),
    "name": "N|N N|N N|N N N|N-N N",
}
# Templates that count as PII only when preceded by a matching cue word.
_AMBIGUOUS_TEMPLATES = {
    "telephone": "%##%######|%##-####|%## %## ####|%## ### ###|0## #######|0##########",
    "payment": "4###############|5### #### #### ####|4###-####-####-####",
    "ssn": "#########|### ## ####",
    "birthdate": "1#.0%.19##|0%/2#/19##|%/%/200#|19##-0%-1#|201#-11-2#|% N 19##|N 1#, 19##|2#. N 200#|1# de W de 19##",
    "identity": "X#######|C########|AB######|QQ######C|########Z",
    "street": "%## N Drive|20## N Court|%# N N Lane|Nweg %#|Nplatz %|% place de la N|Plaza N %",
    "secret": f"{'&' * 18}|{'&' * 32}|{'&' * 40}|{'&' * 64}|{'*' * 20}|{'*' * 40}|~~~#~~~~|~~~~~#~~~~~~~~|W##|W####!",
}
# Templates that are never PII: amounts, times, ranges, ISBNs, part numbers, versions, paths and code identifiers.
_NON_PII_TEMPLATES = (
    "% ### ###|%#.###.###|%## ### ### ###|%######.##|#.########|-%#.######|1#:2#:3#|19##-20##|(19##-20##)|%##-%##"
    "|978-#-###-#####-#|#-###-#####-#|1############|#.#.####.#####|## ## ### # ####|19## 19## 20## 20##|%## %## %## %##"
    "|#.## #.## #.## #.##|201#-0%-1# 1#:2#:3#|20##0%1#|^^##-#######|XX## #### #### ####|&&:&&:&&|W::W"
    "|&&&&&&&&-&&&&-4&&&-a&&&-&&&&&&&&&&&&|https://W.org/W/W-W-####|/W/W/W/W#|W_W_W_W|W-W-W-W|W: W|W=W|W = W.W(W)"
    "|File name: N|product name: N N|Table name: N|project name is N N|brand name is N"
)
_SYLLABLES = "a an ar be ch co de el en er es ing in is la le ment on ou que re sch st te th the tion un ver".split()
_FILLERS = ("", "", "", "is ", "number ", "no. ", "me on ")


def generate_annotated_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` short synthetic texts, each with its annotated PII spans."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = _generate_filler_text(rng), []
        for _ in range(rng.randint(1, 3)):
            kind, cues, value = _sample_value(rng)
            prefix, suffix = _generate_cue_context(rng, cues, kind)
            if kind == "secret" and rng.random() < 0.15:
                prefix, value, suffix = _generate_embedded_secret(rng)
            if kind:
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            separator = (
                " "
                if rng.random() < 0.25
                else rng.choice((" ", " ", ", ", ". ", ".\n"))
                + _generate_filler_text(rng)
            )
            text += prefix + value + suffix + separator
        yield text, spans


def _sample_value(rng: random.Random) -> tuple[str | None, str, str]:
    """Sample a (kind, cue words, value) tuple. The kind is None for a hard negative, and the cue words may be empty."""
    kind = rng.choice(("telephone", "payment", "secret", *KINDS))
    draw = rng.random()
    if draw < 0.35 and kind not in ("birthdate", "identity"):
        return (
            kind,
            rng.choice(("", CUES[kind])),
            _generate_unambiguous_value(rng, kind),
        )
    if draw < 0.75 and kind in _AMBIGUOUS_TEMPLATES:
        value = _fill_template(rng, _AMBIGUOUS_TEMPLATES[kind])
        return (
            (kind, CUES[kind], value)
            if rng.random() < 0.5
            else (None, rng.choice(("", NON_PII_CUES)), value)
        )
    if draw < 0.95:
        return (
            None,
            rng.choice(("", NON_PII_CUES)),
            _fill_template(rng, _NON_PII_TEMPLATES),
        )
    if rng.random() < 0.4:
        return None, CUES["secret"], _word(rng)
    convert_case = rng.choice((str.upper, str.title))
    return None, "", "".join(convert_case(_word(rng)) for _ in range(3))


def _generate_unambiguous_value(rng: random.Random, kind: str) -> str:
    if kind == "secret":
        return rng.choice(KEY_PREFIXES) + _fill_template(
            rng, f"{'^' * 16}|{'*' * 24}|{'*' * 36}"
        )
    if kind == "payment":
        body = _fill_template(rng, "4##############|5##############|37############")
        return _format_in_groups_of_four(
            body + str(-luhn_remainder(body + "0") % 10),
            rng.choice(("", "", " ", "-", ".")),
        )
    if kind == "iban":
        country, body = _fill_template(
            rng, f"DE {'#' * 18}|GB ^^^^{'#' * 14}|FR {'#' * 23}|ES {'#' * 20}"
        ).split()
        return _format_in_groups_of_four(
            f"{country}{98 - iban_remainder(f'{country}00{body}'):02}{body}",
            rng.choice(("", " ")),
        )
    return _fill_template(rng, _UNAMBIGUOUS_TEMPLATES[kind])


def _generate_embedded_secret(rng: random.Random) -> tuple[str, str, str]:
    """Return (prefix, secret, suffix) for URL credentials, a password in a sentence or a private key."""
    draw = rng.random()
    if draw < 0.35:
        return (
            _fill_template(rng, "https://|W://"),
            _fill_template(rng, "W:~~~~#~~~|W:W|W:W##"),
            _fill_template(rng, "@W.org|@W/W"),
        )
    if draw < 0.7:
        return "password is ", _fill_template(rng, "W##|W####!|~~~#~~~~"), ""
    label = rng.choice(("", "EC ", "RSA ", "OPENSSH ")) + "PRIVATE KEY"
    lines = [_fill_template(rng, "*" * 64) for _ in range(rng.randint(1, 3))]
    return (
        "",
        "\n".join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"]),
        "",
    )


def _generate_cue_context(
    rng: random.Random, cues: str, kind: str | None
) -> tuple[str, str]:
    """Return the prefix and suffix to place around a value."""
    if kind == "name":
        labels = [
            f"{label.title()}:"
            for label in ("name", "nom", "nombre", *CUES["name"].split())
        ]
        return rng.choice([*TITLES, *INTRODUCTIONS, *labels]) + " ", ""
    if not cues:
        return "", ""
    cue = rng.choice((str.lower, str.lower, str.title, str.upper))(
        rng.choice(cues.split())
    )
    assignments = [
        (f"{cue}: ", ""),
        (f"{cue}=", ""),
        (f'{cue} = "', '"'),
        (f'"{_word(rng)}_{cue}": "', '"'),
    ]
    if kind == "secret" or rng.random() < 0.5:
        return rng.choice(assignments)
    return f"{cue} {rng.choice(_FILLERS)}", ""


def _fill_template(rng: random.Random, templates: str) -> str:
    def expand_placeholder(symbol: str) -> str:
        if symbol in "WN":
            return _word(rng).title() if symbol == "N" else _word(rng)
        return rng.choice(_PLACEHOLDER_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_placeholder, rng.choice(templates.split("|"))))


def _format_in_groups_of_four(value: str, separator: str) -> str:
    return separator.join(value[start : start + 4] for start in range(0, len(value), 4))


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def _generate_filler_text(rng: random.Random) -> str:
    return "".join(f"{_word(rng)} " for _ in range(rng.randint(0, 6)))
