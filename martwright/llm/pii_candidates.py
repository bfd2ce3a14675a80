"""Candidate span generation and feature extraction for the PII model.

The generators optimize for recall only. They emit every interpretation of a run of digit groups under every possible
kind, so most candidates overlap and most are false positives.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

from martwright.llm.pii_patterns import Span, extract_digits, has_digit, luhn_remainder

# Context cue words in English, German, French and Spanish for each kind of PII that the model predicts.
CUES = {
    "telephone": "call cell fax mobile phone tel telephone handy telefon portable téléphone móvil teléfono",
    "payment": "amex card credit debit mastercard visa karte kreditkarte carte tarjeta",
    "iban": "account bank iban konto compte cuenta",
    "ssn": "ssn social security taxpayer",
    "birthdate": "birth birthday born dob geboren geburtsdatum naissance né née nacido nacimiento",
    "host": "address client host ip adresse dirección",
    "mailbox": "contact email mail write kontakt courriel correo",
    "secret": "apikey auth bearer credential key pass passwd password pwd secret token kennwort passwort passe clave"
    " contraseña",
    "identity": "licence license passport ausweis personalausweis reisepass passeport permis dni pasaporte",
    "street": "address deliver home live lives ship anschrift wohnt domicile habite domicilio vive",
    "name": "author customer patient signed kunde auteur cliente paciente",
}
# Cue words for numbers and codes that identify things rather than people.
NON_PII_CUES = (
    "amount build checksum commit digest doi hash id invoice isbn item md5 order part population price published ref"
    " release revision serial sha sha256 sku ticket timestamp total tracking updated uuid version bestellung rechnung"
    " commande facture factura pedido brand column file product project table"
)
# Honorifics and self-introduction phrases that precede a person's name.
TITLES = (
    "Dr.",
    "Miss",
    "Mr",
    "Mr.",
    "Mrs",
    "Mrs.",
    "Ms.",
    "Frau",
    "Herr",
    "Madame",
    "Mme",
    "Monsieur",
    "Sr.",
    "Sra.",
)
INTRODUCTIONS = ("my name is", "mein Name ist", "je m'appelle", "me llamo")
# Prefixes of well-known access keys and tokens.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gho_",
    "ghp_",
    "glpat-",
    "hf_",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

KINDS = tuple(CUES)
_CUE_WORDS = {kind: frozenset(words.split()) for kind, words in CUES.items()}
_NON_PII_WORDS = frozenset(NON_PII_CUES.split())
# Inclusive (min, max) digit count for each kind of number.
_DIGIT_COUNT_RANGES = {"telephone": (7, 15), "payment": (13, 19), "ssn": (9, 9)}
_MAX_DIGIT_GROUPS = 6
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 4
_NAME_CUE_CHARS = 10

_NUMBER_RUN = re.compile(r"[0-9+(](?:[ ()./-]{0,2}[0-9])++")
_NUMBER_GROUP = re.compile(r"[0-9+(](?:\S*[0-9])?")
_DATE = re.compile(
    r"[0-9]{1,2}([./-])[0-9]{1,2}\1(?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}"
)
_IBAN = re.compile(
    r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)"
)
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")
_AT, _DOT = (
    rf"(?: ?[\[({{]{word}[\])}}] ?| {word} )" for word in ("(?:at|AT|@)", "(?:dot|DOT)")
)
_OBFUSCATED_EMAIL = re.compile(
    rf"(?<![\w.+-])[\w.+-]{{1,64}}+(?:{_DOT}\w++)?{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++){{1,4}}"
)
_OBFUSCATION_MARKER = re.compile(r"[\[({ ](?:(?:at|AT|@)[\])}]|(?:dot|DOT)[\])} ]|@ )")
_OPAQUE_TOKEN = re.compile(
    r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+(?:\.[A-Za-z0-9_-]{16,}+)*+={0,2}"
)
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?([^\s"',;]{5,}[^\s"',;.])""")
_STATED_VALUE = re.compile(r"""(?:word|wort|WORD|pwd) ist? ([^\s"',;]{5,}[^\s"',;.])""")
_URL_CREDENTIALS = re.compile(r"://([^\s/:@]++:[^\s/@]++)@")
_PRIVATE_KEY = re.compile(
    r"(-----BEGIN [A-Z ]{0,12}PRIVATE KEY-----[\w+/=\s]++-----END [A-Z ]{0,12}PRIVATE KEY-----)"
)
_TEXTUAL_DATE = re.compile(
    r"\b(?:[0-9]{1,2}\.? (?:de )?[^\W\d_]{3,16} (?:de )?|[A-Z][a-z]{2,16}\.? [0-9]{1,2}, )(?:19|20)[0-9]{2}\b"
)
_DOCUMENT_NUMBER = re.compile(r"\b(?:[A-Z]{1,2}[0-9]{6,9}[A-Z]?|[0-9]{8}[A-Z])\b")
_CAPITALIZED_WORD = r"[A-ZÀ-Þ][a-zß-ÿ]++(?:-[A-ZÀ-Þ][a-zß-ÿ]++)?"
_NAME_PREFIX = "|".join(
    map(re.escape, [*TITLES, *(phrase.partition(" ")[2] for phrase in INTRODUCTIONS)])
)
_NAME_LABEL = "|".join(["name", "nom", "nombre", *CUES["name"].split()])
_NAME_CUE = re.compile(rf"(?:\b(?:{_NAME_PREFIX})|\b(?i:{_NAME_LABEL}):)\Z")
_CAPITALIZED_RUN = re.compile(
    rf" (?<![a-z]{{3}}\. )(?=({_CAPITALIZED_WORD})(?: ({_CAPITALIZED_WORD})(?: ({_CAPITALIZED_WORD}))?)?\b)"
)
# Unambiguous street designators. Ambiguous ones, such as Drive and Court, require a cue word.
_STREET_WORD = re.compile(
    r"Street|St\b|Ave|Road|Rd\b|Blvd|oulevard|stra(?:ß|ss)e|str\.|gasse|rue |avenue|Calle|Paseo"
)
_STREET = re.compile(
    rf"\b(?:[0-9]{{1,5}}[A-Za-z]?(?: {_CAPITALIZED_WORD}){{1,3}} (?:Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Court)"
    rf"|[0-9]{{1,4}},? (?:rue|avenue|boulevard|chemin|place)(?: de| des| du| la){{0,2}}(?: {_CAPITALIZED_WORD}){{1,2}}"
    rf"|(?:Calle|Avenida|Paseo|Plaza)(?: de| del| la){{0,2}}(?: {_CAPITALIZED_WORD}){{1,2}},? [0-9]{{1,4}}"
    r"|[A-ZÄÖÜ][\w-]{2,30}(?:stra(?:ß|ss)e|str\.|gasse|allee|platz|weg) [0-9]{1,4}[a-z]?)\b"
)
_WORD = re.compile(r"[^\W_]+")


def find_candidate_spans(text: str) -> list[Span]:
    """Return the deduplicated candidate PII spans in `text`."""
    secret_patterns = _ASSIGNED_VALUE, _STATED_VALUE, _URL_CREDENTIALS, _PRIVATE_KEY
    spans = [
        Span("secret", *match.span(1))
        for pattern in secret_patterns
        for match in pattern.finditer(text)
    ]
    spans += _find_name_candidates(text)
    spans += [
        Span("secret", *match.span())
        for match in _OPAQUE_TOKEN.finditer(text)
        if not _is_plain_word(match[0])
    ]
    if _OBFUSCATION_MARKER.search(text):
        spans += [
            Span("mailbox", *match.span()) for match in _OBFUSCATED_EMAIL.finditer(text)
        ]
    if has_digit(text):
        spans += [*_find_number_candidates(text), *_find_iban_candidates(text)]
        patterns = {
            "birthdate": _TEXTUAL_DATE,
            "identity": _DOCUMENT_NUMBER,
            "street": _STREET,
        }
        spans += [
            Span(kind, *match.span())
            for kind, pattern in patterns.items()
            for match in pattern.finditer(text)
        ]
        spans += (
            [Span("host", *match.span()) for match in _IPV6.finditer(text)]
            if ":" in text
            else []
        )
    return list(dict.fromkeys(spans))


def _is_plain_word(word: str) -> bool:
    return word.isalpha() and word[1:].islower()


def _find_name_candidates(text: str) -> Iterator[Span]:
    """Yield spans for the first one, two and three capitalized words after a title, introduction or label."""
    for run in _CAPITALIZED_RUN.finditer(text):
        if _NAME_CUE.search(text, max(run.start() - _NAME_CUE_CHARS, 0), run.start()):
            yield from (
                Span("name", run.start(1), run.end(group))
                for group in (1, 2, 3)
                if run[group]
            )


def _find_number_candidates(text: str) -> Iterator[Span]:
    """Yield candidates from each window of consecutive digit groups, since phone and card numbers may be adjacent."""
    for run in _NUMBER_RUN.finditer(text):
        groups = [group.span() for group in _NUMBER_GROUP.finditer(text, *run.span())]
        for index, (start, group_end) in enumerate(groups):
            if _DATE.fullmatch(text, start, group_end):
                yield Span("birthdate", start, group_end)
            for _, end in groups[index : index + _MAX_DIGIT_GROUPS]:
                n_digits = len(extract_digits(text[start:end]))
                yield from (
                    Span(kind, start, end)
                    for kind, (low, high) in _DIGIT_COUNT_RANGES.items()
                    if low <= n_digits <= high
                )


def _find_iban_candidates(text: str) -> Iterator[Span]:
    """Yield a candidate for each possible end of an IBAN, since the following word may look like another group."""
    for match in _IBAN.finditer(text):
        ends = (group.end() for group in _WORD.finditer(text, *match.span(1)))
        yield from (
            Span("iban", match.start(), end)
            for end in ends
            if end - match.start() >= 15
        )


def extract_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: its one-hot encoded kind, format features and context features."""
    kind_features = [span.kind == kind for kind in KINDS]
    return [
        *kind_features,
        *_format_features(text[span.start : span.end], span.kind),
        *_context_features(text, span),
    ]


def _format_features(value: str, kind: str) -> list[float]:
    digits = extract_digits(value)
    group_lengths = [len(group) for group in _WORD.findall(value)] or [0]
    char_classes = [
        character.isdigit() + 2 * character.islower() + 3 * character.isupper()
        for character in value
    ]
    return [
        len(value),
        len(digits),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        min(group_lengths),
        max(group_lengths),
        *(char_classes.count(char_class) / len(value) for char_class in range(4)),
        *(value.count(separator) for separator in " -./:"),
        sum(previous != current for previous, current in pairwise(char_classes))
        / len(value),
        sum(map(value.lower().count, "aeiou")) / len(value),
        value[0] == "+",
        value[0] == "0",
        "(" in value or "[" in value or "{" in value,
        value.count("(") != value.count(")"),
        ". " in value,
        "::" in value,
        not value.strip("0123456789abcdef-"),
        value.startswith((*KEY_PREFIXES, "-----BEGIN")),
        kind == "street" and bool(_STREET_WORD.search(value)),
        _has_valid_checksum(value, digits, kind),
    ]


def _has_valid_checksum(value: str, digits: str, kind: str) -> bool:
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    return kind == "payment" and luhn_remainder(digits) == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _context_features(text: str, span: Span) -> list[float]:
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]
    words_by_distance = _WORD.findall(before.lower())[: -_CONTEXT_WORDS - 1 : -1]

    def distance_to(cues: frozenset[str]) -> int:
        return next(
            (
                distance
                for distance, word in enumerate(words_by_distance)
                if word in cues
            ),
            _CONTEXT_WORDS,
        )

    return [
        distance_to(_CUE_WORDS[span.kind]),
        distance_to(_NON_PII_WORDS),
        before[-1:].isalnum() or before.endswith(("-", "_", "/", "#", "$", "€")),
        after[:1].isalnum() or after[:1] in "-_/,@" and after[1:].isalnum(),
        before[-2:-1].isdigit(),
        after[1:].isdigit(),
        before.rstrip(" \"'").endswith("="),
        before.endswith(('"', "'")),
        before.endswith("://") and after.startswith("@"),
        span.kind == "name" and after.startswith(" ") and after[1:].isupper(),
    ]
