"""PII candidate span detection and noisy labeling functions.

High-recall patterns generate candidates. Regex, gazetteer and context labelers then vote positive
(1), negative (-1) or abstain (0). No labeler is assumed to be reliable; see ``weak_supervision``.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from earshot.llm.identifiers import DIGIT, is_card

CONTEXT_CHARS = 48
CONTEXT_WORDS = 4


def _listed(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Common given names and surnames of English, German, French and Spanish speakers.
GIVEN_NAMES = _listed(
    """alice ana andrea andreas anna anne antonio barbara bob camille carlos carmen charles claire
    daniel david elena elizabeth emily emma francisco george hans isabel james jane javier jean
    jennifer john jose josé joseph juan julia karen klaus laura linda lucia luis lukas manuel maria
    maría marie mary michael michel monika nathalie nicolas olivia patricia paul peter philippe
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"""
)
SURNAMES = _listed(
    """anderson becker bernard brown davis doe dubois dupont durand fernandez fernández fischer
    garcia garcía gonzalez gonzález hoffmann jackson johnson jones laurent lee lefebvre lopez lópez
    martin martinez martínez meyer miller moore moreau müller perez pérez petit rodriguez rodríguez
    sanchez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams wilson"""
)
# Words indicating that a capitalized phrase names a thing, place or organization.
NON_PERSON_WORDS = _listed(
    """airport association avenue bank city college commons company corp corporation foundation
    general gmbh hospital hotel inc institute lake licence license ltd museum national park public
    river road school software states street the united university"""
)
# Context words that precede a non-PII number or code.
NON_PII_CUES = _listed(
    """build checksum commit digest hash invoice isbn md5 order part published released revision
    serial sha sha1 sha256 sku ticket tracking uuid version"""
)
STREET_TYPES = _listed(
    "ave avenue blvd boulevard court drive lane rd road st street terrace way"
)
TOP_LEVEL_DOMAINS = _listed("com de edu es eu fr gov io net org uk")
IBAN_COUNTRIES = _listed("at be ch de dk es fi fr gb ie it lu nl no pl pt se")
KEY_PREFIXES = _listed("ghp gho glpat pk rk sk xoxb xoxp")

_TOKEN = re.compile(r"[^\W_]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_PLACEHOLDER = re.compile(
    r"(?i)xxxx|\*{4}|your|example_|changeme|^\W*(\w+)(?:\W*\1)+\W*$"
)


def _is_ipv6(text: str) -> bool:
    try:
        return not ipaddress.IPv6Address(text).is_loopback and len(text) > 8
    except ValueError:
        return False


def _is_iban(text: str) -> bool:
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_valid_ssn(text: str) -> bool:
    return not re.match(r"000|666|9|....00|.*0000$", text)


def _looks_random(text: str) -> bool:
    return len(set(text)) >= 6 and bool(DIGIT.search(text) and _LETTERS.search(text))


@dataclass(frozen=True)
class EntityKind:
    """Candidate patterns and labeler settings for one entity type.

    ``proposal`` runs only on texts that match ``trigger``. Its capture group, if any, defines the
    candidate span. ``heads`` and ``tails`` are gazetteers for a candidate's first and last word.
    """

    name: str
    trigger: str
    proposal: str
    layout: str
    cues: frozenset[str]
    check: Callable[[str], bool] | None = None
    heads: frozenset[str] = frozenset()
    tails: frozenset[str] = frozenset()


_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]"
_SECRET_CUES = _listed(
    "apikey auth bearer credential key passwd password pwd secret token"
)

ENTITY_KINDS = (
    EntityKind(
        "email",
        trigger=r"(?i:[\[(]at[\])])",
        proposal=r"(?i)\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}"
        r"(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63}){1,5}",
        layout=r"(?i).*[\[(]dot[\])].*",
        cues=_listed("contact correo courriel email mail reach write"),
        tails=TOP_LEVEL_DOMAINS,
    ),
    EntityKind(
        "ip",
        trigger=":[0-9A-Fa-f]{0,4}:",
        proposal=r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        layout=r"(?i)(?:[23f]\w{3}):.*:.*",
        cues=_listed("address client host ip ipv6"),
        check=_is_ipv6,
    ),
    EntityKind(
        "card",
        trigger="[0-9]",
        proposal=r"(?a)\b\d{4}(?:\d{11,12}|(?:[ .-]\d{4}){3}|[ -]\d{6}[ -]\d{5})\b",
        layout=r"[2-6]\d{3}\D.*",
        cues=_listed(
            "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
        ),
        check=is_card,
    ),
    EntityKind(
        "phone",
        trigger="[0-9]",
        proposal=r"(?a)(?<![\w.-])(?:(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{3,4}[ .-]?\d{3,5}"
        r"|0\d(?:[ .]\d\d){4})(?![ .-]?\d|\w)",
        layout=r"\(\d+\).*|\d{3}([.-])\d{3}\1\d{4}|0\d(?:[ .]\d\d){4}",
        cues=_listed(
            "call cell dial fax mobile phone tel telefon telephone téléphone teléfono"
        ),
    ),
    EntityKind(
        "national_id",
        trigger="[0-9]",
        proposal=r"(?a)(?<![\w-])\d{3}[ -]\d\d[ -]\d{4}(?![\w-])",
        layout=r"\d+-\d+-\d+",
        cues=_listed("security social ssn taxpayer"),
        check=_is_valid_ssn,
    ),
    EntityKind(
        "bank_account",
        trigger="[0-9]",
        proposal=r"(?a)\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
        layout=r"\w{4}(?: \w{4}){3,}.*",
        cues=_listed("account bank compte cuenta iban konto transfer"),
        check=_is_iban,
        heads=IBAN_COUNTRIES,
    ),
    EntityKind(
        "secret",
        trigger="[0-9]",
        proposal=r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]{0,255}\d)[\w+/-]{20,256}+={0,2}(?![\w+/-])",
        layout=r"[0-9a-f]{32,}|[A-Z]{4}[A-Z0-9]{16}|[a-z]{2,5}[_-].{20,}",
        cues=_SECRET_CUES,
        check=_looks_random,
        heads=KEY_PREFIXES,
    ),
    EntityKind(
        "password",
        trigger="[:=]",
        proposal=r"(?i)(?:pass(?:word|wd|wort)|pwd|secret)[\"']? ?[:=] ?[\"']?([^\s\"',;]{6,64})",
        layout=r"(?=.*[A-Za-z]).*[^A-Za-z.].*",
        cues=_SECRET_CUES,
        check=_looks_random,
    ),
    EntityKind(
        "person",
        trigger=_CAPITAL,
        proposal=rf"{_CAPITAL}(?<!\w.){_SMALL}{{1,20}}+(?: {_CAPITAL}\.)?"
        rf"(?:[ -]{_CAPITAL}{_SMALL}{{1,20}}+){{1,2}}(?!\w)",
        layout=r"\w+ \w\. \w+|(?:Dr|Frau|Herr|Madame|Monsieur|Mrs?|Ms|Señora?) .*",
        cues=_listed(
            "author contact dear dr mr mrs ms name named patient prof regards signed"
        ),
        heads=GIVEN_NAMES,
        tails=SURNAMES,
    ),
    EntityKind(
        "address",
        trigger="[0-9]",
        proposal=rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITAL}{_SMALL}{{1,20}}+){{2,4}}(?!\w)",
        layout=r"\d+ (?:\w+ )+(?:Avenue|Road|Street)",
        cues=_listed("address adresse deliver dirección live lives resides ship"),
        tails=STREET_TYPES,
    ),
)


class Candidate(NamedTuple):
    kind: EntityKind
    start: int
    end: int
    text: str
    words: list[str]
    before: list[str]
    after: list[str]


def find_candidates(
    text: str, kinds: tuple[EntityKind, ...] = ENTITY_KINDS
) -> Iterator[Candidate]:
    trigger_matches = {
        trigger: re.search(trigger, text)
        for trigger in {kind.trigger for kind in kinds}
    }
    for kind in kinds:
        for match in (
            re.finditer(kind.proposal, text) if trigger_matches[kind.trigger] else ()
        ):
            start, end = match.span(match.re.groups)
            words = _LETTERS.findall(text[start:end].lower())
            left_tokens = _TOKEN.findall(
                text[max(start - CONTEXT_CHARS, 0) : start].lower()
            )
            right_tokens = _TOKEN.findall(text[end : end + CONTEXT_CHARS].lower())
            context = left_tokens[-CONTEXT_WORDS:], right_tokens[:CONTEXT_WORDS]
            yield Candidate(kind, start, end, text[start:end], words, *context)


def _contains_any(vocabulary: frozenset[str], words: list[str]) -> int:
    return int(not vocabulary.isdisjoint(words))


LABELERS: dict[str, Callable[[Candidate], int]] = {
    "regex_layout": lambda c: int(bool(re.fullmatch(c.kind.layout, c.text))),
    "regex_placeholder": lambda c: -bool(_PLACEHOLDER.search(c.text)),
    "check_digits": lambda c: (
        (1 if c.kind.check(c.text) else -1) if c.kind.check else 0
    ),
    "gazetteer_head": lambda c: _contains_any(c.kind.heads, c.words[:-1] or c.words),
    "gazetteer_tail": lambda c: _contains_any(c.kind.tails, c.words[-1:]),
    "gazetteer_impersonal": lambda c: -_contains_any(
        NON_PERSON_WORDS - c.kind.tails, c.words
    ),
    "context_cue": lambda c: _contains_any(c.kind.cues, c.before),
    "context_harmless": lambda c: -_contains_any(NON_PII_CUES, c.before[-2:]),
}


def apply_labelers(candidate: Candidate) -> tuple[int, ...]:
    return tuple(labeler(candidate) for labeler in LABELERS.values())
