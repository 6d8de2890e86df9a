"""Candidate span extraction and labeling functions for PII detection.

Each labeler votes ``YES`` or ``NO``, or abstains. None is trusted on its own: ``pii`` estimates
their accuracies from how often they agree. Every pattern here runs in linear time on any input.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date
from typing import NamedTuple

import regex

YES, NO, ABSTAIN = 1, -1, 0
CONTEXT_CHARACTERS = 40

# Gazetteers: common given names, words in organisation and place names, street suffixes, email
# top-level domains, role-based mailboxes, and payment card prefixes.
GIVEN_NAMES = frozenset(
    """aisha alejandro alice ana andrea anna anne antonio barbara camille carlos carmen charles
    chen claire daniel david elena elizabeth emily emma fatima francisco françois hans helen
    isabel jacques james jane javier jean jennifer john jorge josé joseph juan julia jürgen karen
    klaus laura linda lucía luis lukas manuel maria maría marie mark martin mary michael michel
    miguel mohammed monika nathalie nicolas olga patricia paul pedro peter philippe pierre priya
    richard robert sabine sarah sophie stefan susan thomas ursula wei william wolfgang""".split()
)
IMPERSONAL_WORDS = frozenset(
    """airport avenue bank college company foundation group hall hospital hotel inc institute
    license museum park press public road school square street university""".split()
)
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road st street terrace way".split()
)
MAIL_DOMAINS = frozenset("com de edu es eu fr gov info io net org uk".split())
ROLE_MAILBOXES = frozenset(
    "abuse admin info noreply postmaster sales support webmaster".split()
)
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")

# Context keywords that indicate each kind of PII, and keywords that indicate a false positive.
CUES = {
    "email": frozenset("contact correo courriel email mail reach write".split()),
    "ip": frozenset("address client host ip ipv login visitor".split()),
    "card": frozenset(
        "amex card carte credit debit karte mastercard tarjeta visa".split()
    ),
    "phone": frozenset(
        "call cell fax mobile phone tel telefon teléfono téléphone".split()
    ),
    "national_id": frozenset("security social ssn taxpayer".split()),
    "birth_date": frozenset(
        "birth birthday born dob geboren nacimiento naissance".split()
    ),
    "address": frozenset("address home live lived lives moved resides".split()),
    "name": frozenset(
        "dear dr frau herr madame monsieur mr mrs ms name señor señora".split()
    ),
}
NEGATIVE_CUES = frozenset(
    "build chapter invoice isbn model order published release serial sku tracking version".split()
)


class Span(NamedTuple):
    """A potential PII match: its kind and code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


class Mention(NamedTuple):
    """The input to a labeler: a span's kind, text and surrounding context."""

    kind: str
    value: str
    before: str
    after: str

    @classmethod
    def of(cls, text: str, span: Span) -> Mention:
        """Build a mention from a span's text and its context window."""
        kind, start, end = span
        before = text[max(0, start - CONTEXT_CHARACTERS) : start]
        return cls(kind, text[start:end], before, text[end : end + CONTEXT_CHARACTERS])


def words(text: str) -> list[str]:
    """Split text into lowercase alphabetic tokens."""
    return re.findall(r"[^\W\d_]+", text.lower())


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the number has a valid card length and Luhn checksum."""
    digits = _extract_digits(value)
    if not 14 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(term, 10)) for term in weighted) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_national_id(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_date(value: str) -> bool:
    first, month, last = map(int, re.split("[-./]", value))
    try:
        date(max(first, last), *sorted([month, min(first, last)]))
    except ValueError:
        return False
    return True


# Formats treated as PII regardless of context, each with a validator that matches must pass.
# The lookbehinds in the first two only skip start positions that must fail if an earlier one did.
STRICT_FORMATS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
# Looser formats with higher recall but many false positives.
CANDIDATE_FORMATS = {
    "email": r"\b[A-Za-z0-9._-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}"
    r"(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,63}){1,4}",
    "ip": r"\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){3,7}\b",
    "card": r"\b(?:[0-9]{14,19}|[0-9]{4}(?:[ .-][0-9]{4}){3})\b",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\) ?|\b(?:0[0-9]{3,4}|[0-9]{3})[ .-])"
    r"[0-9]{3,4}[ .-][0-9]{4}\b",
    "national_id": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "birth_date": r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    "address": r"\b[0-9]{1,5}(?: [A-Z][a-z]{1,20}){2,3}\b",
    "name": r"\b[A-Z][a-zß-ÿ]{1,20} [A-Z][a-zß-ÿ]{1,30}",
}
VALIDATORS = {
    "email": bool,
    "ip": lambda value: "::" in value or value.count(":") in (0, 7),
    "card": _is_card,
    "phone": _is_phone,
    "national_id": _is_national_id,
    "birth_date": _is_date,
}

# A lookahead allows overlapping matches, so "Dear John Smith" also yields "John Smith".
_CANDIDATE_PATTERNS = {
    kind: re.compile(f"(?=({pattern}))", re.ASCII)
    for kind, pattern in CANDIDATE_FORMATS.items()
}


def find_strict_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by start, then kind."""
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in STRICT_FORMATS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span.start)


def find_candidate_spans(text: str, kind: str) -> Iterator[Span]:
    """Yield the spans that match the candidate format for ``kind``."""
    return (
        Span(kind, *match.span(1)) for match in _CANDIDATE_PATTERNS[kind].finditer(text)
    )


def passes_check(mention: Mention) -> bool:
    """Pattern: the value passes validation. Excludes dates, which need not be birth dates."""
    return mention.kind in VALIDATORS.keys() - {"birth_date"} and not fails_check(
        mention
    )


def fails_check(mention: Mention) -> bool:
    """Pattern: the value fails validation for its kind."""
    return not VALIDATORS.get(mention.kind, bool)(mention.value)


def placeholder(mention: Mention) -> bool:
    """Pattern: the digits are all identical or form an ascending sequence."""
    digits = _extract_digits(mention.value)
    return len(digits) > 5 and (
        len(set(digits)) == 1 or digits in "01234567890123456789"
    )


def listed(mention: Mention) -> bool | None:
    """Gazetteer: the value has a known name, street, domain or issuer; None for other kinds."""
    match mention.kind:
        case "name":
            first = words(mention.value)[0]
            last = words(mention.value)[-1]
            return first in GIVEN_NAMES and last not in IMPERSONAL_WORDS
        case "address":
            return words(mention.value)[-1] in STREET_WORDS
        case "email":
            return not MAIL_DOMAINS.isdisjoint(words(mention.value)[-1:])
        case "card":
            return mention.value.startswith(CARD_PREFIXES)
    return None


def unlisted(mention: Mention) -> bool:
    """Gazetteer: the value has no entry. Lists are incomplete, so abstain if a cue is present."""
    return listed(mention) is False and not announced(mention)


def impersonal(mention: Mention) -> bool:
    """Gazetteer: the value is an institution, a role-based mailbox or a title."""
    keywords_by_kind = {
        "name": IMPERSONAL_WORDS | CUES["name"],
        "email": ROLE_MAILBOXES,
    }
    return any(
        word in keywords_by_kind.get(mention.kind, ())
        for word in words(mention.value)[:2]
    )


def announced(mention: Mention) -> bool:
    """Context: a cue for this kind is in the preceding four words (one word for names)."""
    preceding_words = words(mention.before)[-1 if mention.kind == "name" else -4 :]
    return not CUES[mention.kind].isdisjoint(preceding_words)


def announced_as_harmless(mention: Mention) -> bool:
    """Context: the preceding words indicate non-PII, such as a version or order number."""
    return not NEGATIVE_CUES.isdisjoint(words(mention.before)[-2:])


def embedded(mention: Mention) -> bool:
    """Context: the value is a substring of a longer identifier or word."""
    return bool(
        re.search(r"\w[-./]?\Z", mention.before) or re.match(r"[-./]?\w", mention.after)
    )


# Maps each labeler to the vote it casts when it matches.
LABELERS: dict[Callable[[Mention], bool | None], int] = {
    passes_check: YES,
    fails_check: NO,
    placeholder: NO,
    listed: YES,
    unlisted: NO,
    impersonal: NO,
    announced: YES,
    announced_as_harmless: NO,
    embedded: NO,
}


def apply_labelers(mention: Mention) -> list[int]:
    """Return each labeler's vote on the mention."""
    return [vote if labeler(mention) else ABSTAIN for labeler, vote in LABELERS.items()]
