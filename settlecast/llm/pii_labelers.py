"""Candidate span extraction and labeling functions for PII detection."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import regex

from settlecast.llm.pii_gazetteers import Gazetteers
from settlecast.llm.weak_supervision import ABSTAIN, NO, YES

# Well-formed matches of these patterns are always reported. (*SKIP) does not affect the matches;
# it keeps the search linear on long runs that fail to match.
FIXED_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"[0-9]++(*SKIP)\.[0-9]++\.[0-9]++\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9]++)+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Lower-precision patterns, whose matches are reported only if the classifier accepts them.
LOOSE_PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)+",
    "phone": r"(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
    "national_id": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
    "address": r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,3}\b",
    "name": r"\p{Lu}(?<!\w.)\p{Ll}++ \p{Lu}\p{Ll}++\b",
}

KINDS = tuple({**FIXED_PATTERNS, **LOOSE_PATTERNS})

# Prefixes of the major card networks, and of IP ranges that do not identify a person.
CARD_ISSUERS = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
LOCAL_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")

CONTEXT_CHARS = 40
CONTEXT_WORDS = 3

_COMPILED_PATTERNS = [
    (kind, patterns is FIXED_PATTERNS, regex.compile(pattern))
    for patterns in (FIXED_PATTERNS, LOOSE_PATTERNS)
    for kind, pattern in patterns.items()
]
_LETTERS = regex.compile(r"\p{L}+")
_DIGITS = regex.compile(r"[0-9]+")


@dataclass(frozen=True)
class Candidate:
    """A span and its lowercased preceding words. ``fixed`` marks a ``FIXED_PATTERNS`` match."""

    kind: str
    start: int
    value: str
    before: list[str]
    fixed: bool

    @property
    def end(self) -> int:
        """The exclusive end offset of the span."""
        return self.start + len(self.value)

    @property
    def words(self) -> list[str]:
        """The span's alphabetic tokens, lowercased."""
        return _LETTERS.findall(self.value.lower())

    @property
    def is_certain(self) -> bool:
        """Whether the span is reported regardless of the classifier's score."""
        return self.fixed and is_well_formed(self.kind, self.value)


def candidates(text: str) -> Iterator[Candidate]:
    """Yield candidate PII spans, skipping patterns whose required characters are absent."""
    has_digit = any(digit in text for digit in "0123456789")
    can_match = {"email": "@" in text or "at]" in text or "at)" in text, "name": True}
    for kind, is_fixed, pattern in _COMPILED_PATTERNS:
        if can_match.get(kind, has_digit):
            for match in pattern.finditer(text, overlapped=kind == "name"):
                if kind != "card" or 12 <= len(_extract_digits(match[0])) <= 19:
                    context = text[
                        max(match.start() - CONTEXT_CHARS, 0) : match.start()
                    ]
                    context_words = _LETTERS.findall(context.lower())[-CONTEXT_WORDS:]
                    yield Candidate(
                        kind, match.start(), match[0], context_words, is_fixed
                    )


def is_well_formed(kind: str, value: str) -> bool | None:
    """Return whether a match passes validation for its kind, or None if the kind has no check."""
    match kind:
        case "email":
            return True
        case "ip":
            octets = [octet.lstrip("0") for octet in value.split(".")]
            return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)
        case "card":
            reversed_digits = enumerate(map(int, reversed(_extract_digits(value))))
            return (
                sum(sum(divmod(digit << i % 2, 10)) for i, digit in reversed_digits)
                % 10
                == 0
            )
        case "phone":
            return 9 <= len(_extract_digits(value)) <= 15
        case "national_id":
            area, group, serial = map(int, value.split("-"))
            return 0 < area < 900 and area != 666 and group > 0 and serial > 0
        case "iban":
            rotated = (value[4:] + value[:4]).replace(" ", "")
            return (
                int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1
            )
    return None


def by_format(span: Candidate, _: Gazetteers) -> int:
    """Vote based on format and checksum validation."""
    return {True: YES, False: NO, None: ABSTAIN}[is_well_formed(span.kind, span.value)]


def by_listed_entry(span: Candidate, lists: Gazetteers) -> int:
    """Vote on whether the span has a known given name, street type, card issuer or bank country.

    Many numbers match an account prefix by chance, so the last two checks never vote YES.
    Most given names are missing from the gazetteer, so an unknown one abstains instead of voting NO
    when the preceding words introduce a person.
    """
    match span.kind:
        case "name" if span.words[0] in lists.given_names:
            return YES
        case "name" if not _follows_introduction(span, lists):
            return NO
        case "address":
            return NO if lists.street_types.isdisjoint(span.words) else YES
        case "card" if not span.value.startswith(CARD_ISSUERS):
            return NO
        case "iban" if span.words[0] not in lists.bank_countries:
            return NO
    return ABSTAIN


def by_listed_ending(span: Candidate, lists: Gazetteers) -> int:
    """Vote YES for a common surname or email provider. Most are unlisted, so otherwise abstain."""
    if span.kind == "email":
        return ABSTAIN if lists.mail_providers.isdisjoint(span.words[1:]) else YES
    return YES if span.kind == "name" and span.words[-1] in lists.surnames else ABSTAIN


def by_impersonal_entry(span: Candidate, lists: Gazetteers) -> int:
    """Vote NO for role mailboxes, local IPs, and names with a non-name or repeated word."""
    match span.kind:
        case "email":
            is_excluded = span.value.lower().partition("@")[0] in lists.role_mailboxes
        case "ip":
            is_excluded = span.value.startswith(LOCAL_NETWORKS)
        case "name":
            is_excluded = (
                not lists.not_names.isdisjoint(span.words) or len(set(span.words)) == 1
            )
        case _:
            is_excluded = False
    return NO if is_excluded else ABSTAIN


def by_personal_context(span: Candidate, lists: Gazetteers) -> int:
    """Vote YES if the preceding context contains a cue such as "call" or "dear"."""
    return ABSTAIN if lists.personal_cues.isdisjoint(span.before) else YES


def by_introduction(span: Candidate, lists: Gazetteers) -> int:
    """Vote YES if a name directly follows a title, a greeting or a phrase such as "signed by"."""
    return (
        YES if span.kind == "name" and _follows_introduction(span, lists) else ABSTAIN
    )


def by_impersonal_context(span: Candidate, lists: Gazetteers) -> int:
    """Vote NO if the preceding context contains a cue such as "version" or "order"."""
    return ABSTAIN if lists.impersonal_cues.isdisjoint(span.before) else NO


LABELERS: tuple[Callable[[Candidate, Gazetteers], int], ...] = (
    by_format,
    by_listed_entry,
    by_listed_ending,
    by_impersonal_entry,
    by_personal_context,
    by_introduction,
    by_impersonal_context,
)


def _follows_introduction(span: Candidate, lists: Gazetteers) -> bool:
    phrases = (" ".join(span.before[start:]) for start in range(len(span.before)))
    return not lists.introductions.isdisjoint(phrases) and lists.not_names.isdisjoint(
        span.words
    )


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))
