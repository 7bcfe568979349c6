"""Keyed replacements for personal data that look like what they replace.

Every value is renamed by a keyed permutation of all values of its format: letters stay
letters of their alphabet, digits digits. A permutation gives different values different
surrogates by construction, the same value always the same one, and none itself. So one
person keeps one new name in all documents, and two people never meet in one, without a
table of what the corpus holds.

Finding the data takes time in proportion to the text: every pattern begins at the start
of a word or at a sign that hardly occurs elsewhere, and looks at a bounded stretch.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from ipaddress import IPv6Address
from typing import NamedTuple

from beatcast.llm.given_names import GENDER

# Forms of address that a name follows.
TITLES = """
    Mr Mrs Ms Miss Sir Dr Prof Professor Herr Frau Monsieur Madame Mme Professeur Señor Señora Sr Sra Profesor
    Господин господин Госпожа госпожа Доктор доктор Профессор профессор Κύριος Κυρία Κος Κα
""".split()
# Words that make what they end a place or an organization: Victoria Station, Martin Luther University.
PLACES = set("""
    Airport Avenue Bahnhof Bay Boulevard Bridge Building Castle Cathedral Center Centre Church City College Company Corporation County Court
    Drive Falls Foundation Garden Gardens Gasse Gate GmbH Hall Hospital Hotel House Inc Institut Institute Island Kirche Lake Lane Library
    Line Ltd Market Memorial Mountain Museum Palace Park Place Platz Port River Road School Square Stadium Station Straße Street Terminal
    Theatre Tower Universität University Valley Village Weg
""".split())
# Words that do not stand before a person's name alone: in March, a Brown bear.
NOT_BEFORE_NAMES = set("""
    a an the in this that last next every each early late mid since until during any no some
    ein eine einen einem einer der das im am un une le la les el los las una
""".split())

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_LOWER = "".join(c for c in map(chr, range(0x530)) if c.islower())
_UPPER = "".join(c for c in map(chr, range(0x530)) if c.isupper())
# Chinese, Japanese and Korean names have no capitals, and are short.
_NAME = rf"(?:[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7a3]{{2,4}}|(?:[DLO]['’]|Ma?c|D[ei]|L[ae])?[{_UPPER}][^\W\d_{_UPPER}]+)"
# What can stand before a part of a name, and stays: initials and particles.
_BEFORE = rf"(?:(?:[{_UPPER}]\.|von|van|zu|de|del|della|di|da|dos|du|la|las|los|le|der|den|ter) ){{0,3}}"
_TITLE = rf"(?:{'|'.join(TITLES)})\b\.?"
NAME = re.compile(rf"\b{_NAME}\b")
TITLED = re.compile(rf"\b{_TITLE}(?: {_TITLE}){{0,3}} (?P<name>(?!{_TITLE}){_BEFORE}{_NAME}(?:[ -]{_BEFORE}{_NAME}){{0,3}})")
SEVERAL_NAMES = re.compile(rf"\b{_NAME}(?:[ -]{_BEFORE}{_NAME}){{1,5}}")

# The two sides of an @ in an address.
LOCAL_PART = re.compile(r"[\w.%+-]{1,64}\Z")
DOMAIN = re.compile(r"(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}")
PATTERNS = {
    "secret": r"(?<=AKIA)[0-9A-Z]{16}\b|\b(?i:password|passwd|pwd|token|secret|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?(?P<value>[^\s\"',;]{6,})",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)",
    # With a country's number, three groups as in North America, or a national number that begins with 0.
    "phone": r"(?:\+|(?<![\w.,+-])00)\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,8}){1,5}(?!\d)"
    r"|(?<![\w.+-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\w-])"
    r"|(?<![\w.,+-])\(?0\d{1,4}\)?[ ./-]\d{2,8}(?:(?P<gap>[ .-])\d{2,5}(?:(?P=gap)\d{2,5}){0,3})?(?![\w-]|[.,]\d)",
    "social": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w.-])[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{3,4}(?![\w-])",
    "ipv6": r"(?<![\w:.])[23Ff][0-9A-Fa-f]{3}(?::[0-9A-Fa-f]{0,4}){2,8}(?![\w:]|\.\d)",
}
NUMBERS = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# Holds for every text with an entity, and is quick to test.
HINT = r"[0-9@]|:[A-Fa-f]{0,4}:|(?i:password|passwd|pwd|token|secret|api[_-]?key)|" + "|".join(
    [*TITLES, *(f"{name}[ -]" for name in sorted(GENDER))]
)

# Letters that names are made of: vowels and consonants of three alphabets, and syllables.
LETTERS = (
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
    "".join(map(chr, range(0x4E00, 0x9FA6))), "".join(map(chr, range(0xAC00, 0xD7A4))),
    "".join(map(chr, range(0x3041, 0x3094))), "".join(map(chr, range(0x30A1, 0x30F5))),
)
# Ends of names that tell the gender, and stay.
GENDERED = re.compile(r"(?:(?:[оеё]в|ин|ск)(?:а|ий|ая|ой)?|[aeiouаяийαςη])\Z")

# How many characters a country's account numbers (IBAN) have.
IBAN_LENGTHS = {
    country: int(length)
    for length, countries in {
        "15": "NO", "16": "BE", "18": "DK FI FO GL NL", "19": "MK SI", "20": "AT BA EE KZ LT LU XK", "21": "CH HR LI LV",
        "22": "BG BH CR DE GB GE IE ME RS VA", "23": "AE GI IL IQ TL", "24": "AD CZ ES MD PK RO SA SE SK TN VG", "25": "PT",
        "26": "IS TR", "27": "FR GR IT MC MR SM", "28": "AL AZ BY CY DO GT HU LB PL SV", "29": "BR EG PS QA UA", "30": "JO KW MU",
    }.items()
    for country in countries.split()
}


class Permutation:
    """A keyed one-to-one mapping of range(size) onto itself that leaves no value in place.

    A Feistel network puts all values in a secret order; each value maps to the next one.
    """

    def __init__(self, size: int, key: bytes, rounds: int = 6):
        self.size, self.key, self.rounds = size, key, range(rounds)
        self.half = (max(size - 1, 1).bit_length() + 1) // 2
        self.mask = (1 << self.half) - 1

    def _scrambled(self, turn: int, value: int) -> int:
        data = bytes([turn]) + value.to_bytes(self.half // 8 + 1, "big")
        wide = b"".join(blake2b(data + bytes([i]), key=self.key).digest() for i in range(self.half // 512 + 1))
        return int.from_bytes(wide, "big") & self.mask

    def _walk(self, value: int, back: bool) -> int:
        while True:
            left, right = value >> self.half, value & self.mask
            for turn in reversed(self.rounds) if back else self.rounds:
                if back:
                    left, right = right ^ self._scrambled(turn, left), left
                else:
                    left, right = right, left ^ self._scrambled(turn, right)
            value = left << self.half | right
            if value < self.size:
                return value

    def __call__(self, value: int) -> int:
        return self._walk((self._walk(value, False) + 1) % self.size, True)


@lru_cache(1 << 16)
def renamed(text: str, key: bytes, alphabets: tuple[str, ...] = (string.digits, string.ascii_lowercase)) -> str:
    """Replace every character of an alphabet by one of the same; case and the rest stay."""
    radix = [next((a for a in alphabets if c.lower() in a), "") for c in text]
    value, size = 0, 1
    for c, a in zip(text, radix):
        if a:
            value, size = value * len(a) + a.index(c.lower()), size * len(a)
    if size == 1:
        return text
    value, out = Permutation(size, key)(value), []
    for c, a in zip(reversed(text), reversed(radix)):
        if a:
            value, digit = divmod(value, len(a))
            c = a[digit].upper() if c.isupper() else a[digit]
        out.append(c)
    return "".join(reversed(out))


def _filled(pattern: str, digits: str) -> str:
    """``pattern`` with its letters and digits replaced in turn."""
    rest = iter(digits)
    return "".join(next(rest) if c.isalnum() else c for c in pattern)


def _luhn(payload: str) -> int:
    doubled = (int(c) * (2 - i % 2) for i, c in enumerate(reversed(payload)))
    return -sum(x // 10 + x % 10 for x in doubled) % 10


def _iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


def account_length(found: str) -> int:
    """Length of the account number that ``found`` begins with, or 0 if its check digits are wrong.

    The words that follow an account number can look like more groups of it.
    """
    right = {}
    for end in (m.start() for m in re.finditer(" |$", found)):
        plain = found[:end].replace(" ", "")
        if len(plain) >= 15 and _iban_check(plain[:2], plain[4:]) == int(plain[2:4]):
            right[len(plain)] = end
    return right.get(IBAN_LENGTHS.get(found[:2]), max(right.values(), default=0))


def is_ipv6(found: str) -> bool:
    try:
        return bool(IPv6Address(found))
    except ValueError:
        return False


def luhn_right(digits: str) -> bool:
    return _luhn(digits[:-1]) == int(digits[-1])


class Entity(NamedTuple):
    kind: str
    start: int
    end: int


def emails(text: str) -> Iterator[Entity]:
    at = text.find("@")
    while at >= 0:
        local, domain = LOCAL_PART.search(text, max(0, at - 64), at), DOMAIN.match(text, at + 1)
        if local and domain:
            yield Entity("email", local.start(), domain.end())
        at = text.find("@", at + 1)


def numbers(text: str) -> Iterator[Entity]:
    """Numbers, internet addresses and secrets that hold to their format's rules."""
    at = 0
    while m := NUMBERS.search(text, at):
        kind = next(k for k in PATTERNS if m[k] is not None)
        start, end = m.span("value" if m["value"] else kind)
        if kind == "iban":
            end = start + account_length(m[0])
        elif kind == "ipv6" and not is_ipv6(m[0]):  # a time, for example
            end = start
        elif kind == "card" and not luhn_right(re.sub(r"\D", "", m[0])):
            end = start
        elif kind == "phone" and m[0].lstrip("(")[0] == "0" and not 9 <= sum(map(str.isdigit, m[0])) <= 15:  # a date, for example
            end = start
        if end > start:
            yield Entity(kind, start, end)
        at = max(end, start + 1)


def people(text: str) -> Iterator[Entity]:
    """Names after a form of address, and those that begin with a known given name."""
    yield from (Entity("person", *m.span("name")) for m in TITLED.finditer(text))
    for m in SEVERAL_NAMES.finditer(text):
        parts = list(NAME.finditer(text, *m.span()))
        known = next((i for i, part in enumerate(parts[:-1]) if part[0] in GENDER), None)
        if known is not None and not any(part[0] in PLACES for part in parts[known:]):
            yield Entity("person", parts[known].start(), m.end())


def entities(text: str) -> list[Entity]:
    """The personal data in a text from left to right; of overlapping finds the first, then the longest."""
    found, kept, end = sorted({*emails(text), *numbers(text), *people(text)}, key=lambda e: (e.start, -e.end)), [], 0
    for entity in found:
        if entity.start >= end:
            kept.append(entity)
            end = entity.end
    return kept


class Surrogates:
    """Replaces the entities of one text after another; the same key gives the same surrogates."""

    def __init__(self, key: bytes):
        self.keys = {kind: blake2b(kind.encode(), key=key[:64], digest_size=32).digest() for kind in ["email", "person", *PATTERNS]}

    def email(self, found: str) -> str:
        rest, dot, top = found.rpartition(".")
        return renamed(rest, self.keys["email"]) + dot + top

    def secret(self, found: str) -> str:
        hexadecimal = len(found) >= 16 and not found.lower().strip("0123456789abcdef")
        return renamed(found, self.keys["secret"], ("0123456789abcdef",) if hexadecimal else (string.digits, string.ascii_lowercase))

    def iban(self, found: str) -> str:
        plain = found.replace(" ", "")
        account = renamed(plain[4:], self.keys["iban"])
        return _filled(found, f"{plain[:2]}{_iban_check(plain[:2], account):02}{account}")

    def ip(self, found: str) -> str:
        first, *rest = map(int, found.split("."))
        if not first:  # a number in dotted form
            return found
        value = Permutation(255 << 24, self.keys["ip"])((first - 1) << 24 | int.from_bytes(bytes(rest), "big"))
        return ".".join(map(str, ((value >> 24) + 1, *(value & 0xFFFFFF).to_bytes(3, "big"))))

    def ipv6(self, found: str) -> str:
        """Keeps the first group, which tells the kind of address, and where zeros are left out."""
        new = str(IPv6Address(found))
        while True:  # until the address is in its shortest form, so that no two meet in one
            new = new[:4] + renamed(new[4:], self.keys["ipv6"], ("0123456789abcdef",))
            if str(IPv6Address(new)) == new:
                break
        new = IPv6Address(new).exploded if len(found) == 39 else new
        return new.upper() if found.isupper() else new

    def phone(self, found: str) -> str:
        """Keeps the country's number, or the 0 that begins a national one."""
        digits = re.sub(r"\D", "", found)
        abroad = digits.removeprefix("00") if found[0] != "+" else digits
        if found[0] == "+" or digits.startswith("00"):
            kept = len(digits) - len(abroad) + max(len(abroad) - 10, 1)
        else:
            kept = int(digits[0] == "0")
        return _filled(found, digits[:kept] + renamed(digits[kept:], self.keys["phone"]))

    def social(self, found: str) -> str:
        return renamed(found, self.keys["social"])

    def card(self, found: str) -> str:
        """Keeps the network's digit and a right check digit."""
        digits = re.sub(r"\D", "", found)
        payload = digits[0] + renamed(digits[1:-1], self.keys["card"])
        return _filled(found, f"{payload}{_luhn(payload)}")

    def name(self, part: str) -> str:
        """Another name of the same script, length and capitals; an end that tells the gender stays."""
        end = GENDERED.search(part, 1)
        stem = part[: end.start()] if end else part
        return renamed(stem, self.keys["person"], LETTERS) + part[len(stem) :]

    def person(self, found: str) -> str:
        return NAME.sub(lambda m: self.name(m[0]), found)

    def replace(self, text: str) -> tuple[str, int]:
        """The text with its entities replaced, and their number."""
        found = entities(text)
        known = {part for kind, start, end in found if kind == "person" for part in NAME.findall(text[start:end])}

        def again(m: re.Match) -> str:
            """The same people where the text names them without a form of address."""
            before, after = m.string[max(0, m.start() - 12) : m.start()], m.string[m.end() : m.end() + 16]
            alone = before.endswith(" ") and (before.split() or [""])[-1].lower() in NOT_BEFORE_NAMES
            if m[0] not in known or alone or after.startswith(" ") and (re.findall(r"\w+", after) or [""])[0] in PLACES:
                return m[0]
            return self.name(m[0])

        pieces, at = [], 0
        for kind, start, end in [*found, Entity("", len(text), len(text))]:
            between = text[at:start]
            pieces.append(NAME.sub(again, between) if known else between)
            pieces.append(getattr(self, kind)(text[start:end]) if kind else "")
            at = end
        return "".join(pieces), len(found)
