"""Detect PII and secrets in text: addresses, identifiers, credentials and person names."""

import calendar
import ipaddress
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

# Common given names that are not also common words, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen
        Nancy Lisa Emily Jane Alice Emma Anna Maria Laura Julia Ursula Monika Petra Sabine Marie
        Sophie Isabelle Nathalie Carmen Isabel Lucía Elena Fatima Priya""",
    (
        "latin",
        "male",
    ): """James John Robert Michael William David Richard Joseph Thomas Charles
        Daniel Matthew Paul Peter George Andrew Hans Klaus Wolfgang Jürgen Stefan Jacques Philippe
        François Nicolas Antonio José Juan Carlos Manuel Javier Miguel Ahmed Rahul""",
    (
        "cyrillic",
        "female",
    ): "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Сергей Дмитрий Андрей Алексей Иван Михаил Владимир Павел Олег",
    ("greek", "female"): "Μαρία Ελένη Αικατερίνη Βασιλική Αγγελική Δήμητρα",
    ("greek", "male"): "Γεώργιος Ιωάννης Κωνσταντίνος Δημήτριος Νικόλαος Παναγιώτης",
}
# Honorifics. A capitalised word that follows one is treated as a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Monsieur Madame Sr Sra Señor Señora".split()
# Phrases that introduce a name, and particles that may precede a surname.
_INTRODUCTION = (
    "[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo"
)
_PARTICLE = "(?:van|von|de|del|della|di|da|du|bin|ibn)(?: der| den| la| los)?"
# Street types: a separate suffix in English, a compound suffix in German, otherwise a prefix.
_STREET_SUFFIX = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane"
_STREET_COMPOUND_SUFFIX = "straße|strasse|gasse|allee"
_STREET_PREFIX = "[Rr]ue|[Aa]venue|[Bb]oulevard|[Cc]alle|[Aa]venida"

STREET_WORD = (
    rf"\b(?:{_STREET_SUFFIX})$|(?:{_STREET_COMPOUND_SUFFIX})\b"
    rf"|\b(?:{_STREET_PREFIX})(?: de la| de| du| des| del)?\b"
)
GIVEN_NAME_TO_GROUP = {
    name: tuple(names.split())
    for names in GIVEN_NAMES.values()
    for name in names.split()
}

_TITLE = "|".join(TITLES)
_GIVEN = "|".join(GIVEN_NAME_TO_GROUP)
_UPPER = "[A-ZÀ-ÖØ-ÞА-ЯЁΆ-Ϋ]"
_LOWER = "[a-zß-öø-ÿа-яёά-ώ]"
_SURNAME = rf"(?:O'|Mc|Mac)?{_UPPER}{_LOWER}+(?:-{_UPPER}{_LOWER}+)?"
_NAME_PREFIX = rf"(?:(?:{_TITLE})\.?|{_INTRODUCTION})"
_NAME_HINT = rf"(?:{_NAME_PREFIX}|{_GIVEN})[ -](?:{_PARTICLE} )?{_UPPER}"
_NAME_WORD = rf"(?:[A-Z]\. )?(?:{_PARTICLE} )?{_SURNAME}\b"
# Two words in the ``further`` group are a double surname, or an unlisted given name and a surname.
_FULL_NAME = re.compile(
    rf"(?:{_NAME_PREFIX} )*+(?P<given>(?:(?:{_GIVEN})\b[ -]?)*+)"
    rf"(?P<further>{_NAME_WORD}(?: (?!{_NAME_HINT}){_NAME_WORD})?)?"
)
_NAME_START = re.compile(rf"\b{_NAME_HINT}")
_CAPITALISED = re.compile(rf"(?<!\w)(?:O')?{_UPPER}\w+")


@dataclass(frozen=True)
class Mention:
    """The character span and type of a detected entity."""

    start: int
    end: int
    kind: str


@dataclass(frozen=True)
class Detector:
    """Detects one entity type. ``hint`` is a cheap RE2 prefilter with no false negatives."""

    hint: str
    find: Callable[[str], Iterable[Mention]]


def passes_luhn(number: str) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN has a valid mod-97 checksum."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


def _is_ssn(text: str) -> bool:
    return not re.match(r"000|666|9|\d+-00|.*-0000", text)


def _is_date(text: str) -> bool:
    """Return whether three numbers form a valid date in some order, with the largest as the year."""
    month, day, year = sorted(map(int, re.findall(r"\d+", text)))
    return 1 <= month <= 12 and day <= calendar.monthrange(year, month)[1]


# Checks beyond the regex match that both an entity and its surrogate must pass.
VALIDATORS = {
    "birth_date": _is_date,
    "card": passes_luhn,
    "iban": passes_mod_97,
    "ipv6": _is_ipv6,
    "ssn": _is_ssn,
}


def _make_regex_detector(
    kind: str, hint: str, pattern: str, flags: int = re.ASCII
) -> Detector:
    """Build a detector that reports the last matched group, or the whole match if there is none."""
    regex = re.compile(pattern, flags)
    is_valid = VALIDATORS.get(kind, bool)

    def find(text: str) -> Iterator[Mention]:
        for match in regex.finditer(text):
            if is_valid(match[match.lastindex or 0]):
                yield Mention(*match.span(match.lastindex or 0), kind)

    return Detector(hint, find)


def _find_names(text: str) -> Iterator[Mention]:
    """Find names by title, introduction or known given name; yield all mentions of their parts."""
    kind_by_part, pos = {}, 0
    while start_match := _NAME_START.search(text, pos):
        name = _FULL_NAME.match(text, start_match.start())
        for part in _CAPITALISED.findall(f"{name['given']} {name['further'] or ''}"):
            kind_by_part[part.upper()] = (
                "given_name" if part in GIVEN_NAME_TO_GROUP else "surname"
            )
        pos = max(name.end(), start_match.start() + 1)
    for word in _CAPITALISED.finditer(text) if kind_by_part else ():
        if kind := kind_by_part.get(word[0].upper()):
            yield Mention(*word.span(), kind)


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_LABEL = r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"
_SECRET_PREFIX = r"(?:gh[pousr]_|[sp]k_(?:live|test)_|xox[abp]-)"
_NUMBER_LABEL = r"(?i:card|visa|mastercard|account|passport|ssn)"
_PHONE_LABEL = r"(?i:tel|telefon|telephone|phone|mobile|fax)"
_BIRTH_LABEL = (
    r"(?i:born|dob|birthday|date of birth|geboren|née?|nacid[oa])(?: on| am| le| el)?"
)
_STREET_NAME = rf"{_SURNAME}(?: {_SURNAME}){{0,2}}"
# Thai, Japanese and Chinese are written without spaces, so words can adjoin an email address.
_UNSPACED_SCRIPTS = r"\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff"
_MAILBOX = rf"(?:[^\W{_UNSPACED_SCRIPTS}]|[.+%-])"

# Overlapping matches are resolved by earliest start, then longest span, then detector order.
DETECTORS = (
    _make_regex_detector(
        "email",
        r"\S@\S",
        rf"(?:(?<!{_MAILBOX}){_MAILBOX}++|(?<![{_UNSPACED_SCRIPTS}])[{_UNSPACED_SCRIPTS}]++)"
        rf"@(?:[\w-]++\.)+(?:[^\W\d_{_UNSPACED_SCRIPTS}]{{2,}}|[{_UNSPACED_SCRIPTS}]{{2,3}})",
        re.UNICODE,
    ),
    _make_regex_detector("secret", r"://[^\s/]+@", r"://([^\s/:@]*+:[^\s/@]++)@"),
    _make_regex_detector(
        "secret", "PRIVATE KEY-----", r"BEGIN [A-Z ]{0,16}PRIVATE KEY-+([\w+/=\s\\]++)"
    ),
    _make_regex_detector(
        "secret",
        "Bearer |eyJ",
        r"\bBearer (?:eyJ)?([\w.~+/-]{15,}\w)|(?<![\w-])eyJ([\w-]++\.eyJ[\w-]++\.[\w-]++)",
    ),
    _make_regex_detector(
        "secret",
        rf"AKIA|ASIA[A-Z0-9]{{16}}|{_SECRET_PREFIX}",
        rf"\bA[KS]IA([A-Z0-9]{{16}})\b|\b{_SECRET_PREFIX}([\w-]{{16,}})",
    ),
    _make_regex_detector(
        "secret",
        rf"""{_SECRET_LABEL}["']? ?[:=]""",
        rf"""{_SECRET_LABEL}["']?(?: ?= ?|: ?(?=["']|[^\s\d]{{0,64}}\d))"""
        r"""["']?([^\s"',;]{5,}[\w=])""",
    ),
    _make_regex_detector(
        "iban", r"[A-Z]{2}\d\d", r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?\b"
    ),
    _make_regex_detector(
        "card",
        r"\d{4}[ -]?\d{4}",
        r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)",
    ),
    _make_regex_detector(
        "ssn", r"\d{3}-\d\d-\d{4}", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
    ),
    _make_regex_detector(
        "ipv4",
        r"\d\.\d+\.\d+\.\d",
        rf"(?<!\w)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\w|\.\d)",
    ),
    _make_regex_detector(
        "ipv6",
        r"[0-9a-fA-F]{4}:[0-9a-fA-F]*:",
        r"(?<![\w:])[0-9a-fA-F]{4}(?:::?[0-9a-fA-F]{1,4}){2,7}(?![\w:])",
    ),
    _make_regex_detector(
        "phone",
        r"\+\d|\d{3}[ .-]\d{4}",
        r"(?<![\w+-])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12})(?!\w)",
    ),
    _make_regex_detector(
        "phone",
        rf"{_PHONE_LABEL}\.?:? ?\(?\d",
        rf"\b{_PHONE_LABEL}\.?:? ?(\(?\d(?:\)?[ ./-]?\d){{6,14}})(?!\w)",
    ),
    # Match by label to catch numbers with no check digit and card numbers with typos.
    _make_regex_detector(
        "identifier",
        rf"{_NUMBER_LABEL}\D{{1,14}}\d",
        rf"\b{_NUMBER_LABEL}(?i: number| no\.?| ?#)?(?::| is)? ?([A-Z]{{0,2}}\d{{7,19}}"
        r"|\d{4}(?:[ -]\d{4}){3})(?!\w)",
    ),
    _make_regex_detector(
        "mac_address",
        r"(?:[0-9a-fA-F]{2}:){5}",
        r"(?<![\w:])(?:[0-9a-fA-F]{2}:){5}[0-9a-fA-F]{2}(?![\w:])",
    ),
    _make_regex_detector(
        "birth_date",
        rf"{_BIRTH_LABEL}:? \d",
        rf"\b{_BIRTH_LABEL}:? ((?:19|20)\d\d-\d\d-\d\d|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b",
    ),
    _make_regex_detector(
        "street",
        rf"\d {_UPPER}|(?:{_STREET_COMPOUND_SUFFIX}) \d|(?:{_STREET_PREFIX}) ",
        rf"\b[0-9]{{1,5}} {_STREET_NAME} (?:{_STREET_SUFFIX})\b"
        rf"|\b{_UPPER}{_LOWER}{{2,30}}(?:{_STREET_COMPOUND_SUFFIX}) [0-9]{{1,3}}[a-z]?\b"
        rf"|\b[0-9]{{1,3}},? (?:{STREET_WORD}) {_STREET_NAME}"
        rf"|\b(?:{STREET_WORD}) {_STREET_NAME},? [0-9]{{1,3}}\b",
        re.UNICODE,
    ),
    Detector(_NAME_HINT, _find_names),
)


def find_mentions(
    text: str, detectors: Iterable[Detector] = DETECTORS
) -> list[Mention]:
    """Return the non-overlapping entity mentions in ``text``, sorted by position."""
    candidates = [mention for detector in detectors for mention in detector.find(text)]
    mentions: list[Mention] = []
    for mention in sorted(candidates, key=lambda m: (m.start, -m.end)):
        if not mentions or mentions[-1].end <= mention.start:
            mentions.append(mention)
    return mentions
