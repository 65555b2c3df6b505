"""PII candidate extraction and the three labeling functions that vote on each candidate.

The regex labeler validates a candidate's format, the gazetteer labeler checks it against lookup
lists, and the context labeler checks the preceding words. All patterns run in linear time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import regex

from tillbook.llm.label_model import ABSTAIN, AGAINST, FOR

LABELERS = ("regex", "gazetteer", "context")


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Common given names and surnames in English, German, French and Spanish texts.
PERSONAL_NAMES = _word_set("""
    ahmed alice ana andreas anna antonio barbara carlos carmen charles claire daniel david
    elizabeth emily emma fatima hans james jane javier jean jennifer john jose joseph juan julia
    klaus laura linda lisa luis maria marie mary michael mohammed olivia patricia paul peter pierre
    richard robert sarah sophie stefan susan thomas william
    anderson becker bernard brown chen davis dubois fernandez fischer garcia gonzalez johnson jones
    khan kim lee lopez martin martinez meyer miller moreau müller nguyen patel perez rodriguez
    sanchez schmidt schneider smith taylor wang weber williams wilson
    """)
# Words common in the names of organisations, places and works.
IMPERSONAL_WORDS = _word_set("""
    act airport association avenue bank city college committee company corporation county
    department foundation group hospital hotel inc institute lake license ltd ministry museum
    national new north park project public river road school software south station street united
    university
    """)
STREET_WORDS = _word_set(
    "avenue ave boulevard blvd court drive lane place road rd square street way"
)
MAIL_DOMAINS = _word_set("com de edu es fr gmail gov hotmail net org outlook uk yahoo")
# Context words indicating that the following number is not PII.
IMPERSONAL_CUES = _word_set(
    "article build chapter invoice isbn item model order part release section serial sku version"
)
# Prefixes for major card networks, international phone numbers and IBANs.
CARD_ISSUERS = (
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "34",
    "35",
    "36",
    "37",
    "6011",
    "62",
    "65",
)
COUNTRY_CODES = (
    "+1",
    "+7",
    "+31",
    "+33",
    "+34",
    "+39",
    "+44",
    "+49",
    "+52",
    "+61",
    "+86",
    "+91",
)
IBAN_COUNTRIES = (
    "AT",
    "BE",
    "CH",
    "DE",
    "ES",
    "FR",
    "GB",
    "IE",
    "IT",
    "NL",
    "PL",
    "PT",
    "SE",
)
# IP prefixes and area codes that do not identify an individual.
LOCAL_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")
TOLL_FREE_CODES = ("800", "833", "844", "855", "866", "877", "888", "0800")

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 4
_LETTERS = regex.compile(r"\p{L}{1,40}")
_NOT_DIGIT = regex.compile("[^0-9]")


@dataclass(frozen=True)
class Kind:
    """Detection rules for one kind of PII. Texts that do not match ``marker`` are skipped.

    If ``certain`` is set, a match is reported if and only if it passes format validation. If
    ``has_checksum`` is set, an invalid match is rejected regardless of the other labelers' votes.
    """

    name: str
    pattern: str
    marker: str
    form: Callable[[str], int]
    gazetteer: Callable[[str], int]
    cues: frozenset[str]
    counter_cues: frozenset[str] = IMPERSONAL_CUES
    certain: bool = False
    has_checksum: bool = False
    overlapping: bool = False


def _to_vote(positive: object, negative: object = False) -> int:
    return AGAINST if negative else FOR if positive else ABSTAIN


def _validity_vote(valid: object) -> int:
    return FOR if valid else AGAINST


def _extract_digits(value: str) -> str:
    return _NOT_DIGIT.sub("", value)


def _lowercase_words(value: str) -> list[str]:
    return _LETTERS.findall(value.lower())


def _is_card_number(value: str, valid_lengths: range) -> bool:
    """Return whether the value has a valid digit count and passes the Luhn check."""
    digits = _extract_digits(value)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        len(digits) in valid_lengths
        and sum(sum(divmod(n, 10)) for n in weighted) % 10 == 0
    )


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_date(value: str) -> bool:
    low, high, year = sorted(map(int, _NOT_DIGIT.split(value)))
    return 1 <= low <= 12 and high <= 31 and 1900 <= year <= 2100


def _abstain(_: str) -> int:
    return ABSTAIN


def _vote_on_email_domain(value: str) -> int:
    return _to_vote(MAIL_DOMAINS.intersection(_lowercase_words(value)[-2:]))


def _vote_on_card_issuer(value: str) -> int:
    return _to_vote(value.startswith(CARD_ISSUERS))


def _vote_on_name(value: str) -> int:
    words = _lowercase_words(value)
    return _to_vote(
        PERSONAL_NAMES.intersection(words), IMPERSONAL_WORDS.intersection(words)
    )


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_NUMBER_START = r"(?<![\w+.-])"
_NUMBER_END = r"(?!\w|[.-][0-9])"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}"
_NON_NAME_PATTERN = r"^(?:An|Dear|Dr|Hello|In|Mrs?|Ms|The)\b|(?:tion|ment|ity)\b"
_EMAIL_CUES = _word_set("address contact correo courriel email mail reach write")
_CARD_CUES = _word_set("amex card carte credit debit karte mastercard tarjeta visa")
_PHONE_CUES = _word_set(
    "call cell dial fax mobile phone tel telefon telephone teléfono téléphone"
)

KINDS = (
    Kind(
        "email",
        # The leftmost match can only begin at the start of a run or the end of the previous match.
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
        form=_validity_vote,
        gazetteer=_vote_on_email_domain,
        cues=_EMAIL_CUES,
        certain=True,
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        marker="[0-9]",
        form=lambda value: _validity_vote(_is_ip_address(value)),
        gazetteer=lambda value: _to_vote(False, value.startswith(LOCAL_NETWORKS)),
        cues=_word_set("address client from host ip login"),
        certain=True,
    ),
    Kind(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        marker="[0-9]",
        form=lambda value: _validity_vote(_is_card_number(value, range(16, 20))),
        gazetteer=_vote_on_card_issuer,
        cues=_CARD_CUES,
        certain=True,
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        marker="[0-9]",
        form=lambda value: _validity_vote(8 <= len(_extract_digits(value)) <= 15),
        gazetteer=lambda value: _to_vote(value.startswith(COUNTRY_CODES)),
        cues=_PHONE_CUES,
        certain=True,
    ),
    Kind(
        "spelled_email",
        r"(?<![\w.-])[\w.-]{1,64}+(?: ?[\[(]at[\])] ?| at )[\w-]{1,64}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot )\w{2,24}){1,3}",
        marker=r"dot[\]) ]",
        form=lambda value: _to_vote(regex.search(r"[\[(](?:at|dot)[\])]", value)),
        gazetteer=_vote_on_email_domain,
        cues=_EMAIL_CUES,
    ),
    # The next two kinds also match shorter numbers and numbers adjacent to another number.
    Kind(
        "other_card",
        rf"{_NUMBER_START}(?:[0-9]{{13,19}}|[0-9]{{4}}([ -])[0-9]{{4,6}}\1[0-9]{{4,5}}"
        rf"(?:\1[0-9]{{4}})?){_NUMBER_END}",
        marker="[0-9]",
        form=lambda value: _validity_vote(_is_card_number(value, range(13, 20))),
        gazetteer=_vote_on_card_issuer,
        cues=_CARD_CUES,
        has_checksum=True,
    ),
    Kind(
        "other_phone",
        rf"{_NUMBER_START}(?:\+[0-9]{{1,3}} )?(?:\([0-9]{{2,5}}\) ?|[0-9]{{2,5}}[ .-])"
        rf"[0-9]{{3,4}}[ .-]?[0-9]{{4}}{_NUMBER_END}",
        marker="[0-9]",
        form=lambda value: _to_vote(
            regex.match(r"[+(0]|[2-9][0-9]{2}([.-])[2-9][0-9]{2}\1", value)
        ),
        gazetteer=lambda value: _to_vote(
            value.startswith(COUNTRY_CODES),
            value.lstrip("(").startswith(TOLL_FREE_CODES),
        ),
        cues=_PHONE_CUES,
    ),
    Kind(
        "national_id",
        f"{_NUMBER_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_NUMBER_END}",
        marker="[0-9]",
        form=lambda value: _validity_vote(
            not regex.search("^(?:000|666|9)|-00-|-0000", value)
        ),
        gazetteer=_abstain,
        cues=_word_set("security social ssn tax"),
    ),
    Kind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        marker="[0-9]",
        form=lambda value: _validity_vote(_is_iban(value)),
        gazetteer=lambda value: _to_vote(value.startswith(IBAN_COUNTRIES)),
        cues=_word_set("account compte cuenta iban konto transfer"),
        has_checksum=True,
    ),
    Kind(
        "birth_date",
        rf"{_NUMBER_START}(?:[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}([./])[0-9]{{1,2}}\1"
        rf"[0-9]{{4}}){_NUMBER_END}",
        marker="[0-9]",
        form=lambda value: _to_vote(False, not _is_date(value)),
        gazetteer=_abstain,
        cues=_word_set("birth birthday born dob geboren nacida nacido né née"),
    ),
    Kind(
        "address",
        rf"{_NUMBER_START}[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}\b",
        marker="[0-9]",
        form=lambda value: _to_vote(False, regex.match("0|(?:19|20)[0-9]{2} ", value)),
        gazetteer=lambda value: _to_vote(
            STREET_WORDS.intersection(_lowercase_words(value)[1:])
        ),
        cues=_word_set("address deliver home live lives moved resides"),
    ),
    Kind(
        "name",
        rf"\b({_CAPITALISED}) (?!\1\b){_CAPITALISED}\b",
        marker=" ",
        form=lambda value: _to_vote(False, regex.search(_NON_NAME_PATTERN, value)),
        gazetteer=_vote_on_name,
        cues=_word_set(
            "dear dr frau herr madame monsieur mr mrs ms name named prof señor señora"
        ),
        counter_cues=_word_set("the"),
        overlapping=True,
    ),
)
_PATTERNS = {kind.name: regex.compile(kind.pattern) for kind in KINDS}
_MARKERS = {kind.marker: regex.compile(kind.marker) for kind in KINDS}


def find_candidates(text: str) -> Iterator[dict]:
    """Yield each PII candidate's ``kind``, ``start``, ``end``, ``votes`` and ``features``."""
    matched_markers = {
        marker for marker, pattern in _MARKERS.items() if pattern.search(text)
    }
    for kind in KINDS:
        if kind.marker in matched_markers:
            for match in _PATTERNS[kind.name].finditer(
                text, overlapped=kind.overlapping
            ):
                yield _label_candidate(kind, text, *match.span())


def is_vote_feature(feature: str) -> bool:
    """Return whether a feature encodes only the kind or a labeler's vote, not a word or shape."""
    return feature.partition(" ")[2].partition("=")[0] in ("any", *LABELERS)


def _label_candidate(kind: Kind, text: str, start: int, end: int) -> dict:
    value = text[start:end]
    prev_words = _lowercase_words(text[max(0, start - _CONTEXT_CHARS) : start])[
        -_CONTEXT_WORDS:
    ]
    next_words = _lowercase_words(text[end : end + _CONTEXT_CHARS])[:1]
    cue_votes = (
        _to_vote(word in kind.cues, word in kind.counter_cues)
        for word in reversed(prev_words)
    )
    votes = (
        kind.form(value),
        kind.gazetteer(value),
        next(filter(None, cue_votes), ABSTAIN),
    )

    prefix = value[:_CONTEXT_CHARS]
    base_features = {
        "any",
        f"shape={regex.sub('[0-9]', '9', _LETTERS.sub('a', prefix))}",
        *(f"{labeler}={vote}" for labeler, vote in zip(LABELERS, votes) if vote),
        *(f"word={word}" for word in _lowercase_words(prefix)),
        *(f"before={word}" for word in prev_words),
        *(f"after={word}" for word in next_words),
    }
    features = sorted(f"{kind.name} {feature}" for feature in base_features)
    return {
        "kind": kind.name,
        "start": start,
        "end": end,
        "votes": votes,
        "features": features,
    }
