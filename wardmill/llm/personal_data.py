"""Detect personal data (PII) in text using only column expressions.

Each mention has a ``kind`` and an ``identity``, a normalized value that is independent of
formatting: a number's digits, a lowercased address, or a surname without its gendered suffix.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    concat_ws,
    flatten,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    transform,
    translate,
    when,
)

from wardmill.llm.expressions import find_all, let

# Common given names by script and gender. A name's replacement comes from the same list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma "
        "Fatima Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Margaret "
        "Maria Marie Mary Nancy Olivia Patricia Priya Sandra Sarah Sofia Sophie Susan Ursula"
    ),
    ("latin", "male"): (
        "Ahmed Andrew Anthony Antonio Carlos Charles Christopher Daniel David Diego Edward George "
        "Hans Henry Jacques James Javier John Joseph Juan Kevin Klaus Louis Luis Matthew Michael "
        "Miguel Mohammed Pablo Paul Peter Pierre Richard Robert Stefan Steven Thomas William"
    ),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ειρήνη Ελένη Μαρία Σοφία",
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}

# Titles that precede a name, and the gendered suffixes of Russian and Greek surnames.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
GENDERED_ENDING = r"(?<=..)(?:(?:ов|ев|ин)а?|ск(?:ий|ая)|ος|ου|ης?|ας?)$"

_CAPITALIZED = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,40}+(?:-?\p{Lu}\p{Ll}{1,40}+){0,2}+(?![\p{L}\p{N}@])"
_GIVEN = "|".join(" ".join(GIVEN_NAMES.values()).split())
_TITLE = "|".join(TITLES.split())
_FULL_NAME = (
    r"(?=\p{Lu}\p{Ll}++\.? \p{Lu})(?<!\p{L})"
    rf"(?:(?:(?:{_TITLE})\.? ){{1,3}}+|(?=(?:{_GIVEN}) {_CAPITALIZED}))"
    rf"((?:(?:{_GIVEN}) ){{0,3}}{_CAPITALIZED})"
)
_ISSUER = r"2[2-7]|3[04-8]|4|5[1-5]|6011|6[245]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

EMAIL = r"[\p{L}\p{N}._%+-]{1,256}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+"
NUMBERS = {
    "ipv4": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "card": rf"(?={_ISSUER})\d{{4}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{5}})",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+[1-9](?:[ .-]?\(?\d(?:\)(?= ?\d))?){7,14}"
    ),
}
_ANY_EMAIL = rf"(?<![\p{{L}}\p{{N}}._%+-]){EMAIL}"
_ANY_NUMBER = (
    rf"(?=[\d(+])(?<![\w+])(?<!\d[.-])(?:{'|'.join(NUMBERS.values())})(?!\w|[.-]\d)"
)
_ANY_CAPITALIZED = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}]){_CAPITALIZED}"


def mentions(text: Column) -> Column:
    """Return an array of the PII mentions in a text. A null result means no mentions.

    Each has ``start`` and ``end`` (UTF-8 byte offsets), ``value``, ``kind`` and ``identity``.

    A person name is a title or known given name followed by a capitalized word. Once a name is
    detected, its parts also match on their own anywhere in that text. Card numbers must pass the
    Luhn check, to avoid false positives such as order numbers.
    """

    def find_mentions(name_parts: Column) -> Column:
        # Patterns are tried at every character, so include only those that can match this text.
        pattern = concat_ws(
            "|",
            when(text.contains("@"), _ANY_EMAIL),
            when(text.rlike(r"\d"), _ANY_NUMBER),
            when(size(name_parts) > 0, _ANY_CAPITALIZED),
        )
        matches = let(
            pattern, lambda x: when(x != "", find_all(text, x, measure=octet_length))
        )
        classified = transform(
            matches, lambda match: _classify_match(match, name_parts)
        )
        return F.filter(classified, lambda mention: mention["kind"].isNotNull())

    names = regexp_extract_all(text, lit(_FULL_NAME), 1)
    return let(
        array_distinct(flatten(transform(names, lambda x: split(x, " ")))),
        find_mentions,
    )


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(value, r"\D", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum of a digit string, which is 0 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10


def _classify_match(match: Column, name_parts: Column) -> Column:
    value = match["value"]
    is_kind = {
        kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in NUMBERS.items()
    }
    is_name = array_contains(name_parts, value)
    # The country code is not replaced, and a number has the same identity with or without it.
    national_number = extract_digits(
        regexp_replace(value, r"^\+(?:\d{1,3}(?=\D)|\d)", "")
    )

    def to_mention(kind: str, identity: Column) -> Column:
        return match.withField("kind", lit(kind)).withField("identity", identity)

    card = when(
        luhn_remainder(extract_digits(value)) == 0,
        to_mention("card", extract_digits(value)),
    )
    return (
        when(value.contains("@"), to_mention("email", lower(value)))
        .when(is_kind["ipv4"], to_mention("ipv4", value))
        .when(is_kind["ssn"], to_mention("ssn", extract_digits(value)))
        .when(is_kind["card"], card)
        .when(is_kind["phone"], to_mention("phone", right(national_number, lit(10))))
        .when(is_name & value.rlike(f"^(?:{_GIVEN})$"), to_mention("given_name", value))
        .when(
            is_name,
            to_mention("surname", lower(regexp_replace(value, GENDERED_ENDING, ""))),
        )
    )
