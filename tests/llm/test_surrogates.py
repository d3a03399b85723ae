"""Tests for replacing PII with surrogates. All names, addresses and numbers are synthetic."""

import re

import pytest

from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import collect_sorted_rows, make_df
from wardmill.llm.personal_data import GIVEN_NAMES
from wardmill.llm.surrogates import (
    assign_surrogates,
    given_name_cycle,
    replace_personal_data,
)

TEXTS = {
    "email": "😀 Write to Ana.Ruiz7@mail.example.org, or ana.ruiz7@mail.example.org.",
    "colleague": "bo@mail.example.org",
    "phone": "+1 (212) 555-0147 or 212.555.0147 or +44 20 7946 0958",
    "card": "4111 1111 1111 1111 is 4111111111111111",
    "numbers": "192.0.2.17 and 078-05-1120.",
    "latin": "Mary Quill met Mr. John Quill. Then Quill left Mary in Paris.",
    "cyrillic": "Анна Петрова и Иван Петров",
    "clean": "Order 4111111111111112 of 2024-01-05, v1.2.3.4.5, 300.1.1.1, MIT License. Mary is.",
}


@pytest.fixture(scope="module")
def masked(spark):
    result_df = replace_personal_data(documents(spark, list(TEXTS.values())), "one key")
    return dict(
        zip(
            TEXTS,
            (text for _, text in collect_sorted_rows(result_df, "doc_id", "text")),
            strict=True,
        )
    )


def is_luhn_valid(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


def test_email_surrogates_preserve_format_and_are_consistent(masked):
    email_pattern = r"[AEIOU][^aeiou][aeiou]\.[A-Z][a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.org"
    first, second = re.fullmatch(
        rf"😀 Write to ({email_pattern}), or (\S+)\.", masked["email"]
    ).groups()
    assert first.lower() == second and "ruiz" not in second and "example" not in second
    assert masked["colleague"].split("@")[1] == second.split("@")[1]


def test_numeric_surrogates_preserve_format_and_validity(masked):
    phone_pattern = (
        r"\+1 \(([2-9]\d\d)\) (\d{3})-(\d{4}) or \1\.\2\.\3 or \+44 \d\d \d{4} \d{4}"
    )
    assert re.fullmatch(phone_pattern, masked["phone"]) and not re.search(
        "0147|0958", masked["phone"]
    )
    spaced_card, plain_card = re.fullmatch(
        r"(41\d\d(?: \d{4}){3}) is (\d{16})", masked["card"]
    ).groups()
    assert spaced_card.replace(
        " ", ""
    ) == plain_card != "4111111111111111" and is_luhn_valid(plain_card)
    assert re.fullmatch(
        r"[12]\d\d\.\d\.\d\.\d\d and \d{3}-\d\d-\d{4}\.", masked["numbers"]
    )
    assert not set(masked["numbers"].split()) & {"192.0.2.17", "078-05-1120."}


def test_name_surrogates_preserve_gender_script_and_coreference(masked):
    latin_pattern = (
        r"(\w+) ([A-Z][a-z]{4}) met Mr\. (\w+) \2\. Then \2 left \1 in Paris\."
    )
    female_name, surname, male_name = re.fullmatch(
        latin_pattern, masked["latin"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["latin", "female"]
        and male_name in GIVEN_NAMES["latin", "male"]
    )
    assert not {female_name, surname, male_name} & {"Mary", "Quill", "John"}
    cyrillic_pattern = r"(\w+) ([А-Я][а-я]{3})ова и (\w+) \2ов"
    female_name, stem, male_name = re.fullmatch(
        cyrillic_pattern, masked["cyrillic"]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["cyrillic", "female"]
        and male_name in GIVEN_NAMES["cyrillic", "male"]
    )
    assert stem != "Петр"
    name_mapping = given_name_cycle("any key")
    assert sorted(name_mapping) == sorted(name_mapping.values()) and all(
        a != b for a, b in name_mapping.items()
    )


def test_text_resembling_pii_is_unchanged(masked):
    assert masked["clean"] == TEXTS["clean"]


def test_surrogates_are_unique_when_value_space_is_exhausted(spark):
    entities = [("email", f"{number}@example.org") for number in range(25)]
    entities += [("surname", vowel) for vowel in "aeiou"]
    mapping_df = assign_surrogates(
        make_df(spark, "kind string, identity string", entities * 2), "key"
    )
    assert collect_sorted_rows(mapping_df, "kind", "identity") == sorted(entities)
    surrogates = set(collect_sorted_rows(mapping_df, "kind", "surrogate"))
    assert len(surrogates) == len(entities) and not surrogates & set(entities)


def test_handles_edge_case_rows_and_varies_surrogates_by_key(spark, masked):
    address = TEXTS["colleague"]
    long_text = f"{prose(1, 20)} {address} " * 5000 + "x" * 100_000
    rows = [
        (0, None),
        (1, ""),
        (2, address),
        (2, address),
        (2, "other"),
        (None, long_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result = collect_sorted_rows(
        replace_personal_data(docs_df, "other"), "doc_id", "n_replaced", "text", "kind"
    )
    surrogate = result[-1][2]
    assert surrogate not in (address, masked["colleague"])
    assert result == [
        (None, 5000, long_text.replace(address, surrogate), "mine"),
        (0, 0, None, "mine"),
        (1, 0, "", "mine"),
        (2, 0, "other", "mine"),
        *[(2, 1, surrogate, "mine")] * 2,
    ]
    assert replace_personal_data(docs_df.limit(0), "key").count() == 0
