"""Pseudonymization is format-preserving, consistent and reversible. All identifiers and secrets here are synthetic."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr

from tests.llm.corpora import documents, to_sorted_tuples
from tillmart.llm import queries
from tillmart.llm.feistel import permute_digits
from tillmart.llm.pseudonyms import pseudonymize

SECRET = "made up for the test"


def passes_luhn(value):
    digits = [int(digit) for digit in re.findall(r"\d", value)][::-1]
    return (
        sum(digits[::2] + [sum(divmod(2 * digit, 10)) for digit in digits[1::2]]) % 10
        == 0
    )


def is_iban(value):
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def layout(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def date_validator(date_format):
    return lambda value: datetime.strptime(value, date_format)


SSN_PATTERN = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")
NORTH_AMERICAN_PHONE_PATTERN = re.compile(r"(\+1 ?)?\(?[2-9]\d\d\D*[2-9]\d\d\D?\d{4}")
VALIDATION_CASES = [
    (
        passes_luhn,
        [
            "4111111111111111",
            "4111 1111 1111 1111",
            "3782-822463-10005",
            "5555555555554444",
        ],
    ),
    (
        is_iban,
        [
            "DE89370400440532013000",
            "DE89 3704 0044 0532 0130 00",
            "GB82 WEST 1234 5698 7654 32",
        ],
    ),
    (SSN_PATTERN.fullmatch, ["078-05-1120", "667-01-0001", "665-99-9999"]),
    (
        NORTH_AMERICAN_PHONE_PATTERN.fullmatch,
        ["+1 (202) 555-0143", "202.555.0143", "+12025550143"],
    ),
    (re.compile(r"\+1 \([01]").match, ["+1 (102) 555-0143"]),
    (re.compile(r"\+44").match, ["+44 20 7946 0958", "+442079460958"]),
    (ipaddress.IPv4Address, ["192.0.2.17", "203.0.113.255"]),
    (date.fromisoformat, ["1984-02-29", "1900-01-01", "2099-12-31"]),
    (date_validator("%d.%m.%Y"), ["29.02.1984", "5.3.1984"]),
    (date_validator("%m/%d/%Y"), ["02/29/1984", "2/29/1984", "11/5/1984"]),
    (date_validator("%d/%m/%Y"), ["31/12/1984", "13/1/2099"]),
    (
        date_validator("%B %d, %Y"),
        ["March 5, 1984", "February 29, 2000", "September 30, 1900"],
    ),
    (date_validator("%d %b %Y"), ["5 May 1984", "05 Oct 1984"]),
    (
        re.compile(r".+@.+\.com").fullmatch,
        ["jo.doe_77@mail3.example.com", "Jo.Doe_77@mail3.example.com"],
    ),
]
VALID_IDENTIFIERS = [value for _, values in VALIDATION_CASES for value in values]
NON_IDENTIFIERS = [
    "4111111111111112",
    "DE88370400440532013000",
    "666-12-3456",
    "123-00-4567",
    "(102) 555-0143",
    "256.1.1.1",
    "01.2.3.4",
    "1.2.3.4.5",
    "1985-02-29",
    "1850-01-01",
    "Version 2.0.",
    "x4111111111111111",
    "@home",
    "in 1984",
    "",
    "31/11/1984",
    "13/13/1984",
    "0/5/1984",
    "February 29, 1900",
    "April 31, 1984",
    "March 1984",
    "5 Maybe 1984",
]


def pseudonymize_texts(spark, texts, secret=SECRET, **options):
    rows = (
        pseudonymize(documents(spark, list(enumerate(texts))), secret, **options)
        .select("doc_id", "text")
        .collect()
    )
    return [text for _, text in sorted(rows)]


@pytest.fixture(scope="module")
def pseudonyms(spark):
    return dict(
        zip(
            VALID_IDENTIFIERS, pseudonymize_texts(spark, VALID_IDENTIFIERS), strict=True
        )
    )


def test_feistel_network_is_an_invertible_permutation(spark):
    radices = "array(7, 10, 26)"
    domain_df = spark.range(7 * 10 * 26).selectExpr(
        "array(id % 7, id DIV 7 % 10, id DIV 70) AS plain"
    )
    permuted_df = domain_df.withColumn(
        "moved", expr(permute_digits("plain", radices, "'k'"))
    )
    rows = permuted_df.withColumn(
        "back", expr(permute_digits("moved", radices, "'k'", inverse=True))
    ).collect()
    assert sorted(row.moved for row in rows) == sorted(row.plain for row in rows)
    assert all(row.back == row.plain for row in rows)
    assert sum(row.moved == row.plain for row in rows) < 10


def test_pseudonyms_differ_from_input_and_preserve_format_and_validity(pseudonyms):
    for is_valid, values in VALIDATION_CASES:
        for value in values:
            pseudonym = pseudonyms[value]
            assert (
                pseudonym != value
                and layout(pseudonym) == layout(value)
                and is_valid(pseudonym)
            ), (value, pseudonym)


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    def get_digits(value):
        return re.sub(r"\D", "", pseudonyms[value])

    assert get_digits("4111111111111111") == get_digits("4111 1111 1111 1111")
    assert (
        get_digits("+1 (202) 555-0143")
        == "1" + get_digits("202.555.0143")
        == get_digits("+12025550143")
    )
    assert (
        pseudonyms["1984-02-29"].split("-") == pseudonyms["29.02.1984"].split(".")[::-1]
    )
    assert (
        pseudonyms["Jo.Doe_77@mail3.example.com"].lower()
        == pseudonyms["jo.doe_77@mail3.example.com"]
    )


def test_variable_width_dates_preserve_format_and_round_trip(spark):
    days = [date(1999, 1, 1) + timedelta(offset) for offset in range(731)]
    date_formats = [
        "%-m/%-d/%Y",
        "%-d.%-m.%Y",
        "%B %-d, %Y",
        "%b. %d %Y",
        "%-d %B %Y",
        "%d-%b-%Y",
    ]
    cases = [
        (day, fmt)
        for day in days
        for fmt in date_formats + ["%d/%m/%Y", "%d-%-m-%Y"] * (day.day > 12)
    ]
    texts = [day.strftime(fmt) for day, fmt in cases]
    pseudonymized = pseudonymize_texts(spark, texts)
    for (_, fmt), old, new in zip(cases, texts, pseudonymized, strict=True):
        assert layout(new) == layout(old) and date_validator(fmt.replace("%-", "%"))(
            new
        ), (old, new)
    assert sum(new == old for new, old in zip(pseudonymized, texts, strict=True)) < 5
    assert pseudonymize_texts(spark, pseudonymized, restore=True) == texts


def test_replaces_only_identifiers_and_round_trips(spark, pseudonyms):
    rng = random.Random(10)
    samples = [
        rng.choices(VALID_IDENTIFIERS + NON_IDENTIFIERS, k=rng.randint(0, 6))
        for _ in range(150)
    ] + [["word"] * 200_000 + VALID_IDENTIFIERS]
    separators = [rng.choice([" é ", ", ", ".\n", " and ("]) for _ in samples]
    texts = [sep.join(values) for sep, values in zip(separators, samples, strict=True)]
    expected = [
        sep.join(map(pseudonyms.get, values, values))
        for sep, values in zip(separators, samples, strict=True)
    ]
    assert pseudonymize_texts(spark, texts) == expected
    assert pseudonymize_texts(spark, expected, restore=True) == texts


def test_replaces_adjacent_space_separated_identifiers(spark, pseudonyms):
    pairs = [
        (first, second)
        for first in VALID_IDENTIFIERS
        for second in VALID_IDENTIFIERS
        if not first.startswith("+44")
    ]
    expected = [f"{pseudonyms[first]} {pseudonyms[second]}" for first, second in pairs]
    assert pseudonymize_texts(spark, [" ".join(pair) for pair in pairs]) == expected


def test_card_number_after_partial_date_is_not_parsed_as_year(spark, pseudonyms):
    card = "4111 1111 1111 1111"
    days = ["May 5", "5 May", "March 5,"]
    assert pseudonymize_texts(spark, [f"{day} {card}" for day in days]) == [
        f"{day} {pseudonyms[card]}" for day in days
    ]


def test_warns_only_for_demo_secret(spark, configure, caplog):
    assert queries.get_pseudonym_secret(spark) == queries.DEMO_SECRET
    configure({queries.SECRET_CONFIG_KEY: SECRET})
    assert queries.get_pseudonym_secret(spark) == SECRET
    assert caplog.text.count(queries.SECRET_CONFIG_KEY) == 1


def test_different_secret_produces_different_pseudonyms(spark, pseudonyms):
    assert not set(
        pseudonymize_texts(spark, VALID_IDENTIFIERS, "another made-up secret")
    ) & set(pseudonyms.values())


def test_handles_nulls_duplicates_extra_columns_and_empty_input(spark, pseudonyms):
    docs = documents(
        spark,
        [
            (None, None),
            (1, ""),
            (2, "192.0.2.17 or 256.1.1.1"),
            (2, "192.0.2.17 or 256.1.1.1"),
        ],
    )
    result = pseudonymize(docs, SECRET)
    changed_row = (2, f"{pseudonyms['192.0.2.17']} or 256.1.1.1", 1, "extra")
    assert result.columns == [*docs.columns, "n_identifiers"]
    expected = [(1, "", 0, "extra"), changed_row, changed_row, (None, None, 0, "extra")]
    assert (
        to_sorted_tuples(result, "doc_id", "text", "n_identifiers", "value") == expected
    )
    assert pseudonymize(documents(spark, []), SECRET).isEmpty()


def test_pseudonymizes_sample_corpus_without_python_udfs_or_shuffle(spark, medium_dir):
    result = queries.pseudonymized_documents(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
    originals = dict(
        to_sorted_tuples(
            queries.read_table(spark, medium_dir, "documents"), "doc_id", "text"
        )
    )
    rows = result.collect()
    assert any(row.n_identifiers for row in rows)
    for doc_id, text, count in rows:
        identifiers = re.findall(
            r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b(?:\d+\.){3}\d+",
            originals[doc_id],
        )
        identifiers = [
            value for value in identifiers if not value.isdigit() or passes_luhn(value)
        ]
        assert count == len(identifiers) and not any(
            value in text for value in identifiers
        )
        assert identifiers or text == originals[doc_id]
