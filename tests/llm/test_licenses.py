"""Tests for license scanning. The notices and copyright holders are fictional."""

import re
from collections import Counter

import pytest

from tests.llm.corpus import documents, split_words, read_stored_rows
from tripstrata.llm import queries
from tripstrata.llm.license_texts import LICENSE_TEMPLATES
from tripstrata.llm.licenses import scan_licenses
from tripstrata.llm.templates import TemplateAutomaton
from tripstrata.llm.words import PUNCTUATION_SPLIT_TABLE, Words

NOTICE_TEMPLATE = (
    "<<beginOptional>>Notice <<beginOptional>>of use<<endOptional>><<endOptional>> Granted by "
    '<<var;name="owner";original="<the owner>";match=".{1,5}">> to <<var;name="who";match="you|all users">> for ever'
)


def find_template_matches(template, *texts):
    matches = TemplateAutomaton({"t": template}).find(
        Words([text.encode() for text in texts], PUNCTUATION_SPLIT_TABLE)
    )
    return [[match[1:] for match in text_matches] for text_matches in matches]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("granted by me to you for ever", [(0, 7)]),
        (
            "x NOTICE of use: granted by a b c, to all\nusers for ever y",
            [(1, 14), (4, 14)],
        ),
        ("granted by to to you for ever", [(0, 7)]),
        ("granted by to you for ever", []),
        ("granted by a b c d to you for ever", []),
        ("granted by me to them for ever", []),
        ("granted by me to you not for ever", []),
    ],
)
def test_only_optional_and_replaceable_regions_may_differ(text, expected):
    assert find_template_matches(NOTICE_TEMPLATE, text) == [expected]


def test_matches_do_not_cross_document_boundaries():
    assert find_template_matches(
        NOTICE_TEMPLATE, "granted", "by me to you for", "ever", ""
    ) == [[], [], [], []]


def test_match_excludes_leading_wildcard_words():
    assert find_template_matches(
        '<<var;match=".+">> owns <<var;match=".*">> it', "Someone owns it"
    ) == [[(1, 3)]]


@pytest.mark.parametrize(
    "template",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>",
        "a <<endOptional>>",
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        TemplateAutomaton({"t": template})


def test_license_matches_with_substituted_names_but_not_altered_terms(spark):
    text = re.sub(
        r'<<var;name="choice";match="([^|]*)[^>]*>>',
        r"\1",
        LICENSE_TEMPLATES["bsd-3-clause"],
    )
    text = re.sub(
        r"<<\w+Optional>>",
        "",
        re.sub(r"<<var[^>]*>>", "Example Widgets & Sons, 2031", text),
    )
    rows = [
        (1, text),
        (2, text.replace("may be", "may freely be")),
        (3, "GNU General Public License v3; CC BY-NC 4.0"),
    ]
    full_license, altered, notices = sorted(
        scan_licenses(documents(spark, rows)).collect()
    )
    assert [match.label for match in full_license.license_matches] == [
        "bsd-3-clause"
    ] and full_license.coverage == 1
    assert altered.license_matches == [] and altered.coverage == 0
    assert [match.label for match in notices.license_matches] == [
        "gpl-3.0",
        "gpl",
        "cc-by-nc-4.0",
    ]


def test_license_family_mentions_match_reference_phrase_search(spark, any_corpus):
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    expected = Counter()
    for doc_id, text in read_stored_rows(any_corpus):
        words = split_words(text)
        matches = {
            i: name
            for name, ngram in phrases.items()
            for i in range(len(words))
            if words[i : i + len(ngram)] == ngram
        }
        first_and_last = min(matches, default=None), max(matches, default=None)
        expected[
            doc_id,
            len(words),
            len(matches),
            *first_and_last,
            ",".join(sorted(set(matches.values()))),
        ] += 1
    rows = queries.license_labels(spark, any_corpus).collect()
    assert Counter(row[:6] for row in rows) == expected
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in rows
    )
