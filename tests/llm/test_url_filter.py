"""Test the glob automaton against regular expressions. All URLs are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_df
from wardlens.llm.jobs import GLOB_RULES, SITE_RULES
from wardlens.llm.url_filter import (
    ALLOW,
    BLOCK,
    GlobAutomaton,
    apply_url_rules,
    site_rules,
)

GLOB_TO_REGEX = {
    "*": "[^/]*",
    "?": "[^/]",
    "a": "a",
    "é": "é",
    "/": "/",
    r"\*": r"\*",
    "aaaaaaaa": "a{8}",
}


def glob_parts_to_regex(parts):
    return re.sub(
        r"(\[\^/\]\*){2,}", ".*", "".join(GLOB_TO_REGEX[part] for part in parts)
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=7), max_size=25),
    st.lists(st.text("aaé/*😀", max_size=12), min_size=1),
)
def test_finds_first_matching_glob(globs, urls):
    actual = GlobAutomaton(["".join(parts) for parts in globs]).first_matches(
        [url.encode() for url in urls]
    )
    regex_matches = (
        [
            i
            for i, parts in enumerate(globs)
            if re.fullmatch(glob_parts_to_regex(parts), url)
        ]
        for url in urls
    )
    assert actual.tolist() == [min(indices, default=-1) for indices in regex_matches]


def test_globs_cross_word_boundaries_and_never_backtrack():
    globs = [f"h{i}.example/**/{i}" for i in range(300)] + [
        "x" * 150 + "?",
        "*a" * 40 + "b",
    ]
    urls = [f"h{i}.example/a/b/{i}".encode() for i in range(300)] + [
        b"x" * 151,
        b"a" * 5000 + b"b",
        b"a" * 5000,
    ]
    assert GlobAutomaton(globs).first_matches(urls).tolist() == [*range(302), -1]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://WWW.Example.com/en/A?q=/x#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("http://example.com?x=/en/", "example.com", "", None, ALLOW),
        ("http://example.org/a.net/es/", "example.org", "/a.net/es/", None, ALLOW),
        ("a://net/fr/b://c\nd", "net", "/fr/b://c\nd", "net/fr/", BLOCK),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, ALLOW),
        ("http://casino.example.org", "casino.example.org", "", "*casino*", BLOCK),
        ("http://example.org/casino", "example.org", "/casino", None, ALLOW),
        (
            f"http://example.org/{'x' * 20_000}.exe",
            "example.org",
            f"/{'x' * 20_000}.exe",
            "**.exe",
            BLOCK,
        ),
        ("http://a.te*st", "a.te*st", "", "te*st", BLOCK),
        ("http://test/", "test", "/", None, ALLOW),
        *[(url, "", "", None, ALLOW) for url in ("example.com/en/", "", None, None)],
    ]
    conflicting_schema = "url string, host string, path int, rule int, x int"
    pages_df = create_df(
        spark, [(case[0], "own", 1, 2, 3) for case in cases], conflicting_schema
    )
    result_df = apply_url_rules(
        pages_df, [*SITE_RULES, *site_rules([(BLOCK, "te*st", "")]), *GLOB_RULES]
    )
    assert list(map(tuple, result_df.filter("x = 3").drop("x").collect())) == cases


def test_rejects_unknown_default_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        apply_url_rules(create_df(spark, [], "url string"), [], default="maybe")
