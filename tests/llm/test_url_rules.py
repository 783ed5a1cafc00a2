import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from earshot.llm import jobs
from earshot.llm.url_rules import ALLOW, BLOCK, SiteRule, WildcardRule, apply_url_rules
from earshot.llm.wildcards import GlobAutomaton, Glob
from tests.comparing import collect_sorted_tuples
from tests.llm.samples import table, with_conflicting_columns

# Maps each glob element to its equivalent regular expression.
GLOB_TO_REGEX = {
    "a": "a",
    "B": "B",
    "é": "é",
    "/": "/",
    "?": ".",
    "*a": "[^/?]*a",
    "**/": ".*/",
    "**é": ".*é",
    "[a-c]": "[a-c]",
    "[!a/]": "[^a/]",
    r"\?": r"\?",
}


def create_pages_df(spark, urls: list):
    return table(
        spark, "pages", [{"page_id": n, "url": url} for n, url in enumerate(urls)]
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(list(GLOB_TO_REGEX)), max_size=4),
        min_size=30,
        max_size=60,
    ),
    st.lists(st.text("aAbé🎧/?", max_size=6), max_size=30),
    st.booleans(),
)
def test_glob_automaton_matches_equivalent_regexes(globs, strings, ignore_case):
    automaton = GlobAutomaton([Glob("".join(glob), ignore_case) for glob in globs])
    flags = re.IGNORECASE if ignore_case else 0
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, glob)), flags) for glob in globs
    ]
    expected = [
        [bool(regex.fullmatch(string)) for regex in regexes] for string in strings
    ]
    assert automaton.matches(pa.array(strings, pa.string())).tolist() == expected


def test_glob_state_can_span_multiple_machine_words():
    automaton = GlobAutomaton([Glob("ab" * 70 + "*c"), Glob("ab**")])
    strings = pa.array(["ab" * 80 + "c", "ab" * 69 + "c", None])
    assert automaton.width == 3 and automaton.first_match(strings).to_pylist() == [
        0,
        1,
        None,
    ]


def test_production_rules_return_expected_verdicts(spark):
    cases = {
        "https://Example.COM/en/1?x#y": (
            "example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://casino.com/": ("casino.com", "/", "com/", ALLOW),
        "http://example.com": ("example.com", "", None, ALLOW),
        "://net/es/\n": ("net", "/es/\n", "net/es/", BLOCK),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, ALLOW),
        "http://a.org?to=http://b.net/fr/": ("a.org", "", None, ALLOW),
        "http://a.org/b.net/fr/": ("a.org", "/b.net/fr/", None, ALLOW),
        "http://É.Free-Bets24.org/": ("É.free-bets24.org", "/", None, BLOCK),
        "http://casino.fan@a.org:80": ("casino.fan@a.org:80", "", None, ALLOW),
        "http://a.org/.//%6Cogin": ("a.org", "/.//%6Cogin", None, BLOCK),
        "http://a.org/100%/cart": ("a.org", "/100%/cart", None, BLOCK),
        "http://alphabets.org/casino-history": (
            "alphabets.org",
            "/casino-history",
            None,
            ALLOW,
        ),
        "http://a.org/x/Setup.EXE?v=1": ("a.org", "/x/Setup.EXE", None, BLOCK),
        f"http://a.org/{'x' * 20_000}/login": (
            "a.org",
            f"/{'x' * 20_000}/login",
            None,
            BLOCK,
        ),
        **dict.fromkeys([None, "", "example.com/en/"], ("", "", None, ALLOW)),
    }
    verdicts_df = jobs.url_verdicts(
        spark, {"pages": create_pages_df(spark, list(cases))}
    )
    assert collect_sorted_tuples(verdicts_df.drop("pattern")) == [
        (n, *row) for n, row in enumerate(cases.values())
    ]


def test_rule_precedence_with_ties_duplicates_and_conflicting_columns(spark):
    site_rules = [SiteRule(ALLOW, "a.org", "/*"), SiteRule(BLOCK, "org", "/*bc")]
    wildcard_rules = [WildcardRule(ALLOW, "**good**"), WildcardRule(BLOCK, "**o**")]
    pages_df = with_conflicting_columns(
        create_pages_df(
            spark, ["x://a.org/*bc", "x://a.org/*", "x://a.org/good", "x://b/"]
        )
    )
    verdicts_df = apply_url_rules(
        pages_df.unionByName(pages_df), site_rules, wildcard_rules, otherwise=BLOCK
    )
    expected = list(enumerate([BLOCK, ALLOW, ALLOW, BLOCK]))
    assert collect_sorted_tuples(verdicts_df, "page_id", "verdict") == sorted(
        expected * 2
    )


def test_handles_empty_pages_or_rules(spark):
    assert collect_sorted_tuples(apply_url_rules(create_pages_df(spark, []))) == []
    assert collect_sorted_tuples(
        apply_url_rules(create_pages_df(spark, ["x://a/"]), (), ()), "verdict"
    ) == [(ALLOW,)]
