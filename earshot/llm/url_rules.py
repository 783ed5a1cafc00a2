"""URL allow and block rules. Rules of each type are matched in one pass by a single automaton."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.batches import MAX_SLICE_ROWS, map_texts
from earshot.llm.wildcards import GlobAutomaton, Glob, escape

ALLOW, BLOCK = "allow", "block"
DECISION_TYPE = pa.struct(
    {"rule": pa.string(), "pattern": pa.string(), "verdict": pa.string()}
)

# Captures the host, path and query: everything between the scheme and the fragment.
URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"

# Number of 64-bit words of automaton state per batch, sized to fit in the CPU cache.
STATE_WORDS = 1 << 15


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> Glob:
        if not self.path.startswith("/"):
            raise ValueError(f"a rule's path starts with a slash: {self.path!r}")
        return Glob(f"*.{escape(self.host.encode().lower().decode() + self.path)}**")


@dataclass(frozen=True)
class WildcardRule:
    """Matches a canonical URL such as ``.www.example.org/path?query``, ignoring case."""

    verdict: str
    pattern: str
    name = None

    @property
    def glob(self) -> Glob:
        return Glob(self.pattern, ignore_case=True)


# Hostname keywords that indicate gambling, adult, pharmacy, advertising and spam sites.
BLOCKED_HOST_WORDS = (
    "ads adult bets betting casino escort pills poker porn spam viagra xxx"
)
# Account and shopping pages, and file types that contain no prose.
BLOCKED_PAGES = "cart checkout login logout signin wp-admin wp-login.php"
BLOCKED_EXTENSIONS = "apk css dmg exe gif iso jpeg jpg js mp3 mp4 png zip"

BLOCKLIST = tuple(
    WildcardRule(BLOCK, pattern)
    for pattern in (
        *(f"*[.-]{word}[.0-9-]**" for word in BLOCKED_HOST_WORDS.split()),
        *(
            f"**/{page}{suffix}"
            for page in BLOCKED_PAGES.split()
            for suffix in ("", "[/?]**")
        ),
        *(
            f"*/**.{ext}{suffix}"
            for ext in BLOCKED_EXTENSIONS.split()
            for suffix in ("", r"\?**")
        ),
    )
)


def canonical_url(host: Column, path: Column, query: Column) -> Column:
    """Normalize a URL so that equivalent forms produce the same string.

    Strips user info, the port and any trailing dot from the host, decodes percent escapes, and
    removes empty and ``.`` path segments. A dot is prepended so that a host and its subdomains all
    end in ``.host``.
    """

    def percent_decode(text: Column) -> Column:
        return F.coalesce(F.try_url_decode(F.regexp_replace(text, r"\+", "%2B")), text)

    normalized_host = percent_decode(
        F.regexp_replace(host, r"(?s)\A.*@|\.?(:[0-9]*)?\z", "")
    )
    normalized_path = F.regexp_replace(
        F.concat(F.lit("/"), percent_decode(path)), r"/\.?(?=/)", ""
    )
    return F.concat(F.lit("."), normalized_host, normalized_path, percent_decode(query))


def _match_first_rule(rules: Sequence[SiteRule | WildcardRule], url: Column) -> Column:
    """Return the decision of the first matching rule, or null if none matches."""
    automaton = GlobAutomaton([rule.glob for rule in rules])
    decisions = pa.array(
        [(rule.name, rule.glob.pattern, rule.verdict) for rule in rules], DECISION_TYPE
    )

    def match_batch(urls: pa.Array) -> pa.Array:
        return decisions.take(automaton.first_match(urls))

    batch_size = min(max(STATE_WORDS // automaton.width, 1), MAX_SLICE_ROWS)
    return map_texts(url, match_batch, DECISION_TYPE, max_rows=batch_size)


def apply_url_rules(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    wildcard_rules: Sequence[WildcardRule] = BLOCKLIST,
    otherwise: str = ALLOW,
) -> DataFrame:
    """Return page_id, host, path, ``rule``, ``verdict`` and ``pattern`` for each row of ``pages``.

    The longest matching site rule takes precedence, with block overriding allow on ties; ``rule``
    is its name. If none matches, the verdict falls back to the first matching wildcard rule, then
    to ``otherwise``. ``pattern`` is the glob of the applied rule. ASCII letters in the host are
    lowercased. A URL that is null or has no ``://`` has an empty host and path. Duplicate rows get
    identical verdicts, other columns are ignored, and no shuffle is needed.
    """
    sorted_rules = sorted(
        site_rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    parsed = pages.select(
        "page_id", host.alias("host"), path.alias("path"), query.alias("query")
    )

    site_match = _match_first_rule(
        sorted_rules, F.concat(F.lit("."), parsed.host, parsed.path)
    )
    wildcard_match = _match_first_rule(
        wildcard_rules, canonical_url(parsed.host, parsed.path, parsed.query)
    )
    verdict = F.coalesce("decision.verdict", F.lit(otherwise)).alias("verdict")
    return parsed.withColumn("decision", F.coalesce(site_match, wildcard_match)).select(
        "page_id", "host", "path", "decision.rule", verdict, "decision.pattern"
    )
