"""URL filtering: allow or block pages by site rules first, then by a weighted term vocabulary."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from tastemesh.llm.batches import with_derived_columns

ALLOW, BLOCK = "allow", "block"

# Any one of these terms flags a URL as pornography, gambling, pharmaceutical spam or piracy.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "casino",
    "casinos",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)

# Ambiguous terms that also have benign uses, weighted by how strong a signal they are.
SOFT_TERMS = {
    "ads": 0.5,
    "adult": 0.75,
    "bet": 0.75,
    "bets": 0.75,
    "betting": 0.75,
    "bonus": 0.5,
    "cheap": 0.5,
    "click": 0.25,
    "crack": 0.5,
    "dating": 0.5,
    "escort": 0.75,
    "farm": 0.25,
    "free": 0.25,
    "jackpot": 0.75,
    "loans": 0.5,
    "nude": 0.75,
    "payday": 0.75,
    "pharmacy": 0.5,
    "pills": 0.75,
    "poker": 0.75,
    "replica": 0.5,
    "sex": 0.75,
    "slots": 0.75,
    "spam": 0.75,
    "torrent": 0.75,
    "track": 0.5,
    "webcam": 0.5,
    "win": 0.25,
    "x": 0.25,
}

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_TERM_MATCH_SCHEMA = "strict_terms array<string>, soft_terms array<string>, soft_weight double, rejected boolean"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, got {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


class TermMatcher:
    """Matches strict and soft terms with a single Aho-Corasick automaton.

    A URL is rejected if it has any strict term, or at least `min_soft_terms` distinct soft terms
    with a total weight of at least `min_soft_weight`. URLs are percent-decoded and lowercased, and
    a term matches only if no letter is adjacent to it, so `essex` and `specialist` pass while
    `casino888` does not.
    """

    def __init__(
        self,
        strict: Iterable[str] = STRICT_TERMS,
        soft: Mapping[str, float] = SOFT_TERMS,
        min_soft_terms: int = 2,
        min_soft_weight: float = 1.0,
    ) -> None:
        self.strict = {term.lower() for term in strict}
        self.soft = {term.lower(): weight for term, weight in soft.items()}
        self.min_soft_terms = min_soft_terms
        self.min_soft_weight = min_soft_weight
        self._automaton = ahocorasick.Automaton()
        for term in sorted({*self.strict, *self.soft}):
            self._automaton.add_word(term, term)
        self._automaton.make_automaton()

    def weigh(self, urls: pa.Array) -> list:
        """Return each URL's strict terms, soft terms, total soft weight and rejection flag."""
        encoded = urls.cast(pa.large_binary()).fill_null(b"").to_pylist()
        matched_terms = [
            self._terms_in(url.decode(errors="replace")) for url in encoded
        ]
        strict = [sorted(terms & self.strict) for terms in matched_terms]
        soft = [sorted(terms - self.strict) for terms in matched_terms]
        weights = [float(sum(self.soft[term] for term in terms)) for terms in soft]
        rejected = [
            bool(strict_terms)
            or (
                len(soft_terms) >= self.min_soft_terms
                and weight >= self.min_soft_weight
            )
            for strict_terms, soft_terms, weight in zip(
                strict, soft, weights, strict=True
            )
        ]
        return [strict, soft, weights, rejected]

    def _terms_in(self, url: str) -> set[str]:
        text = f" {unquote(url).lower()} "
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        return {
            term
            for end_index, term in matches
            if not (
                text[end_index - len(term)].isalpha() or text[end_index + 1].isalpha()
            )
        }


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: TermMatcher | None = None,
) -> DataFrame:
    """Return the `host`, `path`, `rule`, `verdict` and matched terms for each `page_id, url` row.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with A-Z lowercased, and the
    path from there to `?`, `#` or the end. The longest matching rule takes precedence, with ties
    going to block. If no rule matches, the vocabulary is applied to the full URL. There is no
    shuffle, so skewed hosts add no cost.

    A URL that is null or lacks `://` has an empty host and path, and a null URL is allowed.
    Duplicate rows are preserved, other columns are ignored, and empty input yields empty output.
    """
    url = coalesce("url", lit(""))
    host = regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)
    parsed = pages.select(
        "page_id",
        "url",
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    scored = with_derived_columns(
        parsed, "url", _TERM_MATCH_SCHEMA, (vocabulary or TermMatcher()).weigh
    )
    rule_decisions = (
        when(
            rule.fits(col("host"), col("path")),
            _decision_struct(rule.name, lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    )
    term_decision = _decision_struct(
        None, when(col("rejected"), BLOCK).otherwise(ALLOW)
    )
    return scored.withColumn(
        "decision", coalesce(*rule_decisions, term_decision)
    ).select(
        "page_id",
        "host",
        "path",
        "decision.*",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def _decision_struct(rule: str | None, verdict: Column) -> Column:
    return struct(lit(rule).cast("string").alias("rule"), verdict.alias("verdict"))
