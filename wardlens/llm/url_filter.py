"""URL rule matching with a single bit-parallel automaton (Shift-And; Baeza-Yates and Gonnet, 1992).

Each position in each glob is one bit of a state vector stored in 64-bit words. Each URL byte
advances all globs with one shift and two masks, so there is no backtracking and the running time
does not depend on how the wildcards could match.

A glob must match the entire canonical URL: the lower-cased host followed by the path.
``*`` matches any characters except a slash, ``**`` matches any characters, and ``?`` matches a single
non-slash character. A backslash escapes the next character.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.words import text_or_empty

ALLOW, BLOCK = "allow", "block"
STATE_WORDS_AT_ONCE = 2**17

_ANY_BYTE = np.arange(256)
_NOT_SLASH = _ANY_BYTE[_ANY_BYTE != ord("/")]
_CONTINUATION_BYTES = _ANY_BYTE[0x80:0xC0]
_NON_SLASH_LEAD_BYTES = np.setdiff1d(_NOT_SLASH, _CONTINUATION_BYTES)
_GLOB_PART = re.compile(r"(\*+|\?)|\\?(.)", re.DOTALL)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A named rule that allows or blocks URLs matching any of its globs."""

    name: str
    verdict: str
    globs: tuple[str, ...]


def glob_rule(verdict: str, glob: str) -> UrlRule:
    """Build a single-glob rule, using the glob as its name."""
    return UrlRule(glob, verdict, (glob,))


def site_rules(entries: Sequence[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from (verdict, host, path prefix) entries, longest first. Each also matches all subdomains."""
    rules = []
    for verdict, host, path in entries:
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", host + path)
        suffixes = ["**"] if path else ["", "/**"]
        globs = tuple(
            prefix + escaped + suffix for prefix in ("", "*.") for suffix in suffixes
        )
        rules.append(UrlRule(host + path, verdict, globs))
    return sorted(rules, key=lambda rule: -len(rule.name))


class GlobAutomaton:
    """Shift-And automaton over all globs, with per-byte transition (``enters``) and self-loop (``keeps``) masks."""

    def __init__(self, globs: Sequence[str]) -> None:
        n_bits = sum(len(glob.encode()) + 1 for glob in globs)
        n_words = n_bits // 64 + 1
        self.enters, self.keeps = np.zeros((2, 256, n_words), np.uint64)
        self.initial, self.accepting = np.zeros((2, n_words), np.uint64)
        self.glob_of_bit = np.full(64 * n_words, -1, np.int32)

        def set_bit(
            masks: np.ndarray, bit: int, *byte_values: int | np.ndarray
        ) -> None:
            masks[*byte_values, bit // 64] |= np.uint64(1 << bit % 64)

        bit = -1
        for glob_idx, glob in enumerate(globs):
            # A glob's first bit has no incoming transition, so state cannot carry over from the previous glob.
            set_bit(self.initial, bit := bit + 1)
            for wildcard, literal in _GLOB_PART.findall(glob):
                if wildcard == "?":
                    set_bit(self.enters, bit := bit + 1, _NON_SLASH_LEAD_BYTES)
                    set_bit(self.keeps, bit, _CONTINUATION_BYTES)
                elif wildcard:
                    set_bit(
                        self.keeps, bit, _NOT_SLASH if wildcard == "*" else _ANY_BYTE
                    )
                for byte_value in literal.encode():
                    set_bit(self.enters, bit := bit + 1, byte_value)
            set_bit(self.accepting, bit)
            self.glob_of_bit[bit] = glob_idx

    def first_matches(self, urls: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching glob for each URL, or -1. Vectorized across URLs."""
        lengths = np.fromiter(map(len, urls), np.int64, len(urls))
        longest_first = np.argsort(-lengths)
        data = np.frombuffer(b"".join(urls), np.uint8)
        starts = (lengths.cumsum() - lengths)[longest_first]
        states = np.tile(self.initial, (len(urls), 1))
        for position, n_active in enumerate(
            len(urls) - np.bincount(lengths).cumsum()[:-1]
        ):
            state = states[:n_active]
            byte_values = data[starts[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = (
                shifted & self.enters[byte_values] | state & self.keeps[byte_values]
            )

        accepted = states[np.argsort(longest_first)] & self.accepting
        word_idx = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(urls)), word_idx]
        lowest_bit = np.bitwise_count(bits ^ (bits - 1)) - 1
        return np.where(bits != 0, self.glob_of_bit[64 * word_idx + lowest_bit], -1)


def parse_host_and_path(url_col: str = "url") -> tuple[Column, Column]:
    """Extract the host (with A-Z lower-cased) and path after the first ``://``, excluding any query or fragment."""
    host, path = (
        F.regexp_extract(text_or_empty(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return (
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        path,
    )


def apply_url_rules(
    df: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the first matching ``rule`` (or null) and its ``verdict`` (or the default).

    Existing columns with those names are replaced and all others are kept. A null URL, or one without
    ``://``, gets an empty host and path. URLs are never truncated. Rows are evaluated independently,
    without a shuffle. The automaton sent to each task takes about 70 bytes per character of the rules.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise ValueError(f"A verdict is {ALLOW} or {BLOCK}.")
    globs = [(glob, rule) for rule in rules for glob in rule.globs]
    outcomes = [(None, default), *((rule.name, rule.verdict) for _, rule in globs)]
    outcome_type = pa.struct([("rule", pa.string()), ("verdict", pa.string())])
    automaton = GlobAutomaton([glob for glob, _ in globs])
    outcome_lookup = pa.array(outcomes, outcome_type)
    batch_size = max(STATE_WORDS_AT_ONCE // len(automaton.initial), 1)

    @F.arrow_udf("rule string, verdict string")
    def match_rules(urls: pa.Array) -> pa.Array:
        matches = np.empty(len(urls), np.int64)
        for start in range(0, len(urls), batch_size):
            matches[start : start + batch_size] = automaton.first_matches(
                urls.slice(start, batch_size).to_pylist()
            )
        return outcome_lookup.take(matches + 1)

    host, path = parse_host_and_path(url_col)
    result_df = df.withColumns(
        {
            "host": host,
            "path": path,
            "rule": match_rules(F.concat(host, path).cast("binary")),
        }
    )
    return result_df.withColumns(
        {"rule": F.col("rule.rule"), "verdict": F.col("rule.verdict")}
    )
