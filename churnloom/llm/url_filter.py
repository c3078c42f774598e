"""URL allowlist and blocklist filtering, with all glob rules matched at once by a bit-parallel automaton.

Each rule character maps to one bit in an array of 64-bit words. One Shift-And step per URL byte advances all rules,
vectorized over a block of URLs. The filter is a projection and requires no shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat_ws,
    lit,
    regexp_extract,
    translate,
)

from churnloom.llm.columns import restore_columns, stash_columns, encode_utf8
from churnloom.llm.texts import Texts

ALLOW, BLOCK = "allow", "block"

# Separator between host and path; it cannot occur in either.
_HOST_END = "#"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_STATE_WORDS_PER_BLOCK = 1 << 16

_ANY_BYTE = np.arange(256) != ord(_HOST_END)
_CONTINUATION_BYTE = np.arange(256) >> 6 == 2


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``.

    In both fields, ``*`` matches any number of characters and ``?`` matches exactly one. Wildcards never match across
    the host/path boundary.
    """

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[bytes, bytes]:
        base_glob = self.host.encode().lower() + f"{_HOST_END}{self.path}".encode()
        return base_glob, b"*." + base_glob


class GlobAutomaton(NamedTuple):
    """Shift-And automaton for a set of globs.

    For each byte value, ``enters`` is the bitmask of states reachable from their predecessor, and ``stays`` is the
    bitmask of states with a self-loop.
    """

    enters: np.ndarray
    stays: np.ndarray
    initial: np.ndarray
    final: np.ndarray
    glob_of_state: np.ndarray

    @classmethod
    def of(cls, globs: Sequence[bytes]) -> "GlobAutomaton":
        state_counts = [len(glob) - glob.count(b"*") + 1 for glob in globs]
        num_words = sum(state_counts) // 64 + 1
        (enters, stays), (initial, final) = np.zeros(
            (2, 256, num_words), np.uint64
        ), np.zeros((2, num_words), np.uint64)
        free_states = (
            (state // 64, np.uint64(1 << state % 64))
            for state in range(sum(state_counts))
        )
        for glob in globs:
            word, bit = next(free_states)
            initial[word] |= bit
            for symbol in glob:
                if symbol == ord("*"):
                    stays[_ANY_BYTE, word] |= bit
                    continue
                word, bit = next(free_states)
                if symbol == ord("?"):
                    enters[_ANY_BYTE & ~_CONTINUATION_BYTE, word] |= bit
                    stays[_CONTINUATION_BYTE, word] |= bit
                else:
                    enters[symbol, word] |= bit
            final[word] |= bit
        return cls(
            enters,
            stays | final,
            initial,
            final,
            np.repeat(np.arange(len(globs)), state_counts),
        )

    def first_match(self, texts: Texts) -> np.ndarray:
        """Return the index of the first glob that matches a prefix of each text, or -1 if none does."""
        num_texts = len(texts.sizes)
        block_size = max(1, _STATE_WORDS_PER_BLOCK // len(self.final))
        matches = np.full(num_texts, -1)
        for start in range(0, num_texts, block_size):
            accepted = self._run(texts.part(start, start + block_size)) & self.final
            matched_rows = np.flatnonzero(accepted.any(1))
            word = (accepted[matched_rows] != 0).argmax(1)
            bits = accepted[matched_rows, word]
            matches[start + matched_rows] = self.glob_of_state[
                64 * word + np.bitwise_count(~bits & (bits - 1))
            ]
        return matches

    def _run(self, texts: Texts) -> np.ndarray:
        """Return the active states after each text, stopping early for texts with only final states left."""
        end_states = np.tile(self.initial, (len(texts.sizes), 1))
        rows = np.flatnonzero(texts.sizes)
        states = end_states[rows]
        offsets = texts.bounds[rows]
        while len(rows):
            shifted = states << 1
            shifted[:, 1:] |= states[:, :-1] >> 63
            symbols = texts.data[offsets]
            offsets = offsets + 1
            states = shifted & self.enters[symbols] | states & self.stays[symbols]
            is_active = (offsets < texts.bounds[rows + 1]) & (states & ~self.final).any(
                1
            )
            if not is_active.all():
                end_states[rows[~is_active]] = states[~is_active]
                rows = rows[is_active]
                states = states[is_active]
                offsets = offsets[is_active]
        return end_states


def canonical_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    return translate(_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def canonical_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``; empty if absent."""
    return _url_part(url, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add or replace the columns ``host``, ``path``, ``rule`` (the longest matching rule) and ``verdict``.

    Ties prefer block rules, then the first rule by name. If no rule matches, ``rule`` is null and the verdict is
    ``default``. URLs that are null, empty or missing ``://`` get an empty host and path. URLs are never truncated,
    and all rows are preserved, including duplicates.
    """
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise ValueError(f"A verdict is either {ALLOW} or {BLOCK}")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    automaton = GlobAutomaton.of([glob for rule in sorted_rules for glob in rule.globs])
    outcome_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
    outcomes = [
        (None, default),
        *((rule.name, rule.verdict) for rule in sorted_rules for _ in rule.globs),
    ]
    outcomes = pa.array(outcomes, outcome_type)

    @arrow_udf("rule string, verdict string")
    def match_best_rule(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_match(Texts.of(urls)) + 1)

    parsed_df = stash_columns(
        pages, host=canonical_host(url_col), path=canonical_path(url_col)
    )
    matched_df = parsed_df.withColumn(
        "best", match_best_rule(encode_utf8(concat_ws(_HOST_END, "host", "path")))
    )
    return restore_columns(
        matched_df,
        pages,
        host="host",
        path="path",
        rule="best.rule",
        verdict="best.verdict",
    )


def _url_part(url: Column | str, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_index)
