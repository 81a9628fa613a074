"""Split text into candidate passages and prune those that cannot match any license template."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby, pairwise

# Keyword stems used to group the lines of a reworded notice. They only add candidates and never filter any out.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "redistribut",
    "warrant",
    "liab",
    "damage",
    "public domain",
)
_MAX_LINES_BETWEEN_MATCHES = 4

# Cosine similarities are rounded to six decimal places before being compared with the threshold.
_ROUNDING_TOLERANCE = 1e-6

_SENTENCE_BOUNDARY = re.compile(r"(?<=[.!?])\s+", re.ASCII)
_POINT_ZERO = re.compile(r"\.0(?<=[0-9]\.0)\b")
_WORD = re.compile(r"[^\W_]+")


class NoticeFinder:
    """Finds candidate notices using the same template vocabulary and IDF weights as the license scan."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_cosine: float):
        license_terms = {
            (name, term) for name, text in templates for term in _count_terms(text)
        }
        self._unknown = 1 + math.log(1 + len({name for name, _ in templates}))
        doc_freq = Counter(term for _, term in license_terms)
        self._weights = {
            term: self._unknown - math.log(1 + count)
            for term, count in doc_freq.items()
        }
        self._wordings = {frozenset(_count_terms(text)) for _, text in templates}
        self._min_share = max(min_cosine - _ROUNDING_TOLERANCE, 0) ** 2

    def could_match(self, passage: str) -> bool:
        """Check whether an upper bound on the passage's cosine similarity reaches the threshold.

        The bound is the norm of the passage's unit vector projected onto the template vocabulary.
        """
        counts = _count_terms(passage)
        shared_terms = [term for term in counts if term in self._weights]
        shared_norm_sq = sum(
            ((1 + math.log(counts[term])) * self._weights[term]) ** 2
            for term in shared_terms
        )
        return shared_norm_sq >= self._min_share * (
            shared_norm_sq + (len(counts) - len(shared_terms)) * self._unknown**2
        )

    def passages(self, text: str) -> list[str]:
        """Return candidate sentences and lines, plus passages merged from nearby candidates or keyword lines."""
        could_match = cache(self.could_match)
        lines = text.split("\n")
        sentences = [_SENTENCE_BOUNDARY.split(line) for line in lines]
        candidates, candidate_indices, keyword_indices = [], [], []
        for line_index, (line, parts) in enumerate(zip(lines, sentences)):
            if line_candidates := [
                part
                for part in (line, *parts)
                if could_match(part) and _WORD.search(part)
            ]:
                candidates += line_candidates
                candidate_indices.append(line_index)
            if any(map(line.lower().__contains__, _LICENSE_KEYWORDS)):
                keyword_indices.append(line_index)
        sentence_runs = groupby(
            (part for parts in sentences for part in parts), could_match
        )
        candidates += [
            " ".join(run) for is_candidate, run in sentence_runs if is_candidate
        ]
        candidates += [
            *_group_matched_lines(lines, candidate_indices),
            *_group_matched_lines(lines, keyword_indices),
        ]
        return [
            passage
            for passage in dict.fromkeys(candidates)
            if could_match(passage) and self._is_statement(passage)
        ]

    def _is_statement(self, passage: str) -> bool:
        """Reject a single word, such as the German "Mit.", unless it contains a keyword or is an entire template."""
        terms = frozenset(_count_terms(passage))
        return (
            len(terms) > 1
            or terms in self._wordings
            or any(keyword in passage.lower() for keyword in _LICENSE_KEYWORDS)
        )


def _count_terms(text: str) -> Counter:
    """Count unigrams and bigrams. The cosine upper bound holds only if this matches the scan's tokenization."""
    words = _WORD.findall(_POINT_ZERO.sub("", text.lower().replace("licenc", "licens")))
    return Counter([*words, *pairwise(words)])


def _group_matched_lines(lines: list[str], matched_indices: list[int]) -> Iterator[str]:
    """Merge nearby matched lines, including the lines between them, into passages."""
    group_start = 0
    for i, (line_index, next_index) in enumerate(
        pairwise([*matched_indices, math.inf])
    ):
        if next_index - line_index > _MAX_LINES_BETWEEN_MATCHES + 1:
            yield " ".join(lines[matched_indices[group_start] : line_index + 1])
            group_start = i + 1
