"""Vocabulary matching and Viterbi decoding for unigram tokenizers."""

import math
from array import array
from collections.abc import Callable, Iterable, Iterator
from heapq import merge
from itertools import groupby
from operator import itemgetter

import ahocorasick

from tabml.llm.piece_model import NORMAL, USER_DEFINED, PieceModel

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0
# Score per byte after the first for user-defined pieces, so they outrank learned pieces, whose scores are negative.
_USER_DEFINED_BONUS = 0.1
# A cumulative score beyond this magnitude is reset to 0, and paths spanning that position get the same shift.
_RECENTRE_THRESHOLD = 100_000.0
_SIGNIFICANT_BITS = 24
_MAX_CACHED_CHARS = 1_000_000
_CACHE_MISS = (None, 0.0, -math.inf, math.inf)

# A piece's length, its score and whether it is an unknown character.
Match = tuple[int, float, bool]
# Viterbi backpointers: for each character of a segment, the final match of the best path ending there.
Steps = list[Match]


class UnigramMatcher:
    """Finds a model's vocabulary pieces in text using an Aho-Corasick automaton."""

    def __init__(self, model: PieceModel, single_precision: bool = False):
        def round_score(score: float) -> float:
            return array("f", [score])[0] if single_precision else score

        scores = {
            piece: model.scores[piece_id]
            for piece, piece_id in model.ids_of(NORMAL).items()
        }
        self._unknown = (1, round_score(min(scores.values()) - _UNKNOWN_PENALTY), True)
        scores |= {
            piece: _USER_DEFINED_BONUS * (len(piece.encode()) - 1)
            for piece in model.ids_of(USER_DEFINED)
        }
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), round_score(score), False))
        self._automaton.make_automaton()

    def matches(self, segment: str) -> Iterator[tuple[int, Match]]:
        """Return an iterator of (last character index, match) pairs, ordered by index.

        Matches with the same end are ordered longest first, so keeping the first of equal scores reproduces the
        tokenizer's tie-breaking.
        """
        known = self._automaton.iter(segment)
        if self._characters.issuperset(segment):
            return known
        unknown = (
            (pos, self._unknown)
            for pos, character in enumerate(segment)
            if character not in self._characters
        )
        return merge(known, unknown, key=itemgetter(0))


class SinglePrecisionViterbi:
    """Viterbi decoder that reproduces sentencepiece's float32 arithmetic, which determines how near-ties resolve.

    One float32 score accumulates over the whole text, so a segment's best path depends on the preceding segments.
    However, between consecutive powers of two, sums round identically for all starting scores with the same least
    significant bit. Results are cached by segment, exponent and that bit, and reused as long as the segment's scores
    stay within the exponent's range.
    """

    def __init__(self, model: PieceModel, result_fn: Callable[[str, Steps], object]):
        self._matches = UnigramMatcher(model, single_precision=True).matches
        self._result_of = result_fn
        self._known, self._known_chars = {}, 0

    def __call__(self, segments: Iterable[str]) -> Iterator:
        """Yield `result_fn(segment, steps)` for each segment of a single text."""
        score = 0.0
        for segment in segments:
            mantissa, exponent = math.frexp(score)
            lower_bound = -min(2.0**exponent, _RECENTRE_THRESHOLD)
            upper_bound = -(2.0 ** (exponent - 1))
            cache_key = segment, exponent, math.ldexp(mantissa, _SIGNIFICANT_BITS) % 2
            result, delta, min_delta, max_delta = self._known.get(
                cache_key, _CACHE_MISS
            )
            if lower_bound < score + min_delta and score + max_delta < upper_bound:
                score += delta
            else:
                steps, scores = self._viterbi(segment, score)
                result = self._result_of(segment, steps)
                if lower_bound < min(scores) and max(scores) < upper_bound:
                    self._remember(
                        cache_key,
                        (
                            result,
                            scores[-1] - score,
                            min(scores) - score,
                            max(scores) - score,
                        ),
                    )
                score = scores[-1]
            yield result

    def _remember(self, cache_key: tuple, entry: tuple) -> None:
        if self._known_chars > _MAX_CACHED_CHARS:
            self._known, self._known_chars = {}, 0
        self._known[cache_key] = entry
        self._known_chars += len(cache_key[0])

    def _viterbi(self, segment: str, initial_score: float) -> tuple[Steps, array]:
        """Return the backpointers and the best scores at the segment's start and after each character."""
        scores = array("f", [initial_score]) * (len(segment) + 1)
        path_score = array("f", [0.0])
        steps, shifts = [None] * len(segment), {}

        def recentre(end: int, positions: range) -> None:
            for shift_pos in filter(shifts.__contains__, positions):
                scores[end] -= shifts[shift_pos]

        for pos, matches in groupby(self._matches(segment), itemgetter(0)):
            if abs(scores[pos]) > _RECENTRE_THRESHOLD:
                shifts[pos], scores[pos] = scores[pos], 0.0
            end = centred_at = pos + 1
            for _, match in matches:
                start = end - match[0]
                if shifts:
                    recentre(end, range(centred_at + 1, start + 1))
                path_score[0], centred_at = scores[start] + match[1], start
                if steps[pos] is None or path_score[0] > scores[end]:
                    scores[end], steps[pos] = path_score[0], match
            if shifts:
                recentre(end, range(centred_at + 1, end))
        return steps, scores


def best_path_pieces(segment: str, steps: Steps) -> list[str]:
    """Backtrack through `steps` and return the pieces and unknown characters on the best path."""
    pieces, end = [], len(segment)
    while end:
        start = end - steps[end - 1][0]
        pieces.append(segment[start:end])
        end = start
    return pieces[::-1]
