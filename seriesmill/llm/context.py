"""Detect from a term's context whether it is quoted, reported, negated or addressed to someone."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seriesmill.llm.arrays import lengths_to_offsets
from seriesmill.llm.lexicon import Words

CONTEXT_FLAGS = ("quoted", "reported", "negated", "addressed")
# Double quotes in several languages; single quotes, which may also be apostrophes; and openers that a space may follow.
_QUOTES = '"“”„«»‹›「」'
_SINGLE_QUOTES = "'‘’‚`"
_SPACED_OPENERS = "«‹「"


@dataclass(frozen=True)
class Cues:
    """Cue words in English, German, French and Spanish, matched within ``window`` words of a term.

    Reporting and negation cues must precede the term. Quotation marks must be within ``quote_window`` words of it.
    """

    reporting: str = (
        "said says called calls calling wrote writes quoted quotes word words term terms slur insult insults "
        "sagte nannte schrieb wort begriff dit traité écrit mot terme dijo llamó escribió palabra término"
    )
    negation: str = (
        "not never nobody isn aren wasn nicht nie kein keine pas jamais nunca nadie"
    )
    address: str = "you your yourself du dich dir dein deine tu toi vous tú eres usted"
    window: int = 5
    quote_window: int = 40


def detect_context_flags(
    words: Words, word_indices: np.ndarray, cues: Cues, fold_table: np.ndarray
) -> np.ndarray:
    """Return the ``CONTEXT_FLAGS`` for the words at ``word_indices``. Windows never cross text boundaries."""
    text_indices = np.searchsorted(words.offsets, word_indices, "right") - 1
    word_start = words.offsets[text_indices]
    word_end = words.offsets[text_indices + 1]

    def has_cue(cue_words: str, lookahead: int) -> np.ndarray:
        is_cue = pc.is_in(
            words.spellings, Words.of(pa.array([cue_words]), fold_table).spellings
        )
        cue_cumsum = lengths_to_offsets(
            is_cue.to_numpy(zero_copy_only=False)[words.kinds]
        )
        cues_before = (
            cue_cumsum[word_indices]
            - cue_cumsum[np.maximum(word_indices - cues.window, word_start)]
        )
        return (
            cues_before
            + cue_cumsum[np.minimum(word_indices + 1 + lookahead, word_end)]
            - cue_cumsum[word_indices + 1]
            > 0
        )

    left_word = word_indices - cues.quote_window - 1
    right_word = word_indices + cues.quote_window + 1
    window_starts = np.where(
        left_word < word_start,
        words.text_places[text_indices],
        words.stops.take(left_word, mode="clip"),
    )
    window_ends = np.where(
        right_word >= word_end,
        words.text_places[text_indices + 1],
        words.starts.take(right_word, mode="clip"),
    )
    quoted = _between_quotes(
        words, word_indices, window_starts, window_ends, fold_table
    ) | _in_quoted_line(words, word_indices, words.text_places[text_indices])
    reported = has_cue(cues.reporting, 0)
    negated = has_cue(cues.negation, 0)
    return np.column_stack(
        [quoted, reported, negated, has_cue(cues.address, cues.window)]
    )


def _between_quotes(
    words: Words,
    word_indices: np.ndarray,
    window_starts: np.ndarray,
    window_ends: np.ndarray,
    fold_table: np.ndarray,
) -> np.ndarray:
    """Return whether each word's previous quote mark opens a quotation and its next closes it, within the window."""
    code_points = words.points
    quote_positions = np.flatnonzero(
        _is_in_charset(code_points, _QUOTES + _SINGLE_QUOTES)
    )
    follows_word = (
        fold_table.take(code_points[quote_positions - 1], mode="clip") > 0
    ) & ~np.isin(quote_positions, words.text_places)
    precedes_word = (
        fold_table.take(code_points.take(quote_positions + 1, mode="clip"), mode="clip")
        > 0
    )
    precedes_word &= ~np.isin(quote_positions + 1, words.text_places)
    is_apostrophe = (
        follows_word
        & precedes_word
        & _is_in_charset(code_points[quote_positions], _SINGLE_QUOTES)
    )
    is_opening = (
        ~follows_word
        & (
            precedes_word
            | _is_in_charset(code_points[quote_positions], _SPACED_OPENERS)
        )
    )[~is_apostrophe]
    quote_positions = np.concatenate(
        [[-1], quote_positions[~is_apostrophe], [len(code_points)]]
    )
    is_opening = np.concatenate([[False], is_opening, [True]])
    next_quote = np.searchsorted(quote_positions, words.starts[word_indices])
    return (
        is_opening[next_quote - 1]
        & (quote_positions[next_quote - 1] >= window_starts)
        & ~is_opening[next_quote]
        & (quote_positions[next_quote] < window_ends)
    )


def _in_quoted_line(
    words: Words, word_indices: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return whether each word's line starts with ``>``, the quote prefix used in email and forums."""
    line_starts = np.append(0, np.flatnonzero(words.points == ord("\n")) + 1)
    word_line_starts = np.maximum(
        line_starts[
            np.searchsorted(line_starts, words.starts[word_indices], "right") - 1
        ],
        text_starts,
    )
    return words.points[word_line_starts] == ord(">")


def _is_in_charset(code_points: np.ndarray, charset: str) -> np.ndarray:
    lookup = np.zeros(max(map(ord, charset)) + 2, bool)
    lookup[[ord(character) for character in charset]] = True
    return lookup.take(code_points, mode="clip")
