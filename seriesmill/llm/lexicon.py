"""Fuzzy matching of lexicon terms against words that may be misspelled, by accident or to evade a filter.

Terms are stored in a trie. Each word has a Levenshtein automaton with one bitmask per edit distance, where bit i is set
if the current trie prefix is within that distance of the word's first i letters. Traversing the trie advances the
automaton, and a branch is pruned as soon as no state is active. The search is breadth-first and vectorized per batch.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seriesmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_code_points,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

# Maps leetspeak digits and symbols to the letters they replace.
_LEET_SUBSTITUTIONS = dict(zip("013457@$", "oieastas"))
# Symbols treated as a masked letter when they appear inside a word.
_MASK_CHARACTERS = "*!#"
_FOLDED_CODE_POINTS = 0x20000

# Minimum term lengths for matching at edit distances 1 and 2.
EDIT_LENGTHS = (4, 7)
MAX_EDITS = len(EDIT_LENGTHS)
# Automaton states are packed into an integer of this width. Terms too long to fit are only matched exactly.
_STATE_BITS = 32
_WORDS_PER_WALK = 1 << 12
NO_TERM = -1


def build_folding_table() -> np.ndarray:
    """Build a lookup table from each code point to its normalized lowercase letter or digit, or 0 for separators."""

    def fold_character(character: str) -> int:
        if (
            unicodedata.category(character)[0] not in "LMN"
            and character not in _LEET_SUBSTITUTIONS
        ):
            return 0
        normalized = unicodedata.normalize("NFKC", character)
        lower = (normalized if len(normalized) == 1 else character).lower()[0]
        return ord(_LEET_SUBSTITUTIONS.get(lower, lower))

    return np.array(
        [fold_character(chr(code_point)) for code_point in range(_FOLDED_CODE_POINTS)],
        "<u4",
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Positions are code point offsets into the concatenated texts."""

    points: np.ndarray
    text_places: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    # Each text's offset into the word arrays.
    offsets: np.ndarray
    # Dictionary encoding: the distinct normalized words in UTF-32, and each word's index into them.
    spellings: pa.Array
    kinds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, folding_table: np.ndarray) -> Words:
        code_points, text_offsets = flatten_code_points(texts)
        letters = folding_table.take(code_points, mode="clip")
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_offsets] = True
        mask_idx = np.flatnonzero(
            np.isin(code_points, [ord(char) for char in _MASK_CHARACTERS], kind="sort")
        )
        mask_idx = mask_idx[~is_boundary[mask_idx] & ~is_boundary[mask_idx + 1]]
        letters[mask_idx[(letters[mask_idx - 1] > 0) & (letters[mask_idx + 1] > 0)]] = (
            ord(_MASK_CHARACTERS[0])
        )
        is_letter = letters > 0
        is_boundary[1:-1] |= is_letter[1:] != is_letter[:-1]
        starts = np.flatnonzero(is_boundary[:-1] & is_letter)
        stops = np.flatnonzero(is_boundary[1:] & is_letter) + 1
        encoded_words = to_binary_array(
            letters[is_letter], lengths_to_offsets(stops - starts)
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            code_points,
            text_offsets,
            starts,
            stops,
            offsets,
            encoded_words.dictionary,
            encoded_words.indices.to_numpy(),
        )


def normalize_word(word: str, folding_table: np.ndarray) -> bytes:
    """Normalize a single word to the UTF-32 form used by ``Words``."""
    words = Words.of(pa.array([word]), folding_table)
    if len(words.kinds) != 1:
        raise ValueError(f"{word!r} is not one word")
    return words.spellings[0].as_py()


def as_text(spelling: bytes) -> str:
    return spelling.decode("utf-32-le")


class LexiconTrie:
    """A trie of lexicon terms. Nodes are numbered breadth-first, so each node's children are contiguous."""

    def __init__(self, terms: Sequence[bytes]):
        self.terms = pa.array(terms, pa.binary())
        texts = [as_text(term) for term in terms]
        fuzzy_terms = {
            text: n
            for n, text in enumerate(texts)
            if EDIT_LENGTHS[0] <= len(text) < _STATE_BITS - MAX_EDITS
        }
        prefixes = {
            "",
            *(text[:length] for text in fuzzy_terms for length in range(len(text) + 1)),
        }
        nodes = {
            prefix: n
            for n, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        nonempty_prefixes = list(nodes)[1:]

        self.alphabet = np.array(
            sorted({ord(prefix[-1]) for prefix in nonempty_prefixes}), "<u4"
        )
        self.symbols = np.searchsorted(
            self.alphabet, [0, *(ord(prefix[-1]) for prefix in nonempty_prefixes)]
        )
        parents = np.array(
            [nodes[prefix[:-1]] for prefix in nonempty_prefixes], np.int64
        )
        self.child_counts = np.bincount(parents, minlength=len(nodes))
        self.first_children = lengths_to_offsets(self.child_counts)[:-1] + 1
        self.node_terms = np.array(
            [fuzzy_terms.get(prefix, NO_TERM) for prefix in nodes]
        )
        # Maximum edit distance allowed in each node's subtree, by word length; -1 if no term is close to that length.
        self.slack = np.full((len(nodes), _STATE_BITS), -1, np.int8)
        for text in fuzzy_terms:
            edits = allowed_edits(len(text))
            path = [nodes[text[:length]] for length in range(len(text) + 1)]
            lengths = slice(len(text) - edits, len(text) + edits + 1)
            self.slack[path, lengths] = np.maximum(self.slack[path, lengths], edits)

    def nearest(self, spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term within that term's edit limit (or ``NO_TERM``), and the edit distance.

        An edit is an insertion, deletion, substitution or adjacent transposition. Ties go to the lowest term index.
        """
        term_ids = (
            pc.index_in(spellings, self.terms)
            .fill_null(NO_TERM)
            .to_numpy()
            .astype(np.int64)
        )
        edits = np.zeros(len(term_ids), np.int64)
        lengths = np.diff(flatten_bytes(spellings)[1]) // 4
        candidate_idx = np.flatnonzero(
            (term_ids < 0)
            & (lengths < _STATE_BITS)
            & (self.slack[0].take(lengths, mode="clip") >= 0)
        )
        for start in range(0, len(candidate_idx), _WORDS_PER_WALK):
            batch_idx = candidate_idx[start : start + _WORDS_PER_WALK]
            term_ids[batch_idx], edits[batch_idx] = self._walk(
                spellings.take(batch_idx)
            )
        return term_ids, edits

    def _walk(self, spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        masks, lengths = self._letter_masks(spellings)
        no_match_rank = (MAX_EDITS + 1) * len(self.terms)
        best_ranks = np.full(len(lengths), no_match_rank)
        word_ids = np.arange(len(lengths))
        nodes = np.zeros(len(lengths), np.int64)
        states = np.repeat(
            [[(2 << edits) - 1] for edits in range(MAX_EDITS + 1)], len(word_ids), 1
        ).astype(np.uint32)
        transpositions = np.zeros_like(states[1:])
        depth = 0
        while len(word_ids):
            depth += 1
            counts = self.child_counts[nodes]
            parents = lengths_to_row_indices(counts)
            nodes = concat_ranges(self.first_children[nodes], counts)
            word_ids = word_ids[parents]
            edit_limits = self.slack[nodes, lengths[word_ids]]
            candidate_idx = np.flatnonzero(edit_limits >= 0)
            parents = parents[candidate_idx]
            nodes = nodes[candidate_idx]
            word_ids = word_ids[candidate_idx]
            edit_limits = edit_limits[candidate_idx]
            states, transpositions = _advance_automata(
                states.take(parents, 1),
                transpositions.take(parents, 1),
                masks[word_ids, self.symbols[nodes]],
            )

            terminal_idx = np.flatnonzero(self.node_terms[nodes] >= 0)
            distances = (
                MAX_EDITS
                + 1
                - (
                    states.take(terminal_idx, 1) >> lengths[word_ids[terminal_idx]] & 1
                ).sum(0)
            )
            match_idx = terminal_idx[distances <= allowed_edits(depth)]
            distances = distances[distances <= allowed_edits(depth)]
            np.minimum.at(
                best_ranks,
                word_ids[match_idx],
                distances * len(self.terms) + self.node_terms[nodes[match_idx]],
            )

            active_idx = np.flatnonzero(
                states[edit_limits, np.arange(len(edit_limits))]
            )
            word_ids = word_ids[active_idx]
            nodes = nodes[active_idx]
            states = states.take(active_idx, 1)
            transpositions = transpositions.take(active_idx, 1)
        edits, term_ids = np.divmod(best_ranks, len(self.terms))
        return np.where(best_ranks < no_match_rank, term_ids, NO_TERM), np.where(
            best_ranks < no_match_rank, edits, 0
        )

    def _letter_masks(self, spellings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a bitmask per word and trie letter (bit i set if it is the word's i-th letter), and word lengths."""
        data, offsets = flatten_bytes(spellings)
        letters = np.frombuffer(data.tobytes(), "<u4")
        lengths = np.diff(offsets) // 4
        symbols = np.searchsorted(self.alphabet, letters)
        in_alphabet = self.alphabet.take(symbols, mode="clip") == letters
        masks = np.zeros(len(lengths) * len(self.alphabet), np.uint32)
        flat_idx = lengths_to_row_indices(lengths) * len(self.alphabet) + symbols
        bits = (1 << concat_ranges(1, lengths)).astype(np.uint32)
        np.add.at(masks, flat_idx[in_alphabet], bits[in_alphabet])
        return masks.reshape(len(lengths), -1), lengths


def allowed_edits(term_length: int) -> int:
    return sum(term_length >= min_length for min_length in EDIT_LENGTHS)


def _advance_automata(
    states: np.ndarray, transpositions: np.ndarray, match_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance each automaton by one letter. ``transpositions`` holds the states halfway through a transposed pair."""
    shifted = states << 1
    next_states = shifted & match_masks
    next_states[1:] |= states[:-1] | shifted[:-1] | (transpositions & match_masks << 1)
    for edits in range(1, len(states)):
        next_states[edits] |= next_states[edits - 1] << 1
    return next_states, shifted[:-1] << 1 & match_masks
