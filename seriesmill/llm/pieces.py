"""SentencePiece BPE encoding and decoding by vectorised merge rounds, without a shuffle.

The distinct words of a slice of texts lie in one flat array of symbols. Each round takes the minimum pair rank of every
word, merges the leftmost such pair in all words at once, and compacts the array; finished words leave it.
"""

from __future__ import annotations

import heapq
import re
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_code_points,
    flatten_lists,
    lists,
    lengths_to_offsets,
    run_lengths,
    concat_ranges,
)
from seriesmill.llm.frames import quoted_col, text_or_empty
from seriesmill.llm.mapping import map_column
from seriesmill.llm.piece_model import (
    BYTE,
    CONTROL,
    NO_MERGE,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
    pair_key,
)

# Larger slices repeat more of their words, each of which is merged once.
_SLICE_BYTES = 2 << 20
# A word takes a round per merge, which is quadratic. Longer ones make the same merges in the same order from a heap.
_LONG_WORD = 512
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, model: PieceModel, text_column: str = "text", add_end: bool = True
) -> DataFrame:
    """``docs`` with the text replaced by ``token_ids``, the ids that the SentencePiece library gives without sampling.

    A null or empty text has only the end id, and texts of any length are encoded whole. Every row is encoded on its
    own, so repeated rows stay repeated and an empty table stays empty. Other columns are carried along, nulls and all;
    one named ``token_ids`` is replaced.
    """
    text = F.make_valid_utf8(text_or_empty(text_column))
    return map_column(
        docs,
        text_column,
        text,
        lambda texts: [encode_piece_ids(texts, model, add_end)],
        "token_ids array<int>",
        _SLICE_BYTES,
    )


def decode(
    rows: DataFrame, model: PieceModel, ids_column: str = "token_ids"
) -> DataFrame:
    """``rows`` with the ids replaced by the ``decoded`` text, as the SentencePiece library decodes them.

    A null list gives an empty text, and an id that is null or outside the model counts as the unknown piece. Each byte
    that is no part of a valid character becomes U+FFFD. Other rows and columns are treated as by ``encode``.
    """
    ids = quoted_col(ids_column).cast("array<bigint>")
    return map_column(
        rows,
        ids_column,
        ids,
        lambda id_lists: [_decode(id_lists, model)],
        "decoded string",
    )


def round_trip(
    docs: DataFrame, model: PieceModel, text_column: str = "text", add_end: bool = True
) -> DataFrame:
    """``encode``, with the ``decoded`` text of those ids beside them; one pass that shows what tokenising loses."""

    def both(texts: pa.Array) -> list[pa.Array]:
        ids = encode_piece_ids(texts, model, add_end)
        return [ids, _decode(ids, model)]

    text = F.make_valid_utf8(text_or_empty(text_column))
    return map_column(
        docs,
        text_column,
        text,
        both,
        "token_ids array<int>, decoded string",
        _SLICE_BYTES,
    )


def encode_piece_ids(texts: pa.Array, model: PieceModel, add_end: bool) -> pa.Array:
    """Inside a task: the list of ids of each of the texts, which must be valid UTF-8."""
    words, text_offsets = _pretokenize(texts)
    distinct = words.dictionary_encode()
    word_ids, word_offsets = _encode_words(distinct.dictionary, model)
    occurring = distinct.indices.to_numpy()
    lengths = np.diff(word_offsets)[occurring]
    ids = word_ids[concat_ranges(word_offsets[occurring], lengths)]
    offsets = lengths_to_offsets(lengths)[text_offsets]
    if add_end:
        ids = np.insert(ids, offsets[1:], model.end_id)
        offsets = offsets + np.arange(len(offsets))
    return lists(ids, offsets)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts, each with a space put in front, cut before every run of spaces; and each text's first word."""
    data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    has_text = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][has_text], ord(" "))
    offsets = offsets + lengths_to_offsets(has_text)
    is_space = data == ord(" ")
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = is_space[1:] & ~is_space[:-1]
    begins[offsets] = True
    bounds = np.flatnonzero(begins)
    return to_binary_array(data, bounds).view(pa.string()), np.searchsorted(
        bounds, offsets
    )


def _encode_words(words: pa.Array, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    points, offsets = flatten_code_points(words)
    known = model.character_ids.take(points, mode="clip")
    symbols = np.where(known >= 0, known, points.astype(np.int32) + model.size)
    # Nothing merges across characters that share no piece, which also breaks up scripts written without spaces.
    heads = np.ones(len(symbols), bool)
    heads[1:] = model.neighbours.get_indexer(pair_key(symbols[:-1], symbols[1:])) < 0
    heads[offsets[:-1]] = True

    starts = np.flatnonzero(heads)
    lengths = run_lengths(heads)
    is_long = lengths > _LONG_WORD
    in_short = np.repeat(~is_long, lengths)
    symbols[in_short] = _merge_in_rounds(symbols[in_short], heads[in_short], model)
    for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
        symbols[start:end] = _merge_from_heap(symbols[start:end].tolist(), model)

    is_unknown = symbols >= model.size
    widths = (symbols >= 0).astype(np.int64)
    widths[is_unknown] += np.searchsorted(
        [0x80, 0x800, 0x10000], points[is_unknown], "right"
    )
    ids = np.repeat(symbols, widths)
    unknown_bytes = points[is_unknown].tobytes().decode("utf-32-le").encode()
    ids[ids >= model.size] = model.byte_ids[np.frombuffer(unknown_bytes, np.uint8)]
    return ids, lengths_to_offsets(widths)[offsets]


def _merge_in_rounds(
    symbols: np.ndarray, heads: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Each final piece in the place of its first character, and -1 in the others. ``heads`` marks where words begin."""
    result = np.full(len(symbols), -1, np.int32)
    places = np.arange(len(symbols), dtype=np.int32)
    pairs = _lookup_pairs(places, symbols, heads, model)
    while len(symbols):
        starts = np.flatnonzero(heads)
        best = np.minimum.reduceat(
            model.ranks[pairs] << 32 | np.arange(len(symbols)), starts
        )
        goes_on = best >> 32 != NO_MERGE
        at = best[goes_on] & 0xFFFFFFFF
        stays = np.repeat(goes_on, np.diff(starts, append=len(symbols)))
        finished = np.flatnonzero(~stays)
        result[places[finished]] = symbols[finished]
        symbols[at], stays[at + 1] = model.merged[pairs[at]], False

        is_new = np.zeros(len(symbols), bool)
        is_new[at] = is_new[at - 1] = True
        staying = np.flatnonzero(stays)
        symbols = symbols[staying]
        heads = heads[staying]
        places = places[staying]
        pairs = pairs[staying]
        changed = np.flatnonzero(is_new[staying])
        pairs[changed] = _lookup_pairs(changed, symbols, heads, model)
    return result


def _lookup_pairs(
    at: np.ndarray, symbols: np.ndarray, heads: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Where ``model.pairs`` lists each of these symbols with the next one of its word, or -1."""
    found = model.pairs.get_indexer(
        pair_key(symbols[at], symbols.take(at + 1, mode="wrap"))
    )
    return np.where(heads.take(at + 1, mode="wrap"), -1, found)


def _merge_from_heap(symbols: list[int], model: PieceModel) -> list[int]:
    """What ``_merge_in_rounds`` gives for one word."""
    end = len(symbols)
    before = list(range(-1, end))
    after = list(range(1, end + 1))
    queue: list[tuple[int, ...]] = []

    @cache
    def rank_and_piece(left: int, right: int) -> tuple[int, int] | None:
        if (key := pair_key(left, right)) not in model.pairs:
            return None
        return int(model.ranks[pair := model.pairs.get_loc(key)]), int(
            model.merged[pair]
        )

    def offer(at: int) -> None:
        if (
            at >= 0
            and after[at] < end
            and (merge := rank_and_piece(symbols[at], symbols[after[at]]))
        ):
            heapq.heappush(queue, (merge[0], at, after[after[at]], merge[1]))

    for place in range(end):
        offer(place)
    while queue:
        _, place, beyond, piece = heapq.heappop(queue)
        if symbols[place] >= 0 and after[place] < end and after[after[place]] == beyond:
            symbols[place], symbols[after[place]] = piece, -1
            after[place], before[beyond] = beyond, place
            offer(before[place])
            offer(place)
    return symbols


def _decode(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    items, offsets = flatten_lists(id_lists)
    ids = items.fill_null(-1).to_numpy()
    ids = np.where(
        (ids >= 0) & (ids < model.size), ids, int(np.argmax(model.kinds == UNKNOWN))
    )
    kinds = model.kinds[ids]
    visible = np.append(np.flatnonzero(kinds != CONTROL), len(ids))
    openings = visible[np.searchsorted(visible, offsets[:-1])]
    ids[openings[openings < offsets[1:]]] += model.size
    surfaces = model.surfaces.take(ids)
    data, byte_offsets = flatten_bytes(surfaces)

    # A control id leaves no trace in the bytes, yet it ends a character that byte pieces have begun.
    interruptions = np.flatnonzero((kinds[:-1] == CONTROL) & (kinds[1:] == BYTE))
    is_interrupted = np.diff(np.searchsorted(interruptions, offsets)) > 0
    texts = []
    for row, whole in enumerate(
        to_binary_array(data, byte_offsets[offsets]).to_pylist()
    ):
        parts = (
            surfaces[offsets[row] : offsets[row + 1]].to_pylist()
            if is_interrupted[row]
            else [whole]
        )
        texts.append(
            "".join(
                _decode_utf8_lossy(b"".join(run)) for _, run in groupby(parts, bool)
            )
        )
    return pa.array(texts, pa.string())


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
