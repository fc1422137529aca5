from __future__ import annotations

import hashlib
import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from seriesmill.llm import pieces, queries
from seriesmill.llm.piece_model import PieceModel
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_texts,
    stored,
    create_df,
)


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel.load(model_file)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


def test_encode_and_decode_match_sentencepiece_on_edge_case_random_and_unspaced_texts(
    spark, model, library
):
    rng = random.Random(0)
    fragments = [
        *"    aeinrst.;\r\n▁\x00é語🙂\U0010ffff\ufffd",
        "the",
        "ing",
        "<s>",
        "<0x41>",
        " " * 17,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += [
        "".join(library.id_to_piece(rng.sample(range(259, 32_000), 30)))
        for _ in range(300)
    ]
    texts += [" " * length + "a" for length in (1, 15, 16, 31, 400, 600, 30_000)]
    texts += [
        "a" * 30_001,
        "".join(rng.choices(["the", "ing", "er", "tion"], k=10_000)),
    ]
    rows = [*make_edge_case_texts(), *enumerate(texts)]
    docs_df = documents(spark, rows)

    encoded_df = pieces.encode(docs_df, model)
    assert encoded_df.columns == [
        *[name for name in docs_df.columns if name not in ("text", "token_ids")],
        "token_ids",
    ]
    expected = [
        (doc_id, library.encode(text or "", add_eos=True)) for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, *row.token_ids) for row in encoded_df.collect()
    ) == to_multiset((doc_id, *ids) for doc_id, ids in expected)
    decoded_df = pieces.decode(encoded_df, model).select("doc_id", "decoded")
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, library.decode(ids)) for doc_id, ids in expected
    )


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, model, library):
    rng = random.Random(1)
    candidate_ids = [
        0,
        1,
        2,
        259,
        264,
        28705,
        28708,
        *[3 + byte for byte in "é▁🙂 a".encode() + b"\xed\xc0\xff"],
    ]
    rows = [(n, rng.choices(candidate_ids, k=rng.randrange(9))) for n in range(3000)]
    tokens_df = create_df(
        spark,
        [*rows, (-1, None), (-2, [264, None, 32_000, -5])],
        "key int, token_ids array<int>",
    )
    expected = [*rows, (-1, []), (-2, [264, 0, 0, 0])]
    assert to_multiset(pieces.decode(tokens_df, model)) == to_multiset(
        (key, library.decode(ids)) for key, ids in expected
    )


def test_empty_table_and_null_text(spark, model):
    assert pieces.round_trip(documents(spark, []), model).isEmpty()
    row = pieces.round_trip(documents(spark, [(1, None)]), model, add_end=False).first()
    assert (row.token_ids, row.decoded) == ([], "")


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="the BPE algorithm"):
        PieceModel.load(tmp_path / "empty.model")


def test_query_digests_match_sentencepiece(spark, tiny_dir, library):
    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    rows = stored(tiny_dir, "documents", "doc_id", "text")
    encoded = [(doc_id, library.encode(text, add_eos=True)) for doc_id, text in rows]
    assert to_multiset(queries.piece_round_trip(spark, tiny_dir)) == to_multiset(
        (
            doc_id,
            len(ids),
            compute_digest(" ".join(map(str, ids))),
            compute_digest(library.decode(ids)),
        )
        for doc_id, ids in encoded
    )
