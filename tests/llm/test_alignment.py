from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, count

import pytest
import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from seriesmill.llm import queries
from seriesmill.llm.alignment import align_tokenizers
from seriesmill.llm.encoders import ByteLevelEncoder, PieceEncoder
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_texts,
    generate_text,
    stored,
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoders():
    return queries.load_byte_level_encoder(), PieceEncoder(queries.load_piece_model())


def reference_token_groups(texts):
    """Yield each text's aligned groups as pairs of token ID lists, encoding the full text with both libraries."""
    tokenizer_a = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_MODEL_FILE))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    code_points = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    remapped_bytes = iter(sorted(set(range(256)) - set(code_points)))
    char_to_byte = {
        chr(code): code if code < 256 else next(remapped_bytes) for code in code_points
    }

    def piece_to_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[3:5], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    for text in texts:
        a_ids, b_ids = tokenizer_a.encode(
            f" {text}", add_special_tokens=False
        ).ids, tokenizer_b.encode(text or "")
        a_bytes = [
            bytes(map(char_to_byte.get, tokenizer_a.id_to_token(token_id)))
            for token_id in a_ids
        ]
        b_bytes = [piece_to_bytes(token_id) for token_id in b_ids]
        if (
            not text
            or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode()
        ):
            yield []
            continue
        a_ends, b_ends = (
            dict(zip(accumulate(map(len, token_bytes)), count(1)))
            for token_bytes in (a_bytes, b_bytes)
        )
        boundaries = [
            (0, 0),
            *[(a_ends[end], b_ends[end]) for end in a_ends if end in b_ends],
        ]
        yield [
            (a_ids[i:j], b_ids[k:m])
            for (i, k), (j, m) in zip(boundaries, boundaries[1:])
        ]


def reference_alignment(rows):
    groups = list(reference_token_groups(text for _, text in rows))
    pairs = [[(a[-1], b[-1]) for a, b in doc_groups] for doc_groups in groups]
    pair_counts = Counter(pair for doc_pairs in pairs for pair in doc_pairs)
    max_counts = Counter()
    for (_, b), frequency in pair_counts.items():
        max_counts[b] = max(max_counts[b], frequency)
    metrics = [
        (
            doc_id,
            sum(len(a) for a, _ in doc_groups),
            sum(len(b) for _, b in doc_groups),
            len(doc_groups),
            len(doc_pairs),
            sum(pair_counts[pair] == max_counts[pair[1]] for pair in doc_pairs),
            sum(pair_counts[pair] for pair in doc_pairs),
            ";".join(
                "|".join(",".join(map(str, token_ids)) for token_ids in group)
                for group in doc_groups
            ),
        )
        for (doc_id, _), doc_groups, doc_pairs in zip(rows, groups, pairs)
    ]
    return metrics, [
        (a, b, frequency, frequency == max_counts[b])
        for (a, b), frequency in pair_counts.items()
    ]


def test_alignment_matches_reference_on_edge_cases(spark, encoders):
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\xa0  \x85\x1c᠎​",
        " ",
        " ",
        "'s",
        "'",
        "the",
        "é",
        "日本",
        "42",
        ".",
        "🙂",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(500)
    ]
    edge_cases = [
        "a <|endoftext|> b <s></s><unk><0x41>",
        "lost ▁ mark",
        "ends in spaces  ",
        " ",
        "x" * 3000,
        " " * 700,
    ]
    rows = [
        *make_edge_case_texts(),
        *enumerate(random_texts + edge_cases),
        *[(2000 + n, generate_text(5, 30)) for n in range(300)],
    ]
    aligned, (expected_metrics, expected_pairs) = align_tokenizers(
        documents(spark, rows), *encoders
    ), reference_alignment(rows)
    assert to_multiset(aligned.documents) == to_multiset(expected_metrics)
    assert to_multiset(aligned.pairs) == to_multiset(expected_pairs)
    assert (501, 0, 0, 0, 0, 0, 0, "") in expected_metrics


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "▁")]])
def test_tables_without_tokens(spark, encoders, rows):
    aligned = align_tokenizers(documents(spark, rows), *encoders)
    assert to_multiset(aligned.documents) == to_multiset(
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    )
    assert aligned.pairs.isEmpty()


def test_rejects_tokenizer_that_modifies_input_text():
    with pytest.raises(ValueError, match="no plain byte-level tokenizer"):
        ByteLevelEncoder.load(get_tokenizer_path("word_bpe_49k.json"))


def test_query_matches_reference(spark, tiny_dir):
    metrics, _ = reference_alignment(stored(tiny_dir, "documents", "doc_id", "text"))
    expected = [
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in metrics
    ]
    assert to_multiset(queries.token_alignment(spark, tiny_dir)) == to_multiset(
        expected
    )
