import random
import struct
from itertools import product

import pyarrow as pa
import pytest

from tallymap.llm import pieces, queries, token_counts
from tallymap.llm.piece_model import PieceModel
from tallymap.llm.token_counts import count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    frame,
    get_physical_plan,
    prose,
    sample_rows,
    with_colliding_columns,
)
from tests.support import assert_rows, collect_rows, sample_data_dir


def edge_case_texts(model: PieceModel) -> list[str | None]:
    rng = random.Random(8)
    processor = model.processor()
    unspaced_texts = [
        processor.decode(rng.choices(range(259, 32_000), k=30)).replace(" ", "")
        for _ in range(150)
    ]
    random_texts = [
        "".join(rng.choices(" \n\r\t-=.aeht0é漢①🙂", k=rng.randrange(200)))
        for _ in range(150)
    ]
    repetitive_texts = [
        f"x{unit * count}y"
        for unit in (" ", "a", "-", "ab", "\r")
        for count in (2, 3, 15, 16, 17, 33, 700)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *unspaced_texts,
        *random_texts,
        *repetitive_texts,
        prose(rng, 20_000),
    ]


def unigram_model(scores: dict[str, float], piece_type: int = 1) -> PieceModel:
    """Build a minimal SentencePiece unigram model without byte fallback."""

    def serialize_piece(text: str, score: float, type_id: int) -> bytes:
        payload = (
            bytes([10, len(text.encode())])
            + text.encode()
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, type_id])
        )
        return bytes([10, len(payload)]) + payload

    special_pieces = (
        serialize_piece("<unk>", 0, 2)
        + serialize_piece("<s>", 0, 3)
        + serialize_piece("</s>", 0, 3)
    )
    return PieceModel.parse(
        special_pieces
        + b"".join(
            serialize_piece(text, score, piece_type) for text, score in scores.items()
        )
    )


def test_bpe_ids_match_sentencepiece_and_round_trip(spark, bpe_model):
    rows = list(enumerate(edge_case_texts(bpe_model)))
    processor = bpe_model.processor()
    encoded_df = pieces.encode(documents(spark, rows), bpe_model)
    expected = [
        (doc_id, ids := processor.encode(text or ""), len(ids), True, text or "")
        for doc_id, text in rows
    ]
    decoded_df = pieces.decode(encoded_df.drop("text"), bpe_model)
    assert_rows(
        collect_rows(decoded_df, "doc_id", "ids", "n_tokens", "round_trips", "text"),
        expected,
    )


def test_unigram_segmentation_matches_sentencepiece_up_to_ties(spark):
    rng = random.Random(9)
    vocabulary = {"▁", "a", "b", "c", "xa"}
    vocabulary |= {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(60)
    }
    model = unigram_model({piece: -rng.uniform(1, 9) for piece in sorted(vocabulary)})
    rows = [
        (doc_id, "".join(rng.choices("abc x", [5, 5, 5, 2, 1], k=doc_id % 40)))
        for doc_id in range(400)
    ]
    processor = model.processor()
    for row in pieces.encode(documents(spark, rows), model).collect():
        # Ignore order: segmentations with the same pieces have the same score.
        assert sorted(row.ids) == sorted(processor.encode(row.text))
        assert processor.decode(row.ids) == processor.decode(processor.encode(row.text))


def test_unigram_preserves_token_order_and_breaks_ties_by_longer_last_piece(spark):
    # Integer scores sum without rounding error, so these segmentations tie exactly.
    model = unigram_model(
        {"▁": -1, "a": -2, "b": -2, "aa": -3, "ab": -4, "ba": -4, "aba": -6, "▁a": -3}
    )
    texts = [
        "".join(letters)
        for size in range(1, 8)
        for letters in product("ab", repeat=size)
    ]
    processor = model.processor()
    actual = dict(
        pieces.encode(documents(spark, enumerate(texts)), model)
        .select("text", "ids")
        .collect()
    )
    assert actual == {text: processor.encode(text) for text in texts}
    assert processor.id_to_piece(actual["bab"]) == ["▁", "b", "ab"]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, bpe_model):
    rng = random.Random(10)
    processor = bpe_model.processor()
    rows = [
        (doc_id, rng.choices([0, *range(3, 400)], k=doc_id % 9))
        for doc_id in range(300)
    ]
    rows += [(300, [1, 264, 2]), (301, [28705, 264])]
    edge_cases = {
        (400, None): "",
        (401, (None, 264)): "a",
        (402, (-1, 10**10)): processor.decode([0, 0]),
    }
    ids_df = frame(
        spark, [*rows, *edge_cases], {"doc_id": pa.int64(), "ids": pa.list_(pa.int64())}
    )
    expected = [(doc_id, processor.decode(ids)) for doc_id, ids in rows] + [
        (row[0], text) for row, text in edge_cases.items()
    ]
    assert_rows(
        collect_rows(pieces.decode(ids_df, bpe_model), "doc_id", "text"), expected
    )


def test_flags_lossy_encoding_and_preserves_extra_columns(spark, bpe_model):
    docs_df = with_colliding_columns(
        documents(spark, [(None, "a▁b " * 40)] * 2), "ids", "n_tokens", "n_bytes"
    )
    assert [row.round_trips for row in pieces.encode(docs_df, bpe_model).collect()] == [
        False,
        False,
    ]
    assert_colliding_columns_preserved(pieces.encode(docs_df, bpe_model))
    counts_df = count_tokens(docs_df, bpe_model, chunk_chars=32, overlap=8)
    assert collect_rows(counts_df, "n_bytes", "n_tokens") == [(240, 81)] * 2
    assert_colliding_columns_preserved(counts_df)


def test_rejects_unsupported_models(spark):
    with pytest.raises(ValueError):
        unigram_model({"<tool>": 0}, piece_type=4)
    with pytest.raises(ValueError):
        count_tokens(documents(spark, []), unigram_model({"a": -1}))


def test_chunked_counts_match_full_counts_and_only_misaligned_texts_are_retried(
    spark, bpe_model, monkeypatch
):
    chunks_per_pass = []
    original_splice = token_counts._splice
    monkeypatch.setattr(
        token_counts,
        "_splice",
        lambda chunks: chunks_per_pass.append(chunks) or original_splice(chunks),
    )
    rows = list(enumerate(edge_case_texts(bpe_model)))
    processor = bpe_model.processor()
    counts_df = count_tokens(
        documents(spark, rows), bpe_model, chunk_chars=23, overlap=4
    )
    expected = [
        (doc_id, len((text or "").encode()), len(processor.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_rows(collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens"), expected)
    texts_per_pass = [
        chunks.select("doc").distinct().count() for chunks in chunks_per_pass
    ]
    assert (
        len(chunks_per_pass) > 2
        and texts_per_pass[2] < texts_per_pass[1] < texts_per_pass[0]
    )


def test_queries_match_sentencepiece(spark, bpe_model):
    processor = bpe_model.processor()
    data_dir = sample_data_dir("sf0.01")
    expected_ids = {
        doc_id: processor.encode(text)
        for doc_id, text in sample_rows("sf0.01", "documents", "doc_id", "text")
    }
    encoded_df = queries.encoded_documents(spark, data_dir)
    assert get_physical_plan(encoded_df).count(
        "encoded("
    ) == 1 and "Exchange" not in get_physical_plan(encoded_df)
    assert {row.doc_id: row.ids for row in encoded_df.collect()} == expected_ids
    expected_counts = [
        (doc_id, len(tokens), len(tokens) > 4096)
        for doc_id, tokens in expected_ids.items()
    ]
    assert_rows(
        collect_rows(
            queries.token_counts(spark, data_dir), "doc_id", "n_tokens", "over_limit"
        ),
        expected_counts,
    )
