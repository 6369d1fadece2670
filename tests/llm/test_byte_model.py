import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallymap.llm.byte_model import ByteModel
from tallymap.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows, collect_rows

NAME = "byte_bpe_50k.json"
# Fragments whose tokenization depends on the text that follows them.
FRAGMENTS = [
    *" \n\t 'lrev!<|>7é漢🙂",
    "  ",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
    "<|endoftext|",
]


@pytest.fixture(scope="module")
def model() -> ByteModel:
    return ByteModel.read(NAME)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], NAME)))


def random_text(rng: random.Random, num_fragments: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=num_fragments))


def test_splicing_chunks_at_any_shared_span_matches_full_token_count(model, library):
    rng = random.Random(15)
    get_splice_points = model.splice_points()
    num_splices = 0
    for _ in range(5000):
        text = random_text(rng, 30)
        start, stop = sorted(rng.sample(range(len(text) + 1), 2))
        left_counts = {
            span: count for count, span in enumerate(get_splice_points(text[:stop]), 1)
        }
        right_spans = get_splice_points(text[start:])
        expected_count = len(library.encode(text))
        for count, (span_start, span_end) in enumerate(right_spans, 1):
            if (
                span_start < span_end
                and (start + span_start, start + span_end) in left_counts
            ):
                assert (
                    left_counts[start + span_start, start + span_end]
                    + len(right_spans)
                    - count
                    == expected_count
                )
                num_splices += 1
    assert num_splices > 5000


def test_chunked_counts_match_reference_tokenizer(spark, model, library):
    rng = random.Random(16)
    repetitive_texts = [f"x{unit * 300}y" for unit in (" ", "a", "<|endoftext|>", "漢")]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                *(random_text(rng, size) for size in range(150)),
                prose(rng, 5000),
            ]
        )
    )
    counts_df = count_tokens(documents(spark, rows), model, chunk_chars=64, overlap=24)
    expected = [
        (doc_id, len(library.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert_rows(collect_rows(counts_df, "doc_id", "n_tokens"), expected)


def test_ignores_truncation_in_tokenizer_config(model, library):
    truncating_tokenizer = Tokenizer.from_str(library.to_str())
    truncating_tokenizer.enable_truncation(4)
    assert (
        ByteModel.parse(truncating_tokenizer.to_str()).counter()("a" + " a" * 9) == 10
    )


def test_rejects_models_not_known_to_splice_safely(model):
    with pytest.raises(ValueError, match="split"):
        ByteModel.read("word_bpe_49k.json")
    spec = json.loads(model.definition)
    with pytest.raises(ValueError, match="normalizer"):
        ByteModel.parse(json.dumps(spec | {"normalizer": {"type": "NFC"}}))
    with pytest.raises(ValueError, match="neighbours"):
        ByteModel.parse(
            json.dumps(
                spec | {"added_tokens": [spec["added_tokens"][0] | {"lstrip": True}]}
            )
        )
