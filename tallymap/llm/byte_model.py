"""Byte-level BPE models in the JSON format of the ``tokenizers`` library, for counting tokens."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from pathlib import Path

from tokenizers import Tokenizer

# Maximum lookahead, in characters, that the pre-tokenizer regex needs to find a word boundary (e.g. after ' in 'll).
_PATTERN_LOOKAHEAD = 2


@dataclass(frozen=True)
class ByteModel:
    """A serializable tokenizer definition that is sent to executors with each task.

    Splitting a text only affects word boundaries within ``lookahead`` characters before the split.
    """

    definition: str
    lookahead: int

    @classmethod
    def read(cls, filename: str, directory: str | None = None) -> "ByteModel":
        """Load ``filename`` from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls.parse(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")
        )

    @classmethod
    def parse(cls, definition: str) -> "ByteModel":
        """Parse a model, disabling padding, truncation and BOS/EOS tokens. A special token in a text counts as one."""
        spec = json.loads(definition) | {
            "padding": None,
            "truncation": None,
            "post_processor": None,
        }
        splitter = spec.get("pre_tokenizer") or {}
        added_tokens = spec.get("added_tokens", [])
        if (
            splitter.get("type") != "ByteLevel"
            or not splitter.get("use_regex", True)
            or splitter["add_prefix_space"]
        ):
            raise ValueError(
                "only the standard byte-level split, without a prefix space, is supported"
            )
        if spec.get("normalizer") or spec["model"].get("dropout"):
            raise ValueError(
                "models with a normalizer or with dropout are not supported"
            )
        if any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        ):
            raise ValueError(
                "added tokens that depend on their neighbours are not supported"
            )
        if len({token["normalized"] for token in added_tokens}) > 1:
            raise ValueError(
                "added tokens that are matched in two passes are not supported"
            )
        max_added_length = max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        return cls(json.dumps(spec), max_added_length + _PATTERN_LOOKAHEAD)

    def counter(self) -> Callable[[str], int]:
        tokenizer = Tokenizer.from_str(self.definition)
        return lambda text: len(tokenizer.encode(text))

    def normalizer(self) -> Callable[[str], str]:
        return str

    def splice_points(self) -> Callable[[str], list[tuple[int, int]]]:
        """Return a function that maps a text chunk to one span per token.

        A word's last token gets the word's span, unless the end of the chunk may have shifted its boundary.
        All other spans are empty. Words are encoded independently and the pre-tokenizer has no lookbehind,
        so a chunk's tokenization matches the full text's from any word boundary they share.
        """
        tokenizer = Tokenizer.from_str(self.definition)

        def compute_spans(text: str) -> list[tuple[int, int]]:
            encoding, spans = tokenizer.encode(text), []
            for _, word_tokens in groupby(
                zip(encoding.word_ids, encoding.offsets), itemgetter(0)
            ):
                token_spans = [span for _, span in word_tokens]
                start = token_spans[0][0]
                stop = token_spans[-1][1]
                spans += [(start, start)] * len(token_spans)
                if stop + self.lookahead <= len(text):
                    spans[-1] = start, stop
            return spans

        return compute_spans
