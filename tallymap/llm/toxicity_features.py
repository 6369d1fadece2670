"""Dense feature extraction and lexicon learning for toxicity classification.

Texts are tokenized with Arrow kernels, and each distinct token is processed once per slice of texts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymap.llm.arrays import text_slices

# Second-person pronouns of English, German, French, Spanish and Portuguese.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi ton ta vous votre
    tú usted ustedes vosotros você vocês teu tua
""".split()
# Characters commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

TIERS = ["sure_word", "likely_word", "sure_stem", "likely_stem"]
FEATURES = [
    *(f"{tier}_{measure}" for tier in TIERS for measure in ("hits", "density")),
    "evidence_density",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
]

_STEM_CHARS = 5
_PROXIMITY_WORDS = 4
_EDGE_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?[]^_`{|}~¡¿«»“”‘’…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*._-]+\pL"
# Tier thresholds: minimum evidence (log-likelihood ratio), and minimum (toxic rate - base rate) / (1 - base rate).
_LIKELY, _SURE = (4.0, 0.4), (10.0, 0.8)


@dataclass(frozen=True)
class Lexicon:
    """Toxic words and stems, each with an index into ``TIERS`` and an evidence weight. Stems end in a space."""

    terms: pa.Array
    tiers: np.ndarray
    evidence: np.ndarray


def learn_lexicons(examples: DataFrame, n_folds: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per ``fold``, followed by a lexicon learned from all examples.

    A term's evidence is the log-likelihood ratio of its toxic document rate against the base rate. Every term
    that meets the thresholds is kept; the size of the labelled sample bounds the size of the lexicon.
    """
    base_rate = examples.agg(F.avg("label")).first()[0]
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, fold int, toxic bigint, docs bigint"
    )
    oof_sums = [
        F.array(
            *(
                F.sum(F.col(name) * (F.col("fold") != fold).cast("int"))
                for fold in range(n_folds + 1)
            )
        ).alias(name)
        for name in ("toxic", "docs")
    ]
    n_toxic = F.col("counts.toxic")
    n_docs = F.col("counts.docs")
    rate = n_toxic / n_docs
    evidence = n_toxic * F.log(rate / base_rate) + F.coalesce(
        (n_docs - n_toxic) * F.log((1 - rate) / (1 - base_rate)), F.lit(0.0)
    )

    def meets_thresholds(thresholds: tuple[float, float]) -> Column:
        return (evidence >= thresholds[0]) & (
            rate >= base_rate + thresholds[1] * (1 - base_rate)
        )

    tier = 2 * F.col("term").endswith(" ").cast("int") + (
        ~meets_thresholds(_SURE)
    ).cast("int")
    terms = (
        partial_counts.groupBy("term")
        .agg(*oof_sums)
        .where(F.col("toxic")[n_folds] > 1)
        .select(
            "term", F.posexplode(F.arrays_zip("toxic", "docs")).alias("fold", "counts")
        )
        .where(F.when(n_toxic > 1, meets_thresholds(_LIKELY)))
        .select("fold", "term", tier.alias("tier"), F.log1p(evidence).alias("evidence"))
        .toArrow()
    )
    fold_tables = (
        terms.filter(pc.field("fold") == fold) for fold in range(n_folds + 1)
    )
    return [
        Lexicon(
            t["term"].combine_chunks(), t["tier"].to_numpy(), t["evidence"].to_numpy()
        )
        for t in fold_tables
    ]


def extract_dense_features(
    docs: DataFrame, text: Column, lexicons: Sequence[Lexicon], lexicon_index: Column
) -> Column:
    """Return an array column of ``FEATURES`` for non-null ``text``, using the lexicon at ``lexicon_index``."""
    broadcast_lexicons = docs.sparkSession.sparkContext.broadcast(
        [vars(lexicon) for lexicon in lexicons]
    )

    @F.arrow_udf("array<double>")
    def features_udf(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        matrix = np.zeros((len(texts), len(FEATURES)))
        lexicon_indices = lexicon_indices.to_numpy()
        for chunk in text_slices(texts):
            for index in np.unique(lexicon_indices[chunk]):
                mask = lexicon_indices[chunk] == index
                matrix[chunk][mask] = _compute_features(
                    _TokenizedTexts(texts[chunk].filter(mask)),
                    Lexicon(**broadcast_lexicons.value[index]),
                )
        return pa.FixedSizeListArray.from_arrays(matrix.ravel(), len(FEATURES)).cast(
            pa.list_(pa.float64())
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it again when filtering on the score.
    return features_udf.asNondeterministic()(text, lexicon_index)


class _TokenizedTexts:
    """Dictionary-encoded tokens: a ``row`` and ``code`` per occurrence, and raw and normalized forms per code."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(non_empty).dictionary_encode()
        self.n_rows = len(texts)
        self.row = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
        self.code = encoded.indices.to_numpy()
        self.written = encoded.dictionary
        normalized = pc.utf8_trim(pc.utf8_lower(self.written), _EDGE_PUNCTUATION)
        non_alpha = pc.invert(pc.utf8_is_alpha(normalized))
        self.obfuscated = pc.replace_with_mask(
            non_alpha,
            non_alpha,
            pc.match_substring_regex(
                normalized.filter(non_alpha), _OBFUSCATION_PATTERN
            ),
        )
        deobfuscated = pc.replace_substring_regex(
            normalized.filter(self.obfuscated), r"[*._-]", ""
        )
        for symbol, letter in LEETSPEAK_MAP.items():
            deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
        words = pc.replace_with_mask(normalized, self.obfuscated, deobfuscated)
        self.terms = words, pc.utf8_replace_slice(words, _STEM_CHARS, 2**31, " ")

    def total(self, values_by_code: np.ndarray | pa.Array) -> np.ndarray:
        """Sum ``values_by_code`` over the tokens of each text. Optimized for values that are mostly zero."""
        values_by_code = np.asarray(values_by_code)
        nonzero_positions = np.flatnonzero((values_by_code != 0)[self.code])
        return np.bincount(
            self.row[nonzero_positions],
            values_by_code[self.code[nonzero_positions]],
            self.n_rows,
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            tokens = _TokenizedTexts(batch["text"][chunk])
            labels, folds = (
                batch[name][chunk].to_numpy() for name in ("label", "fold")
            )
            for terms in map(pc.dictionary_encode, tokens.terms):
                pairs = pc.unique(
                    terms.indices.to_numpy()[tokens.code] * np.int64(tokens.n_rows)
                    + tokens.row
                )
                term, row = np.divmod(pairs.to_numpy(), tokens.n_rows)
                counts = pa.table(
                    {"term": term, "fold": folds[row], "label": labels[row]}
                )
                counts = counts.group_by(["term", "fold"], use_threads=False)
                counts = counts.aggregate([("label", "sum"), ("label", "count")])
                counts = counts.set_column(
                    0, "term", terms.dictionary.take(counts["term"].combine_chunks())
                )
                yield from counts.rename_columns(
                    ["term", "fold", "toxic", "docs"]
                ).to_batches()


def _compute_features(tokens: _TokenizedTexts, lexicon: Lexicon) -> np.ndarray:
    n_tokens = np.maximum(np.bincount(tokens.row, minlength=tokens.n_rows), 1)
    term_indices = np.array(
        [
            pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()
            for terms in tokens.terms
        ]
    )
    tiers = np.append(lexicon.tiers, -1)[term_indices]
    evidence = np.append(lexicon.evidence, 0)[term_indices]
    in_lexicon = (term_indices >= 0).any(axis=0)
    is_second_person = np.asarray(
        pc.is_in(tokens.terms[0], pa.array(SECOND_PERSON_PRONOUNS))
    )

    hits = np.flatnonzero(in_lexicon[tokens.code])
    windows = np.clip(
        hits[:, None] + np.arange(-_PROXIMITY_WORDS, _PROXIMITY_WORDS + 1),
        0,
        len(tokens.code) - 1,
    )
    near_pronoun = (
        is_second_person[tokens.code[windows]]
        & (tokens.row[windows] == tokens.row[hits, None])
    ).any(axis=1)

    tier_hits = [
        tokens.total((tiers == tier).any(axis=0)) for tier in range(len(TIERS))
    ]
    punctuation_counts = pc.add(
        pc.count_substring(tokens.written, "!"), pc.count_substring(tokens.written, "?")
    )
    return np.column_stack(
        [
            *(value for count in tier_hits for value in (count, count / n_tokens)),
            tokens.total(evidence.max(axis=0)) / n_tokens,
            tokens.total(is_second_person) / n_tokens,
            np.bincount(tokens.row[hits], near_pronoun, tokens.n_rows) / n_tokens,
            tokens.total(pc.utf8_is_upper(tokens.written)) / n_tokens,
            tokens.total(punctuation_counts) / n_tokens,
            tokens.total(tokens.obfuscated) / n_tokens,
            tokens.total(np.asarray(tokens.obfuscated) & in_lexicon),
        ]
    )
