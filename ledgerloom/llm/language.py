"""Language identification using unigram models over a shared, fixed vocabulary.

Each language has its own probability for every piece. The likelihood of a text is summed over all of its
segmentations, which avoids relying on a single tokenization that suits some languages better than
others. The probabilities are fitted by expectation maximisation (EM) on the same marginal likelihood (Kudo,
"Subword regularization", 2018). Pieces never cross word boundaries, so each distinct word is scored only once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    count_distinct,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from ledgerloom.llm.batches import (
    SLICE_BYTES,
    CachedWordMapper,
    build_binary_array,
    batch_by_weight,
    flatten_binary_array,
    slice_by_bytes,
)
from ledgerloom.llm.corpus import quoted, store, encode_utf8
from ledgerloom.llm.lattice import Lattice, PieceTrie
from ledgerloom.llm.vocabulary import Vocabulary

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_SMOOTHING = 0.01
_LATTICE_BYTES = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Unigram models. ``probabilities`` has a row per ``trie`` piece and a column per entry of sorted ``languages``."""

    languages: list[str]
    trie: PieceTrie
    probabilities: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the text's most likely ``language`` and its ``score``, the posterior probability.

        Only words are scored, after lowercasing, with a uniform prior over languages. Ties go to the first language
        in sorted order. Returns ``und`` and 0 if the text is null or has no letters, or the model has no languages.
        Long texts are never truncated, nor are long runs of letters such as those in Chinese or Thai.
        """

        @arrow_udf("language string, score double")
        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            word_scorer = CachedWordMapper(_is_ascii_non_letter, self._word_scores)
            # Each slice holds one score per word and language, so use smaller slices for more languages.
            for texts in slice_by_bytes(
                batches, 4 * SLICE_BYTES // max(4, len(self.languages))
            ):
                yield self._verdicts(word_scorer(texts))

        if not self.languages:
            return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
        return identify_language(encode_utf8(text))

    def _word_scores(self, fragments: pa.Array) -> pa.Array:
        """Return one row of per-language log-likelihoods for each word in each text fragment."""
        words, offsets = [], [0]
        for fragment in fragments.to_pylist():
            words += map(
                _encode_word,
                _WORD_PATTERN.findall(fragment.decode(errors="replace").lower()),
            )
            offsets.append(len(words))
        lattices = (
            Lattice(self.trie, batch)
            for batch in batch_by_weight(words, len, _LATTICE_BYTES)
        )
        log_probs = np.log(self.probabilities)
        scores = np.concatenate(
            [
                log_probs[:0],
                *(lattice.log_likelihoods(log_probs) for lattice in lattices),
            ]
        )
        return build_binary_array(
            scores.astype(np.float32), 4 * len(self.languages) * np.array(offsets)
        )

    def _verdicts(self, word_scores: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_array(word_scores)
        scores = data.view(np.float32).reshape(-1, len(self.languages))
        word_offsets = offsets // (4 * len(self.languages))
        has_words = np.diff(word_offsets) > 0
        totals = np.zeros((len(has_words), len(self.languages)))
        totals[has_words] = np.add.reduceat(
            scores, word_offsets[:-1][has_words], dtype=np.float64
        )
        posterior = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            has_words * (totals.argmax(axis=1) + 1)
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(posterior * has_words)], ["language", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    model_path: str,
    *,
    text_column: str = "text",
    language_column: str = "lang",
    examples_per_language: int = 10_000,
    passes: int = 4,
) -> LanguageModel:
    """Fit a model on the rows with a language label, using a SentencePiece vocabulary plus all single bytes.

    Texts are deduplicated. Languages with more than ``examples_per_language`` texts are downsampled by hash
    to roughly that many. Null texts and texts without letters are ignored; if none remain, the model has no
    languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES``, since the model is sent to every task.
    """
    pieces = {piece.encode() for piece in Vocabulary.load(model_path).pieces}
    trie = PieceTrie(sorted(pieces | {bytes([byte]) for byte in range(256)}))
    examples_df = docs.selectExpr(
        f"cast({quoted(language_column)} AS string) AS name",
        f"{quoted(text_column)} AS text",
    )
    examples_df = examples_df.where(
        col("name").isNotNull() & col("text").rlike(r"\p{L}")
    )
    examples_df = examples_df.withColumn("lot", xxhash64("text"))
    language_counts = sorted(
        examples_df.groupBy("name").agg(count_distinct("lot")).take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")

    probabilities = np.full((trie.size, len(language_counts)), 1 / trie.size)
    if language_counts:
        word_counts_df = _count_words(
            examples_df, language_counts, examples_per_language
        )
        for _ in range(passes):
            probabilities = _run_em_step(word_counts_df, trie, probabilities)
    return LanguageModel([name for name, _ in language_counts], trie, probabilities)


def _count_words(
    examples_df: DataFrame, language_counts: list[tuple[str, int]], sample_size: int
) -> DataFrame:
    language_idx = (
        array_position(lit([name for name, _ in language_counts]), col("name")) - 1
    ).cast("int")
    fraction = lit([sample_size / count for _, count in language_counts])[
        col("language")
    ]
    sampled_df = examples_df.withColumn("language", language_idx).where(
        pmod("lot", lit(1 << 52)) < fraction * (1 << 52)
    )
    word = explode(regexp_extract_all(lower("text"), lit(_WORD_PATTERN.pattern), 0))
    texts_df = sampled_df.select("language", "text").distinct()
    return store(
        texts_df.select("language", word.alias("word"))
        .groupBy("language", "word")
        .count()
    )


def _run_em_step(
    word_counts_df: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration. The driver collects only model-sized data: one count per piece and language."""
    e_step = partial(_compute_expected_counts, trie=trie, probabilities=probabilities)
    partial_counts_df = word_counts_df.mapInArrow(
        e_step, "piece bigint, language bigint, count double"
    )
    totals = (
        partial_counts_df.groupBy("piece", "language")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros_like(probabilities)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    return (1 - _SMOOTHING) * counts / np.maximum(
        counts.sum(axis=0), 1
    ) + _SMOOTHING / trie.size


def _compute_expected_counts(
    batches: Iterable[pa.RecordBatch], trie: PieceTrie, probabilities: np.ndarray
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(probabilities)
    for batch in batches:
        languages = batch["language"].to_numpy()
        for language in np.unique(languages):
            language_rows = batch.filter(languages == language)
            lattice = Lattice(
                trie, list(map(_encode_word, language_rows["word"].to_pylist()))
            )
            counts[:, language] += lattice.expected_counts(
                np.log(probabilities[:, language]), language_rows["count"].to_numpy()
            )
    pieces, languages = np.nonzero(counts)
    yield pa.record_batch(
        {"piece": pieces, "language": languages, "count": counts[pieces, languages]}
    )


def _encode_word(word: str) -> bytes:
    """Encode a word as UTF-8 with a leading space, for use in the lattice."""
    return f" {word}".encode()


def _is_ascii_non_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII but not letters."""
    return np.array([byte < 0x80 and not chr(byte).isalpha() for byte in range(256)])[
        data
    ]
