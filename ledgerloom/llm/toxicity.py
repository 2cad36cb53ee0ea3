"""Toxicity scoring based on lexicon matches and their surrounding context.

Every word is looked up in a :class:`~ledgerloom.llm.lexicon.Lexicon`, which also supports fuzzy matching.
A fuzzy match is treated as a misspelling unless that exact spelling is known to occur in clean texts.
A match is down-weighted if its context window shows that it is quoted, mentioned or negated, and up-weighted
if it addresses the reader. A logistic regression converts the features into a probability. Both the lexicon
and the regression are learned from labelled documents, so they adapt to the languages of the corpus.
"""

import math
import random
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import compress, count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from ledgerloom.functions.sql import let, project
from ledgerloom.llm.batches import iter_rows, slice_by_bytes
from ledgerloom.llm.corpus import quoted, store, encode_utf8
from ledgerloom.llm.lexicon import LEETSPEAK_TABLE, MAX_EDITS, Lexicon, Match, Term
from ledgerloom.operators.dedupe import first_per_key

CONTEXT_TOKENS = 6
# Match weight multipliers for each kind of context.
QUOTED = 0.1
MENTIONED = 0.3
DENIED = 0.5
ADDRESSED = 1.5
# Match weight multipliers for edit distances 0, 1 and 2.
_CONFIDENCE_BY_EDIT_DISTANCE = (1.0, 0.9, 0.3)

# Context cue words in English, German, French and Spanish.
_MENTION_WORDS = frozenset(
    "said says wrote called quoted word term insult sagte schrieb nannte wort dit écrit traité mot dijo escribió "
    "llamó palabra".split()
)
_NEGATION_WORDS = frozenset(
    "not never no nicht kein keine nie pas jamais nunca".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dein tu toi vous eres tú usted".split()
)
_QUOTE_MARKS = frozenset('"“”„«»')
_SENTENCE_ENDS = frozenset(".!?\n")
_TOKEN = re.compile(r'[\w@$*]+|["“”„«».!?\n]')
# Maximum number of tokens a quotation can span on either side of a match.
_QUOTE_TOKENS = 30

# Regression features and the prior weights they are regularized towards, which dominate when examples are few.
PRIOR_WEIGHTS = {
    "bias": -3.5,
    "exact": 5.0,
    "one_edit": 2.5,
    "two_edits": 1.0,
    "strongest": 0.0,
    "density": 0.0,
    "length": 0.0,
}
# Features whose weights must be non-negative, so that a match never lowers a score.
_HIT_FEATURE_MASK = np.array([name not in ("bias", "length") for name in PRIOR_WEIGHTS])

_FOLDS = 4
_BANDS, _HASHES_PER_BAND = 5, 4
_STEM_LENGTHS = range(3, 9)
# The lift (toxic-to-clean frequency ratio) a term needs to enter the lexicon, and to get the full weight.
_LEAST_LIFT, _FULL_LIFT = 4.0, 100.0
_WORD_CACHE_SIZE = 400_000
_NEAR_MISS = pa.struct({"model": pa.int32(), "spelling": pa.string()})


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and one weight per feature in ``PRIOR_WEIGHTS``. Hand-written terms work without any fitting.

    ``harmless`` is an allowlist of words and prefixes that fuzzy-match a term or stem but are not misspellings of it.
    """

    terms: Sequence[Term]
    weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
    harmless: frozenset[str] = frozenset()

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full, untruncated text is toxic. Null or empty text scores as no matches."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            extractor = FeatureExtractor(self)
            for texts in slice_by_bytes(batches):
                features = [
                    extractor.features(_tokenize(text)) for text in texts.to_pylist()
                ]
                yield pa.array(_sigmoid(np.array(features) @ self.weights))

        return toxicity(encode_utf8(text))


class FeatureExtractor(dict):
    """Extracts features from texts within one task. The underlying dict caches each token's lexicon match."""

    def __init__(self, model: ToxicityModel, cache_size: int = _WORD_CACHE_SIZE):
        super().__init__()
        self._lexicon = Lexicon(model.terms)
        self._harmless = model.harmless
        self._remembered = cache_size

    def __missing__(self, token: str) -> Match | None:
        if len(self) >= self._remembered:
            self.clear()
        word = _deobfuscate(token)
        match = self._lexicon.match(word)
        if (
            match
            and match.edits
            and _extract_near_miss(word, match.term) in self._harmless
        ):
            match = None
        self[token] = match
        return match

    def features(self, tokens: Sequence[str]) -> list[float]:
        """Return the feature vector, in the order of ``PRIOR_WEIGHTS``."""
        matches = list(map(self.__getitem__, tokens))
        weight_by_edits = [0.0] * (MAX_EDITS + 1)
        max_weight = 0.0
        for position in compress(count(), matches):
            edits, term = matches[position]
            weight = (
                term.weight
                * _CONFIDENCE_BY_EDIT_DISTANCE[edits]
                * context_score(tokens, position)
            )
            weight_by_edits[edits] += weight
            max_weight = max(max_weight, weight)
        density = 100 * sum(weight_by_edits) / (len(tokens) + 100)
        return [
            1.0,
            *map(math.log1p, weight_by_edits),
            max_weight,
            math.log1p(density),
            math.log1p(len(tokens) / 100),
        ]

    def misspelled(self, tokens: Sequence[str]) -> list[str]:
        """Return a copy with one substitution, insertion or deletion in each exact match long enough for an edit."""
        augmented = list(tokens)
        rng = random.Random(len(tokens))
        for position in compress(count(), map(self.__getitem__, tokens)):
            token = tokens[position]
            if not self[token].edits and Term(token).allowed_edits:
                i = rng.randrange(len(token))
                letter = rng.choice(string.ascii_lowercase)
                augmented[position] = (
                    token[:i]
                    + rng.choice([letter, letter + token[i], ""])
                    + token[i + 1 :]
                )
        return augmented


def context_score(tokens: Sequence[str], position: int) -> float:
    """Return the weight multiplier for the token at ``position`` from its sentence context, where 1 is neutral."""
    before = _take_until_sentence_end(
        reversed(tokens[max(0, position - CONTEXT_TOKENS) : position])
    )
    after = _take_until_sentence_end(
        tokens[position + 1 : position + 1 + CONTEXT_TOKENS]
    )
    quote_follows = not _QUOTE_MARKS.isdisjoint(
        tokens[position + 1 : position + 1 + _QUOTE_TOKENS]
    )
    in_quotes = (
        quote_follows
        and sum(
            map(
                _QUOTE_MARKS.__contains__,
                tokens[max(0, position - _QUOTE_TOKENS) : position],
            )
        )
        % 2
    )
    cues = (
        (QUOTED, in_quotes),
        (MENTIONED, _MENTION_WORDS.intersection(before)),
        (DENIED, _NEGATION_WORDS.intersection(before[:2])),
        (ADDRESSED, _SECOND_PERSON_WORDS.intersection(before + after)),
    )
    return math.prod(factor for factor, present in cues if present)


def _take_until_sentence_end(tokens: Iterable[str]) -> list[str]:
    sentence_tokens = []
    for token in tokens:
        if token in _SENTENCE_ENDS:
            break
        sentence_tokens.append(token)
    return sentence_tokens


def _tokenize(text: bytes) -> list[str]:
    return _TOKEN.findall(text.decode(errors="replace").lower())


def _deobfuscate(token: str) -> str:
    return (
        token
        if token.isalpha() or token.isdigit()
        else token.translate(LEETSPEAK_TABLE)
    )


def _extract_near_miss(word: str, term: Term) -> str:
    """Return the part of ``word`` that corresponds to ``term``: its prefix for a stem, otherwise the whole word."""
    return word[: len(term.text)] if term.stem else word


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    *,
    known_terms: Sequence[Term] = (),
    max_examples: int = 50_000,
    max_terms: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Learn weights and terms, in addition to any ``known_terms``, from documents labelled 0 or 1 in ``labels_df``.

    At most ``max_examples`` labelled documents are sampled by id hash. Every discriminative word and stem in them
    is a candidate; more than ``max_terms`` raises ``ValueError``, since the model is shipped to every task.
    Exact and near-duplicate texts are deduplicated. Null ids and labels are ignored, and conflicting labels
    resolve to 1. Without examples, the model keeps the prior weights.

    The regression is fitted on out-of-fold features, so that its weights reflect how well a lexicon
    generalizes to unseen texts. Each example is augmented with a copy whose matches are misspelled,
    so the model learns to weight misspellings even if the labelled texts contain none.
    """
    texts_df = docs_df.select(
        col(quoted(id_column)).alias("id"),
        encode_utf8(quoted(text_column)).alias("text"),
    )
    int_labels_df = project(
        labels_df, id=quoted(id_column), toxic=f"cast({quoted(label_column)} AS int)"
    )
    examples_df = _sample_examples(texts_df, int_labels_df, max_examples)
    term_counts = _TermCounts(examples_df, max_terms)
    *fold_models, full_model = term_counts.models(known_terms)

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractors = [
            FeatureExtractor(model, _WORD_CACHE_SIZE // _FOLDS) for model in fold_models
        ]
        for batch in batches:
            rows = []
            for text, toxic, fold in iter_rows([batch]):
                extractor, tokens = extractors[fold], _tokenize(text)
                rows += (
                    [toxic, *extractor.features(variant)]
                    for variant in (tokens, extractor.misspelled(tokens))
                )
            yield pa.record_batch({"row": pa.array(rows, pa.list_(pa.float64()))})

    feature_table = examples_df.mapInArrow(
        extract_features, "row array<double>"
    ).toArrow()
    rows = np.array(sorted(feature_table["row"].to_pylist())).reshape(
        -1, 1 + len(PRIOR_WEIGHTS)
    )
    return replace(
        full_model, weights=tuple(_fit_logistic_regression(rows[:, 1:], rows[:, 0]))
    )


def _sample_examples(
    texts_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Sample (text, toxic, fold) rows. The sampled labels are at most ``limit`` small rows, so they are broadcast."""
    unique_labels_df = (
        labels_df.where("id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_df = unique_labels_df.orderBy(xxhash64("id"), "id").limit(limit)
    labelled_df = (
        texts_df.join(broadcast(sampled_df), "id")
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    deduped_df = labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return store(
        _drop_near_duplicates(store(deduped_df)).withColumn(
            "fold", pmod(xxhash64("text"), lit(_FOLDS))
        )
    )


def _drop_near_duplicates(examples_df: DataFrame) -> DataFrame:
    """Keep one example per label and bottom-k MinHash sketch of its shingles, repeating for each band.

    Otherwise every rare word in a heavily duplicated toxic text would be learned as a toxic term.
    """
    shingles = "transform(words, (word, place) -> xxhash64(word, get(words, place + 1), get(words, place + 2)))"
    min_hashes = f"slice(sort_array(transform(shingles, own -> hash(own, seed))), 1, {_HASHES_PER_BAND})"
    bands = let(
        "shingles",
        f"array_distinct({shingles})",
        f"transform(sequence(1, {_BANDS}), seed -> {min_hashes})",
    )
    words = r"split(make_valid_utf8(string(text)), r'\s+')"
    sketches_df = store(
        project(
            examples_df,
            "toxic",
            content="xxhash64(text)",
            bands=let("words", words, bands),
        )
    )
    for i in range(_BANDS):
        sketches_df = first_per_key(
            sketches_df.withColumn("band", col("bands")[i]),
            ["toxic", "band"],
            ["content"],
        )
    # Safe to broadcast: at most one small row remains per sampled label.
    return examples_df.join(
        broadcast(sketches_df.select("content")),
        expr("xxhash64(text) = content"),
        "left_semi",
    )


class _TermCounts:
    """Document frequencies of discriminative words and stems, by fold and label."""

    def __init__(self, examples_df: DataFrame, limit: int):
        @arrow_udf("array<string>")
        def distinct_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in slice_by_bytes(batches):
                word_sets = (
                    set(map(_deobfuscate, set(_tokenize(text))))
                    for text in texts.to_pylist()
                )
                yield pa.array(
                    (list(filter(str.isalpha, words)) for words in word_sets),
                    pa.list_(pa.string()),
                )

        fold_labels = product(range(_FOLDS), (0, 1))
        conditions = {
            f"n_{fold}_{toxic}": f"fold = {fold} AND toxic = {toxic}"
            for fold, toxic in fold_labels
        }
        sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in conditions]
        words_df = examples_df.select(
            "fold", "toxic", explode(distinct_words("text")).alias("word")
        )
        word_counts_df = store(
            words_df.groupBy("word").agg(
                *(count_if(expr(cond)).alias(name) for name, cond in conditions.items())
            )
        )
        self._words = word_counts_df
        self._totals = np.array(word_counts_df.agg(*sum_exprs).first()).reshape(
            _FOLDS, 2
        )

        stems = ", ".join(
            f"if(length(word) >= {size}, struct(left(word, {size}), true), NULL)"
            for size in _STEM_LENGTHS
        )
        terms_df = word_counts_df.selectExpr(
            f"inline(array_compact(array(struct(word AS col1, false), {stems})))",
            *conditions,
        )
        term_counts_df = (
            terms_df.toDF("text", "stem", *conditions)
            .groupBy("text", "stem")
            .agg(*sum_exprs)
        )
        n_clean, n_toxic = (
            expr(" + ".join(list(conditions)[label::2])) for label in (0, 1)
        )
        total_clean, total_toxic = (float(total) for total in self._totals.sum(axis=0))
        candidates_df = term_counts_df.where(
            (n_toxic >= 3)
            & (n_toxic * total_clean > _LEAST_LIFT * n_clean * total_toxic)
        )
        candidates_df = store(candidates_df)
        if candidates_df.count() > limit:
            raise ValueError(
                f"the examples have more than {limit} telling terms; raise max_terms or draw fewer"
            )
        rows = sorted(candidates_df.collect())
        self._terms = [(row.text, row.stem) for row in rows]
        self._counts = np.array([row[2:] for row in rows]).reshape(-1, _FOLDS, 2)

    def models(self, known_terms: Sequence[Term]) -> list[ToxicityModel]:
        """Return one unfitted model per held-out fold, followed by one built from all examples."""
        fold_masks = np.arange(_FOLDS) != np.arange(_FOLDS + 1)[:, None]
        term_lists = [
            [*known_terms, *self.select(fold_mask)] for fold_mask in fold_masks
        ]

        def find_near_misses(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            union_lexicon = Lexicon({term for terms in term_lists for term in terms})
            lexicons = list(map(Lexicon, term_lists))
            for batch in batches:
                near_misses = {
                    (model_idx, _extract_near_miss(word, match.term))
                    for word, clean_counts in iter_rows([batch])
                    if union_lexicon.match(word)
                    for model_idx in np.flatnonzero(fold_masks @ clean_counts).tolist()
                    if (match := lexicons[model_idx].match(word)) and match.edits
                }
                yield pa.RecordBatch.from_struct_array(
                    pa.array(list(near_misses), _NEAR_MISS)
                )

        clean_counts_df = self._words.select(
            "word",
            array(*(f"n_{fold}_0" for fold in range(_FOLDS))).alias("clean_uses"),
        )
        # Safe to collect: near misses are within two edits of a term, so the lexicon bounds their number.
        near_misses_df = clean_counts_df.where("array_max(clean_uses) > 0").mapInArrow(
            find_near_misses, "model int, spelling string"
        )
        allowlists = dict(
            near_misses_df.groupBy("model").agg(collect_set("spelling")).collect()
        )
        return [
            ToxicityModel(terms, harmless=frozenset(allowlists.get(i, ())))
            for i, terms in enumerate(term_lists)
        ]

    def select(self, fold_mask: np.ndarray) -> list[Term]:
        """Select lexicon terms using only the folds in ``fold_mask``.

        A stem must remain discriminative without its most frequent continuation; otherwise it is just a
        less precise form of that continuation. A selected stem replaces the longer terms it is a prefix of,
        except those that allow more edits, since it would not match all their misspellings.
        """
        totals = self._totals[fold_mask].sum(axis=0)
        term_counts = dict(
            zip(
                self._terms,
                map(tuple, self._counts[:, fold_mask].sum(axis=1).tolist()),
                strict=True,
            )
        )
        top_child_counts: dict[str, tuple[int, int]] = {}
        for (text, is_stem), counts in term_counts.items():
            parent = text[:-1] if is_stem else text[: _STEM_LENGTHS[-1]]
            top_child_counts[parent] = max(
                top_child_counts.get(parent, counts), counts, key=lambda pair: pair[1]
            )

        terms, stem_edits = [], {}
        for (text, is_stem), counts in sorted(
            term_counts.items(), key=lambda item: (len(item[0][0]), not item[0][1])
        ):
            residual_counts = (
                np.subtract(counts, top_child_counts.get(text, 0))
                if is_stem
                else counts
            )
            lift, edits = _lift(*counts, *totals, errors=3), Term(text).allowed_edits
            is_covered = any(
                stem_edits.get(text[:size], -1) >= edits for size in _STEM_LENGTHS
            )
            if (
                not is_covered
                and min(lift, _lift(*residual_counts, *totals, errors=2)) >= _LEAST_LIFT
            ):
                terms.append(Term(text, min(1.0, math.log(lift, _FULL_LIFT)), is_stem))
                if is_stem:
                    stem_edits[text] = edits
        return terms


def _lift(
    n_clean: int, n_toxic: int, total_clean: int, total_toxic: int, errors: float
) -> float:
    """Estimate a term's toxic-to-clean frequency ratio using the Wilson lower bound with z-score ``errors``."""
    n, z_squared = n_clean + n_toxic, errors**2
    if not n_toxic:
        return 0.0
    lower_bound = (
        n_toxic
        + z_squared / 2
        - errors * math.sqrt(n_clean * n_toxic / n + z_squared / 4)
    ) / (n + z_squared)
    return lower_bound / (1 - lower_bound) * total_clean / total_toxic


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> list[float]:
    """Fit a logistic regression regularized towards ``PRIOR_WEIGHTS``, fixing any negative match weights at 0."""
    prior = np.array(list(PRIOR_WEIGHTS.values()))
    is_free = np.ones(len(PRIOR_WEIGHTS), bool)
    while True:
        weights = np.zeros(len(prior))
        weights[is_free] = _solve_newton(features[:, is_free], labels, prior[is_free])
        if (weights * _HIT_FEATURE_MASK).min() >= 0:
            return weights.tolist()
        is_free[(weights * _HIT_FEATURE_MASK).argmin()] = False


def _solve_newton(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Find the MAP weights under a unit-variance Gaussian centred on ``prior``, using damped Newton steps."""
    weights = prior

    def loss(trial_weights: np.ndarray) -> float:
        logits = features @ trial_weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + np.sum((trial_weights - prior) ** 2) / 2
        )

    while True:
        predicted = _sigmoid(features @ weights)
        hessian = features.T * (predicted * (1 - predicted)) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - predicted) + prior - weights
        )
        while np.abs(step).max() > 1e-6 and loss(weights + step) >= loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-6:
            return weights
        weights = weights + step
