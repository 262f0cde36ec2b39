"""Lexicon-based toxicity scoring with fuzzy matching and context rules.

The lexicon is learned from labelled documents in any language. Each term's weight is the
probability that one occurrence makes a text toxic. An occurrence is down-weighted if it is
misspelled, quoted or merely mentioned, and up-weighted if it is directed at the reader. A text's
score is based on the probability that any occurrence in its highest-scoring window of words is
toxic, so text length neither dilutes nor inflates the score.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm import shingles
from farelake.llm.batches import (
    Words,
    from_raw_bytes,
    sizes_to_offsets,
    concat_ranges,
    to_raw_bytes,
    releasing_memory,
    sanitize_text,
    text_slices,
)
from farelake.llm.lexicon import MAX_EDITS, LexiconMatcher
from farelake.operators.frames import literal_frame
from farelake.sources.scratch import temporary_snapshot

THRESHOLD = 0.5
# English insults that are assumed toxic unless the labels indicate otherwise.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "scumbag",
)

# Normalize leetspeak characters to letters and punctuation to spaces.
_LOOKALIKES, _LETTERS = b"013457$@", b"oieastsa"
_PUNCTUATION = b"!#%&'()+,-./:;<=>?[\\]^_`{|}~"
_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(_LOOKALIKES + _PUNCTUATION, _LETTERS + b" " * len(_PUNCTUATION)),
    "u1",
)
# Placeholder tokens for opening, closing and ambiguous quotation marks.
_OPENING, _CLOSING, _QUOTE = "(", ")", '"'

# Prior estimate of the number of toxic words in a vocabulary.
_EXPECTED_TERMS = 30
# Prior for seed terms: a pseudo-count of documents and the fraction of them that are toxic.
_SEED_DOCUMENTS, _SEED_PRECISION = 2, 0.95
_WEIGHT_RANGE = (0.05, 0.99)
_DECAY_PER_EDIT = 0.8
# Candidate decision thresholds, in percent. A single plain insult meets all of them.
_CANDIDATE_THRESHOLD_PERCENTS = range(50, 86)


@dataclass(frozen=True)
class ContextRules:
    """Rules for adjusting a term's weight based on the surrounding words.

    A term between opening and closing quotation marks at most ``quote_words`` apart has its weight
    scaled by ``quoted``; an unpaired mark, such as an inch sign, is ignored. Otherwise the preceding
    ``cue_words`` words are checked: the term counts twice after one of ``addresses``, or else is
    scaled by ``mentioned`` after one of ``mentions``. Occurrences accumulate within ``window`` words.
    """

    window: int = 200
    quote_words: int = 60
    quoted: float = 0.15
    cue_words: int = 3
    mentioned: float = 0.25
    mentions: tuple[str, ...] = (
        "called",
        "calling",
        "calls",
        "insult",
        "quote",
        "said",
        "slur",
        "term",
        "word",
    )
    addresses: tuple[str, ...] = ("you", "your", "yourself")


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, their ``weights`` by edit distance, and an allowlist of similar ``ordinary`` words.

    Scores are scaled so that a probability of ``decisive`` maps to ``THRESHOLD``.
    """

    terms: tuple[str, ...]
    weights: np.ndarray
    ordinary: frozenset[str]
    context: ContextRules = ContextRules()
    decisive: float = THRESHOLD

    def score(self, text: str | Column) -> Column:
        """Return the full text's toxicity score from 0 to 1. Null or empty text scores 0."""

        @F.arrow_udf("double")
        @releasing_memory
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = LexiconMatcher(self.terms)
            for texts in batches:
                scores = np.zeros(len(texts))
                for row_slice in text_slices(texts):
                    scores[row_slice] = self._scores(_words(texts[row_slice]), matcher)
                yield pa.array(scores)

        return toxicity(sanitize_text(text))

    def _scores(self, words: Words, matcher: LexiconMatcher) -> np.ndarray:
        term_ids, edits = matcher.match(words.distinct)
        is_match = (term_ids >= 0) & ~_word_membership_mask(words, self.ordinary)
        weights = np.zeros(len(is_match))
        weights[is_match] = self.weights[term_ids[is_match], edits[is_match]]

        positions = np.flatnonzero(is_match[words.codes])
        doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
        cue_positions = positions[:, None] - np.arange(1, self.context.cue_words + 1)
        in_same_doc = cue_positions >= words.offsets[doc_indices, None]
        is_addressed, is_mentioned = (
            (
                _word_membership_mask(words, cues)[
                    words.codes[np.maximum(cue_positions, 0)]
                ]
                & in_same_doc
            ).any(axis=1)
            for cues in (self.context.addresses, self.context.mentions)
        )
        weight = weights[words.codes[positions]]
        clean_probs = np.select(
            [
                _quoted_word_mask(words, self.context)[positions],
                is_addressed,
                is_mentioned,
            ],
            [
                1 - weight * self.context.quoted,
                (1 - weight) ** 2,
                1 - weight * self.context.mentioned,
            ],
            1 - weight,
        )

        # Fixed-point values (millionths) sum exactly, so a score does not depend on earlier texts in the batch.
        evidence = np.append(0, np.cumsum(np.rint(-1e6 * np.log(clean_probs))))
        window_ends = np.searchsorted(
            positions,
            np.minimum(positions + self.context.window, words.offsets[doc_indices + 1]),
        )
        max_evidence = np.zeros(len(words.offsets) - 1)
        np.maximum.at(max_evidence, doc_indices, evidence[window_ends] - evidence[:-1])
        return 1 - (1 - THRESHOLD) ** (
            max_evidence / (-1e6 * np.log(1 - self.decisive))
        )


def fit(
    documents_df: DataFrame,
    labels_df: DataFrame,
    *,
    max_examples: int = 50_000,
    max_terms: int = 2_000,
    seeds: Collection[str] = SEED_TERMS,
    context: ContextRules = ContextRules(),
) -> ToxicityModel:
    """Fit a model on documents (``doc_id``, ``text``) and labels (``doc_id``, ``toxic`` as 0 or 1).

    Trains on at most ``max_examples`` labelled documents, sampled by id hash, and keeps the
    ``max_terms`` highest-weighted terms, breaking ties lexicographically. Near-duplicates count
    once. Null labels and ids are ignored, and a document with conflicting labels is treated as
    toxic. With no labelled documents, the lexicon consists of the lowercase ``seeds``.
    """
    doc_labels_df = (
        labels_df.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sampled_labels_df = F.broadcast(
        doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    sample_df = documents_df.select("doc_id", sanitize_text("text").alias("text")).join(
        sampled_labels_df, "doc_id"
    )
    with (
        temporary_snapshot(
            sample_df.selectExpr("bigint(doc_id) AS doc", "text", "toxic")
        ) as examples_df,
        temporary_snapshot(
            _document_frequencies(_deduplicate_examples(examples_df), context)
        ) as counts_df,
    ):
        totals_df = counts_df.selectExpr(
            "sum(toxic)", "sum(clean)", "count_if(toxic + clean > 1)"
        )
        toxic, clean, num_repeated = totals_df.first()
        base_rate = ((toxic or 0) + 1) / ((toxic or 0) + (clean or 0) + 10)
        weights_df = _term_weights(
            counts_df,
            seeds,
            base_rate,
            _EXPECTED_TERMS / (num_repeated + _EXPECTED_TERMS),
        )
        weights = dict(
            weights_df.orderBy(F.desc("weight"), "word").limit(max_terms).collect()
        )
        return _calibrate_threshold(
            _fit_with_misspellings(weights, counts_df, base_rate, context), examples_df
        )


def score(
    documents_df: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if the score is at least 0.5) columns.

    Each row is scored independently on its full text, without a shuffle. Duplicate rows get the
    same score, null or empty text scores 0, and nulls in other columns have no effect.
    """
    scored_df = documents_df.withColumn("score", model.score(text_col))
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, *, text_col: str = "text"
) -> DataFrame:
    """Filter out the rows that :func:`score` predicts to be toxic, leaving the rest unchanged."""
    return documents_df.filter(model.score(text_col) < THRESHOLD)


def _words(texts: pa.Array) -> Words:
    """Tokenize into lowercase words, dropping punctuation but keeping quotation marks as separate tokens."""
    texts = pc.replace_substring_regex(texts, '["“”„«»]', f" {_QUOTE} ")
    offsets, data = to_raw_bytes(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
    )
    normalized = _NORMALIZATION_TABLE[data]
    quote_positions = np.flatnonzero(data == ord(_QUOTE))
    normalized[quote_positions] = _classify_quote_marks(quote_positions, offsets, data)
    cased = Words.between_spaces(
        from_raw_bytes(offsets, normalized).view(pa.large_string())
    )
    lowercased = _collapse_repeated_letters(
        pc.utf8_lower(pc.ascii_trim(cased.distinct, "*"))
    ).dictionary_encode()
    return Words(
        cased.offsets, lowercased.indices.to_numpy()[cased.codes], lowercased.dictionary
    )


def _classify_quote_marks(
    positions: np.ndarray, offsets: np.ndarray, data: np.ndarray
) -> np.ndarray:
    """Classify quotation marks as opening, closing or ambiguous by their neighbours before space padding."""
    end_indices = np.searchsorted(offsets, positions, "right")
    space = ord(" ")
    prev_byte = np.where(
        positions - 2 >= offsets[end_indices - 1],
        data.take(positions - 2, mode="clip"),
        space,
    )
    next_byte = np.where(
        positions + 2 < offsets[end_indices],
        data.take(positions + 2, mode="clip"),
        space,
    )
    word_before = _NORMALIZATION_TABLE[prev_byte] > space
    word_after = _NORMALIZATION_TABLE[next_byte] > space
    conditions = [word_after & ~word_before, (prev_byte > space) & ~word_after]
    return np.select(conditions, [ord(_OPENING), ord(_CLOSING)], ord(_QUOTE))


def _collapse_repeated_letters(words: pa.Array) -> pa.Array:
    """Truncate runs of the same letter (a-z) to two, so that elongating a letter counts as one edit."""
    offsets, data = to_raw_bytes(words)
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = (
        (data[1:] == data[:-1]) & (data[1:] >= ord("a")) & (data[1:] <= ord("z"))
    )
    is_repeat[offsets] = False
    keep_mask = ~(is_repeat & np.roll(is_repeat, 1))[:-1]
    return from_raw_bytes(sizes_to_offsets(keep_mask)[offsets], data[keep_mask]).view(
        pa.large_string()
    )


def _word_membership_mask(words: Words, vocabulary: Collection[str]) -> np.ndarray:
    value_set = pa.array(list(vocabulary), words.distinct.type)
    return pc.is_in(words.distinct, value_set).to_numpy(zero_copy_only=False)


def _quoted_word_mask(words: Words, context: ContextRules) -> np.ndarray:
    """Return a mask of the words between paired quotation marks at most ``context.quote_words`` apart."""
    positions = np.flatnonzero(
        _word_membership_mask(words, [_OPENING, _CLOSING, _QUOTE])[words.codes]
    )
    end_indices = np.searchsorted(words.offsets, positions, "right")
    can_open, can_close = (
        ~_word_membership_mask(words, [opposite])[words.codes[positions]]
        for opposite in (_CLOSING, _OPENING)
    )
    can_pair = (
        can_open[:-1]
        & can_close[1:]
        & (np.diff(end_indices) == 0)
        & (np.diff(positions) <= context.quote_words)
    )
    # Each mark belongs to at most one pair, so consecutive candidate spans alternate between quoted and unquoted.
    span_indices = np.arange(len(can_pair))
    is_paired = (
        span_indices - np.maximum.accumulate(np.where(can_pair, -1, span_indices))
    ) % 2 == 1
    is_quoted = np.zeros(len(words.codes), bool)
    is_quoted[
        concat_ranges(positions[:-1][is_paired], np.diff(positions)[is_paired])
    ] = True
    return is_quoted


def _deduplicate_examples(examples_df: DataFrame, num_hashes: int = 4) -> DataFrame:
    """Drop near-duplicates, keeping the examples that have the lowest id in all their MinHash buckets.

    Duplicates of a toxic text would otherwise make all of its words look toxic.
    """
    signatures_df = shingles.minhash_signatures(
        examples_df.select("doc", "text"), 5, num_hashes, 1
    )
    buckets = signatures_df.select("doc", F.explode("halves").alias("half")).groupBy(
        "half"
    )
    min_docs_df = buckets.agg(F.min("doc").alias("doc"))
    canonical_df = (
        min_docs_df.groupBy("doc").count().filter(F.col("count") == num_hashes)
    )
    return examples_df.join(F.broadcast(canonical_df), "doc", "left_semi")


def _document_frequencies(examples_df: DataFrame, context: ContextRules) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word`` outside quotations."""

    @releasing_memory
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                words = _words(batch["text"][row_slice])
                vocab_size = len(words.distinct)
                doc_word_keys = np.sort(
                    (words.owners() * vocab_size + words.codes)[
                        ~_quoted_word_mask(words, context)
                    ]
                )
                doc_indices, codes = np.divmod(
                    doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0],
                    max(vocab_size, 1),
                )
                is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[
                    doc_indices
                ]
                toxic, clean = (
                    np.bincount(codes[mask], minlength=vocab_size)
                    for mask in (is_toxic, ~is_toxic)
                )
                yield pa.record_batch(
                    {
                        "word": words.distinct.cast(pa.string()),
                        "toxic": toxic,
                        "clean": clean,
                    }
                )

    counts_df = examples_df.select("text", "toxic").mapInArrow(
        count_documents, "word string, toxic long, clean long"
    )
    by_word = counts_df.filter(F.col("word").rlike(r"\p{L}")).groupBy("word")
    return by_word.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _term_weights(
    counts_df: DataFrame, seeds: Collection[str], base_rate: float, prior_odds: float
) -> DataFrame:
    """Compute each term's ``weight``: its squared excess toxic rate times the confidence that it is not noise."""
    toxic = F.col("toxic")
    clean = F.col("clean")
    is_seed = F.col("word").isin(*seeds)
    seeds_df = literal_frame(
        counts_df.sparkSession, [(seed,) for seed in set(seeds)], "word string"
    )
    candidates_df = (
        counts_df.filter((toxic > clean) | is_seed)
        .join(seeds_df, "word", "full")
        .fillna(0)
    )

    seed_rate = (toxic + _SEED_DOCUMENTS * _SEED_PRECISION) / (
        toxic + clean + _SEED_DOCUMENTS
    )
    toxic_rate = F.when(is_seed, seed_rate).otherwise(
        (toxic + base_rate) / (toxic + clean + 1)
    )
    log_likelihood_ratio = toxic * F.ln(toxic_rate / base_rate) + clean * F.ln(
        (1 - toxic_rate) / (1 - base_rate)
    )
    posterior = 1 / (1 + F.exp(-log_likelihood_ratio) / prior_odds)
    confidence = F.when(is_seed, 1.0).when(
        (toxic > 1) & (toxic_rate > base_rate), posterior
    )

    # Squaring prevents a word that is equally common in clean and toxic texts from deciding a score alone.
    neutral_rate = min(base_rate, THRESHOLD)
    weight = (
        confidence
        * F.greatest((toxic_rate - neutral_rate) / (1 - neutral_rate), F.lit(0.0)) ** 2
    )
    min_weight, max_weight = _WEIGHT_RANGE
    return candidates_df.filter(weight >= min_weight).select(
        "word", F.least(weight, F.lit(max_weight)).alias("weight")
    )


def _fit_with_misspellings(
    weights: dict[str, float],
    counts_df: DataFrame,
    base_rate: float,
    context: ContextRules,
) -> ToxicityModel:
    """Build a model from the term weights and the label counts of each term's fuzzy matches.

    Fuzzy matches that occur at least as often in clean examples as in toxic ones are allowlisted.
    Those seen only once estimate the toxicity of unseen matches, which tend to be misspellings for
    some terms and unrelated rare words for others.
    """
    terms = tuple(weights)

    @releasing_memory
    def find_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(terms)
        for batch in batches:
            term_ids, edits = matcher.match(batch["word"])
            matched = batch.append_column("term", pa.array(term_ids)).append_column(
                "edits", pa.array(edits)
            )
            yield matched.filter(edits > 0)

    schema = "word string, toxic long, clean long, term long, edits long"
    fuzzy_matches = counts_df.mapInArrow(find_fuzzy_matches, schema).collect()
    toxic_counts, total_counts = np.ones((2, len(terms), MAX_EDITS + 1))
    for row in fuzzy_matches:
        if row.toxic + row.clean == 1:
            toxic_counts[row.term, row.edits] += row.toxic
            total_counts[row.term, row.edits] += 1
    excess_rate = np.maximum(
        (toxic_counts / total_counts - base_rate) / (1 - base_rate), 0
    )
    confidence = excess_rate * _DECAY_PER_EDIT ** np.arange(MAX_EDITS + 1)
    allowlist = frozenset(
        row.word for row in fuzzy_matches if row.clean >= max(row.toxic, 1)
    )
    return ToxicityModel(
        terms,
        np.array(list(weights.values()))[:, None] * confidence,
        allowlist,
        context,
    )


def _calibrate_threshold(model: ToxicityModel, examples_df: DataFrame) -> ToxicityModel:
    """Return the model with the lowest decision threshold that minimizes misclassified examples."""
    percent = F.floor(100 * model.score("text")).alias("percent")
    histogram = (
        examples_df.select("toxic", percent)
        .groupBy("toxic", "percent")
        .count()
        .collect()
    )

    def count_errors(threshold: int) -> int:
        return sum(
            count
            for toxic, percent, count in histogram
            if toxic != (percent >= threshold)
        )

    return replace(
        model, decisive=min(_CANDIDATE_THRESHOLD_PERCENTS, key=count_errors) / 100
    )
