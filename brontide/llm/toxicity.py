"""Score documents for toxicity after deobfuscating their text.

A single insult makes a text toxic regardless of its length, so the score is a noisy-OR: each *cue*
(binary feature) in the deobfuscated text has an independent probability of making it toxic. A
*form* is a word or a stem and yields two cues: it matches at least one word of the text, and it
matches at least two distinct words. Cues and their probabilities are learned from labelled
documents; there is no built-in word list.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from brontide.intermediates import broadcast_if_small
from brontide.llm.batches import (
    ASCII_SEPARATORS,
    Texts,
    distinct_pairs,
    run_start_mask,
    to_list_array,
    apply_text_udf,
    segment_ids,
    iter_slices,
)
from brontide.llm.deobfuscation import fit_character_model, restore_texts, restored_text
from brontide.llm.frames import working_tables

TOXICITY_THRESHOLD = 0.5
STEM_LENGTHS = (3, 4, 5, 7)
# Minimum log-likelihood ratio (natural log) for a cue to be selected.
MIN_EVIDENCE = 6.0

_QUOTES_AND_DASHES = "‘’‚“”„«»‹›¡¿…–—"
_EM_ITERATIONS = 30


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation and the cue probabilities of each selected form."""

    characters: np.ndarray
    cues: dict[str, list[float]]
    chance_without_cue: float

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic."""
        return apply_text_udf(self._score_texts, text, "double")

    def _score_texts(self, strings: pa.Array) -> pa.Array:
        vocabulary = pa.array(list(self.cues), pa.large_string())
        _, text_ids, cue_ids = find_cues(
            restore_texts(strings, self.characters), vocabulary
        )
        log_clean_probs = np.log1p(-np.ravel(list(self.cues.values())))
        clean_probs = np.exp(
            np.bincount(text_ids, log_clean_probs[cue_ids], len(strings))
        )
        return pa.array(1 - (1 - self.chance_without_cue) * clean_probs)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> ToxicityModel:
    """Fit the character model on all ``documents`` and the classifier on ``labels``.

    ``labels`` has the columns ``doc_id`` and ``toxic``. The classifier is fitted on at most
    ``max_examples`` labelled documents, sampled by a hash of the ID, and selects from all their
    forms. Examples are deduplicated by text and label. Label rows containing a null are ignored,
    and an ID with conflicting labels counts as toxic. Without toxic examples the model rejects
    nothing.
    """
    char_model = fit_character_model(documents)
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic").cast("int") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with working_tables() as store:
        labelled = documents.select("doc_id", "text").join(
            broadcast_if_small(sampled_labels, max_examples), "doc_id"
        )
        restored = restored_text(col("text"), char_model)
        examples = store(labelled.select("toxic", restored.alias("text")).distinct())
        candidates = _candidate_forms(examples)
        sample = (
            examples.select(
                "toxic",
                xxhash64("text").alias("ticket"),
                _candidate_indices(candidates),
            )
            .orderBy("ticket", "toxic")
            .limit(max_examples)
            .toArrow()
        )
    is_toxic = sample["toxic"].to_numpy()
    cue_lists = sample["places"].combine_chunks()
    text_ids = pc.list_parent_indices(cue_lists).to_numpy()
    cue_ids = cue_lists.flatten().to_numpy()
    prefixes = pc.utf8_slice_codeunits(
        candidates, 0, min(STEM_LENGTHS)
    ).dictionary_encode()
    selected = _select_cues(
        is_toxic, text_ids, cue_ids, np.repeat(prefixes.indices.to_numpy(), 2)
    )
    mask = np.isin(cue_ids, selected)
    probs, leak = _fit_noisy_or(
        is_toxic, text_ids[mask], np.searchsorted(selected, cue_ids[mask])
    )
    cues: dict[str, list[float]] = {}
    for cue_id, prob in zip(selected.tolist(), probs.tolist()):
        cues.setdefault(candidates[cue_id // 2].as_py(), [0.0, 0.0])[cue_id % 2] = prob
    return ToxicityModel(char_model, cues, leak)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    The score depends only on the row's full ``text``, so identical texts get the same score. A null
    or empty text is scored as a text without cues.
    """
    scored = documents.withColumn("score", model.score(col("text")))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving the rest unchanged."""
    return documents.filter(model.score(col("text")) < TOXICITY_THRESHOLD)


def find_cues(
    strings: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the forms and the cue matches, as parallel arrays of text and cue indices.

    If ``vocabulary`` is given, only its forms are matched. Form ``i`` has the cues ``2i`` and
    ``2i + 1``. Whole words have a trailing space to distinguish them from identically spelled stems.
    """
    words = Texts.of(strings).lower().words(ASCII_SEPARATORS)
    tokens, token_ids = words.numbered()
    trimmed = pc.utf8_trim(
        pc.utf8_lower(tokens), _QUOTES_AND_DASHES
    ).dictionary_encode()
    empty = pa.scalar("", tokens.type)
    space = pa.scalar(" ", tokens.type)
    terms = pc.binary_join_element_wise(trimmed.dictionary, empty, space)
    stems = [pc.utf8_slice_codeunits(terms, 0, length) for length in STEM_LENGTHS]
    all_forms = pa.concat_arrays([terms, *stems])
    forms = all_forms.unique() if vocabulary is None else vocabulary
    lookup = pc.index_in(all_forms, forms).fill_null(-1).to_numpy()
    lookup = lookup.reshape(1 + len(stems), len(terms))
    term_ids = trimmed.indices.to_numpy()[token_ids]

    has_form = (lookup >= 0).any(axis=0)[term_ids]
    text_ids, term_ids = distinct_pairs(
        segment_ids(words.bounds)[has_form], term_ids[has_form]
    )
    form_ids = lookup[:, term_ids]
    packed_pairs = np.sort((text_ids << 32 | 2 * form_ids)[form_ids >= 0])
    packed_pairs[~run_start_mask(packed_pairs)] += 1
    packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
    return forms, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the toxic and clean examples that contain each cue."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            forms, text_ids, cue_ids = find_cues(batch["text"][row_slice])
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[
                text_ids
            ]
            counts = np.bincount(cue_ids)
            present = np.flatnonzero(counts)
            n_toxic = np.bincount(cue_ids[is_toxic], minlength=len(counts))[present]
            cues = {
                "form": forms.take(present // 2).cast(pa.string()),
                "twice": present % 2 == 1,
            }
            yield pa.record_batch(
                cues | {"toxic": n_toxic, "clean": counts[present] - n_toxic}
            )


def _candidate_forms(examples: DataFrame) -> pa.Array:
    """Return every form with an eligible cue, breaking ties in favour of the longer, safer form.

    A cue needs at least two toxic examples and a probability of at least 0.5. Cues with more clean
    than toxic examples can never qualify, because selection only lowers toxic examples' weights.
    """
    candidates = (
        examples.mapInArrow(
            _count_examples, "form string, twice boolean, toxic long, clean long"
        )
        .groupBy("form", "twice")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic >= 2 AND toxic >= clean")
        .groupBy("form")
        .agg(F.max(col("toxic") - 2 * col("clean")).alias("lead"))
        .withColumn("length", F.length("form"))
        .toArrow()
        .sort_by(
            [("lead", "descending"), ("length", "descending"), ("form", "ascending")]
        )
    )
    return candidates["form"].cast(pa.large_string()).combine_chunks()


def _candidate_indices(candidates: pa.Array) -> Column:
    def extract_cue_ids(strings: pa.Array) -> pa.Array:
        _, text_ids, cue_ids = find_cues(strings, candidates)
        return to_list_array(
            cue_ids.astype(np.int32),
            np.searchsorted(text_ids, np.arange(len(strings) + 1)),
        )

    return apply_text_udf(extract_cue_ids, col("text"), "array<int>").alias("places")


def _select_cues(
    is_toxic: np.ndarray,
    text_ids: np.ndarray,
    cue_ids: np.ndarray,
    prefix_ids: np.ndarray,
) -> np.ndarray:
    """Select cues by greedy weighted covering.

    Each round picks the cue with the highest log-likelihood ratio and halves the weight of the
    toxic examples it covers. This attributes a heavily duplicated toxic text to its insults rather
    than its other words. An example counts towards only one of the cues that share a prefix.
    """
    selected, weights = [], np.ones(len(is_toxic))
    while len(cue_ids):
        base_rate = (weights[is_toxic].sum() + 0.5) / (weights.sum() + 1)
        support = np.bincount(cue_ids, weights[text_ids])
        hits = np.bincount(cue_ids, (weights * is_toxic)[text_ids])
        probs = (hits + base_rate) / (support + 1)
        evidence = hits * np.log(probs / base_rate)
        evidence += (support - hits) * np.log((1 - probs) / (1 - base_rate))
        evidence[(hits < 2) | (probs < TOXICITY_THRESHOLD)] = 0
        best_cue = evidence.argmax()
        if evidence[best_cue] < MIN_EVIDENCE:
            break
        selected.append(best_cue)
        covered = (
            np.bincount(text_ids[cue_ids == best_cue], minlength=len(is_toxic)) > 0
        )
        weights[covered & is_toxic] /= 2
        redundant = covered[text_ids] & (prefix_ids[cue_ids] == prefix_ids[best_cue])
        text_ids = text_ids[~redundant]
        cue_ids = cue_ids[~redundant]
    return np.sort(np.array(selected, np.int64))


def _fit_noisy_or(
    is_toxic: np.ndarray, text_ids: np.ndarray, cue_ids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate the cue probabilities and the leak probability by expectation maximisation."""
    counts = np.bincount(cue_ids)
    probs, leak = np.full(len(counts), 0.9), 0.01
    for _ in range(_EM_ITERATIONS):
        clean_probs = (1 - leak) * np.exp(
            np.bincount(text_ids, np.log1p(-probs)[cue_ids], len(is_toxic))
        )
        posterior_scale = is_toxic / (1 - clean_probs)
        probs = (probs * np.bincount(cue_ids, posterior_scale[text_ids]) + 0.5) / (
            counts + 1
        )
        leak = (leak * posterior_scale.sum() + 0.5) / (len(is_toxic) + 2)
    return probs, float(leak)
