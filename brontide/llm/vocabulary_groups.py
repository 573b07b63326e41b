"""Cluster documents with similar vocabulary, such as those in the same language.

Documents are represented by their distinct terms, concatenated into one flat array. A cluster
centre is a unit vector over the vocabulary.
"""

import numpy as np

from brontide.llm.batches import segment_ids, segment_sums

_MAX_GROUPS = 24
_ITERATIONS = 6
# Centres with a cosine similarity above this threshold are deduplicated.
_SIMILARITY_THRESHOLD = 0.8


def fit_centres(terms: np.ndarray, bounds: np.ndarray, vocab_size: int) -> np.ndarray:
    """Run spherical k-means on one or more documents, seeded with an evenly spaced sample."""
    doc_ids = segment_ids(bounds)
    n_docs = len(bounds) - 1
    seed_ids = np.unique(np.linspace(0, n_docs - 1, _MAX_GROUPS).astype(int))
    masks = [doc_ids == seed_id for seed_id in seed_ids]
    for _ in range(_ITERATIONS):
        centres = np.array(
            [np.bincount(terms[mask], minlength=vocab_size) for mask in masks]
        )
        centres = centres / np.linalg.norm(centres, axis=1, keepdims=True)
        centres = centres[
            ~np.tril(centres @ centres.T > _SIMILARITY_THRESHOLD, -1).any(axis=1)
        ]
        labels = nearest_centres(terms, bounds, centres)
        masks = [(labels == label)[doc_ids] for label in np.unique(labels)]
    return centres


def nearest_centres(
    terms: np.ndarray, bounds: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return the index of each document's nearest cluster centre."""
    return np.argmax(
        [segment_sums(centre.take(terms), bounds) for centre in centres], axis=0
    )
