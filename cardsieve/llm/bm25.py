"""BM25 over token ids: corpus statistics and a per-shard inverted index."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.tasks import Rows, map_to_columns

# Standard defaults for k1 and b.
BM25_K1 = 1.2
BM25_B = 0.75
# Terms in more than this fraction of a shard's documents use dense postings, with one value per document.
DENSE_TERM_FRACTION = 1 / 16


def term_frequencies(token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct terms of a non-empty document and their frequencies."""
    sorted_ids = np.sort(token_ids, kind="stable")
    is_boundary = np.ones(len(sorted_ids) + 1, bool)
    np.not_equal(sorted_ids[1:], sorted_ids[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    return sorted_ids[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


@dataclass(frozen=True)
class Statistics:
    """Corpus-level statistics for BM25 scoring. Memory use is proportional to the tokenizer's vocabulary size."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def gather(
        cls, encoded_df: DataFrame, vocabulary_size: int, id_dtype: np.dtype
    ) -> "Statistics":
        """Compute statistics over all stored documents from ``ids`` (token bytes) and ``doc_tokens`` (token count)."""

        def count_doc_freqs(rows: Rows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            doc_freqs = np.zeros(vocabulary_size, np.int64)
            for (token_bytes,) in rows:
                # NumPy increments a repeated index only once, so each term counts once per document.
                doc_freqs[np.frombuffer(token_bytes, id_dtype).astype(np.intp)] += 1
            yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

        num_docs, mean_length = encoded_df.agg(
            F.count("*"), F.avg("doc_tokens")
        ).first()
        partial_df = map_to_columns(
            encoded_df.select("ids"), count_doc_freqs, "term long, holders long"
        )
        terms, doc_freqs = (
            column.to_numpy()
            for column in partial_df.groupBy("term").sum("holders").toArrow().columns
        )
        idf = np.zeros(vocabulary_size)
        # Zero the IDF of terms that occur in only one document, since they cannot match a neighbour.
        idf[terms] = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)) * (
            doc_freqs > 1
        )
        return cls(idf, mean_length or 1.0)

    def weights(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a document's distinct terms and each term's BM25 score contribution when it is in the query."""
        terms, term_freqs = term_frequencies(token_ids)
        length_norm = BM25_K1 * (
            1 - BM25_B + BM25_B * len(token_ids) / self.mean_length
        )
        return terms, self.idf.take(terms) * (
            (BM25_K1 + 1) * term_freqs / (term_freqs + length_norm)
        )


class InvertedIndex:
    """Inverted index over a list of documents, each identified by its position in the list."""

    def __init__(self, documents: Sequence[np.ndarray], statistics: Statistics):
        self._terms, weights = zip(*map(statistics.weights, documents), strict=True)
        terms = np.concatenate(self._terms)
        weights = np.concatenate(weights).astype(np.float32)
        doc_indices = np.repeat(
            np.arange(len(documents)), [len(doc_terms) for doc_terms in self._terms]
        )
        doc_freqs = np.bincount(terms, minlength=len(statistics.idf))

        self._is_dense = doc_freqs > DENSE_TERM_FRACTION * len(documents)
        self._row = np.cumsum(self._is_dense) - 1
        self._dense = np.zeros((self._row[-1] + 1, len(documents)), np.float32)
        dense_mask = self._is_dense[terms]
        self._dense[self._row[terms[dense_mask]], doc_indices[dense_mask]] = weights[
            dense_mask
        ]

        sparse_order = np.flatnonzero(~dense_mask)[
            np.argsort(terms[~dense_mask], kind="stable")
        ]
        self._holders = doc_indices[sparse_order]
        self._weights = weights[sparse_order]
        self._sizes = np.where(self._is_dense, 0, doc_freqs)
        self._ends = np.cumsum(self._sizes)

    def scores(self, doc_index: int) -> np.ndarray:
        """Score every document, using the distinct terms of the document at ``doc_index`` as the query."""
        terms = self._terms[doc_index].astype(np.intp)
        sizes = self._sizes[terms]
        postings = np.repeat(self._ends[terms] - np.cumsum(sizes), sizes) + np.arange(
            sizes.sum()
        )
        sparse_scores = np.bincount(
            self._holders[postings], self._weights[postings], len(self._terms)
        )
        return sparse_scores + self._dense[self._row[terms[self._is_dense[terms]]]].sum(
            axis=0
        )
