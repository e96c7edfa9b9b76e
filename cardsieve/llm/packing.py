"""Pack related documents into training sequences using lexical retrieval.

Each sequence starts with a seed document and is filled with the seed's unused neighbours in
descending BM25 score order. A document that overflows is split, and its remainder seeds the next
sequence, so only the last sequence of a shard needs padding.

The index is sharded, and each task holds one bounded-size shard at a time. Scoring uses corpus-wide
statistics. Documents are ordered by their highest-weighted term before sharding, which colocates
documents on the same topic. Each document belongs to exactly one shard and retrieves neighbours only
from that shard, so shards can be packed in parallel without reusing a document. If the documents
with the same top term do not fit in one shard, they are spread across several.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from cardsieve.llm.bm25 import InvertedIndex, Statistics
from cardsieve.llm.documents import store, text_bytes
from cardsieve.llm.tasks import (
    Rows,
    chunk_by_size,
    map_groups,
    map_rows,
    chunk_text_rows,
)
from cardsieve.llm.tokenizing import PackedEncoder, TokenizerFile

SEQUENCE_TOKENS = 4096
SHARD_TOKENS = 2**21
# Fixed per-document overhead in tokens, which caps the number of tiny documents in a shard.
DOCUMENT_TOKENS = 64
SEQUENCES_PER_SHARD = 2**32
ENCODE_BATCH_BYTES = 40 * 1024**2

ID_DTYPE = np.dtype("<u4")
PIECES_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, score double, ids binary
"""


def _encode_documents(
    docs: DataFrame, tokenizer: TokenizerFile, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    eos_bytes = np.array(eos_id, id_dtype).tobytes()

    def encode(rows: Rows) -> Rows:
        encoder = PackedEncoder(tokenizer, id_dtype)
        for doc_ids, texts in chunk_text_rows(rows, ENCODE_BATCH_BYTES):
            for doc_id, ids in zip(doc_ids, encoder(texts), strict=True):
                yield doc_id, len(ids) // id_dtype.itemsize + 1, ids + eos_bytes

    schema = "doc_id long, doc_tokens long, ids binary"
    return store(map_rows(docs.select("doc_id", text_bytes()), encode, schema), "ids")


def _with_shards(
    encoded: DataFrame, statistics: Statistics, id_dtype: np.dtype, shard_tokens: int
) -> DataFrame:
    """Assign shards by giving each top term a range sized to its documents, then hashing them into that range."""

    def get_top_term(ids: bytes) -> int:
        terms, weights = statistics.weights(np.frombuffer(ids, id_dtype))
        return int(terms[weights.argmax()])

    def compute_doc_sizes(rows: Rows) -> Rows:
        return (
            (get_top_term(ids), doc_tokens + DOCUMENT_TOKENS)
            for _, doc_tokens, ids in rows
        )

    # Safe to collect: there is at most one row per vocabulary ID.
    term_totals = (
        map_rows(encoded, compute_doc_sizes, "term long, room long")
        .groupBy("term")
        .sum("room")
        .toArrow()
    )
    range_sizes = np.zeros(len(statistics.idf), np.int64)
    range_sizes[term_totals[0].to_numpy()] = term_totals[1].to_numpy()
    range_starts = np.cumsum(range_sizes) - range_sizes

    def assign_shard_ids(rows: Rows) -> Rows:
        for doc_id, _, ids in rows:
            term = get_top_term(ids)
            doc_hash = xxh3_64_intdigest(ids, (doc_id or 0) % 2**64)
            yield (
                int(range_starts[term]) + doc_hash % int(range_sizes[term])
            ) // shard_tokens, doc_id, ids

    return map_rows(encoded, assign_shard_ids, "shard long, doc_id long, ids binary")


def _order_by_retrieval(
    documents: Sequence[np.ndarray],
    statistics: Statistics,
    packed_tokens: int,
    sequence_tokens: int,
) -> Iterator[tuple[int, float | None]]:
    """Yield (document index, score against its seed) in packing order, starting after ``packed_tokens`` tokens."""
    index = InvertedIndex(documents, statistics)
    is_used = np.zeros(len(documents), bool)
    doc_idx, scores = 0, None
    for _ in documents:
        yield doc_idx, None if scores is None else float(scores[doc_idx])
        is_used[doc_idx] = True
        offset = packed_tokens % sequence_tokens
        packed_tokens = offset + len(documents[doc_idx])
        if scores is None or offset == 0 or packed_tokens > sequence_tokens:
            scores = np.where(is_used, -1, index.scores(doc_idx))
        scores[doc_idx] = -1
        doc_idx = int(scores.argmax())


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece. Each token is in exactly one piece.

    A document is encoded as its token IDs followed by ``eos_id``, ``doc_tokens`` in total. A piece has
    ``length`` tokens beginning at ``start``, and is placed at ``offset`` in its sequence. ``ids`` stores
    them as little-endian 32-bit integers, and ``score`` is the document's retrieval score.

    Null text is treated as empty. All rows are packed, including those with null or duplicate IDs.
    Ties are broken by the smaller ID, and the result is independent of row order and partitioning.
    """
    if min(sequence_tokens, shard_tokens) < 1 or eos_id < 0:
        raise ValueError(
            "Sequences and shards must hold a token, and ids are not negative"
        )
    vocabulary_size = max(tokenizer.vocabulary_size(), eos_id + 1)
    id_dtype = np.min_scalar_type(vocabulary_size - 1)
    encoded = _encode_documents(docs, tokenizer, eos_id, id_dtype)
    statistics = Statistics.gather(encoded, vocabulary_size, id_dtype)

    def get_doc_size(row: tuple[int, bytes]) -> int:
        return len(row[1]) // id_dtype.itemsize + DOCUMENT_TOKENS

    def pack_shard(shard: int, rows: Rows) -> Rows:
        packed_tokens = 0
        # Only rows with identical ID and text can overflow a shard. These are indexed one chunk at a time.
        for chunk in chunk_by_size(rows, get_doc_size, 2 * shard_tokens):
            documents = [np.frombuffer(ids, id_dtype) for _, ids in chunk]
            for doc_idx, score in _order_by_retrieval(
                documents, statistics, packed_tokens, sequence_tokens
            ):
                ids, start = documents[doc_idx].astype(ID_DTYPE), 0
                while start < len(ids):
                    sequence_idx, offset = divmod(packed_tokens, sequence_tokens)
                    piece = ids[start : start + sequence_tokens - offset]
                    position = shard * SEQUENCES_PER_SHARD + sequence_idx, offset
                    yield chunk[doc_idx][0], start, len(piece), len(
                        ids
                    ), *position, score, piece.tobytes()
                    start = start + len(piece)
                    packed_tokens = packed_tokens + len(piece)

    sharded = _with_shards(encoded, statistics, id_dtype, shard_tokens)
    return map_groups(sharded, ["shard"], ["doc_id", "ids"], pack_shard, PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with unpadded ``input_ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""

    def concat_pieces(sequence_id: int, rows: Rows) -> Rows:
        _, doc_ids, lengths, ids = zip(*rows, strict=True)
        yield sequence_id, np.frombuffer(b"".join(ids), ID_DTYPE).astype(
            np.int32
        ), doc_ids, lengths

    schema = "sequence_id long, input_ids array<int>, doc_ids array<long>, lengths array<long>"
    projected = pieces.select("sequence_id", "offset", "doc_id", "length", "ids")
    return map_groups(projected, ["sequence_id"], ["offset"], concat_pieces, schema)
