"""Exact token counts without tokenizing the whole corpus.

Tokens never span the space after a word, so a text can be split there into pre-tokens that are
counted independently. Each distinct pre-token is tokenized once. A document's count is the sum of
frequency times token count over its pre-tokens, and no token ids are stored.

The join between documents and vocabulary is split by frequency. The most frequent pre-tokens, up
to a fixed byte budget, are broadcast for a map-side join. Only the rare ones are shuffled.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.documents import store, text_bytes
from cardsieve.llm.tasks import Rows, map_rows, map_to_columns
from cardsieve.llm.tokenizing import TokenizerFile
from cardsieve.operators.skew import skew_aware_shuffle_join

# Marks the start of a text, because tokenizers treat the first word differently. Later pre-tokens begin with a space.
TEXT_PREFIX = "\n"
# A pre-token extends to the next space not preceded by whitespace or the sentencepiece whitespace marker.
PRE_TOKEN_PATTERN = re.compile(r"(?s).[^ ]*+(?:(?<=[\s▁]) [^ ]*+)*+")
# Dummy word prepended to non-initial pre-tokens for encoding. Its own token count is then subtracted.
PRE_TOKEN_PREFIX = "a"

COMMON_VOCAB_BYTES = 48 * 1024**2
ENTRY_BYTES = 90
COUNTER_MAX_ENTRIES = 500_000
COUNTER_MAX_TEXT_BYTES = 64 * 1024**2
PRE_TOKEN_BATCH_SIZE = 4096


def pre_tokenize(text: bytes) -> list[str]:
    """Split a UTF-8 text into pre-tokens, preserving order."""
    return PRE_TOKEN_PATTERN.findall(TEXT_PREFIX + text.decode(errors="replace"))


def _require_word_boundaries(tokenizer: TokenizerFile) -> None:
    backend = tokenizer.load()
    pieces = (
        map(backend.id_to_piece, range(len(backend)))
        if tokenizer.is_sentencepiece
        else backend.get_vocab()
    )
    if spanning := next(
        (piece for piece in pieces if re.search(r"[^\s▁][ ▁]|[A-Za-z]Ġ", piece)), None
    ):
        raise ValueError(
            f"{tokenizer.name} has pieces that span words, such as {spanning!r}"
        )


def piece_counts(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and token count (``pieces``)."""
    _require_word_boundaries(tokenizer)

    def count_pre_tokens(rows: Rows) -> Iterator[tuple[list, list]]:
        counts, bytes_read = Counter(), 0
        for (text,) in rows:
            counts.update(pre_tokenize(text))
            bytes_read += len(text)
            if len(counts) > COUNTER_MAX_ENTRIES or bytes_read > COUNTER_MAX_TEXT_BYTES:
                yield list(counts), list(counts.values())
                counts, bytes_read = Counter(), 0
        yield list(counts), list(counts.values())

    def count_pieces(rows: Rows) -> Iterator[tuple]:
        encode = tokenizer.encoder()
        n_prefix_pieces = len(encode([PRE_TOKEN_PREFIX])[0])
        for batch in batched(rows, PRE_TOKEN_BATCH_SIZE):
            pre_tokens, occurrences = zip(*batch, strict=True)
            encoded = encode(
                [
                    word[1:] if word[0] == TEXT_PREFIX else PRE_TOKEN_PREFIX + word
                    for word in pre_tokens
                ]
            )
            pairs = zip(pre_tokens, encoded, strict=True)
            yield pre_tokens, occurrences, [
                len(ids) - n_prefix_pieces * (word[0] != TEXT_PREFIX)
                for word, ids in pairs
            ]

    partial_counts = map_to_columns(
        docs.select(text_bytes()),
        count_pre_tokens,
        "pre_token string, occurrences long",
    )
    total_counts = partial_counts.groupBy("pre_token").agg(F.sum("occurrences"))
    return map_to_columns(
        total_counts, count_pieces, "pre_token string, occurrences long, pieces long"
    )


def _select_most_frequent(vocabulary: DataFrame, budget_bytes: int) -> dict[str, int]:
    """Map the most frequent pre-tokens that fit within ``budget_bytes`` to their token counts."""
    frequency_bucket = F.floor(8 * F.log2("occurrences"))
    bucket_sizes = vocabulary.groupBy(frequency_bucket).agg(
        F.sum(F.octet_length("pre_token") + ENTRY_BYTES)
    )
    for bucket, size in sorted(bucket_sizes.collect(), reverse=True):
        budget_bytes -= size
        if budget_bytes < 0:
            vocabulary = vocabulary.filter(frequency_bucket > bucket)
            break
    common_vocab = vocabulary.select("pre_token", "pieces").toArrow()
    return dict(zip(*common_vocab.to_pydict().values(), strict=True))


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, common_bytes: int = COMMON_VOCAB_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each input row, without adding special tokens.

    Null text is treated as empty. Rows are counted independently, even if their ids are null or
    duplicated. ``common_bytes`` limits the broadcast size and does not affect the result.
    """
    vocabulary = store(piece_counts(docs, tokenizer), "piece-counts")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        _select_most_frequent(vocabulary, common_bytes)
    )

    def count_common_tokens(rows: Rows) -> Rows:
        get_piece_count = broadcast_vocab.value.get
        for doc_id, text in rows:
            token_count = 0
            rare_pre_tokens = []
            frequencies = []
            for word, frequency in Counter(pre_tokenize(text)).items():
                if (n_pieces := get_piece_count(word)) is None:
                    rare_pre_tokens.append(word)
                    frequencies.append(frequency)
                else:
                    token_count += frequency * n_pieces
            yield doc_id, len(text), token_count, rare_pre_tokens, frequencies

    schema = "doc_id long, n_bytes long, common_tokens long, pre_token array<string>, frequency array<int>"
    partial_counts = map_rows(
        docs.select("doc_id", text_bytes()), count_common_tokens, schema
    )
    # Materialize the row ids before using them, so that they can't change when a task is retried.
    with_row_ids = store(
        partial_counts.withColumn("row", F.monotonically_increasing_id()),
        "pre-token-frequencies",
    )

    rare_pre_tokens = with_row_ids.select(
        "row", F.inline(F.arrays_zip("pre_token", "frequency"))
    )
    joined = skew_aware_shuffle_join(
        rare_pre_tokens, vocabulary.drop("occurrences"), "pre_token", salt="row"
    )
    rare_counts = joined.groupBy("row").agg(
        F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens")
    )
    n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return with_row_ids.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )
