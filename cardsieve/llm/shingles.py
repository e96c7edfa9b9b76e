"""Word shingles as 64-bit hashes, for use inside tasks."""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, FIRST_MIXER, SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit numbers."""
    values = (values ^ (values >> 30)) * FIRST_MIXER
    values = (values ^ (values >> 27)) * SECOND_MIXER
    return values ^ (values >> 31)


def generate_hash_coefficients(count: int, seed: int) -> np.ndarray:
    """Arbitrary 64-bit numbers that are the same on every machine."""
    return np.array(
        [xxh3_64_intdigest(str(number), seed) for number in range(count)], np.uint64
    )


def _hash_words_flat(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, Iterator[tuple[int, int]]]:
    """The hashes of the words of all the texts together, and where each text's begin and end among them."""
    joined = b" ".join([b"", *texts, b" " * 8]).lower()
    codes = np.frombuffer(joined, np.uint8)
    is_blank = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    edges = np.flatnonzero(is_blank[1:] != is_blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts

    # Nearly every word is told by its length and its first and last eight bytes, which are read as numbers.
    eights = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = mix64(
        (eights[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )
    longer = np.flatnonzero(lengths > 8)
    hashes[longer] = mix64(hashes[longer] ^ eights[ends[longer] - 8])
    longest = longer[lengths[longer] > 16]
    spans = zip(starts[longest].tolist(), ends[longest].tolist(), strict=True)
    hashes[longest] = np.array(
        [xxh3_64_intdigest(joined[start:end]) for start, end in spans], np.uint64
    )

    offsets = list(accumulate((len(text) + 1 for text in texts), initial=0))
    return hashes, pairwise(np.searchsorted(starts, offsets).tolist())


def word_hashes(texts: Sequence[bytes]) -> list[np.ndarray]:
    """For each UTF-8 text, one hash per word between ASCII white space, with A to Z in lower case."""
    hashes, bounds = _hash_words_flat(texts)
    return [hashes[start:end] for start, end in bounds]


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` hashed words, in order."""
    count = max(len(words) - width + 1, 0)
    hashes = words[:count]
    for offset in range(1, width):
        hashes = hashes * GOLDEN + words[offset : offset + count]
    return mix64(hashes)


def shingle_texts(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """The ``shingle_hashes`` of the ``word_hashes`` of each text."""
    hashes, bounds = _hash_words_flat(texts)
    shingles = shingle_hashes(hashes, width)
    return [shingles[start : max(start, end - width + 1)] for start, end in bounds]
