"""Quality rules on how well a text compresses.

Boilerplate and machine-made repetition compress far better than prose, and
encoded or random data far worse. How well prose compresses depends on its
length, so the accepted band of ratios (compressed bytes / bytes) does too.
The ratio of the whole text is judged first, then that of fixed chunks, which
finds long repetitive or random parts inside an otherwise normal text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"


class Band(NamedTuple):
    """Accepted compression ratios of texts with at least ``min_bytes`` bytes."""

    min_bytes: int
    lowest: float
    highest: float


# Prose at zstandard level 3: about 0.8 at 200 bytes, 0.55 at 1,000 and 0.4 at 30,000;
# base64 and random letters stay above 0.75 at every length.
BANDS = (
    Band(0, 0.0, float("inf")),
    Band(128, 0.40, float("inf")),
    Band(256, 0.30, 0.95),
    Band(1024, 0.25, 0.80),
    Band(8192, 0.20, 0.72),
)

RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunk_share double"
)


def band_for(n_bytes: int, bands: tuple[Band, ...] = BANDS) -> Band:
    return max((b for b in bands if b.min_bytes <= n_bytes), key=lambda b: b.min_bytes)


def repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """How many words lie in a window of ``width`` words that occurs at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0

    def windows():
        return zip(*(words[i : i + n] for i in range(width)))

    hashes = np.fromiter(map(hash, windows()), np.int64, n)
    order = np.sort(hashes)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    likely = np.isin(hashes, twice)
    counts = Counter(w for w, hit in zip(windows(), likely) if hit)
    total = end = 0
    for i in np.flatnonzero(likely).tolist():
        if counts[tuple(words[i : i + width])] > 1:
            total += i + width - max(i, end)
            end = i + width
    return total


def repeated_lines(data: bytes) -> int:
    """How many lines holding a word equal an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(data: bytes, compress, chunk_bytes: int, max_bad_share: float) -> tuple:
    words = data.split()  # bytes split on ASCII white space only
    n_words, n_repeat = len(words), repeated_words(words)
    word_chars = len(b"".join(words).decode("utf-8", "replace"))
    base_failed = n_words < 20 or 100 * n_repeat > 30 * n_words
    ratio, bad_share, fits = None, 0.0, True
    if data:
        band = band_for(len(data))
        ratio = len(compress(data)) / len(data)
        fits = band.lowest <= ratio <= band.highest
        if len(data) > chunk_bytes:
            bad = 0
            for start in range(0, len(data), chunk_bytes):
                chunk = data[start : start + chunk_bytes]
                own = band_for(len(chunk))
                if not own.lowest <= len(compress(chunk)) / len(chunk) <= own.highest:
                    bad += len(chunk)
            bad_share = bad / len(data)
            fits = fits and bad_share <= max_bad_share
    return (
        n_words, word_chars, len(data) - len(data.translate(None, SYMBOLS)), repeated_lines(data),
        n_repeat, base_failed, fits and not base_failed, ratio, bad_share,
    )


def quality(text: Column, chunk_bytes: int = 8192, max_bad_share: float = 0.3) -> Column:
    """A struct of text measures and the verdict ``kept`` for each whole text.

    ``base_failed`` is true below 20 words or if over 30 % of the words lie in
    repeated eight-word windows. Otherwise a text is kept if its compression
    ratio is in the band for its length and at most ``max_bad_share`` of its
    bytes lie in chunks of ``chunk_bytes`` outside theirs. Null counts as an
    empty text, which fails; ``ratio`` is then null. Equal texts get equal results.
    """

    @F.pandas_udf(RESULT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=3).compress
        names = [field.split()[0] for field in RESULT.split(", ")]
        for texts in batches:
            rows = [measure((t or "").encode(), compress, chunk_bytes, max_bad_share) for t in texts]
            yield pd.DataFrame(rows, columns=names).astype({"ratio": "float64"})

    return judge(F.coalesce(text, F.lit("")))
