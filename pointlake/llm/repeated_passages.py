"""Removal of passages that occur more than once, within a text or across texts.

A byte goes if a string of a given length covers it that starts anywhere else
too. In a sorted suffix array such strings would stand side by side. Here the
suffixes are not all sorted: a content-chosen sample of them is brought
together by the hashes of their first bytes, and the ends of their common
extensions are found by subdivision, with hashes of any stretch taken from
prefix sums of a polynomial in constant time.

1. Every start of such a string is assigned to an anchor, the position
   with the least hash among those the string determines. Equal strings have
   their anchor at the same place. Starts with the same anchor form a run.
2. A run whose anchor stretch (contained in all its strings) is unique repeats
   nothing. A run whose whole extent occurs twice repeats entirely.
3. Only runs at the ends of common passages are left. They are divided into blocks, then
   into single starts, and each part is judged the same way.

Polynomials modulo 2**64 have known collisions, so a match also needs equal
XXH3 hashes of the bytes themselves before anything is removed. Long texts are
searched in overlapping pieces, which bounds the memory this takes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointlake.llm.staging import checkpointed

LENGTH = 400
RUN, BLOCK = 200, 20
PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
PARTS = "digest long, n_bytes int, anchor int, low int, high int, core long, extent long"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class PrefixHashes:
    """Hashes of any stretch of a byte string, from prefix sums modulo 2**64."""

    powers = (np.ones(0, np.uint64), np.ones(0, np.uint64))

    def __init__(self, data: bytes):
        size = len(data) + 1
        if len(self.powers[0]) < size:
            room = max(size, 1 << 16)
            PrefixHashes.powers = tuple(np.cumprod(np.full(room, b, np.uint64)) for b in (BASE, pow(BASE, -1, 1 << 64)))
        up, self.down = self.powers
        self.sums = np.zeros(size, np.uint64)
        np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * up[: size - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values, from running minima of blocks."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def runs(prefixes: PrefixHashes, n_starts: int, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the first ``n_starts`` strings, with the least and greatest distance of their starts before them."""
    places = np.arange(n_starts + RUN - 1)
    hashes = prefixes.of(places, places + length - RUN + 1)
    # The upper half of the hash decides, then the position: the leftmost of equals.
    anchors = (least_in_window(hashes >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64), RUN) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begin = np.flatnonzero(np.diff(anchors, prepend=-1))
    end = np.append(begin[1:], n_starts) - 1
    anchor = anchors[begin]
    return anchor, anchor - end, anchor - begin


def parts(
    data: bytes, prefixes: PrefixHashes, at: np.ndarray, low: np.ndarray, high: np.ndarray, width: int, length: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Divide runs into parts of ``width`` starts, with the hashes of what all and what any of their strings hold.

    ``at`` is where the anchors stand in ``data``. Parts are aligned to the anchor, so equal
    strings fall into equal parts. Also returns the run that each part comes from.
    """
    first, last = low // width, high // width
    count = last - first + 1
    own = np.repeat(np.arange(len(at)), count)
    j = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[own]
    at, low, high = at[own], np.maximum(low[own], j * width), np.minimum(high[own], j * width + width - 1)
    core = prefixes.of(at - j * width, at - j * width - width + 1 + length)
    stretches = zip((at - high).tolist(), (at - low + length).tolist())
    extent = np.fromiter((xxhash.xxh3_64_intdigest(data[begin:end]) for begin, end in stretches), np.uint64, len(at))
    layout = mixed((j * width * length + (low - j * width)).astype(np.uint64) * np.uint64(length) + (high - j * width).astype(np.uint64))
    return own, {"low": low, "high": high, "core": core.view(np.int64), "extent": (extent ^ layout).view(np.int64)}


def _together(found: list[dict[str, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate([part[name] for part in found]) for name in found[0]})


def text_runs(length: int, piece_bytes: int):
    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            waiting, rows = [], 0
            for digest, n_bytes, data in zip(batch["digest"], batch["n_bytes"], batch["data"]):
                for begin in range(0, n_bytes - length + 1, piece_bytes):
                    piece = data[begin : begin + piece_bytes + length - 1]
                    prefixes = PrefixHashes(piece)
                    anchor, low, high = runs(prefixes, len(piece) - length + 1, length)
                    own, found = parts(piece, prefixes, anchor, low, high, RUN, length)
                    size = len(own)
                    waiting.append({"digest": np.full(size, digest), "n_bytes": np.full(size, n_bytes), "anchor": begin + anchor[own], **found})
                    rows += size
                    if rows > 50_000:
                        yield _together(waiting)
                        waiting, rows = [], 0
            if waiting:
                yield _together(waiting)

    return divide


def smaller_parts(width: int, length: int):
    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in (batch.iloc[i : i + 2000] for i in range(0, len(batch), 2000)):
                ends = np.cumsum([len(data) for data in rows["data"]])
                begin = np.concatenate([[0], ends[:-1]])
                anchor, low, high = (rows[c].to_numpy(np.int64) for c in ("anchor", "low", "high"))
                data = b"".join(rows["data"])
                at = begin + anchor - rows["offset"].to_numpy(np.int64)
                own, found = parts(data, PrefixHashes(data), at, low, high, width, length)
                yield pd.DataFrame({c: rows[c].to_numpy()[own] for c in ("digest", "n_bytes", "anchor")} | found)

    return divide


def judged(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parts that repeat entirely, and those that may repeat in part.

    Among the latter is one part of each kind that repeats entirely, if another part
    shares its core: the strings in question may be its own.
    """
    found = found.persist(StorageLevel.DISK_ONLY)  # read twice; a lost part is computed again
    cores = found.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    shared = checkpointed(found.join(cores, "core"))
    found.unpersist()
    here = F.struct("digest", "n_bytes", "anchor", "high")
    kinds = shared.groupBy("core", "extent").agg(F.count("*").alias("n"), F.min(here).alias("one"))
    mixed_cores = kinds.groupBy("core").agg(F.min("n").alias("least"), F.count("*").alias("kinds")).where("least = 1 and kinds > 1").select("core", F.lit(True).alias("open"))
    known = shared.join(kinds, ["core", "extent"])
    whole = known.where("n > 1").select("digest", "n_bytes", "anchor", "low", "high")
    unsure = known.where((F.col("n") == 1) | (F.col("one") == here)).join(mixed_cores, "core").select("digest", "n_bytes", "anchor", "low", "high")
    return whole, unsure


def repeated_stretches(texts: DataFrame, length: int, piece_bytes: int) -> DataFrame:
    """``digest, n_bytes, cuts``: the byte ranges to remove from each text that repeats anything.

    ``texts`` has ``digest, n_bytes, data``, a row per text.
    """
    long_texts = texts.where(F.col("n_bytes") >= length)
    whole, ends = judged(long_texts.mapInPandas(text_runs(length, piece_bytes), PARTS))
    keys = ["digest", "n_bytes"]
    wanted = ends.groupBy(*keys).agg(F.collect_set(F.struct("anchor", "low", "high")).alias("runs"))
    once = long_texts.join(wanted, keys).select(*keys, "data", F.explode("runs").alias("r"))
    offset = F.col("r.anchor") - F.col("r.high")
    around = checkpointed(once.select(
        *keys, "r.*", offset.alias("offset"), F.substring("data", offset + 1, F.col("r.high") - F.col("r.low") + length).alias("data")
    ))
    whole_blocks, edges = judged(around.mapInPandas(smaller_parts(BLOCK, length), PARTS))
    inner = edges.alias("e").join(around.alias("a"), [*keys, "anchor"]).select(
        *keys, "anchor", F.col("e.low"), F.col("e.high"), F.col("a.offset"), F.col("a.data")
    ).where((F.col("anchor") - F.col("high") >= F.col("offset")) & (F.col("anchor") - F.col("low") + length <= F.col("offset") + F.length("data")))
    starts = checkpointed(inner.mapInPandas(smaller_parts(1, length), PARTS).distinct())
    twice = starts.groupBy("core", "extent").agg(F.count("*").alias("n")).where("n > 1").select("core", "extent")
    single = starts.join(twice, ["core", "extent"]).select(*keys, "anchor", "low", "high")
    cut = F.struct((F.col("anchor") - F.col("high")).alias("begin"), (F.col("anchor") - F.col("low") + length).alias("end"))
    return whole.union(whole_blocks).union(single).groupBy(*keys).agg(F.collect_set(cut).alias("cuts"))


def whole_characters(text: bytes, begin: int, end: int) -> tuple[int, int]:
    """The stretch with the UTF-8 characters that its ends divide."""
    while begin and begin < len(text) and text[begin] >> 6 == 2:
        begin -= 1
    while end < len(text) and text[end] >> 6 == 2:
        end += 1
    return begin, end


def without_cuts(data: pd.Series, cuts: pd.Series, characters: bool = False) -> pd.DataFrame:
    out = []
    for text, ranges in zip(data, cuts):
        if ranges is None or not len(ranges):
            out.append((text, 0, 0))
            continue
        pieces, end, removed, spans = [], 0, 0, 0
        stretches = [(r["begin"], r["end"]) for r in ranges]
        if characters:
            stretches = [whole_characters(text, *stretch) for stretch in stretches]
        for begin, stop in sorted(stretches):
            if begin > end or not spans:
                pieces.append(text[end:begin])
                spans += 1
                end = begin
            removed += max(0, stop - end)
            end = max(end, stop)
        out.append((b"".join([*pieces, text[end:]]), removed, spans))
    return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])


def remove_repeats(
    docs: DataFrame, text: Column, result_col: str = "passages", length: int = LENGTH, characters: bool = False, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """``docs`` with a struct ``kept, n_removed, n_spans`` for each whole text.

    ``kept`` holds the remaining bytes, ``n_spans`` counts the stretches
    removed. All occurrences of a repeated string of ``length`` bytes (more than 200) go, the first
    included, so texts of that size that occur twice become empty. With ``characters``, a
    character that a cut divides goes as a whole. Texts are searched in pieces of about
    ``piece_bytes``, which do not change the result. Null counts as an empty text. A column named ``result_col`` is replaced.
    """
    if length <= RUN:
        raise ValueError(f"length must be more than {RUN}")
    data = F.coalesce(text, F.lit("")).cast("binary")
    keys = [F.xxhash64(data).alias("digest"), F.octet_length(data).alias("n_bytes")]
    stretches = repeated_stretches(docs.select(*keys, data.alias("data")), length, piece_bytes)
    marked = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *keys)

    def cut_texts(data: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        return without_cuts(data, cuts, characters)

    # Or a filter on the result would cut every text a second time, in a second Python process with its own copy of the texts.
    cut_out = F.pandas_udf(cut_texts, "kept binary, n_removed long, n_spans long").asNondeterministic()
    cuts = max(docs.columns, key=len) + "_cuts"  # longer than any name there, so it clashes with none
    joined = marked.join(stretches, ["digest", "n_bytes"], "left").select("row.*", F.col("cuts").alias(cuts))
    others = [F.col(f"`{c}`") for c in docs.columns if c != result_col]
    return joined.select(*others, cut_out(data, F.col(f"`{cuts}`")).alias(result_col))
