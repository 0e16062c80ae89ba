"""Packing documents into training sequences of equal capacity with little padding.

Karmarkar-Karp multiway differencing: every piece of text starts as a partial
partition of its own. The two partitions with the largest imbalance are merged
again and again, the fullest windows of one onto the emptiest of the other, so
their imbalances cancel. The last one left is the packing, with windows of
nearly equal length. Documents stay whole but for a few whose last tokens move
from a window that is slightly too full into one with room.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
END_ID = 50256
#: Windows balanced together: memory and padding are bounded by it, whatever the input's size.
BLOCK_WINDOWS = 256
#: Share of windows that may be added to keep documents whole.
SPARE_WINDOWS = 0.005
END_OF_TEXT = "<|endoftext|>"
#: Pre-tokenization of the byte-level vocabulary: contractions, words, numbers, other runs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of the pattern above, which Python's own class exceeds by four control characters.
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]++")
#: Runs of white space from this length are tokenized apart from the text around them.
LONG_SPACE = 10_000
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@lru_cache(maxsize=2)
def load_encoder(ranks_path: str) -> Callable[[str], list[int]]:
    """Text to token ids by a file of byte-pair ranks (``<base64 token> <id>`` a line).

    The end-of-text marker written out in a text is its special id. The
    tokenizer's pattern gives up on very long runs of white space; a text with
    one is cut where the pattern would cut it.
    """
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_ID})
    spaces = tiktoken.Encoding("white_space", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all")
        except ValueError:
            ids, at = [], 0
            for run in WHITE_SPACE.finditer(text):
                if len(run[0]) >= LONG_SPACE:
                    end = run.end() if run.end() == len(text) else run.end() - 1
                    ids += encoding.encode(text[at : run.start()], allowed_special="all") + spaces.encode(text[run.start() : end])
                    at = end
            return ids + encoding.encode(text[at:], allowed_special="all")

    return encode


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def balanced_windows(sizes: list[int], n_windows: int) -> list[list[int]]:
    """Deal the items of ``sizes`` into ``n_windows`` of nearly equal sums; returns the items of each used window.

    A partial partition lists its non-empty windows, fullest first, as (sum, items).
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        overlap = max(0, len(one) + len(other) - n_windows)
        alone = len(one) - overlap
        merged = one[:alone] + other[: len(other) - overlap]
        merged += [(a + b, x + y) for (a, x), (b, y) in zip(one[alone:], reversed(other[len(other) - overlap :]), strict=True)]
        merged.sort(key=lambda window: -window[0])
        imbalance = merged[0][0] - (merged[-1][0] if len(merged) == n_windows else 0)
        heapq.heappush(heap, (-imbalance, serial, merged))
        serial += 1
    return [items for _, items in heap[0][2]] if heap else []


def pack_sizes(sizes: list[int], capacity: int, part_of_long: list[bool]) -> list[list[tuple[int, int, int]]]:
    """Balanced windows of which none exceeds ``capacity``, as lists of (item, start, length).

    The number of windows rises from the least possible while one is too full,
    by SPARE_WINDOWS at most. What is still too much is cut off an item and fills
    up other windows; items that are part of a longer document are cut first.
    """
    total = sum(sizes)
    for n_windows in range(-(-total // capacity), int(total / capacity * (1 + SPARE_WINDOWS)) + 2):
        dealt = balanced_windows(sizes, n_windows)
        room = [capacity - sum(sizes[i] for i in items) for items in dealt] + [capacity] * (n_windows - len(dealt))
        if min(room, default=0) >= 0:
            break
    windows = [[(i, 0, sizes[i]) for i in items] for items in dealt] + [[] for _ in range(n_windows - len(dealt))]
    gaps = sorted((w for w in range(n_windows) if room[w] > 0), key=room.__getitem__)
    for w in [w for w in range(n_windows) if room[w] < 0]:
        while room[w] < 0:
            place = max(range(len(windows[w])), key=lambda k: (part_of_long[windows[w][k][0]], windows[w][k][2]))
            item, start, length = windows[w][place]
            moved = min(-room[w], length - 1, room[gaps[-1]])
            windows[w][place] = (item, start, length - moved)
            windows[gaps[-1]].append((item, start + length - moved, moved))
            room[w] += moved
            room[gaps[-1]] -= moved
            if not room[gaps[-1]]:
                gaps.pop()
    return [items for items in windows if items]


def pack_documents(
    docs: DataFrame,
    ranks_path: str | None = None,
    end_id: int = 1,
    capacity: int = CAPACITY,
    block_windows: int = BLOCK_WINDOWS,
    epoch: str | None = None,
) -> DataFrame:
    """Tokenize every whole text and pack it: one row per piece of a document.

    A document is its token ids, then ``end_id``. Its full windows are
    sequences of their own; the rest is balanced with those of the documents
    around it. ``ids`` holds a piece's tokens as
    little-endian 32-bit numbers, ``start`` its first token's place in the
    document, and ``offset`` its place in sequence ``sequence_id``.

    With a column ``epoch`` of ``docs``, no sequence has pieces of two epochs,
    and each piece has its epoch. The rows of an epoch must follow each other.

    A null or empty text is ``end_id`` alone; repeated rows are packed each; an
    empty table gives no pieces. Each task packs what it reads, so nothing is
    shuffled and a lost task is simply run again. ``ranks_path`` must be
    readable on every executor and defaults to the byte-pair ranks in the
    folder ``TOKENIZER_DIR``.
    """
    source = ranks_path or default_ranks_path()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = load_encoder(source)
        sequence = TaskContext.get().partitionId() << 33
        current = None
        rows: list[tuple] = []
        held: list[tuple] = []
        held_tokens = 0

        def place(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for piece in pieces:
                rows.append((*piece[:4], sequence, offset, piece[4]))
                offset += piece[2]
            sequence += 1

        def level() -> None:
            for window in pack_sizes([piece[2] for piece in held], capacity, [piece[1] > 0 for piece in held]):
                place([
                    (doc_id, first + start, length, total, ids[4 * start : 4 * (start + length)])
                    for (doc_id, first, _, total, ids), start, length in ((held[i], start, length) for i, start, length in window)
                ])

        def taken() -> pd.DataFrame:
            table = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            rows.clear()
            return (table.assign(epoch=current) if epoch else table).astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, text, reading in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["epoch"], strict=True):
                if reading != current:
                    level()
                    if rows:
                        yield taken()
                    held, held_tokens, current = [], 0, reading
                ids = np.array([*encode(text or ""), end_id], "<u4")
                total, full = len(ids), len(ids) // capacity * capacity
                for start in range(0, full, capacity):
                    place([(doc_id, start, capacity, total, ids[start : start + capacity].tobytes())])
                if full < total:
                    held.append((doc_id, full, total - full, total, ids[full:].tobytes()))
                    held_tokens += total - full
                if held_tokens >= block_windows * capacity:
                    level()
                    held, held_tokens = [], 0
                if len(rows) >= 4096:
                    yield taken()
        level()
        if rows:
            yield taken()

    epochs = F.col(epoch) if epoch else F.lit(0)
    return docs.select("doc_id", "text", epochs.cast("int").alias("epoch")).mapInPandas(pack, PIECES + ", epoch int" * bool(epoch))
