"""Packing of tokenized documents into training sequences of several context sizes.

Documents are cut into whole windows of the longest size; what remains of each
is routed to the tier whose context size just holds it. Windows are then packed
from the longest tier down: each starts with a document of its own tier, and the
gap behind it is filled with the longest documents of shorter tiers that fit,
the last of them cut so that the window is exactly full. A window that runs out
of documents is cut into ones whose lengths are powers of two. So practically
every sequence needs no padding, and most documents stay in one piece.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tokens import text_encoder
from strata.llm.words import text_slices

TIERS = (1024, 512, 256, 128)  # context sizes, longest first; powers of two
STEP_TOKENS = 1 << 16  # tokens of one step group

Piece = tuple[int, int, int]  # document, first token, number of tokens


def pack(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Cut and arrange documents of the given lengths into sequences; every token lies in exactly one piece."""
    longest = tiers[0]
    sequences = [[(doc, at, longest)] for doc, n in enumerate(lengths) for at in range(0, n - longest + 1, longest)]
    rests = sorted((n % longest, doc, n - n % longest) for doc, n in enumerate(lengths) if n % longest)
    while rests:
        # The longest document left names the tier, so tiers are packed from the longest down.
        size, doc, at = rests.pop()
        window, gap = [(doc, at, size)], min(tier for tier in tiers if tier >= size) - size
        while gap and rests:
            # The longest remaining document that fits, or else the shortest, cut to fit.
            place = bisect_right(rests, (gap, len(lengths), 0)) - 1
            size, doc, at = rests.pop(max(place, 0))
            if size > gap:
                insort(rests, (size - gap, doc, at + gap))
                size = gap
            window.append((doc, at, size))
            gap -= size
        sequences += [window] if not gap else split_by_powers(window)
    return sequences


def split_by_powers(window: list[Piece]) -> list[list[Piece]]:
    """Cut an unfilled window into sequences whose lengths are different powers of two."""
    total, out = sum(piece[2] for piece in window), []
    window = window[::-1]
    for size in (1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1):
        sequence = []
        while size:
            doc, at, n = window.pop()
            if n > size:
                window.append((doc, at + size, n - size))
                n = size
            sequence.append((doc, at, n))
            size -= n
        out.append(sequence)
    return out


def step_groups(sequences: list[list[Piece]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step group for each sequence: groups hold one context size and nearly equal attention work."""
    tiers: dict[int, list[int]] = {}
    for i, sequence in enumerate(sequences):
        tiers.setdefault(sum(piece[2] for piece in sequence), []).append(i)
    groups, used = [0] * len(sequences), 0
    for size, members in sorted(tiers.items()):
        steps = -(-len(members) * size // step_tokens)
        members.sort(key=lambda i: -sum(piece[2] ** 2 for piece in sequences[i]))
        for rank, i in enumerate(members):
            turn, place = divmod(rank, steps)
            groups[i] = used + (place if turn % 2 == 0 else steps - 1 - place)
        used += steps
    return groups


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Encode every whole text, append ``end_id`` and pack all ids into training sequences.

    Returns one row per piece: ``id``, ``start`` and ``length`` (its range in
    the document's ids), ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` (its place in the sequence), ``context`` (the
    sequence's length) and ``step`` (its step group). Each batch of a task is
    packed on its own, so nothing is shuffled and memory stays bounded.

    A null or empty text is a document of just the end id. Null ids and rows
    that repeat each other are packed like any others; an empty table gives an
    empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        next_sequence = next_step = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in text_slices(batch, "text"):
                ids = [found + end for found in encoder.encode(part.column("text").to_pylist())]
                packed = pack([len(x) // 4 for x in ids], tiers)
                steps = step_groups(packed, step_tokens)
                rows = [
                    (doc, at, n, ids[doc][4 * at : 4 * (at + n)], len(ids[doc]) // 4, next_sequence + i, next_step + step)
                    for i, (sequence, step) in enumerate(zip(packed, steps)) for doc, at, n in sequence
                ]
                doc, at, n, data, total, sequence, step = zip(*rows)
                n = np.array(n)
                upto = np.cumsum(n)
                first = np.flatnonzero(np.diff(sequence, prepend=-1))
                inside = np.repeat(upto[first] - n[first], np.diff(first, append=len(n)))
                context = np.repeat(np.add.reduceat(n, first), np.diff(first, append=len(n)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(doc)), pa.array(at, pa.int64()), pa.array(n, pa.int64()),
                     pa.array(data, pa.binary()), pa.array(total, pa.int64()), pa.array(sequence, pa.int64()),
                     pa.array(upto - n - inside, pa.int64()), pa.array(context, pa.int64()), pa.array(step, pa.int64())],
                    ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step"],
                )
                next_sequence += len(packed)
                next_step += max(steps) + 1

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        sequences, f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
        "context long, step long",
    )
