"""Sampled SentencePiece segmentation with lossless decoding.

A text can be cut into vocabulary pieces in many ways.  A way is drawn with a
probability in proportion to the product of its pieces' weights: forward
filtering sums the weights of all ways to reach each position of the lattice,
and backward sampling walks from the end, drawing one piece at a time.  The
draws depend on the seed and the row's key alone.

No piece goes from text into a following space, so the lattice of a text falls
into independent parts: spaces with the text up to the next space.  Each part's
lattice is filtered forward once and kept while it fits, and all parts of a batch
of texts are sampled together, a piece of each at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.shared import text_of

SPACE = "▁"
PART = re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")

#: Stand-ins that no text can hold: for the space sign in a text, and between parts.
OWN_SIGN, BETWEEN = "\ud800", "\ud801"

#: Lattice edges that a task keeps for later batches, at most (12 bytes each).
KEPT_EDGES = 6_000_000
#: Number of code points.
CODES = 0x110000
#: Characters of text that are sampled together, about.
BATCH_CHARS = 1_000_000
#: A sum of weights below this is scaled up; only ratios matter.
TINY = 1e-150


#: Odd constant that sets the counters of successive draws apart.
STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PieceSampler:
    """Segments texts by sampling, and decodes them.

    The model file ranks its pieces; a piece of rank r weighs 1 / (r + 10), as word
    frequencies fall, raised to ``sharpness``.  A character without a piece is
    written as its UTF-8 bytes, and so is the space sign where the text itself has
    it, which keeps decoding lossless.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.raw: list[bytes] = []
        self.byte_id = [0] * 256
        self.length, self.weight = np.zeros(size, np.int64), np.zeros(size)
        trie: dict[tuple[int, int], int] = {}
        ends: dict[int, int] = {}
        for i in range(size):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_id[int(piece[1:-1], 16)] = i
                self.raw.append(bytes([int(piece[1:-1], 16)]))
                continue
            self.raw.append(piece.replace(SPACE, " ").encode())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                # Pieces of spaces alone have no rank of their own.
                rank = -sp.get_score(i) if sp.get_score(i) > -1e8 else 0.0
                self.length[i], self.weight[i] = len(piece), (rank + 10.0) ** -sharpness
                node = 0
                for char in piece:
                    node = trie.setdefault((node, ord(char)), len(trie) + 1)
                ends[node] = i
        # The trie as sorted numbers (node and character) with the node each leads to.
        moves = np.array([n * CODES + c for n, c in trie], np.int64)
        order = np.argsort(moves)
        self.moves, self.leads_to = moves[order], np.array([*trie.values()])[order]
        self.piece_at = np.full(len(trie) + 1, -1)
        self.piece_at[[*ends]] = [*ends.values()]
        self.longest = int(self.length.max())
        self._forget()

    def _forget(self) -> None:
        self.last_node: dict[str, int] = {}
        self.lattice = [np.empty(0, t) for t in (np.int32, np.float32, np.int32, np.int32)]

    def _know(self, parts: set[str]) -> None:
        """Add the lattices of parts that are not known yet."""
        new = [p for p in parts if p not in self.last_node]
        if not new:
            return
        nodes, edges = len(self.lattice[0]), len(self.lattice[1])
        last, first, running, start, piece = self._filter(new)
        first[first >= 0] += edges
        self.last_node.update(zip(new, (last + nodes).tolist()))
        self.lattice = [np.concatenate([old, more.astype(old.dtype)]) for old, more in zip(
            self.lattice, (first, running, start + nodes, piece))]

    def _occurrences(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places where a piece occurs, as its last character, and the pieces."""
        start, node = np.arange(len(code)), np.zeros(len(code), np.int64)
        ends, pieces = [], []
        for length in range(self.longest):
            inside = start + length < len(code)
            start, node = start[inside], node[inside]
            move = node * CODES + code[start + length]
            at = np.searchsorted(self.moves, move)
            at[at == len(self.moves)] = 0
            on = np.flatnonzero(self.moves[at] == move)
            start, node = start[on], self.leads_to[at[on]]
            piece = self.piece_at[node]
            whole = np.flatnonzero(piece >= 0)
            ends.append(start[whole] + length)
            pieces.append(piece[whole])
        return np.concatenate(ends[::-1]), np.concatenate(pieces[::-1])  # longest first

    def _filter(self, parts: list[str]) -> tuple[np.ndarray, ...]:
        """Filter the lattices of all parts forward.

        A node stands after each character of the joined parts; the one after a
        separator is a part's first.  Returns each part's last node, where the edges
        into each node begin, and the edges: their running share of the weight that
        reaches the node, their first node and their piece (or -1 - code point of a
        character that has no piece).
        """
        joined = BETWEEN + BETWEEN.join(parts)
        code = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        last = np.cumsum(lengths + 1) - 1
        depth = np.arange(len(code)) - np.repeat(last - lengths, lengths + 1)
        end, piece = self._occurrences(code)
        start, weight = end - self.length[piece], self.weight[piece]
        alone = depth > 0
        alone[end[self.length[piece] == 1]] = False
        alone = np.flatnonzero(alone)
        if len(alone):
            end, start = np.concatenate([end, alone]), np.concatenate([start, alone - 1])
            piece = np.concatenate([piece, -1 - code[alone]])
            weight = np.concatenate([weight, np.full(len(alone), 1e-6)])
        order = np.argsort(depth[end] * len(code) + end, kind="stable")
        end, start, piece, weight = end[order], start[order], piece[order], weight[order]
        reach, share = np.ones(len(code)), np.empty(len(end))
        heads = np.flatnonzero(np.diff(end, prepend=-1))  # the first edge into each node
        steps = np.searchsorted(depth[end[heads]], np.arange(1, depth.max() + 2))
        bounds = np.append(heads, len(end))
        for k, (a, b) in enumerate(zip(steps[:-1].tolist(), steps[1:].tolist()), 1):
            low, high = bounds[a], bounds[b]
            ways = reach[start[low:high]] * weight[low:high]
            total = np.add.reduceat(ways, heads[a:b] - low)
            nodes = end[heads[a:b]]
            share[low:high] = ways / np.repeat(total, np.diff(bounds[a:b + 1]))
            reach[nodes] = total
            if total.min() < TINY:
                for back in range(min(k, self.longest) + 1):
                    reach[nodes[total < TINY] - back] /= TINY
        running = np.cumsum(share)
        running -= np.repeat(running[heads] - share[heads], np.diff(bounds))
        running[bounds[1:] - 1] = 1.0
        first = np.full(len(code), -1)
        first[end[heads]] = heads
        return last, first, running, start, piece

    def sample(self, texts: list[str], keys: np.ndarray, seed: int) -> list[np.ndarray]:
        """Piece ids of every text; ``keys`` has a 64-bit number for each."""
        if len(self.lattice[1]) > KEPT_EDGES:
            self._forget()
        cut = [PART.findall(SPACE + t.replace(SPACE, OWN_SIGN).replace(" ", SPACE)) for t in texts]
        self._know(set().union(*cut))
        ends = np.fromiter(map(self.last_node.__getitem__, chain.from_iterable(cut)), np.int64)
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        text_of_part = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(ends)) - (np.cumsum(counts) - counts)[text_of_part]
        state = _mix(_mix(keys.astype(np.uint64) + np.uint64(seed))[text_of_part]
                     + place.astype(np.uint64) * STEP)
        part, ids = self._walk(ends, state, *self.lattice)
        # Pieces come last to first for each part; put them in the order of the text.
        order = np.argsort(part[::-1], kind="stable")
        ids, of = ids[::-1][order], text_of_part[part[::-1][order]]
        if len(ids) and ids.min() < 0:
            ids, of = self._spell(ids, of)
        return np.split(ids.astype(np.int32), np.searchsorted(of, np.arange(1, len(texts))))

    @staticmethod
    def _walk(node: np.ndarray, state: np.ndarray, first: np.ndarray, running: np.ndarray,
              start: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample backward from the last node of every part to its first."""
        part = np.arange(len(node))
        parts, ids = [part[:0]], [piece[:0]]
        while len(node):
            state = state + STEP
            draw = (_mix(state) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
            edge = first[node]
            beyond = np.flatnonzero(running[edge] <= draw)
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[running[edge[beyond]] <= draw[beyond]]
            parts.append(part)
            ids.append(piece[edge])
            node = start[edge]
            on = np.flatnonzero(first[node] >= 0)
            node, state, part = node[on], state[on], part[on]
        return np.concatenate(parts), np.concatenate(ids)

    def _spell(self, ids: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        without = np.flatnonzero(ids < 0)
        codes, which = np.unique(ids[without], return_inverse=True)
        spelt = [[self.byte_id[b] for b in chr(-1 - i).replace(OWN_SIGN, SPACE).encode()]
                 for i in codes.tolist()]
        counts = np.ones(len(ids), np.int64)
        counts[without] = np.array([*map(len, spelt)])[which]
        ids, of = np.repeat(ids, counts), np.repeat(of, counts)
        ids[ids < 0] = [i for k in which.tolist() for i in spelt[k]]
        return ids, of

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of piece ids, without the space before it."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode()[1:]


def encode(docs: DataFrame, model: bytes, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """Encode every text as sampled piece ids, and decode them again as a check.

    Returns ``doc_id``, ``piece_ids``, ``n_pieces`` and ``lossless`` (whether decoding
    gave the text back).  Equal seeds, ids and texts give equal pieces, however the
    rows are partitioned.

    A NULL text counts as empty; an empty text is the one space before each text.  A
    NULL ``doc_id`` draws like other rows without an id.  An empty table gives an
    empty result; further columns are not read.
    """
    sampler: list[PieceSampler] = []

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler.append(PieceSampler(model, sharpness))
        for batch in batches:
            part = batch["text"].str.len().cumsum() // BATCH_CHARS
            for _, rows in batch.groupby(part):
                ids = sampler[-1].sample(rows["text"].tolist(), rows["key"].to_numpy(), seed)
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].array, "piece_ids": ids, "n_pieces": [*map(len, ids)],
                    "lossless": [sampler[-1].decode(i) == t for i, t in zip(ids, rows["text"])]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of(docs).alias("text"), F.xxhash64("doc_id").alias("key")
                       ).mapInPandas(encoded, f"doc_id {kind}, piece_ids array<int>, "
                                              "n_pieces int, lossless boolean")
