"""Distinct random segmentations of texts into SentencePiece pieces, and back.

A text's segmentations are the paths of a lattice of vocabulary pieces.  Adding
Gumbel noise to the log probability of every path and taking the best ``k`` gives a
sample without replacement.  The search never lists the paths: it keeps regions of
the lattice, each with the largest perturbed score inside it, opens the best region,
and splits what is left of it (A-star with exact bounds).

Pieces don't reach over the start of a run of spaces or over a line end, so the
lattice falls into chunks, most of them words.  Each distinct chunk of a stretch of
texts is analysed once, and paths are drawn for all its occurrences at once.
Spaces are kept as they are and any character outside the vocabulary is spelled in
bytes, so decoding gives back the exact text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.llm.words import mix, text_slices

CHUNK = re.compile(rb" *[^ \n]+| +|\n")
RESULT = "doc_id long, sample int, pieces array<int>, log_prob double, inclusion double, exact boolean"


def read_pieces(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """Byte string and log weight of each piece; pieces that stand for no text are empty.

    Unigram models state log probabilities.  BPE models state merge ranks, which
    Zipf's law turns into weights: the piece of rank r weighs 1 / (r + 1)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, scores = [], np.array([model.get_score(i) for i in range(len(model))])
    for i in range(len(model)):
        name = model.id_to_piece(i)
        special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        pieces.append(b"" if special else bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode())
    ranked = np.all(scores == np.round(scores)) and scores.min() < -1000
    weights = -np.log1p(-scores) if ranked else scores
    weights[[model.is_byte(i) for i in range(len(model))]] = weights.min()
    return pieces, weights


class Trie:
    """Vocabulary pieces by their bytes; single bytes stand in for unknown characters."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        self.weights = weights
        self.byte = np.zeros(256, np.int64)
        children: dict[int, int] = {}  # by node * 256 + byte
        ends: dict[int, int] = {}
        for i, piece in enumerate(pieces):
            if len(piece) == 1 and weights[i] == weights.min():
                self.byte[piece[0]] = i
                continue
            node = 0
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children) + 1)
            if piece:
                ends[node] = i
        edges = np.fromiter(children, np.int64, len(children))
        # nodes that go on come first, so that only they need a row, and one empty row serves the rest
        inner = np.unique(np.append(edges >> 8, 0))
        place = np.argsort(np.argsort(~np.isin(np.arange(len(edges) + 1), inner), kind="stable"))
        used = np.unique(edges & 255)
        self.column = np.full(256, len(used), np.int16)
        self.column[used] = np.arange(len(used))
        self.child = np.zeros((len(inner) + 1, len(used) + 1), np.int32)
        self.child[place[edges >> 8], self.column[edges & 255]] = place[1:]
        self.piece = np.full(len(edges) + 1, -1, np.int32)
        self.piece[place[list(ends)]] = list(ends.values())

    def next(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The nodes that one more byte leads to; 0 where no piece goes on."""
        return self.child[np.minimum(nodes, len(self.child) - 1), self.column[data]]


@lru_cache(maxsize=1)
def _trie(pieces: tuple[bytes, ...], weights: tuple[float, ...]) -> Trie:
    """Kept for the next task of the same worker."""
    return Trie(pieces, np.array(weights))


class Lattice:
    """The lattices of many chunks side by side; a node is a byte position."""

    def __init__(self, chunks: list[bytes], trie: Trie):
        size = np.fromiter(map(len, chunks), np.int64, len(chunks))
        data = np.frombuffer(b"\0".join(chunks) + b"\0", np.uint8)
        self.start = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
        self.end = np.repeat(self.start + size, size + 1)  # of the chunk that a node is in
        nodes = np.arange(len(data))
        heads = nodes[(nodes < self.end) & ((data & 0xC0) != 0x80)]
        width = np.diff(np.append(heads, len(data)))
        width = np.minimum(width, self.end[heads] - heads)
        at, state, depth = heads, np.zeros(len(heads), np.int64), 0
        covered = np.zeros(len(data), bool)
        whole = np.zeros(len(data), np.int64)
        whole[heads] = width
        edges = []
        while len(at):
            state = trie.next(state, data[at + depth])
            depth += 1
            full = trie.piece[state] >= 0
            edges.append((at[full], np.full(full.sum(), depth), trie.piece[state[full]]))
            covered[at[full & (whole[at] == depth)]] = True
            go = (state > 0) & (at + depth < self.end[at])
            at, state = at[go], state[go]
        spelled = np.repeat(heads[~covered[heads]], width[~covered[heads]])
        first = np.flatnonzero(np.diff(spelled, prepend=-1))
        spelled = spelled + np.arange(len(spelled)) - np.repeat(first, np.diff(np.append(first, len(spelled))))
        edges.append((spelled, np.ones(len(spelled), np.int64), trie.byte[data[spelled]]))
        self.first = np.concatenate([[0], np.cumsum(sum(np.bincount(at, minlength=len(data)) for at, _, _ in edges))])
        source, length, self.piece = (np.empty(self.first[-1], np.int32) for _ in range(3))
        free = self.first[:-1].copy()
        for at, width, piece in reversed(edges):  # long pieces first; a node has one of each length
            source[free[at]], length[free[at]], self.piece[free[at]] = at, width, piece
            free[at] += 1
        self.target = source + length
        self._weigh(source, trie.weights)

    def _weigh(self, source: np.ndarray, weights: np.ndarray) -> None:
        """Probability of each edge among those of its node, from the ends backwards."""
        left = self.end[source] - source
        order = np.argsort(left.astype(np.uint16) if left.max() < 1 << 16 else left, kind="stable")
        total, score = np.zeros(len(self.end)), weights[self.piece]
        ends = np.cumsum(np.bincount(left))
        for low, high in zip(ends, ends[1:]):
            if high == low:
                continue
            edges = order[low:high]
            from_here = source[edges]
            score[edges] += total[self.target[edges]]
            found = score[edges]
            own = np.flatnonzero(np.diff(from_here, prepend=-1))
            most = np.maximum.reduceat(found, own)
            weight = np.exp(found - np.repeat(most, np.diff(np.append(own, len(edges)))))
            total[from_here[own]] = most + np.log(np.add.reduceat(weight, own))
        self.log_p = np.minimum(score - total[source], 0)
        summed = np.cumsum(np.exp(self.log_p))
        self.upto = summed - np.concatenate([[0], summed])[self.first[source]]
        self.upto[self.first[1:][np.diff(self.first) > 0] - 1] = 2  # the last edge takes what rounding leaves

    def draw(self, chunk: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A random path for each chunk: log probabilities, numbers of edges, and all edges in order."""
        at, who, log_p = self.start[chunk], np.arange(len(chunk)), np.zeros(len(chunk))
        count, steps = np.zeros(len(chunk), np.int64), []
        while len(who):
            edge, level = self.first[at], uniform(seed[who], len(steps))
            over = np.flatnonzero(self.upto[edge] <= level)
            while len(over):
                edge[over] += 1
                over = over[self.upto[edge[over]] <= level[over]]
            log_p[who] += self.log_p[edge]
            count[who] += 1
            steps.append((who, edge))
            at = self.target[edge]
            go = at < self.end[at]
            at, who = at[go], who[go]
        begin = np.cumsum(count) - count
        edges = np.empty(int(count.sum()), np.int64)
        for k, (who, edge) in enumerate(steps):
            edges[begin[who] + k] = edge
        return log_p, count, edges

    def draw_other(self, chunk: int, taken: list[tuple[int, ...]], levels: np.ndarray) -> tuple[int, ...]:
        """A random path of one chunk that isn't among those taken."""
        node, end, path, reached = int(self.start[chunk]), int(self.end[self.start[chunk]]), (), 1.0
        mass_of = [(other, float(np.exp(self.log_p[list(other)].sum()))) for other in taken]
        while node < end:
            low, high = int(self.first[node]), int(self.first[node + 1])
            mass = [reached * p for p in np.exp(self.log_p[low:high]).tolist()]
            left = mass.copy()
            for other, p in mass_of:
                if len(other) > len(path) and other[:len(path)] == path:
                    left[other[len(path)] - low] -= p
            left = [x if x > 1e-13 * m else 0.0 for x, m in zip(left, mass)]
            level, pick = levels[len(path) % len(levels)] * sum(left), len(left) - 1
            for k, x in enumerate(left):
                if x > 0:
                    pick, level = k, level - x
                    if level < 0:
                        break
            path += (low + pick,)
            reached, node = mass[pick], int(self.target[low + pick])
        return path


def uniform(seed: np.ndarray, step: int) -> np.ndarray:
    """Numbers between 0 and 1 that depend on the (well mixed) seeds and the step only."""
    return (((seed ^ (seed >> np.uint64(29))) * _STEP[step % len(_STEP)] + _STEP[step // len(_STEP)] >> np.uint64(11)).astype(float) + 0.5) / 2.0**53


_STEP = np.random.default_rng(13).integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)


def _below(top: float, log_mass: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Largest perturbed score in regions of the given masses, known to be under ``top``."""
    with np.errstate(divide="ignore", over="ignore"):
        return -np.logaddexp(-top, np.log(-np.log(uniform(seed, 0))) - log_mass)


def _ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers ``begin``, ``begin + 1``, ... of every range, one range after the other."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + count, count)


class Draw:
    """One sample of each of some texts: where each chunk's path is kept, and bounds of
    the perturbed scores in the regions that branch off at each chunk."""

    def __init__(self, texts: np.ndarray, size: np.ndarray, paths: np.ndarray, log_p: np.ndarray, top: np.ndarray, branch: np.ndarray, seed: np.ndarray):
        self.texts, self.size, self.paths, self.top = texts, size, paths, top
        self.ends = np.concatenate([[0], np.cumsum(size)])
        summed = np.concatenate([[0], np.cumsum(log_p)])
        self.log_prob = np.add.reduceat(log_p, self.ends[:-1])
        self.before = summed[:-1] - np.repeat(summed[self.ends[:-1]], size)
        with np.errstate(divide="ignore"):
            self.bound = _below(np.repeat(top, size), self.before + np.log(-np.expm1(log_p)), seed)
        place = np.arange(len(paths)) - np.repeat(self.ends[:-1], size)
        self.bound[place < np.repeat(branch, size)] = -np.inf  # these belong to the sample it came from

    def best(self) -> tuple[np.ndarray, np.ndarray]:
        """The largest bound of each text, and where it is."""
        most = np.maximum.reduceat(self.bound, self.ends[:-1])
        there = np.flatnonzero(self.bound == np.repeat(most, self.size))
        return most, there[np.searchsorted(there, self.ends[:-1])]


def sample_paths(lattice: Lattice, chunks: np.ndarray, size: np.ndarray, keys: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Up to ``k`` distinct segmentations of texts of at least one chunk each.

    Yields, for each round: the texts that have another one, its edges and their number
    for each text, its log probability, and the probability of being in the sample given
    the threshold that the best one left out sets."""
    begins = np.cumsum(size) - size
    place = (np.arange(len(chunks)) - np.repeat(begins, size)).astype(np.uint64) * np.uint64(0xA0761D6478BD642F)
    seeds = lambda n: mix(np.repeat(mix(keys + np.uint64(n)), size) + place)
    log_p, count, edges = lattice.draw(chunks, seeds(1))
    begin, texts = np.cumsum(count) - count, np.arange(len(size))
    draws = [Draw(texts, size, np.arange(len(chunks)), log_p, -np.log(-np.log(uniform(mix(keys), 0))), 0 * size, seeds(2))]
    taken: dict[tuple[int, int], list[tuple[int, ...]]] = {}
    while True:
        top, source, at = np.full(len(size), -np.inf), np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        for n, draw in enumerate(draws):
            most, where = draw.best()
            better = most > top[draw.texts]
            rows = draw.texts[better]
            top[rows], source[rows], at[rows] = most[better], n, where[better]
        rows = np.flatnonzero(top > -np.inf)
        if len(draws) == k or not len(rows):
            break
        own, fresh = seeds(2 * len(draws) + 1), seeds(2 * len(draws) + 2)
        owner = [draws[n] for n in source[rows]]
        local = np.array([np.searchsorted(d.texts, t) for d, t in zip(owner, rows)])
        depth = at[rows] - np.array([d.ends[x] for d, x in zip(owner, local)])
        new = []
        levels = np.stack([uniform(own[begins[rows] + depth], step) for step in range(16)], axis=1)
        here = begins[rows] + depth
        for n, draw, where, chunk, level, again in zip(source[rows].tolist(), owner, at[rows].tolist(), chunks[here].tolist(), levels, mix(own[here])):
            slot = draw.paths[where]
            gone = taken.setdefault((n, where), [tuple(edges[begin[slot]:begin[slot] + count[slot]].tolist())])
            gone.append(lattice.draw_other(chunk, gone, level))
            new.append(gone[-1])
            left = 1 - sum(float(np.exp(lattice.log_p[list(p)].sum())) for p in gone)
            draw.bound[where] = _below(draw.bound[where], draw.before[where] + np.log(left), again[None])[0] if left > 1e-12 else -np.inf
        rest = _ranges(begins[rows] + depth + 1, size[rows] - depth - 1)
        tail_p, tail_count, tail = lattice.draw(chunks[rest], own[rest])
        first, lengths = len(count), np.array(list(map(len, new)))
        new_edges = np.concatenate([np.array(p) for p in new])
        begin = np.concatenate([begin, len(edges) + np.cumsum(lengths) - lengths, len(edges) + len(new_edges) + np.cumsum(tail_count) - tail_count])
        count, edges = np.concatenate([count, lengths, tail_count]), np.concatenate([edges, new_edges, tail])
        log_p = np.concatenate([log_p, np.add.reduceat(lattice.log_p[new_edges], np.cumsum(lengths) - lengths), tail_p])
        # each text's paths: those before the branch, the new one, and fresh ones after it
        kept = np.concatenate([d.paths for d in draws])
        offset = np.cumsum([0, *(len(d.paths) for d in draws)])[source[rows]]
        ends = np.cumsum(size[rows]) - size[rows]
        paths = np.empty(int(size[rows].sum()), np.int64)
        paths[_ranges(ends, depth)] = kept[_ranges(offset + at[rows] - depth, depth)]
        paths[ends + depth] = first + np.arange(len(rows))
        paths[_ranges(ends + depth + 1, size[rows] - depth - 1)] = first + len(rows) + np.arange(len(rest))
        draws.append(Draw(rows, size[rows], paths, log_p[paths], top[rows], depth + 1, fresh[_ranges(begins[rows], size[rows])]))
    for draw in draws:
        with np.errstate(over="ignore"):
            inclusion = -np.expm1(-np.exp(draw.log_prob - top[draw.texts]))
        yield (draw.texts, edges[_ranges(begin[draw.paths], count[draw.paths])], np.add.reduceat(count[draw.paths], draw.ends[:-1]),
               draw.log_prob, inclusion)


def sample_segmentations(docs: DataFrame, model_file: str, k: int = 2, seed: int = 0) -> DataFrame:
    """``k`` distinct segmentations of every text of ``docs (doc_id, text)``.

    One row each: ``sample`` (from 0, best first), ``pieces`` (vocabulary ids), ``log_prob``,
    ``inclusion`` and ``exact`` (whether the pieces decode to the text).  Texts with fewer
    segmentations have fewer rows.  Draws depend on ``seed`` and ``doc_id`` only, so repeated
    rows get the same ones; NULL ids share a key.  NULL and empty texts have one segmentation
    without pieces.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_pieces(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, weights = vocabulary.value
        trie, table = _trie(tuple(pieces), tuple(weights)), np.array(pieces, object)
        for part in (p for batch in batches for p in text_slices(batch, limit=1 << 18)):
            texts = [(b" " + t.encode()) if t else b"" for t in part.column("text").to_pylist()]
            found = [CHUNK.findall(t) for t in texts]
            size = np.fromiter(map(len, found), np.int64, len(found))
            empty, filled = np.flatnonzero(size == 0), np.flatnonzero(size)
            ids = part.column("doc_id")
            if len(empty):
                yield _rows(ids.take(pa.array(empty)), 0, np.empty(0, np.int32), 0 * empty, 0.0 * empty, 0.0 * empty + 1, empty == empty)
            if not len(filled):
                continue
            every = [c for chunks in found for c in chunks]
            number = {c: i for i, c in enumerate(dict.fromkeys(every))}
            chunks = np.fromiter(map(number.__getitem__, every), np.int64, len(every))
            keys = mix(ids.take(pa.array(filled)).fill_null(-1).to_numpy().view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
            lattice = Lattice(list(number), trie)
            for n, (rows, edges, count, log_prob, inclusion) in enumerate(sample_paths(lattice, chunks, size[filled], keys, k)):
                spelled, ends = lattice.piece[edges], np.concatenate([[0], np.cumsum(count)])
                exact = np.ones(len(rows), bool)
                if b"".join(table[spelled]) != b"".join([texts[i] for i in filled[rows]]):
                    exact = [b"".join(table[spelled[a:b]]) == texts[i] for i, a, b in zip(filled[rows], ends, ends[1:])]
                yield _rows(ids.take(pa.array(filled[rows])), n, spelled.astype(np.int32), count, log_prob, inclusion, np.array(exact))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, RESULT)


def _rows(doc_ids: pa.Array, n: int, pieces: np.ndarray, count: np.ndarray, log_prob: np.ndarray, inclusion: np.ndarray, exact: np.ndarray) -> pa.RecordBatch:
    ends = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
    return pa.record_batch({"doc_id": doc_ids, "sample": np.full(len(doc_ids), n, np.int32), "pieces": pa.ListArray.from_arrays(ends, pieces),
                            "log_prob": log_prob, "inclusion": inclusion, "exact": exact})


def decode(segmented: DataFrame, model_file: str) -> DataFrame:
    """``segmented`` with the ``text`` that its ``pieces`` stand for (NULL pieces: NULL)."""
    vocabulary = segmented.sparkSession.sparkContext.broadcast(read_pieces(model_file)[0])

    @F.pandas_udf("string")
    def text_of(column):
        pieces = vocabulary.value
        return column.map(lambda ids: None if ids is None else b"".join(pieces[i] for i in ids)[1:].decode())

    return segmented.withColumn("text", text_of("pieces"))
