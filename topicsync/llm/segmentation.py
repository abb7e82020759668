"""Sampled SentencePiece segmentations of documents, without replacement, and decoding.

A text is a lattice of vocabulary pieces, and a piece's probability falls with
its rank in the vocabulary. Each document gets the ``samples`` segmentations of
its whole text with the highest perturbed log-probability (Gumbel top-k), which
are distinct samples without replacement:

* The first path is drawn from the lattice. Its perturbed score bounds those of
  all paths that leave it, and each place where paths can leave it has a best
  score of its own, drawn below that bound.
* The place with the highest such score is where the next path leaves, and so
  on: a best-first search that only follows paths it returns.

The next best score of all gives each path's inclusion probability. All random
numbers are hashes of the row's key and the place in its text, so a rerun or
another partitioning gives the same samples.

Pieces do not reach across the start of a word or a line, which is checked when
the model is loaded, so the lattice is built once for each distinct word of a
batch. A character without a piece is spelled in bytes.

Results for odd input: a NULL or empty text has one segmentation, of no pieces.
A text with fewer segmentations than asked for has them all, each certain to be
included. Repeated rows get equal samples. Long texts are segmented whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import log
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor

SAMPLES = 2
#: Characters of a batch that are segmented together, about. Larger batches share little more
#: work, take more memory and no longer fit the processor's cache.
BATCH_CHARS = 1 << 19
SPACE = "▁"
_WORD = re.compile("\n|▁*[^▁\n]+|▁+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Numbers above 0 and below 1 that depend on nothing but the keys."""
    value = np.zeros(1, np.uint64)
    for key in keys:
        value = (value ^ np.asarray(key).astype(np.uint64)) * _STEP
        value ^= value >> np.uint64(31)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(29)
    return ((value >> np.uint64(12)).astype(np.float64) + 0.5) / float(1 << 52)


def below(bound: np.ndarray | float, location: np.ndarray | float, chance: np.ndarray | float) -> np.ndarray:
    """Gumbel numbers at ``location`` that are known to be at most ``bound``."""
    with np.errstate(divide="ignore"):
        return -np.logaddexp(-np.asarray(bound), np.log(-np.log(chance)) - location)


class Pieces:
    """The model's vocabulary as a tree of characters, with log-probabilities."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        self.text: list[bytes] = []
        self.byte_ids = np.zeros(256, np.int64)
        usable: list[tuple[str, int]] = []
        for k in range(size):
            piece = processor.id_to_piece(k)
            if processor.is_byte(k):
                value = int(piece[3:-1], 16)
                self.byte_ids[value] = k
                self.text.append(bytes([value]))
            else:
                self.text.append(piece.replace(SPACE, " ").encode())
                if not (processor.is_control(k) or processor.is_unknown(k) or processor.is_unused(k)):
                    usable.append((piece, k))
                    if len(_WORD.findall(piece)) != 1:
                        raise ValueError(f"piece {piece!r} reaches across the start of a word")
        # A piece's share falls with its rank, as words' frequencies do in running text.
        rank = np.argsort(np.argsort([-processor.get_score(k) for _, k in usable], kind="stable"), kind="stable")
        share = 1 / (rank + 2.7)
        log_share = np.log(share / share.sum())
        self.byte_cost = float(log_share.min())
        self.limit = max(len(p) for p, _ in usable)
        nodes: dict[tuple[int, int], int] = {}
        self.piece = [-1]
        self.cost = [0.0]
        for (piece, k), cost in zip(usable, log_share):
            node = 0
            for char in piece:
                key = (node, ord(char))
                if key not in nodes:
                    nodes[key] = len(self.piece)
                    self.piece.append(-1)
                    self.cost.append(0.0)
                node = nodes[key]
            self.piece[node], self.cost[node] = k, cost
        # A table by character for the first step, which every position takes; 0 where no piece begins.
        self.roots = np.zeros(0x110000, np.int64)
        for (node, code), child in nodes.items():
            if not node:
                self.roots[code] = child
        self._place(np.array([(a << 21) | c for a, c in nodes], np.int64), np.array(list(nodes.values()), np.int64))
        self.piece, self.cost = np.array(self.piece, np.int64), np.array(self.cost)

    def _place(self, keys: np.ndarray, children: np.ndarray) -> None:
        """Put the tree's steps in a table by hash, each in the next free place."""
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys, self.next = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.int64)
        places = self._hash(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[places] < 0)
            first = free[np.unique(places[free], return_index=True)[1]]
            self.keys[places[first]], self.next[places[first]] = keys[first], children[first]
            left = np.ones(len(keys), bool)
            left[first] = False
            keys, children, places = keys[left], children[left], (places[left] + 1) & (len(self.keys) - 1)

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _STEP) >> np.uint64(64 - self.bits)).view(np.int64)

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The node that each character leads to from a node; 0 where there is none."""
        keys = (nodes << 21) | codes
        places = self._hash(keys)
        held = self.keys[places]
        found = np.where(held == keys, self.next[places], 0)
        others = np.flatnonzero((held != keys) & (held >= 0))
        while len(others):
            places[others] = (places[others] + 1) & (len(self.keys) - 1)
            held = self.keys[places[others]]
            hit = held == keys[others]
            found[others[hit]] = self.next[places[others[hit]]]
            others = others[~hit & (held >= 0)]
        return found

    def decode(self, ids: Sequence[int]) -> str:
        """The text that the ids spell; the blank put before each text is left out."""
        return self.spell(ids).decode("utf-8", "replace")[1:]

    def spell(self, ids: Sequence[int]) -> bytes:
        return b"".join(map(self.text.__getitem__, ids))


class Lattice:
    """The pieces that fit at every character of some words, likeliest first.

    Position ``p`` has the edges ``first[p]`` to ``first[p + 1]``. ``chance`` is an
    edge's probability among them, with all that can follow.
    """

    def __init__(self, pieces: Pieces, words: Sequence[str]):
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.end = np.cumsum(lengths)
        self.start = self.end - lengths
        left = np.repeat(self.end, lengths) - np.arange(len(codes))  # characters up to the word's end
        starts, sizes, ids, costs = [], [], [], []
        fitting, places = np.zeros(len(codes), np.int64), []  # edges of each position so far, and each edge's place among them
        at = np.arange(len(codes))
        for size in range(1, pieces.limit + 1):
            if size > 1:
                node = pieces.step(node, codes[at + size - 1])
                hit = node > 0
                node = node[hit]
            else:
                node = pieces.roots[codes]
                hit = node > 0
                # Characters without a piece of their own are spelled in bytes.
                spelled = np.flatnonzero(pieces.piece[node] < 0)  # also the root, which stands for none
                code = codes[spelled]
                number = 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)
                starts.append(spelled)
                places.append(fitting[spelled])
                fitting[spelled] += 1
                sizes.append(np.ones(len(spelled), np.int64))
                ids.append(np.where(code < 128, pieces.byte_ids[np.minimum(code, 127)], -code))
                costs.append(number * pieces.byte_cost)
                node = node[hit]
            at = at[hit]
            full = pieces.piece[node] >= 0
            starts.append(at[full])
            places.append(fitting[at[full]])
            fitting[at[full]] += 1
            sizes.append(np.full(full.sum(), size))
            ids.append(pieces.piece[node[full]])
            costs.append(pieces.cost[node[full]])
            more = left[at] > size
            at, node = at[more], node[more]
            if not len(at):
                break
        starts, sizes, ids, costs = map(np.concatenate, (starts, sizes, ids, costs))

        # Log-probability of all ways from a position to its word's end, from the ends backwards.
        onward = np.zeros(len(codes) + 1)
        # By position, the shortest piece first, so that sums and ties come out alike in any batch.
        self.first = np.append(0, np.cumsum(fitting))
        by_start = np.empty(len(starts), np.int64)
        by_start[self.first[starts] + np.concatenate(places)] = np.arange(len(starts))
        far = left[starts[by_start]]
        # Numbers of 16 bits are sorted much faster.
        levels_first = np.argsort(far.astype(np.uint16) if far.max() < 1 << 16 else far, kind="stable")
        order = by_start[levels_first]
        starts, sizes, ids, costs = (x[order] for x in (starts, sizes, ids, costs))
        levels = np.flatnonzero(np.diff(left[starts], prepend=0, append=0)) if len(starts) else []
        total = costs.copy()
        for a, b in zip(levels[:-1], levels[1:]):
            rest = left[starts[a:b]] > sizes[a:b]
            total[a:b] += np.where(rest, onward[starts[a:b] + sizes[a:b]], 0.0)
            own = np.flatnonzero(np.diff(starts[a:b], prepend=-1))
            onward[starts[a:b][own]] = np.logaddexp.reduceat(total[a:b], own)
        chance = np.exp(total - onward[starts])
        back = np.empty(len(order), np.int64)
        back[levels_first] = np.arange(len(order))
        unlikely = ((1 - np.minimum(chance, 1)) * (1 << 31)).astype(np.int64)
        order = back[np.argsort(((starts << 32) + unlikely)[back], kind="stable")]
        self.ids, self.to, self.chance = ids[order], (starts + sizes)[order], chance[order]
        # Up to which number each edge is drawn; the last one's limit is out of reach.
        summed = np.cumsum(self.chance)
        before = np.append(0, summed)[self.first[:-1]]
        self.limit = summed - np.repeat(before, np.diff(self.first))
        self.limit[self.first[1:] - 1] = 2.0
        only = np.zeros(len(self.ids), bool)
        only[self.first[:-1][np.diff(self.first) == 1]] = True
        begins = np.zeros(len(codes), bool)
        begins[self.start] = True
        self.opens = begins[starts[order]]
        with np.errstate(divide="ignore"):
            self.log_chance = np.log(self.chance)
            self.log_others = np.where(only, -np.inf, np.log1p(-np.minimum(self.chance, 1 - 1e-16)))

    def draw(self, words: np.ndarray, keys: np.ndarray, sample: int) -> tuple[np.ndarray, np.ndarray]:
        """A path through each word, as edges one after another, and where each word's edges begin."""
        at, end = self.start[words], self.end[words]
        active = np.arange(len(words))
        taken = []
        while len(active):
            chance = uniform(keys[active], (sample << 32) + len(taken))
            edge = self.first[at]
            again = np.flatnonzero(chance >= self.limit[edge])
            while len(again):
                edge[again] += 1
                again = again[chance[again] >= self.limit[edge[again]]]
            taken.append((active, edge))
            at = self.to[edge]
            more = at < end
            active, at, end = active[more], at[more], end[more]
        counts = np.zeros(len(words), np.int64)
        for words_left, _ in taken:
            counts[words_left] += 1
        begin = np.append(0, np.cumsum(counts))
        path = np.empty(begin[-1], np.int64)
        for step, (words_left, edge) in enumerate(taken):
            path[begin[words_left] + step] = edge
        return path, begin


class _Path:
    """A path of one document, and the best perturbed score of the paths that leave it at each edge."""

    def __init__(self, lattice: Lattice, edges: np.ndarray, score: float, since: int, chance: np.ndarray):
        self.edges = edges
        steps = np.cumsum(lattice.log_chance[edges])
        self.log_prob = float(steps[-1])
        self.before = np.append(0, steps[:-1])
        self.leaving = np.full(len(edges), -np.inf)
        others = self.before[since:] + lattice.log_others[edges[since:]]
        self.leaving[since:] = below(score, others, chance)
        self.taken: dict[int, list[int]] = {}


def sample_paths(lattice: Lattice, key: int, drawn: Sequence[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, float, float]]:
    """Edges, log-probability and log inclusion probability of distinct paths through one document.

    ``drawn`` has an independent path for each sample, with the first edge of each word.
    """
    draw = Random(key)
    score = -log(-log(draw.random() or 0.5))
    paths = [_Path(lattice, drawn[0][0], score, 0, uniform(key, 1 << 61, np.arange(len(drawn[0][0]))))]
    for sample in range(1, len(drawn) + 1):
        best = [int(p.leaving.argmax()) for p in paths]
        which = max(range(len(paths)), key=lambda k: paths[k].leaving[best[k]])
        path, step = paths[which], best[which]
        score = float(path.leaving[step])
        if score == -np.inf or sample == len(drawn):
            break
        paths.append(_leave(lattice, path, step, score, key, sample, draw, *drawn[sample]))
    with np.errstate(over="ignore"):
        # P(perturbed score > limit) = 1 - exp(-exp(log_prob - limit)), in logarithms.
        included = [0.0 if score == -np.inf else _log_included(p.log_prob - score) for p in paths]
    return [(p.edges, p.log_prob, q) for p, q in zip(paths, included)]


def _log_included(over: float) -> float:
    return over if over < -30 else float(np.log(-np.expm1(-np.exp(min(over, 700.0)))))


def _leave(lattice: Lattice, path: _Path, step: int, score: float, key: int, sample: int,
           draw: Random, fresh: np.ndarray, begin: np.ndarray) -> _Path:
    """The path that leaves another one at ``step`` with the given score."""
    old = int(path.edges[step])
    position = int(lattice.first.searchsorted(old, side="right")) - 1
    taken = path.taken.setdefault(step, [old])
    left = [e for e in range(lattice.first[position], lattice.first[position + 1]) if e not in taken]
    edge = draw.choices(left, lattice.chance[left])[0]
    taken.append(edge)
    rest = sum(float(lattice.chance[e]) for e in left if e != edge)
    path.leaving[step] = below(score, path.before[step] + log(rest), draw.random() or 0.5) if rest > 0 else -np.inf
    # The rest of the word is drawn here; all later words come from the fresh path.
    word = int(np.count_nonzero(lattice.opens[path.edges[:step + 1]])) - 1
    own = [edge]
    end = lattice.end[lattice.end.searchsorted(position, side="right")]
    while lattice.to[own[-1]] < end:
        at = lattice.to[own[-1]]
        after = range(lattice.first[at], lattice.first[at + 1])
        own.append(draw.choices(after, lattice.chance[after.start:after.stop])[0])
    edges = np.concatenate([path.edges[:step], own, fresh[begin[word + 1]:]])
    return _Path(lattice, edges, score, step + 1, uniform(key, (1 << 61) + sample, np.arange(len(edges) - step - 1)))


def segment(pieces: Pieces, texts: Sequence[str | None], keys: Sequence[int], samples: int) -> Iterator[list[tuple[np.ndarray, float, float]]]:
    """For each text its sampled segmentations: ids, log-probability and log inclusion probability."""
    found: list[str] = []
    sizes = []
    for text in texts:
        own = _WORD.findall(SPACE + text.replace(" ", SPACE)) if text else []
        found += own
        sizes.append(len(own))
    numbers = {word: k for k, word in enumerate(dict.fromkeys(found))}
    words = np.fromiter(map(numbers.__getitem__, found), np.int64, len(found))
    lattice = Lattice(pieces, list(numbers)) if numbers else None
    sizes = np.array(sizes, np.int64)
    ends = np.cumsum(sizes)
    place = np.arange(len(words)) - np.repeat(ends - sizes, sizes)
    own = np.repeat(np.asarray(keys, np.int64), sizes)
    mixed = (uniform(own, place) * float(1 << 52)).astype(np.int64)
    drawn = [lattice.draw(words, mixed, s) for s in range(samples)] if lattice else []
    for key, size, end in zip(keys, sizes, ends):
        if not size:
            yield [(np.zeros(0, np.int64), 0.0, 0.0)]
            continue
        mine = []
        for path, begin in drawn:
            edges = begin[end - size:end + 1]
            mine.append((path[edges[0]:edges[-1]], edges - edges[0]))
        yield [(_spelled(pieces, lattice.ids[edges]), p, q) for edges, p, q in sample_paths(lattice, key, mine)]


def _spelled(pieces: Pieces, ids: np.ndarray) -> np.ndarray:
    """Ids with the bytes of characters that have no piece, which are given as negative codes."""
    if (ids >= 0).all():
        return ids
    parts = []
    at = 0
    for k in np.flatnonzero(ids < 0):
        parts += [ids[at:k], pieces.byte_ids[list(chr(-ids[k]).encode("utf-8", "surrogatepass"))]]
        at = k + 1
    return np.concatenate([*parts, ids[at:]])


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def sample_segmentations(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text",
                         samples: int = SAMPLES, with_ids: bool = True, keep: Sequence[str] = (),
                         batch_chars: int = BATCH_CHARS) -> DataFrame:
    """One row for each document and sampled segmentation, ``sample`` counting from 0.

    About ``batch_chars`` characters are worked on at once, which takes some 130
    bytes of memory each.

    The rows stay in the order of the documents. Columns: those in ``keep``, ``id``, ``sample``, ``n_tokens``, ``log_prob``, ``log_inclusion``,
    ``decoded`` (whether the ids decode to the text) and, if wanted, ``token_ids``.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col).alias("key"), F.col(text_col).alias("text"), *keep)
    names = [*keep, "id", "sample", "n_tokens", "log_prob", "log_inclusion", "decoded", *(["token_ids"] if with_ids else [])]

    def segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared.value)
        for batch in batches:
            for part in _slices(batch, batch_chars):
                texts = part.column(2).to_pylist()
                rows, made = [], []
                for row, found in enumerate(segment(pieces, texts, part.column(1).to_pylist(), samples)):
                    text = (" " + texts[row].replace(SPACE, " ")).encode("utf-8", "surrogatepass") if texts[row] else b""
                    for sample, (ids, log_prob, included) in enumerate(found):
                        rows.append(row)
                        made.append((sample, len(ids), log_prob, included, pieces.spell(ids.tolist()) == text, ids))
                sample, size, log_prob, included, decoded, ids = zip(*made)
                rows = pa.array(rows)
                arrays = [*(column.take(rows) for column in part.columns[3:]), part.column(0).take(rows), pa.array(sample, pa.int32()), pa.array(size, pa.int64()),
                          pa.array(log_prob), pa.array(included), pa.array(decoded)]
                if with_ids:
                    ends = pa.array(np.append(0, np.cumsum(size)), pa.int32())
                    arrays.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    schema = source.select(*keep, "id").schema
    for name, kind in zip(names[len(keep) + 1:], ("integer", "long", "double", "double", "boolean")):
        schema = schema.add(name, kind)
    if with_ids:
        schema = schema.add("token_ids", ArrayType(IntegerType()))
    return source.mapInArrow(segmented, schema)


def _slices(batch: pa.RecordBatch, batch_chars: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``batch_chars`` characters each, or one text."""
    start = size = 0
    for k, text in enumerate(batch.column(2)):
        length = len(text.as_buffer()) if text.is_valid else 0
        if k > start and size + length > batch_chars:
            yield batch.slice(start, k - start)
            start, size = k, 0
        size += length
    if len(batch) > start:
        yield batch.slice(start)


def decode(tokens: DataFrame, model_file: str, ids_col: str = "token_ids", into: str = "text") -> DataFrame:
    """The rows with the text that their ids spell in ``into``."""
    with open(model_file, "rb") as file:
        shared = tokens.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in tokens.columns if c != into]
    source = tokens.select(*kept)
    at = kept.index(ids_col)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared.value)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(ids) for ids in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*kept, into])

    return source.mapInArrow(decoded, source.select("*").schema.add(into, "string"))


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled segmentations of every document: ids, size, probabilities and whether they decode to the text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(docs, model).withColumnRenamed("id", "doc_id")
