"""Log-likelihood of documents under a gated recurrent language model with a class-factored softmax."""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalfold.llm.folds import held_out
from signalfold.llm.words import WordReader, Words, sliced_words, white_space

#: The token after the last word of a document.
END = np.uint64(0x51ED270B7F3A92C5)
HIDDEN = 16
#: Classes of words outside the output vocabulary: by last byte, non-ASCII letters and length.
SHAPES = 24
WINDOW = 32
#: Documents are learnt side by side in this many streams, from this many tokens at a time.
STREAMS = 256
LEARNT_TOKENS = 1 << 20
#: States whose scores are held at once, so that they stay in a core's cache.
TILE = 512
#: Documents are scored side by side in groups of this size, this many tokens of each at a time.
SCORED_DOCUMENTS = 512
SCORED_TOKENS = 128
#: Values of the model in one row when weights are exchanged.
CHUNK = 4096
#: Text that is scored together, and (block, word) pairs that are counted together.
BLOCK_BYTES = 12_000_000
BUCKET_PAIRS = 3_000_000


def word_shapes(data: np.ndarray, words: Words) -> np.ndarray:
    """A number below :data:`SHAPES` for each word."""
    last = data[words.ends - 1]
    kind = np.select([last == ord("."), last == ord(","), (last < 48) | ((last > 57) & (last < 65))], [1, 2, 3], 0)
    high = np.concatenate([[0], np.cumsum(data >= 0x80)])
    length = words.ends - words.starts
    return (kind * 2 + (high[words.ends] > high[words.starts])) * 3 + (length > 6) + (length > 10)


def tokens(reader: WordReader, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and shapes of all tokens of a text column, each text closed by :data:`END`, and the texts' bounds."""
    hashes, shapes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for _, _, data, words in sliced_words(reader, column):
        hashes.append(np.insert(words.hashes, words.rows[1:], END))
        shapes.append(np.insert(word_shapes(data, words), words.rows[1:], 0))
        sizes.append(np.diff(words.rows) + 1)
    return np.concatenate(hashes), np.concatenate(shapes), np.cumsum(np.concatenate(sizes))


@dataclass
class Vocabulary:
    """Output words in order of their hashes, their places by frequency, and what is known of the rest by shape."""

    hashes: np.ndarray
    places: np.ndarray
    head_counts: np.ndarray
    shape_tokens: np.ndarray
    shape_words: np.ndarray
    tokens: int
    words: int

    @property
    def width(self) -> int:
        """Words in a class: about as many as there are classes."""
        return max(1, math.isqrt(len(self.places)))

    @property
    def classes(self) -> int:
        return -(-len(self.places) // self.width)

    def numbers(self, hashes: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token as the model names it and as it reads it.

        Both are its place in the vocabulary. Outside it, the model names a word's shape, after all whole classes, and
        reads one of ``width`` embeddings of that shape, chosen by the word's hash.
        """
        first = self.classes * self.width
        read = first + shapes * self.width + (hashes % np.uint64(self.width)).astype(np.int64)
        if not len(self.hashes):
            return first + shapes, read
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        inside = self.hashes[at] == hashes
        return np.where(inside, self.places[at], first + shapes), np.where(inside, self.places[at], read)


def _log_softmax(scores: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The logarithm of the probability that each column of scores gives to its ``wanted`` row. Overwrites the scores."""
    scores -= scores.max(axis=0)
    own = scores[wanted, np.arange(len(wanted))]
    np.exp(scores, out=scores)
    return own - np.log(scores.sum(axis=0))


def _to_errors(scores: np.ndarray, wanted: np.ndarray, weight: np.ndarray) -> None:
    """Turn each column of scores into the slopes of its loss, times its ``weight``, in place."""
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= weight / scores.sum(axis=0)
    scores[wanted, np.arange(len(wanted))] -= weight


def _tiles(start: int, stop: int) -> Iterator[slice]:
    return (slice(at, min(at + TILE, stop)) for at in range(start, stop, TILE))


class GatedModel:
    """One layer of gated recurrent units. It names the next token's class, then its word in the class."""

    def __init__(self, vocabulary: Vocabulary):
        random, v = np.random.default_rng(11), vocabulary
        self.heads, self.width = v.classes, v.width
        counts = np.zeros(self.heads * self.width)
        counts[: len(v.head_counts)] = v.head_counts
        per_class = np.r_[counts.reshape(-1, self.width).sum(1), v.shape_tokens] + 1.0
        inputs = (self.heads + SHAPES) * self.width + 1
        self.p = {
            "inputs": random.normal(0, 0.1, (inputs, 3 * HIDDEN)),
            "state": random.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)),
            "class": random.normal(0, 0.05, (HIDDEN, self.heads + SHAPES)),
            "class_bias": np.log(per_class / per_class.sum()),
            "word": random.normal(0, 0.05, (self.heads, HIDDEN, self.width)),
            "word_bias": np.log(np.maximum(counts, 1e-9)).reshape(-1, self.width),
        }
        self.p = {k: x.astype(np.float32) for k, x in self.p.items()}

    def class_of(self, number: np.ndarray) -> np.ndarray:
        first = self.heads * self.width
        return np.where(number < first, number // self.width, self.heads + number - first)

    def outputs(self) -> tuple[np.ndarray, np.ndarray]:
        """Weights of the classes' and the words' scores, each with its biases as one more row, for states that end in a one."""
        p = self.p
        return np.concatenate([p["class"], p["class_bias"][None]]), np.concatenate([p["word"], p["word_bias"][:, None]], axis=1)

    def by_class(self, group: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """An order of tokens by their classes, and where each class of output words then lies. Other tokens come last."""
        order = np.argsort(group.astype(np.uint16 if self.heads + SHAPES < 1 << 16 else np.int64), kind="stable")
        edges = np.searchsorted(group[order], np.arange(self.heads + 1))
        return order, [(int(k), slice(edges[k], edges[k + 1])) for k in np.flatnonzero(np.diff(edges))]

    def step(self, x: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one token each, and what they remember of those before. All arrays have one column for each state.

        ``x`` holds the inputs of the tokens read, and then the gates (keep, reset) and the new values.
        """
        u = self.p["state"].T @ state
        gates, new, memory = x[: 2 * HIDDEN], x[2 * HIDDEN :], u[2 * HIDDEN :]
        gates += u[: 2 * HIDDEN]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        new += gates[HIDDEN:] * memory
        np.tanh(new, out=new)
        after = state - new
        after *= gates[:HIDDEN]
        after += new
        return after, memory

    def fit(self, named: np.ndarray, read: np.ndarray, bounds: np.ndarray, rate: float, squares: dict[str, np.ndarray]) -> None:
        """Truncated backpropagation over all tokens once: parallel streams of documents, a window at a time, with the state
        carried on. ``squares`` sums up each weight's squared slopes, which set the length of its steps."""
        streams = int(np.clip(len(named) // (64 * WINDOW), 1, STREAMS))
        length = -(-len(named) // (streams * WINDOW)) * WINDOW
        start = np.full(len(named), False)
        start[bounds[:-1]] = True
        before = np.where(start, len(self.p["inputs"]) - 1, np.r_[0, read[:-1]])
        counted = np.ones(len(named), np.float32)
        target, source, fresh, counted = (
            np.ascontiguousarray(np.pad(x, (0, streams * length - len(x))).reshape(streams, length).T) for x in (named, before, start, counted)
        )
        state = np.zeros((streams, HIDDEN), np.float32)
        for at in range(0, length, WINDOW):
            window = slice(at, at + WINDOW)
            slopes, state = self.slopes(source[window], target[window], fresh[window], counted[window], state)
            for k, (rows, slope) in slopes.items():
                total = squares[k][rows] + slope**2
                squares[k][rows] = total
                self.p[k][rows] -= rate * slope / (np.sqrt(total) + 1e-6)

    def slopes(
        self, source: np.ndarray, target: np.ndarray, fresh: np.ndarray, counted: np.ndarray, state: np.ndarray
    ) -> tuple[dict[str, tuple[np.ndarray | slice, np.ndarray]], np.ndarray]:
        """Slopes of a window's mean loss over its ``counted`` tokens, each with the rows it belongs to, and the state after it."""
        p, h, count = self.p, HIDDEN, source.size
        x = np.ascontiguousarray(p["inputs"].take(source, axis=0).transpose(0, 2, 1))
        carry = (~fresh).astype(x.dtype)
        before, memory = (np.empty((len(x), h, x.shape[2]), x.dtype) for _ in range(2))
        hidden = np.ones((h + 1, *source.shape), x.dtype)
        state = state.T
        for t in range(len(x)):
            np.multiply(state, carry[t], out=before[t])
            state, memory[t] = self.step(x[t], before[t])
            hidden[:h, t] = state

        wanted = target.reshape(count)
        group = self.class_of(wanted)
        order, spans = self.by_class(group)
        wanted, group = wanted[order] % self.width, group[order]
        weight = (counted / max(counted.sum(), 1)).reshape(count)[order]
        hidden = hidden.reshape(h + 1, count).take(order, axis=1)
        to_class, to_word = self.outputs()
        back, classes, rows = np.empty((h, count), x.dtype), np.zeros_like(to_class.T), np.ascontiguousarray(hidden.T)
        for own in _tiles(0, count):
            error = to_class.T @ hidden[:, own]
            _to_errors(error, group[own], weight[own])
            classes += error @ rows[own]
            back[:, own] = p["class"] @ error
        out = {"class": (slice(None), classes[:, :h].T), "class_bias": (slice(None), classes[:, h])}
        if spans:
            inside = spans[-1][1].stop
            error, words = np.empty((self.width, inside), x.dtype), np.empty((len(spans), h + 1, self.width), x.dtype)
            for k, own in spans:
                np.matmul(to_word[k].T, hidden[:, own], out=error[:, own])
            _to_errors(error, wanted[:inside], weight[:inside])
            for i, (k, own) in enumerate(spans):
                np.matmul(hidden[:, own], error[:, own].T, out=words[i])
                back[:, own] += p["word"][k] @ error[:, own]
            named = np.array([k for k, _ in spans])
            out["word"], out["word_bias"] = (named, words[:, :h]), (named, words[:, h])

        place = np.empty(count, np.int64)
        place[order] = np.arange(count)
        back = np.ascontiguousarray(back.take(place, axis=1).reshape(h, *source.shape).transpose(1, 0, 2))
        keep, reset, new = x[:, :h], x[:, h : 2 * h], x[:, 2 * h :]
        # What a slope of a new state is multiplied by on its way to the gates and to the remembered values.
        to_new, to_inputs = (1 - keep) * (1 - new**2), np.empty_like(x)
        to_inputs[:, :h] = (before - new) * keep * (1 - keep)
        to_inputs[:, 2 * h :] = to_new * reset
        to_inputs[:, h : 2 * h] = to_inputs[:, 2 * h :] * memory * (1 - reset)
        carried = np.zeros_like(state)
        for t in reversed(range(len(x))):
            back[t] += carried
            parts = to_inputs[t].reshape(3, h, -1)
            parts *= back[t]
            carried = p["state"] @ to_inputs[t]
            carried += back[t] * keep[t]
            carried *= carry[t]
        out["state"] = slice(None), (before @ to_inputs.transpose(0, 2, 1)).sum(0)
        np.multiply(to_new, back, out=to_inputs[:, 2 * h :])
        seen = np.bincount(source.reshape(count), minlength=len(p["inputs"])) > 0
        which = (np.cumsum(seen) - 1)[source.reshape(count)]
        sums = [np.bincount(which, to_inputs[:, i].reshape(count)) for i in range(3 * h)]
        out["inputs"] = np.flatnonzero(seen), np.stack(sums, axis=1).astype(x.dtype)
        return out, state.T

    def log_likelihoods(self, named: np.ndarray, read: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The natural logarithm of each document's probability, down to its tokens' classes or output words."""
        order = np.argsort(-np.diff(bounds), kind="stable")
        result = np.zeros(len(order))
        for at in range(0, len(order), SCORED_DOCUMENTS):
            own = order[at : at + SCORED_DOCUMENTS]
            result[own] = self._side_by_side(named, read, bounds[own], bounds[own + 1] - bounds[own])
        return result

    def _side_by_side(self, named: np.ndarray, read: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The same for documents given by their first tokens and sizes, the longest first."""
        total, state = np.zeros(len(sizes)), np.zeros((HIDDEN, len(sizes)), np.float32)
        previous = np.full(len(sizes), len(self.p["inputs"]) - 1)
        to_class, to_word = self.outputs()
        left = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
        for at in range(0, len(left), SCORED_TOKENS):
            hidden, places = [], []
            for t, on in enumerate(left[at : at + SCORED_TOKENS], at):
                x = np.ascontiguousarray(self.p["inputs"].take(previous[:on], axis=0).T)
                state = self.step(x, state[:, :on])[0]
                hidden.append(state)
                places.append(first[:on] + t)
                previous = read[places[-1]]
            docs = np.concatenate([np.arange(len(x)) for x in places])
            wanted = named[np.concatenate(places)]
            group = self.class_of(wanted)
            order, spans = self.by_class(group)
            hidden = np.concatenate([np.concatenate(hidden, axis=1), np.ones((1, len(docs)), state.dtype)]).take(order, axis=1)
            wanted, group, part = wanted[order] % self.width, group[order], np.empty(len(docs))
            for own in _tiles(0, len(docs)):
                part[own] = _log_softmax(to_class.T @ hidden[:, own], group[own])
            for k, span in spans:
                for own in _tiles(span.start, span.stop):
                    part[own] += _log_softmax(to_word[k].T @ hidden[:, own], wanted[own])
            total += np.bincount(docs[order], part, len(total))
        return total


def _block_words(blocked: DataFrame, buckets: int) -> DataFrame:
    """The different tokens of each block of documents, with their shapes and counts in training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(white_space())
        for batch in batches:
            blocks = batch.column(3).to_numpy()
            for block in np.unique(blocks):
                own = batch.filter(pa.array(blocks == block))
                hashes, shapes, bounds = tokens(reader, own.column(1))
                trained = np.repeat(~own.column(2).to_numpy(zero_copy_only=False), np.diff(bounds))
                found, at, which = np.unique(hashes, return_index=True, return_inverse=True)
                counts = np.bincount(which, trained, len(found)).astype("<u4")
                shapes, bucket = shapes[at].astype(np.uint8), (found >> np.uint64(32)).astype(np.int64) % buckets
                order = np.argsort(bucket, kind="stable")
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                parts = [order[a:b] for a, b in zip(edges, edges[1:], strict=False)]
                columns = [pa.array([x[i].tobytes() for i in parts], pa.binary()) for x in (found, shapes, counts)]
                names = ["bucket", "block", "words", "shapes", "counts"]
                yield pa.record_batch([pa.array(range(buckets)), pa.array([int(block)] * buckets), *columns], names=names)

    return blocked.mapInArrow(run, "bucket long, block long, words binary, shapes binary, counts binary")


def _counted(block_words: DataFrame, head_words: int) -> DataFrame:
    """For each bucket of words: to every block the words' counts in all, and one row (block -1) with sums and top words."""

    def count(group: pa.Table) -> pa.Table:
        words, shapes, counts = (
            np.frombuffer(b"".join(group[name].to_pylist()), kind)
            for name, kind in (("words", "<u8"), ("shapes", np.uint8), ("counts", "<u4"))
        )
        found, at, which = np.unique(words, return_index=True, return_inverse=True)
        total = np.bincount(which, counts, len(found)).astype(np.int64)
        seen, shape = total > 0, shapes[at].astype(np.int64)
        top = np.argsort(-total, kind="stable")[:head_words]
        top = top[total[top] > 0]
        sums = np.r_[np.bincount(shape, total, SHAPES), np.bincount(shape[seen], minlength=SHAPES)].astype(np.int64)
        sizes = np.cumsum([0, *(len(x) // 8 for x in group["words"].to_pylist())])
        replies = total[which].astype("<u4" if total.max(initial=0) < 1 << 32 else "<u8")
        parts = [replies[a:b].tobytes() for a, b in zip(sizes, sizes[1:], strict=False)]
        return pa.table(
            {
                "block": pa.array([*group["block"].to_pylist(), -1], pa.int64()),
                "words": pa.array([*group["words"].to_pylist(), found[top].tobytes()], pa.binary()),
                "counts": pa.array([*parts, total[top].astype("<u8").tobytes()], pa.binary()),
                "shapes": pa.array([*[None] * len(parts), shape[top].astype("<u1").tobytes()], pa.binary()),
                "sums": pa.array([*[None] * len(parts), sums.tolist()], pa.list_(pa.int64())),
            }
        )

    return block_words.groupBy("bucket").applyInArrow(count, "block long, words binary, counts binary, shapes binary, sums array<long>")


def _vocabulary(counted: DataFrame, head_words: int) -> Vocabulary:
    """The commonest words of the corpus and its sums, from the buckets' own."""
    stats = counted.where("block = -1")
    sums = {r[0]: r[1] for r in stats.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()}
    sums = np.array([sums.get(i, 0) for i in range(2 * SHAPES)])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts, shapes in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                columns = [np.frombuffer(words, "<i8"), np.frombuffer(counts, "<i8"), np.frombuffer(shapes, "u1").astype(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["word", "n", "shape"])

    top = stats.select("words", "counts", "shapes").mapInArrow(unpack, "word long, n long, shape long")
    top = top.orderBy(F.desc("n"), "word").limit(head_words).toArrow()
    hashes, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    shape = top["shape"].to_numpy()
    order = np.argsort(hashes)
    rest = sums[:SHAPES] - np.bincount(shape, counts, SHAPES).astype(np.int64)
    words = sums[SHAPES:] - np.bincount(shape, minlength=SHAPES)
    return Vocabulary(hashes[order], order, counts, rest, words, int(sums[:SHAPES].sum()), int(sums[SHAPES:].sum()))


def _weights(model: GatedModel) -> np.ndarray:
    return np.concatenate([x.ravel() for x in model.p.values()])


def _with_weights(model: GatedModel, weights: np.ndarray) -> GatedModel:
    """The same model with other weights, all in one row as :func:`_weights` gives them."""
    other, at = copy.copy(model), np.cumsum([0, *(x.size for x in model.p.values())])
    parts = zip(model.p.items(), at, at[1:], strict=False)
    other.p = {k: weights[a:b].reshape(x.shape).astype(np.float32) for (k, x), a, b in parts}
    return other


def _sums(rows: DataFrame) -> DataFrame:
    """Sums of all replicas' weights, one row for each chunk of the model. A task holds sums only, however many replicas there are."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for chunk, learnt, weights in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                own = sums.setdefault(chunk, [0, 0.0])
                own[0] += learnt
                own[1] = own[1] + np.frombuffer(weights, "<f8")
        if sums:
            columns = [pa.array(sums), pa.array([n for n, _ in sums.values()]), pa.array([x.tobytes() for _, x in sums.values()])]
            yield pa.record_batch(columns, names=["chunk", "learnt", "weights"])

    return rows.repartition("chunk").mapInArrow(add, "chunk long, learnt long, weights binary")


def trained_model(texts: DataFrame, vocabulary: Vocabulary, rounds: int) -> GatedModel:
    """A model that has learnt from every row of ``texts`` (``doc_id``, ``text``) once.

    In each round the partitions read their own share of the documents, dealt to rounds by a hash, and each improves its
    own replica of the model. The next round starts from the replicas' mean, weighted by the tokens they have read.
    """
    model = GatedModel(vocabulary)
    for turn in range(rounds):
        sent = texts.sparkSession.sparkContext.broadcast((vocabulary, model))

        def learn(batches: Iterator[pa.RecordBatch], sent=sent, rate=0.2 / (1 + turn)) -> Iterator[pa.RecordBatch]:
            v, start = sent.value
            replica = _with_weights(start, _weights(start))
            squares = {k: np.zeros_like(x) for k, x in replica.p.items()}
            reader, learnt, waiting, held = WordReader(white_space()), 0, [], 0

            def read_waiting() -> None:
                hashes, shapes = (np.concatenate([w[i] for w in waiting]) for i in range(2))
                bounds = np.cumsum(np.concatenate([[0], *(np.diff(w[2]) for w in waiting)]))
                replica.fit(*v.numbers(hashes, shapes), bounds, rate, squares)

            for batch in batches:
                waiting.append(tokens(reader, batch.column(0)))
                held += len(waiting[-1][0])
                if held >= LEARNT_TOKENS:
                    read_waiting()
                    learnt, waiting, held = learnt + held, [], 0
            if held:
                read_waiting()
                learnt += held
            if learnt:
                weights = _weights(replica).astype("<f8") * learnt
                chunks = [weights[i : i + CHUNK].tobytes() for i in range(0, len(weights), CHUNK)]
                columns = [pa.array(range(len(chunks))), pa.array([learnt] * len(chunks)), pa.array(chunks, pa.binary())]
                yield pa.record_batch(columns, names=["chunk", "learnt", "weights"])

        own = texts.where(F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(rounds)) == turn).select("text")
        sums = _sums(own.mapInArrow(learn, "chunk long, learnt long, weights binary")).toArrow().sort_by("chunk")
        sent.unpersist()
        if len(sums):
            mean = np.frombuffer(b"".join(sums["weights"].to_pylist()), "<f8") / sums["learnt"][0].as_py()
            model = _with_weights(model, mean)
    return model


def document_likelihoods(documents: DataFrame, is_held_out: Column, head_words: int | None = None, rounds: int = 4) -> DataFrame:
    """Two log10 probabilities for each whole text (``doc_id``, ``text``): from word counts, and from a recurrent model.

    Tokens are the words between white space, with A-Z read as a-z, and one end. Counts come from every document for which
    ``is_held_out`` is false. ``base_score`` adds log10((c + 1) / (N + V + 1)) over the tokens. In the model, gated units
    carry their state through the whole document and give the next token's class; one of the ``head_words`` commonest
    tokens then has a probability in its class that depends on the state, any other token one by its count among
    those of its shape. By default ``head_words`` grows with the cube root of the corpus' size. The units read other words
    too, through embeddings shared by hash. They learn from every training document, in ``rounds`` (:func:`trained_model`).
    Null and empty texts are one end. Repeated rows are each scored.

    Documents are dealt into blocks of bounded size. Each block asks for its own words' counts, so
    no table of all words is ever in one place.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", is_held_out.alias("held_out"))
    size = texts.agg(F.sum(F.octet_length("text")), F.count("*"), F.sum((~F.col("held_out")).cast("long"))).first()
    blocks = (size[0] or 0) // BLOCK_BYTES + 1
    buckets = (size[0] or 0) // (8 * BUCKET_PAIRS) + 1
    blocked = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    head_words = head_words or round(4 * ((size[0] or 0) + 1) ** (1 / 3))
    counted = _counted(_block_words(blocked.repartition(blocks, "block"), buckets), head_words).checkpoint()
    vocabulary = _vocabulary(counted, head_words)
    model = trained_model(texts.where(~F.col("held_out")), vocabulary, rounds)
    sent = documents.sparkSession.sparkContext.broadcast((vocabulary, model))

    def score(block: pa.Table, replies: pa.Table) -> pa.Table:
        v, gated = sent.value
        known = np.frombuffer(b"".join(replies["words"].to_pylist()), "<u8")
        counts = [
            np.frombuffer(c, "<u8" if len(c) == len(w) else "<u4")
            for w, c in zip(replies["words"].to_pylist(), replies["counts"].to_pylist(), strict=True)
        ]
        counts = np.concatenate([np.zeros(0), *counts])
        order = np.argsort(known)
        known, counts = known[order], counts[order]
        hashes, shapes, bounds = tokens(WordReader(white_space()), block["text"])
        c = counts[np.searchsorted(known, hashes)]
        named, read = v.numbers(hashes, shapes)
        outside = named >= v.classes * v.width
        among = np.log((c + 1) / (v.shape_tokens + v.shape_words + 1)[shapes]) * outside

        def add(x: np.ndarray) -> np.ndarray:
            return np.add.reduceat(x, bounds[:-1]) if len(bounds) > 1 else np.zeros(0, x.dtype)

        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                "n_known": pa.array(add((c > 0).astype(np.int64)), pa.int64()),
                "train_tokens": pa.array([v.tokens] * (len(bounds) - 1), pa.int64()),
                "base_score": add(np.log10((c + 1) / (v.tokens + v.words + 1))),
                "score": (gated.log_likelihoods(named, read, bounds) + add(among)) / np.log(10),
            }
        )

    replies = counted.where("block >= 0").select("block", "words", "counts")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocked.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, schema)


def document_log_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-likelihood of all documents; a seventh of them is held out from learning."""
    return document_likelihoods(spark.read.parquet(f"{data_dir}/documents.parquet"), held_out(7, 2))
