"""Personal data in texts: fixed patterns, and a linear-chain conditional random field over word shapes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from signalfold.llm.words import WordReader, Words, mixed, sliced_words, white_space

PATTERN_KINDS = ("email", "ip", "card", "phone")
#: Kinds with an exact check: what the patterns leave of them has failed it.
CHECKED_KINDS = ("ip", "card")
#: Labels of the random field; 0 is any other word.
KINDS = ("", *PATTERN_KINDS, "secret", "account")

#: Labelled lines, made up for training: [kind|text] marks personal data.
EXAMPLES = """
write to [email|ann.lee@post.example.com] before noon
[email|j_doe+list@mail.example.org], [email|info@shop.example] and others
mail: [email|kim42@uni.example.edu].
login from [ip|10.20.30.40] failed
hosts [ip|192.168.0.7], [ip|172.16.5.99] are down
card [card|4000123412341234] was charged
pay with [card|5100 1234 5678 9012] or cash
number [card|4929-1234-5678-9012], valid
call [phone|+1 (212) 555-0143] today
ring [phone|+44 20 7946 0958], please
phone [phone|+49-30-5550123]. thanks
use [secret|password=a81bc81f2dead4e5ab] here
set [secret|token=9f86d081884c7d659a2f] and run
with [secret|api_key=77de68daecd823babbb5] now
the [secret|passwd:h7Gk29sLq0Zx] was changed
key = [secret|"da39a3ee5e6b4b0d3255bfef95601890afd80709"] is set
secret [secret|'b1946ac92492d2347c6235b8d2611184d1f3a9c0'] leaked
account [account|DE89370400440532013000] at the bank
to [account|GB29NWBK60161331926819], amount 300
it costs 4.50 in 2024 and 17% more in 2025
see 3.1, 4.2.1 and section 12 on page 408
order 12345678 has 16 parts, 1,250 g each
at 10:45 on 2024-05-17 we met 3 of 5 people
version 2.10.3 runs 64 threads at 2.4 GHz
x=12 and y=7, so z=19 or rows=100
the 1st, 2nd and 3rd of 1990s bands
items: 10-12, 14/15, #33, (42) and $99.95
call 911 or ask 24/7
a@b is short, user@host too
10 20 30 40 50 60
id 550e8400 in block 77a
use [secret|password=BlueHorseBattery] here
with [secret|password=openthegate] it works
set [secret|token=qwhzkfmvbtrx] and run
the [secret|passwd:SilverMoonRiver] was changed
log in with [secret|api_key=ZkQmWvTrLpXs] now
[secret|secret=tallgreenwindow], they said
it is [secret|password=rabbit] or so
token: [secret|"mnbvcxzlkjhg"] is set
password: [secret|"WinterGardenDoor"] was sent
secret: [secret|'plokmijnuhby'] leaked
api_key: [secret|"HgTfRdEsWaQz"] and more
The old house on the hill was sold to a young family from the north.
She said "hello" and left; he answered "certainly, tomorrow" with a smile.
"Extraordinary circumstances" was the title of the (unfinished) second chapter.
Internationalization and responsibilities are long words, aren't they?
A password should be long, and a token or secret is never shared.
The password is changed often. Each token: a small coin of brass.
Choose name=value or color=blue, then mode=automatic and type=submit.
See https://www.example.org/about/people or www.example.com for details.
NASA, UNESCO and the BBC wrote about McDonald, O'Neill and YouTube.
He's well-known -- a state-of-the-art, once-in-a-lifetime player... really!
Note: the following items: bread, milk/butter & cheese; "all fresh".
was ist das für ein schönes Haus, où êtes-vous, ¿dónde está la estación?
это длинное предложение о достопримечательностях города и его жителях
今天天气很好我们一起去公园散步然后回家吃饭看书休息 这是一个很长的句子没有空格所以看起来像一个词
WHATEVERHAPPENED was SOMETHINGWONDERFUL, whispering*** and screaming!!! ANNOUNCEMENT
stations,*** nation### another.*** question,### Understanding,*** Something### WHENEVER*** again
THE STATION WAS CLOSED. INFORMATION, Translations and Conversation; THEREFORE nothing happened
== Early life == * first | second # third <b>bold</b> {{cite}} [[link]]
def read_file(self, path): return self.open(path) if path else None
""".strip()

BUCKETS = 1 << 14
#: Words whose features are held at once.
SCORED_WORDS = 20_000


def _shape_codes() -> np.ndarray:
    """Each byte's class: small letter, capital, digit, or the character itself."""
    codes = np.arange(256)
    codes[ord("a") : ord("z") + 1] = codes[128:] = 1
    codes[ord("A") : ord("Z") + 1] = 2
    codes[ord("0") : ord("9") + 1] = 3
    return codes


def shape_features(data: np.ndarray, words: Words, which: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Feature numbers of the chosen words: shape without repeats, character classes with length, ends, and neighbours."""
    start, end = words.starts[which], words.ends[which]
    size = end - start
    at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
    code, word = codes[data[at]].astype(np.uint64), np.repeat(np.arange(len(which)), size)
    first = np.cumsum(size) - size
    changed = np.r_[True, code[1:] != code[:-1]] if len(code) else np.zeros(0, bool)
    changed[first] = True
    place = np.cumsum(changed)
    place = (place - place[first][word]).astype(np.uint64)
    shape = np.add.reduceat(np.where(changed, mixed(code + place * np.uint64(257)), np.uint64(0)), first)
    kinds = np.bitwise_or.reduceat(np.uint64(1) << (code % np.uint64(61)), first)
    digits = np.bincount(word, code == 3, len(which)).astype(np.uint64)
    length = np.minimum(np.digitize(size, (2, 4, 6, 9, 12, 16, 20, 30)), 8).astype(np.uint64)
    edge = code[first] * np.uint64(256) + code[first + size - 1]
    before = np.where(np.isin(which, words.rows), 0, words.hashes[np.maximum(which - 1, 0)]).astype(np.uint64)
    parts = [
        shape, mixed(shape + length), kinds * np.uint64(16) + length, digits * np.uint64(64) + length, edge,
        words.prefix_hashes(4)[which], before, np.zeros(len(which), np.uint64),
    ]
    return np.stack([mixed(p + np.uint64(i << 40)) % np.uint64(BUCKETS) for i, p in enumerate(parts)], axis=1).astype(np.int64)


class ShapeField:
    """A linear-chain conditional random field whose label scores are sums over a word's features."""

    def __init__(self) -> None:
        self.emit = np.zeros((BUCKETS, len(KINDS)))
        self.move = np.zeros((len(KINDS), len(KINDS)))

    def slopes(self, features: np.ndarray, labels: np.ndarray) -> None:
        """One step up the log-likelihood of a labelled chain, by forward and backward sums."""
        score, size = self.emit[features].sum(1), len(labels)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[0] = score[0]
        for t in range(1, size):
            forward[t] = score[t] + np.logaddexp.reduce(forward[t - 1][:, None] + self.move, axis=0)
        for t in reversed(range(size - 1)):
            backward[t] = np.logaddexp.reduce(self.move + score[t + 1] + backward[t + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        gap = np.eye(len(KINDS))[labels] - np.exp(forward + backward - total)
        for t in range(1, size):
            pair = forward[t - 1][:, None] + self.move + score[t] + backward[t] - total
            self.move -= 0.1 * np.exp(pair)
            self.move[labels[t - 1], labels[t]] += 0.1
        np.add.at(self.emit, features.ravel(), 0.1 * np.repeat(gap, features.shape[1], axis=0))

    def undecided(self, score: np.ndarray) -> np.ndarray:
        """Words that may have a label in the best chain. For all others no neighbours can make up for the lower score."""
        gain = (self.move - self.move[:, :1]).max(0) + (self.move - self.move[:1]).max(1)
        return np.flatnonzero((score[:, 1:] + gain[1:] >= score[:, :1]).any(1))

    def best_labels(self, score: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The undecided words and their labels in the best chain of each text; texts begin at ``rows``.

        Words that surely have no label cut a text into short chains, which are decoded side by side.
        """
        which = self.undecided(score)
        if not len(which):
            return which, np.zeros(0, np.int8)
        text = np.searchsorted(rows, which, "right")
        first = np.r_[True, (np.diff(which) > 1) | (np.diff(text) > 0)]
        last, own = np.r_[first[1:], True], score[which]
        own[first & ~np.isin(which, rows)] += self.move[0]
        own[last & ~np.isin(which + 1, rows)] += self.move[:, 0]
        return which, self.decode(own, np.flatnonzero(first))

    def decode(self, score: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best labels of many chains at once, each beginning at ``first``; long chains come first in every step."""
        sizes = np.diff(np.r_[first, len(score)])
        order = np.argsort(-sizes, kind="stable")
        start, sizes = first[order], sizes[order]
        back, best = np.zeros(score.shape, np.int8), score[start]
        longest = int(sizes[0]) if len(sizes) else 0
        labels = np.zeros(len(score), np.int8)
        final = np.zeros(len(start), np.int64)
        for t in range(1, longest + 1):
            on = int(np.searchsorted(-sizes, -t, "left"))
            final[on : len(best)] = best[on:].argmax(1)
            ways = best[:on, :, None] + self.move
            back[start[:on] + t] = ways.argmax(1)
            best = ways.max(1) + score[start[:on] + t]
        for t in reversed(range(longest)):
            on = int(np.searchsorted(-sizes, -t, "left"))
            at = start[:on] + t
            labels[at] = final[:on]
            final[:on] = back[at, final[:on]]
        return labels


def trained_field(examples: str, epochs: int = 60) -> ShapeField:
    """A field fitted to lines in which [kind|text] marks what to find."""
    field, reader, codes = ShapeField(), WordReader(white_space()), _shape_codes()
    chains = []
    for line in examples.splitlines():
        text, spans, at = "", [], 0
        for found in re.finditer(r"\[(\w+)\|([^\]]*)\]", line):
            text += line[at : found.start()]
            spans.append((len(text), len(text) + len(found[2]), KINDS.index(found[1])))
            text, at = text + found[2], found.end()
        text += line[at:]
        for _, _, data, words in sliced_words(reader, pa.array([text])):
            which = np.arange(len(words.starts))
            labels = np.array([next((k for a, b, k in spans if a <= words.starts[w] < b), 0) for w in which], int)
            chains.append((shape_features(data, words, which, codes), labels))
    random = np.random.default_rng(3)
    for _ in range(epochs):
        for i in random.permutation(len(chains)):
            field.slopes(*chains[i])
    return field


@cache
def _patterns() -> dict[str, re.Pattern]:
    """Digits are matched possessively, so a long run of them is read once."""
    return {
        "domain": re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        "card": re.compile(r"[0-9](?:[ -]?+[0-9])++"),
        "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    }


LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    """Whether the digits end in their check digit: every second one from the right counts double."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of e-mail and IP addresses, card and phone numbers, by start and then kind."""
    found, taken, at, patterns = [], 0, text.find("@"), _patterns()
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in LOCAL:
            start -= 1
        domain = patterns["domain"].match(text, at + 1) if start < at else None
        if domain:
            taken = domain.end()
            found.append((start, taken, 1))
        at = text.find("@", max(at + 1, taken))
    for m in patterns["ip"].finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), m.end(), 2))
    for m in patterns["card"].finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), 3))
    for m in patterns["phone"].finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), m.end(), 4))
    return sorted(found, key=lambda span: (span[0], span[2]))


@dataclass
class Finder:
    """Finds the spans of whole texts with the patterns and a trained field."""

    field: ShapeField

    def __post_init__(self) -> None:
        self.reader, self.codes = WordReader(white_space()), _shape_codes()

    def spans(self, texts: pa.Array) -> Iterator[list[tuple[int, int, int, bool]]]:
        """For each text (start, end, kind, from a pattern) in characters, in order."""
        for first, last, data, words in sliced_words(self.reader, texts):
            score = np.zeros((len(words.starts), len(KINDS)))
            for at in range(0, len(score), SCORED_WORDS):
                lot = np.arange(at, min(at + SCORED_WORDS, len(score)))
                score[lot] = self.field.emit[shape_features(data, words, lot, self.codes)].sum(1)
            which, labels = self.field.best_labels(score, words.rows)
            text = np.searchsorted(words.rows, which, "right") - 1
            edges = np.searchsorted(text, np.arange(last - first + 1))
            for row in range(last - first):
                own = slice(edges[row], edges[row + 1])
                yield self._text_spans(texts[first + row].as_py(), words, which[own], labels[own]) if words.rows[row] < words.rows[row + 1] else []

    def _text_spans(self, text: str, words: Words, which: np.ndarray, labels: np.ndarray) -> list[tuple[int, int, int, bool]]:
        base = [(*span, True) for span in pattern_spans(text)]
        if not labels.any():
            return base
        raw, more = text.encode(), []
        begin = int(words.starts[words.rows[np.searchsorted(words.rows, which[0], "right") - 1]])
        begin -= len(raw) - len(raw.lstrip(b" \t\n\v\f\r"))
        chars = (lambda at: at) if len(raw) == len(text) else (lambda at: len(raw[:at].decode()))
        for i in np.flatnonzero(labels):
            start, end = int(words.starts[which[i]]) - begin, int(words.ends[which[i]]) - begin
            if more and i and labels[i - 1] == labels[i] and which[i - 1] + 1 == which[i]:
                start = more.pop()[0]
            more.append((start, end, int(labels[i])))
        for start, end, kind in more:
            if KINDS[kind] in CHECKED_KINDS:
                continue
            while end > start + 1 and raw[end - 1 : end] in b".,;:!?)\"'":
                end -= 1
            while start < end - 1 and raw[start : start + 1] in b"(\"'":
                start += 1
            start, end = chars(start), chars(end)
            if all(end <= a or b <= start for a, b, *_ in base):
                base.append((start, end, kind, False))
        return sorted(base, key=lambda span: (span[0], span[2]))


def personal_data(documents: DataFrame, examples: str = EXAMPLES) -> DataFrame:
    """The personal data in each whole text: ``doc_id`` and ``spans`` of kind, start, end and ``base``.

    ``base`` spans match the patterns for e-mail addresses, IP addresses, card numbers with a right check digit
    and international phone numbers. Others come from a random field trained on ``examples``, which also knows
    secrets and account numbers; where one touches a base span it is dropped. Starts and ends count characters, the
    end is exclusive, and spans are ordered by start and kind. Null and empty texts have none. Repeated rows are each read.
    """
    finder = documents.sparkSession.sparkContext.broadcast(trained_field(examples))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Finder(finder.value)
        for batch in batches:
            rows = [
                [{"kind": KINDS[k], "start": a, "end": b, "base": base} for a, b, k, base in spans]
                for spans in own.spans(batch.column(1))
            ]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind:string,start:long,end:long,base:boolean>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def without_personal_data(documents: DataFrame, examples: str = EXAMPLES) -> DataFrame:
    """The documents with each span of personal data in ``text`` replaced by its kind in angle brackets."""
    finder = documents.sparkSession.sparkContext.broadcast(trained_field(examples))
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Finder(finder.value)
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for row, spans in enumerate(own.spans(batch.column(at))):
                pieces, kept = [], 0
                for start, end, kind, _ in spans:
                    if end > kept:
                        pieces += [texts[row][kept : max(start, kept)], f"<{KINDS[kind]}>" if start >= kept else ""]
                        kept = end
                if pieces:
                    texts[row] = "".join([*pieces, texts[row][kept:]])
            columns = [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.record_batch(columns, names=batch.schema.names)

    fields = [StructField("text", StringType()) if i == at else f for i, f in enumerate(documents.schema.fields)]
    return documents.mapInArrow(run, StructType(fields))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: how much personal data of each kind it holds, and where."""
    found = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    listed = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.base and s.kind = '{k}')) as long)").alias(f"n_{k}") for k in PATTERN_KINDS]
    base = F.expr(listed.format("filter(spans, s -> s.base)"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), F.expr(listed.format("spans")).alias("spans"))
