"""Find passwords, keys and other secrets in texts.

Three patterns find the usual forms.  A linear-chain conditional random field finds more: it tags every token as the
begin of a secret, as inside one, or as outside, from the token's shape, the words and shapes around it and the kind
of text it stands in, and the best sequence of tags is found by Viterbi decoding.  It is trained on excerpts of the
corpus itself, into which made-up secrets are written.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeworks.functions.shipping import ship_with_tasks
from lakeworks.sources.tables import read_table

ship_with_tasks(__name__)

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: Kind of the spans that the tagger adds.
LEARNED = "learned"
TOKEN = re.compile(r"""[\w+/.-]+|["'=:]""")
RUNS = re.compile(r"[A-Z]+|\d+|[_+/.-]+|[^\WA-Z\d_]+")
OUTSIDE, BEGIN, INSIDE = range(3)
#: Places of the tokens, relative to the tagged one, whose features count.
PLACES = (-3, -2, -1, 0, 1)
NEVER = -1e9
#: Excerpts to learn from, and their characters.
EXCERPTS, EXCERPT = 1000, 400
#: Distinct tokens that a task keeps in mind.
REMEMBERED = 500_000


def shape(token: str) -> str:
    """Length, kinds of characters and number of changes between them, in steps."""
    if token.isalpha() and (token.islower() or token.istitle()):
        return f"word{min(len(token) // 8, 4)}"
    runs = RUNS.findall(token)
    kinds = {"U" if "A" <= r[0] <= "Z" else "D" if r[0].isdigit() else "S" if r[0] in "_+/.-" else "L" for r in runs}
    return f"{''.join(sorted(kinds))} {min(len(token), 47) // 6} {min(len(runs), 16).bit_length()}"


def features(token: str, known: dict[str, int]) -> list[str]:
    """The token's shape in full and in part, and the word itself if it is known."""
    form = shape(token)
    kinds, *rest = form.split(" ")
    word = token.lower()
    return [form, kinds, *([f"{kinds} {rest[0]}", f"changes {rest[1]}"] if rest else []), *([f"={word}"] if word in known else [])]


def text_kind(tokens: int, signs: int, capitals: int, length: int) -> int:
    """Features of the whole text as a number: many signs as in code or settings, mostly capitals."""
    return 2 * (signs * 10 > tokens) + (capitals * 2 > length)


def kind_of(text: str, tokens: int) -> int:
    return text_kind(tokens, text.count("=") + text.count(":") + text.count('"'), sum(map(text.count, "AEIOU")) * 5, len(text))


class Tagger:
    """Weights of a trained model: ``places`` (place, feature, tag), ``kinds`` (text kind, tag) and ``steps`` (tag, next tag)."""

    def __init__(self, known: dict[str, int], names: dict[str, int], places: np.ndarray, kinds: np.ndarray, steps: np.ndarray):
        self.known, self.names, self.places, self.kinds, self.steps = known, names, places, kinds, steps

    def scores(self, token: str) -> np.ndarray:
        """What the token adds to the tags of the tokens at each place around it."""
        rows = [self.names[f] for f in features(token, self.known) if f in self.names]
        return self.places[:, rows].sum(axis=1)


class Decoder(dict):
    """Tags texts with a ``Tagger``; remembers the scores of the tokens it has met."""

    def __init__(self, tagger: Tagger):
        super().__init__()
        self.tagger, self.forms, self.table = tagger, {}, [np.zeros((len(PLACES), 3))]

    def __missing__(self, token: str) -> int:
        form = tuple(features(token, self.tagger.known))
        if form not in self.forms:
            self.forms[form] = len(self.table)
            self.table.append(self.tagger.scores(token))
        if len(self) >= REMEMBERED:
            self.clear()
        self[token] = self.forms[form]
        return self[token]

    def secret_tokens(self, texts: list[str]) -> dict[int, list[tuple[int, int]]]:
        """Ranges of token numbers that hold secrets, by the number of the text."""
        tokens = [TOKEN.findall(t) for t in texts]
        apart = [0] * len(PLACES)  # keeps texts from seeing each other's tokens
        ids = np.array(list(chain.from_iterable(chain(map(self.__getitem__, own), apart) for own in tokens)), dtype=np.int64)
        sizes = np.array([len(own) + len(apart) for own in tokens])
        table = np.array(self.table)
        kinds = self.tagger.kinds[[kind_of(t, len(own)) for t, own in zip(texts, tokens)]]
        score = np.repeat(kinds, sizes, axis=0)
        for p, place in enumerate(PLACES):
            near = table[:, p][ids]
            if place <= 0:
                score[-place:] += near[:len(near) + place]
            else:
                score[:-place] += near[place:]
        score[ids == 0] = (0, NEVER, NEVER)
        found: dict[int, list[tuple[int, int]]] = {}
        ends = np.cumsum(sizes)
        for start, stop in self.decode(score):
            text = int(np.searchsorted(ends, start, side="right"))
            first = int(ends[text] - sizes[text])
            found.setdefault(text, []).append((start - first, stop - first))
        return found

    def decode(self, score: np.ndarray) -> Iterator[tuple[int, int]]:
        """Secrets of the best tag sequence, as ranges of rows of ``score``.

        Changing one tag changes two steps.  Where the tag outside leads by more than these can differ, it is part of
        every best sequence; only the stretches between such places are decoded.
        """
        steps = self.tagger.steps
        open_rows = np.flatnonzero(score[:, OUTSIDE] - score[:, 1:].max(axis=1) <= 2 * (steps.max() - steps.min()))
        if len(open_rows):
            for stretch in np.split(open_rows, np.flatnonzero(np.diff(open_rows) > 1) + 1):
                tags = best_tags(score[stretch], steps)
                begins = np.flatnonzero((tags == BEGIN) | (tags == INSIDE) & (np.append(OUTSIDE, tags[:-1]) == OUTSIDE))
                for b in begins.tolist():
                    e = b + 1
                    while e < len(tags) and tags[e] == INSIDE:
                        e += 1
                    yield int(stretch[0]) + b, int(stretch[0]) + e


def best_tags(score: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Viterbi decoding of a stretch with tokens outside on both sides."""
    best, back = steps[OUTSIDE] + score[0], []
    for row in score[1:]:
        ways = best[:, None] + steps
        back.append(ways.argmax(axis=0))
        best = ways.max(axis=0) + row
    tags = [int((best + steps[:, OUTSIDE]).argmax())]
    for came_from in reversed(back):
        tags.append(int(came_from[tags[-1]]))
    return np.array(tags[::-1])


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the patterns that are long enough, by start."""
    found = [(m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(PATTERNS) for m in pattern.finditer(text) if len(m.group(group)) >= least]
    return [(PATTERNS[k][0], start, end) for start, k, end in sorted(found)]


# --------------------------------------------------------------------------- training

#: Words before a made-up secret, and before a value that is none.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "api_key", "apikey", "access_key", "auth", "credential", "client_secret", "private_key")
OTHER_NAMES = ("name", "version", "id", "color", "date", "path", "title", "size", "user", "host", "lang", "page")
JOINS = (' = "{}"', "={}", ": {}", ':"{}"', " = '{}'", " is {}", " {}")


def made_up_secret(rng: random.Random) -> str:
    """A random key or password; all are made up."""
    alphabet = rng.choice(("0123456789abcdef", "0123456789ABCDEF", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/_-", string.ascii_uppercase + string.digits))
    body = "".join(rng.choices(alphabet, k=rng.randint(16, 64)))
    return rng.choice(("", "", "", "sk_", "key-", "AKIA")) + body


def made_up_value(rng: random.Random, words: list[str]) -> str:
    """A harmless value: a word, number, date, version, path, name or address."""
    a, b = rng.choice(words), rng.choice(words)
    n = rng.randint(0, 10 ** rng.randint(1, 10))
    return rng.choice((a, str(n), f"{n % 30 + 1990}-{n % 12 + 1:02}-{n % 28 + 1:02}", f"{n % 9}.{n % 20}.{n % 7}", f"/{a}/{b}.txt", f"{a}_{b}", f"{a}{n % 100}", f"{a}.{n % 100}@{b}.example.com", a.upper(), f"{a}-{b}", f"www.{a}.example/{b}"))


def training_texts(excerpts: list[str], seed: int = 13) -> list[tuple[list[str], list[int], int]]:
    """Tokens, tags and kind of text: each excerpt with a made-up secret, and with a harmless value in its place."""
    rng, out = random.Random(seed), []
    for excerpt in excerpts:
        spans, at, parts = pattern_spans(excerpt), 0, []
        for _, start, end in spans:  # what the patterns find is no example of text without secrets
            parts.append(excerpt[at:max(at, start)])
            at = max(at, end)
        words = " ".join([*parts, excerpt[at:]]).split() or ["-"]
        place = rng.randint(0, len(words))
        before, after = words[max(0, place - 6):place], words[place:place + 6]
        for names, value, tag in ((SECRET_NAMES, made_up_secret(rng), BEGIN), (OTHER_NAMES, made_up_value(rng, words), OUTSIDE)):
            name = rng.choice(names)
            joined = rng.choice((name, name.upper(), name.title())) + rng.choice(JOINS)
            head, tail = joined.split("{}")
            left, middle, right = (TOKEN.findall(t) for t in (" ".join([*before, head]), value, " ".join([tail, *after])))
            tags = [OUTSIDE] * len(left) + ([tag] + [INSIDE if tag else OUTSIDE] * (len(middle) - 1) if middle else []) + [OUTSIDE] * len(right)
            out.append((left + middle + right, tags, kind_of(excerpt, len(TOKEN.findall(excerpt)))))
    return out


def train(texts: list[tuple[list[str], list[int], int]], rounds: int = 50, rate: float = 0.5, decay: float = 1e-4) -> Tagger:
    """Fit the weights to the tags by their conditional likelihood, with adaptive gradient steps."""
    counts = Counter(w for tokens, _, _ in texts for w in {t.lower() for t in tokens})
    known = {w: n for w, n in counts.items() if n >= 5 and len(w) <= 16}
    names: dict[str, int] = {}
    length = max((len(tokens) for tokens, _, _ in texts), default=1)
    width = 5 * len(PLACES)
    at = np.zeros((len(texts), length, width), np.int64)  # 0: no feature
    tags, sizes = np.zeros((len(texts), length), np.int64), np.array([len(t) for t, _, _ in texts])
    for i, (tokens, own, _) in enumerate(texts):
        tags[i, :len(own)] = own
        rows = [[names.setdefault(f, len(names)) for f in features(t, known)] for t in tokens]
        for j in range(len(tokens)):
            for p, place in enumerate(PLACES):
                if 0 <= j + place < len(tokens):
                    for q, f in enumerate(rows[j + place]):
                        at[i, j, 5 * p + q] = 1 + f * len(PLACES) + p
    kinds = np.array([k for _, _, k in texts], np.int64)
    real = np.arange(length) < sizes[:, None]
    weights = np.zeros((1 + len(names) * len(PLACES), 3))
    by_kind, steps = np.zeros((4, 3)), np.zeros((3, 3))
    memory = [np.full_like(w, 1e-6) for w in (weights, by_kind, steps)]
    truth = np.eye(3)[tags] * real[:, :, None]
    for _ in range(rounds):
        score = weights[at].sum(axis=2) + by_kind[kinds][:, None]
        score[~real] = (0, NEVER, NEVER)
        tag_share, step_share = expectations(score, steps)
        miss = (truth - tag_share * real[:, :, None])
        flat = at.ravel()
        gradient = np.stack([np.bincount(flat, np.repeat(miss[:, :, t].ravel(), width), len(weights)) for t in range(3)], axis=1)
        gradient[0] = 0
        pairs = np.zeros((3, 3))
        padded = np.pad(tags, ((0, 0), (1, 1)))
        np.add.at(pairs, (padded[:, :-1], padded[:, 1:]), 1)
        kind_gradient = np.zeros((4, 3))
        np.add.at(kind_gradient, kinds, miss.sum(axis=1))
        for w, g, m in zip((weights, by_kind, steps), (gradient, kind_gradient, pairs - step_share), memory):
            g = g / max(1, len(texts)) - decay * w
            m += g * g
            w += rate * g / np.sqrt(m)
    places = weights[1:].reshape(len(names), len(PLACES), 3).transpose(1, 0, 2)
    return Tagger(known, names, places, by_kind, steps)


def expectations(score: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every tag, and expected number of every step, by the forward-backward algorithm."""
    n, length, _ = score.shape
    move = np.exp(steps)
    local = np.exp(score - score.max(axis=2, keepdims=True))
    forward, backward = np.empty_like(local), np.empty_like(local)
    last = np.tile(np.eye(3)[OUTSIDE], (n, 1))
    for j in range(length):
        last = last @ move * local[:, j]
        last /= last.sum(axis=1, keepdims=True)
        forward[:, j] = last
    last = np.tile(move[:, OUTSIDE], (n, 1))
    for j in range(length - 1, -1, -1):
        backward[:, j] = last / last.sum(axis=1, keepdims=True)
        last = (backward[:, j] * local[:, j]) @ move.T
    share = forward * backward
    share /= share.sum(axis=2, keepdims=True)
    total = np.zeros((3, 3))
    before = np.concatenate((np.tile(np.eye(3)[OUTSIDE], (n, 1, 1)), forward[:, :-1]), axis=1)
    joint = before[:, :, :, None] * move * (local * backward)[:, :, None, :]
    total += (joint / joint.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
    total += (forward[:, -1] * move[:, OUTSIDE] / (forward[:, -1] * move[:, OUTSIDE]).sum(axis=1, keepdims=True)).sum(axis=0)[:, None] * np.eye(3)[OUTSIDE]
    return share, total


def learn_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", excerpts: int = EXCERPTS, length: int = EXCERPT) -> Tagger:
    """A tagger trained on at most ``excerpts`` pieces of ``length`` characters, chosen by a hash of id and text.

    Empty and null texts are passed over; an empty table gives a tagger that knows the made-up examples alone.
    """
    chosen = F.xxhash64(F.lit(13), F.col(id_col), F.col(text_col))
    start = F.pmod(chosen, F.greatest(F.length(text_col) - length, F.lit(1))).cast("int") + 1
    rows = docs.where(F.col(text_col) != "").select(chosen.alias("order"), F.substring(F.col(text_col), start, F.lit(length)).alias("piece"))
    # the smallest hash of each slot is found first, so that only chosen pieces move
    picks = rows.groupBy(F.pmod("order", F.lit(excerpts)).alias("slot")).agg(F.min("order").alias("order"))
    found = rows.join(F.broadcast(picks), "order").groupBy("order").agg(F.min("piece").alias("piece")).orderBy("order").collect()
    return train(training_texts([r.piece for r in found] or [""] * 100))


# --------------------------------------------------------------------------- search

SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()))


def add_secrets(docs: DataFrame, tagger: Tagger, text_col: str = "text", out: str = "secrets") -> DataFrame:
    """``docs`` with an array ``out`` of (kind, start, end) in code points, by start; end is exclusive.

    Kinds are those of ``PATTERNS``, and ``learned`` for what the tagger finds beside them.  Null and empty texts have an
    empty array, as have texts without secrets.  Every row is judged alone, so repeated rows get equal arrays.
    """
    @F.pandas_udf(SPANS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(tagger)
        for batch in batches:
            out, texts = [], [t or "" for t in batch]
            for i in range(0, len(texts), 200):
                some = texts[i:i + 200]
                tagged = decoder.secret_tokens(some)
                for k, text in enumerate(some):
                    spans = pattern_spans(text)
                    if k in tagged:
                        places = [(m.start(), m.end()) for m in TOKEN.finditer(text)]
                        more = [(places[a][0], places[b - 1][1]) for a, b in tagged[k]]
                        spans += [(LEARNED, a, b) for a, b in more if all(b <= s or e <= a for _, s, e in spans)]
                        spans.sort(key=lambda s: s[1])
                    out.append([{"kind": kind, "start": a, "end": b} for kind, a, b in spans])
            yield pd.Series(out, dtype=object)

    return docs.withColumn(out, search(F.col(text_col)))


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of secrets in every document, with a digest of those that the patterns find."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = add_secrets(docs, learn_tagger(docs)).select("doc_id", "secrets")
    counts = [count_kind(F.col("secrets"), kind).alias(f"n_{kind}") for kind, *_ in PATTERNS]
    base = F.filter("secrets", lambda s: s["kind"] != LEARNED)
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
