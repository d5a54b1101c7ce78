"""Language-model scores from subword lattices.

The model draws a text word by word, then its end. A word's base probability is
the sum over all ways to cut it into pieces of a subword vocabulary, found by a
forward pass in log space over the lattice of pieces. The vocabulary's own
scores weight the segmentations at first; expectation-maximisation then
adapts them to the words that the training texts hold once, which stand for the
words a new text will bring. Words of the training texts enter the lattice as
arcs of their own: with absolute discounting, counted words keep most of the
probability and pass the rest to the pieces. Groups of texts, such as languages,
have counts and piece scores of their own, and a text's probability sums over them.

Frequent words are few but make up most of a text, so the executors get a
table of them of fixed size; all other words, none of them frequent enough to
burden a task, meet their probabilities in a join.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.llm.pieces import WORD_START, load_scores, spelled, vocabulary_path
from likewise.llm.text import lower_ascii
from likewise.llm.word_hashes import FACTOR
from likewise.session import materialize

END_SHARE = 0.001  # of the base distribution, for the end of a text
PIECE_SHARE = 0.9  # of what a group's counted words leave, for the pieces; words of other groups get the rest
FREQUENT_WORDS = 100_000
PRIOR_WEIGHT = 1000.0  # pieces' worth of trust in the vocabulary's own scores
STOP_SHARE = 0.25  # first guess of how often a word ends after a piece
ADAPT_ROUNDS = 2
MAX_GROUPS = 32


class PieceLattice:
    """Sums over all segmentations of many words at once, under several sets of piece scores.

    ``scores`` has a row of natural logs for each piece and a last one for the end of a word, and
    a column for each set.
    """

    def __init__(self, pieces: list[str], scores: np.ndarray):
        self.scores = scores
        self.number = {piece: i for i, piece in enumerate(pieces)}
        begun = {}
        for piece, i in self.number.items():
            name = 0
            for char in piece:
                name = (name * int(FACTOR) + ord(char) + 1) % 2**64
                begun.setdefault(name, -1)
            begun[name] = i
        # Every beginning of a piece by its hash, with the piece's number where it is one itself.
        self.hashes = np.array(sorted(begun), np.uint64)
        self.pieces = np.array([begun[h] for h in sorted(begun)])

    def _arcs(self, words: list[str]) -> None:
        """Find every piece inside the words: start node, end node and row of the scores, nearest ends first."""
        texts = [WORD_START + word for word in words]
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.last = np.cumsum(lengths + 1) - 1
        word = np.repeat(np.arange(len(texts)), lengths)
        left = np.cumsum(lengths)[word] - np.arange(len(codes))
        at, name, size = np.arange(len(codes)), np.zeros(len(codes), np.uint64), 0
        alone = np.ones(len(codes), bool)
        found = []
        while len(at):
            name = name * FACTOR + codes[at + size]
            size += 1
            spot = np.minimum(np.searchsorted(self.hashes, name), len(self.hashes) - 1)
            begun = self.hashes[spot] == name
            at, name, piece = at[begun], name[begun], self.pieces[spot[begun]]
            whole = piece >= 0
            found.append((at[whole], np.full(whole.sum(), size), piece[whole]))
            if size == 1:
                alone[at[whole]] = False
            more = left[at] > size
            at, name = at[more], name[more]
        # Characters without a piece of their own are spelled in bytes.
        at = np.flatnonzero(alone)
        chars, which = np.unique(codes[at], return_inverse=True)
        self.bytes = [[self.number[b] for b in spelled(chr(int(c) - 1)) if b in self.number] for c in chars]
        found.append((at, np.ones(len(at), np.int64), which + len(self.scores)))
        at, size, self.row = (np.concatenate(x) for x in zip(*found))
        self.start = at + word[at]
        self.end = self.start + size
        place = lengths[word[at]] - left[at] + size
        order = np.lexsort((self.end, place))
        self.start, self.end, self.row = self.start[order], self.end[order], self.row[order]
        self.cuts = np.searchsorted(place[order], np.arange(1, lengths.max(initial=0) + 2))
        rarest = self.scores.min(axis=0)
        spelt = [self.scores[b].sum(axis=0) if b else 4 * rarest for b in self.bytes]
        self.arc_scores = np.vstack([self.scores, *spelt])[self.row]

    def forward(self, words: list[str]) -> np.ndarray:
        """Log probability of every beginning of the words, one row per node of the lattice."""
        self._arcs(words)
        total = np.zeros((len(words) + sum(map(len, words)) + len(words), self.scores.shape[1]))
        fresh = np.append(True, self.end[1:] != self.end[:-1])
        for a, b in zip(self.cuts, self.cuts[1:]):
            first = np.flatnonzero(fresh[a:b])
            total[self.end[a:b][first]] = np.logaddexp.reduceat(total[self.start[a:b]] + self.arc_scores[a:b], first, axis=0)
        return total

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """A row for each word, a column for each set of scores."""
        return self.forward(words)[self.last] + self.scores[-1]

    def expected_pieces(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, shaped like the scores, when set s sees word w ``times[w, s]`` times."""
        total = self.forward(words)
        weight = np.zeros_like(total)
        weight[self.last] = times
        share = np.exp(total[self.start] + self.arc_scores - total[self.end])
        for a, b in zip(self.cuts[-2::-1], self.cuts[:0:-1]):
            share[a:b] *= weight[self.end[a:b]]
            weight[self.start[a:b]] += share[a:b]  # no two of these arcs start at one node
        size = len(self.scores) + len(self.bytes)
        uses = np.column_stack([np.bincount(self.row, share[:, s], size) for s in range(share.shape[1])]).astype(np.float64)
        for row, spelt in zip(uses[len(self.scores):], self.bytes):
            for b in spelt:
                uses[b] += row
        uses = uses[:len(self.scores)]
        uses[-1] += times.sum(axis=0)
        return uses


def adapt_scores(counts: DataFrame, groups: int, scores: dict[str, float], rounds: int = ADAPT_ROUNDS) -> PieceLattice:
    """The lattice after ``rounds`` of expectation-maximisation, with a set of scores for each group.

    A group learns from the words that it counts once; the old scores act as a prior. Only one row per
    piece of the vocabulary returns to the driver.
    """
    pieces = list(scores)
    prior = np.append((1 - STOP_SHARE) * np.exp(list(scores.values())), STOP_SHARE)[:, None].repeat(groups, axis=1)
    names = [f"c{g}" for g in range(groups)]
    once = counts.where(F.least(*[F.abs(F.col(n) - 1) for n in names], F.lit(1)) == 0).select("word", *names)
    lattice = PieceLattice(pieces, np.log(prior))
    for _ in range(rounds):
        def expect(batches: Iterator[pd.DataFrame], lattice=lattice) -> Iterator[pd.DataFrame]:
            uses = np.zeros_like(lattice.scores)
            for batch in batches:
                uses += lattice.expected_pieces(batch["word"].tolist(), (batch[names] == 1).to_numpy(np.float64))
            used = np.flatnonzero(uses.any(axis=1))
            yield pd.DataFrame(uses[used], columns=names).assign(piece=used)

        found = (once.mapInPandas(expect, ", ".join(f"{n} double" for n in names) + ", piece long")
                 .groupBy("piece").agg(*[F.sum(n) for n in names]).toPandas().to_numpy(np.float64))
        uses = PRIOR_WEIGHT * prior
        uses[found[:, 0].astype(np.int64)] += found[:, 1:]
        lattice = PieceLattice(pieces, np.log(uses / uses.sum(axis=0)))
    return lattice


def _word_counts(docs: DataFrame, groups: int) -> DataFrame:
    """(word, c0, c1, ..., uses): a word's count in the training texts of each group and in all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = defaultdict(Counter)
            for text, part in zip(batch["text"], batch["part"]):
                found[part].update(text.split())
            for part, words in found.items():
                if words:
                    yield pd.DataFrame({"word": [w.decode("utf-8", "replace") for w in words], "part": part,
                                        "n": list(words.values())})

    each = [F.sum(F.when(F.col("part") == g, F.col("n")).otherwise(0)).alias(f"c{g}") for g in range(groups)]
    return (docs.select("text", "part").mapInPandas(count, "word string, part int, n long")
            .groupBy("word").agg(*each, F.sum("n").alias("uses")))


def word_table(docs: DataFrame, texts_per_group: list[int], scores: dict[str, float]) -> tuple[DataFrame, np.ndarray, int, int]:
    """(word, uses, c, logs) for every word, the logs of a text's end, and the training texts' tokens and distinct tokens.

    ``docs`` has (text, part): the number of the text's group, or -1 outside the training texts.
    ``c`` counts the training texts; ``logs`` has log10 of the model's probability in each group. A
    group's counts are discounted towards its pieces and, for a small part, the words of all groups.
    """
    groups = range(len(texts_per_group))
    names = [f"c{g}" for g in groups]
    counts = materialize(_word_counts(docs, len(groups)))
    c = sum((F.col(n) for n in names), F.lit(0))
    totals = counts.agg(*[x for n in [*map(F.col, names), c]
                          for x in (F.coalesce(F.sum(n), F.lit(0)), F.count(F.when(n > 0, 1)))],
                        F.count(F.when(c == 1, 1)), F.count(F.when(c == 2, 1))).first()
    ends = np.array([*texts_per_group, sum(texts_per_group)])
    tokens = np.array(totals[0:-2:2]) + ends
    distinct = np.array(totals[1:-2:2]) + (ends > 0)
    once, twice = totals[-2:]
    off = once / (once + 2 * twice) if once and twice else 0.5
    lattice = adapt_scores(counts, len(groups), scores)

    def logs(n: np.ndarray, log_base: np.ndarray) -> np.ndarray:
        """A row of logs for each row of counts in each group; ``log_base`` has the pieces' natural logs."""
        anywhere = n.sum(axis=1, keepdims=True) / max(tokens[-1], 1)
        rest = np.logaddexp(math.log(PIECE_SHARE) + log_base, np.log(np.maximum((1 - PIECE_SHARE) * anywhere, 1e-300)))
        spare = np.log(off * distinct[:-1] + 1.0) + rest
        return (np.logaddexp(np.log(np.maximum(n - off, 1e-300)), spare) - np.log(tokens[:-1] + 1.0)) / math.log(10)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.column_stack([batch.column(x).to_numpy() for x in names])
            base = lattice.log_probabilities(batch.column("word").to_pylist()) + math.log1p(-END_SHARE)
            flat = pa.array(logs(n, base).astype(np.float32).ravel())
            offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * len(names))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("uses"), pa.array(n.sum(axis=1)),
                                              pa.ListArray.from_arrays(offsets, flat)], names=["word", "uses", "c", "logs"])

    rated = materialize(counts.mapInArrow(rate, "word string, uses long, c long, logs array<float>"))
    end = logs(ends[None, :-1], np.full((1, len(groups)), math.log(END_SHARE)))[0]
    return rated, end, int(tokens[-1]), int(distinct[-1])


def score_documents(docs: DataFrame, train: Column, vocabulary: str | None = None, group_by: str = "lang",
                    frequent_words: int = FREQUENT_WORDS, max_groups: int = MAX_GROUPS) -> DataFrame:
    """One row per document: (doc_id, n_tokens, n_known, train_tokens, base_score, score).

    ``score`` is the model's log10 probability of the whole text, ``base_score`` that of
    a word unigram with 0.1 added to every count. Tokens are the words, A-Z in lower case, and
    one end. The models learn from documents where ``train`` holds. ``group_by`` names a column such as
    the language; each of its ``max_groups`` most frequent values in the training texts gets word counts of its own, all others
    share one group, and a text's probability is summed over the groups, so its own value is never read. Null and
    blank texts are just an end. Rows with a repeated id or none are scored one by one; no documents, no rows.
    ``vocabulary`` is a sentencepiece model file readable on the driver.
    """
    training = F.coalesce(train, F.lit(False))
    per_group = docs.where(training).groupBy(F.col(group_by).alias("value")).agg(F.count(F.lit(1)).alias("texts"))
    total = per_group.agg(F.sum("texts")).first()[0] or 0
    frequent = per_group.orderBy(F.desc("texts"), "value").limit(max_groups).collect()
    sizes = [row["texts"] for row in frequent]
    if total > sum(sizes) or not sizes:
        sizes.append(total - sum(sizes))
    part = F.when(training, len(frequent)).otherwise(-1)
    for g, row in enumerate(frequent):
        part = F.when(training & F.col(group_by).eqNullSafe(F.lit(row["value"])), g).otherwise(part)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", lower_ascii(F.coalesce(F.col("text"), F.lit(""))).cast("binary").alias("text"),
                        part.alias("part"))
    words, end, train_tokens, distinct = word_table(texts, sizes, load_scores(vocabulary_path(vocabulary)))
    top = words.orderBy(F.desc("uses"), "word").limit(frequent_words).toArrow()
    place = {word.encode(): i for i, word in enumerate(top["word"].to_pylist())}
    c = np.append(top["c"].to_numpy(), sum(sizes))
    logs = np.concatenate([top["logs"].combine_chunks().flatten().to_numpy().reshape(-1, len(sizes)), end[None, :]])
    known = np.column_stack([c > 0, np.log10(c + 0.1), logs])

    def split_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document a row of sums over its frequent words and its end, and a row for each other word."""
        for batch in batches:
            rows, own, names, times, tokens, sums = [], [], [], [], [], []
            for at, text in enumerate(batch.column("text").to_pylist()):
                words = text.split()
                found = [place.get(word, -2) for word in words]
                rare = Counter(word for word, i in zip(words, found) if i == -2)
                spots = np.array([i for i in found if i != -2] + [len(known) - 1])
                rows += [at] * (len(rare) + 1)
                own += [None] * len(rare) + [at]
                # No word has a space: the document's own row joins nothing and may land anywhere.
                names += [w.decode("utf-8", "replace") for w in rare] + [f" {at}"]
                times += [*rare.values(), 0]
                tokens += [0] * len(rare) + [len(words) + 1]
                sums += [None] * len(rare) + [known[spots].sum(axis=0, dtype=np.float64)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(rows, pa.int64())), batch.column("doc_id").take(pa.array(own, pa.int64())), pa.array(names, pa.string()),
                 pa.array(times, pa.int64()), pa.array(tokens, pa.int64()), pa.array(sums, pa.list_(pa.float64()))],
                names=["row", "doc_id", "word", "n", "tokens", "sums"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = texts.select("row", "doc_id", "text").mapInArrow(
        split_words, f"row long, doc_id {id_type}, word string, n long, tokens long, sums array<double>")
    each = [F.when(F.col("c") > 0, 1.0), F.log10(F.col("c") + 0.1), *[F.get("logs", F.lit(g)) for g in range(len(sizes))]]
    sums = [F.sum(F.coalesce(F.get("sums", F.lit(i)), F.col("n") * x, F.lit(0.0))).alias(f"s{i}") for i, x in enumerate(each)]
    scored = (parts.join(words.select("word", "c", "logs"), "word", "left")
              .groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.sum("tokens").alias("n_tokens"), *sums))
    parts_of = [F.col(f"s{g + 2}") + math.log10((n + 1) / (sum(sizes) + len(sizes))) for g, n in enumerate(sizes)]
    best = F.greatest(*parts_of, F.lit(-math.inf))
    return scored.select(
        "doc_id", "n_tokens", F.round("s0").cast("long").alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("s1") - F.col("n_tokens") * math.log10(train_tokens + 0.1 * (distinct + 1))).alias("base_score"), (best + F.log10(sum((F.pow(F.lit(10.0), x - best) for x in parts_of), F.lit(0.0)))).alias("score"))
