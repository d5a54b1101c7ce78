"""Language identification with a linear-chain conditional random field over words.

Every word of a text gets a language. Its own evidence comes from affixes,
character n-grams and a lexicon of words seen in labelled text; learned
transitions tie neighbouring words together, so a code-switched text keeps its
passages apart. Forward-backward gives each word's language probabilities, and
the document takes the language with the largest mean.

The model is fitted on a bounded sample of labelled passages. Passages of
different documents are joined into training sequences, which shows the model
how languages switch. Prediction reads every word of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.llm.text import unused_names

UNDETERMINED = "und"
#: Longer runs of letters, such as clauses in scripts without spaces, are cut into words of at most 40.
LETTERS = re.compile(r"[^\W\d_]{1,40}")
#: Texts are labelled in groups of about so many characters, and word evidence is kept for so many words.
GROUP_CHARS = 8_000_000
KNOWN_WORDS = 400_000


def words_of(text: str | None) -> list[str]:
    """The runs of letters in lower case; none if there is no letter, only signs such as ``²`` that count as word characters."""
    words = LETTERS.findall((text or "").lower())
    return words if any(w.isalpha() for w in words) or any(c.isalpha() for w in words for c in w) else []


def word_features(word: str) -> list[str]:
    """Lexicon entry, prefixes, suffixes and character n-grams of a lower-cased word."""
    edged = f"<{word}>"
    return ["=" + word, edged[:2], edged[:3], edged[:4], edged[-2:], edged[-3:], edged[-4:],
            *[edged[i:i + 3] for i in range(1, len(edged) - 3)]]


@dataclass
class LanguageCrf:
    """Fitted weights: one row per feature and one column per language, and transition weights."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def evidence(self, words: list[str]) -> np.ndarray:
        """Summed feature weights per word and language; unknown features count nothing."""
        if not words:
            return np.zeros((0, len(self.languages)))
        get = self.features.get
        rows = [[i for f in word_features(w) if (i := get(f)) is not None] or [len(self.features)] for w in words]
        starts = np.cumsum([0] + [len(r) for r in rows[:-1]])
        return np.add.reduceat(self.weights[np.fromiter(chain.from_iterable(rows), np.int64)], starts, axis=0)


def marginals(evidence: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once.

    ``evidence`` holds the words of all sequences one after another. Returns each
    word's language probabilities and the expected transition counts.
    """
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    # Words are laid out by place, longest sequences first: one slice holds the t-th words of all.
    active = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), side="left")
    offset = np.cumsum(active) - active
    place = np.arange(len(evidence)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    spot = offset[place] + np.repeat(rank, lengths)
    forward = np.empty(evidence.shape, np.float32)
    forward[spot] = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    local = forward.copy()
    step = np.exp(transitions).astype(np.float32)
    one = np.ones((evidence.shape[1], 1), np.float32)
    for t, (at, n) in enumerate(zip(offset, active)):
        now = forward[at:at + n]
        if t:
            now *= forward[offset[t - 1]:offset[t - 1] + n] @ step
        now /= now @ one
    moves = np.zeros(step.shape)
    back = np.ones((len(lengths), evidence.shape[1]), np.float32)
    for t in range(len(active) - 2, -1, -1):
        at, after, n = offset[t], offset[t + 1], active[t + 1]
        now = forward[at:at + n]
        later = local[after:after + n] * back[:n]
        behind = later @ step.T
        scale = (now * behind) @ one
        back[:n] = behind / scale
        moves += now.T @ (later / scale)
        now *= back[:n]
    return forward[spot], moves * step


def fit_crf(passages: list[tuple[str, str]], rounds: int = 30, rate: float = 0.5, decay: float = 1e-4,
            spliced: int = 3) -> LanguageCrf | None:
    """Fit on (text, language) passages by gradient ascent with per-weight step sizes.

    Every ``spliced`` passages form one sequence. Returns None without any labelled word.
    """
    parts = [(words_of(text), lang) for text, lang in passages]
    parts = [(words, lang) for words, lang in parts if words]
    if not parts:
        return None
    languages = sorted({lang for _, lang in parts})
    code = {lang: i for i, lang in enumerate(languages)}
    vocabulary: dict[str, int] = {}
    token = np.array([vocabulary.setdefault(w, len(vocabulary)) for words, _ in parts for w in words])
    label = np.repeat([code[lang] for _, lang in parts], [len(words) for words, _ in parts])
    lengths = np.add.reduceat([len(words) for words, _ in parts], np.arange(0, len(parts), spliced))
    features: dict[str, int] = {}
    rows = [[features.setdefault(f, len(features)) for f in word_features(w)] for w in vocabulary]
    sizes = np.array([len(r) for r in rows])
    flat, owner = np.fromiter(chain.from_iterable(rows), np.int64), np.repeat(np.arange(len(rows)), sizes)
    firsts = np.cumsum(sizes) - sizes
    k = len(languages)
    weights, moves = np.zeros((len(features) + 1, k)), np.zeros((k, k))
    seen_w, seen_t = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    truth = np.eye(k)[label]
    inside = np.ones(len(label), bool)
    inside[np.cumsum(lengths)[:-1]] = False
    true_moves = np.zeros((k, k))
    np.add.at(true_moves, (label[:-1][inside[1:]], label[1:][inside[1:]]), 1)
    for _ in range(rounds):
        evidence = np.add.reduceat(weights[flat], firsts, axis=0)[token]
        guess, expected = marginals(evidence, lengths, moves)
        miss = truth - guess
        by_word = np.stack([np.bincount(token, miss[:, j], len(rows)) for j in range(k)], axis=1)
        slope = np.stack([np.bincount(flat, by_word[owner, j], len(weights)) for j in range(k)], axis=1)
        slope = slope / len(label) - decay * weights
        turn = (true_moves - expected) / len(label) - decay * moves
        seen_w += slope ** 2
        seen_t += turn ** 2
        weights += rate * slope / np.sqrt(seen_w)
        moves += rate * turn / np.sqrt(seen_t)
    weights[-1] = 0
    return LanguageCrf(languages, features, weights, moves)


def label_texts(model: LanguageCrf, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, lang_pred, score, certainty) for record batches (doc_id, text)."""
    known: dict[str, int] = {}
    evidence = np.zeros((0, len(model.languages)))
    for batch in batches:
        texts, names, scores, certain = batch.column("text"), [], [], []
        sizes = np.cumsum([0, *pc.fill_null(pc.binary_length(texts), 0).to_pylist()])
        for group in np.split(np.arange(len(texts)), np.searchsorted(sizes[1:], np.arange(GROUP_CHARS, sizes[-1], GROUP_CHARS))):
            if not len(group):
                continue
            if len(known) > KNOWN_WORDS:
                known, evidence = {}, evidence[:0]
            ids = [[known.setdefault(w, len(known)) for w in words_of(texts[int(i)].as_py())] for i in group]
            new = list(known)[len(evidence):]
            evidence = np.concatenate([evidence, model.evidence(new)])
            lengths = np.array([len(x) for x in ids])
            means, sure = np.zeros((len(ids), len(model.languages))), np.zeros(len(ids))
            if lengths.any():
                full = lengths > 0
                found, _ = marginals(evidence[np.fromiter(chain.from_iterable(ids), np.int64)], lengths[full], model.transitions)
                starts = np.cumsum(lengths[full]) - lengths[full]
                means[full] = np.add.reduceat(found, starts, axis=0) / lengths[full][:, None]
                sure[full] = np.add.reduceat(found.max(axis=1), starts) / lengths[full]
            best = means.argmax(axis=1)
            names += [model.languages[b] if n else UNDETERMINED for b, n in zip(best, lengths)]
            scores += np.clip(means.max(axis=1), 0.0, 1.0).tolist()
            certain += np.clip(sure, 0.0, 1.0).tolist()
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                          pa.array(certain, pa.float64())], names=["doc_id", "lang_pred", "score", "certainty"])


def identify_languages(docs: DataFrame, train: Column, sample_passages: int = 2000,
                       passage_chars: int = 300, language_passages: int = 30) -> DataFrame:
    """One row per document: (doc_id, lang_pred, score, certainty).

    The model learns from documents where ``train`` holds and ``lang`` is known: about
    ``sample_passages`` of them, spread by a hash of the id, give one passage of
    ``passage_chars`` characters each, from a place the hash picks. A language that would get
    fewer than ``language_passages`` that way gives about so many, or all it has, so that every
    labelled language is learned. Texts that are null or have
    no letter are ``und`` with score 0, and so are all texts when nothing is labelled.
    ``score`` is the mean probability of the language over the text's words, ``certainty`` that
    of each word's own best language: a clean mix of languages has a low score and a high
    certainty. Repeated rows give repeated rows.
    """
    labelled = docs.where(train & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    even = sample_passages / max(sum(sizes.values()), 1)
    shares = {lang: min(max(even, language_passages / n), 1.0) for lang, n in sizes.items()}
    share = labelled.sparkSession.createDataFrame(list(shares.items()), "lang string, _share double")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000_000)) / 1e9
    place = (F.pmod(F.xxhash64("doc_id", F.lit(2)), F.greatest(F.length("text") - passage_chars, F.lit(1))) + 1).cast("int")
    rows = (labelled.join(F.broadcast(share), "lang").where(draw < F.col("_share")).orderBy(F.xxhash64("doc_id"), "lang")
            .select(F.substring("text", place, F.lit(passage_chars)).alias("passage"), "lang")
            .limit(2 * (sample_passages + language_passages * len(sizes))).collect())
    model = fit_crf([(r["passage"], r["lang"]) for r in rows])
    if model is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(0.0).alias("certainty"))
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: label_texts(model, batches),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, certainty double")


def keep_identified(docs: DataFrame, train: Column, min_score: float = 0.5, min_certainty: float = 0.75,
                    **options) -> DataFrame:
    """The documents, with all their columns, whose language or languages are identified.

    Either one language has a score of at least ``min_score``, or the words are told apart with at
    least ``min_certainty``, as in a clean text that mixes known languages. Words of an unknown
    language are spread over the known ones without such certainty.
    """
    key, = unused_names(docs, "identified_id")
    found = (identify_languages(docs, train, **options)
             .where((F.col("lang_pred") != UNDETERMINED)
                    & ((F.col("score") >= min_score) | (F.col("certainty") >= min_certainty)))
             .select(F.col("doc_id").alias(key)).distinct())
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col(key)), "left_semi")
