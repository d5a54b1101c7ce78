"""Token counts per document by dynamic programming on a trie of pre-tokens.

A pre-token is a word behind the vocabulary's word-start mark. The best
segmentation of a prefix depends on the prefix alone, so the words seen so far
live in a trie whose nodes hold the best score and its number of tokens: a
prefix is scored once for all words that share it, and the node where a word
ends gives its count. Texts stay where they are read; nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.llm.pieces import WORD_START, load_scores, spelled, vocabulary_path
from likewise.llm.text import text_bytes

#: A trie that outgrows this many nodes is replaced by a new one.
MAX_NODES = 1_000_000


class PieceTrie:
    """Best unigram segmentations of all prefixes of the words added so far."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # Every ending of a piece, with the score of those that are pieces themselves.
        self.endings = {piece[i:]: None for piece in scores for i in range(len(piece))} | scores
        self.rarest = min(scores.values())
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.best = [0.0]
        self.tokens = [0]

    def count(self, word: str) -> int:
        """Tokens in the best segmentation of ``word``; among equal scores the longest last piece wins."""
        path = [0]
        for end, char in enumerate(word, 1):
            node = self.children.get((path[-1], char))
            if node is None:
                node = self._grow(word, end, path)
                self.children[path[-1], char] = node
            path.append(node)
        return self.tokens[path[-1]]

    def _grow(self, word: str, end: int, path: list[int]) -> int:
        top, tokens = None, 0
        for start in range(end - 1, -1, -1):
            score = self.endings.get(word[start:end], self)
            if score is self:
                break
            if score is not None and (top is None or self.best[path[start]] + score >= top):
                top, tokens = self.best[path[start]] + score, self.tokens[path[start]] + 1
        if word[end - 1] not in self.scores:
            own = spelled(word[end - 1])
            score = self.best[path[-1]] + sum(self.scores.get(b, self.rarest) for b in own)
            if top is None or score > top:
                top, tokens = score, self.tokens[path[-1]] + len(own)
        self.best.append(top)
        self.tokens.append(tokens)
        return len(self.best) - 1


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per document: (doc_id, n_tokens, n_words), both 0 for null and blank texts.

    ``vocabulary`` is a sentencepiece model file readable on the driver. White space only separates
    words. Repeated rows give repeated rows; no documents, no rows.
    """
    scores = load_scores(vocabulary_path(vocabulary))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = PieceTrie(scores)
        known: dict[bytes, int] = {}
        for batch in batches:
            totals, sizes = [], []
            for text in batch["text"]:
                words = Counter(text.split())
                for word in words:
                    if word not in known:
                        known[word] = trie.count(WORD_START + word.decode("utf-8", "replace"))
                totals.append(sum(known[word] * n for word, n in words.items()))
                sizes.append(words.total())
                if len(trie.best) > MAX_NODES:
                    trie.clear()
                    known.clear()
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_tokens": totals, "n_words": sizes})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return text_bytes(docs).mapInPandas(count, f"doc_id {id_type}, n_tokens long, n_words long")
