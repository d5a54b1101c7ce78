"""Subword vocabularies with unigram scores, read from sentencepiece model files.

Both users of a vocabulary see a word as its characters behind ``WORD_START``,
the mark that the pieces carry at the start of a word. A character without a
piece of its own is spelled in byte pieces.
"""

from __future__ import annotations

import math
import os

import sentencepiece

WORD_START = "▁"
DEFAULT_FILE = "piece_bpe_32k.model"


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def load_scores(path: str) -> dict[str, float]:
    """Natural log probability of every ordinary and byte piece, summing to one.

    Unigram models store log probabilities. Merge-based models store the negated
    rank of each piece instead, which becomes the probability that Zipf's law gives
    the rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    raw = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if all(s == int(s) for s in raw.values()):
        raw = {piece: -math.log(2 - s) for piece, s in raw.items()}
    total = math.log(sum(math.exp(s) for s in raw.values()))
    return {piece: s - total for piece, s in raw.items()}


def spelled(char: str) -> list[str]:
    """The byte pieces of a character."""
    return [f"<0x{b:02X}>" for b in char.encode("utf-8")]
