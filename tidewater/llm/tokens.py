"""Count tokens of a word-based byte-pair encoding through whole-token words.

Most words of a text are one token. Which words are is proven once, before any
text is read: each vocabulary string that ends a word is encoded alone, and
counts as whole if it comes back as a single token. Pre-tokens of texts that
are whole words count 1; only the others are merged.

Counts hold for tokenizers whose pre-tokens never cross white space, so texts
are cut there first and each distinct piece is counted once per worker.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import regex
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tidewater.llm.text import analyser, spaced_words

#: Pieces that a worker remembers, and the longest it does, in bytes.
_MEMORY, _LONGEST = 1_000_000, 64
_SUFFIX = "</w>"
#: Text that lower-cases and splits here as in the tokenizer, without its slower normalizer.
_LATIN = regex.compile("[!-~\u00a1-\u017f]+")
#: The tokenizer's own pre-token pattern.
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def whole_words(tokenizer: Tokenizer) -> frozenset[str]:
    """Vocabulary strings, without the word-end mark, that encode alone as one token."""
    ends = (s.removesuffix(_SUFFIX) for s in tokenizer.get_vocab(with_added_tokens=False) if s.endswith(_SUFFIX))
    return frozenset(word for word in ends if word and len(tokenizer.model.tokenize(word)) == 1)


class _PartCounts(dict):
    """Tokens by lower-case pre-token: 1 for whole words, the rest is merged."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.merge, self.whole, self.letters = tokenizer.model.tokenize, whole, byte_letters()

    def tokens(self, part: str) -> int:
        """Of a pre-token in byte letters."""
        return 1 if part in self.whole else len(self.merge(part))

    def __missing__(self, part: str) -> int:
        n = self.tokens(part if part.isascii() else "".join(map(self.letters.__getitem__, part.encode())))
        if len(part) <= _LONGEST:
            if len(self) >= _MEMORY:
                self.clear()
            self[part] = n
        return n


class _PieceCounts(dict):
    """Tokens by piece of text between white space; pieces not seen before are encoded."""

    def __init__(self, tokenizer: Tokenizer, whole: frozenset[str]):
        self.tokenizer, self.parts = tokenizer, _PartCounts(tokenizer, whole)
        self.special = [t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: bytes) -> int:
        text = piece.decode(errors="replace")
        if any(s in piece for s in self.special):
            n = len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        elif _LATIN.fullmatch(text):
            n = sum(map(self.parts.__getitem__, _PARTS.findall(text.lower())))
        else:
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
            n = sum(self.parts.tokens(part) for part, _ in split)
        if len(piece) <= _LONGEST:
            if len(self) >= _MEMORY:
                self.clear()
            self[piece] = n
        return n


#: What this worker has counted so far, by digest of the tokenizer file; outlives a task.
_COUNTED: dict[str, _PieceCounts] = {}


def count_tokens(raw: bytes | None, digest: str, model: str, whole: frozenset[str]) -> tuple[int, int]:
    """Bytes and tokens of a text; both 0 for null."""
    pieces = _COUNTED.get(digest)
    if pieces is None:
        _COUNTED.clear()
        pieces = _COUNTED[digest] = _PieceCounts(Tokenizer.from_str(model), whole)
    return len(raw or b""), sum(map(pieces.__getitem__, spaced_words(raw)))


def token_counter(spark: SparkSession, path: str):
    """A column function: struct of ``n_bytes`` and ``n_tokens`` of a text under the tokenizer file at ``path``.

    The file is read here and travels with the query. Counts are those of the
    tokenizer without added begin and end tokens; strings of special tokens
    inside a text count as those tokens. Null and empty texts have no tokens.
    """
    with open(path, encoding="utf-8") as file:
        model = file.read()
    count = partial(count_tokens, digest=sha256(model.encode()).hexdigest(), model=model, whole=whole_words(Tokenizer.from_str(model)))
    return analyser(spark, count, "n_bytes long, n_tokens long")


def is_over(counts: Column, limit: int = 2048) -> Column:
    return counts["n_tokens"] > limit
