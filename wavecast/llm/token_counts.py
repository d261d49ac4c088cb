"""Exact token counts of texts, from a table over all prefixes of each word.

For byte-pair encodings whose words end in a suffix symbol, the encoding of a
prefix is the encoding of a shorter prefix plus one last token.  Which token is
last follows from one rule: two tokens may stand side by side only if encoding
their joined text gives these two again.  A table filled from left to right
therefore holds the exact count at every prefix, and budgets and truncation
points are read from it without encoding the text again.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from wavecast.llm.common import _CHUNK, Memo, chunks, slices, table, tokenizer_file

TOKEN_LIMIT = 2048
SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"


class PrefixCounts:
    """Token counts at every prefix of a word, for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as fh:
            spec = json.load(fh)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab = frozenset(model["vocab"])
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.longest = max(map(len, self.vocab))
        self.special = [t["content"] for t in spec["added_tokens"]]
        library = Tokenizer.from_file(path)
        self.normalise = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.adjacent = Memo(self._adjacent)
        self.word = Memo(self._word)
        self.chunk = Memo(self._chunk)

    def _merge(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self.end) and token != self.end:
            body = token[: -len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def _adjacent(self, pair: tuple[str, ...]) -> bool:
        return self._merge([s for token in pair for s in self._symbols(token)]) == list(pair)

    def _last(self, word: str, at: int, suffix: str, last: list) -> int:
        """Start of the last token of ``word[:at]``."""
        vocab, adjacent = self.vocab, self.adjacent
        for start in range(at - 1, max(0, at - self.longest) - 1, -1):
            token = word[start:at] + suffix
            if token in vocab and adjacent[(last[start], token) if start else (token,)]:
                return start
        raise ValueError(f"the vocabulary cannot spell {word!r}")

    def _inner(self, word: str, upto: int) -> tuple[list, list]:
        """Last token and count of each prefix that the word goes on after."""
        last, count = [None], [0]
        for at in range(1, upto + 1):
            start = self._last(word, at, "", last)
            last.append(word[start:at])
            count.append(count[start] + 1)
        return last, count

    def _word(self, word: str) -> int:
        """Tokens of a whole word, spelled in the vocabulary's alphabet."""
        if word + self.end in self.vocab and self.adjacent[(word + self.end,)]:
            return 1
        last, count = self._inner(word, len(word) - 1)
        return count[self._last(word, len(word), self.end, last)] + 1

    def prefixes(self, word: str) -> list[int]:
        """Tokens of ``word[:i]`` as a text of its own, for i from 0 to its length."""
        last, count = self._inner(word, len(word) - 1)
        return [0] + [count[self._last(word, at, self.end, last)] + 1 for at in range(1, len(word) + 1)]

    def _chunk(self, chunk: str) -> int:
        for special in self.special:
            if special in chunk:
                parts = chunk.split(special)
                return len(parts) - 1 + sum(self._chunk(part) for part in parts if part)
        return sum(self.word[word] for word, _ in self.split(self.normalise(chunk)))

    def text(self, text: str) -> int:
        return sum(map(self.chunk.__getitem__, chunks(text)))

    def fitting(self, text: str, budget: int) -> int:
        """Length in characters of the longest prefix of ``text`` with at most ``budget`` tokens.

        A prefix ends between words or inside one whose characters the
        normalisation leaves one to one; else the whole word is left out.
        """
        parts = chunks(text)
        upto = list(accumulate(map(self.chunk.__getitem__, parts)))
        whole = bisect_right(upto, budget)
        if whole == len(parts):
            return len(text)
        found = next(m for i, m in enumerate(_CHUNK.finditer(text)) if i == whole)
        left, start = budget - (upto[whole - 1] if whole else 0), found.start()
        chunk = found.group()
        if not chunk.isascii() or any(s in chunk for s in self.special):
            return start
        best = 0
        for word, (begin, _) in self.split(self.normalise(chunk)):
            if "'" in word and len(word) > 2:  # cut short, 're 've 'll are two words
                counts = [0, 1, 2, self.word[word]] if word in ("'re", "'ve", "'ll") else self.prefixes(word)
            else:
                counts = self.prefixes(word)
            best = max([best, *(begin + i for i, n in enumerate(counts) if n <= left)])
            left -= counts[-1]
            if left < 0:
                break
        return start + best


@lru_cache(maxsize=2)
def prefix_counts(path: str) -> PrefixCounts:
    """One table per worker process, shared by its tasks."""
    return PrefixCounts(path)


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Size of each text in bytes and tokens, and how much of it fits a budget.

    ``fitting_chars`` is the length of the longest prefix with at most ``limit``
    tokens.  Only ``doc_id`` and ``text`` are read; other columns are ignored.
    Every row gives one row, repeated rows too; a null text counts as empty
    (0 bytes, 0 tokens), and an empty table gives an empty table.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = prefix_counts(vocabulary)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            n = [counts.text(t) for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array(n, pa.int64()),
                pa.array([k > limit for k in n], pa.bool_()),
                pa.array([counts.fitting(t, limit) if k > limit else len(t) for t, k in zip(texts, n)], pa.int64()),
            ], names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_chars"])

    return documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(count, SCHEMA)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 2,048 tokens."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
