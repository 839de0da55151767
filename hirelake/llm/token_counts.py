"""Count byte-pair encoding (BPE) tokens without producing token ids.

Each word starts as a linked list of symbols. A min-heap selects the lowest-ranked adjacent pair,
leftmost first on ties, until no merges remain. The token count is the initial symbol count minus
the number of merges. Texts are processed in batches, and BPE runs at most once per distinct word
in a batch.
"""

import json
import re
from collections.abc import Callable
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hirelake.llm.arrays import apply_in_chunks, segment_sums
from hirelake.llm.documents import text_or_empty
from hirelake.llm.vocabulary import WordCache, split_at_word_ends
from hirelake.shipping import ship_package

_CHUNK_BYTES = 8 * 2**20
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def token_count(
    spark: SparkSession, text: Column | str, vocabulary_file: str | Path
) -> Column:
    """Return the token count of the full text, excluding BOS/EOS tokens, or 0 if null or empty.

    The vocabulary must be a SentencePiece BPE model (``.model``) or a ``tokenizers`` byte-level BPE
    model (``.json``), and the count matches that library's. The file is read on the driver and
    broadcast, so executors need no local copy. Runtime is O(n log n) in the word length.
    """
    ship_package()
    path = Path(vocabulary_file)
    vocabulary_cls = (
        _ByteLevelVocabulary if path.suffix == ".json" else _SentencePieceVocabulary
    )
    vocabulary = spark.sparkContext.broadcast(vocabulary_cls(path.read_bytes()))

    @arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            apply_in_chunks(vocabulary.value.count, texts, _CHUNK_BYTES), pa.int64()
        )

    return count_tokens(text_or_empty(text))


def merge_symbols(
    symbols: list[str], get_rank: Callable[[tuple[str, str]], float | None]
) -> int:
    """Apply BPE merges in place and return the merge count. Each merge empties its right symbol."""
    end = len(symbols)
    heap = [
        (rank, left, pair)
        for left, pair in enumerate(pairwise(symbols))
        if (rank := get_rank(pair)) is not None
    ]
    heapify(heap)
    prev_links = list(range(-1, end))
    next_links = list(range(1, end + 1))
    merge_count = 0
    while heap:
        _, left, (first, second) = heappop(heap)
        right = next_links[left]
        # Symbols only grow or become empty, so an entry is stale if and only if either has changed.
        if symbols[left] != first or symbols[right] != second:
            continue
        merge_count += 1
        symbols[left] = merged = first + second
        symbols[right] = ""
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if (
            prev_idx >= 0
            and (rank := get_rank(pair := (symbols[prev_idx], merged))) is not None
        ):
            heappush(heap, (rank, prev_idx, pair))
        if (
            next_idx < end
            and (rank := get_rank(pair := (merged, symbols[next_idx]))) is not None
        ):
            heappush(heap, (rank, left, pair))
    return merge_count


class _SentencePieceVocabulary:
    """SentencePiece token counter. Adjacent symbols that form a piece merge, highest score first."""

    def __init__(self, model: bytes):
        self._model = model
        processor = SentencePieceProcessor(model_proto=model)
        if not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError(
                "the sentencepiece model must be a BPE model with byte fallback"
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        normalized = map(self._processor.normalize, texts.to_pylist())
        unescaped = pa.array(
            [text.replace(_SPACE_MARK, " ") for text in normalized], pa.large_string()
        )
        if self._spans_words:
            return self._count_words(unescaped).to_numpy()
        words, word_counts = split_at_word_ends(unescaped)
        return segment_sums(self._memo(words).to_numpy(), word_counts)

    def _count_words(self, words: pa.Array) -> pa.Array:
        get_rank = self._ranks.get
        alphabet = self._letters

        def count_word_tokens(word: str) -> int:
            symbols = list(word)
            n_tokens = len(symbols) - merge_symbols(symbols, get_rank)
            if not alphabet.issuperset(word):
                # Byte fallback: an out-of-vocabulary character counts as one token per byte.
                unknown_chars = [
                    s for s in symbols if len(s) == 1 and s not in alphabet
                ]
                n_tokens += len("".join(unknown_chars).encode()) - len(unknown_chars)
            return n_tokens

        return pa.array(map(count_word_tokens, words.to_pylist()), pa.int32())

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._count_words)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _scores(self) -> dict[str, float]:
        model = self._processor
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        return {
            model.id_to_piece(index).replace(_SPACE_MARK, " "): model.get_score(index)
            for index in range(model.get_piece_size())
            if not any(check(index) for check in reserved_checks)
        }

    @cached_property
    def _ranks(self) -> dict[tuple[str, str], float]:
        return {
            (piece[:split_idx], piece[split_idx:]): -score
            for piece, score in self._scores.items()
            for split_idx in range(1, len(piece))
        }

    @cached_property
    def _letters(self) -> frozenset[str]:
        return frozenset(piece for piece in self._scores if len(piece) == 1)

    @cached_property
    def _spans_words(self) -> bool:
        return any(re.search(r"\S[ \n]|[A-Za-z][,.]", piece) for piece in self._scores)


class _ByteLevelVocabulary:
    """Token counter for a ``tokenizers`` byte-level BPE model.

    Runs the model's normalizer and pre-tokenizer, then applies its merges in rank order.
    """

    def __init__(self, tokenizer_json: bytes):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        model = config["model"]
        if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("the tokenizers model must be a byte-level BPE model")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model["end_of_word_suffix"] or ""
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        segments_per_text = [self._added.split(text) for text in texts.to_pylist()]
        words = pa.array(
            map(self._words, segments_per_text), pa.list_(pa.large_string())
        )
        counts = segment_sums(
            self._memo(words.flatten()).to_numpy(), words.value_lengths().to_numpy()
        )
        return counts + [len(segments) - 1 for segments in segments_per_text]

    def _words(self, segments: list[str]) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = map(normalizer.normalize_str, segments) if normalizer else segments
        return [
            word
            for text in normalized
            for word, _ in pre_tokenizer.pre_tokenize_str(text)
        ]

    def _count_words(self, words: pa.Array) -> pa.Array:
        def count_word_tokens(word: str) -> int:
            symbols = [*word[:-1], word[-1] + self._word_end]
            return len(symbols) - merge_symbols(symbols, self._ranks.get)

        return pa.array(map(count_word_tokens, words.to_pylist()), pa.int32())

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._count_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_buffer(self._definition)
