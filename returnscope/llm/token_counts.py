"""Compute exact token counts for every prefix of a text with a byte-level BPE tokenizer.

Dropping the last token of a BPE encoding gives the encoding of the remaining text. A prefix thus
has one more token than the prefix before its last token, and dynamic programming finds that token
from the last tokens of shorter prefixes. The resulting table gives the token count at any
truncation point without re-encoding. Counts are not monotonic: adding a character can lower them.
"""

import json
import re
import sys
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from returnscope.llm.arrays import (
    run_start_mask,
    apply_in_slices,
    lists,
    offsets_of,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from returnscope.llm.documents import sanitized_text

# Each task caches counts for short pre-tokens and merge results, up to this many entries per cache.
MAX_CACHE_ENTRIES = 2**19
MAX_CACHED_PIECE_BYTES = 32

# Suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _DIGIT, _SYMBOL, _SPACE = range(5)
_NO_TOKEN = -1


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, keep_prefixes: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``fit_chars``, the length of the longest prefix within ``max_tokens``.

    Lengths are in code points. ``keep_prefixes`` adds ``prefix_tokens``, whose element ``i`` is the
    token count of the first ``i + 1`` code points, for ``prefix_token_count`` and
    ``longest_prefix``. A special token counts as one token. Each row is counted independently and
    in full, regardless of its id, without a shuffle. Null and empty texts have zero tokens.
    Existing columns with these names are overwritten, and empty input gives empty output.
    """
    counter = PrefixCounter(tokenizer_path)
    fields = {"n_tokens": "bigint", "fit_chars": "bigint"}
    if keep_prefixes:
        fields["prefix_tokens"] = "array<int>"

    def count_batch(texts: pa.Array) -> pa.Array:
        counts, offsets = counter.prefix_counts(texts)
        totals = np.where(np.diff(offsets), np.append(0, counts)[offsets[1:]], 0)
        valid_ends = np.append(0, np.flatnonzero(counts <= max_tokens) + 1)
        max_lengths = (
            valid_ends[np.searchsorted(valid_ends, offsets[1:], "right") - 1]
            - offsets[:-1]
        )
        columns = [totals, np.maximum(max_lengths, 0), lists(counts, offsets)]
        return pa.StructArray.from_arrays(columns[: len(fields)], list(fields))

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    counted_df = docs.withColumn(
        "n_tokens", apply_in_slices(count_batch, sanitized_text(), schema, 2**21)
    )
    return counted_df.withColumns({name: F.col("n_tokens")[name] for name in fields})


def prefix_token_count(prefix_tokens: Column, n_chars: Column) -> Column:
    """Return the token count of a text truncated to at most ``n_chars`` code points."""
    return F.zeroifnull(
        F.get(prefix_tokens, F.least(n_chars, F.size(prefix_tokens)) - 1)
    )


def longest_prefix(prefix_tokens: Column, max_tokens: Column) -> Column:
    """Return the length in code points of the longest prefix with at most ``max_tokens`` tokens."""
    valid_lengths = F.transform(
        prefix_tokens, lambda count, index: F.when(count <= max_tokens, index + 1)
    )
    return F.zeroifnull(F.array_max(valid_lengths))


class BpeMerges:
    """BPE merge rules. A byte's token id is its value, and rule ``r`` produces id ``256 + r``."""

    def __init__(self, rules: list):
        # The tokenizer file maps printable bytes to themselves and the rest to U+0100 onwards.
        alphabet = sorted(ByteLevel.alphabet())
        printable = [ord(char) for char in alphabet if ord(char) < 256]
        vocab = dict(
            zip(alphabet, printable + sorted(set(range(256)) - set(printable)))
        )
        self.merged = {}
        self.right_part = [_NO_TOKEN] * 256
        self.n_bytes = [1] * 256
        for rule in rules:
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    "Every merge must make a new token from two earlier ones"
                )
            vocab[left + right] = self.merged[vocab[left], vocab[right]] = len(vocab)
            self.right_part.append(vocab[right])
            self.n_bytes.append(len(left + right))
        self.joins = {}

    def prefix_counts(self, pretoken: bytes) -> array:
        """Return the token count of each non-empty byte prefix of ``pretoken``."""
        merge_cache, n_bytes = self.joins, self.n_bytes
        if len(merge_cache) > MAX_CACHE_ENTRIES:
            merge_cache.clear()
        last_token, counts = [_NO_TOKEN], [0]
        for end, candidate in enumerate(pretoken, 1):
            while candidate != _NO_TOKEN:
                token, start = candidate, end - n_bytes[candidate]
                cache_key = last_token[start] << 24 | token
                candidate = merge_cache.get(cache_key)
                if candidate is None:
                    candidate = merge_cache[cache_key] = self._join(
                        last_token[start], token
                    )
            last_token.append(token)
            counts.append(counts[start] + 1)
        return array("i", counts[1:])

    def _join(self, prev_token: int, token: int) -> int:
        """Return the token that ``token`` merges into after ``prev_token``, or ``_NO_TOKEN``.

        As merges were applied, the prefix ended in each right descendant of ``prev_token`` in turn.
        Use the earliest one whose merge with ``token`` precedes its merge with its left neighbour.
        """
        result, parent_token = _NO_TOKEN, sys.maxsize
        while prev_token != _NO_TOKEN:
            merged = self.merged.get((prev_token, token), sys.maxsize)
            if merged < parent_token:
                result = merged
            prev_token, parent_token = self.right_part[prev_token], prev_token
        return result


class PrefixCounter:
    """Splits texts into pre-tokens, which BPE never merges across, and accumulates their counts."""

    def __init__(self, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config, tokenizer_path)
        self.merges = BpeMerges(config["model"]["merges"])
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self.special_pattern = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        )
        self.special_counts = {
            token: array("i", [1] * len(token)).tobytes()
            for token in map(str.encode, special_tokens)
        }
        self.piece_counts = dict(self.special_counts)
        self.kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)

    def prefix_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of the prefix ending at each code point, and the text offsets."""
        data, byte_offsets = unpack_binary(texts)
        char_offsets = _code_point_offsets(data)
        text_offsets = np.searchsorted(char_offsets, byte_offsets)
        counts, (starts, ends) = self._running_counts(data, char_offsets, text_offsets)

        # A few prefixes end in different pre-tokens than the full text, so recount their tails.
        sizes = char_offsets[ends] - char_offsets[starts]
        tails = data[concat_ranges(char_offsets[starts], sizes)]
        tail_offsets = offsets_of(ends - starts)
        tail_counts, _ = self._running_counts(
            tails, _code_point_offsets(tails), tail_offsets
        )
        counts[ends] = counts[starts] + np.diff(tail_counts[tail_offsets])
        return (
            counts[1:] - np.repeat(counts[text_offsets[:-1]], np.diff(text_offsets)),
            text_offsets,
        )

    def _running_counts(
        self, data: np.ndarray, char_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> tuple:
        """Return the batch's running token count before each code point, and spans to recount."""
        bounds, recount_spans = self._split(data.tobytes().decode(), text_offsets)
        pretokens = pack_binary(data, char_offsets[bounds]).dictionary_encode()
        if len(self.piece_counts) > MAX_CACHE_ENTRIES:
            self.piece_counts = dict(self.special_counts)
        cache = self.piece_counts
        distinct = pretokens.dictionary.to_numpy(zero_copy_only=False)
        tables = [
            cache.get(pretoken) or self._count_new(pretoken) for pretoken in distinct
        ]
        local_counts, ends = unpack_binary(
            pa.array(tables, pa.large_binary()).take(pretokens.indices), np.int32
        )
        base_counts = offsets_of(local_counts[ends[1:] - 1])[:-1].astype(np.int32)
        counts = np.zeros(len(char_offsets), np.int32)
        counts[1:] = (
            np.repeat(base_counts, np.diff(bounds)) + local_counts[char_offsets[1:] - 1]
        )
        return counts, recount_spans

    def _count_new(self, pretoken: bytes) -> bytes:
        table = self.merges.prefix_counts(pretoken).tobytes()
        if len(pretoken) <= MAX_CACHED_PIECE_BYTES:
            self.piece_counts[pretoken] = table
        return table

    def _split(self, text: str, text_offsets: np.ndarray) -> tuple:
        """Return pre-token offsets, and spans that split differently if truncated at their end."""
        special_spans = [
            match.span()
            for start, end in zip(text_offsets[:-1], text_offsets[1:])
            for match in self.special_pattern.finditer(text, start, end)
        ]
        span_starts, span_ends = np.array(special_spans, np.int64).reshape(-1, 2).T
        code_points = np.frombuffer(f"{text}   ".encode("utf-32-le"), np.uint32)
        char_classes = self._kinds_of(code_points)
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[np.concatenate([text_offsets, span_starts, span_ends])] = True
        is_start = run_start_mask(char_classes) | is_boundary

        # Split off the last whitespace before non-whitespace. A space joins the next pre-token.
        is_space = char_classes == _SPACE
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:])
        special_interiors = concat_ranges(span_starts + 1, span_ends - span_starts - 1)
        split_spaces = np.setdiff1d(
            last_spaces[~is_start[last_spaces]], special_interiors
        )
        is_start[last_spaces] = True
        is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        is_start[special_interiors] = False

        # Pair each truncation point to recount with a position in the first pre-token it affects.
        recount_ends = [split_spaces + 1, special_interiors]
        affected = [
            split_spaces - 1,
            np.repeat(
                span_starts - ~np.isin(span_starts, text_offsets),
                span_ends - span_starts - 1,
            ),
        ]
        apostrophes = np.setdiff1d(
            np.flatnonzero(is_start & (code_points == ord("'"))), span_starts
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for i, char in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + i] == ord(char)) & ~is_boundary[matches + i]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
            if len(suffix) > 1:
                recount_ends.append(matches + 2)
                affected.append(matches)

        bounds = np.flatnonzero(is_start[: len(text) + 1])
        recount_starts = bounds[
            np.searchsorted(bounds, np.concatenate(affected), "right") - 1
        ]
        return bounds, (recount_starts, np.concatenate(recount_ends))

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points with the pre-tokenizer, as Python's Unicode version may differ."""
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        examples = {_LETTER: "a", _DIGIT: "1", _SYMBOL: "!"}
        for code_point in np.unique(code_points[self.kinds[code_points] == _UNSEEN]):
            matches = (
                kind
                for kind, char in examples.items()
                if len(pre_tokenize(char + chr(code_point))) == 1
            )
            self.kinds[code_point] = next(matches, _SPACE)
        return self.kinds[code_points]


def _code_point_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _validate_byte_level_bpe(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        *(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        ),
    ]
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
