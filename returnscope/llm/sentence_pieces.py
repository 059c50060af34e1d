"""Vectorized SentencePiece BPE encoding and decoding that matches the library's output exactly.

The distinct words of a batch of texts are stored in one flat symbol array. Each round ranks all
adjacent pairs, finds each word's best pair with a segmented minimum (leftmost on ties), merges it
in all words at once, and compacts the array. Words with no mergeable pair are removed from the
array, and the loop ends when it is empty.
"""

import heapq
import re
import sys
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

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

SPACE_MARKER = "\u2581"

# A word needs up to one round per symbol, so longer words use an equivalent heap-based merge.
MAX_ROUNDS = 512

# Larger slices have a higher share of duplicate words, which are encoded only once.
ENCODING_SLICE_BYTES = 2**21

# Detects unsupported models: those that normalise text, trim spaces or are not BPE give other ids.
PROBE_TEXT = "  Unbelievably ﬁne,\tnaïve   Ａ tokenizations\n12345 \U0001f9ff "

_NO_RANK = 2**30


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, without BOS or EOS tokens.

    Rows are encoded independently, regardless of document id and without a shuffle. Null or empty
    text gives an empty array, and out-of-vocabulary characters fall back to byte tokens. An
    existing ``ids`` column is overwritten, and empty input gives empty output.
    """
    encoder = Encoder(model_path)
    ids = apply_in_slices(
        encoder.encode, sanitized_text(), "array<int>", ENCODING_SLICE_BYTES
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` text column.

    A null array decodes to an empty string, control tokens are skipped, and invalid UTF-8 bytes
    become U+FFFD. A null or out-of-vocabulary id fails the job.
    """
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    return df.withColumn(
        "decoded", apply_in_slices(Decoder(model_path).decode, ids, "string")
    )


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using a single Python worker per task for both."""
    encoder = Encoder(model_path)
    decoder = Decoder(model_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.decode(ids)], ["ids", "decoded"]
        )

    schema = "ids array<int>, decoded string"
    result = apply_in_slices(
        encode_and_decode, sanitized_text(), schema, ENCODING_SLICE_BYTES
    )
    fields = {name: F.col("ids")[name] for name in ("ids", "decoded")}
    return docs.withColumn("ids", result).withColumns(fields)


class Encoder:
    """Vectorized BPE encoder for a SentencePiece model. Symbols are represented by piece ids."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        pieces = range(len(model))
        vocab = {
            _piece_to_text(model, piece): piece
            for piece in pieces
            if _is_text_piece(model, piece)
        }
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.characters = {
            ord(text): piece for text, piece in vocab.items() if len(text) == 1
        }

        # Two pieces can merge if their concatenation is also a piece. Equal scores share a rank.
        merges = {
            vocab[text[:split]] << 32 | vocab[text[split:]]: piece
            for text, piece in vocab.items()
            for split in range(1, len(text))
            if text[:split] in vocab and text[split:] in vocab
        }
        costs = [-model.get_score(piece) for piece in merges.values()]
        self.pairs = pd.Index(list(merges))
        self.merged = np.array(list(merges.values()))
        self.ranks = np.append(np.unique(costs, return_inverse=True)[1], _NO_RANK)

        has_multiword_piece = any(" " in text.lstrip(" ") for text in vocab)
        if has_multiword_piece or self.encode(pa.array([PROBE_TEXT])).to_pylist() != [
            model.encode(PROBE_TEXT)
        ]:
            raise ValueError(
                f"{model_path} is not a BPE model that keeps all text as it is"
            )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        plain = pc.replace_substring(texts, SPACE_MARKER, " ")
        prefixed = pc.if_else(
            pc.equal(plain, ""), plain, pc.binary_replace_slice(plain, 0, 0, " ")
        )
        data, offsets = unpack_binary(prefixed)

        # Pieces contain only leading spaces, so every run of spaces starts a new word.
        is_space = data == ord(" ")
        is_word_start = np.append(is_space & run_start_mask(is_space), True)
        is_word_start[offsets] = True
        word_bounds = np.flatnonzero(is_word_start)
        words = pack_binary(data, word_bounds).dictionary_encode()
        ids_by_word = self._merge(*self._symbols(words.dictionary)).take(words.indices)
        ids, word_offsets = unpack_binary(ids_by_word, np.int32)
        return lists(ids, word_offsets[np.searchsorted(word_bounds, offsets)])

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one symbol per character (per byte if out of vocabulary) and the word offsets."""
        data, offsets = unpack_binary(words)
        codepoint_to_id = np.full(sys.maxunicode + 1, -1, np.int32)
        codepoint_to_id[list(self.characters)] = list(self.characters.values())
        char_ids = codepoint_to_id[
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        ]
        is_first_byte = data & 0xC0 != 0x80
        ids_by_byte = char_ids[np.cumsum(is_first_byte) - 1]
        is_symbol = is_first_byte | (ids_by_byte < 0)
        symbols = np.where(ids_by_byte < 0, self.byte_ids[data], ids_by_byte)[is_symbol]
        return symbols, offsets_of(is_symbol)[offsets]

    def _merge(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Apply all BPE merges and return each word's token ids packed into a binary value."""
        sizes = np.diff(offsets)
        final_ids = np.zeros(len(symbols), np.int32)
        final_sizes = sizes.copy()
        for word in np.flatnonzero(sizes > MAX_ROUNDS):
            ids = self._merge_long_word(
                symbols[offsets[word] : offsets[word + 1]].tolist()
            )
            final_ids[offsets[word] : offsets[word] + len(ids)], final_sizes[word] = (
                ids,
                len(ids),
            )

        active_words = np.flatnonzero(sizes <= MAX_ROUNDS)
        symbols = symbols[np.repeat(sizes <= MAX_ROUNDS, sizes)]
        sizes = sizes[active_words]
        while len(active_words):
            bounds = offsets_of(sizes)
            rules = np.append(
                self.pairs.get_indexer(symbols[:-1] << 32 | symbols[1:]), -1
            )
            rules[bounds[1:] - 1] = -1
            rank_keys = self.ranks[rules] << 32 | np.arange(len(symbols))
            best_keys = np.minimum.reduceat(rank_keys, bounds[:-1])
            is_done = best_keys >> 32 == _NO_RANK

            drop_mask = np.repeat(is_done, sizes)
            final_ids[concat_ranges(offsets[active_words[is_done]], sizes[is_done])] = (
                symbols[drop_mask]
            )
            final_sizes[active_words[is_done]] = sizes[is_done]
            merge_positions = best_keys[~is_done] & 0xFFFFFFFF
            symbols[merge_positions] = self.merged[rules[merge_positions]]
            drop_mask[merge_positions + 1] = True
            symbols = symbols[~drop_mask]
            active_words = active_words[~is_done]
            sizes = sizes[~is_done] - 1
        return pack_binary(
            final_ids[concat_ranges(offsets[:-1], final_sizes)], offsets_of(final_sizes)
        )

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Merge one word in near-linear time with a heap, in the same order as ``_merge``."""
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))
        heap = []

        def find_rule(pos: int) -> int | None:
            if pos < 0 or symbols[pos] is None or next_pos[pos] == len(symbols):
                return None
            pair = symbols[pos] << 32 | symbols[next_pos[pos]]
            return self.pairs.get_loc(pair) if pair in self.pairs else None

        def push_candidate(pos: int) -> None:
            if (rule := find_rule(pos)) is not None:
                heapq.heappush(heap, (int(self.ranks[rule]), pos, rule))

        for pos in range(len(symbols)):
            push_candidate(pos)
        while heap:
            _, pos, rule = heapq.heappop(heap)
            if find_rule(pos) == rule:
                symbols[pos], symbols[next_pos[pos]] = int(self.merged[rule]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return [symbol for symbol in symbols if symbol is not None]


class Decoder:
    """Vectorized decoder that maps the token ids of a SentencePiece model to their bytes."""

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        pieces = range(len(model))
        self.surfaces = pa.array([_piece_to_bytes(model, piece) for piece in pieces])
        self.is_control = np.array([model.is_control(piece) for piece in pieces])
        self.is_byte = np.array([model.is_byte(piece) for piece in pieces])
        self.has_mark = np.array(
            [model.id_to_piece(piece)[0] == SPACE_MARKER for piece in pieces]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        offsets = offsets_of(id_lists.value_lengths().to_numpy())
        data, byte_offsets = unpack_binary(self.surfaces.take(ids))

        # Strip the dummy prefix space that encoding prepends to each text.
        non_control = np.append(np.flatnonzero(~self.is_control[ids]), len(ids))
        first_positions = non_control[np.searchsorted(non_control, offsets[:-1])]
        first_positions = first_positions[first_positions < offsets[1:]]
        prefix_offsets = byte_offsets[
            first_positions[self.has_mark[ids[first_positions]]]
        ]
        bounds = byte_offsets[offsets] - np.searchsorted(
            prefix_offsets, byte_offsets[offsets]
        )
        texts = pack_binary(np.delete(data, prefix_offsets), bounds)

        has_control_before_byte = (
            self.is_control[ids[:-1]] & self.is_byte[ids[1:]]
        ).any()
        if has_control_before_byte or not _is_utf8(texts):
            return pa.array(
                map(self._decode_stray_bytes, id_lists.to_pylist()), pa.string()
            )
        return texts.cast(pa.string())

    def _decode_stray_bytes(self, ids: list[int]) -> str:
        runs = [
            list(run)
            for is_control, run in groupby(ids, self.is_control.item)
            if not is_control
        ]
        chunks = (unpack_binary(self.surfaces.take(run))[0].tobytes() for run in runs)
        text = "".join(chunk.decode(errors="surrogateescape") for chunk in chunks)
        prefix_length = int(self.has_mark[runs[0][0]]) if runs else 0
        return re.sub("[\udc80-\udcff]", "\ufffd", text[prefix_length:])


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True


def _is_text_piece(model: SentencePieceProcessor, piece: int) -> bool:
    return not (
        model.is_byte(piece) or model.is_control(piece) or model.is_unknown(piece)
    )


def _piece_to_text(model: SentencePieceProcessor, piece: int) -> str:
    return model.id_to_piece(piece).replace(SPACE_MARKER, " ")


def _piece_to_bytes(model: SentencePieceProcessor, piece: int) -> bytes:
    if model.is_byte(piece):
        return bytes([int(model.id_to_piece(piece).strip("<>"), 16)])
    return (
        _piece_to_text(model, piece)
        if _is_text_piece(model, piece)
        else model.decode([piece])
    ).encode()
