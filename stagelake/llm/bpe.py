"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json`` file.

This module implements merging and decoding. The ``tokenizers`` package is used only for the configured
normalisation and pre-tokenization, because the vocabulary was trained with its Unicode tables. Plain
Latin words do not need those tables and are split in batches. No shuffle is required, and each
distinct word in a batch is encoded once.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import AnyStr
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from stagelake.llm import arrays, tasks
from stagelake.llm.documents import text_or_empty

PIECE_CACHE_SIZE = 480_000
TEXT_CACHE_SIZE = 40_000
MAX_CACHED_LENGTH = 48
TOKEN_ID_DTYPE = np.dtype("<u4")
SLICE_BYTES = 2 << 20
# A plain word consists of Latin-1 letters with optional trailing punctuation.
PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
PLAIN_PUNCTUATION = ".,;:!?"
PLAIN_WORD = f"^(?P<letters>{PLAIN_LETTER}+)(?P<marks>[{PLAIN_PUNCTUATION}]*)$"
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode_documents(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, replacing ``text`` with ``token_ids`` and ``n_tokens``.

    ``token_ids`` holds little-endian unsigned 32-bit integers, the format training loaders expect. No
    special tokens are added, but those already in the text are recognised. ``with_decoded`` also adds
    a ``decoded`` column in the same pass, matching the output of :func:`decode_documents`.

    Null or empty text produces no tokens, and text is never truncated. Duplicate rows are each encoded,
    empty input produces no rows, and other columns are passed through.
    """

    def encode(codec: BytePairCodec, texts: pa.Array) -> tasks.Columns:
        ids = codec.encode(texts)
        columns = {
            "token_ids": ids,
            "n_tokens": pc.divide(pc.binary_length(ids), TOKEN_ID_DTYPE.itemsize),
        }
        return columns | {"decoded": codec.decode(ids)} if with_decoded else columns

    new_fields_ddl = "token_ids binary, n_tokens bigint" + (
        ", decoded string" if with_decoded else ""
    )
    return _replace_column(
        docs.withColumn("text", text_or_empty()),
        "text",
        new_fields_ddl,
        encode,
        tokenizer_path,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row, replacing ``token_ids`` with the concatenated token strings in ``text``.

    A byte-level decoder restores the original text. If no decoder is configured, tokens are joined with
    spaces. Null ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    encoded_df = encoded_df.withColumn("token_ids", coalesce("token_ids", lit(b"")))
    return _replace_column(
        encoded_df,
        "token_ids",
        "text string",
        lambda codec, ids: {"text": codec.decode(ids)},
        tokenizer_path,
    )


class MergeTable:
    """A BPE vocabulary and its ranked merge rules."""

    def __init__(
        self,
        ids: dict[str, int],
        merges: list[str | list[str]],
        end_of_word_suffix: str,
    ) -> None:
        self._ids = ids
        self._word_end = end_of_word_suffix
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._merged = [ids[left + right] for left, right in pairs]
        # Merge ranks indexed by left symbol, then right symbol. The extra entry is for the -1 sentinel.
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(ids.values()) + 2)]
        for rank, (left, right) in enumerate(pairs):
            self._ranks[ids[left]][ids[right]] = rank

    def encode(self, piece: str) -> bytes:
        """Merge adjacent symbols in O(n log n), lowest rank first and leftmost on ties.

        The symbols form a doubly linked list terminated by -1, which also marks symbols removed by a
        merge. Each heap entry packs a rank in its high bits and a position in its low bits. An entry is
        skipped as stale if the pair at that position no longer has that rank.
        """
        ids = self._ids
        ranks = self._ranks
        merged_ids = self._merged
        symbols = [*map(ids.get, piece[:-1]), ids.get(piece[-1:] + self._word_end), -1]
        if None in symbols:
            symbols = [symbol for symbol in symbols if symbol is not None]
        size = len(symbols)
        pos_bits = size.bit_length()
        pos_mask = (1 << pos_bits) - 1
        prev_links = [*range(-1, size - 1)]
        next_links = [*range(1, size + 1)]
        pair_ranks = [
            *map(dict.get, map(ranks.__getitem__, symbols), symbols[1:]),
            None,
        ]
        heap = [
            rank << pos_bits | pos
            for pos, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, pos = entry >> pos_bits, entry & pos_mask
            if pair_ranks[pos] != rank:
                continue
            prev_pos = prev_links[pos]
            right_pos = next_links[pos]
            symbol = symbols[pos] = merged_ids[rank]
            symbols[right_pos], pair_ranks[right_pos] = -1, None
            next_pos = next_links[pos] = next_links[right_pos]
            prev_links[next_pos] = pos
            rank = pair_ranks[pos] = ranks[symbol].get(symbols[next_pos])
            if rank is not None:
                heappush(heap, rank << pos_bits | pos)
            rank = pair_ranks[prev_pos] = ranks[symbols[prev_pos]].get(symbol)
            if rank is not None:
                heappush(heap, rank << pos_bits | prev_pos)
        tokens = [symbol for symbol in symbols if symbol >= 0]
        return struct.pack(f"<{len(tokens)}I", *tokens)


class PreTokenizer:
    """Splits text into special tokens and normalised pieces. Merges never cross piece boundaries."""

    def __init__(self, description: dict) -> None:
        self.special_ids = {
            token["content"]: token["id"] for token in description["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.at_special_tokens = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        empty_model = description["model"] | {"vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps(description | {"model": empty_model}))
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else lambda text: [(text, None)]
        )

    def pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenize text that contains no special tokens."""
        return [piece for piece, _ in self._split(self._normalise(text))]

    def ignores_space(self) -> bool:
        """Check whether pre-tokenizing word by word gives the same pieces as the whole text."""
        return self.pieces(" a\tb\n") == self.pieces("a") + self.pieces("b")

    def keeps_letters_together(self) -> bool:
        """Check whether a plain word's letters become one lowercase piece in the byte-level alphabet."""
        letters = "".join(re.findall(PLAIN_LETTER, bytes(range(256)).decode("latin-1")))
        expected = _to_byte_alphabet(pa.array([letters.lower()]))
        return all(
            self.pieces(letters + suffix) == expected + self.pieces(suffix)
            for suffix in (*PLAIN_PUNCTUATION, PLAIN_PUNCTUATION)
        )


class BytePairCodec:
    """A BPE encoder and decoder built from the contents of a ``tokenizer.json`` file."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._decoder = (config["decoder"] or {}).get("type")
        if (
            model["type"] != "BPE"
            or self._decoder not in (None, "ByteLevel")
            or any(model.get(option) for option in UNSUPPORTED_MODEL_OPTIONS)
            or any(
                token[option]
                for token in added_tokens
                for option in UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(
                "only plain BPE models with a byte-level decoder or none are supported"
            )

        splitter = PreTokenizer(config)
        merge_table = MergeTable(
            model["vocab"], model["merges"], model.get("end_of_word_suffix") or ""
        )
        self._spellings = self._spell(
            {
                token_id: token
                for token, token_id in (model["vocab"] | splitter.special_ids).items()
            }
        )
        self._encode_pieces = _make_cached_encoder(merge_table.encode, PIECE_CACHE_SIZE)
        self._encode_texts = _make_cached_encoder(
            partial(_encode_text, splitter, self._encode_pieces), TEXT_CACHE_SIZE
        )
        self._ignores_space = splitter.ignores_space()
        self._knows_plain_words = splitter.keeps_letters_together()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as packed token ids."""
        if not self._ignores_space:
            return self._encode_all(texts)
        words = arrays.split_words(texts)
        encode_words = (
            self._encode_words if self._knows_plain_words else self._encode_all
        )
        return _join(encode_words(words.vocabulary).take(words.ids), words.lengths, b"")

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode non-null sequences of packed token ids to text."""
        ids = np.frombuffer(b"".join(packed.to_pylist()), TOKEN_ID_DTYPE)
        lengths = pc.binary_length(packed).to_numpy() // TOKEN_ID_DTYPE.itemsize
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        if token_bytes.null_count:
            in_vocab = token_bytes.is_valid().to_numpy(zero_copy_only=False)
            lengths = np.bincount(
                arrays.lengths_to_segment_ids(lengths)[in_vocab], minlength=len(lengths)
            )
        if self._decoder is None:
            return _join(token_bytes.drop_null(), lengths, b" ").cast(pa.string())
        texts = _join(token_bytes.drop_null(), lengths, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _spell(self, id_to_token: dict[int, str]) -> pa.Array:
        """Build the id-to-bytes lookup table, with a trailing null for out-of-vocabulary ids."""
        char_to_byte = _byte_alphabet() if self._decoder else {}
        token_bytes: list[bytes | None] = [None] * (max(id_to_token) + 2)
        for token_id, token in id_to_token.items():
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
        return pa.array(token_bytes, pa.binary())

    def _encode_all(self, texts: pa.Array) -> pa.Array:
        dict_array = texts.cast(pa.binary()).dictionary_encode()
        return pa.array(
            self._encode_texts(dict_array.dictionary.to_pylist()), pa.binary()
        ).take(dict_array.indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode like :meth:`_encode_all`, but skip pre-tokenization for the letters of plain words."""
        letters, punctuation = pc.extract_regex(words, PLAIN_WORD).flatten()
        lowercase = pc.utf8_lower(letters).dictionary_encode()
        encoded_letters = pa.array(
            self._encode_pieces(_to_byte_alphabet(lowercase.dictionary)), pa.binary()
        ).take(lowercase.indices)
        return pc.binary_join_element_wise(
            encoded_letters.fill_null(b""),
            self._encode_all(pc.coalesce(punctuation, words)),
            b"",
        )


_codec_cache: WeakKeyDictionary[Broadcast, BytePairCodec] = WeakKeyDictionary()


def _get_codec(tokenizer_broadcast: Broadcast) -> BytePairCodec:
    """Return this worker's codec. Its caches are shared by a job's tasks and freed on the next job."""
    if tokenizer_broadcast not in _codec_cache:
        _codec_cache[tokenizer_broadcast] = BytePairCodec(tokenizer_broadcast.value)
    return _codec_cache[tokenizer_broadcast]


def _replace_column(
    df: DataFrame,
    column: str,
    new_fields_ddl: str,
    convert: Callable[[BytePairCodec, pa.Array], tasks.Columns],
    tokenizer_path: str,
) -> DataFrame:
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # Fail fast on the driver, rather than in a task, if the tokenizer is unsupported.
    BytePairCodec(tokenizer_json)
    tokenizer_broadcast = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    new_fields = StructType.fromDDL(new_fields_ddl)
    # Use positional aliases so the other columns pass through Python regardless of their names.
    df = df.drop(*new_fields.names)
    passthrough = {f"_{i}": name for i, name in enumerate(df.columns) if name != column}
    df = df.toDF(
        *(name if name == column else f"_{i}" for i, name in enumerate(df.columns))
    )

    def process_batch(batch: pa.RecordBatch) -> tasks.Columns:
        return {name: batch[name] for name in passthrough} | convert(
            _get_codec(tokenizer_broadcast), batch[column]
        )

    schema = StructType([*df.drop(column).schema, *new_fields])
    return tasks.map_slices(df, process_batch, schema, column, SLICE_BYTES).toDF(
        *passthrough.values(), *new_fields.names
    )


def _encode_text(
    splitter: PreTokenizer,
    encode_pieces: Callable[[Iterable[str]], list[bytes]],
    text: bytes,
) -> bytes:
    encoded = []
    for part in splitter.at_special_tokens(text.decode(errors="replace")):
        if part in splitter.special_ids:
            encoded.append(struct.pack("<I", splitter.special_ids[part]))
        elif part:
            encoded += encode_pieces(splitter.pieces(part))
    return b"".join(encoded)


def _make_cached_encoder(
    encode: Callable[[AnyStr], bytes], cache_size: int
) -> Callable[[Iterable[AnyStr]], list[bytes]]:
    """Return a batch encoder with an LRU cache of up to ``cache_size`` short strings."""
    cached_encode = lru_cache(cache_size)(encode)
    return lambda strings: [
        cached_encode(text) if len(text) <= MAX_CACHED_LENGTH else encode(text)
        for text in strings
    ]


def _to_byte_alphabet(words: pa.Array) -> list[str]:
    """Convert words to the byte-level alphabet. Words must not contain spaces."""
    char_to_byte = _byte_alphabet()
    byte_to_char = sorted(char_to_byte, key=char_to_byte.get)
    joined = _join(words.cast(pa.binary()), np.array([len(words)]), b" ")[0].as_py()
    encoded = (
        np.array(byte_to_char, "<U1")[np.frombuffer(joined, np.uint8)]
        .tobytes()
        .decode("utf-32-le")
    )
    return encoded.split(byte_to_char[ord(" ")]) if len(words) else []


def _join(parts: pa.Array, lengths: np.ndarray, separator: bytes) -> pa.Array:
    offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level characters to bytes. Visible Latin-1 maps to itself; other bytes use U+0100 onward."""
    visible_bytes = {
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    }
    remapped_bytes = sorted(set(range(256)) - visible_bytes)
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }
