"""Byte-level BPE encoding with the ``tokenizers`` library, and lossless decoding.

Token ids are stored in a binary column as little-endian uint32 values, the layout that training
data loaders memory-map. Use :func:`unpack_token_ids` to convert them to an array column.
"""

import base64
from codecs import charmap_decode
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from prepkit.functions.columns import col
from prepkit.llm.buffers import (
    to_binary_array,
    lengths_to_offsets,
    utf8_char_offsets,
    flatten_bytes,
    to_list_array,
)
from prepkit.llm.frames import text_or_empty, with_kernel

ID_TYPE = np.dtype("<u4")
ENCODE_SLICE_BYTES = 1024**2
MAX_CACHED_WORDS = 500_000


def bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    unused_code_points = iter(range(256, 512))
    is_visible = [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
    return [
        chr(byte if is_visible[byte] else next(unused_code_points))
        for byte in range(256)
    ]


def load_tokenizer(path: str) -> Tokenizer:
    """Load a byte-level BPE tokenizer from a ``.tiktoken`` rank file or ``tokenizers`` JSON file.

    Both pre-tokenize with the standard regex: contractions, letters, digits, symbols, whitespace.
    """
    if not path.endswith(".tiktoken"):
        return Tokenizer.from_file(path)
    byte_to_char = bytes_to_unicode()
    vocabulary = {
        "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    # Rank files imply the merge order: merge the adjacent pair that forms the lowest-ranked token.
    merges = [
        (token[:split], token[split:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split in range(1, len(token))
        if token[:split] in vocabulary and token[split:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    offsets: bool = True,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``n_tokens``.

    ``offsets`` also adds ``token_starts`` and ``token_ends``, measured in code points with an
    exclusive end. A character split across tokens is included in each token's span. No special
    tokens are added, and special-token strings in the input are encoded as ordinary text. Null and
    empty texts produce no tokens, and duplicate rows are encoded identically.

    ``round_trip`` also adds ``decoded_bytes``, as in :func:`decode`, without starting a second
    Python worker.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (_serialize_tokenizer(tokenizer), _build_token_bytes(tokenizer))
    )
    schema = "token_ids binary, n_tokens bigint"
    if offsets:
        schema += ", token_starts array<int>, token_ends array<int>"
    if round_trip:
        schema += ", decoded_bytes binary"
    return with_kernel(
        docs,
        text_or_empty(text_column),
        lambda: _Encoder(*tokenizer_broadcast.value, offsets, round_trip),
        schema,
        ENCODE_SLICE_BYTES,
    )


def decode(
    df: DataFrame, tokenizer: Tokenizer, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids, adding ``decoded_bytes`` (the exact token bytes) and ``decoded_text``.

    Token bytes are concatenated before UTF-8 decoding, so a character split across tokens is
    preserved. Characters truncated at either end and out-of-vocabulary ids decode to U+FFFD.
    Null ids decode to an empty value.
    """
    token_bytes = df.sparkSession.sparkContext.broadcast(_build_token_bytes(tokenizer))

    def decode_batch(packed: pa.Array) -> dict[str, pa.Array]:
        return {"decoded_bytes": _decode_tokens(token_bytes.value, packed)}

    ids = coalesce(col(ids_column), lit(b""))
    decoded = with_kernel(df, ids, lambda: decode_batch, "decoded_bytes binary")
    text = make_valid_utf8(F.col("decoded_bytes").cast("string"))
    return decoded.withColumn("decoded_text", text)


def unpack_token_ids(packed: Column | str) -> Column:
    """Convert binary token ids to an integer array. Null becomes an empty array."""

    @arrow_udf("array<int>")
    def unpack_ids(batch: pa.Array) -> pa.Array:
        ids, offsets = _unpack(batch)
        return to_list_array(ids.astype(np.int32), offsets)

    return unpack_ids(coalesce(packed, lit(b"")))


def _unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _decode_tokens(token_bytes: pa.Array, packed: pa.Array) -> pa.Array:
    ids, row_offsets = _unpack(packed)
    data, token_offsets = flatten_bytes(
        token_bytes.take(np.minimum(ids, len(token_bytes) - 1))
    )
    return to_binary_array(data, token_offsets[row_offsets])


def _serialize_tokenizer(tokenizer: Tokenizer) -> str:
    """Validate that the tokenizer preserves every input byte, then serialize it to JSON."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    has_added_words = any(
        not token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer
        or has_added_words
    ):
        raise ValueError(
            "needs a byte-level tokenizer without normalizer, prefix or added words"
        )
    return tokenizer.to_str()


def _build_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to raw bytes, with a final entry for unknown ids."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(bytes_to_unicode())
    }
    added_tokens = tokenizer.get_added_tokens_decoder()
    id_to_bytes = {
        token_id: (
            token.encode()
            if token_id in added_tokens
            else token.translate(char_to_byte).encode("latin-1")
        )
        for token, token_id in tokenizer.get_vocab().items()
    }
    unknown = "\N{REPLACEMENT CHARACTER}".encode()
    return pa.array(
        [id_to_bytes.get(token_id, unknown) for token_id in range(max(id_to_bytes) + 2)]
    )


class _Encoder:
    """Per-task encoder that tokenizes each distinct word in a slice only once."""

    def __init__(
        self, description: str, token_bytes: pa.Array, offsets: bool, round_trip: bool
    ) -> None:
        self.ids_of = _WordIdCache(
            Tokenizer.from_str(description), len(token_bytes)
        ).__getitem__
        self.token_sizes = np.diff(flatten_bytes(token_bytes)[1])
        self.spellings = token_bytes
        self.offsets = offsets
        self.decodes = round_trip

    def __call__(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        splits = _word_bounds(data, text_offsets)
        ids, word_offsets = _unpack(self._encode_words(to_binary_array(data, splits)))
        row_offsets = word_offsets[np.searchsorted(splits, text_offsets)]
        columns = {
            "token_ids": to_binary_array(ids, row_offsets),
            "n_tokens": np.diff(row_offsets),
        }
        if self.offsets:
            char_offsets = utf8_char_offsets(data)
            byte_offsets = lengths_to_offsets(self.token_sizes[ids])
            text_starts = np.repeat(
                char_offsets[text_offsets[:-1]], columns["n_tokens"]
            )
            starts = char_offsets[byte_offsets[:-1] + 1] - 1
            ends = char_offsets[byte_offsets[1:]]
            columns["token_starts"] = to_list_array(
                (starts - text_starts).astype(np.int32), row_offsets
            )
            columns["token_ends"] = to_list_array(
                (ends - text_starts).astype(np.int32), row_offsets
            )
        if self.decodes:
            columns["decoded_bytes"] = _decode_tokens(
                self.spellings, columns["token_ids"]
            )
        return columns

    def _encode_words(self, words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(list(map(self.ids_of, distinct)), pa.binary()).take(
            dict_array.indices
        )


class _WordIdCache(dict):
    """Cache mapping each word to its binary token ids. The tokenizer runs only on a cache miss.

    The cache is cleared at ``MAX_CACHED_WORDS`` entries, which is cheaper than LRU eviction.
    """

    def __init__(self, tokenizer: Tokenizer, num_ids: int) -> None:
        super().__init__()
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.table = "".join(bytes_to_unicode())
        self.packed = [
            token_id.to_bytes(ID_TYPE.itemsize, "little") for token_id in range(num_ids)
        ]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.removeprefix(" ").isalpha():
            # An alphabetic word is a single match, so skip the expensive pre-tokenizer regex.
            tokens = self.merge(charmap_decode(word, "strict", self.table)[0])
        else:
            tokens = [
                token for match, _ in self.split(text) for token in self.merge(match)
            ]
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        ids = self[word] = b"".join([self.packed[token.id] for token in tokens])
        return ids


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets at which texts can be split without changing their pre-tokenization.

    A regex match always ends between an ASCII letter and an ASCII non-letter, and always starts at
    a space before an ASCII letter. Whitespace before that space is a single match either way.
    """
    is_letter = ((data | 0x20) - ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == 0x20) & is_letter[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
