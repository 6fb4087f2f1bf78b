"""Byte-level BPE encoding and decoding using joins (Sennrich et al., 2016; Radford et al., 2019).

Texts are split into words, and each distinct word is encoded once into a lookup table. Token ids
are joined back by position, using a size-limited broadcast for frequent words and a shuffle join
for rare words. Each document enters the shuffle as its compressed frequent-word ranks (the
``outline`` column), which are a third the size of its text.

Decoding joins token ids to a broadcast table of token bytes. Both broadcast joins run on whole
Arrow batches inside the tasks, since creating a Spark row per token costs more than all other work
combined. Both are Arrow UDFs, which Spark chains, so a round trip needs only one Python worker.
"""

import json
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from tokenizers import Tokenizer
from zstandard import ZstdCompressor, ZstdDecompressor

from corate.llm.batches import Batches, split_batch_by_size
from corate.llm.corpus import DOC_KEY, with_doc_key
from corate.llm.word_counts import (
    BROADCAST_WORDS,
    count_words,
    split_by_frequency,
    tokenize_batches,
)
from corate.storage import materialize, releasing_shuffles

# A word starts at whitespace followed by known non-whitespace, or at punctuation after a letter or
# digit. The tokenizer never merges across these boundaries, regardless of its Unicode version, and
# splits words further itself. Only UTF-8 lead bytes C2 and E1 to E3 can start non-ASCII whitespace.
_WHITESPACE = b" \n"
_PUNCTUATION = b"!,.:;?"
_ALPHANUMERIC = (ascii_letters + digits).encode()
_KNOWN_NON_WHITESPACE = _ALPHANUMERIC + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])

_VALUES_PER_BATCH = 1 << 19

# Spark sizes batches by input bytes, but compressed ranks can be far smaller than their output.
# To compensate, pad each row with eight bytes per word, up to Spark's default batch size.
_PADDING = f"space(8 * least(n_words, {1 << 23}))"


class Vocabulary:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    The file is read on the driver and sent to the executors. Truncation and padding are disabled.
    """

    def __init__(self, path: str):
        self._spec = json.loads(Path(path).read_text("utf-8"))
        self._spec |= {"truncation": None, "padding": None}
        pre_tokenizer = self._spec["pre_tokenizer"] or {}
        encodes_words_independently = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or self._spec["normalizer"])
            and all(
                re.fullmatch(r"[<\[][\w|]+[>\]]", token["content"])
                and not (token["lstrip"] or token["rstrip"])
                for token in self._spec["added_tokens"]
            )
        )
        if not encodes_words_independently:
            raise ValueError(
                f"{path} is not a byte-level tokenizer that encodes word by word"
            )

    def to_json(self) -> str:
        return json.dumps(self._spec)

    def pieces(self) -> pa.RecordBatch:
        """Return an (id, piece) lookup table mapping each token id to its bytes."""
        # The file stores printable bytes as is and maps the rest to code points starting at 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)).difference(printable)), start=256)
        )
        pieces = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in self._spec["model"]["vocab"].items()
        }
        pieces |= {
            token["id"]: token["content"].encode()
            for token in self._spec["added_tokens"]
        }
        return pa.record_batch(
            {"id": pa.array(pieces, pa.int32()), "piece": [*pieces.values()]}
        )


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (word, count, ids) for each distinct word in the documents."""
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(vocabulary.to_json())

    @arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_each = partial(
            Tokenizer.from_str(tokenizer_json.value).encode, is_pretokenized=True
        )
        for words in batches:
            encoded = encode_each(words.to_pylist(), add_special_tokens=False)
            offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
            yield pa.ListArray.from_arrays(offsets, pa.array(encoded.ids, pa.int32()))

    return count_words(with_doc_key(docs), _split_words).withColumn(
        "ids", encode_words("word")
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Return (doc_id, ids) per row, as if tokenizing the full text without adding special tokens.

    Null or empty text yields no ids. A special token literal in the text is encoded as that token.
    Duplicate rows and rows with duplicate or null document ids are encoded like any other row.
    """
    spark = docs.sparkSession
    texts = with_doc_key(docs)
    key_schema = "doc_key bigint, checksum bigint"
    with releasing_shuffles(spark):
        head_table, tail_df = split_by_frequency(
            materialize(build_word_table(docs, vocabulary)), broadcast_words
        )
        head_words = spark.sparkContext.broadcast(head_table["word"].combine_chunks())
        head_ids = spark.sparkContext.broadcast(head_table["ids"].combine_chunks())
        rare_ids_df = materialize(
            texts.mapInArrow(
                partial(_extract_rare_words, head_words),
                f"{key_schema}, position int, word string",
            )
            .join(tail_df, "word")
            .groupBy(*DOC_KEY)
            .agg(expr("sort_array(collect_set(struct(position, ids))).ids AS rare_ids"))
        )
    word_ranks_df = texts.mapInArrow(
        partial(_encode_word_ranks, head_words),
        f"{key_schema}, doc_id bigint, n_words int, outline binary",
    )

    @arrow_udf("array<int>")
    def assemble_ids(
        compressed_ranks: pa.Array, rare_ids: pa.Array, _padding: pa.Array
    ) -> pa.Array:
        return _assemble_token_ids(head_ids.value, compressed_ranks, rare_ids)

    ids = assemble_ids("outline", "rare_ids", expr(_PADDING))
    return word_ranks_df.join(rare_ids_df, DOC_KEY, "left").select(
        "doc_id", ids.alias("ids")
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``text`` column without a shuffle.

    Null or empty arrays decode to an empty string, null and unknown ids are skipped, and invalid
    UTF-8 becomes U+FFFD. An existing ``text`` column is replaced; all other columns are preserved.
    """
    piece_table = encoded.sparkSession.sparkContext.broadcast(vocabulary.pieces())

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.string())]
        for chunk in split_batch_by_size(
            id_lists,
            id_lists.value_lengths().fill_null(0).to_numpy(),
            _VALUES_PER_BATCH,
        ):
            piece_indices = pc.index_in(chunk.flatten(), piece_table.value["id"])
            pieces = piece_table.value["piece"].take(piece_indices).fill_null(b"")
            pieces_by_row = pa.ListArray.from_arrays(
                _offsets_from_sizes(chunk.value_lengths()), pieces
            )
            text_bytes = pc.binary_join(pieces_by_row, b"").to_pylist()
            texts.append(
                pa.array([text.decode("utf-8", "replace") for text in text_bytes])
            )
        return pa.concat_arrays(texts)

    return encoded.withColumn("text", decode_ids("ids"))


def _offsets_from_sizes(sizes: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(sizes.fill_null(0)))


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words that concatenate back to the original text."""
    content = b"".join(texts.cast(pa.binary()).to_pylist())

    def is_in(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            content.translate(bytes(n in byte_values for n in range(256))), bool
        )

    text_offsets = _offsets_from_sizes(pc.binary_length(texts))
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = is_in(_WHITESPACE)[:-1] & is_in(_KNOWN_NON_WHITESPACE)[1:]
    # Ignore the lookahead at each text's last byte, since it reads into the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= is_in(_ALPHANUMERIC)[:-1] & is_in(_PUNCTUATION)[1:]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, *map(pa.py_buffer, (word_offsets, content))
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets.astype(np.int32)), words
    )


def _extract_rare_words(head_words: Broadcast, batches: Batches) -> Batches:
    """Yield the document key, position and word for each word occurrence not in ``head_words``."""
    for rows, word_lists in tokenize_batches(_split_words, batches):
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy()
        rare_indices = np.flatnonzero(
            pc.invert(pc.is_in(words, head_words.value))
        ).astype(np.int32)
        row_indices = np.searchsorted(offsets, rare_indices, side="right") - 1
        occurrences = (
            rows.select(DOC_KEY)
            .take(row_indices)
            .append_column("position", rare_indices - offsets[row_indices])
        )
        yield occurrences.append_column("word", words.take(rare_indices))


def _encode_word_ranks(head_words: Broadcast, batches: Batches) -> Batches:
    """Encode each document as compressed 1-based ranks in ``head_words``, with 0 for rare words."""
    compress = ZstdCompressor(level=1).compress
    for rows, word_lists in tokenize_batches(_split_words, batches):
        word_indices = pc.index_in(word_lists.flatten(), head_words.value).fill_null(-1)
        byte_planes = (word_indices.to_numpy() + 1).view(np.uint8).reshape(-1, 4).T
        spans = pairwise(word_lists.offsets.to_pylist())
        compressed_ranks = pa.array(
            [compress(byte_planes[:, start:end].tobytes()) for start, end in spans]
        )
        rows_with_counts = rows.append_column("n_words", word_lists.value_lengths())
        yield rows_with_counts.append_column("outline", compressed_ranks)


def _assemble_token_ids(
    head_ids: pa.Array, compressed_ranks: pa.Array, rare_ids: pa.Array
) -> pa.ListArray:
    """Map word ranks to token ids; a document's n-th zero rank uses its n-th ``rare_ids`` entry."""
    decompress = ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(doc_ranks), np.uint8).reshape(4, -1)
        for doc_ranks in compressed_ranks.to_pylist()
    ]
    word_indices = np.stack(np.hstack(byte_planes), axis=1).view(np.int32).ravel() - 1
    rare_word_ids = rare_ids.flatten().cast(head_ids.type)
    word_indices[word_indices < 0] = len(head_ids) + np.arange(len(rare_word_ids))
    ids_by_word = pa.concat_arrays([head_ids, rare_word_ids]).take(word_indices)
    doc_offsets = ids_by_word.offsets.take(
        np.cumsum([0, *(doc_planes.shape[1] for doc_planes in byte_planes)])
    )
    return pa.ListArray.from_arrays(doc_offsets, ids_by_word.values)
