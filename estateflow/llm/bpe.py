"""Byte-level BPE encoding and decoding of text columns, using a token rank file."""

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from estateflow.llm.batches import (
    concat_lists,
    apply_iterator_kernel,
    from_flat_bytes,
    to_flat_bytes,
    to_list_array,
    lengths_to_offsets,
    broadcast_lazy_singleton,
    to_struct_array,
)
from estateflow.llm.merge_tree import REMOVED_TOKEN, MergeTable
from estateflow.llm.words import WordCache, split_words

# Pre-tokenisation pattern: each match is encoded separately. No match crosses a ``split_words`` boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file. Each line holds a base64-encoded token and its rank, which is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """Column expressions that encode and decode text using a broadcast vocabulary, without a shuffle.

    There are no special tokens. Null and empty texts encode to an empty array, and long texts are never truncated.
    Ties between pairs are broken by merging the leftmost first. Rows are processed independently, so duplicate rows
    get identical ids, other columns are ignored, and empty input produces empty output.
    """

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._coder = broadcast_lazy_singleton(spark, lambda: _WorkerCodec(ranks))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token ids."""
        get_codec = self._coder
        return apply_iterator_kernel(
            text, lambda texts: get_codec().encode(texts), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Null arrays and null ids produce no bytes; an unknown id raises an error."""
        get_codec = self._coder

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF call, returning a struct of ``ids`` and ``decoded`` bytes."""
        get_codec = self._coder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            return to_struct_array(ids=ids, decoded=get_codec().decode(ids))

        return apply_iterator_kernel(
            text, encode_and_decode, "struct<ids: array<int>, decoded: binary>"
        )


class _WorkerCodec:
    """Worker-side codec that holds the vocabulary, merge table and word cache."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merges = MergeTable(ranks)
        # Use ``tokenizers`` only for its regex engine: Python's ``regex`` matches newer Unicode letters than tiktoken.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._word_ids = WordCache(self._encode_words, pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, offsets = split_words(texts)
        return concat_lists(self._word_ids(words), offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        tokens = self._tokens.take(ids)
        if tokens.null_count > ids.null_count:
            raise ValueError("an id is not in the vocabulary")
        data, offsets = to_flat_bytes(tokens)
        return from_flat_bytes(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
            pa.binary(),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        matches = [
            [piece for piece, _ in self._split(word)] for word in words.to_pylist()
        ]
        pieces = pa.array(matches, pa.list_(pa.binary()))
        return concat_lists(
            self._encode_pieces(pieces.values), pieces.offsets.to_numpy()
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Look up in-vocabulary pieces directly and apply BPE merges to the rest, grouped by merge tree size."""
        vocab_ids = (
            pc.index_in(pieces, self._tokens).fill_null(REMOVED_TOKEN).to_numpy()
        )
        lengths = pc.binary_length(pieces).to_numpy()
        widths = np.where(
            vocab_ids == REMOVED_TOKEN, 1 << np.ceil(np.log2(lengths)).astype(int), 0
        )
        groups = [np.flatnonzero(widths == 0)]
        encoded = [to_list_array(vocab_ids[groups[0]], np.arange(len(groups[0]) + 1))]
        for width in np.unique(widths[widths > 0]).tolist():
            group = np.flatnonzero(widths == width)
            ids = np.full((len(group), width), REMOVED_TOKEN)
            ids[np.arange(width) < lengths[group, None]] = self._byte_ids[
                to_flat_bytes(pieces.take(group))[0]
            ]
            ids = self._merges.merge(ids)
            token_mask = ids != REMOVED_TOKEN
            groups.append(group)
            encoded.append(
                to_list_array(
                    ids[token_mask].astype(np.int32),
                    lengths_to_offsets(token_mask.sum(axis=1)),
                )
            )
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(groups)))
