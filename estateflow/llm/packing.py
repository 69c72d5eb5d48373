"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

``tokenize_into_pieces`` tokenises and splits documents, ``pack_pieces`` assigns the pieces to sequences, and
``assemble_sequences`` concatenates them. Token ids are stored as little-endian uint32 binary, the format that data
loaders memory-map.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    rpad,
    sqrt,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from estateflow.llm.batches import (
    Kernel,
    concat_lists,
    apply_iterator_kernel,
    from_flat_bytes,
    to_list_array,
    lengths_to_offsets,
    broadcast_lazy_singleton,
    to_struct_array,
)
from estateflow.llm.best_fit import Placement, plan_placements
from estateflow.llm.words import WordCache, split_words
from estateflow.operators.joins import skew_safe_join
from estateflow.workspace import materialize

WINDOW = 2048
ID_TYPE = np.dtype("<u4")

# A stripe is skewed if it exceeds twice its expected size by more than this many pieces.
_STRIPE_SLACK = 1000


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split the ids into full windows plus at most one remainder.

    Returns ``doc_id, start, length, doc_tokens, ids``; other columns are ignored. A null or empty text yields one
    piece containing only ``end_id``. Duplicate rows each produce their own pieces, and a null ``doc_id`` is preserved.

    Set ``by_word`` if the tokenizer encodes whitespace-delimited words independently and discards the whitespace.
    Each distinct word is then encoded only once, which is several times faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_tokenizer = broadcast_lazy_singleton(
        documents.sparkSession, lambda: _build_tokenizer_kernel(tokenizer_json, by_word)
    )

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        tokens = get_tokenizer()(texts)
        lengths = tokens.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            tokens.flatten().to_numpy().astype(ID_TYPE, copy=False),
            np.cumsum(lengths),
            end_id,
        )
        offsets = lengths_to_offsets(lengths + 1).tolist()
        starts = [
            start
            for doc_start, doc_end in zip(offsets, offsets[1:])
            for start in range(doc_start, doc_end, window)
        ]
        pieces = from_flat_bytes(
            ids, np.array([*starts, len(ids)]) * ID_TYPE.itemsize, pa.binary()
        )
        return to_struct_array(
            doc_tokens=lengths + 1,
            pieces=to_list_array(pieces, lengths_to_offsets(lengths // window + 1)),
        )

    tokenized = apply_iterator_kernel(
        "text", tokenize_and_split, "struct<doc_tokens: bigint, pieces: array<binary>>"
    )
    return (
        documents.select("doc_id", tokenized.alias("cut"))
        .select(
            "doc_id",
            "cut.doc_tokens",
            posexplode_outer("cut.pieces").alias("number", "ids"),
        )
        .selectExpr(
            "doc_id",
            f"CAST(number AS BIGINT) * {window} AS start",
            f"length(ids) DIV {ID_TYPE.itemsize} AS length",
            "doc_tokens",
            "ids",
        )
    )


def _build_tokenizer_kernel(tokenizer_json: str, by_word: bool) -> Kernel:
    # Each task has one core, but by default the library starts a thread per machine core, each with its own memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return_type = pa.list_(pa.uint32())

    def encode(texts: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], return_type)

    word_cache = WordCache(encode, return_type)

    def encode_by_word(texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        return concat_lists(word_cache(pc.ascii_ltrim_whitespace(words)), offsets)

    return encode_by_word if by_word else encode


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assign each piece ``(doc_id, start, length, ...)`` a ``sequence_id`` and an ``offset`` within that sequence.

    The result matches a single best-fit decreasing pass over the whole table, regardless of partitioning. Only the
    length histogram is collected to the driver, and the broadcast plan has at most ``(2 * window) ** 1.5`` rows.

    Sequences are numbered from 0 and have no gaps. Pieces of equal length are ordered by a hash of their key,
    or by input position for heavily skewed keys. Other columns are preserved, but any existing ``sequence_id``
    or ``offset`` is replaced. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    piece_struct = struct("*").alias("piece")
    row_id = monotonically_increasing_id().alias("serial")
    pieces = pieces.drop("sequence_id", "offset").select(
        "length", "doc_id", "start", row_id, piece_struct
    )
    pieces = materialize(pieces, "pieces")
    valid_length = when(col("length").between(1, window), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces do not have a length of 1 to {window}")

    def create_broadcast_df(
        rows: list[tuple[int, ...]], names: tuple[str, ...]
    ) -> DataFrame:
        columns = np.array(rows, np.int64).reshape(-1, len(names)).T
        return broadcast(spark.createDataFrame(pa.table(dict(zip(names, columns)))))

    length_counts = create_broadcast_df(list(counts.items()), ("length", "peers"))
    numbered = _number_within_length(
        _assign_stripes(pieces.join(length_counts, "length"))
    )
    plan = create_broadcast_df(list(plan_placements(counts, window)), Placement._fields)
    return (
        numbered.join(plan, "length")
        .filter("first <= number AND number < stop")
        .selectExpr(
            "piece.*",
            "first_window + (number - first) DIV each AS sequence_id",
            "used + (number - first) % each * length AS offset",
        )
    )


def _assign_stripes(pieces: DataFrame) -> DataFrame:
    """Add a ``stripe`` column that hashes pieces of equal length into buckets of about ``sqrt(peers)`` rows.

    Hashing by key is deterministic across runs, but cannot separate duplicate rows or rows with a null id.
    Pieces in the resulting skewed stripes are rehashed by their ``serial`` number.
    """

    def hash_to_stripe(*columns: str) -> Column:
        return pmod(xxhash64(*columns), ceil(sqrt("peers")))

    striped = pieces.withColumn("stripe", hash_to_stripe("doc_id", "start"))
    sizes = striped.groupBy("length", "peers", "stripe").agg(count("*").alias("crowd"))
    skewed = materialize(
        sizes.filter(col("crowd") > 2 * sqrt("peers") + _STRIPE_SLACK).drop("peers"),
        "stripes",
    )
    if skewed.isEmpty():
        return striped
    rebalanced_stripe = when(
        col("crowd").isNotNull(), hash_to_stripe("serial")
    ).otherwise(col("stripe"))
    return skew_safe_join(striped, skewed, ["length", "stripe"], "left").withColumn(
        "stripe", rebalanced_stripe
    )


def _number_within_length(striped: DataFrame) -> DataFrame:
    """Number the pieces of each length consecutively from 0, in stripe order."""
    stripe_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("stripe")
    ) - col("count")
    stripes = (
        striped.groupBy("length", "stripe")
        .count()
        .select("length", "stripe", stripe_offset.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "stripe").orderBy("doc_id", "start", "serial")
    )
    return striped.join(stripes, ["length", "stripe"]).withColumn(
        "number", col("earlier") + row_number - 1
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Concatenate packed pieces into one ``sequence_id, n_tokens, doc_ids, offsets, ids`` row per sequence.

    ``ids`` is padded to ``window`` tokens unless ``n_tokens`` is a power of two, as those batch well without padding.
    """
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    n_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
        * ID_TYPE.itemsize
    )
    padded = rpad(ids, n_bytes.cast("int"), lit(np.array(pad_id, ID_TYPE).tobytes()))
    layout_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return sequences.select(
        "sequence_id", "n_tokens", *layout_cols, padded.alias("ids")
    )
