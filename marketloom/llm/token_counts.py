"""Count tokens with a cache, so each distinct text is encoded only once across duplicates and runs.

The cache is a Parquet table of (tokenizer digest, content digest, count), partitioned by tokenizer digest. Rows are
immutable, so runs can share it: an interrupted run leaves no invalid entries, and rows are deduplicated on read.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
)

from marketloom.llm.documents import (
    DOC_KEY_COLUMNS,
    limit_arrow_batch_size,
    key_columns,
    text_or_empty,
    join_decisions,
)
from marketloom.llm.packed import (
    PackedTexts,
    build_byte_mask,
    byte_sizes,
    iter_packed_batches,
    slice_by_size,
)
from marketloom.sources.files import Location
from marketloom.sources.scratch import Scratch, store

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "digest binary, n_tokens long"
# Larger batches contain a higher share of duplicate words.
_WORDWISE_BATCH_BYTES = 8 << 20
# The second-to-last byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = build_byte_mask(b"\x80\x81\x9a\xc2")


@dataclass(frozen=True)
class TokenizerFile:
    """A ``tokenizers`` (.json) or ``sentencepiece`` (.model) vocabulary file that is shipped to Spark tasks."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        path = Path(path)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def digest(self) -> str:
        """Return a hash of the vocabulary and library version, so a change to either invalidates cached counts."""
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.content
        ).hexdigest()


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` (true for a cache hit) for each input row.

    The content is the full ``text`` (empty if null) after applying ``normalise``. It is encoded with the library's
    defaults, without added special tokens, truncation or padding. Only contents missing from the cache in
    ``cache_dir`` are encoded, using one document per distinct content, and their counts are appended to the cache.

    Rows with null or duplicate ids are preserved, other columns are ignored, and empty input returns an empty result.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir}/tokenizer={tokenizer.digest}"
    content = normalise(text_or_empty())
    digest = unhex(sha2(content, 256))
    n_bytes = octet_length(content).cast("long")
    doc_digests = store(
        docs.select(
            "doc_id", *key_columns(), digest.alias("digest"), n_bytes.alias("n_bytes")
        )
    )
    with Scratch() as scratch:
        distinct_digests = doc_digests.groupBy("digest").agg(
            F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
        )
        cache_lookup = scratch.store(
            distinct_digests.join(_read_cache(spark, cache_path), "digest", "left")
        )
        cache_misses = scratch.store(
            cache_lookup.filter(col("n_tokens").isNull()).select("digest", "first.*")
        )
        counts = cache_lookup.filter(col("n_tokens").isNotNull()).select(
            "digest", "n_tokens", lit(True).alias("cached")
        )
        if not cache_misses.isEmpty():
            uncached_docs = join_decisions(
                limit_arrow_batch_size(docs).select("doc_id", "text"), cache_misses
            )
            n_tokens = _encoded_length(tokenizer, normalise(text_or_empty("doc.text")))
            new_counts = scratch.store(
                uncached_docs.select("digest", n_tokens.alias("n_tokens")).distinct()
            )
            new_counts.write.mode("append").parquet(cache_path)
            counts = counts.union(new_counts.withColumn("cached", lit(False)))
        counts = store(counts)
    return doc_digests.join(counts, "digest").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    if not Location(spark, cache_path).exists():
        return spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    return (
        spark.read.schema(_CACHE_SCHEMA)
        .parquet(cache_path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _encoded_length(tokenizer: TokenizerFile, content: Column) -> Column:
    can_encode_by_word = tokenizer.library == "tokenizers" and _splits_before_spaces(
        json.loads(tokenizer.content)
    )

    @arrow_udf("long")
    def encoded_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _load_encoder(tokenizer)

        def get_token_counts(texts: pa.Array) -> np.ndarray:
            chunks = (
                texts[chunk_slice].to_pylist()
                for chunk_slice in slice_by_size(byte_sizes(texts))
            )
            return np.fromiter(
                (len(tokens) for chunk in chunks for tokens in encode(chunk)), np.int64
            )

        for texts in batches:
            if can_encode_by_word:
                counts = [
                    _count_tokens_by_word(batch, get_token_counts)
                    for batch in iter_packed_batches(texts, _WORDWISE_BATCH_BYTES)
                ]
                yield pa.array(np.concatenate(counts))
            else:
                yield pa.array(get_token_counts(texts))

    return encoded_length(make_valid_utf8(content))


def _load_encoder(tokenizer: TokenizerFile) -> Callable[[list[str]], list]:
    if tokenizer.library == "sentencepiece":
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(
            model_proto=tokenizer.content, num_threads=1
        ).encode

    from tokenizers import Tokenizer

    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = Tokenizer.from_buffer(tokenizer.content)
    encoder.no_truncation()
    encoder.no_padding()
    return lambda texts: encoder.encode_batch_fast(texts, add_special_tokens=False)


def _splits_before_spaces(config: dict) -> bool:
    """Return whether tokens never span a word and the following space, as in plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_are_plain = all(
        " " not in token["content"]
        and not any(token.get(flag) for flag in ("lstrip", "rstrip", "single_word"))
        for token in config.get("added_tokens", [])
    )
    return (
        added_tokens_are_plain
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )


def _count_tokens_by_word(
    batch: PackedTexts, get_token_counts: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Split before each space that follows a word, encode each distinct segment once, and sum the counts per text."""
    space_offsets = np.flatnonzero(batch.data == ord(" "))
    prev_byte = batch.data[space_offsets - 1]
    second_prev_byte = batch.data[space_offsets - 2]
    follows_word = (prev_byte > ord(" ")) & (
        (prev_byte < 128) | ~_UNICODE_SPACE_BYTES[second_prev_byte]
    )
    is_boundary = np.zeros(len(batch.data) + 1, bool)
    separator_offsets = batch.bounds[1:] - 1
    for offsets in (space_offsets[follows_word], batch.bounds, separator_offsets):
        is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(batch.data)
    )
    segments = segments.dictionary_encode()
    prefix_sums = np.concatenate(
        [
            [0],
            np.cumsum(
                get_token_counts(segments.dictionary)[segments.indices.to_numpy()]
            ),
        ]
    )
    return (
        prefix_sums[np.searchsorted(boundaries, separator_offsets)]
        - prefix_sums[np.searchsorted(boundaries, batch.bounds[:-1])]
    )
