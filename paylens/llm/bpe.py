"""Byte-level BPE: texts to token ids and back, by a local rank file.

Each match of the split pattern is encoded on its own, without special tokens.
Token ids are packed as little-endian unsigned 32-bit integers, the form in
which token shards are stored for training.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.staging import short_batches

# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

LONG_TEXT = 100_000
_LONG_SPACE = regex.compile(f"[{_SPACE}]{{{LONG_TEXT},}}")
_SAFE_CUT = regex.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")

_encodings: dict[str, tiktoken.Encoding] = {}


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's content; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per process."""
    name = hashlib.sha256(ranks).hexdigest()
    if name not in _encodings:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encodings[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})
    return _encodings[name]


def safe_parts(text: str) -> Iterator[tuple[str, bool]]:
    """Parts of a text that encode as the whole does, each with whether it is one long blank match.

    The pattern never matches across the place where white space follows
    something else, so a long text is cut there. Of a long run of white space
    all but the last character is a match by itself.
    """
    start = 0
    for blank in _LONG_SPACE.finditer(text) if len(text) > LONG_TEXT else ():
        end = blank.end() - (blank.end() < len(text))
        yield from ((part, False) for part in _cut(text, start, blank.start()))
        yield text[blank.start():end], True
        start = end
    yield from ((part, False) for part in _cut(text, start, len(text)))


def _cut(text: str, start: int, end: int) -> Iterator[str]:
    while end - start > LONG_TEXT and (cut := _SAFE_CUT.search(text, start + LONG_TEXT, end)):
        yield text[start:cut.start()]
        start = cut.start()
    if start < end:
        yield text[start:end]


def encoded_parts(encoder: tiktoken.Encoding, text: str | None) -> Iterator[list[int]]:
    """Token ids of one text, part by part; a missing text is empty."""
    for part, blank in safe_parts(text or ""):
        yield encoder._encode_single_piece(part) if blank else encoder.encode_ordinary(part)


def encode_text(encoder: tiktoken.Encoding, text: str | None) -> bytes:
    """Packed token ids of one text; a missing text is empty."""
    return b"".join(np.array(ids, "<u4").tobytes() for ids in encoded_parts(encoder, text))


def encode(text: Column, ranks: bytes) -> Column:
    """Packed token ids (binary) of a text column; null texts give no tokens."""
    @F.arrow_udf("binary")
    def packed_ids(texts: pa.Array) -> pa.Array:
        encoder = encoding(ranks)
        return pa.array((encode_text(encoder, text.as_py()) for text in texts), pa.binary())

    # Marked so that several uses of the column share one encoding instead of repeating it.
    return packed_ids.asNondeterministic()(text)


def decode(ids: Column, ranks: bytes) -> Column:
    """The raw bytes of packed token ids; null stays null."""
    @F.arrow_udf("binary")
    def raw_bytes(packed: pa.Array) -> pa.Array:
        encoder = encoding(ranks)
        return pa.array((None if one.as_py() is None else encoder.decode_bytes(np.frombuffer(one.as_py(), "<u4").tolist())
                         for one in packed), pa.binary())

    return raw_bytes(ids)


def with_tokens(documents: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``token_ids`` (packed) and ``n_tokens`` of every document."""
    return documents.select("doc_id", encode(F.col("text"), ranks).alias("token_ids")).select(
        "doc_id", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


def round_trip(text: Column, ranks: bytes) -> Column:
    """A struct of ``n_tokens`` and the SHA-256 of the packed ids and of the bytes they decode to.

    Encoding, decoding and hashing are one step over parts of a text, so no task holds
    more than one vocabulary or all ids of a long text.
    """
    digests = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def checked(encoder: tiktoken.Encoding, one: str | None) -> tuple[int, str, str]:
        n_tokens, packed, decoded = 0, hashlib.sha256(), hashlib.sha256()
        for ids in encoded_parts(encoder, one):
            n_tokens += len(ids)
            packed.update(np.array(ids, "<u4").tobytes())
            decoded.update(encoder.decode_bytes(ids))
        return n_tokens, packed.hexdigest(), decoded.hexdigest()

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def token_round_trip(texts: pa.Array) -> pa.Array:
        encoder = encoding(ranks)
        columns = zip(*[checked(encoder, one.as_py()) for one in texts]) if len(texts) else [()] * 3
        return pa.StructArray.from_arrays([pa.array(column, field.type) for column, field in zip(columns, digests)], fields=list(digests))

    # Marked so that several uses of the column share one encoding instead of repeating it.
    return token_round_trip.asNondeterministic()(text)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and of decoded bytes.

    Comparing ``decoded_sha256`` with the text's own digest shows that a token
    table stands for exactly the texts it was made from. Null and empty texts
    have no tokens and the digest of no bytes.
    """
    documents = short_batches(spark).read.parquet(f"{source_dir}/documents.parquet")
    return documents.select("doc_id", round_trip(F.col("text"), read_ranks()).alias("checked")).select("doc_id", "checked.*")
