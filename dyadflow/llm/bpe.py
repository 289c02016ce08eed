"""Byte-pair encoding and decoding of whole texts.

Each text is encoded within one task. Long ones are halved until the pieces are short.
The pieces are encoded in parallel threads and joined as a tree: a window of tokens
around each join is encoded anew and grows until it agrees with both sides.

A null text counts as empty and has no tokens. Repeated rows and other columns pass
through; a column named like a new one is replaced."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from dyadflow.session import ship_package

PIECE = 65_536
MARGIN = 4
SLICE = 256  # texts whose tokens are held at once
# How byte-level BPE splits text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _halves(text: str, piece: int, at: int = 0) -> list[tuple[int, int]]:
    if len(text) - at <= piece:
        return [(at, len(text))]
    cuts, todo = [], [(at, len(text))]
    while todo:
        a, b = todo.pop()
        if b - a <= piece:
            cuts.append((a, b))
        else:
            todo += [((a + b) // 2, b), (a, (a + b) // 2)]
    return cuts


def _placed(tok, ids: list[int], start: int) -> list[tuple[int, int]]:
    """(id, position of its first character) of every token."""
    return [(i, start + at) for i, at in zip(ids, tok.decode_with_offsets(ids)[1])]


def _may_cut(tok, text: str, token: int, at: int) -> bool:
    """Whether words are split the same on both sides if the text is cut before this token."""
    before, after = text[at - 1], text[at]
    if tok.decode_single_token_bytes(token)[0] & 0xC0 == 0x80:  # starts within a character
        return False
    return (after == " " and not before.isspace()) or (before.isalpha() and after.isalpha())


def _join(tok, text: str, left: list, right: list, end: int) -> list:
    """Exact tokens of two neighbouring pieces, the second of which stops at ``end``."""
    k = 16
    while True:
        i, j = max(0, len(left) - k), min(len(right), k)
        while i and not _may_cut(tok, text, *left[i]):
            i -= 1
        while j < len(right) and not _may_cut(tok, text, *right[j]):
            j += 1
        a, b = left[i][1] if left else 0, right[j][1] if j < len(right) else end
        mid = _placed(tok, tok.encode(text[a:b], allowed_special="all"), a)
        agree = (i == 0 or mid[:MARGIN] == left[i:i + MARGIN]) and (j == len(right) or mid[-MARGIN:] == right[j - MARGIN:j])
        if agree or (i == 0 and j == len(right)):
            return left[:i] + mid + right[j:]
        k *= 2


def encode(tok, text: str, piece: int = PIECE) -> np.ndarray:
    """Token ids of ``text``, equal to encoding it in one call."""
    if len(text) <= piece:
        return tok.encode_to_numpy(text, allowed_special="all").astype(np.int32)
    cuts = _halves(text, piece)
    ids = tok.encode_batch([text[a:b] for a, b in cuts], num_threads=4, allowed_special="all")
    parts = [(_placed(tok, i, a), b) for i, (a, b) in zip(ids, cuts)]
    while len(parts) > 1:
        parts = [(_join(tok, text, parts[k][0], *parts[k + 1]), parts[k + 1][1]) if k + 1 < len(parts) else parts[k]
                 for k in range(0, len(parts), 2)]
    return np.array([i for i, _ in parts[0][0]], np.int32)


@lru_cache(maxsize=2)
def load(model: str):
    """An encoder for the byte-level BPE tokenizer that the JSON text describes.

    It gives the ids of the tokenizers library at a fraction of its time. Its merge
    order is the order of ids; a file that means anything else is refused."""
    from tiktoken import Encoding
    spec = json.loads(model)
    vocab, split = spec["model"]["vocab"], spec["pre_tokenizer"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or merged != sorted(set(merged)):
        raise ValueError("not a plain byte-level BPE tokenizer")
    # The file writes printable bytes as themselves and the rest from code point 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): i for t, i in vocab.items() if t not in special}
    return Encoding("byte_bpe", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *values])))


def _with_columns(docs: DataFrame, source: str, tokenizer_file: str, new: StructType, convert) -> DataFrame:
    """``docs`` with the columns ``new``, which ``convert(encoder, values)`` makes from those of ``source``."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    at, own = docs.columns.index(source), [i for i, c in enumerate(docs.columns) if c not in new.names]

    def run(batches):
        tok = load(model.value)
        for b in batches:
            for i in range(0, b.num_rows, SLICE):
                part = b.slice(i, SLICE)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in own), *convert(tok, part.column(at).to_pylist())], [*(b.schema.names[c] for c in own), *new.names])

    return docs.mapInArrow(run, StructType([*(docs.schema.fields[c] for c in own), *new.fields]))


def encode_texts(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """``docs`` with the token ids of each text as ``ids``, and if asked the text they stand for as ``decoded``."""
    def convert(tok, texts):
        ids = [encode(tok, t or "") for t in texts]
        return [_lists(ids), *([pa.array([tok.decode(i.tolist()) for i in ids], pa.string())] if decoded else [])]

    new = StructType().add("ids", ArrayType(IntegerType()))
    return _with_columns(docs, "text", tokenizer_file, new.add("decoded", StringType()) if decoded else new, convert)


def decode_ids(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens`` with the text that each row's ``ids`` stand for as ``decoded``; no ids give an empty text."""
    return _with_columns(tokens, "ids", tokenizer_file, StructType().add("decoded", StringType()),
                         lambda tok, ids: [pa.array([tok.decode(i or []) for i in ids], pa.string())])


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), file, decoded=True)
    return tokens.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
