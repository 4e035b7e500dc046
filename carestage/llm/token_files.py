"""Turn documents into token-id files that training jobs can memory-map.

A token folder holds, for each part, ``<stem>.tokens`` (unsigned integers,
little-endian, 16 bits when the vocabulary allows it, else 32) and
``<stem>.offsets`` (64-bit starts of the part's documents, plus the end).
``documents`` (Parquet) lists which document is at which row of which part,
``parts`` lists each part's base: the number of tokens before it.  Parts and
the documents in them are in ascending order of doc_id.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carestage.llm.shared import new_folder
from carestage.llm.words import chunks, hash_ranges, ragged_ranges, texts_as_bytes
from carestage.sources.tables import read_table

#: Id that ends each document.
END_ID = 0
#: Token ids of so many different words are remembered by each worker.
MEMO_WORDS = 2_000_000


# kinds of bytes: white space, letters, digits, signs, and those that need a closer look
_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)
_KIND = np.full(256, _OTHER, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[33:127] = _SIGN
_KIND[48:58] = _DIGIT
_KIND[65:91] = _KIND[97:123] = _LETTER
_KIND[[ord(c) for c in "'<|"]] = _OTHER  # contractions, special tokens like <|end|>

#: The characters that stand for the 256 bytes in byte-level vocabularies:
#: visible ones for themselves, the others for 256, 257, ...
_VISIBLE = np.isin(np.arange(256), [*range(33, 127), *range(161, 173), *range(174, 256)])
_CHARACTER = np.where(_VISIBLE, np.arange(256), 255 + np.cumsum(~_VISIBLE)).astype("<u2")


def cut_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where byte-level tokenizers surely cut UTF-8 texts, and which pieces are single words.

    Cuts are before the last white space of a run (a space belongs to the word
    after it, a line break is a piece of its own) and between letters, digits
    and signs.  A piece with a byte that needs a closer look is not cut there.
    """
    kind = _KIND[data]
    accents = np.flatnonzero(data[:-1] == 0xC3)  # Latin letters, but for the signs of multiplication and division
    accents = accents[(data[accents + 1] != 0x97) & (data[accents + 1] != 0xB7)]
    kind[accents] = kind[accents + 1] = _LETTER
    before = np.append(np.uint8(_SPACE), kind[:-1])
    visible = (data > 32) & ~np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3))  # these may begin white space
    opens = np.zeros(len(data) + 1, bool)
    opens[:-1] = (kind != before) & (kind != _OTHER) & (before != _OTHER) & (kind != _SPACE) & (before != _SPACE)
    last_space = np.flatnonzero(visible[1:] & ((data[:-1] == 32) | (data[:-1] == 10)))
    opens[last_space] = True
    opens[last_space[data[last_space] == 10] + 1] = True
    # a text's last white space belongs to the text, whatever follows in data
    ends = offsets[1:][offsets[1:] > 0]
    opens[ends - 1] &= kind[ends - 1] != _SPACE
    opens[offsets] = True
    start = np.flatnonzero(opens[:-1])
    end = np.append(start[1:], len(data))
    odd = np.append(0, np.cumsum((kind == _OTHER) | (kind == _SPACE)))
    leading = data[start] == 32 if len(start) else np.zeros(0, bool)
    single = (odd[end] - odd[start] == leading) & (end - start > leading)
    return start, single


class Encoder:
    """Encodes texts; each different word is encoded once and remembered.

    Byte-level tokenizers encode the pieces of a text one by one, so the ids
    of the pieces make up the ids of the text.  Other tokenizers get whole
    texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        kind = repr(self.tokenizer.pre_tokenizer)
        special = (t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.by_word = kind.startswith("ByteLevel(add_prefix_space=False") and "use_regex=True" in kind and self.tokenizer.normalizer is None
        self.by_word &= all(re.fullmatch(r"<\|[A-Za-z]+\|>", t) for t in special)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.first, self.length = np.zeros((2, 0), np.int64)
        self.table = np.zeros(0, self.dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string column, and the number of ids of each text."""
        if not self.by_word:
            found = [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch(["" if t is None else t for t in texts.to_pylist()], add_special_tokens=False)]
            return np.concatenate([np.zeros(0, self.dtype), *found]), np.array([len(x) for x in found], np.int64)
        data, offsets = texts_as_bytes(texts)
        if not len(data):
            return np.zeros(0, self.dtype), np.zeros(len(texts), np.int64)
        start, single = cut_words(data, offsets)
        end = np.append(start[1:], len(data))
        different, at, which = np.unique(hash_ranges(data, start, end), return_index=True, return_inverse=True)
        if len(self.keys) > MEMO_WORDS:
            self._forget()
        place = np.searchsorted(self.keys, different)
        new = np.append(self.keys, np.uint64(0))[place] != different
        new |= place == len(self.keys)
        self._learn(different[new], place[new], data, start[at[new]], end[at[new]], single[at[new]])
        place = np.searchsorted(self.keys, different)[which]
        length = self.length[place]
        ids = self.table[ragged_ranges(self.first[place], length)]
        return ids, np.diff(np.append(0, np.cumsum(length))[np.searchsorted(start, offsets)])

    def _learn(self, keys: np.ndarray, place: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray, single: np.ndarray) -> None:
        """Encode new pieces and file them under their keys."""
        word = self.tokenizer.model.tokenize
        characters, raw = _CHARACTER[data].tobytes().decode("utf-16-le"), data.tobytes()
        ids, length = [], []
        for a, b, alone in zip(start.tolist(), end.tolist(), single.tolist(), strict=True):
            found = [t.id for t in word(characters[a:b])] if alone else self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids
            ids += found
            length.append(len(found))
        length = np.array(length, np.int64)
        self.first = np.insert(self.first, place, len(self.table) + np.cumsum(length) - length)
        self.length = np.insert(self.length, place, length)
        self.keys = np.insert(self.keys, place, keys)
        self.table = np.append(self.table, np.array(ids, self.dtype))


_encoders: dict[int, Encoder] = {}


def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder a worker process, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _encoders.clear()
        _encoders[key] = Encoder(tokenizer_json)
    return _encoders[key]


def arrow_uri(folder: str) -> str:
    """``folder``, named as Spark does, in the way that Arrow's file systems know it."""
    scheme, _, path = folder.partition(":")
    if scheme in ("file", "dbfs"):
        # dbfs: is mounted as a folder on every machine
        return ("/dbfs/" if scheme == "dbfs" else "/") + path.lstrip("/")
    return f"s3:{path}" if scheme in ("s3a", "s3n") else folder


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(folder))


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) into a token folder.

    NULL texts are empty: only their end id is written.  Rows with a NULL
    doc_id come first; rows that share a doc_id are ordered by their text.
    A task that fails and runs again writes a file of its own; only files of
    tasks that ended well are listed in ``documents``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, store, at = None, None, 0
        part, offset = TaskContext.get().partitionId(), 0
        stem = f"part-{part:06d}-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            if encoder is None:
                encoder, (store, path) = _encoder(shared.value), _open(folder)
                store.create_dir(path)
                tokens, offsets = (store.open_output_stream(f"{path}/{stem}.{kind}") for kind in ("tokens", "offsets"))
                offsets.write(np.int64(0).tobytes())
            for a, b in chunks(batch["text"]):
                ids, length = encoder.encode(batch["text"].slice(a, b - a))
                ids = np.insert(ids, np.cumsum(length), end_id)
                tokens.write(ids.tobytes())
                ends = offset + np.cumsum(length + 1)
                offsets.write(ends.astype("<i8").tobytes())
                n, offset = b - a, int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(a, n).cast(pa.int64()), pa.array(np.full(n, part)), pa.array([stem] * n), pa.array(np.arange(at, at + n)), pa.array(length + 1)],
                    ["doc_id", "part", "stem", "row", "n_tokens"],
                )
                at += n
        if encoder is not None:
            tokens.close()
            offsets.close()

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, "doc_id long, part long, stem string, row long, n_tokens long")
        .write.parquet(f"{folder}/documents")
    )
    parts = spark.read.parquet(f"{folder}/documents").groupBy("part", "stem").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    parts.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{folder}/parts")


def _mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file of the folder as an array: mapped where the folder is mounted, else read."""
    store, path = _open(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype, "r")
    with store.open_input_file(f"{path}/{name}") as f:
        return np.frombuffer(f.read(), dtype)


def read_token_files(spark: SparkSession, folder: str, dtype: str) -> DataFrame:
    """Read every document's ids back from a token folder.

    Returns doc_id, start (tokens before the document in the whole folder),
    n_tokens (the end id included) and ids_crc32 (of the ids as little-endian
    32-bit numbers).
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stem, offsets, tokens = None, None, None
        for batch in batches:
            rows = batch.to_pydict()
            start, length, crc = [], [], []
            for name, row, base in zip(rows["stem"], rows["row"], rows["base"], strict=True):
                if name != stem:
                    stem, offsets, tokens = name, _mapped(folder, f"{name}.offsets", "<i8"), _mapped(folder, f"{name}.tokens", dtype)
                a, b = int(offsets[row]), int(offsets[row + 1])
                start.append(base + a)
                length.append(b - a)
                crc.append(zlib.crc32(tokens[a:b].astype("<u4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(x, pa.int64()) for x in (start, length, crc))], ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = spark.read.parquet(f"{folder}/parts").select("stem", "base")
    documents = spark.read.parquet(f"{folder}/documents").select("doc_id", "stem", "row")
    return documents.join(parts, "stem").select("doc_id", "stem", "row", "base").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_corpus(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder and describe each document from them."""
    folder = new_folder(docs.sparkSession, "tokens")
    write_token_files(docs, folder, tokenizer_json)
    return read_token_files(docs.sparkSession, folder, Encoder(tokenizer_json).dtype.str)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer's JSON from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token files of all documents: doc_id, start, n_tokens and ids_crc32 of each."""
    return tokenize_corpus(read_table(spark, sf_dir, "documents"), tokenizer_file())
