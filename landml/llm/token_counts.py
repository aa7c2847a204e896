"""Exact token counts of whole texts under a byte-level BPE tokenizer file.

Most pieces that the split pattern cuts from a text are tokens by themselves.
Which vocabulary strings encode alone as one token is established once per
worker, by running each of them through the merges. Pieces among these count
as one; only the others are merged. Words recur, so each distinct word is
split and counted once and then looked up.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landml.llm.rows import text_slices

# Words kept per worker; beyond it the table starts anew, which costs time only.
WORDS_KEPT = 1_000_000
# Letters and one closing mark are always two pieces.
CLOSED = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]").fullmatch


class WordCounts(dict):
    """Tokens of each word with the space before it, computed when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge = tokenizer.model.tokenize
        self.alone = {s for s in tokenizer.get_vocab(with_added_tokens=False) if len(self.merge(s)) == 1}

    def of(self, text: str) -> int:
        return sum(1 if piece in self.alone else len(self.merge(piece)) for piece, _ in self.split(text))

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        n = self[word] = self[word[:-1]] + 1 if CLOSED(word) else self.of(" " + word)
        return n


class TokenCounter:
    """Counts tokens of texts as the ``tokenizers`` library does for the same file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = WordCounts(self.tokenizer)
        specials = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        # A piece starts at every space, except within a longer run of white space.
        self.whole = re.compile("|".join([r"\s (?!\S)", *specials])).search

    def count(self, text: str) -> int:
        if self.whole(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        first, *words = text.split(" ")
        return self.words.of(first) + sum(map(self.words.__getitem__, words))


@functools.lru_cache(1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)``, one row per input row.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers``
    library that every worker can open. Counts leave out begin, end and other
    added tokens; special strings inside a text count as that library reads
    them. A null or empty text has 0 bytes and 0 tokens. Repeated rows give
    repeated results, null ids stay null, and other columns are ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            count = _counter(tokenizer).count
            texts = [t or "" for t in part.column(1).to_pylist()]
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            tokens = pa.array(map(count, texts), pa.int64())
            yield pa.record_batch([part.column(0), sizes, tokens], names=["doc_id", "n_bytes", "n_tokens"])

    picked = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = picked.mapInArrow(counted, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document under the 50k byte-level BPE vocabulary, flagging those over 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
