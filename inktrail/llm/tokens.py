"""Tokenize documents into chunks of token ids no longer than a training sequence.

Words repeat throughout a corpus, and common tokenizers never produce tokens that span word
boundaries. Each worker therefore tokenizes every distinct word once and encodes texts from the
cached ids, which gives the same ids at a fraction of the cost.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from inktrail.llm.batches import flatten_bytes, text_slices

PIECES = "doc_id bigint, start bigint, doc_tokens bigint, ids binary"

# A worker evicts cached words and their ids once the cache exceeds this size.
WORD_MEMORY_BYTES = 64 << 20

# A word starts at a space or line feed followed by a byte that can't begin a whitespace character.
_IS_GAP = np.isin(np.arange(256), list(b" \n"))
_IS_SOLID = (np.arange(256) > 0x20) & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
# A period or comma after a letter also starts a word, to avoid caching each word three times.
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))
# Call overhead costs as much as tokenizing a word, so cache misses are batched with this separator.
_SEPARATOR = " ~"
_WORDS_PER_CALL = 64
# Sample texts used to detect tokenizers whose output depends on neighbouring words.
_TRIALS = (
    "It's one of the   best.\nSo ,  it 's\n\n\nsaid:\n1 234 5\t\t6   é ́ ΟΔΟΣ Σ !\n?",
    "\n in New York, U.S.A., e.g. a.com \r\n  x = (y)\n}\n日本 語 ~ \n\n",
)


@dataclass(frozen=True)
class Vocabulary:
    """The path to a ``tokenizers`` file and the end-of-document token id.

    Only the driver needs the file. With ``specials_as_text``, special tokens that appear literally
    in a text are encoded as ordinary text, so they can't inject a document boundary.
    """

    path: str
    end_id: int
    specials_as_text: bool = True


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to $TOKENIZER_DIR."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise FileNotFoundError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(folder, name)


def prepare_for_encoding(docs: DataFrame) -> DataFrame:
    """Select the input for ``Encoder.pieces``. Invalid UTF-8 becomes replacement characters."""
    return docs.selectExpr("doc_id", "make_valid_utf8(text) AS text")


class Encoder:
    """A tokenizer broadcast to the executors. Ids are little-endian, and 16-bit if they all fit."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_file(vocabulary.path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_id = max(*tokenizer.get_vocab().values(), vocabulary.end_id)
        self.dtype = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self.vocabulary = vocabulary
        word_tokenizer = _CachedTokenizer(tokenizer, self.dtype, by_words=True)
        expected_ids = [
            token for text in _TRIALS for token in word_tokenizer.tokenize(text)
        ]
        self.by_words = (
            word_tokenizer.encode(pa.array(_TRIALS))[0].tolist() == expected_ids
        )
        # Workers reuse broadcast values across tasks, which also preserves the word cache.
        self._per_worker = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def pieces(
        self, batches: Iterable[pa.RecordBatch], length: int
    ) -> Iterator[pa.RecordBatch]:
        """Encode batches of ``doc_id`` and ``text`` as ``PIECES`` of at most ``length`` ids.

        A null text is treated as empty and yields one piece containing only the end id.
        """
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                ids, offsets = self._memory().encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], self.vocabulary.end_id)
                yield _split_into_pieces(
                    batch["doc_id"][row_slice], ids, np.diff(offsets) + 1, length
                )

    def _memory(self) -> _CachedTokenizer:
        state = self._per_worker.value
        if "memory" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"].encode_special_tokens = self.vocabulary.specials_as_text
            state["memory"] = _CachedTokenizer(
                state["tokenizer"], self.dtype, self.by_words
            )
        return state["memory"]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, length: int
) -> pa.RecordBatch:
    piece_counts = -(-sizes // length)
    doc_idx = np.repeat(np.arange(len(sizes)), piece_counts)
    starts = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    ) * length
    offsets = np.append((np.cumsum(sizes) - sizes)[doc_idx] + starts, len(ids))
    columns = [
        doc_ids.take(doc_idx).cast(pa.int64()),
        starts,
        sizes[doc_idx],
        to_binary_array(ids, offsets),
    ]
    return pa.record_batch(columns, names=["doc_id", "start", "doc_tokens", "ids"])


class _CachedTokenizer:
    """A tokenizer that caches token ids per word, or per whole text if ``by_words`` is false."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype, by_words: bool):
        self._tokenizer = tokenizer
        self._dtype = dtype
        self._by_words = by_words
        self._separator = self.tokenize(_SEPARATOR)
        self._known = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()

    def tokenize(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        if self._by_words:
            space_idx = np.flatnonzero(data[:-1] <= 0x20)
            is_start[space_idx] = (
                _IS_GAP[data[space_idx]] & _IS_SOLID[data[space_idx + 1]]
            )
            punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
            is_start[punct_idx] = _IS_LETTER[data[punct_idx - 1]]
            is_start[offsets - 1] = False
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = to_binary_array(data, starts).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        text_offsets = word_offsets[starts.searchsorted(offsets)]
        return ids.view(self._dtype), text_offsets // self._dtype.itemsize

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(
            pc.invert(pc.is_in(words, cache_hits["word"].combine_chunks()))
        )
        encoded = dict(
            self._learn(cache_misses.cast(pa.string()).to_numpy(zero_copy_only=False))
        )
        new_entries = pa.table(
            [list(encoded), list(encoded.values())], schema=self._known.schema
        )
        is_full = self._known.nbytes > WORD_MEMORY_BYTES
        self._known = pa.concat_tables(
            [cache_hits if is_full else self._known, new_entries]
        )
        lookup = pa.concat_tables([cache_hits, new_entries])
        indices = pc.index_in(words, lookup["word"].combine_chunks())
        return lookup["ids"].combine_chunks().take(indices)

    def _learn(self, words: np.ndarray) -> Iterator[tuple[str, bytes]]:
        unbatched = [
            word for word in words if not self._by_words or word[0] not in " \n"
        ]
        batchable = [word for word in words if self._by_words and word[0] in " \n"]
        itemsize = self._dtype.itemsize
        for batch in batched(batchable, _WORDS_PER_CALL):
            ids = np.array(
                self.tokenize(_SEPARATOR.join(batch) + _SEPARATOR), self._dtype
            )
            ends = (
                np.flatnonzero(ids == self._separator)
                if len(self._separator) == 1
                else []
            )
            if len(ends) != len(batch):
                unbatched.extend(batch)
                continue
            data, start = ids.tobytes(), 0
            for word, end in zip(batch, (ends * itemsize).tolist()):
                yield word, data[start:end]
                start = end + itemsize
        for word in unbatched:
            yield word, np.array(self.tokenize(word), self._dtype).tobytes()
