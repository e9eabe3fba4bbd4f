"""Batched, multithreaded SentencePiece encoding and decoding of whole texts."""

import operator
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, forall, make_valid_utf8, when
from sentencepiece import SentencePieceProcessor

from issueclock.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    release_memory,
    iter_slices,
    to_blobs,
    to_lists,
)
from issueclock.llm.columns import with_fields
from issueclock.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel

MODEL_FILE = "piece_bpe_32k.model"
MIN_THREADS = 2
BATCH_BYTES = 4 << 20
WORDS_PER_LINE = 64
# Limit the input per call because the tokenizer's output takes many times as much memory.
WORD_BYTES_PER_CALL = 64 << 10
ENCODED = "token_ids array<int>, n_tokens int, matches_sentencepiece boolean, round_trips boolean"


class BatchCodec:
    """A SentencePiece model rebuilt in ``tokenizers``, encoding each distinct word once per batch.

    Words are split wherever the model allows, including at punctuation and in unspaced scripts.
    """

    def __init__(self, model: PieceModel):
        self.tokenizer = model.tokenizer()
        self.word_tokenizer = model.word_tokenizer()
        self.breaks = model.word_breaks()
        self.separator = len(model.pieces)
        self.spellings = pa.array(model.spellings(), pa.binary())
        self.prefix = " " * model.dummy_prefix

    def encode(self, texts: list[str]) -> pa.ListArray:
        return pa.concat_arrays(self.encode_parts([texts]))

    def encode_parts(self, parts: Iterable[list[str]]) -> Iterator[pa.ListArray]:
        """Yield the token ids for each part of a batch, to avoid holding them all in memory."""
        vocabulary, indexed_parts = self._number_words(parts)
        ids, ends = self._encode_words(vocabulary)
        tokens_per_word = np.diff(ends, prepend=-1) - 1
        for word_idx, offsets in indexed_parts:
            counts = tokens_per_word[word_idx]
            lengths = np.diff(counts_to_offsets(counts)[offsets])
            yield to_lists(ids[concat_ranges(ends[word_idx] - counts, counts)], lengths)

    def decode(self, ids: pa.ListArray | list[list[int]]) -> list[str]:
        id_lists = (
            ids if isinstance(ids, pa.Array) else pa.array(ids, pa.list_(pa.int32()))
        )
        counts = np.asarray(pc.list_value_length(id_lists).fill_null(0))
        text_bytes = pc.binary_join(
            to_lists(self.spellings.take(id_lists.flatten()), counts), b""
        )
        texts = []
        for row_idx, content in enumerate(text_bytes.to_pylist()):
            try:
                texts.append(
                    content.decode()
                    .replace(SPACE_MARKER, " ")
                    .removeprefix(self.prefix)
                )
            except UnicodeDecodeError:
                texts.append(
                    self.tokenizer.decode(
                        id_lists[row_idx].as_py(), skip_special_tokens=False
                    )
                )
        return texts

    def _split(self, texts: list[str]) -> tuple[pa.BinaryArray, np.ndarray]:
        """Normalize and split texts, returning a flat array of words and each text's offset."""
        normalize = self.tokenizer.normalizer.normalize_str
        encoded_texts = [
            normalize(text).replace(SPACE_MARKER, " ").encode() for text in texts
        ]
        data = np.frombuffer(b"".join(encoded_texts), np.uint8)
        text_offsets = counts_to_offsets([len(text) for text in encoded_texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.breaks.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_blobs(data, word_offsets), word_offsets.searchsorted(text_offsets)

    def _number_words(
        self, parts: Iterable[list[str]]
    ) -> tuple[pa.BinaryArray, list[tuple]]:
        """Return the distinct words, and each part's dictionary indices and text offsets."""
        words, offsets = zip(*map(self._split, parts), strict=True)
        encoded = pa.concat_arrays(words).dictionary_encode()
        indices = np.split(
            np.asarray(encoded.indices), counts_to_offsets(list(map(len, words)))[1:-1]
        )
        return encoded.dictionary, list(zip(indices, offsets, strict=True))

    def _encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with a separator after each word, and the separator positions."""
        id_chunks = [
            self._encode_lines(chunk)
            for chunk in iter_slices(words, WORD_BYTES_PER_CALL)
        ]
        ids = np.concatenate([np.empty(0, np.int32), *id_chunks])
        return ids, np.flatnonzero(ids == self.separator)

    def _encode_lines(self, words: pa.BinaryArray) -> np.ndarray:
        escaped = pc.replace_substring(words.cast(pa.string()), " ", SPACE_MARKER)
        counts = np.diff(np.arange(0, len(words), WORDS_PER_LINE), append=len(words))
        lines = [
            f"{line} "
            for line in pc.binary_join(to_lists(escaped, counts), " ").to_pylist()
        ]
        encodings = self.word_tokenizer.encode_batch_fast(
            lines, add_special_tokens=False
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(
    docs: DataFrame, model_path: str | None = None, verify: bool = True
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids`` and the token count ``n_tokens``.

    With ``verify``, ``matches_sentencepiece`` reports whether the ids match those from the
    ``sentencepiece`` library, and ``round_trips`` whether decoding them restores the text. The
    round trip fails if normalization changes the text or it contains the space marker U+2581.
    Without ``verify`` both are null. All four columns replace input columns of the same names.

    Null text gives four nulls, and empty text gives no ids. No control ids are added. The model
    file is read on the driver and serialized with the tasks, so executors need no local copy.
    """
    model_bytes = _read_model(model_path)
    codec = BatchCodec(PieceModel.parse(model_bytes))
    num_threads = _get_thread_count(docs.sparkSession)

    @arrow_udf(ENCODED)
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _set_default_thread_count(num_threads)
        reference_tokenizer = SentencePieceProcessor(model_proto=model_bytes)

        def build_result(part: pa.Array, id_lists: pa.ListArray) -> pa.Array:
            checks = [pa.nulls(len(part), pa.bool_())] * 2
            if verify:
                texts = part.fill_null("").to_pylist()
                ids = id_lists.to_numpy(zero_copy_only=False)
                expected = reference_tokenizer.encode_as_numpy(
                    texts, num_threads=num_threads
                )
                checks = [
                    _elementwise_equal(ids, expected, np.array_equal),
                    _elementwise_equal(texts, codec.decode(id_lists)),
                ]
            return pa.StructArray.from_arrays(
                [id_lists, pc.list_value_length(id_lists), *checks],
                ["token_ids", "n_tokens", "matches_sentencepiece", "round_trips"],
                mask=part.is_null(),
            )

        for batch in (
            chunk
            for input_batch in batches
            for chunk in iter_slices(input_batch, BATCH_BYTES)
        ):
            release_memory()
            parts = list(iter_slices(batch))
            encoded = codec.encode_parts(
                part.fill_null("").to_pylist() for part in parts
            )
            for part, id_lists in zip(parts, encoded, strict=True):
                yield build_result(part, id_lists)
        release_memory()

    return with_fields(docs, encode_batches(make_valid_utf8("text")))


def decode(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any column of that name.

    Control ids are skipped, and invalid UTF-8 bytes decode to U+FFFD. The result is null if the
    list is null or contains a null or an out-of-vocabulary id.
    """
    model = PieceModel.parse(_read_model(model_path))
    codec = BatchCodec(model)
    num_threads = _get_thread_count(df.sparkSession)
    all_in_vocab = forall(
        "token_ids", lambda token_id: token_id.between(0, len(model.pieces) - 1)
    )
    non_control_ids = F.filter(
        "token_ids", lambda token_id: ~token_id.isin(model.ids_of(CONTROL))
    )

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _set_default_thread_count(num_threads)
        for part in (part for batch in batches for part in iter_slices(batch)):
            texts = codec.decode(part)
            yield pa.array(
                texts, pa.string(), mask=part.is_null().to_numpy(zero_copy_only=False)
            )

    return df.withColumn("text", decode_batches(when(all_in_vocab, non_control_ids)))


def _read_model(path: str | None) -> bytes:
    with open(path or default_model_path(), "rb") as file:
        return file.read()


def _get_thread_count(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.task.cpus", "1")), MIN_THREADS)


def _set_default_thread_count(num_threads: int) -> None:
    # By default, the tokenizers library starts one thread per machine core in every task.
    os.environ.setdefault("RAYON_NUM_THREADS", str(num_threads))


def _elementwise_equal(
    left: Iterable, right: Iterable, equals: Callable = operator.eq
) -> pa.Array:
    return pa.array(
        [equals(*pair) for pair in zip(left, right, strict=True)], pa.bool_()
    )
