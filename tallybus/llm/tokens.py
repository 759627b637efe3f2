"""Token counts and ids of whole texts, as a tokenizer file's own library gives them.

Tokenizers slow down or run out of memory on huge texts, so these are encoded in
overlapping chunks with character offsets.  Two neighbours are spliced where
both begin a token at the same space between two other characters: no token
reaches across such a place, and what follows it doesn't depend on what
precedes it.  Where an overlap holds no such place it is doubled, up to the
whole rest of the text.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tallybus.llm.words import Remembered, Words, once_per_worker, slices

#: Texts with more characters than this are encoded in chunks.
CHUNK = 32_768
OVERLAP = 256


class Encoder:
    """A tokenizer file: ``.json`` for the tokenizers library, ``.model`` for sentencepiece."""

    def __init__(self, path: str):
        self.sentencepiece = path.endswith(".model")
        if self.sentencepiece:
            import sentencepiece

            self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        else:
            import tokenizers

            self.library = tokenizers.Tokenizer.from_file(path)
            self.library.no_truncation()
            self.library.no_padding()

    def ids(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, encoded whole."""
        if self.sentencepiece:
            return self.library.encode(texts, num_threads=1)
        return [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def starts(self, text: str) -> list[int]:
        """The character at which each token of a text begins."""
        if self.sentencepiece:
            # Its own positions count bytes; the pieces' surfaces together are the text.
            sizes = [len(p.surface) for p in self.library.encode(text, return_type="proto").pieces]
            return [0, *accumulate(sizes)][: len(sizes)]
        return [start for start, _ in self.library.encode(text, add_special_tokens=False).offsets]


def splice_point(text: str, low: int, high: int, left: list[int], right: list[int]) -> int | None:
    """A space between two other characters in ``low..high`` that no token crosses in either encoding.

    ``left`` and ``right`` are the sorted starts of tokens of the two chunks,
    in the text's positions.  The place nearest the middle of the range is
    taken, so that both chunks have context around it.
    """
    middle = (low + high) // 2
    places = [k for k in range(low + 1, high - 1) if text[k] == " " and not text[k - 1].isspace() and not text[k + 1].isspace()]

    def begins(starts: list[int], place: int) -> bool:
        # The space belongs to the next token, or to none.
        at = bisect_left(starts, place)
        return at < len(starts) and starts[at] <= place + 1

    return min((k for k in places if begins(left, k) and begins(right, k)), key=lambda k: abs(k - middle), default=None)


def count_in_chunks(text: str, token_starts: Callable[[str], list[int]], chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of a text, encoded in chunks of ``chunk`` characters that overlap by ``overlap`` or more."""

    def encode(low: int, high: int) -> list[int]:
        return [low + start for start in token_starts(text[low:high])]

    total, begin, low = 0, 0, 0
    high = min(len(text), chunk)
    starts = encode(low, high)
    while high < len(text):
        width, place = overlap, None
        while place is None:
            next_low = max(begin, high - width)
            next_high = min(len(text), next_low + max(chunk, 2 * width))
            following = encode(next_low, next_high)
            place = splice_point(text, next_low, high, starts, following)
            if place is None and next_low == begin:
                # No place in all that the first chunk has left: encode it together with what follows.
                high = min(len(text), high + max(chunk, high - begin))
                starts = encode(low, high)
                if high == len(text):
                    return total + len(starts) - bisect_left(starts, begin)
                width = overlap
            elif place is None:
                width *= 2
        total += bisect_left(starts, place) - bisect_left(starts, begin)
        begin, low, high, starts = place, next_low, next_high, following
    return total + len(starts) - bisect_left(starts, begin)


class VocabularyEncoder:
    """Token ids of distinct words, for tokenizers whose tokens never reach across white space.

    The tokenizer must also ignore the case of ASCII letters and never join a
    letter with punctuation after it.  Punctuation at the end of a word is then
    encoded apart, so that a word is encoded once wherever it stands.
    """

    ENDING = r"([^\PLİ])[!-&(-=?@\[-`{-~]+$"  # without the apostrophe of contractions and the end of special tokens; İ becomes i and a dot that joins what follows

    def __init__(self, encoder: Encoder):
        self.encoder = encoder
        self.known = Remembered(lambda words: self.encode(encoder, words))

    @staticmethod
    def encode(encoder: Encoder, words: list[str]) -> list[np.ndarray]:
        ids = encoder.ids(words)
        packed = np.empty(len(ids), object)
        packed[:] = [struct.pack(f"<{len(x)}I", *x) for x in ids]
        return [np.fromiter(map(len, ids), np.int64, len(ids)), packed]

    def __call__(self, vocabulary: pa.Array) -> tuple[np.ndarray, bytes]:
        """The number of tokens of each word, and the ids of all in turn as the bytes of unsigned 32-bit numbers."""
        stems = pc.replace_substring_regex(vocabulary, self.ENDING, r"\1")
        cut = np.flatnonzero(pc.not_equal(pc.binary_length(stems), pc.binary_length(vocabulary)).to_numpy(zero_copy_only=False))
        pairs = zip(vocabulary.take(pa.array(cut)).to_pylist(), stems.take(pa.array(cut)).to_pylist())
        endings, of_cut = np.unique(np.array(["", *(word[len(stem) :] for word, stem in pairs)], object), return_inverse=True)
        ending = np.full(len(vocabulary), of_cut[0])
        ending[cut] = of_cut[1:]
        stems = stems.dictionary_encode()
        stem = stems.indices.to_numpy()
        sizes, packed = self.known([*stems.dictionary.to_pylist(), *endings])
        ending += len(stems.dictionary)
        parts = np.column_stack([packed[stem], packed[ending]]).ravel()
        return sizes[stem] + sizes[ending], b"".join(parts.tolist())


def vocabulary_encoder(name: str) -> VocabularyEncoder:
    """This worker's encoder for a tokenizer file sent with ``share_file``."""
    return once_per_worker(f"vocabulary {name}", lambda: VocabularyEncoder(Encoder(SparkFiles.get(name))))


def folded(texts: pa.Array) -> pa.Array:
    """Texts with A-Z in lower case, so that words are encoded once; those that may hold special tokens stay as they are."""
    texts = pc.fill_null(texts, "")
    return pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))


def share_file(docs: DataFrame, path: str) -> str:
    """Send a tokenizer file to every executor; its name there."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, words_apart: bool = False) -> DataFrame:
    """Count the tokens of every row's ``text`` with the tokenizer file at ``tokenizer``.

    ``words_apart`` may be set for tokenizers that ``VocabularyEncoder`` can
    serve: shorter texts are then encoded word by word, each distinct word
    once, which gives the same tokens sooner.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens).  Null and empty texts have no tokens.
    """
    name = share_file(docs, tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_vocabulary = vocabulary_encoder(name) if words_apart else None
        encoder = encode_vocabulary.encoder if words_apart else once_per_worker(f"encoder {name}", lambda: Encoder(SparkFiles.get(name)))
        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            huge = pc.greater(pc.utf8_length(texts), CHUNK)
            rest = pc.if_else(huge, "", texts)
            if encode_vocabulary:
                words = Words(folded(rest))
                n = words.sums(encode_vocabulary(words.vocabulary)[0][words.codes])
            else:
                n = np.fromiter(map(len, encoder.ids(rest.to_pylist())), np.int64, len(rest))
            for k in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
                n[k] = count_in_chunks(texts[int(k)].as_py(), encoder.starts)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                    "n_tokens": pa.array(n, pa.int64()),
                    "over_limit": pa.array(n > limit),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
