"""Token ids of whole texts through a table of distinct words.

Subword tokenizers never merge across certain word boundaries, so a text's ids are
the ids of its words in order.  Natural text repeats its words; encoding each
distinct word once and joining the stored ids by position gives exactly the ids of
the whole text at a fraction of the cost.  Ids travel as bytes, four per id, little
endian, which Spark moves between the JVM and Python without touching each id.
"""

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

MAX_WORDS = 400_000
MAX_WORD_CHARS = 100  # longer words are rare and are not kept
_WORDS_AT_ONCE = 20_000
_LONG_SPACE = 100_000

_MARKED_WORDS = re.compile(r"[ ▁]+[^ ▁]*")  # the marker itself counts as a space


def small_slices(batch: pa.RecordBatch, max_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `max_bytes`, so that what is made of them stays small too."""
    rows = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


class WordTable:
    """Ids of distinct words, kept between batches and bounded in size.

    `split` cuts a text into words at boundaries that no token crosses; `encode`
    gives the ids of each word of a list, as bytes.  Once `max_words` are stored, further words
    are forgotten after each call; frequent words come early, so they are the ones that stay.
    """

    def __init__(self, split: Callable[[str], list], encode: Callable[[list], Iterable[bytes]], max_words: int = MAX_WORDS):
        self.split, self.encode, self.max_words = split, encode, max_words
        self.known: dict = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        split = [self.split(t) for t in texts]
        missing = list(set().union(*split).difference(self.known))
        self.known.update(zip(missing, self.encode(missing), strict=True))
        ids = [b"".join(map(self.known.__getitem__, s)) for s in split]
        full = len(self.known) > self.max_words
        for word in missing:
            if full or len(word) > MAX_WORD_CHARS:
                del self.known[word]
        return ids


def _lowered_words(text: str) -> list[bytes]:
    data = text.encode()
    # Names of special tokens are case-sensitive.
    return (data if b"<|" in data else data.lower()).split()


class _Vocabulary:
    """The byte-pair vocabulary of a tokenizer file, for a faster encoder of the same ids.

    The file writes each byte as a character: a visible one of Latin-1 as itself, the others
    as characters from U+0100.  A token that ends a word ends with the character `END` here.
    """

    END = "\x01"

    def __init__(self, path: str, pattern: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = sorted(set(range(256)).difference(visible))
        values = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t.content: i for i, t in self.whole.get_added_tokens_decoder().items()}
        suffix, ranks = model.get("end_of_word_suffix") or "\0", {}
        for token, rank in model["vocab"].items():
            if token not in special:
                ends = token.endswith(suffix)
                ranks[bytes(values[c] for c in token.removesuffix(suffix)) + self.END.encode() * ends] = rank
        self.fast = tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)

    def slow_ids(self, text: str) -> bytes:
        return _as_bytes(self.whole.encode(text, add_special_tokens=False).ids)


@functools.cache
def byte_pair_encoder(path: str) -> Callable[[str], bytes]:
    """Gives the ids of a text for a byte-level tokenizer file, as bytes."""
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    vocabulary = _Vocabulary(path, pattern)

    def encode(text: str) -> bytes:
        # The fast encoder fails on endless white space.
        if len(text) > _LONG_SPACE and re.search(r"\s{%d}" % _LONG_SPACE, text):
            return vocabulary.slow_ids(text)
        return vocabulary.fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    return encode


@functools.cache
def lowercase_table(path: str) -> WordTable:
    """Words for a tokenizer file that ignores case and drops white space."""
    import regex

    vocabulary = _Vocabulary(path, r"[^\x01]+\x01")
    parts = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
    line_end = vocabulary.fast.encode_single_token("\n" + vocabulary.END)

    def encode(words: list[bytes]) -> Iterator[bytes]:
        for at in range(0, len(words), _WORDS_AT_ONCE):
            some = [w.decode() for w in words[at : at + _WORDS_AT_ONCE]]
            # Special tokens, the end character itself and a sigma, whose small form depends on
            # its place in the word, are left to the library.
            odd = {i for i, w in enumerate(some) if "<|" in w or vocabulary.END in w or "Σ" in w}
            lines = "".join([("" if i in odd else w) + "\n" for i, w in enumerate(some)])
            cut = parts.findall(unicodedata.normalize("NFC", lines).lower())
            ids = vocabulary.fast.encode_to_numpy(vocabulary.END.join(cut) + vocabulary.END).astype("<u4")
            data, start = ids.tobytes(), 0
            for i, end in enumerate(np.flatnonzero(ids == line_end).tolist()):
                yield vocabulary.slow_ids(some[i]) if i in odd else data[4 * start : 4 * end]
                start = end + 1

    return WordTable(_lowered_words, encode)


def _as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@functools.cache
def sentence_piece_model(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


@functools.cache
def sentence_piece_table(path: str) -> WordTable:
    """Words for a sentencepiece model, each with the white-space markers before it.

    The model puts one marker before every text it encodes, so a word is encoded
    without its first marker.  A marker alone is a piece of its own.
    """
    model = sentence_piece_model(path)
    marker = model.piece_to_id("▁")

    def encode(words: list[str]) -> Iterable[bytes]:
        return (_as_bytes(ids or [marker]) for ids in model.encode([w[1:] for w in words], num_threads=1))

    return WordTable(lambda text: _MARKED_WORDS.findall(" " + text) if text else [], encode)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
