"""Statistics of whole texts that tell prose from junk.

Words are runs of characters other than ASCII white space.  Counting works on the UTF-8
bytes, so each statistic is a handful of passes in C, whatever the length of the text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 5
_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = b".,;:!?"
# Odd numbers, one per place in a window.
_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, WINDOW + 1, dtype=np.uint64)

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ALL_COUNTS = COUNTS + [
    "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_marks", "n_exclamations",
]
# What the models see of the counts: the number of words, and means and shares, which do
# not depend on length.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "upper_case": ("n_upper", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}


def feature(counts: Column, name: str) -> Column:
    """One of FEATURES from the struct of counts of a text."""
    count, base = FEATURES[name]
    return counts[count].cast("double") if base is None else counts[count] / F.greatest(counts[base], F.lit(1))


def _repeated_words(words: list[bytes]) -> int:
    """Words inside a window of five words that the text holds more than once."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = sum(hashes[i : i + n] * _MULTIPLIERS[i] for i in range(WINDOW))
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    repeated = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    repeated[starts] += 1
    np.subtract.at(repeated, starts + WINDOW, 1)
    return int((np.cumsum(repeated) > 0).sum())


def _counts(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda chars: len(data) - len(data.translate(None, chars))
    return (
        len(words),
        len(text or "") - without(_SPACE),
        without(_SYMBOLS),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(lines),
        len(set(words)),
        without(_UPPER),
        without(_DIGITS),
        without(_MARKS),
        data.count(b"!"),
    )


def count_rows(texts: pa.Array) -> np.ndarray:
    """The counts of each text, in the order of ALL_COUNTS."""
    return np.array([_counts(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, len(ALL_COUNTS))


def feature_rows(counts: np.ndarray) -> np.ndarray:
    """All FEATURES from rows of counts, for the models that run on numpy."""
    column = {name: counts[:, i].astype(float) for i, name in enumerate(ALL_COUNTS)}
    values = [column[c] if base is None else column[c] / np.maximum(column[base], 1) for c, base in FEATURES.values()]
    return np.stack(values, axis=1)


def text_counts(text: Column) -> Column:
    """The counts of each whole text, as a struct of numbers.

    A null text counts as empty, for which every count is 0.  `n_dup_lines` counts lines
    with a word that equal an earlier line, `n_repeat_words` the words in five-word windows
    that the text holds twice or more.
    """

    @F.arrow_udf(", ".join(f"{n} long" for n in ALL_COUNTS))
    def count(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(column) for column in count_rows(texts).T], ALL_COUNTS)

    return count(text)
