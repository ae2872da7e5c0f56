"""Encoding texts to sentencepiece ids and back.

The model's pieces never continue past a white-space marker, so a text is the sequence
of its marked words.  Each task keeps a table of the distinct marked words it has seen,
segments each of them once, and joins the stored ids back by position.  The table is
bounded and never leaves the task: shuffling every word of the corpus to a common
table would move more bytes than the texts hold.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weiscope.llm.word_ids import sentence_piece_model, sentence_piece_table, small_slices


def _read(model, ids: bytes) -> str:
    return model.decode(np.frombuffer(ids, dtype="<u4").tolist())


def encode_pieces(documents: DataFrame, model_path: str, with_decoded: bool = False) -> DataFrame:
    """Each document's `doc_id` and `ids`, with the model's begin and end ids around them.

    Ids are stored as bytes, four per id, little endian.  `documents` needs `doc_id` and
    `text`; other columns are ignored.  A null or empty text gives the two marks alone.
    `with_decoded` adds `decoded`, the text that the model reads from the ids, without
    the second Python worker per task that `decode_pieces` would need.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, model = sentence_piece_table(model_path), sentence_piece_model(model_path)
        begin, end = (np.array([i], dtype="<u4").tobytes() for i in (model.bos_id(), model.eos_id()))
        for batch in batches:
            for part in small_slices(batch):
                ids = [begin + i + end for i in table.ids([t or "" for t in part.column(1).to_pylist()])]
                columns = {"doc_id": part.column(0), "ids": pa.array(ids, pa.binary())}
                if with_decoded:
                    columns["decoded"] = pa.array([_read(model, i) for i in ids], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    light = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return light.mapInArrow(encode, "doc_id long, ids binary" + (", decoded string" if with_decoded else ""))


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The text that the model reads from a column of stored ids."""

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        model = sentence_piece_model(model_path)
        return column.map(lambda i: _read(model, i), na_action="ignore")

    return decode(ids)
