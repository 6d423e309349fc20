"""Token counts of texts, without keeping the tokens."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.wordencoder import word_encoder


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Number of tokens of every text, as the ``tokenizers`` library encodes it.

    ``tokenizer_file`` is a tokenizer in JSON form; it is read here and sent to the
    tasks, so executors need no copy of the file. No begin or end tokens are added.
    Special tokens written in a text count as the library's default has it.

    Returns the id, ``n_bytes`` (UTF-8) and ``n_tokens``, a row for each row of
    ``docs``. A null or empty text has 0 of both. Texts are encoded in batches of
    similar size in bytes; a long text is cut where the tokenizer's split of the text
    starts anew in any case, so counts stay exact. Other than byte-level tokenizers get
    every text whole.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            for first, _, offsets in encoder.encode(batch.column(1)):
                counts[first : first + len(offsets) - 1] += np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts)], names=[id_column, "n_bytes", "n_tokens"]
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    return docs.select(id_column, text_column, size.alias("n_bytes")).mapInArrow(
        count, f"`{id_column}` {id_type}, n_bytes long, n_tokens long"
    )
