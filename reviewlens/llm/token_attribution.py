"""Token counts of a document's sections from one encoding of the whole document.

Encoding each section on its own gives other tokens at its edges than the
model sees. Here a document is encoded once; the character span of every token
is then joined to the spans of the sections. A token that crosses a boundary
counts for the section that holds most of its bytes, the earlier one on a tie,
so the sections' counts always add up to the document's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reviewlens.llm.byte_bpe import Encoder, Merges, encode_rows, rank_file, read_ranks, vocabulary
from reviewlens.llm.rows import read_rows, write_rows
from reviewlens.sources.tables import read_table


def line_ends(text: str) -> list[int]:
    """Ends of the lines of ``text`` in characters; a line holds its line break."""
    ends, at = [], text.find("\n")
    while at >= 0:
        ends.append(at + 1)
        at = text.find("\n", at + 1)
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return ends


def attribute(token_ends: np.ndarray, section_ends: np.ndarray) -> np.ndarray:
    """Tokens per section; both arguments are ascending ends of spans that cover the same text from 0."""
    starts = np.concatenate(([0], token_ends[:-1]))
    first = np.searchsorted(section_ends, starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    for t in np.flatnonzero(first != last):
        edges = np.clip(section_ends[first[t] : last[t] + 1], None, token_ends[t])
        first[t] += int(np.argmax(np.diff(edges, prepend=starts[t])))
    return np.bincount(first, minlength=len(section_ends))


def section_tokens(docs: DataFrame, ranks_path: str, sections: Callable[[str], list[int]] = line_ends) -> DataFrame:
    """Tokens of each section of every document: doc_id, section (from 0), start_char, end_char, n_tokens.

    ``sections`` gives the ascending ends of a text's sections, in characters.
    A null or empty text is one empty section without tokens. Repeated rows
    are counted each time; other columns are ignored.
    """
    ranks = read_ranks(ranks_path)
    lengths = np.array([len(token) for token in vocabulary(ranks)])
    merges = docs.sparkSession.sparkContext.broadcast(Merges(ranks))
    fields = [("doc_id", pa.int64()), ("section", pa.int32()), ("start_char", pa.int64()), ("end_char", pa.int64()), ("n_tokens", pa.int64())]

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoded = encode_rows((((doc_id, text), text) for doc_id, text in rows), Encoder(merges.value))
        for (doc_id, text), ids in encoded:
            if not text:
                yield doc_id, 0, 0, 0, 0
                continue
            char_ends = sections(text)
            starts = [0, *char_ends[:-1]]
            byte_ends = np.cumsum([len(text[a:b].encode("utf-8")) for a, b in zip(starts, char_ends, strict=True)])
            token_ends = np.cumsum(lengths[np.frombuffer(ids, "<u4")])
            counts = attribute(token_ends, byte_ends).tolist()
            for section, row in enumerate(zip(starts, char_ends, counts, strict=True)):
                yield doc_id, section, *row

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        lambda batches: write_rows(count(read_rows(batches)), fields),
        "doc_id bigint, section int, start_char bigint, end_char bigint, n_tokens bigint",
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return section_tokens(read_table(spark, data_dir, "documents"), rank_file())
