"""Training corpus table schemas and tokenizer path resolution."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, FloatType

from tallyhouse.schemas import INT, LONG, TEXT, columns
from tallyhouse.sources.tables import Source, read_table

CORPUS_TABLES = {
    "documents": columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
    "embeddings": columns(vec_id=LONG, embedding=ArrayType(FloatType()), label=INT),
    "pages": columns(page_id=LONG, url=TEXT, html=TEXT),
    "conversations": columns(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT),
}

# Token id appended to every document in a packed sequence.
END_OF_DOCUMENT_ID = 0


def read_corpus(spark: SparkSession, source: Source, name: str) -> DataFrame:
    return read_table(spark, source, name, CORPUS_TABLES[name])


def resolve_tokenizer_path(path: str | Path | None = None) -> Path:
    """Return ``path`` if given, otherwise the default word-level vocabulary file under ``$TOKENIZER_DIR``."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
