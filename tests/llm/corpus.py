"""Helpers for building small test corpora. All texts, insults, addresses and conversations are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row_key scan copies size fingerprint struck score stratum n n_words shard slot block part count file_uri "
    "_metadata _salt _slice"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower())


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def create_df(spark, rows, schema):
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'own' AS {name}" for name in CONFLICTING_COLUMNS))


def documents(spark, rows):
    """Create a DataFrame of (doc_id, text, lang, source) rows plus conflicting columns. Trailing fields are optional."""
    return with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))


def make_edge_case_documents():
    """Return rows covering nulls in each column, blank and long texts, unusual whitespace, and duplicate rows and ids."""
    duplicate_row = (9005, generate_text("twice", 60), "en", "web")
    return [
        (9001, None, None, None),
        (9002, "", "en", ""),
        (9003, " \t\r\n\x0b\x0c", "en", "web"),
        (9004, generate_text("long", 120_000, 10**6), "en", "web"),
        duplicate_row,
        duplicate_row,
        (9005, generate_text("same id", 50), "fr", "web"),
        (None, generate_text("no id", 70), "en", None),
        (None, generate_text("no id either", 70), None, "web"),
        (-9006, "İ ÄB\u00a0c\u2003d\x1ce\x85f 😀 \0 ß " * 3, "en", "web"),
    ]


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
