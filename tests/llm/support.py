"""Helpers that build small test tables for the corpus operators. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "x",
    "  It's   they'll 12,345.6?!\r\n\r\n  end.  ",
    "<s> </s> <unk> <|endoftext|> <|startoftext|>x <0x0A>",
    "▁ ▁▁ a▁b \x00 \x1f \x85 \xa0 word\xa0 \N{IDEOGRAPHIC SPACE} \n next",
    "Größe İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} 日本語のテキスト 🙂👩‍👩‍👧 \U0010fffd",
    " " * 3000 + "a",
    "ab" * 20_000 + " " + "-" * 5000,
    "A very long text, with words. " * 5000,
]

SYLLABLES = {
    "aa": "ta ri no ke mu sa lo pi".split(),
    "bb": "sch ung ver ach pf keit zu ber".split(),
    "cc": "eau que ré oi ment aux ç elle".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def generate_corrupted_text(rng: random.Random, n_words: int) -> str:
    """Generate text corrupted by uppercasing each word and appending symbols."""
    return " ".join(
        word.upper() + rng.choice(["$$$", "###", "!!"])
        for word in generate_text(rng, n_words).split()
    )


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(spark, rows, schema: str = DOCUMENTS_SCHEMA):
    """Create a DataFrame from tuples, filling omitted trailing columns with null."""
    return spark.createDataFrame(make_arrow_table(rows, schema)).coalesce(2)


def with_conflicting_columns(df, *names: str):
    """Add columns that collide with an operator's output or internal column names, plus one that needs quoting."""
    return df.select(
        "*", *(lit("clash").alias(name) for name in (*names, "odd. `name"))
    )


def write_table(data_dir, name: str, rows, schema: str) -> str:
    pq.write_table(make_arrow_table(rows, schema), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)
